"""Cart lines kept up to date with every batch of the cart event stream.

A line keeps the events that later ones can still need: its latest
``remove`` and the adds and sets after its last reset.  An event older than
a reset can never matter again, whenever it arrives.  The latest ``clear`` of
a user is kept as a line without product.  Lines are folded with array
functions, each by itself, so a busy user's cart is spread over many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Events compare by their place in the sequence, (ts, event_id).
EVENTS = "array<struct<ts: timestamp_ntz, event_id: bigint, op: string, quantity: int>>"
CART_LINE_SCHEMA = f"user_id bigint, product_id bigint, quantity bigint, events {EVENTS}"


def _quantity(events):
    """Units of a line after ``events``, none of which is older than its last reset."""
    units = lambda event: F.coalesce(event["quantity"], F.lit(1))
    adds = F.filter(events, lambda event: (event["op"] == "add") & (units(event) >= 1))
    first = F.array_min(adds)
    last_set = F.array_max(F.filter(events, lambda event: (event["op"] == "set") & (event["quantity"] >= 1) & (event > first)))
    counted = F.filter(adds, lambda event: last_set.isNull() | (event > last_set))
    return F.aggregate(counted, F.coalesce(last_set["quantity"], F.lit(0)).cast("bigint"), lambda total, event: total + units(event))


def changed_lines(events: DataFrame, lines: DataFrame) -> DataFrame:
    """Lines that new ``events`` change, given the current ``lines``; those that are gone have quantity 0.

    Repeated events, and whole batches that come again, change nothing.
    """
    keys = ["user_id", "product_id"]
    known = lines.join(events.select("user_id").distinct(), "user_id", "left_semi")
    arrived = events.where(F.col("op").isin("add", "set", "remove", "clear")).select(
        "user_id", F.when(F.col("op") != "clear", F.col("product_id")).alias("product_id"),
        F.array(F.struct("ts", "event_id", "op", "quantity")).cast(EVENTS).alias("events"))
    both = (known.select(*keys, "events", F.col("events").alias("before"))
            .unionByName(arrived.withColumn("before", F.lit(None).cast(EVENTS)))
            .groupBy(*keys).agg(F.array_sort(F.array_distinct(F.flatten(F.collect_list("events")))).alias("events"),
                                F.first("before", ignorenulls=True).alias("before")))
    clears = both.where(F.col("product_id").isNull()).select("user_id", F.array_max("events").alias("cleared"))
    reset = F.greatest("cleared", F.array_max(F.filter("events", lambda event: event["op"] == "remove")))
    kept = (both.join(clears, "user_id", "left").withColumn("reset", reset)
            .withColumn("events", F.filter("events", lambda event: F.col("reset").isNull() | (event >= F.col("reset")))))
    return (kept.where(~F.col("events").eqNullSafe(F.col("before")))
            .select(*keys, _quantity(F.col("events")).alias("quantity"), "events"))
