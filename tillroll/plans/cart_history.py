"""Daily history of the shop's carts, brought up to date from a summary of each day.

What a day's events do to a cart line can always be said in at most three
operations: for a line that was emptied that day, ``remove`` and an ``add``
of what it held in the end; otherwise one ``add``, or an ``add`` and a
``set`` in the order that gives the same result whether or not the line
existed before.  ``summarise_days`` reduces the event log to these.  A
nightly run summarises new days, and days that late events belong to, and
never reads the rest of the log again.

The history follows from the summary by running sums: every reset of a line
starts a new count, and so does every ``set``.
"""

from __future__ import annotations

import datetime as dt
import os
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillroll.operators.dedupe import once_per
from tillroll.session import checkpoint_dir
from tillroll.sources.sinks import write_new
from tillroll.sources.tables import path_kind, read_tables

SUMMARY_SCHEMA = "user_id bigint, product_id bigint, step int, op string, quantity bigint, day date"
CLEAR, REMOVE, FIRST, SECOND = range(4)


def _later(one: Column, other: Column) -> Column:
    """``one`` > ``other``, where a missing position comes before all others."""
    return one.isNotNull() & (other.isNull() | (one > other))


def days_seen(events: DataFrame) -> DataFrame:
    """The day of every event."""
    return events.where("event_id is not null").select(F.to_date("ts").alias("day"))


def summarise_days(events: DataFrame) -> DataFrame:
    """Per day and cart line the few operations (in ``step`` order) that do what its events did; clears once per user.

    A day on which nothing changed any cart has one row without user.
    """
    ev = (once_per(events, "event_id").withColumn("day", F.to_date("ts"))
          .select("day", "user_id", "product_id", "op", "quantity", F.struct("ts", "event_id").alias("pos")))
    # An event that comes twice changes sums, but neither the last clear nor the days seen.
    clears = (events.where("event_id is not null and op = 'clear'").groupBy(F.to_date("ts").alias("day"), "user_id")
              .agg(F.max(F.struct("ts", "event_id")).alias("cleared")))
    is_add = (F.col("op") == "add") & (F.coalesce("quantity", F.lit(1)) >= 1)
    is_set = (F.col("op") == "set") & (F.col("quantity") >= 1)
    line = ["day", "user_id", "product_id"]
    whole = Window.partitionBy(*line)
    mark = lambda choose, condition: choose(F.when(condition, F.col("pos"))).over(whole)
    amount = F.coalesce("quantity", F.lit(1)).cast("bigint")
    lines = (ev.where("op in ('add', 'set', 'remove')").join(clears, ["day", "user_id"], "left")
             .withColumn("removed", mark(F.max, F.col("op") == "remove")).withColumn("reset", F.greatest("removed", "cleared"))
             .withColumn("live", (is_add | is_set) & _later(F.col("pos"), F.col("reset")))
             .withColumn("first_add", mark(F.min, F.col("live") & is_add))
             # After a reset the line is empty, and a set before the first add does nothing.
             .withColumn("live", F.col("live") & (F.col("reset").isNull() | (F.col("pos") >= F.col("first_add"))))
             .withColumn("last_set", mark(F.max, F.col("live") & is_set))
             .groupBy(*line).agg(
                 F.first("reset").alias("reset"), F.first("cleared").alias("cleared"), F.first("first_add").alias("first_add"),
                 F.first("last_set").alias("last_set"),
                 F.sum(F.when(F.col("live") & is_add, amount)).alias("added"),
                 F.sum(F.when(F.col("live") & (F.col("last_set").isNull() | (F.col("pos") >= F.col("last_set"))), amount)).alias("final")))
    emptied, started = F.col("reset").isNotNull(), F.col("first_add").isNotNull()
    set_last = _later(F.col("last_set"), F.col("first_add"))
    set_amount = F.col("final") - F.coalesce("added", F.lit(0))
    step = lambda condition, number, op, quantity: F.when(condition, F.struct(
        F.lit(number).alias("step"), F.lit(op).alias("op"), quantity.cast("bigint").alias("quantity")))
    steps = F.array_compact(F.array(
        step(emptied & ~F.coalesce(F.col("reset") == F.col("cleared"), F.lit(False)), REMOVE, "remove", F.lit(None)),
        step(emptied & started, FIRST, "add", F.col("final")),
        step(~emptied & started & F.col("last_set").isNull(), FIRST, "add", F.col("added")),
        step(~emptied & started & set_last, FIRST, "add", F.lit(1)),
        step(~emptied & set_last, SECOND, "set", F.col("final")),
        step(~emptied & F.col("last_set").isNotNull() & started & ~set_last, FIRST, "set", set_amount),
        step(~emptied & F.col("last_set").isNotNull() & started & ~set_last, SECOND, "add", F.col("added"))))
    cleared = clears.select("user_id", F.lit(None).cast("bigint"), F.lit(CLEAR), F.lit("clear"), F.lit(None).cast("bigint"), "day")
    seen = days_seen(events).distinct().select(
        F.lit(None).cast("bigint"), F.lit(None).cast("bigint"), F.lit(None).cast("int"), F.lit(None).cast("string"),
        F.lit(None).cast("bigint"), "day")
    moves = lines.select("day", "user_id", "product_id", F.inline(steps)).select("user_id", "product_id", "step", "op", "quantity", "day")
    return moves.union(cleared).union(seen)


def history_of(summary: DataFrame, days: DataFrame | None = None) -> DataFrame:
    """Per calendar day the number of users with a filled cart, and the lines and units in all carts, at its end.

    ``days`` can give the days of the summary where that is cheaper than to work the summary out once more.
    """
    # Going back from a user's last day, the earliest clear met so far is the next one to come.
    backwards = (Window.partitionBy("user_id").orderBy(F.desc("day"), F.desc("step"))
                 .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    next_clear = F.min(F.when(F.col("op") == "clear", F.col("day"))).over(backwards)
    # All windows over a line share one sequence, so its moves are sorted once.
    line = Window.partitionBy("user_id", "product_id").orderBy("day", "step")
    so_far = line.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    place = F.struct("day", "step", "clear_day")
    counted = (summary.where("user_id is not null").withColumn("clear_day", next_clear).where("op != 'clear'")
               .withColumn("removed", F.max(F.when(F.col("op") == "remove", place)).over(so_far))
               .withColumn("added", F.max(F.when(F.col("op") == "add", place)).over(so_far))
               # A line exists from an add on until it is removed, or until the next clear after that add.
               .withColumn("exists", _later(F.col("added"), F.col("removed")) & F.col("added.clear_day").eqNullSafe(F.col("clear_day")))
               .withColumn("total", F.sum(F.when(F.col("exists"), F.col("quantity"))).over(so_far))
               .withColumn("goes_on", F.lag("exists", 1, False).over(line) & F.lag("clear_day").over(line).eqNullSafe(F.col("clear_day")))
               # A line that begins, or is set, counts anew from there.
               .withColumn("before", F.last(F.when(F.col("exists") & ((F.col("op") == "set") | ~F.col("goes_on")), F.col("total") - F.col("quantity")),
                                            ignorenulls=True).over(so_far))
               .withColumn("following", F.lead("day").over(line)))
    # What a line holds after its last move of a day stays until its next move or the user's next clear.
    spans = (counted.where("exists and (following is null or following > day)").withColumn("units", F.col("total") - F.col("before"))
             .withColumn("until", F.least("following", "clear_day")).where("units > 0 and (until is null or until > day)"))
    steps = spans.select("user_id", F.inline(F.array(
        F.struct("day", F.lit(1).alias("lines"), "units"),
        F.struct(F.col("until").alias("day"), F.lit(-1).alias("lines"), (-F.col("units")).alias("units"))))).where("day is not null")
    daily = steps.groupBy("user_id", "day").agg(F.sum("lines").alias("lines"), F.sum("units").alias("units"))
    held = F.sum("lines").over(Window.partitionBy("user_id").orderBy("day"))
    opened = (daily.withColumn("held", held)
              .withColumn("carts", (F.col("held") > 0).cast("int") - (F.col("held") - F.col("lines") > 0).cast("int")))
    changes = opened.groupBy("day").agg(*[F.sum(name).alias(name) for name in ("carts", "lines", "units")])
    # One row per calendar day from here on.
    calendar = ((summary if days is None else days).agg(F.min("day").alias("a"), F.max("day").alias("b")).where("a is not null")
                .select(F.explode(F.sequence("a", "b")).alias("day")))
    total = lambda name: F.coalesce(F.sum(name).over(Window.orderBy("day")), F.lit(0)).cast("bigint")
    return calendar.join(changes, "day", "left").select("day", total("carts").alias("open_carts"), total("lines").alias("lines"), total("units").alias("units"))


def update_cart_history(spark: SparkSession, events: DataFrame, work: str, since: dt.datetime | None, until: dt.datetime) -> DataFrame:
    """Nightly run: take in the events received from ``since`` (None: all) to before ``until``; return the new history.

    ``work`` holds the day summaries, partitioned by day, and one history
    table for each run.  Only days with new events are summarised again, from
    the events of those days.  A run that stopped can be repeated.
    """
    checkpoint_dir(spark)
    known = events.where(F.col("received_at") < F.lit(until))
    fresh = known if since is None else known.where(F.col("received_at") >= F.lit(since))
    days = sorted(row.day for row in fresh.select(F.to_date("ts").alias("day")).distinct().collect())
    summaries, history = os.path.join(work, "days"), os.path.join(work, f"history-{until:%Y%m%d%H%M%S}")
    if days:
        # Bounds on ts let the scan skip other days; they are joined where they follow each other.
        starts = [day for day in days if day - dt.timedelta(days=1) not in days]
        ends = [day + dt.timedelta(days=1) for day in days if day + dt.timedelta(days=1) not in days]
        spans = [(F.col("ts") >= F.lit(str(a)).cast("timestamp_ntz")) & (F.col("ts") < F.lit(str(b)).cast("timestamp_ntz"))
                 for a, b in zip(starts, ends)]
        (summarise_days(known.where(reduce(Column.__or__, spans))).write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic").partitionBy("day").parquet(summaries))
    if path_kind(spark, history) is None:
        empty = path_kind(spark, summaries) is None
        summary = spark.createDataFrame([], SUMMARY_SCHEMA) if empty else spark.read.schema(SUMMARY_SCHEMA).parquet(summaries)
        write_new(history_of(summary), history)
    return spark.read.parquet(history)


def run_cart_history(spark: SparkSession, base: str) -> DataFrame:
    events = read_tables(spark, base).cart_events
    return history_of(summarise_days(events), days_seen(events))
