"""Cart replay: the cart lines left after applying cart events in order.

Events are replayed in (ts, event_id) order, per (user, product) line:

* ``add q`` raises the line by q (null q counts 1; q < 1 is a no-op),
  creating the line when absent;
* ``set q`` (q >= 1) replaces the quantity of an existing line and does
  nothing on an absent line;
* ``remove`` deletes the line; ``clear`` deletes all the user's lines;
* anything else is ignored.

A sequential replay is not needed.  For a line, let R be its last reset
(its last ``remove`` or the user's last ``clear``).  After R the line is
absent until the first valid ``add`` A; sets between R and A are no-ops.
After A the line exists, so the last valid ``set`` S after A fixes the
quantity and only adds after S count on top of it (without S, all adds
from A on count).  R, A and S are maxima and minima over the events of
one line, which share a single partitioning.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.operators.dedupe import once_per

KEYS = ["user_id", "product_id"]


def _pos():
    return F.struct(F.col("ts").alias("ts"), F.col("event_id").alias("event_id"))


def fold_cart_events(events: DataFrame) -> DataFrame:
    """Cart lines (user_id, product_id, quantity >= 1) after all events."""
    ev = once_per(events, "event_id").select("user_id", "product_id", "op", "quantity", _pos().alias("pos"))
    clears = (ev.where(F.col("op") == "clear").groupBy(F.col("user_id").alias("_user"))
              .agg(F.max("pos").alias("last_clear")))
    line = Window.partitionBy(*KEYS)
    is_add = (F.col("op") == "add") & (F.coalesce("quantity", F.lit(1)) >= 1)
    is_set = (F.col("op") == "set") & (F.col("quantity") >= 1)
    after = lambda mark: F.col(mark).isNull() | (F.col("pos") > F.col(mark))
    marked = (ev.where(F.col("op").isin("add", "set", "remove"))
              .join(clears, F.col("user_id") == F.col("_user"), "left")
              .withColumn("reset", F.greatest(F.max(F.when(F.col("op") == "remove", F.col("pos"))).over(line), "last_clear"))
              .where(after("reset") & (is_add | is_set))
              .withColumn("first_add", F.min(F.when(is_add, F.col("pos"))).over(line))
              .where(F.col("pos") >= F.col("first_add"))
              .withColumn("last_set", F.max(F.when(is_set, F.col("pos"))).over(line))
              .where(F.col("last_set").isNull() | (F.col("pos") >= F.col("last_set"))))
    return marked.groupBy(*KEYS).agg(F.sum(F.coalesce("quantity", F.lit(1))).cast("bigint").alias("quantity"))


def replay_in_order(rows) -> dict:
    """Sequential replay of (event_id, ts, user_id, product_id, op, quantity)
    tuples; the plain definition the set-based fold must agree with."""
    seen, cart = set(), {}
    for event_id, ts, user, product, op, qty in sorted(rows, key=lambda r: (r[1], r[0])):
        if event_id in seen:
            continue
        seen.add(event_id)
        key = (user, product)
        if op == "add":
            q = 1 if qty is None else qty
            if q >= 1:
                cart[key] = cart.get(key, 0) + q
        elif op == "set":
            if qty is not None and qty >= 1 and key in cart:
                cart[key] = qty
        elif op == "remove":
            cart.pop(key, None)
        elif op == "clear":
            for k in [k for k in cart if k[0] == user]:
                del cart[k]
    return cart
