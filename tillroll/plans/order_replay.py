"""Replay of all order requests in sequence, each judged against what the earlier ones left.

The batches in ``changes_orders`` judge one kind of request against the
orders as given.  Here kinds mix, and an order's next request sees the
status, total and discount that its last one left.  Orders do not affect
each other, so requests are partitioned by order and sorted within the
partition; Python walks them in Arrow batches and holds the state of one
order at a time, however many requests it has.
"""

from __future__ import annotations

from collections.abc import Iterator
from decimal import Decimal

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.functions.domain import (ADMIN_ROLE, DISCOUNT_ROLES, FINAL_STATUSES, ORDER_DELETE_ROLES,
                                       VALID_ORDER_STATUSES)
from tillroll.operators.changes import ChangeResult, add_to_column
from tillroll.operators.dedupe import once_per
from tillroll.operators.joins import measured
from tillroll.operators.order_items import line_totals
from tillroll.operators.refs import NOT_FOUND, resolve_order_refs
from tillroll.plans.changes_orders import PICKUP_FIELD
from tillroll.session import checkpoint_dir
from tillroll.sources.tables import read_tables

APPLIED = "applied"
CANCELLED = "Cancelled"
STATE = ("payment_status", "pickup_status", "total_amount", "discount_amount", "discount_reason")
LOG_SCHEMA = """request_id bigint, seq bigint, requested_at timestamp_ntz, kind string, order_id bigint, outcome string,
    payment_status string, pickup_status string, total_amount decimal(28,2), discount_amount decimal(10,2),
    discount_reason string"""


def _fixed_problem():
    """What is wrong with a request whatever state its order is in."""
    kind, role = F.col("kind"), F.col("actor_role")
    staff = lambda roles: F.coalesce(role.isin(*roles), F.lit(False))
    owner = F.coalesce(F.col("actor_user_id") == F.col("owner"), F.lit(False))
    amount = F.coalesce(F.col("request_amount"), F.lit(0))
    valid_status = F.coalesce(F.col("request_status").isin(*VALID_ORDER_STATUSES), F.lit(False))
    return (F.when((kind == "status") & ~valid_status, "invalid status")
            .when((kind == "cancel") & ~(staff([ADMIN_ROLE]) | owner), "not allowed")
            .when((kind == "delete") & ~staff(ORDER_DELETE_ROLES), "not allowed")
            .when(kind.isin("discount", "remove_discount") & ~staff(DISCOUNT_ROLES), "not allowed")
            .when((kind == "discount") & (amount <= 0), "invalid amount")
            .when(~kind.isin("status", "cancel", "delete", "discount", "remove_discount"), "unknown kind"))


def _apply(request, state: dict) -> str:
    """Change ``state`` as a request without fixed problems asks; return the outcome."""
    if request.kind == "status":
        state["pickup_status" if request.field == PICKUP_FIELD else "payment_status"] = request.request_status
    elif request.kind == "cancel":
        if state["payment_status"] in FINAL_STATUSES:
            return "already final"
        state.update(payment_status=CANCELLED, pickup_status=CANCELLED)
    elif request.kind == "discount":
        if request.request_amount >= state["total_amount"]:
            return "too large"
        state.update(total_amount=state["total_amount"] - request.request_amount, discount_amount=request.request_amount,
                     discount_reason=request.request_reason)
    elif request.kind == "remove_discount":
        if not state["discount_amount"]:
            return "no discount"
        state.update(total_amount=request.line_sum, discount_amount=Decimal(0), discount_reason=None)
    elif request.kind == "delete":
        state.update(dict.fromkeys(STATE))
    return APPLIED


def _walk(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    order, state, deleted = None, {}, False
    for batch in batches:
        rows = []
        for request in batch.itertuples(index=False):
            if request.order_id != order:
                order, deleted = request.order_id, False
                state = {name: getattr(request, name) for name in STATE}
            outcome = NOT_FOUND if deleted else request.problem or _apply(request, state)
            rows.append((None if deleted else order, outcome, *state.values()))
            deleted = deleted or (request.kind == "delete" and outcome == APPLIED)
        judged = pd.DataFrame(rows, columns=["order_id", "outcome", *STATE], dtype=object)
        yield pd.concat([batch[["request_id", "seq", "requested_at", "kind"]].reset_index(drop=True), judged], axis=1)


def _orders_asked_for(requests: DataFrame, orders: DataFrame) -> DataFrame:
    """The orders whose id or number a request gives, found in one pass over the table."""
    ids = measured(requests.select(F.expr("try_cast(order_ref AS BIGINT)").alias("_id")).where("_id is not null").distinct())
    numbers = measured(requests.select(F.col("order_ref").alias("_number")).where("_number is not null").distinct())
    return (orders.select("id", "order_number", "user_id", *STATE)
            .join(ids, F.col("id") == F.col("_id"), "left").join(numbers, F.col("order_number") == F.col("_number"), "left")
            .where("_id is not null or _number is not null").drop("_id", "_number").checkpoint())


def replay_log(orders: DataFrame, items: DataFrame, requests: DataFrame) -> DataFrame:
    """Every distinct request with its outcome and the order's state after it."""
    checkpoint_dir(orders.sparkSession)
    requests = once_per(requests, "request_id").checkpoint()
    known = _orders_asked_for(requests, orders)
    resolved = resolve_order_refs(requests, known).checkpoint()
    lost = resolved.where(F.col("ref_problem").isNotNull()).select(
        "request_id", "seq", "requested_at", "kind", F.lit(None).cast("bigint").alias("order_id"),
        F.col("ref_problem").alias("outcome"))
    asked = resolved.where(F.col("ref_problem").isNull()).select(
        "request_id", "seq", "requested_at", "kind", "field", "actor_role", "actor_user_id", "order_id",
        F.col("status").alias("request_status"), F.col("discount_amount").alias("request_amount"),
        F.col("discount_reason").alias("request_reason"))
    undone = measured(asked.where(F.col("kind") == "remove_discount").select("order_id").distinct())
    sums = line_totals(items.join(undone, "order_id", "left_semi")).select("order_id", "line_sum")
    before = known.select(F.col("id").alias("order_id"), F.col("user_id").alias("owner"), *STATE)
    judged = (asked.join(before, "order_id").join(sums, "order_id", "left")
              .withColumn("line_sum", F.coalesce("line_sum", F.lit(0).cast("decimal(28,2)")))
              .withColumn("problem", _fixed_problem()).drop("owner", "actor_role", "actor_user_id"))
    # By hash: a plain repartition is left out where a join promises it, and lost once that join turns into a broadcast.
    walked = (judged.repartition(F.xxhash64("order_id")).sortWithinPartitions("order_id", "seq", "request_id")
              .mapInPandas(_walk, LOG_SCHEMA))
    return walked.unionByName(lost, allowMissingColumns=True)


def report(log: DataFrame) -> DataFrame:
    return log.select("request_id", "order_id", "outcome", "payment_status", "pickup_status", "total_amount", "discount_amount")


def replay_order_requests(orders: DataFrame, items: DataFrame, variants: DataFrame, requests: DataFrame) -> ChangeResult:
    """The log, and orders, lines and variants as the last request left them.

    Every cancellation and deletion returns the order's units to stock, so an
    order that is cancelled, reopened and deleted returns them twice.
    """
    checkpoint_dir(orders.sparkSession)
    log = replay_log(orders, items, requests).checkpoint()
    applied = log.where(F.col("outcome") == APPLIED)
    last = measured(applied.groupBy("order_id").agg(
        F.max_by(F.struct("kind", "requested_at", *STATE), F.struct("seq", "request_id")).alias("after"),
        F.count_if(F.col("kind").isin("cancel", "delete")).alias("returns")))
    gone = last.where(F.col("after.kind") == "delete").select("order_id")
    new = {**{name: F.col(f"after.{name}") for name in STATE}, "updated_at": F.col("after.requested_at")}
    touched = F.col("after").isNotNull()
    left = (orders.join(last, orders["id"] == last["order_id"], "left").where(~touched | (F.col("after.kind") != "delete")).select(
        *[F.when(touched, new[f.name].cast(f.dataType)).otherwise(orders[f.name]).alias(f.name) if f.name in new else orders[f.name]
          for f in orders.schema]))
    units = (items.join(last.where("returns > 0"), "order_id").groupBy(F.col("product_id").alias("id"))
             .agg(F.sum(F.col("quantity") * F.col("returns")).alias("units")))
    tables = {"shop_orders": left,
              "order_items": items.join(gone, "order_id", "left_anti").select(items.columns),
              "product_variants": add_to_column(variants, units, "id", "quantity", "units")}
    rejected = log.where(F.col("outcome") != APPLIED).select("request_id", F.col("outcome").alias("reason"))
    return ChangeResult(report(log), tables, rejected)


def run_replay_order_requests(spark: SparkSession, base: str) -> DataFrame:
    t = read_tables(spark, base)
    return report(replay_log(t.shop_orders, t.order_items, t.order_requests))
