"""Order change batches: status changes, cancellations, deletions and
discounts, each judged set-wise against the tables as given.

Requests reference orders by id or by order number
(``operators.refs``); every batch reports its rejects with a reason and
returns the new table snapshots, so a job can write them as new versions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.functions.domain import (ADMIN_ROLE, DISCOUNT_ROLES, FINAL_STATUSES, ORDER_DELETE_ROLES,
                                       VALID_ORDER_STATUSES)
from tillroll.operators.changes import ChangeResult, add_to_column, replace_rows
from tillroll.operators.dedupe import once_per
from tillroll.operators.order_items import line_totals
from tillroll.operators.refs import resolve_order_refs
from tillroll.sources.tables import read_tables

PICKUP_FIELD = "pickupStatus"


def _requests(requests: DataFrame, kind: str, orders: DataFrame) -> DataFrame:
    return resolve_order_refs(once_per(requests.where(F.col("kind") == kind), "request_id"), orders)


def _rejected(judged: DataFrame) -> DataFrame:
    return judged.where(F.col("problem").isNotNull()).select("request_id", F.col("problem").alias("reason"))


def order_status_changes(orders: DataFrame, requests: DataFrame) -> ChangeResult:
    """Apply valid payment and pickup status changes; per order and column
    the valid request with the highest seq wins."""
    reqs = _requests(requests, "status", orders)
    judged = reqs.withColumn("problem", _ref_then(
        (~F.coalesce(F.col("status").isin(*VALID_ORDER_STATUSES), F.lit(False)), "invalid status")))
    valid = judged.where(F.col("problem").isNull()).withColumn(
        "target", F.when(F.col("field") == PICKUP_FIELD, F.lit("pickup")).otherwise(F.lit("payment")))
    winners = valid.groupBy("order_id", "target").agg(
        F.max_by(F.struct("status", "requested_at", "seq"), F.col("seq")).alias("w"))
    per_order = winners.groupBy("order_id").agg(
        F.max(F.when(F.col("target") == "payment", F.col("w.status"))).alias("new_payment"),
        F.max(F.when(F.col("target") == "pickup", F.col("w.status"))).alias("new_pickup"),
        F.max_by(F.col("w.requested_at"), F.col("w.seq")).alias("new_updated_at"))
    joined = orders.join(per_order, orders["id"] == per_order["order_id"], "inner")
    changed = joined.select(
        *[F.coalesce("new_payment", "payment_status").alias(c) if c == "payment_status"
          else F.coalesce("new_pickup", "pickup_status").alias(c) if c == "pickup_status"
          else F.col("new_updated_at").alias(c) if c == "updated_at"
          else F.col(c) for c in orders.columns])
    result = changed.select("id", "payment_status", "pickup_status", "updated_at")
    return ChangeResult(result, {"shop_orders": replace_rows(orders, changed, "id")}, _rejected(judged))


def _with_order(reqs: DataFrame, orders: DataFrame) -> DataFrame:
    o = orders.select(F.col("id").alias("o_id"), F.col("user_id").alias("o_user"), "payment_status",
                      "order_number", F.col("total_amount").alias("o_total"),
                      F.col("discount_amount").alias("o_discount"))
    return reqs.join(o, reqs["order_id"] == o["o_id"], "left")


def _ref_then(*checks):
    """Reference problems first, then the given checks."""
    expr = F.when(F.col("ref_problem").isNotNull(), F.col("ref_problem"))
    for failed, reason in checks:
        expr = expr.when(failed, F.lit(reason))
    return expr


def _restock(variants: DataFrame, items: DataFrame, orders_hit: DataFrame) -> DataFrame:
    """Variants with the quantities of the given orders' lines returned.

    Lines are summed per variant (map-side) before the variants join, so
    a best-selling variant adds one row, not one per line.
    """
    lines = items.join(orders_hit, items["order_id"] == orders_hit["hit_id"], "left_semi")
    back = lines.groupBy(F.col("product_id").alias("id")).agg(F.sum("quantity").alias("units"))
    return add_to_column(variants, back, "id", "quantity", "units")


def cancel_orders(orders: DataFrame, items: DataFrame, variants: DataFrame, requests: DataFrame) -> ChangeResult:
    """Cancel orders for their owner or an admin, unless final; return stock."""
    reqs = _with_order(_requests(requests, "cancel", orders), orders)
    allowed = (F.col("actor_role") == ADMIN_ROLE) | (
        F.col("o_user").isNotNull() & (F.col("actor_user_id") == F.col("o_user")))
    judged = reqs.withColumn("problem", _ref_then(
        (~F.coalesce(allowed, F.lit(False)), "not allowed"),
        (F.coalesce(F.col("payment_status").isin(*FINAL_STATUSES), F.lit(False)), "already final")))
    accepted = (judged.where(F.col("problem").isNull()).groupBy(F.col("order_id").alias("hit_id"))
                .agg(F.max("requested_at").alias("at")))
    units = (items.join(accepted, items["order_id"] == accepted["hit_id"], "left_semi")
             .groupBy("order_id").agg(F.sum("quantity").alias("units")))
    result = (accepted.join(units, accepted["hit_id"] == units["order_id"], "left")
              .select(F.col("hit_id").alias("order_id"), F.lit("Cancelled").alias("payment_status"),
                      F.lit("Cancelled").alias("pickup_status"),
                      F.coalesce("units", F.lit(0)).cast("bigint").alias("restocked_units")))
    changed = (orders.join(accepted, orders["id"] == accepted["hit_id"], "inner")
               .withColumn("payment_status", F.lit("Cancelled")).withColumn("pickup_status", F.lit("Cancelled"))
               .withColumn("updated_at", F.col("at")).select(*orders.columns))
    tables = {"shop_orders": replace_rows(orders, changed, "id"),
              "product_variants": _restock(variants, items, accepted)}
    return ChangeResult(result, tables, _rejected(judged))


def delete_orders(orders: DataFrame, items: DataFrame, variants: DataFrame, requests: DataFrame) -> ChangeResult:
    """Delete orders and their lines for privileged staff; return stock."""
    reqs = _with_order(_requests(requests, "delete", orders), orders)
    judged = reqs.withColumn("problem", _ref_then(
        (~F.coalesce(F.col("actor_role").isin(*ORDER_DELETE_ROLES), F.lit(False)), "not allowed")))
    hit = judged.where(F.col("problem").isNull()).select(F.col("order_id").alias("hit_id")).distinct()
    totals = line_totals(items.join(hit, items["order_id"] == hit["hit_id"], "left_semi"))
    o = orders.select(F.col("id").alias("o_id"), "order_number")
    result = (hit.join(o, hit["hit_id"] == o["o_id"], "inner")
              .join(totals, F.col("hit_id") == totals["order_id"], "left")
              .select(F.col("hit_id").alias("order_id"), "order_number",
                      F.coalesce("line_count", F.lit(0)).cast("bigint").alias("line_count"),
                      F.coalesce("units", F.lit(0)).cast("bigint").alias("restocked_units")))
    tables = {
        "shop_orders": orders.join(hit, orders["id"] == hit["hit_id"], "left_anti"),
        "order_items": items.join(hit, items["order_id"] == hit["hit_id"], "left_anti"),
        "product_variants": _restock(variants, items, hit),
    }
    return ChangeResult(result, tables, _rejected(judged))


def apply_discounts(orders: DataFrame, requests: DataFrame) -> ChangeResult:
    """Apply the latest discount request per order (of equal seq, that with the higher id) when allowed and valid."""
    reqs = _requests(requests, "discount", orders)
    found = reqs.where(F.col("ref_problem").isNull())
    latest = found.groupBy("order_id").agg(F.max(F.struct("seq", "request_id")).alias("top"))
    ranked = (reqs.join(latest, "order_id", "left")
              .withColumn("superseded", F.col("top").isNotNull() & (F.struct("seq", "request_id") < F.col("top"))))
    judged = _with_order(ranked.drop("top"), orders).withColumn("problem", _ref_then(
        (F.col("superseded"), "superseded"),
        (~F.coalesce(F.col("actor_role").isin(*DISCOUNT_ROLES), F.lit(False)), "not allowed"),
        (F.col("discount_amount").isNull() | (F.col("discount_amount") <= 0), "invalid amount"),
        (F.col("discount_amount") >= F.col("o_total"), "too large")))
    ok = judged.where(F.col("problem").isNull()).select(
        F.col("order_id").alias("hit_id"), F.col("discount_amount").alias("amount"),
        F.col("discount_reason").alias("reason"), F.col("requested_at").alias("at"))
    joined = orders.join(ok, orders["id"] == ok["hit_id"], "inner")
    changed = joined.select(*[
        (F.col("total_amount") - F.col("amount")).cast("decimal(18,2)").alias(c) if c == "total_amount"
        else F.col("amount").alias(c) if c == "discount_amount"
        else F.col("reason").alias(c) if c == "discount_reason"
        else F.col("at").alias(c) if c == "updated_at"
        else F.col(c) for c in orders.columns])
    result = changed.select("id", "total_amount", "discount_amount", "discount_reason", "updated_at")
    return ChangeResult(result, {"shop_orders": replace_rows(orders, changed, "id")}, _rejected(judged))


def remove_discounts(orders: DataFrame, items: DataFrame, requests: DataFrame) -> ChangeResult:
    """Rebuild totals from lines and reset discounts on request."""
    reqs = _with_order(_requests(requests, "remove_discount", orders), orders)
    judged = reqs.withColumn("problem", _ref_then(
        (~F.coalesce(F.col("actor_role").isin(*DISCOUNT_ROLES), F.lit(False)), "not allowed"),
        (F.col("o_discount").isNull() | (F.col("o_discount") == 0), "no discount")))
    ok = (judged.where(F.col("problem").isNull()).groupBy(F.col("order_id").alias("hit_id"))
          .agg(F.max("requested_at").alias("at")))
    totals = line_totals(items.join(ok, items["order_id"] == ok["hit_id"], "left_semi"))
    rebuilt = ok.join(totals, ok["hit_id"] == totals["order_id"], "left").select(
        "hit_id", "at", F.coalesce("line_sum", F.lit(0)).cast("decimal(28,2)").alias("new_total"))
    joined = orders.join(rebuilt, orders["id"] == rebuilt["hit_id"], "inner")
    result = joined.select("id", F.col("new_total").alias("total_amount"),
                           F.lit(0).cast("decimal(10,2)").alias("discount_amount"),
                           F.lit(None).cast("string").alias("discount_reason"), F.col("at").alias("updated_at"))
    changed = joined.select(*[
        F.col("new_total").cast("decimal(18,2)").alias(c) if c == "total_amount"
        else F.lit(0).cast("decimal(10,2)").alias(c) if c == "discount_amount"
        else F.lit(None).cast("string").alias(c) if c == "discount_reason"
        else F.col("at").alias(c) if c == "updated_at"
        else F.col(c) for c in orders.columns])
    return ChangeResult(result, {"shop_orders": replace_rows(orders, changed, "id")}, _rejected(judged))


# ---------------------------------------------------------------- runners

def run_order_status_changes(spark: SparkSession, base: str) -> DataFrame:
    t = read_tables(spark, base)
    return order_status_changes(t.shop_orders, t.order_requests).result


def run_cancel_orders(spark: SparkSession, base: str) -> DataFrame:
    t = read_tables(spark, base)
    return cancel_orders(t.shop_orders, t.order_items, t.product_variants, t.order_requests).result


def run_delete_orders(spark: SparkSession, base: str) -> DataFrame:
    t = read_tables(spark, base)
    return delete_orders(t.shop_orders, t.order_items, t.product_variants, t.order_requests).result


def run_apply_discounts(spark: SparkSession, base: str) -> DataFrame:
    t = read_tables(spark, base)
    return apply_discounts(t.shop_orders, t.order_requests).result


def run_remove_discounts(spark: SparkSession, base: str) -> DataFrame:
    t = read_tables(spark, base)
    return remove_discounts(t.shop_orders, t.order_items, t.order_requests).result


# ------------------------------------------ expected results in SQL (DuckDB)

_RESOLVED_CTE = """
req AS (SELECT DISTINCT ON (request_id) * FROM order_requests WHERE kind = '{kind}'),
nums AS (SELECT order_number, count(*) AS n, min(id) AS nid FROM shop_orders GROUP BY 1),
res AS (
  SELECT r.*,
         CASE WHEN regexp_full_match(r.order_ref, '[0-9]+') THEN o.id ELSE CASE WHEN nm.n = 1 THEN nm.nid END END
           AS order_id,
         CASE WHEN regexp_full_match(r.order_ref, '[0-9]+') THEN CASE WHEN o.id IS NULL THEN 'not found' END
              ELSE CASE WHEN nm.n IS NULL THEN 'not found' WHEN nm.n > 1 THEN 'ambiguous' END END AS ref_problem
  FROM req r
  LEFT JOIN shop_orders o ON regexp_full_match(r.order_ref, '[0-9]+') AND o.id = TRY_CAST(r.order_ref AS BIGINT)
  LEFT JOIN nums nm ON NOT regexp_full_match(r.order_ref, '[0-9]+') AND nm.order_number = r.order_ref)"""

ORDER_STATUS_CHANGES_SQL = "WITH " + _RESOLVED_CTE.format(kind="status") + """,
ok AS (SELECT *, CASE WHEN field = 'pickupStatus' THEN 'pickup' ELSE 'payment' END AS target FROM res
       WHERE ref_problem IS NULL AND status IN ('Paid', 'Processing', 'Cancelled', 'Preparing', 'On Delivery',
             'Claimed', 'Refunded', 'Paid (Discounted)', 'Discounted')),
w AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY order_id, target ORDER BY seq DESC) rn FROM ok)
      WHERE rn = 1),
per AS (SELECT order_id, max(status) FILTER (WHERE target = 'payment') AS np,
               max(status) FILTER (WHERE target = 'pickup') AS nk, arg_max(requested_at, seq) AS at
        FROM w GROUP BY order_id)
SELECT o.id, coalesce(per.np, o.payment_status) AS payment_status, coalesce(per.nk, o.pickup_status) AS pickup_status,
       per.at AS updated_at
FROM shop_orders o JOIN per ON per.order_id = o.id
"""

CANCEL_ORDERS_SQL = "WITH " + _RESOLVED_CTE.format(kind="cancel") + """,
ok AS (SELECT DISTINCT res.order_id FROM res LEFT JOIN shop_orders o ON o.id = res.order_id
       WHERE res.ref_problem IS NULL
         AND (res.actor_role = 'admin' OR (o.user_id IS NOT NULL AND res.actor_user_id = o.user_id))
         AND NOT coalesce(o.payment_status IN ('Cancelled', 'Claimed'), false))
SELECT ok.order_id, 'Cancelled' AS payment_status, 'Cancelled' AS pickup_status,
       coalesce((SELECT sum(quantity) FROM order_items i WHERE i.order_id = ok.order_id), 0)::BIGINT
         AS restocked_units
FROM ok
"""

DELETE_ORDERS_SQL = "WITH " + _RESOLVED_CTE.format(kind="delete") + """,
ok AS (SELECT DISTINCT order_id FROM res
       WHERE ref_problem IS NULL AND actor_role IN ('admin', 'SUPER_ADMIN', 'accountant'))
SELECT ok.order_id, o.order_number,
       (SELECT count(*) FROM order_items i WHERE i.order_id = ok.order_id)::BIGINT AS line_count,
       coalesce((SELECT sum(quantity) FROM order_items i WHERE i.order_id = ok.order_id), 0)::BIGINT
         AS restocked_units
FROM ok JOIN shop_orders o ON o.id = ok.order_id
"""

APPLY_DISCOUNTS_SQL = "WITH " + _RESOLVED_CTE.format(kind="discount") + """,
top AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY seq DESC) rn FROM res
                       WHERE ref_problem IS NULL) WHERE rn = 1)
SELECT o.id, (o.total_amount - t.discount_amount)::DECIMAL(18,2) AS total_amount, t.discount_amount,
       t.discount_reason, t.requested_at AS updated_at
FROM top t JOIN shop_orders o ON o.id = t.order_id
WHERE t.actor_role IN ('admin', 'SUPER_ADMIN', 'warehouse') AND t.discount_amount > 0
  AND t.discount_amount < o.total_amount
"""

REMOVE_DISCOUNTS_SQL = "WITH " + _RESOLVED_CTE.format(kind="remove_discount") + """,
ok AS (SELECT res.order_id, max(res.requested_at) AS at FROM res JOIN shop_orders o ON o.id = res.order_id
       WHERE res.ref_problem IS NULL AND res.actor_role IN ('admin', 'SUPER_ADMIN', 'warehouse')
         AND o.discount_amount IS NOT NULL AND o.discount_amount <> 0
       GROUP BY res.order_id)
SELECT ok.order_id AS id,
       coalesce((SELECT sum(price_at_time * quantity) FROM order_items i WHERE i.order_id = ok.order_id), 0)
         ::DECIMAL(28,2) AS total_amount,
       0::DECIMAL(10,2) AS discount_amount, NULL::VARCHAR AS discount_reason, ok.at AS updated_at
FROM ok
"""
