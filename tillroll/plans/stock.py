"""Stock ledger: what the checkout, cancel and delete jobs do to each variant, day by day."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillroll.functions.columns import day_range_filter
from tillroll.functions.domain import BEST_SELLER_STATUSES
from tillroll.operators.changes import ChangeResult
from tillroll.operators.dedupe import once_per
from tillroll.operators.refs import resolve_order_refs
from tillroll.plans.changes_orders import cancel_orders, delete_orders
from tillroll.plans.checkout import checkout_orders
from tillroll.sources.tables import Tables, read_tables

MOVEMENTS = ("units_sold", "units_cancelled", "units_deleted")


def _returned(outcome: ChangeResult, kind: str, t: Tables) -> DataFrame:
    """Lines of the orders that a job returned, on the day of the first accepted request for each."""
    accepted = (once_per(t.order_requests.where(F.col("kind") == kind), "request_id")
                .join(outcome.rejected.select("request_id"), "request_id", "left_anti"))
    days = (resolve_order_refs(accepted, t.shop_orders).groupBy("order_id")
            .agg(F.min_by(F.to_date("requested_at"), F.struct("seq", "request_id")).alias("day")))
    return (t.order_items.join(outcome.result.select("order_id"), "order_id", "left_semi").join(days, "order_id")
            .select(F.col("product_id").alias("variant_id"), "day", "quantity"))


def stock_movements(t: Tables) -> DataFrame:
    """Units sold, cancelled and deleted per variant and day, and the stock after each day.

    All lines are summed per variant and day before the running sum, which
    therefore sees one row a day, however often a variant is sold.
    """
    booked = checkout_orders(t.product_variants.sparkSession, t.checkout_requests, t.product_variants).tables
    sold = booked["new_order_items"].join(
        booked["new_orders"].select("request_id", F.to_date("created_at").alias("day")), "request_id").select(
        F.col("product_id").alias("variant_id"), "day", "quantity")
    jobs = (t.shop_orders, t.order_items, t.product_variants, t.order_requests)
    lines = dict(zip(MOVEMENTS, (sold, _returned(cancel_orders(*jobs), "cancel", t), _returned(delete_orders(*jobs), "delete", t))))
    columns = lambda own: [(F.col("quantity") if name == own else F.lit(0)).cast("bigint").alias(name) for name in MOVEMENTS]
    sold, cancelled, deleted = (rows.select("variant_id", "day", *columns(name)) for name, rows in lines.items())
    daily = sold.union(cancelled).union(deleted).groupBy("variant_id", "day").agg(*[F.sum(n).alias(n) for n in MOVEMENTS])
    so_far = Window.partitionBy("variant_id").orderBy("day")
    change = F.sum(F.col("units_cancelled") + F.col("units_deleted") - F.col("units_sold")).over(so_far)
    stock = t.product_variants.select(F.col("id").alias("variant_id"), F.col("quantity").alias("stock"))
    return daily.join(stock, "variant_id").select("variant_id", "day", *MOVEMENTS, (F.col("stock") + change).alias("closing_stock"))


def run_stock_movements(spark: SparkSession, base: str) -> DataFrame:
    return stock_movements(read_tables(spark, base))


def stock_cover(variants: DataFrame, items: DataFrame, orders: DataFrame, as_of="2025-12-31", days: int = 90) -> DataFrame:
    """Per variant, units sold in the ``days`` calendar days up to ``as_of`` and how many days its stock will last.

    Without stock that is 0 days; with stock but no sales it is unknown (null).
    """
    first_day = dt.date.fromisoformat(str(as_of)) - dt.timedelta(days=days - 1)
    recent = orders.where(day_range_filter("created_at", first_day, as_of) & F.col("payment_status").isin(*BEST_SELLER_STATUSES))
    sold = (items.join(recent.select(F.col("id").alias("order_id")), "order_id", "left_semi")
            .groupBy(F.col("product_id").alias("variant_id")).agg(F.sum("quantity").alias("units")))
    units = F.coalesce("units", F.lit(0)).cast("bigint")
    days_left = (F.when(F.col("quantity") <= 0, F.lit(0.0))
                 .when(units > 0, F.col("quantity").cast("double") * days / units))
    return variants.join(sold, variants["id"] == sold["variant_id"], "left").select(
        variants["id"].alias("variant_id"), F.col("product_ref").alias("product_id"), "sku", F.col("quantity").alias("stock"),
        units.alias("units_sold"), days_left.alias("days_left"))


def run_stock_cover(spark: SparkSession, base: str) -> DataFrame:
    t = read_tables(spark, base)
    return stock_cover(t.product_variants, t.order_items, t.shop_orders)


STOCK_COVER_SQL = """
WITH s AS (SELECT i.product_id, sum(i.quantity)::BIGINT AS units
           FROM order_items i JOIN shop_orders o ON o.id = i.order_id
           WHERE o.payment_status IN ('Paid', 'Claimed', 'Completed')
             AND CAST(o.created_at AS DATE) BETWEEN DATE '2025-10-03' AND DATE '2025-12-31' GROUP BY 1)
SELECT v.id AS variant_id, v.product_ref AS product_id, v.sku, v.quantity AS stock, coalesce(s.units, 0) AS units_sold,
       CASE WHEN v.quantity <= 0 THEN 0.0 WHEN coalesce(s.units, 0) > 0 THEN v.quantity::DOUBLE * 90 / s.units END AS days_left
FROM product_variants v LEFT JOIN s ON s.product_id = v.id
"""
