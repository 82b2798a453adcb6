"""Dashboard figures over the full order history, with sketches where an
exact answer would need every value in one place.

Distinct buyers use HyperLogLog++ (``approx_count_distinct``), order
value percentiles a Greenwald-Khanna summary (``percentile_approx``);
both merge partial sketches across tasks, so no month's values are
gathered in one task.  Heavy-hitter variants are found from exact
per-variant sums, which combine map-side and are as cheap as a sketch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.functions.domain import BEST_SELLER_STATUSES, MONTH_CLOSE_STATUSES
from tillroll.sources.tables import read_tables

# Relative standard deviation of the distinct-count sketch: 1% gives
# estimates well inside a 5% error bound.
DISTINCT_RSD = 0.01
# Percentile accuracy: rank error at most n / accuracy.
PERCENTILE_ACCURACY = 10000


def _month_cols():
    return [F.year("created_at").alias("year"), F.month("created_at").alias("month")]


def approx_distinct_buyers_monthly(orders: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Orders and estimated distinct registered buyers per month."""
    return (orders.groupBy(*_month_cols())
            .agg(F.count(F.lit(1)).alias("orders"),
                 F.approx_count_distinct("user_id", rsd).cast("double").alias("buyers"))
            .orderBy("year", "month"))


def approx_order_value_quantiles(orders: DataFrame, accuracy: int = PERCENTILE_ACCURACY) -> DataFrame:
    """Orders and approximate median, 90th and 99th percentile of order value per month."""
    q = F.percentile_approx(F.col("total_amount").cast("double"), [0.5, 0.9, 0.99], accuracy)
    return (orders.groupBy(*_month_cols())
            .agg(F.count(F.lit(1)).alias("orders"), q.alias("q"))
            .select("year", "month", "orders", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"),
                    F.col("q")[2].alias("p99"))
            .orderBy("year", "month"))


def approx_top_variants(items: DataFrame, orders: DataFrame, share: float = 0.01) -> DataFrame:
    """Variants holding at least ``share`` of all units sold on completed orders.

    Units per variant are summed with map-side combine; the grand total is
    a one-row aggregate of those sums, joined back on a constant key.
    """
    done = orders.where(F.col("payment_status").isin(*BEST_SELLER_STATUSES)).select(F.col("id").alias("oid"))
    lines = items.join(done, items["order_id"] == done["oid"], "left_semi")
    per_variant = lines.groupBy("product_id").agg(F.sum("quantity").alias("est_units"))
    total = per_variant.agg(F.sum("est_units").alias("n")).withColumn("one", F.lit(1))
    return (per_variant.withColumn("one", F.lit(1)).join(F.broadcast(total), "one")
            .where(F.col("est_units") >= F.col("n") * F.lit(share))
            .select("product_id", F.col("est_units").cast("bigint").alias("est_units")))


def revenue_by_payment_method(orders: DataFrame) -> DataFrame:
    """Booked revenue and orders per month and payment method, whatever the method's case."""
    return (orders.where(F.col("payment_status").isin(*MONTH_CLOSE_STATUSES))
            .groupBy(*_month_cols(), F.lower("payment_method").alias("payment_method"))
            .agg(F.sum("total_amount").cast("decimal(28,2)").alias("revenue"), F.count(F.lit(1)).alias("orders")))


def run_revenue_by_payment_method(spark: SparkSession, base: str) -> DataFrame:
    return revenue_by_payment_method(read_tables(spark, base).shop_orders)


def run_approx_distinct_buyers_monthly(spark: SparkSession, base: str) -> DataFrame:
    return approx_distinct_buyers_monthly(read_tables(spark, base).shop_orders)


def run_approx_order_value_quantiles(spark: SparkSession, base: str) -> DataFrame:
    return approx_order_value_quantiles(read_tables(spark, base).shop_orders)


def run_approx_top_variants(spark: SparkSession, base: str) -> DataFrame:
    t = read_tables(spark, base)
    return approx_top_variants(t.order_items, t.shop_orders)


REVENUE_BY_PAYMENT_METHOD_SQL = """
SELECT year(created_at)::INT AS year, month(created_at)::INT AS month, lower(payment_method) AS payment_method,
       sum(total_amount)::DECIMAL(28,2) AS revenue, count(*) AS orders
FROM shop_orders WHERE payment_status IN ('Paid', 'Paid (Discounted)') GROUP BY 1, 2, 3
"""
