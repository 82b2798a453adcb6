"""Range planning: which products carry the shop's revenue."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillroll.functions.domain import BEST_SELLER_STATUSES
from tillroll.session import checkpoint_dir
from tillroll.sources.tables import read_tables

A_PERCENT, B_PERCENT = 80, 95


def product_abc_classes(products: DataFrame, variants: DataFrame, items: DataFrame, orders: DataFrame) -> DataFrame:
    """All products by revenue, with the share that they and those before them carry, classed A, B or C.

    Products are range-partitioned by revenue and ranked inside each range;
    only the totals of the ranges are summed up in one place.
    """
    checkpoint_dir(products.sparkSession)
    done = orders.where(F.col("payment_status").isin(*BEST_SELLER_STATUSES)).select(F.col("id").alias("order_id"))
    sold = (items.join(done, "order_id", "left_semi").groupBy(F.col("product_id").alias("variant"))
            .agg(F.sum(F.col("price_at_time") * F.col("quantity")).alias("amount")))
    per_product = (variants.join(sold, variants["id"] == sold["variant"]).groupBy("product_ref").agg(F.sum("amount").alias("amount")))
    best_first = [F.desc("revenue"), F.asc("product_id")]
    ranged = (products.select(F.col("id").alias("product_id")).join(per_product, F.col("product_id") == F.col("product_ref"), "left")
              .select("product_id", F.coalesce("amount", F.lit(0)).cast("decimal(30,2)").alias("revenue"))
              .repartitionByRange(*best_first).withColumn("range", F.spark_partition_id()).checkpoint())
    earlier = Window.orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    totals = ranged.groupBy("range").agg(F.count(F.lit(1)).alias("n"), F.sum("revenue").alias("sum"))
    starts = totals.select("range", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("rows_before"),
                           F.coalesce(F.sum("sum").over(earlier), F.lit(0)).alias("revenue_before"),
                           F.sum("sum").over(Window.partitionBy()).alias("total"))
    inside = Window.partitionBy("range").orderBy(*best_first)
    placed = ranged.join(starts, "range").select(
        "product_id", (F.col("rows_before") + F.row_number().over(inside)).alias("rank"), "revenue",
        (F.col("revenue_before") + F.sum("revenue").over(inside)).alias("so_far"), "total")
    before = F.col("so_far") - F.col("revenue")
    leading = lambda percent: (F.col("revenue") > 0) & (100 * before < percent * F.col("total"))
    return placed.select(
        "product_id", "rank", F.col("revenue").cast("decimal(38,2)").alias("revenue"),
        F.when(F.col("total") > 0, F.col("so_far").cast("double") / F.col("total").cast("double")).alias("cumulative_share"),
        F.when(leading(A_PERCENT), "A").when(leading(B_PERCENT), "B").otherwise("C").alias("class"))


def run_product_abc_classes(spark: SparkSession, base: str) -> DataFrame:
    t = read_tables(spark, base)
    return product_abc_classes(t.products, t.product_variants, t.order_items, t.shop_orders)


PRODUCT_ABC_CLASSES_SQL = """
WITH sold AS (SELECT v.product_ref, sum(i.price_at_time * i.quantity) AS amount
              FROM order_items i JOIN product_variants v ON v.id = i.product_id
              WHERE i.order_id IN (SELECT id FROM shop_orders WHERE payment_status IN ('Paid', 'Claimed', 'Completed')) GROUP BY 1),
r AS (SELECT p.id AS product_id, coalesce(amount, 0)::DECIMAL(38,2) AS revenue FROM products p LEFT JOIN sold ON product_ref = p.id),
s AS (SELECT *, row_number() OVER w AS rank, sum(revenue) OVER (w ROWS UNBOUNDED PRECEDING) AS so_far, sum(revenue) OVER () AS total
      FROM r WINDOW w AS (ORDER BY revenue DESC, product_id))
SELECT product_id, rank, revenue, CASE WHEN total > 0 THEN so_far::DOUBLE / total::DOUBLE END AS cumulative_share,
       CASE WHEN revenue > 0 AND (so_far - revenue)::DOUBLE < 0.80 * total::DOUBLE THEN 'A'
            WHEN revenue > 0 AND (so_far - revenue)::DOUBLE < 0.95 * total::DOUBLE THEN 'B' ELSE 'C' END AS class
FROM s
"""
