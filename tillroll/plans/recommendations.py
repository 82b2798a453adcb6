"""Recommendations: products bought together."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillroll.functions.domain import BEST_SELLER_STATUSES
from tillroll.session import checkpoint_dir
from tillroll.sources.tables import read_tables


# Orders with more products than this are paired block by block.
BLOCK_PRODUCTS = 500
# Baskets and pairs are dealt to so many tasks that each holds about this number of them.
TASK_ROWS = 250_000


def product_pairs(baskets: DataFrame, block_products: int = BLOCK_PRODUCTS) -> DataFrame:
    """Pairs a < b of products (columns order_id, product) that share an order, one row per order.

    The products of a large order are dealt to blocks, and every two blocks
    meet under a key of their own, so such an order spreads over many tasks.
    """
    blocks = F.ceil(F.count(F.lit(1)).over(Window.partitionBy("order_id")) / block_products).cast("int")
    sized = baskets.withColumn("blocks", blocks)
    small, large = sized.where("blocks = 1"), sized.where("blocks > 1")
    within = (small.select("order_id", F.col("product").alias("a"))
              .join(small.select("order_id", F.col("product").alias("b")), "order_id"))
    own, every = F.pmod(F.hash("product"), "blocks"), F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    across = (large.select("order_id", F.col("product").alias("a"), own.alias("block_a"), every.alias("block_b"))
              .join(large.select("order_id", F.col("product").alias("b"), every.alias("block_a"), own.alias("block_b")),
                    ["order_id", "block_a", "block_b"]))
    return within.select("a", "b").unionByName(across.select("a", "b")).where("a < b")


def also_bought(items: DataFrame, orders: DataFrame, variants: DataFrame, k: int = 5) -> DataFrame:
    """For every product the ``k`` others that share the most completed orders with it.

    Each pair is counted once, smaller id first, and turned round only after
    the count, so the join and its shuffle carry half of the pairs.  The
    number of tasks grows with the pairs, so the memory of one does not.
    """
    checkpoint_dir(items.sparkSession)
    done = orders.where(F.col("payment_status").isin(*BEST_SELLER_STATUSES)).select(F.col("id").alias("order_id"))
    product_of = variants.select(F.col("id").alias("product_id"), "product_ref")
    baskets = (items.join(done, "order_id", "left_semi").join(product_of, "product_id")
               .select("order_id", F.col("product_ref").alias("product")).distinct().checkpoint())
    sizes = baskets.groupBy("order_id").agg(F.count(F.lit(1)).alias("n"))
    rows, pair_rows = sizes.agg(F.coalesce(F.sum("n"), F.lit(0)), F.coalesce(F.sum(F.expr("n * (n - 1) div 2")), F.lit(0))).first()
    by_order = baskets.repartition(1 + rows // TASK_ROWS, "order_id")
    pairs = product_pairs(by_order).repartition(1 + pair_rows // TASK_ROWS, "a", "b").groupBy("a", "b").agg(F.count(F.lit(1)).alias("shared_orders"))
    both = pairs.select(F.explode(F.array(F.struct(F.col("a").alias("product_id"), F.col("b").alias("other_product_id")),
                                          F.struct(F.col("b").alias("product_id"), F.col("a").alias("other_product_id"))))
                        .alias("pair"), "shared_orders").select("pair.*", "shared_orders")
    order = Window.partitionBy("product_id").orderBy(F.col("shared_orders").desc(), "other_product_id")
    best = both.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    bought = baskets.groupBy(F.col("product").alias("product_id")).agg(F.count(F.lit(1)).alias("orders"))
    return best.join(bought, "product_id").select(
        "product_id", "rank", "other_product_id", "shared_orders", (F.col("shared_orders") / F.col("orders")).alias("share"))


def run_also_bought(spark: SparkSession, base: str) -> DataFrame:
    t = read_tables(spark, base)
    return also_bought(t.order_items, t.shop_orders, t.product_variants)


ALSO_BOUGHT_SQL = """
WITH b AS (SELECT DISTINCT i.order_id, v.product_ref AS p
           FROM order_items i JOIN shop_orders o ON o.id = i.order_id JOIN product_variants v ON v.id = i.product_id
           WHERE o.payment_status IN ('Paid', 'Claimed', 'Completed')),
s AS (SELECT x.p AS product_id, y.p AS other_product_id, count(*) AS shared_orders
      FROM b x JOIN b y ON x.order_id = y.order_id AND x.p <> y.p GROUP BY 1, 2),
r AS (SELECT *, row_number() OVER (PARTITION BY product_id ORDER BY shared_orders DESC, other_product_id) AS rank FROM s)
SELECT product_id, rank::INT AS rank, other_product_id, shared_orders,
       shared_orders / (SELECT count(*) FROM b WHERE b.p = r.product_id) AS share
FROM r WHERE rank <= 5
"""
