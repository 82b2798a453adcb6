"""Cart reports: the rebuilt cart table, cart lines with catalogue data, and carts left behind."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.operators.cart import fold_cart_events
from tillroll.operators.variants import variant_summary
from tillroll.sources.tables import read_tables


def cart_contents(cart: DataFrame, products: DataFrame, variants: DataFrame) -> DataFrame:
    """Cart lines of existing products with name and first-variant price and image."""
    p = products.select(F.col("id").alias("pid"), "product_name")
    first = variant_summary(variants).select("product_ref", "first")
    joined = (cart.join(p, cart["product_id"] == p["pid"], "inner")
              .join(first, F.col("product_id") == first["product_ref"], "left"))
    return joined.select("user_id", "product_id", "quantity", "product_name",
                         F.col("first.store_price").alias("store_price"),
                         F.col("first.image_url").alias("image_url"))


def abandoned_carts(events: DataFrame, orders: DataFrame, users: DataFrame, products: DataFrame,
                    variants: DataFrame) -> DataFrame:
    """Users with a filled cart and no order since they last touched it.

    Lines are priced like ``cart_contents``; those of products that are gone
    or have no variant count with price 0.
    """
    prices = (variant_summary(variants).join(products, F.col("product_ref") == products["id"], "left_semi")
              .select("product_ref", F.col("first.store_price").alias("price")))
    cart = fold_cart_events(events)
    carts = (cart.join(prices, cart["product_id"] == prices["product_ref"], "left").groupBy("user_id")
             .agg(F.count(F.lit(1)).alias("lines"), F.sum("quantity").alias("units"),
                  F.sum(F.col("quantity") * F.coalesce("price", F.lit(0))).cast("decimal(38,2)").alias("cart_value")))
    touched = events.groupBy("user_id").agg(F.max("ts").alias("last_event_at"))
    ordered = (orders.where(F.col("user_id").isNotNull()).groupBy("user_id")
               .agg(F.max("created_at").alias("last_order_at")))
    emails = users.select(F.col("id").alias("user_id"), "email")
    left_behind = F.col("last_order_at").isNull() | (F.col("last_order_at") < F.col("last_event_at"))
    return (carts.join(touched, "user_id").join(ordered, "user_id", "left").where(left_behind)
            .join(emails, "user_id", "left")
            .select("user_id", "email", "last_event_at", "lines", "units", "cart_value"))


def run_abandoned_carts(spark: SparkSession, base: str) -> DataFrame:
    t = read_tables(spark, base)
    return abandoned_carts(t.cart_events, t.shop_orders, t.shop_users, t.products, t.product_variants)


def run_fold_cart_events(spark: SparkSession, base: str) -> DataFrame:
    return fold_cart_events(read_tables(spark, base).cart_events)


def run_cart_contents(spark: SparkSession, base: str) -> DataFrame:
    t = read_tables(spark, base)
    return cart_contents(fold_cart_events(t.cart_events), t.products, t.product_variants)


# Reads the cart lines of ``fold_cart_events`` as a table named cart.
ABANDONED_CARTS_SQL = """
WITH first AS (SELECT product_ref, arg_min(store_price, id) AS price FROM product_variants
               WHERE product_ref IN (SELECT id FROM products) GROUP BY 1),
last_event AS (SELECT user_id, max(ts) AS last_event_at FROM cart_events GROUP BY 1)
SELECT c.user_id, any_value(u.email) AS email, any_value(e.last_event_at) AS last_event_at, count(*) AS lines,
       sum(c.quantity)::BIGINT AS units, sum(c.quantity * coalesce(f.price, 0))::DECIMAL(38,2) AS cart_value
FROM cart c JOIN last_event e ON e.user_id = c.user_id LEFT JOIN first f ON f.product_ref = c.product_id
LEFT JOIN shop_users u ON u.id = c.user_id
WHERE NOT EXISTS (SELECT 1 FROM shop_orders o WHERE o.user_id = c.user_id AND o.created_at >= e.last_event_at)
GROUP BY c.user_id
"""
