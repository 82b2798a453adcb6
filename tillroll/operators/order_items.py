"""Per-order view of order lines, built once and shared by order reports.

Lines are joined to the catalogue (line ``product_id`` holds a variant
id) and then aggregated per order, so every order report joins orders to
one row per order instead of fanning out over lines.  The best-selling
variant sits on a large share of all lines; its lines are split across
tasks by adaptive skew handling on the left outer join, and the
aggregate per order never groups by variant.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ITEM_FIELDS = ("product_id", "quantity", "price_at_time", "product_name", "variant_name", "image_url")


def variant_names(variants: DataFrame, products: DataFrame) -> DataFrame:
    """variant id -> product_name, variant_name, image_url (one row per variant)."""
    p = products.select(F.col("id").alias("p_id"), "product_name")
    v = variants.select(F.col("id").alias("v_id"), "product_ref", "variant_name", "image_url")
    return v.join(p, v["product_ref"] == p["p_id"], "left").select("v_id", "product_name", "variant_name",
                                                                      "image_url")


def named_lines(items: DataFrame, variants: DataFrame, products: DataFrame) -> DataFrame:
    """Order lines with product and variant names (null when the variant or
    product is gone)."""
    names = variant_names(variants, products)
    return items.join(names, items["product_id"] == names["v_id"], "left").drop("v_id")


def order_item_summary(items: DataFrame, variants: DataFrame, products: DataFrame) -> DataFrame:
    """One row per order that has lines.

    Columns: order_id, items (array of line structs ordered by line id),
    original_amount decimal(28,2) = sum of quantity x price_at_time,
    purchased_product = non-empty product names joined by ', ', line_count.

    The join leaves lines sorted by variant.  They are dealt out to their
    orders in that sequence, so that a variant's names follow each other and
    compress well; aggregating before the shuffle would sort them by order.
    """
    lines = named_lines(items, variants, products).repartition("order_id")
    per_order = lines.groupBy("order_id").agg(
        F.sort_array(F.collect_list(F.struct("id", F.struct(*ITEM_FIELDS).alias("item"))))["item"].alias("items"),
        F.sum(F.col("quantity") * F.col("price_at_time")).cast("decimal(28,2)").alias("original_amount"),
        F.count(F.lit(1)).alias("line_count"))
    return per_order.select("order_id", "items", "original_amount", purchased_product("items").alias("purchased_product"), "line_count")


def purchased_product(items: str) -> Column:
    """Non-empty product names of an order's items, joined by ', '."""
    return F.array_join(F.array_remove(F.col(items)["product_name"], ""), ", ")


def line_totals(items: DataFrame) -> DataFrame:
    """order_id -> sum of quantity x price_at_time and line count."""
    return items.groupBy("order_id").agg(
        F.sum(F.col("quantity") * F.col("price_at_time")).cast("decimal(28,2)").alias("line_sum"),
        F.count(F.lit(1)).alias("line_count"),
        F.sum("quantity").alias("units"))
