"""Data checks: broken references and totals across orders, lines and sales.

Each check is an anti join or a comparison against per-order line sums;
the issues of all checks form one quarantine table keyed by
(entity, id, issue).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.operators.order_items import line_totals
from tillroll.sources.tables import read_tables


def _issue(df: DataFrame, entity: str, id_col: str, issue: str) -> DataFrame:
    return df.select(F.lit(entity).alias("entity"), F.col(id_col).alias("id"), F.lit(issue).alias("issue"))


def order_integrity_issues(orders: DataFrame, items: DataFrame, variants: DataFrame, users: DataFrame,
                           sales: DataFrame) -> DataFrame:
    """Issues found, one row per (entity, id, issue)."""
    order_ids = orders.select(F.col("id").alias("oid"))
    lines_no_order = items.join(order_ids, items["order_id"] == order_ids["oid"], "left_anti")
    variant_ids = variants.select(F.col("id").alias("vid"))
    lines_no_variant = items.join(variant_ids, items["product_id"] == variant_ids["vid"], "left_anti")
    sums = line_totals(items)
    with_sums = orders.join(sums, orders["id"] == sums["order_id"], "left")
    no_lines = with_sums.where(F.col("order_id").isNull())
    expected = F.coalesce(F.col("line_sum"), F.lit(0)) - F.coalesce(F.col("discount_amount"), F.lit(0))
    mismatch = with_sums.where(F.col("total_amount") != expected)
    user_ids = users.select(F.col("id").alias("uid"))
    unknown_user = (orders.where(F.col("user_id").isNotNull())
                    .join(user_ids, orders["user_id"] == user_ids["uid"], "left_anti"))
    sales_no_order = sales.join(order_ids, sales["order_id"] == order_ids["oid"], "left_anti")
    parts = [
        _issue(lines_no_order, "order_items", "id", "line_without_order"),
        _issue(lines_no_variant, "order_items", "id", "line_unknown_variant"),
        _issue(no_lines, "shop_orders", "id", "order_without_lines"),
        _issue(unknown_user, "shop_orders", "id", "order_unknown_user"),
        _issue(mismatch, "shop_orders", "id", "total_mismatch"),
        _issue(sales_no_order, "sales_records", "id", "sale_without_order"),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def run_order_integrity_issues(spark: SparkSession, base: str) -> DataFrame:
    t = read_tables(spark, base)
    return order_integrity_issues(t.shop_orders, t.order_items, t.product_variants, t.shop_users,
                                  t.sales_records)


ORDER_INTEGRITY_ISSUES_SQL = """
WITH sums AS (SELECT order_id, sum(quantity * price_at_time) AS s FROM order_items GROUP BY 1)
SELECT 'order_items' AS entity, id, 'line_without_order' AS issue FROM order_items
  WHERE order_id NOT IN (SELECT id FROM shop_orders)
UNION ALL SELECT 'order_items', id, 'line_unknown_variant' FROM order_items
  WHERE product_id NOT IN (SELECT id FROM product_variants)
UNION ALL SELECT 'shop_orders', id, 'order_without_lines' FROM shop_orders
  WHERE id NOT IN (SELECT order_id FROM order_items)
UNION ALL SELECT 'shop_orders', id, 'order_unknown_user' FROM shop_orders
  WHERE user_id IS NOT NULL AND user_id NOT IN (SELECT id FROM shop_users)
UNION ALL SELECT 'shop_orders', o.id, 'total_mismatch' FROM shop_orders o LEFT JOIN sums ON sums.order_id = o.id
  WHERE o.total_amount <> coalesce(sums.s, 0) - coalesce(o.discount_amount, 0)
UNION ALL SELECT 'sales_records', id, 'sale_without_order' FROM sales_records
  WHERE order_id NOT IN (SELECT id FROM shop_orders)
"""
