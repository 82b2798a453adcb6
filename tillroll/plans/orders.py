"""Order reports: the enriched order list, order detail, a customer's
order history, order tiles, receipts and order data checks.

Lines are first reduced to one row per order
(``operators.order_items.order_item_summary``); orders then join that
summary and the user table, each on its own key.  Guest orders carry no
user id and skip the user join instead of crowding one partition.
"""

from __future__ import annotations


from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillroll.functions.columns import customer_name, day_range_filter, empty_if_null, money_text, parse_contact_json
from tillroll.functions.domain import (CLOSED_STATUSES, GUEST_CUSTOMER, PICKUP_STATUS_DEFAULT_LIST,
                                       PICKUP_STATUS_DEFAULT_USER, TODAY_REVENUE_STATUSES, UNKNOWN_CUSTOMER)
from tillroll.operators.joins import left_join_nullable
from tillroll.operators.keys import key_frame, restrict
from tillroll.operators.order_items import ITEM_FIELDS, named_lines, order_item_summary, purchased_product
from tillroll.operators.refs import orders_matching_refs
from tillroll.sources.tables import read_tables

ENRICHED_COLUMNS = ("id", "order_number", "payment_status", "pickup_status", "address", "contact_number",
                    "notes", "purpose", "customer_name", "order_date", "purchased_product", "total_amount",
                    "original_amount", "discount_amount", "discount_reason", "items", "payment_method",
                    "pickup_method", "company_name")


def _empty_items(with_items: DataFrame):
    return F.array().cast(with_items.schema["items"].dataType)


def orders_enriched(orders: DataFrame, users: DataFrame, items: DataFrame, variants: DataFrame,
                    products: DataFrame) -> DataFrame:
    """The rows of ``enriched_rows``, newest order first.

    Orders are sorted before their report columns are derived: what repeats
    other columns need not be moved, and the derivation runs once, whereas the
    sort reads its input twice.
    """
    joined = _with_account_and_items(orders, users, items, variants, products)
    return _enriched_columns(joined.orderBy(F.col("created_at").desc(), F.col("id")))


def enriched_rows(orders: DataFrame, users: DataFrame, items: DataFrame, variants: DataFrame,
                  products: DataFrame) -> DataFrame:
    """Every order with customer, contact, nested items, product names and
    original and discounted totals.

    Guest orders take name, address and phone from their contact JSON
    (unreadable JSON counts as empty); registered orders from the account.
    """
    return _enriched_columns(_with_account_and_items(orders, users, items, variants, products))


def _with_account_and_items(orders: DataFrame, users: DataFrame, items: DataFrame, variants: DataFrame,
                            products: DataFrame) -> DataFrame:
    summary = order_item_summary(items, variants, products)
    u = users.select(F.col("id").alias("u_id"), "first_name", "last_name",
                     F.col("address").alias("u_address"), F.col("phone").alias("u_phone"))
    with_user = left_join_nullable(orders, u, "user_id", "u_id")
    return with_user.join(summary, with_user["id"] == summary["order_id"], "left")


def _enriched_columns(joined: DataFrame) -> DataFrame:
    guest = parse_contact_json("guest_info")
    is_guest = F.col("guest_info").isNotNull()
    guest_name = F.when(F.coalesce(F.length(guest["name"]), F.lit(0)) > 0, guest["name"]).otherwise(
        F.lit(GUEST_CUSTOMER))
    name = F.when(is_guest, guest_name).otherwise(customer_name("first_name", "last_name", UNKNOWN_CUSTOMER))
    address = F.when(is_guest, empty_if_null(guest["address"])).otherwise(empty_if_null("u_address"))
    contact = F.when(is_guest, empty_if_null(guest["phone"])).otherwise(empty_if_null("u_phone"))
    return joined.select(
        "id", "order_number", "payment_status",
        F.coalesce("pickup_status", F.lit(PICKUP_STATUS_DEFAULT_LIST)).alias("pickup_status"),
        address.alias("address"), contact.alias("contact_number"),
        F.col("purpose").alias("notes"), "purpose", name.alias("customer_name"),
        F.col("created_at").alias("order_date"),
        F.coalesce(purchased_product("items"), F.lit("")).alias("purchased_product"),
        "total_amount",
        F.coalesce("original_amount", F.lit(0).cast("decimal(28,2)")).alias("original_amount"),
        F.coalesce("discount_amount", F.lit(0).cast("decimal(10,2)")).alias("discount_amount"),
        F.coalesce("discount_reason", F.lit("")).alias("discount_reason"),
        F.coalesce("items", _empty_items(joined)).alias("items"),
        "payment_method", "pickup_method",
        F.coalesce("company_name", F.lit("")).alias("company_name"))


def order_detail(orders: DataFrame, users: DataFrame, items: DataFrame, variants: DataFrame,
                 products: DataFrame, refs=None) -> DataFrame:
    """Enriched orders matched by id (digits) or by order number (other text).

    ``refs`` is a list or a one-column frame of references; by default
    every order is returned.
    """
    if refs is None:
        return orders_enriched(orders, users, items, variants, products)
    matched = orders_matching_refs(key_frame(orders.sparkSession, refs, "ref", T.StringType()), orders)
    chosen = orders.join(matched, orders["id"] == matched["order_id"], "left_semi")
    chosen_items = items.join(matched, items["order_id"] == matched["order_id"], "left_semi")
    return orders_enriched(chosen, users, chosen_items, variants, products)


def orders_by_user(orders: DataFrame, users: DataFrame, items: DataFrame, variants: DataFrame,
                   products: DataFrame, user_ids: DataFrame | None = None) -> DataFrame:
    """Registered users' own orders with items and names, newest first."""
    u = restrict(users, "id", user_ids).select(
        F.col("id").alias("u_id"), "first_name", "last_name",
        F.col("address").alias("u_address"), F.col("phone").alias("u_phone"))
    mine = orders.join(u, orders["user_id"] == u["u_id"], "inner")
    summary = order_item_summary(items.join(mine.select(F.col("id").alias("oid")),
                                            items["order_id"] == F.col("oid"), "left_semi"),
                                 variants, products)
    joined = mine.join(summary, mine["id"] == summary["order_id"], "left")
    return joined.select(
        "id", "order_number", "payment_status",
        F.coalesce("pickup_status", F.lit(PICKUP_STATUS_DEFAULT_USER)).alias("pickup_status"),
        empty_if_null("u_address").alias("address"), empty_if_null("u_phone").alias("contact_number"),
        F.col("purpose").alias("notes"), "purpose",
        customer_name("first_name", "last_name", UNKNOWN_CUSTOMER).alias("customer_name"),
        F.col("created_at").alias("order_date"),
        F.coalesce("purchased_product", F.lit("")).alias("purchased_product"),
        "total_amount", F.coalesce("items", _empty_items(summary)).alias("items"),
        "payment_method", "pickup_method",
    ).orderBy(F.col("order_date").desc(), F.col("id"))


def ongoing_orders_count(orders: DataFrame) -> DataFrame:
    """Orders still open: payment status set and neither Claimed nor Cancelled."""
    open_ = F.col("payment_status").isNotNull() & ~F.col("payment_status").isin(*CLOSED_STATUSES)
    return orders.agg(F.count_if(open_).alias("count"))


def order_stats(orders: DataFrame, as_of="2025-12-31") -> DataFrame:
    """Total, processing and paid order counts and revenue of orders created on ``as_of``."""
    status = F.col("payment_status")
    today = day_range_filter("created_at", as_of, as_of) & status.isin(*TODAY_REVENUE_STATUSES)
    return orders.agg(
        F.count(F.lit(1)).alias("total_orders"),
        F.count_if(status == "Processing").alias("processing_orders"),
        F.count_if(status == "Paid").alias("paid_orders"),
        F.coalesce(F.sum(F.when(today, F.col("total_amount"))), F.lit(0)).cast("decimal(28,2)")
        .alias("total_revenue"))


def payment_statuses(orders: DataFrame) -> DataFrame:
    """Distinct non-null payment statuses exactly as stored."""
    return (orders.where(F.col("payment_status").isNotNull()).select("payment_status").distinct()
            .orderBy("payment_status"))


def receipt_lines(orders: DataFrame, items: DataFrame, variants: DataFrame, products: DataFrame) -> DataFrame:
    """One receipt row per order line with line and order totals as money text.

    Line numbers and the order's line sum come from one window over the
    lines of each order; the orders table then joins on the same key.
    """
    lines = named_lines(items, variants, products)
    per_order = Window.partitionBy("order_id")
    line_total = (F.col("quantity") * F.col("price_at_time")).cast("decimal(28,2)")
    numbered = lines.select(
        "order_id", F.row_number().over(per_order.orderBy("id")).alias("line_no"),
        "product_name", "variant_name", "quantity", F.col("price_at_time").alias("price"),
        line_total.alias("line_total"),
        F.sum(F.col("quantity") * F.col("price_at_time")).over(per_order).cast("decimal(28,2)").alias("line_sum"))
    o = orders.select(F.col("id").alias("o_id"), "total_amount", "discount_amount")
    joined = numbered.join(o, numbered["order_id"] == o["o_id"], "inner")
    original = F.when(F.col("line_sum") == 0, F.col("total_amount").cast("decimal(28,2)")).otherwise(F.col("line_sum"))
    return joined.select(
        "order_id", "line_no", "product_name", "variant_name", "quantity", "price", "line_total",
        original.alias("original_total"),
        F.coalesce("discount_amount", F.lit(0).cast("decimal(10,2)")).alias("discount"),
        F.col("total_amount").alias("grand_total"),
        money_text("line_total").alias("line_total_text"),
        money_text("total_amount").alias("grand_total_text"))


def order_number_collisions(orders: DataFrame) -> DataFrame:
    """Order numbers held by two or more orders, with their ids ascending.

    Counting first (map-side combined) keeps the id lists to the
    colliding numbers only.
    """
    counts = orders.groupBy("order_number").agg(F.count(F.lit(1)).alias("orders")).where(F.col("orders") >= 2)
    ids = (orders.join(counts.select("order_number"), "order_number", "left_semi")
           .groupBy("order_number").agg(F.array_sort(F.collect_list("id")).alias("order_ids")))
    return counts.join(ids, "order_number").select("order_number", "orders", "order_ids")


# ---------------------------------------------------------------- runners

def run_orders_enriched(spark: SparkSession, base: str) -> DataFrame:
    t = read_tables(spark, base)
    return orders_enriched(t.shop_orders, t.shop_users, t.order_items, t.product_variants, t.products)


def run_order_detail(spark: SparkSession, base: str) -> DataFrame:
    t = read_tables(spark, base)
    return order_detail(t.shop_orders, t.shop_users, t.order_items, t.product_variants, t.products)


def run_orders_by_user(spark: SparkSession, base: str) -> DataFrame:
    t = read_tables(spark, base)
    return orders_by_user(t.shop_orders, t.shop_users, t.order_items, t.product_variants, t.products)


def run_ongoing_orders_count(spark: SparkSession, base: str) -> DataFrame:
    return ongoing_orders_count(read_tables(spark, base).shop_orders)


def run_order_stats(spark: SparkSession, base: str) -> DataFrame:
    return order_stats(read_tables(spark, base).shop_orders)


def run_payment_statuses(spark: SparkSession, base: str) -> DataFrame:
    return payment_statuses(read_tables(spark, base).shop_orders)


def run_receipt_lines(spark: SparkSession, base: str) -> DataFrame:
    t = read_tables(spark, base)
    return receipt_lines(t.shop_orders, t.order_items, t.product_variants, t.products)


def run_order_number_collisions(spark: SparkSession, base: str) -> DataFrame:
    return order_number_collisions(read_tables(spark, base).shop_orders)


# ------------------------------------------ expected results in SQL (DuckDB)

_LINES_CTE = """
names AS (SELECT v.id AS vid, p.product_name, v.variant_name, v.image_url
          FROM product_variants v LEFT JOIN products p ON p.id = v.product_ref),
lines AS (SELECT i.*, n.product_name, n.variant_name, n.image_url
          FROM order_items i LEFT JOIN names n ON n.vid = i.product_id),
per_order AS (
  SELECT order_id,
         list({'product_id': product_id, 'quantity': quantity, 'price_at_time': price_at_time,
               'product_name': product_name, 'variant_name': variant_name, 'image_url': image_url} ORDER BY id)
           AS items,
         sum(quantity * price_at_time)::DECIMAL(28,2) AS original_amount,
         coalesce(string_agg(product_name, ', ' ORDER BY id) FILTER (WHERE product_name <> ''), '')
           AS purchased_product
  FROM lines GROUP BY order_id)"""

ORDERS_ENRICHED_SQL = f"""
WITH {_LINES_CTE},
g AS (SELECT id AS gid, try(json_extract_string(guest_info, '$.name')) AS g_name,
             try(json_extract_string(guest_info, '$.address')) AS g_address,
             try(json_extract_string(guest_info, '$.phone')) AS g_phone
      FROM shop_orders)
SELECT o.id, o.order_number, o.payment_status, coalesce(o.pickup_status, 'Processing') AS pickup_status,
       CASE WHEN o.guest_info IS NOT NULL THEN coalesce(g.g_address, '') ELSE coalesce(u.address, '') END AS address,
       CASE WHEN o.guest_info IS NOT NULL THEN coalesce(g.g_phone, '') ELSE coalesce(u.phone, '') END
         AS contact_number,
       o.purpose AS notes, o.purpose,
       CASE WHEN o.guest_info IS NOT NULL THEN
              CASE WHEN length(coalesce(g.g_name, '')) > 0 THEN g.g_name ELSE 'Guest Customer' END
            ELSE CASE WHEN trim(coalesce(u.first_name, '') || ' ' || coalesce(u.last_name, '')) = ''
                      THEN 'Unknown Customer'
                      ELSE trim(coalesce(u.first_name, '') || ' ' || coalesce(u.last_name, '')) END
       END AS customer_name,
       o.created_at AS order_date, coalesce(po.purchased_product, '') AS purchased_product, o.total_amount,
       coalesce(po.original_amount, 0)::DECIMAL(28,2) AS original_amount,
       coalesce(o.discount_amount, 0)::DECIMAL(10,2) AS discount_amount,
       coalesce(o.discount_reason, '') AS discount_reason, coalesce(po.items, []) AS items,
       o.payment_method, o.pickup_method, coalesce(o.company_name, '') AS company_name
FROM shop_orders o JOIN g ON g.gid = o.id
LEFT JOIN shop_users u ON u.id = o.user_id
LEFT JOIN per_order po ON po.order_id = o.id
ORDER BY o.created_at DESC, o.id
"""

ORDER_DETAIL_SQL = ORDERS_ENRICHED_SQL

ORDERS_BY_USER_SQL = f"""
WITH {_LINES_CTE}
SELECT o.id, o.order_number, o.payment_status, coalesce(o.pickup_status, 'Preparing') AS pickup_status,
       coalesce(u.address, '') AS address, coalesce(u.phone, '') AS contact_number,
       o.purpose AS notes, o.purpose,
       CASE WHEN trim(coalesce(u.first_name, '') || ' ' || coalesce(u.last_name, '')) = '' THEN 'Unknown Customer'
            ELSE trim(coalesce(u.first_name, '') || ' ' || coalesce(u.last_name, '')) END AS customer_name,
       o.created_at AS order_date, coalesce(po.purchased_product, '') AS purchased_product, o.total_amount,
       coalesce(po.items, []) AS items, o.payment_method, o.pickup_method
FROM shop_orders o JOIN shop_users u ON u.id = o.user_id
LEFT JOIN per_order po ON po.order_id = o.id
ORDER BY o.created_at DESC, o.id
"""

ONGOING_ORDERS_COUNT_SQL = """
SELECT count(*) AS count FROM shop_orders
WHERE payment_status IS NOT NULL AND payment_status NOT IN ('Claimed', 'Cancelled')
"""

ORDER_STATS_SQL = """
SELECT count(*) AS total_orders,
       count(*) FILTER (WHERE payment_status = 'Processing') AS processing_orders,
       count(*) FILTER (WHERE payment_status = 'Paid') AS paid_orders,
       coalesce(sum(total_amount) FILTER (WHERE payment_status IN ('Paid', 'Claimed')
                AND CAST(created_at AS DATE) = DATE '2025-12-31'), 0)::DECIMAL(28,2) AS total_revenue
FROM shop_orders
"""

PAYMENT_STATUSES_SQL = """
SELECT DISTINCT payment_status FROM shop_orders WHERE payment_status IS NOT NULL ORDER BY 1
"""

RECEIPT_LINES_SQL = f"""
WITH {_LINES_CTE},
money AS (SELECT 1)
SELECT l.order_id, row_number() OVER (PARTITION BY l.order_id ORDER BY l.id)::INT AS line_no,
       l.product_name, l.variant_name, l.quantity, l.price_at_time AS price,
       (l.quantity * l.price_at_time)::DECIMAL(28,2) AS line_total,
       CASE WHEN po.original_amount = 0 THEN o.total_amount::DECIMAL(28,2) ELSE po.original_amount END
         AS original_total,
       coalesce(o.discount_amount, 0)::DECIMAL(10,2) AS discount, o.total_amount AS grand_total,
       CASE WHEN l.quantity * l.price_at_time < 0 THEN '-' ELSE '' END || '₱'
         || format('{{:,.2f}}', abs(l.quantity * l.price_at_time)::DOUBLE) AS line_total_text,
       CASE WHEN o.total_amount < 0 THEN '-' ELSE '' END || '₱'
         || format('{{:,.2f}}', abs(o.total_amount)::DOUBLE) AS grand_total_text
FROM lines l JOIN shop_orders o ON o.id = l.order_id JOIN per_order po ON po.order_id = l.order_id
"""

ORDER_NUMBER_COLLISIONS_SQL = """
SELECT order_number, count(*) AS orders, list(id ORDER BY id) AS order_ids
FROM shop_orders GROUP BY order_number HAVING count(*) >= 2
"""
