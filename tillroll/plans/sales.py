"""Sales reports over the sales table and the daily revenue history.

``sales_records`` holds one row per booked sale (written by the daily
sales job); ``historical_sales`` holds daily revenue totals (written by
the month-end job) and feeds the forecast.  Every report here is one
aggregate or one filtered scan; date filters are written as ranges on
the stored column so Parquet row groups can be skipped.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.functions.columns import (day_range_filter, half_up, joined_name, money_text,
                                        month_name)
from tillroll.functions.domain import BEST_SELLER_STATUSES
from tillroll.operators.joins import left_join_nullable
from tillroll.operators.keys import restrict
from tillroll.sources.tables import read_tables


def _lit_date(value) -> F.Column:
    return F.lit(str(value)).cast("date")


def _or_all(keys):
    """An empty list of keys, or an empty frame of them, means no restriction."""
    empty = keys is not None and (keys.isEmpty() if isinstance(keys, DataFrame) else not keys)
    return None if empty else keys


def sales_records_listing(sales: DataFrame, ids=None, order_ids=None) -> DataFrame:
    """All sales records (or those with given ids / order ids), newest first."""
    kept = restrict(restrict(sales, "id", _or_all(ids)), "order_id", _or_all(order_ids))
    return kept.orderBy(F.col("date").desc(), F.col("id"))


def sales_filter(sales: DataFrame, start_date="2025-01-01", end_date="2025-06-30",
                 payment_method: str | None = "cash", status: str | None = "completed",
                 min_amount=100, max_amount=5000) -> DataFrame:
    """Sales records passing the given filters; a ``None`` filter is not applied."""
    cond = day_range_filter("date", start_date, end_date)
    if payment_method is not None:
        cond = cond & (F.col("payment_method") == payment_method)
    if status is not None:
        cond = cond & (F.col("status") == status)
    if min_amount is not None:
        cond = cond & (F.col("amount") >= F.lit(min_amount))
    if max_amount is not None:
        cond = cond & (F.col("amount") <= F.lit(max_amount))
    return sales.where(cond)


def sales_summary(sales: DataFrame, start_date="2025-01-01", end_date="2025-12-31") -> DataFrame:
    """Count, total, mean and first and last date of sales in a date range."""
    kept = sales.where(day_range_filter("date", start_date, end_date))
    return kept.agg(
        F.count(F.lit(1)).alias("total_count"),
        F.coalesce(F.sum("amount"), F.lit(0)).cast("decimal(28,2)").alias("total_amount"),
        F.avg("amount").cast("double").alias("average_amount"),
        F.min("date").alias("earliest_date"), F.max("date").alias("latest_date"))


def total_revenue(sales: DataFrame, history: DataFrame) -> DataFrame:
    """Revenue from the sales table and from the daily history, one row each."""
    s = sales.agg(F.lit("sales").alias("source"),
                  F.coalesce(F.sum("amount"), F.lit(0)).cast("decimal(38,2)").alias("total_revenue"))
    h = history.agg(F.lit("historical").alias("source"),
                    F.coalesce(F.sum("actualsales"), F.lit(0)).cast("decimal(38,2)").alias("total_revenue"))
    return s.unionByName(h)


def historical_filter(history: DataFrame, date=None, min_sales=100000, max_sales=300000) -> DataFrame:
    """History rows by exact date and amount range; no filter lists all rows."""
    cond = F.lit(True)
    if date is not None:
        cond = cond & (F.col("date") == _lit_date(date))
    if min_sales is not None:
        cond = cond & (F.col("actualsales") >= F.lit(min_sales))
    if max_sales is not None:
        cond = cond & (F.col("actualsales") <= F.lit(max_sales))
    return history.where(cond).select("date", "actualsales")


def sales_chart(history: DataFrame, start_date="2025-01-01", end_date="2025-09-30",
                seed: int = 7) -> DataFrame:
    """Daily actuals for a chart, with a demo prediction column.

    The demo prediction is the actual times a seeded random factor in
    [0.75, 1.25], rounded to a whole number and kept inside that band.
    """
    cond = F.lit(True)
    if start_date is not None:
        cond = cond & (F.col("date") >= _lit_date(start_date))
    if end_date is not None:
        cond = cond & (F.col("date") <= _lit_date(end_date))
    daily = (history.where(cond).groupBy("date")
             .agg(F.sum("actualsales").cast("decimal(28,2)").alias("actualsales")))
    actual = F.col("actualsales").cast("double")
    raw = half_up(actual * (F.lit(0.75) + F.rand(seed) * F.lit(0.5)))
    low, high = F.ceil(actual * 0.75).cast("double"), F.floor(actual * 1.25).cast("double")
    bounded = F.when(low <= high, F.least(F.greatest(raw, low), high)).otherwise(raw)
    return daily.select(F.date_format("date", "yyyy-MM-dd").alias("date"), "actualsales",
                        bounded.alias("predictedsales")).orderBy("date")


def monthly_sales(history: DataFrame, start_date=None, end_date=None, year: int | None = 2024) -> DataFrame:
    """Monthly revenue from the daily history, optionally by date range or year."""
    cond = F.lit(True)
    if start_date is not None:
        cond = cond & (F.col("date") >= _lit_date(start_date))
    if end_date is not None:
        cond = cond & (F.col("date") <= _lit_date(end_date))
    if year is not None:
        cond = cond & (F.col("date") >= _lit_date(dt.date(year, 1, 1))) \
                    & (F.col("date") < _lit_date(dt.date(year + 1, 1, 1)))
    monthly = (history.where(cond)
               .groupBy(F.year("date").alias("year"), F.month("date").alias("month"))
               .agg(F.sum("actualsales").cast("decimal(28,2)").alias("total_sales")))
    return monthly.select("year", "month", month_name(F.make_date("year", "month", F.lit(1))).alias("month_name"),
                          "total_sales").orderBy("year", "month")


def sales_today(sales: DataFrame, as_of="2025-12-01") -> DataFrame:
    """Sales records dated on ``as_of``."""
    return (sales.where(day_range_filter("date", as_of, as_of))
            .select("id", "date", "amount", "order_id", "status"))


def best_sellers(items: DataFrame, orders: DataFrame, variants: DataFrame, products: DataFrame,
                 pre: int = 10, k: int = 5) -> DataFrame:
    """Top variants by units on completed orders, shown with catalogue names.

    Units are summed per variant with map-side combine (the best seller's
    many lines never meet in one task).  The top ``pre`` are picked before
    any catalogue join, so the joins see at most ``pre`` rows and can be
    broadcast safely; of those that still exist the first ``k`` are shown.
    """
    done = orders.where(F.col("payment_status").isin(*BEST_SELLER_STATUSES)).select(F.col("id").alias("oid"))
    lines = items.join(done, items["order_id"] == done["oid"], "left_semi")
    sold = lines.groupBy("product_id").agg(F.sum("quantity").alias("sold_count"))
    top = sold.orderBy(F.col("sold_count").desc(), F.col("product_id")).limit(pre)
    v = variants.select(F.col("id").alias("variant_id"), "product_ref", "variant_name", "image_url",
                        F.col("quantity").alias("total_quantity"))
    p = products.select(F.col("id").alias("pid"), "product_name")
    joined = (F.broadcast(top).join(v, top["product_id"] == v["variant_id"], "inner")
              .join(p, F.col("product_ref") == p["pid"], "inner"))
    return (joined.select("variant_id", F.col("pid").alias("product_id"), "product_name", "variant_name",
                          "image_url", "sold_count", "total_quantity")
            .orderBy(F.col("sold_count").desc(), F.col("variant_id")).limit(k))


def kpi_summary(orders: DataFrame, sales: DataFrame) -> DataFrame:
    """Revenue, order count, average order value and orders per selling day."""
    s = sales.agg(F.lit(1).alias("one"),
                  F.coalesce(F.sum("amount"), F.lit(0)).cast("double").alias("total_revenue"),
                  F.count_distinct(F.to_date("date")).alias("days"))
    o = orders.agg(F.lit(1).alias("one"), F.count(F.lit(1)).alias("total_orders"))
    both = s.join(o, "one")
    return both.select(
        "total_revenue", "total_orders",
        F.when(F.col("total_orders") > 0, F.col("total_revenue") / F.col("total_orders"))
        .otherwise(F.lit(0.0)).alias("average_order_value"),
        F.when(F.col("days") > 0, F.col("total_orders") / F.col("days"))
        .otherwise(F.lit(0.0)).alias("average_orders_per_day"))


def monthly_revenue_trend(history: DataFrame, n: int = 6) -> DataFrame:
    """The latest ``n`` months with history, oldest first, formatted for display."""
    if n is None or n < 1:
        n = 6
    monthly = (history.groupBy(F.year("date").alias("year"), F.month("date").alias("month"))
               .agg(F.sum("actualsales").cast("decimal(28,2)").alias("total_sales")))
    latest = monthly.orderBy(F.col("year").desc(), F.col("month").desc()).limit(n)
    name = month_name(F.make_date("year", "month", F.lit(1)))
    return latest.select(
        "year", "month", name.alias("month_name"), "total_sales",
        money_text("total_sales").alias("formatted_sales"),
        F.concat(F.substring(name, 1, 3), F.lit(" "), F.col("year").cast("string")).alias("display_label"),
    ).orderBy("year", "month")


def sales_with_user_names(sales: DataFrame, users: DataFrame) -> DataFrame:
    """Every sales record with the buyer's first and last name, untrimmed."""
    u = users.select(F.col("id").alias("uid"), "first_name", "last_name")
    joined = left_join_nullable(sales, u, "user_id", "uid")
    return joined.select(*sales.columns, joined_name("first_name", "last_name").alias("user_fullname"))


def daily_revenue_reconciliation(sales: DataFrame, history: DataFrame) -> DataFrame:
    """Per day, sales-table revenue against history revenue and their gap."""
    s = sales.groupBy(F.to_date("date").alias("day")).agg(F.sum("amount").alias("sales_amount"))
    h = history.groupBy(F.col("date").alias("day")).agg(F.sum("actualsales").alias("history_amount"))
    joined = s.join(h, "day", "full_outer")
    sa = F.coalesce(F.col("sales_amount"), F.lit(0)).cast("decimal(28,2)")
    ha = F.coalesce(F.col("history_amount"), F.lit(0)).cast("decimal(28,2)")
    return joined.select("day", sa.alias("sales_amount"), ha.alias("history_amount"),
                         (ha - sa).cast("decimal(29,2)").alias("difference")).orderBy("day")


SALES_CONTENT = ("date", "amount", "order_number", "user_id", "payment_method", "status")


def duplicate_sales_records(sales: DataFrame) -> DataFrame:
    """Surplus sales rows per order (all but the lowest id) and whether each
    repeats the kept row's content exactly."""
    kept = sales.groupBy("order_id").agg(
        F.min_by(F.struct(F.col("id").alias("kept_id"), *[F.col(c).alias(f"k_{c}") for c in SALES_CONTENT]),
                 F.col("id")).alias("kept"))
    joined = sales.join(kept, "order_id").where(F.col("id") != F.col("kept.kept_id"))
    same = F.lit(True)
    for c in SALES_CONTENT:
        same = same & F.col(c).eqNullSafe(F.col(f"kept.k_{c}"))
    return joined.select("id", "order_id", F.col("kept.kept_id").alias("kept_id"), same.alias("same_content"))


# ---------------------------------------------------------------- runners

def run_sales_records_listing(spark: SparkSession, base: str) -> DataFrame:
    return sales_records_listing(read_tables(spark, base).sales_records)


def run_sales_filter(spark: SparkSession, base: str) -> DataFrame:
    return sales_filter(read_tables(spark, base).sales_records)


def run_sales_summary(spark: SparkSession, base: str) -> DataFrame:
    return sales_summary(read_tables(spark, base).sales_records)


def run_total_revenue(spark: SparkSession, base: str) -> DataFrame:
    t = read_tables(spark, base)
    return total_revenue(t.sales_records, t.historical_sales)


def run_historical_filter(spark: SparkSession, base: str) -> DataFrame:
    return historical_filter(read_tables(spark, base).historical_sales)


def run_sales_chart(spark: SparkSession, base: str) -> DataFrame:
    return sales_chart(read_tables(spark, base).historical_sales)


def run_monthly_sales(spark: SparkSession, base: str) -> DataFrame:
    return monthly_sales(read_tables(spark, base).historical_sales)


def run_sales_today(spark: SparkSession, base: str) -> DataFrame:
    return sales_today(read_tables(spark, base).sales_records)


def run_best_sellers(spark: SparkSession, base: str) -> DataFrame:
    t = read_tables(spark, base)
    return best_sellers(t.order_items, t.shop_orders, t.product_variants, t.products)


def run_kpi_summary(spark: SparkSession, base: str) -> DataFrame:
    t = read_tables(spark, base)
    return kpi_summary(t.shop_orders, t.sales_records)


def run_monthly_revenue_trend(spark: SparkSession, base: str) -> DataFrame:
    return monthly_revenue_trend(read_tables(spark, base).historical_sales)


def run_sales_with_user_names(spark: SparkSession, base: str) -> DataFrame:
    t = read_tables(spark, base)
    return sales_with_user_names(t.sales_records, t.shop_users)


def run_daily_revenue_reconciliation(spark: SparkSession, base: str) -> DataFrame:
    t = read_tables(spark, base)
    return daily_revenue_reconciliation(t.sales_records, t.historical_sales)


def run_duplicate_sales_records(spark: SparkSession, base: str) -> DataFrame:
    return duplicate_sales_records(read_tables(spark, base).sales_records)


# ------------------------------------------ expected results in SQL (DuckDB)

SALES_RECORDS_LISTING_SQL = "SELECT * FROM sales_records ORDER BY date DESC, id"

SALES_FILTER_SQL = """
SELECT * FROM sales_records
WHERE date >= TIMESTAMP '2025-01-01' AND date < TIMESTAMP '2025-07-01'
  AND payment_method = 'cash' AND status = 'completed' AND amount BETWEEN 100 AND 5000
"""

SALES_SUMMARY_SQL = """
SELECT count(*) AS total_count, coalesce(sum(amount), 0)::DECIMAL(28,2) AS total_amount,
       avg(amount)::DOUBLE AS average_amount, min(date) AS earliest_date, max(date) AS latest_date
FROM sales_records WHERE date >= TIMESTAMP '2025-01-01' AND date < TIMESTAMP '2026-01-01'
"""

TOTAL_REVENUE_SQL = """
SELECT 'sales' AS source, coalesce(sum(amount), 0)::DECIMAL(38,2) AS total_revenue FROM sales_records
UNION ALL
SELECT 'historical', coalesce(sum(actualsales), 0)::DECIMAL(38,2) FROM historical_sales
"""

HISTORICAL_FILTER_SQL = """
SELECT date, actualsales FROM historical_sales WHERE actualsales BETWEEN 100000 AND 300000
"""

MONTHLY_SALES_SQL = """
SELECT year(date)::INT AS year, month(date)::INT AS month, strftime(date, '%B') AS month_name,
       sum(actualsales)::DECIMAL(28,2) AS total_sales
FROM historical_sales WHERE year(date) = 2024 GROUP BY 1, 2, 3 ORDER BY 1, 2
"""

SALES_TODAY_SQL = """
SELECT id, date, amount, order_id, status FROM sales_records
WHERE date >= TIMESTAMP '2025-12-01' AND date < TIMESTAMP '2025-12-02'
"""

BEST_SELLERS_SQL = """
WITH sold AS (
  SELECT i.product_id, sum(i.quantity) AS sold_count FROM order_items i
  WHERE i.order_id IN (SELECT id FROM shop_orders WHERE payment_status IN ('Paid', 'Claimed', 'Completed'))
  GROUP BY i.product_id ORDER BY sold_count DESC, product_id LIMIT 10)
SELECT v.id AS variant_id, p.id AS product_id, p.product_name, v.variant_name, v.image_url,
       s.sold_count::BIGINT AS sold_count, v.quantity AS total_quantity
FROM sold s JOIN product_variants v ON v.id = s.product_id JOIN products p ON p.id = v.product_ref
ORDER BY s.sold_count DESC, v.id LIMIT 5
"""

KPI_SUMMARY_SQL = """
WITH s AS (SELECT coalesce(sum(amount), 0)::DOUBLE AS rev, count(DISTINCT CAST(date AS DATE)) AS days
           FROM sales_records),
     o AS (SELECT count(*) AS n FROM shop_orders)
SELECT rev AS total_revenue, n AS total_orders,
       CASE WHEN n > 0 THEN rev / n ELSE 0 END AS average_order_value,
       CASE WHEN days > 0 THEN n / days ELSE 0 END AS average_orders_per_day
FROM s, o
"""

MONTHLY_REVENUE_TREND_SQL = """
WITH m AS (SELECT year(date)::INT AS year, month(date)::INT AS month,
                  sum(actualsales)::DECIMAL(28,2) AS total_sales
           FROM historical_sales GROUP BY 1, 2 ORDER BY 1 DESC, 2 DESC LIMIT 6)
SELECT year, month, strftime(make_date(year, month, 1), '%B') AS month_name, total_sales,
       CASE WHEN total_sales < 0 THEN '-' ELSE '' END || '₱' || format('{:,.2f}', abs(total_sales)::DOUBLE)
         AS formatted_sales,
       strftime(make_date(year, month, 1), '%b') || ' ' || year::VARCHAR AS display_label
FROM m ORDER BY year, month
"""

SALES_WITH_USER_NAMES_SQL = """
SELECT s.*, coalesce(u.first_name, '') || ' ' || coalesce(u.last_name, '') AS user_fullname
FROM sales_records s LEFT JOIN shop_users u ON u.id = s.user_id
"""

DAILY_REVENUE_RECONCILIATION_SQL = """
WITH s AS (SELECT CAST(date AS DATE) AS day, sum(amount) AS a FROM sales_records GROUP BY 1),
     h AS (SELECT date AS day, sum(actualsales) AS a FROM historical_sales GROUP BY 1)
SELECT coalesce(s.day, h.day) AS day, coalesce(s.a, 0)::DECIMAL(28,2) AS sales_amount,
       coalesce(h.a, 0)::DECIMAL(28,2) AS history_amount,
       (coalesce(h.a, 0) - coalesce(s.a, 0))::DECIMAL(29,2) AS difference
FROM s FULL OUTER JOIN h ON s.day = h.day ORDER BY 1
"""

DUPLICATE_SALES_RECORDS_SQL = """
WITH k AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY id) rn FROM sales_records)
           WHERE rn = 1)
SELECT s.id, s.order_id, k.id AS kept_id,
       (s.date IS NOT DISTINCT FROM k.date AND s.amount IS NOT DISTINCT FROM k.amount
        AND s.order_number IS NOT DISTINCT FROM k.order_number AND s.user_id IS NOT DISTINCT FROM k.user_id
        AND s.payment_method IS NOT DISTINCT FROM k.payment_method
        AND s.status IS NOT DISTINCT FROM k.status) AS same_content
FROM sales_records s JOIN k ON k.order_id = s.order_id WHERE s.id <> k.id
"""
