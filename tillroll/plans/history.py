"""The roll-up jobs: paid orders into the sales table (daily) and paid
orders into the daily revenue history (month end).

Both are "anti join, then append": a row is produced only for keys the
target table lacks, so a rerun after a completed or an interrupted run
adds nothing twice.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.functions.domain import DAILY_SALES_STATUSES_LOWER, MONTH_CLOSE_STATUSES
from tillroll.session import checkpoint_dir
from tillroll.sources.monthly import append_by_month
from tillroll.sources.sinks import append, next_id_base, with_fresh_ids
from tillroll.sources.tables import SCHEMAS, read_tables

NEW_SALE_STATUS = "completed"
SALES_COLUMNS = ("order_id", "date", "amount", "order_number", "user_id", "payment_method", "status")


def daily_sales_records(orders: DataFrame, sales: DataFrame) -> DataFrame:
    """New sales rows: one per paid order (status 'paid' or 'paid
    (discounted)' in any case, untrimmed) that no sales row points to."""
    paid = orders.where(F.lower(F.col("payment_status")).isin(*DAILY_SALES_STATUSES_LOWER))
    booked = sales.select(F.col("order_id").alias("booked_id"))
    missing = paid.join(booked, paid["id"] == booked["booked_id"], "left_anti")
    return missing.select(
        F.col("id").alias("order_id"), F.col("updated_at").alias("date"), F.col("total_amount").alias("amount"),
        "order_number", "user_id", "payment_method", F.lit(NEW_SALE_STATUS).alias("status"))


def new_sales_rows(orders: DataFrame, sales: DataFrame) -> DataFrame:
    """Complete sales rows, with fresh ids, for the paid orders without one."""
    rows = daily_sales_records(orders, sales)
    stamped = rows.select("*", F.col("date").alias("created_at"), F.col("date").alias("updated_at"))
    return with_fresh_ids(stamped, next_id_base(sales), "order_id").select(*SCHEMAS["sales_records"].names)


def append_new_sales(orders: DataFrame, sales_path: str, by_month: bool = False) -> int:
    """Append a sales row for every paid order that the sales table lacks; return their number.

    The table is read as it is now, so whoever books an order first is the
    only one, and an append that stopped half-way is completed by the next.
    The new rows are checkpointed before they are counted and written, so
    the ids given are the ids written.  Only one job may append at a time.
    ``by_month`` says that the table has one folder per month.
    """
    spark = orders.sparkSession
    checkpoint_dir(spark)
    fresh = new_sales_rows(orders, spark.read.schema(SCHEMAS["sales_records"]).parquet(sales_path)).checkpoint()
    count = fresh.count()
    if count:
        (append_by_month if by_month else append)(fresh, sales_path)
    return count


def _as_date(value) -> dt.date:
    return value if isinstance(value, dt.date) else dt.date.fromisoformat(str(value))


def month_close_due(as_of, force: bool = False) -> bool:
    """The month-end job runs on the month's last day, or when forced."""
    day = _as_date(as_of)
    return force or (day + dt.timedelta(days=1)).month != day.month


def close_month_history(orders: DataFrame, history: DataFrame, as_of="2025-12-31", force: bool = False) -> DataFrame:
    """Daily revenue of the month's paid orders for dates history lacks.

    The month is that of ``as_of``; its last day is included (the window
    is the half-open month).  Not due gives no rows.
    """
    day = _as_date(as_of)
    first = day.replace(day=1)
    nxt = (first + dt.timedelta(days=32)).replace(day=1)
    paid = orders.where(F.col("payment_status").isin(*MONTH_CLOSE_STATUSES)
                        & (F.col("created_at") >= F.lit(f"{first} 00:00:00").cast("timestamp_ntz"))
                        & (F.col("created_at") < F.lit(f"{nxt} 00:00:00").cast("timestamp_ntz")))
    if not month_close_due(day, force):
        paid = paid.where(F.lit(False))
    daily = paid.groupBy(F.to_date("created_at").alias("date")).agg(
        F.sum("total_amount").cast("decimal(28,2)").alias("actualsales"))
    known = history.select(F.col("date").alias("known_date"))
    return daily.join(known, daily["date"] == known["known_date"], "left_anti").orderBy("date")


def run_daily_sales_records(spark: SparkSession, base: str) -> DataFrame:
    t = read_tables(spark, base)
    return daily_sales_records(t.shop_orders, t.sales_records)


def run_close_month_history(spark: SparkSession, base: str) -> DataFrame:
    t = read_tables(spark, base)
    return close_month_history(t.shop_orders, t.historical_sales)


DAILY_SALES_RECORDS_SQL = """
SELECT id AS order_id, updated_at AS date, total_amount AS amount, order_number, user_id, payment_method,
       'completed' AS status
FROM shop_orders
WHERE lower(payment_status) IN ('paid', 'paid (discounted)')
  AND id NOT IN (SELECT order_id FROM sales_records)
"""

CLOSE_MONTH_HISTORY_SQL = """
SELECT CAST(created_at AS DATE) AS date, sum(total_amount)::DECIMAL(28,2) AS actualsales
FROM shop_orders
WHERE payment_status IN ('Paid', 'Paid (Discounted)')
  AND created_at >= TIMESTAMP '2025-12-01' AND created_at < TIMESTAMP '2026-01-01'
  AND CAST(created_at AS DATE) NOT IN (SELECT date FROM historical_sales)
GROUP BY 1 ORDER BY 1
"""
