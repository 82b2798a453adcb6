"""Who buys, how regularly, and who comes back.

Distinct buyers of a period cannot be added up from those of its days, but
their HyperLogLog sketches can be merged.  ``daily_buyers`` keeps one
sketch a day (16 KB at most), from which the buyers of any period follow
without the orders.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillroll.functions.domain import CUSTOMER_PAID_STATUSES_LOWER
from tillroll.sources.sinks import write_new
from tillroll.sources.tables import read_tables

SKETCH_BITS = 14                # relative standard deviation of 0.8%
WINDOW_DAYS = (7, 30, 90, 365)


def daily_buyers(orders: DataFrame) -> DataFrame:
    """Per day with orders: day, orders, and a sketch of the distinct registered buyers (null without any)."""
    buyers = F.when(F.count("user_id") > 0, F.hll_sketch_agg("user_id", SKETCH_BITS))
    return orders.groupBy(F.to_date("created_at").alias("day")).agg(F.count(F.lit(1)).alias("orders"), buyers.alias("buyers"))


def buyers_between(daily: DataFrame, first: dt.date, last: dt.date) -> DataFrame:
    """One row: orders and estimated distinct buyers from ``first`` to ``last``, both included, from daily summaries."""
    period = daily.where(F.col("day").between(F.lit(first), F.lit(last)))
    buyers = F.when(F.count("buyers") > 0, F.hll_sketch_estimate(F.hll_union_agg("buyers")))
    return period.agg(F.coalesce(F.sum("orders"), F.lit(0)).alias("orders"), F.coalesce(buyers, F.lit(0)).cast("double").alias("buyers"))


def _merge(one: Column, other: Column) -> Column:
    return F.coalesce(F.hll_union(one, other), one, other)


def active_buyers(daily: DataFrame, windows: tuple[int, ...] = WINDOW_DAYS) -> DataFrame:
    """Orders and estimated distinct buyers in the days up to each calendar day, per window length.

    Merging a sketch twice changes nothing, so a window of any length is the
    union of two overlapping blocks of a power of two days.  Blocks double
    from step to step; there is one row per calendar day throughout.
    """
    calendar = daily.agg(F.min("day").alias("a"), F.max("day").alias("b")).where("a is not null").select(
        F.explode(F.sequence("a", "b")).alias("day"))
    days = Window.orderBy("day")
    rows = calendar.join(daily, "day", "left").withColumn("block", F.col("buyers"))
    block = 1
    for window in sorted(windows):
        while 2 * block <= window:
            rows = rows.withColumn("block", _merge(F.col("block"), F.lag("block", block).over(days)))
            block *= 2
        both = _merge(F.col("block"), F.lag("block", window - block).over(days))
        rows = (rows.withColumn(f"buyers_{window}", F.coalesce(F.hll_sketch_estimate(both), F.lit(0)).cast("double"))
                .withColumn(f"orders_{window}", F.sum("orders").over(days.rowsBetween(1 - window, 0))))
    return rows.select("day", F.inline(F.array(*[
        F.struct(F.lit(w).alias("window_days"), F.coalesce(f"orders_{w}", F.lit(0)).alias("orders"), F.col(f"buyers_{w}").alias("buyers"))
        for w in windows])))


def write_daily_buyers(spark: SparkSession, base: str, out: str) -> str:
    """Write the daily summaries as a table (new folder)."""
    return write_new(daily_buyers(read_tables(spark, base).shop_orders), out)


def cohort_retention(orders: DataFrame) -> DataFrame:
    """Per month of first purchase and month since: customers of the cohort, those who bought, and for how much."""
    paid = orders.where(F.col("user_id").isNotNull() & F.lower(F.trim("payment_status")).isin(*CUSTOMER_PAID_STATUSES_LOWER))
    monthly = paid.groupBy("user_id", F.trunc("created_at", "month").alias("month")).agg(F.sum("total_amount").alias("revenue"))
    first = F.min("month").over(Window.partitionBy("user_id"))
    bought = (monthly.withColumn("cohort_month", first).groupBy("cohort_month", "month")
              .agg(F.count(F.lit(1)).alias("active"), F.sum("revenue").alias("revenue")))
    # A cohort and a month each have one row from here on.
    cohorts = bought.where("month = cohort_month").select("cohort_month", F.col("active").alias("customers"))
    last = bought.agg(F.max("month").alias("last"))
    grid = (cohorts.withColumn("one", F.lit(1)).join(last.withColumn("one", F.lit(1)), "one")
            .select("cohort_month", "customers", F.explode(F.expr("sequence(cohort_month, last, interval 1 month)")).alias("month")))
    return grid.join(bought, ["cohort_month", "month"], "left").select(
        "cohort_month", F.round(F.months_between("month", "cohort_month")).cast("int").alias("months_since"), "customers",
        F.coalesce("active", F.lit(0)).cast("bigint").alias("active"),
        F.coalesce("revenue", F.lit(0)).cast("decimal(38,2)").alias("revenue"),
        (F.coalesce("active", F.lit(0)) / F.col("customers")).alias("retention"))


def run_active_buyers(spark: SparkSession, base: str) -> DataFrame:
    return active_buyers(daily_buyers(read_tables(spark, base).shop_orders))


def run_cohort_retention(spark: SparkSession, base: str) -> DataFrame:
    return cohort_retention(read_tables(spark, base).shop_orders)


COHORT_RETENTION_SQL = """
WITH paid AS (SELECT user_id, date_trunc('month', created_at)::DATE AS month, total_amount FROM shop_orders
              WHERE user_id IS NOT NULL AND lower(trim(payment_status)) IN ('paid', 'paid (discounted)', 'claimed', 'completed')),
firsts AS (SELECT user_id, min(month) AS cohort_month FROM paid GROUP BY 1),
sizes AS (SELECT cohort_month, count(*) AS customers FROM firsts GROUP BY 1),
grid AS (SELECT cohort_month, customers, unnest(generate_series(cohort_month, (SELECT max(month) FROM paid), INTERVAL 1 MONTH))::DATE AS month
         FROM sizes),
bought AS (SELECT cohort_month, month, count(DISTINCT user_id) AS active, sum(total_amount) AS revenue
           FROM paid JOIN firsts USING (user_id) GROUP BY 1, 2)
SELECT cohort_month, date_diff('month', cohort_month, month)::INT AS months_since, customers, coalesce(active, 0) AS active,
       coalesce(revenue, 0)::DECIMAL(38,2) AS revenue, coalesce(active, 0) / customers AS retention
FROM grid LEFT JOIN bought USING (cohort_month, month)
"""
