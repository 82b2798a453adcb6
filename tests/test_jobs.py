import os

from pyspark.sql import functions as F

from tillroll import jobs
from tillroll.plans import history
from tillroll.sources.tables import read_table


def _copy(spark, base, name, workdir):
    path = os.path.join(workdir, name)
    read_table(spark, base, name).write.parquet(path)
    return path


def test_daily_sales_appends_once_with_unique_ids(spark, odd, workdir):
    orders = os.path.join(odd, "shop_orders.parquet")
    sales = _copy(spark, odd, "sales_records", workdir)
    before = spark.read.parquet(sales).count()
    expected = history.daily_sales_records(read_table(spark, odd, "shop_orders"),
                                           read_table(spark, odd, "sales_records")).count()
    assert jobs.daily_sales(spark, orders, sales) == expected > 0
    after = spark.read.parquet(sales)
    assert after.count() == before + expected
    assert after.select("id").distinct().count() == after.count()
    assert jobs.daily_sales(spark, orders, sales) == 0


def test_close_month_runs_only_when_due_and_once(spark, sf001, workdir):
    orders = os.path.join(sf001, "shop_orders.parquet")
    hist = _copy(spark, sf001, "historical_sales", workdir)
    assert jobs.close_month(spark, orders, hist, "2025-12-15") == {"due": False, "days_added": 0, "retrain": False}
    first = jobs.close_month(spark, orders, hist, "2025-12-31")
    assert first["due"] and first["days_added"] > 0 and first["retrain"]
    assert jobs.close_month(spark, orders, hist, "2025-12-31")["days_added"] == 0
    assert jobs.close_month(spark, orders, hist, "2025-11-03", force=True)["days_added"] > 0


def test_checkout_booking_is_written_once(spark, sf001, workdir):
    out = os.path.join(workdir, "batch")
    args = (os.path.join(sf001, "checkout_requests.parquet"), os.path.join(sf001, "product_variants.parquet"),
            os.path.join(sf001, "shop_orders.parquet"), os.path.join(sf001, "order_items.parquet"), out)
    # An attempt that stopped after its first table does not stand in the way.
    spark.range(1).write.parquet(os.path.join(out, "attempt-stopped", "orders"))
    first = jobs.book_checkout(spark, *args)
    assert jobs.book_checkout(spark, *args) == first
    orders, lines, rejected = (spark.read.parquet(first[name]) for name in ("orders", "order_items", "rejected"))
    assert orders.count() > 0 and rejected.count() > 0
    old = read_table(spark, sf001, "order_items")
    assert lines.join(old, "id", "left_semi").count() == 0
    assert orders.where(F.col("payment_status") != "Processing").count() == 0
    assert lines.join(orders, lines["order_id"] == orders["id"], "left_anti").count() == 0


def test_quarantine_and_cart_tables_are_written(spark, sf001, workdir):
    q = jobs.quarantine_issues(spark, sf001, os.path.join(workdir, "quarantine"))
    assert spark.read.parquet(q).count() > 0
    c = jobs.write_cart_table(spark, os.path.join(sf001, "cart_events.parquet"), os.path.join(workdir, "cart"))
    assert spark.read.parquet(c).where(F.col("quantity") < 1).count() == 0
