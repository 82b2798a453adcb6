import pytest
from pyspark.sql import functions as F

from tests.oracle import assert_same_rows, duckdb_over, rows_of_duckdb, rows_of_spark
from tillroll.plans import insights, recommendations, stock
from tillroll.plans import sales as s
from tillroll.plans.changes_orders import cancel_orders, delete_orders
from tillroll.plans.checkout import checkout_orders
from tillroll.sources.tables import read_tables

CASES = [
    (s.run_sales_records_listing, s.SALES_RECORDS_LISTING_SQL),
    (s.run_sales_filter, s.SALES_FILTER_SQL),
    (s.run_sales_summary, s.SALES_SUMMARY_SQL),
    (s.run_total_revenue, s.TOTAL_REVENUE_SQL),
    (s.run_historical_filter, s.HISTORICAL_FILTER_SQL),
    (s.run_monthly_sales, s.MONTHLY_SALES_SQL),
    (s.run_sales_today, s.SALES_TODAY_SQL),
    (s.run_best_sellers, s.BEST_SELLERS_SQL),
    (s.run_kpi_summary, s.KPI_SUMMARY_SQL),
    (s.run_monthly_revenue_trend, s.MONTHLY_REVENUE_TREND_SQL),
    (s.run_sales_with_user_names, s.SALES_WITH_USER_NAMES_SQL),
    (s.run_daily_revenue_reconciliation, s.DAILY_REVENUE_RECONCILIATION_SQL),
    (s.run_duplicate_sales_records, s.DUPLICATE_SALES_RECORDS_SQL),
    (stock.run_stock_cover, stock.STOCK_COVER_SQL),
    (recommendations.run_also_bought, recommendations.ALSO_BOUGHT_SQL),
]


@pytest.mark.parametrize("folder", ["sf001", "odd"])
@pytest.mark.parametrize("run,sql", CASES, ids=[r.__name__ for r, _ in CASES])
def test_matches_expected_sql(spark, request, folder, run, sql):
    base = request.getfixturevalue(folder)
    assert_same_rows(rows_of_spark(run(spark, base)), rows_of_duckdb(duckdb_over(base), sql))


def test_sales_chart_prediction_stays_in_band(spark, sf001):
    rows = s.run_sales_chart(spark, sf001).collect()
    assert rows
    for r in rows:
        a = float(r.actualsales)
        if a >= 4:
            assert 0.75 * a <= r.predictedsales <= 1.25 * a
        assert r.predictedsales == int(r.predictedsales)


def test_sales_chart_actuals_add_up_repeated_dates(spark, odd):
    got = {r.date: float(r.actualsales) for r in s.sales_chart(
        spark.read.parquet(f"{odd}/historical_sales.parquet"), None, None).collect()}
    con = duckdb_over(odd)
    want = dict(con.execute("SELECT strftime(date, '%Y-%m-%d'), sum(actualsales)::DOUBLE "
                            "FROM historical_sales GROUP BY 1").fetchall())
    assert got == pytest.approx(want)


def test_money_text_formats_negative_and_small_values(spark):
    from tillroll.functions.columns import money_text
    df = spark.createDataFrame([(1234.5,), (-5.0,), (0.5,), (1234567.8,)], "x double") \
        .select(F.col("x").cast("decimal(18,2)").alias("x"))
    assert [r[0] for r in df.select(money_text("x")).collect()] == \
        ["₱1,234.50", "-₱5.00", "₱0.50", "₱1,234,567.80"]


def test_revenue_by_payment_method_ignores_case(spark, sf001):
    got = insights.run_revenue_by_payment_method(spark, sf001)
    assert_same_rows(rows_of_spark(got), rows_of_duckdb(duckdb_over(sf001), insights.REVENUE_BY_PAYMENT_METHOD_SQL))


def test_last_closing_stock_is_the_stock_after_all_jobs(spark, sf0001):
    t = read_tables(spark, sf0001)
    jobs = (t.shop_orders, t.order_items, t.product_variants, t.order_requests)
    before = {v.id: v.quantity for v in t.product_variants.collect()}
    after = dict(before)
    for outcome in (checkout_orders(spark, t.checkout_requests, t.product_variants), cancel_orders(*jobs), delete_orders(*jobs)):
        for v in outcome.tables["product_variants"].collect():
            after[v.id] += v.quantity - before[v.id]
    last = {}
    for row in sorted(stock.stock_movements(t).collect(), key=lambda r: r.day):
        last[row.variant_id] = row.closing_stock
    assert last and all(after[variant] == closing for variant, closing in last.items())
    assert all(after[v] == before[v] for v in before if v not in last)


def test_large_orders_are_paired_block_by_block(spark):
    orders = {1: range(40), 2: range(30, 33), 3: [7], 4: range(0, 90, 9)}
    baskets = spark.createDataFrame([(o, p) for o, products in orders.items() for p in products], "order_id long, product long")
    got = sorted(tuple(r) for r in recommendations.product_pairs(baskets, block_products=4).collect())
    assert got == sorted((a, b) for products in orders.values() for a in products for b in products if a < b)


def test_pairs_of_products_are_dealt_to_more_tasks_as_they_grow(spark, monkeypatch):
    monkeypatch.setattr(recommendations, "TASK_ROWS", 10)
    variants = spark.range(1, 5).selectExpr("id", "id AS product_ref")
    orders = spark.range(60).selectExpr("id", "'Paid' AS payment_status")
    items = orders.select(F.col("id").alias("order_id")).crossJoin(variants.select(F.col("id").alias("product_id")))
    got = recommendations.also_bought(items, orders, variants)
    assert "RepartitionByExpression [a" in (plan := got._jdf.queryExecution().optimizedPlan().toString())
    assert any(line.endswith(", 37") for line in plan.splitlines() if "RepartitionByExpression [a" in line)
    assert sorted((r.product_id, r.other_product_id, r.shared_orders) for r in got.collect()) == [
        (a, b, 60) for a in range(1, 5) for b in range(1, 5) if a != b]
