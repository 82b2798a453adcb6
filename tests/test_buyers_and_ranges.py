import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from tests.oracle import assert_same_rows, duckdb_over, rows_of_duckdb, rows_of_spark
from tillroll.plans import buyers, range_planning
from tillroll.sources.tables import read_table


@pytest.mark.parametrize("folder", ["sf001", "odd"])
@pytest.mark.parametrize("run,sql", [
    (buyers.run_cohort_retention, buyers.COHORT_RETENTION_SQL),
    (range_planning.run_product_abc_classes, range_planning.PRODUCT_ABC_CLASSES_SQL),
], ids=["cohort_retention", "product_abc_classes"])
def test_equals_sql(spark, request, folder, run, sql):
    base = request.getfixturevalue(folder)
    assert_same_rows(rows_of_spark(run(spark, base)), rows_of_duckdb(duckdb_over(base), sql))


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_active_buyers_stay_within_five_percent(spark, request, folder):
    base = request.getfixturevalue(folder)
    got = {(r.day, r.window_days): (r.orders, r.buyers) for r in buyers.run_active_buyers(spark, base).collect()}
    want = duckdb_over(base).execute("""
        WITH o AS (SELECT created_at::DATE AS d, user_id FROM shop_orders),
        days AS (SELECT unnest(generate_series((SELECT min(d) FROM o), (SELECT max(d) FROM o), INTERVAL 1 DAY))::DATE AS day)
        SELECT day, w, count(d), count(DISTINCT user_id) FROM days CROSS JOIN (VALUES (7), (30), (90), (365)) AS v(w)
        LEFT JOIN o ON d <= day AND d > day - w::INT GROUP BY 1, 2""").fetchall()
    assert got.keys() == {(day, w) for day, w, *_ in want}
    for day, window, orders, exact in want:
        assert got[day, window][0] == orders and abs(got[day, window][1] - exact) <= 0.05 * exact


def test_any_period_is_answered_from_the_stored_summaries(spark, sf001, workdir):
    daily = spark.read.parquet(buyers.write_daily_buyers(spark, sf001, os.path.join(workdir, "daily")))
    orders = read_table(spark, sf001, "shop_orders")
    for first, last in ((dt.date(2024, 2, 10), dt.date(2024, 6, 3)), (dt.date(2023, 1, 1), dt.date(2025, 12, 31))):
        got = buyers.buyers_between(daily, first, last).first()
        period = orders.where(F.to_date("created_at").between(F.lit(first), F.lit(last)))
        exact = period.select("user_id").distinct().where("user_id is not null").count()
        assert got.orders == period.count() and abs(got.buyers - exact) <= 0.05 * exact
    assert tuple(buyers.buyers_between(daily, dt.date(1990, 1, 1), dt.date(1990, 1, 2)).first()) == (0, 0.0)
    assert buyers.active_buyers(buyers.daily_buyers(orders.where("false"))).count() == 0
