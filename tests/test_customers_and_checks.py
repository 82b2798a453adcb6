import math

import pytest

from tests.oracle import assert_same_rows, duckdb_over, rows_of_duckdb, rows_of_spark
from tillroll.plans import checks as k
from tillroll.plans import customers as c
from tillroll.plans import insights as i

CASES = [
    (c.run_acquisition_churn, c.ACQUISITION_CHURN_SQL),
    (c.run_customer_metrics, c.CUSTOMER_METRICS_SQL),
    (c.run_users_listing, c.USERS_LISTING_SQL),
    (c.run_user_lookup, c.USER_LOOKUP_SQL),
    (c.run_customer_order_summary, c.CUSTOMER_ORDER_SUMMARY_SQL),
    (c.run_email_case_conflicts, c.EMAIL_CASE_CONFLICTS_SQL),
    (k.run_order_integrity_issues, k.ORDER_INTEGRITY_ISSUES_SQL),
]


@pytest.mark.parametrize("folder", ["sf001", "odd"])
@pytest.mark.parametrize("run,sql", CASES, ids=[r.__name__ for r, _ in CASES])
def test_matches_expected_sql(spark, request, folder, run, sql):
    base = request.getfixturevalue(folder)
    assert_same_rows(rows_of_spark(run(spark, base)), rows_of_duckdb(duckdb_over(base), sql))


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_distinct_buyers_within_five_percent(spark, request, folder):
    base = request.getfixturevalue(folder)
    got = {(r.year, r.month): (r.orders, r.buyers) for r in i.run_approx_distinct_buyers_monthly(spark, base).collect()}
    exact = duckdb_over(base).execute(
        "SELECT year(created_at), month(created_at), count(*), count(DISTINCT user_id) FROM shop_orders GROUP BY 1, 2"
    ).fetchall()
    assert len(got) == len(exact)
    for y, m, n, d in exact:
        orders, buyers = got[(y, m)]
        assert orders == n
        assert abs(buyers - d) <= 0.05 * d


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_order_value_quantiles_within_rank_bound(spark, request, folder):
    base = request.getfixturevalue(folder)
    con = duckdb_over(base)
    values = {}
    for y, m, v in con.execute("SELECT year(created_at), month(created_at), total_amount::DOUBLE FROM shop_orders"
                               " ORDER BY 3").fetchall():
        values.setdefault((y, m), []).append(v)
    rows = i.run_approx_order_value_quantiles(spark, base).collect()
    assert len(rows) == len(values)
    for r in rows:
        vals = values[(r.year, r.month)]
        n = len(vals)
        assert r.orders == n
        tol = max(1, 0.01 * n)
        for q, got in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            target = math.ceil(q * n)
            ranks = [idx + 1 for idx, v in enumerate(vals) if v == got]
            assert ranks, "returned value must be one of the month's values"
            assert min(abs(rk - target) for rk in ranks) <= tol


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_top_variants_heavy_hitters(spark, request, folder):
    base = request.getfixturevalue(folder)
    exact = dict(duckdb_over(base).execute(
        "SELECT product_id, sum(quantity) FROM order_items WHERE order_id IN (SELECT id FROM shop_orders"
        " WHERE payment_status IN ('Paid', 'Claimed', 'Completed')) GROUP BY 1").fetchall())
    n = sum(exact.values())
    got = {r.product_id: r.est_units for r in i.run_approx_top_variants(spark, base).collect()}
    for pid, units in exact.items():
        if units >= 0.01 * n:
            assert pid in got
        if units < 0.005 * n:
            assert pid not in got
    for pid, est in got.items():
        assert abs(est - exact[pid]) <= 0.005 * n
