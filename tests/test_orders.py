import pytest

from tests.oracle import assert_same_rows, duckdb_over, rows_of_duckdb, rows_of_spark
from tillroll.plans import orders as o

CASES = [
    (o.run_orders_enriched, o.ORDERS_ENRICHED_SQL),
    (o.run_order_detail, o.ORDER_DETAIL_SQL),
    (o.run_orders_by_user, o.ORDERS_BY_USER_SQL),
    (o.run_ongoing_orders_count, o.ONGOING_ORDERS_COUNT_SQL),
    (o.run_order_stats, o.ORDER_STATS_SQL),
    (o.run_payment_statuses, o.PAYMENT_STATUSES_SQL),
    (o.run_receipt_lines, o.RECEIPT_LINES_SQL),
    (o.run_order_number_collisions, o.ORDER_NUMBER_COLLISIONS_SQL),
]


@pytest.mark.parametrize("folder", ["sf001", "odd"])
@pytest.mark.parametrize("run,sql", CASES, ids=[r.__name__ for r, _ in CASES])
def test_matches_expected_sql(spark, request, folder, run, sql):
    base = request.getfixturevalue(folder)
    assert_same_rows(rows_of_spark(run(spark, base)), rows_of_duckdb(duckdb_over(base), sql))


def test_order_detail_by_number_returns_every_holder(spark, sf001):
    from tillroll.sources.tables import read_tables
    t = read_tables(spark, sf001)
    dup = o.order_number_collisions(t.shop_orders).first()
    refs = spark.createDataFrame([(dup.order_number,), (str(dup.order_ids[0]),), ("999999999999999999999",)],
                                 "ref string")
    got = o.order_detail(t.shop_orders, t.shop_users, t.order_items, t.product_variants, t.products, refs)
    assert sorted(r.id for r in got.collect()) == sorted(dup.order_ids)


def test_order_detail_sorts_orders_before_deriving_columns(spark, odd):
    got = o.run_order_detail(spark, odd)
    above, sorting, below = got._jdf.queryExecution().executedPlan().toString().partition("Exchange rangepartitioning")
    assert sorting and all(call in above and call not in below for call in ("array_join", "from_json"))
    rows = got.select("order_date", "id").collect()
    assert len(rows) > 1
    assert rows == sorted(sorted(rows, key=lambda row: row.id), key=lambda row: row.order_date, reverse=True)
