import pytest
from pyspark.sql import functions as F

from tests.oracle import assert_same_rows, duckdb_over, rows_of_duckdb, rows_of_spark
from tillroll.plans import changes_orders as co
from tillroll.sources.tables import read_tables

CASES = [
    (co.run_order_status_changes, co.ORDER_STATUS_CHANGES_SQL),
    (co.run_cancel_orders, co.CANCEL_ORDERS_SQL),
    (co.run_delete_orders, co.DELETE_ORDERS_SQL),
    (co.run_apply_discounts, co.APPLY_DISCOUNTS_SQL),
    (co.run_remove_discounts, co.REMOVE_DISCOUNTS_SQL),
]


@pytest.mark.parametrize("folder", ["sf001", "odd"])
@pytest.mark.parametrize("run,sql", CASES, ids=[r.__name__ for r, _ in CASES])
def test_matches_expected_sql(spark, request, folder, run, sql):
    base = request.getfixturevalue(folder)
    assert_same_rows(rows_of_spark(run(spark, base)), rows_of_duckdb(duckdb_over(base), sql))


def _stock(df):
    return df.agg(F.sum("quantity")).first()[0]


def test_cancel_and_delete_conserve_stock(spark, sf001):
    t = read_tables(spark, sf001)
    known = t.order_items.join(t.product_variants.select(F.col("id").alias("vid")),
                               F.col("product_id") == F.col("vid"), "left_semi")
    for fn in (co.cancel_orders, co.delete_orders):
        out = fn(t.shop_orders, t.order_items, t.product_variants, t.order_requests)
        hit = out.result.select(F.col("order_id").alias("hid"))
        returned = known.join(hit, F.col("order_id") == F.col("hid"), "left_semi").agg(F.sum("quantity")).first()[0]
        assert _stock(out.tables["product_variants"]) == _stock(t.product_variants) + (returned or 0)
        assert out.tables["product_variants"].count() == t.product_variants.count()
    deleted = co.delete_orders(t.shop_orders, t.order_items, t.product_variants, t.order_requests)
    n = deleted.result.count()
    assert deleted.tables["shop_orders"].count() == t.shop_orders.count() - n


def test_discount_then_removal_restores_line_total(spark, sf001):
    t = read_tables(spark, sf001)
    applied = co.apply_discounts(t.shop_orders, t.order_requests)
    ids = [r.id for r in applied.result.limit(3).collect()]
    assert ids
    reqs = spark.createDataFrame(
        [(900000 + i, 10 ** 9 + i, str(oid)) for i, oid in enumerate(ids)],
        "request_id long, seq long, order_ref string"
    ).selectExpr("request_id", "seq", "timestamp_ntz'2026-01-01 00:00:00' AS requested_at",
                 "'remove_discount' AS kind", "order_ref", "CAST(NULL AS string) AS field",
                 "CAST(NULL AS string) AS status", "CAST(NULL AS decimal(10,2)) AS discount_amount",
                 "CAST(NULL AS string) AS discount_reason", "1L AS actor_user_id", "'admin' AS actor_role")
    removed = co.remove_discounts(applied.tables["shop_orders"], t.order_items, reqs).result.collect()
    sums = {r.order_id: r.s for r in t.order_items.groupBy("order_id").agg(
        F.sum(F.col("quantity") * F.col("price_at_time")).alias("s")).collect()}
    assert sorted(r.id for r in removed) == sorted(ids)
    for r in removed:
        assert r.total_amount == (sums.get(r.id) or 0)
        assert r.discount_amount == 0 and r.discount_reason is None


def test_of_two_discounts_with_equal_seq_the_later_request_counts(spark, sf0001):
    t = read_tables(spark, sf0001)
    order = t.shop_orders.where("total_amount > 100").first()
    # Made-up requests that share their place in the sequence.
    requests = spark.createDataFrame([(900001, 5), (900002, 6)], "request_id long, amount int").selectExpr(
        "request_id", "7L AS seq", "timestamp_ntz'2026-01-01 00:00:00' AS requested_at", "'discount' AS kind",
        f"'{order.id}' AS order_ref", "CAST(NULL AS string) AS field", "CAST(NULL AS string) AS status",
        "CAST(amount AS decimal(10,2)) AS discount_amount", "'' AS discount_reason", "1L AS actor_user_id", "'admin' AS actor_role")
    out = co.apply_discounts(t.shop_orders, requests)
    assert [(r.id, r.discount_amount) for r in out.result.collect()] == [(order.id, 6)]
    assert out.tables["shop_orders"].count() == t.shop_orders.count()
