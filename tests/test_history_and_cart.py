import pytest

from tests.oracle import assert_same_rows, duckdb_over, rows_of_duckdb, rows_of_spark
from tillroll.operators.cart import fold_cart_events, replay_in_order
from tillroll.plans import carts, history

CASES = [
    (history.run_daily_sales_records, history.DAILY_SALES_RECORDS_SQL),
    (history.run_close_month_history, history.CLOSE_MONTH_HISTORY_SQL),
]


@pytest.mark.parametrize("folder", ["sf001", "odd"])
@pytest.mark.parametrize("run,sql", CASES, ids=[r.__name__ for r, _ in CASES])
def test_matches_expected_sql(spark, request, folder, run, sql):
    base = request.getfixturevalue(folder)
    assert_same_rows(rows_of_spark(run(spark, base)), rows_of_duckdb(duckdb_over(base), sql))


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_fold_matches_sequential_replay(spark, request, folder):
    base = request.getfixturevalue(folder)
    events = spark.read.parquet(f"{base}/cart_events.parquet")
    raw = [tuple(r) for r in events.select("event_id", "ts", "user_id", "product_id", "op", "quantity").collect()]
    want = replay_in_order(raw)
    got = {(r.user_id, r.product_id): r.quantity for r in carts.run_fold_cart_events(spark, base).collect()}
    assert got == want
    assert all(q >= 1 for q in got.values())


def test_fold_handles_each_rule(spark):
    import datetime as dt
    t = lambda m: dt.datetime(2025, 12, 1, 0, m)
    # made-up events for the test: (event_id, ts, user, product, op, quantity)
    rows = [
        (1, t(1), 1, 10, "set", 5),       # set on absent line: no-op
        (2, t(2), 1, 10, "add", None),    # null counts 1
        (3, t(3), 1, 10, "add", 0),       # below 1: no-op
        (4, t(4), 1, 10, "set", 7),
        (5, t(5), 1, 10, "add", 2),       # 9
        (6, t(6), 1, 11, "add", 3),
        (7, t(7), 1, None, "clear", None),
        (8, t(8), 1, 11, "add", 1),       # 1 after clear
        (9, t(9), 2, 10, "add", 4),
        (10, t(10), 2, 10, "remove", None),
        (11, t(11), 2, 12, "Add", 4),     # unknown op
        (12, t(12), 3, 10, "add", 2),
        (12, t(12), 3, 10, "add", 2),     # repeated delivery
        (13, t(0), 3, 10, "add", 1),      # late: takes its place by ts
        (14, t(13), 3, 10, "set", None),  # invalid set
    ]
    df = spark.createDataFrame(rows, "event_id long, ts timestamp_ntz, user_id long, product_id long, op string,"
                                     " quantity int")
    got = {(r.user_id, r.product_id): r.quantity for r in fold_cart_events(df).collect()}
    assert got == replay_in_order(rows) == {(1, 11): 1, (3, 10): 3}


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_cart_contents_joins_replayed_cart_to_catalogue(spark, request, folder):
    base = request.getfixturevalue(folder)
    events = spark.read.parquet(f"{base}/cart_events.parquet")
    raw = [tuple(r) for r in events.select("event_id", "ts", "user_id", "product_id", "op", "quantity").collect()]
    cart = replay_in_order(raw)
    con = duckdb_over(base)
    con.execute("CREATE TABLE cart (user_id BIGINT, product_id BIGINT, quantity BIGINT)")
    con.executemany("INSERT INTO cart VALUES (?, ?, ?)", [(u, p, q) for (u, p), q in cart.items()])
    want = rows_of_duckdb(con, """
        WITH fv AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY product_ref ORDER BY id) rn
                                   FROM product_variants) WHERE rn = 1)
        SELECT c.user_id, c.product_id, c.quantity, p.product_name, fv.store_price, fv.image_url
        FROM cart c JOIN products p ON p.id = c.product_id LEFT JOIN fv ON fv.product_ref = p.id""")
    assert_same_rows(rows_of_spark(carts.run_cart_contents(spark, base)), want)
