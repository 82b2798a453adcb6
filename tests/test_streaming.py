import os

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from tests.oracle import assert_same_rows, duckdb_over, rows_of_duckdb, rows_of_spark
from tillroll import jobs
from tillroll.operators.cart import fold_cart_events
from tillroll.plans import history
from tillroll.sources.tables import read_table
from tillroll.streaming import jobs as sj
from tillroll.streaming.cart_state import CART_LINE_SCHEMA, changed_lines


@pytest.mark.parametrize("folder", ["sf0001", "odd"])
@pytest.mark.parametrize("run,sql", [
    (sj.run_stream_paid_orders_to_sales, sj.STREAM_PAID_ORDERS_TO_SALES_SQL),
    (sj.run_stream_daily_revenue, sj.STREAM_DAILY_REVENUE_SQL),
    (sj.run_stream_order_status, sj.STREAM_ORDER_STATUS_SQL),
], ids=["paid_orders_to_sales", "daily_revenue", "order_status"])
def test_stream_equals_batch(spark, request, folder, run, sql):
    base = request.getfixturevalue(folder)
    assert_same_rows(rows_of_spark(run(spark, base)), rows_of_duckdb(duckdb_over(base), sql))


def _split(spark, base, name, target, parts):
    """Copy a table into ``parts`` files, in file order, for a multi-batch stream."""
    df = read_table(spark, base, name).withColumn("_n", F.monotonically_increasing_id())
    df.repartitionByRange(parts, "_n").sortWithinPartitions("_n").drop("_n") \
        .write.parquet(os.path.join(target, name))


def test_cart_stream_survives_restart_and_matches_fold(spark, odd, workdir):
    src = os.path.join(workdir, "src")
    _split(spark, odd, "cart_events", src, 6)
    files = sorted(f for f in os.listdir(os.path.join(src, "cart_events")) if f.endswith(".parquet"))
    staged = os.path.join(workdir, "stage", "cart_events")
    os.makedirs(staged)
    sink, ckpt = os.path.join(workdir, "sink"), os.path.join(workdir, "ckpt")
    for chunk in (files[:3], files[3:]):
        for f in chunk:
            os.link(os.path.join(src, "cart_events", f), os.path.join(staged, f))
        sj.cart_state(spark, sj.table_stream(spark, os.path.dirname(staged), "cart_events", files_per_batch=1),
                      sink, ckpt)
    got = {(r.user_id, r.product_id): r.quantity for r in sj.current_carts(spark, sink).collect()}
    want = {(r.user_id, r.product_id): r.quantity
            for r in fold_cart_events(read_table(spark, odd, "cart_events")).collect()}
    assert got == want


def test_cart_lines_are_folded_per_line_and_a_repeated_batch_changes_nothing(spark, odd):
    """No user's events are gathered in one group, and none pass through Python."""
    events = read_table(spark, odd, "cart_events")
    lines = changed_lines(events.where("event_id % 3 > 0"), spark.createDataFrame([], CART_LINE_SCHEMA)).localCheckpoint()
    late = changed_lines(events.where("event_id % 3 = 0"), lines).localCheckpoint()
    plan = changed_lines(events, lines)._jdf.queryExecution().optimizedPlan().toString()
    assert "Pandas" not in plan and "Aggregate [user_id" in plan and "product_id" in plan
    now = late.unionByName(lines.join(late, [lines.user_id == late.user_id, lines.product_id.eqNullSafe(late.product_id)], "left_anti"))
    assert changed_lines(events, now).isEmpty()
    want = fold_cart_events(events).select("user_id", "product_id", "quantity")
    assert_same_rows(rows_of_spark(now.where("quantity > 0").drop("events")), rows_of_spark(want))


class Stopped(Exception):
    pass


def test_stream_and_daily_job_share_the_sales_table(spark, odd, workdir, monkeypatch):
    """Both book orders in turn and are stopped after any write; every paid order ends up with one sale."""
    src, stage, sales_path = (os.path.join(workdir, name) for name in ("src", "stage", "sales_records"))
    _split(spark, odd, "shop_orders", src, 5)
    before = read_table(spark, odd, "sales_records")
    before.write.parquet(sales_path)
    os.makedirs(os.path.join(stage, "shop_orders"))
    files = sorted(f for f in os.listdir(os.path.join(src, "shop_orders")) if f.endswith(".parquet"))
    writes = {"append": history.append, "write_new": sj.write_new}

    def run(stop_before=None):
        def guarded(name):
            def write(df, path):
                if name == stop_before:
                    raise Stopped
                return writes[name](df, path)
            return write
        monkeypatch.setattr(history, "append", guarded("append"))
        monkeypatch.setattr(sj, "write_new", guarded("write_new"))
        sj.paid_orders_to_sales(spark, sj.table_stream(spark, stage, "shop_orders", files_per_batch=1), sales_path,
                                os.path.join(workdir, "log"), os.path.join(workdir, "ckpt"))

    for number, name in enumerate(files):
        os.link(os.path.join(src, "shop_orders", name), os.path.join(stage, "shop_orders", name))
        if number in (1, 2, 3):
            with pytest.raises(StreamingQueryException):
                run(stop_before="append" if number == 2 else "write_new")
        if number == 3:
            monkeypatch.setattr(history, "append", writes["append"])
            jobs.daily_sales(spark, os.path.join(stage, "shop_orders"), sales_path)
        run()
    rows = spark.read.parquet(sales_path)
    assert rows.count() == rows.select("id").distinct().count()
    added = rows.join(before.select("id"), "id", "left_anti").select(*history.SALES_COLUMNS)
    assert_same_rows(rows_of_spark(added), rows_of_duckdb(duckdb_over(odd), sj.STREAM_PAID_ORDERS_TO_SALES_SQL))


@pytest.mark.parametrize("zone", ["UTC", "Asia/Manila"])
def test_streams_read_a_table_of_several_files_in_any_time_zone(spark, sf0001, workdir, zone):
    read_table(spark, sf0001, "shop_orders").repartition(3).write.parquet(os.path.join(workdir, "shop_orders.parquet"))
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        got = rows_of_spark(sj.run_stream_daily_revenue(spark, workdir))
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert_same_rows(got, rows_of_duckdb(duckdb_over(sf0001), sj.STREAM_DAILY_REVENUE_SQL))


def test_a_stream_without_output_is_an_empty_table(spark, sf0001, workdir):
    read_table(spark, sf0001, "shop_orders").where("false").write.parquet(os.path.join(workdir, "shop_orders.parquet"))
    assert sj.run_stream_daily_revenue(spark, workdir).count() == 0


@pytest.mark.parametrize("table", ["shop_orders", "cart_events", "order_requests"])
def test_sinks_are_read_from_a_snapshot_and_the_batches_since(spark, odd, workdir, monkeypatch, table):
    """Batches that a snapshot covers are not read again: the result stays right when they are gone."""
    monkeypatch.setattr(sj, "SNAPSHOT_EVERY", 3)
    _split(spark, odd, table, workdir, 5)
    stream = sj.table_stream(spark, workdir, table, files_per_batch=1)
    sink, ckpt = os.path.join(workdir, "sink"), os.path.join(workdir, "ckpt")
    if table == "shop_orders":
        sj.daily_revenue(spark, stream, sink, ckpt)
        read, sql = (lambda: sj.latest_revenue(sj.sink_rows(spark, sink, sj.REVENUE_SCHEMA))), sj.STREAM_DAILY_REVENUE_SQL
    elif table == "order_requests":
        sj.order_status(spark, stream, read_table(spark, odd, "shop_orders"), sink, ckpt)
        read, sql = (lambda: sj.latest_status(sj.sink_rows(spark, sink, sj.STATUS_SCHEMA))), sj.STREAM_ORDER_STATUS_SQL
    else:
        sj.cart_state(spark, stream, sink, ckpt)
        read, sql = (lambda: sj.current_carts(spark, sink)), None
    for batch in ("batch_id=0", "batch_id=1", "batch_id=2"):
        if os.path.isdir(os.path.join(sink, batch)):
            os.rename(os.path.join(sink, batch), os.path.join(workdir, batch))
    got = rows_of_spark(read())
    if sql:
        assert_same_rows(got, rows_of_duckdb(duckdb_over(odd), sql))
    else:
        want = fold_cart_events(read_table(spark, odd, "cart_events")).select("user_id", "product_id", "quantity")
        assert_same_rows(got, rows_of_spark(want))
