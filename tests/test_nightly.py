import os

import pytest
from pyspark.sql import functions as F

from tillroll import jobs
from tillroll.sources.tables import SCHEMAS, read_tables


def test_nightly_run_finishes_after_a_stop(spark, sf0001, workdir, monkeypatch):
    write = jobs.publish

    def stopping(spark, path, tables):
        if path.endswith("requests"):
            raise InterruptedError
        return write(spark, path, tables)
    monkeypatch.setattr(jobs, "publish", stopping)
    with pytest.raises(InterruptedError):
        jobs.nightly_run(spark, sf0001, workdir)
    monkeypatch.setattr(jobs, "publish", write)
    rows = jobs.nightly_run(spark, sf0001, workdir).collect()
    monkeypatch.delattr(jobs, "publish")        # a finished run writes nothing again
    assert jobs.nightly_run(spark, sf0001, workdir).collect() == rows

    t = read_tables(spark, sf0001)
    report = {r.stage: r for r in rows}
    assert list(report) == ["accounts", "catalogue", "checkout", "requests", "sales"]
    for stage, table, key in (("accounts", t.user_changes, "change_id"), ("catalogue", t.catalog_changes, "change_id"),
                              ("checkout", t.checkout_requests, "request_id"), ("requests", t.order_requests, "request_id")):
        assert report[stage].applied + report[stage].rejected == table.select(key).distinct().count()
        assert report[stage].applied > 0 and (report[stage].amount is not None) == (stage == "checkout")
    assert report["sales"].applied > 0 and report["sales"].rejected == 0

    done = jobs.published(spark, os.path.join(workdir, "requests"))
    orders, items = (spark.read.parquet(done[name]) for name in ("shop_orders", "order_items"))
    assert orders.columns == SCHEMAS["shop_orders"].names and items.columns == SCHEMAS["order_items"].names
    assert orders.select("id").distinct().count() == orders.count() and items.select("id").distinct().count() == items.count()
    tonight = orders.join(t.shop_orders.select("id"), "id", "left_anti")
    assert tonight.count() == report["checkout"].applied
    assert tonight.agg(F.sum("total_amount")).first()[0] == report["checkout"].amount
