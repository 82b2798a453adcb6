import datetime as dt
import os
import re

import pytest

from tillroll import jobs
from tillroll.plans import catalog, history, sales, search_index
from tillroll.sources.monthly import append_by_month, read_months
from tillroll.sources.tables import read_table, read_tables


def test_a_period_opens_only_its_months(spark, sf001, workdir):
    given = read_table(spark, sf001, "sales_records")
    path = os.path.join(workdir, "sales_by_month")
    append_by_month(given, path)
    period = read_months(spark, path, "sales_records", dt.date(2025, 2, 10), dt.date(2025, 4, 3))
    assert period.columns == given.columns
    opened = {re.search(r"month=([\d-]+)", file)[1] for (file,) in period.selectExpr("_metadata.file_path").distinct().collect()}
    assert opened == {"2025-02", "2025-03", "2025-04"}
    plan = period._jdf.queryExecution().executedPlan().toString()
    assert re.search(r"PartitionFilters: \[[^\]]*month", plan)
    want = sales.sales_summary(given, "2025-02-10", "2025-04-03").collect()
    assert sales.sales_summary(period, "2025-02-10", "2025-04-03").collect() == want and want[0].total_count > 0

    orders = os.path.join(sf001, "shop_orders.parquet")
    missing = history.daily_sales_records(read_table(spark, sf001, "shop_orders"), given).count()
    assert jobs.daily_sales(spark, orders, path, by_month=True) == missing > 0
    assert jobs.daily_sales(spark, orders, path, by_month=True) == 0
    assert all(name.startswith(("month=", "_", ".")) for name in os.listdir(path))


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_the_index_finds_what_a_scan_finds(spark, request, workdir, folder):
    t = read_tables(spark, request.getfixturevalue(folder))
    path = search_index.write_trigram_index(t.products, t.product_variants, os.path.join(workdir, "grams"))
    index = spark.read.parquet(path)
    assert "PushedFilters: [In(gram" in search_index.candidates(index, "brass")._jdf.queryExecution().executedPlan().toString()
    name = t.products.where("length(product_name) > 12").first().product_name
    for query in ("brass", "OAK", "-1", "é", "", " ", name[3:9].upper(), "no such thing", "Décor", "100%_"):
        for scan, indexed in ((catalog.catalog_search, search_index.indexed_catalog_search), (catalog.variant_search, search_index.indexed_variant_search)):
            assert indexed(t.products, t.product_variants, index, query).collect() == scan(t.products, t.product_variants, query).collect(), query
    assert search_index.candidates(index, "brass").count() < t.products.count() / 2
