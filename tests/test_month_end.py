import os

from tillroll import jobs
from tillroll.plans import forecast
from tillroll.sources.registry import list_models
from tillroll.sources.tables import read_table


def test_month_end_finishes_after_a_stop_and_adds_nothing_twice(spark, sf0001, workdir, monkeypatch):
    orders = os.path.join(sf0001, "shop_orders.parquet")
    sales, days, registry = (os.path.join(workdir, name) for name in ("sales", "history", "models"))
    read_table(spark, sf0001, "sales_records").write.parquet(sales)
    read_table(spark, sf0001, "historical_sales").write.parquet(days)
    run = lambda out: [tuple(r) for r in jobs.month_end(spark, orders, sales, days, registry, os.path.join(workdir, out)).collect()]
    size = lambda path: spark.read.parquet(path).count()
    before = size(sales), size(days)

    with monkeypatch.context() as stopped:
        stopped.setattr(forecast, "revenue_forecast", lambda *args: 1 / 0)
        try:
            run("december")
        except ZeroDivisionError:
            pass
    first = run("december")
    assert [row[0] for row in first] == ["sales", "history", "model", "forecast"]
    assert (size(sales) - before[0], size(days) - before[1]) == (first[0][1], first[1][1])
    assert first[0][1] > 0 and first[1][1] > 0 and first[2][1] == 1 and first[3][1] == 24
    assert list_models(spark, registry).count() == 1

    again = run("december-again")
    assert [row[1] for row in again] == [0, 0, 0, 24]
    assert [row[2] for row in again] == [0, 0, None, None]
