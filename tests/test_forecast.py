import math
import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.oracle import assert_same_rows, duckdb_over, rows_of_duckdb, rows_of_spark
from tillroll.operators import rnn
from tillroll.plans import forecast as f
from tillroll.sources import registry as reg


@pytest.mark.parametrize("folder", ["sf001", "odd"])
@pytest.mark.parametrize("run,sql", [(f.run_normalized_series, f.NORMALIZED_SERIES_SQL),
                                     (f.run_monthly_series_by_key, f.MONTHLY_SERIES_BY_KEY_SQL)],
                         ids=["normalized_series", "monthly_series_by_key"])
def test_series_match_expected_sql(spark, request, folder, run, sql):
    base = request.getfixturevalue(folder)
    assert_same_rows(rows_of_spark(run(spark, base)), rows_of_duckdb(duckdb_over(base), sql))


def test_rnn_gradients_match_finite_differences():
    rng = np.random.default_rng(3)
    x = rng.random((2, 16))
    lengths = np.array([16, 9])
    x[1, 9:] = 0
    gradient, flat = rnn.Gradient(x, lengths), rnn.init_params(2, seed=5)
    loss, slopes = gradient(rnn._views(flat)).copy(), gradient.flat.copy()
    for k in range(flat.shape[1]):
        moved = flat.copy()
        moved[:, k] += 1e-6
        assert (gradient(rnn._views(moved)) - loss) / 1e-6 == pytest.approx(slopes[:, k], rel=1e-3, abs=1e-5)


def test_rnn_learns_a_wave_better_than_the_mean():
    x = (np.sin(np.arange(32) / 3) * 0.5 + 0.5)[None, :]
    p, final, its = rnn.train(x, np.array([32]), 0.001, 0.0001, 100_000)
    baseline = np.var(x[0, 1:])
    assert final[0] < baseline / 10
    assert its[0] <= 100_000


def test_forecast_jobs_are_consistent(spark, sf001):
    models = f.run_train_forecast_models(spark, sf001).collect()
    assert len(models) == 1
    m = models[0]
    assert m.series == "all" and m.data_points == 32 and math.isfinite(m.final_error) and m.final_error >= 0
    assert (m.learning_rate, m.error_threshold, m.max_iterations) == (0.001, 0.0001, 100000)

    preds = f.run_revenue_forecast(spark, sf001).collect()
    score = reg.model_scores(spark, reg.default_registry(spark, sf001)).first()
    assert score.mse >= 0 and score.mape >= 0 and (score.year, score.month) < (preds[0].year, preds[0].month)
    assert len(preds) == 24
    assert (preds[0].year, preds[0].month) == (2025, 10) and (preds[3].year, preds[3].month) == (2026, 1)
    for p in preds:
        assert math.isfinite(p.normalized_prediction)
        assert p.predicted_sales == math.floor(p.normalized_prediction * m.range + m.min_sales + 0.5)

    val = f.run_forecast_validation(spark, sf001).collect()
    assert len(val) == 6
    mse = sum((r.predicted - r.actual) ** 2 for r in val) / 6
    mape = 100 * sum(abs((r.actual - r.predicted) / r.actual) for r in val if r.actual != 0) / 6
    for r in val:
        assert r.mse == pytest.approx(mse) and r.mape == pytest.approx(mape)
        assert r.predicted_sales == pytest.approx(r.predicted * m.range + m.min_sales)


def test_registry_reuses_current_model_and_lists_broken_files(spark, sf001):
    registry = reg.default_registry(spark, sf001)
    f.run_revenue_forecast(spark, sf001).collect()
    before = reg.list_models(spark, registry).count()
    f.run_revenue_forecast(spark, sf001).collect()
    assert reg.list_models(spark, registry).count() == before
    status = f.run_model_is_current(spark, sf001).collect()
    assert [r.is_current for r in status] == [True]
    broken = os.path.join(registry, "name=broken")
    os.makedirs(broken, exist_ok=True)
    with open(os.path.join(broken, "part-0.txt"), "w") as fh:
        fh.write('{"model": {"hidden": 6, "params": [1.0, ')  # deliberately truncated document
    listed = {r.name: r for r in f.run_model_registry(spark, sf001).collect()}
    assert listed["broken"].status == "could not parse" and not listed["broken"].is_latest
    assert sum(r.is_latest for r in listed.values()) == 1


def test_many_series_forecast_has_six_months_per_series(spark, sf001):
    rows = f.run_many_series_forecast(spark, sf001).collect()
    per = {}
    for r in rows:
        per.setdefault(r.series, []).append(r)
        assert math.isfinite(r.normalized_prediction)
    con = duckdb_over(sf001)
    qualifying = {s for (s,) in con.execute(
        "SELECT series FROM (" + f.MONTHLY_SERIES_BY_KEY_SQL + ") GROUP BY series HAVING count(*) >= 12").fetchall()}
    assert set(per) == qualifying
    assert all(len(v) == 6 for v in per.values())


def test_training_goes_on_from_the_last_model():
    x = (np.sin(np.arange(33) / 3) * 0.5 + 0.5)[None, :]
    old, _, fresh = rnn.train(x[:, :32], np.array([32]), 0.001, 0.0005, 100_000)
    start = np.vstack([rnn.flatten(old, 0), np.full(rnn.PARAM_COUNT, np.nan)])
    _, error, iterations = rnn.train(np.vstack([x, x]), np.array([33, 33]), 0.001, 0.0005, 100_000, start=start)
    assert iterations[0] < iterations[1] / 2 and (error < 0.0005).all() and fresh[0] > 0


def test_finished_series_leave_the_others_as_they_are():
    x = np.array([[0.1, 0.5, 0.9, 0.4, 0.2, 0.6], [0.5, 0.5, 0.5, 0.5, 0.5, 0.5], [0.9, 0.1, 0.8, 0.2, 0.0, 0.0]])
    lengths = np.array([6, 6, 4])
    together, _, iterations = rnn.train(x, lengths, 0.001, 0.0001, 4000)
    assert len(set(iterations)) > 1
    for i in range(3):
        alone, _, count = rnn.train(x[i:i + 1], lengths[i:i + 1], 0.001, 0.0001, 4000)
        assert count[0] == iterations[i] and rnn.flatten(together, i) == pytest.approx(rnn.flatten(alone, 0), rel=1e-6)


def test_a_registry_of_many_models_is_read_from_few_files(spark, workdir):
    columns = [F.lit(None).cast(t).alias(n) for n, t in f.MODEL_FIELDS if n not in ("series", "params", "last_year")]
    registry = os.path.join(workdir, "registry")

    def save(year, count):
        rows = spark.range(count).select(F.concat(F.lit("series "), "id").alias("series"), F.lit(year).alias("last_year"),
                                         F.array(F.lit(1.0)).alias("params"), F.current_timestamp().alias("created_at"), *columns)
        reg.save_models(rows.coalesce(2), registry)

    assert reg.latest_models(spark, registry).count() == 0
    save(2023, 150)
    before = sorted(reg.list_models(spark, registry).collect(), key=lambda r: r.name)
    reg.compact_models(spark, registry)
    assert sorted(reg.list_models(spark, registry).collect(), key=lambda r: r.name) == before
    save(2024, 5)
    reg.compact_models(spark, registry)                         # too few new ones for another snapshot
    latest = reg.latest_models(spark, registry)
    assert len(latest.inputFiles()) < 20
    assert {r.series: r.last_year for r in latest.collect()} == {f"series {i}": 2024 if i < 5 else 2023 for i in range(150)}
    save(2025, 120)
    reg.compact_models(spark, registry)
    latest = reg.latest_models(spark, registry)
    assert len(latest.inputFiles()) < 20 and reg.list_models(spark, registry).count() == 275
    assert latest.where("last_year = 2025").count() == 120 and latest.count() == 150


def test_training_ends_at_the_threshold_or_the_last_iteration():
    x = np.array([[0.1, 0.5, 0.9, 0.4, 0.2, 0.6], [0.5, 0.5, 0.5, 0.5, 0.5, 0.5]])
    _, error, iterations = rnn.train(x, np.array([6, 6]), 0.001, 0.0001, 3000)
    assert all(e < 0.0001 or i == 3000 for e, i in zip(error, iterations))


def test_similar_series_names_keep_their_own_models(spark, workdir):
    one = spark.range(1).select(*[F.lit(None).cast(t).alias(n) for n, t in f.MODEL_FIELDS if n not in ("series", "params")],
                                F.array(F.lit(1.0)).alias("params"), F.current_timestamp().alias("created_at"))
    both = one.withColumn("series", F.explode(F.array(F.lit("home & garden"), F.lit("home garden"))))
    registry = os.path.join(workdir, "registry")
    reg.save_models(both, registry)
    listed = reg.list_models(spark, registry).collect()
    assert len({r.name for r in listed}) == 2 and all(r.is_latest for r in listed)
    with pytest.raises(ValueError):
        reg.named_model(spark, registry, listed[0].name)     # saved without its scale


def test_a_named_model_is_used_as_saved(spark, sf001):
    first, again = (f.run_named_model_forecast(spark, sf001).collect() for _ in range(2))
    assert first == again and len(first) == 6 and len({r.model_name for r in first}) == 1
    with pytest.raises(ValueError):
        f.run_named_model_forecast(spark, sf001, "no such model")
    with pytest.raises(ValueError):
        f.run_named_model_forecast(spark, sf001, horizon=61)
