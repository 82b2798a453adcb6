"""Monthly revenue forecasting for one or many series at once.

Series building is plain Spark: monthly sums, the last 32 months with
data per series, min-max scaling per series.  Training and prediction
run in ``applyInPandas`` over buckets of whole series (each a few dozen
points), a recurrent network per series (``operators.rnn``).  Series are
spread over buckets by hash, so thousands of series train in parallel
and no bucket holds more than a bounded number of short series.

Trained models go to an append-only registry (``sources.registry``);
a series is retrained only when its latest model does not reach the
series' newest month, and that decision is a join, not a driver loop.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillroll.functions.columns import half_up, month_name_of
from tillroll.functions.domain import MONTH_CLOSE_STATUSES
from tillroll.operators import rnn
from tillroll.session import checkpoint_dir
from tillroll.sources import registry as reg
from tillroll.sources.tables import read_tables

SERIES_POINTS = 32
MIN_POINTS = 12
LEARNING_RATE = 0.001
ERROR_THRESHOLD = 0.0001
MAX_ITERATIONS = 100_000
VALIDATION_MONTHS = 6
MANY_SERIES_HORIZON = 6
GLOBAL_SERIES = "all"
UNKNOWN_SERIES = "unknown"
SERIES_PER_TASK = 256


def _scaled(monthly: DataFrame, amount_type: str) -> DataFrame:
    """Add per-series min, max, range (1 when flat) and the scaled value."""
    w = Window.partitionBy("series")
    lo, hi = F.min("total_sales").over(w), F.max("total_sales").over(w)
    rng = F.when(hi - lo == 0, F.lit(1)).otherwise(hi - lo)
    return (monthly.withColumn("min_sales", lo.cast(amount_type)).withColumn("max_sales", hi.cast(amount_type))
            .withColumn("range", rng.cast(amount_type))
            .withColumn("normalized_sales",
                        (F.col("total_sales") - F.col("min_sales")).cast("double") / F.col("range").cast("double")))


def _last_points(monthly: DataFrame, n: int) -> DataFrame:
    """The last ``n`` months with data of every series (on the small
    monthly table, one row per series and month)."""
    w = Window.partitionBy("series").orderBy(F.col("year").desc(), F.col("month").desc())
    return monthly.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") <= n).drop("_rn")


def history_monthly(history: DataFrame) -> DataFrame:
    """Monthly revenue of the daily history as the one series 'all'."""
    return (history.groupBy(F.year("date").alias("year"), F.month("date").alias("month"))
            .agg(F.sum("actualsales").cast("decimal(28,2)").alias("total_sales"))
            .select(F.lit(GLOBAL_SERIES).alias("series"), "year", "month", "total_sales"))


def normalized_series(history: DataFrame, n: int = SERIES_POINTS) -> DataFrame:
    """Last ``n`` months with history, min-max scaled over those months."""
    kept = _scaled(_last_points(history_monthly(history), n), "decimal(28,2)")
    return kept.select("year", "month", month_name_of("year", "month").alias("month_name"), "total_sales",
                       "normalized_sales", "min_sales", "max_sales", "range").orderBy("year", "month")


def category_monthly(orders: DataFrame, items: DataFrame, variants: DataFrame, products: DataFrame) -> DataFrame:
    """Monthly revenue of paid order lines per product category.

    Lines are reduced to (order, variant) revenue before the catalogue
    join, and the revenue per (series, month) sums map-side.
    """
    paid = orders.where(F.col("payment_status").isin(*MONTH_CLOSE_STATUSES)).select(
        F.col("id").alias("oid"), F.year("created_at").alias("year"), F.month("created_at").alias("month"))
    lines = items.join(paid, items["order_id"] == paid["oid"], "inner")
    per_variant = lines.groupBy("product_id", "year", "month").agg(
        F.sum(F.col("price_at_time") * F.col("quantity")).alias("revenue"))
    cat = (variants.select(F.col("id").alias("vid"), "product_ref")
           .join(products.select(F.col("id").alias("pid"), "category"), F.col("product_ref") == F.col("pid"), "inner")
           .select("vid", F.lower(F.trim("category")).alias("cat")))
    joined = per_variant.join(cat, per_variant["product_id"] == cat["vid"], "left")
    series = F.coalesce(F.col("cat"), F.lit(UNKNOWN_SERIES))
    return (joined.groupBy(series.alias("series"), "year", "month")
            .agg(F.sum("revenue").cast("decimal(38,2)").alias("total_sales")))


def monthly_series_by_key(orders: DataFrame, items: DataFrame, variants: DataFrame, products: DataFrame) -> DataFrame:
    """Monthly revenue per category series, scaled per series over all its months."""
    scaled = _scaled(category_monthly(orders, items, variants, products), "decimal(38,2)")
    return scaled.select("series", "year", "month", month_name_of("year", "month").alias("month_name"),
                         "total_sales", "normalized_sales", "min_sales", "max_sales", "range")


def training_input(monthly: DataFrame, n: int = SERIES_POINTS, min_points: int = MIN_POINTS) -> DataFrame:
    """Last ``n`` months per series, scaled over them; series with fewer
    than ``min_points`` months are dropped."""
    kept = _last_points(monthly, n)
    counts = kept.groupBy("series").agg(F.count(F.lit(1)).alias("data_points"))
    enough = kept.join(counts.where(F.col("data_points") >= min_points), "series")
    return _scaled(enough, "double").select(
        "series", "year", "month", F.col("total_sales").cast("double").alias("total_sales"),
        "normalized_sales", "min_sales", "max_sales", "range", "data_points")


MODEL_FIELDS = [
    ("series", T.StringType()), ("data_points", T.IntegerType()), ("min_sales", T.DoubleType()),
    ("max_sales", T.DoubleType()), ("range", T.DoubleType()), ("last_year", T.IntegerType()),
    ("last_month", T.IntegerType()), ("learning_rate", T.DoubleType()), ("error_threshold", T.DoubleType()),
    ("max_iterations", T.IntegerType()), ("iterations", T.IntegerType()), ("final_error", T.DoubleType()),
    ("hidden", T.IntegerType()), ("params", T.ArrayType(T.DoubleType())),
]
MODEL_SCHEMA = T.StructType([T.StructField(n, t) for n, t in MODEL_FIELDS])


def _padded(pdf: pd.DataFrame):
    """Series of a bucket as a zero-padded matrix, oldest month first."""
    groups = [g.sort_values(["year", "month"]) for _, g in pdf.groupby("series", sort=True)]
    lengths = np.array([len(g) for g in groups])
    x = np.zeros((len(groups), lengths.max()))
    for i, g in enumerate(groups):
        x[i, :len(g)] = g["normalized_sales"].to_numpy(dtype=float)
    return groups, x, lengths


def _train_bucket(learning_rate: float, error_threshold: float, max_iterations: int):
    def train(pdf: pd.DataFrame) -> pd.DataFrame:
        groups, x, lengths = _padded(pdf)
        start = np.full((len(groups), rnn.PARAM_COUNT), np.nan)
        for i, g in enumerate(groups):
            last_params = g["start_params"].iloc[0]
            if last_params is not None and len(last_params) == rnn.PARAM_COUNT:
                start[i] = last_params
        params, final, iterations = rnn.train(x, lengths, learning_rate, error_threshold, max_iterations, start=start)
        rows = []
        for i, g in enumerate(groups):
            last = g.iloc[-1]
            rows.append({
                "series": last["series"], "data_points": int(lengths[i]), "min_sales": float(last["min_sales"]),
                "max_sales": float(last["max_sales"]), "range": float(last["range"]),
                "last_year": int(last["year"]), "last_month": int(last["month"]),
                "learning_rate": learning_rate, "error_threshold": error_threshold,
                "max_iterations": max_iterations, "iterations": int(iterations[i]),
                "final_error": float(final[i]), "hidden": rnn.HIDDEN, "params": rnn.flatten(params, i)})
        return pd.DataFrame(rows, columns=[n for n, _ in MODEL_FIELDS])
    return train


def _bucketed(df: DataFrame, buckets: int | None) -> DataFrame:
    """Spread whole series over ``buckets`` tasks (default: the cluster's
    parallelism).  Ranges of bucket numbers give each bucket a task of its
    own; hashing would put several into one."""
    n = buckets or df.sparkSession.sparkContext.defaultParallelism
    return df.withColumn("_bucket", F.pmod(F.xxhash64("series"), F.lit(n))).repartitionByRange(n, "_bucket")


def train_models(series: DataFrame, learning_rate: float = LEARNING_RATE, error_threshold: float = ERROR_THRESHOLD,
                 max_iterations: int = MAX_ITERATIONS, buckets: int | None = None,
                 last_models: DataFrame | None = None) -> DataFrame:
    """One trained model per series of ``training_input``.

    A series that has a row in ``last_models`` starts from that model's parameters.
    """
    if last_models is None:
        started = series.withColumn("start_params", F.lit(None).cast("array<double>"))
    else:
        started = series.join(last_models.select("series", F.col("params").alias("start_params")), "series", "left")
    return (_bucketed(started, buckets).groupBy("_bucket")
            .applyInPandas(_train_bucket(learning_rate, error_threshold, max_iterations), MODEL_SCHEMA))


PREDICTION_SCHEMA = T.StructType([
    T.StructField("series", T.StringType()), T.StructField("k", T.IntegerType()),
    T.StructField("normalized_prediction", T.DoubleType())])


def _predict_bucket(horizon: int):
    def predict(pdf: pd.DataFrame) -> pd.DataFrame:
        groups, x, lengths = _padded(pdf)
        params = rnn.unflatten([list(g["params"].iloc[0]) for g in groups])
        out = rnn.forecast(params, x, lengths, horizon)
        rows = [(g["series"].iloc[0], k + 1, float(out[i, k])) for i, g in enumerate(groups) for k in range(horizon)]
        return pd.DataFrame(rows, columns=["series", "k", "normalized_prediction"])
    return predict


def predict(models: DataFrame, series: DataFrame, horizon: int, buckets: int | None = None) -> DataFrame:
    """``horizon`` months after each series' last month, in money of the series' own scale."""
    m = series.groupBy("series").agg(F.first("min_sales").alias("min_sales"), F.first("range").alias("range"),
                                     F.max(F.struct("year", "month")).alias("last")).select(
        "series", "min_sales", "range", F.col("last.year").alias("last_year"), F.col("last.month").alias("last_month"))
    inp = _bucketed(series.select("series", "year", "month", "normalized_sales")
                    .join(models.select("series", "params"), "series"), buckets)
    raw = inp.groupBy("_bucket").applyInPandas(_predict_bucket(horizon), PREDICTION_SCHEMA)
    joined = raw.join(m, "series")
    when = F.add_months(F.make_date("last_year", "last_month", F.lit(1)), F.col("k"))
    return joined.select(
        "series", F.year(when).alias("year"), F.month(when).alias("month"),
        F.date_format(when, "MMMM").alias("month_name"), "normalized_prediction",
        half_up(F.col("normalized_prediction") * F.col("range") + F.col("min_sales")).alias("predicted_sales"))


VALIDATION_SCHEMA = T.StructType([
    T.StructField("series", T.StringType()), T.StructField("year", T.IntegerType()),
    T.StructField("month", T.IntegerType()), T.StructField("actual", T.DoubleType()),
    T.StructField("predicted", T.DoubleType())])


def _validate_bucket(h: int):
    def validate(pdf: pd.DataFrame) -> pd.DataFrame:
        groups, x, lengths = _padded(pdf)
        params = rnn.unflatten([list(g["params"].iloc[0]) for g in groups])
        ys = rnn.one_step_predictions(params, x)
        rows = []
        for i, g in enumerate(groups):
            n = lengths[i]
            for t in range(max(1, n - h), n):
                rows.append((g["series"].iloc[0], int(g["year"].iloc[t]), int(g["month"].iloc[t]),
                             float(x[i, t]), float(ys[i, t - 1])))
        return pd.DataFrame(rows, columns=["series", "year", "month", "actual", "predicted"])
    return validate


def validate(models: DataFrame, series: DataFrame, h: int = VALIDATION_MONTHS, buckets: int | None = None) -> DataFrame:
    """One-step predictions of each series' last ``h`` months, with MSE and MAPE.

    MAPE sums |(actual - predicted) / actual| over months with a non-zero
    actual and divides by all ``h`` months.
    """
    inp = _bucketed(series.select("series", "year", "month", "normalized_sales", "total_sales")
                    .join(models.select("series", "params"), "series"), buckets)
    raw = inp.groupBy("_bucket").applyInPandas(_validate_bucket(h), VALIDATION_SCHEMA)
    facts = series.select("series", "year", "month", "total_sales", "min_sales", "range")
    joined = raw.join(facts, ["series", "year", "month"])
    w = Window.partitionBy("series")
    sq = (F.col("predicted") - F.col("actual")) ** 2
    ape = F.when(F.col("actual") != 0, F.abs((F.col("actual") - F.col("predicted")) / F.col("actual")))
    return joined.select(
        "series", "year", "month", month_name_of("year", "month").alias("month_name"), "actual", "predicted",
        F.col("total_sales").alias("actual_sales"),
        (F.col("predicted") * F.col("range") + F.col("min_sales")).alias("predicted_sales"),
        F.avg(sq).over(w).alias("mse"),
        (F.lit(100.0) * F.coalesce(F.sum(ape).over(w), F.lit(0.0)) / F.count(F.lit(1)).over(w)).alias("mape"))


def stale_series(series: DataFrame, latest: DataFrame) -> DataFrame:
    """Per series: its last month, the latest model's last month and
    whether that model is current (reaches the series' last month)."""
    last = series.groupBy("series").agg(F.max(F.struct("year", "month")).alias("last"))
    m = latest.select("series", F.col("last_year").alias("model_last_year"),
                      F.col("last_month").alias("model_last_month"))
    joined = last.join(m, "series", "left")
    current = (F.struct("model_last_year", "model_last_month") >= F.struct("last.year", "last.month"))
    return joined.select("series", F.col("last.year").alias("last_year"), F.col("last.month").alias("last_month"),
                         "model_last_year", "model_last_month",
                         F.coalesce(current, F.lit(False)).alias("is_current"))


def current_models(spark: SparkSession, series: DataFrame, registry: str, **train_args) -> DataFrame:
    """Latest model per series, retraining (and saving) only stale series,
    each from its last model on.  Tasks train SERIES_PER_TASK series at most
    on average, so their memory does not grow with the number of series."""
    latest = reg.latest_models(spark, registry)
    status = stale_series(series, latest)
    checkpoint_dir(spark)
    stale = series.join(status.where(~F.col("is_current")).select("series"), "series", "left_semi").checkpoint()
    count = stale.select("series").distinct().count()
    if count:
        buckets = max(spark.sparkContext.defaultParallelism, count // SERIES_PER_TASK + 1)
        fresh = train_models(stale, **{"buckets": buckets, "last_models": latest, **train_args})
        reg.save_models(fresh.withColumn("created_at", F.current_timestamp()), registry)
        reg.compact_models(spark, registry)
        latest = reg.latest_models(spark, registry)
    return latest


def _checked_horizon(horizon: int) -> int:
    if not 1 <= horizon <= 60:
        raise ValueError(f"the horizon must be 1 to 60 months, not {horizon}")
    return horizon


def named_model_forecast(spark: SparkSession, series: DataFrame, registry: str, model_name: str, horizon: int = 6) -> DataFrame:
    """Continue ``series`` with a saved model as it is, in the scale saved with it."""
    model = reg.named_model(spark, registry, model_name)
    scale = model.select(F.lit(series.first().series if not series.isEmpty() else None).alias("series"), "params",
                         "min_sales", "max_sales", "range")
    scaled = (series.drop("min_sales", "max_sales", "range", "normalized_sales").join(scale.drop("params"), "series")
              .withColumn("normalized_sales", (F.col("total_sales") - F.col("min_sales")) / F.col("range")))
    return predict(scale, scaled, _checked_horizon(horizon)).select(
        F.lit(model_name).alias("model_name"), "year", "month", "month_name", "normalized_prediction", "predicted_sales")


def revenue_forecast(spark: SparkSession, series: DataFrame, registry: str, horizon: int | None = None) -> DataFrame:
    """Forecast a series ``horizon`` months ahead (default min(24, months
    used)), reusing the registry model while current.  The model's score on
    the last months is saved in the registry with every forecast."""
    models = current_models(spark, series, registry)
    scores = validate(models, series).groupBy("series").agg(
        F.max(F.struct("year", "month")).alias("last"), F.first("mse").alias("mse"), F.first("mape").alias("mape"))
    reg.save_scores(scores.select("series", "last.year", "last.month", "mse", "mape", F.current_timestamp().alias("scored_at")), registry)
    if horizon is None:
        n = series.count()
        horizon = min(24, n) if n else 1
    return predict(models, series, _checked_horizon(horizon)).select(
        "year", "month", "month_name", "normalized_prediction", "predicted_sales").orderBy("year", "month")


# ---------------------------------------------------------------- runners

def _history_series(spark: SparkSession, base: str) -> DataFrame:
    return training_input(history_monthly(read_tables(spark, base).historical_sales))


def _category_series(spark: SparkSession, base: str) -> DataFrame:
    t = read_tables(spark, base)
    return training_input(category_monthly(t.shop_orders, t.order_items, t.product_variants, t.products))


def run_normalized_series(spark: SparkSession, base: str) -> DataFrame:
    return normalized_series(read_tables(spark, base).historical_sales)


def run_monthly_series_by_key(spark: SparkSession, base: str) -> DataFrame:
    t = read_tables(spark, base)
    return monthly_series_by_key(t.shop_orders, t.order_items, t.product_variants, t.products)


def run_train_forecast_models(spark: SparkSession, base: str) -> DataFrame:
    """Train the global revenue model, record it in the registry, return its metadata."""
    series = _history_series(spark, base)
    models = train_models(series).withColumn("created_at", F.current_timestamp())
    registry = reg.default_registry(spark, base)
    reg.save_models(models, registry)
    return reg.latest_models(spark, registry).join(series.select("series").distinct(), "series", "left_semi").select(
        "series", "data_points", "min_sales", "max_sales", "range", "last_year", "last_month",
        "learning_rate", "error_threshold", "max_iterations", "final_error")


def run_revenue_forecast(spark: SparkSession, base: str, horizon: int | None = None) -> DataFrame:
    return revenue_forecast(spark, _history_series(spark, base), reg.default_registry(spark, base), horizon)


def run_named_model_forecast(spark: SparkSession, base: str, model_name: str | None = None, horizon: int = 6) -> DataFrame:
    """Forecast with the registry entry of that name (by default the current model, trained first if need be)."""
    series, registry = _history_series(spark, base), reg.default_registry(spark, base)
    if model_name is None:
        current_models(spark, series, registry)
        model_name = reg.list_models(spark, registry).where("is_latest").agg(F.min("name")).first()[0]
    return named_model_forecast(spark, series, registry, model_name, horizon)


def run_forecast_validation(spark: SparkSession, base: str) -> DataFrame:
    series = _history_series(spark, base)
    models = current_models(spark, series, reg.default_registry(spark, base))
    return validate(models, series).drop("series").orderBy("year", "month")


def run_many_series_forecast(spark: SparkSession, base: str) -> DataFrame:
    series = _category_series(spark, base)
    models = current_models(spark, series, reg.default_registry(spark, base) + "-categories")
    return predict(models, series, MANY_SERIES_HORIZON).orderBy("series", "year", "month")


def run_model_registry(spark: SparkSession, base: str) -> DataFrame:
    """Registry listing after bringing the models of ``base`` up to date."""
    registry = reg.default_registry(spark, base)
    current_models(spark, _history_series(spark, base), registry)
    listed = reg.list_models(spark, registry)
    return listed.select("name", "size", "modified_at", "status", F.col("metadata.series").alias("series"),
                         F.col("metadata.createdAt").alias("created_at"),
                         F.col("metadata.dataPoints").alias("data_points"),
                         F.col("metadata.finalError").alias("final_error"), "is_latest")


def run_model_is_current(spark: SparkSession, base: str) -> DataFrame:
    """Per series, whether the latest saved model reaches its newest month."""
    series = _history_series(spark, base)
    return stale_series(series, reg.latest_models(spark, reg.default_registry(spark, base)))


NORMALIZED_SERIES_SQL = """
WITH m AS (SELECT year(date)::INT AS year, month(date)::INT AS month,
                  sum(actualsales)::DECIMAL(28,2) AS total_sales
           FROM historical_sales GROUP BY 1, 2 ORDER BY 1 DESC, 2 DESC LIMIT 32),
s AS (SELECT min(total_sales) AS lo, max(total_sales) AS hi FROM m)
SELECT year, month, strftime(make_date(year, month, 1), '%B') AS month_name, total_sales,
       ((total_sales - lo) / CASE WHEN hi - lo = 0 THEN 1 ELSE hi - lo END)::DOUBLE AS normalized_sales,
       lo::DECIMAL(28,2) AS min_sales, hi::DECIMAL(28,2) AS max_sales,
       (CASE WHEN hi - lo = 0 THEN 1 ELSE hi - lo END)::DECIMAL(28,2) AS range
FROM m, s ORDER BY year, month
"""

MONTHLY_SERIES_BY_KEY_SQL = """
WITH lines AS (
  SELECT coalesce(lower(trim(p.category)), 'unknown') AS series, year(o.created_at)::INT AS year,
         month(o.created_at)::INT AS month, i.price_at_time * i.quantity AS revenue
  FROM order_items i JOIN shop_orders o ON o.id = i.order_id
  LEFT JOIN product_variants v ON v.id = i.product_id LEFT JOIN products p ON p.id = v.product_ref
  WHERE o.payment_status IN ('Paid', 'Paid (Discounted)')),
m AS (SELECT series, year, month, sum(revenue)::DECIMAL(38,2) AS total_sales FROM lines GROUP BY 1, 2, 3),
s AS (SELECT series, min(total_sales) AS lo, max(total_sales) AS hi FROM m GROUP BY 1)
SELECT m.series, year, month, strftime(make_date(year, month, 1), '%B') AS month_name, total_sales,
       ((total_sales - lo) / CASE WHEN hi - lo = 0 THEN 1 ELSE hi - lo END)::DOUBLE AS normalized_sales,
       lo::DECIMAL(38,2) AS min_sales, hi::DECIMAL(38,2) AS max_sales,
       (CASE WHEN hi - lo = 0 THEN 1 ELSE hi - lo END)::DECIMAL(38,2) AS range
FROM m JOIN s ON s.series = m.series
"""
