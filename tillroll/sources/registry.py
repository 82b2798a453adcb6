"""Model registry: saved forecast models as JSON documents in a folder.

Each saved model is one JSON document ``{"model": ..., "metadata": ...}``
in its own folder ``save-<id>/name=<name>``, written with Spark's text
writer (one file per entry, one ``save-`` folder per training run).  The
registry is append-only: a retrained series gets a new entry and "latest"
is the newest ``created_at`` per series.

Many small documents are slow to open.  ``compact_models`` therefore
copies what finished runs saved into a snapshot table beside the
registry; readers then take the snapshot and open only documents saved
since.  The listing gives name, size and time of every document; one that
does not parse is listed as such rather than failing the listing.
"""

from __future__ import annotations

import hashlib
import os
import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillroll.session import checkpoint_dir
from tillroll.sources.sinks import latest_snapshot, publish, snapshot_path
from tillroll.sources.tables import path_kind, subfolders

METADATA_SCHEMA = T.StructType([
    T.StructField("series", T.StringType()), T.StructField("dataPoints", T.IntegerType()),
    T.StructField("minSales", T.DoubleType()), T.StructField("maxSales", T.DoubleType()),
    T.StructField("range", T.DoubleType()), T.StructField("lastYear", T.IntegerType()),
    T.StructField("lastMonth", T.IntegerType()), T.StructField("learningRate", T.DoubleType()),
    T.StructField("errorThreshold", T.DoubleType()), T.StructField("maxIterations", T.IntegerType()),
    T.StructField("iterations", T.IntegerType()), T.StructField("finalError", T.DoubleType()),
    T.StructField("createdAt", T.StringType()), T.StructField("modelType", T.StringType()),
])
MODEL_SCHEMA = T.StructType([T.StructField("hidden", T.IntegerType()),
                             T.StructField("params", T.ArrayType(T.DoubleType()))])
DOCUMENT_SCHEMA = T.StructType([T.StructField("model", MODEL_SCHEMA), T.StructField("metadata", METADATA_SCHEMA)])
ENTRY_SCHEMA = T.StructType([
    T.StructField("name", T.StringType()), T.StructField("size", T.LongType()), T.StructField("modified_at", T.TimestampType()),
    T.StructField("status", T.StringType()), T.StructField("metadata", METADATA_SCHEMA), T.StructField("model", MODEL_SCHEMA)])

MODEL_TYPE = "elman-rnn"
SNAPSHOT_FILES = 8


def default_registry(spark: SparkSession, base: str) -> str:
    """Registry folder for the models trained on one data folder, kept in
    the session's shared checkpoint folder."""
    key = hashlib.sha1(base.rstrip("/").encode()).hexdigest()[:12]
    return os.path.join(checkpoint_dir(spark), f"model-registry-{key}")


def _entry_name():
    return F.concat(F.regexp_replace("series", r"[^0-9A-Za-z]+", "_"), F.lit("-"),
                    F.substring(F.sha2("series", 256), 1, 8), F.lit("-"),
                    F.date_format("created_at", "yyyyMMddHHmmssSSSSSS"))


def save_missing_models(spark: SparkSession, models: DataFrame, registry: str) -> None:
    """Save those of ``models`` that the registry does not hold yet."""
    saved = list_models(spark, registry).select(F.col("name").alias("_saved"))
    models = models.join(saved, _entry_name() == F.col("_saved"), "left_anti")
    if not models.isEmpty():
        save_models(models, registry)


def save_models(models: DataFrame, registry: str) -> None:
    """Append one registry entry per model row.

    ``models`` has the columns of ``plans.forecast.train_models`` plus
    ``created_at`` (timestamp).  The entry name is the series and the
    creation time, with a hash that keeps similar series apart.
    """
    created = F.date_format("created_at", "yyyy-MM-dd'T'HH:mm:ss.SSSSSS")
    metadata = F.struct(
        F.col("series").alias("series"), F.col("data_points").alias("dataPoints"),
        F.col("min_sales").alias("minSales"), F.col("max_sales").alias("maxSales"),
        F.col("range").alias("range"), F.col("last_year").alias("lastYear"),
        F.col("last_month").alias("lastMonth"), F.col("learning_rate").alias("learningRate"),
        F.col("error_threshold").alias("errorThreshold"), F.col("max_iterations").alias("maxIterations"),
        F.col("iterations").alias("iterations"), F.col("final_error").alias("finalError"),
        created.alias("createdAt"), F.lit(MODEL_TYPE).alias("modelType"))
    model = F.struct(F.col("hidden").alias("hidden"), F.col("params").alias("params"))
    (models.select(_entry_name().alias("name"), F.to_json(F.struct(model.alias("model"), metadata.alias("metadata")))
                   .alias("value"))
     .write.partitionBy("name").text(os.path.join(registry, f"save-{uuid.uuid4().hex}")))


def _read_documents(spark: SparkSession, folders: list[str]) -> DataFrame:
    """Model documents under ``folders``: name, size, modification time, status, metadata and model."""
    raw = (spark.read.option("recursiveFileLookup", "true").text(folders, wholetext=True)
           .select("value", F.col("_metadata.file_path").alias("file_path"),
                   F.col("_metadata.file_size").alias("size"),
                   F.col("_metadata.file_modification_time").alias("modified_at")))
    name = F.regexp_extract("file_path", r"name=([^/]+)/", 1)
    doc = F.from_json("value", DOCUMENT_SCHEMA, {"mode": "PERMISSIVE"})
    parsed = raw.select(name.alias("name"), "size", "modified_at", doc.alias("doc"))
    ok = F.col("doc.metadata.series").isNotNull() & F.col("doc.model.params").isNotNull()
    return parsed.select(
        "name", "size", "modified_at",
        F.when(ok, F.lit("ok")).otherwise(F.lit("could not parse")).alias("status"),
        F.when(ok, F.col("doc.metadata")).alias("metadata"),
        F.when(ok, F.col("doc.model")).alias("model"))


def _snapshot_entries(spark: SparkSession, registry: str) -> tuple[DataFrame, list[str], list[str], int]:
    """Entries of the last snapshot, the folders that it covers, those it does not, and its version."""
    version, snapshot = latest_snapshot(spark, registry)
    covered = [row.folder for row in spark.read.parquet(snapshot["folders"]).collect()] if snapshot else []
    since = sorted(set(subfolders(spark, registry)) - set(covered))
    entries = spark.read.parquet(snapshot["entries"]) if snapshot else spark.createDataFrame([], ENTRY_SCHEMA)
    return entries, covered, since, version


def compact_models(spark: SparkSession, registry: str, min_documents: int = 100) -> None:
    """Publish a snapshot of the registry if at least ``min_documents`` documents were saved since the last one.

    Only folders of finished runs are covered; a run under way, or a
    document that was put there by hand, is still read from its own file.
    """
    entries, covered, since, version = _snapshot_entries(spark, registry)
    finished = [folder for folder in since if path_kind(spark, os.path.join(registry, folder, "_SUCCESS"))]
    if not finished:
        return
    new = _read_documents(spark, [os.path.join(registry, folder) for folder in finished])
    if len(new.inputFiles()) < min_documents:
        return
    folders = spark.createDataFrame([(folder,) for folder in covered + finished], "folder string")
    publish(spark, snapshot_path(registry, version + 1),
            {"entries": entries.unionByName(new).coalesce(SNAPSHOT_FILES), "folders": folders.coalesce(1)})


def list_models(spark: SparkSession, registry: str) -> DataFrame:
    """Every registry document: name, size, modification time, metadata,
    latest flag per series, and 'could not parse' for broken documents."""
    entries, _, since, _ = _snapshot_entries(spark, registry)
    if since:
        entries = entries.unionByName(_read_documents(spark, [os.path.join(registry, folder) for folder in since]))
    newest = Window.partitionBy(F.coalesce("metadata.series", "name")).orderBy(
        F.desc("metadata.createdAt"), F.desc("name"), F.desc("modified_at"))
    return entries.select(
        "*", ((F.col("status") == "ok") & (F.row_number().over(newest) == 1)).alias("is_latest"))


def save_scores(scores: DataFrame, registry: str) -> None:
    """Append scores of models: series, last month scored (year, month), mse, mape, scored_at."""
    scores.write.mode("append").parquet(_scores_path(registry))


def model_scores(spark: SparkSession, registry: str) -> DataFrame:
    """All scores saved for the models of a registry."""
    return spark.read.parquet(_scores_path(registry))


def _scores_path(registry: str) -> str:
    """Beside the registry, whose own folder holds model documents only."""
    return registry.rstrip("/") + "-scores"


def latest_models(spark: SparkSession, registry: str) -> DataFrame:
    """Latest readable model per series, with the columns of a trained model; no rows if there is no registry yet."""
    return _as_models(list_models(spark, registry).where(F.col("is_latest")))


def named_model(spark: SparkSession, registry: str, name: str) -> DataFrame:
    """The saved model of that name as one row; an error if it is unknown or incomplete."""
    found = list_models(spark, registry).where((F.col("name") == name) & (F.col("status") == "ok"))
    model = _as_models(found).dropna(subset=["min_sales", "max_sales", "range"])
    if model.isEmpty():
        raise ValueError(f"no complete model named {name!r} in {registry}")
    return model


def _as_models(listed: DataFrame) -> DataFrame:
    return listed.select(
        F.col("metadata.series").alias("series"), F.col("metadata.dataPoints").alias("data_points"),
        F.col("metadata.minSales").alias("min_sales"), F.col("metadata.maxSales").alias("max_sales"),
        F.col("metadata.range").alias("range"), F.col("metadata.lastYear").alias("last_year"),
        F.col("metadata.lastMonth").alias("last_month"), F.col("metadata.learningRate").alias("learning_rate"),
        F.col("metadata.errorThreshold").alias("error_threshold"),
        F.col("metadata.maxIterations").alias("max_iterations"), F.col("metadata.iterations").alias("iterations"),
        F.col("metadata.finalError").alias("final_error"), F.col("model.hidden").alias("hidden"),
        F.col("model.params").alias("params"))
