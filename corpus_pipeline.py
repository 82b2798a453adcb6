"""From raw documents to training shards, stage by stage.

Every stage is a function of (spark, docs, folder).  ``docs`` has the
columns of the documents table; ``folder`` holds the tables that some
stages also need (labels, benchmark).  Each stage works on what the one
before it kept and returns the columns of ``docs``; the last one adds a
shard and a slot.  ``run`` writes each stage's result as Parquet in the
shared checkpoint folder and reads it again for the next, so a lost
executor costs one stage at most.

All columns of ``docs`` come back unchanged, whatever their names: a stage
works on id and text and carries the row along as one column.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm.decontamination import find_contamination
from tillroll.llm.line_quality import judge_documents, train_line_model
from tillroll.llm.mixing import mix_sources
from tillroll.llm.ngram_join import document_key, near_duplicate_classes
from tillroll.llm.sharding import assign_shards
from tillroll.session import scratch_path
from tillroll.sources.tables import table_path


MIN_PASSAGE_WORDS = 5       # shorter benchmark items, such as a lone "yes", are no reason to drop a document


def _carried(docs: DataFrame) -> DataFrame:
    """Columns doc_id and text, and all others inside ``row``."""
    others = [F.col(f"`{name}`") for name in docs.columns if name not in ("doc_id", "text")]
    return docs.select("doc_id", "text", F.struct(F.lit(0).alias("doc_id"), *others).alias("row"))


def _unpacked(rows: DataFrame, docs: DataFrame) -> DataFrame:
    """The columns of ``docs`` again."""
    return rows.select(*[F.col(name) if name in ("doc_id", "text") else F.col("row")[name].alias(name) for name in docs.columns])


def keep_good_texts(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents whose lines are mostly content and that are neither very short nor repetitive."""
    model = train_line_model(docs, spark.read.parquet(table_path(folder, "labels")))
    return _unpacked(judge_documents(_carried(docs), model).where("kept"), docs)


def keep_one_of_each(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each class of near duplicates: that with the smallest id, or one without id if none has any."""
    # An id may stand for several texts or be missing, so a document is known by id and text.
    kept = near_duplicate_classes(docs).where("key = class_key").select("key").distinct()
    rows = _carried(docs).withColumn("key", document_key())
    # Copies without id share a key: one of each is enough, and keeps a frequent text from filling one task.
    rows = rows.where("doc_id is not null").union(rows.where("doc_id is null").dropDuplicates(["key"]))
    return _unpacked(rows.join(kept, "key").dropDuplicates(["key"]), docs)


def drop_benchmark_texts(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that hold no benchmark passage of some length."""
    found = find_contamination(_carried(docs), spark.read.parquet(table_path(folder, "benchmark")))
    long = F.exists("removal_spans", lambda span: span["end"] - span["begin"] >= MIN_PASSAGE_WORDS)
    return _unpacked(found.where(~long), docs)


def mix_by_source(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents as often as the mix of sources takes them, up to twice."""
    mixed = mix_sources(docs, spark.read.parquet(table_path(folder, "labels"))).where("times > 0").select(
        F.col("doc_id").alias("id"), "text_hash", "times").distinct()
    taken = _carried(docs).join(mixed, F.col("doc_id").eqNullSafe(F.col("id")) & (F.xxhash64("text") == F.col("text_hash")))
    return _unpacked(taken.withColumn("copy", F.explode(F.sequence(F.lit(1), F.col("times").cast("int")))), docs)


def deal_to_shards(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents with the shard and slot that they are written to."""
    return assign_shards(docs)


STAGES = [
    ("quality rules", keep_good_texts),
    ("near duplicates", keep_one_of_each),
    ("benchmark decontamination", drop_benchmark_texts),
    ("source mix", mix_by_source),
    ("sharding", deal_to_shards),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the documents table of ``folder``."""
    docs = spark.read.parquet(table_path(folder, "documents"))
    for name, stage in STAGES:
        path = scratch_path(spark, name.replace(" ", "-"))
        stage(spark, docs, folder).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
