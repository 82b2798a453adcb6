"""Mixing of sources to target weights, with DataFrame operations only.

Sources share a budget of words by weight; a source gives at most a set
number of repeats of itself, and what it cannot take goes to the others
by weight.  A source whose target is k times its size or more is taken k
times whole.  The rest of its target is filled by weighted sampling
without replacement (Efraimidis and Spirakis): every document draws an
exponential key divided by its quality weight, and the documents with the
smallest keys are taken until the budget is met.

The cut-off key of a source is found without sorting the source: keys
fall into equal-probability bins, bin totals give the bin that holds the
cut, and only that bin is sorted.  A source with most of the rows is
therefore spread over all tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillroll.session import checkpoint_dir
from tillroll.sources.tables import table_path

BINS = 4096
BROADCAST_SOURCES = 100_000     # with more sources than this, the plan joins by a shuffle
SOURCE_WEIGHTS = (5.0, 2.0, 1.0)


def word_count(text: Column) -> Column:
    """Runs of characters other than the six ASCII blanks; null has none."""
    return F.coalesce(F.regexp_count(text, F.lit("[^\\x20\\x09-\\x0D]++")), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: tuple[float, ...], share: float, max_repeats: float) -> DataFrame:
    """Words to take from each source (columns source, source_size; one row per source).

    Every source gets ``min(max_repeats * size, level * weight)`` with one
    common level, which is where resharing the excess by weight ends.
    Sources sorted by the level at which they fill up are full up to some
    point; the others share what is left.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    weight = F.element_at(F.array(*map(F.lit, weights)), (F.row_number().over(by_name) - 1) % len(weights) + 1)
    weighed = sizes.withColumn("_weight", weight).withColumn("_cap", F.col("source_size") * F.lit(float(max_repeats)))
    everything = Window.partitionBy()
    fills = Window.orderBy(F.col("_cap") / F.col("_weight"), F.col("source").asc_nulls_last())
    before = fills.rowsBetween(Window.unboundedPreceding, -1)
    level = ((F.sum("source_size").over(everything) * share - F.coalesce(F.sum("_cap").over(before), F.lit(0.0)))
             / (F.sum("_weight").over(everything) - F.coalesce(F.sum("_weight").over(before), F.lit(0.0))))
    # At the first source that stays below its cap, the level is the final one.
    levels = weighed.withColumn("_level", F.when(level * F.col("_weight") < F.col("_cap"), level))
    final = F.first("_level", ignorenulls=True).over(
        fills.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
    return levels.select("source", "source_size", F.least(
        F.col("_cap"), F.coalesce(final * F.col("_weight"), F.col("_cap"))).alias("target"))


def mix_sources(docs: DataFrame, quality: DataFrame | None = None, weights: tuple[float, ...] = SOURCE_WEIGHTS,
                share: float = 1.5, max_repeats: float = 2.0, seed: int = 17) -> DataFrame:
    """How often each document enters the mix.

    ``docs`` needs doc_id, source and text; ``quality`` (doc_id, quality
    from 0 to 1) raises a document's weight from 1 to 2; documents that it
    does not know weigh 1.5.  ``share`` is the mix's size relative to all
    sources together.  Returns one row per document: doc_id, text_hash,
    source, size, source_size, target and ``times``.

    A null source is a source of its own, ranked last; null and empty
    texts have size 0 and are taken only with whole repeats.  Rows that
    repeat id and text draw the same key and are cut in a fixed order.
    The result depends on the rows and ``seed`` alone.
    """
    rows = docs.select("doc_id", "source", F.xxhash64("text").alias("text_hash"), word_count(F.col("text")).alias("size"))
    weight = F.lit(1.5)
    if quality is not None:
        known = quality.groupBy(F.col("doc_id").alias("_doc")).agg((1.0 + F.avg("quality")).alias("_quality"))
        rows = rows.join(known, F.col("doc_id") == F.col("_doc"), "left").drop("_doc")
        weight = F.coalesce("_quality", weight)
    # Uniform in (0, 1), then exponential with the weight as its rate.
    uniform = (F.shiftrightunsigned(F.xxhash64(F.lit(seed), "doc_id", "text_hash"), 11) + F.lit(0.5)) / F.lit(float(2**53))
    rows = (rows.withColumn("_key", -F.ln(uniform) / weight)
            .withColumn("_bin", F.floor((1.0 - F.exp(-1.5 * F.col("_key"))) * BINS).cast("int"))
            .select("doc_id", "source", "text_hash", "size", "_key", "_bin"))
    checkpoint_dir(docs.sparkSession)
    rows = rows.checkpoint()    # the texts are read once; every step below needs these few numbers

    bins = rows.groupBy("source", "_bin").agg(F.sum("size").alias("_words"))
    targets = source_targets(bins.groupBy("source").agg(F.sum("_words").alias("source_size")), weights, share, max_repeats)
    targets = targets.withColumn("_repeats", F.coalesce(F.floor(F.try_divide("target", "source_size")), F.lit(0)))
    targets = targets.withColumn("_rest", F.col("target") - F.col("_repeats") * F.col("source_size"))
    earlier = Window.partitionBy("source").orderBy("_bin").rowsBetween(Window.unboundedPreceding, -1)
    starts = bins.withColumn("_before", F.coalesce(F.sum("_words").over(earlier), F.lit(0)))
    cut_bins = (starts.join(targets, starts["source"].eqNullSafe(targets["source"]))
                .where(F.col("_before") < F.col("_rest"))
                .groupBy(starts["source"].alias("_source"))
                .agg(F.max(F.struct("_bin", "_before", "_rest")).alias("_cut"))
                .select("_source", F.col("_cut._bin").alias("_cut_bin"), "_cut._before", "_cut._rest"))
    # Inside the bin of the cut: the last document whose middle lies before the budget's end.
    order = Window.partitionBy("_source").orderBy("_key", "doc_id", "text_hash").rowsBetween(Window.unboundedPreceding, -1)
    cuts = (rows.join(cut_bins, rows["source"].eqNullSafe(F.col("_source")) & (F.col("_bin") == F.col("_cut_bin")))
            .withColumn("_sum", F.col("_before") + F.coalesce(F.sum("size").over(order), F.lit(0)) + F.col("size") / 2)
            .groupBy("_source", "_cut_bin")
            .agg(F.max(F.when(F.col("_sum") <= F.col("_rest"), F.struct("_key", "doc_id", "text_hash"))).alias("_cut")))
    plan = targets.join(cuts, targets["source"].eqNullSafe(cuts["_source"]), "left").select(
        F.col("source").alias("_source"), "source_size", "target", "_repeats", "_cut_bin", "_cut").checkpoint()
    if plan.count() <= BROADCAST_SOURCES:
        plan = F.broadcast(plan)
    drawn = (F.col("_bin") < F.col("_cut_bin")) | (
        (F.col("_bin") == F.col("_cut_bin")) & (F.struct("_key", "doc_id", "text_hash") <= F.col("_cut")))
    return rows.join(plan, rows["source"].eqNullSafe(plan["_source"])).select(
        "doc_id", "text_hash", "source", "size", "source_size", "target",
        (F.col("_repeats") + F.coalesce(drawn, F.lit(False)).cast("int")).alias("times"))


def run_source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Words that the standard mix takes from each document of the documents table."""
    mixed = mix_sources(spark.read.parquet(table_path(folder, "documents")),
                        spark.read.parquet(table_path(folder, "labels")))
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("times")).alias("taken"))
