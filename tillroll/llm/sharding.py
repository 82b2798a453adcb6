"""Assignment of documents to shards of nearly equal size; equal texts stay together.

Longest-processing-time scheduling: groups sorted by size go, largest
first, to the shard that is least loaded so far, kept in a heap.  The
schedule is sequential, so its input must stay small however large the
corpus is: groups are first bundled by the hash of their text into a
fixed number of bundles per shard.  In a small corpus nearly every group
is a bundle of its own; in a large one a bundle is a thousandth of a
shard, unless one group alone is larger.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillroll.sources.tables import table_path

BUNDLES_PER_SHARD = 1024
SLOT_BLOCKS = 1024


def longest_first(sizes: list[tuple[int, int]], shards: int) -> dict[int, int]:
    """Shard of every bundle, given (size, bundle) pairs."""
    loads = [(0, shard) for shard in range(shards)]
    placed = {}
    for size, bundle in sorted(sizes, key=lambda item: (-item[0], item[1])):
        load, shard = heapq.heappop(loads)
        placed[bundle] = shard
        heapq.heappush(loads, (load + size, shard))
    return placed


def text_size(text: Column) -> Column:
    """UTF-8 bytes of a text plus one; null counts as empty."""
    return F.coalesce(F.octet_length(text), F.lit(0)).cast("long") + 1


def assign_shards(docs: DataFrame, shards: int = 8) -> DataFrame:
    """The rows of ``docs`` with ``shard`` (0 to shards - 1) and ``slot``, a gapless number within the shard.

    Needs columns doc_id and text; columns named shard or slot are
    replaced.  Null and empty texts are equal texts.  Rows that repeat an
    id get slots of their own.
    """
    bundles = shards * BUNDLES_PER_SHARD
    kept = [name for name in docs.columns if name.lower() not in ("shard", "slot")]
    # The row travels as one column, so its names cannot clash with those used here.
    rows = docs.select(
        F.struct(*[F.col(f"`{name}`") for name in kept]).alias("row"), text_size(F.col("text")).alias("size"),
        F.pmod(F.xxhash64(F.coalesce("text", F.lit(""))), F.lit(bundles)).cast("int").alias("bundle"),
        F.struct("doc_id", F.xxhash64("text")).alias("order"))

    def schedule(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sizes = [pair for batch in batches for pair in zip(batch["size"].tolist(), batch["bundle"].tolist())]
        placed = longest_first(sizes, shards)
        yield pd.DataFrame({"bundle": list(placed), "shard": list(placed.values())}, dtype="int32")

    # At most ``bundles`` rows, whatever the size of the corpus: one task and a broadcast.
    placement = (rows.groupBy("bundle").agg(F.sum("size").alias("size"))
                 .repartition(1).mapInPandas(schedule, "bundle int, shard int"))
    placed = rows.join(F.broadcast(placement), "bundle").withColumn(
        "block", F.pmod(F.xxhash64("order"), F.lit(SLOT_BLOCKS)).cast("int"))

    # Slots: rows are numbered inside blocks, and blocks start where the ones before them end.
    earlier = Window.partitionBy("shard").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    starts = (placed.groupBy("shard", "block").agg(F.count("*").alias("rows"))
              .select("shard", "block", F.coalesce(F.sum("rows").over(earlier), F.lit(0)).alias("start")))
    inside = Window.partitionBy("shard", "block").orderBy("order")
    numbered = placed.withColumn("number", F.row_number().over(inside) - 1)
    return numbered.join(F.broadcast(starts), ["shard", "block"]).select(
        *[F.col("row")[name].alias(name) for name in kept], "shard", (F.col("start") + F.col("number")).cast("long").alias("slot"))


def run_shard_assignment(spark: SparkSession, folder: str) -> DataFrame:
    """Shard and slot of every document of the documents table, eight shards of near-equal bytes."""
    docs = spark.read.parquet(table_path(folder, "documents"))
    narrow = assign_shards(docs.select("doc_id", "text"))
    return narrow.select("doc_id", text_size(F.col("text")).alias("size"),
                         F.crc32(F.coalesce("text", F.lit("")).cast("binary")).alias("text_crc32"),
                         F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))
