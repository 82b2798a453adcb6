"""Removal of lines that many documents share, with DataFrame operations only.

A line's key is the line without white space at its ends and in lower
case (A-Z).  Keys of some length that occur in several documents keep
their lines in one document, the one with the largest id, and lose them
everywhere else.

Only hashes travel.  They are range-partitioned by (hash, document,
position), so the lines of one very common key spread over as many tasks
as they need; each range is summed up per key before the few totals are
shuffled.  What comes back to the documents is one sparse bitmap per
document (64 lines to a word, words without a dropped line left out),
never text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.session import checkpoint_dir
from tillroll.sources.tables import table_path

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
BLANKS = " \t\n\x0b\x0c\r"


def _lines(text: Column) -> Column:
    return F.split(F.coalesce(text, F.lit("")), "\n", -1)


def _row_key(df: DataFrame) -> list[Column]:
    """A row is known by its id and text, so that rows that repeat an id stay apart."""
    return [F.col("doc_id").alias("_doc"), F.xxhash64("text").alias("_text_hash")]


def shared_line_bitmaps(docs: DataFrame, min_chars: int = 40, min_docs: int = 5) -> DataFrame:
    """Per document that loses lines: _doc, _text_hash and ``dropped``, a map from word number to 64 line bits."""
    checkpoint_dir(docs.sparkSession)
    folded = F.translate(F.coalesce("text", F.lit("")), UPPER, LOWER)
    lines = (docs.select(*_row_key(docs), F.posexplode(F.split(folded, "\n", -1)).alias("_line", "_key"))
             .withColumn("_key", F.btrim("_key", F.lit(BLANKS)))
             .where(F.length("_key") >= min_chars)
             .select(F.xxhash64("_key").alias("_h"), F.hash("_key").alias("_g"),
                     F.coalesce("_doc", F.lit(-2**63)).alias("_holder"), "_doc", "_text_hash", "_line")
             .checkpoint())      # texts are split once; drawing the ranges and both sums read these numbers
    ranged = lines.repartitionByRange("_h", "_g", "_holder").sortWithinPartitions("_h", "_g", "_holder", "_line")
    # All lines of one key in one document share a range: no shuffle here.
    held = ranged.groupBy("_h", "_g", "_holder").agg(
        F.collect_list(F.struct("_doc", "_text_hash", "_line")).alias("_places"))
    keepers = (held.groupBy("_h", "_g").agg(F.count("*").alias("_docs"), F.max("_holder").alias("_keeper"))
               .where(F.col("_docs") >= min_docs).drop("_docs"))
    lost = (held.join(keepers, ["_h", "_g"]).where(F.col("_holder") < F.col("_keeper"))
            .select(F.inline("_places")))
    words = lost.groupBy("_doc", "_text_hash", F.floor(F.col("_line") / 64).cast("int").alias("_word")).agg(
        F.bit_or(F.expr("shiftleft(1L, _line % 64)")).alias("_bits"))
    return words.groupBy("_doc", "_text_hash").agg(
        F.map_from_entries(F.collect_list(F.struct("_word", "_bits"))).alias("dropped"))


def drop_shared_lines(docs: DataFrame, min_chars: int = 40, min_docs: int = 5) -> DataFrame:
    """Documents (columns doc_id, text) with ``kept_text``, ``n_lines`` and ``n_dropped``.

    A null or empty text is one empty line.  Rows that repeat a document
    id count as one document; a null id counts as the smallest.  Other
    columns of ``docs`` are not returned.
    """
    bitmaps = shared_line_bitmaps(docs, min_chars, min_docs)
    rows = docs.select("doc_id", "text", F.xxhash64("text").alias("_row_hash"))
    joined = rows.join(bitmaps, F.col("doc_id").eqNullSafe(F.col("_doc"))
                       & (F.col("_row_hash") == F.col("_text_hash")), "left")
    lines = _lines(F.col("text"))

    def stays(_line: Column, number: Column) -> Column:
        word = F.coalesce(F.try_element_at("dropped", F.floor(number / 64).cast("int")), F.lit(0).cast("long"))
        return F.getbit(word, number % 64) == 0

    kept = F.when(F.col("dropped").isNull(), lines).otherwise(F.filter(lines, stays))
    return (joined.select("doc_id", F.size(lines).cast("long").alias("n_lines"), kept.alias("_kept"))
            .select("doc_id", "n_lines", (F.col("n_lines") - F.size("_kept")).alias("n_dropped"),
                    F.array_join("_kept", "\n").alias("kept_text")))


def run_shared_line_removal(spark: SparkSession, folder: str) -> DataFrame:
    """Digest of every document of the documents table after its shared lines are dropped."""
    kept = drop_shared_lines(spark.read.parquet(table_path(folder, "documents")))
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2(F.col("kept_text").cast("binary"), 256).alias("kept_sha256"))
