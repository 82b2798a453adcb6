"""Near-duplicate documents: all pairs whose word n-grams have a Jaccard similarity over a threshold.

The overlaps of all pairs are the product of the document-by-n-gram
incidence matrix with its transpose.  It is computed in blocks, and only
where similar pairs can be:

1. Texts with equal n-gram sets are one row of the matrix.
2. Rows are brought into groups by 64 bands of four minimum hashes each.
   Neighbours in a band are chained if their sizes allow the similarity,
   so a group costs its number of rows, not of pairs.  A pair at the
   threshold shares no band with a probability of 3 in 10^11.
3. Inside a group the overlap counts are added up over blocks of columns,
   and every pair is held against the exact bound for its sizes.  A large
   group is cut into slices, and every two slices meet in one task.  A
   task returns which rows hang together, not every pair.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillroll.llm.components import local_roots
from tillroll.llm.words import NOT_SPACE, Chunk, Words, find_words, mix, per_row, text_chunks, window_hashes
from tillroll.operators.components import connected_components
from tillroll.session import checkpoint_dir
from tillroll.sources.tables import table_path

NGRAM_WORDS = 5
SIMILARITY_PERCENT = 75
BANDS, BAND_HASHES = 64, 4
SLICE_SETS = 1000           # rows of a large group that one slice takes
SLICE_NGRAMS = 1_000_000
COLUMN_BLOCK = 2048
FLIPS, FACTORS = np.random.default_rng(5).integers(1, 1 << 63, (2, BANDS, BAND_HASHES), dtype=np.uint64)
FACTORS |= np.uint64(1)


def ngram_sets(chunk: Chunk) -> tuple[np.ndarray, np.ndarray]:
    """Row and hash of the distinct n-grams of each row; a text of fewer words is one n-gram."""
    words = find_words(chunk, NOT_SPACE, fold_case=True)
    first, found = window_hashes(words, NGRAM_WORDS)
    rows, hashes = [words.row[first]], [found]
    counts = per_row(words.row, chunk.rows)[words.row]
    for width in range(1, NGRAM_WORDS):
        short = Words(*(part[counts == width] for part in words))
        first, found = window_hashes(short, width)
        rows.append(short.row[first])
        hashes.append(mix(found + np.uint64(width)))
    row, ngram = np.concatenate(rows), np.concatenate(hashes)
    order = np.argsort(ngram)
    order = order[np.argsort(row[order].astype(np.uint16 if chunk.rows < 1 << 16 else np.int64), kind="stable")]
    row, ngram = row[order], ngram[order]
    new = np.ones(len(row), bool)
    new[1:] = (row[1:] != row[:-1]) | (ngram[1:] != ngram[:-1])
    return row[new], ngram[new]


def set_keys(ngrams: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """A 64-bit key of each row's set that equal sets share."""
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mix(ngrams))])
    ends = np.cumsum(sizes)
    return mix(sums[ends] - sums[ends - sizes] + mix(sizes.astype(np.uint64))).view(np.int64)


def band_hashes(ngrams: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The bands of every set, as sets x bands; no set may be empty."""
    starts = np.cumsum(sizes) - sizes
    bands = np.zeros((len(sizes), BANDS), np.uint64)
    for band in range(BANDS if len(sizes) else 0):
        for flip, factor in zip(FLIPS[band], FACTORS[band]):
            bands[:, band] = mix(bands[:, band] + np.minimum.reduceat((ngrams ^ flip) * factor, starts))
    return mix(bands + np.arange(BANDS, dtype=np.uint64)).view(np.int64)


def document_sets(docs: DataFrame, whole: bool) -> DataFrame:
    """``docs`` without text, with size (``n``) and ``key`` of each n-gram set.

    ``hashes`` has its n-grams if ``whole``, else its bands; of equal sets
    in one chunk only the first has bands listed.
    """
    kept = [field for field in docs.schema if field.name != "text"]
    schema = T.StructType([*kept, T.StructField("n", T.LongType()), T.StructField("key", T.LongType()),
                           T.StructField("hashes", T.ArrayType(T.LongType()))])

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in text_chunks(batch["text"]):
                rows, ngrams = ngram_sets(chunk)
                sizes = per_row(rows, chunk.rows)
                keys = set_keys(ngrams, sizes)
                values, lengths = ngrams.view(np.int64), sizes
                if not whole:
                    listed = np.zeros(chunk.rows, bool)
                    listed[np.unique(keys, return_index=True)[1]] = True
                    listed &= sizes > 0
                    values = band_hashes(ngrams[listed[rows]], sizes[listed]).ravel()
                    lengths = listed * BANDS
                offsets = np.concatenate([[0], np.cumsum(lengths)]).astype(np.int32)
                part = batch.slice(chunk.first_row, chunk.rows)
                yield pa.RecordBatch.from_arrays([*(part[field.name] for field in kept), pa.array(sizes), pa.array(keys),
                                                  pa.ListArray.from_arrays(offsets, pa.array(values))], schema.names)

    return docs.mapInArrow(find, schema)


def _stars(left: np.ndarray, right: np.ndarray) -> pa.RecordBatch:
    nodes, roots = local_roots(left, right)
    return pa.RecordBatch.from_arrays([pa.array(nodes[nodes != roots]), pa.array(roots[nodes != roots])], ["node", "root"])


def chain_neighbours(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Link neighbours in a stream of (band, n, key) in that order, as far as their sizes allow the similarity."""
    last = [np.zeros(0, np.int64)] * 3
    for batch in batches:
        band, size, key = (np.concatenate([old, column.to_numpy()]) for old, column in zip(last, batch.columns))
        linked = (band[1:] == band[:-1]) & (key[1:] != key[:-1]) & (100 * size[:-1] >= SIMILARITY_PERCENT * size[1:])
        yield _stars(key[:-1][linked], key[1:][linked])
        last = [band[-1:], size[-1:], key[-1:]]


def similar_sets(table: pa.Table) -> pa.Table:
    """Multiply a block of sets (n, key, hashes) with itself and link those that are similar enough."""
    keys, first = np.unique(table["key"].to_numpy(), return_index=True)
    sizes = table["n"].to_numpy()[first].astype(np.float64)
    hashes = table["hashes"].combine_chunks()
    ngrams = np.concatenate([hashes[int(row)].values.to_numpy() for row in first])
    row = np.repeat(np.arange(len(keys)), sizes.astype(np.int64))
    _, column, held = np.unique(ngrams, return_inverse=True, return_counts=True)
    shared = held[column] > 1
    row, column = row[shared], np.unique(column[shared], return_inverse=True)[1]
    order = np.argsort(column, kind="stable")
    row, column = row[order], column[order]
    overlap = np.zeros((len(keys), len(keys)), np.float32)
    for start in range(0, int(column.max(initial=-1)) + 1, COLUMN_BLOCK):
        begin, end = np.searchsorted(column, (start, start + COLUMN_BLOCK))
        incidence = np.zeros((len(keys), COLUMN_BLOCK), np.float32)
        incidence[row[begin:end], column[begin:end] - start] = 1
        overlap += incidence @ incidence.T
    left, right = np.nonzero(np.triu(overlap, 1))
    both = overlap[left, right].astype(np.float64)
    similar = 100 * both >= SIMILARITY_PERCENT * (sizes[left] + sizes[right] - both)
    return pa.Table.from_batches([_stars(keys[left[similar]], keys[right[similar]])])


def document_key() -> Column:
    """What a document is known by: its id and text.  Keys without id come last."""
    return F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", F.xxhash64("text").alias("text_hash"))


def near_duplicate_classes(docs: DataFrame) -> DataFrame:
    """Per document (columns doc_id, text): doc_id, n_shingles, component_id, ``key`` and ``class_key``.

    Two documents are linked when the Jaccard similarity of their sets of
    five-word n-grams is 0.75 or more; ``component_id`` is the smallest
    doc_id that links lead to, null if none of them has an id.  Documents
    without words are linked with nothing.  Rows that repeat an id are
    documents of their own with the same id.  ``class_key`` is the smallest
    ``document_key`` of the class.
    """
    docs = docs.select(document_key().alias("doc_id"), "text")
    checkpoint_dir(docs.sparkSession)
    sets = document_sets(docs, whole=False).checkpoint()
    firsts = sets.where("n > 0").groupBy("key").agg(F.min("doc_id").alias("first_id"), F.first("n").alias("n"))

    bands = (sets.select(F.explode("hashes").alias("band"), "n", "key")
             .repartition("band").sortWithinPartitions("band", "n", "key"))
    groups = connected_components(bands.mapInArrow(chain_neighbours, "node long, root long"))
    members = firsts.join(groups.toDF("key", "group"), "key")
    slices = members.groupBy("group").agg(F.greatest(
        F.ceil(F.count("*") / SLICE_SETS), F.ceil(F.sum("n") / SLICE_NGRAMS)).cast("int").alias("slices"))
    wanted = members.join(slices, "group").select(
        F.col("first_id").alias("doc_id"), F.col("key").alias("wanted"), "group", "slices")

    # Copies without id share a key, and one of them is enough.
    texts = docs.where("not doc_id.no_id").union(docs.where("doc_id.no_id").dropDuplicates(["doc_id"]))
    blocks = (document_sets(texts.join(wanted, "doc_id"), whole=True).where("key = wanted")
              .withColumn("own", F.pmod("key", F.col("slices")).cast("int"))
              .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("slices") - 1)))
              .groupBy("group", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high")))
    roots = connected_components(blocks.applyInArrow(similar_sets, "node long, root long")).toDF("key", "root")

    named = firsts.join(roots, "key", "left").select("key", "first_id", F.coalesce("root", "key").alias("root"))
    smallest = named.groupBy("root").agg(F.min("first_id").alias("component_id"))
    linked = (sets.where("n > 0").join(named.join(smallest, "root").select("key", "component_id"), "key")
              .select("doc_id", "n", "component_id").union(sets.where("n = 0").select("doc_id", "n", "doc_id")))
    return linked.select("doc_id.doc_id", F.col("n").alias("n_shingles"), F.col("component_id.doc_id").alias("component_id"),
                         F.col("doc_id").alias("key"), F.col("component_id").alias("class_key"))


def run_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate classes of the documents table."""
    return near_duplicate_classes(spark.read.parquet(table_path(folder, "documents"))).drop("key", "class_key")
