"""Document quality from labelled lines.

A conditional random field marks every line of a text as content or
boilerplate; texts whose content share is too small are rejected, and so
are texts that are very short or repeat themselves.  The field learns
from documents with a known quality: all lines of a good document count
as content, all lines of a bad one as boilerplate.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillroll.llm.line_crf import CONTENT, LineModel, fit, viterbi
from tillroll.llm.words import NOT_SPACE, Chunk, Words, find_words, mix, per_row, range_hashes, text_chunks, window_hashes
from tillroll.sources.tables import table_path

SYMBOLS = b"#*$%&|<>"
TRAINING_DOCUMENTS = 1000       # documents of each quality that the field is fitted to
MIN_WORDS = 20
REPEAT_WINDOW = 8
MAX_REPEAT_PERCENT = 30
MIN_CONTENT_SHARE = 0.5


def _members(characters: bytes) -> np.ndarray:
    table = np.zeros(256, bool)
    table[list(characters)] = True
    return table


CAPITALS = _members(bytes(range(ord("A"), ord("Z") + 1)))
SMALL_OR_ACCENTED = _members(bytes(range(ord("a"), ord("z") + 1)) + bytes(range(0xC0, 0x100)))
DIGITS = _members(b"0123456789")
IS_SYMBOL = _members(SYMBOLS)
STRONG_MARKS = _members(b"!?=_{}[]\\/@")
SENTENCE_ENDS = _members(b".!?:\"')")
STARTS_CHARACTER = ~_members(bytes(range(0x80, 0xC0)))


def _repeated(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each key: whether it occurs more than once, and whether it occurred before."""
    order = np.argsort(keys, kind="stable")
    same = keys[order][1:] == keys[order][:-1]
    later = np.zeros(len(keys), bool)
    later[order[1:][same]] = True
    shared = later.copy()
    shared[order[:-1][same]] = True
    return shared, later


def _within_rows(hashes: np.ndarray, rows: np.ndarray) -> np.ndarray:
    return mix(hashes + mix(rows.astype(np.uint64)))


def repeated_words(words: Words, rows: int) -> np.ndarray:
    """Words of each row that lie in a window of eight words found twice or more in it."""
    first, hashes = window_hashes(words, REPEAT_WINDOW)
    shared, _ = _repeated(_within_rows(hashes, words.row[first]))
    edges = np.zeros(len(words.row) + 1, np.int64)
    np.add.at(edges, first[shared], 1)
    np.add.at(edges, first[shared] + REPEAT_WINDOW, -1)
    return per_row(words.row[np.cumsum(edges)[:-1] > 0], rows)


class Lines:
    """The lines of a chunk that hold a word: row, length in characters, repetition, and features."""

    def __init__(self, chunk: Chunk, words: Words):
        breaks = np.flatnonzero(chunk.data == 0x0A)
        start = np.union1d(chunk.offsets[:-1], breaks + 1)
        start = start[start < len(chunk.data)]
        end = np.concatenate([start[1:], [len(chunk.data)]])[:len(start)]
        end = end - (chunk.data[end - 1] == 0x0A)
        n_words = np.searchsorted(words.start, end) - np.searchsorted(words.start, start)
        start, end, n_words = (part[n_words > 0] for part in (start, end, n_words))
        self.row = np.searchsorted(chunk.offsets, start, "right") - 1

        def count(members: np.ndarray) -> np.ndarray:
            sums = np.concatenate([[0], np.cumsum(members[chunk.data])])
            return sums[end] - sums[start]

        self.size = count(STARTS_CHARACTER)
        self.repeats = _repeated(_within_rows(range_hashes(chunk.data, start, end), self.row))[1]
        capitals, symbols, marks = count(CAPITALS), count(IS_SYMBOL), count(STRONG_MARKS)
        letters = capitals + count(SMALL_OR_ACCENTED)
        last = chunk.data[end - 1] if len(end) else end
        self.features = np.stack([
            np.ones(len(start), bool), self.size < 30, self.size > 100, n_words <= 3, n_words > 12,
            letters < 0.7 * self.size, letters < 0.5 * self.size, capitals > 0.3 * letters, capitals > 0.7 * letters,
            symbols > 0, symbols > 0.03 * self.size, symbols > 0.1 * self.size, marks > 0.03 * self.size,
            count(DIGITS) > 0.1 * self.size, SENTENCE_ENDS[last], self.size > 12 * n_words, self.repeats,
        ], axis=1).astype(np.float64)


def train_line_model(docs: DataFrame, quality: DataFrame, documents: int = TRAINING_DOCUMENTS) -> LineModel:
    """Fit the field to at most ``documents`` documents of each quality (doc_id, quality 0 or 1).

    They are those with the smallest hash of their id.  Only line features
    reach the driver.  Without labelled documents every line is content.
    """
    chosen = [quality.where(F.col("quality") == value).select(F.col("doc_id").alias("_doc"), "quality").distinct()
              .orderBy(F.xxhash64("_doc"), "_doc").limit(documents) for value in (0, 1)]
    labelled = (docs.select("doc_id", "text").join(F.broadcast(chosen[0].union(chosen[1])), F.col("doc_id") == F.col("_doc"))
                .select("doc_id", "quality", "text"))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in text_chunks(batch["text"]):
                lines = Lines(chunk, find_words(chunk, NOT_SPACE))
                codes = lines.features.astype(np.int64) @ (1 << np.arange(lines.features.shape[1]))
                ends = np.searchsorted(lines.row, np.arange(chunk.rows + 1)).astype(np.int32)
                part = batch.slice(chunk.first_row, chunk.rows)
                yield pa.RecordBatch.from_arrays([part["doc_id"], part["quality"].cast(pa.int64()),
                                                  pa.ListArray.from_arrays(ends, pa.array(codes))], ["doc_id", "quality", "lines"])

    schema = T.StructType([T.StructField("doc_id", docs.schema["doc_id"].dataType), T.StructField("quality", T.LongType()),
                           T.StructField("lines", T.ArrayType(T.LongType()))])
    rows = sorted(labelled.mapInArrow(encode, schema).where("size(lines) > 0").collect(), key=lambda r: (r.doc_id, r.lines))
    width = Lines(Chunk(0, np.zeros(0, np.uint8), np.zeros(1, np.int64)), Words(*[np.zeros(0, np.int64)] * 4)).features.shape[1]
    if len({row.quality for row in rows}) < 2:
        return LineModel(np.zeros((width, 2)), np.zeros((2, 2)))
    lengths = np.array([len(row.lines) for row in rows])
    codes = np.concatenate([row.lines for row in rows])
    features = (codes[:, None] >> np.arange(width) & 1).astype(np.float64)
    return fit(features, lengths, np.repeat([0 if row.quality else 1 for row in rows], lengths))


MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def judge_chunk(chunk: Chunk, model: LineModel) -> dict[str, np.ndarray]:
    """The measures and the content share of each row of a chunk."""
    words = find_words(chunk, NOT_SPACE)
    lines = Lines(chunk, words)
    characters = np.concatenate([[0], np.cumsum(STARTS_CHARACTER[chunk.data])])
    symbols = np.concatenate([[0], np.cumsum(IS_SYMBOL[chunk.data])])
    labels = viterbi(model, lines.features, per_row(lines.row, chunk.rows))
    size = per_row(lines.row, chunk.rows, lines.size)
    content = per_row(lines.row, chunk.rows, lines.size * (labels == CONTENT))
    return {
        "n_words": per_row(words.row, chunk.rows),
        "word_chars": per_row(words.row, chunk.rows, characters[words.end] - characters[words.start]),
        "n_symbols": symbols[chunk.offsets[1:]] - symbols[chunk.offsets[:-1]],
        "n_dup_lines": per_row(lines.row[lines.repeats], chunk.rows),
        "n_repeat_words": repeated_words(words, chunk.rows),
        "content_share": content / np.maximum(size, 1),
    }


def judge_documents(docs: DataFrame, model: LineModel) -> DataFrame:
    """The rows of ``docs`` with their measures, ``content_share``, ``base_failed`` and ``kept``.

    Needs column text; added columns replace those of the same names.  A
    null or empty text has no words and fails.  Texts are judged one by
    one, so order, ties and repeated rows do not matter.
    """
    added = [*MEASURES, "content_share"]
    kept = [field for field in docs.schema if field.name.lower() not in (*added, "base_failed", "kept")]
    schema = T.StructType([*kept, *(T.StructField(name, T.LongType()) for name in MEASURES),
                           T.StructField("content_share", T.DoubleType())])
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in text_chunks(batch["text"]):
                found = judge_chunk(chunk, shared.value)
                part = batch.slice(chunk.first_row, chunk.rows)
                yield pa.RecordBatch.from_arrays([*part.columns, *(pa.array(found[name]) for name in added)],
                                                 [*part.schema.names, *added])

    judged = docs.select(*[F.col(f"`{field.name}`") for field in kept]).mapInArrow(judge, schema)
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words"))
    return judged.withColumn("base_failed", failed).withColumn(
        "kept", ~F.col("base_failed") & (F.col("content_share") >= MIN_CONTENT_SHARE))


def run_document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Verdict on every document of the documents table, learned from the labels table."""
    docs = spark.read.parquet(table_path(folder, "documents"))
    model = train_line_model(docs, spark.read.parquet(table_path(folder, "labels")))
    return judge_documents(docs.select("doc_id", "text"), model).drop("text")
