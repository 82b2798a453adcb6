"""Benchmark decontamination: find passages of test items inside training documents.

Every shard of documents (an Arrow batch) gets an FM-index over its
words.  The test items' phrases (ten consecutive words each) are searched
backwards through the index's wavelet tree, occurrences are located by
sampled suffix positions, and overlapping ones are merged into spans to
remove.

A phrase can only lie in a run of words that all occur in test items, so
only such runs enter the index; they are found by hash in one pass over
the whole text.  The phrases travel to the tasks in blocks of bounded
size, one search after the other within the same task; documents are
never shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillroll.llm.fm_index import FMIndex
from tillroll.llm.words import ALPHANUMERIC, find_words, text_chunks
from tillroll.sources.tables import table_path

PHRASE_WORDS = 10
BLOCK_BYTES = 16 << 20
SHARD_BYTES = 64 << 20


class Phrases(NamedTuple):
    """Distinct phrases of a block of items, by length, as positions in a sorted vocabulary."""
    vocabulary: np.ndarray
    by_length: dict[int, np.ndarray]        # length -> phrases x words
    items: dict[int, list[list[str]]]       # length -> ids of the items that hold each phrase


def item_phrases(ids: list[str], texts: list[str], width: int = PHRASE_WORDS) -> Phrases:
    """Phrases of ``width`` consecutive words; an item of fewer words is one phrase."""
    found: dict[tuple[int, ...], set[str]] = {}
    for chunk in text_chunks(pa.array(texts, pa.string())):
        words = find_words(chunk, ALPHANUMERIC, fold_case=True)
        edges = np.searchsorted(words.row, np.arange(chunk.rows + 1))
        for row, (begin, end) in enumerate(zip(edges[:-1], edges[1:])):
            hashes = words.hash[begin:end].tolist()
            for at in range(max(len(hashes) - width, 0) + 1 if hashes else 0):
                found.setdefault(tuple(hashes[at:at + width]), set()).add(ids[chunk.first_row + row])
    vocabulary = np.unique(np.array([h for phrase in found for h in phrase], np.uint64))
    by_length, items = {}, {}
    for length in {len(phrase) for phrase in found}:
        chosen = [phrase for phrase in found if len(phrase) == length]
        by_length[length] = np.searchsorted(vocabulary, np.array(chosen, np.uint64)) + 1
        items[length] = [sorted(found[phrase]) for phrase in chosen]
    return Phrases(vocabulary, by_length, items)


def search_texts(texts: pa.Array, phrases: Phrases) -> tuple[np.ndarray, list[list[tuple[int, int]]], list[set[str]]]:
    """Words, merged spans of hit words, and ids of the items found, for each text."""
    shortest = min(phrases.by_length, default=PHRASE_WORDS)
    counts = np.zeros(len(texts), np.int64)
    symbols, rows, places = [np.zeros(1, np.int64)], [np.zeros(1, np.int64)], [np.zeros(1, np.int64)]
    for chunk in text_chunks(texts):
        words = find_words(chunk, ALPHANUMERIC, fold_case=True)
        counts[chunk.first_row:chunk.first_row + chunk.rows] = np.bincount(words.row, minlength=chunk.rows)
        if not len(words.hash) or not len(phrases.vocabulary):
            continue
        at = np.minimum(np.searchsorted(phrases.vocabulary, words.hash), len(phrases.vocabulary) - 1)
        known = phrases.vocabulary[at] == words.hash
        # Runs of known words inside one text, long enough for the shortest phrase.
        breaks = np.flatnonzero((known[1:] != known[:-1]) | (words.row[1:] != words.row[:-1])) + 1
        begin, end = np.concatenate([[0], breaks]), np.concatenate([breaks, [len(known)]])
        runs = known[begin] & (end - begin >= shortest)
        inside = np.zeros(len(known) + 1, np.int64)
        np.add.at(inside, begin[runs], 1)
        np.add.at(inside, end[runs], -1)
        chosen = np.flatnonzero(np.cumsum(inside)[:-1])
        # A separator goes before every run.
        starts = np.searchsorted(chosen, begin[runs])
        first_word = np.searchsorted(words.row, words.row[chosen])
        symbols.append(np.insert(at[chosen] + 1, starts, 0))
        rows.append(np.insert(words.row[chosen] + chunk.first_row, starts, -1))
        places.append(np.insert(chosen - first_word, starts, -1))
    text, row, place = (np.concatenate(parts) for parts in (symbols, rows, places))
    spans: list[list[tuple[int, int]]] = [[] for _ in range(len(texts))]
    items: list[set[str]] = [set() for _ in range(len(texts))]
    if len(text) == 1:
        return counts, spans, items
    index = FMIndex(text, len(phrases.vocabulary) + 1)
    hits = []
    for length, wanted in phrases.by_length.items():
        low, high = index.find(wanted)
        phrase = np.repeat(np.arange(len(wanted)), high - low)
        offset = np.arange(len(phrase)) - np.repeat(np.cumsum(high - low) - (high - low), high - low)
        position = index.locate(low[phrase] + offset)
        for which, at in zip(phrase.tolist(), position.tolist()):
            items[row[at]].update(phrases.items[length][which])
            hits.append((int(row[at]), int(place[at]), int(place[at]) + length))
    for owner, begin, end in sorted(hits):
        if spans[owner] and begin <= spans[owner][-1][1]:
            spans[owner][-1] = (spans[owner][-1][0], max(end, spans[owner][-1][1]))
        else:
            spans[owner].append((begin, end))
    return counts, spans, items


def _merged(spans: list[dict]) -> list[tuple[int, int]]:
    merged: list[tuple[int, int]] = []
    for begin, end in sorted((s["begin"], s["end"]) for s in spans):
        if merged and begin <= merged[-1][1]:
            merged[-1] = (merged[-1][0], max(end, merged[-1][1]))
        else:
            merged.append((begin, end))
    return merged


def find_contamination(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The rows of ``docs`` with the benchmark passages that they hold.

    ``docs`` needs column text, ``benchmark`` item_id and text.  Added
    columns (which replace columns of these names): ``n_words``;
    ``removal_spans``, disjoint ranges of word numbers in order; and
    ``found_items``, the ids of the items found, as sorted strings.  Words
    are runs of letters, digits and non-ASCII characters in lower case.
    Null texts have no words; items without words or id find nothing.
    """
    added = ("n_words", "removal_spans", "found_items")
    kept = [field for field in docs.schema if field.name.lower() not in added]
    span = T.StructType([T.StructField("begin", T.LongType()), T.StructField("end", T.LongType())])
    schema = T.StructType([*kept, T.StructField("n_words", T.LongType()), T.StructField("removal_spans", T.ArrayType(span)),
                           T.StructField("found_items", T.ArrayType(T.StringType()))])
    names = [field.name for field in schema]

    usable = benchmark.select(F.col("item_id").cast("string").alias("item_id"), "text").dropna()
    volume = usable.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()[0]
    blocks = 1 + volume // BLOCK_BYTES
    result = docs.select(*[F.col(f"`{field.name}`") for field in kept], F.lit(0).cast("long").alias("n_words"),
                         F.array().cast(T.ArrayType(span)).alias("removal_spans"),
                         F.array().cast("array<string>").alias("found_items"))
    for block in range(blocks):
        items = usable.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).collect()
        shared = docs.sparkSession.sparkContext.broadcast(item_phrases([i.item_id for i in items], [i.text for i in items]))

        def search(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            for whole in batches:
                rows = max(1, int(whole.num_rows * SHARD_BYTES / max(whole["text"].nbytes, SHARD_BYTES)))
                for batch in (whole.slice(at, rows) for at in range(0, whole.num_rows, rows)):
                    counts, spans, found = search_texts(batch["text"], shared.value)
                    before = zip(batch["removal_spans"].to_pylist(), batch["found_items"].to_pylist())
                    for at, (old_spans, old_items) in enumerate(before):
                        if old_spans:
                            spans[at] = _merged([*old_spans, *({"begin": b, "end": e} for b, e in spans[at])])
                            found[at].update(old_items)
                    columns = {"n_words": pa.array(counts), "removal_spans": pa.array(
                        [[{"begin": b, "end": e} for b, e in row] for row in spans], batch.schema.field("removal_spans").type),
                        "found_items": pa.array([sorted(row) for row in found], pa.list_(pa.string()))}
                    yield pa.RecordBatch.from_arrays([columns.get(n, batch.column(i)) for i, n in enumerate(names)], names)

        result = result.mapInArrow(search, schema)
    return result


def run_benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Contamination of every document of the documents table by the benchmark table."""
    found = find_contamination(spark.read.parquet(table_path(folder, "documents")).select("doc_id", "text"),
                               spark.read.parquet(table_path(folder, "benchmark")))
    n_hit = F.aggregate("removal_spans", F.lit(0).cast("long"), lambda total, span: total + span["end"] - span["begin"])
    return found.select("doc_id", "n_words", n_hit.alias("n_hit"), F.size("found_items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("found_items", ",").cast("binary"), 256).alias("items_sha256"),
                        (F.size("removal_spans") > 0).alias("contaminated"))
