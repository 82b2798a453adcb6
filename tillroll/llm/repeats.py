"""Runs of words that repeat with a period, and texts with such runs cut back to one period.

A run is a stretch of consecutive words in which words one period apart
are identical, as long as it can be without losing that period.

The search follows diagonals: a word that occurred ``lag`` words earlier
extends the match on diagonal ``lag``, and a diagonal that ends has found
a run if its match is long enough.  Following every earlier occurrence of
every word would take time in the square of the text, so a diagonal is
only active where it can be a period: a run of period q matches at
exactly lag q where a window of q to 2q-1 words meets its latest earlier
occurrence.  Window lengths double from step to step, and a window that
occurs once in its text is dropped together with all longer windows that
end there.  A text of n words costs n log n at most; ordinary prose is
done after a few steps.

Words are runs of characters other than ASCII white space.  A null or
empty text has no runs and collapses to an empty text.  Rows are treated
on their own, so repeated rows and null ids need no special care, and
columns other than doc_id and text are neither read nor returned.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillroll.llm.words import NOT_SPACE, Chunk, Words, find_words, mix, text_chunks

MIN_WORDS = 6
MIN_PERIODS = 4


def find_runs(words: Words, min_words: int = MIN_WORDS, min_periods: int = MIN_PERIODS) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First word (index into ``words``), length and period of every run, in text order.

    ``min_periods`` must be 4 or more: shorter runs can hide from the windows.
    """
    count = len(words.row)
    index = np.arange(count)
    place = index - np.searchsorted(words.row, words.row)       # number of the word in its text
    window = mix(words.hash + mix(words.row.astype(np.uint64)))  # windows of ``size`` words, by their last word
    ends, size, found = index, 1, []
    while len(ends):
        order = np.argsort(window[ends], kind="stable")
        held, last = window[ends][order], ends[order]
        again = held[1:] == held[:-1]
        lag = np.zeros(count, np.int64)
        lag[last[1:][again]] = np.diff(last)[again]

        # Diagonals that are active at this size, as stretches of equal lag.
        active = np.flatnonzero((lag > size // 2) & (lag <= size))
        cut = np.flatnonzero((np.diff(active) != 1) | (np.diff(lag[active]) != 0))
        if len(active):
            first, final = active[np.append(0, cut + 1)], active[np.append(cut, len(active) - 1)]
            start = first - size + 1 - lag[first]
            found.append((start, final + 1 - start, lag[first]))

        repeats = np.zeros(count, bool)
        repeats[last[1:][again]] = repeats[last[:-1][again]] = True
        longer = ends[repeats[ends] & (place[ends] >= 2 * size - 1)]
        longer = longer[repeats[longer - size]]
        doubled = np.zeros(count, np.uint64)
        doubled[longer] = mix(window[longer] + mix(window[longer - size] + np.uint64(size)))
        window, ends, size = doubled, longer, 2 * size
    start, length, period = (np.concatenate([part[i] for part in found] or [index[:0]]) for i in range(3))
    long_enough = length >= np.maximum(min_words, min_periods * period)
    start, length, period = start[long_enough], length[long_enough], period[long_enough]
    order = np.lexsort((period, start))
    return start[order], length[order], period[order]


def collapsed_texts(chunk: Chunk, words: Words, start: np.ndarray, length: np.ndarray, period: np.ndarray) -> pa.Array:
    """Every text of a chunk without the words that repeat an earlier period of a run, joined by single blanks."""
    steps = np.zeros(len(words.row) + 1, np.int64)
    np.add.at(steps, start + period, 1)
    np.add.at(steps, start + length, -1)
    kept = np.flatnonzero(np.cumsum(steps[:-1]) == 0)
    # A kept word takes the byte after it along as a blank, unless it is the last of its text.
    ends = words.end[kept].copy()
    followed = np.flatnonzero(words.row[kept[1:]] == words.row[kept[:-1]])
    data = chunk.data.copy()
    data[ends[followed]] = 0x20
    ends[followed] += 1
    inside = np.zeros(len(data) + 1, np.int8)
    inside[words.start[kept]] += 1
    inside[ends] -= 1
    inside = np.cumsum(inside[:-1], dtype=np.int8).astype(bool)
    sizes = np.concatenate([[0], np.cumsum(inside)])[chunk.offsets]
    return pa.StringArray.from_buffers(chunk.rows, pa.py_buffer(sizes.astype(np.int32)), pa.py_buffer(data[inside]))


def collapse_repeats(docs: DataFrame, min_words: int = MIN_WORDS, min_periods: int = MIN_PERIODS) -> DataFrame:
    """Per document (columns doc_id, text): doc_id, n_words, ``runs`` and ``collapsed_text``.

    ``runs`` lists start (word number from 0), length and period in words
    of every run of at least ``min_words`` words and ``min_periods``
    periods, by start and period.  ``collapsed_text`` keeps one period of
    each.
    """
    if min_periods < 4:
        raise ValueError("min_periods must be 4 or more")
    run = T.StructType([T.StructField(name, T.LongType()) for name in ("start", "length", "period")])
    schema = T.StructType([T.StructField("doc_id", docs.schema["doc_id"].dataType), T.StructField("n_words", T.LongType()),
                           T.StructField("runs", T.ArrayType(run)), T.StructField("collapsed_text", T.StringType())])

    def collapse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in text_chunks(batch["text"]):
                words = find_words(chunk, NOT_SPACE)
                start, length, period = find_runs(words, min_words, min_periods)
                first_words = np.searchsorted(words.row, np.arange(chunk.rows + 1))
                rows = words.row[start]
                runs = pa.StructArray.from_arrays(
                    [pa.array(start - first_words[rows]), pa.array(length), pa.array(period)], run.names)
                offsets = np.searchsorted(rows, np.arange(chunk.rows + 1)).astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [batch["doc_id"].slice(chunk.first_row, chunk.rows), pa.array(np.diff(first_words)),
                     pa.ListArray.from_arrays(offsets, runs), collapsed_texts(chunk, words, start, length, period)], schema.names)

    return docs.select("doc_id", "text").mapInArrow(collapse, schema)


def repeat_digests(docs: DataFrame) -> DataFrame:
    """Per document: its number of runs, the longest one, and digests of all runs and of the collapsed text."""
    found = collapse_repeats(docs)
    longest = F.array_max(F.transform("runs", lambda run: F.struct(
        run["length"].alias("length"), (-run["start"]).alias("before"), (-run["period"]).alias("shorter"))))
    listed = F.array_join(F.transform("runs", lambda run: F.concat_ws(",", run["start"], run["length"], run["period"])), "\n")
    return (found.withColumn("_longest", longest)
            .select("doc_id", F.size("runs").cast("long").alias("n_runs"), (-F.col("_longest.before")).alias("start"),
                    F.col("_longest.length").alias("length"), (-F.col("_longest.shorter")).alias("period"),
                    F.expr("1000 * _longest.length div -_longest.shorter").alias("exponent_milli"),
                    F.sha2(F.when(F.size("runs") > 0, F.concat(listed, F.lit("\n"))).otherwise("").cast("binary"), 256).alias("runs_sha256"),
                    F.sha2(F.col("collapsed_text").cast("binary"), 256).alias("collapsed_sha256")))
