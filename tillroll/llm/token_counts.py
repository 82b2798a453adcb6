"""Token counts of whole texts under a byte-level BPE tokenizer, without building id lists.

Byte-level BPE never merges across the start of white space, so a text is
the sequence of its pre-tokens (a word with the white space before it)
and its length is the sum of theirs.  Each task finds the distinct
pre-tokens of a batch, counts the pieces of each new one once, joins the
counts to the pre-tokens of every document and sums.  Counts are kept
from batch to batch, so common words are tokenized once per worker.
Nothing is shuffled.

A null text counts as empty.  Repeated rows, empty tables and further
columns (which are not read) need no special care.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from tokenizers import Tokenizer

from tillroll.llm.words import NOT_SPACE, Chunk, find_words, per_row, range_hashes, text_chunks
from tillroll.sources.tables import table_path

KEPT_COUNTS = 2_000_000     # pre-tokens a worker remembers; beyond it, it starts afresh
ENCODE_BATCH = 8192


class PieceCounter:
    """Pieces per pre-token, looked up by hash; unknown ones are tokenized."""

    def __init__(self, tokenizer_file: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_file(tokenizer_file)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.hashes = np.zeros(0, np.uint64)
        self.pieces = np.zeros(0, np.int32)

    def encode_lengths(self, texts: list[str]) -> list[int]:
        lengths: list[int] = []
        for at in range(0, len(texts), ENCODE_BATCH):
            encoded = self.tokenizer.encode_batch_fast(texts[at:at + ENCODE_BATCH], add_special_tokens=False)
            lengths.extend(map(len, encoded))
        return lengths

    def make_room(self) -> None:
        """Forget all counts if there are too many; only between chunks, since a chunk needs all of its own."""
        if len(self.hashes) > KEPT_COUNTS:
            self.hashes, self.pieces = self.hashes[:0], self.pieces[:0]

    def learn(self, hashes: np.ndarray, texts: list[str]) -> None:
        hashes = np.concatenate([self.hashes, hashes])
        pieces = np.concatenate([self.pieces, np.array(self.encode_lengths(texts), np.int32)])
        order = np.argsort(hashes)
        self.hashes, self.pieces = hashes[order], pieces[order]

    def find(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Position of each hash among the known ones, and whether it is known."""
        at = np.searchsorted(self.hashes, hashes)
        at[at == len(self.hashes)] = 0
        return at, self.hashes[at] == hashes if len(self.hashes) else np.zeros(len(hashes), bool)


_counters: dict[str, PieceCounter] = {}


def _ends_in_wide_space(data: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Whether the character before each position is white space outside the six ASCII ones."""
    last, second, third = (data[np.maximum(end - back, 0)] for back in (1, 2, 3))
    general = (third == 0xE2) & (second == 0x80) & ((last <= 0x8A) | np.isin(last, (0xA8, 0xA9, 0xAF)))
    return (((last >= 0x1C) & (last <= 0x1F)) | ((second == 0xC2) & ((last == 0x85) | (last == 0xA0))) | general
            | ((third == 0xE1) & (second == 0x9A) & (last == 0x80))
            | ((third == 0xE2) & (second == 0x81) & (last == 0x9F))
            | ((third == 0xE3) & (second == 0x80) & (last == 0x80)))


def count_chunk(counter: PieceCounter, chunk: Chunk) -> np.ndarray:
    """Tokens of each row of a chunk."""
    words = find_words(chunk, NOT_SPACE)
    # Pre-tokens end with a word or with the row, and start where the one before ended.
    ends = np.union1d(words.end, chunk.offsets[1:][np.diff(chunk.offsets) > 0])
    if not len(ends):
        return np.zeros(chunk.rows, np.int64)
    starts = np.concatenate([[0], ends[:-1]])
    rows = np.searchsorted(chunk.offsets, starts, "right") - 1
    hashes = range_hashes(chunk.data, starts, ends)
    distinct, first, which = np.unique(hashes, return_index=True, return_inverse=True)
    counter.make_room()
    _, known = counter.find(distinct)
    if not known.all():
        raw = chunk.data.tobytes()
        counter.learn(distinct[~known], [raw[starts[i]:ends[i]].decode() for i in first[~known]])
    at, _ = counter.find(distinct)
    tokens = per_row(rows, chunk.rows, counter.pieces[at][which])
    # Where wide white space meets a space, a run of white space crosses the
    # boundary and the sum may differ: such rows are tokenized whole.
    whole = np.unique(words.row[_ends_in_wide_space(chunk.data, words.end)])
    if len(whole):
        texts = [chunk.data[chunk.offsets[r]:chunk.offsets[r + 1]].tobytes().decode() for r in whole]
        tokens[whole] = counter.encode_lengths(texts)
    return tokens


def count_tokens(docs: DataFrame, tokenizer_file: str, token_limit: int = 1024) -> DataFrame:
    """Per document: doc_id, n_bytes, n_tokens, and whether n_tokens exceeds ``token_limit``.

    ``tokenizer_file`` must be readable on every executor.  Special
    strings inside texts are handled as the tokenizer does by default.
    """
    id_type = docs.schema["doc_id"].dataType
    schema = T.StructType([T.StructField("doc_id", id_type), T.StructField("n_bytes", T.LongType()),
                           T.StructField("n_tokens", T.LongType())])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if tokenizer_file not in _counters:
            _counters[tokenizer_file] = PieceCounter(tokenizer_file)
        for batch in batches:
            parts = [(np.diff(c.offsets), count_chunk(_counters[tokenizer_file], c)) for c in text_chunks(batch["text"])]
            sizes, tokens = (np.concatenate([p[i] for p in parts] or [np.zeros(0, np.int64)]) for i in (0, 1))
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(sizes), pa.array(tokens)],
                                             ["doc_id", "n_bytes", "n_tokens"])

    counted = docs.select("doc_id", "text").mapInArrow(count, schema)
    return counted.withColumn("over_limit", F.col("n_tokens") > token_limit)


def run_token_counts(spark: SparkSession, folder: str, tokenizer_folder: str | None = None) -> DataFrame:
    """Token counts of the documents table with the 50k byte-level vocabulary."""
    tokenizer_file = os.path.join(tokenizer_folder or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return count_tokens(spark.read.parquet(table_path(folder, "documents")), tokenizer_file)
