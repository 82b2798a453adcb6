"""Documents packed as token ids into sequences of fixed length, with little padding.

Every document is the ids of its text and an end mark.  Full sequences are
cut from long documents.  What is left of each is shorter than a sequence
and stays whole: first-fit decreasing puts the leftovers, longest first,
each into the first sequence with room.  A tournament tree over the free
room of all sequences finds it in logarithmic time.  The few sequences
that are far from full in the end are joined and cut anew, so that a group
has one such sequence at most.

The sequences of different groups have nothing to do with each other.
Rows are dealt to tasks by a hash and sorted by it, so every group is a
random mix of the corpus, a repeated task forms the same groups, and a
worker holds the leftovers of one group at a time.  Wholly equal rows go
to one task, which passes them on group by group like any others.

A null text is an empty one and gives the end mark alone.  Rows that
repeat an id are documents of their own.  Columns other than doc_id and
text are not read.
"""

from __future__ import annotations

import json
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from tillroll.sources.tables import table_path

SEQUENCE_TOKENS = 1024
END_MARK = 0
GROUP_DOCUMENTS = 16_384
LOOSE_TOKENS = 64           # a sequence with more room than this at the end is cut anew

# How byte-level vocabularies split a text before they merge bytes.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def load_encoding(tokenizer_file: str) -> tiktoken.Encoding:
    """The byte-level vocabulary of a tokenizer file, in an engine that merges several times as fast."""
    with open(tokenizer_file, encoding="utf-8") as file:
        content = json.load(file)
    if content["normalizer"] or content["pre_tokenizer"]["type"] != "ByteLevel" or content["pre_tokenizer"]["add_prefix_space"]:
        raise ValueError(f"{tokenizer_file} is not a plain byte-level vocabulary")
    # Such files write printable bytes as themselves and the others as the characters from 256 on.
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = sorted(set(range(256)) - set(printable))
    value = {chr(byte): byte for byte in printable} | {chr(256 + i): byte for i, byte in enumerate(others)}
    special = {token["content"]: token["id"] for token in content["added_tokens"]}
    ranks = {bytes(map(value.get, piece)): rank for piece, rank in content["model"]["vocab"].items() if piece not in special}
    return tiktoken.Encoding("byte-level", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens=special)


def first_fit_decreasing(lengths: np.ndarray, room: int) -> np.ndarray:
    """Bin of each item, when the longest go first and each to the first bin with room."""
    leaves = 1 << max(len(lengths) - 1, 0).bit_length()
    most = [room] * (2 * leaves)            # most[i]: the most room in any bin below node i
    bins = np.zeros(len(lengths), np.int64)
    for item in np.argsort(-lengths, kind="stable").tolist():
        length, node = int(lengths[item]), 1
        while node < leaves:
            node *= 2
            node += most[node] < length
        bins[item] = node - leaves
        most[node] -= length
        while node > 1:
            node //= 2
            most[node] = max(most[2 * node], most[2 * node + 1])
    return bins


class Pieces:
    """Pieces of documents that wait for a sequence: their ids, and where they come from."""

    def __init__(self):
        self.ids: list[np.ndarray] = []
        self.places: list[tuple] = []       # doc_id, start, doc_tokens

    def add(self, ids: np.ndarray, *place) -> None:
        self.ids.append(ids)
        self.places.append(place)

    def sequences(self, bins: np.ndarray, schema: pa.Schema) -> pa.RecordBatch:
        """One row for each bin: its ids, and a list of its pieces."""
        order = np.argsort(bins, kind="stable")
        lengths = np.array([len(self.ids[i]) for i in order], np.int64)
        ends = np.cumsum(lengths)
        first = np.flatnonzero(np.diff(bins[order], prepend=-1))
        begins = ends[first] - lengths[first]
        offsets = ends - lengths - np.repeat(begins, np.diff(np.append(first, len(order))))
        doc_id, start, doc_tokens = zip(*(self.places[i] for i in order))
        piece = schema.field("pieces").type.value_type
        columns = [pa.array(values, field.type) for values, field in zip((doc_id, start, lengths, offsets, doc_tokens), piece)]
        data = np.concatenate([self.ids[i] for i in order]).astype("<u4")
        ids = pa.Array.from_buffers(pa.binary(), len(first), [None, pa.py_buffer((4 * np.append(begins, ends[-1])).astype(np.int32)),
                                                              pa.py_buffer(data)])
        pieces = pa.ListArray.from_arrays(np.append(first, len(order)).astype(np.int32),
                                          pa.StructArray.from_arrays(columns, fields=list(piece)))
        return pa.RecordBatch.from_arrays([ids, pieces], schema=schema)


def pack_rests(rests: Pieces, room: int) -> tuple[Pieces, np.ndarray]:
    """The pieces of a group and the sequence of each; some are cut to fill loose sequences."""
    lengths = np.array([len(ids) for ids in rests.ids], np.int64)
    bins = first_fit_decreasing(lengths, room)
    loose = np.bincount(bins, lengths)[bins] < room - LOOSE_TOKENS
    packed, numbers, poured = Pieces(), [], 0
    for item in np.argsort(loose, kind="stable").tolist():
        ids, (doc_id, start, doc_tokens) = rests.ids[item], rests.places[item]
        if not loose[item]:
            packed.add(ids, doc_id, start, doc_tokens)
            numbers.append(bins[item])
            continue
        done = 0
        while done < len(ids):
            part = ids[done:done + room - poured % room]
            packed.add(part, doc_id, start + done, doc_tokens)
            numbers.append(len(bins) + poured // room)
            done, poured = done + len(part), poured + len(part)
    return packed, np.array(numbers)


_encodings: dict[str, tiktoken.Encoding] = {}


def pack_documents(docs: DataFrame, tokenizer_file: str, sequence_tokens: int = SEQUENCE_TOKENS) -> DataFrame:
    """Sequences of at most ``sequence_tokens`` ids that together hold every document once.

    Returns ``sequence_id``, ``ids`` (little-endian 32-bit numbers, without
    padding) and ``pieces``: doc_id, start (ids of its document before it),
    length, offset in the sequence, and doc_tokens.  ``tokenizer_file`` must
    be readable on every executor.  Special strings inside texts get their
    special ids.
    """
    id_type = docs.schema["doc_id"].dataType
    piece = T.StructType([T.StructField("doc_id", id_type),
                          *(T.StructField(name, T.LongType()) for name in ("start", "length", "offset", "doc_tokens"))])
    schema = T.StructType([T.StructField("ids", T.BinaryType()), T.StructField("pieces", T.ArrayType(piece))])

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        arrow = to_arrow_schema(schema)
        if tokenizer_file not in _encodings:
            _encodings[tokenizer_file] = load_encoding(tokenizer_file)
        encoding, rest = _encodings[tokenizer_file], Pieces()
        for batch in batches:
            full = Pieces()
            for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"]):
                ids = np.append(encoding.encode_to_numpy(text.as_py() or "", allowed_special="all"), END_MARK)
                whole = len(ids) - len(ids) % sequence_tokens
                for start in range(0, whole, sequence_tokens):
                    full.add(ids[start:start + sequence_tokens], doc_id, start, len(ids))
                if whole < len(ids):
                    rest.add(ids[whole:].copy(), doc_id, whole, len(ids))
                if len(rest.ids) == GROUP_DOCUMENTS:
                    packed, numbers = pack_rests(rest, sequence_tokens)
                    yield packed.sequences(numbers, arrow)
                    rest = Pieces()
            if full.ids:
                yield full.sequences(np.arange(len(full.ids)), arrow)
        if rest.ids:
            packed, numbers = pack_rests(rest, sequence_tokens)
            yield packed.sequences(numbers, arrow)

    mixed = docs.select("doc_id", "text", F.xxhash64("doc_id", "text").alias("_mix")).repartition("_mix").sortWithinPartitions("_mix")
    return mixed.select("doc_id", "text").mapInArrow(pack, schema).select(F.monotonically_increasing_id().alias("sequence_id"), "ids", "pieces")


def run_packed_sequences(spark: SparkSession, folder: str, tokenizer_folder: str | None = None) -> DataFrame:
    """Every piece of the documents table, packed with the 50k byte-level vocabulary, and a checksum of its ids."""
    tokenizer_file = os.path.join(tokenizer_folder or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    packed = pack_documents(spark.read.parquet(table_path(folder, "documents")), tokenizer_file)
    return packed.select("sequence_id", "ids", F.inline("pieces")).select(
        "doc_id", "start", "length", F.expr("crc32(substring(ids, int(4 * offset + 1), int(4 * length)))").alias("ids_crc32"),
        "doc_tokens", "sequence_id", "offset")
