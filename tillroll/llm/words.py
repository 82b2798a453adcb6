"""Words, lines and n-grams of whole Arrow string columns, found and hashed with NumPy.

A string column is one UTF-8 buffer plus row offsets.  The functions here
work on that buffer directly: no text becomes a Python object, so a task
reads about 50 MB of text a second and its memory depends on the chunk
size (or the longest single text), not on the number of rows.

Hashes have 64 bits.  Equal byte strings always get equal hashes.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

CHUNK_BYTES = 1 << 20
_MULTIPLIER = 0x9E3779B97F4A7C15 | 3
_INVERSE = pow(_MULTIPLIER, -1, 1 << 64)


def _byte_values(fold_case: bool) -> np.ndarray:
    values = np.random.default_rng(20240229).integers(1, 1 << 63, 256, dtype=np.uint64)
    if fold_case:
        values[ord("A"):ord("Z") + 1] = values[ord("a"):ord("z") + 1]
    return values


BYTE_VALUES = {fold: _byte_values(fold) for fold in (False, True)}

# Words between white space, and words of letters, digits and non-ASCII characters.
NOT_SPACE = np.ones(256, bool)
NOT_SPACE[[0x20, *range(0x09, 0x0E)]] = False
ALPHANUMERIC = np.zeros(256, bool)
ALPHANUMERIC[[*range(0x30, 0x3A), *range(0x41, 0x5B), *range(0x61, 0x7B), *range(0x80, 0x100)]] = True


class Chunk(NamedTuple):
    """Consecutive rows of a string column: their bytes and row offsets."""
    first_row: int
    data: np.ndarray
    offsets: np.ndarray

    @property
    def rows(self) -> int:
        return len(self.offsets) - 1


class Words(NamedTuple):
    """Words in text order: chunk row, byte range and hash of each."""
    row: np.ndarray
    start: np.ndarray
    end: np.ndarray
    hash: np.ndarray


def text_chunks(column: pa.Array, size: int = CHUNK_BYTES) -> Iterator[Chunk]:
    """Cut a string column into runs of rows of about ``size`` bytes (null reads as empty)."""
    if column.null_count:
        column = column.fill_null("")
    wide = pa.types.is_large_string(column.type)
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64 if wide else np.int32)[column.offset:column.offset + len(column) + 1]
    offsets = offsets.astype(np.int64)
    data = np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)
    row = 0
    while row < len(column):
        last = max(row + 1, int(np.searchsorted(offsets, offsets[row] + size, "right")) - 1)
        last = min(last, len(column))
        yield Chunk(row, data[offsets[row]:offsets[last]], offsets[row:last + 1] - offsets[row])
        row = last


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly over all 64-bit values (a bijection)."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


_powers: dict[int, np.ndarray] = {}


def _powers_of(base: int, count: int) -> np.ndarray:
    """base**0 .. base**(count-1) modulo 2**64; the longest array so far is kept."""
    known = _powers.get(base)
    if known is None or len(known) < count:
        steps = np.full(max(count, CHUNK_BYTES + 1), base, np.uint64)
        steps[0] = 1
        known = _powers[base] = np.multiply.accumulate(steps)
    return known[:count]


def range_hashes(data: np.ndarray, start: np.ndarray, end: np.ndarray, fold_case: bool = False) -> np.ndarray:
    """Hash of each byte range; with ``fold_case``, A-Z count as a-z."""
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(BYTE_VALUES[fold_case][data] * _powers_of(_MULTIPLIER, len(data)), out=sums[1:])
    return mix((sums[end] - sums[start]) * _powers_of(_INVERSE, len(data) + 1)[start])


def find_words(chunk: Chunk, alphabet: np.ndarray, fold_case: bool = False) -> Words:
    """Maximal runs of the alphabet's bytes inside each row."""
    inside = np.zeros(len(chunk.data) + 2, bool)
    inside[1:-1] = alphabet[chunk.data]
    begins, ends = inside[1:-1] & ~inside[:-2], inside[1:-1] & ~inside[2:]
    cuts = chunk.offsets[1:-1]
    cuts = cuts[(cuts > 0) & (cuts < len(chunk.data))]
    begins[cuts] = inside[cuts + 1]
    ends[cuts - 1] = inside[cuts]
    start, end = np.flatnonzero(begins), np.flatnonzero(ends) + 1
    row = np.searchsorted(chunk.offsets, start, "right") - 1
    return Words(row, start, end, range_hashes(chunk.data, start, end, fold_case))


def window_hashes(words: Words, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Index of the first word and hash of every ``width`` consecutive words of one row."""
    count = len(words.hash) - width + 1
    if count <= 0:
        return np.zeros(0, np.int64), np.zeros(0, np.uint64)
    first = np.flatnonzero(words.row[:count] == words.row[width - 1:])
    total = np.zeros(count, np.uint64)
    for step, factor in enumerate(_powers_of(_MULTIPLIER, width + 1)[1:]):
        total += words.hash[step:step + count] * factor
    return first, mix(total[first])


def per_row(rows: np.ndarray, count: int, weights: np.ndarray | None = None) -> np.ndarray:
    """Number of entries (or sum of whole-number weights) for each of ``count`` rows."""
    return np.bincount(rows, weights, count).astype(np.int64)
