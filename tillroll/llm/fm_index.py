"""A full-text index over sequences of whole numbers: suffix array, wavelet tree and backward search.

All phrases of one length are searched at once, one NumPy step per word
and per level of the tree.
"""

from __future__ import annotations

import numpy as np

SAMPLE_EVERY = 8


def suffix_order(symbols: np.ndarray) -> np.ndarray:
    """Start positions of all suffixes in lexicographic order (prefix doubling)."""
    count = len(symbols)
    rank = np.unique(symbols, return_inverse=True)[1].astype(np.int64) + 1
    step = 1
    while True:
        later = np.zeros(count, np.int64)
        later[:-step or None] = rank[step:] if step < count else 0
        pair = rank * (count + 1) + later
        order = np.argsort(pair, kind="stable")
        rank = np.empty(count, np.int64)
        rank[order] = np.cumsum(np.concatenate([[1], pair[order][1:] != pair[order][:-1]]))
        step *= 2
        if count == 0 or rank[order[-1]] == count or step >= count:
            return order


class WaveletTree:
    """rank(symbol, i): how often a symbol occurs among the first i, for arrays of both."""

    def __init__(self, symbols: np.ndarray, alphabet: int):
        self.bits = max(1, int(alphabet - 1).bit_length())
        self.ones = []          # per level, number of set bits before each position
        for level in range(self.bits - 1, -1, -1):
            bit = (symbols >> level) & 1
            self.ones.append(np.concatenate([[0], np.cumsum(bit)]))
            symbols = np.concatenate([symbols[bit == 0], symbols[bit == 1]])

    def rank(self, symbol: np.ndarray, end: np.ndarray) -> np.ndarray:
        begin = np.zeros_like(end)
        for level, ones in zip(range(self.bits - 1, -1, -1), self.ones):
            zeros = len(ones) - 1 - ones[-1]
            one = (symbol >> level) & 1 == 1
            begin = np.where(one, zeros + ones[begin], begin - ones[begin])
            end = np.where(one, zeros + ones[end], end - ones[end])
        return end - begin


class FMIndex:
    """Index of a sequence of symbols from 0 to alphabet - 1; 0 ends it and separates its parts."""

    def __init__(self, symbols: np.ndarray, alphabet: int):
        symbols = np.concatenate([symbols, [0]]).astype(np.int64)
        order = suffix_order(symbols)
        self.last = symbols[order - 1]
        self.tree = WaveletTree(self.last, alphabet)
        self.smaller = np.concatenate([[0], np.cumsum(np.bincount(symbols, minlength=alphabet))])
        # Positions are kept for every eighth suffix and for those that start a part.
        self.sampled = (order % SAMPLE_EVERY == 0) | (self.last == 0)
        self.slot = np.cumsum(self.sampled) - 1
        self.positions = order[self.sampled]

    def find(self, phrases: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Suffix ranges [low, high) that start with each row of ``phrases``."""
        low = np.zeros(len(phrases), np.int64)
        high = np.full(len(phrases), len(self.last), np.int64)
        for symbol in phrases.T[::-1]:
            low = self.smaller[symbol] + self.tree.rank(symbol, low)
            high = self.smaller[symbol] + self.tree.rank(symbol, high)
        return low, high

    def locate(self, suffixes: np.ndarray) -> np.ndarray:
        """Text position of each suffix: walk back to the nearest sampled one."""
        at, steps = suffixes.copy(), np.zeros(len(suffixes), np.int64)
        open_ = np.flatnonzero(~self.sampled[at])
        while len(open_):
            symbol = self.last[at[open_]]
            at[open_] = self.smaller[symbol] + self.tree.rank(symbol, at[open_])
            steps[open_] += 1
            open_ = open_[~self.sampled[at[open_]]]
        return self.positions[self.slot[at]] + steps
