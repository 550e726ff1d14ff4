"""A compressed FM-index over sequences of words, searched for many patterns at once."""

from __future__ import annotations

import numpy as np

_ONE = np.uint64(1)


class BitVector:
    """Packed bits with a running count for each 64 of them."""

    def __init__(self, bits: np.ndarray):
        packed = np.packbits(bits, bitorder="little")
        self.words = np.zeros(len(bits) // 64 + 1, np.uint64)
        self.words.view(np.uint8)[: len(packed)] = packed
        self.before = np.r_[0, np.cumsum(np.bitwise_count(self.words), dtype=np.int64)[:-1]].astype(np.int32)
        self.zeros = len(bits) - int(bits.sum())

    def ones(self, ends: np.ndarray) -> np.ndarray:
        """The number of set bits before each of ``ends``."""
        word = ends >> 6
        low = (_ONE << (ends & 63).astype(np.uint64)) - _ONE
        return self.before[word] + np.bitwise_count(self.words[word] & low)


class WaveletTree:
    """Symbols of a sequence bit by bit: each level is sorted by the bits above it."""

    def __init__(self, symbols: np.ndarray, bits: int):
        self.levels: list[tuple[int, BitVector]] = []
        for bit in range(bits - 1, -1, -1):
            ones = (symbols >> bit & 1).astype(bool)
            self.levels.append((bit, BitVector(ones)))
            symbols = np.concatenate((symbols[~ones], symbols[ones]))

    def descend(self, symbols: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Where each prefix end lands on the last level, among equal symbols."""
        for bit, level in self.levels:
            ones = level.ones(ends)
            ends = np.where(symbols >> bit & 1, level.zeros + ones, ends - ones)
        return ends


def sort_suffixes(text: np.ndarray, depth: int) -> np.ndarray:
    """Suffix positions by their first ``depth`` symbols at least (prefix doubling)."""
    n, length = len(text), 1
    rank = text.astype(np.int64)
    while True:
        following = np.zeros(n, np.int64)
        following[:-length] = rank[length:] + 1
        key = rank * (int(following.max()) + 1) + following
        order = np.argsort(key, kind="stable")
        length *= 2
        if length >= depth:
            return order
        ordered = key[order]
        rank[order] = np.cumsum(np.r_[False, ordered[1:] != ordered[:-1]])


class FMIndex:
    """Counts of patterns of at most ``depth`` symbols are exact.  The places counted for a
    longer pattern all hold its first ``depth`` symbols."""

    def __init__(self, text: np.ndarray, depth: int):
        order = sort_suffixes(text, depth)
        self.tree = WaveletTree(text[order - 1], max(1, int(text.max()).bit_length()))
        self.first = np.r_[0, np.cumsum(np.bincount(text))]
        symbols = np.arange(len(self.first) - 1)
        self.offset = self.first[:-1] - self.tree.descend(symbols, np.zeros(len(symbols), np.int64))
        self.size = len(text)

    def extend(self, symbols: np.ndarray, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The suffix ranges after putting ``symbols`` before the patterns found so far."""
        ends = self.tree.descend(np.concatenate((symbols, symbols)), np.concatenate((low, high)))
        ends += np.concatenate((self.offset[symbols],) * 2)
        return ends[: len(low)], ends[len(low) :]

    def match_left(self, text: np.ndarray, stop: np.ndarray, start: np.ndarray, least: int = 2) -> np.ndarray:
        """For each pair, the smallest position from ``start`` on from which ``text`` up to
        ``stop`` occurs ``least`` times or more (``stop`` if none)."""
        reached = stop.copy()
        active = np.flatnonzero(stop > start)
        low, high = np.zeros(len(active), np.int64), np.full(len(active), self.size)
        while len(active):
            low, high = self.extend(text[reached[active] - 1], low, high)
            found = high - low >= least
            active, low, high = active[found], low[found], high[found]
            reached[active] -= 1
            more = reached[active] > start[active]
            active, low, high = active[more], low[more], high[more]
        return reached
