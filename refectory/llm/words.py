"""Words of a batch of texts as integer arrays.

A word is a run of characters other than space, tab, line feed, vertical tab, form feed
and carriage return.  Tasks work on slices of a batch, so their memory depends on the
slice size and on the longest text, not on the number of texts in the batch.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

SLICE_BYTES = 8 << 20

_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def slices(batch: pa.RecordBatch, column: str = "text", size: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Consecutive parts of ``batch`` whose texts hold about ``size`` bytes each."""
    if batch.num_rows == 0:
        return
    sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
    part = np.cumsum(sizes, dtype=np.int64) // size
    starts = np.flatnonzero(np.r_[True, part[1:] != part[:-1]])
    for a, b in zip(starts, np.r_[starts[1:], batch.num_rows], strict=True):
        yield batch.slice(a, b - a)


@dataclass
class Words:
    """``distinct[codes[i]]`` is word ``i``; text ``t`` has words ``offsets[t]`` to
    ``offsets[t + 1]``."""

    distinct: list[str]
    codes: np.ndarray
    offsets: np.ndarray

    def hashes(self, normalize: Callable[[str], str] | None = None, seed: int = 0) -> np.ndarray:
        """A 64-bit hash for each word, in text order."""
        names = map(normalize, self.distinct) if normalize else self.distinct
        one = xxhash.xxh64_intdigest
        return np.fromiter((one(w, seed) for w in names), np.uint64, len(self.distinct))[self.codes]

    def keep(self, wanted: np.ndarray) -> Words:
        """The words whose distinct form is marked in ``wanted``."""
        mask = wanted[self.codes]
        before = np.r_[0, np.cumsum(mask)]
        return Words(self.distinct, self.codes[mask], before[self.offsets])


def split_words(texts: pa.Array) -> Words:
    """The words of each text; NULL and blank texts have none."""
    lists = pc.ascii_split_whitespace(pc.fill_null(texts.cast(pa.string()), ""))
    encoded = lists.flatten().dictionary_encode()
    offsets = lists.offsets.to_numpy().astype(np.int64)
    distinct = encoded.dictionary.to_numpy(zero_copy_only=False).tolist()
    words = Words(distinct, encoded.indices.to_numpy(), offsets - offsets[0])
    return words.keep(np.array([w != "" for w in distinct])) if "" in distinct else words


def shingle_hashes(word_hashes: np.ndarray, width: int) -> np.ndarray:
    """A hash for each run of ``width`` consecutive entries, across text borders too."""
    n = len(word_hashes) - width + 1
    if n <= 0:
        return np.empty(0, np.uint64)
    total = word_hashes[:n].copy()
    for k in range(1, width):
        total *= _MULTIPLIER
        total += word_hashes[k : k + n]
    return scramble(total)


def scramble(x: np.ndarray) -> np.ndarray:
    """Mix all 64 bits so that any part of the result can serve as a hash."""
    x = x ^ (x >> np.uint64(32))
    x *= np.uint64(0xD6E8FEB86659FD93)
    x ^= x >> np.uint64(32)
    x *= np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def text_shingles(word_hashes: np.ndarray, offsets: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """(hashes, offsets) of the runs of ``width`` words within each text; texts with fewer
    words have none."""
    hashes = shingle_hashes(word_hashes, width)
    counts = np.maximum(np.diff(offsets) - width + 1, 0)
    before = np.r_[0, np.cumsum(counts)]
    return hashes[np.repeat(offsets[:-1] - before[:-1], counts) + np.arange(before[-1])], before
