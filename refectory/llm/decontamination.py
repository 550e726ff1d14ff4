"""Benchmark passages inside training documents.

A test item of a few dozen words is a tiny part of a long document, so the similarity of
the two is close to nothing.  The search therefore compares an item with stretches of its
own size:

1. Items are partitioned by size: class ``s`` has items of more than ``s / 2`` and at most
   ``s`` shingles (runs of five words).  Items of up to ``SHORT_ITEM`` different shingles are
   looked up exactly instead: a document that holds enough of them holds one of the few that
   can't all be missing, and the rarest are taken for these.
2. For each class, documents are read in windows of ``2 s`` shingles that start every ``s``
   shingles.  A passage of an item's length lies within one of them, and shares at least a
   fifth of the window's shingles with it.
3. Windows and items have MinHash signatures of ``PERMUTATIONS`` values.  Agreement in any
   one value makes a candidate; a passage with 80% of the item's shingles is missed with a
   probability below 1 in 20,000.
4. The exact share of the item's shingles that the document holds decides.

Words are compared in lower case and without punctuation at their ends.
"""

from __future__ import annotations

import string
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from refectory.llm.words import scramble, slices, split_words, text_shingles

SHINGLE_WORDS = 5
CONTAINMENT = 0.8
PERMUTATIONS = 48
SMALLEST_CLASS = 16
SHORT_ITEM = 16
# Items are searched in blocks with about this much text, which bounds what is broadcast.
BLOCK_BYTES = 16 << 20

_MARKS = string.punctuation + "«»‹›„“”‚‘’¿¡…–—"
# Odd factors: multiplying 64-bit hashes by one of them permutes their order.
_FACTORS = scramble(np.arange(1, PERMUTATIONS + 1, dtype=np.uint64)) | np.uint64(1)


def plain_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """(hashes, offsets) of each text's plain words."""
    words = split_words(texts)
    words.distinct = [w.lower().strip(_MARKS) for w in words.distinct]
    words = words.keep(np.array([w != "" for w in words.distinct], bool))
    return words.hashes(), words.offsets


def size_class(shingles: int) -> int:
    """0 for up to ``SMALLEST_CLASS`` shingles, 1 for up to twice as many, and so on."""
    return max(0, (shingles - 1).bit_length() - (SMALLEST_CLASS - 1).bit_length())


def matches(mine: np.ndarray, theirs: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """Each place in ``mine`` whose value is in ``theirs``, with its places there."""
    seen = np.zeros(1 << 16, bool)
    seen[theirs >> np.uint64(48)] = True
    hits = np.flatnonzero(seen[mine >> np.uint64(48)])
    order = np.argsort(theirs)
    at = np.searchsorted(theirs[order], mine[hits], "left")
    until = np.searchsorted(theirs[order], mine[hits], "right")
    for hit, a, b in zip(hits[until > at], at[until > at], until[until > at], strict=True):
        yield hit, order[a:b]


def telling_shingles(shingles: list[np.ndarray], share: float) -> tuple[np.ndarray, np.ndarray]:
    """(item numbers, shingles) such that a text with at least ``share`` of a short item's
    shingles holds one of those listed for it."""
    short = [i for i, s in enumerate(shingles) if 0 < len(s) <= SHORT_ITEM]
    values, counts = np.unique(np.concatenate([np.empty(0, np.uint64), *(shingles[i] for i in short)]), return_counts=True)
    items, chosen = [], [np.empty(0, np.uint64)]
    for i in short:
        own = shingles[i]
        least = next((k for k in range(1, len(own)) if k / len(own) >= share), len(own))
        rarest = np.argsort(counts[np.searchsorted(values, own)], kind="stable")[: len(own) - least + 1]
        items += [i] * len(rarest)
        chosen.append(own[rarest])
    return np.array(items, np.int64), np.concatenate(chosen)


@dataclass
class ItemIndex:
    """Distinct shingles of each item, those to look up for short items and, by size class,
    the MinHash values of the others."""

    ids: list
    shingles: list[np.ndarray]
    share: float
    short: tuple[np.ndarray, np.ndarray]  # item numbers, shingles
    signatures: dict[int, tuple[np.ndarray, np.ndarray]]  # class: (item numbers, values by permutation)
    sequences: dict[int, tuple[np.ndarray, np.ndarray]]  # number of words: (item numbers, hashes)

    @classmethod
    def build(cls, ids: list, texts: list[str | None], share: float) -> ItemIndex:
        words, ends = plain_words(pa.array(texts, pa.string()))
        hashes, offsets = text_shingles(words, ends, SHINGLE_WORDS)
        shingles = [np.unique(hashes[a:b]) for a, b in zip(offsets[:-1], offsets[1:], strict=True)]
        classes: dict[int, list[int]] = {}
        for i, s in enumerate(shingles):
            if len(s) > SHORT_ITEM:
                classes.setdefault(size_class(int(offsets[i + 1] - offsets[i])), []).append(i)
        signatures = {
            k: (np.array(own), np.array([[(shingles[i] * f).min() for i in own] for f in _FACTORS], np.uint64))
            for k, own in classes.items()
        }
        sequences = {}
        for width in range(1, SHINGLE_WORDS):
            if len(own := np.flatnonzero(np.diff(ends) == width)):
                sequences[width] = own, np.concatenate([text_shingles(words[ends[i] : ends[i + 1]], np.array([0, width]), width)[0] for i in own])
        return cls(ids, shingles, share, telling_shingles(shingles, share), signatures, sequences)

    def candidates(self, hashes: np.ndarray, offsets: np.ndarray) -> set[tuple[int, int]]:
        """(text, item) wherever a text holds a listed shingle of a short item, or a window of
        the text agrees with an item in some MinHash."""
        found: set[tuple[int, int]] = set()
        items, values = self.short
        for place, same in matches(hashes, values):
            text = int(np.searchsorted(offsets, place, "right")) - 1
            found.update((text, int(i)) for i in items[same])
        counts = -(-np.diff(offsets) // SMALLEST_CLASS)
        text = np.repeat(np.arange(len(counts)), counts)
        if not len(text) or not self.signatures:
            return found
        place = np.arange(len(text)) - np.repeat(np.cumsum(counts) - counts, counts)
        starts = offsets[:-1][text] + place * SMALLEST_CLASS
        low = np.stack([np.minimum.reduceat(hashes * f, starts) for f in _FACTORS])
        for k in range(max(self.signatures) + 1):
            if k:  # join pairs of blocks
                first = np.flatnonzero(place % 2 == 0)
                low, text, place = np.minimum.reduceat(low, first, axis=1), text[first], place[first] // 2
            if k not in self.signatures:
                continue
            window = low.copy()
            joined = np.flatnonzero(text[1:] == text[:-1])
            window[:, joined] = np.minimum(low[:, joined], low[:, joined + 1])
            items, values = self.signatures[k]
            for mine, theirs in zip(window, values, strict=True):
                for hit, same in matches(mine, theirs):
                    found.update((int(text[hit]), int(i)) for i in items[same])
        return found

    def contained(self, words: np.ndarray, ends: np.ndarray) -> list[tuple[int, int, float]]:
        """(text, item, exact share of the item's shingles in the text), from ``share`` on.
        Items too short for a shingle have to be in the text as they are."""
        whole = set()
        for width, (items, values) in self.sequences.items():
            hashes, offsets = text_shingles(words, ends, width)
            for place, same in matches(hashes, values):
                whole.update((int(np.searchsorted(offsets, place, "right")) - 1, int(i)) for i in items[same])
        hashes, offsets = text_shingles(words, ends, SHINGLE_WORDS)
        result = [(text, item, 1.0) for text, item in sorted(whole)]
        for text, item in sorted(self.candidates(hashes, offsets)):
            own = self.shingles[item]
            part = float(np.isin(own, hashes[offsets[text] : offsets[text + 1]]).mean())
            if part >= self.share:
                result.append((text, item, part))
        return result


def contaminated(
    spark: SparkSession, docs: DataFrame, benchmark: DataFrame, share: float = CONTAINMENT, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """doc_id, item_id and containment for each document of ``docs`` (doc_id, text) that
    holds at least ``share`` of the shingles of an item of ``benchmark`` (item_id, text).

    Items of under five words have no shingles and are looked up as whole word sequences;
    items without a word are found nowhere.  The items are held by every task, in blocks of about ``block_bytes`` of text; a benchmark above that size
    is searched block by block, each against all documents.
    """
    items = benchmark.select("item_id", "text")
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = int(size // block_bytes) + 1
    schema = f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, item_id {items.schema['item_id'].dataType.simpleString()}, containment double"

    def search(block: int) -> DataFrame:
        own = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).toArrow()
        index = spark.sparkContext.broadcast(ItemIndex.build(own["item_id"].to_pylist(), own["text"].to_pylist(), share))

        def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in (part for batch in batches for part in slices(batch)):
                found = index.value.contained(*plain_words(batch["text"]))
                text, item, part = zip(*found, strict=True) if found else ((), (), ())
                ids = pa.array([index.value.ids[i] for i in item], own.schema.field("item_id").type)
                rows = batch["doc_id"].take(pa.array(text, pa.int64()))
                yield pa.RecordBatch.from_arrays([rows, ids, pa.array(part, pa.float64())], ["doc_id", "item_id", "containment"])

        return docs.select("doc_id", "text").mapInArrow(find, schema)

    result = search(0)
    for block in range(1, blocks):
        result = result.unionByName(search(block))
    return result


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Every (document, benchmark item) pair where the document holds the item."""
    docs, benchmark = (spark.read.parquet(f"{folder}/{t}.parquet") for t in ("documents", "benchmark"))
    return contaminated(spark, docs, benchmark)
