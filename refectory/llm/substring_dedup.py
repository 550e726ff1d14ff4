"""Removal of long word sequences that repeat anywhere in a corpus.

A window is ``WINDOW`` consecutive words of one document.  Every word covered by a window
that also starts elsewhere, in the same document or another, is removed.

The search runs in FM-indexes, one for each shard.  Shards are cut by content, so that
equal windows always meet in one shard and each text is searched in few of them:

1. The smallest hash among a window's runs of ``GRAM`` words is the window's anchor.  Equal
   windows have equal anchors, and neighbouring windows mostly share theirs.
2. Anchors found at one place only are dropped; their windows are unique.
3. The stretches of text whose windows share an anchor go to the anchor's shard, equal
   stretches once (marked if they occurred more than once).
4. Each shard builds an index of its stretches and streams them through it.  Backward
   search over a wavelet tree gives matching statistics: how far a text continues to the
   left of a position and still occurs twice.  Windows inside such a match are reported.
5. The reported windows are joined back to the documents.

Windows of an anchor with very many places, such as a passage in a third of all documents,
are dealt by their first and last words instead, since the texts around it differ.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from refectory.llm.fm_index import FMIndex
from refectory.llm.stored import stored
from refectory.llm.words import scramble, slices, split_words, text_shingles

WINDOW = 35
GRAM = 8
# Longer stretches with one anchor (very repetitive text) are cut.
MOST_WINDOWS = 64
# From this many places on, an anchor's windows are dealt one by one.
HOT_PLACES = 50_000
# Characters of text in one shard, which bounds a task's memory.
SHARD_CHARS = 12_000_000
# Up to this many places in the texts (about 24 bytes each) they are sent to the texts;
# beyond it the texts are shuffled to them.
BROADCAST_PLACES = 5_000_000


def _sliding(values: np.ndarray, width: int, choose) -> np.ndarray:
    """``choose`` (minimum or maximum) over each ``width`` consecutive values."""
    reach = 1
    while 2 * reach <= width:
        values = choose(values[:-reach], values[reach:])
        reach *= 2
    return choose(values[: len(values) - (width - reach)], values[width - reach :]) if reach < width else values


def anchor_runs(texts: pa.Array) -> tuple[np.ndarray, ...]:
    """(text number, first window, end window, anchor, places) for each run of windows with
    one anchor; ``places`` is how often the text has the anchor as a smallest hash."""
    words = split_words(texts)
    long = np.diff(words.offsets) >= WINDOW
    in_long = np.repeat(long, np.diff(words.offsets))
    offsets = np.r_[0, np.cumsum(np.diff(words.offsets)[long])]
    grams, at = text_shingles(words.hashes()[in_long], offsets, GRAM)
    span = WINDOW - GRAM + 1
    if not len(grams):
        return (np.empty(0, np.int64),) * 3 + (np.empty(0, np.uint64), np.empty(0, np.int64))
    counts = np.diff(at) - span + 1
    text = np.repeat(np.arange(len(counts)), counts)
    before = np.cumsum(counts) - counts
    place = np.arange(len(text)) - before[text]
    anchor = _sliding(grams, span, np.minimum)[at[:-1][text] + place]
    new = np.r_[True, (anchor[1:] != anchor[:-1]) | (text[1:] != text[:-1])]
    run_start = np.maximum.accumulate(np.where(new, np.arange(len(text)), 0))
    starts = np.flatnonzero((np.arange(len(text)) - run_start) % MOST_WINDOWS == 0)
    length = np.diff(np.r_[starts, len(text)])
    # A gram is an anchor if it equals the largest of the smallest hashes around it.
    gram_text = np.repeat(np.arange(len(counts)), np.diff(at))
    padded = np.zeros(len(grams) + span - 1, np.uint64)
    padded[at[:-1][text] + place + span - 1] = anchor
    chosen = _sliding(padded, span, np.maximum)[: len(grams)] == grams
    key = lambda value, number: np.sort(scramble(value + scramble(number.astype(np.uint64))))
    have = key(grams[chosen], gram_text[chosen])
    want = scramble(anchor[starts] + scramble(text[starts].astype(np.uint64)))
    places = np.searchsorted(have, want, "right") - np.searchsorted(have, want, "left")
    return np.flatnonzero(long)[text[starts]], place[starts], place[starts] + length, anchor[starts], places


def find_anchors(docs: DataFrame) -> DataFrame:
    """anchor, doc_id, version, start, stop (window numbers) and places of each run."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (part for batch in batches for part in slices(batch)):
            text, start, stop, anchor, places = anchor_runs(batch["text"])
            row = pa.array(text)
            yield pa.RecordBatch.from_arrays(
                [pa.array(anchor.view(np.int64)), batch["doc_id"].take(row), batch["version"].take(row)]
                + [pa.array(x, pa.int32()) for x in (start, stop, places)],
                ["anchor", "doc_id", "version", "start", "stop", "places"],
            )

    return docs.mapInArrow(find, "anchor bigint, doc_id bigint, version bigint, start int, stop int, places int")


def cut_stretches(docs: DataFrame) -> DataFrame:
    """doc_id, version, start, shard_key and stretch (words joined by spaces) for each entry
    of ``runs`` (anchor, start, stop, hot) in the rows of ``docs``."""

    def deal(first: list[bytes], last: list[bytes]) -> int:
        return xxhash.xxh64_intdigest(b" ".join(first + last)) - (1 << 63)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (part for batch in batches for part in slices(batch)):
            rows: list[tuple[int, int, int, bytes]] = []
            for row, (text, runs) in enumerate(zip(batch["text"].to_pylist(), batch["runs"].to_pylist(), strict=True)):
                words = text.encode().split()
                for run in runs:
                    start, stop = run["start"], run["stop"]
                    if run["hot"]:
                        for a in range(start, stop):
                            own = words[a : a + WINDOW]
                            rows.append((row, a, deal(own[:GRAM], own[-GRAM:]), b" ".join(own)))
                    else:
                        rows.append((row, start, run["anchor"], b" ".join(words[start : stop + WINDOW - 1])))
            row, start, key, stretch = zip(*rows, strict=True) if rows else ((),) * 4
            take = pa.array(row, pa.int64())
            yield pa.RecordBatch.from_arrays(
                [
                    batch["doc_id"].take(take),
                    batch["version"].take(take),
                    pa.array(start, pa.int32()),
                    pa.array(key, pa.int64()),
                    pa.array(stretch, pa.binary()).cast(pa.string()),
                ],
                ["doc_id", "version", "start", "shard_key", "stretch"],
            )

    return docs.mapInArrow(cut, "doc_id bigint, version bigint, start int, shard_key bigint, stretch string")


def repeated_windows(stretches: pa.Array, twice: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(stretch, first window, end window) of the windows that occur at least twice among
    ``stretches``, where those marked ``twice`` count double."""
    words = split_words(stretches)
    size = np.diff(words.offsets)
    codes = words.codes.astype(np.int64) + 1
    text = np.insert(codes, words.offsets[1:], 0)  # 0 ends a stretch
    copies = text[np.repeat(twice, size + 1)]
    index = FMIndex(np.concatenate((text, copies)), WINDOW)
    begin = words.offsets[:-1] + np.arange(len(size))
    found: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
    own = np.arange(len(size))
    low, high = np.zeros(len(size), np.int64), size - WINDOW + 1  # windows not yet decided
    while len(own):
        # From the right end leftwards: all windows within the match repeat.
        reached = index.match_left(text, begin[own] + high + WINDOW - 1, begin[own] + low) - begin[own]
        hit = reached < high
        found.append((own[hit], reached[hit], high[hit]))
        high = np.where(hit, reached, high - 1)
        own, low, high = (x[low < high] for x in (own, low, high))
        if not len(own):
            break
        # The first window: if it has no match, nor has any window that holds its mismatch.
        reached = index.match_left(text, begin[own] + low + WINDOW, begin[own] + low) - begin[own]
        hit = reached == low
        found.append((own[hit], low[hit], low[hit] + 1))
        low = np.where(hit, low + 1, np.minimum(reached, high))
        own, low, high = (x[low < high] for x in (own, low, high))
    return tuple(np.concatenate(x) for x in zip(*found, strict=True))


def search_shards(pieces: DataFrame, shards: int) -> DataFrame:
    """h1, h2 (the hashes of a stretch), first and last (window numbers, end exclusive) of
    the repeated windows of every different stretch in ``pieces``."""

    def search(shard: pa.Table) -> pa.Table:
        shard = shard.combine_chunks()
        stretch, first, last = repeated_windows(shard["stretch"].chunk(0), shard["n"].to_numpy() > 1)
        rows = shard.select(["h1", "h2"]).take(pa.array(stretch))
        return rows.append_column("first", pa.array(first, pa.int32())).append_column("last", pa.array(last, pa.int32()))

    different = pieces.groupBy("shard_key", "stretch", "h1", "h2").agg(F.count(F.lit(1)).alias("n"))
    return (
        different.select(F.pmod(F.xxhash64("shard_key"), F.lit(shards)).alias("shard"), "stretch", "h1", "h2", "n")
        .groupBy("shard")
        .applyInArrow(search, "h1 bigint, h2 bigint, first int, last int")
    )


def repeated_places(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """doc_id, version and ``repeats`` (start and stop of word ranges) of each document with
    a repeated window."""
    anchors = stored(spark, find_anchors(docs), "anchors")
    common = anchors.groupBy("anchor").agg(F.sum("places").alias("n")).where("n > 1")
    runs = (
        anchors.join(common, "anchor")
        .groupBy("doc_id", "version")
        .agg(F.collect_list(F.struct("anchor", "start", "stop", (F.col("n") >= HOT_PLACES).alias("hot"))).alias("runs"))
    )
    runs = stored(spark, runs, "anchor-runs")
    pieces = cut_stretches(_with(docs, runs, "inner"))
    pieces = pieces.withColumns({"h1": F.xxhash64("stretch"), "h2": F.xxhash64(F.lit(1), "stretch")})
    pieces = stored(spark, pieces, "stretches")
    size = pieces.agg(F.sum(F.length("stretch"))).first()[0] or 0
    found = search_shards(pieces, int(size // SHARD_CHARS) + 1)
    return (
        pieces.select("doc_id", "version", "start", "h1", "h2")
        .join(found, ["h1", "h2"])
        .groupBy("doc_id", "version")
        .agg(
            F.collect_list(
                F.struct((F.col("start") + F.col("first")).alias("start"), (F.col("start") + F.col("last") + WINDOW - 1).alias("stop"))
            ).alias("repeats")
        )
    )


def _with(docs: DataFrame, found: DataFrame, how: str) -> DataFrame:
    """``docs`` joined with the rows of ``found``, whose last column lists places in a text;
    a NULL doc_id is an id like any other."""
    places = found.agg(F.sum(F.size(found.columns[-1]))).first()[0] or 0
    found = found.withColumnsRenamed({"doc_id": "_id", "version": "_version"})
    found = F.broadcast(found) if places <= BROADCAST_PLACES else found
    same = F.col("doc_id").eqNullSafe(F.col("_id")) & (F.col("version") == F.col("_version"))
    return docs.join(found, same, how).drop("_id", "_version")


def remove_repeated_text(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """doc_id, n_words, n_removed and text (the words left, joined by single spaces) for
    each row of ``docs`` (doc_id, text).

    NULL and blank texts have no words.  A text of under ``WINDOW`` words stays whole.  Rows
    that repeat doc_id and text are documents of their own, so each repeats the other.
    """
    rows = docs.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text"))
    rows = rows.withColumn("version", F.xxhash64("text"))
    repeats = stored(spark, repeated_places(spark, rows), "repeats")

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (part for batch in batches for part in slices(batch)):
            texts, before, removed = [], [], []
            for text, repeats in zip(batch["text"].to_pylist(), batch["repeats"].to_pylist(), strict=True):
                words = text.encode().split()
                before.append(len(words))
                if repeats:
                    change = np.zeros(len(words) + 1, np.int64)
                    np.add.at(change, [r["start"] for r in repeats], 1)
                    np.add.at(change, [r["stop"] for r in repeats], -1)
                    words = [words[i] for i in np.flatnonzero(np.cumsum(change[:-1]) == 0)]
                removed.append(before[-1] - len(words))
                texts.append(b" ".join(words))
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array(before, pa.int64()), pa.array(removed, pa.int64()), pa.array(texts, pa.binary()).cast(pa.string())],
                ["doc_id", "n_words", "n_removed", "text"],
            )

    return _with(rows, repeats, "left").mapInArrow(remove, "doc_id bigint, n_words bigint, n_removed bigint, text string")


def deduplicated_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Words before and after the removal of repeated sequences of 35 words, and a digest of
    what is left, for every document."""
    left = remove_repeated_text(spark, spark.read.parquet(f"{folder}/documents.parquet"))
    return left.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))
