"""Packing token sequences into training sequences of a fixed capacity.

The plan is made on the histogram of lengths, whose size depends on the capacity and not
on the number of documents:

1. Lengths are grouped into ``CLASSES`` size classes.  A configuration is a multiset of
   classes that fits one sequence; the configuration linear program asks for the fewest
   configurations that cover every class.  Multiplicative weights solve it: each round
   prices the classes, a knapsack dynamic program finds the most valuable configuration,
   and the classes it covers lose weight.
2. Rounding walks through the configurations and replaces classes by real lengths that are
   left.  The space that remains takes the longest length that fits, again and again.  One
   step plans many equal sequences at once.
3. Each piece finds its place from its length and its rank among pieces of that length.
"""

from __future__ import annotations

from bisect import bisect_right
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from refectory.llm.stored import stored
from refectory.llm.token_ids import text_encoder, vocabulary_path, with_end_ids
from refectory.llm.words import slices

CAPACITY = 4096
CLASSES = 128
ROUNDS = 1500
LEARNING_RATE = 0.2
# Pieces of one length are ranked in groups of about this many rows.
RANK_GROUP = 500_000


def token_pieces(docs: DataFrame, vocabulary: str | None = None, capacity: int = CAPACITY) -> DataFrame:
    """doc_id, piece, start, length and ids (little-endian uint32) of every document.

    Each document ends with the end-of-text id; only documents longer than ``capacity``
    are cut.  A NULL text counts as empty and gives one piece with the end id alone.
    """
    path = vocabulary_path(vocabulary)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (part for batch in batches for part in slices(batch)):
            ids, ends = with_end_ids(*text_encoder(path).encode(batch["text"]))
            counts = -(-np.diff(ends) // capacity)
            row = np.repeat(np.arange(batch.num_rows), counts)
            piece = np.arange(len(row)) - np.repeat(np.cumsum(counts) - counts, counts)
            start = piece * capacity
            length = np.minimum(capacity, np.diff(ends)[row] - start)
            bytes_before = 4 * np.r_[0, np.cumsum(length)]
            data = pa.LargeBinaryArray.from_buffers(
                pa.large_binary(), len(row), [None, pa.py_buffer(bytes_before), pa.py_buffer(ids.astype("<u4"))]
            )
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"].take(pa.array(row)), pa.array(piece, pa.int32()), pa.array(start), pa.array(length), data.cast(pa.binary())],
                ["doc_id", "piece", "start", "length", "ids"],
            )

    return docs.select("doc_id", "text").mapInArrow(cut, "doc_id bigint, piece int, start bigint, length bigint, ids binary")


def best_configuration(values: np.ndarray) -> np.ndarray:
    """Counts of the classes that fill ``len(values)`` units with the highest total value;
    class ``k`` takes ``k + 1`` units (an unbounded knapsack)."""
    units = len(values)
    best, taken = np.zeros(units + 1), np.zeros(units + 1, np.int64)
    for space in range(1, units + 1):
        options = best[space - 1 :: -1][:space] + values[:space]
        taken[space] = k = int(options.argmax())
        best[space] = options[k]
    counts, space = np.zeros(units, np.int64), units
    while space > 0:
        counts[taken[space]] += 1
        space -= taken[space] + 1
    return counts


def configurations(demand: np.ndarray, rounds: int = ROUNDS, rate: float = LEARNING_RATE) -> list[tuple[np.ndarray, float]]:
    """(configuration, fractional number of sequences), the largest numbers first: an
    approximate solution of the linear program for ``demand`` pieces of each class."""
    wanted = demand > 0
    log_weight, chosen = np.zeros(len(demand)), Counter()
    scale = np.maximum(demand, 1)
    for _ in range(rounds if wanted.any() else 0):
        weight = np.where(wanted, np.exp(log_weight - log_weight[wanted].max()), 0)
        counts = np.where(wanted, best_configuration(weight / scale), 0)
        covered = counts / scale
        step = 1 / covered.max()
        chosen[tuple(counts)] += step
        log_weight -= rate * step * covered
    total = sum((np.array(c) * x for c, x in chosen.items()), np.zeros(len(demand)))
    shrink = 1 / max(1e-9, np.median((total / scale)[wanted])) if chosen else 1
    return [(np.array(c), x * shrink) for c, x in chosen.most_common()]


def plan_sequences(lengths: dict[int, int], capacity: int = CAPACITY) -> list[tuple[int, dict[int, int]]]:
    """(number of equal sequences, {length: pieces of that length in each}).

    ``lengths`` has the number of pieces of each length from 1 to ``capacity``; the plan
    uses every piece exactly once.  The number of entries depends on the distinct lengths.
    """
    unit = -(-capacity // CLASSES)
    left = dict(lengths)
    present = sorted(left)
    demand = np.zeros(capacity // unit, np.int64)
    for length, n in left.items():
        demand[min(-(-length // unit), len(demand)) - 1] += n
    plan: list[tuple[int, dict[int, int]]] = []

    def longest(limit: int, taken: Counter) -> int | None:
        """The longest length up to ``limit`` of which ``taken`` leaves a piece."""
        at = bisect_right(present, limit) - 1
        while at >= 0 and left[present[at]] <= taken[present[at]]:
            at -= 1
        return present[at] if at >= 0 else None

    def emit(leads: list[int], most: int) -> int:
        """Plan up to ``most`` sequences that start with one piece of each class in
        ``leads`` and are filled by best fit; the number planned."""
        taken, space = Counter(), capacity
        for k in leads:
            length = longest(min(space, (k + 1) * unit), taken)
            if length is None or length <= k * unit:
                return 0
            taken[length] += 1
            space -= length
        while space and (length := longest(space, taken)):
            fit = min(space // length, left[length] - taken[length])
            taken[length] += fit
            space -= fit * length
        copies = min(most, *(left[length] // n for length, n in taken.items()))
        plan.append((copies, dict(taken)))
        for length, n in taken.items():
            left[length] -= copies * n
            if not left[length]:
                del present[bisect_right(present, length) - 1]
        return copies

    for counts, number in configurations(demand):
        leads = [k for k in np.flatnonzero(counts)[::-1] for _ in range(counts[k])][:-1]
        number = int(number)
        while number > 0 and present and (done := emit(leads, number)):
            number -= done
    while present:
        emit([], left[present[-1]])
    return plan


def pack(spark: SparkSession, pieces: DataFrame, key: list[str], capacity: int = CAPACITY) -> DataFrame:
    """``pieces`` with ``sequence_id`` and ``offset``: its place in a sequence of at most
    ``capacity`` tokens, gapless from 0.

    ``pieces`` must give the same rows each time it is read (a stored table), have a
    ``length`` from 1 to ``capacity``, and be unique in ``key``.  The driver holds at most
    one number for each length and the plan made from them.
    """
    lengths = {r["length"]: r["count"] for r in pieces.groupBy("length").count().collect()}
    first: list[tuple[int, int, int, int, int]] = []  # length, rank, pieces in each sequence, sequence, offset
    used: Counter = Counter()
    sequence = 0
    for copies, content in plan_sequences(lengths, capacity):
        offset = 0
        for length, n in content.items():
            first.append((length, used[length], n, sequence, offset))
            used[length] += copies * n
            offset += n * length
        sequence += copies
    table = np.array(sorted(first), np.int64).reshape(-1, 5)
    border = table[:, 0] << 48 | table[:, 1]

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            length, rank = (batch[c].to_numpy() for c in ("length", "_rank"))
            _, at, n, sequence, offset = table[np.searchsorted(border, length << 48 | rank, "right") - 1].T
            rank = rank - at
            found = [pa.array(sequence + rank // n), pa.array(offset + rank % n * length)]
            names = [c for c in batch.schema.names if c != "_rank"]
            yield pa.RecordBatch.from_arrays([*(batch[c] for c in names), *found], [*names, "sequence_id", "offset"])

    # Ranks within a length: groups of bounded size are numbered, then shifted by the
    # sizes of the groups before them.  A length that most pieces share has many groups.
    groups = F.ceil(F.count(F.lit(1)) / RANK_GROUP)
    by_length = pieces.groupBy("length").agg(groups.alias("_groups"))  # at most ``capacity`` rows
    grouped = pieces.join(F.broadcast(by_length), "length").withColumn("_group", F.expr("pmod(xxhash64({}), _groups)".format(", ".join(f"`{c}`" for c in key))))
    before = Window.partitionBy("length").orderBy("_group").rowsBetween(Window.unboundedPreceding, -1)
    shifts = grouped.groupBy("length", "_group").agg(F.count(F.lit(1)).alias("n")).select(
        "length", "_group", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("_shift")
    )
    number = F.row_number().over(Window.partitionBy("length", "_group").orderBy(*key))
    ranked = (
        grouped.withColumn("_number", number)
        .join(shifts, ["length", "_group"])
        .select(*pieces.columns, (F.col("_number") - 1 + F.col("_shift")).alias("_rank"))
    )
    added = [StructField("sequence_id", LongType()), StructField("offset", LongType())]
    return ranked.mapInArrow(place, StructType([*pieces.schema.fields, *added]))


def pack_documents(spark: SparkSession, docs: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """The place of every piece of every document, with a checksum of its ids."""
    pieces = token_pieces(docs, capacity=capacity).select(
        "doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32")
    )
    return pack(spark, stored(spark, pieces, "token-pieces"), ["doc_id", "piece"], capacity)


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Pack all documents of ``folder`` into sequences of 4,096 tokens."""
    return pack_documents(spark, spark.read.parquet(f"{folder}/documents.parquet"))
