"""Hard negatives for contrastive training, by exact integer scores.

A score is the inner product of two integer vectors.  Matrix products are fast in float32
but exact only below 2**24, so vectors are reduced modulo several small primes, multiplied
once for each prime, and the exact signed score is put together from its residues (Chinese
remainders in mixed radix).

Anchors are a stated set of rows.  They are taken in groups of bounded size; each group is
sent to all tasks and meets all rows in two scans: the first finds every anchor's best
rows of its own label, the second the best rows of other labels whose score lies in a
window below each of those.  A task keeps only the best few rows for each anchor.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import ceil, prod

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from refectory.llm.stored import stored
from refectory.llm.vectors import is_complete, matrix
from refectory.session import new_work_dir

SCALE = 256
POSITIVES = 5
NEGATIVES = 3
# A negative scores between these percentages of the positive's score.
WINDOW = (50, 95)
# Bytes of anchor vectors sent to the tasks at once.
GROUP_BYTES = 32 << 20
TILE = (256, 2048)

# So many products of residues of primes below 1024 add up to less than 2**24.
EXACT_TERMS = 64
PRIMES = [p for p in range(1023, 900, -2) if all(p % d for d in range(3, 32, 2))]
# The score of a place that is still free.
NONE = -(1 << 62)


def reduced(x: np.ndarray, prime: int) -> np.ndarray:
    """``x`` modulo ``prime``, near zero, in place."""
    x -= np.float32(prime) * np.rint(x * np.float32(1 / prime))
    return x


class ResidueProducts:
    """Exact inner products of integer vectors whose absolute value is at most ``largest``."""

    def __init__(self, largest: int):
        count = next((k for k in range(2, len(PRIMES)) if prod(PRIMES[:k]) > 2 * largest + 8), None)
        if largest >= 1 << 56 or count is None:
            raise ValueError(f"scores up to {largest} are too large; use a smaller scale")
        self.primes = PRIMES[:count]
        self.exact = np.float32 if prod(self.primes) < 1 << 24 else np.int64

    def residues(self, vectors: np.ndarray) -> list[np.ndarray]:
        return [((vectors + p // 2) % p - p // 2).astype(np.float32) for p in self.primes]

    def scores(self, a: list[np.ndarray], b: list[np.ndarray]) -> np.ndarray:
        """Scores of all rows of ``a`` with all rows of ``b``, both given as residues."""
        digits: list[np.ndarray] = []
        for x, y, p in zip(a, b, self.primes, strict=True):
            digit = np.zeros((len(x), len(y)), np.float32)
            for at in range(0, x.shape[1], EXACT_TERMS):
                digit += x[:, at : at + EXACT_TERMS] @ y[:, at : at + EXACT_TERMS].T
                reduced(digit, p)
            for lower, q in zip(digits, self.primes, strict=False):
                inverse = pow(q, -1, p)
                digit -= lower
                digit *= np.float32(inverse - p if inverse > p // 2 else inverse)
                reduced(digit, p)
            digits.append(digit)
        total = digits.pop().astype(self.exact)
        while digits:
            total *= self.exact(self.primes[len(digits) - 1])
            total += digits.pop().astype(self.exact, copy=False)
        return total


class Best:
    """The ``size`` best (score, id) of each of ``owners``: high scores first, then small ids."""

    def __init__(self, owners: int, size: int):
        self.scores = np.full((owners, size), NONE)
        self.ids = np.full((owners, size), np.iinfo(np.int64).max)

    def least(self) -> np.ndarray:
        """The score that a new row must reach, for each owner."""
        return self.scores[:, -1]

    def add(self, owner: np.ndarray, score: np.ndarray, ids: np.ndarray) -> None:
        if not len(owner):
            return
        size = self.scores.shape[1]
        touched = np.unique(owner)
        owner = np.r_[owner, np.repeat(touched, size)]
        score = np.r_[score.astype(np.int64), self.scores[touched].ravel()]
        ids = np.r_[ids, self.ids[touched].ravel()]
        order = np.lexsort((ids, -score, owner))
        owner, score, ids = owner[order], score[order], ids[order]
        starts = np.searchsorted(owner, touched)
        at = starts[:, None] + np.arange(size)
        self.scores[touched], self.ids[touched] = score[at], ids[at]

    def rows(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(owner, score, id) of all rows kept."""
        owner, place = np.nonzero(self.scores != NONE)
        return owner, self.scores[owner, place], self.ids[owner, place]


def tiles(rows: int, columns: int) -> Iterator[tuple[slice, slice]]:
    for a in range(0, rows, TILE[0]):
        for b in range(0, columns, TILE[1]):
            yield slice(a, min(a + TILE[0], rows)), slice(b, min(b + TILE[1], columns))


def whole(vectors: pa.Array, dims: int, scale: float) -> np.ndarray:
    return np.floor(scale * matrix(vectors, dims).astype(np.float64)).astype(np.int64)


class Anchors:
    """A group of anchors, ordered by label."""

    def __init__(self, table: pa.Table, dims: int, scale: float, largest: int):
        table = table.sort_by("label").combine_chunks()
        self.dims, self.scale, self.products = dims, scale, ResidueProducts(largest)
        self.ids, self.labels = table["vec_id"].to_numpy(), table["label"].to_numpy()
        self.vectors = whole(table["embedding"].combine_chunks(), dims, scale).astype(np.int32)

    def residues(self) -> list[np.ndarray]:
        return self.products.residues(self.vectors.astype(np.int64))

    def best_positives(self, batches: Iterator[pa.RecordBatch], count: int) -> Best:
        """The best rows with each anchor's label, other than those with its id."""
        best, anchors = Best(len(self.ids), count), self.residues()
        for batch in batches:
            labels = batch["label"].to_numpy()
            order = np.argsort(labels, kind="stable")
            labels, ids = labels[order], batch["vec_id"].to_numpy()[order]
            rows = self.products.residues(whole(batch["embedding"], self.dims, self.scale)[order])
            for label in np.intersect1d(labels, self.labels):
                a, b = (slice(*np.searchsorted(x, [label, label + 1])) for x in (self.labels, labels))
                for i, j in tiles(a.stop - a.start, b.stop - b.start):
                    i, j = slice(a.start + i.start, a.start + i.stop), slice(b.start + j.start, b.start + j.stop)
                    scores = self.products.scores([x[i] for x in anchors], [x[j] for x in rows])
                    least = best.least()[i]
                    if (least == NONE).any() and scores.shape[1] > count + 1:
                        # One more than wanted, as the anchor itself may be among them.
                        least = np.maximum(least, np.partition(scores, -count - 1, axis=1)[:, -count - 1].astype(np.int64))
                    owner, row = np.nonzero(scores >= least[:, None].astype(scores.dtype))
                    other = self.ids[i][owner] != ids[j][row]
                    owner, row = owner[other], row[other]
                    best.add(owner + i.start, scores[owner, row], ids[j][row])
        return best

    def best_negatives(self, batches: Iterator[pa.RecordBatch], low: np.ndarray, high: np.ndarray, count: int) -> Best:
        """The best rows of other labels for each anchor and window; ``low`` and ``high``
        hold the windows of each anchor, empty ones with ``low`` above ``high``."""
        best, anchors = Best(low.size, count), self.residues()
        windows = low.shape[1]
        for batch in batches:
            labels, ids = batch["label"].to_numpy(), batch["vec_id"].to_numpy()
            rows = self.products.residues(whole(batch["embedding"], self.dims, self.scale))
            for i, j in tiles(len(self.ids), len(ids)):
                scores = self.products.scores([x[i] for x in anchors], [x[j] for x in rows])
                least = np.maximum(best.least().reshape(low.shape)[i], low[i])
                wanted = least <= high[i]
                bottom = np.where(wanted, least, -NONE).min(axis=1)[:, None].astype(scores.dtype)
                top = np.where(wanted, high[i], NONE).max(axis=1)[:, None].astype(scores.dtype)
                owner, row = np.nonzero((scores >= bottom) & (scores <= top))
                other = self.labels[i][owner] != labels[j][row]
                owner, row = owner[other], row[other]
                found, names = scores[owner, row].astype(np.int64), ids[j][row]
                for k in range(windows):
                    inside = (found >= least[owner, k]) & (found <= high[i][owner, k])
                    best.add((owner[inside] + i.start) * windows + k, found[inside], names[inside])
        return best


def mine_hard_negatives(
    spark: SparkSession,
    rows: DataFrame,
    is_anchor: Column,
    scale: float = SCALE,
    positives: int = POSITIVES,
    negatives: int = NEGATIVES,
    window: tuple[int, int] = WINDOW,
    group_bytes: int = GROUP_BYTES,
) -> DataFrame:
    """anchor_id, positive_id, rank, negative_id, positive_score and negative_score.

    ``rows`` has vec_id and label (whole numbers) and embedding; components become
    ``floor(scale * x)``.  An anchor's positives are its ``positives`` best other rows of
    the same label; each gets the ``negatives`` best rows of other labels that score within
    ``window`` percent of the positive.  Ties go to the smaller vec_id.

    Rows take no part if their id, label or vector is NULL or a component is NULL or not
    finite.  Shorter vectors are padded with zeros.  A repeated row counts as often as it
    occurs, but is an anchor once.
    """
    rows = rows.withColumn("_anchor", is_anchor).where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & is_complete(F.col("embedding")))
    rows = rows.select("_anchor", F.col("vec_id").cast("long"), F.col("label").cast("long"), "embedding")
    squares = F.aggregate("embedding", F.lit(0.0), lambda total, x: total + F.pow(F.floor(x.cast("double") * scale).cast("double"), F.lit(2)))
    anchor = F.coalesce(F.col("_anchor"), F.lit(False))
    size = rows.agg(F.max(F.size("embedding")).alias("dims"), F.max(squares).alias("norm"), F.count_if(anchor).alias("anchors")).first()
    dims, largest = max(size["dims"] or 0, 1), ceil(size["norm"] or 0)
    groups = max(1, ceil(size["anchors"] * dims * 8 / group_bytes))
    chosen = rows.where(anchor).groupBy("vec_id").agg(F.min(F.struct("label", "embedding")).alias("row"))
    chosen = stored(spark, chosen.select("vec_id", "row.*", F.pmod(F.xxhash64("vec_id"), F.lit(groups)).alias("part")), "anchors")
    rows = rows.drop("_anchor")

    path = new_work_dir(spark, "hard-negatives")
    for part in range(groups):
        anchors = Anchors(chosen.where(F.col("part") == part).drop("part").toArrow(), dims, scale, largest)
        best = Best(len(anchors.ids), positives)
        found = best_over_tasks(rows, anchors, positives).toArrow()
        best.add(*(found[c].to_numpy() for c in ("owner", "score", "id")))
        hard_negatives_of(rows, anchors, best, negatives, window).write.mode("append").parquet(path)
    return spark.read.parquet(path)


def best_over_tasks(rows: DataFrame, anchors: Anchors, count: int) -> DataFrame:
    """owner (place of the anchor), score and id of each anchor's positives."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield pa.RecordBatch.from_arrays([pa.array(c) for c in anchors.best_positives(batches, count).rows()], ["owner", "score", "id"])

    order = Window.partitionBy("owner").orderBy(F.desc("score"), "id")
    found = rows.mapInArrow(find, "owner long, score long, id long")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= count).drop("rank")


def hard_negatives_of(rows: DataFrame, anchors: Anchors, positives: Best, count: int, window: tuple[int, int]) -> DataFrame:
    """The result rows for one group of anchors and their ``positives``."""
    there = positives.scores != NONE
    known = np.where(there, positives.scores, 0)
    low = np.where(there, -(-window[0] * known // 100), 1)
    high = np.where(there, window[1] * known // 100, 0)
    names = ["anchor_id", "positive_id", "negative_id", "positive_score", "negative_score"]

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        owner, score, ids = anchors.best_negatives(batches, low, high, count).rows()
        columns = [anchors.ids[owner // low.shape[1]], positives.ids.ravel()[owner], ids, known.ravel()[owner], score]
        yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names)

    order = Window.partitionBy("anchor_id", "positive_id").orderBy(F.desc("negative_score"), "negative_id")
    found = rows.mapInArrow(find, ", ".join(f"{n} long" for n in names))
    ranked = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= count)
    return ranked.select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
