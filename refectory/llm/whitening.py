"""Whitening of embeddings by principal components.

Components are rounded down to whole multiples of ``1 / scale``, so sums and centred values
are exact integers.  Identical vectors are grouped before the shuffle and carry their count
as weight: the covariance is one weighted, centred matrix product over distinct vectors,
each distinct vector is whitened once, and the rows get their result by a join.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from refectory.functions.joins import bounded_broadcast
from refectory.llm.stored import stored
from refectory.llm.vectors import is_complete, matrix

COMPONENTS = 32
# Components with less than this share of the variance are rounding noise.
LEAST_SHARE = 1e-12
# Distinct vectors, each with its whitened form, that are sent to all tasks.
BROADCAST_VECTORS = 20_000


def weighted_sums(vectors: DataFrame, column: str, dims: int) -> list:
    """The sum of each dimension of ``column`` over (``column``, weight)."""
    kind = vectors.schema[column].dataType.elementType.simpleString()

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sums = batch["weight"].to_numpy() @ matrix(batch[column], dims)
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(dims)), pa.array(sums)], ["dim", "total"])

    parts = vectors.select(column, "weight").mapInArrow(add, f"dim long, total {kind}")
    totals = {r["dim"]: r["total"] for r in parts.groupBy("dim").agg(F.sum("total").alias("total")).collect()}
    return [totals.get(d, 0) for d in range(dims)]


def covariance(vectors: DataFrame, column: str, dims: int, n: int) -> tuple[np.ndarray, np.ndarray]:
    """(sums, covariance with divisor ``n``) of ``column`` over (``column``, weight), where
    the weights add up to ``n``.  Values are centred before they are multiplied."""
    sums = np.array(weighted_sums(vectors, column, dims))

    def multiply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((dims, dims))
        for batch in batches:
            centred = (n * matrix(batch[column], dims) - sums) / n
            total += (centred * batch["weight"].to_numpy()[:, None]).T @ centred
        places = [pa.array(p.ravel()) for p in np.indices((dims, dims))]
        yield pa.RecordBatch.from_arrays([*places, pa.array(total.ravel())], ["i", "j", "product"])

    parts = vectors.select(column, "weight").mapInArrow(multiply, "i long, j long, product double")
    result = np.zeros((dims, dims))
    for i, j, product in parts.groupBy("i", "j").agg(F.sum("product")).collect():
        result[i, j] = product / n
    return sums, result


def squared_distance(centred: np.ndarray) -> list[int]:
    """Exact sums of squares of whole numbers, beyond 64 bits too."""
    if np.abs(centred).max(initial=0) >= 2**31 / max(1, centred.shape[1]) ** 0.5:
        centred = centred.astype(object)
    return (centred * centred).sum(axis=1).tolist()


def whiten(
    spark: SparkSession, rows: DataFrame, components: int = COMPONENTS, scale: float = 1, by_count: bool = True
) -> DataFrame:
    """vec_id, n, deviation, whitened, explained and identity_error for the rows of ``rows``
    (vec_id, embedding) whose vector is complete.

    ``whitened`` holds up to ``components`` values in order of falling variance, and
    ``explained`` their shares of the variance.  ``deviation`` is the squared distance from
    the mean, times the square of ``n``, the number of fitted vectors.  ``identity_error``
    is the largest difference between the covariance of all whitened vectors and the
    identity.  With ``by_count=False`` a vector counts once however often it occurs.

    Rows whose vector is NULL or holds a NULL or a number that isn't finite are left out.
    Shorter vectors are padded with zeros.  Directions without variance have no component,
    so equal vectors alone give empty arrays.
    """
    fixed = rows.where(is_complete(F.col("embedding"))).select(
        "vec_id", F.transform("embedding", lambda x: F.floor(x.cast("double") * scale)).alias("x")
    )
    weight = F.count(F.lit(1)) if by_count else F.lit(1).cast("long")
    distinct = stored(spark, fixed.groupBy("x").agg(weight.alias("weight")), "distinct-vectors")
    size = distinct.agg(F.sum("weight").alias("n"), F.max(F.size("x")).alias("dims")).first()
    n, dims = size["n"] or 1, size["dims"] or 0

    sums, spread = covariance(distinct, "x", dims, n)
    values, directions = np.linalg.eigh(spread)
    order = [k for k in np.argsort(-values) if values[k] > LEAST_SHARE * values.sum()][:components]
    project = directions[:, order] / np.sqrt(values[order])

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            centred = n * matrix(batch["x"], dims) - sums
            result = centred / n @ project
            ends = pa.array(np.arange(len(result) + 1, dtype=np.int32) * result.shape[1], pa.int32())
            columns = [
                batch["x"], batch["weight"], pa.ListArray.from_arrays(ends, pa.array(result.ravel())),
                pa.array(squared_distance(centred), pa.decimal128(38, 0)),
            ]
            yield pa.RecordBatch.from_arrays(columns, ["x", "weight", "whitened", "deviation"])

    white = distinct.mapInArrow(apply, "x array<long>, weight long, whitened array<double>, deviation decimal(38,0)")
    white = stored(spark, white, "whitened-vectors")
    _, unit = covariance(white, "whitened", len(order), n)
    error = float(np.abs(unit - np.eye(len(order))).max(initial=0))
    explained = F.array(*(F.lit(float(values[k] / values.sum())) for k in order)).cast("array<double>")
    return fixed.join(bounded_broadcast(white.drop("weight"), BROADCAST_VECTORS), "x").select(
        "vec_id", F.lit(n).cast("long").alias("n"), "deviation", "whitened", explained.alias("explained"), F.lit(error).alias("identity_error")
    )


def whitened_components(spark: SparkSession, rows: DataFrame) -> DataFrame:
    """One row for each vector and component, counted from 1."""
    return whiten(spark, rows).select("*", F.posexplode("whitened").alias("place", "value")).select(
        "vec_id", (F.col("place") + 1).alias("component"), "n", F.col("deviation").cast("long"), F.col("value").alias("whitened"),
        F.get("explained", "place").alias("explained"), "identity_error",
    )
