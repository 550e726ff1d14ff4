"""Connected components of a graph given as an edge list."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from refectory.session import checkpoint_root


def _with_smallest_neighbour(edges: DataFrame) -> DataFrame:
    """(src, dst, low): ``low`` is the smallest of ``src`` and its neighbours.

    The minimum is aggregated before the shuffle and joined back, so adaptive execution
    can split a node with very many edges.
    """
    low = edges.groupBy("src").agg(F.min("dst").alias("low"))
    return edges.join(low, "src").select("src", "dst", F.least("src", "low").alias("low"))


def _state(edges: DataFrame) -> tuple:
    row = edges.agg(
        F.count(F.lit(1)), F.sum(F.xxhash64("src", "dst").cast("decimal(38,0)")), F.sum(F.col("dst").cast("decimal(38,0)"))
    ).first()
    return tuple(row)


def connected_components(spark: SparkSession, edges: DataFrame) -> DataFrame:
    """(node, component) for every node on an edge of ``edges`` (src, dst); the component
    is the smallest node in it.  A node linked only to itself is a component of one.  Edges
    with a NULL end are ignored.

    Each round links every node's larger neighbours to its smallest neighbour, then every
    node and its smaller neighbours to the smallest of them.  Both steps keep components
    together and shorten paths, so the rounds grow with the logarithm of the longest path.
    It runs until the edges no longer change, when each component is a star around its
    smallest node.  Each round is checkpointed to the shared folder.
    """
    checkpoint_root(spark)
    stars = edges.dropna().select(F.greatest("src", "dst").alias("src"), F.least("src", "dst").alias("dst"))
    stars = stars.distinct().checkpoint()
    loops, stars = stars.where("src = dst"), stars.where("src != dst")
    before, now = None, _state(stars)
    while now != before:
        both = stars.unionByName(stars.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
        large = _with_smallest_neighbour(both).where("dst > src").select(F.col("dst").alias("src"), F.col("low").alias("dst"))
        small = _with_smallest_neighbour(large.distinct())
        stars = (
            small.select(F.explode(F.array("src", "dst")).alias("src"), F.col("low").alias("dst"))
            .where("src != dst")
            .distinct()
            .checkpoint()
        )
        before, now = now, _state(stars)
    roots = stars.select(F.col("dst").alias("node"), F.col("dst").alias("component")).distinct()
    found = stars.select(F.col("src").alias("node"), F.col("dst").alias("component")).unionByName(roots)
    if loops.isEmpty():
        return found
    alone = loops.select(F.col("src").alias("node"), F.col("dst").alias("component")).join(found, "node", "left_anti")
    return found.unionByName(alone)
