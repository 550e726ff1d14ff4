"""Join helpers: broadcast only behind a checked size bound."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Default row bound for broadcasting a dimension.  Dimensions here are narrow
# projections (a few short strings per row), so this keeps a broadcast well under
# a hundred megabytes.
DEFAULT_BROADCAST_ROWS = 1_000_000
# Bitmaps of 4 KB that are broadcast at most; each marks ids among 32,768 consecutive ones.
MOST_BITMAPS = 50_000
# Rows that a task sorts in memory: a few hundred megabytes of charges.
ROWS_PER_TASK = 1_000_000


def bounded_broadcast(df: DataFrame, max_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """Mark ``df`` for broadcast when it has at most ``max_rows`` rows.

    The check counts at most ``max_rows + 1`` rows, so it stays cheap for a large
    table.  Beyond the bound the side is left to a shuffle join, where adaptive
    execution splits skewed partitions.
    """
    if max_rows <= 0:
        return df
    n = df.limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df


def tasks_for(rows: DataFrame, rows_per_task: int = ROWS_PER_TASK) -> int | None:
    """How many tasks should share ``rows``, so that none holds more as a table grows; None for
    few rows, which the session's own number of shuffle partitions suits.

    Meant for stored tables, which are counted without reading their rows.
    """
    tasks = -(-rows.count() // rows_per_task)
    return tasks if tasks > rows.sparkSession.sparkContext.defaultParallelism else None


def distinct_rows(df: DataFrame, keys=None) -> DataFrame:
    """Exact DISTINCT planned as one hash exchange, with both aggregation phases
    after it.

    ``keys`` may be any subset of the columns that equal rows share (for example an
    event id): hashing on it is cheaper and still puts equal rows together, and the
    exchange already satisfies the aggregation's distribution, so no second shuffle
    is planned.  Map-side partial aggregation is skipped on purpose: it only pays when
    duplicates are common, and in the log they are about one row in a hundred.
    """
    return df.repartition(*(keys or df.columns)).distinct()


def with_ids(rows: DataFrame, ids: DataFrame, wanted: bool = True, name: str = "id") -> DataFrame:
    """The ``rows`` whose id (column ``name``) is in ``ids``, or with ``wanted=False`` the others.

    The ids travel as bitmaps, a bit for each, so a long log is filtered where it is read, not
    shuffled.  Ids too far apart for that are joined by a shuffle.
    """
    block, place = F.bitmap_bucket_number(name).alias("_block"), F.bitmap_bit_position(F.col(name))
    bitmaps = bounded_broadcast(ids.groupBy(block).agg(F.bitmap_construct_agg(place).alias("_bits")), MOST_BITMAPS)
    byte = F.conv(F.hex(F.substring("_bits", F.floor(place / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    found = F.coalesce(F.getbit(byte, (place % 8).cast("int")) == 1, F.lit(False))
    return rows.withColumn("_block", block).join(bitmaps, "_block", "left").where(found == wanted).select(*rows.columns)
