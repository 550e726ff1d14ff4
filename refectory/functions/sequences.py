"""Ordered-sequence helpers that stay parallel when one key holds most rows.

A window partitioned only by a key (a card, a badge, a controller) sends every row
of that key to one task; a shared guest pass or a busy controller can hold a third
of the log.  These helpers partition by key *and time bucket* (an hour by default),
solve each bucket in its own task, and carry what crosses a bucket boundary through
a per-(key, bucket) summary, which has at most one row per key and bucket.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from refectory.functions.periods import wall_seconds

BUCKET = "_bucket"
# Width of a time bucket: any unit ``date_trunc`` accepts.
DEFAULT_UNIT = "hour"


def _bucket(ts: str, unit: str):
    return F.date_trunc(unit, F.col(ts))


def _join_summary(x: DataFrame, summary: DataFrame, keys: list[str]) -> DataFrame:
    """Left-join a per-(key, day) summary back to the rows, NULL keys matching NULL."""
    s = summary.select(*[F.col(k).alias(f"_s_{k}") for k in keys], *[c for c in summary.columns if c not in keys])
    on = reduce(lambda a, b: a & b, [F.col(k).eqNullSafe(F.col(f"_s_{k}")) for k in keys])
    return x.join(s, on, "left").drop(*[f"_s_{k}" for k in keys])


def with_previous(df: DataFrame, keys: list[str], ts: str, tiebreak: list[str], carry: list[str],
                  unit: str = DEFAULT_UNIT) -> DataFrame:
    """Add ``prev_<c>`` for each column in ``carry``: the value of the previous row of
    the same key in (``ts``, ``tiebreak``) order, NULL for a key's first row.

    ``ts`` must not be NULL.  Rows are ordered within (key, bucket); the first row of
    a bucket takes the last row of the key's nearest earlier bucket from the summary.
    """
    order = [ts] + list(tiebreak)
    x = df.withColumn(BUCKET, _bucket(ts, unit))
    w = Window.partitionBy(*keys, BUCKET).orderBy(*[F.col(c) for c in order])
    x = x.withColumns({f"prev_{c}": F.lag(c).over(w) for c in carry}).withColumn("_first", F.row_number().over(w) == 1)
    sort_key = [F.col(c).alias(f"_o{i}") for i, c in enumerate(order)]
    last = x.groupBy(*keys, BUCKET).agg(F.max(F.struct(*sort_key, *[F.col(c) for c in carry])).alias("_last"))
    wk = Window.partitionBy(*keys).orderBy(BUCKET)
    before = last.select(*keys, BUCKET, F.lag("_last").over(wk).alias("_before"))
    j = _join_summary(x, before, keys + [BUCKET])
    prevs = [F.when(F.col("_first"), F.col("_before")[c]).otherwise(F.col(f"prev_{c}")).alias(f"prev_{c}") for c in carry]
    return j.select(*df.columns, *prevs)


def sessionize(df: DataFrame, keys: list[str], ts: str, tiebreak: list[str], gap_seconds: int,
               unit: str = DEFAULT_UNIT) -> DataFrame:
    """Add ``session_start``: the time of the first event of the event's session.

    A session starts at a key's first event and wherever the silence since the
    previous event exceeds ``gap_seconds``.  Sessions may run across buckets; the
    start is carried forward over the per-(key, bucket) summary.
    """
    prev = with_previous(df, keys, ts, tiebreak, [ts], unit)
    gap = (wall_seconds(F.col(ts)) - wall_seconds(F.col(f"prev_{ts}"))).cast("long")
    x = prev.withColumn("_start", F.when(F.col(f"prev_{ts}").isNull() | (gap > gap_seconds), F.col(ts)))
    x = x.withColumn(BUCKET, _bucket(ts, unit))
    order = [F.col(c) for c in [ts] + list(tiebreak)]
    w = Window.partitionBy(*keys, BUCKET).orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    x = x.withColumn("_in_day", F.last("_start", ignorenulls=True).over(w))
    summary = x.groupBy(*keys, BUCKET).agg(F.max("_start").alias("_day_last_start"))
    wk = Window.partitionBy(*keys).orderBy(BUCKET).rowsBetween(Window.unboundedPreceding, -1)
    carried = summary.select(*keys, BUCKET, F.last("_day_last_start", ignorenulls=True).over(wk).alias("_carried"))
    j = _join_summary(x, carried, keys + [BUCKET])
    return j.select(*df.columns, F.coalesce(F.col("_in_day"), F.col("_carried")).alias("session_start"))


def running_max_before(df: DataFrame, order_col: str, value: str, block_size: int = 1 << 20) -> DataFrame:
    """Add ``max_before``: the largest ``value`` among rows with a smaller ``order_col``.

    Rows are cut into blocks of ``block_size`` consecutive ``order_col`` values; each
    block runs its own window, and the maxima of earlier blocks come from a
    one-row-per-block summary.
    """
    x = df.withColumn("_block", F.floor(F.col(order_col) / block_size))
    w = Window.partitionBy("_block").orderBy(order_col).rowsBetween(Window.unboundedPreceding, -1)
    x = x.withColumn("_in_block", F.max(value).over(w))
    blocks = x.groupBy("_block").agg(F.max(value).alias("_block_max"))
    wb = Window.orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    before = blocks.select("_block", F.max("_block_max").over(wb).alias("_before"))
    out = x.join(before, "_block", "left")
    best = F.greatest(F.col("_in_block"), F.col("_before"))
    return out.select(*[F.col(c) for c in df.columns], best.alias("max_before"))


def nearest_values(df: DataFrame, order_col: str, value: str, block_size: int = 1 << 20) -> DataFrame:
    """Add ``before`` and ``after``: the nearest ``value`` that isn't NULL at or before, and at
    or after, each row in the order of ``order_col``.

    Blocks as in ``running_max_before``; values of other blocks come from a summary with one
    row for each block.
    """
    x = df.withColumn("_block", F.floor(F.col(order_col) / block_size))
    # Both directions look back: a frame that reaches forward to the end costs its square.
    so_far = (Window.unboundedPreceding, Window.currentRow)
    w = Window.partitionBy("_block")
    x = x.withColumn("_last", F.last(value, ignorenulls=True).over(w.orderBy(order_col).rowsBetween(*so_far)))
    x = x.withColumn("_next", F.last(value, ignorenulls=True).over(w.orderBy(F.desc(order_col)).rowsBetween(*so_far)))
    there = F.when(F.col(value).isNotNull(), F.col(order_col))
    ends = x.groupBy("_block").agg(F.min_by(value, there).alias("_first_value"), F.max_by(value, there).alias("_last_value"))
    others = (Window.unboundedPreceding, -1)
    ends = ends.select(
        "_block",
        F.last("_last_value", ignorenulls=True).over(Window.orderBy("_block").rowsBetween(*others)).alias("_earlier"),
        F.last("_first_value", ignorenulls=True).over(Window.orderBy(F.desc("_block")).rowsBetween(*others)).alias("_later"),
    )
    return x.join(ends, "_block").select(
        *df.columns, F.coalesce("_last", "_earlier").alias("before"), F.coalesce("_next", "_later").alias("after")
    )
