"""Health and monitoring of the raw access log."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from refectory.functions.joins import bounded_broadcast
from refectory.functions.periods import next_period, normalize_periods, ntz_literal, period_of, wall_seconds
from refectory.functions.sequences import running_max_before, with_previous
from refectory.operators.swipes import PAIR, reader_pairs
from refectory.sources.tables import ACCESS_LOG_COLUMNS


def _blank(c) -> F.Column:
    return F.col(c).isNull() | (F.col(c) == "")


def mark_readers(log: DataFrame, readers: DataFrame) -> DataFrame:
    """Flag each row: ``dining`` (exact catalogue pair) and ``cross_pair`` (controller
    and reader each in the catalogue, but not as a pair)."""
    pairs = bounded_broadcast(reader_pairs(readers).withColumn("_pair", F.lit(True)))
    devices = bounded_broadcast(readers.select("device_name").distinct().withColumn("_dev", F.lit(True)))
    points = bounded_broadcast(readers.select("event_point_name").distinct().withColumn("_pt", F.lit(True)))
    x = log.join(pairs, PAIR, "left").join(devices, "device_name", "left").join(points, "event_point_name", "left")
    dining = F.coalesce(F.col("_pair"), F.lit(False))
    cross = F.coalesce(F.col("_dev") & F.col("_pt"), F.lit(False)) & ~dining
    return x.withColumn("dining", dining).withColumn("cross_pair", cross).drop("_pair", "_dev", "_pt")


def log_quality(log: DataFrame, readers: DataFrame, periods) -> DataFrame:
    """Monthly health figures of the raw log, plus one row (period NULL) for rows with
    a NULL time or a time outside the requested span.  Months without rows have zeros."""
    periods = normalize_periods(periods)
    lo, hi = ntz_literal(periods[0]), ntz_literal(next_period(periods[-1]))
    t = F.col("time")
    own = period_of(t)
    period = F.when(t.isNotNull() & (t >= lo) & (t < hi) & own.isin(periods), own)
    x = mark_readers(log, readers).withColumn("period", period)
    agg = x.groupBy("period").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("id").alias("ids"),
        F.count(F.when(F.col("device_sn").isNull(), 1)).alias("no_serial"),
        F.count(F.when(_blank("pin") & _blank("card_no"), 1)).alias("no_credential"),
        F.count(F.when(F.col("dining"), 1)).alias("dining"),
        F.count(F.when(F.col("cross_pair"), 1)).alias("cross_pairs"),
    )
    every = log.sparkSession.range(1).select(F.explode(F.array(*map(F.lit, periods), F.lit(None))).alias("month"))
    figures = ["rows", "ids", "no_serial", "no_credential", "dining", "cross_pairs"]
    return every.join(agg, F.col("month").eqNullSafe(F.col("period")), "left").select(
        F.col("month").alias("period"), *(F.coalesce(c, F.lit(0).cast("long")).alias(c) for c in figures)
    )


def duplicate_log_ids(log: DataFrame) -> DataFrame:
    """Ids stored more than once, with the number of copies and whether all agree
    (NULLs count as equal): the smallest and largest copy are compared null-safely."""
    row = F.struct(*[F.col(c) for c in ACCESS_LOG_COLUMNS])
    agg = log.groupBy("id").agg(F.count(F.lit(1)).alias("copies"), F.min(row).alias("lo"), F.max(row).alias("hi"))
    return agg.where(F.col("copies") >= 2).select("id", "copies", F.col("lo").eqNullSafe(F.col("hi")).alias("identical"))


def foreign_reader_pairs(log: DataFrame, readers: DataFrame) -> DataFrame:
    """Traffic on dining controllers at readers the catalogue does not list."""
    devices = bounded_broadcast(readers.select("device_name").distinct())
    pairs = bounded_broadcast(reader_pairs(readers))
    return (
        log.select("time", *PAIR)
        .join(devices, "device_name", "left_semi")
        .join(pairs, PAIR, "left_anti")
        .groupBy(*PAIR)
        .agg(F.count(F.lit(1)).alias("rows"), F.min("time").alias("first_time"), F.max("time").alias("last_time"))
    )


def distinct_events(log: DataFrame) -> DataFrame:
    """One row per event id (copies of an id are identical)."""
    return log.dropDuplicates(["id"])


def late_log_rows(log: DataFrame, max_lag_hours: float = 24.0) -> DataFrame:
    """Events stored well after later events: time more than ``max_lag_hours`` before
    the greatest time among events with a smaller id."""
    ev = distinct_events(log.select("id", "time")).where(F.col("time").isNotNull())
    x = running_max_before(ev, "id", "time")
    lag_us = ((wall_seconds(F.col("max_before")) - wall_seconds(F.col("time"))) * 1_000_000).cast("long")
    return x.where(lag_us > int(max_lag_hours * 3600 * 1_000_000)).select(
        "id", "time", (lag_us / 3.6e9).cast("double").alias("lag_hours"), period_of(F.col("time")).alias("period")
    )


def reader_outage_gaps(log: DataFrame, periods, min_hours: float = 6.0) -> DataFrame:
    """Silences longer than ``min_hours`` between consecutive distinct event times of
    each controller, within the requested months."""
    periods = normalize_periods(periods)
    lo, hi = ntz_literal(periods[0]), ntz_literal(next_period(periods[-1]))
    times = log.select("device_name", "time").where((F.col("time") >= lo) & (F.col("time") < hi)).distinct()
    x = with_previous(times, ["device_name"], "time", [], ["time"])
    gap = ((wall_seconds(F.col("time")) - wall_seconds(F.col("prev_time"))) * 1_000_000).cast("long")
    return x.where(gap > int(min_hours * 3600 * 1_000_000)).select(
        "device_name",
        F.col("prev_time").alias("gap_start"),
        F.col("time").alias("gap_end"),
        (gap / 3.6e9).cast("double").alias("hours"),
    )


def _hour_no(ts: Column) -> Column:
    """Hours since 1970 on the clock that a TIMESTAMP_NTZ shows."""
    return F.unix_date(ts.cast("date")).cast("long") * 24 + F.hour(ts)


def _seconds_apart(later: str, earlier: str) -> Column:
    """Whole seconds between two wall times, whatever the session time zone."""
    return F.floor((F.col(later) - F.col(earlier)).cast("interval second").cast("decimal(18,6)")).cast("long")


def passback_alerts(log: DataFrame, max_seconds: int = 60) -> DataFrame:
    """Events whose previous event of the same card was at another reader at most
    ``max_seconds`` earlier.

    Each hour of a card is solved by itself, so a shared card is spread over many tasks.  The
    last events of an hour also go to the next one, as only they can be close enough to its
    first.  Copies of an event follow each other in the order, so one shuffle is enough.
    """
    ev = log.select("id", "time", "card_no", *PAIR).where(F.col("time").isNotNull() & (F.col("card_no") != ""))
    own, last = _hour_no(F.col("time")), _hour_no(F.col("time") + F.make_dt_interval(secs=F.lit(max_seconds + 1)))
    ev = ev.withColumn("_hour", F.explode(F.sequence(own, last)))
    order = Window.partitionBy("card_no", "_hour").orderBy("time", "id")
    x = ev.withColumns({f"prev_{c}": F.lag(c).over(order) for c in ["id", "time", *PAIR]})
    seconds = _seconds_apart("time", "prev_time")
    moved = ~(F.col("device_name").eqNullSafe(F.col("prev_device_name")) & F.col("event_point_name").eqNullSafe(
        F.col("prev_event_point_name")
    ))
    first_copy = F.col("prev_id") != F.col("id")
    return x.where((F.col("_hour") == own) & first_copy & moved & (seconds <= max_seconds)).select(
        "card_no", "id", "prev_id", seconds.alias("seconds"), *PAIR, "prev_device_name", "prev_event_point_name",
    )


def swipe_sessions(log: DataFrame, gap_minutes: int = 30) -> DataFrame:
    """Visits of each badge: events separated by more than ``gap_minutes`` of silence
    start a new session (exactly ``gap_minutes`` continues it).

    Each day of a badge is cut into visits by itself, so a shared badge is spread over many
    tasks.  Then visits that run past midnight are put together, from one row for each visit
    and day.
    """
    ev = log.select("id", "time", "pin", *PAIR).where(F.col("time").isNotNull() & (F.col("pin") != ""))
    so_far = (Window.unboundedPreceding, Window.currentRow)

    day = Window.partitionBy("pin", "_day").orderBy("time", "id")
    ev = ev.withColumn("_day", F.to_date("time"))
    ev = ev.withColumns({"_prev_id": F.lag("id").over(day), "_prev_time": F.lag("time").over(day)})
    silence = _seconds_apart("time", "_prev_time") > gap_minutes * 60
    ev = ev.withColumn("_visit", F.count_if(silence).over(day.rowsBetween(*so_far)))
    # Copies of an event follow each other in the order.
    once = ev.where(~F.col("id").eqNullSafe(F.col("_prev_id")))
    visits = once.groupBy("pin", "_day", "_visit").agg(
        F.min("time").alias("start"), F.max("time").alias("end"), F.count(F.lit(1)).alias("events"),
        F.collect_set(F.struct(*PAIR)).alias("doors"),
    )

    badge = Window.partitionBy("pin").orderBy("start")
    visits = visits.withColumn("_prev_end", F.lag("end").over(badge))
    silence = _seconds_apart("start", "_prev_end") > gap_minutes * 60
    visits = visits.withColumn("_session", F.count_if(silence).over(badge.rowsBetween(*so_far)))
    return visits.groupBy("pin", "_session").agg(
        F.min("start").alias("session_start"), F.max("end").alias("session_end"), F.sum("events").alias("events"),
        F.size(F.array_distinct(F.flatten(F.collect_list("doors")))).cast("long").alias("doors"),
    ).drop("_session")
