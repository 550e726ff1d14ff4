"""Raw access log to dining swipes.

A swipe is a log row at a catalogue dining reader (exact controller and reader
names, every space counts) with a controller serial, cut into monthly periods.
Rows with a NULL time belong to every period.  Repeated log rows collapse; distinct
event ids stay.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from refectory.functions.joins import bounded_broadcast, distinct_rows
from refectory.functions.periods import assign_periods

SWIPE_COLUMNS = [
    "period", "id", "pin", "card_no", "device_name", "event_point_name", "dow", "day", "hm", "minute",
]
PAIR = ["device_name", "event_point_name"]


def reader_pairs(readers: DataFrame) -> DataFrame:
    """Distinct exact (device_name, event_point_name) pairs of the catalogue."""
    return readers.select(*PAIR).distinct()


def dining_events(log: DataFrame, readers: DataFrame) -> DataFrame:
    """Log rows whose exact reader pair is in the catalogue."""
    return log.join(bounded_broadcast(reader_pairs(readers)), PAIR, "left_semi")


def online_events(log: DataFrame) -> DataFrame:
    """Log rows stored online, i.e. with a controller serial."""
    return log.where(F.col("device_sn").isNotNull())


def with_time_parts(df: DataFrame, ts: str = "time") -> DataFrame:
    """Weekday (0 = Sunday), day of month, 'HH:MM' and minute of the day of a time.

    Built from hour and minute rather than a date format, so no time-zone rule
    can shift a wall-clock time.
    """
    t = F.col(ts)
    h, m = F.hour(t), F.minute(t)
    return df.withColumns(
        {
            "dow": (F.dayofweek(t) - 1).cast("int"),
            "day": F.dayofmonth(t).cast("int"),
            "hm": F.concat(F.lpad(h.cast("string"), 2, "0"), F.lit(":"), F.lpad(m.cast("string"), 2, "0")),
            "minute": (h * 60 + m).cast("int"),
        }
    )


def swipe_events(log: DataFrame, readers: DataFrame, periods, spread: bool = False) -> DataFrame:
    """Dining swipes of the requested periods, one for each log row: copies stay in.

    For steps that keep one of equal rows themselves.  With ``spread`` the rows are shuffled
    on (period, id), which copies share, before they get their time parts.
    """
    events = assign_periods(dining_events(online_events(log), readers), periods)
    return with_time_parts(events.repartition("period", "id") if spread else events).select(*SWIPE_COLUMNS)


def extract_swipes(log: DataFrame, readers: DataFrame, periods) -> DataFrame:
    """De-duplicated dining swipes of the requested periods (see module docstring)."""
    return distinct_rows(swipe_events(log, readers, periods, spread=True), ["period", "id"])
