"""Billing periods: calendar months keyed by their first day."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def parse_period(p) -> dt.date:
    """Accept a date, 'YYYY-MM' or 'YYYY-MM-DD'; return the first day of that month."""
    if isinstance(p, dt.datetime):
        p = p.date()
    if isinstance(p, dt.date):
        year, month = p.year, p.month
    else:
        parts = str(p).split("-")
        if len(parts) < 2:
            raise ValueError(f"not a period: {p!r}")
        year, month = int(parts[0]), int(parts[1])
    if not 1 <= month <= 12:
        raise ValueError(f"month must be 1 to 12: {p!r}")
    return dt.date(year, month, 1)


def normalize_periods(periods) -> list[dt.date]:
    """Validated, sorted, de-duplicated list of periods; an empty list is an error."""
    if periods is None:
        raise ValueError("periods are required")
    out = sorted({parse_period(p) for p in periods})
    if not out:
        raise ValueError("at least one period is required")
    return out


def next_period(p: dt.date) -> dt.date:
    return dt.date(p.year + (p.month == 12), p.month % 12 + 1, 1)


def month_range(first, last) -> list[dt.date]:
    """Every period from ``first`` to ``last`` inclusive."""
    p, end = parse_period(first), parse_period(last)
    out = []
    while p <= end:
        out.append(p)
        p = next_period(p)
    return out


def period_of(ts: Column) -> Column:
    """First day of the month of a timestamp."""
    return F.trunc(F.to_date(ts), "month")


def ntz_literal(d: dt.date) -> Column:
    """Midnight of a date as a TIMESTAMP_NTZ literal, independent of the session zone."""
    return F.lit(f"{d.isoformat()} 00:00:00").cast("timestamp_ntz")


def time_bounds_filter(ts: Column, periods: list[dt.date]) -> Column:
    """Coarse range filter that Parquet can push down: inside the span or NULL."""
    lo = ntz_literal(periods[0])
    hi = ntz_literal(next_period(periods[-1]))
    return ((ts >= lo) & (ts < hi)) | ts.isNull()


def assign_periods(df: DataFrame, periods, ts: str = "time", name: str = "period") -> DataFrame:
    """Attach the billing period of each row and keep rows of the requested periods.

    A row with a NULL time belongs to every requested period, so it is repeated once per
    period; any other row keeps only its own month.  The filter on the time column is
    pushed into the scan.
    """
    periods = normalize_periods(periods)
    wanted = F.array(*[F.lit(p) for p in periods])
    t = F.col(ts)
    own = period_of(t)
    return (
        df.where(time_bounds_filter(t, periods))
        .withColumn(name, F.explode(F.when(t.isNull(), wanted).otherwise(F.array(own))))
        .where(F.array_contains(wanted, F.col(name)))
    )


def wall_seconds(ts: Column) -> Column:
    """Seconds since 1970 on the clock that a TIMESTAMP_NTZ shows, with microseconds.

    Built from the clock's own fields: the difference of two wall times then never depends
    on the session time zone, whose clock changes would add or skip an hour.
    """
    days = F.unix_date(ts.cast("date")).cast("long")
    minutes = (days * 24 + F.hour(ts)) * 60 + F.minute(ts)
    return minutes * 60 + F.date_part(F.lit("SECOND"), ts)
