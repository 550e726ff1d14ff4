"""Times for events whose controller clock had none or a wrong one."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from refectory.functions.periods import next_period, normalize_periods, ntz_literal
from refectory.functions.sequences import nearest_values


def repaired_times(log: DataFrame, periods) -> DataFrame:
    """id and time of the events of ``log`` (one row per id) whose own time is missing or
    outside the span of ``periods``.

    Ids follow the order of arrival, so an event lies between the nearest events before and
    after it that have times of their own; it gets the later of the two.  Without any such
    event there is nothing to go by, and the result is empty.
    """
    periods = normalize_periods(periods)
    plausible = (F.col("time") >= ntz_literal(periods[0])) & (F.col("time") < ntz_literal(next_period(periods[-1])))
    around = nearest_values(log.select("id", F.when(plausible, F.col("time")).alias("own")), "id", "own")
    return around.where("own IS NULL").select("id", F.greatest("before", "after").alias("time")).dropna()


def with_repaired_times(log: DataFrame, times: DataFrame) -> DataFrame:
    """``log`` with the ``times`` (id, time) in place of its own."""
    new = times.select("id", F.col("time").alias("_time"))
    return log.join(new, "id", "left").withColumn("time", F.coalesce("_time", "time")).select(*log.columns)
