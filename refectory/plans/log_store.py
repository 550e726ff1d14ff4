"""The stored access log: period-partitioned staging, and a log in id ranges that late
deliveries are merged into.

The log of record holds one row per event id, in ranges of consecutive ids.  Ids grow with
arrival, so a delivery touches few ranges; only those are written again, into a version
folder of their own, and one small manifest then names the current version of every range.
A merge that stops changes nothing, and one that finds nothing new writes nothing.
"""

from __future__ import annotations

import json
import os
import uuid
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from refectory.functions.joins import with_ids
from refectory.functions.periods import period_of
from refectory.sources.files import list_names, read_text, write_text
from refectory.sources.stages import load_stage, save_stage
from refectory.sources.tables import ACCESS_LOG_COLUMNS, ACCESS_LOG_SCHEMA

# Ids in one range of the stored log: about half a gigabyte of events.
RANGE_IDS = 10_000_000
MANIFEST = "_ranges"


def with_log_period(log: DataFrame) -> DataFrame:
    """The log with ``period`` = first day of the month of ``time`` (NULL for NULL time)."""
    return log.select(*ACCESS_LOG_COLUMNS, period_of(F.col("time")).alias("period"))


def stage_log(log: DataFrame, path: str, periods=None) -> None:
    """Store the raw log partitioned by month, repeats included and values unchanged.

    Only ``periods`` are replaced, also by no rows; by default the months that ``log`` has,
    with the rows that have no time.
    """
    staged = with_log_period(log)
    if periods is not None:
        save_stage(staged.where(F.col("period").isin(list(periods))), path, periods)
    else:
        months = [r["period"] for r in staged.select("period").distinct().collect()]
        save_stage(staged, path, sorted(m for m in months if m), no_period=True)


def read_staged_log(spark: SparkSession, path: str, periods=None) -> DataFrame:
    """Read the staged log back; with ``periods`` only those partitions are scanned."""
    return load_stage(spark, path, periods).select(*ACCESS_LOG_COLUMNS, "period")


def event() -> Column:
    return F.struct(*ACCESS_LOG_COLUMNS)


def range_versions(spark: SparkSession, path: str) -> dict[int, str]:
    """The version folder of every id range of the log at ``path``."""
    text = read_text(spark, os.path.join(path, MANIFEST))
    return {int(k): v for k, v in json.loads(text or "{}").items()}


def _write_ranges(rows: DataFrame, path: str, range_ids: int, only: list[int] | None = None) -> None:
    """Make ``rows`` the content of their id ranges, or of the ranges ``only``.

    A task should hold rows of few ranges, as it writes a file for each.
    """
    spark, version = rows.sparkSession, uuid.uuid4().hex
    folder = os.path.join(path, version)
    rows = rows.withColumn("id_range", F.floor(F.col("id") / range_ids))
    rows.write.partitionBy("id_range").parquet(folder)
    if only is None:
        only = [int(name.removeprefix("id_range=")) for name in list_names(spark, folder) if name.startswith("id_range=")]
    current = range_versions(spark, path) | dict.fromkeys(only, version)
    write_text(spark, os.path.join(path, MANIFEST), json.dumps(current))


def store_log(log: DataFrame, path: str, range_ids: int = RANGE_IDS) -> None:
    """Store ``log`` as a new log of record at ``path``, one row per id (copies of a row are
    equal).  One shuffle, in order of id, brings copies together and sorts out the ranges."""
    _write_ranges(log.select(*ACCESS_LOG_COLUMNS).repartitionByRange("id").dropDuplicates(["id"]), path, range_ids)


def stored_log(spark: SparkSession, path: str, ranges: list[int] | None = None) -> DataFrame:
    """The log of record, or only its ``ranges``; others are not read."""
    versions: dict[str, list[int]] = {}
    for number, version in range_versions(spark, path).items():
        if ranges is None or number in ranges:
            versions.setdefault(version, []).append(number)
    parts = [
        spark.read.parquet(os.path.join(path, version)).where(F.col("id_range").isin(numbers)).select(*ACCESS_LOG_COLUMNS)
        for version, numbers in sorted(versions.items())
    ]
    return reduce(DataFrame.unionByName, parts) if parts else spark.createDataFrame([], ACCESS_LOG_SCHEMA)


def latest_rows(delivered: DataFrame) -> DataFrame:
    """One row per delivered id: the one with the greatest (file_name, line_no)."""
    last = delivered.groupBy("id").agg(F.max(F.struct("file_name", "line_no", event().alias("event"))).alias("last"))
    return last.select("last.event.*")


def merge_delivery(spark: SparkSession, path: str, delivered: DataFrame, range_ids: int = RANGE_IDS) -> DataFrame:
    """Upsert parsed delivery rows into the log of record at ``path``; returns what changed.

    A delivered id takes the delivered values of its row with the greatest (file_name,
    line_no).  The result has the event ``after`` and ``before`` the merge, NULL if the id is
    new; ids delivered with the stored values are not in it.  It is stored before the log
    changes.  Only id ranges with changes are written again.
    """
    latest = latest_rows(delivered).withColumn("id_range", F.floor(F.col("id") / range_ids))
    touched = [r["id_range"] for r in latest.select("id_range").distinct().collect()]
    stored = with_ids(stored_log(spark, path, touched), delivered.select("id"))
    stored = stored.select(F.col("id").alias("stored_id"), event().alias("before"))
    found = latest.withColumn("after", event()).join(stored, F.col("id") == F.col("stored_id"), "left")
    folder = os.path.join(path, f"changes-{uuid.uuid4().hex}")
    found.where(~F.col("after").eqNullSafe(F.col("before"))).select("id_range", "before", "after").write.parquet(folder)
    changes = spark.read.parquet(folder)

    changed = [r["id_range"] for r in changes.select("id_range").distinct().collect()]
    if changed:
        new = changes.select("after.*")
        kept = with_ids(stored_log(spark, path, changed), new.select("id"), wanted=False)
        _write_ranges(kept.unionByName(new.repartitionByRange("id")), path, range_ids, changed)
    return changes.select("before", "after")
