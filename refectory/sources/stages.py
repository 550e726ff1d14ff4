"""Stored stages: tables partitioned by billing period, with a period manifest.

Every save writes a version folder of its own, partitioned by ``period``, and then points
the manifest entries of the periods it covers at that version.  A month saved again is
therefore replaced as a whole, also when it has no rows any more; other months keep their
version; and a stopped save changes nothing.  "Stored and empty" differs from "never
stored", and a requested period that the manifest doesn't list is an error.
"""

from __future__ import annotations

import datetime as dt
import json
import os
import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from refectory.functions.periods import normalize_periods
from refectory.sources.files import list_names, read_text, write_text

MANIFEST = "_periods"
SCHEMA = "_schema"
# The manifest's name for rows without a period.
NO_PERIOD = "none"


def save_stage(df: DataFrame, path: str, periods, no_period: bool = False) -> None:
    """Store ``df`` as the rows of ``periods`` (and of NULL periods with ``no_period``).

    The rows are rebalanced by period first: adaptive execution splits a large month into
    several tasks and merges small ones, so each month gets a few files of a useful size
    instead of one small file per task.
    """
    spark, version = df.sparkSession, uuid.uuid4().hex
    folder = os.path.join(path, version)
    df.hint("rebalance", "period").write.partitionBy("period").parquet(folder)
    write_text(spark, os.path.join(folder, SCHEMA), df.schema.json())
    names = [p.isoformat() for p in normalize_periods(periods)] if periods else []
    for name in names + [NO_PERIOD] * no_period:
        write_text(spark, os.path.join(path, MANIFEST, name), version)


def stored_periods(spark: SparkSession, path: str) -> set[dt.date]:
    """Periods recorded in a stage's manifest (a small listing, no data scan)."""
    return {dt.date.fromisoformat(n) for n in list_names(spark, os.path.join(path, MANIFEST)) if n != NO_PERIOD}


def _read_version(spark: SparkSession, folder: str, names: list[str]) -> DataFrame:
    schema = StructType.fromJson(json.loads(read_text(spark, os.path.join(folder, SCHEMA))))
    rows = spark.read.schema(schema).parquet(folder).select(*schema.names)
    own = F.col("period").isin([dt.date.fromisoformat(n) for n in names if n != NO_PERIOD])
    return rows.where(own | F.col("period").isNull() if NO_PERIOD in names else own)


def load_stage(spark: SparkSession, path: str, periods=None, require: bool = True) -> DataFrame:
    """Read a stored stage, restricted to ``periods`` (partition pruning); without them all
    rows, those without a period included.

    With ``require=True`` a requested period missing from the manifest raises, so a missing
    stage is never billed as an empty month.
    """
    names = list_names(spark, os.path.join(path, MANIFEST))
    if periods is not None:
        wanted = [p.isoformat() for p in normalize_periods(periods)]
        if require and (missing := sorted(set(wanted) - set(names))):
            raise FileNotFoundError(f"no stored stage at {path} for periods {missing}")
        names = [n for n in names if n in wanted]
    versions: dict[str, list[str]] = {}
    for name in names:
        versions.setdefault(read_text(spark, os.path.join(path, MANIFEST, name)), []).append(name)
    if not versions:
        raise FileNotFoundError(f"no stored stage at {path} for the requested periods")
    parts = [_read_version(spark, os.path.join(path, v), own) for v, own in sorted(versions.items())]
    return reduce(DataFrame.unionByName, parts)
