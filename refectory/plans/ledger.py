"""Numbered bills and corrections that never change once they are issued.

A ledger only grows: every issue writes its documents as one batch and then adds the batch to
a small list.  Numbers go on from the batches in the list.  An issue that stops before that
leaves no document and uses no number, and a batch that is in the list isn't issued again.
"""

from __future__ import annotations

import json
import os
import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from refectory.sources.files import read_text, write_text

BATCHES = "_batches"
LEDGER_COLUMNS = "bill_no bigint, kind string, period date, account string, lines bigint, amount bigint, corrects bigint"


def _batches(spark: SparkSession, path: str) -> list[dict]:
    return json.loads(read_text(spark, os.path.join(path, BATCHES)) or "[]")


def read_ledger(spark: SparkSession, path: str) -> DataFrame:
    """All documents issued so far."""
    folders = [os.path.join(path, b["folder"]) for b in _batches(spark, path) if b["count"]]
    return spark.read.schema(LEDGER_COLUMNS).parquet(*folders) if folders else spark.createDataFrame([], LEDGER_COLUMNS)


def issue(spark: SparkSession, path: str, batch: str, kind: str, lines: DataFrame) -> DataFrame:
    """Issue one document of ``kind`` for each (period, account) of ``lines`` (period,
    account, amount), and return the ledger.

    Documents are numbered by period, then account, NULL last.  A 'correction' names the bill
    of its period and account, if there is one.
    """
    issued = _batches(spark, path)
    if batch in (b["batch"] for b in issued):
        return read_ledger(spark, path)
    sums = lines.groupBy("period", "account").agg(F.count(F.lit(1)).alias("lines"), F.sum("amount").cast("long").alias("amount"))
    # Each month numbers its accounts; the months before it shift the numbers.
    counts = sums.groupBy("period").agg(F.count(F.lit(1)).alias("n"))
    earlier = F.sum("n").over(Window.orderBy("period").rowsBetween(Window.unboundedPreceding, -1))
    first = sum(b["count"] for b in issued)
    shifts = F.broadcast(counts.select("period", (F.coalesce(earlier, F.lit(0)) + first).alias("shift")))
    number = F.row_number().over(Window.partitionBy("period").orderBy(F.asc_nulls_last("account")))
    numbered = sums.withColumn("number", number).join(shifts, "period").withColumn("bill_no", F.col("shift") + F.col("number"))
    bills = read_ledger(spark, path).where(F.lit(kind == "correction") & (F.col("kind") == "bill"))
    bills = bills.select(F.col("bill_no").alias("corrects"), F.col("period").alias("_period"), F.col("account").alias("_account"))
    same = (F.col("period") == F.col("_period")) & F.col("account").eqNullSafe(F.col("_account"))
    folder = uuid.uuid4().hex
    numbered.join(bills, same, "left").select(
        "bill_no", F.lit(kind).alias("kind"), "period", "account", "lines", "amount", "corrects"
    ).write.parquet(os.path.join(path, folder))
    count = spark.read.schema(LEDGER_COLUMNS).parquet(os.path.join(path, folder)).count()
    write_text(spark, os.path.join(path, BATCHES), json.dumps([*issued, {"batch": batch, "folder": folder, "count": count}]))
    return read_ledger(spark, path)
