"""Billing months again: after late log rows, or with a corrected price sheet."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from refectory.operators import rating
from refectory.operators.swipes import extract_swipes, swipe_events
from refectory.plans.billing import BillingRun
from refectory.plans.close import close_run, read_charges
from refectory.rules import DEFAULT_RULES, BillingRules
from refectory.sources.tables import Inputs


def swipe_changes(changes: DataFrame, readers: DataFrame, periods) -> DataFrame:
    """Swipes that a merged delivery adds to and removes from each period it affects.

    ``changes`` has the event ``before`` and ``after`` the merge for every changed id.  Other
    ids have the same swipes as before, so the rest of the log is not read.
    """
    old = extract_swipes(changes.where("before IS NOT NULL").select("before.*"), readers, periods)
    new = extract_swipes(changes.select("after.*"), readers, periods)
    added = new.subtract(old).groupBy("period").agg(F.count(F.lit(1)).alias("added"))
    removed = old.subtract(new).groupBy("period").agg(F.count(F.lit(1)).alias("removed"))
    return added.join(removed, "period", "full").select(
        "period",
        F.coalesce(F.col("added"), F.lit(0)).cast("long").alias("added"),
        F.coalesce(F.col("removed"), F.lit(0)).cast("long").alias("removed"),
    )


def changed_diner_days(run: BillingRun, changes: DataFrame, path: str) -> DataFrame:
    """period and ``diner_day`` of every diner and day whose charges ``changes`` can change.

    ``changes`` has events ``before`` and ``after`` the change, NULL where there is none.  The
    repeat rule looks at one diner and day at a time, so all other charges stay as they are.
    """
    events = changes.where("before IS NOT NULL").select("before.*").unionByName(changes.where("after IS NOT NULL").select("after.*"))
    swipes = swipe_events(events, run.inputs.readers, run.periods)
    rated = rating.rate_swipes(swipes, run.inputs.people, run.tariffs(), run.inputs.exempt_people, run.rules, copies=True)
    rated.where("meal IS NOT NULL").select("period", rating.diner_day()).distinct().write.parquet(path)
    return run.spark.read.parquet(path)


def rebill_late_periods(spark: SparkSession, inputs: Inputs, changes: DataFrame, periods, out_dir: str,
                        rules: BillingRules = DEFAULT_RULES, no_fallback_devices=()) -> DataFrame:
    """Close again the months whose swipes a merged delivery changed.

    ``inputs`` hold the log after the merge and ``changes`` what the merge changed.  Only the
    changed months (one row each, so a short list) are closed again in ``out_dir``; every
    other month keeps its reports.  Returns the number of changes in each such month.
    """
    found = swipe_changes(changes, inputs.readers, periods).persist()
    changed = [r["period"] for r in found.select("period").collect()]
    if changed:
        close_run(spark, inputs, changed, out_dir, "rebill", rules, no_fallback_devices)
    return found


def changed_sheets(old: DataFrame, new: DataFrame) -> list:
    """Periods whose price sheets differ in any row."""
    differ = old.exceptAll(new).unionByName(new.exceptAll(old))
    return sorted(r["period"] for r in differ.select("period").distinct().collect())


def account_changes(old: DataFrame, new: DataFrame) -> DataFrame:
    """Accounts that owe another amount in the charges ``new`` than in ``old``, per period."""
    sides = old.select("period", "account", F.col("amount").alias("old"), F.lit(0).alias("new")).unionByName(
        new.select("period", "account", F.lit(0).alias("old"), F.col("amount").alias("new"))
    )
    sums = sides.groupBy("period", "account").agg(F.sum("old").alias("old_amount"), F.sum("new").alias("new_amount"))
    return sums.where("old_amount != new_amount").withColumn("change", F.col("new_amount") - F.col("old_amount"))


def rebill_corrected_sheet(spark: SparkSession, inputs: Inputs, corrected: DataFrame, periods, out_dir: str,
                           rules: BillingRules = DEFAULT_RULES, no_fallback_devices=()) -> DataFrame:
    """Bill the months of ``periods`` whose price sheet ``corrected`` changes, and return what
    that changes for each account.

    The months must be closed in ``out_dir``.  The second bills go to its folder
    ``corrected``, with the rejects of the corrected sheet; the first bills stay as they are.
    A month that either sheet keeps from being billed counts as 0 in that run.
    """
    sheet = inputs.tariff_sheet.where(F.col("period").isin(list(periods)))
    inputs = inputs.with_table("tariff_sheet", corrected)
    changed = changed_sheets(sheet, inputs.tariff_sheet.where(F.col("period").isin(list(periods))))
    first = read_charges(spark, out_dir, periods)
    if not changed:
        return account_changes(first, first)
    second = os.path.join(out_dir, "corrected")
    close_run(spark, inputs, changed, second, "corrected sheet", rules, no_fallback_devices)
    return account_changes(first.where(F.col("period").isin(changed)), read_charges(spark, second, changed))
