"""Month close: from raw log, card holders and price sheets to the five monthly reports.

Layout of an output folder::

    <out>/runs/<run_id>/stages/...        tariffs, swipes, charges of that run
    <out>/runs/<run_id>/reports/<name>/   typed report tables, partitioned by period
    <out>/runs/<run_id>/export/<name>/    CSV with header, one folder per period
    <out>/runs/<run_id>/rejects/          invalid price-sheet cells
    <out>/periods/<YYYY-MM-DD>            completion marker of a period
    <out>/jobs/<job>                      the last run that a job started

A run computes the stages for all its months, then writes the reports of a few months at a
time and marks those months complete.  A period's current outputs are those of the run its
marker names, so a rerun replaces exactly the periods it closes and leaves every other
period's outputs as they were.  After a stop, the marked months are finished, partial files
of the others are never read, and a resumed close starts from the stages that the stopped
run has stored.
"""

from __future__ import annotations

import datetime as dt
import json
import os
import uuid
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from refectory.functions.joins import tasks_for
from refectory.functions.periods import normalize_periods
from refectory.operators import rating, reports
from refectory.plans.billing import BillingRun
from refectory.rules import DEFAULT_RULES, BillingRules
from refectory.sources.files import list_names, read_text, write_text
from refectory.sources.reports import write_report
from refectory.sources.stages import load_stage
from refectory.sources.tables import Inputs

# Months whose reports are written together.
MONTHS_AT_ONCE = 6
REPORTS = ["billing_statement", "meal_totals", "account_totals", "reader_usage", "unknown_cards"]


def _marker(out_dir: str, period: dt.date) -> str:
    return os.path.join(out_dir, "periods", period.isoformat())


def period_status(spark: SparkSession, out_dir: str) -> dict[dt.date, dict]:
    """Completion record of every closed period of an output folder."""
    out = {}
    for name in list_names(spark, os.path.join(out_dir, "periods")):
        text = read_text(spark, os.path.join(out_dir, "periods", name))
        if text:
            out[dt.date.fromisoformat(name)] = json.loads(text)
    return out


def report_frames(charges: DataFrame, swipes: DataFrame, run: BillingRun, billed,
                  no_fallback_devices=()) -> dict[str, DataFrame]:
    """The five reports of the billed periods, in report order."""
    rules = run.rules
    readers, people = run.inputs.readers, run.inputs.people
    keep = F.col("period").isin(billed)
    charges = charges.where(keep)
    return {
        "billing_statement": reports.billing_statement(charges, readers, rules),
        "meal_totals": reports.meal_totals(charges, rules),
        "account_totals": reports.account_totals(charges, rules),
        "reader_usage": reports.reader_usage(run.inputs.access_log, readers, billed, no_fallback_devices),
        "unknown_cards": reports.unknown_cards(swipes.where(keep), people),
    }


def write_reports(frames: dict[str, DataFrame], run_dir: str, export_csv: bool) -> None:
    """Write reports side by side, each computed once for its typed table and its CSV export."""

    def write(name: str) -> None:
        df = frames[name].persist()
        write_report(df, os.path.join(run_dir, "reports", name), fmt="parquet", more=True)
        if export_csv:
            write_report(df, os.path.join(run_dir, "export", name), fmt="csv", more=True)
        df.unpersist()

    session = next(iter(frames.values())).sparkSession
    with ThreadPoolExecutor(len(frames)) as pool:
        list(pool.map(inheritable_thread_target(session)(write), frames))


def close_run(spark: SparkSession, inputs: Inputs, periods, out_dir: str, job: str | None = None,
              rules: BillingRules = DEFAULT_RULES, no_fallback_devices=(), export_csv: bool = True,
              stages: str | None = None, months_at_once: int = MONTHS_AT_ONCE) -> str:
    """Close ``periods`` in one run, marking months complete as their reports are written;
    returns the run id.

    A period whose sheet has any reject is not billed: it gets no report rows, its
    rejects are stored, and its marker says so.  ``stages`` is the stage folder of a stopped
    run to go on from.
    """
    periods = normalize_periods(periods)
    run_id = f"{dt.datetime.now(dt.timezone.utc):%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:8]}"
    run_dir = os.path.join(out_dir, "runs", run_id)
    stages = stages or os.path.join(run_dir, "stages")
    run = BillingRun(spark, inputs, periods, stages, rules, store=("rejects", "tariffs", "swipes", "charges"))
    if job:
        write_text(spark, os.path.join(out_dir, "jobs", job), stages)
    run.rejects().write.partitionBy("period").parquet(os.path.join(run_dir, "rejects"))
    billed = run.billed_periods()
    charges, swipes = run.charges(), run.swipes()
    for at in range(0, len(periods), months_at_once):
        months = periods[at : at + months_at_once]
        if now := [p for p in months if p in billed]:
            write_reports(report_frames(charges, swipes, run, now, no_fallback_devices), run_dir, export_csv)
        for p in months:
            record = {"run": run_id, "job": job, "billed": p in billed, "stages": stages}
            write_text(spark, _marker(out_dir, p), json.dumps(record))
    return run_id


def read_charges(spark: SparkSession, out_dir: str, periods) -> DataFrame:
    """The charges that the current reports of closed ``periods`` were made from."""
    status = period_status(spark, out_dir)
    by_stages: dict[str, list] = {}
    for p in normalize_periods(periods):
        by_stages.setdefault(status[p]["stages"], []).append(p)
    parts = [load_stage(spark, os.path.join(folder, "charges"), months) for folder, months in sorted(by_stages.items())]
    return reduce(DataFrame.unionByName, parts)


def read_report(spark: SparkSession, out_dir: str, name: str, periods=None) -> DataFrame:
    """Current rows of one report: for each period, the outputs of the run its marker names."""
    status = period_status(spark, out_dir)
    wanted = normalize_periods(periods) if periods is not None else sorted(status)
    missing = [p for p in wanted if p not in status]
    if missing:
        raise FileNotFoundError(f"periods not closed in {out_dir}: {[p.isoformat() for p in missing]}")
    by_run: dict[str, list] = {}
    for p in wanted:
        if status[p]["billed"]:
            by_run.setdefault(status[p]["run"], []).append(p)
    parts = []
    for run_id, ps in sorted(by_run.items()):
        path = os.path.join(out_dir, "runs", run_id, "reports", name)
        if any(n.startswith("period=") for n in list_names(spark, path)):
            rows = spark.read.parquet(path).withColumn("period", F.col("period").cast("date"))
            parts.append(rows.where(F.col("period").isin(ps)))
    if not parts:
        return None
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def close_periods(spark: SparkSession, inputs: Inputs, periods, out_dir: str, job: str | None = None,
                  rules: BillingRules = DEFAULT_RULES, no_fallback_devices=()) -> DataFrame:
    """Close the requested months end to end and return their statement lines.

    Periods are validated first (months 1 to 12, a non-empty list).  Billing many
    periods in one run gives the same reports as billing each alone: every stage is
    keyed by period.  Write failures propagate.
    """
    periods = normalize_periods(periods)
    close_run(spark, inputs, periods, out_dir, job, rules, no_fallback_devices)
    return current_statement(spark, out_dir, periods)


def current_statement(spark: SparkSession, out_dir: str, periods) -> DataFrame:
    stmt = read_report(spark, out_dir, "billing_statement", periods)
    if stmt is None:
        return spark.createDataFrame([], reports.STATEMENT_SCHEMA)
    return reports.order_statement(stmt.select(*reports.STATEMENT_COLUMNS))


def resume_close_periods(spark: SparkSession, inputs: Inputs, periods, out_dir: str, job: str,
                         rules: BillingRules = DEFAULT_RULES, no_fallback_devices=()) -> DataFrame:
    """Finish a month close that stopped partway.

    Periods already completed by ``job`` keep their outputs; the others (never started, or
    left partial by the stop) are closed by a new run.  It takes the stages that the stopped
    run has stored, so all months are billed from the same log.  Partial reports of the
    stopped run are never read, because no marker names them.
    """
    periods = normalize_periods(periods)
    status = period_status(spark, out_dir)
    todo = [p for p in periods if status.get(p, {}).get("job") != job]
    if todo:
        stages = read_text(spark, os.path.join(out_dir, "jobs", job))
        close_run(spark, inputs, todo, out_dir, job, rules, no_fallback_devices, stages=stages)
    return current_statement(spark, out_dir, periods)


def bill_from_stages(spark: SparkSession, stage_dir: str, inputs: Inputs, periods,
                     rules: BillingRules = DEFAULT_RULES) -> DataFrame:
    """Statement lines of ``periods`` billed from stored tariff and swipe stages only.

    The price sheets and the raw log are not read.  A requested period missing from
    either stage's manifest raises instead of billing an empty month.
    """
    periods = normalize_periods(periods)
    tariffs = load_stage(spark, os.path.join(stage_dir, "tariffs"), periods)
    swipes = load_stage(spark, os.path.join(stage_dir, "swipes"), periods)
    charges = rating.charge_swipes(swipes, inputs.people, tariffs, inputs.exempt_people, rules, tasks=tasks_for(swipes))
    return reports.billing_statement(charges, inputs.readers, rules)
