"""Ready-to-run jobs: each takes a session and the folder holding the input tables.

Every job reads the whole input tables of that folder (see ``sources.tables``) and
returns its result as a DataFrame.  Jobs that store stages or write reports do so in
a fresh run folder under the session's ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import os
from secrets import token_hex

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from refectory.functions.joins import tasks_for, with_ids
from refectory.functions.periods import month_range
from refectory.operators import analytics, logs, outcomes, people, rating, repairs, reports, tariff_audit, usage
from refectory.plans import close, ledger, log_store, rebill, release
from refectory.plans.billing import BillingRun
from refectory.session import checkpoint_root, new_work_dir
from refectory.sources import log_lines
from refectory.sources.reports import write_report
from refectory.sources.tables import Inputs

# Months the stored log covers; the default billing range of the jobs.
FIRST_MONTH, LAST_MONTH = "2024-01", "2025-06"
# Controllers whose reader pairs outside the catalogue get no fallback usage label.
NO_FALLBACK_DEVICES = ("Atrium Gate",)
# Access group listed by the group roster job.
ROSTER_GROUP_ID = 39


def default_periods() -> list:
    return month_range(FIRST_MONTH, LAST_MONTH)


def billing_run(spark: SparkSession, base: str, name: str, periods=None, store=()) -> BillingRun:
    """A billing run over the tables of ``base``; ``store`` names the stages to write."""
    return BillingRun(spark, Inputs(spark, base), periods or default_periods(), new_work_dir(spark, name),
                      store=store)


def written_report(spark: SparkSession, name: str, df: DataFrame) -> DataFrame:
    """Write a report as one CSV file set per period (with header, in report order)
    and return it.  The report is computed once, into a table that both read."""
    folder = new_work_dir(spark, name)
    df.withColumn("_order", F.monotonically_increasing_id()).write.parquet(os.path.join(folder, "rows"))
    rows = spark.read.parquet(os.path.join(folder, "rows"))
    report = rows.orderBy("_order").drop("_order")
    write_report(report, os.path.join(folder, name), fmt="csv")
    return report


def extract_swipes(spark: SparkSession, base: str) -> DataFrame:
    """Dining swipes of every month, stored partitioned by period."""
    return billing_run(spark, base, "extract_swipes", store=["swipes"]).swipes()


def load_tariff_sheets(spark: SparkSession, base: str) -> DataFrame:
    """Validated price sheets as tariff rows, stored partitioned by period."""
    return billing_run(spark, base, "load_tariff_sheets", store=["tariffs"]).tariffs()


def tariff_rejects(spark: SparkSession, base: str) -> DataFrame:
    """Every invalid price-sheet cell with its line."""
    return billing_run(spark, base, "tariff_rejects").rejects()


def rate_swipes(spark: SparkSession, base: str) -> DataFrame:
    """Rated, non-exempt swipes, stored partitioned by period."""
    return billing_run(spark, base, "rate_swipes", store=["rated"]).store_rated()


def billable_charges(spark: SparkSession, base: str) -> DataFrame:
    """Billable charges with the amount due, stored partitioned by period."""
    return billing_run(spark, base, "billable_charges", store=["charges"]).charges()


def billing_statement(spark: SparkSession, base: str) -> DataFrame:
    run = billing_run(spark, base, "billing_statement", store=["charges"])
    return written_report(spark, "billing_statement",
                          reports.billing_statement(run.charges(), run.inputs.readers, run.rules))


def meal_totals(spark: SparkSession, base: str) -> DataFrame:
    run = billing_run(spark, base, "meal_totals", store=["charges"])
    return written_report(spark, "meal_totals", reports.meal_totals(run.charges(), run.rules))


def account_totals(spark: SparkSession, base: str) -> DataFrame:
    run = billing_run(spark, base, "account_totals", store=["charges"])
    return written_report(spark, "account_totals", reports.account_totals(run.charges(), run.rules))


def reader_usage(spark: SparkSession, base: str) -> DataFrame:
    inputs = Inputs(spark, base)
    usage = reports.reader_usage(inputs.access_log, inputs.readers, default_periods(), NO_FALLBACK_DEVICES)
    return written_report(spark, "reader_usage", usage)


def unknown_cards(spark: SparkSession, base: str) -> DataFrame:
    run = billing_run(spark, base, "unknown_cards")
    return written_report(spark, "unknown_cards", reports.unknown_cards(run.swipes(), run.inputs.people))


def reader_label_gaps(spark: SparkSession, base: str) -> DataFrame:
    """Charges at dining readers without a display label, per period and reader."""
    run = billing_run(spark, base, "reader_label_gaps")
    return reports.reader_label_gaps(run.charges(), run.inputs.readers)


def roster(spark: SparkSession, base: str) -> DataFrame:
    return reports.roster(Inputs(spark, base).people)


def group_roster(spark: SparkSession, base: str) -> DataFrame:
    inputs = Inputs(spark, base)
    return reports.group_roster(inputs.people, inputs.group_members, ROSTER_GROUP_ID)


def account_cost_centres(spark: SparkSession, base: str) -> DataFrame:
    inputs = Inputs(spark, base)
    return reports.account_cost_centres(inputs.people, inputs.account_lookup)


def cost_centre_totals(spark: SparkSession, base: str) -> DataFrame:
    """What each cost centre owes per month and income category, for the ledger."""
    run = billing_run(spark, base, "cost_centre_totals", store=["charges"])
    return written_report(spark, "cost_centre_totals", reports.cost_centre_totals(run.charges(), run.inputs.account_lookup))


def billing_identity_impact(spark: SparkSession, base: str) -> DataFrame:
    """What each account would owe if every card holder were charged for a meal, not every name."""
    run = billing_run(spark, base, "billing_identity_impact", store=["tariffs", "swipes"])
    inputs = run.inputs
    by_holder = rating.charge_swipes(run.swipes(), inputs.people, run.tariffs(), inputs.exempt_people, run.rules, by_holder=True,
                                     tasks=tasks_for(run.swipes()))
    return reports.billing_identity_impact(run.charges(), by_holder)


def resolve_people(spark: SparkSession, base: str) -> DataFrame:
    """Every (swipe, card holder) match, and swipes that match nobody."""
    run = billing_run(spark, base, "resolve_people")
    out = rating.resolve_people(run.swipes(), run.inputs.people, "left")
    return out.select("period", "id", "pin", "card_no", "user_id", "first_name", "last_name", "account")


def match_tariffs(spark: SparkSession, base: str) -> DataFrame:
    """Every (swipe, tariff) match, and swipes with no tariff."""
    run = billing_run(spark, base, "match_tariffs")
    cols = ["line_no", "meal", "income", "price", "start_min", "finish_min"]
    out = rating.match_tariffs(run.swipes(), run.tariffs(), "left", columns=cols)
    return out.select("period", "id", *cols)


def daily_attendance(spark: SparkSession, base: str) -> DataFrame:
    run = billing_run(spark, base, "daily_attendance")
    return analytics.daily_attendance(run.charges(), run.rules)


def approx_distinct_diners(spark: SparkSession, base: str) -> DataFrame:
    return analytics.approx_distinct_diners(billing_run(spark, base, "approx_distinct_diners").charges())


def approx_swipe_minute_quantiles(spark: SparkSession, base: str) -> DataFrame:
    return analytics.approx_swipe_minute_quantiles(billing_run(spark, base, "approx_quantiles").charges())


def approx_heavy_credentials(spark: SparkSession, base: str) -> DataFrame:
    return usage.heavy_credentials(billing_run(spark, base, "heavy_credentials").swipes())


def person_period_meals(spark: SparkSession, base: str) -> DataFrame:
    return analytics.person_period_meals(billing_run(spark, base, "person_period_meals").charges())


def top_diners(spark: SparkSession, base: str) -> DataFrame:
    return analytics.top_diners(billing_run(spark, base, "top_diners").charges(), 10)


def vegetarian_share(spark: SparkSession, base: str) -> DataFrame:
    run = billing_run(spark, base, "vegetarian_share")
    return analytics.vegetarian_share(run.charges(), run.rules)


def weekday_meal_profile(spark: SparkSession, base: str) -> DataFrame:
    run = billing_run(spark, base, "weekday_meal_profile")
    return analytics.weekday_meal_profile(analytics.daily_attendance(run.charges(), run.rules))


def account_running_totals(spark: SparkSession, base: str) -> DataFrame:
    return analytics.account_running_totals(billing_run(spark, base, "account_running_totals").charges())


def account_change_vs_previous(spark: SparkSession, base: str) -> DataFrame:
    return analytics.account_change_vs_previous(billing_run(spark, base, "account_change").charges())


def account_year_totals(spark: SparkSession, base: str) -> DataFrame:
    return analytics.account_year_totals(billing_run(spark, base, "account_year_totals").charges())


def income_period_pivot(spark: SparkSession, base: str) -> DataFrame:
    run = billing_run(spark, base, "income_period_pivot")
    return analytics.income_period_pivot(run.charges(), run.periods)


def diner_retention(spark: SparkSession, base: str) -> DataFrame:
    run = billing_run(spark, base, "diner_retention")
    return analytics.diner_retention(run.charges(), run.billed_periods())


def idle_accounts(spark: SparkSession, base: str) -> DataFrame:
    run = billing_run(spark, base, "idle_accounts")
    return analytics.idle_accounts(run.charges(), run.inputs.people, run.billed_periods())


def statement_reconciliation(spark: SparkSession, base: str) -> DataFrame:
    run = billing_run(spark, base, "statement_reconciliation")
    charges, readers = run.charges(), run.inputs.readers
    billed = analytics.periods_frame(spark, run.billed_periods())
    return analytics.statement_reconciliation(
        reports.statement_lines(charges, readers, run.rules),
        reports.account_totals(charges, run.rules),
        reports.meal_totals(charges, run.rules),
        billed,
        run.rules,
    )


def repeat_swipes(spark: SparkSession, base: str) -> DataFrame:
    return analytics.repeat_swipes(billing_run(spark, base, "repeat_swipes").store_rated())


def unpriced_swipes(spark: SparkSession, base: str) -> DataFrame:
    return analytics.unpriced_swipes(billing_run(spark, base, "unpriced_swipes").store_rated())


def statement_audit_sample(spark: SparkSession, base: str, fraction: float = 0.01, seed: int = 20240101) -> DataFrame:
    """A reproducible 1% Bernoulli sample of statement lines."""
    run = billing_run(spark, base, "statement_audit_sample")
    chosen = analytics.sample_charges(run.charges(), fraction, seed)
    return reports.statement_lines(chosen, run.inputs.readers, run.rules)


def attendance_forecast(spark: SparkSession, base: str) -> DataFrame:
    """Diners forecast for 2025-04 to 2025-06 from the months before."""
    run = billing_run(spark, base, "attendance_forecast", store=["charges"])
    att = analytics.daily_attendance(run.charges(), run.rules)
    return analytics.attendance_forecast(att, month_range("2024-01", "2025-03"), month_range("2025-04", "2025-06"))


def exemption_audit(spark: SparkSession, base: str) -> DataFrame:
    run = billing_run(spark, base, "exemption_audit")
    return usage.exemption_audit(
        run.swipes_with_copies(spread=True), run.inputs.people, run.tariffs(), run.inputs.exempt_people, run.periods, run.rules
    )


def first_last_swipe(spark: SparkSession, base: str) -> DataFrame:
    run = billing_run(spark, base, "first_last_swipe")
    return usage.first_last_swipe(rating.resolve_people(run.swipes(), run.inputs.people, "inner"))


def group_dining(spark: SparkSession, base: str) -> DataFrame:
    run = billing_run(spark, base, "group_dining")
    resolved = rating.resolve_people(run.swipes(), run.inputs.people, "inner")
    return usage.group_dining(resolved, run.inputs.group_members)


def reader_hourly_load(spark: SparkSession, base: str) -> DataFrame:
    return usage.reader_hourly_load(billing_run(spark, base, "reader_hourly_load").swipes())


def peak_quarter_hour(spark: SparkSession, base: str) -> DataFrame:
    return usage.peak_quarter_hour(billing_run(spark, base, "peak_quarter_hour").swipes())


def swipe_anomaly_scores(spark: SparkSession, base: str) -> DataFrame:
    run = billing_run(spark, base, "swipe_anomaly_scores")
    return usage.swipe_anomaly_scores(rating.resolve_people(run.swipes(), run.inputs.people, "inner"))


def credential_conflicts(spark: SparkSession, base: str) -> DataFrame:
    run = billing_run(spark, base, "credential_conflicts")
    return people.credential_conflicts(run.swipes(), run.inputs.people)


def unknown_card_owner_guess(spark: SparkSession, base: str) -> DataFrame:
    inputs = Inputs(spark, base)
    return people.unknown_card_owner_guess(inputs.access_log, inputs.people)


def credential_clusters(spark: SparkSession, base: str) -> DataFrame:
    checkpoint_root(spark)
    inputs = Inputs(spark, base)
    return people.credential_clusters(spark, inputs.people, inputs.access_log)


def people_quality(spark: SparkSession, base: str) -> DataFrame:
    return people.people_quality(Inputs(spark, base).people)


def namesake_groups(spark: SparkSession, base: str) -> DataFrame:
    return people.namesake_groups(Inputs(spark, base).people)


def log_quality(spark: SparkSession, base: str) -> DataFrame:
    inputs = Inputs(spark, base)
    return logs.log_quality(inputs.access_log, inputs.readers, default_periods())


def duplicate_log_ids(spark: SparkSession, base: str) -> DataFrame:
    return logs.duplicate_log_ids(Inputs(spark, base).access_log)


def foreign_reader_pairs(spark: SparkSession, base: str) -> DataFrame:
    inputs = Inputs(spark, base)
    return logs.foreign_reader_pairs(inputs.access_log, inputs.readers)


def late_log_rows(spark: SparkSession, base: str) -> DataFrame:
    return logs.late_log_rows(Inputs(spark, base).access_log)


def reader_outage_gaps(spark: SparkSession, base: str) -> DataFrame:
    return logs.reader_outage_gaps(Inputs(spark, base).access_log, default_periods())


def passback_alerts(spark: SparkSession, base: str) -> DataFrame:
    return logs.passback_alerts(Inputs(spark, base).access_log)


def swipe_sessions(spark: SparkSession, base: str) -> DataFrame:
    return logs.swipe_sessions(Inputs(spark, base).access_log)


def meal_price_history(spark: SparkSession, base: str) -> DataFrame:
    return tariff_audit.meal_price_history(billing_run(spark, base, "meal_price_history").tariffs())


def tariff_changes(spark: SparkSession, base: str) -> DataFrame:
    """Price-sheet lines that differ from the month before."""
    return tariff_audit.tariff_changes(billing_run(spark, base, "tariff_changes").tariffs())


def overlapping_tariffs(spark: SparkSession, base: str) -> DataFrame:
    return tariff_audit.overlapping_tariffs(billing_run(spark, base, "overlapping_tariffs").tariffs())


def tariff_coverage_gaps(spark: SparkSession, base: str) -> DataFrame:
    run = billing_run(spark, base, "tariff_coverage_gaps")
    return tariff_audit.tariff_coverage_gaps(run.tariffs(), run.inputs.readers, run.billed_periods())


def close_periods(spark: SparkSession, base: str) -> DataFrame:
    """Close every month end to end; returns the statement lines of billed months."""
    out_dir = new_work_dir(spark, "close_periods")
    return close.close_periods(spark, Inputs(spark, base), default_periods(), out_dir,
                               job="close", no_fallback_devices=NO_FALLBACK_DEVICES)


def bill_from_stored_stages(spark: SparkSession, base: str) -> DataFrame:
    """Store the tariff and swipe stages, then bill every month from them alone."""
    run = billing_run(spark, base, "bill_from_stored_stages", store=["tariffs", "swipes"])
    run.tariffs()
    run.swipes()
    return close.bill_from_stages(spark, run.work_dir, run.inputs, run.periods, run.rules)


def stage_log_by_period(spark: SparkSession, base: str) -> DataFrame:
    """Store the raw log partitioned by month and read it back."""
    path = new_work_dir(spark, "stage_log_by_period")
    log_store.stage_log(Inputs(spark, base).access_log, path)
    return log_store.read_staged_log(spark, path)


def parsed_delivery(spark: SparkSession, base: str, work: str):
    """Parse the log re-export lines, store parsed rows and quarantine, and check that
    together they hold every input line."""
    lines = Inputs(spark, base).log_export
    log_lines.split_export_lines(lines).select(*log_lines.CHECKED_COLUMNS).write.parquet(f"{work}/checked")
    parsed, quarantine = log_lines.parsed_and_rejected(spark.read.parquet(f"{work}/checked"))
    quarantine.write.parquet(f"{work}/quarantine")
    quarantine = spark.read.parquet(f"{work}/quarantine")
    n_in, n_ok, n_bad = lines.count(), parsed.count(), quarantine.count()
    if n_ok + n_bad != n_in:
        raise RuntimeError(f"export parse lost lines: {n_ok} parsed + {n_bad} quarantined != {n_in}")
    return parsed, quarantine


def ingest_log_export(spark: SparkSession, base: str) -> DataFrame:
    """Typed access-log rows parsed from the re-export lines (bad lines quarantined)."""
    parsed, _ = parsed_delivery(spark, base, new_work_dir(spark, "ingest_log_export"))
    return parsed


def delivered_log(spark: SparkSession, base: str, work: str):
    """(inputs with the re-export delivery merged into the stored log, what it changed)."""
    parsed, _ = parsed_delivery(spark, base, work)
    inputs, path = Inputs(spark, base), f"{work}/log"
    log_store.store_log(inputs.access_log, path)
    changes = log_store.merge_delivery(spark, path, parsed)
    return inputs.with_table("access_log", log_store.stored_log(spark, path)), changes


def merge_log_delivery(spark: SparkSession, base: str) -> DataFrame:
    """The stored log with the parsed re-export delivery upserted, one row per id."""
    return delivered_log(spark, base, new_work_dir(spark, "merge_log_delivery"))[0].access_log


def delivery_corrections(spark: SparkSession, base: str, work: str):
    """(charges as billed, bill lines that the re-export delivery adds or takes).  Only the diners
    and days that it touches are billed again."""
    issued = billing_run(spark, base, "issued", store=["tariffs", "charges"])
    inputs, changes = delivered_log(spark, base, work)
    days = rebill.changed_diner_days(issued, changes, f"{work}/diner-days")
    changed = [r["period"] for r in days.select("period").distinct().collect()]
    old = rating.on_diner_days(issued.charges().where(F.col("period").isin(changed)), days)
    new = old
    if changed:
        new = BillingRun(spark, inputs, changed, f"{work}/corrected", store=["tariffs", "charges"], diner_days=days).charges()
    return issued.charges(), reports.billing_corrections(old, new)


def late_billing_corrections(spark: SparkSession, base: str) -> DataFrame:
    """What a late log delivery adds to or takes from the bills of each month."""
    work = new_work_dir(spark, "late_billing_corrections")
    return written_report(spark, "late_billing_corrections", delivery_corrections(spark, base, work)[1])


def issue_bills(spark: SparkSession, base: str) -> DataFrame:
    """Numbered bills, then numbered corrections after the late log delivery."""
    work = new_work_dir(spark, "issue_bills")
    charges, corrections = delivery_corrections(spark, base, work)
    ledger.issue(spark, f"{work}/ledger", "bills", "bill", charges)
    amounts = corrections.select("period", "account", F.col("correction").alias("amount"))
    return ledger.issue(spark, f"{work}/ledger", "late delivery", "correction", amounts)


def swipe_outcomes(spark: SparkSession, base: str) -> DataFrame:
    """Whether each event at a dining reader was charged and, if not, why."""
    run = billing_run(spark, base, "swipe_outcomes", store=["tariffs", "swipes", "rated", "charges"])
    inputs = run.inputs
    return outcomes.swipe_outcomes(inputs.access_log, inputs.readers, inputs.people, run.swipes(), run.tariffs(),
                                   run.store_rated(), run.charges(), run.periods)


def missed_meal_windows(spark: SparkSession, base: str) -> DataFrame:
    """By how many minutes unpriced swipes miss the nearest meal."""
    run = billing_run(spark, base, "missed_meal_windows", store=["tariffs", "rated"])
    return outcomes.missed_meal_windows(run.store_rated(), run.tariffs(), run.charges())


def recover_untimed_swipes(spark: SparkSession, base: str) -> DataFrame:
    """Bill lines that swipes without a usable time would have brought."""
    work = new_work_dir(spark, "recover_untimed_swipes")
    run = billing_run(spark, base, "timed", store=["tariffs", "charges"])
    log = run.inputs.access_log
    repairs.repaired_times(log.dropDuplicates(["id"]), run.periods).write.parquet(f"{work}/times")
    times = spark.read.parquet(f"{work}/times")
    untimed = with_ids(log, times)
    repaired = repairs.with_repaired_times(untimed, times)
    changes = untimed.select(log_store.event().alias("before"), F.lit(None).alias("after")).unionByName(
        repaired.select(F.lit(None).alias("before"), log_store.event().alias("after"))
    )
    run.diner_days = rebill.changed_diner_days(run, changes, f"{work}/diner-days")
    inputs = run.inputs.with_table("access_log", with_ids(log, times, wanted=False).unionByName(repaired))
    again = BillingRun(spark, inputs, run.periods, f"{work}/again", store=["tariffs", "charges"], diner_days=run.diner_days)
    return reports.billing_corrections(run.charges(), again.charges())


def release_log_copy(spark: SparkSession, base: str, secret: str | None = None) -> DataFrame:
    """The log without personal data, beside a copy of the card holders.  Pass the same secret
    to get the same pseudonyms again; without one they can't be linked to other copies."""
    inputs = Inputs(spark, base)
    return release.release_copies(spark, inputs.access_log, inputs.people, secret or token_hex(32), new_work_dir(spark, "release"))
