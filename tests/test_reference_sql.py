"""Jobs against their reference SQL in DuckDB, as bags of rows.

The fast data set runs every job that has reference SQL; the odd data set (nulls,
repeated rows, repeated keys) runs the billing chain and the log checks.
"""

import os

import pytest

from refectory import jobs
from refectory.operators import analytics_sql, billing_sql, logs_sql, outcomes_sql, people_sql, tariff_audit_sql, usage_sql
from refectory.plans import log_store_sql
from tests.compare import assert_same_bag
from tests.conftest import data_dir, duck_for

CASES = {
    "extract_swipes": billing_sql.EXTRACT_SWIPES_SQL,
    "load_tariff_sheets": billing_sql.LOAD_TARIFF_SHEETS_SQL,
    "tariff_rejects": billing_sql.TARIFF_REJECTS_SQL,
    "rate_swipes": billing_sql.RATE_SWIPES_SQL,
    "billable_charges": billing_sql.BILLABLE_CHARGES_SQL,
    "billing_statement": billing_sql.BILLING_STATEMENT_SQL,
    "meal_totals": billing_sql.MEAL_TOTALS_SQL,
    "account_totals": billing_sql.ACCOUNT_TOTALS_SQL,
    "reader_usage": billing_sql.READER_USAGE_SQL,
    "unknown_cards": billing_sql.UNKNOWN_CARDS_SQL,
    "roster": billing_sql.ROSTER_SQL,
    "reader_label_gaps": billing_sql.READER_LABEL_GAPS_SQL,
    "group_roster": billing_sql.GROUP_ROSTER_SQL,
    "account_cost_centres": billing_sql.ACCOUNT_COST_CENTRES_SQL,
    "cost_centre_totals": billing_sql.COST_CENTRE_TOTALS_SQL,
    "billing_identity_impact": billing_sql.BILLING_IDENTITY_IMPACT_SQL,
    "late_billing_corrections": log_store_sql.LATE_BILLING_CORRECTIONS_SQL,
    "swipe_outcomes": outcomes_sql.SWIPE_OUTCOMES_SQL,
    "missed_meal_windows": outcomes_sql.MISSED_MEAL_WINDOWS_SQL,
    "recover_untimed_swipes": outcomes_sql.RECOVER_UNTIMED_SWIPES_SQL,
    "resolve_people": billing_sql.RESOLVE_PEOPLE_SQL,
    "match_tariffs": billing_sql.MATCH_TARIFFS_SQL,
    "daily_attendance": analytics_sql.DAILY_ATTENDANCE_SQL,
    "person_period_meals": analytics_sql.PERSON_PERIOD_MEALS_SQL,
    "top_diners": analytics_sql.TOP_DINERS_SQL,
    "vegetarian_share": analytics_sql.VEGETARIAN_SHARE_SQL,
    "weekday_meal_profile": analytics_sql.WEEKDAY_MEAL_PROFILE_SQL,
    "account_running_totals": analytics_sql.ACCOUNT_RUNNING_TOTALS_SQL,
    "account_change_vs_previous": analytics_sql.ACCOUNT_CHANGE_VS_PREVIOUS_SQL,
    "account_year_totals": analytics_sql.ACCOUNT_YEAR_TOTALS_SQL,
    "income_period_pivot": analytics_sql.INCOME_PERIOD_PIVOT_SQL,
    "diner_retention": analytics_sql.DINER_RETENTION_SQL,
    "idle_accounts": analytics_sql.IDLE_ACCOUNTS_SQL,
    "statement_reconciliation": analytics_sql.STATEMENT_RECONCILIATION_SQL,
    "repeat_swipes": analytics_sql.REPEAT_SWIPES_SQL,
    "unpriced_swipes": analytics_sql.UNPRICED_SWIPES_SQL,
    "exemption_audit": analytics_sql.EXEMPTION_AUDIT_SQL,
    "first_last_swipe": usage_sql.FIRST_LAST_SWIPE_SQL,
    "group_dining": usage_sql.GROUP_DINING_SQL,
    "reader_hourly_load": usage_sql.READER_HOURLY_LOAD_SQL,
    "peak_quarter_hour": usage_sql.PEAK_QUARTER_HOUR_SQL,
    "credential_conflicts": usage_sql.CREDENTIAL_CONFLICTS_SQL,
    "log_quality": logs_sql.LOG_QUALITY_SQL,
    "duplicate_log_ids": logs_sql.DUPLICATE_LOG_IDS_SQL,
    "foreign_reader_pairs": logs_sql.FOREIGN_READER_PAIRS_SQL,
    "late_log_rows": logs_sql.LATE_LOG_ROWS_SQL,
    "reader_outage_gaps": logs_sql.READER_OUTAGE_GAPS_SQL,
    "passback_alerts": logs_sql.PASSBACK_ALERTS_SQL,
    "swipe_sessions": logs_sql.SWIPE_SESSIONS_SQL,
    "people_quality": people_sql.PEOPLE_QUALITY_SQL,
    "namesake_groups": people_sql.NAMESAKE_GROUPS_SQL,
    "unknown_card_owner_guess": people_sql.UNKNOWN_CARD_OWNER_GUESS_SQL,
    "credential_clusters": people_sql.CREDENTIAL_CLUSTERS_SQL,
    "meal_price_history": tariff_audit_sql.MEAL_PRICE_HISTORY_SQL,
    "tariff_changes": tariff_audit_sql.TARIFF_CHANGES_SQL,
    "overlapping_tariffs": tariff_audit_sql.OVERLAPPING_TARIFFS_SQL,
    "tariff_coverage_gaps": tariff_audit_sql.TARIFF_COVERAGE_GAPS_SQL,
    "stage_log_by_period": log_store_sql.STAGE_LOG_BY_PERIOD_SQL,
    "ingest_log_export": log_store_sql.INGEST_LOG_EXPORT_SQL,
    "merge_log_delivery": log_store_sql.MERGE_LOG_DELIVERY_SQL,
    "close_periods": billing_sql.BILLING_STATEMENT_SQL,
    "bill_from_stored_stages": billing_sql.BILLING_STATEMENT_SQL,
}

ODD_CASES = [
    "extract_swipes", "tariff_rejects", "load_tariff_sheets", "billable_charges", "billing_statement",
    "meal_totals", "account_totals", "reader_usage", "unknown_cards", "resolve_people", "log_quality",
    "duplicate_log_ids", "passback_alerts", "swipe_sessions", "people_quality", "merge_log_delivery",
    "account_cost_centres", "group_roster", "cost_centre_totals", "billing_identity_impact",
    "swipe_outcomes", "missed_meal_windows",
]


@pytest.fixture(scope="module")
def duck_small():
    return duck_for(data_dir("sf0.001"))


@pytest.fixture(scope="module")
def odd_dir():
    path = data_dir("odd")
    if not os.path.isdir(path):
        pytest.skip("no odd data set")
    return path


@pytest.mark.parametrize("name", sorted(CASES))
def test_small(spark, duck_small, name):
    base = data_dir("sf0.001")
    assert_same_bag(getattr(jobs, name)(spark, base), duck_small, CASES[name])


@pytest.mark.parametrize("name", ODD_CASES)
def test_odd(spark, odd_dir, name):
    assert_same_bag(getattr(jobs, name)(spark, odd_dir), duck_for(odd_dir), CASES[name])
