"""Physical plans keep the properties the jobs rely on at scale."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from refectory import jobs
from refectory.functions.joins import bounded_broadcast, tasks_for
from refectory.operators import analytics, logs, rating, swipes
from refectory.plans import log_store
from refectory.sources.tables import Inputs


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def run(spark, sf0001):
    return jobs.billing_run(spark, sf0001, "plan-shapes")


def test_log_scan_is_pruned_and_filtered(spark, sf0001):
    inputs = Inputs(spark, sf0001)
    p = plan(swipes.extract_swipes(inputs.access_log, inputs.readers, jobs.default_periods()))
    assert "PushedFilters: [IsNotNull(device_sn)" in p
    assert "device_id" not in p.split("ReadSchema:")[1].split("\n")[0]


def test_swipes_shuffle_once_on_period_and_id(spark, sf0001):
    inputs = Inputs(spark, sf0001)
    p = plan(swipes.extract_swipes(inputs.access_log, inputs.readers, jobs.default_periods()))
    big = [line for line in p.split("\n") if "Exchange hashpartitioning(period" in line]
    assert len(big) == 1


def test_repeat_rule_limits_groups_before_the_shuffle(run):
    p = plan(rating.billable_charges(run.rated()))
    assert "WindowGroupLimit" in p and "Partial" in p
    assert "Union" not in p.split("WindowGroupLimit")[0]


def test_charges_shuffle_the_log_once(spark, sf0001):
    p = plan(jobs.billing_run(spark, sf0001, "one-shuffle", store=["tariffs"]).charges())
    assert p.count("Exchange hashpartitioning(period") == 1


def test_charges_of_a_long_log_are_shared_by_more_tasks(spark, sf0001, monkeypatch):
    assert tasks_for(spark.range(1000)) is None
    assert tasks_for(spark.range(9_000_001)) == 10
    monkeypatch.setattr("refectory.plans.billing.tasks_for", lambda log: 30)
    p = plan(jobs.billing_run(spark, sf0001, "long-log", store=["tariffs"]).charges())
    shuffles = [line for line in p.split("\n") if "Exchange hashpartitioning(period" in line]
    assert len(shuffles) == 1 and ", 30)" in shuffles[0]


def test_rated_rows_are_deduplicated_once(spark, sf0001):
    p = plan(jobs.billing_run(spark, sf0001, "one-distinct", store=["tariffs"]).rated())
    # One DISTINCT of two phases, of the rated rows; none of the swipes before it.
    assert sum("HashAggregate(" in line and "minute#" in line for line in p.split("\n")) == 2


def test_resolution_reads_swipes_once(run):
    p = plan(rating.resolve_people(run.swipes(), run.inputs.people, "left"))
    assert p.count("access_log.parquet") == 1
    assert "NestedLoop" not in p


def test_top_diners_limit_per_partition(run):
    assert "WindowGroupLimit" in plan(analytics.top_diners(run.charges()))


def test_broadcast_only_within_bound(spark, sf0001):
    people = Inputs(spark, sf0001).people
    assert "ResolvedHint" in bounded_broadcast(people, 10**6)._jdf.queryExecution().analyzed().toString()
    assert "ResolvedHint" not in bounded_broadcast(people, 5)._jdf.queryExecution().analyzed().toString()


def test_repeat_audit_has_no_window_over_an_identity(run):
    p = plan(analytics.repeat_swipes(run.rated()))
    assert "Window" not in p and "LeftAnti" in p


def test_sessions_shuffle_the_log_once(spark, sf0001):
    p = plan(logs.swipe_sessions(Inputs(spark, sf0001).access_log))
    # The second shuffle moves visits, not events.
    assert p.count("Exchange hashpartitioning") == 2
    assert p.count("access_log.parquet") == 1


def test_delivered_ids_are_found_without_shuffling_the_log(spark):
    log = spark.range(-40_000, 80_000, 7).withColumn("text", F.lit("x"))
    ids = [-39_993, -5, 0, 2, 9, 32_768, 32_769, 65_536, 65_537, 79_999, 2**62]
    log = log.unionByName(spark.createDataFrame([(i, "y") for i in ids[::2]], log.schema))
    wanted = spark.createDataFrame([(i,) for i in ids], "id bigint")
    found, others = log_store.with_ids(log, wanted), log_store.with_ids(log, wanted, wanted=False)
    # Only the bitmaps are shuffled.
    assert plan(others).count("Exchange hashpartitioning") == 1
    assert sorted(found.collect()) == sorted(log.join(wanted, "id", "left_semi").collect())
    assert sorted(others.collect()) == sorted(log.join(wanted, "id", "left_anti").collect())


def test_days_of_diners_are_found_without_shuffling_the_charges(spark):
    may = dt.date(2024, 5, 1)
    # Names made up for this test; a missing part of the name makes the diner NULL.
    rows = [(1, may, 2, "Ada", "Fox"), (2, may, 2, "Ada", "Fox"), (3, may, 3, "Ada", "Fox"), (4, may, 2, None, "Fox"),
            (5, may, 2, "Bo", None), (6, dt.date(2024, 6, 1), 2, "Ada", "Fox"), (7, may, 2, "Bo", "Fox")]
    charges = spark.createDataFrame(rows, "id bigint, period date, day int, first_name string, last_name string")
    found = rating.on_diner_days(charges, charges.where("id IN (1, 4)").select(rating.diner_day()))
    # Only the bitmaps are shuffled.
    assert plan(found).count("Exchange hashpartitioning") == 1
    assert sorted(r["id"] for r in found.collect()) == [1, 2, 4, 5]
