"""Approximate, sampled and forecast results, checked against exact answers."""

import math
from collections import Counter

import pytest
from pyspark.sql import functions as F

from refectory import jobs
from refectory.functions.periods import month_range
from refectory.operators import analytics, reports, usage


@pytest.fixture(scope="module")
def run(spark, sf001):
    r = jobs.billing_run(spark, sf001, "estimates")
    r.charges()
    return r


def test_distinct_diners_within_five_percent(run):
    est = {(r[0], r[1], r[2]): r[3] for r in analytics.approx_distinct_diners(run.charges()).collect()}
    exact = {(r["period"], r["day"], r["meal"]): r["diners"] for r in analytics.daily_attendance(run.charges()).collect()}
    assert set(est) == set(exact)
    for k, n in exact.items():
        assert abs(est[k] - n) <= 0.05 * n


def test_minute_quantiles_rank_error(run):
    q = {(r["period"], r["meal"]): (r["p50"], r["p90"]) for r in analytics.approx_swipe_minute_quantiles(run.charges()).collect()}
    groups = {}
    for r in run.charges().select("period", "meal", "minute").collect():
        groups.setdefault((r[0], r[1]), []).append(r[2])
    assert set(q) == set(groups)
    for k, mins in groups.items():
        mins.sort()
        n = len(mins)
        for value, frac in zip(q[k], (0.5, 0.9)):
            assert value in mins
            ranks = [i for i, m in enumerate(mins) if m == value]
            assert min(abs(i - frac * n) for i in ranks) <= 0.01 * n + 1


def test_heavy_credentials_bounds(run):
    got = {(r[0], r[1]): r[2] for r in usage.heavy_credentials(run.swipes()).collect()}
    s = run.swipes().where(F.col("pin").isNotNull())
    counts = Counter((r[0], r[1]) for r in s.select("period", "pin").collect())
    totals = Counter(r[0] for r in s.select("period").collect())
    for (p, pin), n in counts.items():
        share = n / totals[p]
        if share >= 0.01:
            assert (p, pin) in got
        if share < 0.009:
            assert (p, pin) not in got
        if (p, pin) in got:
            assert abs(got[(p, pin)] - n) <= 0.001 * totals[p]


def test_audit_sample_size_and_reproducible(run, spark):
    a = analytics.sample_charges(run.charges(), 0.01, 11)
    b = analytics.sample_charges(run.charges(), 0.01, 11)
    assert Counter(map(tuple, a.collect())) == Counter(map(tuple, b.collect()))
    stmt = Counter(map(tuple, reports.statement_lines(run.charges(), run.inputs.readers).collect()))
    sample = Counter(map(tuple, reports.statement_lines(a, run.inputs.readers).collect()))
    assert all(stmt[k] >= v for k, v in sample.items())
    per = Counter(k[0] for k in stmt.elements())
    got = Counter(k[0] for k in sample.elements())
    for p, n in per.items():
        assert abs(got[p] - 0.01 * n) <= 4 * math.sqrt(0.01 * n) + 1


def test_forecast_held_out_error(run):
    att = analytics.daily_attendance(run.charges())
    pred = analytics.attendance_forecast(att, month_range("2024-01", "2025-03"), month_range("2025-04", "2025-06"))
    truth = {(r["period"], r["day"], r["meal"]): r["diners"] for r in
             att.where(F.col("period") >= F.lit(month_range("2025-04", "2025-04")[0])).collect()}
    got = {(r["period"], r["day"], r["meal"]): r["predicted"] for r in pred.collect()}
    assert set(got) == set(truth)
    assert all(v >= 0 for v in got.values())
    err = sum(abs(got[k] - truth[k]) for k in truth) / sum(truth.values())
    assert err <= 0.25


def test_anomaly_scores_cover_every_holder_month(run):
    from refectory.operators import rating

    resolved = rating.resolve_people(run.swipes(), run.inputs.people, "inner")
    scores = usage.swipe_anomaly_scores(resolved)
    keys = resolved.where(F.col("minute").isNotNull()).select("period", "user_id").distinct().count()
    assert scores.count() == keys
    assert scores.where(F.col("score") < 0).count() == 0
