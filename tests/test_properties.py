"""Laws the operators must keep, checked against brute force on small built inputs."""

import datetime as dt
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from refectory import jobs
from refectory.functions.periods import month_range, normalize_periods
from refectory.functions.sequences import running_max_before, sessionize, with_previous
from refectory.operators import logs, rating, swipes
from refectory.operators import people as people_ops
from tests import golden


def test_resolve_people_equals_or_join(spark):
    # Made-up credentials: shared badges, shared and empty cards, NULLs.
    ppl = [(1, "10", "A"), (2, "10", "B"), (3, "11", ""), (4, None, ""), (5, "12", None), (6, "", "C")]
    sw = [(i, pin, card) for i, (pin, card) in enumerate(
        [("10", "A"), ("11", "B"), ("12", ""), (None, ""), ("", None), ("99", "Z"), (None, None), ("", "C"),
         ("10", None), ("12", "C")])]
    p = spark.createDataFrame(
        [(u, b, c, "f", "l", None, None, None, None) for u, b, c in ppl],
        "user_id long, badge string, card string, first_name string, last_name string, account string, "
        "plan string, diet string, category string",
    )
    s = spark.createDataFrame(sw, "id long, pin string, card_no string")
    want = Counter()
    for i, pin, card in sw:
        hits = [u for u, b, c in ppl if (b is not None and b == pin) or (c is not None and c == card)]
        for u in hits or [None]:
            want[(i, u)] += 1
    for limit in (1_000_000, 0):
        got = Counter((r["id"], r["user_id"]) for r in rating.resolve_people(s, p, "left", limit).collect())
        assert got == want
        plan = rating.resolve_people(s, p, "inner", limit)._jdf.queryExecution().executedPlan().toString()
        assert "NestedLoop" not in plan and "CartesianProduct" not in plan


def test_no_python_udf_in_billing_plan(spark, sf0001):
    run = jobs.billing_run(spark, sf0001, "plan-check")
    plan = rating.billable_charges(run.rated())._jdf.queryExecution().executedPlan().toString()
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert "NestedLoop" not in plan


def test_copies_of_log_rows_are_charged_once(spark):
    f = golden.frames(spark)
    log, rest = f["access_log"], [f["people"], f["tariffs"], f["exempt_people"]]
    copies = swipes.swipe_events(log.unionByName(log), f["readers"], [golden.PERIOD])
    once = swipes.extract_swipes(log, f["readers"], [golden.PERIOD])
    for by_holder in (False, True):
        got = rating.charge_swipes(copies, *rest, by_holder=by_holder).collect()
        want = rating.billable_charges(rating.rate_swipes(once, *rest, by_holder=by_holder), by_holder=by_holder).collect()
        assert want and Counter(map(tuple, got)) == Counter(map(tuple, want))


def test_many_months_equal_single_months(spark):
    f = golden.frames(spark)
    log = f["access_log"].unionByName(
        f["access_log"].withColumn("time", F.col("time") + F.expr("INTERVAL 31 DAYS")).withColumn("id", F.col("id") + 100)
    )
    both = [dt.date(2024, 1, 1), dt.date(2024, 2, 1)]
    together = Counter(map(tuple, swipes.extract_swipes(log, f["readers"], both).collect()))
    alone = Counter()
    for p in both:
        alone.update(map(tuple, swipes.extract_swipes(log, f["readers"], [p]).collect()))
    assert together == alone


def test_repartitioning_changes_nothing(spark):
    f = golden.frames(spark)
    a = swipes.extract_swipes(f["access_log"], f["readers"], [golden.PERIOD])
    b = swipes.extract_swipes(f["access_log"].repartition(7), f["readers"], [golden.PERIOD])
    ra = rating.billable_charges(rating.rate_swipes(a, f["people"], f["tariffs"], f["exempt_people"]))
    rb = rating.billable_charges(rating.rate_swipes(b, f["people"], f["tariffs"], f["exempt_people"]))
    assert Counter(map(tuple, ra.collect())) == Counter(map(tuple, rb.collect()))


def test_period_validation():
    with pytest.raises(ValueError):
        normalize_periods([])
    with pytest.raises(ValueError):
        normalize_periods(["2024-13"])
    assert month_range("2024-11", "2025-02")[-1] == dt.date(2025, 2, 1)


def _events(n_keys=3, n=400, seed=7):
    # Made-up events: one hot key, gaps around midnight, equal times.
    rnd = random.Random(seed)
    base = dt.datetime(2024, 3, 1, 22, 0, 0)
    out = []
    for i in range(n):
        k = "hot" if rnd.random() < 0.6 else f"k{rnd.randrange(n_keys)}"
        t = base + dt.timedelta(seconds=rnd.randrange(0, 3 * 24 * 3600, 45))
        out.append((i, k, t, f"r{rnd.randrange(3)}"))
    return out


def test_with_previous_and_sessions_match_brute_force(spark):
    rows = _events()
    df = spark.createDataFrame(rows, "id long, key string, time timestamp_ntz, door string")
    prev = {r["id"]: r["prev_id"] for r in with_previous(df, ["key"], "time", ["id"], ["id"]).collect()}
    sess = {r["id"]: r["session_start"] for r in sessionize(df, ["key"], "time", ["id"], 1800).collect()}
    by_key = {}
    for r in sorted(rows, key=lambda r: (r[2], r[0])):
        by_key.setdefault(r[1], []).append(r)
    for seq in by_key.values():
        start = None
        for j, r in enumerate(seq):
            assert prev[r[0]] == (seq[j - 1][0] if j else None)
            if j == 0 or (r[2] - seq[j - 1][2]).total_seconds() > 1800:
                start = r[2]
            assert sess[r[0]] == start


def test_running_max_before_matches_brute_force(spark):
    rows = [(i, dt.datetime(2024, 1, 1) + dt.timedelta(hours=random.Random(i).randrange(500))) for i in range(300)]
    df = spark.createDataFrame(rows, "id long, time timestamp_ntz")
    got = {r["id"]: r["max_before"] for r in running_max_before(df, "id", "time", block_size=16).collect()}
    best = None
    for i, t in rows:
        assert got[i] == best
        best = t if best is None else max(best, t)


def test_connected_components_match_union_find(spark):
    edges = [(1, 2), (2, 3), (4, 5), (6, 6), (7, 8), (8, 9), (9, 7), (10, 3)]
    df = spark.createDataFrame(edges, "src long, dst long")
    got = {r["node"]: r["component"] for r in people_ops.connected_components(spark, df).collect()}
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            x = parent[x]
        return x

    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    nodes = {n for e in edges for n in e}
    comp = {n: min(m for m in nodes if find(m) == find(n)) for n in nodes}
    assert got == comp


def test_subtotals_equal_details(spark, sf0001):
    run = jobs.billing_run(spark, sf0001, "subtotals")
    from refectory.operators import reports

    acc = reports.account_totals(run.charges()).collect()
    det, tot = Counter(), Counter()
    for r in acc:
        (tot if r["marker"] else det)[(r["period"], r["income"])] += r["amount"]
    assert det == tot
    stmt = sum(r["amount"] for r in reports.statement_lines(run.charges(), run.inputs.readers).collect())
    assert stmt == sum(det.values())


def test_a_long_chain_is_one_component(spark):
    ids = [(i * 7919) % 100_003 for i in range(150)]
    got = people_ops.connected_components(spark, spark.createDataFrame(list(zip(ids, ids[1:])), "src long, dst long"))
    assert {r["component"] for r in got.collect()} == {min(ids)} and got.count() == 150


def test_wall_time_differences_ignore_the_session_zone(spark):
    from refectory.functions.periods import wall_seconds

    zone = spark.conf.get("spark.sql.session.timeZone")
    try:
        for name in ("UTC", "America/New_York"):
            spark.conf.set("spark.sql.session.timeZone", name)
            # 02:30 does not exist in New York on this day.
            t = spark.sql("SELECT TIMESTAMP_NTZ'2024-03-10 02:30:00' AS a, TIMESTAMP_NTZ'2024-03-10 03:30:20' AS b")
            assert t.select((wall_seconds(t.b) - wall_seconds(t.a)).cast("long")).first()[0] == 3620
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)


def test_passback_looks_across_the_hour(spark):
    # Made-up events; the event with id 2 is stored twice.
    at = lambda minute, second: dt.datetime(2024, 3, 1, 12, 0) + dt.timedelta(minutes=minute, seconds=second)
    rows = [(1, at(59, 30), "a"), (2, at(60, 30), "b"), (2, at(60, 30), "b"), (3, at(61, 31), "a")]
    log = spark.createDataFrame([(i, t, "7", "d", p) for i, t, p in rows],
                                "id long, time timestamp_ntz, card_no string, device_name string, event_point_name string")
    alerts = logs.passback_alerts(log)
    assert [(r["id"], r["prev_id"], r["seconds"]) for r in alerts.collect()] == [(2, 1, 60)]
    assert alerts._jdf.queryExecution().executedPlan().toString().split("Initial Plan")[-1].count("Exchange hashpartitioning") == 1



def test_sessions_run_past_midnight_and_ignore_copies(spark):
    # Made-up events; the event with id 2 is stored twice.
    at = lambda day, hour, minute: dt.datetime(2024, 3, day, hour, minute)
    rows = [(1, at(1, 23, 40), "a"), (2, at(1, 23, 55), "b"), (2, at(1, 23, 55), "b"), (3, at(2, 0, 25), "a"), (4, at(2, 0, 56), "a")]
    log = spark.createDataFrame([(i, t, "7", "d", p) for i, t, p in rows],
                                "id long, time timestamp_ntz, pin string, device_name string, event_point_name string")
    got = sorted(tuple(r) for r in logs.swipe_sessions(log).collect())
    assert got == [("7", at(1, 23, 40), at(2, 0, 25), 3, 2), ("7", at(2, 0, 56), at(2, 0, 56), 1, 1)]
