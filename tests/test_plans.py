"""Month close, resume, stored stages, log staging, export parsing and merging."""

import datetime as dt
import json
import os
import tempfile
from collections import Counter

import pytest
from pyspark.sql import functions as F

from refectory.functions.periods import month_range
from refectory.plans import close, log_store, rebill
from refectory.plans.billing import BillingRun
from refectory.sources import log_lines
from refectory.sources.files import read_text
from refectory.sources.stages import load_stage, save_stage
from refectory.sources.tables import Inputs

MONTHS = month_range("2024-01", "2024-04")


def rows(df):
    return Counter(map(tuple, df.collect()))


@pytest.fixture
def out_dir():
    return tempfile.mkdtemp(prefix="refectory-out-")


def test_close_replaces_only_requested_periods(spark, sf0001, out_dir):
    inputs = Inputs(spark, sf0001)
    first = rows(close.close_periods(spark, inputs, MONTHS, out_dir, job="a"))
    before = {p: s["run"] for p, s in close.period_status(spark, out_dir).items()}
    again = rows(close.close_periods(spark, inputs, MONTHS[1:2], out_dir, job="b"))
    after = {p: s["run"] for p, s in close.period_status(spark, out_dir).items()}
    assert after[MONTHS[1]] != before[MONTHS[1]]
    assert {p: r for p, r in after.items() if p != MONTHS[1]} == {p: r for p, r in before.items() if p != MONTHS[1]}
    assert again == Counter({k: v for k, v in first.items() if k[0] == MONTHS[1]})
    assert rows(close.current_statement(spark, out_dir, MONTHS)) == first
    # Exports carry a header line.
    run = after[MONTHS[1]]
    export = os.path.join(out_dir, "runs", run, "export", "billing_statement", f"period={MONTHS[1].isoformat()}")
    csv = [f for f in os.listdir(export) if f.endswith(".csv")]
    with open(os.path.join(export, csv[0]), encoding="utf-8") as fh:
        assert fh.readline().startswith("first_name,last_name,phone")


def test_many_months_in_one_run_equal_each_alone(spark, sf0001, out_dir):
    inputs = Inputs(spark, sf0001)
    together = rows(close.close_periods(spark, inputs, MONTHS[:2], os.path.join(out_dir, "t"), job="t"))
    alone = Counter()
    for p in MONTHS[:2]:
        alone.update(rows(close.close_periods(spark, inputs, [p], os.path.join(out_dir, "a"), job="a")))
    assert together == alone


def test_resume_skips_completed_and_ignores_partial(spark, sf0001, out_dir):
    inputs = Inputs(spark, sf0001)
    close.close_run(spark, inputs, MONTHS[:2], out_dir, job="j")
    done = {p: s["run"] for p, s in close.period_status(spark, out_dir).items()}
    # A stopped run: stages written, never marked complete.
    BillingRun(spark, inputs, MONTHS[2:], os.path.join(out_dir, "runs", "stopped", "stages")).swipes()
    resumed = rows(close.resume_close_periods(spark, inputs, MONTHS, out_dir, job="j"))
    status = close.period_status(spark, out_dir)
    assert all(status[p]["run"] == done[p] for p in MONTHS[:2])
    assert all(status[p]["job"] == "j" for p in MONTHS)
    fresh = rows(close.close_periods(spark, inputs, MONTHS, os.path.join(out_dir, "fresh"), job="x"))
    assert resumed == fresh


def test_rejected_month_is_not_billed(spark, out_dir, sf0001):
    sheet = Inputs(spark, sf0001).tariff_sheet
    bad = sheet.withColumn(
        "weekday_raw", F.when((F.col("period") == F.lit(MONTHS[0])) & (F.col("line_no") == 3), F.lit("??"))
        .otherwise(F.col("weekday_raw"))
    )
    inputs = Inputs(spark, sf0001).with_table("tariff_sheet", bad)
    stmt = close.close_periods(spark, inputs, MONTHS[:2], out_dir, job="r")
    assert {r["period"] for r in stmt.collect()} <= {MONTHS[1]}
    status = close.period_status(spark, out_dir)
    assert status[MONTHS[0]]["billed"] is False and status[MONTHS[1]]["billed"] is True


def test_bill_from_stages_requires_every_period(spark, sf0001, out_dir):
    inputs = Inputs(spark, sf0001)
    run = BillingRun(spark, inputs, MONTHS[:2], out_dir)
    run.tariffs()
    run.swipes()
    got = rows(close.bill_from_stages(spark, out_dir, inputs, MONTHS[:2]))
    assert got == rows(close.close_periods(spark, inputs, MONTHS[:2], out_dir + "-close", job="c"))
    with pytest.raises(FileNotFoundError):
        close.bill_from_stages(spark, out_dir, inputs, MONTHS[:3])


def test_stage_manifest_keeps_empty_periods(spark, out_dir):
    df = spark.createDataFrame([(dt.date(2024, 1, 1), 1)], "period date, x int")
    save_stage(df, out_dir, [dt.date(2024, 1, 1), dt.date(2024, 2, 1)])
    assert load_stage(spark, out_dir, [dt.date(2024, 2, 1)]).count() == 0
    with pytest.raises(FileNotFoundError):
        load_stage(spark, out_dir, [dt.date(2024, 3, 1)])


def test_replaced_month_without_rows_is_empty(spark, out_dir):
    months = [dt.date(2024, 1, 1), dt.date(2024, 2, 1)]
    df = spark.createDataFrame([(m, 1) for m in months], "period date, x int")
    save_stage(df, out_dir, months)
    save_stage(df.where("false"), out_dir, months[:1])
    assert [r["period"] for r in load_stage(spark, out_dir).collect()] == months[1:]


def test_report_follows_the_log_within_a_session(spark, tmp_path):
    from refectory import jobs

    folder = str(tmp_path / "in.parquet")
    for n in (3, 5):
        spark.range(n).selectExpr("DATE'2024-01-01' AS period", "id").write.mode("overwrite").parquet(folder)
        assert jobs.written_report(spark, "counts", spark.read.parquet(folder)).count() == n


def test_stage_log_round_trip_and_period_overwrite(spark, sf0001, out_dir):
    log = Inputs(spark, sf0001).access_log
    log_store.stage_log(log, out_dir)
    back = log_store.read_staged_log(spark, out_dir)
    assert rows(back.drop("period")) == rows(log)
    jan = back.where(F.col("period") == F.lit(MONTHS[0])).drop("period")
    log_store.stage_log(jan.limit(1), out_dir)
    again = log_store.read_staged_log(spark, out_dir)
    assert again.where(F.col("period") == F.lit(MONTHS[0])).count() == 1
    assert rows(again.where(F.col("period") != F.lit(MONTHS[0]))) == rows(back.where(F.col("period") != F.lit(MONTHS[0])))


def test_export_lines(spark):
    # Made-up export lines, good and bad.
    good = [
        '1,"02-01-2024 07:00:00","10","0001",2,"SN","Hall A","Door ""1"""',
        '2,,"","",,"SN","Hall A","Door"',
        '3,"29-02-2024 23:59:59",,,7,,,',
    ]
    bad = [
        ("", "empty_line"),
        ('4,"02-01-2024 07:00:00","10","0001",2,"SN"', "field_layout"),
        ('5,"02-01-2024 07:00:00","10","0001",2,"SN","Hall "x" A","Door"', "field_layout"),
        ('id,"02-01-2024 07:00:00","10","0001",2,"SN","Hall","Door"', "bad_id"),
        ('6,"2024-01-02 07:00:00","10","0001",2,"SN","Hall","Door"', "bad_time"),
        ('7,"30-02-2024 07:00:00","10","0001",2,"SN","Hall","Door"', "bad_time"),
        ('8,"02-01-2024 07:00:00","10","0001",x,"SN","Hall","Door"', "bad_device_id"),
    ]
    lines = [("f.csv", i + 1, line) for i, line in enumerate(good + [b for b, _ in bad])]
    df = spark.createDataFrame(lines, "file_name string, line_no int, line string")
    parsed, quarantine = log_lines.parse_export_lines(df)
    p = {r["id"]: r for r in parsed.collect()}
    assert set(p) == {1, 2, 3}
    assert p[1]["event_point_name"] == 'Door "1"' and p[1]["time"] == dt.datetime(2024, 1, 2, 7, 0, 0)
    assert p[2]["time"] is None and p[2]["pin"] == "" and p[2]["device_id"] is None
    assert p[3]["pin"] is None and p[3]["device_sn"] is None
    q = sorted((r["line_no"], r["reason"]) for r in quarantine.collect())
    assert q == [(len(good) + i + 1, reason) for i, (_, reason) in enumerate(bad)]


def test_merge_rewrites_only_ranges_with_changes(spark, sf0001, out_dir):
    inputs = Inputs(spark, sf0001)
    log_store.store_log(inputs.access_log, out_dir, range_ids=500)
    before, old = log_store.range_versions(spark, out_dir), log_store.stored_log(spark, out_dir)
    assert len(before) > 10
    ids = [r["id"] for r in old.orderBy("id").limit(3).collect()]
    # An unchanged event, a changed one delivered twice, and a new one.
    event = old.where(F.col("id").isin(ids))
    number = F.when(F.col("id") == ids[1], 2).otherwise(1)
    delivered = event.where(F.col("id") != ids[2]).select(
        F.lit("a").alias("file_name"), F.explode(F.sequence(F.lit(1), number)).alias("line_no"), "*"
    )
    delivered = delivered.withColumn("pin", F.when(F.col("id") == ids[1], F.concat(F.lit("made up "), "line_no")).otherwise(F.col("pin")))
    new = event.where(F.col("id") == ids[2]).select(F.lit("a").alias("file_name"), F.lit(9).alias("line_no"), "*").withColumn("id", F.lit(10**9))
    changes = log_store.merge_delivery(spark, out_dir, delivered.unionByName(new), range_ids=500)
    got = {r["after"]["id"]: (r["before"] and r["before"]["id"], r["after"]["pin"]) for r in changes.collect()}
    assert set(got) == {ids[1], 10**9} and got[ids[1]] == (ids[1], "made up 2") and got[10**9][0] is None
    after = log_store.range_versions(spark, out_dir)
    assert {k for k in after if after[k] != before.get(k)} == {ids[1] // 500, 10**9 // 500}
    merged = log_store.stored_log(spark, out_dir)
    assert merged.count() == old.count() + 1 and merged.where("pin = 'made up 2'").count() == 1

    assert log_store.merge_delivery(spark, out_dir, delivered.unionByName(new), range_ids=500).isEmpty()
    assert log_store.range_versions(spark, out_dir) == after


def test_late_rows_close_only_the_months_they_change(spark, sf0001, out_dir):
    inputs = Inputs(spark, sf0001)
    close.close_run(spark, inputs, MONTHS, out_dir, job="first")
    before = {p: s["run"] for p, s in close.period_status(spark, out_dir).items()}
    statements = rows(close.current_statement(spark, out_dir, [MONTHS[0], *MONTHS[2:]]))
    log_store.store_log(inputs.access_log, out_dir + "/log")
    reader = inputs.readers.first()
    late = spark.createDataFrame(
        [("late.csv", 1, 10**9, dt.datetime(2024, 2, 5, 12, 0), "1", "1", 1, "sn", reader["device_name"], reader["event_point_name"])],
        "file_name string, line_no int, id long, time timestamp_ntz, pin string, card_no string, device_id int, device_sn string,"
        " device_name string, event_point_name string",
    )
    changes = log_store.merge_delivery(spark, out_dir + "/log", late)
    merged = inputs.with_table("access_log", log_store.stored_log(spark, out_dir + "/log"))
    found = rebill.rebill_late_periods(spark, merged, changes, MONTHS, out_dir).collect()
    assert [tuple(r) for r in found] == [(MONTHS[1], 1, 0)]
    after = {p: s["run"] for p, s in close.period_status(spark, out_dir).items()}
    assert [p for p in MONTHS if after[p] != before[p]] == [MONTHS[1]]
    assert rows(close.current_statement(spark, out_dir, [MONTHS[0], *MONTHS[2:]])) == statements


def test_corrected_sheet_is_billed_apart(spark, sf0001, out_dir):
    inputs = Inputs(spark, sf0001)
    close.close_run(spark, inputs, MONTHS[:3], out_dir, job="first")
    before, statement = close.period_status(spark, out_dir), rows(close.current_statement(spark, out_dir, MONTHS[:3]))
    assert rebill.rebill_corrected_sheet(spark, inputs, inputs.tariff_sheet, MONTHS[:3], out_dir).isEmpty()
    # Every standard price of one month rises by 2.
    dearer = F.when((F.col("period") == F.lit(MONTHS[1])) & F.col("price_raw").rlike("^[0-9]+$"), (F.col("price_raw").cast("int") + 2).cast("string"))
    sheet = inputs.tariff_sheet.withColumn("price_raw", F.coalesce(dearer, "price_raw"))
    got = rebill.rebill_corrected_sheet(spark, inputs, sheet, MONTHS[:3], out_dir).collect()
    assert got and {r["period"] for r in got} == {MONTHS[1]}
    assert all(r["change"] == r["new_amount"] - r["old_amount"] > 0 and r["change"] % 2 == 0 for r in got)
    assert close.period_status(spark, out_dir) == before
    assert rows(close.current_statement(spark, out_dir, MONTHS[:3])) == statement
    assert set(close.period_status(spark, out_dir + "/corrected")) == {MONTHS[1]}


def test_stopped_close_keeps_finished_months_and_stages(spark, sf0001, out_dir, monkeypatch):
    inputs, write, stopped = Inputs(spark, sf0001), close.write_reports, []

    def stop_at_second(*args):
        if stopped:
            raise RuntimeError("stopped for the test")
        stopped.append(write(*args))

    monkeypatch.setattr(close, "write_reports", stop_at_second)
    with pytest.raises(RuntimeError, match="stopped for the test"):
        close.close_run(spark, inputs, MONTHS[:3], out_dir, job="j", months_at_once=1)
    first = close.period_status(spark, out_dir)
    assert set(first) == set(MONTHS[:1])
    monkeypatch.setattr(close, "write_reports", write)
    # The stages are complete, so the log is not needed again.
    resumed = inputs.with_table("access_log", inputs.access_log.limit(0))
    got = rows(close.resume_close_periods(spark, resumed, MONTHS[:3], out_dir, job="j"))
    assert close.period_status(spark, out_dir)[MONTHS[0]] == first[MONTHS[0]]
    assert got == rows(close.close_periods(spark, inputs, MONTHS[:3], out_dir + "/fresh", job="x"))


def test_markers_are_json(spark, sf0001, out_dir):
    close.close_run(spark, Inputs(spark, sf0001), MONTHS[:1], out_dir, job="m")
    text = read_text(spark, os.path.join(out_dir, "periods", MONTHS[0].isoformat()))
    assert json.loads(text)["job"] == "m"
