"""Numbered bills, copies without personal data, and times from neighbouring events."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from refectory.functions.sequences import nearest_values
from refectory.operators.repairs import repaired_times
from refectory.plans import ledger, release

LINES = "period date, account string, amount int"
JAN, FEB = dt.date(2024, 1, 1), dt.date(2024, 2, 1)


def documents(df):
    return [tuple(r) for r in df.orderBy("bill_no").collect()]


def test_numbers_go_on_and_bills_stay(spark, tmp_path):
    path = str(tmp_path)
    charges = spark.createDataFrame([(FEB, "b", 5), (JAN, None, 1), (JAN, "b", 7), (JAN, "B", 2), (JAN, "", 3), (JAN, "b", 8)], LINES)
    bills = documents(ledger.issue(spark, path, "bills", "bill", charges))
    assert bills == [
        (1, "bill", JAN, "", 1, 3, None), (2, "bill", JAN, "B", 1, 2, None), (3, "bill", JAN, "b", 2, 15, None),
        (4, "bill", JAN, None, 1, 1, None), (5, "bill", FEB, "b", 1, 5, None),
    ]
    late = spark.createDataFrame([(JAN, None, -1), (FEB, "new", 4), (JAN, "b", 2), (JAN, "b", -2)], LINES)
    want = [*bills, (6, "correction", JAN, "b", 2, 0, 3), (7, "correction", JAN, None, 1, -1, 4), (8, "correction", FEB, "new", 1, 4, None)]
    for _ in range(2):  # the second issue of a batch adds nothing
        assert documents(ledger.issue(spark, path, "late", "correction", late)) == want
    assert documents(ledger.issue(spark, path, "nothing", "correction", late.limit(0))) == want


def test_stopped_issue_uses_no_number(spark, tmp_path, monkeypatch):
    charges = spark.createDataFrame([(JAN, "a", 1)], LINES)
    with monkeypatch.context() as patch:
        patch.setattr(ledger, "write_text", lambda *_: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            ledger.issue(spark, str(tmp_path), "bills", "bill", charges)
    assert ledger.read_ledger(spark, str(tmp_path)).isEmpty()
    assert documents(ledger.issue(spark, str(tmp_path), "bills", "bill", charges)) == [(1, "bill", JAN, "a", 1, 1, None)]


def test_copies_keep_matches_but_no_numbers(spark, tmp_path):
    # Made-up card holders and events.
    people = spark.createDataFrame(
        [(1, "10", "0010", "Ann", "1", None, "2"), (2, "10 ", "", "Bo", None, "1", None), (3, None, "0010", "Cy", None, None, None)],
        "user_id long, badge string, card string, first_name string, diet string, category string, plan string",
    )
    log = spark.createDataFrame([(1, "10", "0010"), (1, "10", "0010"), (2, "10 ", ""), (3, None, "10")], "id long, pin string, card_no string")
    copies = {}
    for name, secret in [("a", "one"), ("b", "one"), ("c", "two")]:
        rows = release.release_copies(spark, log, people, secret, str(tmp_path / name))
        copies[name] = sorted(map(tuple, rows.collect()), key=str)
    assert copies["a"] == copies["b"] != copies["c"]
    holders = spark.read.parquet(str(tmp_path / "a" / "people"))
    assert holders.columns == ["user_id", "badge", "card", "diet", "category", "plan"]
    rows = spark.read.parquet(str(tmp_path / "a" / "access_log"))
    matches = lambda events, owners: sorted(
        tuple(r) for r in events.join(owners, (events.pin == owners.badge) | (events.card_no == owners.card), "left")
        .groupBy("id").agg(F.count("badge"), F.count("card")).collect()
    )
    assert matches(rows, holders) == matches(log, people)
    numbers = {v for r in rows.collect() for v in r[1:]} - {None, ""}
    assert not numbers & {"10", "10 ", "0010"} and len(numbers) == 4
    assert {len(n) for n in numbers} == {23}  # a letter and 128 bits; longer ones fill the disk
    with pytest.raises(ValueError, match="secret"):
        release.release_copies(spark, log, people, "", str(tmp_path / "d"))


def test_nearest_values_cross_blocks(spark):
    values = {i: i if i % 7 == 3 else None for i in range(60)}
    df = spark.createDataFrame(list(values.items()), "id long, v long")
    for r in nearest_values(df, "id", "v", block_size=5).collect():
        assert r["before"] == max((v for i, v in values.items() if v is not None and i <= r["id"]), default=None)
        assert r["after"] == min((v for i, v in values.items() if v is not None and i >= r["id"]), default=None)


def test_untimed_events_take_the_later_neighbour(spark):
    at = lambda day, hour: dt.datetime(2024, 1, day, hour)
    times = {1: None, 2: at(5, 9), 3: dt.datetime(2000, 1, 1), 4: None, 5: at(4, 9), 6: dt.datetime(2031, 1, 1)}
    log = spark.createDataFrame(list(times.items()), "id long, time timestamp_ntz")
    got = {r["id"]: r["time"] for r in repaired_times(log, ["2024-01"]).collect()}
    assert got == {1: at(5, 9), 3: at(5, 9), 4: at(5, 9), 6: at(4, 9)}
    assert repaired_times(log.where("id = 1"), ["2024-01"]).isEmpty()
