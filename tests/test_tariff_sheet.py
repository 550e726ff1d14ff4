"""Single-cell cases of the price sheet: which lines are skipped, rejected or decoded."""

import datetime as dt

import pytest

from refectory.operators import tariffs
from refectory.rules import DEFAULT_RULES as R

P = dt.date(2024, 3, 1)
SCHEMA = (
    "period date, line_no int, day_raw string, weekday_raw string, repeat_raw string, youth_raw string, "
    "income_raw string, meal_raw string, hours_raw string, readers_raw string, price_raw string, "
    "veg_raw string, special_raw string"
)
READERS = [
    ("hall", "ctl-a", "p0", "hall", None),
    ("west", "ctl-old ", "p3", "west", "west-new"),
    ("west-new", "ctl-new", "p4", "west", None),
]
MON = R.weekday_tokens[1]


def line(n, day="4", weekday=MON, rep=R.no_token, youth=R.no_token, income="", meal="lunch",
         hours="11.30-14.00", rdrs="hall", price="30", veg="24", special="15"):
    return (P, n, day, weekday, rep, youth, income, meal, hours, rdrs, price, veg, special)


@pytest.fixture(scope="module")
def readers(spark):
    return spark.createDataFrame(
        READERS, "alias string, device_name string, event_point_name string, label string, mirror_alias string"
    )


def run(spark, readers, rows):
    sheet = spark.createDataFrame(rows, SCHEMA)
    rej = [(r["line_no"], r["reason"], r["value"]) for r in tariffs.tariff_rejects(sheet, readers).collect()]
    rows = tariffs.normalize_tariffs(tariffs.sheet_data_rows(sheet), readers).collect() if not rej else []
    return rej, rows


@pytest.mark.parametrize("day", ["", "x", " 3", "3.5", None])
def test_non_integer_day_skips_line(spark, readers, day):
    rej, rows = run(spark, readers, [line(1, day=day, weekday="bad")])
    assert rej == [] and rows == []


@pytest.mark.parametrize("weekday", ["x", " " + MON, MON.replace("'", "׳")])
def test_bad_weekday_rejected(spark, readers, weekday):
    rej, _ = run(spark, readers, [line(7, weekday=weekday)])
    assert rej == [(7, "weekday", weekday)]


@pytest.mark.parametrize("flag", ["", " " + R.yes_token])
def test_bad_flags_rejected(spark, readers, flag):
    rej, _ = run(spark, readers, [line(3, rep=flag, youth=flag)])
    assert sorted(rej) == [(3, "repeat", flag), (3, "youth", flag)]


@pytest.mark.parametrize("cell, value", [("", 0), ("12.5", 0), (" 12", 0), ("+7", 7), ("-3", -3), ("abc", 0)])
def test_prices(spark, readers, cell, value):
    _, rows = run(spark, readers, [line(1, price=cell)])
    assert [r["price"] for r in rows] == [value]


def test_hours(spark, readers):
    rej, _ = run(spark, readers, [line(1, hours="12.00")])
    assert rej == [(1, "hours", "12.00")]
    _, rows = run(spark, readers, [line(1, hours="7.00-9.00"), line(2, hours="22.00-02.00")])
    got = sorted((r["line_no"], r["start_min"], r["finish_min"]) for r in rows)
    assert got == [(1, 420, 540), (2, 1320, 120)]


@pytest.mark.parametrize("cell, pairs", [
    ("", []),
    ("hall;", [("ctl-a", "p0")]),
    ("west", [("ctl-new", "p4"), ("ctl-old ", "p3")]),
    ("west-new", [("ctl-new", "p4")]),
    ("hall;hall", [("ctl-a", "p0"), ("ctl-a", "p0")]),
])
def test_reader_aliases(spark, readers, cell, pairs):
    rej, rows = run(spark, readers, [line(1, rdrs=cell)])
    assert rej == []
    assert sorted((r["device_name"], r["event_point_name"]) for r in rows) == sorted(pairs)


def test_space_token_rejected(spark, readers):
    rej, _ = run(spark, readers, [line(1, rdrs="hall; ")])
    assert rej == [(1, "reader", " ")]


def test_labels_cleaned(spark, readers):
    _, rows = run(spark, readers, [line(1, meal=" chef's dinner ", income=" ")])
    assert rows[0]["meal"] == "chef׳s dinner"
    assert rows[0]["income"] == "chef׳s dinner"


def test_rejected_month_not_loaded(spark, readers):
    sheet = spark.createDataFrame([line(1), line(2, weekday="bad")], SCHEMA)
    assert tariffs.load_tariffs(sheet, readers).count() == 0
