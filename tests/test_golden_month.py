"""The billing chain and the five reports on the hand-worked month."""

from collections import Counter

import pytest

from refectory.operators import rating, reports, swipes
from refectory.rules import DEFAULT_RULES
from tests import golden


@pytest.fixture(scope="module")
def month(spark):
    f = golden.frames(spark)
    sw = swipes.extract_swipes(f["access_log"], f["readers"], [golden.PERIOD])
    rated = rating.rate_swipes(sw, f["people"], f["tariffs"], f["exempt_people"])
    charges = rating.billable_charges(rated).persist()
    return f, sw, rated, charges


def test_charged_swipes(month):
    _, _, _, charges = month
    got = Counter((r["id"], r["amount"]) for r in charges.collect())
    assert got == Counter({(1, 12): 1, (3, 10): 1, (7, 30): 1, (8, 15): 1, (9, 30): 1, (14, 30): 1,
                           (17, 45): 1, (17, 36): 1, (18, 45): 1})


def test_statement(month):
    f, _, _, charges = month
    stmt = reports.billing_statement(charges, f["readers"]).collect()
    assert len(stmt) == 9
    assert sum(r["amount"] for r in stmt) == 253
    assert {r["reader"] for r in stmt} == {"hall"}
    by_id18 = [r for r in stmt if r["hm"] == "18:30"]
    assert by_id18[0]["credential"] is None
    veg = [r for r in stmt if r["vegetarian"] == DEFAULT_RULES.yes_marker]
    assert sorted(r["amount"] for r in veg) == [10, 36]
    keys = [(r["account"] is None, r["account"], r["last_name"] is None, r["last_name"]) for r in stmt]
    assert keys == sorted(keys)


def test_meal_totals(month):
    _, _, _, charges = month
    rows = [(r["meal"], r["day"], r["count"], r["sum"]) for r in reports.meal_totals(charges).collect()]
    total = DEFAULT_RULES.meal_total_day
    assert rows == [
        ("breakfast", "2", 2, 22), ("breakfast", total, 2, 22),
        ("dinner", "10", 3, 126), ("dinner", total, 3, 126),
        ("lunch", "2", 3, 90), ("lunch", "5", 1, 30), ("lunch", total, 4, 120),
    ]


def test_account_totals(month):
    _, _, _, charges = month
    rows = [(r["marker"], r["income"], r["account"], r["amount"]) for r in reports.account_totals(charges).collect()]
    mark = DEFAULT_RULES.total_marker
    assert rows[:4] == [("", "Events", "A1", 126), (mark, "Events", "", 126), ("", "Kitchen", "A2", 45),
                        ("", "Kitchen", "A3", 30)]
    assert set(rows[4:]) == {("", "Kitchen", None, 30), (mark, "Kitchen", "", 105), ("", "breakfast", "A1", 22),
                             (mark, "breakfast", "", 22)}
    details = sum(r[3] for r in rows if r[0] == "")
    assert details == 253


def test_reader_usage(month, spark):
    f, _, _, _ = month
    rows = reports.reader_usage(f["access_log"], f["readers"], [golden.PERIOD]).collect()
    assert [(r["label"], r["count"]) for r in rows] == [("hall", 20)]


def test_unknown_cards(month):
    f, sw, _, _ = month
    rows = reports.unknown_cards(sw, f["people"]).collect()
    assert Counter((r["card_no"], r["hm"]) for r in rows) == Counter(
        [("C8", "12:30"), ("C99", "12:40"), ("C99", None)]
    )


def test_unpriced_and_repeat(month):
    from refectory.operators import analytics

    _, _, rated, _ = month
    unpriced = {r["id"] for r in analytics.unpriced_swipes(rated).collect()}
    assert 4 in unpriced
    repeats = {r["id"] for r in analytics.repeat_swipes(rated).collect()}
    assert repeats == {2, 10}
