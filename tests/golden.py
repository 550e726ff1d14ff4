"""A hand-worked month: small inputs whose charges and reports are worked out by hand.

Names and numbers are made up for the tests.  Every log row is at the one reader
'hall' on controller 'ctl-a' unless noted.
"""

import datetime as dt

PERIOD = dt.date(2024, 1, 1)

READERS = [("hall", "ctl-a", "p0", "hall", None)]
READERS_SCHEMA = "alias string, device_name string, event_point_name string, label string, mirror_alias string"

PEOPLE = [
    (1, "1", "C1", "Ann", "Ash", "A1", None, None, None),
    (2, "2", "C2", "Bo", "Birch", "A1", "1", None, None),
    (3, "3", "C3", "Cy", "Cedar", "A2", None, "1", None),
    (4, "4", "C4", "Di", "Dale", "A2", None, "2", None),
    (5, "5", "C5", "Ed", "Elm", "A3", None, None, "2"),
    (6, "6", "C6", "Flo", None, None, None, None, None),
    (7, "7", "C7", None, "Gale", "A3", None, None, None),
    (8, "8", "C8", None, None, "A3", None, None, None),
    (9, "9", "C9", "Hal", "Holt", "A3", None, None, None),
]
PEOPLE_SCHEMA = (
    "user_id long, badge string, card string, first_name string, last_name string, account string, "
    "diet string, category string, plan string"
)

EXEMPT = [("Hal", "Holt")]
EXEMPT_SCHEMA = "first_name string, last_name string"


def _t(day, h, m, s=0):
    return dt.datetime(2024, 1, day, h, m, s)


# (day, dow, meal, income, start, finish, repeatable, charge_youth, price, veg, special)
TARIFF_LINES = [
    (2, 2, "breakfast", "breakfast", 6 * 60, 10 * 60, False, False, 12, 10, 0),
    (2, 2, "lunch", "Kitchen", 11 * 60 + 30, 16 * 60, False, True, 30, 24, 15),
    (5, 5, "lunch", "Kitchen", 11 * 60 + 30, 16 * 60, False, True, 30, 24, 15),
    (6, 6, "lunch", "Kitchen", 11 * 60 + 30, 16 * 60, False, True, 30, 24, 15),
    (10, 3, "dinner", "Events", 16 * 60, 22 * 60, True, True, 45, 36, 20),
]
TARIFFS = [
    (PERIOD, i + 1, d, w, r, y, inc, meal, s, f, "ctl-a", "p0", p, v, sp)
    for i, (d, w, meal, inc, s, f, r, y, p, v, sp) in enumerate(TARIFF_LINES)
]
TARIFFS_SCHEMA = (
    "period date, line_no int, day int, dow int, repeatable boolean, charge_youth boolean, income string, "
    "meal string, start_min int, finish_min int, device_name string, event_point_name string, price int, "
    "veg_price int, special_price int"
)

LOG = [
    (1, _t(2, 7, 0), "1", "C1", 1, "SN1", "ctl-a", "p0"),
    (2, _t(2, 7, 5), "1", "C1", 1, "SN1", "ctl-a", "p0"),
    (3, _t(2, 10, 0, 59), "2", "C2", 1, "SN1", "ctl-a", "p0"),
    (4, _t(2, 10, 1), "2", "C2", 1, "SN1", "ctl-a", "p0"),
    (5, _t(2, 8, 0), "3", "C3", 1, "SN1", "ctl-a", "p0"),
    (6, _t(2, 8, 0), "4", "C4", 1, "SN1", "ctl-a", "p0"),
    (7, _t(2, 12, 0), "3", "C3", 1, "SN1", "ctl-a", "p0"),
    (8, _t(2, 12, 0), "4", "C4", 1, "SN1", "ctl-a", "p0"),
    (9, _t(2, 12, 10), "6", "C6", 1, "SN1", "ctl-a", "p0"),
    (10, _t(2, 12, 20), "7", "C7", 1, "SN1", "ctl-a", "p0"),
    (11, _t(2, 12, 30), "8", "C8", 1, "SN1", "ctl-a", "p0"),
    (12, _t(2, 12, 40), "99", "C99", 1, "SN1", "ctl-a", "p0"),
    (13, _t(2, 12, 50), "9", "C9", 1, "SN1", "ctl-a", "p0"),
    (14, _t(5, 15, 0, 30), "5", "C5", 1, "SN1", "ctl-a", "p0"),
    (15, _t(5, 15, 1), "5", "C5", 1, "SN1", "ctl-a", "p0"),
    (16, _t(6, 12, 0), "5", "C5", 1, "SN1", "ctl-a", "p0"),
    (17, _t(10, 18, 0), "1", "C2", 1, "SN1", "ctl-a", "p0"),
    (18, _t(10, 18, 30), "1", None, 1, "SN1", "ctl-a", "p0"),
    (19, _t(10, 19, 0), "1", "C1", 1, None, "ctl-a", "p0"),
    (20, dt.datetime(2024, 2, 1, 0, 0, 0), "1", "C1", 1, "SN1", "ctl-a", "p0"),
    (21, None, "99", "C99", 1, "SN1", "ctl-a", "p0"),
]
LOG_SCHEMA = (
    "id long, time timestamp_ntz, pin string, card_no string, device_id int, device_sn string, "
    "device_name string, event_point_name string"
)


def frames(spark):
    return {
        "readers": spark.createDataFrame(READERS, READERS_SCHEMA),
        "people": spark.createDataFrame(PEOPLE, PEOPLE_SCHEMA),
        "exempt_people": spark.createDataFrame(EXEMPT, EXEMPT_SCHEMA),
        "tariffs": spark.createDataFrame(TARIFFS, TARIFFS_SCHEMA),
        "access_log": spark.createDataFrame(LOG, LOG_SCHEMA),
    }
