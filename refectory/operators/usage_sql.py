"""Reference SQL (DuckDB dialect) for reader traffic and diner movement."""

from refectory.operators.billing_sql import PERIODS_CTE, SWIPES_CTE

SWIPES_ONLY = f"{PERIODS_CTE},\n{SWIPES_CTE}"
RESOLVED_CTE = """resolved AS (
  SELECT s.*, p.user_id, p.first_name, p.last_name, p.account
  FROM swipes AS s JOIN people AS p ON p.badge = s.pin OR p.card = s.card_no
)"""

FIRST_LAST_SWIPE_SQL = f"""WITH {SWIPES_ONLY},
{RESOLVED_CTE}
SELECT period, day, user_id, min(hm) AS first_hm, max(hm) AS last_hm, count(*) AS swipes,
  count(DISTINCT struct_pack(d := device_name, e := event_point_name)) AS readers
FROM resolved WHERE hm IS NOT NULL GROUP BY period, day, user_id"""

GROUP_DINING_SQL = f"""WITH {SWIPES_ONLY},
{RESOLVED_CTE},
membership AS (SELECT DISTINCT group_id, user_id FROM group_members WHERE user_id IS NOT NULL)
SELECT m.group_id, r.period, count(DISTINCT r.user_id) AS diners, count(*) AS swipes
FROM resolved AS r JOIN membership AS m ON m.user_id = r.user_id
GROUP BY m.group_id, r.period"""

READER_HOURLY_LOAD_SQL = f"""WITH {SWIPES_ONLY}
SELECT period, device_name, event_point_name, CAST(minute // 60 AS INTEGER) AS hour, count(*) AS swipes
FROM swipes WHERE minute IS NOT NULL GROUP BY ALL"""

PEAK_QUARTER_HOUR_SQL = f"""WITH {SWIPES_ONLY},
q AS (
  SELECT period, day, device_name, event_point_name, minute // 15 AS quarter, count(*) AS swipes
  FROM swipes WHERE minute IS NOT NULL GROUP BY ALL
),
r AS (
  SELECT *, row_number() OVER (PARTITION BY period, day, device_name, event_point_name
                               ORDER BY swipes DESC, quarter) AS rn
  FROM q
)
SELECT period, day, device_name, event_point_name,
  lpad(CAST(quarter * 15 // 60 AS VARCHAR), 2, '0') || ':' || lpad(CAST(quarter * 15 % 60 AS VARCHAR), 2, '0')
    AS window_start,
  swipes
FROM r WHERE rn = 1"""

CREDENTIAL_CONFLICTS_SQL = f"""WITH {SWIPES_ONLY}
SELECT s.period, s.id, s.pin, s.card_no, a.user_id AS badge_user_id, b.user_id AS card_user_id
FROM swipes AS s JOIN people AS a ON a.badge = s.pin JOIN people AS b ON b.card = s.card_no
WHERE a.user_id <> b.user_id"""
