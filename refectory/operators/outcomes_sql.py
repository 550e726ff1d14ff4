"""Reference SQL (DuckDB dialect) for swipe outcomes, missed windows and repaired times."""

import re

from refectory.operators.billing_sql import CHAIN, RATED_CTES, SWIPES_CTE

SWIPE_OUTCOMES_SQL = f"""WITH {CHAIN},
dining AS (
  SELECT DISTINCT id, time, device_sn, CAST(date_trunc('month', time) AS DATE) AS month FROM access_log AS l
  WHERE EXISTS (SELECT 1 FROM readers AS r WHERE r.device_name = l.device_name AND r.event_point_name = l.event_point_name)
),
dated AS (SELECT *, CASE WHEN month IN (SELECT period FROM periods) THEN month END AS period FROM dining),
known AS (SELECT id, bool_or(coalesce(first_name, '') || coalesce(last_name, '') <> '') AS named FROM matches GROUP BY id),
fits AS (
  SELECT DISTINCT s.id FROM swipes AS s JOIN tariffs AS t
    ON t.period = s.period AND t.dow = s.dow AND t.day = s.day AND t.device_name = s.device_name
   AND t.event_point_name = s.event_point_name AND s.minute BETWEEN t.start_min AND t.finish_min
),
sums AS (SELECT id, count(*) AS charges, sum(amount) AS amount FROM charges GROUP BY id)
SELECT d.id, d.period,
  CASE WHEN d.device_sn IS NULL THEN 'offline' WHEN d.period IS NULL THEN 'bad_time'
    WHEN k.id IS NULL THEN 'unknown_card' WHEN NOT k.named THEN 'no_name'
    WHEN d.period NOT IN (SELECT period FROM tariffs) THEN 'no_sheet'
    WHEN d.id NOT IN (SELECT id FROM fits) THEN 'no_tariff'
    WHEN d.id NOT IN (SELECT id FROM rated WHERE meal IS NOT NULL) THEN 'exempt'
    WHEN c.id IS NULL THEN 'repeat' ELSE 'charged' END AS outcome,
  coalesce(c.charges, 0) AS charges, coalesce(c.amount, 0) AS amount
FROM dated AS d LEFT JOIN known AS k ON k.id = d.id LEFT JOIN sums AS c ON c.id = d.id"""

MISSED_MEAL_WINDOWS_SQL = f"""WITH {CHAIN},
missed AS (SELECT row_number() OVER () AS n, * EXCLUDE (meal) FROM rated WHERE meal IS NULL AND minute IS NOT NULL),
distances AS (
  SELECT m.n, m.period, m.day, m.first_name || ' ' || m.last_name AS diner, t.meal, t.line_no,
    CASE WHEN m.minute < t.start_min THEN 'early' ELSE 'late' END AS side,
    CASE WHEN m.minute < t.start_min THEN t.start_min - m.minute ELSE m.minute - t.finish_min END AS minutes
  FROM missed AS m JOIN tariffs AS t
    ON t.period = m.period AND t.day = m.day AND t.dow = m.dow AND t.device_name = m.device_name
   AND t.event_point_name = m.event_point_name AND t.start_min <= t.finish_min
),
nearest AS (SELECT * FROM distances QUALIFY row_number() OVER (PARTITION BY n ORDER BY minutes, side DESC, line_no) = 1)
SELECT period, meal, side, minutes, count(*) AS swipes,
  count(*) FILTER (WHERE NOT EXISTS (
    SELECT 1 FROM charges AS c WHERE c.period = nearest.period AND c.day = nearest.day AND c.meal = nearest.meal
      AND (c.first_name || ' ' || c.last_name) IS NOT DISTINCT FROM diner)) AS uncharged
FROM nearest GROUP BY period, meal, side, minutes"""

# The chain again, over the log with repaired times.
_REPAIRED = re.sub(r"\b(swipes|matches|rated_all|rated|once_ranked|charges)\b", r"new_\1", f"{SWIPES_CTE},\n{RATED_CTES}")

RECOVER_UNTIMED_SWIPES_SQL = f"""WITH {CHAIN},
events AS (
  SELECT DISTINCT *, CASE WHEN time >= TIMESTAMP '2024-01-01' AND time < TIMESTAMP '2025-07-01' THEN time END AS own FROM access_log
),
around AS (
  SELECT *, last_value(own IGNORE NULLS) OVER (ORDER BY id ROWS UNBOUNDED PRECEDING) AS before,
    last_value(own IGNORE NULLS) OVER (ORDER BY id DESC ROWS UNBOUNDED PRECEDING) AS after
  FROM events
),
repaired AS (SELECT * REPLACE (coalesce(own, greatest(before, after)) AS time) FROM around),
{_REPAIRED.replace("FROM access_log AS l", "FROM repaired AS l")},
signed AS (
  SELECT period, day, first_name, last_name, account, income, meal, amount, -1 AS n FROM charges
  UNION ALL
  SELECT period, day, first_name, last_name, account, income, meal, amount, 1 AS n FROM new_charges
)
SELECT period, day, first_name, last_name, account, income, meal, amount,
  sum(n) AS charges, sum(n) * amount AS correction
FROM signed GROUP BY period, day, first_name, last_name, account, income, meal, amount HAVING sum(n) <> 0"""
