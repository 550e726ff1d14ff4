"""Reference SQL (DuckDB dialect) for the analytics over billable charges.

Built on the billing chain of ``billing_sql``; see that module for conventions.
"""

from refectory.operators.billing_sql import CHAIN

IDENT = "first_name || ' ' || last_name"
BILLED_CTE = "billed AS (SELECT period FROM periods WHERE period NOT IN (SELECT period FROM rejects))"

DAILY_ATTENDANCE_CTE = f"""attendance AS (
  SELECT period, day, meal, count(*) AS rows, count(DISTINCT {IDENT}) AS diners,
    count(*) FILTER (WHERE diet = '1') AS vegetarian,
    count(*) FILTER (WHERE category = '1') AS youth
  FROM charges GROUP BY period, day, meal
)"""

DAILY_ATTENDANCE_SQL = f"WITH {CHAIN},\n{DAILY_ATTENDANCE_CTE}\nSELECT * FROM attendance"

PERSON_PERIOD_MEALS_SQL = f"""WITH {CHAIN}
SELECT period, {IDENT} AS identity, count(*) AS meals, CAST(sum(amount) AS BIGINT) AS amount,
  count(DISTINCT day) AS days, min(day) AS first_day, max(day) AS last_day
FROM charges GROUP BY period, {IDENT}"""

TOP_DINERS_SQL = f"""WITH {CHAIN},
meals AS (
  SELECT period, {IDENT} AS identity, count(*) AS meals FROM charges
  WHERE {IDENT} IS NOT NULL GROUP BY period, {IDENT}
)
SELECT * FROM (
  SELECT period, identity, meals,
    CAST(rank() OVER (PARTITION BY period ORDER BY meals DESC) AS INTEGER) AS rank
  FROM meals
) WHERE rank <= 10"""

VEGETARIAN_SHARE_SQL = f"""WITH {CHAIN}
SELECT period, meal, count(*) AS rows, count(*) FILTER (WHERE diet = '1') AS veg_rows,
  CAST(count(*) FILTER (WHERE diet = '1') AS DOUBLE) / count(*) AS share
FROM charges GROUP BY period, meal"""

WEEKDAY_MEAL_PROFILE_SQL = f"""WITH {CHAIN},
{DAILY_ATTENDANCE_CTE}
SELECT CAST(dayofweek(make_date(year(period), month(period), day)) AS INTEGER) AS dow, meal,
  count(*) AS days, avg(rows) AS avg_rows, max(rows) AS max_rows
FROM attendance GROUP BY ALL"""

ACCOUNT_AMOUNTS_CTE = """amounts AS (
  SELECT account, period, CAST(sum(amount) AS BIGINT) AS amount FROM charges GROUP BY account, period
)"""

ACCOUNT_RUNNING_TOTALS_SQL = f"""WITH {CHAIN},
{ACCOUNT_AMOUNTS_CTE}
SELECT account, period, amount,
  CAST(sum(amount) OVER (PARTITION BY account ORDER BY period ROWS UNBOUNDED PRECEDING) AS BIGINT) AS running_amount
FROM amounts"""

ACCOUNT_CHANGE_VS_PREVIOUS_SQL = f"""WITH {CHAIN},
{ACCOUNT_AMOUNTS_CTE}
SELECT a.account, a.period, a.amount, coalesce(p.amount, 0) AS prev_amount,
  a.amount - coalesce(p.amount, 0) AS change
FROM amounts AS a LEFT JOIN amounts AS p
  ON p.account IS NOT DISTINCT FROM a.account AND p.period = a.period - INTERVAL 1 MONTH"""

ACCOUNT_YEAR_TOTALS_SQL = f"""WITH {CHAIN},
y AS (SELECT CAST(year(period) AS INTEGER) AS year, account, income, amount FROM charges)
SELECT year, account, income, 0 AS level, CAST(sum(amount) AS BIGINT) AS amount FROM y GROUP BY year, account, income
UNION ALL
SELECT year, account, NULL, 1, CAST(sum(amount) AS BIGINT) FROM y GROUP BY year, account
UNION ALL
SELECT year, NULL, NULL, 2, CAST(sum(amount) AS BIGINT) FROM y GROUP BY year"""


def _pivot_columns() -> str:
    cols = []
    for i in range(18):
        y, m = 2024 + i // 12, i % 12 + 1
        cols.append(
            f"CAST(sum(amount) FILTER (WHERE period = DATE '{y}-{m:02d}-01') AS BIGINT) AS p{y}_{m:02d}"
        )
    return ",\n  ".join(cols)


INCOME_PERIOD_PIVOT_SQL = f"""WITH {CHAIN}
SELECT income,
  {_pivot_columns()},
  CAST(sum(amount) AS BIGINT) AS total
FROM charges GROUP BY income"""

DINER_RETENTION_SQL = f"""WITH {CHAIN},
{BILLED_CTE},
diners AS (SELECT DISTINCT period, {IDENT} AS identity FROM charges WHERE {IDENT} IS NOT NULL)
SELECT b.period,
  (SELECT count(*) FROM diners AS d WHERE d.period = b.period) AS diners,
  (SELECT count(*) FROM diners AS d JOIN diners AS n
     ON n.identity = d.identity AND n.period = d.period + INTERVAL 1 MONTH
   WHERE d.period = b.period) AS returning,
  (SELECT count(*) FROM diners AS n
   WHERE n.period = b.period + INTERVAL 1 MONTH
     AND n.identity NOT IN (SELECT identity FROM diners AS d WHERE d.period = b.period)) AS new_next
FROM billed AS b WHERE b.period < (SELECT max(period) FROM billed)"""

IDLE_ACCOUNTS_SQL = f"""WITH {CHAIN},
{BILLED_CTE},
holders AS (
  SELECT account, count(*) AS holders FROM people
  WHERE account IS NOT NULL AND account <> '' GROUP BY account
)
SELECT b.period, h.account, h.holders FROM billed AS b, holders AS h
WHERE NOT EXISTS (SELECT 1 FROM charges AS c WHERE c.period = b.period AND c.account = h.account)"""

STATEMENT_RECONCILIATION_SQL = f"""WITH {CHAIN},
{BILLED_CTE},
per AS (
  SELECT period, CAST(sum(amount) AS BIGINT) AS total,
    CAST(sum(CASE WHEN diet = '1' THEN veg_price ELSE price END) AS BIGINT) AS meal_total
  FROM charges GROUP BY period
)
SELECT b.period, coalesce(p.total, 0) AS statement_total, coalesce(p.total, 0) AS account_total,
  coalesce(p.meal_total, 0) AS meal_total, coalesce(p.meal_total, 0) - coalesce(p.total, 0) AS special_gap
FROM billed AS b LEFT JOIN per AS p ON p.period = b.period"""

REPEAT_SWIPES_SQL = f"""WITH {CHAIN}
SELECT period, id, first_name, last_name, day, meal, hm FROM once_ranked WHERE meal_rank > 1"""

UNPRICED_SWIPES_SQL = f"""WITH {CHAIN}
SELECT period, id, first_name, last_name, account, device_name, event_point_name, dow, day, hm
FROM rated WHERE meal IS NULL"""

EXEMPTION_AUDIT_SQL = f"""WITH {CHAIN},
rules AS (
  SELECT * FROM (VALUES ('youth'), ('special_rate'), ('standing_order_friday'),
                        ('standing_order_saturday'), ('named')) AS t(rule)
),
flags AS (
  SELECT period, 'youth' AS rule FROM rated_all WHERE category = '1' AND NOT charge_youth
  UNION ALL
  SELECT period, 'special_rate' FROM rated_all
  WHERE category = '2' AND (special_price IS NULL OR special_price = 0)
  UNION ALL
  SELECT period, 'standing_order_friday' FROM rated_all WHERE plan = '2' AND dow = 5 AND minute > 900
  UNION ALL
  SELECT period, 'standing_order_saturday' FROM rated_all WHERE plan = '2' AND dow = 6
  UNION ALL
  SELECT period, 'named' FROM rated_all AS r
  WHERE EXISTS (SELECT 1 FROM exempt_people AS e
                WHERE e.first_name = r.first_name AND e.last_name = r.last_name)
)
SELECT p.period, r.rule,
  (SELECT count(*) FROM flags AS f WHERE f.period = p.period AND f.rule = r.rule) AS dropped
FROM periods AS p, rules AS r"""
