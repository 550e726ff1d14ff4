"""Reference SQL (DuckDB dialect) for the billing chain and its reports.

Each constant states, in plain SQL over the input tables registered as views under
their own names, what the matching DataFrame job returns for the default billing
months.  The SQL keeps the textbook forms the DataFrame plans replace: the ``OR``
join of swipes and card holders, ``UNION ALL`` subtotals and a ranked window for the
once-per-meal rule.  Tests compare the jobs with it.
"""

import re

from refectory.functions.text import WHITE_SPACE_CLASS

TRIM_RE = rf"\A{WHITE_SPACE_CLASS}+|{WHITE_SPACE_CLASS}+\z"
CLOCK_RE = r"([01]?[0-9]|2[0-3])[:.]([0-5][0-9])"
WEEKDAYS = "['א''', 'ב''', 'ג''', 'ד''', 'ה''', 'ו''', 'ש''']"

PERIODS_CTE = """periods AS (
  SELECT CAST(p AS DATE) AS period
  FROM range(TIMESTAMP '2024-01-01', TIMESTAMP '2025-07-01', INTERVAL 1 MONTH) AS t(p)
)"""

SWIPES_CTE = """swipes AS (
  SELECT DISTINCT p.period, l.id, l.pin, l.card_no, l.device_name, l.event_point_name,
    CAST(dayofweek(l.time) AS INTEGER) AS dow,
    CAST(day(l.time) AS INTEGER) AS day,
    strftime(l.time, '%H:%M') AS hm,
    CAST(hour(l.time) * 60 + minute(l.time) AS INTEGER) AS minute
  FROM access_log AS l
  JOIN periods AS p
    ON l.time IS NULL OR (l.time >= p.period AND l.time < p.period + INTERVAL 1 MONTH)
  WHERE l.device_sn IS NOT NULL
    AND EXISTS (SELECT 1 FROM readers AS r
                WHERE r.device_name = l.device_name AND r.event_point_name = l.event_point_name)
)"""

SHEET_CTES = f"""sheet_rows AS (
  SELECT period, line_no,
    coalesce(day_raw, '') AS day_raw, coalesce(weekday_raw, '') AS weekday_raw,
    coalesce(repeat_raw, '') AS repeat_raw, coalesce(youth_raw, '') AS youth_raw,
    coalesce(income_raw, '') AS income_raw, coalesce(meal_raw, '') AS meal_raw,
    coalesce(hours_raw, '') AS hours_raw, coalesce(readers_raw, '') AS readers_raw,
    coalesce(price_raw, '') AS price_raw, coalesce(veg_raw, '') AS veg_raw,
    coalesce(special_raw, '') AS special_raw
  FROM tariff_sheet
  WHERE regexp_full_match(coalesce(day_raw, ''), '[+-]?[0-9]+')
    AND TRY_CAST(day_raw AS INTEGER) IS NOT NULL
),
sheet_tokens AS (
  SELECT period, line_no, tok, regexp_replace(tok, '{TRIM_RE}', '', 'g') AS alias
  FROM (SELECT period, line_no, unnest(string_split(readers_raw, ';')) AS tok FROM sheet_rows)
  WHERE tok <> ''
),
rejects AS (
  SELECT period, line_no, 'weekday' AS reason, weekday_raw AS value FROM sheet_rows
  WHERE NOT list_contains({WEEKDAYS}, weekday_raw)
  UNION ALL
  SELECT period, line_no, 'repeat', repeat_raw FROM sheet_rows WHERE repeat_raw NOT IN ('כן', 'לא')
  UNION ALL
  SELECT period, line_no, 'youth', youth_raw FROM sheet_rows WHERE youth_raw NOT IN ('כן', 'לא')
  UNION ALL
  SELECT period, line_no, 'hours', hours_raw FROM sheet_rows
  WHERE len(string_split(hours_raw, '-')) < 2
     OR NOT regexp_full_match(string_split(hours_raw, '-')[1], '{CLOCK_RE}')
     OR NOT regexp_full_match(string_split(hours_raw, '-')[2], '{CLOCK_RE}')
  UNION ALL
  SELECT period, line_no, 'reader', tok FROM sheet_tokens
  WHERE alias NOT IN (SELECT alias FROM readers)
),
reader_targets AS (
  SELECT alias, device_name, event_point_name FROM readers
  UNION ALL
  SELECT r.alias, m.device_name, m.event_point_name
  FROM readers AS r JOIN readers AS m ON r.mirror_alias = m.alias
),
sheet_decoded AS (
  SELECT period, line_no,
    CAST(day_raw AS INTEGER) AS day,
    CAST(list_position({WEEKDAYS}, weekday_raw) - 1 AS INTEGER) AS dow,
    repeat_raw = 'כן' AS repeatable,
    youth_raw = 'כן' AS charge_youth,
    regexp_replace(replace(income_raw, '''', '׳'), '{TRIM_RE}', '', 'g') AS income0,
    regexp_replace(replace(meal_raw, '''', '׳'), '{TRIM_RE}', '', 'g') AS meal,
    replace(string_split(hours_raw, '-')[1], '.', ':') AS h1,
    replace(string_split(hours_raw, '-')[2], '.', ':') AS h2,
    CASE WHEN regexp_full_match(price_raw, '[+-]?[0-9]+') THEN coalesce(TRY_CAST(price_raw AS INTEGER), 0) ELSE 0 END AS price,
    CASE WHEN regexp_full_match(veg_raw, '[+-]?[0-9]+') THEN coalesce(TRY_CAST(veg_raw AS INTEGER), 0) ELSE 0 END AS veg_price,
    CASE WHEN regexp_full_match(special_raw, '[+-]?[0-9]+') THEN coalesce(TRY_CAST(special_raw AS INTEGER), 0) ELSE 0 END AS special_price
  FROM sheet_rows
  WHERE period NOT IN (SELECT period FROM rejects)
),
tariffs AS (
  SELECT d.period, d.line_no, d.day, d.dow, d.repeatable, d.charge_youth,
    CASE WHEN d.income0 = '' THEN d.meal ELSE d.income0 END AS income, d.meal,
    CAST(CAST(split_part(d.h1, ':', 1) AS INTEGER) * 60 + CAST(split_part(d.h1, ':', 2) AS INTEGER) AS INTEGER) AS start_min,
    CAST(CAST(split_part(d.h2, ':', 1) AS INTEGER) * 60 + CAST(split_part(d.h2, ':', 2) AS INTEGER) AS INTEGER) AS finish_min,
    t.device_name, t.event_point_name, d.price, d.veg_price, d.special_price
  FROM sheet_decoded AS d
  JOIN sheet_tokens AS k ON k.period = d.period AND k.line_no = d.line_no
  JOIN reader_targets AS t ON t.alias = k.alias
)"""

RATED_CTES = """matches AS (
  SELECT s.*, p.user_id, p.first_name, p.last_name, p.account, p.plan, p.diet, p.category
  FROM swipes AS s JOIN people AS p ON p.badge = s.pin OR p.card = s.card_no
),
rated_all AS (
  SELECT DISTINCT m.period, m.id, m.pin, m.card_no, m.device_name, m.event_point_name,
    m.dow, m.day, m.hm, m.minute, m.first_name, m.last_name, m.account, m.plan, m.diet,
    m.category, t.meal, t.price, t.veg_price, t.special_price, t.income, t.repeatable,
    t.charge_youth
  FROM matches AS m LEFT JOIN tariffs AS t
    ON t.period = m.period AND t.dow = m.dow AND t.day = m.day
   AND t.device_name = m.device_name AND t.event_point_name = m.event_point_name
   AND m.minute BETWEEN t.start_min AND t.finish_min
  WHERE coalesce(m.first_name, '') || ' ' || coalesce(m.last_name, '') <> ' '
),
rated AS (
  SELECT * FROM rated_all AS r
  WHERE NOT coalesce(r.category = '1' AND NOT r.charge_youth, false)
    AND NOT coalesce(r.category = '2' AND (r.special_price IS NULL OR r.special_price = 0), false)
    AND NOT coalesce(r.plan = '2' AND r.dow = 5 AND r.minute > 900, false)
    AND NOT coalesce(r.plan = '2' AND r.dow = 6, false)
    AND NOT EXISTS (SELECT 1 FROM exempt_people AS e
                    WHERE e.first_name = r.first_name AND e.last_name = r.last_name)
),
once_ranked AS (
  SELECT *, row_number() OVER (
    PARTITION BY period, day, meal, first_name || ' ' || last_name
    ORDER BY minute NULLS LAST, id NULLS LAST, period NULLS LAST, pin NULLS LAST,
      card_no NULLS LAST, device_name NULLS LAST, event_point_name NULLS LAST, dow NULLS LAST,
      day NULLS LAST, hm NULLS LAST, first_name NULLS LAST, last_name NULLS LAST,
      account NULLS LAST, plan NULLS LAST, diet NULLS LAST, category NULLS LAST, meal NULLS LAST,
      price NULLS LAST, veg_price NULLS LAST, special_price NULLS LAST, income NULLS LAST,
      repeatable NULLS LAST, charge_youth NULLS LAST) AS meal_rank
  FROM rated WHERE meal IS NOT NULL AND NOT repeatable
),
charges AS (
  SELECT *, CAST(CASE WHEN diet = '1' THEN veg_price WHEN category = '2' THEN special_price
                      ELSE price END AS INTEGER) AS amount
  FROM (
    SELECT * FROM rated WHERE meal IS NOT NULL AND repeatable
    UNION ALL
    SELECT * EXCLUDE (meal_rank) FROM once_ranked WHERE meal_rank = 1
  )
)"""

CHAIN = ",\n".join([PERIODS_CTE, SWIPES_CTE, SHEET_CTES, RATED_CTES])

EXTRACT_SWIPES_SQL = f"WITH {PERIODS_CTE},\n{SWIPES_CTE}\nSELECT * FROM swipes"

TARIFF_REJECTS_SQL = f"WITH {SHEET_CTES}\nSELECT * FROM rejects"

LOAD_TARIFF_SHEETS_SQL = f"WITH {SHEET_CTES}\nSELECT * FROM tariffs"

RATE_SWIPES_SQL = f"WITH {CHAIN}\nSELECT * FROM rated"

BILLABLE_CHARGES_SQL = f"WITH {CHAIN}\nSELECT * FROM charges"

RESOLVE_PEOPLE_SQL = f"""WITH {PERIODS_CTE},
{SWIPES_CTE}
SELECT s.period, s.id, s.pin, s.card_no, p.user_id, p.first_name, p.last_name, p.account
FROM swipes AS s LEFT JOIN people AS p ON p.badge = s.pin OR p.card = s.card_no"""

MATCH_TARIFFS_SQL = f"""WITH {PERIODS_CTE},
{SWIPES_CTE},
{SHEET_CTES}
SELECT s.period, s.id, t.line_no, t.meal, t.income, t.price, t.start_min, t.finish_min
FROM swipes AS s LEFT JOIN tariffs AS t
  ON t.period = s.period AND t.dow = s.dow AND t.day = s.day
 AND t.device_name = s.device_name AND t.event_point_name = s.event_point_name
 AND s.minute BETWEEN t.start_min AND t.finish_min"""

BILLING_STATEMENT_SQL = f"""WITH {CHAIN},
labels AS (SELECT device_name, event_point_name, min(label) AS label FROM readers GROUP BY ALL)
SELECT c.period, c.first_name, c.last_name, '' AS phone, c.account, c.income, c.meal, '' AS note,
  c.amount, make_date(year(c.period), month(c.period), c.day) AS date,
  CASE WHEN c.diet = '1' THEN 'כן' ELSE '' END AS vegetarian,
  c.pin || ',' || c.card_no AS credential, l.label AS reader, c.hm
FROM charges AS c LEFT JOIN labels AS l
  ON l.device_name = c.device_name AND l.event_point_name = c.event_point_name
ORDER BY c.period, c.account NULLS LAST, c.last_name NULLS LAST, c.first_name NULLS LAST, date"""

MEAL_TOTALS_SQL = f"""WITH {CHAIN},
valued AS (
  SELECT period, meal, day, CASE WHEN diet = '1' THEN veg_price ELSE price END AS v FROM charges
)
SELECT period, meal, day, count, sum FROM (
  SELECT period, meal, CAST(day AS VARCHAR) AS day, count(*) AS count, CAST(sum(v) AS BIGINT) AS sum, 0 AS t
  FROM valued GROUP BY period, meal, day
  UNION ALL
  SELECT period, meal, '== Total ==', count(*), CAST(sum(v) AS BIGINT), 1 FROM valued GROUP BY period, meal
)
ORDER BY period, meal NULLS LAST, t, day"""

ACCOUNT_TOTALS_SQL = f"""WITH {CHAIN}
SELECT period, marker, income, account, amount FROM (
  SELECT period, '' AS marker, income, account, CAST(sum(amount) AS BIGINT) AS amount, 0 AS t
  FROM charges GROUP BY period, income, account
  UNION ALL
  SELECT period, 'סה"כ', income, '', CAST(sum(amount) AS BIGINT), 1 FROM charges GROUP BY period, income
)
ORDER BY period, income NULLS LAST, t, account"""

READER_USAGE_SQL = f"""WITH {PERIODS_CTE},
rows AS (
  SELECT p.period, l.device_name, l.event_point_name
  FROM access_log AS l
  JOIN periods AS p
    ON l.time IS NULL OR (l.time >= p.period AND l.time < p.period + INTERVAL 1 MONTH)
  WHERE l.device_name IN (SELECT device_name FROM readers)
    AND l.event_point_name IN (SELECT event_point_name FROM readers)
),
labels AS (SELECT device_name, event_point_name, min(label) AS label FROM readers GROUP BY ALL),
labelled AS (
  SELECT r.period, r.device_name, r.event_point_name,
    coalesce(l.label, CASE WHEN r.device_name <> 'Atrium Gate'
                           THEN r.device_name || '--' || r.event_point_name END) AS label
  FROM rows AS r LEFT JOIN labels AS l
    ON l.device_name = r.device_name AND l.event_point_name = r.event_point_name
)
SELECT period, count(label) AS count, label, device_name, event_point_name
FROM labelled GROUP BY period, label, device_name, event_point_name"""

UNKNOWN_CARDS_SQL = f"""WITH {PERIODS_CTE},
{SWIPES_CTE}
SELECT s.period, s.day, s.hm, s.card_no, s.device_name, s.event_point_name
FROM swipes AS s LEFT JOIN people AS p ON p.badge = s.pin OR p.card = s.card_no
WHERE coalesce(p.first_name, '') || ' ' || coalesce(p.last_name, '') = ' '"""

ROSTER_SQL = """SELECT first_name, last_name, account,
  CASE WHEN diet = '1' THEN 'כן' ELSE '' END AS vegetarian,
  CASE WHEN plan = '2' THEN 'כן' ELSE '' END AS standing_order,
  card
FROM people"""

GROUP_ROSTER_SQL = """SELECT first_name, last_name FROM people
WHERE user_id IN (SELECT user_id FROM group_members WHERE group_id = 39)"""

ACCOUNT_COST_CENTRES_SQL = """WITH accounts AS (SELECT DISTINCT account FROM people WHERE account IS NOT NULL)
SELECT a.account,
  (SELECT k.lookup_value FROM account_lookup AS k
   WHERE lower(k.lookup_key) = lower(a.account) ORDER BY k.row_no LIMIT 1) AS cost_centre
FROM accounts AS a"""

READER_LABEL_GAPS_SQL = f"""WITH {CHAIN},
labels AS (SELECT device_name, event_point_name, min(label) AS label FROM readers GROUP BY ALL)
SELECT c.period, c.device_name, c.event_point_name, count(*) AS lines, CAST(sum(c.amount) AS BIGINT) AS amount
FROM charges AS c JOIN labels AS l
  ON l.device_name = c.device_name AND l.event_point_name = c.event_point_name
WHERE l.label IS NULL
GROUP BY c.period, c.device_name, c.event_point_name"""

COST_CENTRE_TOTALS_SQL = f"""WITH {CHAIN},
first_rows AS (
  SELECT lower(lookup_key) AS key, arg_min(ROW(lookup_value), row_no) AS found
  FROM account_lookup WHERE lookup_key IS NOT NULL GROUP BY ALL
)
SELECT c.period, f.found[1] AS cost_centre, c.income, count(*) AS charges, sum(c.amount) AS amount
FROM charges AS c LEFT JOIN first_rows AS f ON f.key = lower(c.account) GROUP BY ALL"""

# The rated and charged rows again, with card holders instead of names as identities.
_BY_HOLDER = (
    re.sub(r"\b(matches|rated_all|rated|once_ranked|charges)\b", r"holder_\1", RATED_CTES)
    .replace("SELECT DISTINCT m.period", "SELECT DISTINCT m.user_id, m.period")
    .replace("PARTITION BY period, day, meal, first_name || ' ' || last_name", "PARTITION BY period, day, meal, user_id")
)

BILLING_IDENTITY_IMPACT_SQL = f"""WITH {CHAIN},
{_BY_HOLDER},
by_name AS (SELECT period, account, count(*) AS n, sum(amount) AS due FROM charges GROUP BY ALL),
by_holder AS (SELECT period, account, count(*) AS n, sum(amount) AS due FROM holder_charges GROUP BY ALL)
SELECT coalesce(a.period, h.period) AS period, coalesce(a.account, h.account) AS account,
  coalesce(a.n, 0) AS charges, coalesce(a.due, 0) AS amount,
  coalesce(h.n, 0) AS holder_charges, coalesce(h.due, 0) AS holder_amount,
  coalesce(h.due, 0) - coalesce(a.due, 0) AS extra_amount
FROM by_name AS a FULL JOIN by_holder AS h
  ON a.period = h.period AND a.account IS NOT DISTINCT FROM h.account"""
