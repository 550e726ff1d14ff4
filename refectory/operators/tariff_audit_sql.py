"""Reference SQL (DuckDB dialect) for the tariff checks."""

from refectory.operators.billing_sql import PERIODS_CTE, SHEET_CTES

MEAL_PRICE_HISTORY_SQL = f"""WITH {SHEET_CTES},
per AS (
  SELECT meal, period, min(price) AS min_price, max(price) AS max_price, count(DISTINCT day) AS days
  FROM tariffs GROUP BY meal, period
)
SELECT *, lag(max_price) OVER (PARTITION BY meal ORDER BY period) AS prev_max FROM per"""

OVERLAPPING_TARIFFS_SQL = f"""WITH {SHEET_CTES},
lines AS (
  SELECT DISTINCT period, day, device_name, event_point_name, line_no, meal, start_min, finish_min
  FROM tariffs
)
SELECT a.period, a.day, a.device_name, a.event_point_name, a.line_no AS line_a, b.line_no AS line_b,
  a.meal AS meal_a, b.meal AS meal_b,
  CAST(least(a.finish_min, b.finish_min) - greatest(a.start_min, b.start_min) + 1 AS INTEGER) AS overlap_min
FROM lines AS a JOIN lines AS b
  ON a.period = b.period AND a.day = b.day AND a.device_name = b.device_name
 AND a.event_point_name = b.event_point_name AND a.line_no < b.line_no
WHERE greatest(a.start_min, b.start_min) <= least(a.finish_min, b.finish_min)"""

TARIFF_COVERAGE_GAPS_SQL = f"""WITH {PERIODS_CTE},
{SHEET_CTES},
loaded AS (SELECT period FROM periods WHERE period NOT IN (SELECT period FROM rejects)),
cal AS (SELECT period, CAST(unnest(range(1, day(last_day(period)) + 1)) AS INTEGER) AS day FROM loaded),
pairs AS (SELECT DISTINCT device_name, event_point_name FROM readers)
SELECT c.period, c.day, p.device_name, p.event_point_name
FROM cal AS c, pairs AS p
WHERE NOT EXISTS (SELECT 1 FROM tariffs AS t
                  WHERE t.period = c.period AND t.day = c.day
                    AND t.device_name = p.device_name AND t.event_point_name = p.event_point_name)"""

TARIFF_CHANGES_SQL = f"""WITH {SHEET_CTES},
lines AS (
  SELECT DISTINCT period, line_no, day, dow, meal, start_min, finish_min, price, veg_price, special_price
  FROM tariffs
),
pairs AS (
  SELECT l.*, p.start_min AS prev_start_min, p.finish_min AS prev_finish_min, p.price AS prev_price,
    p.veg_price AS prev_veg_price, p.special_price AS prev_special_price,
    bool_and((p.price, p.veg_price, p.special_price) IS DISTINCT FROM (l.price, l.veg_price, l.special_price))
      OVER (PARTITION BY l.period, l.line_no) AS price_changed,
    bool_and((p.start_min, p.finish_min) IS DISTINCT FROM (l.start_min, l.finish_min))
      OVER (PARTITION BY l.period, l.line_no) AS window_changed,
    row_number() OVER (PARTITION BY l.period, l.line_no ORDER BY p.day DESC, p.line_no DESC) AS rn
  FROM lines AS l JOIN lines AS p
    ON CAST(p.period + INTERVAL 1 MONTH AS DATE) = l.period AND p.dow = l.dow AND p.meal = l.meal
)
SELECT period, line_no, day, dow, meal, start_min, finish_min, price, veg_price, special_price,
  price_changed, window_changed, prev_start_min, prev_finish_min, prev_price, prev_veg_price, prev_special_price
FROM pairs WHERE rn = 1 AND (price_changed OR window_changed)"""
