"""Reference SQL (DuckDB dialect) for the raw-log monitoring queries."""

LOG_QUALITY_SQL = """WITH x AS (
  SELECT l.*,
    CASE WHEN l.time >= TIMESTAMP '2024-01-01' AND l.time < TIMESTAMP '2025-07-01'
         THEN CAST(date_trunc('month', l.time) AS DATE) END AS period,
    EXISTS (SELECT 1 FROM readers AS r
            WHERE r.device_name = l.device_name AND r.event_point_name = l.event_point_name) AS dining,
    l.device_name IN (SELECT device_name FROM readers)
      AND l.event_point_name IN (SELECT event_point_name FROM readers) AS both_known
  FROM access_log AS l
)
SELECT period, count(*) AS rows, count(DISTINCT id) AS ids,
  count(*) FILTER (WHERE device_sn IS NULL) AS no_serial,
  count(*) FILTER (WHERE coalesce(pin, '') = '' AND coalesce(card_no, '') = '') AS no_credential,
  count(*) FILTER (WHERE dining) AS dining,
  count(*) FILTER (WHERE both_known AND NOT dining) AS cross_pairs
FROM x GROUP BY period"""

DUPLICATE_LOG_IDS_SQL = """SELECT id, count(*) AS copies,
  count(DISTINCT struct_pack(id := id, time := time, pin := pin, card_no := card_no, device_id := device_id,
                             device_sn := device_sn, device_name := device_name,
                             event_point_name := event_point_name)) = 1 AS identical
FROM access_log GROUP BY id HAVING count(*) >= 2"""

FOREIGN_READER_PAIRS_SQL = """SELECT device_name, event_point_name, count(*) AS rows,
  min(time) AS first_time, max(time) AS last_time
FROM access_log AS l
WHERE device_name IN (SELECT device_name FROM readers)
  AND NOT EXISTS (SELECT 1 FROM readers AS r
                  WHERE r.device_name = l.device_name AND r.event_point_name = l.event_point_name)
GROUP BY device_name, event_point_name"""

LATE_LOG_ROWS_SQL = """WITH ev AS (SELECT DISTINCT id, time FROM access_log WHERE time IS NOT NULL),
w AS (
  SELECT id, time, max(time) OVER (ORDER BY id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS mb
  FROM ev
)
SELECT id, time, (epoch_us(mb) - epoch_us(time)) / 3600000000.0 AS lag_hours,
  CAST(date_trunc('month', time) AS DATE) AS period
FROM w WHERE epoch_us(mb) - epoch_us(time) > 86400000000"""

READER_OUTAGE_GAPS_SQL = """WITH t AS (
  SELECT DISTINCT device_name, time FROM access_log
  WHERE time >= TIMESTAMP '2024-01-01' AND time < TIMESTAMP '2025-07-01'
),
w AS (
  SELECT device_name, lag(time) OVER (PARTITION BY device_name ORDER BY time) AS gap_start, time AS gap_end
  FROM t
)
SELECT device_name, gap_start, gap_end, (epoch_us(gap_end) - epoch_us(gap_start)) / 3600000000.0 AS hours
FROM w WHERE epoch_us(gap_end) - epoch_us(gap_start) > 21600000000"""

PASSBACK_ALERTS_SQL = """WITH ev AS (
  SELECT DISTINCT id, time, card_no, device_name, event_point_name FROM access_log
  WHERE time IS NOT NULL AND card_no IS NOT NULL AND card_no <> ''
),
w AS (
  SELECT *, lag(id) OVER o AS prev_id, lag(time) OVER o AS prev_time,
    lag(device_name) OVER o AS prev_device_name, lag(event_point_name) OVER o AS prev_event_point_name
  FROM ev WINDOW o AS (PARTITION BY card_no ORDER BY time, id)
)
SELECT card_no, id, prev_id, CAST(epoch(time) - epoch(prev_time) AS BIGINT) AS seconds,
  device_name, event_point_name, prev_device_name, prev_event_point_name
FROM w
WHERE prev_id IS NOT NULL
  AND (device_name IS DISTINCT FROM prev_device_name OR event_point_name IS DISTINCT FROM prev_event_point_name)
  AND epoch(time) - epoch(prev_time) <= 60"""

SWIPE_SESSIONS_SQL = """WITH ev AS (
  SELECT DISTINCT id, time, pin, device_name, event_point_name FROM access_log
  WHERE time IS NOT NULL AND pin IS NOT NULL AND pin <> ''
),
g AS (
  SELECT *, CASE WHEN lag(time) OVER o IS NULL OR epoch(time) - epoch(lag(time) OVER o) > 1800
                 THEN 1 ELSE 0 END AS st
  FROM ev WINDOW o AS (PARTITION BY pin ORDER BY time, id)
),
s AS (SELECT *, sum(st) OVER (PARTITION BY pin ORDER BY time, id ROWS UNBOUNDED PRECEDING) AS sid FROM g)
SELECT pin, min(time) AS session_start, max(time) AS session_end, count(*) AS events,
  count(DISTINCT struct_pack(d := device_name, e := event_point_name)) AS doors
FROM s GROUP BY pin, sid"""
