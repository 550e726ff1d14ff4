"""Reference SQL (DuckDB dialect) for log staging, export parsing, merging and corrections."""

import re

from refectory.operators.billing_sql import CHAIN, PERIODS_CTE, RATED_CTES, SWIPES_CTE

# The same line grammar as the Spark parser, without possessive quantifiers.
FIELD_RE = r'"(?:[^"]|"")*"|[^",]*'
LINE_RE = "(" + "),(".join([FIELD_RE] * 8) + ")"
TIME_RE = r'"[0-9]{2}-[0-9]{2}-[0-9]{4} ([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]"'


def _text(f: str) -> str:
    return (
        f"CASE WHEN {f} LIKE '\"%' THEN replace(substring({f}, 2, length({f}) - 2), '\"\"', '\"') "
        f"WHEN {f} = '' THEN NULL ELSE {f} END"
    )


_FIELDS = ",\n    ".join(f"regexp_extract(line, '^{LINE_RE}$', {i}) AS f{i}" for i in range(1, 9))

PARSED_CTE = f"""split AS (
  SELECT file_name, line_no, line, regexp_full_match(line, '{LINE_RE}') AS ok,
    {_FIELDS}
  FROM log_export
),
typed AS (
  SELECT *,
    CASE WHEN regexp_full_match(f1, '[+-]?[0-9]+') THEN TRY_CAST(f1 AS BIGINT) END AS id_v,
    CASE WHEN regexp_full_match(f2, '{TIME_RE}')
         THEN try_strptime(substring(f2, 2, 19), '%d-%m-%Y %H:%M:%S') END AS time_v,
    CASE WHEN regexp_full_match(f5, '[+-]?[0-9]+') THEN TRY_CAST(f5 AS INTEGER) END AS dev_v
  FROM split
),
parsed AS (
  SELECT file_name, line_no, id_v AS id, CAST(time_v AS TIMESTAMP) AS time,
    {_text('f3')} AS pin, {_text('f4')} AS card_no,
    dev_v AS device_id, {_text('f6')} AS device_sn, {_text('f7')} AS device_name,
    {_text('f8')} AS event_point_name
  FROM typed
  WHERE line <> '' AND ok AND id_v IS NOT NULL
    AND (f2 = '' OR time_v IS NOT NULL) AND (f5 = '' OR dev_v IS NOT NULL)
)"""

INGEST_LOG_EXPORT_SQL = f"WITH {PARSED_CTE}\nSELECT * FROM parsed"

MERGED_CTE = """latest AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY file_name DESC, line_no DESC) AS rn FROM parsed
  ) WHERE rn = 1
),
merged AS (
  SELECT id, time, pin, card_no, device_id, device_sn, device_name, event_point_name FROM latest
  UNION ALL
  SELECT DISTINCT id, time, pin, card_no, device_id, device_sn, device_name, event_point_name
  FROM access_log WHERE id NOT IN (SELECT id FROM parsed)
)"""

MERGE_LOG_DELIVERY_SQL = f"WITH {PARSED_CTE},\n{MERGED_CTE}\nSELECT * FROM merged"

STAGE_LOG_BY_PERIOD_SQL = """SELECT *, CAST(date_trunc('month', time) AS DATE) AS period FROM access_log"""

NEW_SWIPES_CTE = SWIPES_CTE.replace("swipes AS (", "new_swipes AS (").replace("FROM access_log AS l", "FROM merged AS l")

# The rated and charged rows again, from the swipes of the merged log.
_NEW_RATED = re.sub(r"\b(swipes|matches|rated_all|rated|once_ranked|charges)\b", r"new_\1", RATED_CTES)

LATE_BILLING_CORRECTIONS_SQL = f"""WITH {PARSED_CTE},
{MERGED_CTE},
{CHAIN},
{NEW_SWIPES_CTE},
{_NEW_RATED},
signed AS (
  SELECT period, day, first_name, last_name, account, income, meal, amount, -1 AS n FROM charges
  UNION ALL
  SELECT period, day, first_name, last_name, account, income, meal, amount, 1 AS n FROM new_charges
)
SELECT period, day, first_name, last_name, account, income, meal, amount,
  sum(n) AS charges, sum(n) * amount AS correction
FROM signed GROUP BY period, day, first_name, last_name, account, income, meal, amount HAVING sum(n) <> 0"""
