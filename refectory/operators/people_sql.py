"""Reference SQL (DuckDB dialect) for the card-holder checks."""

from refectory.functions.text import WHITE_SPACE_CLASS

PADDED_RE = rf"\A{WHITE_SPACE_CLASS}|{WHITE_SPACE_CLASS}\z"
SPACE_ONLY_RE = rf"{WHITE_SPACE_CLASS}*"

PEOPLE_QUALITY_SQL = f"""SELECT user_id, 'blank_name' AS problem FROM people
WHERE coalesce(first_name, '') || ' ' || coalesce(last_name, '') = ' '
UNION ALL
SELECT user_id, 'half_name' FROM people WHERE (first_name IS NULL) <> (last_name IS NULL)
UNION ALL
SELECT user_id, 'no_credential' FROM people WHERE coalesce(badge, '') = '' AND coalesce(card, '') = ''
UNION ALL
SELECT user_id, 'shared_badge' FROM people AS p
WHERE coalesce(badge, '') <> '' AND (SELECT count(*) FROM people AS q WHERE q.badge = p.badge) > 1
UNION ALL
SELECT user_id, 'shared_card' FROM people AS p
WHERE coalesce(card, '') <> '' AND (SELECT count(*) FROM people AS q WHERE q.card = p.card) > 1
UNION ALL
SELECT user_id, 'no_account' FROM people
WHERE account IS NULL OR regexp_full_match(account, '{SPACE_ONLY_RE}')
UNION ALL
SELECT user_id, 'bad_code' FROM people
WHERE NOT ((diet IS NULL OR diet IN ('0', '1')) AND (category IS NULL OR category IN ('0', '1', '2'))
           AND (plan IS NULL OR plan IN ('1', '2')))
UNION ALL
SELECT user_id, 'padded' FROM people
WHERE coalesce(regexp_matches(first_name, '{PADDED_RE}'), false)
   OR coalesce(regexp_matches(last_name, '{PADDED_RE}'), false)
   OR coalesce(regexp_matches(account, '{PADDED_RE}'), false)"""

NAMESAKE_GROUPS_SQL = """SELECT first_name || ' ' || last_name AS identity, count(*) AS people,
  list_sort(list(user_id)) AS user_ids
FROM people GROUP BY first_name || ' ' || last_name HAVING count(*) >= 2"""

UNKNOWN_CARD_OWNER_GUESS_SQL = """WITH single AS (
  SELECT badge, min(user_id) AS user_id FROM people WHERE badge IS NOT NULL
  GROUP BY badge HAVING count(*) = 1
),
rows AS (
  SELECT l.id, l.card_no, s.user_id FROM access_log AS l JOIN single AS s ON s.badge = l.pin
  WHERE l.card_no IS NOT NULL AND l.card_no <> '' AND l.pin <> ''
    AND l.card_no NOT IN (SELECT card FROM people WHERE card IS NOT NULL)
),
t AS (SELECT card_no, user_id, count(DISTINCT id) AS together FROM rows GROUP BY card_no, user_id)
SELECT card_no, user_id, together FROM (
  SELECT *, row_number() OVER (PARTITION BY card_no ORDER BY together DESC, user_id) AS rn FROM t
) WHERE rn = 1"""

CREDENTIAL_CLUSTERS_SQL = """WITH RECURSIVE edges AS (
  SELECT a.user_id AS src, b.user_id AS dst FROM people AS a JOIN people AS b
    ON a.badge = b.badge AND a.badge <> '' AND a.user_id <> b.user_id
  UNION
  SELECT a.user_id, b.user_id FROM people AS a JOIN people AS b
    ON a.card = b.card AND a.card <> '' AND a.user_id <> b.user_id
  UNION
  SELECT a.user_id, b.user_id
  FROM (SELECT DISTINCT pin, card_no FROM access_log WHERE pin <> '' AND card_no <> '') AS l
  JOIN people AS a ON a.badge = l.pin JOIN people AS b ON b.card = l.card_no
  WHERE a.user_id <> b.user_id
),
und AS (SELECT src, dst FROM edges UNION SELECT dst, src FROM edges),
walk(node, root) AS (
  SELECT DISTINCT src, src FROM und
  UNION
  SELECT u.dst, w.root FROM walk AS w JOIN und AS u ON u.src = w.node
),
comp AS (SELECT node, min(root) AS cluster_id FROM walk GROUP BY node)
SELECT node AS user_id, cluster_id, count(*) OVER (PARTITION BY cluster_id) AS size FROM comp"""
