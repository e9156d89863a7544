"""Reference SQL (DuckDB) for the entitlement operators."""

from quire.functions.sql_text import PROJECT_ACCESS_CTE, sql_trim

PROJECT_ACCESS_SQL = f"""
SELECT project_id, user_id, bool_or(is_owner) AS is_owner FROM ({PROJECT_ACCESS_CTE}) GROUP BY ALL
"""

DOCUMENT_ACCESS_SQL = f"""
WITH pa AS ({PROJECT_ACCESS_CTE})
SELECT document_id, user_id, CASE WHEN min(p) = 0 THEN 'owner' ELSE 'project' END AS via FROM (
  SELECT document_id, owner_id AS user_id, 0 AS p FROM doc_catalog
  UNION ALL
  SELECT d.document_id, pa.user_id, 1 FROM doc_catalog d JOIN pa ON pa.project_id = d.project_id)
GROUP BY ALL
"""

REVIEW_ACCESS_CTE = f"""
SELECT review_id, user_id, CASE min(p) WHEN 0 THEN 'own' WHEN 1 THEN 'project' ELSE 'shared' END AS via FROM (
  SELECT review_id, owner_id AS user_id, 0 AS p FROM reviews
  UNION ALL
  SELECT r.review_id, pa.user_id, 1 FROM reviews r JOIN ({PROJECT_ACCESS_CTE}) pa ON pa.project_id = r.project_id
  UNION ALL
  SELECT s.review_id, p.user_id, 2
  FROM (SELECT review_id, lower(unnest(shared_with)) AS e FROM reviews) s JOIN profiles p ON lower(p.email) = s.e)
GROUP BY ALL
"""

REVIEW_ACCESS_SQL = REVIEW_ACCESS_CTE

CHAT_ACCESS_SQL = f"""
WITH chats AS (SELECT chat_id, any_value(chat_user_id) AS author, max(chat_project_id) AS pid
               FROM chat_messages GROUP BY chat_id),
pa AS (SELECT project_id, user_id, bool_or(is_owner) AS is_owner FROM ({PROJECT_ACCESS_CTE}) GROUP BY ALL)
SELECT chat_id, user_id, bool_or(can_open) AS can_open, bool_or(listed) AS listed FROM (
  SELECT chat_id, author AS user_id, true AS can_open, true AS listed FROM chats
  UNION ALL
  SELECT c.chat_id, pa.user_id, true, pa.is_owner FROM chats c JOIN pa ON pa.project_id = c.pid)
GROUP BY ALL
"""

NORMALISE_SHARES_SQL = f"""
WITH res AS (
  SELECT 'project' AS kind, project_id AS rid, owner_id, shared_with FROM projects
  UNION ALL SELECT 'review', review_id, owner_id, shared_with FROM reviews),
ent AS (SELECT kind, rid, unnest(shared_with) AS e, generate_subscripts(shared_with, 1) AS i FROM res),
cl AS (SELECT kind, rid, lower({sql_trim("e")}) AS e, i FROM ent),
firsts AS (SELECT kind, rid, e, min(i) AS i FROM cl WHERE e <> '' GROUP BY ALL),
lists AS (SELECT kind, rid, list(e ORDER BY i) AS emails FROM firsts GROUP BY ALL),
j AS (
  SELECT res.kind, res.rid, coalesce(lists.emails, []::VARCHAR[]) AS emails, lower(p.email) AS owner_email
  FROM res LEFT JOIN lists USING (kind, rid) LEFT JOIN profiles p ON p.user_id = res.owner_id)
SELECT kind, rid AS resource_id, NOT coalesce(list_contains(emails, owner_email), false) AS accepted,
       CASE WHEN NOT coalesce(list_contains(emails, owner_email), false) THEN emails END AS emails
FROM j
"""

ROSTER_SQL = """
SELECT pr.project_id, 0 AS position, 'owner' AS role, p.email, p.display_name
FROM projects pr LEFT JOIN profiles p ON p.user_id = pr.owner_id
UNION ALL
SELECT s.project_id, s.i AS position, 'member' AS role, lower(s.e) AS email,
       (SELECT arg_min(p.display_name, p.user_id) FROM profiles p WHERE lower(p.email) = lower(s.e)) AS display_name
FROM (SELECT project_id, unnest(shared_with) AS e, generate_subscripts(shared_with, 1) AS i FROM projects) s
"""

ROLL_CREDITS_SQL = """
SELECT user_id,
  CASE WHEN r THEN 0 ELSE credits_used END::INTEGER AS credits_used,
  CASE WHEN r THEN TIMESTAMPTZ '2026-07-01 00:00:00+00' + INTERVAL 30 DAY ELSE credits_reset_at END AS credits_reset_at,
  greatest(999999 - CASE WHEN r THEN 0 ELSE credits_used END, 0)::INTEGER AS remaining,
  coalesce(r, false) AS rolled
FROM (SELECT *, TIMESTAMPTZ '2026-07-01 00:00:00+00' > credits_reset_at AS r FROM profiles)
"""
