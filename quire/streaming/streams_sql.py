"""Reference SQL (DuckDB) for the batch twins of the streams."""

from quire.functions.sql_text import CURRENT_CELLS_SQL

STREAM_CELL_STATE_SQL = f"""
SELECT review_id, document_id, column_index, status, content, cell_id, created_at AS updated_at FROM ({CURRENT_CELLS_SQL})
"""

STREAM_QUOTA_BREACHES_SQL = """
WITH req AS (
  SELECT owner_id AS user_id, created_at AS ts, 'upload' AS kind FROM doc_catalog
  UNION ALL SELECT chat_user_id, created_at, 'chat' FROM chat_messages WHERE role = 'user'
  UNION ALL SELECT any_value(chat_user_id), any_value(chat_created_at), 'chat_create' FROM chat_messages GROUP BY chat_id),
lim AS (SELECT * FROM (VALUES ('general', 300, 900), ('chat', 30, 900), ('chat_create', 60, 900), ('upload', 50, 3600))
        AS t(name, cap, secs)),
x AS (SELECT r.user_id, l.name, l.cap, l.secs, to_timestamp(floor(epoch(r.ts) / l.secs) * l.secs) AS ws
      FROM req r JOIN lim l ON l.name = 'general' OR l.name = r.kind)
SELECT user_id, name AS limit_name, ws AS window_start, ws + to_seconds(secs) AS window_end, count(*) AS requests
FROM x GROUP BY user_id, name, cap, secs, ws HAVING count(*) > cap
"""


def _review_fill_sql() -> str:
    from quire.functions.sql_text import sql_trim
    from quire.operators.grid_sql import PENDING_CTES, _answer_columns

    return PENDING_CTES + f""",
rr AS (SELECT DISTINCT * FROM grid_replies WHERE column_index IS NULL),
split AS (SELECT reply_id, review_id, document_id, received_at, string_split(coalesce(reply_text, ''), chr(10)) AS arr FROM rr),
lines AS (SELECT reply_id, review_id, document_id, received_at, {sql_trim("unnest(arr)")} AS line,
                 generate_subscripts(arr, 1) - 1 AS line_no FROM split),
objs AS (SELECT * FROM lines WHERE left(line, 1) = '{{' AND json_valid(line)
         AND json_type(line, '$.column_index') IN ('UBIGINT', 'BIGINT', 'DOUBLE', 'HUGEINT')),
per_reply AS (
  SELECT p.review_id, p.document_id, p.column_index, o.reply_id, o.received_at, arg_max(o.line, o.line_no) AS line
  FROM pending p JOIN objs o ON o.review_id = p.review_id AND o.document_id = p.document_id
   AND CAST(json_extract(o.line, '$.column_index') AS DOUBLE) = p.column_index
  GROUP BY ALL),
first_answer AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY review_id, document_id, column_index
                                              ORDER BY received_at, reply_id) AS rn FROM per_reply) WHERE rn = 1),
touched AS (SELECT DISTINCT p.review_id, p.document_id, p.column_index FROM pending p
            JOIN rr ON rr.review_id = p.review_id AND rr.document_id = p.document_id)
SELECT t.review_id, t.document_id, t.column_index, CASE WHEN a.line IS NULL THEN 'error' ELSE 'done' END AS status,
  CASE WHEN a.line IS NOT NULL THEN summary END AS summary, CASE WHEN a.line IS NOT NULL THEN flag END AS flag,
  CASE WHEN a.line IS NOT NULL THEN reasoning END AS reasoning
FROM touched t LEFT JOIN (SELECT *, {_answer_columns("line")} FROM first_answer) a USING (review_id, document_id, column_index)
"""


STREAM_REVIEW_FILL_SQL = _review_fill_sql()
