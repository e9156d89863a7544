"""Reference SQL (DuckDB) for the review-grid operators, used by the tests as an
independent statement of what each operator returns."""

from quire.functions.sql_text import CURRENT_CELLS_SQL, PROJECT_ACCESS_CTE, sql_trim
from quire.operators.access_sql import REVIEW_ACCESS_CTE

_LINE = sql_trim("line")

PENDING_CTES = f"""
WITH cur AS ({CURRENT_CELLS_SQL}),
cols AS (SELECT review_id, c.index AS column_index, c.format AS format
         FROM (SELECT review_id, unnest(columns_config) AS c FROM reviews)),
pa AS ({PROJECT_ACCESS_CTE}),
cell_docs AS (SELECT DISTINCT c.review_id, c.document_id, r.owner_id FROM review_cells c JOIN reviews r USING (review_id)),
readable AS (
  SELECT cd.review_id, cd.document_id FROM cell_docs cd JOIN doc_catalog d USING (document_id)
  WHERE d.owner_id = cd.owner_id
     OR EXISTS (SELECT 1 FROM pa WHERE pa.project_id = d.project_id AND pa.user_id = cd.owner_id)),
whole AS (
  SELECT r.review_id, d.document_id FROM reviews r JOIN doc_catalog d ON d.project_id = r.project_id
  WHERE NOT EXISTS (SELECT 1 FROM review_cells c WHERE c.review_id = r.review_id)),
docs AS (SELECT * FROM readable UNION SELECT * FROM whole),
pending AS (
  SELECT d.review_id, d.document_id, c.column_index, c.format
  FROM docs d JOIN cols c USING (review_id)
  LEFT JOIN cur ON cur.review_id = d.review_id AND cur.document_id = d.document_id AND cur.column_index = c.column_index
  WHERE NOT coalesce(cur.status = 'done' AND cur.content IS NOT NULL AND cur.content <> '', false))
"""

FILL_REVIEW_GRID_SQL = PENDING_CTES + f""",
reply AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY review_id, document_id ORDER BY received_at DESC, reply_id DESC) AS rn
    FROM (SELECT DISTINCT * FROM grid_replies WHERE column_index IS NULL)) WHERE rn = 1),
split AS (SELECT review_id, document_id, string_split(coalesce(reply_text, ''), chr(10)) AS arr FROM reply),
lines AS (SELECT review_id, document_id, {sql_trim("unnest(arr)")} AS line, generate_subscripts(arr, 1) - 1 AS line_no FROM split),
objs AS (
  SELECT review_id, document_id, line_no, line FROM lines
  WHERE left(line, 1) = '{{' AND json_valid(line)
    AND json_type(line, '$.column_index') IN ('UBIGINT', 'BIGINT', 'DOUBLE', 'HUGEINT')),
answered AS (
  SELECT p.review_id, p.document_id, p.column_index, arg_max(o.line, o.line_no) AS line
  FROM pending p JOIN objs o ON o.review_id = p.review_id AND o.document_id = p.document_id
   AND CAST(json_extract(o.line, '$.column_index') AS DOUBLE) = p.column_index
  GROUP BY ALL)
SELECT p.review_id, p.document_id, p.column_index,
  CASE WHEN a.line IS NULL THEN 'error' ELSE 'done' END AS status,
  CASE WHEN a.line IS NULL THEN NULL
       ELSE coalesce(nullif({sql_trim("coalesce(json_extract_string(a.line, '$.summary'), '')")}, ''), 'Not addressed') END AS summary,
  CASE WHEN a.line IS NULL THEN NULL
       WHEN json_type(a.line, '$.flag') = 'VARCHAR' AND json_extract_string(a.line, '$.flag') IN ('green', 'yellow', 'red', 'grey')
       THEN json_extract_string(a.line, '$.flag') ELSE 'grey' END AS flag,
  CASE WHEN a.line IS NULL THEN NULL ELSE coalesce(json_extract_string(a.line, '$.reasoning'), '') END AS reasoning
FROM pending p LEFT JOIN answered a USING (review_id, document_id, column_index)
"""


COLUMNS_CTE = "SELECT DISTINCT review_id, c.index AS column_index FROM (SELECT review_id, unnest(columns_config) AS c FROM reviews)"

ROW_DOCUMENTS_CTE = """
SELECT DISTINCT x.review_id, x.document_id
FROM (SELECT review_id, unnest(document_ids) AS document_id FROM reviews WHERE document_ids IS NOT NULL) x
JOIN doc_catalog d USING (document_id)
UNION
SELECT DISTINCT c.review_id, c.document_id FROM review_cells c JOIN reviews r USING (review_id)
WHERE r.document_ids IS NULL
"""


def _answer_columns(line: str) -> str:
    summary = sql_trim(f"coalesce(json_extract_string({line}, '$.summary'), '')")
    return f"""coalesce(nullif({summary}, ''), 'Not addressed') AS summary,
  CASE WHEN json_type({line}, '$.flag') = 'VARCHAR'
        AND json_extract_string({line}, '$.flag') IN ('green', 'yellow', 'red', 'grey')
       THEN json_extract_string({line}, '$.flag') ELSE 'grey' END AS flag,
  coalesce(json_extract_string({line}, '$.reasoning'), '') AS reasoning"""


PARSE_GRID_REPLIES_SQL = f"""
WITH rr AS (SELECT DISTINCT * FROM grid_replies WHERE column_index IS NULL),
split AS (SELECT reply_id, review_id, string_split(coalesce(reply_text, ''), chr(10)) AS arr FROM rr),
lines AS (SELECT reply_id, review_id, {sql_trim("unnest(arr)")} AS line, generate_subscripts(arr, 1) - 1 AS line_no FROM split),
objs AS (SELECT * FROM lines WHERE left(line, 1) = '{{' AND json_valid(line)
         AND json_type(line, '$.column_index') IN ('UBIGINT', 'BIGINT', 'DOUBLE', 'HUGEINT')),
req AS ({COLUMNS_CTE}),
ans AS (
  SELECT o.reply_id, r.column_index, arg_max(o.line, o.line_no) AS line, max(o.line_no) AS line_no
  FROM objs o JOIN req r ON r.review_id = o.review_id AND CAST(json_extract(o.line, '$.column_index') AS DOUBLE) = r.column_index
  GROUP BY ALL)
SELECT reply_id, column_index, {_answer_columns("line")}, line_no::INTEGER AS line_no FROM ans
"""

CREATE_GRID_SQL = f"""
WITH pa AS ({PROJECT_ACCESS_CTE}),
listed AS (SELECT DISTINCT * FROM (SELECT review_id, owner_id, unnest(document_ids) AS document_id FROM reviews
                                   WHERE document_ids IS NOT NULL)),
ok AS (SELECT l.review_id, l.document_id FROM listed l JOIN doc_catalog d USING (document_id)
       WHERE d.owner_id = l.owner_id OR EXISTS (SELECT 1 FROM pa WHERE pa.project_id = d.project_id AND pa.user_id = l.owner_id))
SELECT ok.review_id, ok.document_id, c.column_index, 'pending' AS status, NULL::VARCHAR AS content
FROM ok JOIN (SELECT review_id, c.index AS column_index FROM (SELECT review_id, unnest(columns_config) AS c FROM reviews)) c
  USING (review_id)
"""

RECONCILE_GRID_SQL = f"""
WITH pa AS ({PROJECT_ACCESS_CTE}),
listed AS (SELECT review_id, owner_id, document_id, count(*) AS mult
           FROM (SELECT review_id, owner_id, unnest(document_ids) AS document_id FROM reviews WHERE document_ids IS NOT NULL)
           GROUP BY ALL),
wc AS (SELECT DISTINCT review_id, document_id FROM review_cells),
docs AS (
  SELECT l.review_id, l.document_id, l.mult FROM listed l
  WHERE EXISTS (SELECT 1 FROM wc WHERE wc.review_id = l.review_id AND wc.document_id = l.document_id)
  UNION ALL
  SELECT l.review_id, l.document_id, l.mult FROM listed l JOIN doc_catalog d USING (document_id)
  WHERE NOT EXISTS (SELECT 1 FROM wc WHERE wc.review_id = l.review_id AND wc.document_id = l.document_id)
    AND (d.owner_id = l.owner_id OR EXISTS (SELECT 1 FROM pa WHERE pa.project_id = d.project_id AND pa.user_id = l.owner_id))
  UNION ALL
  SELECT wc.review_id, wc.document_id, 1 FROM wc JOIN reviews r USING (review_id) WHERE r.document_ids IS NULL),
existing AS (SELECT DISTINCT c.review_id, c.document_id, c.column_index FROM review_cells c JOIN docs USING (review_id, document_id))
SELECT review_id, document_id, column_index, 'kept' AS origin, 0 AS n_added FROM existing
UNION ALL
SELECT d.review_id, d.document_id, c.column_index, 'added', d.mult::INTEGER
FROM docs d JOIN ({COLUMNS_CTE}) c USING (review_id)
WHERE NOT EXISTS (SELECT 1 FROM existing e WHERE e.review_id = d.review_id AND e.document_id = d.document_id
                  AND e.column_index = c.column_index)
"""

REVIEW_PROGRESS_CTE = f"""
WITH docs AS ({ROW_DOCUMENTS_CTE}),
cols AS ({COLUMNS_CTE}),
cur AS ({CURRENT_CELLS_SQL}),
nd AS (SELECT review_id, count(*) AS n FROM docs GROUP BY ALL),
nc AS (SELECT review_id, count(*) AS n FROM cols GROUP BY ALL),
cnt AS (
  SELECT cur.review_id,
    count(*) FILTER (WHERE cur.status = 'done' AND cur.content IS NOT NULL AND cur.content <> '') AS done,
    count(*) FILTER (WHERE cur.status = 'error') AS error
  FROM cur JOIN docs USING (review_id, document_id) JOIN cols USING (review_id, column_index) GROUP BY ALL),
base AS (
  SELECT r.review_id, coalesce(nd.n, 0) AS documents, coalesce(nc.n, 0) AS columns,
         coalesce(cnt.done, 0) AS done, coalesce(cnt.error, 0) AS error
  FROM reviews r LEFT JOIN nd USING (review_id) LEFT JOIN nc USING (review_id) LEFT JOIN cnt USING (review_id))
SELECT review_id, documents, columns, documents * columns AS expected, done, error,
       documents * columns - done - error AS outstanding FROM base
"""

REVIEW_PROGRESS_SQL = REVIEW_PROGRESS_CTE

PENDING_WORK_BY_USER_SQL = f"""
WITH prog AS ({REVIEW_PROGRESS_CTE}),
acc AS ({REVIEW_ACCESS_CTE})
SELECT a.user_id, count(*) AS reviews, count(*) FILTER (WHERE p.outstanding + p.error > 0) AS open_reviews,
       sum(p.outstanding + p.error) AS cells,
       sum(CASE WHEN a.via = 'own' THEN p.outstanding + p.error ELSE 0 END) AS own_cells
FROM acc a JOIN prog p USING (review_id) GROUP BY a.user_id
"""

REVIEW_DOCUMENT_COUNTS_SQL = """
WITH c AS (SELECT review_id, count(DISTINCT document_id) AS n FROM review_cells GROUP BY ALL)
SELECT r.review_id,
  CASE WHEN r.document_ids IS NOT NULL THEN len(list_distinct(r.document_ids)) ELSE coalesce(c.n, 0) END AS document_count,
  CASE WHEN r.document_ids IS NOT NULL THEN 'list' WHEN c.n IS NOT NULL THEN 'cells' ELSE 'none' END AS source
FROM reviews r LEFT JOIN c USING (review_id)
"""


def decoded_columns(content: str) -> str:
    empty = f"({content} IS NULL OR {content} = '')"
    parsed = f"(json_valid({content}) AND json_type({content}) <> 'NULL')"
    summary = sql_trim(f"coalesce(json_extract_string({content}, '$.summary'), json_extract_string({content}, '$.value'), '')")
    return f"""CASE WHEN {empty} THEN NULL WHEN {parsed} THEN {summary} ELSE {content} END AS summary,
  CASE WHEN {empty} THEN NULL
       WHEN {parsed} THEN CASE WHEN json_type({content}, '$.flag') = 'VARCHAR'
                                 AND json_extract_string({content}, '$.flag') IN ('green', 'yellow', 'red', 'grey')
                               THEN json_extract_string({content}, '$.flag') END
       ELSE 'grey' END AS flag,
  CASE WHEN {empty} THEN NULL
       WHEN {parsed} THEN CASE WHEN json_type({content}, '$.reasoning') = 'VARCHAR'
                               THEN json_extract_string({content}, '$.reasoning') ELSE '' END
       ELSE '' END AS reasoning"""


DECODED_CELLS_CTE = f"""
SELECT review_id, document_id, column_index, status, {decoded_columns("content")} FROM ({CURRENT_CELLS_SQL})
"""

DECODE_CELLS_SQL = DECODED_CELLS_CTE

CITATION_RE2 = r"(?i)\[\[page:(\d+)\|\|(?:quote:)?((?:[^\[\]]|\[[^\]]*\])+)\]\]"

EXPORT_REVIEW_GRID_SQL = f"""
WITH docs AS ({ROW_DOCUMENTS_CTE}), cols AS ({COLUMNS_CTE}), dec AS ({DECODED_CELLS_CTE})
SELECT d.review_id, d.document_id, c.column_index, cat.filename,
  CASE WHEN dec.status IS NULL OR dec.status IN ('pending', 'generating') THEN ''
       WHEN dec.status = 'error' THEN 'Error'
       WHEN dec.status = 'done' THEN
         CASE WHEN dec.summary IS NULL OR dec.summary = '' THEN ''
              ELSE {sql_trim("regexp_replace(regexp_replace(regexp_replace(dec.summary, '" + CITATION_RE2 + "', '', 'g'), '\\[\\[([^\\]]+)\\]\\]', '\\1', 'g'), '[ \\t]+', ' ', 'g')")} END
       ELSE '' END AS value
FROM docs d JOIN cols c USING (review_id)
LEFT JOIN dec ON dec.review_id = d.review_id AND dec.document_id = d.document_id AND dec.column_index = c.column_index
LEFT JOIN doc_catalog cat ON cat.document_id = d.document_id
"""

READ_CELLS_SQL = f"""
WITH cols AS (SELECT review_id, column_index, name, row_number() OVER (PARTITION BY review_id ORDER BY column_index) - 1 AS col_pos
              FROM (SELECT DISTINCT ON (review_id, c.index) review_id, c.index AS column_index, c.name AS name
                    FROM (SELECT review_id, unnest(columns_config) AS c FROM reviews))),
docs AS (SELECT d.review_id, d.document_id, cat.filename,
                row_number() OVER (PARTITION BY d.review_id ORDER BY cat.created_at, d.document_id) - 1 AS row_pos
         FROM ({ROW_DOCUMENTS_CTE}) d JOIN doc_catalog cat USING (document_id)),
dec AS ({DECODED_CELLS_CTE})
SELECT c.review_id, c.col_pos::INTEGER AS col_pos, d.row_pos::INTEGER AS row_pos, c.column_index, c.name AS column_name,
  d.document_id, d.filename,
  CASE WHEN dec.summary IS NULL OR dec.summary = '' THEN 'not_generated' ELSE dec.status END AS status,
  CASE WHEN dec.summary IS NULL OR dec.summary = '' THEN NULL ELSE dec.summary END AS summary
FROM cols c JOIN docs d USING (review_id)
LEFT JOIN dec ON dec.review_id = c.review_id AND dec.document_id = d.document_id AND dec.column_index = c.column_index
"""

REGENERATE_CELLS_SQL = f"""
WITH latest AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY review_id, document_id, column_index
                                               ORDER BY received_at DESC, reply_id DESC) AS rn
                 FROM grid_replies WHERE column_index IS NOT NULL) WHERE rn = 1),
b AS (SELECT review_id, document_id, column_index, {sql_trim("coalesce(reply_text, '')")} AS raw_trim,
        {sql_trim("regexp_replace(regexp_replace(coalesce(reply_text, ''), '^```(?:json)?\\n?', '', 'i'), '\\n?```$', '')")} AS body
      FROM latest),
p AS (SELECT *, CASE WHEN json_valid(body) AND body <> '' THEN json_type(body) <> 'NULL' ELSE false END AS ok FROM b)
SELECT review_id, document_id, column_index,
  CASE WHEN ok OR raw_trim <> '' THEN 'done' ELSE 'error' END AS status,
  CASE WHEN ok THEN coalesce(nullif({sql_trim("coalesce(json_extract_string(body, '$.summary'), json_extract_string(body, '$.value'), '')")}, ''), 'Not addressed')
       WHEN raw_trim <> '' THEN left(raw_trim, 500) END AS summary,
  CASE WHEN ok THEN CASE WHEN json_type(body, '$.flag') = 'VARCHAR' AND json_extract_string(body, '$.flag') IN ('green', 'yellow', 'red', 'grey')
                         THEN json_extract_string(body, '$.flag') ELSE 'grey' END
       WHEN raw_trim <> '' THEN 'grey' END AS flag,
  CASE WHEN ok THEN coalesce(json_extract_string(body, '$.reasoning'), '') WHEN raw_trim <> '' THEN '' END AS reasoning
FROM p
"""


def _build_requests_sql() -> str:
    from quire.operators.documents_sql import ACCEPTED_TEXT_CTE, ASSEMBLE_PAGES_CTE

    return PENDING_CTES + f""",
pdf AS (SELECT version_id, text FROM ({ASSEMBLE_PAGES_CTE}) WHERE style = 'review'),
word AS (SELECT version_id, text FROM ({ACCEPTED_TEXT_CTE})),
txt AS (SELECT version_id, arg_min(text, k) AS text FROM (SELECT version_id, text, 0 AS k FROM pdf
                                                          UNION ALL SELECT version_id, text, 1 FROM word) GROUP BY ALL),
req AS (SELECT review_id, document_id, list(column_index ORDER BY column_index) AS columns,
               list(format ORDER BY column_index) AS formats FROM pending GROUP BY ALL),
full_text AS (SELECT r.*, coalesce(t.text, '') AS t FROM req r JOIN doc_catalog d USING (document_id)
              LEFT JOIN doc_versions v ON v.version_id = d.current_version_id AND v.document_id = d.document_id
              LEFT JOIN txt t ON t.version_id = v.version_id)
SELECT review_id, document_id, columns, formats, length(t)::INTEGER AS full_chars, length(t) > 120000 AS truncated,
       left(t, 120000) AS text FROM full_text
"""


BUILD_REQUESTS_SQL = _build_requests_sql()
