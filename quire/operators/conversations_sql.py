"""Reference SQL (DuckDB) for the conversation-log operators."""

from quire.functions.sql_text import PROJECT_ACCESS_CTE, WS_CHARS_SQL, sql_trim
from quire.functions.text import WS_CLASS_RE2
from quire.operators.catalog_sql import FOLDER_PATHS_SQL
from quire.operators.documents_sql import ACCEPTED_TEXT_CTE, ASSEMBLE_PAGES_CTE

ANSWER = ("coalesce(list_aggregate(list_transform(list_filter(events, lambda e: e.type = 'content'), "
          "lambda e: coalesce(e.text, '')), 'string_agg', ''), '')")

TRANSCRIPTS_SQL = f"""
SELECT chat_id, (row_number() OVER (PARTITION BY chat_id ORDER BY created_at, message_id) - 1)::INTEGER AS pos,
       message_id, role, CASE WHEN role = 'assistant' THEN {ANSWER} ELSE text END AS text, created_at
FROM chat_messages
"""

CHAT_TITLES_SQL = """
WITH untitled AS (SELECT chat_id FROM chat_messages GROUP BY chat_id HAVING bool_and(chat_title IS NULL)),
firsts AS (SELECT chat_id, text, row_number() OVER (PARTITION BY chat_id ORDER BY created_at, message_id) AS rn
           FROM chat_messages WHERE role = 'user' AND text IS NOT NULL)
SELECT chat_id, left(text, 120) AS title FROM firsts JOIN untitled USING (chat_id) WHERE rn = 1
"""

DOCUMENT_ACTIVITY_SQL = """
WITH ev AS (SELECT chat_id, unnest(events) AS e FROM chat_messages WHERE role = 'assistant'),
k AS (SELECT chat_id, e.document_id AS document_id, e.version_number AS vn, e.count AS cnt,
             CASE e.type WHEN 'doc_created' THEN 'created' WHEN 'doc_edited' THEN 'edited'
                         WHEN 'doc_replicated' THEN 'replicated' END AS kind FROM ev)
SELECT chat_id, document_id, kind, CASE WHEN kind = 'edited' THEN max(vn) END::INTEGER AS max_version,
       CASE WHEN kind = 'replicated' THEN sum(cnt) END::BIGINT AS copies
FROM k WHERE kind IS NOT NULL AND document_id IS NOT NULL GROUP BY chat_id, document_id, kind
"""

HYDRATE_EDITS_SQL = """
WITH ev AS (SELECT message_id, unnest(events) AS e, generate_subscripts(events, 1) - 1 AS event_pos
            FROM chat_messages WHERE role = 'assistant')
SELECT message_id, event_pos::INTEGER AS event_pos, e.version_id AS version_id, e.version_number AS stored_number,
       CASE WHEN v.version_id IS NOT NULL THEN v.version_number ELSE e.version_number END AS version_number,
       e.version_number IS DISTINCT FROM (CASE WHEN v.version_id IS NOT NULL THEN v.version_number ELSE e.version_number END) AS changed
FROM ev LEFT JOIN doc_versions v ON v.version_id = e.version_id AND v.document_id = e.document_id
WHERE e.type IN ('doc_edited', 'doc_created')
"""

EDIT_PROGRESS_SQL = """
WITH a AS (SELECT message_id, unnest(annotations) AS a FROM chat_messages)
SELECT message_id, a.document_id AS document_id,
  count(*) FILTER (WHERE a.status = 'pending') AS pending, count(*) FILTER (WHERE a.status = 'accepted') AS accepted,
  count(*) FILTER (WHERE a.status = 'rejected') AS rejected,
  count(*) FILTER (WHERE a.status IN ('accepted', 'rejected')) AS resolved, count(*) AS total
FROM a WHERE a.kind = 'edit' GROUP BY ALL
"""

_WS = WS_CLASS_RE2
_BLOCK = f"(?s)<CITATIONS>{_WS}*(.*?){_WS}*</CITATIONS>"
_RANGE = f"^([0-9]+){_WS}*-{_WS}*([0-9]+)$"
_LEAD = f"^{_WS}*([+-]?[0-9]+)"
_NUM = "('UBIGINT', 'BIGINT', 'DOUBLE', 'HUGEINT')"

PARSE_CITATIONS_SQL = f"""
WITH ans AS (SELECT message_id, {ANSWER} AS answer FROM chat_messages WHERE role = 'assistant'),
blk AS (SELECT message_id, regexp_extract(answer, '{_BLOCK}', 1) AS blk_text FROM ans
        WHERE regexp_matches(answer, '{_BLOCK}')),
arr AS (SELECT message_id, json_extract(blk_text, '$[*]') AS items FROM blk
        WHERE left(blk_text, 1) = '[' AND json_valid(blk_text)),
el AS (SELECT message_id, unnest(items) AS e, generate_subscripts(items, 1) AS i FROM arr),
f AS (SELECT message_id, i, e,
        CASE WHEN json_type(e, '$.ref') IN {_NUM} THEN trunc(CAST(json_extract(e, '$.ref') AS DOUBLE))::INTEGER
             WHEN json_type(e, '$.marker') = 'VARCHAR' AND regexp_matches(json_extract_string(e, '$.marker'), '^\\[(\\d+)\\]$')
             THEN regexp_extract(json_extract_string(e, '$.marker'), '^\\[(\\d+)\\]$', 1)::INTEGER END AS ref,
        CASE WHEN json_type(e, '$.doc_id') = 'VARCHAR' THEN json_extract_string(e, '$.doc_id') END AS doc_label,
        CASE WHEN json_type(e, '$.quote') = 'VARCHAR' THEN json_extract_string(e, '$.quote')
             WHEN json_type(e, '$.text') = 'VARCHAR' THEN json_extract_string(e, '$.text') END AS quote,
        json_type(e, '$.page') AS pt, json_extract_string(e, '$.page') AS ptext
      FROM el WHERE json_type(e) = 'OBJECT'),
k AS (SELECT *,
        CASE WHEN pt IN {_NUM} THEN trunc(CAST(ptext AS DOUBLE))::INTEGER
             WHEN regexp_matches(coalesce(ptext, ''), '{_LEAD}') THEN regexp_extract(ptext, '{_LEAD}', 1)::INTEGER
             ELSE 1 END AS single,
        pt = 'VARCHAR' AND regexp_matches(ptext, '{_RANGE}') AS is_range
      FROM f WHERE ref IS NOT NULL AND doc_label IS NOT NULL AND quote IS NOT NULL AND quote <> '')
SELECT message_id, (row_number() OVER (PARTITION BY message_id ORDER BY i) - 1)::INTEGER AS ordinal, ref, doc_label,
  CASE WHEN is_range THEN regexp_extract(ptext, '{_RANGE}', 1)::INTEGER ELSE single END AS page_start,
  CASE WHEN is_range THEN regexp_extract(ptext, '{_RANGE}', 2)::INTEGER ELSE single END AS page_end, quote
FROM k
"""

SPLIT_PAGE_SPANS_SQL = f"""
WITH a AS (SELECT message_id, unnest(annotations) AS a, generate_subscripts(annotations, 1) - 1 AS annotation_pos
           FROM chat_messages),
c AS (SELECT message_id, annotation_pos::INTEGER AS annotation_pos, a.page AS page, a.quote AS quote,
             coalesce(regexp_matches(a.page, '{_RANGE}'), false) AND contains(a.quote, '[[PAGE_BREAK]]') AS is_range
      FROM a WHERE a.kind = 'citation' AND a.quote IS NOT NULL)
SELECT message_id, annotation_pos, 0 AS part, regexp_extract(page, '{_RANGE}', 1)::INTEGER AS page,
       {sql_trim("string_split(quote, '[[PAGE_BREAK]]')[1]")} AS quote
FROM c WHERE is_range AND {sql_trim("string_split(quote, '[[PAGE_BREAK]]')[1]")} <> ''
UNION ALL
SELECT message_id, annotation_pos, 1, regexp_extract(page, '{_RANGE}', 2)::INTEGER,
       {sql_trim("string_split(quote, '[[PAGE_BREAK]]')[2]")}
FROM c WHERE is_range AND {sql_trim("string_split(quote, '[[PAGE_BREAK]]')[2]")} <> ''
UNION ALL
SELECT message_id, annotation_pos, 0, regexp_extract(page, '{_LEAD}', 1)::INTEGER, quote
FROM c WHERE NOT is_range AND regexp_matches(coalesce(page, ''), '{_LEAD}')
"""

_MARKER = f"\\[(\\d+(?:,{_WS}*\\d+)*)\\]"

LINK_MARKERS_SQL = f"""
WITH ans AS (SELECT message_id, annotations, regexp_extract_all({ANSWER}, '{_MARKER}', 1) AS ms
             FROM chat_messages WHERE role = 'assistant'),
m AS (SELECT message_id, annotations, unnest(ms) AS refs, generate_subscripts(ms, 1) - 1 AS marker_pos FROM ans),
n AS (SELECT message_id, annotations, marker_pos, unnest(string_split(refs, ',')) AS r,
             generate_subscripts(string_split(refs, ','), 1) - 1 AS number_pos FROM m),
h AS (SELECT message_id, marker_pos::INTEGER AS marker_pos, number_pos::INTEGER AS number_pos,
             TRY_CAST({sql_trim("r")} AS INTEGER) AS ref,
             list_filter(annotations, lambda a: a.kind = 'citation' AND a.ref = TRY_CAST({sql_trim("r")} AS INTEGER))[1] AS hit
      FROM n)
SELECT message_id, marker_pos, number_pos, ref, hit IS NOT NULL AS linked,
  CASE WHEN hit IS NOT NULL THEN (count(hit) OVER (PARTITION BY message_id ORDER BY marker_pos, number_pos
                                  ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) - 1)::INTEGER END AS link_no,
  hit.doc_label AS doc_label, hit.page AS page, hit.quote AS quote
FROM h
"""

DOCUMENT_CONTEXT_CTE = f"""
WITH chats AS (SELECT chat_id, any_value(chat_user_id) AS author, max(chat_project_id) AS pid, max(chat_review_id) AS rid
               FROM chat_messages GROUP BY chat_id),
cand AS (
  SELECT DISTINCT chat_id, document_id FROM (
    SELECT chat_id, unnest(files).document_id AS document_id FROM chat_messages
    UNION ALL
    SELECT chat_id, e.document_id FROM (SELECT chat_id, unnest(events) AS e FROM chat_messages WHERE role = 'assistant')
    WHERE e.type IN ('doc_created', 'doc_edited'))
  WHERE document_id IS NOT NULL),
gen AS (SELECT c.chat_id, d.document_id, d.created_at, NULL::VARCHAR AS folder_path
        FROM cand c JOIN chats h USING (chat_id) JOIN doc_catalog d ON d.document_id = c.document_id
        WHERE h.pid IS NULL AND h.rid IS NULL AND d.owner_id = h.author AND d.status = 'ready'),
fp AS ({FOLDER_PATHS_SQL}),
proj AS (SELECT h.chat_id, d.document_id, d.created_at, fp.path AS folder_path
         FROM chats h JOIN doc_catalog d ON d.project_id = h.pid LEFT JOIN fp ON fp.folder_id = d.folder_id
         WHERE h.pid IS NOT NULL AND h.rid IS NULL AND d.status = 'ready'),
lab AS (SELECT *, row_number() OVER (PARTITION BY chat_id ORDER BY created_at, document_id) - 1 AS n
        FROM (SELECT * FROM gen UNION ALL SELECT * FROM proj))
SELECT l.chat_id, 'doc-' || l.n AS label, l.document_id, d.filename, v.version_id, v.version_number, l.folder_path
FROM lab l JOIN doc_catalog d USING (document_id)
JOIN doc_versions v ON v.version_id = d.current_version_id AND v.document_id = d.document_id
"""

DOCUMENT_CONTEXT_SQL = DOCUMENT_CONTEXT_CTE

READ_DOCUMENTS_SQL = f"""
WITH req AS (SELECT DISTINCT user_id, document_id FROM (
               SELECT chat_user_id AS user_id, unnest(events) AS e FROM chat_messages WHERE role = 'assistant')
             , LATERAL (SELECT e.document_id AS document_id) WHERE e.type = 'doc_read'),
pa AS ({PROJECT_ACCESS_CTE}),
pages AS ({ASSEMBLE_PAGES_CTE}),
acc AS ({ACCEPTED_TEXT_CTE}),
txt AS (SELECT version_id, text, 0 AS k FROM pages WHERE style = 'chat' UNION ALL SELECT version_id, text, 1 FROM acc),
best AS (SELECT version_id, arg_min(text, k) AS text FROM txt GROUP BY ALL),
j AS (
  SELECT r.user_id, r.document_id, d.document_id IS NOT NULL AS known,
         d.owner_id = r.user_id OR EXISTS (SELECT 1 FROM pa WHERE pa.project_id = d.project_id AND pa.user_id = r.user_id) AS can,
         v.version_id, b.text, b.version_id IS NOT NULL AS has_text
  FROM req r LEFT JOIN doc_catalog d USING (document_id)
  LEFT JOIN doc_versions v ON v.version_id = d.current_version_id AND v.document_id = d.document_id
  LEFT JOIN best b ON b.version_id = v.version_id)
SELECT user_id, document_id,
  CASE WHEN NOT known THEN 'not_found' WHEN NOT coalesce(can, false) THEN 'no_access'
       WHEN NOT has_text THEN 'unreadable' ELSE 'ok' END AS status,
  CASE WHEN known AND coalesce(can, false) AND has_text THEN version_id END AS version_id,
  CASE WHEN known AND coalesce(can, false) AND has_text THEN text END AS text
FROM j
"""

_LABELS = f"SELECT *, CAST(regexp_extract(label, '^doc-(\\d+)$', 1) AS BIGINT) AS n FROM ({DOCUMENT_CONTEXT_CTE})"

RESOLVE_HANDLES_SQL = f"""
WITH lab AS ({_LABELS}),
ev AS (SELECT chat_id, unnest(events) AS e FROM chat_messages WHERE role = 'assistant'),
h AS (SELECT DISTINCT chat_id, handle FROM (
        SELECT chat_id, 'doc-0' AS handle FROM chat_messages
        UNION ALL SELECT chat_id, e.filename FROM ev WHERE e.type = 'doc_read'
        UNION ALL SELECT chat_id, CAST(e.document_id AS VARCHAR) FROM ev WHERE e.type = 'doc_find')
      WHERE handle IS NOT NULL),
by_name AS (SELECT chat_id, filename, arg_min(label, n) AS label FROM lab GROUP BY ALL),
by_id AS (SELECT chat_id, CAST(document_id AS VARCHAR) AS d, arg_min(label, n) AS label FROM lab GROUP BY ALL)
SELECT h.chat_id, h.handle, coalesce(l1.label, l2.label, l3.label) AS label,
  CASE WHEN l1.label IS NOT NULL THEN 'label' WHEN l2.label IS NOT NULL THEN 'filename'
       WHEN l3.label IS NOT NULL THEN 'document_id' END AS matched_by
FROM h LEFT JOIN lab l1 ON l1.chat_id = h.chat_id AND l1.label = h.handle
LEFT JOIN by_name l2 ON l2.chat_id = h.chat_id AND l2.filename = h.handle
LEFT JOIN by_id l3 ON l3.chat_id = h.chat_id AND l3.d = h.handle
"""

PRIOR_ACTIVITY_SQL = f"""
WITH lab AS ({_LABELS}),
bydoc AS (SELECT chat_id, document_id, arg_min(label, n) AS label FROM lab GROUP BY ALL),
lm AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY chat_id ORDER BY created_at DESC, message_id DESC) AS rn
                      FROM chat_messages WHERE role = 'assistant') WHERE rn = 1),
ev AS (SELECT chat_id, message_id, unnest(events) AS e, generate_subscripts(events, 1) - 1 AS event_pos FROM lm)
SELECT ev.chat_id, ev.message_id, ev.event_pos::INTEGER AS event_pos, e.type AS type, b.label, e.filename AS filename,
  CASE WHEN e.type = 'doc_replicated' THEN e.count END AS "count",
  CASE WHEN e.type = 'workflow_applied' THEN e.workflow_id END AS workflow_id,
  CASE WHEN e.type = 'workflow_applied' THEN e.title END AS title,
  CASE WHEN e.type IN ('doc_created', 'doc_edited') THEN e.version_number END AS version_number
FROM ev LEFT JOIN bydoc b ON b.chat_id = ev.chat_id AND b.document_id = e.document_id
WHERE e.type IN ('doc_read', 'doc_created', 'doc_edited', 'doc_replicated', 'workflow_applied')
"""

RESOLVE_ANNOTATIONS_SQL = f"""
WITH pc AS ({PARSE_CITATIONS_SQL}),
ctx AS ({DOCUMENT_CONTEXT_CTE}),
c AS (SELECT pc.message_id, 0 AS k, pc.ordinal AS o, 'citation' AS kind, pc.doc_label, x.document_id, x.version_id,
             coalesce(x.filename, pc.doc_label) AS filename, NULL::BIGINT AS edit_request_id, NULL::VARCHAR AS status
      FROM pc JOIN chat_messages m USING (message_id) LEFT JOIN ctx x ON x.chat_id = m.chat_id AND x.label = pc.doc_label),
a AS (SELECT message_id, unnest(annotations) AS a, generate_subscripts(annotations, 1) AS i FROM chat_messages),
e AS (SELECT a.message_id, 1 AS k, a.i AS o, 'edit' AS kind, a.a.doc_label, a.a.document_id, a.a.version_id, d.filename,
             a.a.edit_request_id, a.a.status
      FROM a LEFT JOIN doc_catalog d ON d.document_id = a.a.document_id WHERE a.a.kind = 'edit')
SELECT message_id, (row_number() OVER (PARTITION BY message_id ORDER BY k, o) - 1)::INTEGER AS ordinal, kind, doc_label,
       document_id, version_id, filename, edit_request_id, status
FROM (SELECT * FROM c UNION ALL SELECT * FROM e)
"""


def _grid_citations_sql() -> str:
    from quire.operators.grid_sql import ROW_DOCUMENTS_CTE

    return f"""
WITH ans AS (SELECT message_id, chat_review_id AS review_id, {ANSWER} AS answer FROM chat_messages
             WHERE role = 'assistant' AND chat_review_id IS NOT NULL),
blk AS (SELECT message_id, review_id, regexp_extract(answer, '{_BLOCK}', 1) AS b FROM ans WHERE regexp_matches(answer, '{_BLOCK}')),
arr AS (SELECT message_id, review_id, json_extract(b, '$[*]') AS items FROM blk WHERE left(b, 1) = '[' AND json_valid(b)),
el AS (SELECT message_id, review_id, unnest(items) AS e, generate_subscripts(items, 1) AS i FROM arr),
k AS (SELECT *, row_number() OVER (PARTITION BY message_id ORDER BY i) - 1 AS ordinal,
             trunc(CAST(json_extract(e, '$.col_index') AS DOUBLE))::INTEGER AS col_index,
             trunc(CAST(json_extract(e, '$.row_index') AS DOUBLE))::INTEGER AS row_index
      FROM el WHERE json_type(e, '$.col_index') IN {_NUM} AND json_type(e, '$.row_index') IN {_NUM}),
docs AS (SELECT d.review_id, c.filename, row_number() OVER (PARTITION BY d.review_id ORDER BY c.created_at, d.document_id) - 1 AS pos
         FROM ({ROW_DOCUMENTS_CTE}) d JOIN doc_catalog c USING (document_id))
SELECT k.message_id, k.ordinal::INTEGER AS ordinal,
  CASE WHEN json_type(e, '$.ref') IN {_NUM} THEN trunc(CAST(json_extract(e, '$.ref') AS DOUBLE))::INTEGER END AS ref,
  k.col_index, k.row_index,
  coalesce(CASE WHEN k.col_index >= 0 AND k.col_index < len(r.columns_config) THEN r.columns_config[k.col_index + 1].name END,
           'Col ' || k.col_index) AS col_name,
  coalesce(d.filename, 'Row ' || k.row_index) AS doc_name,
  CASE WHEN json_type(e, '$.quote') = 'VARCHAR' THEN json_extract_string(e, '$.quote') END AS quote
FROM k LEFT JOIN reviews r ON r.review_id = k.review_id
LEFT JOIN docs d ON d.review_id = k.review_id AND d.pos = k.row_index
"""


RESOLVE_GRID_CITATIONS_SQL = _grid_citations_sql()
