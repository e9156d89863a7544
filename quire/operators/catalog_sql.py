"""Reference SQL (DuckDB) for the catalog operators."""

from quire.functions.sql_text import PROJECT_ACCESS_CTE, sql_trim

ACTIVE_VERSIONS_SQL = """
SELECT c.document_id, c.project_id, c.owner_id, c.filename, v.version_id, v.version_number, v.source, v.display_name,
       row_number() OVER (PARTITION BY c.project_id, CASE WHEN c.project_id IS NULL THEN c.owner_id END
                          ORDER BY c.created_at, c.document_id)::INTEGER AS listing_pos
FROM doc_catalog c LEFT JOIN doc_versions v ON v.version_id = c.current_version_id AND v.document_id = c.document_id
"""

VERSION_HISTORY_SQL = """
SELECT v.document_id, v.version_id,
       row_number() OVER (PARTITION BY v.document_id ORDER BY v.created_at, v.version_id)::INTEGER AS seq,
       v.version_number, v.source, v.display_name, coalesce(v.version_id = c.current_version_id, false) AS is_current,
       max(CASE WHEN v.source = 'assistant_edit' THEN v.version_number END) OVER (PARTITION BY v.document_id) AS latest_edit_number
FROM doc_versions v JOIN doc_catalog c USING (document_id)
"""

_STEM = r"CASE WHEN regexp_matches(c.filename, '(?s)^.+\.[^.]*$') THEN regexp_extract(c.filename, '(?s)^(.+)\.[^.]*$', 1) ELSE c.filename END"
_EXT = r"CASE WHEN regexp_matches(c.filename, '(?s)^.+\.[^.]*$') THEN regexp_extract(c.filename, '(?s)^.+(\.[^.]*)$', 1) ELSE '' END"
_DISP = sql_trim("v.display_name")

EXPORT_DOCUMENTS_SQL = rf"""
SELECT c.document_id, v.version_id, v.storage_path,
  CASE WHEN v.display_name IS NOT NULL AND {_DISP} <> '' THEN
         CASE WHEN regexp_matches({_DISP}, '(?s)^.+\.[A-Za-z0-9]{{1,6}}$') THEN {_DISP} ELSE {_DISP} || {_EXT} END
       WHEN v.version_number IS NULL OR v.version_number < 1 THEN c.filename
       ELSE {_STEM} || ' [Edited V' || v.version_number || ']' || CASE WHEN {_EXT} = '' THEN '.docx' ELSE {_EXT} END
  END AS download_name
FROM doc_catalog c JOIN doc_versions v ON v.version_id = c.current_version_id AND v.document_id = c.document_id
"""

FOLDER_PATHS_SQL = """
WITH RECURSIVE walk(folder_id, project_id, top_id, names, visited, next_id) AS (
  SELECT folder_id, project_id, folder_id, [name], [folder_id], parent_folder_id FROM folders
  UNION ALL
  SELECT w.folder_id, w.project_id, p.folder_id, list_prepend(p.name, w.names), list_append(w.visited, p.folder_id),
         p.parent_folder_id
  FROM walk w JOIN folders p ON p.folder_id = w.next_id AND p.project_id = w.project_id
  WHERE NOT list_contains(w.visited, p.folder_id))
SELECT folder_id, project_id, list_aggregate(arg_max(names, len(names)), 'string_agg', ' / ') AS path,
       max(len(names))::INTEGER AS depth, arg_max(top_id, len(names)) AS top_id
FROM walk GROUP BY ALL
"""

_PA = f"SELECT project_id, user_id, bool_or(is_owner) AS is_owner FROM ({PROJECT_ACCESS_CTE}) GROUP BY ALL"

SEARCH_CATALOG_SQL = f"""
SELECT pa.user_id, pa.project_id, pa.is_owner, p.name
FROM ({_PA}) pa JOIN projects p USING (project_id)
WHERE contains(lower(p.name), 'review') OR coalesce(contains(lower(p.cm_number), 'review'), false)
"""

PROJECT_SUMMARY_SQL = f"""
WITH pa AS ({_PA}),
d AS (SELECT project_id, count(*) AS n FROM doc_catalog WHERE project_id IS NOT NULL GROUP BY ALL),
ch AS (SELECT chat_project_id AS project_id, count(DISTINCT chat_id) AS n FROM chat_messages
       WHERE chat_project_id IS NOT NULL GROUP BY ALL),
r AS (SELECT project_id, count(*) AS n FROM reviews WHERE project_id IS NOT NULL GROUP BY ALL)
SELECT pa.user_id, pa.project_id, pa.is_owner, coalesce(d.n, 0) AS documents, coalesce(ch.n, 0) AS chats,
       coalesce(r.n, 0) AS reviews,
       row_number() OVER (PARTITION BY pa.user_id ORDER BY p.created_at DESC, pa.project_id)::INTEGER AS pos
FROM pa JOIN projects p USING (project_id) LEFT JOIN d USING (project_id) LEFT JOIN ch USING (project_id)
LEFT JOIN r USING (project_id)
"""

RECENT_ITEMS_SQL = f"""
WITH pa AS ({_PA}),
pr AS (SELECT pa.user_id, 'project' AS kind,
              row_number() OVER (PARTITION BY pa.user_id ORDER BY p.updated_at DESC, p.project_id)::INTEGER AS rank,
              p.project_id AS item_id, p.updated_at AS "at"
       FROM pa JOIN projects p USING (project_id)),
chats AS (SELECT chat_id, any_value(chat_user_id) AS user_id, min(chat_created_at) AS "at" FROM chat_messages GROUP BY chat_id),
ch AS (SELECT user_id, 'chat' AS kind, row_number() OVER (PARTITION BY user_id ORDER BY "at" DESC, chat_id)::INTEGER AS rank,
              chat_id AS item_id, "at" FROM chats)
SELECT * FROM pr WHERE rank <= 5
UNION ALL
SELECT * FROM ch WHERE rank <= 20
"""
