"""Reference SQL (DuckDB) for library search and listings."""

from quire.operators.access_sql import DOCUMENT_ACCESS_SQL, REVIEW_ACCESS_CTE

SEARCH_LIBRARY_SQL = f"""
WITH flows AS (
  SELECT p.user_id, w.workflow_id FROM workflows w, profiles p
  WHERE (w.is_system AND NOT EXISTS (SELECT 1 FROM hidden_workflows h WHERE h.user_id = p.user_id AND h.workflow_id = w.workflow_id))
     OR w.owner_id = p.user_id
     OR list_contains(list_transform(w.shares, lambda s: lower(s.shared_with_email)), lower(p.email))),
hits AS (
  SELECT a.user_id, 'document' AS kind, d.document_id AS item_id, d.filename AS title, d.owner_id, d.project_id, d.file_type AS type, NULL AS practice
  FROM ({DOCUMENT_ACCESS_SQL}) a JOIN doc_catalog d USING (document_id)
  UNION ALL
  SELECT a.user_id, 'review', r.review_id, r.title, r.owner_id, r.project_id, NULL, r.practice
  FROM ({REVIEW_ACCESS_CTE}) a JOIN reviews r USING (review_id)
  UNION ALL
  SELECT a.user_id, 'workflow', w.workflow_id, w.title, w.owner_id, NULL, w.type, w.practice FROM flows a JOIN workflows w USING (workflow_id))
SELECT user_id, kind, item_id, title, coalesce(user_id = owner_id, false) AS is_owner, project_id, type, practice
FROM hits WHERE contains(lower(coalesce(title, '')), 'ter')
"""

WORK_LISTINGS_SQL = """
WITH items AS (
  SELECT 'document' AS kind, owner_id AS list_id, document_id AS item_id, created_at AS "at" FROM doc_catalog WHERE project_id IS NULL
  UNION ALL
  SELECT 'review_chat', chat_review_id, chat_id, max(created_at) FROM chat_messages WHERE chat_review_id IS NOT NULL GROUP BY ALL)
SELECT kind, list_id, row_number() OVER (PARTITION BY kind, list_id ORDER BY "at" DESC, item_id)::INTEGER AS rank, item_id, "at" FROM items
"""
