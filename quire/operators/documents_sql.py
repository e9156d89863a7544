"""Reference SQL (DuckDB) for the document-view operators."""

from quire.functions.sql_text import sql_trim

NL = "chr(10)"

ACCEPTED_TEXT_CTE = f"""
WITH r AS (SELECT DISTINCT ON (version_id, para_idx, run_idx) * FROM doc_runs),
p AS (SELECT document_id, version_id, para_idx,
             string_agg(CASE WHEN kind IN ('plain', 'ins') THEN coalesce(text, '') ELSE '' END, '' ORDER BY run_idx) AS t
      FROM r GROUP BY ALL)
SELECT document_id, version_id, count(*)::INTEGER AS n_paragraphs, string_agg(t, {NL} ORDER BY para_idx) AS text
FROM p GROUP BY ALL
"""

ACCEPTED_TEXT_SQL = ACCEPTED_TEXT_CTE

ASSEMBLE_PAGES_CTE = f"""
WITH pg AS (SELECT DISTINCT ON (version_id, page) document_id, version_id, page, coalesce(text, '') AS text FROM page_texts)
SELECT document_id, version_id, 'chat' AS style,
       string_agg('[Page ' || page || ']' || {NL} || text, {NL} || {NL} ORDER BY page) AS text
FROM pg GROUP BY ALL
UNION ALL
SELECT document_id, version_id, 'review',
       coalesce(string_agg(CASE WHEN {sql_trim("text")} <> '' THEN '## Page ' || page || {NL} || {NL} || {sql_trim("text")} END,
                           {NL} || {NL} ORDER BY page), '')
FROM pg GROUP BY ALL
"""

ASSEMBLE_PAGES_SQL = ASSEMBLE_PAGES_CTE

DOCUMENT_OUTLINE_SQL = f"""
WITH pg AS (SELECT DISTINCT document_id, version_id, page FROM page_texts),
n AS (SELECT version_id, count(*) AS n FROM pg GROUP BY ALL),
acc AS ({ACCEPTED_TEXT_CTE}),
lines AS (SELECT document_id, version_id, unnest(string_split(text, {NL})) AS line,
                 generate_subscripts(string_split(text, {NL}), 1) AS i FROM acc),
kept AS (SELECT *, row_number() OVER (PARTITION BY version_id ORDER BY i) - 1 AS k FROM lines WHERE {sql_trim("line")} <> '')
SELECT pg.document_id, pg.version_id, 'page-' || pg.page AS node_id, 'Page ' || pg.page AS title, 1 AS level,
       pg.page AS page_number
FROM pg JOIN n USING (version_id) WHERE n.n > 5
UNION ALL
SELECT document_id, version_id, 'h1-' || k, left(line, 100), 1, NULL::INTEGER FROM kept WHERE k < 30
"""

LIST_TRACKED_CHANGES_SQL = """
WITH r AS (SELECT DISTINCT ON (version_id, para_idx, run_idx) * FROM doc_runs WHERE kind IN ('ins', 'del')),
g AS (SELECT document_id, version_id, kind, w_id, min(CAST(para_idx AS BIGINT) * 1000000000 + run_idx) AS pos,
             string_agg(coalesce(text, ''), '' ORDER BY para_idx, run_idx) AS text
      FROM r GROUP BY ALL)
SELECT document_id, version_id,
       (row_number() OVER (PARTITION BY version_id ORDER BY pos, kind, w_id) - 1)::INTEGER AS ordinal, kind, w_id,
       (pos // 1000000000)::INTEGER AS para_idx, text
FROM g
"""


def _html_sql() -> str:
    from quire.functions.sql_text import sql_trim

    s = "html"
    for n in range(1, 7):
        s = f"regexp_replace({s}, '(?i)<h{n}[^>]*>(.*?)</h{n}>', '{'#' * n} \\1' || chr(10) || chr(10), 'g')"
    s = f"regexp_replace({s}, '(?i)<strong[^>]*>(.*?)</strong>', '**\\1**', 'g')"
    s = f"regexp_replace({s}, '(?i)<li[^>]*>(.*?)</li>', '- \\1' || chr(10), 'g')"
    s = f"regexp_replace({s}, '(?i)<p[^>]*>(.*?)</p>', '\\1' || chr(10) || chr(10), 'g')"
    s = f"regexp_replace({s}, '<[^>]+>', '', 'g')"
    s = f"replace(replace(replace(replace({s}, '&nbsp;', ' '), '&amp;', '&'), '&lt;', '<'), '&gt;', '>')"
    s = f"regexp_replace({s}, '\\n{{3,}}', chr(10) || chr(10), 'g')"
    return f"SELECT page_id, url, {sql_trim(s)} AS markdown FROM pages"


HTML_TO_MARKDOWN_SQL = _html_sql()
