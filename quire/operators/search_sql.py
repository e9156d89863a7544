"""Reference SQL (DuckDB) for the citation operators."""

from quire.functions.sql_text import sql_trim
from quire.operators.grid_sql import CITATION_RE2, DECODED_CELLS_CTE

DONE_SUMMARIES_CTE = f"SELECT review_id, document_id, column_index, summary FROM ({DECODED_CELLS_CTE}) WHERE status = 'done'"

CELL_CITATIONS_CTE = f"""
SELECT review_id, document_id, column_index,
  list_transform(regexp_extract_all(summary, '{CITATION_RE2}', 1), lambda x: CAST(x AS INTEGER)) AS pages,
  list_transform(regexp_extract_all(summary, '{CITATION_RE2}', 2), lambda x: {sql_trim("x")}) AS quotes,
  coalesce(list_aggregate(list_transform(regexp_split_to_array(summary, '{CITATION_RE2}'),
      lambda x, i: CASE WHEN i = 1 THEN x ELSE '§' || (i - 2) || '§' || x END), 'string_agg', ''), '') AS processed
FROM ({DONE_SUMMARIES_CTE}) WHERE summary IS NOT NULL
"""

CELL_CITATIONS_SQL = CELL_CITATIONS_CTE

CITATION_AUDIT_SQL = f"""
WITH cc AS ({CELL_CITATIONS_CTE}),
cites AS (SELECT review_id, document_id, column_index, unnest(pages) AS cited_page, unnest(quotes) AS quote,
                 generate_subscripts(pages, 1) - 1 AS ordinal FROM cc),
segs AS (SELECT *, list_filter(list_transform(regexp_split_to_array(quote, '\\.\\.\\.|…'),
                   lambda s: left(lower(regexp_replace(s, '[^a-zA-Z0-9]', '', 'g')), 30)), lambda s: s <> '') AS keys
         FROM cites),
pages AS (SELECT DISTINCT ON (version_id, page) version_id, page, lower(regexp_replace(text, '[^a-zA-Z0-9]', '', 'g')) AS norm
          FROM page_texts),
j AS (SELECT s.review_id, s.document_id, s.column_index, s.ordinal, s.cited_page, p.page,
             coalesce(len(list_filter(s.keys, lambda k: contains(p.norm, k))) > 0, false) AS found
      FROM segs s LEFT JOIN doc_catalog d USING (document_id) LEFT JOIN pages p ON p.version_id = d.current_version_id),
g AS (SELECT review_id, document_id, column_index, ordinal, any_value(cited_page) AS cited_page,
             coalesce(bool_or(found AND page = cited_page), false) AS cited, min(page) FILTER (WHERE found) AS first_page
      FROM j GROUP BY ALL)
SELECT review_id, document_id, column_index, ordinal::INTEGER AS ordinal, cited_page,
  CASE WHEN cited THEN cited_page ELSE first_page END AS found_page,
  CASE WHEN cited THEN 'cited' WHEN first_page IS NOT NULL THEN 'elsewhere' ELSE 'missing' END AS status
FROM g
"""

_NUM = r"-?(?:\d{1,3}(?:,\d{3})+|\d+)(?:\.\d+)?"
_MONTHS = ["january", "february", "march", "april", "may", "june", "july", "august", "september", "october",
           "november", "december"]
_DATE = r"(\d{1,2}) (" + "|".join(_MONTHS) + r") (\d{4})"
_MONEY = r"^(?:(\p{Sc})|([A-Za-z]{3}))? ?(" + _NUM + r")$"
_RANGE = "(?i)^" + _DATE + " ?— ?" + _DATE + "$"
_SINGLE = "(?i)^" + _DATE + "$"
_MONTH_LIST = "[" + ", ".join(f"'{m}'" for m in _MONTHS) + "]"


def _date(pattern: str, d: int, m: int, y: int) -> str:
    return (f"TRY_CAST(regexp_extract(v, '{pattern}', {y}) || '-' || "
            f"lpad(CAST(list_position({_MONTH_LIST}, lower(regexp_extract(v, '{pattern}', {m}))) AS VARCHAR), 2, '0') || '-' || "
            f"lpad(regexp_extract(v, '{pattern}', {d}), 2, '0') AS DATE)")


TYPED_VALUES_SQL = f"""
WITH dec AS ({DONE_SUMMARIES_CTE}),
cols AS (SELECT DISTINCT ON (review_id, c.index) review_id, c.index AS column_index, c.format AS format, c.tags AS tags
         FROM (SELECT review_id, unnest(columns_config) AS c FROM reviews)),
x AS (SELECT d.review_id, d.document_id, d.column_index, c.format, c.tags,
             {sql_trim(f"regexp_replace(d.summary, '{CITATION_RE2}', '', 'g')")} AS v
      FROM dec d LEFT JOIN cols c USING (review_id, column_index))
SELECT review_id, document_id, column_index, format,
  CASE WHEN format = 'yes_no' AND regexp_matches(v, '(?i)^\\[\\[(yes|no)\\]\\]$')
       THEN lower(regexp_extract(v, '(?i)^\\[\\[(yes|no)\\]\\]$', 1)) = 'yes' END AS flag_value,
  CASE WHEN format = 'tag' AND regexp_matches(v, '^\\[\\[([^\\]]+)\\]\\]$')
       THEN list_filter(coalesce(tags, []::VARCHAR[]), lambda t: lower(t) = lower(regexp_extract(v, '^\\[\\[([^\\]]+)\\]\\]$', 1)))[1]
       WHEN format IN ('text', 'bulleted_list') THEN v END AS text_value,
  CASE WHEN format = 'currency' AND regexp_matches(v, '^\\[\\[[A-Za-z]{{3}}\\]\\](?:[ ,]+\\[\\[[A-Za-z]{{3}}\\]\\])*$')
       THEN list_transform(regexp_extract_all(v, '\\[\\[([A-Za-z]{{3}})\\]\\]', 1), lambda c: upper(c))
       WHEN format = 'monetary_amount' AND regexp_matches(v, '{_MONEY}') AND regexp_extract(v, '{_MONEY}', 2) <> ''
       THEN [upper(regexp_extract(v, '{_MONEY}', 2))] END AS codes,
  CASE WHEN format = 'number' AND regexp_matches(v, '^{_NUM}$') THEN TRY_CAST(replace(v, ',', '') AS DECIMAL(38, 6))
       WHEN format = 'percentage' AND regexp_matches(v, '^{_NUM}%$')
       THEN TRY_CAST(replace(regexp_extract(v, '^({_NUM})%$', 1), ',', '') AS DECIMAL(38, 6))
       WHEN format = 'monetary_amount' AND regexp_matches(v, '{_MONEY}')
       THEN TRY_CAST(replace(regexp_extract(v, '{_MONEY}', 3), ',', '') AS DECIMAL(38, 6)) END AS number_value,
  CASE WHEN format = 'date' THEN CASE WHEN regexp_matches(v, '{_RANGE}') THEN {_date(_RANGE, 1, 2, 3)}
                                     WHEN regexp_matches(v, '{_SINGLE}') THEN {_date(_SINGLE, 1, 2, 3)} END END AS date_value,
  CASE WHEN format = 'date' AND regexp_matches(v, '{_RANGE}') THEN {_date(_RANGE, 4, 5, 6)} END AS date_end
FROM x
"""

FUZZY_JOIN_SQL = """
WITH d AS (SELECT owner_id, document_id, filename, regexp_replace(lower(filename), '[^a-z0-9]', '', 'g') AS c FROM doc_catalog),
g AS (SELECT document_id, bg, count(*) AS n
      FROM (SELECT document_id, substr(c, i, 2) AS bg FROM d, range(1, length(c)) AS t(i) WHERE length(c) >= 2) GROUP BY ALL),
tot AS (SELECT document_id, sum(n) AS tn FROM g GROUP BY ALL),
inter AS (SELECT ga.document_id AS l, gb.document_id AS r, sum(least(ga.n, gb.n)) AS i
          FROM g ga JOIN g gb ON ga.bg = gb.bg AND ga.document_id < gb.document_id GROUP BY ALL),
pairs AS (SELECT a.owner_id, a.document_id AS l, b.document_id AS r, a.filename AS af, b.filename AS bf, a.c AS ac, b.c AS bc
          FROM d a JOIN d b ON a.owner_id = b.owner_id AND a.document_id < b.document_id),
s AS (SELECT p.owner_id, p.l, p.r,
        CASE WHEN af = '' OR bf = '' THEN 0.0 WHEN ac = bc THEN 1.0 WHEN length(ac) < 2 OR length(bc) < 2 THEN 0.0
             ELSE 2.0 * coalesce(i.i, 0) / (ta.tn + tb.tn) END AS score
      FROM pairs p LEFT JOIN inter i ON i.l = p.l AND i.r = p.r
      LEFT JOIN tot ta ON ta.document_id = p.l LEFT JOIN tot tb ON tb.document_id = p.r)
SELECT owner_id, l AS left_id, r AS right_id, score FROM s WHERE score >= 0.7
"""


def _find_phrases_sql() -> str:
    from quire.functions.sql_text import WS_CHARS_SQL
    from quire.functions.text import WS_CLASS_RE2
    from quire.operators.documents_sql import ACCEPTED_TEXT_CTE, ASSEMBLE_PAGES_CTE

    return f"""
WITH req AS (SELECT DISTINCT e.document_id, e.query FROM (SELECT unnest(events) AS e FROM chat_messages WHERE role = 'assistant')
             WHERE e.type = 'doc_find' AND e.query IS NOT NULL AND {sql_trim("e.query")} <> ''),
pdf AS (SELECT version_id, text FROM ({ASSEMBLE_PAGES_CTE}) WHERE style = 'chat'),
word AS (SELECT version_id, text FROM ({ACCEPTED_TEXT_CTE})),
txt AS (SELECT version_id, arg_min(text, k) AS text FROM (SELECT version_id, text, 0 AS k FROM pdf
                                                          UNION ALL SELECT version_id, text, 1 FROM word) GROUP BY ALL),
docs AS (SELECT c.document_id, t.text FROM doc_catalog c
         JOIN doc_versions v ON v.version_id = c.current_version_id AND v.document_id = c.document_id
         JOIN txt t ON t.version_id = v.version_id
         WHERE c.document_id IN (SELECT document_id FROM req)),
ch AS (SELECT document_id, i, substr(text, i, 1) AS c FROM docs, range(1, length(text) + 1) AS t(i)),
ch2 AS (SELECT *, contains({WS_CHARS_SQL}, c) AS ws FROM ch),
ch3 AS (SELECT *, coalesce(lag(ws) OVER (PARTITION BY document_id ORDER BY i), false) AS prev_ws FROM ch2),
norm AS (SELECT document_id, string_agg(CASE WHEN ws THEN ' ' ELSE lower(c) END, '' ORDER BY i) AS hay,
                list(i - 1 ORDER BY i) AS idx
         FROM ch3 WHERE NOT (ws AND prev_ws) GROUP BY ALL),
q AS (SELECT r.document_id, r.query, lower(regexp_replace({sql_trim("r.query")}, '{WS_CLASS_RE2}+', ' ', 'g')) AS q,
             n.hay, n.idx, d.text
      FROM req r JOIN norm n USING (document_id) JOIN docs d USING (document_id)),
m AS (
  WITH RECURSIVE s(document_id, query, k, pos) AS (
    SELECT document_id, query, 0, strpos(hay, q) - 1 FROM q WHERE strpos(hay, q) > 0
    UNION ALL
    SELECT s.document_id, s.query, s.k + 1, s.pos + length(q.q) + strpos(substr(q.hay, s.pos + length(q.q) + 1), q.q) - 1
    FROM s JOIN q ON q.document_id = s.document_id AND q.query = s.query
    WHERE strpos(substr(q.hay, s.pos + length(q.q) + 1), q.q) > 0)
  SELECT * FROM s),
tot AS (SELECT document_id, query, count(*) AS total FROM m GROUP BY ALL),
h AS (SELECT m.document_id, m.query, m.k, q.idx[m.pos + 1] AS st, q.idx[m.pos + length(q.q)] + 1 AS en, q.text
      FROM m JOIN q USING (document_id, query) WHERE m.k < 20),
c AS (SELECT *, greatest(st - 80, 0) AS cs, least(en + 80, length(text)) AS ce FROM h)
SELECT c.document_id, c.query, c.k::INTEGER AS hit, c.st::INTEGER AS start, c.en::INTEGER AS "end",
  substr(text, st + 1, en - st) AS excerpt,
  CASE WHEN cs > 0 THEN '…' ELSE '' END
    || {sql_trim(f"regexp_replace(substr(text, cs + 1, ce - cs), '{WS_CLASS_RE2}+', ' ', 'g')")}
    || CASE WHEN ce < length(text) THEN '…' ELSE '' END AS context,
  t.total::INTEGER AS total, t.total > least(t.total, 20) AS truncated
FROM c JOIN tot t USING (document_id, query)
"""


FIND_PHRASES_SQL = _find_phrases_sql()
