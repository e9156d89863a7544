"""Reference SQL (DuckDB) for edit anchoring: paragraphs are normalised character by
character (keeping each kept character's original offset), and candidates are counted by
testing every position, so overlapping hits and pure insertions are explicit."""

from quire.functions.sql_text import WS_CHARS_SQL
from quire.functions.text import WS_CLASS_RE2
from quire.operators.redline import FOLD_FROM, FOLD_TO


def _lit(s: str) -> str:
    return "'" + s.replace("'", "''") + "'"


_FOLD = f"translate({{x}}, {_lit(FOLD_FROM)}, {_lit(FOLD_TO)})"


def _norm(x: str) -> str:
    return f"regexp_replace({_FOLD.format(x=x)}, '{WS_CLASS_RE2}+', ' ', 'g')"


def _count(hay: str, f: str, b: str, a: str) -> str:
    cond = (f"substr({hay}, i + 1, length({f})) = {f} AND i + length({f}) <= length({hay}) "
            f"AND ({b} = '' OR (i >= length({b}) AND substr({hay}, i - length({b}) + 1, length({b})) = {b})) "
            f"AND ({a} = '' OR substr({hay}, i + length({f}) + 1, length({a})) = {a})")
    return f"list_filter(range(0, length({hay}) + 1), lambda i: {cond})"


ANCHOR_EDITS_SQL = f"""
WITH r AS (SELECT DISTINCT ON (version_id, para_idx, run_idx) * FROM doc_runs),
p AS (SELECT version_id, para_idx,
             string_agg(CASE WHEN kind IN ('plain', 'ins') THEN coalesce(text, '') ELSE '' END, '' ORDER BY run_idx) AS text
      FROM r GROUP BY ALL),
ch AS (SELECT version_id, para_idx, text, i, substr(text, i, 1) AS c FROM p, range(1, length(text) + 1) AS t(i)),
ch2 AS (SELECT *, contains({WS_CHARS_SQL}, {_FOLD.format(x="c")}) AS ws FROM ch),
ch3 AS (SELECT *, coalesce(lag(ws) OVER (PARTITION BY version_id, para_idx ORDER BY i), false) AS prev_ws FROM ch2),
offs AS (SELECT version_id, para_idx, list(i - 1 ORDER BY i) AS idx FROM ch3 WHERE NOT (ws AND prev_ws) GROUP BY ALL),
para AS (SELECT p.version_id, p.para_idx, p.text, {_norm("p.text")} AS hay, coalesce(o.idx, []::BIGINT[]) AS idx
         FROM p LEFT JOIN offs o USING (version_id, para_idx)),
e AS (SELECT request_id, version_id,
        CASE WHEN find_text = '' AND replace_text = '' THEN 'empty_edit'
             WHEN find_text = '' AND context_before = '' AND context_after = '' THEN 'needs_context' END AS invalid,
        {_norm("find_text")} AS f, {_norm("context_before")} AS b, {_norm("context_after")} AS a
      FROM edit_requests),
scored AS (
  SELECT e.request_id, x.para_idx,
    {_count("x.hay", "e.f", "e.b", "e.a")} AS c0, {_count("x.hay", "e.f", "e.b", "''")} AS c1,
    {_count("x.hay", "e.f", "''", "e.a")} AS c2, {_count("x.hay", "e.f", "''", "''")} AS c3
  FROM e JOIN para x USING (version_id) WHERE e.invalid IS NULL),
agg AS (
  SELECT request_id,
    {", ".join(f"max(len(c{k})) > 1 OR count(*) FILTER (WHERE len(c{k}) = 1) > 1 AS amb{k}, "
               f"count(*) FILTER (WHERE len(c{k}) = 1) = 1 AS one{k}, "
               f"arg_min(para_idx, para_idx) FILTER (WHERE len(c{k}) = 1) AS hp{k}, "
               f"arg_min(c{k}[1], para_idx) FILTER (WHERE len(c{k}) = 1) AS hs{k}" for k in range(4))}
  FROM scored GROUP BY request_id),
pick AS (
  SELECT request_id,
    CASE {" ".join(f"WHEN NOT amb{k} AND one{k} THEN hp{k}" for k in range(4))} END AS para_idx,
    CASE {" ".join(f"WHEN NOT amb{k} AND one{k} THEN hs{k}" for k in range(4))} END AS s,
    amb0 OR amb1 OR amb2 OR amb3 AS any_amb
  FROM agg),
res AS (
  SELECT e.request_id, e.version_id, e.invalid, e.f, k.para_idx, k.s, k.any_amb FROM e LEFT JOIN pick k USING (request_id)),
mapped AS (
  SELECT r.*, x.text, x.idx,
    CASE WHEN r.s < len(x.idx) THEN x.idx[r.s + 1] ELSE length(x.text) END AS st
  FROM res r LEFT JOIN para x ON x.version_id = r.version_id AND x.para_idx = r.para_idx)
SELECT request_id,
  CASE WHEN invalid IS NOT NULL THEN invalid WHEN para_idx IS NOT NULL THEN 'anchored'
       WHEN coalesce(any_amb, false) THEN 'ambiguous' ELSE 'not_found' END AS outcome,
  para_idx::INTEGER AS para_idx, st::INTEGER AS start,
  (CASE WHEN length(f) = 0 THEN st WHEN s + length(f) - 1 < len(idx) THEN idx[s + length(f)] + 1 ELSE length(text) END)::INTEGER AS "end",
  CASE WHEN para_idx IS NOT NULL THEN substr(text, st + 1,
       (CASE WHEN length(f) = 0 THEN st WHEN s + length(f) - 1 < len(idx) THEN idx[s + length(f)] + 1 ELSE length(text) END) - st)
  END AS original_find
FROM mapped
"""


def _prefix_len(a: str, b: str) -> str:
    """Length of the common prefix of two strings."""
    return (f"coalesce(list_position(list_transform(range(1, least(length({a}), length({b})) + 1), "
            f"lambda k: substr({a}, k, 1) = substr({b}, k, 1)), false) - 1, least(length({a}), length({b})))")


REDLINE_PLAN_CTE = f"""
WITH anc AS ({ANCHOR_EDITS_SQL}),
j AS (SELECT a.*, e.message_id, e.version_id, e.document_id, e.edit_idx, e.replace_text
      FROM anc a JOIN edit_requests e USING (request_id)),
p1 AS (SELECT *, {_prefix_len("original_find", "replace_text")} AS pf FROM j WHERE outcome = 'anchored'),
p2 AS (SELECT *, least({_prefix_len("reverse(substr(original_find, pf + 1))", "reverse(substr(replace_text, pf + 1))")},
                      least(length(original_find), length(replace_text)) - pf) AS sf FROM p1),
mn AS (SELECT *, substr(original_find, pf + 1, length(original_find) - pf - sf) AS deleted_text,
              substr(replace_text, pf + 1, length(replace_text) - pf - sf) AS inserted_text, start + pf AS del_start FROM p2),
mn2 AS (SELECT *, del_start + length(deleted_text) AS del_end,
               CASE WHEN deleted_text <> '' THEN 1 ELSE 0 END AS nd, CASE WHEN inserted_text <> '' THEN 1 ELSE 0 END AS ni FROM mn),
base AS (SELECT version_id, max(TRY_CAST(regexp_extract(w_id, '^(\\d+)', 1) AS BIGINT)) AS base
         FROM doc_runs WHERE kind IN ('ins', 'del') GROUP BY ALL),
ids AS (SELECT m.*, coalesce(b.base, 0) + coalesce(sum(nd + ni) OVER (PARTITION BY message_id ORDER BY edit_idx, request_id
                                                ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) + 1 AS nxt
        FROM mn2 m LEFT JOIN base b USING (version_id)),
ch AS (SELECT *, row_number() OVER (PARTITION BY message_id, para_idx ORDER BY edit_idx, request_id) AS rn FROM ids),
walk AS (
  WITH RECURSIVE w(message_id, para_idx, rn, acc, request_id, kept) AS (
    SELECT message_id, para_idx, rn, [{{'s': del_start, 'e': del_end}}], request_id, true FROM ch WHERE rn = 1
    UNION ALL
    SELECT c.message_id, c.para_idx, c.rn,
      CASE WHEN len(list_filter(w.acc, lambda x: NOT (c.del_end <= x.s OR c.del_start >= x.e))) > 0 THEN w.acc
           ELSE list_append(w.acc, {{'s': c.del_start, 'e': c.del_end}}) END,
      c.request_id, len(list_filter(w.acc, lambda x: NOT (c.del_end <= x.s OR c.del_start >= x.e))) = 0
    FROM w JOIN ch c ON c.message_id = w.message_id AND c.para_idx = w.para_idx AND c.rn = w.rn + 1)
  SELECT request_id, kept FROM w),
plan AS (
  SELECT a.request_id, a.outcome AS anchor_outcome, c.para_idx, c.del_start, c.del_end, c.deleted_text, c.inserted_text,
         CASE WHEN c.nd = 1 THEN CAST(c.nxt AS VARCHAR) END AS del_w_id,
         CASE WHEN c.ni = 1 THEN CAST(c.nxt + c.nd AS VARCHAR) END AS ins_w_id, k.kept
  FROM anc a LEFT JOIN ch c USING (request_id) LEFT JOIN walk k USING (request_id))
"""

REDLINE_DOCUMENTS_SQL = REDLINE_PLAN_CTE + """,
o AS (SELECT *, CASE WHEN anchor_outcome = 'anchored' THEN CASE WHEN kept THEN 'applied' ELSE 'overlap' END
                     ELSE anchor_outcome END AS outcome FROM plan)
SELECT request_id, outcome,
  CASE WHEN outcome = 'applied' THEN para_idx END::INTEGER AS para_idx,
  CASE WHEN outcome = 'applied' THEN del_start END::INTEGER AS del_start,
  CASE WHEN outcome = 'applied' THEN del_end END::INTEGER AS del_end,
  CASE WHEN outcome = 'applied' THEN deleted_text END AS deleted_text,
  CASE WHEN outcome = 'applied' THEN inserted_text END AS inserted_text,
  CASE WHEN outcome IN ('applied', 'overlap') THEN del_w_id END AS del_w_id,
  CASE WHEN outcome IN ('applied', 'overlap') THEN ins_w_id END AS ins_w_id
FROM o
"""

COMMIT_EDIT_VERSIONS_SQL = f"""
WITH rd AS ({REDLINE_DOCUMENTS_SQL}),
applied AS (SELECT e.message_id, e.document_id, count(*) AS n FROM rd JOIN edit_requests e USING (request_id)
            WHERE rd.outcome = 'applied' GROUP BY ALL),
firsts AS (SELECT message_id, document_id, min(requested_at) AS t FROM edit_requests GROUP BY ALL),
turns AS (SELECT a.*, f.t FROM applied a JOIN firsts f USING (message_id, document_id)
          JOIN doc_catalog c ON c.document_id = a.document_id AND c.file_type = 'docx'),
hi AS (SELECT document_id, max(version_number) AS hi FROM doc_versions
       WHERE source IN ('upload', 'user_upload', 'assistant_edit') GROUP BY ALL),
latest AS (SELECT document_id, display_name FROM (
             SELECT *, row_number() OVER (PARTITION BY document_id ORDER BY created_at DESC, version_id DESC) AS rn
             FROM doc_versions) WHERE rn = 1)
SELECT t.message_id, t.document_id,
  (coalesce(h.hi, 1) + row_number() OVER (PARTITION BY t.document_id ORDER BY t.t, t.message_id))::INTEGER AS version_number,
  'assistant_edit' AS source, l.display_name, t.n::INTEGER AS n_edits
FROM turns t LEFT JOIN hi h USING (document_id) LEFT JOIN latest l USING (document_id)
"""

EDIT_TURN_OUTCOMES_SQL = f"""
WITH rd AS ({REDLINE_DOCUMENTS_SQL}),
cv AS ({COMMIT_EDIT_VERSIONS_SQL}),
o AS (SELECT e.message_id, any_value(e.document_id) AS document_id, count(*) AS requests,
        count(*) FILTER (WHERE outcome = 'applied') AS applied, count(*) FILTER (WHERE outcome = 'ambiguous') AS ambiguous,
        count(*) FILTER (WHERE outcome = 'not_found') AS not_found, count(*) FILTER (WHERE outcome = 'overlap') AS overlap,
        count(*) FILTER (WHERE outcome IN ('empty_edit', 'needs_context')) AS invalid
      FROM rd JOIN edit_requests e USING (request_id) GROUP BY e.message_id)
SELECT o.*, EXISTS (SELECT 1 FROM cv WHERE cv.message_id = o.message_id) AS committed FROM o
"""

MINIMISE_EDITS_SQL = REDLINE_PLAN_CTE + """
SELECT request_id, para_idx::INTEGER AS para_idx, del_start::INTEGER AS del_start, del_end::INTEGER AS del_end,
       deleted_text, inserted_text
FROM plan WHERE anchor_outcome = 'anchored'
"""

ASSIGN_CHANGE_IDS_SQL = REDLINE_PLAN_CTE + """
SELECT request_id, del_w_id, ins_w_id FROM plan WHERE anchor_outcome = 'anchored'
"""

DROP_OVERLAPPING_EDITS_SQL = REDLINE_PLAN_CTE + """
SELECT request_id, para_idx::INTEGER AS para_idx, kept FROM plan WHERE anchor_outcome = 'anchored'
"""

APPLY_EDITS_SQL = f"""
WITH rd AS ({REDLINE_DOCUMENTS_SQL}),
k AS (SELECT e.message_id, e.version_id, e.edit_idx, rd.* FROM rd JOIN edit_requests e USING (request_id)
      WHERE rd.outcome = 'applied'),
r AS (SELECT DISTINCT ON (version_id, para_idx, run_idx) * FROM doc_runs),
p AS (SELECT version_id, para_idx,
             string_agg(CASE WHEN kind IN ('plain', 'ins') THEN coalesce(text, '') ELSE '' END, '' ORDER BY run_idx) AS before
      FROM r GROUP BY ALL),
s AS (SELECT k.*, coalesce(p.before, '') AS before,
             coalesce(lag(k.del_end) OVER (PARTITION BY k.message_id, k.para_idx ORDER BY k.del_start, k.edit_idx), 0) AS prev_end
      FROM k LEFT JOIN p USING (version_id, para_idx)),
g AS (SELECT message_id, version_id, para_idx, any_value(before) AS before, count(*) AS n,
             string_agg(substr(before, prev_end + 1, del_start - prev_end) || inserted_text, '' ORDER BY del_start, edit_idx) AS body,
             max(del_end) AS last_end
      FROM s GROUP BY ALL)
SELECT message_id, version_id, para_idx::INTEGER AS para_idx, before AS accepted_before,
       body || substr(before, last_end + 1) AS accepted_after, n::INTEGER AS n_changes
FROM g
"""
