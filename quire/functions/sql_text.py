"""Building blocks for reference SQL (DuckDB dialect) used to test the operators."""

from __future__ import annotations

from quire.functions.text import WS_CHARS

# The white-space set of quire.functions.text as a DuckDB string expression.
WS_CHARS_SQL = "(" + " || ".join(f"chr({ord(c)})" for c in WS_CHARS) + ")"


def sql_trim(expr: str) -> str:
    return f"trim({expr}, {WS_CHARS_SQL})"


# Current cell per key: latest created_at, then larger cell_id.
CURRENT_CELLS_SQL = """
SELECT * EXCLUDE (_rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY review_id, document_id, column_index
                               ORDER BY created_at DESC, cell_id DESC) AS _rn
  FROM review_cells) WHERE _rn = 1
"""

PROJECT_ACCESS_CTE = """
SELECT project_id, owner_id AS user_id, true AS is_owner FROM projects
UNION ALL
SELECT DISTINCT s.project_id, p.user_id, false
FROM (SELECT project_id, owner_id, lower(unnest(shared_with)) AS e FROM projects) s
JOIN profiles p ON lower(p.email) = s.e
WHERE p.user_id <> s.owner_id
"""
