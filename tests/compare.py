"""Compare a Spark result with the same query stated in DuckDB SQL."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb
import numpy as np
import pandas as pd

TABLES = [
    "profiles", "projects", "folders", "doc_catalog", "doc_versions", "page_texts", "doc_runs",
    "edit_requests", "reviews", "review_cells", "grid_replies", "chat_messages", "pages", "workflows",
    "hidden_workflows",
]


def duck_connect(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        p = os.path.join(data_dir, f"{t}.parquet")
        if os.path.exists(p):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{p}')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, 9)
    if isinstance(v, (np.floating,)):
        return None if np.isnan(v) else round(float(v), 9)
    if isinstance(v, (np.integer,)):
        return int(v)
    if isinstance(v, (np.bool_,)):
        return bool(v)
    if isinstance(v, decimal.Decimal):
        return round(float(v), 6)
    if isinstance(v, pd.Timestamp):
        if v is pd.NaT:
            return None
        if v.tzinfo is not None:
            v = v.tz_convert("UTC").tz_localize(None)
        return v.to_pydatetime().replace(tzinfo=None)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, (np.ndarray, list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    if isinstance(v, dt.date) and not isinstance(v, dt.datetime):
        return v
    if v is pd.NaT:
        return None
    try:
        if pd.isna(v):
            return None
    except (TypeError, ValueError):
        pass
    return v


def rows_of(pdf: pd.DataFrame, columns: list[str]) -> list[tuple]:
    out = []
    for rec in pdf[columns].itertuples(index=False, name=None):
        out.append(tuple(_norm(v) for v in rec))
    return sorted(out, key=repr)


def _reference_rows(ref, cols: list[str]) -> list[tuple] | str:
    """Rows of a DuckDB result (exact Python values) or of a pandas frame."""
    if hasattr(ref, "fetchall"):
        names = [d[0] for d in ref.description]
        missing = [c for c in cols if c not in names]
        if missing:
            return f"reference lacks columns {missing}"
        idx = [names.index(c) for c in cols]
        return sorted((tuple(_norm(r[i]) for i in idx) for r in ref.fetchall()), key=repr)
    missing = [c for c in cols if c not in ref.columns]
    if missing:
        return f"reference lacks columns {missing}"
    return rows_of(ref, cols)


def compare(spark_df, reference, max_show: int = 5) -> tuple[bool, str]:
    """Compare a Spark result with a reference result (DuckDB cursor or pandas frame) as
    multisets of rows over the Spark result's columns."""
    cols = spark_df.columns
    b = _reference_rows(reference, cols)
    if isinstance(b, str):
        return False, b
    a = sorted((tuple(_norm(v) for v in r) for r in spark_df.select(*cols).collect()), key=repr)
    if a == b:
        return True, f"{len(a)} rows equal"
    sa, sb = set(a), set(b)
    only_a = [r for r in a if r not in sb][:max_show]
    only_b = [r for r in b if r not in sa][:max_show]
    return False, f"spark {len(a)} rows, reference {len(b)} rows\nonly spark: {only_a}\nonly reference: {only_b}"
