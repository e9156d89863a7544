"""Reference SQL (DuckDB) for the table validation job."""

from quire.schemas import CELL_STATUSES, DOCUMENT_STATUSES, MESSAGE_ROLES, RUN_KINDS, VERSION_SOURCES

_FIRST = {"profiles": "user_id", "projects": "project_id", "folders": "folder_id", "doc_catalog": "document_id",
          "doc_versions": "version_id", "page_texts": "document_id", "doc_runs": "document_id",
          "edit_requests": "request_id", "reviews": "review_id", "review_cells": "cell_id", "grid_replies": "reply_id",
          "chat_messages": "message_id"}


def _enum(table, column, allowed):
    vals = ", ".join(f"'{v}'" for v in allowed)
    return (f"SELECT '{table}' AS table_name, '{column}' AS column_name, 'enum' AS rule, CAST({_FIRST[table]} AS VARCHAR) AS key_value, "
            f"{column} AS bad_value, count(*) AS n FROM {table} WHERE {column} IS NOT NULL AND {column} NOT IN ({vals}) GROUP BY ALL")


def _dup(table):
    k = _FIRST[table]
    return (f"SELECT '{table}', '{k}', 'duplicate', CAST({k} AS VARCHAR), CAST({k} AS VARCHAR), count(*) FROM {table} "
            f"GROUP BY {k} HAVING count(*) > 1")


def _orphan(child, column, parent, pkey):
    return (f"SELECT '{child}', '{column}', 'orphan', CAST(c.{_FIRST[child]} AS VARCHAR), CAST(c.{column} AS VARCHAR), count(*) "
            f"FROM {child} c WHERE c.{column} IS NOT NULL AND c.{column} NOT IN (SELECT {pkey} FROM {parent} WHERE {pkey} IS NOT NULL) "
            f"GROUP BY ALL")


LOAD_VALIDATE_TABLES_SQL = "\nUNION ALL\n".join(
    [_enum("doc_catalog", "status", DOCUMENT_STATUSES), _enum("doc_versions", "source", VERSION_SOURCES),
     _enum("review_cells", "status", CELL_STATUSES), _enum("doc_runs", "kind", RUN_KINDS),
     _enum("chat_messages", "role", MESSAGE_ROLES)]
    + [_dup(t) for t in _FIRST if t not in ("page_texts", "doc_runs")]
    + [_orphan(*r) for r in [
        ("projects", "owner_id", "profiles", "user_id"), ("doc_catalog", "owner_id", "profiles", "user_id"),
        ("doc_catalog", "project_id", "projects", "project_id"), ("folders", "project_id", "projects", "project_id"),
        ("doc_catalog", "folder_id", "folders", "folder_id"), ("folders", "parent_folder_id", "folders", "folder_id"),
        ("doc_versions", "document_id", "doc_catalog", "document_id"),
        ("review_cells", "document_id", "doc_catalog", "document_id"),
        ("doc_catalog", "current_version_id", "doc_versions", "version_id"),
        ("review_cells", "review_id", "reviews", "review_id")]])
