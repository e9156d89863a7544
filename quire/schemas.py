"""Declared schemas of the twelve service tables.

Reading with an explicit schema keeps scans typed and stable across files, lets Parquet
prune columns, and never pays for schema inference on a large dataset.
"""

from __future__ import annotations

COLUMN_STRUCT = "STRUCT<index: INT, name: STRING, prompt: STRING, format: STRING, tags: ARRAY<STRING>>"

EVENT_STRUCT = (
    "STRUCT<type: STRING, text: STRING, filename: STRING, document_id: BIGINT, version_id: BIGINT, "
    "version_number: INT, query: STRING, total_matches: INT, count: INT, workflow_id: BIGINT, title: STRING>"
)

FILE_STRUCT = "STRUCT<filename: STRING, document_id: BIGINT>"

ANNOTATION_STRUCT = (
    "STRUCT<kind: STRING, ref: INT, doc_label: STRING, document_id: BIGINT, version_id: BIGINT, page: STRING, "
    "quote: STRING, edit_request_id: BIGINT, status: STRING>"
)

TABLE_SCHEMAS: dict[str, str] = {
    "profiles": (
        "user_id BIGINT, email STRING, display_name STRING, organisation STRING, tier STRING, "
        "credits_used INT, credits_reset_at TIMESTAMP, tabular_model STRING, created_at TIMESTAMP"
    ),
    "projects": (
        "project_id BIGINT, owner_id BIGINT, name STRING, cm_number STRING, visibility STRING, "
        "shared_with ARRAY<STRING>, created_at TIMESTAMP, updated_at TIMESTAMP"
    ),
    "folders": (
        "folder_id BIGINT, project_id BIGINT, owner_id BIGINT, name STRING, parent_folder_id BIGINT, "
        "created_at TIMESTAMP"
    ),
    "doc_catalog": (
        "document_id BIGINT, project_id BIGINT, owner_id BIGINT, folder_id BIGINT, filename STRING, "
        "file_type STRING, size_bytes BIGINT, page_count INT, status STRING, current_version_id BIGINT, "
        "created_at TIMESTAMP, updated_at TIMESTAMP"
    ),
    "doc_versions": (
        "version_id BIGINT, document_id BIGINT, storage_path STRING, pdf_storage_path STRING, source STRING, "
        "version_number INT, display_name STRING, created_at TIMESTAMP"
    ),
    "page_texts": "document_id BIGINT, version_id BIGINT, page INT, text STRING",
    "doc_runs": (
        "document_id BIGINT, version_id BIGINT, para_idx INT, run_idx INT, kind STRING, w_id STRING, "
        "props STRING, text STRING"
    ),
    "edit_requests": (
        "request_id BIGINT, message_id BIGINT, document_id BIGINT, version_id BIGINT, edit_idx INT, "
        "find_text STRING, replace_text STRING, context_before STRING, context_after STRING, reason STRING, "
        "requested_at TIMESTAMP"
    ),
    "reviews": (
        f"review_id BIGINT, project_id BIGINT, owner_id BIGINT, title STRING, columns_config ARRAY<{COLUMN_STRUCT}>, "
        "document_ids ARRAY<BIGINT>, workflow_id BIGINT, practice STRING, shared_with ARRAY<STRING>, "
        "created_at TIMESTAMP, updated_at TIMESTAMP"
    ),
    "review_cells": (
        "cell_id BIGINT, review_id BIGINT, document_id BIGINT, column_index INT, content STRING, status STRING, "
        "created_at TIMESTAMP"
    ),
    "grid_replies": (
        "reply_id BIGINT, review_id BIGINT, document_id BIGINT, column_index INT, requested_at TIMESTAMP, "
        "received_at TIMESTAMP, reply_text STRING, error STRING"
    ),
    "chat_messages": (
        "message_id BIGINT, chat_id BIGINT, chat_user_id BIGINT, chat_project_id BIGINT, chat_review_id BIGINT, "
        f"chat_title STRING, chat_created_at TIMESTAMP, role STRING, text STRING, events ARRAY<{EVENT_STRUCT}>, "
        f"files ARRAY<{FILE_STRUCT}>, annotations ARRAY<{ANNOTATION_STRUCT}>, created_at TIMESTAMP"
    ),
}

SHARE_STRUCT = "STRUCT<shared_by_id: BIGINT, shared_with_email: STRING, allow_edit: BOOLEAN, created_at: TIMESTAMP>"

# Saved prompts and column templates (workflows) and where they are used.
WORKFLOW_SCHEMAS: dict[str, str] = {
    "workflows": (
        "workflow_id BIGINT, owner_id BIGINT, title STRING, type STRING, prompt_md STRING, "
        f"columns_config ARRAY<{COLUMN_STRUCT}>, practice STRING, is_system BOOLEAN, shares ARRAY<{SHARE_STRUCT}>, "
        "created_at TIMESTAMP"
    ),
    "hidden_workflows": "hidden_id BIGINT, user_id BIGINT, workflow_id BIGINT, created_at TIMESTAMP",
    "message_workflows": "message_id BIGINT, workflow_id BIGINT, title STRING",
}

SECTION_STRUCT = (
    "STRUCT<heading: STRING, level: INT, content: STRING, page_break: BOOLEAN, "
    "table: STRUCT<headers: ARRAY<STRING>, rows: ARRAY<ARRAY<STRING>>>>"
)

# Documents that the assistant drafts, as requested.
DRAFT_SCHEMAS: dict[str, str] = {
    "drafts": (
        f"draft_id BIGINT, owner_id BIGINT, project_id BIGINT, title STRING, sections ARRAY<{SECTION_STRUCT}>, "
        "requested_at TIMESTAMP"
    ),
}

# Closed vocabularies of the service, checked by the validation job.
DOCUMENT_STATUSES = ("pending", "processing", "ready", "error")
VERSION_SOURCES = ("upload", "user_upload", "assistant_edit", "user_accept", "user_reject", "generated")
CELL_STATUSES = ("pending", "generating", "done", "error")
RUN_KINDS = ("plain", "ins", "del", "opaque")
MESSAGE_ROLES = ("user", "assistant")
FLAGS = ("green", "yellow", "red", "grey")
