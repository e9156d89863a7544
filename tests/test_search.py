import os
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from quire.operators import conversations
from quire.operators.grid import review_columns
from quire.schemas import TABLE_SCHEMAS
from tests import brute_search as brute


def test_golden_dice():
    assert brute.dice("night", "nacht") == 0.25
    assert abs(brute.dice("aaa", "aa") - 2 / 3) < 1e-12
    assert brute.dice("!!", "??") == 1.0


def test_only_wanted_labels_are_looked_up(spark):
    # Made-up chats for the test: three chats of one project with twenty documents.
    def table(name, rows):
        return spark.createDataFrame(rows, TABLE_SCHEMAS[name])

    day = datetime(2024, 1, 1)
    messages = table("chat_messages", [{"message_id": i, "chat_id": i, "chat_user_id": 9, "chat_project_id": 4, "role": "user"} for i in (1, 2, 3)])
    catalog = table("doc_catalog", [{"document_id": i, "project_id": 4, "owner_id": 9, "status": "ready", "filename": f"{i}.pdf",
                                     "created_at": day, "current_version_id": 100 + i} for i in range(20)])
    versions = table("doc_versions", [{"version_id": 100 + i, "document_id": i} for i in range(20)])
    wanted = spark.createDataFrame([(1, "doc-3"), (1, "doc-03"), (2, "doc-19"), (2, "doc-20"), (3, "lease")], "chat_id long, label string")
    got = conversations.document_context(messages, catalog, versions, table("folders", []), wanted).collect()
    assert sorted((r.chat_id, r.label, r.document_id) for r in got) == [(1, "doc-3", 3), (2, "doc-19", 19)]
