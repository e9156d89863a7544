import datetime as dt
import os
from quire.plans import files
from quire.sources import docx


def test_every_requested_draft_is_made(spark, sf01_dir):
    drafts = spark.read.parquet(os.path.join(sf01_dir, "drafts.parquet"))
    rows = files.draft_documents(spark, sf01_dir).collect()
    assert sorted(r.document_id for r in rows) == sorted(r.draft_id for r in drafts.select("draft_id").collect())
    assert all(r.size_bytes > 500 and r.filename.endswith(".docx") for r in rows)
