import datetime as dt
import json
import os

from pyspark.sql import functions as F

from quire.operators import extraction
from quire.plans import writes
from quire.schemas import TABLE_SCHEMAS, WORKFLOW_SCHEMAS
from quire.sources.tables import Tables, read_table, write_table


def test_writers(spark, sf01_dir, scratch_dir):
    t = Tables(spark, sf01_dir)
    def out(name):
        return os.path.join(scratch_dir, name)
    prof = writes.roll_credits(spark, sf01_dir, out("credits"))
    assert prof.count() == t.profiles.count()
    msgs = writes.hydrate_messages(spark, sf01_dir, out("hydrate"))
    assert msgs.count() == t.chat_messages.count()
    summary = writes.cascade_delete(spark, sf01_dir, t.projects.where(F.col("project_id") % 10 == 3), out("cascade"))
    left = spark.read.parquet(os.path.join(out("cascade"), "doc_catalog.parquet")).count()
    assert left == summary.where("table_name = 'doc_catalog'").first().remaining
    reqs = t.doc_catalog.where(F.col("document_id") % 5 == 0).select("document_id", F.lit(2).alias("count"),
                                                                       F.lit(None).cast("string").alias("name"))
    copies = writes.replicate_documents(spark, sf01_dir, reqs, out("copies"))
    cat = spark.read.parquet(os.path.join(out("copies"), "doc_catalog.parquet"))
    assert cat.count() > t.doc_catalog.count() and copies.count() > 0


def stored(spark, folder, **tables):
    """A table folder holding the given rows (dicts; absent fields are null)."""
    for name, rows in tables.items():
        write_table(spark.createDataFrame(rows, (TABLE_SCHEMAS | WORKFLOW_SCHEMAS)[name]), folder, name)
    return folder


def values(spark, folder, name, *columns):
    return sorted((tuple(r) for r in read_table(spark, folder, name).select(*columns).collect()), key=repr)


def test_reconciled_cells_are_written(spark, scratch_dir):
    columns = [{"index": 0, "name": "a"}, {"index": 2, "name": "b"}]
    data = stored(
        spark, os.path.join(scratch_dir, "in"), profiles=[{"user_id": 1, "email": "a@example.com"}], projects=[],
        doc_catalog=[{"document_id": d, "owner_id": 2 if d == 9 else 1} for d in (11, 12, 13, 9)],
        # 13 was dropped from the list; 12 is new and listed twice; 9 belongs to someone else.
        reviews=[{"review_id": 5, "owner_id": 1, "columns_config": columns, "document_ids": [12, 9, 11, 12]}],
        review_cells=[{"cell_id": i, "review_id": 5, "document_id": d, "column_index": 0, "status": "done", "content": "x"}
                      for i, d in ((1, 11), (2, 13))])
    out = os.path.join(scratch_dir, "out")
    writes.reconcile_grid(spark, data, out)
    assert values(spark, out, "reviews", "document_ids") == [([12, 11],)]
    assert values(spark, out, "review_cells", "document_id", "column_index", "status") == [
        (11, 0, "done"), (11, 2, "pending"), (12, 0, "pending"), (12, 0, "pending"), (12, 2, "pending"), (12, 2, "pending")]
    assert read_table(spark, out, "review_cells").select("cell_id").distinct().count() == 6


def test_rerun_cells_are_written_back(spark, scratch_dir):
    data = stored(
        spark, os.path.join(scratch_dir, "in"),
        review_cells=[{"cell_id": i, "review_id": 5, "document_id": i, "column_index": 0, "status": "done", "content": "old"} for i in (1, 2, 3)],
        grid_replies=[{"reply_id": i, "review_id": 5, "document_id": i, "column_index": 0, "reply_text": text}
                      for i, text in ((1, '{"summary": "new", "flag": "red"}'), (2, None))])
    out = os.path.join(scratch_dir, "out")
    writes.regenerate_cells(spark, data, out)
    assert values(spark, out, "review_cells", "cell_id", "status", "content") == [
        (1, "done", '{"summary":"new","flag":"red","reasoning":""}'), (2, "error", None), (3, "done", "old")]


def test_assigned_documents_are_written(spark, scratch_dir):
    data = stored(
        spark, os.path.join(scratch_dir, "in"),
        doc_catalog=[{"document_id": d, "project_id": p, "filename": f"{d}.pdf", "current_version_id": 10 * d}
                     for d, p in ((1, 7), (2, None), (3, 8), (4, 8))],
        doc_versions=[{"version_id": 10 * d, "document_id": d, "version_number": d, "storage_path": f"v{d}"} for d in (1, 2, 3)])
    out = os.path.join(scratch_dir, "out")
    requests = spark.createDataFrame([(d, 7) for d in (1, 2, 3, 4)], "document_id bigint, target_project_id bigint")
    writes.assign_to_project(spark, data, requests, out)
    assert values(spark, out, "doc_catalog", "filename", "project_id") == [
        ("1.pdf", 7), ("2.pdf", 7), ("3.pdf", 7), ("3.pdf", 8), ("4.pdf", 7), ("4.pdf", 8)]
    new = read_table(spark, out, "doc_catalog").where("filename = '3.pdf' and project_id = 7").select("document_id", "current_version_id")
    copied = read_table(spark, out, "doc_versions").join(new, "document_id")
    assert [(r.version_id == r.current_version_id, r.version_number, r.storage_path) for r in copied.collect()] == [(True, 3, "v3")]


def test_each_review_is_exported_as_one_file(spark, scratch_dir):
    columns = [{"index": 3, "name": "Second"}, {"index": 0, "name": 'The "first"'}]
    data = stored(
        spark, os.path.join(scratch_dir, "in"), doc_catalog=[{"document_id": d, "filename": f} for d, f in ((1, "b.pdf"), (2, "a.pdf"))],
        reviews=[{"review_id": r, "columns_config": columns, "document_ids": [1, 2]} for r in (5, 6)],
        review_cells=[{"cell_id": 1, "review_id": 5, "document_id": 1, "column_index": 3, "status": "done", "content": "yes"}])
    folder = os.path.join(writes.export_review_grids(spark, data, os.path.join(scratch_dir, "out")), "review_id=5")
    (file,) = [f for f in os.listdir(folder) if f.startswith("part-")]
    with open(os.path.join(folder, file), encoding="utf-8") as lines:
        assert lines.read().splitlines() == ['"filename","The ""first""","Second"', '"a.pdf","",""', '"b.pdf","","yes"']


def test_deleted_documents_and_folders(spark, scratch_dir):
    data = stored(
        spark, os.path.join(scratch_dir, "in"), folders=[
            {"folder_id": f, "project_id": 1, "parent_folder_id": p} for f, p in ((1, None), (2, 1), (3, 2), (4, None))],
        # Document 12 sits in a removed folder, 13 points at a version of the deleted 11.
        doc_catalog=[{"document_id": d, "folder_id": f, "current_version_id": v} for d, f, v in ((11, 4, 110), (12, 3, 120), (13, 4, 110))],
        doc_versions=[{"version_id": 10 * d, "document_id": d, "storage_path": f"v{d}", "pdf_storage_path": f"p{d}"} for d in (11, 12)],
        page_texts=[{"document_id": 11, "version_id": 110, "page": 1}], doc_runs=[], edit_requests=[],
        review_cells=[{"cell_id": d, "document_id": d} for d in (11, 12)])
    out = os.path.join(scratch_dir, "out")
    summary = writes.delete_documents(spark, data, spark.createDataFrame([(11,)], "document_id long"), spark.createDataFrame([(1,)], "folder_id long"), out)
    assert {r.table_name: (r.removed, r.changed, r.remaining) for r in summary.collect()} == {
        "doc_catalog": (1, 2, 2), "folders": (3, 0, 1), "doc_versions": (1, 0, 1), "page_texts": (1, 0, 0), "doc_runs": (0, 0, 0),
        "edit_requests": (0, 0, 0), "review_cells": (1, 0, 1)}
    assert values(spark, out, "doc_catalog", "document_id", "folder_id", "current_version_id") == [(12, None, 120), (13, 4, None)]
    assert values(spark, out, "_purge_paths", "storage_path", "pdf_storage_path") == [("v11", "p11")]


def test_only_owners_change_chats_and_reviews(spark, scratch_dir):
    data = stored(
        spark, os.path.join(scratch_dir, "in"), profiles=[{"user_id": 1, "display_name": "old"}, {"user_id": 2, "display_name": "kept"}],
        reviews=[{"review_id": r, "owner_id": 1, "title": "r"} for r in (5, 6)],
        review_cells=[{"cell_id": r, "review_id": r} for r in (5, 6)],
        chat_messages=[{"message_id": m, "chat_id": c, "chat_user_id": 2, "chat_review_id": r, "chat_title": "c"} for m, c, r in ((1, 7, 5), (2, 8, None), (3, 8, None), (4, 9, 6))])
    asked = spark.createDataFrame([("review", 5, "delete", 1, None), ("review", 6, "delete", 2, None), ("chat", 8, "rename", 2, "new"),
                                   ("profile", 1, "rename", 1, None), ("profile", 2, "delete", 2, None), ("chat", 99, "delete", 1, None)],
                                  "kind string, id long, op string, requested_by long, title string")
    out = os.path.join(scratch_dir, "out")
    refused = writes.apply_owner_changes(spark, data, asked, out)
    assert sorted((r.kind, r.id) for r in refused.collect()) == [("profile", 2), ("review", 6)]
    assert values(spark, out, "chat_messages", "message_id", "chat_title") == [(2, "new"), (3, "new"), (4, "c")]
    assert values(spark, out, "reviews", "review_id") == values(spark, out, "review_cells", "review_id") == [(6,)]
    assert values(spark, out, "profiles", "user_id", "display_name") == [(1, None), (2, "kept")]


def test_templates_answer_whole_projects(spark, scratch_dir):
    # Made-up contract text for the test.
    columns = [{"index": 0, "name": "Start", "format": "date"}, {"index": 4, "name": "Law", "format": "tag", "tags": ["French", "Swiss"]}]
    data = stored(
        spark, os.path.join(scratch_dir, "in"), projects=[{"project_id": 1, "owner_id": 9}],
        workflows=[{"workflow_id": 3, "title": "T", "type": "tabular", "is_system": True, "columns_config": columns},
                   {"workflow_id": 4, "title": "A", "type": "assistant", "is_system": True}],
        reviews=[{"review_id": i, "project_id": 1, "workflow_id": w} for i, w in enumerate((3, 3, 4))], review_cells=[],
        doc_catalog=[{"document_id": d, "project_id": 1, "current_version_id": 10 * d} for d in (1, 2)],
        doc_versions=[{"version_id": 10, "document_id": 1}], doc_runs=[],
        page_texts=[{"document_id": 1, "version_id": 10, "page": p, "text": t} for p, t in ((1, "Nothing here"), (2, "From 3 May 2025. Under Swiss law."))])
    out = os.path.join(scratch_dir, "out")
    (new,) = writes.run_templates(spark, data, out).collect()
    assert (new.owner_id, new.title, new.document_ids, new.workflow_id) == (9, "T", [1, 2], None)
    got = {(r.document_id, r.column_index): (r.review_id, r.status, json.loads(r.content)["summary"]) for r in read_table(spark, out, "review_cells").collect()}
    assert got == {(d, c): (new.review_id, "done", s) for d, c, s in (
        (1, 0, "3 May 2025 [[page:2||quote:From 3 May 2025]]"), (1, 4, "[[Swiss]] [[page:2||quote:Under Swiss law.]]"), (2, 0, "Not found"), (2, 4, "Not found"))}


def test_uploads_are_processed_before_they_are_ready(spark, scratch_dir):
    uploads = spark.createDataFrame([(1, 9, None, "a.PDF", 10), (2, 9, None, "b.docx", 0), (3, 9, None, "c.txt", 10)],
                                    "upload_id long, owner_id long, project_id long, filename string, size_bytes long").selectExpr(
        "*", "timestamp'2026-01-01' as uploaded_at")
    writes.ingest_uploads(spark, uploads, scratch_dir + "/out", "/store")
    first = spark.read.parquet(scratch_dir + "/out/catalog_updates/step=processing")
    assert {(r.filename, r.status) for r in first.collect()} == {("a.PDF", "processing"), ("b.docx", "processing")}
    assert {(r.filename, r.status) for r in spark.read.parquet(scratch_dir + "/out/doc_catalog.parquet").collect()} == {("a.PDF", "ready"), ("b.docx", "error")}
    assert [r.reject_reason for r in spark.read.parquet(scratch_dir + "/out/_rejected.parquet").collect()] == ["unsupported_type"]


def test_moves_and_refreshed_answers_are_written(spark, sf01_dir, scratch_dir):
    t = Tables(spark, sf01_dir)
    folder = t.folders.where("project_id is not null").orderBy("folder_id").first()
    moves = t.doc_catalog.where(F.col("project_id") == folder.project_id).select(
        F.lit("document").alias("item_kind"), F.col("document_id").alias("item_id"), F.lit(folder.folder_id).alias("target_folder_id"))
    assert all(r.accepted for r in writes.move_items(spark, sf01_dir, moves, scratch_dir + "/moves").collect())
    moved = spark.read.parquet(scratch_dir + "/moves/doc_catalog.parquet").where(F.col("project_id") == folder.project_id)
    assert {r.folder_id for r in moved.select("folder_id").distinct().collect()} <= {folder.folder_id}
    fresh = writes.refresh_outdated_answers(spark, sf01_dir, scratch_dir + "/fresh", dt.datetime(2028, 1, 1, tzinfo=dt.timezone.utc))
    table = spark.read.parquet(scratch_dir + "/fresh/review_cells.parquet")
    assert table.count() == t.review_cells.count()
    new = table.join(t.review_cells.select("cell_id", F.col("created_at").alias("old")), "cell_id").where("created_at <> old")
    assert new.count() == fresh.count() > 0
    assert extraction.refresh_outdated_answers(t.reviews, table, t.doc_catalog, t.doc_versions, t.projects, t.profiles, t.page_texts, t.doc_runs).isEmpty()
