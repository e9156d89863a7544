"""Jobs that write their changes as new table snapshots in an output folder.

Every job reads the tables of ``data_dir``, computes its changes with the operators, and
writes the changed tables under ``out_dir`` (never over its input).  Ids of rows a job
creates are hashes of natural keys, so a rerun writes the same rows.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quire.functions.cells import CELL_KEY, current_cells
from quire.operators import access, catalog, changes, conversations, extraction, grid
from quire.plans.fill_job import merge_cells, new_cell_id
from quire.session import cut_lineage
from quire.sources import uploads as upload_ops
from quire.sources.tables import Tables, write_table


def _now(as_of: dt.datetime | None) -> F.Column:
    return F.lit(as_of or dt.datetime.now(dt.timezone.utc)).cast("timestamp")


def roll_credits(spark: SparkSession, data_dir: str, out_dir: str, as_of: dt.datetime = access.DEFAULT_AS_OF) -> DataFrame:
    """Profiles with monthly credits rolled as of ``as_of``."""
    t = Tables(spark, data_dir)
    rolled = access.roll_credits(t.profiles, as_of).select("user_id", F.col("credits_used").alias("_u"),
                                                           F.col("credits_reset_at").alias("_r"))
    out = t.profiles.join(rolled, "user_id").withColumn("credits_used", F.col("_u")).withColumn("credits_reset_at", F.col("_r"))
    write_table(out.select(*t.profiles.columns), out_dir, "profiles")
    return spark.read.parquet(os.path.join(out_dir, "profiles.parquet"))


def hydrate_messages(spark: SparkSession, data_dir: str, out_dir: str) -> DataFrame:
    """Messages with version numbers in their nested events refreshed from the versions table."""
    t = Tables(spark, data_dir)
    write_table(conversations.hydrate_messages(t.chat_messages, t.doc_versions), out_dir, "chat_messages")
    return spark.read.parquet(os.path.join(out_dir, "chat_messages.parquet"))


def _csv_field(c: F.Column) -> F.Column:
    return F.concat(F.lit('"'), F.replace(F.coalesce(c, F.lit("")), F.lit('"'), F.lit('""')), F.lit('"'))


def export_review_grids(spark: SparkSession, data_dir: str, out_dir: str) -> str:
    """One wide CSV file per review, in ``out_dir/grids/review_id=N``: the header (filename, then
    the column names in index order) and one line per row document, by filename.

    A review's lines are sorted into its file without being held in memory together."""
    t = Tables(spark, data_dir)
    long = grid.export_review_grid(t.reviews, t.review_cells, t.doc_catalog)
    rows = long.groupBy("review_id", "document_id", "filename").agg(
        F.array_sort(F.collect_list(F.struct("column_index", "value"))).alias("v"))
    cols = grid.review_columns(t.reviews).dropDuplicates(["review_id", "column_index"]).groupBy("review_id").agg(
        F.array_sort(F.collect_list(F.struct("column_index", F.col("name").alias("value")))).alias("v"))
    header = cols.select("review_id", F.lit(None).cast("bigint").alias("document_id"), F.lit("filename").alias("filename"), "v")
    line = F.concat_ws(",", _csv_field(F.col("filename")), F.array_join(F.transform("v", lambda x: _csv_field(x["value"])), ","))
    order = ["review_id", F.col("document_id").isNotNull(), "filename", "document_id"]
    lines = header.unionByName(rows).repartition("review_id").sortWithinPartitions(*order).select("review_id", line.alias("value"))
    path = os.path.join(out_dir, "grids")
    lines.write.partitionBy("review_id").text(path)
    return path


def cascade_delete(spark: SparkSession, data_dir: str, deleted_projects: DataFrame, out_dir: str) -> DataFrame:
    """Every table without the removed rows, the storage paths to purge, and the counts."""
    t = Tables(spark, data_dir)
    summary, remaining, purge = catalog.cascade_delete({n: getattr(t, n) for n in catalog.CASCADE_TABLES}, deleted_projects)
    for name, df in remaining.items():
        write_table(df, out_dir, name)
    purge.write.parquet(os.path.join(out_dir, "_purge_paths.parquet"))
    summary.write.parquet(os.path.join(out_dir, "_summary.parquet"))
    return spark.read.parquet(os.path.join(out_dir, "_summary.parquet"))


def apply_project_changes(spark: SparkSession, data_dir: str, changes: DataFrame, out_dir: str) -> DataFrame:
    """The merged projects table and the refused changes, each written once."""
    t = Tables(spark, data_dir)
    merged, refused = catalog.apply_changes(t.projects, changes)
    keep = t.projects.drop("owner_id", "name", "cm_number", "shared_with", "updated_at")
    full = merged.join(keep, "project_id", "left").withColumn("created_at", F.coalesce("created_at", "updated_at")).select(
        *t.projects.columns)
    write_table(full, out_dir, "projects")
    refused.write.parquet(os.path.join(out_dir, "_refused.parquet"))
    return spark.read.parquet(os.path.join(out_dir, "projects.parquet"))


def ingest_uploads(spark: SparkSession, uploads: DataFrame, out_dir: str, storage_root: str) -> DataFrame:
    """Catalog rows and version 1 for accepted uploads; rejected uploads with their reason.

    Documents are first written as ``processing`` (``catalog_updates/step=processing``), then, once
    their versions are stored, as ``ready`` or ``error`` to the catalog."""
    results = upload_ops.ingest_uploads(uploads)
    cat, versions, rejected = upload_ops.admitted_rows(uploads, results, storage_root)
    admitted = os.path.join(out_dir, "catalog_updates", "step=processing")
    cat.write.parquet(admitted)
    write_table(versions, out_dir, "doc_versions")
    stored = spark.read.parquet(os.path.join(out_dir, "doc_versions.parquet"))
    write_table(upload_ops.processed(spark.read.parquet(admitted), stored), out_dir, "doc_catalog")
    rejected.write.parquet(os.path.join(out_dir, "_rejected.parquet"))
    return results


def append_versions(spark: SparkSession, data_dir: str, uploads: DataFrame, out_dir: str,
                    as_of: dt.datetime | None = None) -> DataFrame:
    """New version rows for accepted uploads, pointers moved, documents renamed when a
    display name was given."""
    t = Tables(spark, data_dir)
    res = catalog.append_versions(t.doc_catalog, t.doc_versions, uploads)
    ok = res.where("accepted").join(uploads.select("document_id", "file_name"), "document_id")
    vid = F.abs(F.xxhash64(F.lit("upload-version"), "document_id", "version_number"))
    new_versions = ok.select(
        vid.alias("version_id"), "document_id",
        F.concat(F.lit("documents/"), F.col("document_id").cast("string"), F.lit("/"), vid.cast("string"), F.lit("/"),
                 F.col("file_name")).alias("storage_path"),
        F.lit(None).cast("string").alias("pdf_storage_path"), "source", "version_number",
        F.col("version_display_name").alias("display_name"), _now(as_of).alias("created_at"))
    write_table(t.doc_versions.unionByName(new_versions), out_dir, "doc_versions")
    moves = ok.select("document_id", vid.alias("_vid"), "new_filename")
    cat = t.doc_catalog.join(moves, "document_id", "left").withColumn(
        "current_version_id", F.coalesce("_vid", "current_version_id")).withColumn(
        "filename", F.coalesce("new_filename", "filename"))
    write_table(cat.select(*t.doc_catalog.columns), out_dir, "doc_catalog")
    return res


def replicate_documents(spark: SparkSession, data_dir: str, requests: DataFrame, out_dir: str,
                        as_of: dt.datetime | None = None) -> DataFrame:
    """New catalog and version rows for every copy; each copy's only version points at the
    source's active content (never an older version)."""
    t = Tables(spark, data_dir)
    copies = catalog.replicate_documents(t.doc_catalog, t.doc_versions, requests)
    active = catalog.pointed_versions(t.doc_catalog, t.doc_versions, ["storage_path", "pdf_storage_path"]).select(
        F.col("document_id").alias("source_document_id"), "owner_id", "project_id", "folder_id", "file_type", "size_bytes",
        "page_count", "storage_path", "pdf_storage_path")
    j = copies.join(active.where(F.col("storage_path").isNotNull()), "source_document_id")
    doc_id = F.abs(F.xxhash64(F.lit("copy"), "source_document_id", "copy_no"))
    ver_id = F.abs(F.xxhash64(F.lit("copy-version"), "source_document_id", "copy_no"))
    ts = _now(as_of)
    new_cat = j.select(doc_id.alias("document_id"), "project_id", "owner_id", "folder_id", "filename", "file_type", "size_bytes",
                       "page_count", F.lit("ready").alias("status"), ver_id.alias("current_version_id"), ts.alias("created_at"),
                       ts.alias("updated_at"))
    new_ver = j.select(ver_id.alias("version_id"), doc_id.alias("document_id"), "storage_path", "pdf_storage_path",
                       F.lit("upload").alias("source"), F.lit(1).alias("version_number"),
                       F.lit(None).cast("string").alias("display_name"), ts.alias("created_at"))
    write_table(t.doc_catalog.unionByName(new_cat), out_dir, "doc_catalog")
    write_table(t.doc_versions.unionByName(new_ver), out_dir, "doc_versions")
    return copies


def reconcile_grid(spark: SparkSession, data_dir: str, out_dir: str, as_of: dt.datetime | None = None) -> DataFrame:
    """Cells without those of documents dropped from their review's list and with the missing
    pending ones, and reviews whose lists hold only the admitted documents, each once."""
    t = Tables(spark, data_dir)
    inputs = (t.reviews, t.review_cells, t.doc_catalog, t.projects, t.profiles)
    docs = grid.reconciled_documents(*inputs)
    result = grid.reconcile_grid(*inputs)
    added = result.where("origin = 'added'").select(*CELL_KEY, F.explode(F.sequence(F.lit(1), F.col("n_added"))).alias("copy"))
    pending = added.select(
        new_cell_id([*CELL_KEY, "copy"]).alias("cell_id"), *CELL_KEY, F.lit(None).cast("string").alias("content"),
        F.lit("pending").alias("status"), _now(as_of).alias("created_at"))
    kept = t.review_cells.join(docs, ["review_id", "document_id"], "left_semi")
    write_table(kept.unionByName(pending), out_dir, "review_cells")
    admitted = docs.groupBy("review_id").agg(F.collect_set("document_id").alias("_d"))
    listed = F.array_intersect("document_ids", F.coalesce("_d", F.array().cast("array<bigint>")))
    write_table(t.reviews.join(admitted, "review_id", "left").withColumn("document_ids", listed).select(*t.reviews.columns),
                out_dir, "reviews")
    return result


def regenerate_cells(spark: SparkSession, data_dir: str, out_dir: str, as_of: dt.datetime | None = None) -> DataFrame:
    """The cells table with the outcome of every single-cell rerun."""
    t = Tables(spark, data_dir)
    result = grid.regenerate_cells(t.grid_replies)
    content = F.when(F.col("status") == "done", F.to_json(F.struct("summary", "flag", "reasoning")))
    cells = result.select(new_cell_id().alias("cell_id"), *CELL_KEY, content.alias("content"), "status", _now(as_of).alias("created_at"))
    write_table(merge_cells(t.review_cells, cells), out_dir, "review_cells")
    return result


def assign_to_project(spark: SparkSession, data_dir: str, requests: DataFrame, out_dir: str,
                      as_of: dt.datetime | None = None) -> DataFrame:
    """Catalog and versions after assigning documents (document_id, target_project_id): moved
    ones change their project; copies are new documents whose only version repeats the source's
    current one.  A copy of a document whose current version is missing has no version."""
    t = Tables(spark, data_dir)
    result = catalog.assign_to_project(t.doc_catalog, t.doc_versions, requests)
    ts = _now(as_of)
    moved = result.where("outcome = 'moved'").select("document_id", F.col("target_project_id").alias("_p"))
    stored = t.doc_catalog.join(moved, "document_id", "left").withColumn("project_id", F.coalesce("_p", "project_id")).withColumn(
        "updated_at", F.when(F.col("_p").isNotNull(), ts).otherwise(F.col("updated_at"))).select(*t.doc_catalog.columns)
    sources = result.where("outcome = 'copied'").select(
        "document_id", "target_project_id", F.abs(F.xxhash64(F.lit("assigned"), "document_id", "target_project_id")).alias("_doc"),
        F.abs(F.xxhash64(F.lit("assigned-version"), "document_id", "target_project_id")).alias("_ver"))
    current = t.doc_catalog.select("document_id", F.col("current_version_id").alias("version_id"))
    versions = t.doc_versions.join(current, ["document_id", "version_id"]).join(sources, "document_id").withColumn(
        "document_id", F.col("_doc")).withColumn("version_id", F.col("_ver")).withColumn("created_at", ts).select(*t.doc_versions.columns)
    has_version = versions.select(F.col("document_id").alias("_doc"), F.col("version_id").alias("_copied"))
    copies = t.doc_catalog.join(sources, "document_id").join(has_version, "_doc", "left").withColumns({
        "document_id": F.col("_doc"), "project_id": F.col("target_project_id"), "folder_id": F.lit(None).cast("bigint"),
        "current_version_id": F.col("_copied"), "created_at": ts, "updated_at": ts}).select(*t.doc_catalog.columns)
    write_table(stored.unionByName(copies), out_dir, "doc_catalog")
    write_table(t.doc_versions.unionByName(versions), out_dir, "doc_versions")
    return result


def delete_documents(spark: SparkSession, data_dir: str, documents: DataFrame, folders: DataFrame, out_dir: str) -> DataFrame:
    """Every table without the rows of deleted documents and folders, the storage paths to
    purge, and the counts."""
    t = Tables(spark, data_dir)
    summary, remaining, purge = changes.delete_documents({n: getattr(t, n) for n in changes.DOCUMENT_TABLES}, documents, folders)
    for name, df in remaining.items():
        write_table(df, out_dir, name)
    write_table(purge, out_dir, "_purge_paths")
    write_table(summary, out_dir, "_summary")
    return spark.read.parquet(os.path.join(out_dir, "_summary.parquet"))


def apply_owner_changes(spark: SparkSession, data_dir: str, requests: DataFrame, out_dir: str) -> DataFrame:
    """Chats, reviews, cells and profiles after the requested changes; returns the refused ones."""
    t = Tables(spark, data_dir)
    tables, refused = changes.apply_owner_changes(t.chat_messages, t.reviews, t.review_cells, t.profiles, requests)
    for name, df in tables.items():
        write_table(df, out_dir, name)
    write_table(refused, out_dir, "_refused")
    return spark.read.parquet(os.path.join(out_dir, "_refused.parquet"))


def run_templates(spark: SparkSession, data_dir: str, out_dir: str, as_of: dt.datetime | None = None) -> DataFrame:
    """Reviews and cells with one new, fully answered review per project and column template
    in use.  A new review names its template unless that is built in."""
    t = Tables(spark, data_dir)
    ts = _now(as_of)
    review_id = F.abs(F.xxhash64(F.lit("template-run"), "project_id", "workflow_id"))
    runs = extraction.template_runs(t.workflows, t.reviews, t.projects)
    answers = extraction.run_templates(runs, t.doc_catalog, t.doc_versions, t.page_texts, t.doc_runs).withColumn("review_id", review_id)
    cells = answers.select(new_cell_id().alias("cell_id"), *CELL_KEY, F.to_json(F.struct("summary", "flag", "reasoning")).alias("content"),
                           F.lit("done").alias("status"), ts.alias("created_at"))
    write_table(t.review_cells.unionByName(cells), out_dir, "review_cells")
    # Projects without documents get no review.
    listed = t.doc_catalog.where("project_id is not null").groupBy("project_id").agg(F.array_sort(F.collect_set("document_id")).alias("document_ids"))
    reviews = runs.join(listed, "project_id").select(
        review_id.alias("review_id"), "project_id", "owner_id", "title", "columns_config", "document_ids",
        F.when(~F.col("is_system"), F.col("workflow_id")).alias("workflow_id"), "practice",
        F.array().cast("array<string>").alias("shared_with"), ts.alias("created_at"), ts.alias("updated_at"))
    write_table(t.reviews.unionByName(reviews), out_dir, "reviews")
    return reviews


def refresh_outdated_answers(spark: SparkSession, data_dir: str, out_dir: str, as_of: dt.datetime | None = None) -> DataFrame:
    """Cells with outdated answers replaced by new ones; all other cells as they are.  Returns what changed."""
    t = Tables(spark, data_dir)
    fresh = cut_lineage(extraction.refresh_outdated_answers(t.reviews, t.review_cells, t.doc_catalog, t.doc_versions, t.projects, t.profiles,
                                                            t.page_texts, t.doc_runs))
    # The current row of a cell takes the new answer and its time; older rows of the key stay.
    current = current_cells(t.review_cells).select("cell_id", *CELL_KEY).join(fresh.select(*CELL_KEY, F.col("content").alias("_new")), CELL_KEY)
    cells = t.review_cells.join(current.select("cell_id", "_new"), "cell_id", "left").withColumns({
        "created_at": F.when(F.col("_new").isNotNull(), _now(as_of)).otherwise(F.col("created_at")), "content": F.coalesce("_new", "content")})
    write_table(cells.select(*t.review_cells.columns), out_dir, "review_cells")
    return fresh.drop("content")


def apply_workflow_changes(spark: SparkSession, data_dir: str, requests: DataFrame, out_dir: str) -> DataFrame:
    """Workflows after the requested changes, and reviews without links to deleted ones; returns
    the refused changes."""
    t = Tables(spark, data_dir)
    merged, refused = changes.apply_workflow_changes(t.workflows, t.profiles, requests)
    write_table(merged, out_dir, "workflows")
    left = spark.read.parquet(os.path.join(out_dir, "workflows.parquet")).select("workflow_id")
    deleted = t.workflows.select("workflow_id").join(left, "workflow_id", "left_anti").withColumn("_gone", F.lit(True))
    reviews = t.reviews.join(deleted, "workflow_id", "left").withColumn("workflow_id", F.when(F.col("_gone").isNull(), F.col("workflow_id")))
    write_table(reviews.select(*t.reviews.columns), out_dir, "reviews")
    write_table(refused, out_dir, "_refused")
    return spark.read.parquet(os.path.join(out_dir, "_refused.parquet"))


def move_items(spark: SparkSession, data_dir: str, moves: DataFrame, out_dir: str) -> DataFrame:
    """Folders and catalog with the accepted moves carried out; returns the verdict on every move."""
    t = Tables(spark, data_dir)
    judged = catalog.move_items(t.folders, t.doc_catalog, moves)
    folders, documents = catalog.apply_project_moves(t.folders, t.doc_catalog, judged)
    write_table(folders, out_dir, "folders")
    write_table(documents, out_dir, "doc_catalog")
    write_table(judged, out_dir, "_moves")
    return spark.read.parquet(os.path.join(out_dir, "_moves.parquet"))
