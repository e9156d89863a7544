"""Redlining as jobs: commit each turn's edits as a new Word version, or resolve tracked
changes in bulk.  Outputs go to a new folder; the input tables are never rewritten.

``run_redline_documents`` writes:
  edit_outcomes.parquet   one row per request (failed requests keep their reason);
  doc_runs.parquet        the runs of every new version (the turn's edits as tracked changes);
  doc_versions.parquet    one assistant_edit version per committed turn;
  doc_catalog.parquet     the catalog with each document pointing at its last new version;
  edits.parquet           one pending edit row per applied edit.

``run_resolve_tracked_edits`` writes the runs of the decided versions in place of the old
ones (same version ids, new snapshot) and the status of every decided change.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quire.operators import redline
from quire.operators.documents import distinct_runs
from quire.sources.tables import Tables


def _version_id(message_id: str = "message_id", document_id: str = "document_id") -> F.Column:
    return F.abs(F.xxhash64(F.lit("edit-version"), F.col(message_id), F.col(document_id)))


def run_redline_documents(spark: SparkSession, data_dir: str, out_dir: str, as_of: dt.datetime | None = None) -> DataFrame:
    ts = F.lit(as_of or dt.datetime.now(dt.timezone.utc)).cast("timestamp")
    t = Tables(spark, data_dir)
    edits, runs = t.edit_requests, distinct_runs(t.doc_runs)
    plan = redline.plan_edits(edits, runs)
    outcomes = redline.outcomes_of(plan)
    outcomes.write.parquet(os.path.join(out_dir, "edit_outcomes.parquet"))
    commits = redline.commit_edit_versions(edits, runs, t.doc_versions, t.doc_catalog).withColumn("new_version_id", _version_id())
    new_runs = redline.rewrite_runs(edits, runs).join(commits.select("message_id", "new_version_id"), "message_id").select(
        "document_id", F.col("new_version_id").alias("version_id"), "para_idx", "run_idx", "kind", "w_id", "props", "text")
    new_runs.write.parquet(os.path.join(out_dir, "doc_runs.parquet"))
    versions = commits.select(
        F.col("new_version_id").alias("version_id"), "document_id",
        F.concat(F.lit("documents/"), F.col("document_id").cast("string"), F.lit("/"), F.col("new_version_id").cast("string"),
                 F.lit(".docx")).alias("storage_path"),
        F.lit(None).cast("string").alias("pdf_storage_path"), "source", "version_number", "display_name", ts.alias("created_at"))
    versions.write.parquet(os.path.join(out_dir, "doc_versions.parquet"))
    last = commits.groupBy("document_id").agg(F.max_by("new_version_id", "version_number").alias("_new"))
    cat = t.doc_catalog.join(last, "document_id", "left").withColumn(
        "current_version_id", F.coalesce("_new", "current_version_id")).withColumn(
        "updated_at", F.when(F.col("_new").isNotNull(), ts).otherwise(F.col("updated_at"))).drop("_new")
    cat.select(*t.doc_catalog.columns).write.parquet(os.path.join(out_dir, "doc_catalog.parquet"))
    applied = outcomes.where(F.col("outcome") == "applied").join(edits.select("request_id", "message_id", "document_id"), "request_id")
    edit_rows = applied.join(commits.select("message_id", "document_id", "new_version_id"), ["message_id", "document_id"]).select(
        F.abs(F.xxhash64(F.lit("edit"), "request_id")).alias("edit_id"), "document_id", F.col("new_version_id").alias("version_id"),
        "message_id", "request_id", "del_w_id", "ins_w_id", "deleted_text", "inserted_text", F.lit("pending").alias("status"),
        ts.alias("created_at"), F.lit(None).cast("timestamp").alias("resolved_at"))
    edit_rows.write.parquet(os.path.join(out_dir, "edits.parquet"))
    return spark.read.parquet(os.path.join(out_dir, "edit_outcomes.parquet"))


def run_resolve_tracked_edits(spark: SparkSession, data_dir: str, decisions: DataFrame, out_dir: str,
                              as_of: dt.datetime | None = None) -> DataFrame:
    ts = F.lit(as_of or dt.datetime.now(dt.timezone.utc)).cast("timestamp")
    runs = distinct_runs(Tables(spark, data_dir).doc_runs)
    decided_versions = decisions.select("version_id").distinct()
    resolved = redline.resolve_tracked_edits(runs.join(decided_versions, "version_id", "left_semi"), decisions)
    untouched = runs.join(decided_versions, "version_id", "left_anti")
    resolved.unionByName(untouched.select(*resolved.columns)).write.parquet(os.path.join(out_dir, "doc_runs.parquet"))
    tracked = runs.where(F.col("kind").isin("ins", "del")).select("version_id", "w_id").distinct().withColumn("_known", F.lit(True))
    status = decisions.join(tracked, ["version_id", "w_id"], "left").select(
        "version_id", "w_id", F.when(F.col("accept"), "accepted").otherwise("rejected").alias("status"),
        F.coalesce("_known", F.lit(False)).alias("changed_text"), ts.alias("resolved_at"))
    status.write.parquet(os.path.join(out_dir, "edit_status.parquet"))
    return spark.read.parquet(os.path.join(out_dir, "doc_runs.parquet"))
