"""Admitting uploaded files into the catalog."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MAX_UPLOAD_BYTES = 100 * 1024 * 1024
ACCEPTED_TYPES = ("pdf", "docx", "doc")


def file_type_of(filename) -> F.Column:
    """Lower-cased text after the last dot, '' without a dot."""
    n = F.col(filename) if isinstance(filename, str) else filename
    return F.lower(F.when(F.instr(n, ".") > 0, F.substring_index(n, ".", -1)).otherwise(F.lit("")))


def ingest_uploads(uploads: DataFrame) -> DataFrame:
    """Uploads (upload_id, owner_id, project_id, filename, size_bytes, uploaded_at): size is
    checked first (too_large), then the type (unsupported_type); accepted files get version 1."""
    t = file_type_of("filename")
    reason = (F.when(F.col("size_bytes") > MAX_UPLOAD_BYTES, "too_large")
              .when(~t.isin(*ACCEPTED_TYPES), "unsupported_type"))
    ok = reason.isNull()
    return uploads.select(
        "upload_id", ok.alias("accepted"), t.alias("file_type"), reason.alias("reject_reason"),
        F.when(ok, F.lit(1)).cast("int").alias("version_number"), F.when(ok, F.lit("upload")).alias("version_source"))


def admitted_rows(uploads: DataFrame, results: DataFrame, storage_root: str):
    """Catalog and version rows for accepted uploads (ids are hashes of the upload id, so a
    retried job writes the same rows) and the rejected uploads with their reason.  Documents
    start as ``processing``; see :func:`processed`."""
    j = uploads.join(results, "upload_id")
    ok = j.where("accepted")
    doc_id = F.abs(F.xxhash64(F.lit("document"), "upload_id"))
    ver_id = F.abs(F.xxhash64(F.lit("version"), "upload_id"))
    catalog = ok.select(
        doc_id.alias("document_id"), "project_id", "owner_id", F.lit(None).cast("long").alias("folder_id"), "filename",
        "file_type", "size_bytes", F.lit(None).cast("int").alias("page_count"), F.lit("processing").alias("status"),
        ver_id.alias("current_version_id"), F.col("uploaded_at").alias("created_at"), F.col("uploaded_at").alias("updated_at"))
    versions = ok.select(
        ver_id.alias("version_id"), doc_id.alias("document_id"),
        F.concat(F.lit(storage_root.rstrip("/") + "/"), F.col("upload_id").cast("string"), F.lit("/"), F.col("filename")).alias("storage_path"),
        F.lit(None).cast("string").alias("pdf_storage_path"), F.lit("upload").alias("source"),
        F.lit(1).alias("version_number"), F.lit(None).cast("string").alias("display_name"), F.col("uploaded_at").alias("created_at"))
    rejected = j.where(~F.col("accepted")).select("upload_id", "filename", "size_bytes", "reject_reason")
    return catalog, versions, rejected


def processed(catalog: DataFrame, versions: DataFrame) -> DataFrame:
    """``catalog`` with every document in process settled: ready if its first version is stored and
    its file is not empty, else error."""
    stored = catalog.join(versions.select("document_id").distinct().withColumn("_stored", F.lit(True)), "document_id", "left")
    fine = F.col("_stored").isNotNull() & (F.col("size_bytes") > 0)
    settled = F.when(F.col("status") != "processing", F.col("status")).when(fine, "ready").otherwise("error")
    return stored.withColumn("status", settled).select(*catalog.columns)
