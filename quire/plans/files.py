"""Word file jobs over a tables folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quire.operators import drafting
from quire.sources import docx
from quire.sources.tables import Tables


def write_docx(spark: SparkSession, data_dir: str) -> DataFrame:
    """One Word file per Word version, from its stored runs (file bytes without the blob)."""
    t = Tables(spark, data_dir)
    return docx.write_docx(t.doc_runs, t.doc_versions).drop("docx")


def docx_to_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run rows read back from the Word files the runs render to."""
    t = Tables(spark, data_dir)
    return docx.docx_to_runs(docx.write_docx(t.doc_runs, t.doc_versions))


def classify_clauses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Headings and lines of all requested drafts with their clause levels."""
    return drafting.classify_clauses(drafting.draft_sections(Tables(spark, data_dir).drafts))


def draft_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every requested draft as a Word document: its catalog and version entries."""
    drafts = Tables(spark, data_dir).drafts.dropDuplicates(["draft_id"])
    catalog, versions = drafting.register_drafts(drafts, drafting.draft_files(drafts))
    return catalog.join(versions.select("document_id", "version_id", "version_number", "source", "storage_path"), "document_id").select(
        "document_id", "project_id", "owner_id", "filename", "version_id", "version_number", "source", "storage_path", "size_bytes")
