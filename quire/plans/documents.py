"""Document-view and catalog jobs over a tables folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quire.operators import catalog, documents, library
from quire.sources.tables import Tables


def accepted_text(spark: SparkSession, data_dir: str) -> DataFrame:
    return documents.accepted_text(Tables(spark, data_dir).doc_runs)


def assemble_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    return documents.assemble_pages(Tables(spark, data_dir).page_texts)


def document_outline(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return documents.document_outline(t.page_texts, t.doc_runs)


def html_to_markdown(spark: SparkSession, data_dir: str) -> DataFrame:
    return documents.html_to_markdown(Tables(spark, data_dir).pages)


def active_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return catalog.active_versions(t.doc_catalog, t.doc_versions)


def version_history(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return catalog.version_history(t.doc_catalog, t.doc_versions)


def export_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return catalog.export_documents(t.doc_catalog, t.doc_versions)


def folder_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    return catalog.folder_paths(Tables(spark, data_dir).folders)


def search_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return catalog.search_catalog(t.projects, t.profiles)


def project_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return catalog.project_summary(t.projects, t.profiles, t.doc_catalog, t.chat_messages, t.reviews)


def recent_items(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return catalog.recent_items(t.projects, t.profiles, t.chat_messages)


def search_library(spark: SparkSession, data_dir: str, term: str = "ter") -> DataFrame:
    t = Tables(spark, data_dir)
    return library.search_library(t.doc_catalog, t.reviews, t.workflows, t.hidden_workflows, t.projects, t.profiles, term)


def library_facets(spark: SparkSession, data_dir: str, term: str = "ter") -> DataFrame:
    """The values by which each user can narrow the hits of a library search."""
    return library.library_facets(search_library(spark, data_dir, term))


def work_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return library.work_listings(t.doc_catalog, t.chat_messages)
