"""Review-grid jobs over a tables folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quire.operators import grid
from quire.sources.tables import Tables


def fill_review_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return grid.fill_review_grid(t.reviews, t.review_cells, t.doc_catalog, t.projects, t.profiles, t.grid_replies)


def build_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return grid.build_requests(t.reviews, t.review_cells, t.doc_catalog, t.doc_versions, t.projects, t.profiles,
                               t.page_texts, t.doc_runs)


def parse_grid_replies(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return grid.parse_grid_replies(t.grid_replies, t.reviews)


def create_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return grid.create_grid(t.reviews, t.doc_catalog, t.projects, t.profiles)


def reconcile_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return grid.reconcile_grid(t.reviews, t.review_cells, t.doc_catalog, t.projects, t.profiles)


def review_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return grid.review_progress(t.reviews, t.review_cells, t.doc_catalog)


def pending_work_by_user(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return grid.pending_work_by_user(t.reviews, t.review_cells, t.doc_catalog, t.projects, t.profiles)


def review_document_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return grid.review_document_counts(t.reviews, t.review_cells)


def decode_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return grid.decode_cells(t.review_cells)


def export_review_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return grid.export_review_grid(t.reviews, t.review_cells, t.doc_catalog)


def read_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return grid.read_cells(t.reviews, t.review_cells, t.doc_catalog)


def regenerate_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return grid.regenerate_cells(t.grid_replies)


def extract_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Answer every pending extraction request with the rule backend, which reads whole documents."""
    from quire.operators import extraction

    t = Tables(spark, data_dir)
    reqs = grid.build_requests(t.reviews, t.review_cells, t.doc_catalog, t.doc_versions, t.projects, t.profiles, t.page_texts, t.doc_runs,
                               max_chars=None)
    return extraction.rule_responses(reqs, t.reviews)


def resolve_presets(spark: SparkSession, data_dir: str) -> DataFrame:
    from quire.operators import presets

    return presets.resolve_presets(Tables(spark, data_dir).reviews)


def draft_column_prompts(spark: SparkSession, data_dir: str) -> DataFrame:
    from quire.operators import presets

    return presets.draft_column_prompts(Tables(spark, data_dir).reviews)


def run_templates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Answers of every column template over the projects that use it."""
    from quire.operators import extraction

    t = Tables(spark, data_dir)
    runs = extraction.template_runs(t.workflows, t.reviews, t.projects)
    return extraction.run_templates(runs, t.doc_catalog, t.doc_versions, t.page_texts, t.doc_runs).drop("flag", "reasoning")


def refresh_outdated_answers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Finished answers older than their document's active version, answered again."""
    from quire.operators import extraction

    t = Tables(spark, data_dir)
    return extraction.refresh_outdated_answers(t.reviews, t.review_cells, t.doc_catalog, t.doc_versions, t.projects, t.profiles,
                                               t.page_texts, t.doc_runs).drop("content")
