"""Conversation-log jobs over a tables folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quire.operators import conversations as conv
from quire.session import cut_lineage
from quire.sources.tables import Tables


def _context(t: Tables) -> DataFrame:
    return conv.document_context(t.chat_messages, t.doc_catalog, t.doc_versions, t.folders)


def transcripts(spark: SparkSession, data_dir: str) -> DataFrame:
    return conv.transcripts(Tables(spark, data_dir).chat_messages)


def chat_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    return conv.chat_titles(Tables(spark, data_dir).chat_messages)


def document_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    return conv.document_activity(Tables(spark, data_dir).chat_messages)


def hydrate_edits(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return conv.hydrate_edits(t.chat_messages, t.doc_versions)


def edit_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    return conv.edit_progress(Tables(spark, data_dir).chat_messages)


def parse_citations(spark: SparkSession, data_dir: str) -> DataFrame:
    return conv.parse_citations(Tables(spark, data_dir).chat_messages)


def split_page_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    return conv.split_page_spans(Tables(spark, data_dir).chat_messages)


def link_markers(spark: SparkSession, data_dir: str) -> DataFrame:
    return conv.link_markers(Tables(spark, data_dir).chat_messages)


def document_context(spark: SparkSession, data_dir: str) -> DataFrame:
    return _context(Tables(spark, data_dir))


def resolve_handles(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return conv.resolve_handles(t.chat_messages, _context(t))


def prior_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return conv.prior_activity(t.chat_messages, _context(t))


def resolve_annotations(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return conv.resolve_annotations(t.chat_messages, _context(t), t.doc_catalog)


def resolve_grid_citations(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return conv.resolve_grid_citations(t.chat_messages, t.reviews, t.review_cells, t.doc_catalog)


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return conv.read_documents(t.chat_messages, t.doc_catalog, t.doc_versions, t.projects, t.profiles,
                               t.page_texts, t.doc_runs)


def build_turns(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return conv.build_turns(t.chat_messages, _context(t), t.reviews, t.review_cells, t.doc_catalog, t.message_workflows)


def workflow_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    from quire.operators import workflows

    t = Tables(spark, data_dir)
    return workflows.workflow_catalog(t.workflows, t.hidden_workflows, t.profiles)


def answer_questions(spark: SparkSession, data_dir: str) -> DataFrame:
    from quire.operators import answers

    t = Tables(spark, data_dir)
    # The context is used several times and takes many joins to build, so it is written once.
    context = cut_lineage(_context(t))
    texts = conv.document_texts(t.doc_catalog.join(context, "document_id", "left_semi"), t.doc_versions, t.page_texts, t.doc_runs, "chat")
    return answers.answer_questions(t.chat_messages, context, texts, t.reviews, t.doc_catalog, t.review_cells)
