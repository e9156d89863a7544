"""Search and citation jobs over a tables folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quire.operators import conversations, search
from quire.session import cut_lineage
from quire.sources.tables import Tables


def find_phrases(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    requests = search.find_requests(t.chat_messages)
    searched = t.doc_catalog.join(requests, "document_id", "left_semi")
    texts = conversations.document_texts(searched, t.doc_versions, t.page_texts, t.doc_runs, "chat")
    return search.find_phrases(requests, texts)


def cell_citations(spark: SparkSession, data_dir: str) -> DataFrame:
    return search.cell_citations(Tables(spark, data_dir).review_cells)


def citation_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return search.citation_audit(t.review_cells, t.doc_catalog, t.page_texts)


def highlight_citations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Places of all quotes cited in chat answers and grid cells."""
    t = Tables(spark, data_dir)
    context = conversations.document_context(t.chat_messages, t.doc_catalog, t.doc_versions, t.folders, search.cited_labels(t.chat_messages))
    quotes = cut_lineage(search.all_quotes(t.chat_messages, context, t.review_cells, t.doc_catalog))
    return search.highlight_citations(quotes, t.page_texts, t.doc_runs)


def typed_values(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return search.typed_values(t.reviews, t.review_cells)


def fuzzy_join(spark: SparkSession, data_dir: str) -> DataFrame:
    return search.fuzzy_join(Tables(spark, data_dir).doc_catalog)


def find_conflicting_answers(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return search.find_conflicting_answers(t.reviews, t.review_cells)
