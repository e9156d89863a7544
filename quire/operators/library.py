"""Finding things: title search over all a user can open, and complete listings."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quire.functions.positions import positions
from quire.operators.access import document_access, review_access
from quire.operators.workflows import visible_workflows


def search_library(catalog: DataFrame, reviews: DataFrame, workflows: DataFrame, hidden: DataFrame, projects: DataFrame,
                   profiles: DataFrame, term: str = "ter") -> DataFrame:
    """One row per user and document, review or workflow that they can open and whose title
    holds ``term``, in any case; an empty term finds everything.

    Titles are matched before access is worked out, so only hits are joined with their users.
    ``project_id``, ``type``, ``practice`` and ``is_owner`` are the facets."""
    def matching(df: DataFrame, title: str) -> DataFrame:
        return df.where(F.lower(F.coalesce(title, F.lit(""))).contains(F.lower(F.lit(term))))

    none = F.lit(None).cast("string")
    docs, revs, flows = matching(catalog, "filename"), matching(reviews, "title"), matching(workflows, "title")
    found = [
        (document_access(docs, projects, profiles), "document_id", docs.select(
            "document_id", "owner_id", F.col("filename").alias("title"), "project_id", F.col("file_type").alias("type"), none.alias("practice"))),
        (review_access(revs, projects, profiles), "review_id", revs.select(
            "review_id", "owner_id", "title", "project_id", none.alias("type"), "practice")),
        (visible_workflows(flows, hidden, profiles).drop("source"), "workflow_id", flows.select(
            "workflow_id", "owner_id", "title", F.lit(None).cast("bigint").alias("project_id"), "type", "practice")),
    ]
    parts = [users.select("user_id", key).join(items, key).select(
        "user_id", F.lit(key.removesuffix("_id")).alias("kind"), F.col(key).alias("item_id"), "title",
        F.coalesce(F.col("user_id") == F.col("owner_id"), F.lit(False)).alias("is_owner"), "project_id", "type", "practice")
        for users, key, items in found]
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def library_facets(hits: DataFrame) -> DataFrame:
    """Per user, the sorted distinct values of each facet among ``hits``; nulls are left out."""
    return hits.groupBy("user_id").agg(*[F.array_sort(F.collect_set(c)).alias(c) for c in ("kind", "is_owner", "project_id", "type", "practice")])


def work_listings(catalog: DataFrame, messages: DataFrame) -> DataFrame:
    """Complete listings, newest first: each owner's documents outside projects, and each
    review's chats by their latest message there, whoever wrote them.  Ties go by smaller id."""
    docs = catalog.where("project_id is null").select(
        F.lit("document").alias("kind"), F.col("owner_id").alias("list_id"), F.col("document_id").alias("item_id"), F.col("created_at").alias("at"))
    chats = messages.where("chat_review_id is not null").groupBy("chat_review_id", "chat_id").agg(F.max("created_at").alias("at")).select(
        F.lit("review_chat").alias("kind"), F.col("chat_review_id").alias("list_id"), F.col("chat_id").alias("item_id"), "at")
    ranked = positions(docs.unionByName(chats), ["kind", "list_id"], "at", "item_id", "rank", newest_first=True)
    return ranked.select("kind", "list_id", "rank", "item_id", "at")
