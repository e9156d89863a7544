"""Deletions and edits that reach across tables.

Each function returns the changed tables together with a report, so that a job can write the
one and show the other.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quire.functions.text import ws_trim
from quire.operators.catalog import folder_chains

DOCUMENT_TABLES = ["doc_catalog", "folders", "doc_versions", "page_texts", "doc_runs", "edit_requests", "review_cells"]


def _flagged(df: DataFrame, keys: DataFrame, column: str, flag: str) -> DataFrame:
    """``df`` with a boolean ``flag``: whether ``column`` is among ``keys`` (one column, distinct)."""
    marks = keys.select(F.col(keys.columns[0]).alias(column), F.lit(True).alias("_mark"))
    return df.join(marks, column, "left").withColumn(flag, F.col("_mark").isNotNull()).drop("_mark")


def delete_documents(tables: dict[str, DataFrame], documents: DataFrame, folders: DataFrame) -> tuple[DataFrame, dict[str, DataFrame], DataFrame]:
    """Delete ``documents`` (document_id) and ``folders`` (folder_id) with what depends on them.

    A document takes its versions, texts, edit requests and review cells with it; a folder takes
    the folders beneath it.  Documents in a removed folder stay, outside any folder; a document
    that stays but points at a removed version loses that pointer.

    Returns (summary, remaining, purge): removed, changed and remaining rows per table; every
    table without the removed rows; and the storage paths of removed versions."""
    gone = documents.select("document_id").distinct()
    gone_folders = (folder_chains(tables["folders"]).join(folders.select(F.col("folder_id").alias("ancestor_id")).distinct(), "ancestor_id", "left_semi")
                    .select("folder_id").distinct())
    versions = _flagged(tables["doc_versions"], gone, "document_id", "_gone")
    gone_versions = versions.where("_gone").select("version_id").distinct()
    marked = {n: _flagged(tables[n], gone, "document_id", "_gone") for n in DOCUMENT_TABLES if n != "folders"}
    marked["folders"] = _flagged(tables["folders"], gone_folders, "folder_id", "_gone")
    moved = _flagged(_flagged(marked["doc_catalog"], gone_folders, "folder_id", "_unfiled"), gone_versions, "current_version_id", "_unpointed")
    marked["doc_catalog"] = moved.withColumns({
        "_changed": F.col("_unfiled") | F.col("_unpointed"),
        "folder_id": F.when(~F.col("_unfiled"), F.col("folder_id")),
        "current_version_id": F.when(~F.col("_unpointed"), F.col("current_version_id"))})
    counts = None
    for name in DOCUMENT_TABLES:
        changed = F.col("_changed") if name == "doc_catalog" else F.lit(False)
        one = marked[name].agg(F.count_if("_gone").alias("removed"), F.count_if(~F.col("_gone") & changed).alias("changed"),
                               F.count_if(~F.col("_gone")).alias("remaining")).select(F.lit(name).alias("table_name"), "*")
        counts = one if counts is None else counts.unionByName(one)
    remaining = {n: marked[n].where("not _gone").select(*tables[n].columns) for n in DOCUMENT_TABLES}
    purge = versions.where("_gone").select("document_id", "version_id", "storage_path", "pdf_storage_path")
    return counts, remaining, purge


def _chat_headers(messages: DataFrame) -> DataFrame:
    """(id, owner_id, title, review_id, children) of each chat, as its first message has them."""
    first = F.min_by(F.struct("chat_user_id", "chat_title", "chat_review_id"), F.struct("created_at", "message_id"))
    return messages.groupBy("chat_id").agg(first.alias("h"), F.count("*").alias("children")).select(
        F.col("chat_id").alias("id"), F.col("h.chat_user_id").alias("owner_id"), F.col("h.chat_title").alias("title"),
        F.col("h.chat_review_id").alias("review_id"), "children")


def _renamed(df: DataFrame, key: str, title: str, changes: DataFrame) -> DataFrame:
    new = changes.where("op = 'rename'").select(F.col("id").alias(key), F.col("title").alias("_title"), F.lit(True).alias("_new"))
    value = F.when(F.col("_new"), F.col("_title")).otherwise(F.col(title))
    return df.join(new, key, "left").withColumn(title, value).select(*df.columns)


def apply_owner_changes(messages: DataFrame, reviews: DataFrame, cells: DataFrame, profiles: DataFrame,
                        changes: DataFrame) -> tuple[dict[str, DataFrame], DataFrame]:
    """Apply ``changes`` (kind 'chat', 'review' or 'profile'; id; op 'rename' or 'delete';
    requested_by; title), at most one of each op per item, to the stored tables.

    Only an item's owner may change it; a profile belongs to its user and cannot be deleted.  A
    deleted review takes its cells and its chats with it, a deleted chat its messages.  Changes
    to missing items are ignored, so applying a batch twice gives the same tables.

    Returns (tables, refused): the four tables by name, and the changes that were refused."""
    chats = _chat_headers(messages)
    owners = (chats.select(F.lit("chat").alias("kind"), "id", "owner_id")
              .unionByName(reviews.select(F.lit("review").alias("kind"), F.col("review_id").alias("id"), "owner_id"))
              .unionByName(profiles.select(F.lit("profile").alias("kind"), F.col("user_id").alias("id"), F.col("user_id").alias("owner_id"))))
    allowed = F.coalesce(F.col("requested_by") == F.col("owner_id"), F.lit(False)) & ~((F.col("kind") == "profile") & (F.col("op") == "delete"))
    judged = changes.join(owners, ["kind", "id"]).withColumn("_ok", allowed)
    accepted = judged.where("_ok")
    deleted = accepted.where("op = 'delete'")
    gone_reviews = deleted.where("kind = 'review'").select(F.col("id").alias("review_id"))
    gone_chats = (deleted.where("kind = 'chat'").select("id").union(chats.join(gone_reviews, "review_id", "left_semi").select("id"))
                  .distinct().withColumnRenamed("id", "chat_id"))
    tables = {
        "chat_messages": _renamed(messages.join(gone_chats, "chat_id", "left_anti").select(*messages.columns), "chat_id", "chat_title", accepted.where("kind = 'chat'")),
        "reviews": _renamed(reviews.join(gone_reviews, "review_id", "left_anti").select(*reviews.columns), "review_id", "title", accepted.where("kind = 'review'")),
        "review_cells": cells.join(gone_reviews, "review_id", "left_anti").select(*cells.columns),
        "profiles": _renamed(profiles, "user_id", "display_name", accepted.where("kind = 'profile'")),
    }
    return tables, judged.where("not _ok").select("kind", "id", "op", "requested_by")


def owned_items(messages: DataFrame, reviews: DataFrame, cells: DataFrame, profiles: DataFrame) -> DataFrame:
    """Every chat, review and profile with its owner, title, and number of messages or cells."""
    counts = cells.groupBy("review_id").agg(F.count("*").alias("children"))
    revs = reviews.join(counts, "review_id", "left").select(
        F.lit("review").alias("kind"), F.col("review_id").alias("id"), "owner_id", "title", F.coalesce("children", F.lit(0)).cast("bigint").alias("children"))
    people = profiles.select(F.lit("profile").alias("kind"), F.col("user_id").alias("id"), F.col("user_id").alias("owner_id"),
                             F.col("display_name").alias("title"), F.lit(0).cast("bigint").alias("children"))
    return _chat_headers(messages).select(F.lit("chat").alias("kind"), "id", "owner_id", "title", "children").unionByName(revs).unionByName(people)


def _address(email: Column) -> Column:
    return F.lower(ws_trim(email))


def apply_workflow_changes(workflows: DataFrame, profiles: DataFrame, requests: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Apply ``requests``, at most one per workflow, to the workflows: ``op`` 'edit' sets ``title`` and
    ``practice`` where given, 'delete' removes the workflow, 'share' gives everyone in ``emails`` the
    right ``allow_edit``.  Whoever asks is named by ``requested_by`` (a user) or ``requested_email``.

    Owners may do everything, people with an editing share may edit.  Built-ins and workflows
    without an owner refuse all changes.  Sharing again with an address changes its right; a list
    that names the owner is refused whole.  Applying a batch twice gives the same table.

    Returns (workflows, refused)."""
    owners = profiles.select(F.col("user_id").alias("owner_id"), _address(F.col("email")).alias("_owner_email"))
    asked = requests.select("workflow_id", "op", "requested_by", _address(F.col("requested_email")).alias("_by"), F.col("title").alias("_title"),
                            F.col("practice").alias("_practice"), F.array_distinct(F.transform("emails", _address)).alias("_emails"), "allow_edit", "at")
    j = workflows.join(owners, "owner_id", "left").join(asked, "workflow_id", "left")
    is_owner = F.coalesce(F.col("requested_by") == F.col("owner_id"), F.lit(False)) | F.coalesce(F.col("_by") == F.col("_owner_email"), F.lit(False))
    may_edit = F.coalesce(F.exists("shares", lambda s: (_address(s["shared_with_email"]) == F.col("_by")) & F.coalesce(s["allow_edit"], F.lit(False))), F.lit(False))
    with_owner = F.coalesce((F.col("op") == "share") & F.array_contains("_emails", F.col("_owner_email")), F.lit(False))
    open_ = F.col("owner_id").isNotNull() & ~F.coalesce("is_system", F.lit(False))
    allowed = F.col("op").isNotNull() & open_ & ~with_owner & (is_owner | ((F.col("op") == "edit") & may_edit))
    judged = j.withColumn("_ok", allowed)

    def applies(op: str) -> Column:
        return F.col("_ok") & (F.col("op") == op)

    present = F.transform("shares", lambda s: _address(s["shared_with_email"]))
    updated = F.transform("shares", lambda s: F.when(F.array_contains("_emails", _address(s["shared_with_email"])), s.withField("allow_edit", F.col("allow_edit")))
                          .otherwise(s))
    added = F.transform(F.array_except("_emails", present), lambda e: F.struct(
        F.col("owner_id").alias("shared_by_id"), e.alias("shared_with_email"), F.col("allow_edit").alias("allow_edit"), F.col("at").alias("created_at")))
    changed = {"title": F.when(applies("edit"), F.coalesce("_title", "title")).otherwise(F.col("title")),
               "practice": F.when(applies("edit"), F.coalesce("_practice", "practice")).otherwise(F.col("practice")),
               "shares": F.when(applies("share"), F.concat(updated, added)).otherwise(F.col("shares"))}
    merged = judged.where(~F.coalesce(applies("delete"), F.lit(False))).select(*[changed.get(c, F.col(c)).alias(c) for c in workflows.columns])
    return merged, judged.where(F.col("op").isNotNull() & ~F.col("_ok")).select("workflow_id", "op", "requested_by", F.col("_by").alias("requested_email"))


def workflow_rights(workflows: DataFrame) -> DataFrame:
    """Every workflow with the addresses that may edit it and those that may only use it."""
    def people(edit: bool) -> Column:
        wanted = F.filter("shares", lambda s: F.coalesce(s["allow_edit"], F.lit(False)) == F.lit(edit))
        return F.array_sort(F.array_distinct(F.transform(wanted, lambda s: _address(s["shared_with_email"]))))

    return workflows.select("workflow_id", "owner_id", "title", "practice", people(True).alias("editors"), people(False).alias("viewers"))
