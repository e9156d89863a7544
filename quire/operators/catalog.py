"""Documents, versions, folders and projects as tables.

Versions are append-only; a document's *active* version is the one its pointer names,
never the newest or highest-numbered one.  Listings number rows with the skew-safe
positions helper, since one project may hold a large share of all documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quire.functions.positions import positions
from quire.functions.text import is_blank, ws_trim
from quire.operators.access import chat_headers, project_access
from quire.session import cut_lineage

COUNTED_SOURCES = ("upload", "user_upload", "assistant_edit")


def pointed_versions(catalog: DataFrame, versions: DataFrame, cols: list[str]) -> DataFrame:
    """catalog left-joined with the version its pointer names, when it belongs to the document."""
    v = versions.select(F.col("version_id").alias("current_version_id"), F.col("document_id").alias("_vdoc"), *cols)
    j = catalog.join(v, (catalog.current_version_id == v.current_version_id) & (catalog.document_id == v._vdoc), "left")
    return j.drop(v.current_version_id).drop("_vdoc")


def active_pointers(catalog: DataFrame, versions: DataFrame) -> DataFrame:
    """(document_id, version_id) of every document whose pointer names one of its own versions."""
    pointed = catalog.select("document_id", F.col("current_version_id").alias("version_id"))
    return pointed.join(versions.select("document_id", "version_id"), ["document_id", "version_id"], "left_semi")


def active_versions(catalog: DataFrame, versions: DataFrame) -> DataFrame:
    """Every document with its active version and its position in its project's listing
    (standalone documents: one listing per owner), oldest first."""
    vcols = ["version_id", "version_number", "source", "display_name"]
    v = versions.select(F.col("version_id").alias("_vid"), F.col("document_id").alias("_vdoc"),
                        *[F.col(c).alias("_v_" + c) for c in vcols])
    j = catalog.join(v, (F.col("current_version_id") == F.col("_vid")) & (F.col("document_id") == F.col("_vdoc")), "left")
    j = j.select("document_id", "project_id", "owner_id", "filename", "created_at",
                 *[F.col("_v_" + c).alias(c) for c in vcols],
                 F.when(F.col("project_id").isNull(), F.col("owner_id")).alias("_standalone_owner"))
    j = positions(j, ["project_id", "_standalone_owner"], "created_at", "document_id", "listing_pos")
    return j.select("document_id", "project_id", "owner_id", "filename", *vcols, "listing_pos")


def version_history(catalog: DataFrame, versions: DataFrame) -> DataFrame:
    """Versions of catalogued documents by creation time, with the current pointer and the
    highest assistant-edit number of the document."""
    v = versions.join(catalog.select("document_id", "current_version_id"), "document_id")
    w = Window.partitionBy("document_id")
    return v.select(
        "document_id", "version_id",
        F.row_number().over(w.orderBy("created_at", "version_id")).cast("int").alias("seq"),
        "version_number", "source", "display_name",
        F.coalesce(F.col("version_id") == F.col("current_version_id"), F.lit(False)).alias("is_current"),
        F.max(F.when(F.col("source") == "assistant_edit", F.col("version_number"))).over(w).alias("latest_edit_number"),
    )


def has_short_extension(name) -> F.Column:
    """Ends with a dot and 1 to 6 ASCII letters or digits, the dot not at position 0."""
    return F.regexp_like(name, F.lit(r"(?s)^.+\.[A-Za-z0-9]{1,6}\z"))


def split_extension(name) -> tuple[F.Column, F.Column]:
    """(stem, extension with its dot) at the last dot when that dot is not the first character."""
    n = F.col(name) if isinstance(name, str) else name
    dot = F.length(n) - F.locate(".", F.reverse(n)) + 1  # 1-based position of the last dot
    has = (F.locate(".", F.reverse(n)) > 0) & (dot > 1)
    stem = F.when(has, F.substring(n, F.lit(1), dot - 1)).otherwise(n)
    ext = F.when(has, F.substring(n, dot, F.length(n))).otherwise(F.lit(""))
    return stem, ext


def export_documents(catalog: DataFrame, versions: DataFrame) -> DataFrame:
    """Export set: each document's active version, its storage path and download name."""
    vcols = ["version_id", "storage_path", "display_name", "version_number"]
    v = versions.select(F.col("version_id").alias("_vid"), F.col("document_id").alias("_vdoc"),
                        *[F.col(c).alias("_v_" + c) for c in vcols])
    j = catalog.join(v, (F.col("current_version_id") == F.col("_vid")) & (F.col("document_id") == F.col("_vdoc")))
    stem, ext = split_extension("filename")
    display = ws_trim(F.col("_v_display_name"))
    named = F.when(has_short_extension(display), display).otherwise(F.concat(display, ext))
    vn = F.col("_v_version_number")
    edited = F.concat(stem, F.lit(" [Edited V"), vn.cast("string"), F.lit("]"),
                      F.when(ext == "", F.lit(".docx")).otherwise(ext))
    unnamed = F.when(vn.isNull() | (vn < 1), F.col("filename")).otherwise(edited)
    name = F.when(~is_blank(F.col("_v_display_name")), named).otherwise(unnamed)
    return j.select("document_id", F.col("_v_version_id").alias("version_id"),
                    F.col("_v_storage_path").alias("storage_path"), name.alias("download_name"))


def folder_lines(folders: DataFrame) -> DataFrame:
    """``folder_id``, ``project_id``, ``line`` (the folder, its parent and so on, as id and name) and
    ``again``: the folder at which a cycle closes, null if the line ends at a root or a missing parent.

    Pointer doubling: each round joins every line with the line of the folder it leads to, so
    lines double in length and a chain of a thousand folders takes about ten rounds."""
    one = F.array(F.struct(F.col("folder_id").alias("id"), "name"))
    state = folders.select("folder_id", "project_id", one.alias("line"), F.col("parent_folder_id").alias("next_id"),
                           F.lit(None).cast("bigint").alias("again"))
    while True:
        above = state.select(F.col("folder_id").alias("next_id"), "project_id", F.col("line").alias("above"),
                             F.col("next_id").alias("beyond"), F.col("again").alias("closes"))
        joined = state.join(above, ["next_id", "project_id"], "left")
        # The first folder above that the line holds already.
        meets = F.when(F.arrays_overlap("line.id", "above.id"), F.get(F.filter("above.id", lambda x: F.array_contains("line.id", x)), 0))
        new = F.when(F.col("meets").isNull(), F.col("above")).otherwise(
            F.slice("above", F.lit(1), F.array_position("above.id", F.col("meets")).cast("int") - 1))
        state = cut_lineage(joined.withColumn("meets", meets).select(
            "folder_id", "project_id", F.when(F.col("above").isNull(), F.col("line")).otherwise(F.concat("line", new)).alias("line"),
            F.when(F.col("meets").isNull(), F.col("beyond")).alias("next_id"), F.coalesce("again", "meets", "closes").alias("again")))
        if state.where("next_id is not null").isEmpty():
            return state.drop("next_id")


def folder_paths(folders: DataFrame) -> DataFrame:
    """Root-to-leaf path of every folder, stopping at a missing parent or a cycle."""
    top_first = F.reverse("line")
    return folder_lines(folders).select(
        "folder_id", "project_id", F.array_join(top_first["name"], " / ").alias("path"), F.size("line").alias("depth"),
        F.get(top_first, 0)["id"].alias("top_id"))


def search_catalog(projects: DataFrame, profiles: DataFrame, term: str = "review") -> DataFrame:
    """Visible projects whose name or matter number contains ``term`` (case-insensitive)."""
    pa = project_access(projects, profiles)
    p = projects.select("project_id", "name", "cm_number")
    t = term.lower()
    if term.strip() == "":
        cond = F.lit(True)
    else:
        cond = F.lower("name").contains(t) | F.coalesce(F.lower("cm_number").contains(t), F.lit(False))
    return pa.join(p.where(cond), "project_id").select("user_id", "project_id", "is_owner", "name")


def project_summary(projects, profiles, catalog, messages, reviews) -> DataFrame:
    """Per user, visible projects with owner flag, zero-filled counts, newest first."""
    pa = project_access(projects, profiles)
    docs = catalog.where(F.col("project_id").isNotNull()).groupBy("project_id").agg(F.count(F.lit(1)).alias("documents"))
    chats = messages.where(F.col("chat_project_id").isNotNull()).groupBy(F.col("chat_project_id").alias("project_id")).agg(
        F.countDistinct("chat_id").alias("chats"))
    revs = reviews.where(F.col("project_id").isNotNull()).groupBy("project_id").agg(F.count(F.lit(1)).alias("reviews"))
    j = (pa.join(projects.select("project_id", "created_at"), "project_id")
         .join(docs, "project_id", "left").join(chats, "project_id", "left").join(revs, "project_id", "left")
         .fillna(0, ["documents", "chats", "reviews"]))
    j = positions(j, ["user_id"], "created_at", "project_id", "pos", newest_first=True)
    return j.select("user_id", "project_id", "is_owner", "documents", "chats", "reviews", "pos")


def recent_items(projects, profiles, messages, limit: int = 20) -> DataFrame:
    """Per user: the five most recently updated visible projects and the latest chats they
    authored, up to ``limit`` clamped to 1..100."""
    k = max(1, min(100, int(limit)))
    pa = project_access(projects, profiles).join(projects.select("project_id", "updated_at"), "project_id")
    wp = Window.partitionBy("user_id").orderBy(F.col("updated_at").desc(), "project_id")
    proj = pa.withColumn("rank", F.row_number().over(wp)).where(F.col("rank") <= 5).select(
        "user_id", F.lit("project").alias("kind"), F.col("rank").cast("int"), F.col("project_id").alias("item_id"),
        F.col("updated_at").alias("at"))
    chats = chat_headers(messages).select(F.col("chat_user_id").alias("user_id"), "chat_id", "chat_created_at")
    wc = Window.partitionBy("user_id").orderBy(F.col("chat_created_at").desc(), "chat_id")
    ch = chats.withColumn("rank", F.row_number().over(wc)).where(F.col("rank") <= k).select(
        "user_id", F.lit("chat").alias("kind"), F.col("rank").cast("int"), F.col("chat_id").alias("item_id"),
        F.col("chat_created_at").alias("at"))
    return proj.unionByName(ch)


# ------------------------------------------------------------------ changes to the catalog

def _trim200(c) -> F.Column:
    return F.substring(ws_trim(c), 1, 200)


def counted_max_version(versions: DataFrame) -> DataFrame:
    """Highest version number among counted sources (upload, user_upload, assistant_edit)."""
    return versions.where(F.col("source").isin(*COUNTED_SOURCES)).groupBy("document_id").agg(
        F.max("version_number").alias("_hi"))


def append_versions(catalog: DataFrame, versions: DataFrame, uploads: DataFrame) -> DataFrame:
    """New uploaded versions (document_id, file_name, display_name): the extension must match
    the document's type; numbered after the highest counted version; optional rename."""
    u = uploads.join(catalog.select("document_id", "filename", "file_type"), "document_id").join(
        counted_max_version(versions), "document_id", "left")
    suffix = F.lower(F.when(F.instr("file_name", ".") > 0, F.substring_index("file_name", ".", -1)).otherwise(F.lit("")))
    rejected = F.col("file_type").isNotNull() & (suffix != "") & (suffix != F.col("file_type"))
    given = F.when(~is_blank(F.col("display_name")), _trim200(F.col("display_name")))
    up_ext = F.when(suffix != "", F.concat(F.lit("."), F.substring_index("file_name", ".", -1)))
    _, old_ext = split_extension("filename")
    ext = F.coalesce(up_ext, F.when(old_ext != "", old_ext))
    renamed = F.when(given.isNotNull(), F.when(has_short_extension(given), given).otherwise(F.concat(given, F.coalesce(ext, F.lit("")))))
    ok = ~rejected
    return u.select(
        "document_id", ok.alias("accepted"),
        F.when(ok, F.coalesce("_hi", F.lit(1)) + 1).cast("int").alias("version_number"),
        F.when(ok, F.lit("user_upload")).alias("source"),
        F.when(ok, F.coalesce(given, F.col("file_name"))).alias("version_display_name"),
        F.when(ok, renamed).alias("new_filename"),
    )


_FINAL_SEGMENT = r"(\.[^./\\]*)$"


def replicate_documents(catalog: DataFrame, versions: DataFrame, requests: DataFrame) -> DataFrame:
    """Copies (1 to 20) of each requested document's active version, named with ' (copy)'
    or ' (n)' suffixes; every copy is a new document at version 1."""
    r = requests.where((F.col("count") >= 1) & (F.col("count") <= 20)).join(
        catalog.select("document_id", "filename", "current_version_id"), "document_id")
    ext = F.regexp_extract("filename", _FINAL_SEGMENT, 1)
    base = F.coalesce(F.col("name"), F.col("filename"))
    stem = F.regexp_replace(base, _FINAL_SEGMENT, "")
    r = r.select(F.col("document_id").alias("source_document_id"), "count", "name", stem.alias("stem"), ext.alias("ext"),
                 F.explode(F.sequence(F.lit(1), F.col("count"))).alias("copy_no"))
    suffix = (F.when(F.col("count") > 1, F.concat(F.lit(" ("), F.col("copy_no").cast("string"), F.lit(")")))
              .when(F.col("name").isNull(), F.lit(" (copy)")).otherwise(F.lit("")))
    return r.select("source_document_id", F.col("copy_no").cast("int"), F.concat("stem", suffix, "ext").alias("filename"),
                    F.lit(1).alias("version_number"))


def assign_to_project(catalog: DataFrame, versions: DataFrame, requests: DataFrame) -> DataFrame:
    """Assign documents (document_id, target_project_id): noop when already there, moved when
    standalone, else an independent copy of the current version keeping its number."""
    v = versions.select(F.col("version_id").alias("_vid"), F.col("document_id").alias("_vdoc"),
                        F.col("version_number").alias("_vn"))
    c = catalog.select("document_id", "project_id", "current_version_id")
    j = requests.join(c, "document_id").join(
        v, (F.col("current_version_id") == F.col("_vid")) & (F.col("document_id") == F.col("_vdoc")), "left")
    outcome = (F.when(F.col("project_id") == F.col("target_project_id"), "noop")
               .when(F.col("project_id").isNull(), "moved").otherwise("copied"))
    return j.select("document_id", "target_project_id", outcome.alias("outcome"),
                    F.when(outcome == "copied", F.col("_vn")).cast("int").alias("copied_version_number"))


def rename_documents(catalog: DataFrame, versions: DataFrame, renames: DataFrame) -> DataFrame:
    """Renames (document_id, new_name): trimmed and cut to 200, the old extension kept when
    none is given; the current version's display name follows."""
    j = renames.join(catalog.select("document_id", "filename", "current_version_id"), "document_id")
    v = versions.select(F.col("version_id").alias("_vid"), F.col("document_id").alias("_vdoc"))
    j = j.join(v, (F.col("current_version_id") == F.col("_vid")) & (F.col("document_id") == F.col("_vdoc")), "left")
    name = _trim200(F.coalesce("new_name", F.lit("")))
    old_ext = F.regexp_extract("filename", r"(\.[A-Za-z0-9]{1,6})$", 1)
    final = F.when(F.regexp_like(name, F.lit(r"\.[A-Za-z0-9]{1,6}$")), name).otherwise(F.concat(name, old_ext))
    ok = name != ""
    return j.select("document_id", ok.alias("accepted"), F.when(ok, final).alias("new_filename"),
                    F.when(ok, F.col("_vid")).alias("synced_version_id"))


def folder_chains(folders: DataFrame) -> DataFrame:
    """(folder_id, ancestor_id) for every folder and each folder above it, itself included."""
    return folder_lines(folders).select("folder_id", F.explode("line.id").alias("ancestor_id"))


def move_items(folders: DataFrame, catalog: DataFrame, moves: DataFrame) -> DataFrame:
    """Validate moves (item_kind 'folder' or 'document', item_id, target_folder_id): the
    target must be in the item's project; a folder cannot move into itself or its subtree.
    A null target is the project root.

    Moves of one batch take effect together.  Where several, each fine alone, would close a cycle,
    the move of the folder with the highest id in it is refused, until the folders form a forest."""
    fproj = folders.select(F.col("folder_id").alias("target_folder_id"), F.col("project_id").alias("_tproj"))
    items = (moves.where(F.col("item_kind") == "folder").join(
        folders.select(F.col("folder_id").alias("item_id"), F.col("project_id").alias("_proj")), "item_id", "left")
        .unionByName(moves.where(F.col("item_kind") == "document").join(
            catalog.select(F.col("document_id").alias("item_id"), F.col("project_id").alias("_proj")), "item_id", "left")))
    chains = folder_chains(folders).select(F.col("folder_id").alias("target_folder_id"), F.col("ancestor_id").alias("item_id"),
                                           F.lit(True).alias("_under"))
    j = items.join(fproj, "target_folder_id", "left").join(chains, ["target_folder_id", "item_id"], "left")
    other = F.col("target_folder_id").isNotNull() & ~F.coalesce(F.col("_tproj") == F.col("_proj"), F.lit(False))
    cycle = (F.col("item_kind") == "folder") & F.col("_under").isNotNull()
    reason = F.when(cycle, "cycle").when(other, "other_project")
    judged = cut_lineage(j.select("item_kind", "item_id", "target_folder_id", reason.isNull().alias("accepted"), reason.alias("reason")))
    while True:
        moved = judged.where("accepted and item_kind = 'folder'").select(F.col("item_id").alias("folder_id"))
        if moved.isEmpty():
            return judged
        after, _ = apply_project_moves(folders, catalog.limit(0), judged)
        # A folder on a cycle has the whole cycle as its line.  Cycles without a move were there before.
        on_cycle = folder_lines(after).where("again = folder_id").join(moved, "folder_id", "left_semi")
        refused = on_cycle.groupBy(F.array_min("line.id").alias("cycle")).agg(F.max("folder_id").alias("item_id"))
        refused = cut_lineage(refused.select(F.lit("folder").alias("item_kind"), "item_id", F.lit(True).alias("_closes")))
        if refused.isEmpty():
            return judged
        closes = F.col("_closes").isNotNull()
        judged = cut_lineage(judged.join(refused, ["item_kind", "item_id"], "left").select(
            "item_kind", "item_id", "target_folder_id", (F.col("accepted") & ~closes).alias("accepted"),
            F.when(closes, "cycle").otherwise(F.col("reason")).alias("reason")))


def apply_project_moves(folders: DataFrame, catalog: DataFrame, results: DataFrame):
    """The folder and catalog tables with accepted moves applied."""
    acc = results.where("accepted")
    fm = acc.where(F.col("item_kind") == "folder").select(F.col("item_id").alias("folder_id"), F.col("target_folder_id").alias("_t"), F.lit(True).alias("_m"))
    dm = acc.where(F.col("item_kind") == "document").select(F.col("item_id").alias("document_id"), F.col("target_folder_id").alias("_t"), F.lit(True).alias("_m"))
    nf = folders.join(fm, "folder_id", "left").withColumn("parent_folder_id", F.when(F.col("_m").isNotNull(), F.col("_t")).otherwise(F.col("parent_folder_id"))).drop("_t", "_m")
    nc = catalog.join(dm, "document_id", "left").withColumn("folder_id", F.when(F.col("_m").isNotNull(), F.col("_t")).otherwise(F.col("folder_id"))).drop("_t", "_m")
    return nf.select(*folders.columns), nc.select(*catalog.columns)


CASCADE_TABLES = ["projects", "folders", "doc_catalog", "doc_versions", "page_texts", "doc_runs", "edit_requests",
                  "reviews", "review_cells", "grid_replies", "chat_messages"]


def cascade_delete(tables: dict[str, DataFrame], deleted_projects: DataFrame):
    """Delete projects and everything beneath them.

    Returns (summary, remaining, purge): per table the removed and remaining row counts;
    every table without the removed rows (documents filed in a removed folder but outside
    the projects lose only their folder); and the storage paths of removed versions."""
    gone = deleted_projects.select("project_id").distinct()
    t = tables
    rm_docs = t["doc_catalog"].join(gone, "project_id", "left_semi").select("document_id").distinct()
    rm_reviews = t["reviews"].join(gone, "project_id", "left_semi").select("review_id").distinct()
    rm_folders = t["folders"].join(gone, "project_id", "left_semi").select("folder_id").distinct()
    gone_chat = gone.select(F.col("project_id").alias("chat_project_id"))
    remaining = {
        "projects": t["projects"].join(gone, "project_id", "left_anti"),
        "folders": t["folders"].join(gone, "project_id", "left_anti"),
        "doc_catalog": t["doc_catalog"].join(gone, "project_id", "left_anti")
        .join(rm_folders.withColumn("_rf", F.lit(True)), "folder_id", "left")
        .withColumn("folder_id", F.when(F.col("_rf").isNotNull(), F.lit(None).cast("long")).otherwise(F.col("folder_id")))
        .drop("_rf").select(*t["doc_catalog"].columns),
        "doc_versions": t["doc_versions"].join(rm_docs, "document_id", "left_anti"),
        "page_texts": t["page_texts"].join(rm_docs, "document_id", "left_anti"),
        "doc_runs": t["doc_runs"].join(rm_docs, "document_id", "left_anti"),
        "edit_requests": t["edit_requests"].join(rm_docs, "document_id", "left_anti"),
        "reviews": t["reviews"].join(gone, "project_id", "left_anti"),
        "review_cells": t["review_cells"].join(rm_docs, "document_id", "left_anti").join(rm_reviews, "review_id", "left_anti"),
        "grid_replies": t["grid_replies"].join(rm_reviews, "review_id", "left_anti"),
        "chat_messages": t["chat_messages"].join(gone_chat, "chat_project_id", "left_anti"),
    }
    counts = None
    for name in CASCADE_TABLES:
        part = (t[name].select(F.lit(name).alias("table_name"), F.lit(1).alias("_b"), F.lit(0).alias("_a"))
                .unionByName(remaining[name].select(F.lit(name).alias("table_name"), F.lit(0).alias("_b"), F.lit(1).alias("_a"))))
        counts = part if counts is None else counts.unionByName(part)
    rows = counts.groupBy("table_name").agg(F.sum("_b").alias("_b"), F.sum("_a").alias("_a")).select(
        "table_name", (F.col("_b") - F.col("_a")).alias("removed"), F.col("_a").alias("remaining"))
    purge = t["doc_versions"].join(rm_docs, "document_id", "left_semi").select("document_id", "version_id", "storage_path",
                                                                                "pdf_storage_path")
    return rows, remaining, purge


def apply_changes(projects: DataFrame, changes: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Merge changes (project_id, op, requested_by, name, owner_id, cm_number, shared_with,
    at) into projects: 'update' sets the name (owner only), 'delete' removes the row (owner
    only, else refused), 'insert' adds a row whose key is new.  Changes to missing keys are
    ignored, so applying a batch twice gives the same table.

    Returns (merged table, refused changes)."""
    cols = ["project_id", "owner_id", "name", "cm_number", "shared_with", "updated_at"]
    p = projects.select(*cols)
    ch = changes.select(F.col("project_id"), "op", "requested_by", F.col("name").alias("_n"), F.col("owner_id").alias("_o"),
                        F.col("cm_number").alias("_cm"), F.col("shared_with").alias("_sw"), F.col("at").alias("_at"))
    j = p.withColumn("_exists", F.lit(True)).join(ch, "project_id", "full")
    exists = F.coalesce("_exists", F.lit(False))
    owner_ok = F.col("requested_by") == F.col("owner_id")
    is_update = exists & (F.col("op") == "update") & owner_ok
    is_delete = exists & (F.col("op") == "delete") & owner_ok
    is_insert = ~exists & (F.col("op") == "insert")
    merged = j.where((exists & ~F.coalesce(is_delete, F.lit(False))) | F.coalesce(is_insert, F.lit(False))).select(
        "project_id",
        F.when(is_insert, F.col("_o")).otherwise(F.col("owner_id")).alias("owner_id"),
        F.when(is_insert | is_update, F.col("_n")).otherwise(F.col("name")).alias("name"),
        F.when(is_insert, F.col("_cm")).otherwise(F.col("cm_number")).alias("cm_number"),
        F.when(is_insert, F.col("_sw")).otherwise(F.col("shared_with")).alias("shared_with"),
        F.when(is_insert | is_update, F.col("_at")).otherwise(F.col("updated_at")).alias("updated_at"),
    )
    refused = j.where(exists & (F.col("op") == "delete") & ~owner_ok).select("project_id", "op", "requested_by")
    return merged, refused
