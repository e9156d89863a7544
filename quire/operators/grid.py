"""Review grids: documents x questions -> flagged, cited answers.

A review holds a column list (questions with an answer format) and, optionally, an explicit
document list; its cells are stored long, one row per (review, document, column), and that
key is not unique in storage.  Every operator here is a set-at-a-time rewrite of one step
of filling, reading or exporting such grids.

Scale notes: cells are the largest table, so they are reduced to their current row with one
partial aggregate before any join; the column lists are exploded from the (much smaller)
review table; model replies are parsed line by line with the variant JSON functions on the
JVM; the product documents x columns is formed only for the grid documents of each review.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quire.functions.cells import strict_json
from quire.functions.cells import (
    CELL_KEY,
    CITATION_PATTERN,
    TAG_PATTERN,
    answer_fields,
    current_cells,
    decode_content,
    number_column_index,
)
from quire.functions.positions import positions
from quire.functions.text import ws_trim
from quire.operators.access import project_access, readable_by, review_access
from quire.operators.catalog import active_pointers
from quire.operators.documents import version_texts

MAX_REQUEST_CHARS = 120_000


# ---------------------------------------------------------------- columns and documents

def review_columns(reviews: DataFrame) -> DataFrame:
    """Exploded column lists: review_id, col_pos (stored order), column_index, name, prompt, format, tags."""
    return reviews.select("review_id", F.posexplode("columns_config").alias("col_pos", "c")).select(
        "review_id", "col_pos", F.col("c.index").alias("column_index"), F.col("c.name").alias("name"),
        F.col("c.prompt").alias("prompt"), F.col("c.format").alias("format"), F.col("c.tags").alias("tags"),
    )


def listed_documents(reviews: DataFrame, cells: DataFrame, catalog: DataFrame) -> DataFrame:
    """Row documents of each review: distinct listed ids that exist in the catalog; with no
    list (null), the distinct documents of its cells."""
    listed = (
        reviews.where(F.col("document_ids").isNotNull())
        .select("review_id", F.explode("document_ids").alias("document_id"))
        .distinct()
        .join(catalog.select("document_id"), "document_id", "left_semi")
    )
    unlisted = reviews.where(F.col("document_ids").isNull()).select("review_id")
    from_cells = cells.select("review_id", "document_id").distinct().join(unlisted, "review_id", "left_semi")
    return listed.unionByName(from_cells)


def fill_documents(reviews: DataFrame, cells: DataFrame, catalog: DataFrame, projects: DataFrame,
                   profiles: DataFrame) -> DataFrame:
    """Grid documents of a fill: the distinct documents of a review's cells that its owner can
    read; a review with no cells takes every document of its project."""
    owners = reviews.select("review_id", F.col("owner_id").alias("user_id"))
    cell_docs = cells.select("review_id", "document_id").distinct().join(owners, "review_id")
    readable = readable_by(cell_docs, catalog, project_access(projects, profiles)).select("review_id", "document_id")
    empty = reviews.join(cells.select("review_id").distinct(), "review_id", "left_anti").where(
        F.col("project_id").isNotNull()
    )
    whole_project = empty.select("review_id", "project_id").join(
        catalog.select("document_id", "project_id"), "project_id"
    ).select("review_id", "document_id")
    return readable.unionByName(whole_project)


def is_finished(status, content) -> F.Column:
    return (F.col(status) == F.lit("done")) & F.col(content).isNotNull() & (F.col(content) != F.lit(""))


def finished_state(cells: DataFrame) -> DataFrame:
    """Current cells for telling finished ones: the content is cut to one character before the
    shuffle, as only its being there counts."""
    return current_cells(cells.withColumn("content", F.left("content", F.lit(1))))


def pending_pairs(grid_docs: DataFrame, columns: DataFrame, current: DataFrame) -> DataFrame:
    """Every (review, document, column) of the grid except those done with content, so
    errors and stuck cells retry.  Keeps the current cell's id when one exists."""
    expected = grid_docs.join(columns.select("review_id", "column_index", "format"), "review_id")
    cur = current.select(*CELL_KEY, "status", "content", "cell_id")
    return (
        expected.join(cur, CELL_KEY, "left")
        .where(~F.coalesce(is_finished("status", "content"), F.lit(False)))
        .select(*CELL_KEY, "format", F.col("cell_id").alias("current_cell_id"))
    )


# ---------------------------------------------------------------- model replies

def row_replies(replies: DataFrame) -> DataFrame:
    """Whole-row replies (column_index null), one row per reply id."""
    return replies.where(F.col("column_index").isNull()).dropDuplicates(["reply_id"])


def latest_row_replies(replies: DataFrame) -> DataFrame:
    """The latest whole-row reply per (review, document), by received_at then reply_id."""
    latest = F.max(F.struct("received_at", "reply_id", "reply_text", "error")).alias("_r")
    return (
        replies.where(F.col("column_index").isNull())
        .groupBy("review_id", "document_id")
        .agg(latest)
        .select("review_id", "document_id", "_r.*")
    )


def reply_lines(replies: DataFrame, keys: list[str]) -> DataFrame:
    """Split reply text on newlines; keep trimmed lines that are JSON objects with a numeric
    column_index.  Output: keys..., line_no, col_num (double), v (variant)."""
    lines = replies.select(*keys, F.posexplode(F.split(F.coalesce("reply_text", F.lit("")), "\n")).alias("line_no", "line"))
    trimmed = ws_trim("line")
    parsed = lines.select(*keys, "line_no", trimmed.alias("line")).where(F.col("line").startswith("{")).select(
        *keys, "line_no", strict_json("line").alias("v")
    )
    return parsed.where(F.col("v").isNotNull()).select(*keys, "line_no", number_column_index(F.col("v")).alias("col_num"), "v").where(
        F.col("col_num").isNotNull()
    )


def winning_lines(lines: DataFrame, wanted: DataFrame, keys: list[str]) -> DataFrame:
    """The last line answering each wanted (keys..., column_index)."""
    joined = lines.join(
        wanted.select(*keys, "column_index", F.col("column_index").cast("double").alias("col_num")),
        [*keys, "col_num"],
    )
    return joined.groupBy(*keys, "column_index").agg(
        F.max("line_no").alias("line_no"), F.max_by("v", "line_no").alias("v")
    )


def parse_grid_replies(replies: DataFrame, reviews: DataFrame) -> DataFrame:
    """Raw multi-line replies -> one answer per (reply, requested column), the last line winning."""
    rr = row_replies(replies)
    lines = reply_lines(rr, ["reply_id", "review_id"])
    requested = review_columns(reviews).select("review_id", "column_index").distinct()
    wanted = rr.select("reply_id", "review_id").join(requested, "review_id")
    won = winning_lines(lines, wanted, ["reply_id", "review_id"])
    return won.select("reply_id", "column_index", *answer_fields(F.col("v")), F.col("line_no").cast("int"))


# ---------------------------------------------------------------- fill

def fill_plan(reviews, cells, catalog, projects, profiles, replies):
    """Shared front half of a fill: pending pairs and their parsed answers."""
    current = finished_state(cells)
    columns = review_columns(reviews)
    docs = fill_documents(reviews, cells, catalog, projects, profiles)
    pending = pending_pairs(docs, columns, current)
    # Replies for documents without pending work are dropped before their text is shuffled.
    pending_docs = pending.select("review_id", "document_id").distinct()
    latest = latest_row_replies(replies.join(pending_docs, ["review_id", "document_id"], "left_semi"))
    lines = reply_lines(latest, ["review_id", "document_id"])
    answers = winning_lines(lines, pending, ["review_id", "document_id"])
    return pending, answers


def merge_answers(pending: DataFrame, answers: DataFrame) -> DataFrame:
    """Answered pending pairs become done with their answer; the rest become error."""
    j = pending.join(answers, CELL_KEY, "left")
    answered = F.col("v").isNotNull()
    f = answer_fields(F.col("v"))
    null_s = F.lit(None).cast("string")
    return j.select(
        *CELL_KEY,
        F.when(answered, "done").otherwise("error").alias("status"),
        *[F.when(answered, c).otherwise(null_s).alias(n) for c, n in zip(f, ["summary", "flag", "reasoning"])],
        "current_cell_id",
    )


def fill_review_grid(reviews, cells, catalog, projects, profiles, replies) -> DataFrame:
    """Fill every review's pending cells from recorded model replies.

    One row per pending pair: done with summary/flag/reasoning when the latest whole-row
    reply answered the column, else error with nulls.
    """
    pending, answers = fill_plan(reviews, cells, catalog, projects, profiles, replies)
    return merge_answers(pending, answers).drop("current_cell_id")


def build_requests(reviews, cells, catalog, versions, projects, profiles, page_texts, runs,
                   max_chars: int | None = MAX_REQUEST_CHARS) -> DataFrame:
    """One extraction request per (review, document) with pending columns: the pending
    column indexes and formats in index order, and the active text cut at ``max_chars``
    (whole if None)."""
    current = finished_state(cells)
    columns = review_columns(reviews)
    docs = fill_documents(reviews, cells, catalog, projects, profiles)
    pending = pending_pairs(docs, columns, current)
    per_doc = pending.groupBy("review_id", "document_id").agg(
        F.array_sort(F.collect_list(F.struct("column_index", "format"))).alias("_c")
    )
    pointer = active_pointers(catalog, versions)
    # Text is assembled only for the versions of documents with pending work.
    needed = per_doc.select("document_id").distinct().join(pointer, "document_id").select("version_id").distinct()
    texts = version_texts(page_texts.join(needed, "version_id", "left_semi"), runs.join(needed, "version_id", "left_semi"),
                          "review").groupBy("version_id").agg(F.min_by("text", F.col("kind") != "pdf").alias("text"))
    with_text = per_doc.join(pointer, "document_id", "left").join(texts, "version_id", "left")
    full = F.coalesce("text", F.lit(""))
    return with_text.select(
        "review_id", "document_id",
        F.col("_c.column_index").alias("columns"), F.col("_c.format").alias("formats"),
        F.length(full).alias("full_chars"), (F.lit(False) if max_chars is None else F.length(full) > max_chars).alias("truncated"),
        (full if max_chars is None else F.substring(full, 1, max_chars)).alias("text"),
    )


# ---------------------------------------------------------------- grid maintenance

def create_grid(reviews, catalog, projects, profiles) -> DataFrame:
    """Initial grid: one pending cell per readable listed document and column."""
    listed = reviews.where(F.col("document_ids").isNotNull()).select(
        "review_id", F.col("owner_id").alias("user_id"), F.explode("document_ids").alias("document_id")
    ).distinct()
    readable = readable_by(listed, catalog, project_access(projects, profiles)).select("review_id", "document_id")
    cols = review_columns(reviews).select("review_id", "column_index")
    return readable.join(cols, "review_id").select(
        *CELL_KEY, F.lit("pending").alias("status"), F.lit(None).cast("string").alias("content")
    )


def reconciled_documents(reviews, cells, catalog, projects, profiles) -> DataFrame:
    """Documents each review keeps or admits, with ``mult``, the times its list names them:
    listed documents with cells stay, new ones are admitted if readable.  Reviews without a
    list keep the documents of their cells."""
    pa = project_access(projects, profiles)
    with_cells = cells.select("review_id", "document_id").distinct()
    listed_mult = (
        reviews.where(F.col("document_ids").isNotNull())
        .select("review_id", F.col("owner_id").alias("user_id"), F.explode("document_ids").alias("document_id"))
        .groupBy("review_id", "user_id", "document_id").agg(F.count(F.lit(1)).alias("mult"))
    )
    listed_with_cells = listed_mult.join(with_cells, ["review_id", "document_id"], "left_semi")
    listed_new = readable_by(listed_mult.join(with_cells, ["review_id", "document_id"], "left_anti"), catalog, pa)
    unlisted_reviews = reviews.where(F.col("document_ids").isNull()).select("review_id")
    kept_unlisted = with_cells.join(unlisted_reviews, "review_id", "left_semi").withColumn("mult", F.lit(1))
    return (
        listed_with_cells.select("review_id", "document_id", "mult")
        .unionByName(listed_new.select("review_id", "document_id", "mult"))
        .unionByName(kept_unlisted)
    )


def reconcile_grid(reviews, cells, catalog, projects, profiles) -> DataFrame:
    """Align each review's cells with its document list: documents no longer listed lose
    their cells; every kept or admitted document gets the pending cells it lacks."""
    docs = reconciled_documents(reviews, cells, catalog, projects, profiles)
    existing = cells.join(docs.select("review_id", "document_id"), ["review_id", "document_id"], "left_semi").select(
        *CELL_KEY
    ).distinct().withColumn("origin", F.lit("kept")).withColumn("n_added", F.lit(0))
    cols = review_columns(reviews).select("review_id", "column_index").distinct()
    missing = docs.join(cols, "review_id").join(existing.select(*CELL_KEY), CELL_KEY, "left_anti").select(
        *CELL_KEY, F.lit("added").alias("origin"), F.col("mult").cast("int").alias("n_added")
    )
    return existing.withColumn("n_added", F.col("n_added").cast("int")).unionByName(missing)


def review_progress(reviews, cells, catalog) -> DataFrame:
    """Per review: documents, columns, expected, done, error and outstanding counts."""
    docs = listed_documents(reviews, cells, catalog)
    cols = review_columns(reviews).select("review_id", "column_index").distinct()
    current = finished_state(cells)
    n_docs = docs.groupBy("review_id").agg(F.count(F.lit(1)).alias("documents"))
    n_cols = cols.groupBy("review_id").agg(F.count(F.lit(1)).alias("columns"))
    cur = current.join(docs, ["review_id", "document_id"], "left_semi").join(cols, ["review_id", "column_index"], "left_semi")
    done = is_finished("status", "content")
    counted = cur.groupBy("review_id").agg(
        F.count_if(done).alias("done"),
        F.count_if(F.col("status") == "error").alias("error"),
    )
    out = (
        reviews.select("review_id")
        .join(n_docs, "review_id", "left").join(n_cols, "review_id", "left").join(counted, "review_id", "left")
        .fillna(0, ["documents", "columns", "done", "error"])
    )
    expected = F.col("documents") * F.col("columns")
    return out.select(
        "review_id", "documents", "columns", expected.alias("expected"), "done", "error",
        (expected - F.col("done") - F.col("error")).alias("outstanding"),
    )


def pending_work_by_user(reviews, cells, catalog, projects, profiles) -> DataFrame:
    """Outstanding review work of every user over the reviews they can open."""
    prog = review_progress(reviews, cells, catalog).select(
        "review_id", (F.col("outstanding") + F.col("error")).alias("todo")
    )
    acc = review_access(reviews, projects, profiles)
    j = acc.join(prog, "review_id")
    return j.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("reviews"),
        F.count_if(F.col("todo") > 0).alias("open_reviews"),
        F.sum("todo").alias("cells"),
        F.sum(F.when(F.col("via") == "own", F.col("todo")).otherwise(0)).alias("own_cells"),
    )


def review_document_counts(reviews, cells) -> DataFrame:
    """Documents per review: the explicit list's distinct size, else the documents of its cells."""
    from_cells = cells.groupBy("review_id").agg(F.countDistinct("document_id").alias("_n"))
    j = reviews.select("review_id", "document_ids").join(from_cells, "review_id", "left")
    has_list = F.col("document_ids").isNotNull()
    return j.select(
        "review_id",
        F.when(has_list, F.size(F.array_distinct(F.filter("document_ids", lambda x: x.isNotNull())))).otherwise(F.coalesce("_n", F.lit(0))).cast("long").alias("document_count"),
        F.when(has_list, "list").when(F.col("_n").isNotNull(), "cells").otherwise("none").alias("source"),
    )


def clear_cells(cells: DataFrame, requests: DataFrame) -> DataFrame:
    """Reset every row of the requested (review, document) pairs to pending with no content,
    keeping the rows (stale and repeated ones included)."""
    req = requests.select("review_id", "document_id").distinct().withColumn("_clear", F.lit(True))
    j = cells.join(req, ["review_id", "document_id"], "left")
    clear = F.col("_clear").isNotNull()
    return j.select(
        "cell_id", *CELL_KEY,
        F.when(clear, "pending").otherwise(F.col("status")).alias("status"),
        F.when(clear, F.lit(None).cast("string")).otherwise(F.col("content")).alias("content"),
    )


def decode_cells(cells: DataFrame) -> DataFrame:
    """Current cells with their stored text decoded into summary, flag and reasoning."""
    cur = current_cells(cells)
    return cur.select(*CELL_KEY, "status", decode_content("content").alias("d")).select(
        *CELL_KEY, "status", "d.summary", "d.flag", "d.reasoning"
    )


def strip_citation_markup(summary) -> F.Column:
    """Export text: citations removed, other [[X]] unwrapped, space/tab runs collapsed, trimmed."""
    s = F.regexp_replace(summary, CITATION_PATTERN, "")
    s = F.regexp_replace(s, TAG_PATTERN, "$1")
    s = F.regexp_replace(s, "[ \t]+", " ")
    return ws_trim(s)


def export_review_grid(reviews, cells, catalog) -> DataFrame:
    """Long form of every review's export: one value per row document and column."""
    docs = listed_documents(reviews, cells, catalog)
    cols = review_columns(reviews).select("review_id", "column_index").distinct()
    cur = current_cells(cells).select(*CELL_KEY, "status", decode_content("content").alias("d"))
    j = docs.join(cols, "review_id").join(cur, CELL_KEY, "left").join(
        catalog.select("document_id", "filename"), "document_id", "left"
    )
    summary = F.col("d.summary")
    value = (
        F.when(F.col("status").isNull() | F.col("status").isin("pending", "generating"), F.lit(""))
        .when(F.col("status") == "error", F.lit("Error"))
        .when(F.col("status") == "done",
              F.when(summary.isNull() | (summary == ""), F.lit("")).otherwise(strip_citation_markup(summary)))
        .otherwise(F.lit(""))
    )
    return j.select(*CELL_KEY, "filename", value.alias("value"))


def grid_positions(reviews, cells, catalog):
    """Columns by ascending index and row documents by creation time, with 0-based positions."""
    from pyspark.sql import Window

    cols = review_columns(reviews).select("review_id", "column_index", "name").dropDuplicates(["review_id", "column_index"])
    cols = cols.withColumn("col_pos", F.row_number().over(Window.partitionBy("review_id").orderBy("column_index")) - 1)
    docs = listed_documents(reviews, cells, catalog).join(
        catalog.select("document_id", "filename", "created_at"), "document_id"
    )
    # One review may hold a large share of all documents: number rows without a single-task window.
    docs = positions(docs, ["review_id"], "created_at", "document_id", "row_pos", start=0)
    return cols, docs


def read_cells(reviews, cells, catalog, col_positions=(), row_positions=()) -> DataFrame:
    """A grid slice by 0-based positions (empty list = all), column-major."""
    cols, docs = grid_positions(reviews, cells, catalog)
    if col_positions:
        cols = cols.where(F.col("col_pos").isin(list(col_positions)))
    if row_positions:
        docs = docs.where(F.col("row_pos").isin(list(row_positions)))
    cur = current_cells(cells).select(*CELL_KEY, "status", decode_content("content").alias("d"))
    j = cols.join(docs, "review_id").join(cur, CELL_KEY, "left")
    summary = F.col("d.summary")
    empty = summary.isNull() | (summary == "")
    return j.select(
        "review_id", F.col("col_pos").cast("int"), F.col("row_pos").cast("int"), "column_index",
        F.col("name").alias("column_name"), "document_id", "filename",
        F.when(empty, F.lit("not_generated")).otherwise(F.col("status")).alias("status"),
        F.when(empty, F.lit(None).cast("string")).otherwise(summary).alias("summary"),
    )


def regenerate_cells(replies: DataFrame) -> DataFrame:
    """Single-cell rerun replies, parsed leniently: the latest reply per cell decides."""
    single = replies.where(F.col("column_index").isNotNull())
    latest = single.groupBy(*CELL_KEY).agg(F.max(F.struct("received_at", "reply_id", "reply_text")).alias("_r")).select(
        *CELL_KEY, F.col("_r.reply_text").alias("raw")
    )
    unfenced = F.regexp_replace(F.regexp_replace("raw", r"(?i)^```(?:json)?\n?", ""), r"\n?```\z", "")
    body = ws_trim(unfenced)
    v = strict_json(body)
    ok = v.isNotNull() & ~F.is_variant_null(v)
    s = ws_trim(F.coalesce(F.try_variant_get(v, "$.summary", "string"), F.try_variant_get(v, "$.value", "string"), F.lit("")))
    from quire.functions.cells import flag_or

    raw_trim = ws_trim(F.coalesce("raw", F.lit("")))
    null_s = F.lit(None).cast("string")
    status = F.when(ok | (raw_trim != ""), "done").otherwise("error")
    summary = F.when(ok, F.when(s == "", "Not addressed").otherwise(s)).when(raw_trim != "", F.substring(raw_trim, 1, 500))
    flag = F.when(ok, flag_or(F.try_variant_get(v, "$.flag", "string"), F.lit("grey"))).when(raw_trim != "", "grey")
    reasoning = F.when(ok, F.coalesce(F.try_variant_get(v, "$.reasoning", "string"), F.lit(""))).when(raw_trim != "", "")
    return latest.select(*CELL_KEY, status.alias("status"), summary.alias("summary"), flag.alias("flag"),
                         reasoning.alias("reasoning"))


def edit_columns(reviews: DataFrame, changes: DataFrame) -> DataFrame:
    """Apply column edits (review_id, seq, op, column_index, name, prompt, format, tags) in
    seq order: 'remove' drops an index, 'replace' overwrites the given fields of an index
    (nulls keep the old value), 'append' adds a column at the highest index + 1 (0 when the
    list is empty).  Indexes are never renumbered.  One row per resulting column."""
    col_t = "struct<index:int,name:string,prompt:string,format:string,tags:array<string>>"
    ops = changes.groupBy("review_id").agg(F.array_sort(F.collect_list(F.struct(
        "seq", "op", "column_index", "name", "prompt", "format", "tags"))).alias("_ops"))
    j = reviews.select("review_id", F.coalesce("columns_config", F.array().cast(f"array<{col_t}>")).alias("_cols")).join(
        ops, "review_id", "left")

    def step(cols, o):
        removed = F.filter(cols, lambda c: c["index"] != o["column_index"])
        replaced = F.transform(cols, lambda c: F.when(c["index"] == o["column_index"], F.struct(
            c["index"].alias("index"), F.coalesce(o["name"], c["name"]).alias("name"),
            F.coalesce(o["prompt"], c["prompt"]).alias("prompt"), F.coalesce(o["format"], c["format"]).alias("format"),
            F.coalesce(o["tags"], c["tags"]).alias("tags"))).otherwise(c))
        nxt = F.coalesce(F.array_max(F.transform(cols, lambda c: c["index"])) + 1, F.lit(0))
        appended = F.concat(cols, F.array(F.struct(nxt.alias("index"), o["name"].alias("name"), o["prompt"].alias("prompt"),
                                                   o["format"].alias("format"), o["tags"].alias("tags"))))
        return F.when(o["op"] == "remove", removed).when(o["op"] == "replace", replaced).when(
            o["op"] == "append", appended).otherwise(cols)

    result = F.aggregate(F.coalesce("_ops", F.array().cast(ops.schema["_ops"].dataType.simpleString())), F.col("_cols"), step)
    return j.select("review_id", F.explode(result).alias("c")).select(
        "review_id", F.col("c.index").alias("column_index"), F.col("c.name").alias("name"),
        F.col("c.prompt").alias("prompt"), F.col("c.format").alias("format"))
