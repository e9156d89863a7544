"""Chat logs as tables: transcripts, citations, document bindings and tool activity.

Messages carry their chat's header on every row; assistant messages hold an ordered event
array.  Per-message work stays inside the row with higher-order array functions; per-chat
work groups by chat id, and a project chat's document labels are numbered once per project
(every chat of a project sees the same list) rather than once per chat.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quire.functions.cells import strict_json
from quire.functions.positions import positions
from quire.functions.text import WS_CLASS, ws_trim
from quire.operators.access import chat_headers, project_access, readable_by
from quire.operators.catalog import active_pointers, folder_paths
from quire.operators.documents import accepted_text, assemble_pages

CITATION_OPEN = "<CITATIONS>"
CITATIONS_BLOCK = r"(?s)<CITATIONS>" + WS_CLASS + r"*(.*?)" + WS_CLASS + r"*</CITATIONS>"
MARKER_PATTERN = r"\[(\d+(?:," + WS_CLASS + r"*\d+)*)\]"
LEADING_INT = r"^" + WS_CLASS + r"*([+-]?[0-9]+)"
PAGE_RANGE = r"^([0-9]+)" + WS_CLASS + r"*-" + WS_CLASS + r"*([0-9]+)$"


def answer_text(events="events") -> Column:
    """Assistant answer: the text of its content events in order ('' for none)."""
    e = F.col(events) if isinstance(events, str) else events
    content = F.filter(e, lambda x: x["type"] == F.lit("content"))
    return F.coalesce(F.array_join(F.transform(content, lambda x: F.coalesce(x["text"], F.lit(""))), ""), F.lit(""))


def assistant_answers(messages: DataFrame) -> DataFrame:
    return messages.where(F.col("role") == "assistant").select(
        "message_id", "chat_id", "chat_user_id", "chat_project_id", "chat_review_id", "annotations",
        answer_text().alias("answer"),
    )


def transcripts(messages: DataFrame) -> DataFrame:
    """Every message in chat order; assistant text rebuilt from its content events."""
    w = Window.partitionBy("chat_id").orderBy("created_at", "message_id")
    text = F.when(F.col("role") == "assistant", answer_text()).otherwise(F.col("text"))
    return messages.select(
        "chat_id", (F.row_number().over(w) - 1).cast("int").alias("pos"), "message_id", "role",
        text.alias("text"), "created_at",
    )


def chat_titles(messages: DataFrame, max_chars: int = 120) -> DataFrame:
    """Fallback title of untitled chats: the start of their first user message."""
    untitled = chat_headers(messages).where(F.col("chat_title").isNull()).select("chat_id")
    first = (
        messages.where((F.col("role") == "user") & F.col("text").isNotNull())
        .groupBy("chat_id")
        .agg(F.min_by("text", F.struct("created_at", "message_id")).alias("text"))
    )
    return first.join(untitled, "chat_id", "left_semi").select("chat_id", F.substring("text", 1, max_chars).alias("title"))


def assistant_events(messages: DataFrame) -> DataFrame:
    """(message_id, chat_id, event_pos, e) for every event of every assistant message."""
    return messages.where(F.col("role") == "assistant").select(
        "message_id", "chat_id", F.posexplode("events").alias("event_pos", "e")
    )


def document_activity(messages: DataFrame) -> DataFrame:
    """Per chat: documents created, copies made, highest version of each edited document."""
    ev = assistant_events(messages).where(F.col("e.document_id").isNotNull())
    kind = (F.when(F.col("e.type") == "doc_created", "created").when(F.col("e.type") == "doc_edited", "edited")
            .when(F.col("e.type") == "doc_replicated", "replicated"))
    ev = ev.select("chat_id", F.col("e.document_id").alias("document_id"), kind.alias("kind"),
                   F.col("e.version_number").alias("vn"), F.col("e.count").alias("cnt")).where(F.col("kind").isNotNull())
    return ev.groupBy("chat_id", "document_id", "kind").agg(
        F.when(F.first("kind") == "edited", F.max("vn")).cast("int").alias("max_version"),
        F.when(F.first("kind") == "replicated", F.sum("cnt")).cast("long").alias("copies"),
    )


def _refreshed_numbers(messages: DataFrame, versions: DataFrame) -> DataFrame:
    ev = assistant_events(messages).where(F.col("e.type").isin("doc_edited", "doc_created"))
    v = versions.select(F.col("version_id").alias("_vid"), F.col("document_id").alias("_vdoc"),
                        F.col("version_number").alias("_vn"), F.lit(True).alias("_hit"))
    j = ev.join(v, (F.col("e.version_id") == F.col("_vid")) & (F.col("e.document_id") == F.col("_vdoc")), "left")
    return j.select("message_id", "event_pos", F.col("e.version_id").alias("version_id"),
                    F.col("e.version_number").alias("stored_number"),
                    F.when(F.col("_hit").isNotNull(), F.col("_vn")).otherwise(F.col("e.version_number")).alias("version_number"))


def hydrate_edits(messages: DataFrame, versions: DataFrame) -> DataFrame:
    """Stored version numbers of edit and create events, refreshed from the versions table."""
    r = _refreshed_numbers(messages, versions)
    return r.withColumn("changed", ~F.col("stored_number").eqNullSafe(F.col("version_number")))


def hydrate_messages(messages: DataFrame, versions: DataFrame) -> DataFrame:
    """The messages table with refreshed version numbers written into the nested events."""
    r = _refreshed_numbers(messages, versions).select("message_id", "event_pos", "version_number")
    fixes = r.groupBy("message_id").agg(F.map_from_entries(F.collect_list(F.struct("event_pos", "version_number"))).alias("_fix"))
    j = messages.join(fixes, "message_id", "left")
    events = F.transform(
        "events",
        lambda e, i: F.when(F.col("_fix").isNotNull() & F.map_contains_key(F.col("_fix"), i),
                            e.withField("version_number", F.element_at(F.col("_fix"), i))).otherwise(e),
    )
    return j.withColumn("events", F.when(F.col("_fix").isNull(), F.col("events")).otherwise(events)).drop("_fix").select(
        *messages.columns)


def edit_progress(messages: DataFrame) -> DataFrame:
    """Pending and resolved edit counts per message and document from stored annotations."""
    a = messages.select("message_id", F.explode("annotations").alias("a")).where(F.col("a.kind") == "edit")
    st = F.col("a.status")
    return a.groupBy("message_id", F.col("a.document_id").alias("document_id")).agg(
        F.count_if(st == "pending").alias("pending"), F.count_if(st == "accepted").alias("accepted"),
        F.count_if(st == "rejected").alias("rejected"), F.count_if(st.isin("accepted", "rejected")).alias("resolved"),
        F.count(F.lit(1)).alias("total"),
    )


def _vtype(v: Column, path: str) -> Column:
    return F.schema_of_variant(F.variant_get(v, path, "variant"))


def _is_number(t: Column) -> Column:
    return t.isin("BIGINT", "INT", "SMALLINT", "TINYINT", "DOUBLE", "FLOAT") | t.startswith("DECIMAL")


def citation_block(answer) -> Column:
    """The first <CITATIONS> ... </CITATIONS> block parsed as a JSON array of variants, else null."""
    a = F.col(answer) if isinstance(answer, str) else answer
    inner = F.regexp_extract(a, CITATIONS_BLOCK, 1)
    has = F.regexp_like(a, F.lit(CITATIONS_BLOCK))
    v = strict_json(inner)
    return F.when(has & inner.startswith("["), F.try_variant_get(v, "$", "array<variant>"))


def parse_citations(messages: DataFrame) -> DataFrame:
    """Citation list of each assistant answer's first citation block, normalised."""
    def norm(e: Column) -> Column:
        obj = F.schema_of_variant(e).startswith("OBJECT")
        marker = F.when(_vtype(e, "$.marker") == "STRING",
                        F.regexp_extract(F.try_variant_get(e, "$.marker", "string"), r"^\[(\d+)\]$", 1))
        ref = F.when(_is_number(_vtype(e, "$.ref")), F.try_variant_get(e, "$.ref", "double").try_cast("int")).otherwise(
            F.when(marker != "", marker.try_cast("int")))
        doc = F.when(_vtype(e, "$.doc_id") == "STRING", F.try_variant_get(e, "$.doc_id", "string"))
        quote = F.when(_vtype(e, "$.quote") == "STRING", F.try_variant_get(e, "$.quote", "string")).otherwise(
            F.when(_vtype(e, "$.text") == "STRING", F.try_variant_get(e, "$.text", "string")))
        pt = _vtype(e, "$.page")
        ptext = F.try_variant_get(e, "$.page", "string")
        num = F.try_variant_get(e, "$.page", "double").try_cast("int")
        is_range = (pt == "STRING") & F.regexp_like(ptext, F.lit(PAGE_RANGE))
        lead = F.regexp_extract(F.coalesce(ptext, F.lit("")), LEADING_INT, 1)
        single = F.when(_is_number(pt), num).when(lead != "", lead.try_cast("int")).otherwise(F.lit(1))
        start = F.when(is_range, F.regexp_extract(ptext, PAGE_RANGE, 1).try_cast("int")).otherwise(single)
        end = F.when(is_range, F.regexp_extract(ptext, PAGE_RANGE, 2).try_cast("int")).otherwise(single)
        keep = obj & ref.isNotNull() & doc.isNotNull() & quote.isNotNull() & (quote != "")
        return F.struct(keep.alias("keep"), ref.alias("ref"), doc.alias("doc_label"), start.alias("page_start"),
                        end.alias("page_end"), quote.alias("quote"))

    ans = assistant_answers(messages)
    items = F.filter(F.transform(citation_block("answer"), norm), lambda s: s["keep"])
    return ans.select("message_id", F.posexplode(items).alias("ordinal", "c")).select(
        "message_id", F.col("ordinal").cast("int"), "c.ref", "c.doc_label", "c.page_start", "c.page_end", "c.quote"
    )


def split_page_spans(messages: DataFrame) -> DataFrame:
    """Stored citation annotations expanded into per-page quote entries."""
    a = messages.select("message_id", F.posexplode("annotations").alias("annotation_pos", "a")).where(
        (F.col("a.kind") == "citation") & F.col("a.quote").isNotNull())
    page, quote = F.col("a.page"), F.col("a.quote")
    is_range = F.coalesce(F.regexp_like(page, F.lit(PAGE_RANGE)), F.lit(False)) & F.contains(quote, F.lit("[[PAGE_BREAK]]"))
    parts = F.split(quote, r"\[\[PAGE_BREAK\]\]", -1)
    spans = F.array(
        F.struct(F.lit(0).alias("part"), F.regexp_extract(page, PAGE_RANGE, 1).try_cast("int").alias("page"),
                 ws_trim(F.try_element_at(parts, F.lit(1))).alias("quote")),
        F.struct(F.lit(1).alias("part"), F.regexp_extract(page, PAGE_RANGE, 2).try_cast("int").alias("page"),
                 ws_trim(F.try_element_at(parts, F.lit(2))).alias("quote")),
    )
    lead = F.regexp_extract(F.coalesce(page, F.lit("")), LEADING_INT, 1)
    single = F.array(F.struct(F.lit(0).alias("part"), lead.try_cast("int").alias("page"), quote.alias("quote")))
    none = F.array().cast("array<struct<part:int,page:int,quote:string>>")
    entries = F.when(is_range, F.filter(spans, lambda s: s["quote"] != "")).when(lead != "", single).otherwise(none)
    return a.select("message_id", F.col("annotation_pos").cast("int"), F.explode(entries).alias("s")).select(
        "message_id", "annotation_pos", F.col("s.part").cast("int").alias("part"), "s.page", "s.quote")


def link_markers(messages: DataFrame) -> DataFrame:
    """Inline [n] / [n, m] markers linked to the message's stored citations."""
    ans = assistant_answers(messages)
    markers = ans.select("message_id", "annotations",
                         F.posexplode(F.regexp_extract_all("answer", F.lit(MARKER_PATTERN), 1)).alias("marker_pos", "refs"))
    nums = markers.select("message_id", "annotations", "marker_pos",
                          F.posexplode(F.split("refs", ",")).alias("number_pos", "r"))
    ref = ws_trim("r").try_cast("int")
    hit = F.try_element_at(F.filter("annotations", lambda a: (a["kind"] == "citation") & (a["ref"] == ref)), F.lit(1))
    nums = nums.select("message_id", F.col("marker_pos").cast("int"), F.col("number_pos").cast("int"),
                       ref.alias("ref"), hit.alias("h"))
    linked = F.col("h").isNotNull()
    w = Window.partitionBy("message_id").orderBy("marker_pos", "number_pos").rowsBetween(Window.unboundedPreceding, 0)
    link_no = F.when(linked, F.sum(linked.cast("int")).over(w) - 1).cast("int")
    return nums.select("message_id", "marker_pos", "number_pos", "ref", linked.alias("linked"), link_no.alias("link_no"),
                       F.col("h.doc_label").alias("doc_label"), F.col("h.page").alias("page"), F.col("h.quote").alias("quote"))


# ------------------------------------------------------------------ document bindings

def _valid_pointer(catalog: DataFrame, versions: DataFrame) -> DataFrame:
    v = versions.select(F.col("version_id").alias("current_version_id"), F.col("document_id"),
                        F.col("version_number"))
    return catalog.select("document_id", "current_version_id").join(v, ["document_id", "current_version_id"]).select(
        "document_id", F.col("current_version_id").alias("version_id"), "version_number")


def document_context(messages: DataFrame, catalog: DataFrame, versions: DataFrame, folders: DataFrame,
                     wanted: DataFrame | None = None) -> DataFrame:
    """Labelled documents of each chat (labels doc-0, doc-1, ... by creation time, id).

    With ``wanted`` (chat_id, label), only these labels are looked up; the documents of a project
    are then not listed for each of its chats."""
    chats = chat_headers(messages)
    ready = catalog.where(F.col("status") == "ready").select("document_id", "project_id", "owner_id", "created_at",
                                                              "filename", "folder_id")
    general = chats.where(F.col("chat_project_id").isNull() & F.col("chat_review_id").isNull())
    files = messages.select("chat_id", F.explode("files").alias("f")).select("chat_id", F.col("f.document_id").alias("document_id"))
    made = assistant_events(messages).where(F.col("e.type").isin("doc_created", "doc_edited")).select(
        "chat_id", F.col("e.document_id").alias("document_id"))
    cand = files.unionByName(made).where(F.col("document_id").isNotNull()).distinct().join(
        general.select("chat_id", F.col("chat_user_id").alias("owner_id")), "chat_id")
    gen = cand.join(ready, ["document_id", "owner_id"])
    gen = positions(gen, ["chat_id"], "created_at", "document_id", "_n", start=0).select(
        "chat_id", "document_id", "filename", "_n", F.lit(None).cast("string").alias("folder_path"))
    # Project chats: one numbering per project, shared by all its chats.
    proj_docs = positions(ready.where(F.col("project_id").isNotNull()), ["project_id"], "created_at", "document_id",
                          "_n", start=0)
    paths = folder_paths(folders).select("folder_id", F.col("path").alias("folder_path"))
    proj_docs = proj_docs.join(paths, "folder_id", "left")
    proj_chats = chats.where(F.col("chat_project_id").isNotNull() & F.col("chat_review_id").isNull()).select(
        "chat_id", F.col("chat_project_id").alias("project_id"))
    on = ["project_id"]
    if wanted is not None:
        proj_chats = proj_chats.join(wanted.select("chat_id", _label_no("label").alias("_n")).distinct(), "chat_id")
        on = ["project_id", "_n"]
    proj = proj_chats.join(proj_docs, on).select("chat_id", "document_id", "filename", "_n", "folder_path")
    labelled = gen.unionByName(proj).join(_valid_pointer(catalog, versions), "document_id")
    context = labelled.select("chat_id", F.concat(F.lit("doc-"), F.col("_n").cast("string")).alias("label"), "document_id",
                              "filename", "version_id", "version_number", "folder_path")
    return context if wanted is None else context.join(wanted, ["chat_id", "label"], "left_semi")


def _label_no(label) -> Column:
    return F.regexp_extract(label, r"^doc-(\d+)$", 1).try_cast("long")


def resolve_handles(messages: DataFrame, context: DataFrame) -> DataFrame:
    """Handles a chat uses (doc-0, read filenames, searched ids) resolved to its labels:
    a label first, then the lowest label with that exact filename, then a document id."""
    chats = messages.select("chat_id").distinct()
    ev = assistant_events(messages)
    handles = (
        chats.select("chat_id", F.lit("doc-0").alias("handle"))
        .unionByName(ev.where(F.col("e.type") == "doc_read").select("chat_id", F.col("e.filename").alias("handle")))
        .unionByName(ev.where(F.col("e.type") == "doc_find").select("chat_id", F.col("e.document_id").cast("string").alias("handle")))
        .where(F.col("handle").isNotNull()).distinct()
    )
    ctx = context.select("chat_id", "label", "filename", F.col("document_id").cast("string").alias("doc_text"))
    by_label = ctx.select("chat_id", F.col("label").alias("handle"), F.col("label").alias("l1"))
    by_name = ctx.groupBy("chat_id", F.col("filename").alias("handle")).agg(
        F.min_by("label", _label_no("label")).alias("l2"))
    by_id = ctx.groupBy("chat_id", F.col("doc_text").alias("handle")).agg(F.min_by("label", _label_no("label")).alias("l3"))
    j = handles.join(by_label, ["chat_id", "handle"], "left").join(by_name, ["chat_id", "handle"], "left").join(
        by_id, ["chat_id", "handle"], "left")
    return j.select("chat_id", "handle", F.coalesce("l1", "l2", "l3").alias("label"),
                    F.when(F.col("l1").isNotNull(), "label").when(F.col("l2").isNotNull(), "filename")
                    .when(F.col("l3").isNotNull(), "document_id").alias("matched_by"))


ACTIVITY_TYPES = ("doc_read", "doc_created", "doc_edited", "doc_replicated", "workflow_applied")


def prior_activity(messages: DataFrame, context: DataFrame) -> DataFrame:
    """Tool activity of each chat's latest assistant message, with current labels."""
    latest = messages.where(F.col("role") == "assistant").groupBy("chat_id").agg(
        F.max(F.struct("created_at", "message_id")).alias("_m")).select("chat_id", F.col("_m.message_id").alias("message_id"))
    ev = assistant_events(messages).join(latest, ["chat_id", "message_id"], "left_semi").where(F.col("e.type").isin(*ACTIVITY_TYPES))
    labels = context.groupBy(F.col("chat_id").alias("_lc"), F.col("document_id").alias("_ld")).agg(
        F.min_by("label", _label_no("label")).alias("label"))
    j = ev.join(labels, (F.col("chat_id") == F.col("_lc")) & (F.col("e.document_id") == F.col("_ld")), "left")
    t = F.col("e.type")
    return j.select(
        "chat_id", "message_id", F.col("event_pos").cast("int"), t.alias("type"), "label", F.col("e.filename").alias("filename"),
        F.when(t == "doc_replicated", F.col("e.count")).alias("count"),
        F.when(t == "workflow_applied", F.col("e.workflow_id")).alias("workflow_id"),
        F.when(t == "workflow_applied", F.col("e.title")).alias("title"),
        F.when(t.isin("doc_created", "doc_edited"), F.col("e.version_number")).alias("version_number"),
    )


def resolve_annotations(messages: DataFrame, context: DataFrame, catalog: DataFrame) -> DataFrame:
    """Answer citations with document, version and filename by label, then the turn's
    edit annotations in array order."""
    cites = parse_citations(messages).join(messages.select("message_id", "chat_id"), "message_id")
    ctx = context.select("chat_id", F.col("label").alias("doc_label"), "document_id", "version_id", "filename")
    c = cites.join(ctx, ["chat_id", "doc_label"], "left").select(
        "message_id", F.col("ordinal").alias("_o"), F.lit(0).alias("_k"), F.lit("citation").alias("kind"), "doc_label",
        "document_id", "version_id", F.coalesce("filename", "doc_label").alias("filename"),
        F.lit(None).cast("long").alias("edit_request_id"), F.lit(None).cast("string").alias("status"))
    e = messages.select("message_id", F.posexplode("annotations").alias("_o", "a")).where(F.col("a.kind") == "edit")
    e = e.join(catalog.select(F.col("document_id").alias("_d"), "filename"), F.col("a.document_id") == F.col("_d"), "left").select(
        "message_id", "_o", F.lit(1).alias("_k"), F.lit("edit").alias("kind"), F.col("a.doc_label").alias("doc_label"),
        F.col("a.document_id").alias("document_id"), F.col("a.version_id").alias("version_id"), "filename",
        F.col("a.edit_request_id").alias("edit_request_id"), F.col("a.status").alias("status"))
    both = c.unionByName(e)
    w = Window.partitionBy("message_id").orderBy("_k", "_o")
    return both.select("message_id", (F.row_number().over(w) - 1).cast("int").alias("ordinal"), "kind", "doc_label",
                       "document_id", "version_id", "filename", "edit_request_id", "status")


def resolve_grid_citations(messages: DataFrame, reviews: DataFrame, cells: DataFrame, catalog: DataFrame) -> DataFrame:
    """Grid citations of review-chat answers: positions -> column and document names."""
    from quire.operators.grid import grid_positions

    ans = assistant_answers(messages).where(F.col("chat_review_id").isNotNull())

    def norm(e: Column) -> Column:
        ok = _is_number(_vtype(e, "$.col_index")) & _is_number(_vtype(e, "$.row_index"))
        return F.struct(
            ok.alias("keep"),
            F.when(_is_number(_vtype(e, "$.ref")), F.try_variant_get(e, "$.ref", "double").try_cast("int")).alias("ref"),
            F.try_variant_get(e, "$.col_index", "double").try_cast("int").alias("col_index"),
            F.try_variant_get(e, "$.row_index", "double").try_cast("int").alias("row_index"),
            F.when(_vtype(e, "$.quote") == "STRING", F.try_variant_get(e, "$.quote", "string")).alias("quote"),
        )

    items = F.filter(F.transform(citation_block("answer"), norm), lambda s: s["keep"])
    c = ans.select("message_id", F.col("chat_review_id").alias("review_id"), F.posexplode(items).alias("ordinal", "c")).select(
        "message_id", "review_id", F.col("ordinal").cast("int"), "c.*").drop("keep")
    stored_cols = reviews.select("review_id", F.posexplode("columns_config").alias("col_index", "cc")).select(
        "review_id", F.col("col_index").cast("int"), F.col("cc.name").alias("col_name"))
    _, docs = grid_positions(reviews, cells, catalog)
    docs = docs.select("review_id", F.col("row_pos").cast("int").alias("row_index"), F.col("filename").alias("doc_name"))
    j = c.join(stored_cols, ["review_id", "col_index"], "left").join(docs, ["review_id", "row_index"], "left")
    return j.select(
        "message_id", "ordinal", "ref", "col_index", "row_index",
        F.coalesce("col_name", F.concat(F.lit("Col "), F.col("col_index").cast("string"))).alias("col_name"),
        F.coalesce("doc_name", F.concat(F.lit("Row "), F.col("row_index").cast("string"))).alias("doc_name"), "quote")


# ------------------------------------------------------------------ reading documents

def document_texts(catalog: DataFrame, versions: DataFrame, page_texts: DataFrame, runs: DataFrame,
                   pdf_style: str = "chat") -> DataFrame:
    """(document_id, version_id, text) for documents whose pointer names one of their own
    versions with content: PDF pages in ``pdf_style`` or the accepted Word text."""
    ptr = active_pointers(catalog, versions)
    needed = ptr.select("version_id")  # other versions are left out before any text is put together
    pdf = assemble_pages(page_texts.join(needed, "version_id", "left_semi"), (pdf_style,)).select("version_id", "text", F.lit(0).alias("_k"))
    word = accepted_text(runs.join(needed, "version_id", "left_semi")).select("version_id", "text", F.lit(1).alias("_k"))
    texts = pdf.unionByName(word).groupBy("version_id").agg(F.min_by("text", "_k").alias("text"))
    return ptr.join(texts, "version_id").select("document_id", "version_id", "text")


def read_documents(messages, catalog, versions, projects, profiles, page_texts, runs) -> DataFrame:
    """Read requests (from the chats' read events) resolved to the active text, with
    not_found, no_access and unreadable outcomes as statuses."""
    req = assistant_events(messages).where(F.col("e.type") == "doc_read").join(
        messages.select("message_id", F.col("chat_user_id").alias("user_id")), "message_id").select(
        "user_id", F.col("e.document_id").alias("document_id")).distinct()
    known = req.join(catalog.select("document_id"), "document_id", "left_semi")
    ok_access = readable_by(known, catalog, project_access(projects, profiles)).select("user_id", "document_id").withColumn("_acc", F.lit(True))
    texts = document_texts(catalog.join(ok_access, "document_id", "left_semi"), versions, page_texts, runs, "chat").withColumn("_txt", F.lit(True))
    j = (req.join(catalog.select("document_id", F.lit(True).alias("_known")), "document_id", "left")
         .join(ok_access, ["user_id", "document_id"], "left").join(texts, "document_id", "left"))
    status = (F.when(F.col("_known").isNull(), "not_found").when(F.col("_acc").isNull(), "no_access")
              .when(F.col("_txt").isNull(), "unreadable").otherwise("ok"))
    return j.select("user_id", "document_id", status.alias("status"),
                    F.when(status == "ok", F.col("version_id")).alias("version_id"),
                    F.when(status == "ok", F.col("text")).alias("text"))


def _activity_line(t: Column, label: Column, filename: Column, count: Column, title: Column, vn: Column) -> Column:
    who = F.coalesce(label, filename, F.lit("a document"))
    return (F.when(t == "doc_read", F.concat(F.lit("read "), who))
            .when(t == "doc_created", F.concat(F.lit("created "), who, F.lit(" v"), F.coalesce(vn.cast("string"), F.lit("?"))))
            .when(t == "doc_edited", F.concat(F.lit("edited "), who, F.lit(" to v"), F.coalesce(vn.cast("string"), F.lit("?"))))
            .when(t == "doc_replicated", F.concat(F.lit("copied "), who, F.lit(" x"), F.coalesce(count.cast("string"), F.lit("1"))))
            .otherwise(F.concat(F.lit("applied workflow "), F.coalesce(title, F.lit("")))))


def build_turns(messages: DataFrame, context: DataFrame, reviews: DataFrame, cells: DataFrame, catalog: DataFrame,
                picked: DataFrame) -> DataFrame:
    """Ordered model input per chat (chat_id, turn, role, content): turn 0 lists the chat's
    documents (or, for review chats, the grid's columns and rows); user turns start with their
    attachments and the workflow ``picked`` for them (message_id, title); the last assistant turn carries the prior tool activity."""
    from quire.operators.grid import grid_positions

    docs = context.select("chat_id", F.struct(_label_no("label").alias("n"), F.concat(
        F.col("label"), F.lit(": "), F.col("filename"),
        F.when(F.col("folder_path").isNotNull(), F.concat(F.lit(" (in "), F.col("folder_path"), F.lit(")"))).otherwise(F.lit(""))
    ).alias("line")).alias("x")).groupBy("chat_id").agg(F.array_sort(F.collect_list("x")).alias("xs")).select(
        "chat_id", F.concat(F.lit("Documents:\n"), F.array_join(F.col("xs.line"), "\n")).alias("content"))
    cols, rows = grid_positions(reviews, cells, catalog)
    col_list = cols.groupBy("review_id").agg(F.array_sort(F.collect_list(F.struct("col_pos", "name"))).alias("c"))
    row_list = rows.groupBy("review_id").agg(F.array_sort(F.collect_list(F.struct("row_pos", "filename"))).alias("r"))
    grid_ctx = chat_headers(messages).where(F.col("chat_review_id").isNotNull()).select(
        "chat_id", F.col("chat_review_id").alias("review_id")).join(col_list, "review_id", "left").join(row_list, "review_id", "left")
    grid_ctx = grid_ctx.select("chat_id", F.concat(
        F.lit("Columns:\n"), F.coalesce(F.array_join(F.transform("c", lambda x: F.concat(x["col_pos"].cast("string"), F.lit(": "), x["name"])), "\n"), F.lit("")),
        F.lit("\nRows:\n"), F.coalesce(F.array_join(F.transform("r", lambda x: F.concat(x["row_pos"].cast("string"), F.lit(": "), x["filename"])), "\n"), F.lit(""))
    ).alias("content"))
    first = docs.unionByName(grid_ctx).select("chat_id", F.lit(0).alias("turn"), F.lit("context").alias("role"), "content")
    t = transcripts(messages).join(messages.select("message_id", "files"), "message_id").join(
        picked.select("message_id", F.col("title").alias("_workflow")), "message_id", "left")
    workflow = F.coalesce(F.concat(F.lit("[Workflow: "), F.col("_workflow"), F.lit("]\n")), F.lit(""))
    attach = F.when(F.size(F.coalesce("files", F.array())) > 0, F.concat(
        F.lit("[Attached: "), F.array_join(F.transform("files", lambda f: F.coalesce(f["filename"], F.lit("?"))), ", "), F.lit("]\n")))
    act = prior_activity(messages, context).select("message_id", F.struct("event_pos", _activity_line(
        F.col("type"), F.col("label"), F.col("filename"), F.col("count"), F.col("title"), F.col("version_number")).alias("l")).alias("a"))
    act = act.groupBy("message_id").agg(F.array_sort(F.collect_list("a")).alias("acts")).select(
        "message_id", F.concat(F.lit("\n\nPrior activity:\n"), F.array_join(F.col("acts.l"), "\n")).alias("_act"))
    t = t.join(act, "message_id", "left")
    content = F.when(F.col("role") == "user", F.concat(F.coalesce(attach, F.lit("")), workflow, F.coalesce("text", F.lit("")))).otherwise(
        F.concat(F.coalesce("text", F.lit("")), F.coalesce("_act", F.lit(""))))
    turns = t.select("chat_id", (F.col("pos") + 1).cast("int").alias("turn"), "role", content.alias("content"))
    return first.unionByName(turns)
