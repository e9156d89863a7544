"""Hand-derived cases for individual operators, on small made-up rows."""

import datetime as dt

from pyspark.sql import functions as F

from quire.operators import access, catalog, conversations, grid, presets
from quire.schemas import TABLE_SCHEMAS

T0 = dt.datetime(2026, 1, 1)


def frame(spark, table, rows):
    return spark.createDataFrame(rows, TABLE_SCHEMAS[table])


def test_answer_lines(spark):
    # Made-up model reply lines for the test.
    reply = "\n".join([
        '{"column_index":0,"summary":" 42 ","flag":"red"}',
        '{"column_index":1,"summary":"","flag":"blue"}',
        '{"column_index":"2","summary":"x"}',
        '{"column_index":9,"summary":"x"}',
        "not json",
    ])
    replies = spark.createDataFrame([(1, 2, reply)], "review_id long, document_id long, reply_text string")
    pending = spark.createDataFrame([(1, 2, c, None, None) for c in (0, 1, 2)],
                                    "review_id long, document_id long, column_index int, format string, current_cell_id long")
    lines = grid.reply_lines(replies, ["review_id", "document_id"])
    out = {r.column_index: r for r in grid.merge_answers(pending, grid.winning_lines(lines, pending, ["review_id", "document_id"])).collect()}
    assert (out[0].status, out[0].summary, out[0].flag) == ("done", "42", "red")
    assert (out[1].status, out[1].summary, out[1].flag) == ("done", "Not addressed", "grey")
    assert (out[2].status, out[2].summary) == ("error", None)


def test_export_text(spark):
    df = spark.createDataFrame([("[[Yes]] [[page:2||quote:may assign]]",), ("a \t b [[PAGE:3||x [y] z]] c",)], "s string")
    assert [r[0] for r in df.select(grid.strip_citation_markup(F.col("s"))).collect()] == ["Yes", "a b c"]


def _assistant(spark, message_id, text, annotations=None):
    event = {"type": "content", "text": text}
    return frame(spark, "chat_messages", [(message_id, 7, 1, None, None, None, T0, "assistant", None, [event], None,
                                           annotations, T0)])


def test_parse_citations_marker_and_page(spark):
    # Made-up assistant answer for the test.
    text = 'See [3]. <CITATIONS>[{"marker":"[3]","doc_id":"doc-0","page":"x","text":"q"}, {"ref":1,"doc_id":"d","page":"4 - 6","quote":"w"}]</CITATIONS>'
    rows = conversations.parse_citations(_assistant(spark, 1, text)).orderBy("ordinal").collect()
    assert [(r.ref, r.doc_label, r.page_start, r.page_end, r.quote) for r in rows] == [(3, "doc-0", 1, 1, "q"), (1, "d", 4, 6, "w")]


def test_split_page_spans(spark):
    ann = [{"kind": "citation", "ref": 1, "page": "4-5", "quote": "end of [[PAGE_BREAK]] term"},
           {"kind": "citation", "ref": 2, "page": "abc", "quote": "q"},
           {"kind": "citation", "ref": 3, "page": "7", "quote": "[[PAGE_BREAK]] only"}]
    rows = conversations.split_page_spans(_assistant(spark, 1, "x", ann)).orderBy("annotation_pos", "part").collect()
    assert [(r.annotation_pos, r.part, r.page, r.quote) for r in rows] == [(0, 0, 4, "end of"), (0, 1, 5, "term"),
                                                                          (2, 0, 7, "[[PAGE_BREAK]] only")]


def test_link_markers(spark):
    ann = [{"kind": "citation", "ref": 1, "doc_label": "doc-0", "page": "2", "quote": "a"}]
    rows = conversations.link_markers(_assistant(spark, 1, "A [1] and [2, 1].", ann)).orderBy("marker_pos", "number_pos").collect()
    assert [(r.ref, r.linked, r.link_no) for r in rows] == [(1, True, 0), (2, False, None), (1, True, 1)]


def test_copy_and_export_names(spark):
    cat = frame(spark, "doc_catalog", [(1, None, 5, None, "NDA.docx", "docx", 10, None, "ready", 11, T0, T0),
                                       (2, None, 5, None, "NDA.docx", "docx", 10, None, "ready", 21, T0, T0)])
    ver = frame(spark, "doc_versions", [(11, 1, "s/1", None, "upload", 1, None, T0), (21, 2, "s/2", None, "assistant_edit", 2, None, T0)])
    req = spark.createDataFrame([(1, 1, None), (2, 2, None)], "document_id long, count int, name string")
    names = sorted((r.source_document_id, r.filename) for r in catalog.replicate_documents(cat, ver, req).collect())
    assert names == [(1, "NDA (copy).docx"), (2, "NDA (1).docx"), (2, "NDA (2).docx")]
    exports = {r.document_id: r.download_name for r in catalog.export_documents(cat, ver).collect()}
    assert exports[2] == "NDA [Edited V2].docx" and exports[1] == "NDA [Edited V1].docx"


def test_member_can_open_but_not_list(spark):
    profiles = frame(spark, "profiles", [(1, "a@x.example", None, None, "Free", 0, T0, "m", T0),
                                         (2, "b@x.example", None, None, "Free", 0, T0, "m", T0),
                                         (3, "c@x.example", None, None, "Free", 0, T0, "m", T0)])
    projects = frame(spark, "projects", [(10, 1, "P", None, "private", ["B@x.example", "c@x.example"], T0, T0)])
    msgs = frame(spark, "chat_messages", [(100, 50, 2, 10, None, None, T0, "user", "hi", None, None, None, T0)])
    rows = {r.user_id: (r.can_open, r.listed) for r in access.chat_access(msgs, projects, profiles).collect()}
    assert rows == {2: (True, True), 1: (True, True), 3: (True, False)}


def test_html_to_markdown(spark):
    from quire.operators.documents import html_to_markdown_col

    # Made-up page for the test.
    html = "<h2>Title</h2><p>Hello &amp;lt; <strong>World</strong></p><ul><li>a</li></ul><script>x</script>"
    df = spark.createDataFrame([(html,), ("<h1>A</h1><h3 class='x'>B</h1>\n\n\n\n<P>c</P>",)], "h string")
    out = [r[0] for r in df.select(html_to_markdown_col(F.col("h"))).collect()]
    assert out[0] == "## Title\n\nHello < **World**\n\n- a\nx"
    assert out[1] == "# A\n\nB\n\nc"


def test_presets_by_kind_of_question(spark):
    columns = [{"index": i, "name": n, "prompt": p, "format": f, "tags": None} for i, (n, p, f) in enumerate([
        ("Signing date", None, None), ("Is subletting allowed", " ", "text"), ("Scope", None, "text"), ("Rent", "Own prompt", "text"), (None, None, None)])]
    reviews = frame(spark, "reviews", [(1, None, 1, None, columns, None, None, None, [], T0, T0)])
    rows = {r.column_index: r for r in presets.resolve_presets(reviews).collect()}
    assert [(rows[i].preset, rows[i].format) for i in range(5)] == [
        ("date", "date"), ("decision", "yes_no"), ("generic", "text"), (None, "text"), ("generic", None)]
    assert rows[3].prompt == "Own prompt" and "Scope" in rows[2].prompt and rows[4].prompt is None


def test_only_whole_json_is_decoded(spark):
    from quire.functions.cells import decode_content

    # Made-up cell contents: JSON, text that starts like JSON, and JSON with something behind it.
    texts = ['{"summary":"a"}', "30 days notice", "true story", '{"summary":"a"} trailing', '1],[2', "null", ""]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    assert [r[0] for r in df.select(decode_content("t")["summary"]).collect()] == ["a", *texts[1:6], None]


def test_repeated_keys_and_hidden_ends_in_json(spark):
    from quire.functions.cells import decode_content

    # Made-up cell contents: a key given twice, and text that closes the object and goes on.
    df = spark.createDataFrame([('{"summary":"a","summary":"b"}',), ('{"summary":"a"},"end"] x',)], "t string")
    assert [r[0] for r in df.select(decode_content("t")["summary"]).collect()] == ["b", '{"summary":"a"},"end"] x']


def test_large_numbers_in_answers(spark):
    # Made-up assistant answer with numbers that no page or marker can have.
    text = 'See [12345678901]. <CITATIONS>[{"ref":1,"doc_id":"d","page":"99999999999","quote":"w"}]</CITATIONS>'
    message = _assistant(spark, 1, text, [])
    assert [(r.ref, r.linked) for r in conversations.link_markers(message).collect()] == [(None, False)]
    assert [(r.ref, r.page_start) for r in conversations.parse_citations(message).collect()] == [(1, None)]
