import pytest
from pyspark.sql import functions as F

from quire.functions.cells import answer_fields
from quire.operators import extraction, grid
from quire.sources.tables import Tables
from tests import brute_search as brute


@pytest.fixture(scope="module")
def requests_and_tables(spark, sf01_dir):
    t = Tables(spark, sf01_dir)
    reqs = grid.build_requests(t.reviews, t.review_cells, t.doc_catalog, t.doc_versions, t.projects, t.profiles, t.page_texts, t.doc_runs)
    return reqs, t


def test_rule_answers_parse_and_cite_their_page(requests_and_tables):
    reqs, t = requests_and_tables
    resp = extraction.rule_responses(reqs, t.reviews).withColumnRenamed("response", "reply_text")
    lines = grid.reply_lines(resp, ["review_id", "document_id"]).select(
        "review_id", "document_id", "col_num", *answer_fields(F.col("v")))
    got = lines.collect()
    want = reqs.select("review_id", "document_id", F.size("columns").alias("n")).collect()
    assert len(got) == sum(r.n for r in want)
    ptr = {r.document_id: r.current_version_id for r in t.doc_catalog.collect()}
    pages = {}
    for r in t.page_texts.collect():
        pages.setdefault(r.version_id, {})[r.page] = r.text
    checked = 0
    for r in got:
        for page, quote in zip(*brute.cell_citations(r.summary)[:2]):
            doc_pages = pages.get(ptr[r.document_id])
            if doc_pages:
                assert brute.audit(quote, page, doc_pages)[1] == "cited"
                checked += 1
    assert checked > 0


def test_callable_backend_isolates_failures(requests_and_tables):
    reqs, _ = requests_and_tables

    def answer(req):
        if req["document_id"] % 2:
            raise ValueError("made-up failure for the test")
        return "\n".join('{"column_index": %d, "summary": "x"}' % c for c in req["columns"])

    out = extraction.callable_responses(reqs, answer).collect()
    assert len(out) == reqs.count()
    assert all((r.error is None) == (r.document_id % 2 == 0) for r in out)


ASKED = "key long, question int, name string, format string, tags array<string>"


def answers_of(spark, text, columns):
    """Answers to (name, format, tags) about one text, in order."""
    asked = spark.createDataFrame([(1, i, *c) for i, c in enumerate(columns)], ASKED)
    found = extraction.rule_answers(asked, spark.createDataFrame([(1, text)], "key long, text string"))
    return [(r.summary.split(" [[page")[0], r.page, r.flag) for r in found.orderBy("question").collect()]


def test_answers_fit_their_question(spark):
    text = ("## Page 1\n\nThis lease was signed on 5 May 2025. It expires on 30 June 2031, when the deposit of EUR 2,500 is "
            "returned.\nThe yearly rent is EUR 18,000.50, due in advance.\n\n## Page 2\n\nNotice: 45 days. Risk level: High. "
            "The tenant may assign the lease below market value. Courts of Bern govern this lease.")
    assert answers_of(spark, text, [
        ("Signing date", "date", None), ("Expiry date", "date", None), ("Deposit", "monetary_amount", None),
        ("Rent amount", "monetary_amount", None), ("Notice period (days)", "number", None), ("Risk level", "tag", ["Low", "Medium", "High"]),
        ("Governing courts", "text", None), ("Assignment", "yes_no", None), ("Insurance", "yes_no", None), ("Penalty rate", "percentage", None),
        ("Completion", "date", None), (None, None, None)]) == [
        ("5 May 2025", 1, "green"), ("30 June 2031", 1, "green"), ("EUR 2,500", 1, "green"), ("EUR 18,000.50", 1, "green"), ("45", 2, "green"),
        ("[[High]]", 2, "green"), ("Courts of Bern govern this lease.", 2, "green"), ("[[Yes]]", 2, "green"), ("[[No]]", None, "grey"),
        ("Not found", None, "grey"), ("5 May 2025", 1, "yellow"), ("Not found", None, "grey")]


def test_odd_texts_end_no_job(spark):
    columns = [("Signing date", "date", None), ("Anything else", "text", None)]
    assert answers_of(spark, "## Page 99999999999\n\nSigned 1 May 2025", columns) == [("1 May 2025", 1, "green"), ("Not found", None, "grey")]
    assert answers_of(spark, "", columns) == answers_of(spark, None, columns) == [("Not found", None, "grey")] * 2
    long = "word " * 200_000 + "signed on 1 May 2025"
    assert answers_of(spark, long, columns)[0] == ("1 May 2025", 1, "green")


def test_questions_of_one_partition_are_dealt_out(spark, monkeypatch):
    kept = []
    monkeypatch.setattr(extraction, "cut_lineage", lambda df: kept.append(df) or df)
    asked = spark.createDataFrame([(1, 0, "Rent", "tag", ["Net", "Gross"])], "key long, question long, name string, format string, tags array<string>")
    texts = spark.createDataFrame([(1, "The deposit is gross.\nThe rent is net of tax.")], "key long, text string")
    answer = extraction.rule_answers(asked.coalesce(1), texts).first()
    assert (answer.quote, answer.summary.split(" ")[0]) == ("The rent is net of tax.", "[[Net]]")
    assert "RepartitionByExpression [key" in kept[0]._jdf.queryExecution().toString()
