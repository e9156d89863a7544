"""The extraction step: requests in, (request key, response, error) out.

Three interchangeable backends answer build_requests rows (review_id, document_id,
columns, formats, text):

* ``replay_responses`` joins recorded model replies, for reruns and malformed-output tests;
* ``rule_responses`` answers on the JVM from the words of the question: the closest value of
  the column's format, or the best passage, with the page it stands on; deterministic and
  cheap, it needs no model;
* ``callable_responses`` runs a user function over Arrow batches with ``mapInPandas``;
  a failing request becomes an error row instead of failing the task.

Every backend returns one JSON object per line per requested column, the shape the reply
parser reads.
"""

from __future__ import annotations

import sys
from collections.abc import Callable

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quire.functions.cells import current_cells, decode_content, strip_citations
from quire.functions.text import ws_trim
from quire.operators.catalog import active_pointers
from quire.operators.documents import version_texts
from quire.operators.grid import fill_documents, latest_row_replies, review_columns
from quire.operators.passages import pages, passages, rank, stems
from quire.session import cut_lineage

cloudpickle.register_pickle_by_value(sys.modules[__name__])

RESPONSE_SCHEMA = "review_id BIGINT, document_id BIGINT, response STRING, error STRING"

_MONTH = "January|February|March|April|May|June|July|August|September|October|November|December"

# One pattern per answer format with a fixed shape.
FORMAT_PATTERNS = {
    "date": rf"(?i)\b\d{{1,2}} (?:{_MONTH}) \d{{4}}\b",
    "monetary_amount": r"\b[A-Z]{3} \d{1,3}(?:,\d{3})*(?:\.\d+)?\b",
    "percentage": r"\b\d+(?:\.\d+)?%",
    "number": r"\b\d+(?:\.\d+)?\b",
    "currency": r"\b[A-Z]{3}(?= \d)",
}
# Characters around a value in which a question's words count, and where they count half.
REACH, HALF_WAY = 160, 30.0


def replay_responses(requests: DataFrame, replies: DataFrame) -> DataFrame:
    """The latest recorded whole-row reply for each request."""
    latest = latest_row_replies(replies).select("review_id", "document_id", F.col("reply_text").alias("response"), "error")
    return requests.select("review_id", "document_id").join(latest, ["review_id", "document_id"], "left")


def _beside(text: Column) -> Column:
    """Text in which ' stem' finds the start of a word: lower-cased, a space for every other sign."""
    return F.concat(F.lit(" "), F.regexp_replace(F.lower(text), r"[^\p{L}\p{N}]", " "))


def value_candidates(paged: DataFrame, wanted: DataFrame) -> DataFrame:
    """Every string of a wanted fixed format (``wanted``: key, format) on the pages of its text, with
    the words before and after it and the sentence it stands in (``quote``)."""
    pattern = F.lit(None).cast("string")
    for name, fixed in FORMAT_PATTERNS.items():
        pattern = F.when(F.col("format") == name, fixed).otherwise(pattern)
    searched = paged.join(wanted.where(F.col("format").isin(*FORMAT_PATTERNS)).distinct(), "key").select(
        "key", "format", "page", F.call_function("regexp_extract_all", "body", pattern, F.lit(0)).alias("m"), F.split("body", pattern, -1).alias("p"))

    def candidate(value: Column, i: Column) -> Column:
        lead = F.concat(F.when(i > 0, F.concat(F.get("p", i - 1), F.get("m", i - 1))).otherwise(""), F.get("p", i))
        return F.struct(i.alias("nth"), value.alias("value"), F.right(lead, F.lit(REACH)).alias("lead"),
                        F.left(F.get("p", i + 1), F.lit(REACH)).alias("tail"))

    found = searched.select("key", "format", "page", F.inline(F.transform("m", candidate)))
    # What follows the last sentence end of the lead; the greedy start finds it in one pass.
    opening = F.regexp_replace(F.regexp_replace("lead", r"(?<!\r)\n\z", ""), r"(?s)^.*(?:\n|\.(?!\S))", "")
    quote = F.concat(opening, "value", F.regexp_extract("tail", r"^(?:[^.\n]|\.(?=\S))*+", 0))
    return found.select("key", "format", "page", "nth", "value", F.reverse(_beside(F.col("lead"))).alias("before"),
                        _beside(F.col("tail")).alias("after"), F.trim(quote).alias("quote"))


def nearest_values(asked: DataFrame, candidates: DataFrame) -> DataFrame:
    """For each question of a fixed format, the candidate closest to its words: every word adds the
    more, the fewer characters lie between it and the value.  Ties go to the first candidate."""
    def closeness(stem: Column) -> Column:
        back = F.instr(F.col("before"), F.reverse(F.concat(F.lit(" "), stem)))
        on = F.instr(F.col("after"), F.concat(F.lit(" "), stem))
        # A label mostly stands before its value.
        return F.greatest(F.when(back > 0, 1 / (1 + back / HALF_WAY)).otherwise(0.0), F.when(on > 0, 0.8 / (1 + on / HALF_WAY)).otherwise(0.0))

    score = F.aggregate("words", F.lit(0.0), lambda total, stem: total + closeness(stem))
    scored = asked.join(candidates, ["key", "format"]).withColumn("score", score)
    best = F.max_by(F.struct("page", "quote", "value", "score"), F.struct("score", -F.col("page"), -F.col("nth")))
    return scored.groupBy("key", "question").agg(best.alias("b")).select(
        "key", "question", "b.page", "b.quote", "b.value", (F.col("b.score") > 0).alias("sure"))


def best_tags(asked: DataFrame, listed: DataFrame) -> DataFrame:
    """For each tag question, the tag named as a word in the passage that holds most of the
    question's words, the first on ties."""
    # Words of passages and tags are taken before the join, once each.
    named = F.transform(F.filter("tags", lambda t: F.trim(t) != ""), lambda t: F.struct(t.alias("tag"), F.rtrim(_beside(t)).alias("sought")))
    questions = asked.where("format = 'tag'").select("key", "question", "words", named.alias("named"))
    worded = listed.select("key", "page", "nth", "passage", _beside(F.col("passage")).alias("beside"), stems(F.col("passage")).alias("held"))
    first = F.get(F.filter("named", lambda t: F.instr(F.col("beside"), t["sought"]) > 0), 0)["tag"]
    found = questions.join(worded, "key").withColumn("value", first).where("value is not null").select(
        "key", "question", "page", "nth", "passage", "value", F.size(F.array_intersect("words", "held")).alias("shared"))
    best = F.max_by(F.struct("page", F.col("passage").alias("quote"), "value", "shared"), F.struct("shared", -F.col("page"), -F.col("nth")))
    return found.groupBy("key", "question").agg(best.alias("b")).select(
        "key", "question", "b.page", "b.quote", "b.value", (F.col("b.shared") > 0).alias("sure"))


def best_passages(asked: DataFrame, listed: DataFrame) -> DataFrame:
    """For each question in free form, the passage that answers its words best.  It must hold at
    least half of them."""
    free = asked.where(F.col("format").isNull() | ~F.col("format").isin("tag", *FORMAT_PATTERNS))
    # A line in capitals is a heading, not an answer.
    sentences = listed.where((F.col("passage") != F.upper("passage")) | (F.col("passage") == F.lower("passage")))
    ranked = rank(free.select("question", "key", "words"), sentences).join(
        free.select("question", "key", F.size("words").alias("n")), ["question", "key"]).where(F.col("matched") * 2 >= F.col("n"))
    best = F.max_by(F.struct("page", "passage"), F.struct("score", -F.col("page"), -F.col("nth")))
    return ranked.groupBy("key", "question").agg(best.alias("b")).select(
        "key", "question", "b.page", F.col("b.passage").alias("quote"), F.col("b.passage").alias("value"), F.lit(True).alias("sure"))


def rule_answers(asked: DataFrame, texts: DataFrame) -> DataFrame:
    """One answer (``summary``, ``page``, ``quote``, ``flag``, ``reasoning``) per row of ``asked`` (``key``,
    ``question``, ``name``, ``format``, ``tags``) from the text with the same ``key`` in ``texts``.

    Dates, amounts and other fixed formats take the value closest to the words of the column's
    name, tags the tag named beside them, and other columns the passage that holds them.  Answers
    cite their page and are green; a value without any of the words near it is a guess (yellow).
    Without a find, page and quote are null."""
    # Requests and texts take many joins to build and are read several times.  The questions come
    # from small tables, in one partition or few, and are dealt out for the work that follows.
    asked, paged = cut_lineage(asked.repartition("key", "question")), cut_lineage(pages(texts))
    worded = asked.withColumn("words", F.array_distinct(stems(F.coalesce("name", F.lit("")))))
    listed = passages(paged)
    fixed = nearest_values(worded.select("key", "question", "format", "words"), value_candidates(paged, asked.select("key", "format")))
    found = fixed.unionByName(best_tags(worded, listed)).unionByName(best_passages(worded, listed))
    answered = asked.join(found, ["key", "question"], "left")
    fmt, value, page = F.col("format"), F.col("value"), F.col("page")
    bracketed = F.concat(F.lit("[["), value, F.lit("]]"))
    text = F.when(fmt == "yes_no", "[[Yes]]").when(fmt.isin("tag", "currency"), bracketed).otherwise(value)
    # Brackets would end the citation.
    cite = F.concat(F.lit(" [[page:"), page.cast("string"), F.lit("||quote:"), F.translate("quote", "[]", "()"), F.lit("]]"))
    hit = page.isNotNull()
    return answered.select(
        *asked.columns, F.when(hit, F.concat(text, cite)).when(fmt == "yes_no", "[[No]]").otherwise("Not found").alias("summary"),
        "page", "quote", F.when(hit & F.col("sure"), "green").when(hit, "yellow").otherwise("grey").alias("flag"),
        F.when(hit & F.col("sure"), F.concat(F.lit("Matched on page "), page.cast("string"), F.lit(".")))
        .when(hit, "First value of this format; the question's words are not near it.").otherwise("No match.").alias("reasoning"))


def rule_responses(requests: DataFrame, reviews: DataFrame) -> DataFrame:
    """Answers of :func:`rule_answers` to every requested column, as a model would reply."""
    cols = review_columns(reviews).select("review_id", "column_index", "name", "tags").dropDuplicates(["review_id", "column_index"])
    key = F.struct("review_id", "document_id").alias("key")
    asked = requests.select("review_id", key, F.inline(F.arrays_zip(F.col("columns").alias("column_index"), F.col("formats").alias("format")))).join(
        cols, ["review_id", "column_index"], "left").select("key", F.col("column_index").alias("question"), "name", "format", "tags")
    line = F.to_json(F.struct(F.col("question").alias("column_index"), "summary", "flag", "reasoning"))
    answers = rule_answers(asked, requests.select(key, "text"))
    return answers.groupBy("key").agg(
        F.array_join(F.array_sort(F.collect_list(F.struct("question", line.alias("line"))))["line"], "\n").alias("response")).select(
        "key.*", "response", F.lit(None).cast("string").alias("error"))


def template_runs(workflows: DataFrame, reviews: DataFrame, projects: DataFrame) -> DataFrame:
    """One row per project and column template that a review of the project was made from."""
    used = reviews.select("project_id", "workflow_id").distinct().join(projects.select("project_id", "owner_id"), "project_id")
    templates = workflows.where("type = 'tabular'").select("workflow_id", "title", "columns_config", "practice", "is_system")
    return used.join(templates.where(F.size("columns_config") > 0), "workflow_id")


def run_templates(runs: DataFrame, catalog: DataFrame, versions: DataFrame, page_texts: DataFrame, doc_runs: DataFrame) -> DataFrame:
    """Answers of :func:`rule_answers` for every template run, document of its project and column.

    Documents without text get the answers of an empty one.  Only texts of documents in
    projects with a run are put together."""
    docs = catalog.join(runs.select("project_id"), "project_id", "left_semi")
    pointers = active_pointers(docs, versions)
    needed = pointers.select("version_id")
    texts = version_texts(page_texts.join(needed, "version_id", "left_semi"), doc_runs.join(needed, "version_id", "left_semi"), "review")
    one_text = texts.groupBy("version_id").agg(F.min_by("text", F.col("kind") != "pdf").alias("text"))
    by_document = pointers.join(one_text, "version_id").select(F.col("document_id").alias("key"), "text")
    columns = runs.select("project_id", "workflow_id", "title", F.inline("columns_config"))
    asked = docs.select("project_id", F.col("document_id").alias("key")).join(columns, "project_id").select(
        "project_id", "workflow_id", "title", "key", F.struct("workflow_id", "index").alias("question"), "name", "format", "tags")
    return rule_answers(asked, by_document).select(
        "project_id", "workflow_id", F.col("key").alias("document_id"), F.col("question.index").alias("column_index"), "title",
        F.col("name").alias("column_name"), "summary", "page", "quote", "flag", "reasoning")


def refresh_outdated_answers(reviews: DataFrame, cells: DataFrame, catalog: DataFrame, versions: DataFrame, projects: DataFrame,
                             profiles: DataFrame, page_texts: DataFrame, runs: DataFrame) -> DataFrame:
    """Finished cells older than the active version of their document, with their old answer, the
    answer of :func:`rule_answers` from the new text, and whether they differ.  ``content`` is the
    new answer as a cell stores it.  Both summaries are without inline citations."""
    active = active_pointers(catalog, versions).join(versions.select("version_id", F.col("created_at").alias("since")), "version_id")
    columns = review_columns(reviews).dropDuplicates(["review_id", "column_index"]).select("review_id", "column_index", "name", "format", "tags")
    grid_docs = fill_documents(reviews, cells, catalog, projects, profiles)
    outdated = cut_lineage(current_cells(cells).where("status = 'done'").join(active, "document_id").where("since > created_at")
                           .join(columns, ["review_id", "column_index"]).join(grid_docs, ["review_id", "document_id"], "left_semi"))
    needed = outdated.select("version_id")
    texts = version_texts(page_texts.join(needed, "version_id", "left_semi"), runs.join(needed, "version_id", "left_semi"), "review")
    by_version = texts.groupBy(F.col("version_id").alias("key")).agg(F.min_by("text", F.col("kind") != "pdf").alias("text"))
    old = ws_trim(strip_citations(decode_content("content")["summary"]))
    asked = outdated.select("document_id", old.alias("old_summary"), F.col("version_id").alias("key"),
                            F.struct("review_id", "document_id", "column_index").alias("question"), "name", "format", "tags")
    new = ws_trim(strip_citations("summary"))
    return rule_answers(asked, by_version).select(
        "question.*", "old_summary", new.alias("new_summary"), "page", (~new.eqNullSafe(F.col("old_summary"))).alias("changed"),
        F.to_json(F.struct("summary", "flag", "reasoning")).alias("content"))


def callable_responses(requests: DataFrame, answer: Callable[[dict], str]) -> DataFrame:
    """Run ``answer(request_dict) -> response text`` over Arrow batches; exceptions become
    per-request errors.  Parallelism (and so concurrency against a model service) follows
    the number of partitions of ``requests``."""
    cols = ["review_id", "document_id", "columns", "formats", "text"]

    def run(batches):
        for pdf in batches:
            out = []
            for rec in pdf[cols].to_dict("records"):
                try:
                    out.append((rec["review_id"], rec["document_id"], answer(rec), None))
                except Exception as exc:  # one failed request must not fail the others
                    out.append((rec["review_id"], rec["document_id"], None, f"{type(exc).__name__}: {exc}"))
            yield pd.DataFrame(out, columns=["review_id", "document_id", "response", "error"])

    return requests.select(*cols).mapInPandas(run, RESPONSE_SCHEMA)
