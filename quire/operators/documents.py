"""Document text views: Word versions as accepted text, PDF versions as assembled pages.

Each version is folded with one ``collect_set``, which also drops stored copies of a page or
run (they are identical).  A version's rows are bounded by one file's size, so no group grows
with the corpus.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quire.functions.text import ws_trim


def distinct_runs(runs: DataFrame) -> DataFrame:
    return runs.dropDuplicates(["version_id", "para_idx", "run_idx"])


def _visible() -> Column:
    return F.when(F.col("kind").isin("plain", "ins"), F.coalesce("text", F.lit(""))).otherwise(F.lit(""))


def accepted_paragraphs(runs: DataFrame) -> DataFrame:
    """One row per (version, paragraph): the text of its plain and ins runs in run order."""
    return (
        runs.groupBy("document_id", "version_id", "para_idx")
        .agg(F.array_sort(F.collect_set(F.struct("run_idx", _visible().alias("t")))).alias("_r"))
        .select("document_id", "version_id", "para_idx", F.array_join(F.col("_r.t"), "").alias("text"))
    )


def accepted_text(runs: DataFrame) -> DataFrame:
    """Accepted view of every Word version: insertions shown, deletions hidden, paragraphs
    joined by one newline (empty paragraphs kept)."""
    folded = runs.groupBy("document_id", "version_id").agg(
        F.array_sort(F.collect_set(F.struct("para_idx", "run_idx", _visible().alias("t")))).alias("_r"))

    def piece(run: Column, i: Column) -> Column:
        opens = (i > 0) & (F.get("_r", i - 1)["para_idx"] != run["para_idx"])
        return F.when(opens, F.concat(F.lit("\n"), run["t"])).otherwise(run["t"])

    return folded.select(
        "document_id", "version_id", F.size(F.array_distinct("_r.para_idx")).alias("n_paragraphs"),
        F.array_join(F.transform("_r", piece), "").alias("text"))


def assemble_pages(page_texts: DataFrame, styles: tuple[str, ...] = ("chat", "review")) -> DataFrame:
    """Page rows -> one text per version and style.

    chat: '[Page N]' + newline + text for every page, joined by a blank line.
    review: trimmed pages, empty ones dropped (not renumbered), '## Page N' headings.
    """
    grouped = page_texts.groupBy("document_id", "version_id").agg(
        F.array_sort(F.collect_set(F.struct("page", F.coalesce("text", F.lit("")).alias("text")))).alias("_p"))

    def chat(p: Column) -> Column:
        return F.concat(F.lit("[Page "), p["page"].cast("string"), F.lit("]\n"), p["text"])

    def review(p: Column) -> Column:
        # array_join skips nulls, so dropped pages leave no separator behind.
        body = ws_trim(p["text"])
        return F.when(body != "", F.concat(F.lit("## Page "), p["page"].cast("string"), F.lit("\n\n"), body))

    texts = [F.struct(F.lit(name).alias("style"), F.array_join(F.transform("_p", piece), "\n\n").alias("text"))
             for name, piece in (("chat", chat), ("review", review)) if name in styles]
    return grouped.select("document_id", "version_id", F.inline(F.array(*texts)))


def version_texts(page_texts: DataFrame, runs: DataFrame, pdf_style: str = "review") -> DataFrame:
    """(version_id, text, kind) for every version with content: PDF pages in ``pdf_style``
    or the accepted text of Word runs."""
    pdf = assemble_pages(page_texts, (pdf_style,)).select("version_id", "text", F.lit("pdf").alias("kind"))
    word = accepted_text(runs).select("version_id", "text", F.lit("word").alias("kind"))
    return pdf.unionByName(word)


def document_outline(page_texts: DataFrame, runs: DataFrame, max_lines: int = 30, title_chars: int = 100) -> DataFrame:
    """Flat outline per version: page nodes for PDFs over five pages, the first non-blank
    lines of Word documents (cut to ``title_chars``)."""
    pages = page_texts.select("document_id", "version_id", "page").distinct()
    counts = pages.groupBy("version_id").agg(F.count(F.lit(1)).alias("_n"))
    pdf = pages.join(counts.where(F.col("_n") > 5), "version_id").select(
        "document_id", "version_id", F.concat(F.lit("page-"), F.col("page").cast("string")).alias("node_id"),
        F.concat(F.lit("Page "), F.col("page").cast("string")).alias("title"), F.lit(1).alias("level"),
        F.col("page").alias("page_number"),
    )
    lines = F.filter(F.split(F.col("text"), "\n"), lambda l: ws_trim(l) != F.lit(""))
    word = accepted_text(runs).select("document_id", "version_id", F.posexplode(F.slice(lines, 1, max_lines)).alias("i", "line"))
    word = word.select(
        "document_id", "version_id", F.concat(F.lit("h1-"), F.col("i").cast("string")).alias("node_id"),
        F.substring("line", 1, title_chars).alias("title"), F.lit(1).alias("level"),
        F.lit(None).cast("int").alias("page_number"),
    )
    return pdf.unionByName(word)


_HEADING_MARK = "\ue000"  # a private-use character, never present in page text


def html_to_markdown_col(html) -> F.Column:
    """Light Markdown from HTML with a fixed sequence of rewrites (tag names in any case,
    element bodies shortest-first and within one line): headings, strong, list items,
    paragraphs, other tags removed, four entities decoded, newline runs capped, trimmed."""
    s = html
    # Headings in one left-to-right pass; the level is kept as a marker, then expanded.
    s = F.regexp_replace(s, r"(?i)<h([1-6])[^>]*>(.*?)</h\1>", _HEADING_MARK + "$1" + _HEADING_MARK + " $2\n\n")
    for level in range(1, 7):
        s = F.regexp_replace(s, _HEADING_MARK + str(level) + _HEADING_MARK, "#" * level)
    s = F.regexp_replace(s, r"(?i)<strong[^>]*>(.*?)</strong>", "**$1**")
    s = F.regexp_replace(s, r"(?i)<li[^>]*>(.*?)</li>", "- $1\n")
    s = F.regexp_replace(s, r"(?i)<p[^>]*>(.*?)</p>", "$1\n\n")
    s = F.regexp_replace(s, r"<[^>]+>", "")
    for entity, ch in (("&nbsp;", " "), ("&amp;", "&"), ("&lt;", "<"), ("&gt;", ">")):
        s = F.replace(s, F.lit(entity), F.lit(ch))
    s = F.regexp_replace(s, r"\n{3,}", "\n\n")
    return ws_trim(s)


def html_to_markdown(pages: DataFrame) -> DataFrame:
    return pages.select("page_id", "url", html_to_markdown_col(F.col("html")).alias("markdown"))
