"""Removal of boilerplate lines by log templates.

Lines are parsed by a tree of fixed depth: number of tokens, then the leading tokens, with
variable fields generalised.  Templates that recur across documents are dropped from all.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .common import BROADCAST_BYTES, let, packed, staged, text_key
from .simhash import components

FIELD = "<*>"
# A token with a digit: numbers, dates, addresses, hashes.  It starts after white space.
VARIABLE = r"(?<!\S)[^\s0-9]*+[0-9]\S*+"


def _general(line: Column) -> Column:
    """A line with tokens that hold a digit generalised.  Most lines have none, and a search
    for a digit is much cheaper than a replacement."""
    clean = F.trim(line)
    return F.when(clean.rlike("[0-9]"), F.regexp_replace(clean, VARIABLE, FIELD)).otherwise(clean)


def _place(line: Column, depth: int) -> Column:
    """Hashes of a generalised line (null if blank) and of its leaf: token count and first
    ``depth`` tokens.  Tokens are parted by spaces."""
    gaps = F.octet_length(line) - F.octet_length(F.replace(line, F.lit(" "), F.lit("")))
    return F.struct(F.when(line != "", F.xxhash64(line)).alias("line"),
                    F.xxhash64(gaps, F.substring_index(line, " ", depth)).alias("leaf"))


def _parsed(text: Column, depth: int) -> Column:
    return F.transform(F.split(text, "\n"), lambda line: let(_general(line), lambda g: _place(g, depth)))


def _bands(text: Column, bands: int = 8, width: int = 6) -> Column:
    """Hashes of samples of the text's three-word runs.  Near copies agree on at least one of
    them; texts that only share some lines hardly ever do.  A text too short for a sample of
    ``width`` runs has none; see :func:`_short_samples`."""
    runs = let(F.split(text, " "), lambda w: F.array_distinct(
        F.transform(w, lambda x, i: F.xxhash64(x, F.get(w, i + 1), F.get(w, i + 2)))))
    lowest = F.slice(F.sort_array(runs), 1, 4 * bands * width)

    def sample(low: Column) -> Column:
        return F.transform(F.sequence(F.lit(0), F.lit(bands - 1)), lambda b: let(
            F.slice(F.filter(low, lambda h: F.pmod(h, F.lit(bands)) == b), 1, width),
            lambda part: F.when(F.size(part) == width, F.xxhash64(b, part))))

    return F.array_compact(let(lowest, sample))


def _short_samples(text: Column, parts: int = 8, few: int = 20, many: int = 150) -> Column:
    """Samples of a text of up to ``many`` distinct words, for near copies that :func:`_bands` is
    too coarse for: ``exact``, one of which two near copies share, and ``parts``, of which they
    share at least ``agree``.

    With up to ``few`` words, near copies differ in one: ``exact`` has a hash of the words without
    each of them.  Longer texts have their words dealt into parts.  At a similarity of 0.8 one word
    in nine is changed, and each change spoils up to two parts."""
    def deal(words: Column) -> Column:
        return F.array_compact(F.transform(F.sequence(F.lit(0), F.lit(parts - 1)), lambda b: let(
            F.filter(words, lambda h: F.pmod(h, F.lit(parts)) == b),
            lambda part: F.when(F.size(part) > 0, F.xxhash64(b, part)))))

    def without_one(words: Column) -> Column:
        whole = F.aggregate(words, F.lit(0).cast("bigint"), lambda a, h: a.bitwiseXOR(h))
        return let(whole, lambda w: F.concat(F.array(F.xxhash64(F.size(words), w)), F.transform(
            words, lambda h: F.xxhash64(F.size(words) - 1, w.bitwiseXOR(h)))))

    def samples(words: Column) -> Column:
        n = F.size(words)
        agree = F.greatest(F.floor(parts * F.pow(F.lit(1 - 1 / parts), 2 * n / 9)), F.lit(1))
        return F.struct(F.when(n.between(9, few), without_one(words)).alias("exact"),
                        F.when(n.between(few - 3, many), deal(words)).alias("parts"), agree.cast("int").alias("agree"))

    words = F.sort_array(F.array_distinct(F.transform(F.split(F.translate(text, "\n", " "), " "), lambda w: F.xxhash64(w))))
    # Longer texts have enough word runs for samples of those.
    return F.when(F.octet_length(text) < 8 * many, let(words, samples))


def _links(texts: DataFrame, samples: str, agree: str) -> DataFrame:
    """(a, b): texts that share at least ``agree`` of their ``samples`` with b, each sample standing
    for a link to the least key that has it."""
    dealt = texts.select("key", F.expr(agree).alias("agree"), F.explode(samples).alias("sample")).distinct()
    shared = dealt.groupBy("sample").agg(F.min("key").alias("low"), F.max("key").alias("high")).where("low < high")
    return (dealt.join(shared, "sample").where("key > low").groupBy(F.col("key").alias("a"), F.col("low").alias("b"), "agree")
            .agg(F.count("*").alias("n")).where("n >= agree").select("a", "b"))


def near_copies(texts: DataFrame) -> DataFrame:
    """(key, source) for texts with near copies: ``source`` is the same for all of a group.
    ``texts`` has columns ``key``, ``bands`` and ``short``."""
    links = _links(texts, "bands", "1").unionByName(_links(texts, "short.exact", "1")).unionByName(
        _links(texts, "short.parts", "short.agree"))
    links = staged(links.distinct())
    if links.isEmpty():
        return links.select(F.col("a").alias("key"), F.col("b").alias("source"))
    return components(links).select(F.col("node").alias("key"), F.col("root").alias("source")).distinct()


def templates(lines: DataFrame, depth: int, similarity: float) -> DataFrame:
    """(leaf, line, docs, size, template): the templates that each line may belong to.

    ``lines`` has ``leaf``, ``line``, ``docs`` and ``tokens``.  A template is a set of ``size``
    tokens at their places; it needs ``similarity`` of the tokens after the leading ones, to the
    nearest whole token, and more than half of them.  Fixed tokens stand in all lines of a
    template and so recur, with a neighbour, at least as often as any value of a field.  So with a line's
    tokens in that order, the template is among the leading parts of the list, whatever else the leaf holds."""
    tail = F.size("tokens") - depth
    needed = F.greatest(F.round(tail * F.lit(similarity)).cast("int"), F.floor(tail / 2).cast("int") + 1)
    # A line whose tokens must all be fixed has no field.
    open_lines = lines.withColumn("tail", tail).withColumn("needed", needed).where("needed < tail")
    places = F.transform(F.slice("tokens", depth + 1, F.size("tokens")), lambda t, i: F.struct(
        F.xxhash64(i, t).alias("token"), F.xxhash64(i, F.get("tokens", i + depth - 1), t).alias("pair")))
    words = open_lines.select("leaf", "line", "docs", "tail", "needed", F.posexplode(places).alias("at", "p")).select("*", "p.*").drop("p")
    counted = (words.join(words.groupBy("leaf", "pair").agg(F.sum("docs").alias("pair_docs")), ["leaf", "pair"])
               .join(words.groupBy("leaf", "token").agg(F.sum("docs").alias("token_docs")), ["leaf", "token"]))
    line = Window.partitionBy("leaf", "line")
    linked = counted.withColumn("linked", F.greatest("pair_docs", F.lead("pair_docs", 1, 0).over(line.orderBy("at"))))
    order = line.orderBy(F.desc("linked"), F.desc("token_docs"), "at")
    return linked.select("leaf", "line", "docs", "tail", "needed", F.row_number().over(order).alias("size"),
                         F.bit_xor("token").over(order).alias("template")).where("size >= needed and size < tail").drop("tail", "needed")


def recurring_lines(rows: DataFrame, parsed: DataFrame, min_docs: int, depth: int, similarity: float) -> DataFrame:
    """Hashes ``line`` of the lines whose template recurs.  ``rows`` has a column ``text``,
    ``parsed`` each text's ``source`` and distinct ``places`` of lines.

    Copies of a document share all their lines without those being boilerplate, so a template
    recurs only if it occurs in texts of ``min_docs`` different sources."""
    seen = staged(parsed.select("source", F.inline("places")).where("line is not null").distinct())
    by_line = staged(seen.groupBy("line", "leaf").agg(F.count("*").alias("docs"), F.min("source").alias("low"), F.max("source").alias("high")))
    # Lines that differ in words, not only in numbers, are compared within their leaf.
    leaves = staged(by_line.groupBy("leaf").agg(F.sum("docs").alias("docs"), F.count("*").alias("lines"), F.min("low").alias("low"), F.max("high").alias("high"))
                    .where((F.col("docs") >= min_docs) & (F.col("lines") > 1) & (F.col("low") < F.col("high"))).select("leaf"), BROADCAST_BYTES)
    general = rows.select(F.explode(F.transform(F.split("text", "\n"), _general)).alias("general")).where("general <> ''")
    in_leaf = (general.select("general", _place(F.col("general"), depth).alias("p")).select("general", "p.*")
               .join(leaves, "leaf").groupBy("leaf", "line").agg(F.first("general").alias("general"))
               .join(by_line.select("leaf", "line", "docs"), ["leaf", "line"]))
    possible = staged(templates(staged(in_leaf.select("leaf", "line", "docs", F.split("general", " ").alias("tokens"))), depth, similarity))
    template = ["leaf", "size", "template"]
    often, rare = possible.where(F.col("docs") >= min_docs), possible.where(F.col("docs") < min_docs)
    joint = (rare.join(seen, ["leaf", "line"]).select(*template, "source").distinct().groupBy(*template)
             .agg(F.count("*").alias("n")).where(F.col("n") >= min_docs))
    recurring = often.select(*template).unionByName(joint.select(*template)).distinct()
    exact = by_line.where(F.col("docs") >= min_docs)
    return exact.select("line").unionByName(rare.join(recurring, template).select("line")).distinct()


def drop_recurring_lines(docs: DataFrame, text_col: str = "text", min_docs: int = 5, depth: int = 3,
                         similarity: float = 0.7, count_col: str | None = None) -> DataFrame:
    """``docs`` with recurring lines removed from their texts; every row stays.

    A line is parsed into its number of tokens and its first ``depth`` tokens; tokens with a
    digit count as variable fields.  Lines of one leaf that agree in about ``similarity`` of
    their other tokens share a template.  Templates found in ``min_docs`` different documents are
    dropped everywhere.  Copies and near copies count as one document, and are left to
    near-duplicate detection; short texts are near copies if they differ in few words.  Blank lines,
    null texts and texts without recurring lines stay as they are.
    ``count_col`` names a column to add with the number of removed lines."""
    rows = packed(docs, text_col)
    keyed = rows.withColumn("key", text_key(F.col("text")))
    parsed = staged(keyed.select("key", _bands(F.col("text")).alias("bands"), _short_samples(F.col("text")).alias("short"),
                                 F.array_distinct(_parsed(F.col("text"), depth)).alias("places")))
    copies = staged(near_copies(parsed), BROADCAST_BYTES)
    sources = parsed.join(copies, "key", "left").select(F.coalesce("source", "key").alias("source"), "places")
    recurring = staged(recurring_lines(rows, sources, min_docs, depth, similarity))
    found = (parsed.select("key", F.inline("places")).join(recurring, "line").groupBy("key")
             .agg(F.collect_set("line").alias("drop")))
    joined = keyed.join(staged(found, BROADCAST_BYTES), "key", "left")

    def strip(parsed: Column) -> Column:
        lines = F.split("text", "\n")
        kept = F.filter(lines, lambda _, i: ~F.coalesce(F.array_contains("drop", F.get(parsed, i)["line"]), F.lit(False)))
        return F.struct(F.array_join(kept, "\n").alias("text"), (F.size(lines) - F.size(kept)).alias("n"))

    out = joined.select("row", F.when(F.col("drop").isNotNull(), let(_parsed(F.col("text"), depth), strip)).alias("s"))
    text = F.when(F.col("s").isNotNull(), F.col("s.text")).otherwise(F.col("row").getField(text_col))
    columns = [(text if c == text_col else F.col("row").getField(c)).alias(c) for c in docs.columns if c != count_col]
    if count_col:
        columns.append(F.coalesce("s.n", F.lit(0)).cast("bigint").alias(count_col))
    return out.select(*columns)
