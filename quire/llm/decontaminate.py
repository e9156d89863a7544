"""Removal of benchmark passages from training text.

Normalised word windows of the benchmark form a set of hashes; every window of every document
is looked up in it, hits are checked word by word, and the words they cover are removed.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .common import BROADCAST_BYTES, broadcast_if_small, let, packed, staged, text_key

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
# What parts words: every ASCII character but letters and digits.
GAP = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]"
ONE_WORD = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"


def words(text: Column) -> Column:
    """Words of a text with A-Z lower-cased; other letters keep their case."""
    # lower() is much cheaper than translate(), and does the same to plain ASCII.
    low = F.when(F.octet_length(text) == F.char_length(text), F.lower(text)).otherwise(F.translate(text, UPPER, LOWER))
    return F.filter(F.split(low, GAP + "+"), lambda w: w != "")


def benchmark_windows(benchmark: DataFrame, window: int) -> DataFrame:
    """(hash, length, gram, items): each distinct window with the items that hold it.

    An item of fewer than ``window`` words, but not none, is one window."""
    listed = benchmark.select("item_id", words(F.coalesce("text", F.lit(""))).alias("w")).where(F.size("w") > 0)
    last = F.greatest(F.size("w") - window + 1, F.lit(1))
    grams = listed.select("item_id", F.explode(F.transform(F.sequence(F.lit(1), last), lambda i: F.slice("w", i, window)))
                          .alias("gram"))
    by_gram = grams.groupBy("gram").agg(F.collect_set(F.col("item_id").cast("string")).alias("items"))
    return by_gram.select(_hash(F.transform("gram", lambda w: F.xxhash64(w)), [F.lit(i) for i in range(window)]).alias("hash"),
                          F.size("gram").alias("length"), F.array_join("gram", " ").alias("gram"), "items")


def _hash(word_hashes: Column, places: list[Column]) -> Column:
    """Hash of the word hashes at ``places``; places past the end count for nothing."""
    return F.xxhash64(*[F.get(word_hashes, p) for p in places])


def _window_hashes(length: int) -> Callable[[Column], Column]:
    """Hashes of all windows of ``length`` words, from the hashes of the words."""
    def scan(h: Column) -> Column:
        starts = F.when(F.size(h) >= length, F.sequence(F.lit(0), F.size(h) - length))
        return F.transform(starts, lambda i: _hash(h, [i + k for k in range(length)]))
    return scan


def find_windows(docs: DataFrame, benchmark: DataFrame, window: int = 10) -> DataFrame:
    """(key, found): for each text that may hold benchmark windows, their places (from 0),
    lengths, words and items.  ``docs`` has a column ``text``."""
    grams = staged(benchmark_windows(benchmark, window))
    found = None
    for (length,) in sorted(grams.select("length").distinct().collect()):
        of_length = grams.where(F.col("length") == length)

        hashes = let(F.transform(words(F.col("text")), lambda w: F.xxhash64(w)), _window_hashes(length))
        scanned = docs.select(text_key(F.col("text")).alias("key"), F.posexplode(hashes).alias("at", "hash"))
        hits = scanned.join(broadcast_if_small(of_length.select("hash").distinct()), "hash", "left_semi")
        found = hits.withColumn("length", F.lit(length)) if found is None else found.unionByName(
            hits.withColumn("length", F.lit(length)))
    if found is None:
        return docs.select(text_key(F.col("text")).alias("key")).where("false").withColumn(
            "found", F.expr("cast(null as array<struct<at:int,length:int,gram:string,items:array<string>>>)"))
    return (found.distinct().join(grams, ["hash", "length"])
            .groupBy("key").agg(F.collect_list(F.struct("at", "length", "gram", "items")).alias("found")))


def mark(docs: DataFrame, benchmark: DataFrame, text_col: str = "text", window: int = 10) -> DataFrame:
    """Columns ``row`` (the input row), ``text``, ``n_words``, ``hit`` (places of the words
    inside benchmark windows, from 0) and ``items`` (ids of the items found, as sorted strings).

    Null and empty texts, and an empty benchmark, give no hits."""
    rows = packed(docs, text_col)
    found = staged(find_windows(rows, benchmark, window), BROADCAST_BYTES)
    joined = rows.withColumn("key", text_key(F.col("text"))).join(found, "key", "left")

    def check(w: Column) -> Column:
        sure = F.filter("found", lambda x: F.array_join(F.slice(w, x["at"] + 1, x["length"]), " ") == x["gram"])
        return F.struct(F.size(w).alias("n_words"), sure.alias("sure"))

    checked = joined.select("row", "text", let(words(F.col("text")), check).alias("c"))
    places = F.flatten(F.transform("c.sure", lambda x: F.sequence(x["at"], x["at"] + x["length"] - 1)))
    return checked.select(
        "row", "text", F.col("c.n_words").alias("n_words"),
        F.coalesce(F.array_distinct(places), F.array().cast("array<int>")).alias("hit"),
        F.coalesce(F.array_sort(F.array_distinct(F.flatten(F.transform("c.sure", lambda x: x["items"])))),
                   F.array().cast("array<string>")).alias("items"))


def remove_passages(docs: DataFrame, benchmark: DataFrame, text_col: str = "text", window: int = 10,
                    drop_share: float = 0.5) -> DataFrame:
    """``docs`` without benchmark passages: hit words go from the text, with the characters
    before them; documents of which more than ``drop_share`` of the words are hit go as a
    whole.  All other rows stay as they are."""
    marked = mark(docs, benchmark, text_col, window).where(F.size("hit") <= F.col("n_words") * drop_share)
    # Each piece is a word with what parts it from the word before.
    pieces = F.regexp_extract_all("text", F.lit(f"\\G{GAP}*+{ONE_WORD}"), F.lit(0))

    def without_hits(p: Column) -> Column:
        end = F.substring(F.col("text"), F.char_length(F.array_join(p, "")) + 1, F.lit(2 ** 31 - 1))
        return F.concat(let(F.sort_array("hit"), lambda hit: F.array_join(_outside(p, hit), "")), end)

    text = F.when(F.size("hit") > 0, let(pieces, without_hits)).otherwise(F.col("row").getField(text_col))
    return marked.select(*[(text if c == text_col else F.col("row").getField(c)).alias(c) for c in docs.columns])


def _outside(pieces: Column, hit: Column) -> Column:
    """``pieces`` but for those at the sorted places ``hit``: slices between runs of places, so that
    the work grows with the text and not with text times hits."""
    firsts = F.filter(hit, lambda x, i: (i == 0) | (F.get(hit, i - 1) < x - 1))
    lasts = F.filter(hit, lambda x, i: (i == F.size(hit) - 1) | (F.get(hit, i + 1) > x + 1))

    def slices(bounds: Column) -> Column:
        starts = F.concat(F.array(F.lit(0)), F.transform(bounds["lasts"], lambda x: x + 1))
        return F.flatten(F.transform(F.arrays_zip(starts.alias("from"), F.concat(bounds["firsts"], F.array(F.size(pieces))).alias("to")),
                                     lambda b: F.slice(pieces, b["from"] + 1, b["to"] - b["from"])))

    return let(F.struct(firsts.alias("firsts"), lasts.alias("lasts")), slices)
