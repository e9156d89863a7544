"""Toxicity scores from significant passages.

Words get log-odds of toxic against clean text under a Dirichlet prior; a linear scan finds
every maximal-scoring passage; the passages' scores are calibrated against what chance gives in
a text of the same length (extreme-value theory) and combined.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Callable, Iterable

import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .common import map_texts, packed

WORD = re.compile(r"[^\W\d_]+")
STEM_LETTERS = (4, 5)
MEMO_WORDS = 300_000


def words(text: str) -> list[str]:
    return WORD.findall(text.lower())


def features(word: str) -> list[str]:
    """The word itself and its stems, marked by a trailing hyphen; stems carry what inflected
    or unseen forms share."""
    return [word] + [word[:n] + "-" for n in STEM_LETTERS if len(word) > n]


def _sketch(tokens: list[str]) -> tuple[int, int]:
    """Two values that copies of a text mostly share, even after a few edits."""
    grams = [" ".join(g).encode() for g in zip(tokens, tokens[1:], tokens[2:])] or [" ".join(tokens).encode()]
    return tuple(min(xxhash.xxh64_intdigest(g, seed) for g in grams) >> 1 for seed in (1, 2))


def fit(docs: DataFrame, labels: DataFrame, max_labels: int = 40_000, min_z: float = 3.3, prior: float = 0.5) -> dict[str, float]:
    """Log-odds of the features that mark toxic text, and under ``""`` the (negative) log-odds
    of any other word.

    ``docs`` has ``doc_id`` and ``text``, ``labels`` has ``doc_id`` and ``toxic`` (rows with a
    null in either are left out).  At most ``max_labels`` labelled rows are used, chosen by a
    hash of their id; the sample bounds what is broadcast and, through its words, the features
    collected.  Near copies of a text count once, so that words of one copied
    document do not pass for signs of toxicity.  Counts are of documents, with a Dirichlet
    prior of ``prior`` documents per feature and class; features below ``min_z`` standard errors
    are left out."""
    sample = (labels.select("doc_id", F.col("toxic").cast("int").alias("toxic")).dropna()
              .orderBy(F.xxhash64("doc_id"), "doc_id", "toxic").limit(max_labels))
    rows = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).join(F.broadcast(sample), "doc_id")

    def start() -> Callable:
        def one(text: str) -> tuple:
            tokens = words(text)
            return (*_sketch(tokens), sorted(set(tokens)))
        return lambda texts: map(one, texts)

    kept = map_texts(rows.select("toxic", "text"), "a bigint, b bigint, words array<string>", start)
    for sketch in ("a", "b"):  # of texts with the same sketch, always the same one stays
        kept = kept.groupBy(sketch).agg(F.max(F.struct(*kept.columns)).alias("one")).select("one.*")
    counted = kept.select("toxic", F.explode("words").alias("word")).groupBy("word").agg(
        F.sum("toxic").alias("t"), F.sum(1 - F.col("toxic")).alias("c"))
    stems = [F.when(F.length("word") > n, F.concat(F.substring("word", 1, n), F.lit("-"))) for n in STEM_LETTERS]
    by_feature = (counted.select("t", "c", F.explode(F.array("word", *stems)).alias("feature")).where("feature is not null")
                  .groupBy("feature").agg(F.sum("t").alias("t"), F.sum("c").alias("c")).where("t > 1"))
    # Word totals of each class; a single row.
    total_t, total_c = counted.agg(F.sum("t"), F.sum("c")).first()
    total_t, total_c = float(total_t or 0) + 1, float(total_c or 0) + 1
    odds = F.log((F.col("t") + prior) / total_t) - F.log((F.col("c") + prior) / total_c)
    error = F.sqrt(1 / (F.col("t") + prior) + 1 / (F.col("c") + prior))
    strong = (by_feature.select("feature", "t", "c", odds.alias("odds"), (odds / error).alias("z")).where(F.col("z") >= min_z).collect())
    model = {r["feature"]: r["odds"] for r in strong}
    marked_t = sum(r["t"] for r in strong if not r["feature"].endswith("-")) / total_t
    marked_c = sum(r["c"] for r in strong if not r["feature"].endswith("-")) / total_c
    model[""] = min(-0.01, math.log((1 - min(marked_t, 0.5)) / (1 - min(marked_c, 0.4))))
    return model


def passages(scores: Iterable[tuple[int, float]], drift: float) -> list[tuple[int, int, float]]:
    """All maximal-scoring segments (first word, last word, score) in linear time.

    ``scores`` lists the positions and scores of marked words in order; words between them
    score ``drift``, which is negative."""
    total, last, stack = 0.0, -1, []
    for at, gain in scores:
        low = total + drift * (at - last - 1)
        total, last = low + gain, at
        segment = (at, at, low, total)
        # Join back to the nearest segment that starts lower, unless that ends as high.
        while True:
            k = len(stack) - 1
            while k >= 0 and stack[k][2] >= segment[2]:
                k = stack[k][4]
            if k < 0 or stack[k][3] >= segment[3]:
                stack.append((*segment, k))
                break
            segment = (stack[k][0], segment[1], stack[k][2], segment[3])
            del stack[k:]
    return [(first, end, high - low) for first, end, low, high, _ in stack]


def text_score(length: int, found: list[tuple[int, int, float]], max_expected: float = 1.0) -> float:
    """Evidence of all significant passages in a text of ``length`` words, from 0 to 1.

    For log-odds scores, chance gives about ``length * exp(-s)`` passages of score s or more.
    Passages expected less than ``max_expected`` times are significant; their surplus over that
    threshold adds up, and the score is the logistic function of it.  Without a significant
    passage the best one is used, which gives less than one half."""
    if not found:
        return 0.0
    surplus = [s - math.log(max(length, 1) / max_expected) for _, _, s in found]
    total = sum(x for x in surplus if x > 0) or max(surplus)
    return 1 / (1 + math.exp(-max(-700.0, min(700.0, total))))


def score(docs: DataFrame, model: dict[str, float], text_col: str = "text") -> DataFrame:
    """Columns ``row`` (the input row), ``score`` and ``passages`` (first and last word of each
    significant passage, as text like ``3-9``).  Null and empty texts score 0."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def start() -> Callable:
        model, drift = shared.value, shared.value[""]
        memo: dict[str, float] = {}

        def weigh(word: str) -> float:
            return max((model.get(f, 0.0) for f in features(word)), default=0.0)

        def one(text: str) -> tuple[float, str]:
            tokens = words(text)
            memo.update((w, weigh(w)) for w in set(tokens).difference(memo))
            found = passages([(i, s) for i, s in enumerate(map(memo.__getitem__, tokens)) if s > 0], drift)
            limit = math.log(max(len(tokens), 1))
            return text_score(len(tokens), found), " ".join(f"{a}-{b}" for a, b, s in found if s > limit)

        def work(texts: list[str]) -> Iterable[tuple]:
            if len(memo) > MEMO_WORDS:
                memo.clear()
            return map(one, texts)

        return work

    return map_texts(packed(docs, text_col), "score double, passages string", start)


def drop_toxic(docs: DataFrame, labels: DataFrame, threshold: float = 0.5) -> DataFrame:
    """``docs`` without the rows that score ``threshold`` or more under a model fitted to
    ``labels``.  Rows with null or empty texts stay."""
    return score(docs, fit(docs, labels)).where(F.col("score") < threshold).select("row.*")
