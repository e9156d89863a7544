"""Quality rules: fixed limits, and robust multivariate outliers per language and source.

Each group's typical document is described by a minimum-covariance-determinant estimate: mean
and covariance of the tightest majority of its statistic vectors.  Documents far from it in
Mahalanobis distance are rejected.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable
from statistics import NormalDist

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .common import BROADCAST_BYTES, map_texts, staged

SYMBOLS = "#*$%&|<>"
STATISTICS = "n_words bigint, word_chars bigint, n_symbols bigint, n_dup_lines bigint, n_repeat_words bigint, n_lines bigint, n_upper bigint, n_marks bigint"
# Differences in a transformed statistic below these are never unusual.
FLOORS = (0.08, 0.15, 0.15, 0.5, 0.1, 0.1)


def _count() -> Callable:
    def one(text: str) -> tuple[int, ...]:
        words = text.encode().split()
        shared = 0
        if len(words) >= 3:
            windows = Counter(zip(words, words[1:], words[2:]))
            if len(windows) < len(words) - 2:
                last = -1
                for i, w in enumerate(zip(words, words[1:], words[2:])):
                    if windows[w] > 1:
                        shared += i + 2 - max(last, i - 1)
                        last = i + 2
        lines = [x for x in text.split("\n") if x.encode().strip()]
        chars = len(text) - sum(map(text.count, " \t\n\v\f\r"))
        upper = sum(map(str.isupper, text)) if not text.islower() else 0
        return (len(words), chars, sum(map(text.count, SYMBOLS)), len(lines) - len(set(lines)), shared, len(lines), upper,
                sum(map(text.count, "!?.,;:")))
    return lambda texts: map(one, texts)


def _vector() -> list[Column]:
    """Transformed statistics, roughly normal among ordinary documents."""
    words = F.greatest("n_words", F.lit(1))
    chars = F.greatest("word_chars", F.lit(1))
    return [F.log(chars / words), F.log1p(20 * F.col("n_symbols") / words), F.sqrt(F.col("n_repeat_words") / words),
            F.log(words / F.greatest("n_lines", F.lit(1))), F.sqrt(F.col("n_upper") / chars), F.sqrt(F.col("n_marks") / words)]


def chi_square(probability: float, degrees: int) -> float:
    """Quantile of the chi-square distribution (Wilson and Hilferty's approximation)."""
    part = 2 / (9 * degrees)
    return degrees * (1 - part + NormalDist().inv_cdf(probability) * part ** 0.5) ** 3


def _distance(names: list[str]) -> Column:
    """Squared Mahalanobis distance from the estimate in columns ``mean`` and ``inverse``."""
    off = [F.col(n) - F.get("mean", F.lit(i)) for i, n in enumerate(names)]
    return sum((a * b * F.get("inverse", F.lit(i * len(names) + j)) for i, a in enumerate(off) for j, b in enumerate(off)),
               F.lit(0.0))


def _estimates(moments: DataFrame, size: int) -> DataFrame:
    """(g, mean, inverse, volume) from each group's sums and sums of products."""

    def run(batches):
        import pyarrow as pa
        for batch in batches:
            n = batch.column("n").to_numpy()[:, None]
            sums = np.array(batch.column("sums").to_pylist(), dtype=float).reshape(-1, size) / n
            products = np.array(batch.column("products").to_pylist(), dtype=float).reshape(-1, size, size) / n[:, :, None]
            spread = products - sums[:, :, None] * sums[:, None, :] + np.diag(np.square(FLOORS))
            inverse = np.linalg.inv(spread).reshape(-1, size * size)
            yield pa.RecordBatch.from_arrays(
                [batch.column("g"), batch.column("start"), pa.array(sums.tolist(), pa.list_(pa.float64())),
                 pa.array(inverse.tolist(), pa.list_(pa.float64())), pa.array(np.linalg.slogdet(spread)[1], pa.float64())],
                ["g", "start", "mean", "inverse", "volume"])

    return moments.mapInArrow(run, "g string, start int, mean array<double>, inverse array<double>, volume double")


def _per_group(facts: DataFrame) -> DataFrame:
    """``facts`` (a few numbers per group) computed once; broadcast if its files are small, so
    that the rows of a large group stay where they are."""
    return staged(facts, BROADCAST_BYTES)


def tightest_majority(vectors: DataFrame, names: list[str], share: float = 0.75, steps: int = 4) -> DataFrame:
    """(g, mean, inverse, middle) per group ``g`` of ``vectors``: the minimum-covariance-
    determinant estimate over ``share`` of its rows, and the median distance from it.

    Two robust starts (rows near the medians by sum and by largest deviation) are improved by
    concentration steps over all rows: keep the nearest share, estimate anew.  The start with the
    smaller determinant wins.  Every step is an aggregate, so groups may have any size."""
    middle = F.percentile_approx
    centre = _per_group(vectors.groupBy("g").agg(*[middle(n, 0.5, 1000).alias(f"m_{n}") for n in names]))
    near = vectors.join(centre, "g")
    off = [F.abs(F.col(n) - F.col(f"m_{n}")) / floor for n, floor in zip(names, FLOORS)]
    rows = near.select("g", *names, F.posexplode(F.array(sum((x * x for x in off), F.lit(0.0)), F.greatest(*off))).alias("start", "d"))
    estimate = None
    for _ in range(steps + 1):
        if estimate is not None:
            both = vectors.join(estimate, "g")
            rows = both.select("g", *names, "start", _distance(names).alias("d"))
        limit = _per_group(rows.groupBy("g", "start").agg(middle("d", share, 1000).alias("limit")))
        inner = rows.join(limit, ["g", "start"]).where("d <= limit")
        moments = inner.groupBy("g", "start").agg(
            F.count("*").alias("n"), F.array(*[F.sum(n) for n in names]).alias("sums"),
            F.array(*[F.sum(F.col(a) * F.col(b)) for a in names for b in names]).alias("products"))
        estimate = _per_group(_estimates(moments, len(names)))
    best = _per_group(
        estimate.groupBy("g").agg(F.min_by(F.struct("mean", "inverse"), F.struct("volume", "start")).alias("e")).select("g", "e.*"))
    medians = vectors.join(best, "g").groupBy("g").agg(middle(_distance(names), 0.5, 1000).alias("middle"))
    return _per_group(best.join(medians, "g"))


def judge(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang", source_col: str = "source",
          min_words: int = 50, max_repeat_share: float = 0.5, tail: float = 1e-6, min_group: int = 60) -> DataFrame:
    """Columns ``doc_id``, the counts in ``STATISTICS``, ``base_failed``, ``distance`` and
    ``kept``, one row per input row.

    ``base_failed``: fewer than ``min_words`` words, or more than ``max_repeat_share`` of them in
    three-word windows that the text repeats.  Other documents are compared with their language
    and source (null is a group too); those farther than all but a share of ``tail`` of a normal
    population are not kept.  Sources with fewer than ``min_group`` such documents are pooled by
    language, and pools that are still smaller reject nothing (``distance`` is null)."""
    texts = docs.select(F.col(id_col).alias("doc_id"), F.col(lang_col).alias("lang"), F.col(source_col).alias("source"),
                        F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    counted = map_texts(texts, STATISTICS, _count)
    failed = (F.col("n_words") < min_words) | (F.col("n_repeat_words") > max_repeat_share * F.col("n_words"))
    names = [f"x{i}" for i in range(len(FLOORS))]
    rows = staged(counted.withColumn("base_failed", failed).select("*", *[x.alias(n) for x, n in zip(_vector(), names)]))
    by_source = F.to_json(F.struct("lang", "source"))
    sizes = _per_group(rows.where("not base_failed").groupBy(by_source.alias("s")).agg(F.count("*").alias("size")))
    grouped = (rows.withColumn("s", by_source).join(sizes, "s", "left")
               .withColumn("g", F.when(F.col("size") >= min_group, F.col("s")).otherwise(F.concat(F.lit("pool "), F.to_json(F.struct("lang"))))).drop("s", "size"))
    sound = grouped.where("not base_failed").select("g", *names)
    large = _per_group(sound.groupBy("g").agg(F.count("*").alias("size")).where(F.col("size") >= min_group).select("g"))
    estimate = tightest_majority(staged(sound.join(large, "g")), names)
    scale = F.col("middle") / chi_square(0.5, len(names))
    judged = grouped.join(estimate, "g", "left").withColumn("distance", _distance(names) / F.greatest(scale, F.lit(1.0)))
    kept = ~F.col("base_failed") & F.coalesce(F.col("distance") <= chi_square(1 - tail, len(names)), F.lit(True))
    return judged.withColumn("kept", kept).drop("g", "mean", "inverse", "middle")
