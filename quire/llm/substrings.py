"""Removal of long passages that occur more than once in a corpus.

Word windows are hashed only at the positions of a difference cover: whatever the offsets of two
equal passages, some covered position falls on the same word of both.  Windows around anchors
that repeat are then compared in full.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .common import flat_map_texts, map_texts, packed, staged, text_key

# Every difference modulo the period is one of two members of the cover.
PERIOD, COVER = 21, (0, 1, 4, 14, 16)
BASES = (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F)
MEMO_WORDS = 300_000
# Bits of the filter for repeated anchors: per anchor, and at least and at most (128 MB).
FILTER_BITS, FILTER_RANGE = 16, (20, 30)


class WordHashes(dict):
    """64-bit hashes of words, kept for one task."""

    def __missing__(self, word: bytes) -> int:
        value = self[word] = xxhash.xxh64_intdigest(word)
        return value

    def of(self, words: list[bytes]) -> np.ndarray:
        if len(self) > MEMO_WORDS:
            self.clear()
        return np.fromiter(map(self.__getitem__, words), np.uint64, len(words))


def window_hashes(words: np.ndarray, length: int, starts: np.ndarray, base: int) -> np.ndarray:
    """Polynomial hashes of the windows of ``length`` word hashes at ``starts``."""
    value = np.zeros(len(starts), dtype=np.uint64)
    for k in range(length):
        value = value * np.uint64(base) + words[starts + k]
    value ^= value >> np.uint64(32)
    return (value * np.uint64(BASES[1])).view(np.int64)


def covered_starts(count: int, anchor: int) -> np.ndarray:
    """Positions of the difference cover at which a window of ``anchor`` words fits."""
    starts = np.arange(max(0, count - anchor + 1))
    return starts[np.isin(starts % PERIOD, COVER)]


def near_anchors(places: np.ndarray, count: int, window: int) -> np.ndarray:
    """Starts of the full windows that hold an anchor at one of ``places``."""
    wanted = np.zeros(count + 1, dtype=np.int64)
    np.add.at(wanted, np.maximum(places - (PERIOD - 1), 0), 1)
    np.add.at(wanted, places + 1, -1)
    return np.flatnonzero(np.cumsum(wanted)[:max(0, count - window + 1)])


def anchor_filter(repeated: DataFrame) -> tuple[int, np.ndarray]:
    """(log2 of the bits, bits) of a filter that lets all of ``repeated`` (anchor) pass.

    Its size is bounded.  What it lets pass wrongly is compared in full later, so a crowded
    filter costs time but changes no result."""
    low, high = FILTER_RANGE
    size = min(high, max(low, (FILTER_BITS * repeated.count()).bit_length()))
    place = F.shiftrightunsigned("anchor", 64 - size)
    packed_bits = repeated.groupBy(F.shiftright(place, 6).alias("at")).agg(
        F.bit_or(F.call_function("shiftleft", F.lit(1).cast("bigint"), (place % 64).cast("int"))).alias("bits"))
    table = packed_bits.toArrow()
    bits = np.zeros(1 << (size - 6), dtype=np.int64)
    bits[table.column("at").to_numpy()] = table.column("bits").to_numpy()
    return size, bits.view(np.uint64)


def passes(anchors: np.ndarray, size: int, bits: np.ndarray) -> np.ndarray:
    place = anchors.view(np.uint64) >> np.uint64(64 - size)
    return (bits[place >> np.uint64(6)] >> (place & np.uint64(63))) & np.uint64(1) == 1


def candidate_starts(words: np.ndarray, window: int, size: int, bits: np.ndarray) -> np.ndarray:
    """Starts of the windows that hold an anchor which the filter lets pass."""
    anchor = window - PERIOD + 1
    starts = covered_starts(len(words), anchor)
    repeated = passes(window_hashes(words, anchor, starts, BASES[0]), size, bits)
    return near_anchors(starts[repeated], len(words), window)


def remove_repeats(docs: DataFrame, text_col: str = "text", window: int = 35) -> DataFrame:
    """Columns ``row`` (the input row), ``n_words``, ``n_removed`` and ``kept``: the words left,
    parted by single spaces.

    Words are runs of anything but ASCII white space.  A word goes if it lies in a window of
    ``window`` words that also starts anywhere else, in another text or the same one; all
    occurrences go, repeated rows included.  Null texts have no words.  ``window`` must be longer
    than the period of the difference cover.  Windows and texts are told apart by 64-bit hashes alone."""
    if window <= PERIOD:
        raise ValueError(f"windows need more than {PERIOD} words")
    anchor = window - PERIOD + 1
    rows = packed(docs, text_col).withColumn("key", text_key(F.col("text")))
    texts = rows.select("key", "text")

    def start_anchors() -> Callable:
        known = WordHashes()

        def one(text: str) -> tuple[np.ndarray]:
            words = known.of(text.encode().split())
            return (window_hashes(words, anchor, covered_starts(len(words), anchor), BASES[0]),)

        return one

    anchors = flat_map_texts(texts, "anchor bigint", start_anchors).groupBy("anchor").agg(F.count("*").alias("n"))
    shared = docs.sparkSession.sparkContext.broadcast(anchor_filter(staged(anchors.where("n > 1").select("anchor"))))

    def start_windows() -> Callable:
        known = WordHashes()

        def one(text: str) -> tuple[np.ndarray, np.ndarray]:
            words = known.of(text.encode().split())
            starts = candidate_starts(words, window, *shared.value)
            return window_hashes(words, window, starts, BASES[1]), starts

        return one

    # Counts add up before the shuffle, so common passages stay small.  Of a window that
    # occurs once the aggregate also knows where, which spares a join back to all windows.
    single = (flat_map_texts(texts, "hash bigint, at int", start_windows)
              .groupBy("hash").agg(F.count("*").alias("n"), F.min("key").alias("key"), F.min("at").alias("at"))
              .where("n = 1").groupBy("key").agg(F.collect_list("at").alias("single")))

    def start_removal() -> Callable:
        known = WordHashes()

        def one(text: str, single: list[int] | None) -> tuple[int, int, str]:
            words = text.encode().split()
            starts = candidate_starts(known.of(words), window, *shared.value)
            if single:
                starts = np.setdiff1d(starts, single, assume_unique=True)
            if not len(starts):
                return len(words), 0, b" ".join(words).decode()
            edges = np.zeros(len(words) + 1, dtype=np.int64)
            edges[starts] += 1
            edges[starts + window] -= 1
            keep = np.flatnonzero(np.cumsum(edges[:-1]) == 0)
            return len(words), len(words) - len(keep), b" ".join([words[i] for i in keep.tolist()]).decode()

        return lambda texts, singles: map(one, texts, singles)

    joined = rows.join(staged(single), "key", "left").select("row", "text", "single")
    return map_texts(joined, "n_words bigint, n_removed bigint, kept string", start_removal, also=("single",))
