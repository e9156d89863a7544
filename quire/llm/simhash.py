"""Near-duplicate documents by SimHash fingerprints within a Hamming radius.

Fingerprints are linked through covering locality-sensitive hashing: a structured family of
bit masks under which every pair within the radius agrees on at least one masked value.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .common import cut, map_texts, staged, text_key

BITS = 64


def covering_masks(radius: int) -> list[int]:
    """Masks for which any two 64-bit values at most ``radius`` bits apart agree on
    ``value & mask`` for at least one mask.

    Each bit position gets a non-zero vector of radius + 1 bits; mask v keeps the positions
    whose vector has an odd inner product with v.  The vectors of ``radius`` differing
    positions never span the whole space, so some v is orthogonal to all of them and its mask
    drops every differing bit."""
    count = 2 ** (radius + 1) - 1
    vectors = [i % count + 1 for i in range(BITS)]
    return [sum(1 << i for i, p in enumerate(vectors) if (p & v).bit_count() % 2) for v in range(1, count + 1)]


def block_masks(blocks: int, radius: int) -> list[int]:
    """Masks that drop ``radius`` of ``blocks`` equal runs of bits, in every combination:
    more masks than :func:`covering_masks`, each keeping more bits."""
    from itertools import combinations
    width = BITS // blocks
    full = (1 << BITS) - 1
    run = (1 << width) - 1
    return [full & ~sum(run << (b * width) for b in dropped) for dropped in combinations(range(blocks), radius)]


def fingerprints(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle: int = 3) -> DataFrame:
    """Columns ``doc_id``, ``key`` (of the text) and ``fp``, the SimHash as a signed 64-bit integer.

    Words are runs of anything but ASCII white space, after lower-casing A-Z.  Each shingle of
    ``shingle`` words votes with its XXH64 (seed 42); a bit is set if more than half of the
    votes set it.  Shorter texts vote with all their words; texts without words get 0."""

    def start() -> Callable:
        table = ((np.arange(256)[:, None] >> np.arange(8)) & 1).astype(np.int64)
        digest = xxhash.xxh64_intdigest

        def one(text: str) -> tuple[int]:
            words = text.encode().lower().split()
            if not words:
                return (0,)
            if len(words) <= shingle:
                grams = [b" ".join(words)]
            else:
                grams = map(b" ".join, zip(*(words[i:] for i in range(shingle))))
            votes = np.array([digest(g, 42) for g in grams], dtype="<u8")
            lanes = votes.view(np.uint8).reshape(-1, 8)
            ones = np.concatenate([np.bincount(lanes[:, k], minlength=256) @ table for k in range(8)])
            bits = np.packbits(2 * ones > len(votes), bitorder="little")
            return (int(bits.view("<i8")[0]),)

        return lambda texts: map(one, texts)

    text = F.coalesce(F.col(text_col), F.lit(""))
    return map_texts(docs.select(F.col(id_col).alias("doc_id"), text_key(text).alias("key"), text.alias("text")),
                     "fp bigint", start)


def _bucket_links(radius: int) -> Callable:
    """For each list of distinct fingerprints: links that join what lies within ``radius``,
    as a spanning forest instead of all pairs."""

    def run(batches):
        import pyarrow as pa
        for batch in batches:
            left, right = [], []
            for members in batch.column("members").to_pylist():
                values = np.sort(np.array(members, dtype=np.int64)).view(np.uint64)
                root = np.arange(len(values))
                for i in range(1, len(values)):
                    near = np.flatnonzero(np.bitwise_count(values[:i] ^ values[i]) <= radius)
                    if not len(near):
                        continue
                    roots = np.unique(root[near])
                    for j in near[np.unique(root[near], return_index=True)[1]]:
                        left.append(int(values[i].view(np.int64)))
                        right.append(int(values[j].view(np.int64)))
                    root[np.isin(root, roots)] = roots[0]
                    root[i] = roots[0]
            yield pa.RecordBatch.from_arrays([pa.array(left, pa.int64()), pa.array(right, pa.int64())], ["a", "b"])

    return run


def link_fingerprints(distinct: DataFrame, radius: int = 3, bucket_rows: int = 4096) -> DataFrame:
    """Links (a, b) that connect all fingerprints ``fp`` at most ``radius`` bits apart.

    ``distinct`` holds each fingerprint once.  A mask's bucket of up to ``bucket_rows``
    members is compared inside one task.  Members of larger buckets are dealt again by finer
    masks, which cover every pair too; the finest leave at most 2 ** (2 * radius) values to a
    bucket, so no bucket grows with the data and no pair is lost."""
    ladder = [covering_masks(radius)] + [block_masks(b, radius) for b in (8, 16, 32) if b > radius]
    links, members = None, distinct
    for step, masks in enumerate(ladder):
        last = step == len(ladder) - 1
        keyed = members.select("fp", F.posexplode(F.array(*[F.col("fp").bitwiseAND(F.lit(_signed(m))) for m in masks]))
                               .alias("mask", "masked"))
        sizes = keyed.groupBy("mask", "masked").agg(F.count("*").alias("n")).where("n > 1")
        shared = cut(keyed.join(sizes, ["mask", "masked"]))
        small = shared if last else shared.where(F.col("n") <= bucket_rows)
        found = (small.groupBy("mask", "masked").agg(F.collect_list("fp").alias("members")).select("members")
                 .mapInArrow(_bucket_links(radius), "a bigint, b bigint"))
        links = found if links is None else links.unionByName(found)
        if last:
            break
        members = shared.where(F.col("n") > bucket_rows).select("fp").distinct()
        if members.isEmpty():
            break
    return links.distinct()


def _signed(value: int) -> int:
    return value - (1 << BITS) if value >> (BITS - 1) else value


def components(links: DataFrame) -> DataFrame:
    """(node, root) for every node of ``links`` (a, b); root is the smallest node reachable.

    Alternates the large-star and small-star steps, which end after a number of rounds
    logarithmic in the component size; each round is kept in the checkpoint folder."""
    edges = cut(links.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).where("u <> v").distinct())
    seen = None
    while True:
        both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        least = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
        large = (both.where("v > u").join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v"))
                 .where("u <> v").distinct())
        low = large.groupBy("u").agg(F.min("v").alias("m"))
        small = (large.join(low, "u").select(F.col("v").alias("u"), F.col("m").alias("v")).where("u <> v")
                 .unionByName(low.select("u", F.col("m").alias("v"))).distinct())
        edges = cut(small)
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if state == seen:
            return edges.select(F.col("u").alias("node"), F.col("v").alias("root")).unionByName(
                edges.select(F.col("v").alias("node"), F.col("v").alias("root")).distinct())
        seen = state


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle: int = 3,
                    radius: int = 3) -> DataFrame:
    """Columns ``doc_id``, ``key``, ``fp`` and ``component_id``, one row per input row.

    Documents whose fingerprints differ in at most ``radius`` bits are linked;
    ``component_id`` is the smallest id reachable over links, the own id included (null only
    if all ids of the component are null).  Null and empty texts have fingerprint 0 and are
    linked like others.  Repeated rows and ids stay; other input columns are ignored."""
    marked = staged(fingerprints(docs, id_col, text_col, shingle))
    nodes = cut(marked.groupBy("fp").agg(F.min("doc_id").alias("low")))
    roots = components(link_fingerprints(nodes.select("fp"), radius))
    of_fp = nodes.join(roots.withColumnRenamed("node", "fp"), "fp", "left").select(
        "fp", "low", F.coalesce("root", "fp").alias("root"))
    named = of_fp.join(of_fp.groupBy("root").agg(F.min("low").alias("component_id")), "root")
    return marked.join(named.select("fp", "root", "component_id"), "fp")


def keep_one(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle: int = 3,
             radius: int = 3) -> DataFrame:
    """``docs`` with one row of each group of near-duplicates: that with the smallest id (null
    ids last).  All input columns stay as they are."""
    groups = near_duplicates(docs, id_col, text_col, shingle, radius)
    order = F.struct(F.col("doc_id").isNull(), "doc_id", "key")
    best = (groups.groupBy("root", "doc_id", "key").agg(F.count("*").alias("copies"))
            .groupBy("root").agg(F.min_by(F.struct("doc_id", "key", "copies"), order).alias("best")))
    best = staged(best.select("best.*"))
    rows = docs.select(F.struct(*[docs[f"`{c}`"] for c in docs.columns]).alias("row"),
                       docs[f"`{id_col}`"].alias("id"), text_key(docs[f"`{text_col}`"]).alias("text_key"))
    kept = rows.join(best, rows["id"].eqNullSafe(best["doc_id"]) & (rows["text_key"] == best["key"]))
    # Only a row that the input repeats needs the aggregate, which has to sort whole rows.
    once = kept.where("copies = 1").select("row")
    repeated = kept.where("copies > 1").groupBy("id", "text_key").agg(F.first("row").alias("row")).select("row")
    return once.unionByName(repeated).select("row.*")
