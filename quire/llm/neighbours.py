"""Approximate nearest neighbours by inner product over balanced posting lists.

Every row stands in the list of its nearest centroid and, if it lies near a boundary, in those
of other close centroids.  A query finds lists by walking a graph of the centroids and reads
those whose centroid is not much farther than the nearest.
"""

from __future__ import annotations

import heapq
from collections.abc import Callable
from math import ceil, sqrt

import numpy as np
import pyarrow as pa
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .common import map_texts, staged
from .vectors import best, matrix, search_blocks, usable, width_of

COPIES = 4           # lists that may hold a row
BOUNDARY = 1.2       # a row stands in lists up to this times as far as its nearest
REACH = 1.15         # a query reads lists up to this times as far as its nearest
PART_ROWS = 4096     # rows of a list that one task holds
ENOUGH = 15          # a query reads lists that are home to at least this many times k rows
LINKS = 16           # neighbours of a centroid in the graph
BALANCE = 0.05       # how much farther a list of average size counts than an empty one


def nearest(vectors: DataFrame, is_query: Column, k: int = 20, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """``query_id``, ``rank`` (from 1), ``vec_id`` and ``score`` (the inner product) of the ``k``
    nearest rows found for each row where ``is_query`` holds, itself left out; ties to smaller ids.

    All rows are indexed.  Centroids are fitted to all rows, their number is the square root of
    the number of rows, and so are the memory they take on the driver and in each task.  Rows
    with a null id, or a vector that is null, zero or has a null or non-finite component, take no
    part; of rows with the same id the least does.  Queries with up to ``k`` candidates get all."""
    points = staged(usable(vectors, id_col, vector_col).where(F.exists("vector", lambda x: x != 0)))
    rows, width = width_of(points)
    empty = points.sparkSession.createDataFrame([], "query_id bigint, rank int, vec_id bigint, score double")
    if rows < 2:
        return empty
    # With one more coordinate that gives all rows the same length, the largest inner product is
    # the smallest distance.
    square = F.aggregate("vector", F.lit(0.0), lambda a, x: a + x * x)
    longest = points.agg(F.max(square)).first()[0]
    padded = F.concat("vector", F.array_repeat(F.lit(0.0), F.lit(width) - F.size("vector")),
                      F.array(F.sqrt(F.greatest(F.lit(longest) - square, F.lit(0.0)))))
    lists = ceil(sqrt(rows))
    model = KMeans(k=max(lists, 2), maxIter=6, initMode="random", seed=7, featuresCol="v").fit(
        points.select(array_to_vector(padded).alias("v")))
    centroids = np.array(model.clusterCenters())
    sizes = np.array(model.summary.clusterSizes)[:len(centroids)]      # copies may leave fewer centroids

    listed = staged(_assign(points.withColumn("place", padded), centroids, sizes))
    held = listed.groupBy("list").agg(F.count("*").alias("rows"), F.count_if("home").alias("homes"))
    counts = {r["list"]: (r["rows"], r["homes"]) for r in held.collect()}
    parts = [ceil(counts.get(c, (0, 0))[0] / PART_ROWS) for c in range(len(centroids))]
    homes = [counts.get(c, (0, 0))[1] for c in range(len(centroids))]

    part_count = F.array(*[F.lit(p) for p in parts]) if len(parts) < 2 else F.lit(parts)
    block = F.shiftleft(F.col("list").cast("bigint"), 32)
    indexed = listed.select("id", "vector", (block + F.pmod(F.xxhash64("id"), part_count[F.col("list")])).alias("block"))
    chosen = map_texts(points.withColumnRenamed("id", id_col).where(is_query).select(F.col(id_col).alias("id"), "vector", F.col("vector").alias("v")),
                       "lists array<int>", lambda: _list_finder(centroids, homes, k), "v")
    queries = (chosen.select("id", "vector", F.explode("lists").alias("list"))
               .select("id", "vector", F.explode(F.sequence(F.lit(0), part_count[F.col("list")] - 1)).alias("part"), block.alias("list"))
               .select("id", "vector", (F.col("list") + F.col("part")).alias("block")))
    partitions = max(2 * points.sparkSession.sparkContext.defaultParallelism, rows * COPIES // (8 * PART_ROWS) + 1)
    found = search_blocks(indexed, queries, "query bigint, id bigint, score double", lambda r: _scan(r, width, k), partitions)
    ranked = best(found.distinct(), ["query"], k)
    return ranked.select(F.col("query").alias("query_id"), "rank", F.col("id").alias("vec_id"), "score")


def _assign(points: DataFrame, centroids: np.ndarray, sizes: np.ndarray) -> DataFrame:
    """``points`` once for each list that holds them; ``home`` marks the first.

    The home list is the nearest, where distances to lists above the average size count a little
    more: that keeps lists balanced."""
    weight = 1 + BALANCE * sizes / max(sizes.mean(), 1)
    norms = (centroids ** 2).sum(axis=1)

    def start() -> Callable:
        def work(places: list) -> list[tuple]:
            out = []
            for first in range(0, len(places), 1024):
                x = np.array(places[first:first + 1024])
                far = np.sqrt(np.maximum((x ** 2).sum(axis=1)[:, None] - 2 * x @ centroids.T + norms, 0))
                home = (far * weight).argmin(axis=1)
                close = far <= BOUNDARY * far.min(axis=1, keepdims=True)
                far[np.arange(len(x)), home] = -1
                near = np.argsort(far, axis=1, kind="stable")[:, :COPIES]
                out += [([int(c) for c in row if c == h or ok[c]],) for row, h, ok in zip(near, home, close)]
            return out
        return work

    lists = map_texts(points, "lists array<int>", start, "place")
    return lists.select("id", "vector", F.posexplode("lists").alias("nth", "list")).select(
        "id", "vector", "list", (F.col("nth") == 0).alias("home"))


def centroid_graph(centroids: np.ndarray, links: int = LINKS) -> tuple[np.ndarray, list[np.ndarray]]:
    """(entries, neighbours): a walk starts at all entries, the square root of the centroids.

    A centroid is linked both ways with its nearest others and with the nearest entry, so every
    centroid can be reached, also from far away."""
    norms, n = (centroids ** 2).sum(axis=1), len(centroids)
    entries = np.arange(0, n, ceil(sqrt(n)))
    pairs = []
    for first in range(0, n, 256):
        far = norms - 2 * centroids[first:first + 256] @ centroids.T
        own = np.arange(first, first + len(far))
        near = np.argpartition(far, min(links, n - 1), axis=1)[:, :links + 1]
        pairs += [np.stack([np.repeat(own, near.shape[1]), near.ravel()]),
                  np.stack([own, entries[far[:, entries].argmin(axis=1)]])]
    one_way = np.concatenate(pairs, axis=1)
    both = np.unique(np.concatenate([one_way, one_way[::-1]], axis=1), axis=1)
    return entries, np.split(both[1], np.searchsorted(both[0], np.arange(1, n)))


def _list_finder(centroids: np.ndarray, homes: list[int], k: int) -> Callable:
    """A function from query vectors to the numbers of the lists to read.

    Best-first walk over the graph, until all centroids it could go on to are farther than
    ``REACH`` times the nearest and the lists found are home to enough rows."""
    entries, graph = centroid_graph(centroids)
    norms = (centroids ** 2).sum(axis=1)

    def one(query: np.ndarray) -> list[int]:
        seen = np.zeros(len(centroids), bool)
        seen[entries] = True
        own = query @ query

        def distance(c: np.ndarray) -> np.ndarray:
            return np.sqrt(np.maximum(own + norms[c] - 2 * centroids[c, :len(query)] @ query, 0))

        queue = sorted(zip(distance(entries).tolist(), entries.tolist()))
        visited, rows, shortest = [], 0, float("inf")
        while queue:
            far, c = heapq.heappop(queue)
            if far > REACH * shortest and rows >= ENOUGH * k:
                break
            shortest = min(shortest, far)
            visited.append((far, c))
            rows += homes[c]
            new = graph[c][~seen[graph[c]]]
            seen[new] = True
            for item in zip(distance(new).tolist(), new.tolist()):
                heapq.heappush(queue, item)
        visited.sort()
        lists, rows = [], 0
        for far, c in visited:
            if far > REACH * shortest and rows >= ENOUGH * k:
                break
            rows += homes[c]
            lists.append(c)
        return lists

    return lambda queries: [(one(np.array(q)),) for q in queries]


def _scan(rows: pa.Table, width: int, k: int) -> Callable:
    """Search function over part of a list.  Fast matrix products choose candidates; their scores
    are then added up coordinate by coordinate, so that copies of a vector score the same."""
    ids, points = rows["id"].to_numpy(), matrix(rows["vector"].chunk(0), width)
    lengths = np.sqrt((points ** 2).sum(axis=1)).max()

    def search(batch: pa.RecordBatch) -> list[np.ndarray]:
        queries = matrix(batch.column("vector"), width)
        rough = queries @ points.T
        out = [(np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0))]
        for q, name in enumerate(batch.column("id").to_pylist()):
            rough[q, ids == name] = -np.inf
            slack = 1e-12 * lengths * np.sqrt(queries[q] @ queries[q])
            floor = -np.partition(-rough[q], k - 1)[k - 1] if len(ids) > k else -np.inf
            near = np.flatnonzero((rough[q] >= floor - slack) & (ids != name))
            score = np.add.reduce(np.ascontiguousarray((points[near] * queries[q]).T), axis=0)
            first = np.lexsort((ids[near], -score))[:k]
            out.append((np.full(len(first), name), ids[near][first], score[first]))
        return [np.concatenate(c) for c in zip(*out)]

    return search
