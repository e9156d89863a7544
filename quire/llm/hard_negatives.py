"""Hard negatives: rows of another label that score nearly as high as a row's own positives.

Rows are packed into R-trees by sort-tile-recursion.  The bounding box of a node limits the
inner product of its rows with a query, which lets a best-first search skip most boxes.
"""

from __future__ import annotations

import heapq
from collections.abc import Callable
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .common import staged
from .vectors import best, matrix, scaled_floor, search_blocks, usable, width_of

LEAF_ROWS = 128
FAN_OUT = 8
TREE_ROWS = 32768


def mine(vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 5, least_percent: int = 80,
         scale: float = 256, id_col: str = "vec_id", label_col: str = "label", vector_col: str = "embedding") -> DataFrame:
    """``anchor_id``, ``positive_id``, ``rank``, ``negative_id``, ``positive_score``, ``negative_score``.

    Scores are inner products of the vectors times ``scale``, rounded down by component.  The
    positives of an anchor (rows where ``is_anchor`` holds) are its ``positives`` best other rows
    of the same label.  For each, the ``negatives`` best rows of another label follow whose score
    lies between ``least_percent`` of the positive's and the positive's own.  Ties go to smaller ids.

    Rows with a null id, label or vector, or with a null or non-finite component, take no part; of
    rows with the same id the least does.  Shorter vectors count as ending in zeros.  Anchors
    without positives, or whose positives leave no negative, have no rows."""
    points = usable(vectors, id_col, vector_col, label_col).select(
        "id", F.col(label_col).cast("bigint").alias("label"), scaled_floor(F.col("vector"), scale).alias("vector"))
    points = staged(points)
    rows, width = width_of(points)
    spark = points.sparkSession
    trees = max(2 * spark.sparkContext.defaultParallelism, rows // TREE_ROWS + 1)
    # Ranges of label and first coordinate; the hash deals out copies of one vector.
    dealt = points.repartitionByRange(trees, "label", F.col("vector")[0], F.xxhash64("id"))
    packed = staged(dealt.withColumn("block", F.spark_partition_id().cast("bigint")))
    last = packed.agg(F.max("block")).first()[0] or 0

    everything = F.array(F.lit(float("inf")))
    anchors = points.withColumnRenamed("id", id_col).where(is_anchor).withColumnRenamed(id_col, "id").withColumns(
        {"low": F.transform(everything, lambda x: -x), "high": everything})
    same = staged(best(_search(packed, anchors, last, width, True, positives), ["query"], positives))
    windows = same.groupBy(F.col("query").alias("id")).agg(
        F.sort_array(F.collect_list(F.struct("rank", F.col("id").alias("positive_id"), "score"))).alias("p"))
    ranged = anchors.select("id", "label", "vector").join(windows, "id").select(
        "id", "label", "vector", F.transform("p", lambda p: p["score"] * least_percent / 100).alias("low"),
        F.transform("p", lambda p: p["score"]).alias("high"))
    found = best(_search(packed, ranged, last, width, False, negatives), ["query", "slot"], negatives)
    of = same.select(F.col("query").alias("anchor_id"), F.col("id").alias("positive_id"),
                     F.col("rank").alias("place"), F.col("score").alias("positive_score"))
    return (found.join(of, (found["query"] == of["anchor_id"]) & (found["slot"] == of["place"]))
            .select("anchor_id", "positive_id", found["rank"], found["id"].alias("negative_id"),
                    F.col("positive_score").cast("bigint").alias("positive_score"),
                    found["score"].cast("bigint").alias("negative_score")))


def _search(packed: DataFrame, queries: DataFrame, last: int, width: int, same_label: bool, k: int) -> DataFrame:
    """(query, slot, id, score): each tree's ``k`` best rows for every score window of a query."""
    everywhere = queries.withColumn("block", F.explode(F.sequence(F.lit(0).cast("bigint"), F.lit(last))))
    return search_blocks(packed, everywhere, "query bigint, slot int, id bigint, score double",
                         lambda rows: _tree(rows, width, same_label, k), last + 1)


def tiles(keys: np.ndarray, leaf: int = LEAF_ROWS) -> list[np.ndarray]:
    """Sort-tile-recursive packing: row numbers of ``keys`` in leaves of up to ``leaf`` rows.  Each
    column in turn cuts its slab into equal parts, about the same number for all columns left."""
    def cut(rows: np.ndarray, column: int) -> list[np.ndarray]:
        leaves = ceil(len(rows) / leaf)
        if leaves <= 1:
            return [rows]
        left = keys.shape[1] - column
        slabs = ceil(leaves ** (1 / left) - 1e-9) if left > 1 else leaves
        rows = rows[np.argsort(keys[rows, column], kind="stable")]
        step = ceil(leaves / slabs) * leaf
        return [t for i in range(0, len(rows), step) for t in
                (cut(rows[i:i + step], column + 1) if left > 1 else [rows[i:i + step]])]
    return cut(np.arange(len(keys)), 0)


def _tree(rows: pa.Table, width: int, same_label: bool, k: int) -> Callable:
    """The R-tree of a block's rows, as a search function for batches of queries."""
    ids, labels = (rows[c].to_numpy() for c in ("id", "label"))
    points = matrix(rows["vector"].combine_chunks() if rows["vector"].num_chunks != 1 else rows["vector"].chunk(0), width)
    leaves = tiles(np.column_stack([labels, points]))
    order = np.concatenate(leaves)
    ids, labels, points = ids[order], labels[order], points[order]
    starts = np.cumsum([0, *map(len, leaves)])
    boxes = np.column_stack([labels, points])
    levels = [(np.minimum.reduceat(boxes, starts[:-1]), np.maximum.reduceat(boxes, starts[:-1]))]
    while len(levels[-1][0]) > FAN_OUT:
        low, high = levels[-1]
        groups = np.arange(0, len(low), FAN_OUT)
        levels.append((np.minimum.reduceat(low, groups), np.maximum.reduceat(high, groups)))

    def search(batch: pa.RecordBatch) -> list[np.ndarray]:
        queries = matrix(batch.column("vector"), width)
        up, down = np.maximum(queries, 0), np.minimum(queries, 0)
        # Per coordinate, the product lies between those with the ends of the box.
        most = [up @ high[:, 1:].T + down @ low[:, 1:].T for low, high in levels]
        least = [up @ low[:, 1:].T + down @ high[:, 1:].T for low, high in levels]
        out: list[tuple] = []
        for q, (anchor, label, low, high) in enumerate(zip(*(batch.column(c).to_pylist() for c in ("id", "label", "low", "high")))):
            low, high = np.array(low), np.array(high)
            # Scores that still count in each window: its lower end, later its k-th best score.
            bar = low.copy()
            top = [(np.empty(0), np.empty(0, np.int64))] * len(low)
            if same_label:
                open_ = [(lo[:, 0] <= label) & (label <= hi[:, 0]) for lo, hi in levels]
            else:
                open_ = [(lo[:, 0] != label) | (hi[:, 0] != label) for lo, hi in levels]
            queue = [(-most[-1][q, i], len(levels) - 1, i) for i in range(len(levels[-1][0])) if open_[-1][i]]
            heapq.heapify(queue)
            while queue:
                bound, level, node = heapq.heappop(queue)
                if not np.any((-bound >= bar) & (least[level][q, node] <= high)):
                    continue
                if level:
                    for child in range(node * FAN_OUT, min((node + 1) * FAN_OUT, len(levels[level - 1][0]))):
                        if open_[level - 1][child]:
                            heapq.heappush(queue, (-most[level - 1][q, child], level - 1, child))
                    continue
                span = slice(starts[node], starts[node + 1])
                score = points[span] @ queries[q]
                wanted = ((labels[span] == label) == same_label) & (ids[span] != anchor) & (score >= bar.min())
                score, near = score[wanted], ids[span][wanted]
                if not len(score):
                    continue
                for w in range(len(low)):
                    fits = (score >= bar[w]) & (score <= high[w])
                    if fits.any():
                        s, n = np.append(top[w][0], score[fits]), np.append(top[w][1], near[fits])
                        first = np.lexsort((n, -s))[:k]
                        top[w] = s[first], n[first]
                        if len(first) == k:
                            bar[w] = s[first[-1]]
            out += [(anchor, w + 1, n, s) for w, t in enumerate(top) for s, n in zip(*t)]
        return list(zip(*out)) or [()] * 4

    return search
