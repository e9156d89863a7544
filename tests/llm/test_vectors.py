import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from quire.llm import hard_negatives, neighbours

SCHEMA = "vec_id bigint, embedding array<float>, label int, id string, block string, vector string"


def rows_of(count, width=8, seed=3):
    """Vectors made up for the test: a third are copies of one vector, some have small integer
    components (ties), and odd rows hold nulls, non-finite components or nothing."""
    r = random.Random(seed)
    hot = [r.gauss(0, .3) for _ in range(width)]
    rows = []
    for i in range(count):
        v = hot if i % 3 == 0 else [r.choice([-1., 0., .5]) for _ in range(width)] if i % 3 == 1 else [r.gauss(0, .3) for _ in range(width)]
        rows.append((i, [float(np.float32(x)) for x in v], r.randrange(3), "x", "y", "z"))
    odd = [(count, None, 1), (count + 1, [], 1), (count + 2, [None] * width, 1), (count + 3, [float("nan")] * width, 1),
           (count + 4, [float("inf")] + [0.] * (width - 1), 1), (count + 5, [0.] * width, None), (None, [1.] * width, 1)]
    return rows + [(*o, None, None, None) for o in odd]


def takes_part(row):
    return row[0] is not None and row[1] and all(x is not None and np.isfinite(x) for x in row[1])


def test_hard_negatives_match_a_full_scan(spark):
    rows = rows_of(400)
    found = hard_negatives.mine(spark.createDataFrame(rows, SCHEMA), F.col("vec_id") % 20 == 0, positives=3, negatives=4)
    used = [r for r in rows if takes_part(r) and r[2] is not None]
    points = {r[0]: ([int(np.floor(256 * x)) for x in r[1]], r[2]) for r in used}
    expected = []
    for a in (i for i in points if i % 20 == 0):
        score = {i: sum(x * y for x, y in zip(points[a][0], p[0])) for i, p in points.items() if i != a}
        ranked = sorted(score, key=lambda i: (-score[i], i))
        for p in [i for i in ranked if points[i][1] == points[a][1]][:3]:
            near = [i for i in ranked if points[i][1] != points[a][1] and 80 * score[p] <= 100 * score[i] <= 100 * score[p]]
            expected += [(a, p, k + 1, n, score[p], score[n]) for k, n in enumerate(near[:4])]
    assert sorted(map(tuple, found.collect())) == sorted(expected) and expected


def test_tiles_hold_every_row_once_and_are_small():
    keys = np.random.default_rng(1).integers(0, 5, (1000, 6))
    leaves = hard_negatives.tiles(keys, 32)
    assert sorted(np.concatenate(leaves)) == list(range(1000)) and max(map(len, leaves)) <= 32
    assert len(hard_negatives.tiles(keys[:, :1], 32)) == 32


@pytest.mark.parametrize("count, k", [(600, 10), (12, 20)])
def test_neighbours_are_found_with_exact_scores(spark, count, k):
    rows = rows_of(count)
    found = neighbours.nearest(spark.createDataFrame(rows, SCHEMA), F.col("vec_id") % 10 == 0, k).collect()
    points = {r[0]: np.array(r[1]) for r in rows if takes_part(r) and any(r[1])}
    by_query = {}
    for q, rank, i, score in found:
        by_query.setdefault(q, []).append((rank, i, score))
    assert sorted(by_query) == [i for i in points if i % 10 == 0]
    hits = []
    for q, near in by_query.items():
        score = {i: sum((p * points[q]).tolist()) for i, p in points.items() if i != q}
        near.sort()
        best = sorted(score.values(), reverse=True)[:k]
        assert [n[0] for n in near] == list(range(1, len(best) + 1))
        assert near == sorted(near, key=lambda n: (-n[2], n[1]))
        assert all(abs(s - score[i]) < 1e-12 for _, i, s in near)
        hits += [s >= best[-1] - 1e-12 for _, _, s in near]
    assert np.mean(hits) >= (1 if count < 20 else .95)


def test_searches_of_empty_tables_are_empty(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert hard_negatives.mine(none, F.col("vec_id") % 2 == 0).count() == 0
    assert neighbours.nearest(none, F.col("vec_id") % 2 == 0).count() == 0


def test_every_centroid_can_be_reached():
    centroids = np.concatenate([np.random.default_rng(1).normal(c, .01, (40, 3)) for c in (0, 5, 50)])
    entries, graph = neighbours.centroid_graph(centroids, links=4)
    seen, queue = set(entries.tolist()), entries.tolist()
    while queue:
        new = set(graph[queue.pop()].tolist()) - seen
        seen |= new
        queue += new
    assert len(graph) == len(seen) == 120
