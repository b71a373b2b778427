"""Top-k search against brute force on clustered, tied, repeated and broken vectors."""

import math
import random

import numpy as np

from playmart.llm import topk


def brute(rows, queries, k):
    good = {i: [math.floor(64 * x) for x in v] for i, v in rows
            if i is not None and v and all(x is not None and math.isfinite(x) for x in v)}
    out = []
    for q in queries:
        if q in good:
            scored = sorted((-sum(a * b for a, b in zip(good[q], v)), i) for i, v in good.items()
                            if i != q and len(v) == len(good[q]))
            out += [(q, n + 1, i, -s) for n, (s, i) in enumerate(scored[:k])]
    return sorted(out)


def test_search_matches_brute_force(spark):
    rng = random.Random(2)
    centres = [[rng.gauss(0, 1) for _ in range(8)] for _ in range(5)]
    rows = [(i, [c + rng.gauss(0, 0.2) for c in rng.choice(centres)]) for i in range(700)]
    rows += [(i, [0.5] * 8) for i in range(700, 800)]
    rows += [(800, None), (801, []), (802, [math.nan] * 8), (803, [math.inf] * 8),
             (804, [None] * 8), (805, [0.1] * 3), (806, [0.2] * 3), (None, [9.0] * 8), rows[0],
             (807, [0.0] * 8)]
    df = spark.createDataFrame([(i, v, 1) for i, v in rows], "vec_id long, embedding array<float>, vector int")
    rows = [(r.vec_id, r.embedding) for r in df.collect()]
    vectors = topk.whole_vectors(df)
    queries = vectors.where("id % 20 = 0 or id > 800")
    got = topk.nearest(queries, vectors, k=10, shard=150)
    asked = [i for i, _ in dict(rows).items() if i is not None and (i % 20 == 0 or i > 800)]
    assert sorted(map(tuple, got.collect())) == brute(rows, asked, 10)


def test_tree_skips_pages_and_stays_exact(monkeypatch):
    monkeypatch.setattr(topk, "PAGE", 16)
    monkeypatch.setattr(topk, "FANOUT", 4)
    rng = np.random.default_rng(4)
    points = np.unique(rng.integers(-60, 60, (40, 1, 6)) + rng.integers(-3, 4, (40, 30, 6)), axis=0)
    points = np.unique(points.reshape(-1, 6), axis=0)
    tree = topk.MTree(points, np.arange(len(points)))
    queries = rng.integers(-60, 60, (50, 6))
    for query, best, scores in zip(queries, *tree.search(queries.astype(float), 5)):
        products = points @ query
        order = np.lexsort((np.arange(len(points)), -products))[:5]
        assert best.tolist() == order.tolist() and scores.tolist() == products[order].tolist()
    few = topk.MTree(points[:3], np.array([9, 2, 5]))
    best, scores = few.search(np.zeros((1, 6)), 5)
    assert best.tolist() == [[1, 2, 0, -1, -1]]


def test_empty_tables(spark):
    empty = topk.whole_vectors(spark.createDataFrame([], "vec_id long, embedding array<float>"))
    one = topk.whole_vectors(spark.createDataFrame([(1, [0.5])], "vec_id long, embedding array<float>"))
    assert topk.nearest(empty, empty).collect() == []
    assert topk.nearest(empty, one).collect() == []
    assert topk.nearest(one, one).collect() == []
