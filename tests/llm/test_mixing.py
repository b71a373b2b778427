"""Mixes against their targets, the entropy optimum and odd inputs."""

import math
import random

from pyspark.sql import functions as F

from playmart.llm import mixing


def corpus(spark, sizes):
    rows = [(i, " ".join(["w"] * n) if n is not None else None, s, "clash")
            for i, (s, n) in enumerate(sizes)]
    return spark.createDataFrame(rows, "doc_id long, text string, source string, target string")


def reshared(sizes, weights, share, limit):
    """Targets by repeating the rule until no source is above its limit."""
    budget, fixed = share * sum(sizes.values()), {}
    while True:
        free = {s: w for s, w in weights.items() if s not in fixed}
        left = budget - sum(fixed.values())
        target = {s: left * w / sum(free.values()) for s, w in free.items()}
        above = {s for s in target if target[s] > limit * sizes[s]}
        if not above:
            return fixed | target
        fixed |= {s: limit * sizes[s] for s in above}


def test_words_taken_meet_the_targets(spark):
    rng = random.Random(1)
    sizes = [(rng.choice(["a", "a", "a", "b", "c", "d", None]), int(rng.lognormvariate(4, 1)))
             for _ in range(900)] + [("a", None), ("b", 0), ("c", 3000)] + [("d", 40)] * 200
    docs = corpus(spark, sizes)
    weights = mixing.cycled_weights(docs)
    given = {r.source: r.weight for r in weights.collect()}
    assert given == {"a": 3, "b": 1, "c": 2, "d": 3, None: 1}
    rows = mixing.mix(docs, weights).collect()
    assert len(rows) == len(sizes)
    total = {s: sum(n or 0 for t, n in sizes if t == s) for s in given}
    want = reshared(total, given, 1.5, 2)
    for source in given:
        own = [r for r in rows if r.source == source]
        assert math.isclose(own[0].target, want[source], rel_tol=1e-9)
        assert own[0].source_size == total[source]
        taken = sum(r.copies * r.size for r in own)
        assert abs(taken - want[source]) <= 0.01 * want[source] + 5
        assert all(0 <= r.copies <= 2 for r in own)
    again = mixing.mix(docs.repartition(7), weights).collect()
    assert sorted((r.doc_id, r.copies) for r in again) == sorted((r.doc_id, r.copies) for r in rows)
    repeats = mixing.repeated(mixing.mix(docs, weights))
    assert repeats.count() == sum(r.copies for r in rows)


def test_equal_documents_are_cut_exactly(spark):
    docs = corpus(spark, [("a", 10)] * 1000 + [(None, 7)] * 300)
    weights = spark.createDataFrame([("a", 215.0 * 10), (None, 30.0 * 7)], "source string, weight double")
    rows = mixing.mix(docs, weights, share=(2150 + 210) / 12100).collect()
    assert sum(r.copies for r in rows if r.source == "a") == 215
    assert sum(r.copies for r in rows if r.source is None) == 30


def test_multiplier_solves_the_constraint(spark):
    cells = spark.createDataFrame([("a", s, 3) for s in (1, 5, 20, 100)],
                                  "source string, size long, n long")
    total, squares = 3 * 126, 3 * (1 + 25 + 400 + 10000)
    for target in (0.2 * total, 1.0 * total, 1.9 * total):
        goal = spark.createDataFrame([("a", total, float(squares), target)],
                                     "source string, source_size long, squares double, target double")
        row = mixing._multipliers(cells, goal, 2, 1e-9).first()
        rates = [min(2, math.exp(row.tilt * s / row.scale)) for s in (1, 5, 20, 100)]
        assert math.isclose(sum(3 * s * r for s, r in zip((1, 5, 20, 100), rates)), target, rel_tol=1e-8)


def test_empty_tables_and_missing_weights(spark):
    empty = corpus(spark, []).where(F.lit(False))
    assert mixing.mix(empty, mixing.cycled_weights(empty)).collect() == []
    docs = corpus(spark, [("a", 10), ("b", 10), ("b", None)])
    only_a = spark.createDataFrame([("a", 1.0), ("b", 0.0)], "source string, weight double")
    assert [(r.source, r.copies) for r in mixing.mix(docs, only_a, share=0.5).collect()] == [("a", 1)]
    blank = corpus(spark, [("a", None), ("a", 0)])
    assert [r.copies for r in mixing.mix(blank, mixing.cycled_weights(blank)).collect()] == [1, 1]
