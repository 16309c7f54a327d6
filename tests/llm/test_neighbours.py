"""Neighbour search against brute force."""

from __future__ import annotations

import numpy as np

from mixwright.llm import neighbours

SCHEMA = "vec_id long, embedding array<double>"


def brute(rows, k):
    good = {i: np.array(v) for i, v in rows if v and all(x is not None and np.isfinite(x) for x in v) and any(v)}
    near = lambda q: sorted((-float(good[q] @ v), i) for i, v in good.items() if i != q)[:k]
    return {q: [i for _, i in near(q)] for q in good if q % 20 == 0}


def found(spark, rows, **options):
    vectors = spark.createDataFrame(rows, SCHEMA)
    got: dict[int, dict[int, int]] = {}
    for r in neighbours.nearest(vectors, vectors.filter("vec_id % 20 = 0"), **options).collect():
        got.setdefault(r["query_id"], {})[r["rank"]] = r["vec_id"]
    return {q: [ids[n] for n in sorted(ids)] for q, ids in got.items()}


def test_small_tables_are_exact_with_odd_vectors_and_ties(spark):
    rng = np.random.default_rng(0)
    rows = [(i, rng.integers(-3, 4, 4).astype(float).tolist()) for i in range(200)]
    rows += [(i, [1.0, 2.0, 0.0, 1.0]) for i in range(200, 260)]  # one vector many times
    rows += [(300, None), (320, [0.0] * 4), (340, [1.0, None, 0.0, 0.0]), (360, [float("nan"), 1.0, 1.0, 1.0]), (380, [float("inf"), 0.0, 0.0, 0.0])]
    assert found(spark, rows, k=5) == brute(rows, 5)
    assert found(spark, rows[:3], k=5) == brute(rows[:3], 5)
    assert found(spark, [], k=5) == {}


def test_forest_finds_nine_in_ten(spark):
    rng = np.random.default_rng(1)
    rows = [(i, v.tolist()) for i, v in enumerate(rng.standard_normal((2500, 32)))]
    got, true = found(spark, rows, k=10), brute(rows, 10)
    assert np.mean([len(set(got[q]) & set(true[q])) / 10 for q in true]) >= 0.9
