"""Approximate neighbours against all inner products."""

from __future__ import annotations

import numpy as np

from chainring.llm import nearest_vectors as nearest
from chainring.llm import shards


def test_most_neighbours_are_found_with_exact_scores(spark, monkeypatch):
    monkeypatch.setattr(shards, "SHARD", 700)
    monkeypatch.setattr(shards, "MOST_QUERIES", 30)
    rng = np.random.default_rng(2)
    x = rng.normal(size=(2000, 12)) * rng.uniform(0.2, 3, size=(2000, 1))  # lengths differ
    x[500:560] = x[0]
    made = spark.createDataFrame([(i, v.tolist(), 1, 0.5) for i, v in enumerate(x)],
                                 "vec_id long, embedding array<double>, shard int, score double")
    rows = nearest.nearest_vectors(made, made.where("vec_id % 20 = 0")).orderBy("query_id", "rank").collect()
    hits = 0
    for q in range(0, 2000, 20):
        mine = [r for r in rows if r.query_id == q]
        scores = (x * x[q]).sum(axis=1)
        best = [i for i in np.lexsort((np.arange(2000), -scores)) if i != q][:20]
        assert [r["rank"] for r in mine] == list(range(1, 21)) and q not in {r.vec_id for r in mine}
        assert np.allclose([r.score for r in mine], scores[[r.vec_id for r in mine]], rtol=1e-13)
        assert [(-r.score, r.vec_id) for r in mine] == sorted((-r.score, r.vec_id) for r in mine)
        hits += len({r.vec_id for r in mine} & set(best))
    assert hits > 0.95 * 20 * 100
    # Equal vectors tie, so those with the smallest ids come first.
    equal = [0, *range(500, 520), *range(521, 560)]
    found = [r.vec_id for r in rows if r.query_id == 520 and r.vec_id in equal]
    assert found and found == equal[:len(found)]


def test_odd_vectors(spark):
    nan, inf = float("nan"), float("inf")
    rows = [(0, [1.0, 0.0]), (0, [1.0, 0.0]), (1, [2.0]), (2, None), (3, [0.0, 0.0]), (4, [nan, 1.0]), (5, [inf, 1.0]),
            (6, [None, 1.0]), (7, []), (8, [-1.0, 1.0]), (None, [3.0, 0.0]), (20, [0.0, 0.0])]
    made = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found = nearest.nearest_vectors(made, made.where("vec_id % 20 = 0")).orderBy("rank").collect()
    assert [tuple(r) for r in found] == [(0, 1, None, 3.0), (0, 2, 1, 2.0), (0, 3, 0, 1.0), (0, 4, 8, -1.0)]
    none = made.where("false")
    assert nearest.nearest_vectors(none, none).count() == nearest.nearest_vectors(made, none).count() == 0
    alone = made.where("vec_id = 8")
    assert nearest.nearest_vectors(alone, alone).count() == 0
