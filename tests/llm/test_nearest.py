"""Approximate nearest neighbours against a full comparison."""

from __future__ import annotations

import numpy as np
import pytest

from basketry.llm.nearest import PartitionedSearch, nearest_neighbours


def _exact(x: np.ndarray, ids: list[int], query: int, k: int) -> list[int]:
    near = [(-float((x[ids.index(query)] * v).sum()), i) for i, v in zip(ids, x) if i != query]
    return [i for _, i in sorted(near)[:k]]


@pytest.mark.parametrize("lengths", ["as drawn", "one, times 20", "from 0.2 to 5"])
def test_recall_against_full_search(spark, lengths):
    rng = np.random.default_rng(1)
    x = rng.normal(size=(3000, 16))
    if lengths != "as drawn":
        wanted = 20.0 if lengths == "one, times 20" else np.exp(rng.uniform(np.log(0.2), np.log(5), (3000, 1)))
        x = x / np.linalg.norm(x, axis=1, keepdims=True) * wanted
    ids = list(range(3000))
    vectors = spark.createDataFrame([(i, v.tolist(), 0) for i, v in zip(ids, x)], "vec_id long, embedding array<double>, rank int")
    rows = nearest_neighbours(vectors, k=10, every=50, plan=PartitionedSearch(sample=1500, parts=8, block=300)).collect()
    found: dict[int, list] = {}
    for r in sorted(rows, key=lambda r: (r.query_id, r.rank)):
        found.setdefault(r.query_id, []).append(r.vec_id)
    assert len(found) == 60 and all(len(v) == 10 for v in found.values())
    assert np.mean([len(set(v) & set(_exact(x, ids, q, 10))) / 10 for q, v in found.items()]) >= 0.9
    r = rows[0]
    assert abs(r.score - float(x[r.query_id] @ x[r.vec_id])) < 1e-12 * max(1, abs(r.score))


def test_odd_vectors_take_no_part_and_ties_go_to_small_ids(spark):
    one, other = [1.0, 0.5], [0.5, 1.0]
    rows = [(0, one), (1, other), (2, one), (3, one), (3, one), (4, None), (5, [0.0, 0.0]), (6, [1.0, None]), (7, [float("nan"), 1.0])]
    rows += [(8, [float("inf"), 1.0]), (9, [1.0]), (None, one), (10, [])]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    got = [tuple(r) for r in nearest_neighbours(vectors, k=20, every=20).orderBy("rank").collect()]
    assert got == [(0, 1, 2, 1.25), (0, 2, 3, 1.25), (0, 3, 1, 1.0)]
    assert nearest_neighbours(vectors.limit(0)).count() == 0
