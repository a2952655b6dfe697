"""Learned partitions: balance, and recall against brute force. All vectors are made up."""

from __future__ import annotations

import numpy as np
import pytest

from marketlens.llm import partition_search
from marketlens.llm.partition_search import (balanced_parts, fit_router, nearest_neighbours,
                                             neighbour_graph)

COLUMNS = "vec_id long, embedding array<double>, part int, dim string, score double"


def clustered(count: int, dim: int = 16) -> np.ndarray:
    draw = np.random.default_rng(5)
    centres = draw.standard_normal((12, dim))
    return centres[draw.integers(12, size=count)] + 0.2 * draw.standard_normal((count, dim))


def brute_force(rows, k):
    """All nearest neighbours, over the rows that take part."""
    good = {}
    for i, vector in rows:
        if i is not None and vector and None not in vector and np.isfinite(vector).all() and any(vector):
            good.setdefault(i, []).append(np.array(vector))
    found = {}
    for q, own in good.items():
        if q % 100:
            continue
        away = {}
        for i, others in good.items():
            pairs = [float(np.sqrt(((a - b) ** 2).sum())) for a in own for b in others if len(a) == len(b)]
            if i != q and pairs:
                away[i] = min(pairs)
        found[q] = sorted((d, i) for i, d in away.items())[:k]
    return found


def test_parts_are_balanced_and_close_to_the_graph():
    graph = neighbour_graph(clustered(1_000), 10)
    part = balanced_parts(graph, 8)
    assert np.bincount(part).tolist() == [125] * 8
    assert (part[graph] == part[:, None]).mean() > 0.6  # 0.125 by chance


def test_clustered_vectors_need_few_parts():
    points = clustered(4_000)
    routes = fit_router(points).routes(points)
    assert routes.shape[1] == 8 and routes.mean() < 0.5


@pytest.mark.parametrize("part_rows", [64, 100_000])
def test_recall(spark, monkeypatch, part_rows):
    monkeypatch.setattr(partition_search, "PART_ROWS", part_rows)
    monkeypatch.setattr(partition_search, "BLOCK_ROWS", 150)
    rows = [(i, v.tolist()) for i, v in enumerate(clustered(1_500))]
    # One vector repeats under many ids, more than fit a block; odd rows follow.
    rows += [(i, rows[100][1]) for i in range(5_000, 5_400)]
    rows += [(None, rows[0][1]), (6_000, None), (6_100, [0.0] * 16), (6_200, [float("nan")] * 16),
             (6_300, [None] * 16), (6_400, []), (6_500, [1.0, 2.0]), (6_501, [1.0, 2.5]),
             (6_600, [1.0] * 3), rows[200], rows[200]]
    df = spark.createDataFrame([(i, v, 1, "x", 0.5) for i, v in rows], COLUMNS).repartition(4)
    found = {}
    for r in nearest_neighbours(df).orderBy("query_id", "rank").collect():
        found.setdefault(r.query_id, []).append((r.score, r.vec_id))
        assert r.rank == len(found[r.query_id])
    expected = {q: near for q, near in brute_force(rows, 10).items() if near}
    if part_rows == 100_000:  # a single part makes the search exact
        assert {q: [i for _, i in near] for q, near in found.items()} == {
            q: [i for _, i in near] for q, near in expected.items()}
    assert found[6_500] == [(0.5, 6_501)] and 6_600 not in found
    hits = sum(len(set(found[q]) & set(near)) for q, near in expected.items())
    assert hits >= 0.9 * sum(map(len, expected.values()))


def test_no_vectors(spark):
    assert nearest_neighbours(spark.createDataFrame([], COLUMNS)).collect() == []
