"""Nearest documents against all comparisons, and the blocks that angle bounds leave out."""

from __future__ import annotations

import numpy as np
import pytest

from topicloom.operators import neighbours

SCHEMA = "doc_id long, topic_distribution array<double>"


def nearest(ids: np.ndarray, vectors: np.ndarray, n: int) -> set[tuple[int, int, int]]:
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    cosines = np.round(np.clip(unit @ unit.T, 0, 1), 12)
    return {(int(ids[i]), rank + 1, int(ids[j])) for i in range(len(ids))
            for rank, j in enumerate(sorted((j for j in range(len(ids)) if j != i), key=lambda j: (-cosines[i, j], ids[j]))[:n])}


def table(spark, ids, vectors):
    return spark.createDataFrame([(int(i), [float(x) for x in v]) for i, v in zip(ids, vectors)], SCHEMA)


@pytest.fixture(scope="module")
def mixtures():
    """Made-up mixtures: most documents have one strong topic of eight, and a third are equal."""
    rng = np.random.default_rng(0)
    vectors = rng.dirichlet(np.full(8, 0.05), 600) + 1e-3
    vectors[::3] = vectors[0]
    return rng.permutation(np.arange(1000, 1600)), vectors


def test_equals_all_comparisons_with_large_groups_of_ties(spark, mixtures):
    ids, vectors = mixtures
    got = {(r.doc_id, r.rank, r.other_id) for r in neighbours.nearest_documents(table(spark, ids, vectors), 5, block=32).collect()}
    assert got == nearest(ids, vectors, 5)


def test_evenly_spread_mixtures(spark):
    rng = np.random.default_rng(1)
    ids, vectors = np.arange(200), rng.random((200, 4))
    got = {(r.doc_id, r.rank, r.other_id) for r in neighbours.nearest_documents(table(spark, ids, vectors), 3, block=16).collect()}
    assert got == nearest(ids, vectors, 3)


def test_far_groups_are_never_compared(spark, mixtures):
    placed, pivots, groups = neighbours.grouped(table(spark, *mixtures), 32, "doc_id", "topic_distribution")
    first = placed.groupBy("block").applyInPandas(
        lambda rows: rows.assign(reach=0.1), "doc_id long, u array<double>, block int, reach double")
    blocks = int(groups["blocks"].sum())
    met = neighbours.visits(first, pivots, groups).select("home", "block").distinct().count()
    assert 0 < met < blocks * (blocks - 1) / 2


def test_few_or_no_documents(spark):
    assert neighbours.nearest_documents(spark.createDataFrame([], SCHEMA)).count() == 0
    assert neighbours.nearest_documents(table(spark, [7], [[0.5, 0.5]])).count() == 0
    rows = neighbours.nearest_documents(table(spark, [7, 3], [[0.5, 0.5], [1.0, 0.0]])).collect()
    assert {(r.doc_id, r.rank, r.other_id) for r in rows} == {(7, 1, 3), (3, 1, 7)}
