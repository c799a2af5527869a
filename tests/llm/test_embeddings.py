"""Linked embeddings against comparing all pairs."""

from __future__ import annotations

import numpy as np

from cohortflow.llm.embeddings import cell_links, fit_index, linked_vectors, unit_rows

SCHEMA = "vec_id long, embedding array<float>, label int, node string, n_links string, cells string"


def table(spark, vectors, ids=None):
    ids = range(len(vectors)) if ids is None else ids
    return spark.createDataFrame([(n, None if v is None else [None if x is None else float(x) for x in v], 0, "x", "x", "x") for n, v in zip(ids, vectors)], SCHEMA)


def brute(vectors: np.ndarray, limit: float = 0.95) -> tuple[list[int], list[int]]:
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    near = unit @ unit.T >= limit
    group = list(range(len(vectors)))
    for _ in vectors:
        group = [min(group[b] for b in np.flatnonzero(near[a])) for a in range(len(vectors))]
    return (near.sum(axis=1) - 1).tolist(), group


def near_copies(rng, base: np.ndarray, noise: float) -> np.ndarray:
    return base + rng.normal(size=base.shape) * noise * np.linalg.norm(base, axis=1, keepdims=True) / base.shape[1] ** 0.5


def test_links_equal_comparing_all_pairs(spark):
    rng = np.random.default_rng(1)
    base = rng.normal(size=(300, 16)).astype(np.float32)
    vectors = np.concatenate([base, base[:40] * 3, near_copies(rng, base[:80], 0.15), np.repeat(base[:1], 30, 0), near_copies(rng, np.repeat(base[5:6], 60, 0), 0.2)]).astype(np.float32)
    links, groups = brute(vectors.astype(float))
    # a grid of many small cells
    found = linked_vectors(table(spark, vectors), cell_rows=12).sort("vec_id").collect()
    assert [r.component_id for r in found] == groups
    assert [r.n_links for r in found] == links
    assert [r.kept for r in found] == [n == g for n, g in enumerate(groups)]


def test_odd_vectors_link_with_nothing(spark):
    nan, inf = float("nan"), float("inf")
    vectors = [None, [], [0, 0, 0], [1, None, 0], [nan, 1, 0], [inf, 1, 0], [1, 0], [1, 0, 0], [2, 0, 0], [1e-30, 0, 0], [-0.0, 1, 0], [0.0, 1, 0]]
    found = linked_vectors(table(spark, vectors + vectors[-1:], [*range(12), 11])).sort("vec_id").collect()
    assert [(r.vec_id, r.n_links, r.component_id) for r in found] == [(n, 0, n) for n in range(7)] + [(7, 2, 7), (8, 2, 7), (9, 2, 7), (10, 2, 10), (11, 2, 10), (11, 2, 10)]
    assert [r.kept for r in found] == [r.vec_id == r.component_id for r in found]
    lone = linked_vectors(table(spark, [[1, 0], [1, 0]], [None, 3])).collect()
    assert {(r.vec_id, r.n_links, r.component_id, r.kept) for r in lone} == {(None, 0, None, True), (3, 0, 3, True)}
    assert linked_vectors(table(spark, vectors).limit(0)).count() == 0
    assert linked_vectors(table(spark, vectors[:3])).count() == 3


def test_pairs_of_tiles_count_each_link_once():
    import pandas as pd

    rng = np.random.default_rng(2)
    base = rng.normal(size=(40, 8))
    vectors = np.concatenate([base, near_copies(rng, base, 0.1)])
    rows = pd.DataFrame({"node": range(80), "copies": 1, "cells": [np.array([3])] * 80, "vector": list(vectors)})
    left, right = rows[::2], rows[1::2]
    links = np.zeros(80, int)
    for a, b in ((left, None), (right, None), (left, right)):
        counts = cell_links(a, b, 3, 0.95)[0]
        links[np.concatenate([t["node"] for t in (a, b) if t is not None])] += counts
    assert links.tolist() == brute(vectors)[0]
    # pairs that also share a smaller cell are left to it
    rows["cells"] = [np.array([2, 3])] * 80
    assert not cell_links(rows, None, 3, 0.95)[0].any()


def test_visits_reach_the_target_recall():
    rng = np.random.default_rng(3)
    sample = unit_rows(rng.normal(size=(4000, 32)))
    index = fit_index(sample, 100_000, recall=0.95)
    assert len(index.first) > 5 and 1 < index.visits < 40
    mine, copies = index.nearest_cells(sample), index.nearest_cells(unit_rows(near_copies(rng, sample, 0.32)))
    assert np.mean([bool(set(a) & set(b)) for a, b in zip(mine.tolist(), copies.tolist())]) > 0.94
    # the traversal visits the nearest of all cells, in order
    half = 16
    cells = np.concatenate([np.repeat(index.first, len(index.second), 0), np.tile(index.second, (len(index.first), 1))], axis=1)
    away = ((sample[:50, None, :] - cells) ** 2).sum(axis=2)
    assert half == index.first.shape[1] and (np.sort(away, axis=1)[:, : index.visits].round(9) == np.take_along_axis(away, mine[:50], 1).round(9)).all()
