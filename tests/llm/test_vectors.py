"""Vector search and whitening against numpy on small tables, odd rows included."""

from __future__ import annotations

import numpy as np
import pytest

from pubrank.llm.vector_search import top_products
from pubrank.llm.whitening import bidiagonalize, principal_directions, qd_eigenvalues, whitened_vectors

SCHEMA = "vec_id long, embedding array<double>, block long, score int, dim int"
ODD = [None, [], [1.0, None, 2.0, 0.5], [float("nan")] * 4, [float("inf"), 0.0, 0.0, 0.0], [1e300] * 4]


def table(spark, vectors, odd=ODD):
    rows = [(i, None if v is None else [None if x is None else float(x) for x in v], 1, 2, 3) for i, v in enumerate([*vectors, *odd])]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


def nearest(vectors: np.ndarray, ids, queries, k: int) -> set[tuple]:
    cells = np.floor(256 * vectors).astype(np.int64)
    out = set()
    for q in queries:
        scores = cells @ cells[ids.index(q)]
        best = [j for j in np.lexsort((ids, -scores)) if ids[j] != q][:k]
        out |= {(q, n + 1, ids[j], int(scores[j])) for n, j in enumerate(best)}
    return out


@pytest.mark.parametrize("kind", ["spread", "ties", "negative", "large"])
@pytest.mark.parametrize("slices", [1, 2, 3])
def test_search_matches_all_products(spark, kind, slices):
    random = np.random.default_rng(3)
    vectors = {"spread": random.normal(size=(300, 4)), "ties": random.integers(0, 2, (300, 4)).astype(float),
               "negative": np.array([1.0, 2, 3, 4]) * np.where(np.arange(300) % 10, -1, 1)[:, None],
               "large": random.normal(size=(300, 4)) * 1e5}[kind]
    rows = table(spark, vectors)
    got = {tuple(r) for r in top_products(rows, rows.where("vec_id % 10 = 0"), k=3, slices=slices).collect()}
    assert got == nearest(vectors, list(range(300)), range(0, 300, 10), 3)


def test_search_with_few_vectors(spark):
    rows = table(spark, [[1, 0], [0, 1], [1, 1], [2, 0, 0]])
    got = sorted(tuple(r) for r in top_products(rows, rows.where("vec_id in (0, 3)"), k=5).collect())
    assert got == [(0, 1, 2, 65536), (0, 2, 1, 0)]
    assert top_products(rows.limit(0), rows.limit(0)).collect() == []
    assert top_products(rows, rows.where("vec_id = -1")).collect() == []


@pytest.mark.parametrize("size", [1, 2, 3, 8, 60])
@pytest.mark.parametrize("kind", ["any", "graded", "repeated", "zero", "equal", "close"])
def test_decomposition(size, kind):
    random = np.random.default_rng(size)
    rows = random.normal(size=(3 * size, size))
    if kind == "graded":
        rows = rows * 10.0 ** -np.linspace(0, 9, size)
    elif kind == "repeated":
        rows[:, size // 2:] = rows[:, :size - size // 2]
    elif kind == "zero":
        rows *= 0
    elif kind in ("equal", "close"):
        rows = np.linalg.qr(rows)[0] * (3 + (kind == "close") * 1e-7 * np.arange(size))
    triangle, real = np.linalg.qr(rows, "r"), np.linalg.svd(rows, compute_uv=False)
    found = np.sqrt(qd_eigenvalues(*bidiagonalize(triangle)[:2]))
    assert np.abs(found - real).max() <= 1e-13 * real[0]
    if kind == "graded":
        assert (np.abs(found - real) <= 1e-12 * real).all()
    squares, directions = principal_directions(triangle, 8)
    assert np.abs(directions.T @ directions - np.eye(directions.shape[1])).max() < 1e-11
    assert np.abs(rows.T @ rows @ directions - directions * squares[:8]).max() <= 1e-12 * max(squares[0], 1e-300)


def test_whitening_matches_covariance(spark):
    random = np.random.default_rng(5)
    vectors = random.normal(size=(400, 4)) * [3, 2, 1, 0.5]
    vectors[7] = vectors[8]
    got = whitened_vectors(table(spark, vectors)).collect()
    x = np.floor(1024 * vectors).astype(np.int64) + 100_000
    rest = 400 * x - x.sum(0)
    values, directions = np.linalg.eigh(np.cov((rest / 400).T, bias=True))
    want = (rest / 400) @ directions[:, ::-1] / np.sqrt(values[::-1])
    assert len(got) == 400 * 4
    white = np.zeros((400, 4))
    for r in got:
        white[r.vec_id, r.component - 1] = r.whitened
        assert r.n == 400 and r.deviation == (rest[r.vec_id]**2).sum() and r.identity_error < 1e-10
        assert r.explained == pytest.approx(values[4 - r.component] / values.sum())
    assert np.abs(white * np.sign((white * want).sum(0)) - want).max() < 1e-9


def test_whitening_of_odd_tables(spark):
    same = whitened_vectors(table(spark, [[1, 2], [1, 2], [1, 2]], odd=[None])).collect()
    assert len(same) == 6 and all(r.whitened is None and r.deviation == 0 and r.explained == 0 for r in same)
    line = whitened_vectors(table(spark, [[0, 0, 0], [1, 1, 1], [5, 4]], odd=[[]])).collect()
    assert sorted((r.vec_id, r.component, r.n, r.whitened is None) for r in line) == [
        (0, 1, 2, False), (0, 2, 2, True), (0, 3, 2, True), (1, 1, 2, False), (1, 2, 2, True), (1, 3, 2, True), (2, 1, 1, True), (2, 2, 1, True)]
    assert {abs(round(r.whitened, 9)) for r in line if r.whitened is not None} == {1.0}
    assert whitened_vectors(table(spark, [], odd=ODD[:5])).collect() == []
