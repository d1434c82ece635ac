"""Whitening and exact search against plain computations over all rows."""

from __future__ import annotations

from collections import defaultdict
from fractions import Fraction

import numpy as np
import pytest

from scriptorium.llm import queries, top_scores, whitening
from scriptorium.llm.common import read

KIND = "vec_id long, embedding array<double>, label string, n string"


def table(spark, rows):
    return spark.createDataFrame([(i, v, "clash", "clash") for i, v in rows], KIND)


BROKEN = [(900, None), (901, []), (902, [1.0, None, 0.5]), (903, [float("nan"), 0.0, 1.0]), (904, [float("inf"), 0.0, 1.0]), (905, [0.5, 0.5])]


@pytest.mark.parametrize("gap", [1e-2, 1e-7, 1e-11, 1e-15, 0])
def test_eigenvectors_of_clustered_eigenvalues(gap):
    rng = np.random.default_rng(3)
    turn = np.linalg.qr(rng.normal(size=(24, 24)))[0]
    values = np.sort(np.r_[5 + gap * np.arange(5), 3 + gap * np.arange(3), rng.uniform(0, 2, 16)])[::-1]
    a = (turn * values) @ turn.T
    a = (a + a.T) / 2
    found, x = whitening.eigenvectors(a)
    assert np.allclose(found.astype(float), values, atol=1e-14)
    assert abs(x.T @ x - np.eye(24)).max() < 1e-15
    assert abs(a.astype(np.longdouble) @ x - x * found).max() < 3e-15


def whitened_plainly(vectors):
    x = np.floor(np.array(vectors) * 1024).astype(np.int64) + 100_000
    apart = x - x.mean(0)
    values, turn = np.linalg.eigh(apart.T @ apart / len(x))
    return x, apart @ turn[:, ::-1] / np.sqrt(values[::-1]), values[::-1] / values.sum()


def test_whitening_of_a_table(spark, odd):
    rows = [r for r in read(spark, odd, "embeddings").collect() if r.embedding and None not in r.embedding]
    x, want, explained = whitened_plainly([r.embedding for r in rows])
    found = defaultdict(dict)
    for r in queries.whitened_embeddings(spark, odd).collect():
        found[r.vec_id][r.component] = r
    assert set(found) == {r.vec_id for r in rows} and all(set(c) == set(range(1, 9)) for c in found.values())
    total = x.sum(0)
    for k in range(8):
        got = np.array([found[r.vec_id][k + 1].whitened for r in rows])
        assert min(abs(got - want[:, k]).max(), abs(got + want[:, k]).max()) < 1e-9
    for r, row in zip(rows, x):
        first = found[r.vec_id][1]
        assert first.n == len(rows) and first.deviation == sum(int(v) ** 2 for v in len(rows) * row - total)
        assert abs(first.explained - explained[0]) < 1e-12 and first.identity_error < 1e-9


def test_whitening_of_odd_vectors(spark):
    rows = [(None, [1.0, 2.0, 3.0]), (1, [4.0, 1.0, 3.0]), (1, [4.0, 1.0, 3.0]), (2, [90_000.0, 5.5, 3.0]), *BROKEN]
    vectors = table(spark, rows)
    model = whitening.fit(vectors)
    found = whitening.whiten(vectors, model).collect()
    assert [r.vec_id for r in found] == [None, 1, 1, 2] and model.n == 4
    x = [[int(v * 1024) for v in r[1]] for r in rows[:4]]
    mean = [Fraction(sum(c), 4) for c in zip(*x)]
    assert [int(r.deviation) for r in found] == [16 * sum((v - m) ** 2 for v, m in zip(row, mean)) for row in x]
    assert all(r.whitened[2] is None and r.whitened[0] is not None for r in found)  # the third direction has no variance
    assert whitening.identity_error(vectors, model) < 1e-6
    for few in (table(spark, rows[1:3]), vectors.limit(0), table(spark, BROKEN[:3])):
        model = whitening.fit(few)
        assert whitening.identity_error(few, model) is None
        assert all(v is None for r in whitening.whiten(few, model).collect() for v in r.whitened)


def best_plainly(rows, asked, k=5):
    usable = {i: np.floor(np.array(v) * 256).astype(int) for i, v in rows
              if i is not None and v and None not in v and np.isfinite(v).all() and len(v) == 3}
    out = set()
    for q in asked:
        scores = sorted((-int(usable[q] @ v), i) for i, v in usable.items() if i != q) if q in usable else []
        out |= {(q, rank, i, -s) for rank, (s, i) in enumerate(scores[:k], 1)}
    return out


@pytest.mark.parametrize("scale, block", [(1, 8192), (1, 7), (5_000, 8192), (900_000, 8192)])
def test_search_finds_the_best_scores(spark, scale, block, monkeypatch):
    monkeypatch.setattr(top_scores, "QUERIES", block)
    monkeypatch.setattr(top_scores, "CELLS", 500)
    rng = np.random.default_rng(1)
    rows = [(i, (rng.normal(size=3).clip(-1, 1) * scale).tolist()) for i in range(400)]
    rows += [(400 + i, rows[0][1]) for i in range(60)] + [(None, [1.0, 1.0, 1.0]), *BROKEN]  # many ties
    vectors = table(spark, rows).repartition(5)
    asked = [i for i, _ in rows if i is not None and i % 20 == 0]
    found = top_scores.search(vectors, vectors.where("vec_id % 20 = 0"))
    assert {tuple(r) for r in found.collect()} == best_plainly(rows, asked)


def test_search_in_small_tables(spark):
    rows = [(0, [1.0, 0.0, 0.0]), (20, [-1.0, 0.0, 0.0]), (3, [0.0, -1.0, 0.0])]
    vectors = table(spark, rows)
    assert {tuple(r) for r in top_scores.search(vectors, vectors.where("vec_id <> 3")).collect()} == best_plainly(rows, [0, 20])
    for few in (vectors.limit(1), vectors.limit(0), table(spark, BROKEN[:2])):
        assert top_scores.search(few, few).count() == 0
    twice = table(spark, [*rows, rows[0]])
    found = top_scores.search(twice, twice.where("vec_id = 0")).collect()
    assert sorted((r.rank, r.vec_id) for r in found) == [(1, 3), (1, 3), (2, 20), (2, 20)]
