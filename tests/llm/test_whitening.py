"""Whitening against eigenvectors of the plain covariance matrix."""

import os

import numpy as np
import pytest

from hedonic.llm import whitening


def random_factors():
    rng = np.random.default_rng(3)
    yield rng.standard_normal((40, 40))
    yield np.diag(10.0 ** -np.arange(12.0))
    yield np.eye(9)
    yield np.kron(np.eye(3), np.ones((3, 3)))  # equal values and values of zero
    low = rng.standard_normal((30, 4)) @ rng.standard_normal((4, 30))
    yield low
    yield np.zeros((5, 5))
    yield np.array([[3.0]])
    rotation = np.linalg.qr(rng.standard_normal((20, 20)))[0]
    yield np.diag(np.repeat([5.0, 4.999999, 1, 0.5], 5)) @ rotation


@pytest.mark.parametrize("factor", random_factors())
def test_directions_equal_eigenvectors(factor):
    expected = np.linalg.svd(factor, compute_uv=False)
    diagonal, above, v = whitening.bidiagonalize(factor)
    assert np.allclose(v.T @ v, np.eye(len(v)), atol=1e-13)
    values = whitening.squared_singular_values(diagonal, above)
    assert np.allclose(np.sqrt(values), expected, rtol=1e-12, atol=1e-13 * expected[0] + 1e-300)
    kept, vectors, total = whitening.principal_directions(factor, 8)
    assert np.isclose(total, (factor**2).sum())
    assert len(kept) == min(8, np.linalg.matrix_rank(factor))
    assert np.allclose(vectors.T @ vectors, np.eye(len(kept)), atol=1e-10)
    if len(kept):
        assert np.abs(factor.T @ (factor @ vectors) - vectors * kept).max() <= 1e-11 * kept[0]


def test_small_values_keep_their_digits():
    diagonal, above = np.array([1.0, 1e-4, 1e-8]), np.array([1e-4, 1e-8])
    values = whitening.squared_singular_values(diagonal, above)
    assert np.isclose(np.sqrt(values).prod(), diagonal.prod(), rtol=1e-13)


def test_embeddings_are_whitened(spark, data_root):
    folder = os.path.join(data_root, "sf0.1")
    table = {r.vec_id: r.embedding for r in spark.read.parquet(f"{folder}/embeddings.parquet").collect()}
    ids = sorted(table)
    x = np.floor(1024 * np.array([table[i] for i in ids])) + 100_000
    centred = x - x.mean(0)
    values, vectors = np.linalg.eigh(centred.T @ centred / len(x))
    found = {(r.vec_id, r.component): r for r in whitening.whitened_embeddings(spark, folder).collect()}
    assert len(found) == 8 * len(ids)
    deviation = ((len(x) * x - x.sum(0)) ** 2).sum(1)
    for component in range(1, 9):
        rows = [found[i, component] for i in ids]
        expected = centred @ vectors[:, -component] / np.sqrt(values[-component])
        whitened = np.array([r.whitened for r in rows])
        assert np.abs(whitened - expected * np.sign(whitened @ expected)).max() < 1e-8
        assert {r.n for r in rows} == {len(ids)} and [r.deviation for r in rows] == deviation.astype(int).tolist()
        assert np.isclose(rows[0].explained, values[-component] / values.sum())
        assert rows[0].identity_error < 1e-9


def test_odd_vectors_are_whitened(spark):
    """Made-up rows: nulls, empties, repeats, other lengths, constant entries."""
    rows = [(1, [5, 1]), (1, [5, 1]), (2, [5, 3]), (None, [5, 7]), (3, None), (4, []), (5, [None, 2]), (6, [1, 2, 3])]
    table = spark.createDataFrame([(*r, "mine") for r in rows], "vec_id long, fixed array<long>, n string")
    found = whitening.whiten(table.drop("n")).collect()
    assert sorted((len(r.whitened), r.n) for r in found) == [(0, 1)] + [(1, 4)] * 4
    assert np.isclose(sum(r.whitened[0] ** 2 for r in found if r.n == 4), 4)
    assert whitening.whiten(table.drop("n").limit(0)).count() == 0
