"""Whitening against a direct computation on small vectors made up for the tests."""

from __future__ import annotations

import os

import numpy as np
import pytest

from volumewatch.llm import whitening


def test_refined_vectors_solve_clustered_problems():
    rng = np.random.default_rng(4)
    turn, _ = np.linalg.qr(rng.normal(size=(40, 40)))
    for values in (
        np.linspace(1, 100, 40),
        np.r_[np.full(5, 70.0), 50 + np.arange(10) * 1e-6, np.linspace(1, 40, 25)],
        np.r_[1e6, np.full(3, 1e-3), np.linspace(1, 2, 36)],
        np.full(40, 3.0),
    ):
        matrix = (turn * values) @ turn.T
        matrix = (matrix + matrix.T) / 2
        found, vectors = whitening.eigenvectors(matrix)
        size = values.max()
        assert np.abs(found - np.sort(values)[::-1]).max() < 1e-13 * size * 10
        assert np.abs(vectors.T @ vectors - np.eye(40)).max() < 1e-12
        assert np.abs(matrix @ vectors - vectors * found).max() < 1e-12 * size


def expected(vectors: np.ndarray, components: int):
    x = np.floor(vectors * 64) + 1_000_000
    n = len(x)
    centred = x - x.mean(axis=0)
    values, directions = np.linalg.eigh(centred.T @ centred / n)
    values, directions = values[::-1][:components], directions[:, ::-1][:, :components]
    return centred @ directions / np.sqrt(values), values / centred.var(axis=0).sum()


def test_whitening_equals_a_direct_computation(spark):
    rng = np.random.default_rng(8)
    vectors = rng.normal(size=(400, 6)) @ rng.normal(size=(6, 6))
    vectors[7] = vectors[8]  # a repeated vector
    unusable = [None, [float("nan")] * 6, [1.0, None, 1.0, 1.0, 1.0, 1.0], [float("inf")] * 6, [1e300] * 6]
    rows = [(i, v.tolist(), "x", 1) for i, v in enumerate(vectors)] + [(-1, v, "x", 1) for v in unusable]
    table = spark.createDataFrame(rows, "vec_id bigint, embedding array<double>, Mean string, n int").repartition(5)
    model = whitening.fit_whitening(table, 4)
    whitened, shares = expected(vectors, 4)
    assert model.n == 400
    assert np.allclose(model.explained, shares, rtol=1e-9)
    assert model.identity_error < 1e-9
    got = whitening.whiten(table, model)
    assert got.columns == [*table.columns, "deviation", "whitened"]
    found = {r.vec_id: r for r in got.collect()}
    assert found.keys() == set(range(400))
    values = np.array([found[i].whitened for i in range(400)])
    assert np.allclose(values * np.sign((values * whitened).sum(axis=0)), whitened, atol=1e-8)
    scaled = [[int(x) for x in np.floor(v * 64)] for v in vectors]
    sums = [sum(c) for c in zip(*scaled, strict=True)]
    assert [int(found[i].deviation) for i in range(400)] == [
        sum((400 * x - s) ** 2 for x, s in zip(v, sums, strict=True)) for v in scaled
    ]


def test_deviations_stay_exact_beyond_64_bits():
    rows = np.array([[2.0**40, -3.0], [5.0, 2.0**41]])
    sums = [2**40 + 5, 2**41 - 3]
    want = [sum((2 * int(x) - s) ** 2 for x, s in zip(r, sums, strict=True)) for r in rows]
    assert whitening.deviations(rows, 2, sums) == want


@pytest.mark.parametrize("vectors", [[], [None], [[]], [[1.0, 2.0]], [[1.0, 2.0]] * 3, [[1.0], [1.0, 2.0]]])
def test_tables_with_little_to_fit(spark, vectors):
    table = spark.createDataFrame([(i, v) for i, v in enumerate(vectors)], "vec_id bigint, embedding array<float>")
    got = whitening.whiten(table, whitening.fit_whitening(table)).collect()
    assert len(got) == sum(v is not None for v in vectors)
    varies = len({str(v) for v in vectors}) > 1
    assert all(len(r.whitened) == int(varies) for r in got)


def test_whitened_embeddings_are_uncorrelated(spark):
    got = whitening.whitened_embeddings(spark, os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")).toPandas()
    wide = got.pivot(index="vec_id", columns="component", values="whitened").to_numpy()
    assert wide.shape[1] == 32
    assert np.abs(np.cov(wide.T, bias=True) - np.eye(32)).max() < 1e-9
    assert got["identity_error"].iloc[0] < 1e-9
    assert (got["n"] == len(wide)).all()
