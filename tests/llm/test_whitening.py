"""Whitened embeddings against a dense eigenvalue decomposition, on small made-up vectors."""

import numpy as np
import pytest

from netpulse.llm import whitening


def plain(points, components):
    """Whitened coordinates and shares of variance, from the whole covariance matrix."""
    fit = np.unique(points, axis=0)
    values, vectors = np.linalg.eigh(np.cov(fit.T, ddof=0))
    order = np.argsort(-values)[:components]
    return (points - fit.mean(axis=0)) @ vectors[:, order] / np.sqrt(values[order]), values[order] / values.sum()


def test_equals_the_dense_decomposition(spark):
    draw = np.random.default_rng(3)
    rows = np.floor(draw.normal(size=(300, 20)) * np.linspace(10, 60, 20)).astype(int) + 1000
    rows[200:260] = rows[7]  # copies don't weigh more
    table = spark.createDataFrame([(i, r.tolist(), 1.0) for i, r in enumerate(rows)], "vec_id long, point array<long>, whitened double").repartition(5)
    got = whitening.whiten(table, 6).toPandas()
    want, shares = plain(rows, 6)
    n, sums = len(np.unique(rows, axis=0)), np.unique(rows, axis=0).sum(axis=0)
    found = got.pivot(index="vec_id", columns="component", values="whitened").to_numpy()
    assert np.abs(np.abs(found) - np.abs(want)).max() < 1e-9 and got["identity_error"].max() < 1e-12 and set(got["n"]) == {n}
    assert got.groupby("component")["explained"].first().to_numpy() == pytest.approx(shares)
    deviation = ((n * rows - sums) ** 2).sum(axis=1)
    assert all(int(d) == deviation[i] for i, d in zip(got["vec_id"], got["deviation"]))


def test_odd_vectors(spark):
    nan, kind = float("nan"), "vec_id long, embedding array<float>"
    rows = [(1, None), (2, [nan, 1.0]), (3, [None, 1.0]), (4, [0.5, 1.0]), (5, [0.25, 1.0]), (5, [0.25, 1.0]), (None, [1.0, 1.0]), (7, []), (8, [1.0, 2.0, 3.0])]
    got = whitening.whiten(whitening.whole_numbers(spark.createDataFrame(rows, kind))).collect()
    # All variance lies in one dimension, so there is one component; a vector of another length is left out.
    assert sorted((r.vec_id or 0, r.component, r.n) for r in got) == [(0, 1, 3), (4, 1, 3), (5, 1, 3), (5, 1, 3)]
    for few in (rows[:3], rows[3:4], rows[7:8], []):
        assert whitening.whiten(whitening.whole_numbers(spark.createDataFrame(few, kind))).count() == 0


@pytest.mark.parametrize("size, wanted", [(1, 1), (64, 16), (400, 12)])
def test_components_from_products_alone(size, wanted):
    rows = np.random.default_rng(size).normal(size=(2 * size + 3, size)) * np.linspace(1, 3, size)
    matrix = np.cov(rows.T).reshape(size, size)
    values, vectors = whitening.leading_eigenvectors(lambda block: matrix @ block, size, wanted)
    assert values == pytest.approx(np.linalg.eigvalsh(matrix)[::-1][:wanted], rel=1e-13)
    assert np.linalg.norm(matrix @ vectors - vectors * values, axis=0).max() < 1e-12 * values[0]
