"""Whitening against NumPy's eigenvalues, on small tables with odd rows."""

from __future__ import annotations

import numpy as np
import pytest

from perivox.llm import whitening

SCHEMA = "vec_id long, embedding array<float>, n string, component string"


@pytest.mark.parametrize("eigenvalues", [
    np.linspace(9, 0, 12), np.full(5, 2.0), np.repeat([3.0, 0.0], 10), np.geomspace(1, 1e-9, 20),
    np.array([4.0, 4.0 - 1e-12, 4.0, 1.0, 1.0]), np.zeros(4), np.array([7.0])])
def test_leading_eigenpairs(eigenvalues):
    random, size = np.random.default_rng(4), len(eigenvalues)
    turn, _ = np.linalg.qr(random.standard_normal((size, size)))
    matrix = turn @ np.diag(eigenvalues) @ turn.T
    matrix = (matrix + matrix.T) / 2
    values, vectors = whitening.leading_eigenpairs(matrix, 8)
    assert len(values) == min(8, (eigenvalues > 0).sum())
    assert np.allclose(values, np.sort(eigenvalues)[::-1][:len(values)], rtol=0, atol=1e-13)
    assert np.allclose(vectors.T @ vectors, np.eye(len(values)), atol=1e-12)
    assert np.allclose(matrix @ vectors, vectors * values, atol=1e-12)
    for shift in random.uniform(-1, 10, 20):
        assert whitening.eigenvalues_above(matrix, shift) == (np.linalg.eigvalsh(matrix) > shift).sum()


def test_whitened_vectors(spark):
    random = np.random.default_rng(2)
    vectors = (random.standard_normal((400, 12)) * np.arange(1, 13) / 10).astype(np.float32)
    vectors[300:] = vectors[0]
    rows = [(i, v.tolist(), "x", "x") for i, v in enumerate(vectors)]
    rows += [(None, rows[1][1], "x", "x"), rows[2]]  # a null id and a repeated row count
    unusable = [None, [None] * 12, [float("nan"), *[0.0] * 11], [*[0.0] * 11, float("-inf")]]
    table = spark.createDataFrame([*rows, *[(900, v, "x", "x") for v in unusable]], SCHEMA).repartition(5)
    found = whitening.whiten_embeddings(table).toPandas()
    steps = np.array([np.floor(1024 * np.float64(v)) + 100_000 for _, v, _, _ in
                      [(r[0], np.array(r[1], np.float32), 0, 0) for r in rows]])
    n, centred = len(rows), steps - steps.mean(axis=0)
    values, axes = np.linalg.eigh(centred.T @ centred / n)
    assert len(found) == 8 * n and set(found.n) == {n} and found.identity_error.max() < 1e-9
    exact = {i: int(((n * steps[i].astype(object) - steps.sum(axis=0).astype(object)) ** 2).sum()) for i in range(400)}
    for component in range(1, 9):
        mine = found[(found.component == component) & found.vec_id.notna()].drop_duplicates("vec_id").set_index("vec_id")
        expected = (centred @ axes[:, -component] / values[-component] ** 0.5)[:400]
        got = mine.whitened.sort_index().to_numpy()
        assert np.allclose(got * np.sign(got @ expected), expected, atol=1e-9)
        assert np.isclose(mine.explained.iloc[0], values[-component] / values.sum(), rtol=1e-9)
        assert {i: int(d) for i, d in mine.deviation.items()} == exact


def test_vectors_without_components(spark):
    assert whitening.whiten_embeddings(spark.createDataFrame([], SCHEMA)).count() == 0
    equal = spark.createDataFrame([(i, [0.5, 0.25], "", "") for i in range(5)], SCHEMA)
    assert whitening.whiten_embeddings(equal).count() == 0
    mixed = spark.createDataFrame([(1, [0.5], "", ""), (2, [0.5, 1.0], "", "")], SCHEMA).coalesce(1)
    with pytest.raises(Exception, match="different lengths"):
        whitening.whiten_embeddings(mixed)
