"""Whitening against a plain eigendecomposition in exact arithmetic, on vectors that are made up for these tests."""

import math
from fractions import Fraction

import numpy as np
import pytest

from fleetload.llm.bidiagonal import principal_directions
from fleetload.llm.whitening import squared_deviations, whiten

SCHEMA = "vec_id long, embedding array<float>, component string"
draw = np.random.default_rng(5)


@pytest.mark.parametrize("r", [
    np.triu(draw.normal(size=(1, 1))), np.triu(draw.normal(size=(40, 40))), np.triu(draw.normal(size=(30, 30))) * np.geomspace(1, 1e-6, 30),
    np.triu(draw.normal(size=(30, 30))) * np.geomspace(1e-6, 1, 30), np.eye(12), np.diag([3.0, 3, 3, 1, 1, 0, 0]), np.zeros((4, 4)),
    np.linalg.qr(np.repeat([5.0, 4, 3], 8)[:, None] * np.linalg.qr(draw.normal(size=(24, 24)))[0])[1]])
def test_directions_have_their_defining_properties(r):
    values, vectors, total = principal_directions(r, 20)
    expected = np.linalg.svd(r, compute_uv=False) ** 2
    k = min(20, int((expected > expected[0] * 1e-28).sum()))
    assert len(values) == k and math.isclose(total, expected.sum(), rel_tol=1e-12)
    np.testing.assert_allclose(values, expected[:k], rtol=1e-7, atol=expected[0] * 1e-15)
    np.testing.assert_allclose(vectors.T @ vectors, np.eye(k), atol=1e-10)
    np.testing.assert_allclose(r.T @ (r @ vectors), vectors * values, atol=1e-12 * max(expected[0], 1))


def test_deviations_are_exact():
    x = draw.integers(999_900, 1_000_100, size=(50, 6))
    for n in (50, 1_000_003, 10**9):
        sums = [int(s) * n // 50 + 1 for s in x.sum(axis=0)]
        exact = [sum((n * int(v) - s) ** 2 for v, s in zip(row, sums, strict=True)) for row in x]
        assert squared_deviations(x, n, sums).to_pylist() == [v if v < 9.2e18 else None for v in exact]


def test_whitened_vectors(spark):
    vectors = (draw.normal(size=(400, 10)) @ draw.normal(size=(10, 10))).astype(np.float32)
    rows = [(i, v.tolist(), "extra") for i, v in enumerate(vectors)]
    odd = [(900, None, ""), (901, [], ""), (902, [None] * 10, ""), (903, [math.nan] * 10, ""), (904, [math.inf] * 10, ""), (905, [1.0], "")]
    found = whiten(spark.createDataFrame(rows + rows[:3] + odd, SCHEMA), most=8).toPandas()
    assert len(found) == 403 * 8 and set(found.n) == {403} and set(found.vec_id) == set(range(400))
    x = np.floor(64 * np.concatenate([vectors, vectors[:3]]).astype(float)) + 1_000_000
    centre = x - np.array([float(Fraction(int(s), 403)) for s in x.sum(axis=0)])
    values, directions = np.linalg.eigh(centre.T @ centre / 403)
    expected = (centre @ directions / np.sqrt(values))[:400, ::-1][:, :8]
    own = found.drop_duplicates(["vec_id", "component"]).pivot(index="vec_id", columns="component", values="whitened").to_numpy()
    np.testing.assert_allclose(own * np.sign((own * expected).sum(axis=0)), expected, atol=1e-8)
    shares = found.drop_duplicates("component").sort_values("component").explained
    np.testing.assert_allclose(shares, values[::-1][:8] / values.sum(), rtol=1e-10)
    assert found.identity_error.nunique() == 1 and found.identity_error[0] < 1e-9


def test_without_variance_or_rows(spark):
    same = spark.createDataFrame([(i, [1.0, 2.0], "") for i in range(5)], SCHEMA)
    assert whiten(same).count() == 0
    assert whiten(same.limit(0)).count() == 0
    line = whiten(spark.createDataFrame([(i, [1.0 * i, 2.0 * i], "") for i in range(5)], SCHEMA)).toPandas()
    assert set(line.component) == {1} and line.explained[0] == pytest.approx(1)
