"""Whitening against an eigendecomposition of the exact covariance matrix."""

import numpy as np
import pytest

from tally.llm.whitening import fit_whitening, whiten

SCHEMA = "id long, v array<float>, whitened string"


def test_whitened_vectors_follow_the_covariance(spark):
    rng = np.random.default_rng(1)
    mixed = rng.normal(size=(3000, 12)) * np.geomspace(200, 0.05, 12) @ np.linalg.qr(rng.normal(size=(12, 12)))[0]
    data = [[float(x) for x in np.float32(row)] for row in mixed + 1000]
    data[7] = data[8]
    odd = [None, [], [1.0], [None] + data[0][1:], [float("nan")] + data[0][1:], [float("inf")] + data[0][1:], [1e30] + data[0][1:]]
    rows = [(i, v, "x") for i, v in enumerate(data + odd)]
    df = spark.createDataFrame(rows, SCHEMA).repartition(4)
    model = fit_whitening(df, "v")
    got = {r.id: r for r in whiten(df, "v", model, ["id", "whitened"]).collect()}
    assert sorted(got) == list(range(3000))

    steps = [[int(np.floor(x * 64)) for x in v] for v in data]
    sums = [sum(column) for column in zip(*steps)]
    near = np.array([[3000 * x - s for x, s in zip(v, sums)] for v in steps], dtype=object)
    variances, axes = np.linalg.eigh((near.T @ near / 3000**3).astype(float))
    np.testing.assert_allclose(model.variances, variances[::-1], rtol=1e-9)
    want = near.astype(float) / 3000 @ axes[:, ::-1] / np.sqrt(variances[::-1])
    made = np.array([got[i].whitened for i in range(3000)])
    np.testing.assert_allclose(made, want * np.sign((made * want).sum(axis=0)), atol=1e-6)
    assert [got[i].deviation for i in range(3000)] == [int((row * row).sum()) for row in near]
    assert model.identity_error < 1e-9
    assert model.total_variance == pytest.approx(variances.sum())


def test_directions_without_variance_give_no_component(spark):
    rng = np.random.default_rng(2)
    rows = [(i, [float(a), float(b), float(a + b), 5.0], "x") for i, (a, b) in enumerate(rng.integers(-50, 50, size=(500, 2)))]
    model = fit_whitening(spark.createDataFrame(rows, SCHEMA), "v")
    assert len(model.variances) == 2 and model.identity_error < 1e-9
    assert len(fit_whitening(spark.createDataFrame(rows, SCHEMA), "v", components=1).variances) == 1


def test_equal_vectors_and_none(spark):
    equal = spark.createDataFrame([(1, [1.0, 2.0], "x"), (2, [1.0, 2.0], "x")], SCHEMA)
    assert [tuple(r) for r in whiten(equal, "v", fit_whitening(equal, "v"), ["id"]).orderBy("id").collect()] == [(1, 0, []), (2, 0, [])]
    none = spark.createDataFrame([(1, None, "x")], SCHEMA)
    assert fit_whitening(none, "v") is None and whiten(none, "v", None, ["id"]).isEmpty()


def test_deviations_beyond_64_bits_are_null_and_large_ones_exact(spark):
    df = spark.createDataFrame([(0, [0.0, 3.0], "x"), (1, [1e6, 0.0], "x"), (2, [3e9, 0.0], "x")], SCHEMA)
    got = {r.id: r.deviation for r in whiten(df, "v", fit_whitening(df, "v"), ["id"]).collect()}
    steps = np.array([[0, 192], [64_000_000, 0], [192_000_000_000, 0]], dtype=object)
    exact = [int(((3 * v - steps.sum(axis=0)) ** 2).sum()) for v in steps]
    assert got == {i: x if x < 2**63 else None for i, x in enumerate(exact)}
