"""Whitening against numpy. All vectors are made up for the tests."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from spendframe.llm import whitening


def table(spark, vectors):
    rows = spark.createDataFrame([(i, v, 1) for i, v in enumerate(vectors)], "vec_id bigint, embedding array<float>, component int")
    return rows.select("vec_id", whitening.grid_steps(F.col("embedding")).alias("x"))


def test_matches_numpy(spark):
    rng = np.random.default_rng(4)
    vectors = (rng.normal(size=(3000, 40)) @ rng.normal(size=(40, 40)) * 0.1).astype(np.float32)
    odd = [None, [], [None] * 40, [float("nan")] * 40, [float("inf")] + [0.0] * 39, [1.0] * 7]
    got = whitening.whiten(table(spark, [*vectors.tolist(), *odd])).toPandas().sort_values(["vec_id", "component"])
    x = np.floor(64 * vectors.astype(float)).astype(np.int64) + 1_000_000
    n, total = len(x), x.sum(axis=0)
    assert len(got) == n * 32 and set(got.n) == {n}
    assert (got.deviation[::32].to_numpy() == ((n * x - total) ** 2).sum(axis=1)).all()
    centred = (n * x - total) / n
    variance, axes = np.linalg.eigh(centred.T @ centred / n)
    variance, axes = variance[::-1][:32], axes[:, ::-1][:, :32]
    want, white = centred @ axes / np.sqrt(variance), got.whitened.to_numpy().reshape(n, 32)
    assert np.allclose(np.abs(white), np.abs(want), atol=1e-6)
    assert np.abs(white.T @ white / n - np.eye(32)).max() < 1e-8 and got.identity_error.max() < 1e-8
    assert np.allclose(got.explained[:32], variance / np.trace(centred.T @ centred / n))


@pytest.mark.parametrize("vectors", [[], [[0.5, 0.25]] * 3, [None]])
def test_nothing_to_whiten(spark, vectors):
    out = whitening.whiten(table(spark, vectors))
    assert out.columns == ["vec_id", "x", "n", "deviation", "component", "whitened", "explained", "identity_error"] and out.count() == 0


def test_dependent_dimensions(spark):
    vectors = [[i / 8, i / 4, (i % 7) / 2] for i in range(100)]
    out = whitening.whiten(table(spark, vectors))
    assert out.count() == 200 and out.agg(F.max("identity_error")).first()[0] < 1e-8
