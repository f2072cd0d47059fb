"""Whitening against a direct eigendecomposition of the covariance."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from orderlens.llm.whitening import fit_whitening, whiten, whitened_embeddings, whole_numbers


def plain(x: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Whitened rows (up to sign), shares of variance and exact deviations."""
    fit = [[int(v) for v in row] for row in np.unique(x, axis=0)]
    n, total = len(fit), [sum(column) for column in zip(*fit)]
    mean = np.array([t / n for t in total])
    values, vectors = np.linalg.eigh(np.cov((np.array(fit) - mean).T, bias=True))
    values, vectors = values[::-1], vectors[:, ::-1]
    deviation = [sum((n * int(v) - t) ** 2 for v, t in zip(row, total)) for row in x]
    return (x - mean) @ (vectors[:, :k] / np.sqrt(values[:k])), values[:k] / values.sum(), np.array(deviation)


def rows_of(spark, x):
    return spark.createDataFrame([(i, row.tolist()) for i, row in enumerate(x)], "vec_id long, x array<long>")


@pytest.mark.parametrize("dimensions, count", [(40, 300), (6, 50)])
def test_components_equal_a_direct_decomposition(spark, dimensions, count):
    rng = np.random.default_rng(3)
    x = np.floor(rng.normal(size=(count, dimensions)) * np.linspace(90, 30, dimensions)).astype(np.int64) + 10**9
    x = np.concatenate([x, np.repeat(x[:1], 200, axis=0)])  # copies must not weigh more
    k = min(16, dimensions)
    want, share, deviation = plain(x, k)
    fitted = fit_whitening(rows_of(spark, x))
    got = whiten(rows_of(spark, x), fitted).toPandas().sort_values(["vec_id", "component"])
    assert len(got) == len(x) * k and (got["n"] == count).all()
    white = got["whitened"].to_numpy().reshape(len(x), k)
    np.testing.assert_allclose(white * np.sign(white[0] * want[0]), want, atol=1e-8)
    np.testing.assert_allclose(got["explained"].to_numpy()[:k], share, rtol=1e-10)
    assert got["deviation"].tolist()[::k] == deviation.tolist()
    assert got["identity_error"].max() < 1e-9


def test_few_vectors_have_few_components(spark):
    x = np.array([[0] * 40, [3] * 40, [0, 9] * 20])
    got = whiten(rows_of(spark, x), fit_whitening(rows_of(spark, x)))
    assert got.agg(F.max("component")).first()[0] == 2
    assert got.agg(F.max("identity_error")).first()[0] < 1e-9
    assert whiten(rows_of(spark, x[:1]), fit_whitening(rows_of(spark, x[:1]))).count() == 0


def test_unusable_embeddings_are_left_out(spark, sf0001):
    nan, inf = float("nan"), float("inf")
    rows = [(1, [0.5, -0.01]), (2, None), (3, [1.0, None]), (4, [nan, 1.0]), (5, [inf, 1.0]), (6, []), (7, [1.0]), (None, [2.0, 2.0])]
    embeddings = spark.createDataFrame([(*r, "x") for r in rows], "vec_id long, embedding array<float>, x string")
    assert sorted(whole_numbers(embeddings).collect(), key=str) == [(1, [1_000_032, 999_999]), (None, [1_000_128, 1_000_128])]
    none = whole_numbers(embeddings.limit(0))
    assert whiten(none, fit_whitening(none)).count() == 0
    whole = whitened_embeddings(spark, sf0001)
    assert whole.count() == 16 * whole_numbers(spark.read.parquet(f"{sf0001}/embeddings.parquet")).count()
