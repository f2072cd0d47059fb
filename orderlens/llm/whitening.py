"""Whiten vectors along their strongest directions of variance.

The directions are eigenvectors of the covariance, found by Chebyshev-filtered subspace
iteration. The covariance itself is never formed: each pass over the table multiplies it with
a narrow block of vectors, as the sum of each task's share. A polynomial of several passes
damps all directions but the strongest, the block is made orthonormal again, and a small
eigenproblem within it gives the next estimate. Iteration ends when every wanted direction
meets its eigenvalue equation to rounding error.

Vectors hold whole numbers. They are centred on a whole number per dimension before anything
is multiplied, so that a large common offset costs no precision.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.llm.tables import read, written
from orderlens.session import new_run_dir

COMPONENTS = 16
#: Passes of each polynomial; more of them make fewer, but coarser steps.
DEGREE = 12
#: Largest miss of an eigenvalue equation, as a share of the largest eigenvalue.
MISS = 1e-13
#: Polynomials applied at most; the reached miss is part of the result either way.
MOST_STEPS = 60
#: Components with less than this share of the largest eigenvalue count as having no variance.
NO_VARIANCE = 1e-12

#: Entries are taken in steps of 1/SCALE and shifted by OFFSET; larger ones than LARGEST count as not finite.
SCALE, OFFSET, LARGEST = 64, 1_000_000, 2.0**40


class Whitening(NamedTuple):
    n: int  # distinct vectors that the covariance is taken over
    centre: np.ndarray  # int64, a whole number near each dimension's mean
    rest: np.ndarray  # int64, sum of (vector - centre) over the distinct vectors
    directions: np.ndarray  # dimensions x components, orthonormal
    variances: np.ndarray  # falling
    total: float  # variance of all dimensions together
    miss: float  # largest miss of an eigenvalue equation, as a share of the largest eigenvalue
    identity_error: float  # largest entry of the whitened covariance minus the identity


def _matrix(column: pa.Array, dtype: type = np.int64) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1).astype(dtype, copy=False)


def _summed(fit: DataFrame, work, shape: tuple[int, int], dtype: type) -> np.ndarray:
    """The sum over all tasks of ``work(vectors)``, a matrix of ``shape``.

    Each task adds up its batches and hands on one small matrix; Spark adds those by entry.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(shape, dtype)
        for batch in batches:
            if batch.num_rows:
                total += work(_matrix(batch["x"]))
        yield pa.record_batch({"entry": pa.array(np.arange(total.size)), "value": pa.array(total.ravel())})

    kind = "long" if dtype is np.int64 else "double"
    sums = fit.select("x").mapInArrow(run, f"entry long, value {kind}").groupBy("entry").agg(F.sum("value").alias("value"))
    out = np.zeros(shape[0] * shape[1], dtype)
    for row in sums.collect():  # shape[0] * shape[1] numbers, whatever the table's size
        out[row["entry"]] = row["value"]
    return out.reshape(shape)


def fit_whitening(vectors: DataFrame, components: int = COMPONENTS) -> Whitening | None:
    """Find the ``components`` strongest directions of the distinct vectors ``x`` (array<long>).

    All vectors must have one length. Fewer components come back where the vectors have
    variance in fewer directions; without vectors the result is None.
    """
    fit = written(vectors.select("x").distinct(), f"{new_run_dir(vectors.sparkSession, 'whitening')}/distinct")
    some, n = fit.first(), fit.count()
    if some is None:
        return None
    d = len(some["x"])
    centre = np.array(some["x"], np.int64)
    rest = _summed(fit, lambda x: (x - centre).sum(axis=0, keepdims=True), (1, d), np.int64)[0]
    centre, rest = centre + rest // n, rest % n
    mean = rest / n

    def covariance_times(block: np.ndarray) -> np.ndarray:
        def work(x: np.ndarray) -> np.ndarray:
            x = (x - centre) - mean
            return x.T @ (x @ block)

        return _summed(fit, work, block.shape, np.float64) / n

    total = _summed(fit, lambda x: np.square((x - centre) - mean).sum(axis=0, keepdims=True), (1, d), np.float64).sum() / n
    width = min(d, 2 * components)
    block = np.linalg.qr(np.random.default_rng(0).standard_normal((d, width)))[0]
    wanted, last = min(components, d), np.inf
    for _ in range(MOST_STEPS):
        # The best estimates within the block, and how far each is from being an eigenvector.
        times = covariance_times(block)
        values, turn = np.linalg.eigh((block.T @ times + times.T @ block) / 2)
        values, turn = values[::-1], turn[:, ::-1]
        block, times = block @ turn, times @ turn
        miss = float(np.linalg.norm(times - block * values, axis=0)[:wanted].max() / max(values[0], 1e-300))
        if width == d or miss <= MISS or values[0] <= 0 or (miss < 1e-11 and miss > last / 2):
            break  # certified, or as good as rounding allows
        last = miss
        # All eigenvalues from 0 to the smallest one in the block are damped, and larger ones grow.
        half = max(values[-1], 1e-9 * values[0]) / 2
        scale = half / (values[0] - half)
        first = scale
        before, now = block, (times - half * block) * (scale / half)
        for _ in range(DEGREE - 1):
            step = 1 / (2 / first - scale)
            before, now = now, (covariance_times(now) - half * now) * (2 * step / half) - scale * step * before
            scale = step
        block = np.linalg.qr(now)[0]
    wanted = int((values[:wanted] > max(NO_VARIANCE * total, 0)).sum())
    directions, values = block[:, :wanted], values[:wanted]
    white = directions / np.sqrt(values)

    def products(x: np.ndarray) -> np.ndarray:
        y = ((x - centre) - mean) @ white
        return y.T @ y

    error = np.abs(_summed(fit, products, (wanted, wanted), np.float64) / n - np.eye(wanted)).max() if wanted else 0.0
    return Whitening(n, centre, rest, directions, values, float(total), miss, float(error))


def whiten(vectors: DataFrame, fitted: Whitening | None) -> DataFrame:
    """Project every vector; one row for each vector and component.

    ``vectors`` needs ``vec_id`` and ``x``. Returns ``vec_id``, ``component`` (from 1, by falling
    variance), ``n``, ``deviation`` (the exact sum over dimensions of (n * x - sum of x)**2; null
    where it is too large for a long), ``whitened``, ``explained`` (the component's share of all
    variance) and ``identity_error``. Repeated rows and ids are kept.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        white = fitted.directions / np.sqrt(fitted.variances)
        k, n = len(fitted.variances), fitted.n
        for batch in batches:
            if not batch.num_rows or not k:
                continue
            x = _matrix(batch["x"]) - fitted.centre
            projected = (x - fitted.rest / n) @ white
            far = n * (int(np.abs(x).max()) + 1)
            apart = (x if far**2 * x.shape[1] < 2**63 else x.astype(object)) * n - fitted.rest
            deviation = np.array([v if v < 2**63 else None for v in np.square(apart).sum(axis=1).tolist()], object)
            row = np.repeat(np.arange(len(x)), k)
            same = lambda value: pa.array(np.full(len(row), value))
            yield pa.record_batch({
                "vec_id": batch["vec_id"].take(pa.array(row)),
                "component": pa.array(np.tile(np.arange(1, k + 1, dtype=np.int32), len(x))),
                "n": same(n),
                "deviation": pa.array(deviation, pa.int64()).take(pa.array(row)),
                "whitened": pa.array(projected.ravel()),
                "explained": pa.array(np.tile(fitted.variances / fitted.total, len(x))),
                "identity_error": same(fitted.identity_error),
            })

    schema = "vec_id long, component int, n long, deviation long, whitened double, explained double, identity_error double"
    if fitted is None:
        return vectors.sparkSession.createDataFrame([], schema)
    return vectors.select(F.col("vec_id").cast("long").alias("vec_id"), "x").mapInArrow(run, schema)


def whole_numbers(embeddings: DataFrame) -> DataFrame:
    """``vec_id`` and ``x``, the embedding in whole steps.

    Left out: a null embedding, one with a null or non-finite entry, and one whose length is not
    the table's most frequent (the longer one of equally frequent ones).
    """
    entry = F.col("embedding").cast("array<double>")
    usable = F.forall(entry, lambda v: v.isNotNull() & (F.abs(v) < LARGEST))  # false for NaN, which is the largest
    rows = embeddings.select("vec_id", entry.alias("embedding"), F.size(entry).alias("length")).where(usable & (F.col("length") > 0))
    usual = rows.groupBy("length").count().orderBy(F.desc("count"), F.desc("length")).first()
    steps = F.transform("embedding", lambda v: F.floor(SCALE * v) + OFFSET)
    return rows.where(F.col("length") == (usual["length"] if usual else 0)).select("vec_id", steps.alias("x"))


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Every usable vector of ``embeddings`` along its 16 strongest components."""
    vectors = whole_numbers(read(spark, folder, "embeddings"))
    return whiten(vectors, fit_whitening(vectors))
