"""Unpenalised logistic regression by Newton-Raphson, one Spark aggregate per step.

Each Newton step needs the gradient ``X'(y - p)``, the information matrix ``X'WX`` and
the log-likelihood. These are sums over rows, so tasks add up their own rows and only small
matrices reach the driver, where NumPy solves the step. Many models share each pass over the
design rows: ``fit_logit_models`` fits one per group (for example per buyer state), and
``fit_logit_windows`` fits models that overlap, each on the rows up to some period and on some
of the features, without copying a row for each model.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

INTERCEPT = "Intercept"
Z_95 = 1.959964

# Likelihood that a step can still gain, and how far it may yet move a row's log-odds, when the
# estimate is taken to be infinite.
NO_GAIN, STILL_MOVES = 1e-6, 0.3


class NoFiniteFit(ValueError):
    """The rows allow no finite, unique estimate."""


class CollinearFeatures(NoFiniteFit):
    """The information matrix is singular: some features are linear combinations."""


@dataclass
class LogitFit:
    key: tuple
    terms: list[str]
    coef: np.ndarray
    std_err: np.ndarray | None
    n_rows: int
    n_pos: int
    log_likelihood: float
    converged: bool
    iterations: int = 0
    why_not: str | None = None  # why there is no finite, unique estimate

    @property
    def df_model(self) -> int:
        return len(self.terms) - 1

    @property
    def null_log_likelihood(self) -> float:
        n, s = self.n_rows, self.n_pos
        if n == 0:
            return float("nan")
        p = s / n
        out = 0.0
        if s > 0:
            out += s * math.log(p)
        if n - s > 0:
            out += (n - s) * math.log(1 - p)
        return out

    @property
    def exists(self) -> bool:
        return self.why_not is None


def chi2_sf(x: float, df: int) -> float:
    """Upper tail of the chi-square distribution for an integer number of degrees."""
    if x <= 0:
        return 1.0
    h = x / 2.0
    if df % 2 == 0:
        term, total = 1.0, 1.0
        for i in range(1, df // 2):
            term *= h / i
            total += term
        return min(1.0, math.exp(-h) * total)
    total = math.erfc(math.sqrt(h))
    for i in range(1, (df - 1) // 2 + 1):
        total += math.exp((i - 0.5) * math.log(h) - h - math.lgamma(i + 0.5))
    return min(1.0, total)


def normal_two_sided_p(z: float) -> float:
    return math.erfc(abs(z) / math.sqrt(2.0))


def _array_lit(values) -> F.Column:
    return F.array(*[F.lit(float(v)) for v in values])


def _dot(x: F.Column, beta: F.Column, k: int) -> F.Column:
    """``sum(x[i] * beta[i])`` as plain arithmetic, so it compiles into the stage's code."""
    out = x[0] * beta[0]
    for i in range(1, k):
        out = out + x[i] * beta[i]
    return out


class Sums(NamedTuple):
    """One model's sums over its rows at given coefficients."""

    n: int
    positives: int
    log_likelihood: float
    gradient: np.ndarray
    information: np.ndarray


def _newton(
    measure: Callable[[dict[tuple, np.ndarray] | None], dict[tuple, Sums]],
    active: Callable[[tuple], list[int]],
    term_names: list[str],
    max_iter: int,
    tol: float,
) -> dict[tuple, LogitFit]:
    """Take Newton steps for all models at once until each has converged or has no finite estimate.

    ``measure`` returns the sums of the models it is given coefficients for; given none, those of
    every model at coefficients of 0. ``active`` lists the terms that a model has.
    """
    done: dict[tuple, LogitFit] = {}
    betas: dict[tuple, np.ndarray] | None = None
    size: dict[tuple, np.ndarray] = {}
    for it in range(1, max_iter + 1):
        sums = measure(betas)
        if betas is None:
            betas = {key: np.zeros(len(term_names)) for key in sums}
        for key, s in sums.items():
            act = active(key)
            g, h = s.gradient[act], s.information[np.ix_(act, act)]

            def finish(std_err=None, why_not=None):
                done[key] = LogitFit(
                    key, [term_names[i] for i in act], betas[key][act], std_err, s.n, s.positives,
                    s.log_likelihood, why_not is None, it, why_not,
                )

            if s.n < len(act) + 1:
                finish(why_not="too few rows")
                continue
            if s.positives in (0, s.n):
                finish(why_not="all rows have one outcome")
                continue
            d = np.sqrt(np.clip(np.diag(h), 0, None))
            singular = bool(np.any(d == 0)) or np.linalg.cond(h / np.outer(d, d)) > 1e12
            if it == 1:
                size[key] = 2 * d / math.sqrt(s.n)  # root mean square of each feature
                if singular:
                    finish(why_not="collinear features")
                    continue
            elif singular:  # the rows that still count have become too few
                finish(why_not="a combination of features separates the outcomes")
                continue
            step = np.linalg.solve(h, g)
            if g @ step < NO_GAIN and np.max(np.abs(step) * size[key]) > STILL_MOVES:
                finish(why_not="a combination of features separates the outcomes")
                continue
            betas[key] = betas[key].copy()
            betas[key][act] += step
            if np.max(np.abs(step)) < tol:
                finish(np.sqrt(np.clip(np.diag(np.linalg.inv(h)), 0, None)))
            elif it == max_iter:
                finish(why_not=f"no convergence in {max_iter} steps")
        betas = {key: beta for key, beta in betas.items() if key not in done}
        if not betas:
            break
    return done


def _stored(design: DataFrame) -> tuple[DataFrame, Callable[[], object]]:
    """Design rows that every step can read again, and what releases them.

    A checkpoint cuts the lineage: each step plans over a small scan, and a lost executor costs
    a re-read of the files rather than a rebuild of the input.
    """
    if design.sparkSession.sparkContext.getCheckpointDir():
        return design.checkpoint(eager=True), lambda: None
    kept = design.persist(StorageLevel.MEMORY_AND_DISK)
    return kept, kept.unpersist


def fit_logit_models(
    design: DataFrame,
    group_cols: list[str],
    term_names: list[str],
    max_iter: int = 50,
    tol: float = 1e-8,
) -> dict[tuple, LogitFit]:
    """Fit one logistic model per group of ``design``.

    ``design`` has the group columns, ``x`` (one double per term, ``x[0] = 1``) and ``y`` (0 or
    1); rows are complete. Returns fits by group key.
    """
    spark, k = design.sparkSession, len(term_names)
    design, release = _stored(design.select(*group_cols, "x", "y"))
    pairs = [(i, j) for i in range(k) for j in range(i, k)]
    x, y = F.col("x"), F.col("y")

    def measure(betas: dict[tuple, np.ndarray] | None) -> dict[tuple, Sums]:
        if betas is None:
            rows = design.withColumn("_beta", _array_lit([0.0] * k))
        elif not group_cols:
            rows = design.withColumn("_beta", _array_lit(betas[()]))
        else:
            # As an Arrow table its size is known, so Spark can choose how to join it.
            columns = {c: pa.array([key[i] for key in betas]) for i, c in enumerate(group_cols)}
            columns["_beta"] = pa.array([list(map(float, b)) for b in betas.values()], pa.list_(pa.float64()))
            rows = design.join(spark.createDataFrame(pa.table(columns)), group_cols)
        rows = rows.withColumn("_eta", _dot(x, F.col("_beta"), k)).withColumn("_p", 1 / (1 + F.exp(-F.col("_eta"))))
        eta, p = F.col("_eta"), F.col("_p")
        ll = y * eta - (F.greatest(eta, F.lit(0.0)) + F.log1p(F.exp(-F.abs(eta))))
        aggs = [F.count(F.lit(1)).alias("n"), F.sum(y).alias("sy"), F.sum(ll).alias("ll")]
        aggs += [F.sum((y - p) * x[i]).alias(f"g{i}") for i in range(k)]
        aggs += [F.sum(p * (1 - p) * x[i] * x[j]).alias(f"h{i}_{j}") for i, j in pairs]
        out = {}
        for r in rows.groupBy(*group_cols).agg(*aggs).collect():
            h = np.zeros((k, k))
            for i, j in pairs:
                h[i, j] = h[j, i] = r[f"h{i}_{j}"] or 0.0
            g = np.array([r[f"g{i}"] or 0.0 for i in range(k)])
            out[tuple(r[c] for c in group_cols)] = Sums(int(r["n"]), int(round(r["sy"] or 0)), r["ll"] or 0.0, g, h)
        return out

    try:
        return _newton(measure, lambda key: list(range(k)), term_names, max_iter, tol)
    finally:
        release()


class Window(NamedTuple):
    """The rows and terms of one of several overlapping models."""

    terms: list[int]  # positions in ``x``; rows without a value for one of them are left out
    before: int = 1  # rows of earlier periods than this one count


def fit_logit_windows(
    design: DataFrame, models: dict[tuple, Window], term_names: list[str], max_iter: int = 50, tol: float = 1e-8
) -> dict[tuple, LogitFit]:
    """Fit several models to rows that they share.

    ``design`` has ``period`` (int), ``x`` (one double per term, null where unknown, ``x[0] = 1``)
    and ``y`` (0 or 1). In each pass a task sorts a batch of rows by period once, and every model
    reads its part of the batch in place.
    """
    k = len(term_names)
    design, release = _stored(design.select("period", "x", "y"))

    def measure(betas: dict[tuple, np.ndarray] | None) -> dict[tuple, Sums]:
        live = {key: np.zeros(k) for key in models} if betas is None else betas
        todo = [(np.array(models[key].terms), models[key].before, beta[models[key].terms]) for key, beta in live.items()]
        width = 3 + k + k * k

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            total = np.zeros((len(todo), width))
            for batch in batches:
                period, y = batch["period"].to_numpy(), batch["y"].to_numpy()
                x = batch["x"].flatten().to_numpy(zero_copy_only=False).astype(float).reshape(-1, k)
                order = np.argsort(period, kind="stable")
                period, x, y = period[order], x[order], y[order]
                for out, (terms, before, beta) in zip(total, todo):
                    some, want = x[: np.searchsorted(period, before)][:, terms], y[: np.searchsorted(period, before)]
                    known = ~np.isnan(some).any(axis=1)
                    some, want = some[known], want[known]
                    eta = some @ beta
                    p = 1 / (1 + np.exp(-np.clip(eta, -700, 700)))
                    out[:3] += len(want), want.sum(), (want * eta - np.logaddexp(0, eta)).sum()
                    out[3 + terms] += some.T @ (want - p)
                    out[(3 + k + terms[:, None] * k + terms)] += some.T @ (some * (p * (1 - p))[:, None])
            place = np.arange(total.size, dtype=np.int64)
            yield pa.record_batch({"place": pa.array(place), "value": pa.array(total.ravel())})

        sums = np.zeros(len(todo) * width)
        for r in design.mapInArrow(run, "place long, value double").groupBy("place").agg(F.sum("value").alias("value")).collect():
            sums[r["place"]] = r["value"]
        return {
            key: Sums(int(round(row[0])), int(round(row[1])), float(row[2]), row[3 : 3 + k], row[3 + k :].reshape(k, k))
            for key, row in zip(live, sums.reshape(len(todo), width))
        }

    try:
        return _newton(measure, lambda key: models[key].terms, term_names, max_iter, tol) if models else {}
    finally:
        release()


def design_frame(df: DataFrame, features: list[str], target: F.Column, group_cols: list[str] | None = None) -> DataFrame:
    """Complete rows of ``features`` as ``(groups..., x, y)`` with ``x[0] = 1``."""
    group_cols = group_cols or []
    cond = F.lit(True)
    for f in features:
        cond = cond & F.col(f).isNotNull() & ~F.isnan(F.col(f).cast("double"))
    x = F.array(F.lit(1.0), *[F.col(f).cast("double") for f in features])
    return df.filter(cond).select(*group_cols, x.alias("x"), target.cast("double").alias("y"))


def satisfied(score: str = "review_score") -> F.Column:
    """Target: 1 for a score of 4 or 5, else 0 (an unreviewed order counts as 0)."""
    return F.when(F.col(score) >= 4, 1).otherwise(0)


def coefficient_rows(fit: LogitFit) -> list[tuple]:
    """``(term, coef, std_err, z, p_value, ci_lower, ci_upper)`` per term."""
    out = []
    for t, b, s in zip(fit.terms, fit.coef, fit.std_err):
        b, s = float(b), float(s)
        z = b / s if s > 0 else None
        p = normal_two_sided_p(z) if z is not None else None
        out.append((t, b, s, z, p, b - Z_95 * s, b + Z_95 * s))
    return out


def summary_row(name: str, fit: LogitFit) -> tuple:
    """Model-level statistics: rows, degrees of freedom, likelihoods, pseudo R2, LR test."""
    ll, ll0 = fit.log_likelihood, fit.null_log_likelihood
    llr = 2.0 * (ll - ll0)
    return (
        name, fit.n_rows, fit.df_model, fit.n_rows - fit.df_model - 1, ll, ll0,
        (1.0 - ll / ll0) if ll0 != 0 else None, llr, chi2_sf(llr, fit.df_model), fit.converged,
    )


def probability(coefs: dict[str, float], features: list[str]) -> F.Column:
    """``1 / (1 + exp(-(b0 + sum b_i x_i)))``; null when any feature is null."""
    eta = F.lit(coefs[INTERCEPT])
    for f in features:
        eta = eta + F.lit(coefs[f]) * F.col(f).cast("double")
    return F.lit(1.0) / (F.lit(1.0) + F.exp(-eta))
