"""Logistic fits against a brute-force Newton solver, and the model-derived tables."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from orderlens import jobs
from orderlens.operators.logit import INTERCEPT, design_frame, fit_logit_models, satisfied
from orderlens.plans import models


def newton(x: np.ndarray, y: np.ndarray, iters: int = 50):
    beta = np.zeros(x.shape[1])
    for _ in range(iters):
        p = 1 / (1 + np.exp(-x @ beta))
        h = x.T @ (x * (p * (1 - p))[:, None])
        step = np.linalg.solve(h, x.T @ (y - p))
        beta += step
        if np.max(np.abs(step)) < 1e-12:
            break
    p = 1 / (1 + np.exp(-x @ beta))
    cov = np.linalg.inv(x.T @ (x * (p * (1 - p))[:, None]))
    ll = float(np.sum(y * np.log(p) + (1 - y) * np.log(1 - p)))
    return beta, np.sqrt(np.diag(cov)), ll


def _design(fact, features):
    rows = fact.filter(" AND ".join(f"{f} IS NOT NULL" for f in features)).select(
        *[F.col(f).cast("double") for f in features], satisfied().alias("y")
    ).collect()
    x = np.array([[1.0, *[r[f] for f in features]] for r in rows])
    y = np.array([float(r["y"]) for r in rows])
    return x, y


def test_multivariate_matches_brute_force(spark, sf001):
    fact = jobs.fact_table(spark, sf001)
    x, y = _design(fact, models.FEATURES)
    beta, se, _ = newton(x, y)
    got = {r["term"]: r for r in jobs.logit_multivariate(spark, sf001).collect()}
    for i, term in enumerate([INTERCEPT, *models.FEATURES]):
        assert got[term]["coef"] == pytest.approx(beta[i], rel=1e-6, abs=1e-9)
        assert got[term]["std_err"] == pytest.approx(se[i], rel=1e-6)
        assert got[term]["ci_lower"] == pytest.approx(beta[i] - 1.959964 * se[i], rel=1e-6, abs=1e-9)


def test_univariate_and_summary_match_brute_force(spark, sf001):
    fact = jobs.fact_table(spark, sf001)
    uni = {(r["feature"], r["term"]): r for r in jobs.logit_univariate(spark, sf001).collect()}
    summ = {r["model"]: r for r in jobs.logit_summary(spark, sf001).collect()}
    for f in models.FEATURES:
        x, y = _design(fact, [f])
        beta, se, ll = newton(x, y)
        assert uni[(f, f)]["coef"] == pytest.approx(beta[1], rel=1e-6, abs=1e-9)
        assert uni[(f, f)]["n_rows"] == len(y)
        assert summ[f]["log_likelihood"] == pytest.approx(ll, rel=1e-9)
        p0 = y.mean()
        ll0 = len(y) * (p0 * math.log(p0) + (1 - p0) * math.log(1 - p0))
        assert summ[f]["null_log_likelihood"] == pytest.approx(ll0, rel=1e-9)
        assert summ[f]["pseudo_r2"] == pytest.approx(1 - ll / ll0, rel=1e-6)
    assert summ[models.MULTIVARIATE]["df_model"] == 5


def test_rankings_predictions_and_curves(spark, sf001):
    coefs = {r["term"]: r["coef"] for r in jobs.logit_multivariate(spark, sf001).collect()}
    ranking = sorted(jobs.coefficient_ranking(spark, sf001).collect(), key=lambda r: r["rank"])
    assert [r["term"] for r in ranking] == sorted(models.FEATURES, key=lambda t: coefs[t])
    odds = sorted(jobs.odds_ratios(spark, sf001).collect(), key=lambda r: r["rank"])
    assert [r["odds_ratio"] for r in odds] == pytest.approx(sorted(math.exp(coefs[t]) for t in models.FEATURES))
    fact = jobs.fact_table(spark, sf001)
    pred = jobs.logit_predict(spark, sf001)
    assert pred.count() == fact.count()
    assert pred.filter("probability <= 0 OR probability >= 1").count() == 0
    pdp = jobs.partial_dependence_all(spark, sf001).collect()
    assert {r["feature"] for r in pdp} == set(models.PDP_FEATURES)
    means = {r["feature"]: r["mean"] for r in jobs.feature_means(spark, sf001).collect()}
    for r in pdp[:20]:
        eta = coefs[INTERCEPT] + sum(
            coefs[f] * (r["value"] if f == r["feature"] else means[f]) for f in models.FEATURES
        )
        assert r["predicted_probability"] == pytest.approx(1 / (1 + math.exp(-eta)), rel=1e-9)


def test_separated_and_tiny_groups_give_no_fit(spark):
    # Made-up design rows: group a is perfectly separated, group b has too few rows.
    rows = [("a", [1.0, float(i)], 1.0 if i > 5 else 0.0) for i in range(12)]
    rows += [("b", [1.0, 1.0], 1.0), ("b", [1.0, 2.0], 0.0)]
    rng = np.random.default_rng(3)
    for i in range(200):
        v = float(rng.normal())
        rows.append(("c", [1.0, v], float(rng.random() < 1 / (1 + math.exp(-0.5 - v)))))
    design = spark.createDataFrame(rows, "g string, x array<double>, y double")
    fits = fit_logit_models(design, ["g"], [INTERCEPT, "v"])
    assert not fits[("a",)].exists
    assert not fits[("b",)].exists
    assert fits[("c",)].exists
    xs = np.array([r[1] for r in rows if r[0] == "c"])
    ys = np.array([r[2] for r in rows if r[0] == "c"])
    beta, _, _ = newton(xs, ys)
    assert fits[("c",)].coef == pytest.approx(beta, rel=1e-6)


def test_by_state_rows_match_single_state_fits(spark, sf001):
    fact = jobs.fact_table(spark, sf001)
    got = jobs.logit_fit_by_state(spark, sf001)
    states = [r[0] for r in got.select("customer_state").distinct().orderBy("customer_state").limit(2).collect()]
    for s in states:
        x, y = _design(fact.filter(F.col("customer_state") == s), models.FEATURES)
        beta, _, _ = newton(x, y)
        rows = {r["term"]: r for r in got.filter(F.col("customer_state") == s).collect()}
        assert rows[INTERCEPT]["n_rows"] == len(y)
        assert rows["delay_days"]["coef"] == pytest.approx(beta[2], rel=1e-5, abs=1e-8)


def test_design_frame_drops_incomplete_rows(spark):
    df = spark.createDataFrame([(1.0, None, 5), (2.0, 3.0, 4), (float("nan"), 1.0, 1)], "a double, b double, review_score int")
    assert design_frame(df, ["a", "b"], satisfied()).count() == 1
