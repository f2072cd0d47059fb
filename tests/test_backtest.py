"""The month-by-month test of the satisfaction model, against a plain version."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from orderlens.operators.logit import NoFiniteFit
from orderlens.plans.backtest import satisfaction_model_backtest
from orderlens.plans.models import FEATURES, logit_multivariate

SCHEMA = "purchase_year_month string, review_score long, " + ", ".join(f"{f} double" for f in FEATURES)


def made_up_rows(months: int, per_month: int) -> list[tuple]:
    """Invented orders whose scores fall with the first two features; some repeat, some lack a value."""
    rng = np.random.default_rng(5)
    rows = []
    for month in range(months):
        for _ in range(per_month):
            x = np.round(rng.normal(size=len(FEATURES)), 1)
            happy = rng.random() < 1 / (1 + np.exp(x[0] + 0.5 * x[1] - 0.4))
            rows.append((f"2020-{month + 1:02}", 5 if happy else rng.choice([1, 2]).item(), *x.tolist()))
    return rows + rows[:40] + [(None, 5, *[1.0] * len(FEATURES)), ("2020-02", 5, None, *[1.0] * (len(FEATURES) - 1))]


def plain_backtest(rows: list[tuple]) -> dict[str, tuple]:
    rows = [r for r in rows if None not in r]
    x = np.array([[1.0, *r[2:]] for r in rows])
    y = np.array([r[1] >= 4 for r in rows], float)
    month, out = np.array([r[0] for r in rows]), {}
    for now in sorted(set(month)):
        train, test = month < now, month == now
        figures = (None, None, None)
        if train.any():
            beta = np.zeros(x.shape[1])
            for _ in range(30):
                p = 1 / (1 + np.exp(-x[train] @ beta))
                beta += np.linalg.solve(x[train].T @ (x[train] * (p * (1 - p))[:, None]), x[train].T @ (y[train] - p))
            p, want = 1 / (1 + np.exp(-x[test] @ beta)), y[test]
            ones, zeros = p[want == 1], p[want == 0]
            pairs = np.sign(np.round(ones[:, None] - zeros, 12))
            figures = p.mean(), ((p - want) ** 2).mean(), (pairs + 1).mean() / 2 if pairs.size else None
        out[now] = (int(train.sum()), int(test.sum()), y[test].mean(), *figures)
    return out


def test_each_month_is_scored_by_earlier_months_only(spark):
    rows = made_up_rows(5, 150)
    rows += [("2020-06", 5, *[0.5] * len(FEATURES))] * 3  # one outcome only
    want = plain_backtest(rows)
    got = {r[0]: tuple(r[1:]) for r in satisfaction_model_backtest(spark.createDataFrame(rows, SCHEMA).repartition(7)).collect()}
    assert set(got) == set(want)
    for month, figures in want.items():
        for a, b in zip(got[month], figures):
            assert (a is None) == (b is None) and (a is None or a == pytest.approx(b, abs=1e-7)), (month, got[month], figures)


def test_months_without_a_fit_have_no_prediction(spark):
    happy = [("2020-01", 5, *[float(i == j) for j in range(len(FEATURES))]) for i in range(12)]
    got = satisfaction_model_backtest(spark.createDataFrame(happy + [("2020-02", 1, *[0.0] * len(FEATURES))], SCHEMA)).collect()
    assert [(r[0], r["train_rows"], r["test_rows"], r["mean_predicted"], r["auc"]) for r in sorted(got)] == [
        ("2020-01", 0, 12, None, None), ("2020-02", 12, 1, None, None)]
    assert satisfaction_model_backtest(spark.createDataFrame([], SCHEMA)).count() == 0


def test_a_fit_that_does_not_exist_says_why(spark):
    rows = spark.createDataFrame(made_up_rows(2, 100), SCHEMA)
    with pytest.raises(NoFiniteFit, match="one outcome"):
        logit_multivariate(rows.withColumn("review_score", F.lit(5)))
    with pytest.raises(NoFiniteFit, match="separates"):
        logit_multivariate(rows.withColumn("review_score", F.when(F.col(FEATURES[0]) > 0, 5).otherwise(1)))
    with pytest.raises(NoFiniteFit, match="collinear"):
        logit_multivariate(rows.withColumn(FEATURES[0], F.col(FEATURES[1]) * 2))
    with pytest.raises(NoFiniteFit, match="too few rows"):
        logit_multivariate(rows.limit(0))
