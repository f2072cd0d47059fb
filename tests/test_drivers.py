"""The division of explained satisfaction beside fits made one by one with numpy."""

from __future__ import annotations

from itertools import permutations

import numpy as np
import pytest

from orderlens.plans.drivers import FACTORS, satisfaction_drivers

SCHEMA = "delivery_time_days long, delay_days long, is_late int, distance_km double, price_total double, nb_items long, review_score long"


def explained(x, y):
    """McFadden's R² of a logistic fit by Newton steps."""
    x = np.column_stack([np.ones(len(y)), *x])
    beta = np.zeros(x.shape[1])
    for _ in range(30):
        p = 1 / (1 + np.exp(-x @ beta))
        beta += np.linalg.solve(x.T @ (x * (p * (1 - p))[:, None]), x.T @ (y - p))
    p, m = 1 / (1 + np.exp(-x @ beta)), y.mean()
    likelihood = lambda q: np.sum(y * np.log(q) + (1 - y) * np.log(1 - q))
    return 1 - likelihood(p) / likelihood(np.full(len(y), m))


def test_contributions_are_mean_gains_over_all_sequences(spark):
    rng = np.random.default_rng(3)
    time, delay = rng.integers(1, 40, 700), rng.integers(-10, 8, 700)
    km, price, items = rng.random(700) * 900, rng.random(700) * 200, rng.integers(1, 4, 700)
    score = np.clip(6 - time // 10 - (delay > 0) * 2 - rng.integers(0, 3, 700), 1, 5)
    rows = [tuple(v.item() for v in r) for r in zip(time, delay, (delay > 0).astype(int), km, price, items, score)]
    odd = [(None, 1, 1, 1.0, 1.0, 1, 5), (3, 1, 1, None, 1.0, 1, 5), (3, 1, 1, float("nan"), 1.0, 1, 5)]
    got = {r["factor"]: r for r in satisfaction_drivers(spark.createDataFrame(rows + odd, SCHEMA)).collect()}
    columns = dict(zip(["delivery_time_days", "delay_days", "is_late", "distance_km", "price_total", "nb_items"], zip(*rows)))
    r2 = lambda names: explained([np.array(columns[f], float) for n in names for f in FACTORS[n]], (score >= 4).astype(float)) if names else 0.0
    known = {}
    for order in permutations(FACTORS):
        for i in range(5):
            known.setdefault(frozenset(order[:i]), r2(order[:i]))
    every = frozenset(FACTORS)
    for name in FACTORS:
        gains = [known[frozenset(o[: o.index(name) + 1])] - known[frozenset(o[: o.index(name)])] for o in permutations(FACTORS)]
        want = (known[frozenset([name])], known[every] - known[every - {name}], np.mean(gains), np.mean(gains) / known[every])
        assert tuple(got[name])[1:] == pytest.approx(want, rel=1e-5, abs=1e-8)
    assert sum(r["share"] for r in got.values()) == pytest.approx(1)


def test_without_a_finite_fit_the_figures_are_null(spark):
    rows = [(i, i % 5 - 3, int(i % 5 > 3), 1.0 * i, 2.0 * i % 7, i % 3 + 1, 5) for i in range(40)]
    got = satisfaction_drivers(spark.createDataFrame(rows, SCHEMA)).collect()
    assert sorted(tuple(r) for r in got) == sorted((name, None, None, None, None) for name in FACTORS)
    assert len(satisfaction_drivers(spark.createDataFrame([], SCHEMA)).collect()) == 4
