"""How much of buyers' satisfaction delivery time, lateness, distance and order size explain."""

from __future__ import annotations

import math
from itertools import combinations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.functions.missing import nan_to_null
from orderlens.operators.logit import Window, fit_logit_windows, satisfied

FACTORS = {
    "delivery_time": ["delivery_time_days"], "lateness": ["delay_days", "is_late"],
    "distance": ["distance_km"], "order": ["price_total", "nb_items"],
}


def satisfaction_drivers(fact: DataFrame) -> DataFrame:
    """Divide what a logistic model of satisfaction explains among the ``FACTORS``.

    What a set of factors explains is the gain in log-likelihood over a model without features, as
    a share of the latter (McFadden's R²). A factor's ``contribution`` is its mean gain over all
    orders in which the factors can be added, so the contributions add up to the whole, and
    units play no part. All sets are fitted in the same passes over the same rows. Without a
    finite, unique fit of all factors, the figures are null.
    """
    features = [f for group in FACTORS.values() for f in group]
    complete = F.lit(True)
    for feature in features:
        complete &= nan_to_null(F.col(feature).cast("double")).isNotNull()
    x = F.array(F.lit(1.0), *(F.col(f).cast("double") for f in features))
    design = fact.where(complete).select(F.lit(0).alias("period"), x.alias("x"), satisfied().cast("double").alias("y"))
    sets = [frozenset(s) for size in range(1, len(FACTORS) + 1) for s in combinations(FACTORS, size)]
    columns = lambda s: [0, *(features.index(f) + 1 for name in FACTORS if name in s for f in FACTORS[name])]
    fits = fit_logit_windows(design, {(s,): Window(columns(s)) for s in sets}, ["intercept", *features])
    schema = "factor string, alone double, added_last double, contribution double, share double"
    every = frozenset(FACTORS)
    full = fits[every,]
    if not full.exists:
        return fact.sparkSession.createDataFrame([(name, None, None, None, None) for name in FACTORS], schema)
    ones, zeros = full.n_pos, full.n_rows - full.n_pos
    least = ones * math.log(ones / full.n_rows) + zeros * math.log(zeros / full.n_rows)
    r2 = {s: 1 - fits[s,].log_likelihood / least for s in sets} | {frozenset(): 0.0}
    rows = []
    for name in FACTORS:
        gains = {s: r2[s | {name}] - r2[s] for s in r2 if name not in s}
        orders = lambda s: math.factorial(len(s)) * math.factorial(len(FACTORS) - 1 - len(s))
        mean = sum(gain * orders(s) for s, gain in gains.items()) / math.factorial(len(FACTORS))
        rows.append((name, r2[frozenset([name])], gains[every - {name}], mean, mean / r2[every] if r2[every] else None))
    return fact.sparkSession.createDataFrame(rows, schema)
