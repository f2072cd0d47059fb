"""Satisfaction models: logistic fits, their summaries, scores and response curves.

All fits read the uncleaned fact table by default, so unreviewed orders train as not
satisfied; ``logit_multivariate_reviewed`` shows the fit without that bias. Results are
small DataFrames built from the fitted statistics; scoring stays a column expression, so
it runs inside whole-stage code generation over any number of rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.functions.missing import nan_to_null
from orderlens.operators.logit import (
    INTERCEPT,
    CollinearFeatures,
    LogitFit,
    NoFiniteFit,
    Window,
    coefficient_rows,
    design_frame,
    fit_logit_models,
    fit_logit_windows,
    probability,
    satisfied,
    summary_row,
)
from orderlens.operators.quantiles import exact_quantiles
from orderlens.operators.stats import MODEL_FEATURES

FEATURES = list(MODEL_FEATURES)
TERMS = [INTERCEPT, *FEATURES]
MULTIVARIATE = "multivariate"

COEF_SCHEMA = (
    "term string, coef double, std_err double, z double, p_value double, "
    "ci_lower double, ci_upper double"
)


def _require(fit: LogitFit, what: str) -> LogitFit:
    if not fit.exists:
        kind = CollinearFeatures if fit.why_not == "collinear features" else NoFiniteFit
        raise kind(f"{what}: the {fit.n_rows} rows allow no finite, unique estimate: {fit.why_not}")
    return fit


def fit_multivariate(fact: DataFrame) -> LogitFit:
    """The five-feature fit over rows complete in all five."""
    fits = fit_logit_models(design_frame(fact, FEATURES, satisfied()), [], TERMS)
    return _require(fits[()], "multivariate satisfaction fit")


def shared_design(fact: DataFrame, period: F.Column) -> DataFrame:
    """Design rows for models that overlap: ``period``, ``x`` with nulls kept, and ``y``."""
    x = F.array(F.lit(1.0), *[nan_to_null(F.col(f).cast("double")) for f in FEATURES])
    return fact.select(period.cast("int").alias("period"), x.alias("x"), satisfied().cast("double").alias("y"))


def fit_all(fact: DataFrame, include_multivariate: bool = True) -> dict[str, LogitFit]:
    """Multivariate and one-feature fits in the same Newton passes, over one copy of the rows."""
    windows = {(f,): Window([0, i]) for i, f in enumerate(FEATURES, 1)}
    if include_multivariate:
        windows[(MULTIVARIATE,)] = Window(list(range(len(TERMS))))
    fits = {key[0]: fit for key, fit in fit_logit_windows(shared_design(fact, F.lit(0)), windows, TERMS).items()}
    if include_multivariate:
        _require(fits[MULTIVARIATE], "multivariate satisfaction fit")
    return fits


def logit_multivariate(fact: DataFrame) -> DataFrame:
    fit = fit_multivariate(fact)
    return fact.sparkSession.createDataFrame(coefficient_rows(fit), COEF_SCHEMA)


def logit_univariate(fact: DataFrame) -> DataFrame:
    fits = fit_all(fact, include_multivariate=False)
    rows = []
    for f in FEATURES:
        fit = fits[f]
        if not fit.n_rows:
            continue
        for term, b, s in zip(fit.terms, fit.coef, fit.std_err if fit.std_err is not None else [None] * len(fit.terms)):
            rows.append((f, term, float(b), None if s is None else float(s), fit.n_rows, fit.converged))
    return fact.sparkSession.createDataFrame(
        rows, "feature string, term string, coef double, std_err double, n_rows bigint, converged boolean"
    )


def logit_summary(fact: DataFrame) -> DataFrame:
    fits = fit_all(fact)
    rows = [summary_row(name, fits[name]) for name in [MULTIVARIATE, *FEATURES] if fits[name].n_rows]
    return fact.sparkSession.createDataFrame(
        rows,
        "model string, n_rows bigint, df_model int, df_resid bigint, log_likelihood double, "
        "null_log_likelihood double, pseudo_r2 double, llr double, llr_p_value double, converged boolean",
    )


def coefficients(fit: LogitFit) -> dict[str, float]:
    return {t: float(b) for t, b in zip(fit.terms, fit.coef)}


def logit_predict(fact: DataFrame, coefs: dict[str, float] | None = None) -> DataFrame:
    """Probability of satisfaction for every fact row (null when a feature is missing)."""
    coefs = coefs or coefficients(fit_multivariate(fact))
    return fact.select("order_id", probability(coefs, FEATURES).alias("probability"))


def coefficient_ranking(fact: DataFrame, coefs: dict[str, float] | None = None) -> DataFrame:
    """Feature coefficients, rank 1 for the most negative; ties by term."""
    coefs = coefs or coefficients(fit_multivariate(fact))
    items = sorted((b, t) for t, b in coefs.items() if t != INTERCEPT)
    rows = [(i + 1, t, b) for i, (b, t) in enumerate(items)]
    return fact.sparkSession.createDataFrame(rows, "rank int, term string, coef double")


def odds_ratios(fact: DataFrame, coefs: dict[str, float] | None = None) -> DataFrame:
    """``exp(coef)`` of each feature, rank 1 for the smallest; ties by term."""
    import math

    coefs = coefs or coefficients(fit_multivariate(fact))
    items = sorted((math.exp(b), t) for t, b in coefs.items() if t != INTERCEPT)
    rows = [(i + 1, t, v) for i, (v, t) in enumerate(items)]
    return fact.sparkSession.createDataFrame(rows, "rank int, term string, odds_ratio double")


def logit_multivariate_reviewed(reviewed: DataFrame) -> DataFrame:
    """The multivariate fit on delivered, reviewed orders only."""
    fit = fit_multivariate(reviewed)
    rows = [(*r, fit.n_rows) for r in coefficient_rows(fit)]
    return reviewed.sparkSession.createDataFrame(rows, COEF_SCHEMA + ", n_rows bigint")


def logit_fit_by_state(fact: DataFrame, state_col: str = "customer_state") -> DataFrame:
    """The multivariate fit per buyer state, all states in the same Newton passes.

    A state whose fit does not exist (too few rows, one class, separation, collinearity)
    contributes no rows; the other states are unaffected.
    """
    design = design_frame(fact.filter(F.col(state_col).isNotNull()), FEATURES, satisfied(), [state_col])
    fits = fit_logit_models(design, [state_col], TERMS)
    rows = []
    for (state,), fit in sorted(fits.items()):
        if not fit.exists:
            continue
        for r in coefficient_rows(fit):
            term, coef, se, z, p, lo, hi = r
            rows.append((state, term, fit.n_rows, coef, se, z, p, lo, hi))
    return fact.sparkSession.createDataFrame(
        rows,
        "customer_state string, term string, n_rows bigint, coef double, std_err double, z double, "
        "p_value double, ci_lower double, ci_upper double",
    )


# --- What-if rows and partial dependence ---------------------------------------------


def default_grids(fact: DataFrame, features: list[str], n_points: int = 100) -> dict[str, list[float]]:
    """Default sweep of each feature, for all features in shared passes.

    Up to five distinct values are used as they are (one pass counts each feature's
    distinct values); otherwise ``n_points`` values evenly spaced from the 0.01
    to the 0.99 quantile, ends included (one exact quantile search for all features).
    """
    from orderlens.operators.stats import long_features

    long = long_features(fact, tuple(features)).filter(F.col("value").isNotNull())
    counts = {
        r["feature"]: r["n"]
        for r in long.groupBy("feature").agg(F.count_distinct("value").alias("n")).collect()
    }
    small = [f for f in features if counts.get(f, 0) <= 5]
    grids: dict[str, list[float]] = {f: [] for f in features}
    if small:
        rows = long.filter(F.col("feature").isin(*small)).distinct().collect()
        for r in rows:
            grids[r["feature"]].append(float(r["value"]))
        for f in small:
            grids[f].sort()
    large = [f for f in features if f not in small]
    if large:
        qs = exact_quantiles(long.filter(F.col("feature").isin(*large)), (0.01, 0.99))
        for f in large:
            lo, hi = qs[(f, 0.01)], qs[(f, 0.99)]
            grids[f] = [lo] if n_points == 1 else [lo + i * (hi - lo) / (n_points - 1) for i in range(n_points)]
    return grids


def _grid_values(fact: DataFrame, feature: str, grid: list[float] | None, n_points: int) -> list[float]:
    if grid is not None:
        return [float(v) for v in grid]
    return default_grids(fact, [feature], n_points)[feature]


def feature_mean_values(fact: DataFrame) -> dict[str, float | None]:
    row = fact.agg(*[F.avg(F.col(f).cast("double")).alias(f) for f in FEATURES]).collect()[0]
    return {f: row[f] for f in FEATURES}


def scenario_grid(
    fact: DataFrame, feature: str, grid: list[float] | None = None, n_points: int = 100,
    means: dict[str, float | None] | None = None,
) -> DataFrame:
    """Mean row of the five features repeated once per grid value of ``feature``."""
    if feature not in FEATURES:
        raise ValueError(f"unknown model feature {feature!r}; expected one of {FEATURES}")
    means = means or feature_mean_values(fact)
    values = _grid_values(fact, feature, grid, n_points)
    return _scenario_rows(fact, feature, values, means)


def _scenario_rows(fact: DataFrame, feature: str, values: list[float], means: dict) -> DataFrame:
    rows = [
        (feature, i, *[(v if f == feature else means[f]) for f in FEATURES])
        for i, v in enumerate(values)
    ]
    return fact.sparkSession.createDataFrame(
        rows, "feature string, idx int, " + ", ".join(f"{f} double" for f in FEATURES)
    )


def partial_dependence(
    fact: DataFrame, feature: str, grid: list[float] | None = None, n_points: int = 100,
    coefs: dict[str, float] | None = None, means: dict[str, float | None] | None = None,
) -> DataFrame:
    """Predicted probability at the means while ``feature`` sweeps its grid."""
    coefs = coefs or coefficients(fit_multivariate(fact))
    g = scenario_grid(fact, feature, grid, n_points, means)
    return g.select(
        "feature", "idx", F.col(feature).alias("value"),
        probability(coefs, FEATURES).alias("predicted_probability"),
    )


PDP_FEATURES = ("delivery_time_days", "delay_days", "price_total", "nb_items")


def scenario_grids(fact: DataFrame, features: tuple[str, ...], n_points: int = 100) -> DataFrame:
    """``scenario_grid`` of several features with their default grids, in one frame."""
    means = feature_mean_values(fact)
    grids = default_grids(fact, list(features), n_points)
    out = None
    for f in features:
        d = _scenario_rows(fact, f, grids[f], means)
        out = d if out is None else out.unionByName(d)
    return out


def partial_dependence_all(
    fact: DataFrame, features: tuple[str, ...] = PDP_FEATURES, coefs: dict[str, float] | None = None
) -> DataFrame:
    """Partial dependence curves of several features in one long frame."""
    coefs = coefs or coefficients(fit_multivariate(fact))
    g = scenario_grids(fact, features)
    value = F.coalesce(*[F.when(F.col("feature") == f, F.col(f)) for f in features])
    return g.select(
        "feature", "idx", value.alias("value"),
        probability(coefs, FEATURES).alias("predicted_probability"),
    )
