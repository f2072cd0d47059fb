"""Descriptive statistics of the fact table, all as distributed aggregates.

Pairwise statistics are computed in long form: each row emits one record per column pair
and a partial aggregate folds them per task, so the shuffle carries a few hundred rows per
task whatever the table size. Central moments (``regr_sxx`` and friends) are merged with
Welford updates, which keeps constant columns at exactly zero variance.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.plans.fact import with_fact_sql

MODEL_FEATURES: tuple[str, ...] = (
    "delivery_time_days", "delay_days", "is_late", "price_total", "nb_items",
)

CORRELATION_COLUMNS: tuple[str, ...] = (
    "customer_zip_code_prefix", "nb_items", "nb_sellers", "price_total", "freight_total",
    "payment_value", "payment_installments", "review_score", "customer_lat", "customer_lon",
    "seller_lat", "seller_lon", "delivery_time_days", "estimated_delivery_time_days",
    "delay_days", "is_late", "distance_km", "purchase_year", "purchase_month",
)

TREND_X_COLUMNS: tuple[str, ...] = ("delivery_time_days", "distance_km", "price_total")

Z_95 = 1.959964


def _num(c: str) -> F.Column:
    x = F.col(c).cast("double")
    return F.when(~F.isnan(x), x)


def long_features(df: DataFrame, features: tuple[str, ...], name: str = "feature") -> DataFrame:
    """One row per (row, feature) with the feature's value as a double (NaN as null)."""
    arr = F.array(*[F.struct(F.lit(f).alias(name), _num(f).alias("value")) for f in features])
    return df.select(F.explode(arr).alias("_s")).select(f"_s.{name}", "_s.value")


def correlation_matrix(df: DataFrame, columns: tuple[str, ...] = CORRELATION_COLUMNS) -> DataFrame:
    """Pearson r of every ordered pair, each pair over the rows where both are known.

    Each row becomes one record per unordered pair, picked by index from one array of its
    values (so the generated code stays small whatever the number of columns); the pair
    moments are folded by a partial aggregate and mirrored at the end.
    """
    k = len(columns)
    pairs = [(i, j) for i in range(k) for j in range(i, k)]
    values = F.array(*[_num(c) for c in columns])
    pair_idx = F.arrays_zip(
        F.array(*[F.lit(i) for i, _ in pairs]).alias("i"),
        F.array(*[F.lit(j) for _, j in pairs]).alias("j"),
    )
    v = F.col("_v")
    moments = (
        df.select(values.alias("_v"), F.explode(pair_idx).alias("p"))
        .select("p.i", "p.j", v[F.col("p.i")].alias("x"), v[F.col("p.j")].alias("y"))
        .groupBy("i", "j")
        .agg(
            F.regr_count("y", "x").alias("n"),
            F.regr_sxx("y", "x").alias("sxx"),
            F.regr_syy("y", "x").alias("syy"),
            F.regr_sxy("y", "x").alias("sxy"),
        )
    )
    r = F.when(
        (F.col("n") >= 2) & (F.col("sxx") > 0) & (F.col("syy") > 0),
        F.col("sxy") / F.sqrt(F.col("sxx") * F.col("syy")),
    )
    r = F.when(r > 1, F.lit(1.0)).when(r < -1, F.lit(-1.0)).otherwise(r)
    names = F.array(*[F.lit(c) for c in columns])
    half = moments.select("i", "j", r.alias("r"), F.col("n").cast("bigint").alias("n"))
    both = F.filter(
        F.array(
            F.struct(F.col("i").alias("a"), F.col("j").alias("b")),
            F.when(F.col("i") != F.col("j"), F.struct(F.col("j").alias("a"), F.col("i").alias("b"))),
        ),
        lambda e: e.isNotNull(),
    )
    return half.select(F.explode(both).alias("e"), "r", "n").select(
        F.element_at(names, F.col("e.a") + 1).alias("col_x"),
        F.element_at(names, F.col("e.b") + 1).alias("col_y"),
        "r",
        "n",
    )


def _trend_moments(df: DataFrame, x_columns: tuple[str, ...], y: str) -> DataFrame:
    arr = F.array(*[
        F.struct(F.lit(c).alias("x_column"), _num(c).alias("x"), _num(y).alias("y"))
        for c in x_columns
    ])
    return (
        df.select(F.explode(arr).alias("t"))
        .select("t.*")
        .groupBy("x_column")
        .agg(
            F.regr_count("y", "x").cast("bigint").alias("n"),
            F.regr_avgx("y", "x").alias("x_mean"),
            F.regr_avgy("y", "x").alias("y_mean"),
            F.regr_sxx("y", "x").alias("sxx"),
            F.regr_syy("y", "x").alias("syy"),
            F.regr_sxy("y", "x").alias("sxy"),
            F.min(F.when(F.col("y").isNotNull(), F.col("x"))).alias("x_min"),
            F.max(F.when(F.col("y").isNotNull(), F.col("x"))).alias("x_max"),
        )
        .withColumn(
            "slope", F.when((F.col("n") >= 2) & (F.col("sxx") > 0), F.col("sxy") / F.col("sxx"))
        )
        .withColumn("intercept", F.col("y_mean") - F.col("slope") * F.col("x_mean"))
    )


def linear_trends(df: DataFrame, x_columns: tuple[str, ...] = TREND_X_COLUMNS, y: str = "review_score") -> DataFrame:
    """Ordinary least-squares line of ``y`` on each x column, over rows where both are known."""
    return _trend_moments(df, x_columns, y).select(
        "x_column", "n", "x_mean", "y_mean", "slope", "intercept"
    )


def trend_bands(
    df: DataFrame, x_columns: tuple[str, ...] = TREND_X_COLUMNS, y: str = "review_score", points: int = 100
) -> DataFrame:
    """Each trend line at ``points`` x values across its range, with a 95% mean-response band."""
    m = _trend_moments(df, x_columns, y)
    idx = F.explode(F.sequence(F.lit(0), F.lit(points - 1))).alias("idx")
    g = m.select("*", idx)
    step = (F.col("x_max") - F.col("x_min")) / F.lit(max(points - 1, 1))
    x = F.col("x_min") + F.col("idx") * step
    y_hat = F.col("intercept") + F.col("slope") * F.col("x")
    s2 = (F.col("syy") - F.col("sxy") * F.col("sxy") / F.col("sxx")) / (F.col("n") - 2)
    ok = (F.col("n") >= 3) & (F.col("sxx") > 0)
    half = F.lit(Z_95) * F.sqrt(F.greatest(s2, F.lit(0.0))) * F.sqrt(
        F.lit(1.0) / F.col("n") + F.pow(F.col("x") - F.col("x_mean"), 2) / F.col("sxx")
    )
    return (
        g.withColumn("x", x)
        .withColumn("y_hat", y_hat)
        .withColumn("_half", F.when(ok, half))
        .select(
            "x_column",
            F.col("idx").cast("int").alias("idx"),
            "x",
            "y_hat",
            (F.col("y_hat") - F.col("_half")).alias("lower"),
            (F.col("y_hat") + F.col("_half")).alias("upper"),
        )
    )


def _poisson1(u: F.Column) -> F.Column:
    """Poisson(1) draw by inverting its CDF: the weight of a row in one bootstrap resample."""
    expr = None
    cdf = 0.0
    for k in range(12):
        cdf += math.exp(-1.0) / math.factorial(k)
        expr = F.when(u < cdf, F.lit(k)) if expr is None else expr.when(u < cdf, F.lit(k))
    return expr.otherwise(F.lit(12)).cast("double")


def trend_bands_bootstrap(
    df: DataFrame,
    x_columns: tuple[str, ...] = TREND_X_COLUMNS,
    y: str = "review_score",
    points: int = 100,
    n_boot: int = 200,
    level: float = 0.95,
    seed: int = 7,
) -> DataFrame:
    """Percentile bootstrap bands of each trend line, as resampling charts draw them.

    Uses the Poisson bootstrap: every row carries an independent Poisson(1) weight in each
    of ``n_boot`` replicates, which matches resampling with replacement for large tables and
    needs no global row count or shuffle of rows. Each replicate's weighted line is one
    group of a partial aggregate; the band is the percentile of the replicate lines at each
    grid x.
    """
    base = _trend_moments(df, x_columns, y)
    arr = F.array(*[
        F.struct(F.lit(c).alias("x_column"), _num(c).alias("x"), _num(y).alias("y"))
        for c in x_columns
    ])
    rows = (
        df.select(F.explode(arr).alias("t")).select("t.*")
        .filter(F.col("x").isNotNull() & F.col("y").isNotNull())
        .select("*", F.explode(F.sequence(F.lit(0), F.lit(n_boot - 1))).alias("b"))
        .withColumn("u", F.rand(seed))  # one draw per weight, compared with every step below
        .withColumn("w", _poisson1(F.col("u")))
        .filter(F.col("w") > 0)
    )
    fits = rows.groupBy("x_column", "b").agg(
        F.sum("w").alias("sw"),
        F.sum(F.col("w") * F.col("x")).alias("swx"),
        F.sum(F.col("w") * F.col("y")).alias("swy"),
        F.sum(F.col("w") * F.col("x") * F.col("x")).alias("swxx"),
        F.sum(F.col("w") * F.col("x") * F.col("y")).alias("swxy"),
    )
    sxx = F.col("swxx") - F.col("swx") * F.col("swx") / F.col("sw")
    sxy = F.col("swxy") - F.col("swx") * F.col("swy") / F.col("sw")
    fits = fits.withColumn("b_slope", F.when(sxx > 0, sxy / sxx)).withColumn(
        "b_intercept", F.col("swy") / F.col("sw") - F.col("b_slope") * F.col("swx") / F.col("sw")
    )
    grid = base.select(
        "x_column", "slope", "intercept", "x_min", "x_max",
        F.explode(F.sequence(F.lit(0), F.lit(points - 1))).alias("idx"),
    ).withColumn(
        "x", F.col("x_min") + F.col("idx") * (F.col("x_max") - F.col("x_min")) / F.lit(max(points - 1, 1))
    )
    lo, hi = (1 - level) / 2, 1 - (1 - level) / 2
    curves = grid.join(fits.select("x_column", "b_slope", "b_intercept"), "x_column").withColumn(
        "b_y", F.col("b_intercept") + F.col("b_slope") * F.col("x")
    )
    return curves.groupBy("x_column", "idx", "x", "slope", "intercept").agg(
        F.percentile("b_y", F.array(F.lit(lo), F.lit(hi))).alias("_band"),
        F.count("b_y").alias("replicates"),
    ).select(
        "x_column",
        F.col("idx").cast("int").alias("idx"),
        "x",
        (F.col("intercept") + F.col("slope") * F.col("x")).alias("y_hat"),
        F.col("_band")[0].alias("lower"),
        F.col("_band")[1].alias("upper"),
        F.col("replicates").cast("bigint").alias("replicates"),
    )


def feature_means(df: DataFrame, features: tuple[str, ...] = MODEL_FEATURES) -> DataFrame:
    """Count and mean of each feature's non-null values, column by column."""
    return (
        long_features(df, features)
        .groupBy("feature")
        .agg(F.count("value").alias("n"), F.avg("value").alias("mean"))
    )


def feature_cardinality(df: DataFrame, features: tuple[str, ...] = MODEL_FEATURES) -> DataFrame:
    """Exact distinct non-null values per feature, compared as numbers; 0 if all are null."""
    return (
        long_features(df, features)
        .groupBy("feature")
        .agg(F.count_distinct("value").cast("bigint").alias("distinct_values"))
    )


def _sketch_input(df: DataFrame, c: str) -> F.Column:
    """HLL sketches take text and integers; other values are counted by their text form."""
    dt = df.schema[c].dataType.simpleString()
    return F.col(c) if dt in ("string", "bigint", "int", "binary") else F.col(c).cast("string")


def feature_cardinality_approx(df: DataFrame, columns: tuple[str, ...], lg_k: int = 14) -> DataFrame:
    """HyperLogLog estimate of distinct non-null values per column (exact text compare).

    ``lg_k`` 14 gives 2^14 buckets, a relative standard error near 0.8%, well inside 5%.
    Each sketch is one mergeable binary buffer per task, so neither a hot value nor a
    large table moves any values through the shuffle.
    """
    aggs = [
        F.hll_sketch_estimate(F.hll_sketch_agg(_sketch_input(df, c), lg_k)).alias(f"c{i}")
        for i, c in enumerate(columns)
    ]
    wide = df.agg(*aggs)
    arr = F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(f"c{i}").cast("bigint").alias("estimate"))
        for i, c in enumerate(columns)
    ])
    return wide.select(F.explode(arr).alias("s")).select("s.*")


def feature_quantiles_approx(
    df: DataFrame,
    features: tuple[str, ...] = MODEL_FEATURES,
    qs: tuple[float, ...] = (0.01, 0.5, 0.99),
    accuracy: int = 10_000,
) -> DataFrame:
    """Greenwald-Khanna quantiles in one pass; rank error at most ``n / accuracy``."""
    agg = (
        long_features(df, features)
        .groupBy("feature")
        .agg(
            F.count("value").alias("n"),
            F.percentile_approx("value", list(qs), accuracy).alias("_v"),
        )
    )
    arr = F.array(*[F.struct(F.lit(q).alias("q"), F.col("_v")[i].alias("value")) for i, q in enumerate(qs)])
    return agg.select("feature", "n", F.explode(arr).alias("s")).select(
        "feature", F.col("s.q").alias("q"), "n", F.when(F.col("n") > 0, F.col("s.value")).alias("value")
    )


def distinct_feature_values(df: DataFrame, features: tuple[str, ...] = MODEL_FEATURES) -> DataFrame:
    """Sorted distinct non-null values of each feature with their 0-based position."""
    from orderlens.operators.ranking import sorted_positions

    d = long_features(df, features).filter(F.col("value").isNotNull()).distinct()
    return sorted_positions(d, "feature", "value").select("feature", "idx", "value")


# --- Reference SQL (DuckDB) over the raw tables. ---


def _correlation_sql(columns: tuple[str, ...]) -> str:
    k = len(columns)
    aggs, rows = [], []
    for i in range(k):
        for j in range(i, k):
            x, y = f"CAST({columns[i]} AS DOUBLE)", f"CAST({columns[j]} AS DOUBLE)"
            aggs += [
                f"regr_count({y}, {x}) AS n_{i}_{j}", f"regr_sxx({y}, {x}) AS sxx_{i}_{j}",
                f"regr_syy({y}, {x}) AS syy_{i}_{j}", f"regr_sxy({y}, {x}) AS sxy_{i}_{j}",
            ]
    for i in range(k):
        for j in range(k):
            a, b = min(i, j), max(i, j)
            r = (
                f"CASE WHEN n_{a}_{b} >= 2 AND sxx_{a}_{b} > 0 AND syy_{a}_{b} > 0 "
                f"THEN greatest(-1.0, least(1.0, sxy_{a}_{b} / sqrt(sxx_{a}_{b} * syy_{a}_{b}))) END"
            )
            rows.append(
                f"SELECT '{columns[i]}' AS col_x, '{columns[j]}' AS col_y, {r} AS r, "
                f"CAST(n_{a}_{b} AS BIGINT) AS n FROM m"
            )
    return with_fact_sql(f", m AS (SELECT {', '.join(aggs)} FROM fact)\n" + "\nUNION ALL ".join(rows))


CORRELATION_MATRIX_SQL = _correlation_sql(CORRELATION_COLUMNS)

_TREND_MOMENTS_SQL = ", t AS (" + " UNION ALL ".join(
    f"SELECT '{c}' AS x_column, CAST({c} AS DOUBLE) AS x, CAST(review_score AS DOUBLE) AS y FROM fact "
    f"WHERE {c} IS NOT NULL AND review_score IS NOT NULL"
    for c in TREND_X_COLUMNS
) + """), mo AS (
  SELECT x_column, CAST(count(*) AS BIGINT) AS n, avg(x) AS x_mean, avg(y) AS y_mean,
    regr_sxx(y, x) AS sxx, regr_syy(y, x) AS syy, regr_sxy(y, x) AS sxy,
    min(x) AS x_min, max(x) AS x_max
  FROM t GROUP BY x_column
), lines AS (
  SELECT *, CASE WHEN n >= 2 AND sxx > 0 THEN sxy / sxx END AS slope FROM mo
), fitted AS (SELECT *, y_mean - slope * x_mean AS intercept FROM lines)
"""

LINEAR_TRENDS_SQL = with_fact_sql(
    _TREND_MOMENTS_SQL + "SELECT x_column, n, x_mean, y_mean, slope, intercept FROM fitted"
)

TREND_BANDS_SQL = with_fact_sql(_TREND_MOMENTS_SQL + f"""
, g AS (
  SELECT f.*, CAST(i.idx AS INTEGER) AS idx, f.x_min + i.idx * ((f.x_max - f.x_min) / 99.0) AS x
  FROM fitted f, (SELECT range AS idx FROM range(100)) i
), b AS (
  SELECT *, intercept + slope * x AS y_hat,
    CASE WHEN n >= 3 AND sxx > 0 THEN {Z_95} * sqrt(greatest((syy - sxy * sxy / sxx) / (n - 2), 0.0))
      * sqrt(1.0 / n + (x - x_mean) * (x - x_mean) / sxx) END AS half
  FROM g
)
SELECT x_column, idx, x, y_hat, y_hat - half AS lower, y_hat + half AS upper FROM b
""")

_LONG_FEATURES_SQL = ", lf AS (" + " UNION ALL ".join(
    f"SELECT '{f}' AS feature, CAST({f} AS DOUBLE) AS value FROM fact" for f in MODEL_FEATURES
) + ")\n"

FEATURE_MEANS_SQL = with_fact_sql(
    _LONG_FEATURES_SQL
    + "SELECT feature, CAST(count(value) AS BIGINT) AS n, avg(value) AS mean FROM lf GROUP BY feature"
)

FEATURE_CARDINALITY_SQL = with_fact_sql(
    _LONG_FEATURES_SQL
    + "SELECT feature, CAST(count(DISTINCT value) AS BIGINT) AS distinct_values FROM lf GROUP BY feature"
)

FEATURE_QUANTILES_SQL = with_fact_sql(
    _LONG_FEATURES_SQL
    + ", qv AS (SELECT feature, quantile_cont(value, 0.01) AS q01, quantile_cont(value, 0.99) AS q99 "
    "FROM lf WHERE value IS NOT NULL GROUP BY feature), fl AS (SELECT DISTINCT feature FROM lf)\n"
    "SELECT fl.feature, CAST(0.01 AS DOUBLE) AS q, qv.q01 AS value FROM fl LEFT JOIN qv ON fl.feature = qv.feature "
    "UNION ALL SELECT fl.feature, CAST(0.99 AS DOUBLE), qv.q99 FROM fl LEFT JOIN qv ON fl.feature = qv.feature"
)

DISTINCT_FEATURE_VALUES_SQL = with_fact_sql(
    _LONG_FEATURES_SQL
    + ", dv AS (SELECT DISTINCT feature, value FROM lf WHERE value IS NOT NULL)\n"
    "SELECT feature, CAST(row_number() OVER (PARTITION BY feature ORDER BY value) - 1 AS BIGINT) AS idx, "
    "value FROM dv"
)
