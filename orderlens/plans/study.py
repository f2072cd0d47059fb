"""The satisfaction study as one job: profile, clean, describe, fit, explain.

Every result is written as its own Parquet table under one output folder; the job returns
an index of what it wrote. The six logistic fits share their Newton passes, and the
fact table is read from a persisted copy so the many small aggregates do not rescan the
raw tables. Of the clean orders only null counts and cohort sizes are wanted, so no second
copy of the values is kept, only which of them are known.
"""

from __future__ import annotations

import math

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.operators import profile, stats
from orderlens.operators.logit import INTERCEPT, coefficient_rows, summary_row
from orderlens.plans import clean as cleaning
from orderlens.plans import models


def _write(df: DataFrame, out_dir: str, name: str) -> DataFrame:
    location = f"{out_dir}/{name}"
    df.write.mode("overwrite").parquet(location)
    return df.sparkSession.read.parquet(location).agg(F.count(F.lit(1)).alias("rows")).select(
        F.lit(name).alias("output_name"), "rows", F.lit(location).alias("location")
    )


def known_values(df: DataFrame) -> DataFrame:
    """``df`` with true in place of every value: null counts and cohort sizes stay as they are."""
    return df.select(*[F.when(~profile.is_missing(df, c), True).alias(c) for c in df.columns])


def run_study(fact: DataFrame, out_dir: str) -> DataFrame:
    """Run every step of the analysis over ``fact``; write each result under ``out_dir``."""
    spark = fact.sparkSession
    fact = fact.persist(StorageLevel.MEMORY_AND_DISK)
    clean = known_values(cleaning.clean_orders(fact)).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        fits = models.fit_all(fact)
        multi = fits[models.MULTIVARIATE]
        coefs = models.coefficients(multi)
        coef_df = spark.createDataFrame(coefficient_rows(multi), models.COEF_SCHEMA)
        summary = spark.createDataFrame(
            [summary_row(n, fits[n]) for n in [models.MULTIVARIATE, *models.FEATURES] if fits[n].n_rows],
            "model string, n_rows bigint, df_model int, df_resid bigint, log_likelihood double, "
            "null_log_likelihood double, pseudo_r2 double, llr double, llr_p_value double, "
            "converged boolean",
        )
        odds = sorted((math.exp(b), t) for t, b in coefs.items() if t != INTERCEPT)
        outputs = {
            "null_profile": profile.null_profile(fact),
            "duplicate_order_count": profile.duplicate_count(fact),
            "coverage_counts": profile.coverage_counts(fact),
            "remaining_nulls": profile.remaining_nulls(clean),
            "cohort_sizes": profile.cohort_sizes(clean),
            "correlation_matrix": stats.correlation_matrix(fact),
            "linear_trends": stats.linear_trends(fact),
            "trend_bands": stats.trend_bands(fact),
            "logit_multivariate": coef_df,
            "logit_summary": summary,
            "odds_ratios": spark.createDataFrame(
                [(i + 1, t, v) for i, (v, t) in enumerate(odds)], "rank int, term string, odds_ratio double"
            ),
            "partial_dependence_all": models.partial_dependence_all(fact, models.PDP_FEATURES, coefs),
        }
        index = [_write(df, out_dir, name) for name, df in outputs.items()]
        out = index[0]
        for p in index[1:]:
            out = out.unionByName(p)
        return out
    finally:
        clean.unpersist()
