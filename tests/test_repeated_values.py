"""Quantiles, counts, weights and texts in cases that the shared tables do not hold."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from orderlens.functions.dates import parse_timestamp
from orderlens.operators.quantiles import exact_quantiles
from orderlens.operators.stats import _poisson1, feature_cardinality
from orderlens.sources.ingest import infer_column_types


def test_quantiles_of_a_value_that_repeats_very_often(spark):
    rows = spark.range(300_000).select(
        F.explode(F.array(
            F.struct(F.lit("same").alias("feature"), F.lit(1.0).alias("value")),
            F.struct(F.lit("mixed").alias("feature"), F.when(F.col("id") < 250_000, 3.0).otherwise(F.col("id") * 1.0).alias("value")),
            F.struct(F.lit("none").alias("feature"), F.lit(None).cast("double").alias("value")),
        )).alias("r")
    ).select("r.*")
    got = exact_quantiles(rows, (0.01, 0.5, 0.99))
    values = np.where(np.arange(300_000) < 250_000, 3.0, np.arange(300_000))
    assert {q: v for (g, q), v in got.items() if g == "same"} == {0.01: 1.0, 0.5: 1.0, 0.99: 1.0}
    for q in (0.01, 0.5, 0.99):
        assert got["mixed", q] == pytest.approx(np.quantile(values, q))
    assert not any(g == "none" for g, _ in got)


def test_bootstrap_weights_have_mean_and_variance_one(spark):
    weights = spark.range(200_000).withColumn("u", F.rand(3)).select(_poisson1(F.col("u")).alias("w"))
    mean, variance = weights.agg(F.avg("w"), F.var_samp("w")).first()
    assert mean == pytest.approx(1, abs=0.02)
    assert variance == pytest.approx(1, abs=0.03)


def test_a_feature_without_values_has_no_distinct_value(spark):
    rows = spark.createDataFrame([(1.0, None), (2.0, None), (2.0, None)], "a double, b double")
    assert {tuple(r) for r in feature_cardinality(rows, ("a", "b")).collect()} == {("a", 2), ("b", 0)}


def test_white_space_around_a_date_is_ignored(spark):
    rows = spark.createDataFrame([("\t2018-01-02 03:04:05\r\n",), ("2018-01-02\t03:04:05",)], "t string")
    got = [r[0] for r in rows.select(parse_timestamp("t")).collect()]
    assert str(got[0]) == "2018-01-02 03:04:05"
    assert got[1] is None


def test_texts_that_only_casts_read_as_numbers_are_strings(spark):
    rows = spark.createDataFrame([("7d", "1.5", "3"), ("12f", "-2e3", "4")], "a string, b string, c string")
    kinds = {r["column_name"]: r["inferred_type"] for r in infer_column_types("t", rows).collect()}
    assert kinds == {"a": "string", "b": "double", "c": "bigint"}
