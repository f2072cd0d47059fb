"""Judge the satisfaction model on months that it has not seen."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.operators.logit import Window, fit_logit_windows, satisfied
from orderlens.operators.ranking import preceding_sums
from orderlens.plans.models import FEATURES, TERMS, shared_design

MONTH = "purchase_year_month"


def satisfaction_model_backtest(fact: DataFrame) -> DataFrame:
    """Per purchase month: how well a model of all earlier months predicts it.

    All months' models are fitted in the same passes over the rows. A month whose earlier rows
    allow no finite, unique estimate keeps its row, without a prediction's figures.
    """
    spark = fact.sparkSession
    complete = F.col(MONTH).isNotNull()
    for feature in FEATURES:
        complete &= F.col(feature).isNotNull() & ~F.isnan(F.col(feature).cast("double"))
    rows = fact.where(complete)
    counts = {r[MONTH]: r["n"] for r in rows.groupBy(MONTH).agg(F.count("*").alias("n")).collect()}
    months = sorted(counts)
    period = F.array_position(F.array(*map(F.lit, months)), F.col(MONTH)) - 1 if months else F.lit(0)
    every = list(range(len(TERMS)))
    fits = fit_logit_windows(shared_design(rows, period), {(m,): Window(every, i) for i, m in enumerate(months)}, TERMS)
    models = spark.createDataFrame(pa.table({
        MONTH: pa.array(months, pa.string()),
        "train_rows": pa.array([sum(counts[m] for m in months[:i]) for i in range(len(months))], pa.int64()),
        "beta": pa.array([[float(b) for b in fits[m,].coef] if fits[m,].exists else None for m in months], pa.list_(pa.float64())),
    }))
    odds = F.col("beta")[0]
    for i, feature in enumerate(FEATURES, 1):
        odds += F.col("beta")[i] * F.col(feature).cast("double")
    scored = rows.select(MONTH, *FEATURES, satisfied().cast("long").alias("y")).join(models, MONTH).select(
        MONTH, "train_rows", "y", (1 / (1 + F.exp(-odds))).alias("p")
    )
    figures = scored.groupBy(MONTH, "train_rows").agg(
        F.count("*").alias("test_rows"), F.avg("y").alias("observed_share"), F.avg("p").alias("mean_predicted"),
        F.avg((F.col("p") - F.col("y")) * (F.col("p") - F.col("y"))).alias("brier_score"),
    )
    # A pair counts when its satisfied row has the higher probability, and half when both are equal.
    values = scored.where("p IS NOT NULL").groupBy(MONTH, "p").agg(F.sum("y").alias("ones"), F.sum(1 - F.col("y")).alias("zeros"))
    won = F.sum(F.col("ones") * (F.col("lower") + F.col("zeros") / 2))
    auc = preceding_sums(values, MONTH, "p", "zeros", "lower").groupBy(MONTH).agg(
        F.try_divide(won, F.sum("ones").cast("double") * F.sum("zeros")).alias("auc")
    )
    return figures.join(auc, MONTH, "left").select(
        MONTH, "train_rows", "test_rows", "observed_share", "mean_predicted", "brier_score", "auc"
    )
