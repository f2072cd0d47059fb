"""Approximate queries stay within their stated error of the exact answers."""

from __future__ import annotations

from collections import defaultdict

from pyspark.sql import functions as F

from orderlens import jobs
from orderlens.operators.stats import MODEL_FEATURES


def _within_rank(values: list[float], q: float, got: float, slack: float) -> bool:
    n = len(values)
    positions = [i + 1 for i, v in enumerate(values) if v == got]
    return any(abs(p - q * n) <= slack for p in positions)


def test_feature_quantiles_approx_rank_error(spark, sf001):
    fact = jobs.fact_table(spark, sf001)
    got = jobs.feature_quantiles_approx(spark, sf001).collect()
    for f in MODEL_FEATURES:
        values = sorted(r[0] for r in fact.select(F.col(f).cast("double")).dropna().collect())
        for r in (r for r in got if r["feature"] == f):
            assert r["n"] == len(values)
            assert _within_rank(values, r["q"], r["value"], max(1.0, 0.001 * len(values)))


def test_cardinality_estimates_within_five_percent(spark, sf001):
    fact = jobs.fact_table(spark, sf001)
    for r in jobs.feature_cardinality_approx(spark, sf001).collect():
        exact = fact.select(F.count_distinct(r["column_name"])).first()[0]
        assert abs(r["estimate"] - exact) <= 0.05 * exact


def test_monthly_buyers_within_five_percent(spark, sf001):
    clean = jobs.clean_table(spark, sf001)
    exact = {
        r[0]: (r[1], r[2])
        for r in clean.filter("purchase_year_month IS NOT NULL").groupBy("purchase_year_month")
        .agg(F.count(F.lit(1)), F.count_distinct("customer_unique_id")).collect()
    }
    got = jobs.monthly_buyers_approx(spark, sf001).collect()
    assert len(got) == len(exact)
    for r in got:
        orders, buyers = exact[r["purchase_year_month"]]
        assert r["orders"] == orders
        assert abs(r["buyers_estimate"] - buyers) <= 0.05 * buyers


def test_seller_delay_quantiles_rank_error(spark, sf001):
    clean = jobs.clean_table(spark, sf001)
    delays = defaultdict(list)
    for r in clean.filter("delay_days IS NOT NULL AND first_seller_id IS NOT NULL").select(
        "first_seller_id", "delay_days"
    ).collect():
        delays[r[0]].append(r[1])
    got = jobs.seller_delay_quantiles_approx(spark, sf001).collect()
    assert len(got) == len(delays)
    for r in got:
        values = sorted(delays[r["first_seller_id"]])
        assert r["delivered"] == len(values)
        slack = max(1.0, 0.01 * len(values))
        assert _within_rank(values, 0.5, r["delay_p50"], slack)
        assert _within_rank(values, 0.9, r["delay_p90"], slack)


def test_bootstrap_bands_bracket_the_line(spark, sf001):
    rows = jobs.trend_bands_bootstrap(spark, sf001).collect()
    assert len(rows) == 300
    inside = sum(1 for r in rows if r["lower"] <= r["y_hat"] <= r["upper"])
    assert inside >= 0.9 * len(rows)
