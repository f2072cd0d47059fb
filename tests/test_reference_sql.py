"""Every job with a SQL statement of its result matches DuckDB running that statement."""

from __future__ import annotations

import pytest

from compare import assert_same_rows, duck
from orderlens import jobs
from orderlens.operators import profile, stats
from orderlens.plans import backlog, clean, fact, late_orders, marts, nearest_sellers, order_items, payments, promises, quality, seller_record
from orderlens.streaming import pipelines

CASES = [
    ("fact_orders", fact.FACT_ORDERS_SQL),
    ("clean_orders", clean.CLEAN_ORDERS_SQL),
    ("upsert_fact_orders", profile.DEDUPED_FACT_TABLE_SQL),
    ("stream_fact_orders", profile.DEDUPED_FACT_TABLE_SQL),
    ("stream_first_review_scores", pipelines.STREAM_FIRST_REVIEW_SCORES_SQL),
    ("stream_kpi_sales", marts.KPI_SALES_SQL),
    ("stream_quarantine_bad_dates", quality.QUARANTINE_BAD_DATES_SQL),
    ("raw_null_profile", quality.RAW_NULL_PROFILE_SQL),
    ("raw_duplicate_report", quality.RAW_DUPLICATE_REPORT_SQL),
    ("orphan_keys_report", quality.ORPHAN_KEYS_REPORT_SQL),
    ("quarantine_bad_dates", quality.QUARANTINE_BAD_DATES_SQL),
    ("parse_order_dates", fact.PARSE_ORDER_DATES_SQL),
    ("parse_review_dates", fact.PARSE_REVIEW_DATES_SQL),
    ("items_per_order", fact.ITEMS_PER_ORDER_SQL),
    ("payments_per_order", fact.PAYMENTS_PER_ORDER_SQL),
    ("first_review_score", fact.FIRST_REVIEW_SCORE_SQL),
    ("first_seller", fact.FIRST_SELLER_SQL),
    ("zip_centroids", fact.ZIP_CENTROIDS_SQL),
    ("seller_locations", fact.SELLER_LOCATIONS_SQL),
    ("buyer_locations", fact.BUYER_LOCATIONS_SQL),
    ("order_delivery_spans", fact.ORDER_DELIVERY_SPANS_SQL),
    ("order_distance_km", fact.ORDER_DISTANCE_KM_SQL),
    ("purchase_calendar", fact.PURCHASE_CALENDAR_SQL),
    ("null_profile", profile.NULL_PROFILE_SQL),
    ("remaining_nulls", profile.REMAINING_NULLS_SQL),
    ("duplicate_order_count", profile.DUPLICATE_ORDER_COUNT_SQL),
    ("coverage_counts", profile.COVERAGE_COUNTS_SQL),
    ("cohort_sizes", profile.COHORT_SIZES_SQL),
    ("delivered_cohort", clean.DELIVERED_COHORT_SQL),
    ("reviewed_cohort", clean.REVIEWED_COHORT_SQL),
    ("geo_cohort", clean.GEO_COHORT_SQL),
    ("satisfaction_target", profile.SATISFACTION_TARGET_SQL),
    ("fact_preview", profile.FACT_PREVIEW_SQL),
    ("correlation_matrix", stats.CORRELATION_MATRIX_SQL),
    ("linear_trends", stats.LINEAR_TRENDS_SQL),
    ("trend_bands", stats.TREND_BANDS_SQL),
    ("feature_means", stats.FEATURE_MEANS_SQL),
    ("feature_cardinality", stats.FEATURE_CARDINALITY_SQL),
    ("feature_quantiles", stats.FEATURE_QUANTILES_SQL),
    ("distinct_feature_values", stats.DISTINCT_FEATURE_VALUES_SQL),
    ("satisfaction_by_delay", marts.SATISFACTION_BY_DELAY_SQL),
    ("kpi_sales", marts.KPI_SALES_SQL),
    ("kpi_satisfaction", marts.KPI_SATISFACTION_SQL),
    ("kpi_logistics", marts.KPI_LOGISTICS_SQL),
    ("kpi_geography", marts.KPI_GEOGRAPHY_SQL),
    ("seller_performance", marts.SELLER_PERFORMANCE_SQL),
    ("state_flow", marts.STATE_FLOW_SQL),
    ("category_satisfaction", marts.CATEGORY_SATISFACTION_SQL),
    ("repeat_buyers", marts.REPEAT_BUYERS_SQL),
    ("repeat_rate_by_first_delivery", marts.REPEAT_RATE_BY_FIRST_DELIVERY_SQL),
    ("payment_mix_by_month", marts.PAYMENT_MIX_BY_MONTH_SQL),
    ("delivery_promise_accuracy", marts.DELIVERY_PROMISE_ACCURACY_SQL),
    ("late_orders_matched", late_orders.LATE_ORDERS_MATCHED_SQL),
    ("delivery_curve_by_state", late_orders.DELIVERY_CURVE_BY_STATE_SQL),
    ("fact_order_items", order_items.FACT_ORDER_ITEMS_SQL),
    ("payment_reconciliation", payments.PAYMENT_RECONCILIATION_SQL),
    ("nearest_sellers", nearest_sellers.NEAREST_SELLERS_SQL),
    ("seller_record_at_purchase", seller_record.SELLER_RECORD_AT_PURCHASE_SQL),
    ("delivery_promise_backtest", promises.DELIVERY_PROMISE_BACKTEST_SQL),
    ("daily_backlog", backlog.DAILY_BACKLOG_SQL),
    ("seller_review_text_profile", marts.SELLER_REVIEW_TEXT_PROFILE_SQL),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_job_matches_reference_sql(spark, sf001, name, sql):
    got = getattr(jobs, name)(spark, sf001)
    assert_same_rows(got, duck(sf001, sql))


ODD_SKIP = {"upsert_fact_orders", "stream_fact_orders", "stream_kpi_sales", "stream_first_review_scores"}


@pytest.mark.parametrize("name,sql", [c for c in CASES if c[0] not in ODD_SKIP],
                         ids=[c[0] for c in CASES if c[0] not in ODD_SKIP])
def test_job_matches_reference_sql_on_odd_rows(spark, name, sql):
    """The small copy with nulls, repeated rows and repeated keys."""
    import os

    folder = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    if not os.path.isdir(folder):
        pytest.skip("no odd-rows folder beside the scale folders")
    assert_same_rows(getattr(jobs, name)(spark, folder), duck(folder, sql))
