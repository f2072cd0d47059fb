"""Runnable jobs: each takes a session and the folder holding the raw tables.

Every job reads the raw tables of ``folder`` (``<folder>/<table>.parquet``) and returns
its result as a DataFrame; nothing is collected except the small statistics that model
fitting needs. Jobs that write (loading, publishing, quarantining, upserts, streams) put
their output in a fresh folder under the session's shared checkpoint folder and return
what they wrote, read back.

The fact table, its clean version and the multivariate model are built once per session
and input folder and kept persisted (memory, then disk), the way the analyses would read
the published table; a lost executor's blocks are rebuilt from the raw scan. They are built
anew when a table of the folder has changed, and ``release`` frees them.
"""

from __future__ import annotations

import logging

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession

from orderlens.operators import profile, stats
from orderlens.operators.aggregates import (
    buyer_locations as _buyer_locations,
    first_review_score as _first_review_score,
    first_seller as _first_seller,
    items_per_order as _items_per_order,
    payments_per_order as _payments_per_order,
    seller_locations as _seller_locations,
    zip_centroids as _zip_centroids,
)
from orderlens.operators.derive import (
    order_delivery_spans as _order_delivery_spans,
    parse_order_dates as _parse_order_dates,
    parse_review_dates as _parse_review_dates,
    purchase_calendar as _purchase_calendar,
)
from orderlens.operators.quantiles import exact_quantile_frame
from orderlens.plans import clean as cleaning
from orderlens.plans import (
    backlog, backtest, bought_together as baskets, cities, delay_shifts, drivers, late_orders, marts, models,
    nearest_sellers as nearest, order_items, payments, promises, quality, review_words, seller_record,
)
from orderlens.plans.fact import FACT_COLUMNS, build_fact_orders
from orderlens.session import new_run_dir
from orderlens.sources import ingest
from orderlens.sources.raw import FACT_INPUTS, RAW_TABLES, read_raw_table, read_raw_tables, tables_state

log = logging.getLogger(__name__)

# Per application and folder: the state of its tables, and what was built from them.
_KEPT: dict[tuple[str, str], tuple[list, dict[str, object]]] = {}


def release(spark: SparkSession, folder: str) -> None:
    """Forget what was built from ``folder``, and free the storage that it takes."""
    _, built = _KEPT.pop((spark.sparkContext.applicationId, folder.rstrip("/")), (None, {}))
    for value in built.values():
        if isinstance(value, DataFrame):
            value.unpersist()


def _built(spark: SparkSession, folder: str) -> dict[str, object]:
    """What was built from the tables of ``folder`` as they are now."""
    key, now = (spark.sparkContext.applicationId, folder.rstrip("/")), tables_state(spark, folder, FACT_INPUTS)
    if key in _KEPT and _KEPT[key][0] != now:
        release(spark, folder)
    return _KEPT.setdefault(key, (now, {}))[1]


def _memo(spark: SparkSession, folder: str, what: str, build):
    """Build ``what`` once for as long as the tables of ``folder`` stay as they are."""
    built = _built(spark, folder)
    if what not in built:
        built[what] = build()
    return built[what]


def fact_table(spark: SparkSession, folder: str) -> DataFrame:
    """The fact table of ``folder``, persisted once per session."""
    return _memo(spark, folder, "fact", lambda: build_fact_orders(
        read_raw_tables(spark, folder, FACT_INPUTS)
    ).persist(StorageLevel.MEMORY_AND_DISK))


def clean_table(spark: SparkSession, folder: str) -> DataFrame:
    """The clean fact table of ``folder``, persisted once per session."""
    return _memo(spark, folder, "clean", lambda: cleaning.clean_orders(
        fact_table(spark, folder)
    ).persist(StorageLevel.MEMORY_AND_DISK))


def fact_columns(spark: SparkSession, folder: str, *columns: str) -> DataFrame:
    """Some columns of the fact table, for a job that reads them once.

    They come from the persisted table if there is one. Otherwise nothing is persisted, and
    what only other columns need is neither read nor moved between tasks.
    """
    fact = _built(spark, folder).get("fact")
    if fact is None:
        fact = build_fact_orders(read_raw_tables(spark, folder, FACT_INPUTS))
    return fact.select(*columns)


def multivariate_coefficients(spark: SparkSession, folder: str) -> dict[str, float]:
    return _memo(spark, folder, "coefs", lambda: models.coefficients(
        models.fit_multivariate(fact_table(spark, folder))
    ))


def _raw(spark: SparkSession, folder: str, name: str, ordered: bool = False) -> DataFrame:
    return read_raw_table(spark, folder, name, with_source_order=ordered)


def _tables(spark: SparkSession, folder: str, names=RAW_TABLES) -> dict[str, DataFrame]:
    return {n: _raw(spark, folder, n) for n in names}


# --- Loading and the raw layer -------------------------------------------------------


def ingest_raw_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Load the nine exports of ``folder`` into a fresh raw layer; report each table."""
    return ingest.ingest_raw_tables(spark, folder, new_run_dir(spark, "layers"))


def normalize_column_names(spark: SparkSession, folder: str) -> DataFrame:
    return ingest.column_name_mapping(
        {n: spark.read.parquet(f"{folder}/{n}.parquet") for n in RAW_TABLES}
    )


def raw_type_inference(spark: SparkSession, folder: str) -> DataFrame:
    return ingest.raw_type_inference(
        {n: ingest.tokens_to_null(spark.read.parquet(f"{folder}/{n}.parquet"), n) for n in RAW_TABLES}
    )


def raw_load_report(spark: SparkSession, folder: str) -> DataFrame:
    tables = ingest.read_loaded_tables(spark, folder)
    tables["fact_orders"] = fact_table(spark, folder)
    return ingest.load_report(tables)


def raw_null_profile(spark: SparkSession, folder: str) -> DataFrame:
    return ingest.raw_null_profile(ingest.read_loaded_tables(spark, folder))


def raw_duplicate_report(spark: SparkSession, folder: str) -> DataFrame:
    return quality.raw_duplicate_report(_tables(spark, folder))


def orphan_keys_report(spark: SparkSession, folder: str) -> DataFrame:
    return quality.orphan_keys_report(_tables(spark, folder))


def quarantine_bad_dates(spark: SparkSession, folder: str) -> DataFrame:
    """Write unreadable date texts to their own table and return it."""
    bad = quality.quarantine_bad_dates(_tables(spark, folder, ("order_headers", "order_reviews")))
    return quality.write_quarantine(bad, new_run_dir(spark, "quarantine") + "/bad_dates")


# --- Building blocks of the fact table -----------------------------------------------


def parse_order_dates(spark: SparkSession, folder: str) -> DataFrame:
    return _parse_order_dates(_raw(spark, folder, "order_headers"))


def parse_review_dates(spark: SparkSession, folder: str) -> DataFrame:
    return _parse_review_dates(_raw(spark, folder, "order_reviews"))


def items_per_order(spark: SparkSession, folder: str) -> DataFrame:
    return _items_per_order(_raw(spark, folder, "order_items"))


def payments_per_order(spark: SparkSession, folder: str) -> DataFrame:
    return _payments_per_order(_raw(spark, folder, "order_payments"))


def first_review_score(spark: SparkSession, folder: str) -> DataFrame:
    return _first_review_score(_raw(spark, folder, "order_reviews", ordered=True))


def first_seller(spark: SparkSession, folder: str) -> DataFrame:
    return _first_seller(_raw(spark, folder, "order_items"))


def zip_centroids(spark: SparkSession, folder: str) -> DataFrame:
    return _zip_centroids(_raw(spark, folder, "geolocation"))


def seller_locations(spark: SparkSession, folder: str) -> DataFrame:
    return _seller_locations(_raw(spark, folder, "sellers"), zip_centroids(spark, folder))


def buyer_locations(spark: SparkSession, folder: str) -> DataFrame:
    return _buyer_locations(_raw(spark, folder, "buyers"), zip_centroids(spark, folder))


def order_delivery_spans(spark: SparkSession, folder: str) -> DataFrame:
    return _order_delivery_spans(_raw(spark, folder, "order_headers"), first_review_score(spark, folder))


def order_distance_km(spark: SparkSession, folder: str) -> DataFrame:
    return fact_table(spark, folder).select("order_id", "distance_km")


def purchase_calendar(spark: SparkSession, folder: str) -> DataFrame:
    return _purchase_calendar(_raw(spark, folder, "order_headers"))


# --- The fact table and its cleaning -------------------------------------------------


def fact_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Build the fact table, publish it to a fresh analytics namespace, return it."""
    from orderlens.plans.publish import publish_fact

    return publish_fact(build_fact_orders(read_raw_tables(spark, folder, FACT_INPUTS)), new_run_dir(spark, "layers"))


def fact_order_items(spark: SparkSession, folder: str) -> DataFrame:
    """Build the item table and publish it to a fresh analytics namespace."""
    from orderlens.plans.publish import publish_fact

    items = order_items.fact_order_items(_tables(spark, folder), clean_table(spark, folder))
    return publish_fact(items, new_run_dir(spark, "layers"), table="fact_order_items")


def clean_orders(spark: SparkSession, folder: str) -> DataFrame:
    return clean_table(spark, folder)


def delivered_cohort(spark: SparkSession, folder: str) -> DataFrame:
    return cleaning.delivered_cohort(clean_table(spark, folder))


def reviewed_cohort(spark: SparkSession, folder: str) -> DataFrame:
    return cleaning.reviewed_cohort(clean_table(spark, folder))


def geo_cohort(spark: SparkSession, folder: str) -> DataFrame:
    return cleaning.geo_cohort(clean_table(spark, folder))


def null_profile(spark: SparkSession, folder: str) -> DataFrame:
    return profile.null_profile(fact_table(spark, folder))


def remaining_nulls(spark: SparkSession, folder: str) -> DataFrame:
    return profile.remaining_nulls(clean_table(spark, folder))


def duplicate_order_count(spark: SparkSession, folder: str) -> DataFrame:
    return profile.duplicate_count(fact_table(spark, folder))


def coverage_counts(spark: SparkSession, folder: str) -> DataFrame:
    return profile.coverage_counts(fact_table(spark, folder))


def cohort_sizes(spark: SparkSession, folder: str) -> DataFrame:
    return profile.cohort_sizes(clean_table(spark, folder))


def satisfaction_target(spark: SparkSession, folder: str) -> DataFrame:
    return profile.satisfaction_target(fact_table(spark, folder))


def fact_preview(spark: SparkSession, folder: str) -> DataFrame:
    return profile.preview(fact_table(spark, folder))


# --- Statistics ----------------------------------------------------------------------


def correlation_matrix(spark: SparkSession, folder: str) -> DataFrame:
    return stats.correlation_matrix(fact_table(spark, folder))


def linear_trends(spark: SparkSession, folder: str) -> DataFrame:
    return stats.linear_trends(fact_table(spark, folder))


def trend_bands(spark: SparkSession, folder: str) -> DataFrame:
    return stats.trend_bands(fact_table(spark, folder))


def trend_bands_bootstrap(spark: SparkSession, folder: str) -> DataFrame:
    return stats.trend_bands_bootstrap(fact_table(spark, folder))


def feature_means(spark: SparkSession, folder: str) -> DataFrame:
    return stats.feature_means(fact_table(spark, folder))


def feature_cardinality(spark: SparkSession, folder: str) -> DataFrame:
    return stats.feature_cardinality(fact_table(spark, folder))


def feature_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    fact = fact_columns(spark, folder, *stats.MODEL_FEATURES)
    long = stats.long_features(fact, stats.MODEL_FEATURES)
    return exact_quantile_frame(long, stats.MODEL_FEATURES, (0.01, 0.99))


def feature_quantiles_approx(spark: SparkSession, folder: str) -> DataFrame:
    return stats.feature_quantiles_approx(fact_table(spark, folder))


HIGH_CARDINALITY_COLUMNS = (
    "order_id", "customer_id", "customer_unique_id", "first_seller_id",
    "customer_zip_code_prefix", "price_total", "payment_value",
)


def feature_cardinality_approx(spark: SparkSession, folder: str) -> DataFrame:
    return stats.feature_cardinality_approx(fact_table(spark, folder), HIGH_CARDINALITY_COLUMNS)


def distinct_feature_values(spark: SparkSession, folder: str) -> DataFrame:
    return stats.distinct_feature_values(fact_table(spark, folder))


# --- Models --------------------------------------------------------------------------


def logit_univariate(spark: SparkSession, folder: str) -> DataFrame:
    return models.logit_univariate(fact_table(spark, folder))


def logit_multivariate(spark: SparkSession, folder: str) -> DataFrame:
    return models.logit_multivariate(fact_table(spark, folder))


def logit_summary(spark: SparkSession, folder: str) -> DataFrame:
    return models.logit_summary(fact_table(spark, folder))


def logit_predict(spark: SparkSession, folder: str) -> DataFrame:
    return models.logit_predict(fact_table(spark, folder), multivariate_coefficients(spark, folder))


def coefficient_ranking(spark: SparkSession, folder: str) -> DataFrame:
    return models.coefficient_ranking(fact_table(spark, folder), multivariate_coefficients(spark, folder))


def odds_ratios(spark: SparkSession, folder: str) -> DataFrame:
    return models.odds_ratios(fact_table(spark, folder), multivariate_coefficients(spark, folder))


def logit_multivariate_reviewed(spark: SparkSession, folder: str) -> DataFrame:
    return models.logit_multivariate_reviewed(cleaning.reviewed_cohort(clean_table(spark, folder)))


def logit_fit_by_state(spark: SparkSession, folder: str) -> DataFrame:
    return models.logit_fit_by_state(fact_table(spark, folder))


def scenario_grid(spark: SparkSession, folder: str) -> DataFrame:
    """What-if rows for each of the five features, each swept over its default grid."""
    return models.scenario_grids(fact_table(spark, folder), tuple(models.FEATURES))


def partial_dependence(spark: SparkSession, folder: str) -> DataFrame:
    """Partial dependence of satisfaction on each of the five features."""
    return models.partial_dependence_all(
        fact_table(spark, folder), tuple(models.FEATURES), multivariate_coefficients(spark, folder)
    )


def partial_dependence_all(spark: SparkSession, folder: str) -> DataFrame:
    return models.partial_dependence_all(
        fact_table(spark, folder), models.PDP_FEATURES, multivariate_coefficients(spark, folder)
    )


def satisfaction_model_backtest(spark: SparkSession, folder: str) -> DataFrame:
    return backtest.satisfaction_model_backtest(fact_table(spark, folder))


# --- Dashboards and rankings ---------------------------------------------------------


def satisfaction_by_delay(spark: SparkSession, folder: str) -> DataFrame:
    return marts.satisfaction_by_delay(fact_table(spark, folder))


def kpi_sales(spark: SparkSession, folder: str) -> DataFrame:
    return marts.kpi_sales(clean_table(spark, folder))


def kpi_satisfaction(spark: SparkSession, folder: str) -> DataFrame:
    return marts.kpi_satisfaction(clean_table(spark, folder))


def kpi_logistics(spark: SparkSession, folder: str) -> DataFrame:
    return marts.kpi_logistics(clean_table(spark, folder))


def kpi_geography(spark: SparkSession, folder: str) -> DataFrame:
    return marts.kpi_geography(clean_table(spark, folder))


def seller_performance(spark: SparkSession, folder: str) -> DataFrame:
    return marts.seller_performance(clean_table(spark, folder))


def state_flow(spark: SparkSession, folder: str) -> DataFrame:
    return marts.state_flow(clean_table(spark, folder))


def repeat_buyers(spark: SparkSession, folder: str) -> DataFrame:
    return marts.repeat_buyers(clean_table(spark, folder))


def repeat_rate_by_first_delivery(spark: SparkSession, folder: str) -> DataFrame:
    return marts.repeat_rate_by_first_delivery(clean_table(spark, folder))


def payment_mix_by_month(spark: SparkSession, folder: str) -> DataFrame:
    return marts.payment_mix_by_month(_raw(spark, folder, "order_payments"), clean_table(spark, folder))


def delivery_promise_accuracy(spark: SparkSession, folder: str) -> DataFrame:
    return marts.delivery_promise_accuracy(clean_table(spark, folder))


def seller_review_text_profile(spark: SparkSession, folder: str) -> DataFrame:
    return marts.seller_review_text_profile(_raw(spark, folder, "order_reviews"), clean_table(spark, folder))


def category_satisfaction(spark: SparkSession, folder: str) -> DataFrame:
    return marts.category_satisfaction(
        _raw(spark, folder, "order_items"), _raw(spark, folder, "products"),
        _raw(spark, folder, "category_translation"), clean_table(spark, folder),
    )


def monthly_buyers_approx(spark: SparkSession, folder: str) -> DataFrame:
    return marts.monthly_buyers_approx(clean_table(spark, folder))


def seller_delay_quantiles_approx(spark: SparkSession, folder: str) -> DataFrame:
    return marts.seller_delay_quantiles_approx(clean_table(spark, folder))


def late_orders_matched(spark: SparkSession, folder: str) -> DataFrame:
    """Match late orders with punctual ones, write the pairs, and log how many were found."""
    pairs = f"{new_run_dir(spark, 'late-orders')}/matched"
    late_orders.late_orders_matched(clean_table(spark, folder)).write.parquet(pairs)
    matched = spark.read.parquet(pairs)
    log.info("late orders: %s", late_orders.match_report(matched).first().asDict())
    return matched


def delivery_curve_by_state(spark: SparkSession, folder: str) -> DataFrame:
    return late_orders.delivery_curve_by_state(clean_table(spark, folder))


def complaint_words(spark: SparkSession, folder: str) -> DataFrame:
    return review_words.complaint_words(_raw(spark, folder, "order_reviews"))


def payment_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    return payments.payment_reconciliation(_raw(spark, folder, "order_items"), _raw(spark, folder, "order_payments"))


def nearest_sellers(spark: SparkSession, folder: str) -> DataFrame:
    return nearest.nearest_sellers(_raw(spark, folder, "buyers"), _raw(spark, folder, "sellers"), zip_centroids(spark, folder))


def seller_delay_shifts(spark: SparkSession, folder: str) -> DataFrame:
    """Periods of steady delay per seller, from the few columns of the clean orders that they need."""
    if "clean" in _built(spark, folder):
        return delay_shifts.seller_delay_shifts(clean_table(spark, folder))
    fact = fact_columns(spark, folder, *FACT_COLUMNS)
    deliveries = cleaning.clean_orders(fact, delay_shifts.COLUMNS).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        return delay_shifts.seller_delay_shifts(deliveries)  # its result no longer reads them
    finally:
        deliveries.unpersist()


def bought_together(spark: SparkSession, folder: str) -> DataFrame:
    names = ("order_headers", "buyers", "order_items", "products")
    return baskets.bought_together(baskets.categories_per_person(*_tables(spark, folder, names).values()))


def seller_record_at_purchase(spark: SparkSession, folder: str) -> DataFrame:
    return seller_record.seller_record_at_purchase(clean_table(spark, folder), _raw(spark, folder, "order_reviews"))


def daily_backlog(spark: SparkSession, folder: str) -> DataFrame:
    return backlog.daily_backlog(clean_table(spark, folder))


def delivery_promise_backtest(spark: SparkSession, folder: str) -> DataFrame:
    return promises.delivery_promise_backtest(clean_table(spark, folder))


def satisfaction_drivers(spark: SparkSession, folder: str) -> DataFrame:
    return drivers.satisfaction_drivers(fact_table(spark, folder))


def city_spellings(spark: SparkSession, folder: str) -> DataFrame:
    return cities.city_spellings(*_tables(spark, folder, ("buyers", "sellers", "geolocation")).values())


def dashboard_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Rebuild and publish the fact table, then write the four dashboard tables from it.

    Returns one row per dashboard table with its row count and location.
    """
    from orderlens.plans.publish import publish_dashboards, publish_fact

    root = new_run_dir(spark, "layers")
    fact = publish_fact(build_fact_orders(read_raw_tables(spark, folder, FACT_INPUTS)), root)
    return publish_dashboards(cleaning.clean_orders(fact), root)


def satisfaction_study(spark: SparkSession, folder: str) -> DataFrame:
    """The whole satisfaction analysis as one job; returns the index of its outputs."""
    from orderlens.plans.study import run_study

    return run_study(fact_table(spark, folder), new_run_dir(spark, "study"))


# --- Incremental and streaming maintenance -------------------------------------------


def upsert_fact_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Merge every monthly batch of orders into a fresh fact table; return the table."""
    from orderlens.plans.upsert import upsert_fact_orders as run

    return run(spark, folder, new_run_dir(spark, "upsert"))


def stream_fact_orders(spark: SparkSession, folder: str) -> DataFrame:
    from orderlens.streaming.pipelines import stream_fact_orders as run

    return run(spark, folder, new_run_dir(spark, "stream-fact"))


def stream_kpi_sales(spark: SparkSession, folder: str) -> DataFrame:
    from orderlens.streaming.pipelines import stream_kpi_sales as run

    return run(spark, folder, new_run_dir(spark, "stream-kpi"))


def stream_first_review_scores(spark: SparkSession, folder: str) -> DataFrame:
    from orderlens.streaming.pipelines import stream_first_review_scores as run

    return run(spark, folder, new_run_dir(spark, "stream-reviews"))


def stream_quarantine_bad_dates(spark: SparkSession, folder: str) -> DataFrame:
    from orderlens.streaming.pipelines import stream_quarantine_bad_dates as run

    return run(spark, folder, new_run_dir(spark, "stream-quarantine"))


def stream_logit_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Write the fact table to a folder, then score it as a stream of files."""
    from orderlens.streaming.pipelines import stream_logit_scores as run

    root = new_run_dir(spark, "stream-scores")
    fact_folder = f"{root}/fact"
    fact_table(spark, folder).write.parquet(fact_folder)
    return run(spark, fact_folder, multivariate_coefficients(spark, folder), list(models.FEATURES), root)
