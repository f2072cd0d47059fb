"""How the fact table is joined: which rows move between tasks, and what repeated dimension rows do."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from orderlens import jobs
from orderlens.operators import profile
from orderlens.operators.stats import MODEL_FEATURES
from orderlens.plans import delay_shifts
from orderlens.plans.clean import clean_orders
from orderlens.plans.fact import build_fact_orders
from orderlens.plans.order_items import fact_order_items
from orderlens.plans.study import known_values
from orderlens.sources.raw import RAW_SCHEMAS, SOURCE_FILE, SOURCE_ROW


def _tables(spark, sellers):
    day = "2018-01-0{} 10:00:00".format
    rows = {
        "order_headers": [("o1", "c1", "delivered", day(1), day(1), day(2), day(5), day(4)), ("o2", "c2", "created", day(2), None, None, None, day(9))],
        "buyers": [("c1", "p1", 1001, "a", "SP"), ("c2", "p1", 1002, "b", "RJ")],
        "order_items": [("o1", 2, "x", "s2", day(3), 5.0, 1.0), ("o1", 1, "x", "s1", day(3), 10.0, 2.0), ("o2", 1, "y", "gone", day(3), 7.0, 0.0)],
        "order_payments": [("o1", 1, "boleto", 1, 18.0)],
        "order_reviews": [("r1", "o1", 5, None, None, day(6), day(7), "f", 0)],
        "sellers": sellers,
        "geolocation": [(1001, -20.0, -40.0, "a", "SP"), (1003, -21.0, -41.0, "c", "MG")],
    }
    schema = lambda name: ", ".join(f"{c} {t.simpleString()}" for c, t in RAW_SCHEMAS[name]) + (
        f", {SOURCE_FILE} string, {SOURCE_ROW} long" if name == "order_reviews" else "")
    return {name: spark.createDataFrame(r, schema(name)) for name, r in rows.items()}


def _shuffles(df) -> int:
    return df._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning")


@pytest.fixture
def no_broadcasts(spark):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as if every table were large
    yield
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def test_cleaning_moves_no_fact_row_again(spark, no_broadcasts):
    fact = build_fact_orders(_tables(spark, [("s1", 1003, "c", "MG")]))
    assert _shuffles(clean_orders(fact)) == _shuffles(fact)


def test_a_repeated_seller_adds_no_rows_and_counts_no_item_twice(spark):
    sellers = [("s1", 1003, "c", "MG"), ("s1", 1003, "c", "MG"), ("s2", 9999, "d", "BA")]
    first, second = build_fact_orders(_tables(spark, sellers)).orderBy("order_id").collect()
    assert (first.nb_items, first.nb_sellers, first.price_total, first.freight_total) == (2, 2, 15.0, 3.0)
    assert (first.first_seller_id, first.seller_id, first.seller_city, first.seller_state) == ("s1", "s1", "c", "MG")
    assert (first.seller_lat, first.seller_lon, first.customer_lat) == (-21.0, -41.0, -20.0) and first.distance_km > 0
    assert (second.first_seller_id, second.seller_id, second.seller_city, second.distance_km) == ("gone", None, None, None)


def test_products_are_not_repeated_to_join_them(spark, no_broadcasts):
    """Products are many: only sellers may be repeated to spread a seller's items."""
    tables = _tables(spark, [("s1", 1003, "c", "MG")])
    tables["products"] = spark.createDataFrame([("x", " Toys "), ("y", None)], "product_id string, product_category_name string")
    tables["category_translation"] = spark.createDataFrame([("toys", "toys_en")], "product_category_name string, product_category_name_english string")
    items = fact_order_items(tables, clean_orders(build_fact_orders(tables)))
    plan = items._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("Generate explode") == 2  # the sellers, for the orders' places and for the items'
    found = {(r.order_id, r.order_item_id): (r.category_name, r.category_name_english, r.seller_state) for r in items.collect()}
    assert found == {("o1", 1): ("toys", "toys_en", "MG"), ("o1", 2): ("toys", "toys_en", None), ("o2", 1): (None, None, None)}


def test_delay_columns_are_cleaned_without_building_the_others(spark, no_broadcasts):
    tables = _tables(spark, [("s1", 1003, "c", "MG")])
    again = tables["order_headers"].where("order_id = 'o1'")  # made up: the order once more, delivered at other times
    later = again.withColumns({"order_delivered_customer_date": F.lit("2018-01-09 10:00:00"), "order_status": F.lit("a")})
    tables["order_headers"] = tables["order_headers"].union(later).union(again.withColumn("customer_id", F.lit("c2")))
    fact = build_fact_orders(tables)
    few, whole = clean_orders(fact, delay_shifts.COLUMNS), clean_orders(fact)
    assert few.columns == list(delay_shifts.COLUMNS) and _shuffles(few) < _shuffles(whole)
    assert sorted(few.collect()) == sorted(whole.select(*delay_shifts.COLUMNS).collect())
    assert {r.order_id: r.delay_days for r in few.collect()} == {"o1": 5, "o2": None}


def test_quantiles_keep_no_fact_table_and_move_only_what_they_need(spark, sf0001, no_broadcasts):
    jobs.release(spark, sf0001)
    found = jobs.feature_quantiles(spark, sf0001).collect()
    assert "fact" not in jobs._built(spark, sf0001)
    few, whole = jobs.fact_columns(spark, sf0001, *MODEL_FEATURES), jobs.fact_columns(spark, sf0001, "*")
    assert _shuffles(few) < _shuffles(whole)
    jobs.fact_table(spark, sf0001)  # from now on there is a persisted table to read
    assert jobs.feature_quantiles(spark, sf0001).collect() == found


def test_null_counts_and_cohorts_need_only_which_values_are_known(spark):
    clean = clean_orders(build_fact_orders(_tables(spark, [("s1", 1003, "c", "MG")])))
    known = known_values(clean)
    assert {kind for _, kind in known.dtypes} == {"boolean"}
    for result in (profile.remaining_nulls, profile.cohort_sizes):
        assert sorted(result(known).collect()) == sorted(result(clean).collect())
