"""Hand-made rows for the rules that are easy to get wrong."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from orderlens.functions import floor_days, haversine_km, normalize_names, parse_timestamp
from orderlens.functions.names import ColumnNameCollision
from orderlens.operators.aggregates import first_review_score, first_seller, items_per_order, payments_per_order
from orderlens.plans.clean import dedupe_orders


def test_floor_days_uses_exact_elapsed_time(spark):
    rows = [
        ("2018-01-01 23:00:00", "2018-01-02 01:00:00", 0),
        ("2018-01-02 12:00:00", "2018-01-02 00:00:00", -1),
        ("2018-01-03 01:00:00", "2018-01-02 00:00:00", -2),
        ("2018-01-01 00:00:00", "2018-01-02 00:00:00", 1),
        ("2018-01-01 00:00:00", "2018-01-01 23:59:59", 0),
        ("2018-01-01 00:00:00", None, None),
    ]
    df = spark.createDataFrame(rows, "a string, b string, want int")
    got = df.select(floor_days(parse_timestamp("a"), parse_timestamp("b")).alias("d"), "want").collect()
    assert [r["d"] for r in got] == [r["want"] for r in got]


@pytest.mark.parametrize("text,want", [
    ("2017-10-02 10:56:33", dt.datetime(2017, 10, 2, 10, 56, 33)),
    ("  2017-10-02 10:56:33 ", dt.datetime(2017, 10, 2, 10, 56, 33)),
    ("2017-10-02 10:56", dt.datetime(2017, 10, 2, 10, 56)),
    ("2017-10-02", dt.datetime(2017, 10, 2)),
    ("02/10/2017 10:56", None),
    ("0000-00-00 00:00:00", None),
    ("2017-02-30 10:00:00", None),
    ("2017-10-02T10:56:33", None),
    ("NaT", None),
    ("n/a", None),
    ("", None),
    (None, None),
])
def test_parse_timestamp_accepts_three_layouts_only(spark, text, want):
    got = spark.createDataFrame([(text,)], "t string").select(parse_timestamp("t").alias("ts")).first()["ts"]
    assert got == want


def test_haversine_is_null_when_any_coordinate_is(spark):
    df = spark.createDataFrame(
        [(-23.5, -46.6, -22.9, -43.2), (None, -46.6, -22.9, -43.2), (0.0, 0.0, 0.0, 180.0)],
        "a double, b double, c double, d double",
    )
    got = [r[0] for r in df.select(haversine_km(F.col("a"), F.col("b"), F.col("c"), F.col("d"))).collect()]
    assert 350 < got[0] < 358
    assert got[1] is None
    assert got[2] == pytest.approx(3.141592653589793 * 6371.0)


def test_normalize_names_and_collisions():
    assert normalize_names([" Order ID ", "price-(BRL)", "a__b"]) == ["order_id", "price_brl", "a__b"]
    assert normalize_names(normalize_names(["A b"])) == ["a_b"]
    with pytest.raises(ColumnNameCollision):
        normalize_names(["Order Id", "order_id"], "t")


def test_first_review_follows_stored_order_not_dates(spark):
    # Made-up review rows; the position columns stand for file and row order.
    rows = [
        ("o1", None, "f1", 0), ("o1", 2, "f1", 1), ("o1", 5, "f1", 2),
        ("o2", None, "f1", 3), ("o2", None, "f2", 0),
        ("o3", 4, "f2", 1), ("o3", 1, "f1", 9),
    ]
    df = spark.createDataFrame(rows, "order_id string, review_score bigint, f string, r bigint")
    got = {r["order_id"]: r["review_score"] for r in first_review_score(df, ("f", "r")).collect()}
    assert got == {"o1": 2, "o2": None, "o3": 1}


def test_first_seller_lowest_item_then_smallest_id(spark):
    rows = [
        ("o1", 2, "s_b"), ("o1", 1, None), ("o1", 2, "s_a"),
        ("o2", None, "s_z"), ("o2", 3, "s_y"),
        ("o3", 1, None),
    ]
    df = spark.createDataFrame(rows, "order_id string, order_item_id bigint, seller_id string")
    got = {r["order_id"]: r["first_seller_id"] for r in first_seller(df).collect()}
    assert got == {"o1": "s_a", "o2": "s_y"}


def test_all_null_sums_are_zero_and_repeats_count(spark):
    items = spark.createDataFrame(
        [("o1", 1, "s1", None, None), ("o1", 1, "s1", None, None), ("o2", 1, "s1", 10.0, float("nan"))],
        "order_id string, order_item_id bigint, seller_id string, price double, freight_value double",
    )
    got = {r["order_id"]: r for r in items_per_order(items).collect()}
    assert (got["o1"]["nb_items"], got["o1"]["nb_sellers"], got["o1"]["price_total"]) == (2, 1, 0.0)
    assert got["o2"]["freight_total"] == 0.0
    pays = spark.createDataFrame(
        [("o1", 1, None, 0), ("o1", 2, None, None)],
        "order_id string, payment_sequential bigint, payment_value double, payment_installments bigint",
    )
    row = payments_per_order(pays).first()
    assert (row["payment_value"], row["payment_installments"]) == (0.0, 0)


def test_dedupe_keeps_first_by_other_columns_whatever_the_partitioning(spark):
    rows = [("o1", "b", 2), ("o1", "a", None), ("o1", "a", 1), ("o2", None, 3), ("o2", "c", 3)]
    df = spark.createDataFrame(rows, "order_id string, x string, y int")
    for parts in (1, 3, 7):
        got = sorted(tuple(r) for r in dedupe_orders(df.repartition(parts)).collect())
        assert got == [("o1", "a", 1), ("o2", "c", 3)]
