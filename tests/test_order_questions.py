"""Small tables with a known answer: matches, delivery curves, complaint words, payment issues, cache."""

from __future__ import annotations

import math
import random

import pytest
from pyspark.sql import functions as F

from orderlens import jobs
from orderlens.plans.late_orders import delivery_curve_by_state, late_orders_matched, match_report
from orderlens.plans.payments import payment_reconciliation
from orderlens.plans.review_words import complaint_words
from orderlens.session import new_run_dir
from orderlens.sources.raw import RAW_TABLES

CLEAN = "order_id string, customer_state string, seller_state string, nb_items long, price_total double, delay_days long, is_late int, review_score long"


def test_late_orders_get_the_closest_punctual_one(spark):
    rng = random.Random(2)
    # Invented orders: one group holds most of them, and prices repeat.
    rows = [
        (f"{i:04}", rng.choice(["SP", "SP", "SP", "RJ", None]), rng.choice(["SP", "SP", "MG"]), rng.choice([1, 1, 1, 2, None]),
         rng.choice([None, 10.0, 10.01, 19.9, round(rng.random() * 50, 2)]), rng.choice([-3, 0, 4, 4]), 0, rng.choice([1, 3, 5, None]))
        for i in range(900)
    ]
    rows = [(*r[:6], int(r[5] > 0), r[7]) for r in rows]
    matched = late_orders_matched(spark.createDataFrame(rows, CLEAN).repartition(5))
    got = {r["order_id"]: r["match_order_id"] for r in matched.collect()}
    punctual = [r for r in rows if not r[6] and r[7] is not None and None not in r[1:5]]
    want = {}
    for r in rows:
        if r[6] and r[7] is not None:
            near = [(abs(round(p[4] * 100) - round(r[4] * 100)), p[0]) for p in punctual if None not in r[1:5] and p[1:4] == r[1:4]]
            want[r[0]] = min(near)[1] if near else None
    assert got == want
    report = match_report(matched).first()
    assert (report["matched"], report["unmatched"]) == (sum(v is not None for v in want.values()), list(want.values()).count(None))


def test_delivery_curve_counts_open_orders(spark):
    rows = [("a", "2020-01-01", "2020-01-03", 2, "delivered"), ("b", "2020-01-01", "2020-01-05", 4, "delivered"),
            ("c", "2020-01-02", None, None, "shipped"), ("d", "2020-01-04", None, None, "shipped"),
            ("e", "2020-01-01", None, None, "canceled"), ("f", "2020-01-01", "2020-01-05", 4, "delivered"), ("g", "2020-01-20", None, None, "created")]
    orders = spark.createDataFrame(rows, "order_id string, p string, d string, delivery_time_days long, order_status string").select(
        "*", F.lit("SP").alias("customer_state"), F.col("p").cast("timestamp_ntz").alias("order_purchase_timestamp"),
        F.col("d").cast("timestamp_ntz").alias("order_delivered_customer_date"))
    # Open orders c and d have waited 3 and 1 days on the day of the latest delivery; g was bought after it.
    got = sorted(delivery_curve_by_state(orders).collect())
    assert [tuple(r[:4]) for r in got] == [("SP", 2, 4, 1), ("SP", 4, 2, 2)]
    assert [r["delivered_share"] for r in got] == pytest.approx([0.25, 1.0])
    assert delivery_curve_by_state(orders.limit(0)).count() == 0


def test_words_are_compared_without_case_and_accents(spark):
    # Made-up comments; the second spells its accent as a letter and a combining mark.
    rows = [(1, "Não", "NAO nao-chegou 2x"), (2, None, "Não \U0001f621\r\nchegou"), (5, "ótimo", None), (4, "", None), (3, "nada", None),
            (5, None, "nao"), (None, "nulo", None), (1, None, "123 !!")]
    got = {r[0]: tuple(r[1:]) for r in complaint_words(spark.createDataFrame(rows, "review_score long, review_comment_title string, review_comment_message string")).collect()}
    assert {w: r[:2] for w, r in got.items()} == {"nao": (2, 1), "chegou": (2, 0), "x": (1, 0), "otimo": (0, 1)}
    assert got["nao"][2] == pytest.approx(math.log(2.5 / 0.5) - math.log(1.5 / 1.5))


def test_each_payment_issue(spark):
    items = [("even", 1, 10.1, 0.2), ("even", 1, 10.1, 0.2), ("free", 1, 5.0, 1.0), ("gap", 1, None, 2.0), ("gap", 2, 1.0, 1.0),
             ("over", 1, 1.0, 1.0), ("under", 1, 0.1, 0.2), ("nan", 1, float("nan"), 1.0)]
    paid = [("even", 1, 10.0), ("even", 2, 0.3), ("even", 2, 0.3), ("ghost", 1, 7.0), ("gap", 1, 4.0), ("over", 1, 2.01), ("under", 1, 0.29), ("nan", 1, 1.0)]
    got = payment_reconciliation(
        spark.createDataFrame(items, "order_id string, order_item_id long, price double, freight_value double"),
        spark.createDataFrame(paid, "order_id string, payment_sequential long, payment_value double"))
    assert sorted(tuple(r) for r in got.collect()) == [
        ("free", 6.0, 0.0, -6.0, "no_payments"), ("gap", 4.0, 4.0, 0.0, "missing_amount"), ("ghost", 0.0, 7.0, 7.0, "no_items"),
        ("nan", 1.0, 1.0, 0.0, "missing_amount"), ("over", 2.0, 2.01, 0.01, "overpaid"), ("under", 0.3, 0.29, -0.01, "underpaid")]


def test_changed_tables_give_new_results(spark, sf0001):
    folder = new_run_dir(spark, "changing")
    for name in RAW_TABLES:
        spark.read.parquet(f"{sf0001}/{name}.parquet").write.parquet(f"{folder}/{name}.parquet")
    total = lambda: jobs.kpi_sales(spark, folder).agg(F.sum("orders")).first()[0]
    before = total()
    headers = spark.read.parquet(f"{sf0001}/order_headers.parquet")
    new = headers.limit(1).withColumn("order_id", F.lit("new"))
    new.write.mode("append").parquet(f"{folder}/order_headers.parquet")
    assert total() == before + 1
    jobs.release(spark, folder)
    assert total() == before + 1
