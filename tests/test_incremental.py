"""Upserts and streams: same final table as the batch build, and safe to stop and resume."""

from __future__ import annotations

import uuid

import pytest
from compare import assert_same_rows, duck
from pyspark.sql import functions as F

from orderlens.operators.profile import DEDUPED_FACT_TABLE_SQL
from orderlens.plans import upsert
from orderlens.plans.marts import KPI_SALES_SQL
from orderlens.plans.quality import QUARANTINE_BAD_DATES_SQL
from orderlens.session import new_run_dir
from orderlens.sources.raw import NATURAL_KEYS
from orderlens.streaming import pipelines


def test_upsert_resumes_after_a_stop_and_reruns_idempotently(spark, sf0001):
    root = new_run_dir(spark, f"upsert-test-{uuid.uuid4().hex[:6]}")
    partial = upsert.upsert_fact_orders(spark, sf0001, root, stop_after=3)
    assert len(upsert.committed(spark, f"{root}/fact_orders")) == 3
    assert partial.count() > 0
    full = upsert.upsert_fact_orders(spark, sf0001, root)
    expected = duck(sf0001, DEDUPED_FACT_TABLE_SQL)
    assert_same_rows(full, expected)
    first = sorted(upsert.committed(spark, f"{root}/fact_orders"))[0]
    again = upsert.upsert_fact_orders(spark, sf0001, root, rerun=(first,))
    assert_same_rows(again, expected)


def test_a_later_delivery_adds_and_replaces_orders(spark, sf0001):
    root = new_run_dir(spark, "upsert-deliveries")
    before = upsert.upsert_fact_orders(spark, sf0001, root).select("order_id", "purchase_year_month", "nb_items")
    known = {r["order_id"]: r for r in before.collect()}
    moved = next(i for i, r in sorted(known.items()) if r["purchase_year_month"] and r["nb_items"])
    # Made up for the test: one order moves to another month, and one order is new.
    later = f"{root}/later"
    for name in upsert.FACT_INPUTS:
        rows = spark.read.parquet(f"{sf0001}/{name}.parquet")
        if "order_id" in rows.columns:
            rows = rows.filter(F.col("order_id") == moved)
            rows = rows.union(rows.withColumn("order_id", F.lit("new")))
        if name == "order_headers":
            rows = rows.withColumn("order_purchase_timestamp", F.lit("2020-05-01 10:00:00"))
        rows.write.parquet(f"{later}/{name}.parquet")
    stopped = upsert.upsert_fact_orders(spark, later, root, stop_after=0, delivery="later")
    assert stopped.count() == len(known)
    after = upsert.upsert_fact_orders(spark, later, root, delivery="later")
    got = {r["order_id"]: r["purchase_year_month"] for r in after.collect()}
    assert after.count() == len(got) == len(known) + 1
    assert got["new"] == got[moved] == "2020-05"
    assert all(got[i] == r["purchase_year_month"] for i, r in known.items() if i != moved)


def test_deliveries_in_parts_give_the_table_of_a_whole_build(spark, sf0001):
    """First most rows, then late ones of each kind on their own; the sum is the whole input."""
    root = new_run_dir(spark, "upsert-parts")
    whole = {name: spark.read.parquet(f"{sf0001}/{name}.parquet") for name in upsert.FACT_INPUTS}
    # Copies of a row must come in one delivery, so rows are drawn by natural key.
    late = lambda name: F.abs(F.xxhash64(*NATURAL_KEYS[name] if name != "geolocation" else ["geolocation_zip_code_prefix"])) % 5 == 0
    for name, rows in whole.items():
        rows.where(~late(name)).coalesce(1).write.parquet(f"{root}/most/{name}.parquet")
    upsert.upsert_fact_orders(spark, f"{root}/most", root, delivery="most")
    for name in ("order_items", "geolocation", "sellers", "order_payments", "buyers", "order_headers"):
        whole[name].where(late(name)).write.parquet(f"{root}/late-{name}/{name}.parquet")
        upsert.upsert_fact_orders(spark, f"{root}/late-{name}", root, delivery=name)
    table = upsert.read_table(spark, f"{root}/fact_orders").drop("review_score", "has_review")
    want = duck(sf0001, DEDUPED_FACT_TABLE_SQL).drop(columns=["review_score", "has_review"])
    assert_same_rows(table, want)


@pytest.mark.parametrize("write", range(4))
def test_a_stop_during_any_write_loses_and_doubles_nothing(spark, sf0001, monkeypatch, write):
    root = new_run_dir(spark, "upsert-stops")
    folders = ["_store", "touched_orders", "_record", "build_orders"]
    real = getattr(upsert, folders[write])

    def stopped(*args):
        if folders[write] == "_store":  # after some of the tables
            args[0].read.parquet(f"{sf0001}/order_headers.parquet").write.parquet(f"{root}/sources/order_headers/_load={args[3]}")
        elif folders[write] == "_record":  # the folder is there, its file is not
            path = f"{args[1]}/unfinished/_temporary/0/x"
            args[0].createDataFrame([("{",)], "value string").write.text(path)
        raise KeyboardInterrupt

    monkeypatch.setattr(upsert, folders[write], stopped)
    with pytest.raises(KeyboardInterrupt):
        upsert.upsert_fact_orders(spark, sf0001, root)
    monkeypatch.setattr(upsert, folders[write], real)
    assert_same_rows(upsert.upsert_fact_orders(spark, sf0001, root), duck(sf0001, DEDUPED_FACT_TABLE_SQL))


def test_a_damaged_commit_record_is_an_error(spark, sf0001):
    root = new_run_dir(spark, "upsert-damaged")
    upsert.upsert_fact_orders(spark, sf0001, root, stop_after=1)
    # Made up for the test: a record cut off in the middle.
    spark.createDataFrame([('{"seq": 1, "bat',)], "value string").write.text(f"{root}/fact_orders/_commits/damaged")
    with pytest.raises(Exception, match="(?i)malformed"):
        upsert.read_table(spark, f"{root}/fact_orders").count()


def test_streams_restart_without_losing_or_doubling(spark, sf0001):
    root = new_run_dir(spark, f"stream-test-{uuid.uuid4().hex[:6]}")
    first = pipelines.stream_kpi_sales(spark, sf0001, root)
    expected = duck(sf0001, KPI_SALES_SQL)
    assert_same_rows(first, expected)
    # A second run over the same checkpoint finds nothing new and keeps the same result.
    assert_same_rows(pipelines.stream_kpi_sales(spark, sf0001, root), expected)
    assert_same_rows(pipelines.dedupe_orders(pipelines.assembled_fact(spark, root)), duck(sf0001, DEDUPED_FACT_TABLE_SQL))


def test_stream_quarantine_appends_each_value_once(spark, sf0001):
    root = new_run_dir(spark, f"quarantine-test-{uuid.uuid4().hex[:6]}")
    expected = duck(sf0001, QUARANTINE_BAD_DATES_SQL)
    assert_same_rows(pipelines.stream_quarantine_bad_dates(spark, sf0001, root), expected)
    assert_same_rows(pipelines.stream_quarantine_bad_dates(spark, sf0001, root), expected)
    passed = spark.read.parquet(f"{root}/passed/order_headers")
    assert passed.count() == spark.read.parquet(f"{sf0001}/order_headers.parquet").count()


def test_upsert_on_odd_rows_matches_the_batch_rule(spark):
    """Repeated order ids and buyer ids shared across months."""
    import os

    folder = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    if not os.path.isdir(folder):
        return
    root = new_run_dir(spark, f"upsert-odd-{uuid.uuid4().hex[:6]}")
    assert_same_rows(upsert.upsert_fact_orders(spark, folder, root), duck(folder, DEDUPED_FACT_TABLE_SQL))
