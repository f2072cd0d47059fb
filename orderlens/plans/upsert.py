"""Keeping the fact table current as deliveries of raw rows arrive, resumable after a stop.

A delivery holds whatever rows are new or changed, in any of the seven tables: whole orders, one
late item, or new points of a zip prefix. Its rows are stored beside those of earlier deliveries.
Where several deliveries hold the same natural key (an item of an order, a buyer, a zip prefix),
the latest one counts. Every order that a delivery touches, also through its buyer, seller or a
zip prefix that moved, is then built anew from all stored rows, so the table always equals a
build from scratch.

The touched orders are divided into batches by purchase month (orders without one come last).
Batches hold disjoint orders, so one Spark job merges all that are pending, and one small record
commits them. Everything is written under a new name first and counts only once a record names
it. A stop at any point leaves the last complete state in force, and resuming goes on from there.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orderlens.functions.dates import parse_timestamp
from orderlens.operators.aggregates import first_review_score, payments_per_order, zip_centroids
from orderlens.plans.clean import dedupe_orders
from orderlens.plans.fact import FACT_COLUMNS, FACT_SCHEMA, assemble_fact, located_item_summary
from orderlens.session import path_exists
from orderlens.sources.raw import FACT_INPUTS, NATURAL_KEYS, RAW_SCHEMAS, SOURCE_FILE, SOURCE_ROW, read_raw_table, table_path

BATCH, LOAD, SEQ, VERSION = "_batch", "_load", "_seq", "_version"
UNKNOWN = "unknown"
ORDER_KEYED = ("order_headers", "order_items", "order_payments", "order_reviews")

PLAN_SCHEMA = "delivery string, seq int, load string, pos int, batch string"
COMMIT_SCHEMA = "seq int, batch string, attempt long, version string"


def _records(spark: SparkSession, folder: str, schema: str) -> list:
    """All small records under ``folder``, without unfinished ones; an error if one is damaged."""
    if not path_exists(spark, folder):
        return []
    return spark.read.schema(schema).option("mode", "FAILFAST").json(f"{folder}/*").collect()


def _record(spark: SparkSession, folder: str, rows: list[tuple], schema: str) -> None:
    """Add records in one file, which exists as a whole or not at all."""
    spark.createDataFrame(rows, schema).coalesce(1).write.json(f"{folder}/{uuid.uuid4().hex}")


def committed(spark: SparkSession, target: str) -> dict[tuple[int, str], str]:
    """``(delivery number, batch)`` to the version in force, from the commit records."""
    found = _records(spark, f"{target}/_commits", COMMIT_SCHEMA)
    return {(r["seq"], r["batch"]): r["version"] for r in sorted(found, key=lambda r: r["attempt"])}


def read_table(spark: SparkSession, target: str) -> DataFrame:
    """The fact table: each order's row from the latest merge that touched it."""
    found = {(r["seq"], r["attempt"], r["version"]) for r in _records(spark, f"{target}/_commits", COMMIT_SCHEMA)}
    versions = [version for _, _, version in sorted(found)]
    if not versions:
        return spark.createDataFrame([], FACT_SCHEMA)
    rows = spark.read.schema(f"{FACT_SCHEMA}, {VERSION} string").parquet(f"{target}/data").where(F.col(VERSION).isin(versions))
    newest = F.array_position(F.array(*map(F.lit, versions)), F.col(VERSION)).desc()
    nth = F.row_number().over(Window.partitionBy("order_id").orderBy(newest))
    return rows.withColumn("_nth", nth).where("_nth = 1").select(*FACT_COLUMNS)


def _store(spark: SparkSession, folder: str, root: str, load: str) -> None:
    """Copy the delivery's rows; a table that it lacks has none."""
    for name in FACT_INPUTS:
        if path_exists(spark, table_path(folder, name)):
            rows = read_raw_table(spark, folder, name, with_source_order=name == "order_reviews")
            rows.write.parquet(f"{root}/sources/{name}/{LOAD}={load}")


def _stored(spark: SparkSession, root: str, name: str, loads: dict[str, int]) -> DataFrame:
    """All rows of ``loads`` (to their delivery numbers, in ``_seq``), older ones of a key included."""
    columns = [f"`{c}` {t.simpleString()}" for c, t in RAW_SCHEMAS[name]]
    if name == "order_reviews":
        columns += [f"{SOURCE_FILE} string", f"{SOURCE_ROW} long"]
    schema, path = f"{', '.join(columns)}, {LOAD} string", f"{root}/sources/{name}"
    rows = spark.read.schema(schema).parquet(path) if path_exists(spark, path) else spark.createDataFrame([], schema)
    seq = F.create_map(*[F.lit(v) for pair in loads.items() for v in pair])[F.col(LOAD)]
    return rows.where(F.col(LOAD).isin(*loads)).withColumn(SEQ, seq).drop(LOAD)


def _latest(rows: DataFrame, name: str) -> DataFrame:
    """Of each natural key, the rows of the latest delivery that holds it (copies included)."""
    newest = F.max(SEQ).over(Window.partitionBy(*NATURAL_KEYS[name]))
    return rows.withColumn("_newest", newest).where(F.col(SEQ) == F.col("_newest")).drop("_newest")


def _centroids(points: DataFrame) -> DataFrame:
    """Zip centroids, each from the latest delivery with points of its prefix."""
    newest = zip_centroids(points, SEQ).groupBy("zip_code_prefix").agg(F.max_by(F.struct("lat", "lng"), SEQ).alias("c"))
    return newest.select("zip_code_prefix", "c.*")


def touched_orders(stored: dict[str, DataFrame], seq: int) -> DataFrame:
    """``order_id`` and ``_batch`` of every order whose fact row delivery ``seq`` can change."""
    new = {name: rows.where(F.col(SEQ) == seq) for name, rows in stored.items()}
    headers = _latest(stored["order_headers"], "order_headers")
    ids = [new[name].select("order_id") for name in ORDER_KEYED]
    if seq > 1:  # orders known before may have a new buyer or seller, or one whose zip prefix moved
        points = stored["geolocation"]
        before = _centroids(points.where(F.col(SEQ) < seq)).select("zip_code_prefix", F.struct("lat", "lng").alias("was"))
        moved = _centroids(points).select("zip_code_prefix", F.struct("lat", "lng").alias("now")).join(
            before, "zip_code_prefix", "left").where(~F.col("now").eqNullSafe(F.col("was"))).select("zip_code_prefix")
        buyers, sellers = _latest(stored["buyers"], "buyers"), _latest(stored["sellers"], "sellers")
        buyers = buyers.join(moved, F.col("customer_zip_code_prefix") == F.col("zip_code_prefix"), "left_semi").select("customer_id")
        sellers = sellers.join(moved, F.col("seller_zip_code_prefix") == F.col("zip_code_prefix"), "left_semi").select("seller_id")
        buyers, sellers = buyers.union(new["buyers"].select("customer_id")), sellers.union(new["sellers"].select("seller_id"))
        ids += [headers.join(buyers, "customer_id", "left_semi").select("order_id"),
                stored["order_items"].join(sellers, "seller_id", "left_semi").select("order_id")]
    every = ids[0]
    for more in ids[1:]:
        every = every.union(more)
    month = F.min(F.date_format(parse_timestamp("order_purchase_timestamp"), "yyyy-MM"))
    months = headers.groupBy("order_id").agg(month.alias(BATCH))
    return every.distinct().join(months, "order_id", "left").select("order_id", F.coalesce(BATCH, F.lit(UNKNOWN)).alias(BATCH))


def build_orders(stored: dict[str, DataFrame], ids: DataFrame) -> DataFrame:
    """Fact rows of the orders ``ids``, one per order id, from all their stored rows."""
    t = {name: _latest(stored[name].join(ids, "order_id", "left_semi"), name) for name in ORDER_KEYED}
    centroids = _centroids(stored["geolocation"])
    fact = assemble_fact(
        orders=t["order_headers"],
        buyers=_latest(stored["buyers"], "buyers"),
        item_summary=located_item_summary(t["order_items"], _latest(stored["sellers"], "sellers"), centroids),
        payments=payments_per_order(t["order_payments"]),
        reviews=first_review_score(t["order_reviews"], (SEQ, SOURCE_FILE, SOURCE_ROW)),
        centroids=centroids,
    )
    return dedupe_orders(fact)


def upsert_fact_orders(
    spark: SparkSession,
    folder: str,
    root: str,
    stop_after: int | None = None,
    rerun: tuple[str, ...] = (),
    delivery: str = "first",
) -> DataFrame:
    """Merge the raw rows in ``folder`` into the fact table under ``root``; return the table.

    ``delivery`` names what ``folder`` holds: a name seen before goes on where that delivery
    stopped, a new one adds and replaces rows. Tables that a delivery lacks are left as they
    are. Rows are replaced and added, but never removed. Committed batches are skipped unless
    listed in ``rerun``; ``stop_after`` merges only that many of them, the rest is for a later run.
    """
    target = f"{root}/fact_orders"
    plans = _records(spark, f"{root}/plans", PLAN_SCHEMA)
    known = next((r for r in plans if r["delivery"] == delivery), None)
    seq = known["seq"] if known else 1 + max((r["seq"] for r in plans), default=0)
    load = known["load"] if known else f"load-{uuid.uuid4().hex[:12]}"
    loads = {r["load"]: r["seq"] for r in plans if r["seq"] < seq} | {load: seq}
    if not known:
        _store(spark, folder, root, load)
    stored = {name: _stored(spark, root, name, loads) for name in FACT_INPUTS}
    touched = f"{root}/touched/{load}"
    if not known:
        touched_orders(stored, seq).write.parquet(touched)
    orders = spark.read.schema(f"order_id string, {BATCH} string").parquet(touched)
    if known:
        order = [r["batch"] for r in sorted(plans, key=lambda r: r["pos"]) if r["load"] == load and r["batch"]]
    else:
        order = sorted((r[0] for r in orders.select(BATCH).distinct().collect()), key=lambda b: (b == UNKNOWN, b))
        rows = [(delivery, seq, load, pos, batch) for pos, batch in enumerate(order)]
        _record(spark, f"{root}/plans", rows or [(delivery, seq, load, 0, None)], PLAN_SCHEMA)
    done = committed(spark, target)
    pending = [b for b in order if (seq, b) not in done or b in rerun][:stop_after]
    if pending:
        version = f"merge-{uuid.uuid4().hex[:12]}"
        built = build_orders(stored, orders.where(F.col(BATCH).isin(pending)).select("order_id"))
        built.write.parquet(f"{target}/data/{VERSION}={version}")
        attempt = time.time_ns()
        _record(spark, f"{target}/_commits", [(seq, batch, attempt, version) for batch in pending], COMMIT_SCHEMA)
    return read_table(spark, target)
