"""Streaming pipelines over the raw tables, each restartable from its checkpoint.

Every pipeline takes a ``root`` folder (shared storage) that holds its checkpoints and
output logs; running it again with the same ``root`` resumes where it stopped, and the
per-batch sinks make a replayed batch overwrite its own output. Each query runs with an
``availableNow`` trigger: it consumes what has arrived, in bounded micro-batches, then
stops, so the same code serves scheduled catch-up runs and continuous ones.

Per-order state grows with the number of orders and has no watermark (a review may come
months after its order); on a cluster, use the RocksDB state store provider.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.operators.aggregates import (
    first_review_score,
    order_item_summary,
    payments_per_order,
    seller_locations,
    zip_centroids,
)
from orderlens.operators.joins import spread_left_join
from orderlens.operators.logit import probability
from orderlens.plans.clean import clean_orders, dedupe_orders
from orderlens.plans.fact import assemble_fact
from orderlens.plans.marts import kpi_sales
from orderlens.plans.quality import DATE_SOURCES, bad_dates
from orderlens.streaming.sinks import append_log, batch_writer, latest, write_batch
from orderlens.streaming.sources import ARRIVAL, stream_table

APPEND, UPDATE = "append", "update"


def _start(df: DataFrame, mode: str, sink, checkpoint: str):
    return (
        df.writeStream.outputMode(mode)
        .foreachBatch(sink)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )


def _await_all(queries) -> None:
    try:
        for q in queries:
            q.awaitTermination()
    finally:
        for q in queries:
            if q.isActive:
                q.stop()


def _no_arrival(df: DataFrame) -> DataFrame:
    return df.drop(ARRIVAL)


def run_order_state_streams(spark: SparkSession, folder: str, root: str, max_files_per_trigger: int = 1000) -> None:
    """Consume the seven raw streams into order rows, dimensions and per-order state."""
    s = {n: stream_table(spark, folder, n, max_files_per_trigger) for n in (
        "order_headers", "buyers", "sellers", "geolocation", "order_items",
        "order_payments", "order_reviews",
    )}
    plans = [
        ("order_headers", APPEND, _no_arrival(s["order_headers"])),
        ("buyers", APPEND, _no_arrival(s["buyers"])),
        ("sellers", APPEND, _no_arrival(s["sellers"])),
        ("zip_centroids", UPDATE, zip_centroids(s["geolocation"])),
        ("order_items", UPDATE, order_item_summary(s["order_items"])),
        ("order_payments", UPDATE, payments_per_order(s["order_payments"])),
        ("order_reviews", UPDATE, first_review_score(s["order_reviews"], (ARRIVAL,))),
    ]
    _await_all([
        _start(df, mode, batch_writer(f"{root}/logs/{name}"), f"{root}/checkpoints/{name}")
        for name, mode, df in plans
    ])


def assembled_fact(spark: SparkSession, root: str) -> DataFrame:
    """The fact table over everything the streams have delivered so far."""
    centroids = latest(spark, f"{root}/logs/zip_centroids", ["zip_code_prefix"])
    sellers = seller_locations(append_log(spark, f"{root}/logs/sellers"), centroids)
    items = latest(spark, f"{root}/logs/order_items", ["order_id"])
    return assemble_fact(
        orders=append_log(spark, f"{root}/logs/order_headers"),
        buyers=append_log(spark, f"{root}/logs/buyers"),
        item_summary=spread_left_join(items, sellers, "first_seller_id", "seller_id", "order_id"),
        payments=latest(spark, f"{root}/logs/order_payments", ["order_id"]),
        reviews=latest(spark, f"{root}/logs/order_reviews", ["order_id"]),
        centroids=centroids,
    )


def stream_fact_orders(spark: SparkSession, folder: str, root: str) -> DataFrame:
    """Fact rows, one per order id, kept current by the raw streams."""
    run_order_state_streams(spark, folder, root)
    return dedupe_orders(assembled_fact(spark, root))


def stream_kpi_sales(spark: SparkSession, folder: str, root: str) -> DataFrame:
    """Monthly sales over the streamed fact table; a late row replaces its month's figures."""
    run_order_state_streams(spark, folder, root)
    return kpi_sales(clean_orders(assembled_fact(spark, root)))


def stream_first_review_scores(spark: SparkSession, folder: str, root: str) -> DataFrame:
    """Per order: the first non-null score in arrival order, and the rows received."""
    reviews = stream_table(spark, folder, "order_reviews")
    score = F.col("review_score")
    state = (
        reviews.filter(F.col("order_id").isNotNull())
        .groupBy("order_id")
        .agg(
            F.min(F.when(score.isNotNull(), F.struct(F.col(ARRIVAL), score.alias("score"))))
            .getField("score").cast("bigint").alias("review_score"),
            F.count(F.lit(1)).alias("reviews"),
        )
    )
    _await_all([_start(state, UPDATE, batch_writer(f"{root}/logs/first_review"),
                       f"{root}/checkpoints/first_review")])
    return latest(spark, f"{root}/logs/first_review", ["order_id"])


def stream_logit_scores(
    spark: SparkSession, fact_folder: str, coefs: dict[str, float], features: list[str], root: str,
    max_files_per_trigger: int = 1000,
) -> DataFrame:
    """Score fact rows with fixed coefficients as their files arrive in ``fact_folder``.

    The file sink commits each batch's files in its own log, so the output is exactly
    once across restarts.
    """
    schema = spark.read.parquet(fact_folder).schema
    rows = spark.readStream.schema(schema).option("maxFilesPerTrigger", max_files_per_trigger).parquet(fact_folder)
    scored = rows.select("order_id", probability(coefs, features).alias("probability"))
    out = f"{root}/scores"
    q = (
        scored.writeStream.format("parquet").outputMode(APPEND)
        .option("checkpointLocation", f"{root}/checkpoints/scores")
        .trigger(availableNow=True)
        .start(out)
    )
    _await_all([q])
    return spark.read.parquet(out)


def _quarantine_sink(table: str, root: str):
    """Each batch: unreadable dates to the quarantine log, the rows themselves passed on."""

    def run(df: DataFrame, batch_id: int) -> None:
        df = df.persist()
        try:
            write_batch(bad_dates(table, df), f"{root}/quarantine/{table}", batch_id)
            write_batch(df, f"{root}/passed/{table}", batch_id)
        finally:
            df.unpersist()

    return run


def stream_quarantine_bad_dates(spark: SparkSession, folder: str, root: str) -> DataFrame:
    """Append unreadable date texts of arriving order and review rows to their own table."""
    queries = [
        _start(_no_arrival(stream_table(spark, folder, t)), APPEND, _quarantine_sink(t, root),
               f"{root}/checkpoints/quarantine_{t}")
        for t in DATE_SOURCES
    ]
    _await_all(queries)
    parts = [append_log(spark, f"{root}/quarantine/{t}") for t in DATE_SOURCES]
    return parts[0].unionByName(parts[1])


# --- Reference SQL (DuckDB) over the raw tables. ---

# Arrival order of a single stored file is its row order.
STREAM_FIRST_REVIEW_SCORES_SQL = """
WITH r AS (SELECT order_id, review_score, row_number() OVER () AS rn FROM order_reviews)
SELECT order_id,
  CAST(first(review_score ORDER BY rn) FILTER (WHERE review_score IS NOT NULL) AS BIGINT) AS review_score,
  CAST(count(*) AS BIGINT) AS reviews
FROM r WHERE order_id IS NOT NULL GROUP BY order_id
"""
