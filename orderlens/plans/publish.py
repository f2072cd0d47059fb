"""Publishing tables: the fact table into the analytics namespace, and the dashboards.

Each publish replaces the table's rows and schema. A table is never overwritten by a plan
that reads it: callers build from the raw layer and write to the analytics layer.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.plans.fact import build_fact_orders
from orderlens.plans.marts import dashboard_tables
from orderlens.sources.ingest import ensure_namespace, ingest_raw_tables, read_loaded, replace_table
from orderlens.sources.raw import FACT_INPUTS

ANALYTICS = "analytics"
log = logging.getLogger(__name__)


def publish_fact(fact: DataFrame, layer_root: str, namespace: str = ANALYTICS, table: str = "fact_orders") -> DataFrame:
    """Write ``fact`` as ``<namespace>.<table>`` under ``layer_root``; log its size, return the table."""
    spark = fact.sparkSession
    ensure_namespace(spark, namespace, f"{layer_root}/{namespace}")
    location = f"{layer_root}/{namespace}/{table}"
    replace_table(fact, namespace, table, location)
    published = spark.read.parquet(location)
    log.info("published %s.%s: %d rows, %d columns", namespace, table, published.count(), len(published.columns))
    return published


def build_from_exports(
    spark: SparkSession, exports: str, layer_root: str, manifest: dict[str, str] | None = None,
    raw: str = "raw", analytics: str = ANALYTICS,
) -> tuple[DataFrame, DataFrame]:
    """Load the exports into the raw layer, then build and publish the fact table from it.

    The fact table reads the loaded tables only, so an export that is missing this time leaves
    its older table in use. Returns the published table and a report with the rows and columns
    of every table: ``table_name``, ``status`` (``loaded``, ``missing`` or ``published``),
    ``rows`` and ``columns``.
    """
    loaded = ingest_raw_tables(spark, exports, layer_root, manifest, raw)
    fact = publish_fact(build_fact_orders(read_loaded(spark, FACT_INPUTS, raw)), layer_root, analytics)
    published = fact.agg(F.count("*").alias("rows")).select(
        F.lit("fact_orders").alias("table_name"), F.lit("published").alias("status"), "rows",
        F.lit(len(fact.columns)).cast("long").alias("columns"),
    )
    return fact, loaded.unionByName(published)


def publish_dashboards(clean: DataFrame, layer_root: str, namespace: str = ANALYTICS) -> DataFrame:
    """Write the four dashboard tables; return ``(table_name, rows, location)`` per table."""
    spark = clean.sparkSession
    ensure_namespace(spark, namespace, f"{layer_root}/{namespace}")
    parts = []
    for name, df in dashboard_tables(clean).items():
        location = f"{layer_root}/{namespace}/{name}"
        replace_table(df, namespace, name, location)
        parts.append(
            spark.read.parquet(location).agg(F.count(F.lit(1)).alias("rows")).select(
                F.lit(name).alias("table_name"), "rows", F.lit(location).alias("location")
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
