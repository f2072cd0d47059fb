"""Idempotent micro-batch sinks: one folder per batch id, rewritten on replay.

A restarted query replays its last uncommitted batch with the same id, so writing each
batch to its own folder with overwrite neither loses nor doubles rows. An update log
keeps, per key, the row of the highest batch id; an append log keeps every row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

BATCH = "_batch"


def write_batch(df: DataFrame, path: str, batch_id: int) -> None:
    df.write.mode("overwrite").parquet(f"{path}/{BATCH}={batch_id}")


def batch_writer(path: str):
    """A ``foreachBatch`` function writing each micro-batch to its own folder."""

    def run(df: DataFrame, batch_id: int) -> None:
        write_batch(df, path, batch_id)

    return run


def _read(spark: SparkSession, path: str, schema: str | None) -> DataFrame:
    try:
        return spark.read.parquet(path)
    except Exception:
        if schema is None:
            raise
        return spark.createDataFrame([], f"{schema}, {BATCH} int")


def append_log(spark: SparkSession, path: str, schema: str | None = None) -> DataFrame:
    """Every row written to the log, without the batch column."""
    return _read(spark, path, schema).drop(BATCH)


def latest(spark: SparkSession, path: str, keys: list[str], schema: str | None = None) -> DataFrame:
    """Per key, the row written by the highest batch id (a partial aggregate, skew-safe)."""
    df = _read(spark, path, schema)
    values = [c for c in df.columns if c not in keys and c != BATCH]
    picked = df.groupBy(*keys).agg(
        F.max_by(F.struct(*[F.col(c) for c in values]), F.col(BATCH)).alias("_v")
    )
    return picked.select(*keys, *[F.col(f"_v.{c}").alias(c) for c in values])
