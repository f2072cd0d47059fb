"""Intermediate tables in the shared folder, and Arrow helpers for tasks that use numpy.

A multi-pass job writes what later passes read again as Parquet under the session's shared
folder. A lost executor then costs only its own tasks, every pass sees the same rows, and
the planner knows the table's real size when it chooses a join.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


#: Bytes that a task works on at a time.
TOGETHER = 4 << 20


def read(spark: SparkSession, folder: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{table}.parquet")


def written(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as Parquet and return the written table."""
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def unused_name(df: DataFrame, name: str) -> str:
    """``name``, with underscores behind it until ``df`` has no such column."""
    taken = {column.lower() for column in df.columns}
    while name.lower() in taken:
        name += "_"
    return name


def numbered(docs: DataFrame, path: str, column: str) -> DataFrame:
    """Write ``docs`` with ``column``, a number for each row that rises with ``doc_id`` (nulls first).

    Rows that share an id, or have none, get different numbers.
    """
    order = docs.repartitionByRange(F.col("doc_id").cast("long")).sortWithinPartitions(F.col("doc_id").cast("long"))
    return written(order.withColumn(column, F.monotonically_increasing_id()), path)


def map_batches(df: DataFrame, work: Callable[[pa.RecordBatch], pa.RecordBatch], schema: str | StructType) -> DataFrame:
    """Apply ``work``, which treats every row by itself, to Arrow batches of ``df``.

    Batches are cut to about ``TOGETHER`` bytes, since numpy needs many bytes for each one of a
    text; rows are never cut. Batches without rows are skipped.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = max(1, batch.num_rows * TOGETHER // max(batch.nbytes, TOGETHER))
            for i in range(0, batch.num_rows, rows):
                yield work(batch.slice(i, rows))

    return df.mapInArrow(run, schema)


def lists(values: pa.Array | np.ndarray, starts: np.ndarray) -> pa.Array:
    """A list column: row r holds ``values[starts[r]:starts[r + 1]]``."""
    return pa.ListArray.from_arrays(pa.array(starts, pa.int32()), pa.array(values))


SIEVE_BITS = 22


def sieve(keys: DataFrame, column: str) -> np.ndarray:
    """A table of 2**22 flags, set at the low bits of every key of ``column``.

    Tasks drop hashes whose flag is unset before they reach a join with ``keys``; no match is
    lost, and the join removes the rest. The size is fixed (65,536 words) whatever the number
    of keys: with far more keys than flags it merely stops saving work.
    """
    spot = F.col(column).bitwiseAND((1 << SIEVE_BITS) - 1)
    words = (
        keys.where(F.col(column).isNotNull())
        .groupBy(F.shiftright(spot, 6).alias("word"))
        .agg(F.bit_or(F.expr("shiftleft(1L, cast({0} & 63 as int))".format(f"`{column}`"))).alias("bits"))
        .collect()
    )
    flags = np.zeros(1 << (SIEVE_BITS - 6), np.int64)
    for row in words:
        flags[row["word"]] = row["bits"]
    return flags


def passes(flags: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Which of the 64-bit ``keys`` the sieve lets through."""
    spot = keys & np.uint64((1 << SIEVE_BITS) - 1)
    return (flags.view(np.uint64)[(spot >> np.uint64(6)).astype(np.int64)] >> (spot & np.uint64(63))) & np.uint64(1) == 1
