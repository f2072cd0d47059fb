"""Joins that stay balanced when a few keys hold much of the left side."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Parts that the rows of one key are spread over.
SPREAD = 32


def spread_left_join(left: DataFrame, right: DataFrame, left_key: str, right_key: str, by: str) -> DataFrame:
    """Left join on ``left_key = right_key``, the left rows of each key spread by column ``by``.

    ``right`` is repeated ``SPREAD`` times, so it should be the much smaller side; no task gets
    more than about a ``SPREAD``-th of a key's rows, however Spark carries out the join.
    """
    part = F.pmod(F.xxhash64(by), F.lit(SPREAD)).cast("int")
    copies = right.withColumn("_part", F.explode(F.array(*map(F.lit, range(SPREAD)))))
    rows = left.withColumn("_spread", part)
    return rows.join(copies, (rows[left_key] == copies[right_key]) & (rows["_spread"] == copies["_part"]), "left").drop("_spread", "_part")
