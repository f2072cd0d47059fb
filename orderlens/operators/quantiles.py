"""Exact, linearly interpolated quantiles without holding a column in one task.

Spark's exact ``percentile`` keeps every distinct value of a group in one buffer. Here equal
values are counted first, so a value that repeats often is one row. The counts are then
dealt out by value range: each range's total places it, only the ranges that hold a wanted
rank are looked into, and a running sum inside them finds the value. Nothing but the ranges'
totals and the values found reaches the driver, whatever the number of rows.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def _targets(n: int, q: float) -> tuple[int, int, float]:
    h = (n - 1) * q
    r0 = int(math.floor(h))
    return r0, min(r0 + 1, n - 1), h - r0


def exact_quantiles(
    long_df: DataFrame, qs: tuple[float, ...], group_col: str = "feature", value_col: str = "value"
) -> dict[tuple[str, float], float]:
    """Map ``(group, q)`` to the interpolated quantile of the group's non-null values.

    ``long_df`` holds one ``(group, value)`` row per observation. Groups without values
    are absent from the result.
    """
    counted = (
        long_df.select(F.col(group_col).alias("g"), F.col(value_col).cast("double").alias("v"))
        .filter(F.col("v").isNotNull() & ~F.isnan("v"))
        .groupBy("g", "v").agg(F.count(F.lit(1)).alias("c"))
        .repartitionByRange("g", "v").withColumn("part", F.spark_partition_id())
        .checkpoint()  # every pass below must see the same ranges
    )
    totals = counted.groupBy("g", "part").agg(F.sum("c").alias("c")).orderBy("g", "part").collect()
    sizes: dict[str, int] = {}
    begins: dict[tuple[str, int], int] = {}
    for row in totals:
        begins[row["g"], row["part"]] = sizes.get(row["g"], 0)
        sizes[row["g"]] = sizes.get(row["g"], 0) + row["c"]
    ranks = {(g, r) for g, n in sizes.items() for q in qs for r in _targets(n, q)[:2]}
    wanted = []
    for g, rank in sorted(ranks):
        part, begin = max((p, b) for (h, p), b in begins.items() if h == g and b <= rank)
        wanted.append((g, part, rank, rank - begin))
    if not wanted:
        return {}
    kind = counted.select("g", "part", F.lit(0).cast("long").alias("rank"), F.lit(0).cast("long").alias("place")).schema
    look_up = F.broadcast(long_df.sparkSession.createDataFrame(wanted, kind))  # two rows per quantile
    running = F.sum("c").over(Window.partitionBy("g", "part").orderBy("v"))
    found = (
        counted.join(look_up.select("g", "part").distinct(), ["g", "part"], "left_semi")
        .withColumn("upto", running).join(look_up, ["g", "part"])
        .filter((F.col("place") < F.col("upto")) & (F.col("place") >= F.col("upto") - F.col("c")))
    )
    value = {(r["g"], r["rank"]): r["v"] for r in found.select("g", "rank", "v").collect()}
    out = {}
    for g, n in sizes.items():
        for q in qs:
            r0, r1, frac = _targets(n, q)
            out[g, q] = value[g, r0] + frac * (value[g, r1] - value[g, r0])
    return out


def exact_quantile_frame(long_df: DataFrame, groups: tuple[str, ...], qs: tuple[float, ...]) -> DataFrame:
    """``(feature, q, value)`` rows for every group and quantile; null for empty groups."""
    res = exact_quantiles(long_df, qs)
    rows = [(g, float(q), res.get((g, q))) for g in groups for q in qs]
    return long_df.sparkSession.createDataFrame(rows, "feature string, q double, value double")
