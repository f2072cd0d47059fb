"""Connected components of a link table, by joins and minima only."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.llm.tables import written


def components(links: DataFrame, folder: str) -> DataFrame:
    """Give every node of ``links`` (columns ``a``, ``b``) the smallest node it can reach.

    Alternates two steps until nothing changes: each node's larger neighbours are linked to
    its smallest one, then each node's smaller neighbours are. Links only ever move to
    smaller nodes, the number of links never grows, and the number of steps grows with the
    logarithm of the longest chain. Every step is a table under ``folder``, so lineage stays
    short. Returns ``node``, ``component``, one row per node but for the components' smallest
    nodes, which have none; a table without links gives no rows.
    """
    ends = lambda x, y: links.select(F.col(x).alias("a"), F.col(y).alias("b"))
    edges = written(_larger_first(ends("a", "b")).distinct(), f"{folder}/step=0")
    last, step = None, 0
    while True:
        step += 1
        both = edges.union(edges.select("b", "a"))
        low = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("low"))
        edges = _larger_first(
            both.where("b > a").join(low, "a").select(F.col("b").alias("a"), F.col("low").alias("b"))
        )
        low = edges.groupBy("a").agg(F.min("b").alias("low"))
        edges = written(
            _larger_first(
                edges.join(low, "a").select(F.col("b").alias("a"), F.col("low").alias("b"))
                .union(low)
            ).distinct(),
            f"{folder}/step={step}",
        )
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == last:
            break
        last = state
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component"))


def _larger_first(edges: DataFrame) -> DataFrame:
    return edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
