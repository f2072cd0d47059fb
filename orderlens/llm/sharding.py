"""Deal records into shards of nearly equal bytes through a fixed number of virtual slots.

A record's id decides its slot for good. Only the table that maps slots to shards ever
changes: it is saved in numbered versions, and rebalancing edits as few entries as it can, so
most records stay where they are. Everything but the slot totals, of which there are always
the same number, is computed with DataFrame operations where the records are.
"""

from __future__ import annotations

import heapq

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orderlens.llm.tables import read, written
from orderlens.session import new_run_dir

SLOTS = 8192


def records(docs: DataFrame, slots: int = SLOTS) -> DataFrame:
    """Id, size, checksum and virtual slot of every row; a null text has only the row's byte.

    ``docs`` needs ``doc_id`` and ``text``. Rows without id share one slot.
    """
    text = F.coalesce("text", F.lit("")).cast("binary")
    return docs.select(
        F.col("doc_id").cast("long").alias("doc_id"),
        (F.octet_length(text).cast("long") + 1).alias("size"), F.crc32(text).alias("text_crc32"),
        F.pmod(F.xxhash64("doc_id"), F.lit(slots)).cast("int").alias("virtual_slot"),
    )


def assign(sizes: dict[int, int], shards: int, slots: int = SLOTS, current: list[int] | None = None) -> list[int]:
    """The shard of every slot, with nearly equal bytes per shard.

    With a ``current`` map, slots leave only shards that hold more than their share, and
    slots of shards that no longer exist move.
    """
    mean = sum(sizes.values()) / shards
    load, where = [0] * shards, list(current or [-1] * slots)
    largest_first = sorted(range(slots), key=lambda s: (-sizes.get(s, 0), s))
    homeless = []
    for slot in largest_first:
        shard, size = where[slot], sizes.get(slot, 0)
        if 0 <= shard < shards and load[shard] + size <= mean:
            load[shard] += size
        else:
            homeless.append(slot)
    lightest = [(bytes_, shard) for shard, bytes_ in enumerate(load)]
    heapq.heapify(lightest)
    for slot in homeless:
        bytes_, shard = lightest[0]
        where[slot] = shard
        heapq.heapreplace(lightest, (bytes_ + sizes.get(slot, 0), shard))
    return where


def save_map(spark: SparkSession, folder: str, version: int, where: list[int]) -> DataFrame:
    """Store a version of the slot map (``virtual_slot``, ``shard``) under ``folder``."""
    shards = F.split(F.lit(",".join(map(str, where))), ",").cast("array<int>")
    table = spark.range(len(where)).select(
        F.col("id").cast("int").alias("virtual_slot"), F.element_at(shards, (F.col("id") + 1).cast("int")).alias("shard")
    )
    return written(table.coalesce(1), f"{folder}/version={version}")


def load_map(spark: SparkSession, folder: str, version: int) -> list[int]:
    """A stored version of the slot map, as ``assign`` takes it."""
    rows = spark.read.parquet(f"{folder}/version={version}").orderBy("virtual_slot").collect()
    return [row["shard"] for row in rows]


def place(sized: DataFrame, slot_map: DataFrame) -> DataFrame:
    """Add each record's ``shard`` and its place there (``slot``, gapless from 0).

    ``sized`` is a table from ``records``. Places follow from the row counts of the virtual
    slots; rows are only numbered within theirs.
    """
    counts = sized.groupBy("virtual_slot").agg(F.count("*").alias("rows")).join(slot_map, "virtual_slot")
    earlier = Window.partitionBy("shard").orderBy("virtual_slot").rowsBetween(Window.unboundedPreceding, -1)
    begins = counts.select("virtual_slot", "shard", F.coalesce(F.sum("rows").over(earlier), F.lit(0)).alias("begins"))
    within = Window.partitionBy("virtual_slot").orderBy("doc_id", "text_crc32", "size")
    # One row per virtual slot, whatever the number of records.
    return sized.withColumn("nth", F.row_number().over(within)).join(F.broadcast(begins), "virtual_slot").select(
        "doc_id", "size", "text_crc32", "virtual_slot", "shard", (F.col("begins") + F.col("nth") - 1).alias("slot")
    )


def slot_sizes(sized: DataFrame) -> dict[int, int]:
    """Bytes per virtual slot."""
    totals = sized.groupBy("virtual_slot").agg(F.sum("size").alias("size")).collect()
    return {row["virtual_slot"]: row["size"] for row in totals}


def sharded_documents(spark: SparkSession, folder: str, shards: int = 16) -> DataFrame:
    """All ``documents`` in 16 shards of nearly equal bytes."""
    run = new_run_dir(spark, "shards")
    sized = written(records(read(spark, folder, "documents")), f"{run}/records")
    slot_map = save_map(spark, f"{run}/map", 1, assign(slot_sizes(sized), shards))
    return place(sized, slot_map).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"), "virtual_slot",
    )
