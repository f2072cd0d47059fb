"""Turn raw documents into packed training sequences, stage by stage.

Each stage reads all that the stage before it kept, from a Parquet table in the shared
folder, so a stopped run loses at most one stage's work.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.llm.decontaminate import benchmark_overlap
from orderlens.llm.line_runs import drop_common_lines
from orderlens.llm.near_duplicates import near_duplicates
from orderlens.llm.packing import pack
from orderlens.llm.quality import quality_model, score
from orderlens.llm.tables import numbered, read, unused_name, written
from orderlens.session import new_run_dir

#: Documents that score lower are rejected.
LEAST_QUALITY = 0.3


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Reject documents that the quality classifier, learned from ``labels``, scores low.

    Every row is judged by its text alone, whatever its id; null counts as an empty text.
    """
    column = unused_name(docs, "score")
    return score(docs, quality_model(spark, docs, sf_dir), into=column).where(F.col(column) >= LEAST_QUALITY).select(docs.columns)


def drop_shared_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines that ten documents or more share; the rest of each text stays.

    Every row stays and counts as a document of its own, also when ids repeat or are missing.
    A null text becomes an empty one. ``n_chars``, where there is such a column, is brought up to date.
    """
    kept = drop_common_lines(docs)
    if "n_chars" in docs.columns:
        kept = kept.withColumn("n_chars", F.length("text").cast("long"))
    return kept.select(docs.columns)


def keep_one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row of every group of near duplicates: that with the smallest id.

    Rows are told apart by their texts, not their ids: of equal rows one stays, and different
    texts under one id, or without id, all stay. Rows without words are never duplicates.
    """
    row = unused_name(docs, "row")
    rows = numbered(docs, f"{new_run_dir(spark, 'rows')}/docs", row)
    copies = near_duplicates(rows.select(F.col(row).alias("doc_id"), "text")).where(~F.col("kept")).select(F.col("doc_id").alias(row))
    return rows.join(copies, row, "left_anti").select(docs.columns)


def drop_benchmark_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Reject documents of which a twentieth or more stands in ``benchmark``.

    A row is rejected for its own text only, so one that shares an id with it stays, and rows
    without id are judged like all others.
    """
    row = unused_name(docs, "row")
    found = benchmark_overlap(docs, read(spark, sf_dir, "benchmark")).where("contaminated").select(F.struct("doc_id", "mark").alias(row))
    rows = docs.withColumn(row, F.struct(F.col("doc_id").cast("long"), F.xxhash64("text")))
    return rows.join(found, row, "left_anti").select(docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize what is left and cut it into sequences of 4096 tokens.

    Every row is packed by itself; a null or empty text is its closing token alone.
    """
    return pack(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


STAGES = [
    ("quality", keep_good),
    ("line_dedup", drop_shared_lines),
    ("near_dedup", keep_one_of_each),
    ("decontamination", drop_benchmark_copies),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``; returns the pieces of the packed sequences."""
    folder = new_run_dir(spark, "corpus")
    docs = read(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, sf_dir), f"{folder}/{name}")
    return docs
