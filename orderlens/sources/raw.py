"""The raw layer: nine marketplace tables, one Parquet file or folder each.

A raw table lives at ``<folder>/<name>.parquet``. Dates stay text in this layer; the
fact build parses them. Readers can attach the stored row order (file path, then row
position inside the file) for the few steps whose result depends on it.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

S, L, D = T.StringType(), T.LongType(), T.DoubleType()

# Declared column types of the raw tables (dates are text here).
RAW_SCHEMAS: dict[str, list[tuple[str, T.DataType]]] = {
    "order_headers": [
        ("order_id", S), ("customer_id", S), ("order_status", S),
        ("order_purchase_timestamp", S), ("order_approved_at", S),
        ("order_delivered_carrier_date", S), ("order_delivered_customer_date", S),
        ("order_estimated_delivery_date", S),
    ],
    "buyers": [
        ("customer_id", S), ("customer_unique_id", S), ("customer_zip_code_prefix", L),
        ("customer_city", S), ("customer_state", S),
    ],
    "order_items": [
        ("order_id", S), ("order_item_id", L), ("product_id", S), ("seller_id", S),
        ("shipping_limit_date", S), ("price", D), ("freight_value", D),
    ],
    "order_payments": [
        ("order_id", S), ("payment_sequential", L), ("payment_type", S),
        ("payment_installments", L), ("payment_value", D),
    ],
    "order_reviews": [
        ("review_id", S), ("order_id", S), ("review_score", L), ("review_comment_title", S),
        ("review_comment_message", S), ("review_creation_date", S),
        ("review_answer_timestamp", S),
    ],
    "sellers": [
        ("seller_id", S), ("seller_zip_code_prefix", L), ("seller_city", S),
        ("seller_state", S),
    ],
    "products": [
        ("product_id", S), ("product_category_name", S), ("product_name_length", L),
        ("product_description_length", L), ("product_photos_qty", L),
        ("product_weight_g", L), ("product_length_cm", L), ("product_height_cm", L),
        ("product_width_cm", L),
    ],
    "geolocation": [
        ("geolocation_zip_code_prefix", L), ("geolocation_lat", D), ("geolocation_lng", D),
        ("geolocation_city", S), ("geolocation_state", S),
    ],
    "category_translation": [
        ("product_category_name", S), ("product_category_name_english", S),
    ],
}

RAW_TABLES: tuple[str, ...] = tuple(RAW_SCHEMAS)

# The seven tables the fact table is built from.
FACT_INPUTS: tuple[str, ...] = (
    "order_headers", "buyers", "order_items", "order_payments", "order_reviews",
    "sellers", "geolocation",
)

# Natural keys used by the duplicate report (geolocation has none: every column).
NATURAL_KEYS: dict[str, list[str]] = {
    "order_headers": ["order_id"],
    "buyers": ["customer_id"],
    "order_items": ["order_id", "order_item_id"],
    "order_payments": ["order_id", "payment_sequential"],
    "order_reviews": ["review_id", "order_id"],
    "sellers": ["seller_id"],
    "products": ["product_id"],
    "geolocation": [c for c, _ in RAW_SCHEMAS["geolocation"]],
    "category_translation": ["product_category_name"],
}

SOURCE_FILE = "_source_file"
SOURCE_ROW = "_source_row"


def table_path(folder: str, name: str) -> str:
    return os.path.join(folder, f"{name}.parquet")


def tables_state(spark: SparkSession, folder: str, names: tuple[str, ...] = RAW_TABLES) -> list[tuple]:
    """Files, bytes and time of the last change of each table: equal as long as no file changes.

    Read from the file system's own records, without listing the files one by one here.
    """
    jvm, conf = spark.sparkContext._jvm, spark.sparkContext._jsc.hadoopConfiguration()
    state = []
    for name in names:
        path = jvm.org.apache.hadoop.fs.Path(table_path(folder, name))
        fs = path.getFileSystem(conf)
        if fs.exists(path):
            size = fs.getContentSummary(path)
            state.append((name, size.getFileCount(), size.getLength(), fs.getFileStatus(path).getModificationTime()))
    return state


def with_stored_order(df: DataFrame) -> DataFrame:
    """Add each row's file and position, which sort as the rows of a Parquet table are stored."""
    return df.select(
        "*",
        F.col("_metadata.file_path").alias(SOURCE_FILE),
        F.col("_metadata.row_index").alias(SOURCE_ROW),
    )


def read_raw_table(
    spark: SparkSession, folder: str, name: str, with_source_order: bool = False
) -> DataFrame:
    """Read one raw table; declared columns are cast to their declared types.

    ``with_source_order`` adds ``_source_file`` and ``_source_row`` (row position in its
    file) from the Parquet file metadata, which identify the stored row order whatever
    the split layout.
    """
    df = spark.read.parquet(table_path(folder, name))
    if with_source_order:
        df = with_stored_order(df)
    declared = dict(RAW_SCHEMAS.get(name, []))
    cols = []
    for f in df.schema.fields:
        want = declared.get(f.name)
        if want is not None and f.dataType != want:
            cols.append(F.col(f.name).try_cast(want).alias(f.name))
        else:
            cols.append(F.col(f.name))
    return df.select(*cols)


def read_raw_tables(
    spark: SparkSession, folder: str, names: tuple[str, ...] = FACT_INPUTS
) -> dict[str, DataFrame]:
    """Read several raw tables; reviews carry their stored row order."""
    return {
        n: read_raw_table(spark, folder, n, with_source_order=(n == "order_reviews"))
        for n in names
    }
