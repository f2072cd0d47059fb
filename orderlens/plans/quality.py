"""Data-quality reports on the raw layer: orphan references, repeated rows, bad dates.

Every report counts or lists rows without changing the tables it reads. Reference
checks are anti-joins against the distinct keys of the referenced table, so each check is
one shuffle on its key (or a broadcast when adaptive execution measures the key set as
small); repeated-row counts group on the whole row, with partial aggregation before the
shuffle.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.functions.dates import is_unreadable_date
from orderlens.operators.derive import ORDER_DATE_COLUMNS, REVIEW_DATE_COLUMNS
from orderlens.functions.missing import NULL_TOKENS
from orderlens.plans.fact import parse_timestamp_sql
from orderlens.sources.raw import NATURAL_KEYS, RAW_SCHEMAS


def _count_row(name: str, df: DataFrame) -> DataFrame:
    return df.agg(F.count(F.lit(1)).alias("rows")).select(
        F.lit(name).alias("check_name"), "rows"
    )


def _unmatched(rows: DataFrame, key: str, ref: DataFrame, ref_key: str) -> DataFrame:
    """Rows of ``rows`` whose non-null ``key`` equals no ``ref_key`` of ``ref``."""
    keys = ref.select(F.col(ref_key).alias("_k")).filter(F.col("_k").isNotNull()).distinct()
    return rows.filter(F.col(key).isNotNull()).join(keys, F.col(key) == F.col("_k"), "left_anti")


def orphan_keys_report(t: dict[str, DataFrame]) -> DataFrame:
    """Counts of rows whose references point to nothing; no row is dropped anywhere."""
    orders, buyers, items = t["order_headers"], t["buyers"], t["order_items"]
    payments, reviews, sellers = t["order_payments"], t["order_reviews"], t["sellers"]
    products, geo = t["products"], t["geolocation"]
    order_ids = orders.select("order_id").filter(F.col("order_id").isNotNull()).distinct()
    checks = [
        ("orders_unknown_customer", _unmatched(orders, "customer_id", buyers, "customer_id")),
        ("items_unknown_order", _unmatched(items, "order_id", orders, "order_id")),
        ("items_unknown_seller", _unmatched(items, "seller_id", sellers, "seller_id")),
        ("items_unknown_product", _unmatched(items, "product_id", products, "product_id")),
        ("payments_unknown_order", _unmatched(payments, "order_id", orders, "order_id")),
        ("reviews_unknown_order", _unmatched(reviews, "order_id", orders, "order_id")),
        ("buyers_zip_without_points", _unmatched(
            buyers, "customer_zip_code_prefix", geo, "geolocation_zip_code_prefix")),
        ("sellers_zip_without_points", _unmatched(
            sellers, "seller_zip_code_prefix", geo, "geolocation_zip_code_prefix")),
        ("orders_without_items", _unmatched(order_ids, "order_id", items, "order_id")),
        ("orders_without_payments", _unmatched(order_ids, "order_id", payments, "order_id")),
        ("orders_without_reviews", _unmatched(order_ids, "order_id", reviews, "order_id")),
    ]
    return reduce(DataFrame.unionByName, [_count_row(n, d) for n, d in checks])


def duplicate_report(name: str, df: DataFrame, key: list[str]) -> DataFrame:
    """Rows, surplus whole-row copies and surplus natural-key values of one table.

    Two chained aggregates: whole rows (null equals null), then the key over those
    distinct rows. The second reads the first's output, never the table again.
    """
    cols = df.columns
    whole = df.groupBy(*cols).agg(F.count(F.lit(1)).alias("_n"))
    by_key = whole.groupBy(*key).agg(
        F.sum("_n").alias("_rows"), F.count(F.lit(1)).alias("_distinct_rows")
    )
    return by_key.agg(
        F.coalesce(F.sum("_rows"), F.lit(0)).cast("bigint").alias("rows"),
        F.coalesce(F.sum("_distinct_rows"), F.lit(0)).cast("bigint").alias("_distinct_rows"),
        F.count(F.lit(1)).alias("_distinct_keys"),
    ).select(
        F.lit(name).alias("table_name"),
        "rows",
        (F.col("rows") - F.col("_distinct_rows")).alias("exact_copies"),
        F.array(*[F.lit(k) for k in key]).alias("key_columns"),
        (F.col("rows") - F.col("_distinct_keys")).alias("key_surplus"),
    )


def raw_duplicate_report(t: dict[str, DataFrame]) -> DataFrame:
    """``duplicate_report`` of every raw table present, by its natural key."""
    parts = [duplicate_report(n, df, NATURAL_KEYS[n]) for n, df in t.items() if n in NATURAL_KEYS]
    return reduce(DataFrame.unionByName, parts)


# Where dates live in the raw layer, and which id names a row of each table.
DATE_SOURCES: dict[str, tuple[str, tuple[str, ...]]] = {
    "order_headers": ("order_id", ORDER_DATE_COLUMNS),
    "order_reviews": ("review_id", REVIEW_DATE_COLUMNS),
}


def bad_dates(name: str, df: DataFrame) -> DataFrame:
    """``(table_name, row_id, column_name, bad_text)`` for every unreadable date text."""
    id_col, date_cols = DATE_SOURCES[name]
    present = [c for c in date_cols if c in df.columns]
    if not present:
        return df.sparkSession.createDataFrame(
            [], "table_name string, row_id string, column_name string, bad_text string"
        )
    cells = F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("bad_text"))
        for c in present
    ]))
    return (
        df.select(F.col(id_col).alias("row_id"), cells.alias("_c"))
        .select(F.lit(name).alias("table_name"), "row_id", "_c.column_name", "_c.bad_text")
        .filter(is_unreadable_date("bad_text"))
    )


def quarantine_bad_dates(t: dict[str, DataFrame]) -> DataFrame:
    """Unreadable date texts of orders and reviews; readable and missing values never appear."""
    return reduce(DataFrame.unionByName, [bad_dates(n, t[n]) for n in DATE_SOURCES if n in t])


def write_quarantine(bad: DataFrame, path: str) -> DataFrame:
    """Write the quarantined values to their own Parquet table and read it back.

    The source tables are only read, never rewritten.
    """
    bad.write.mode("overwrite").parquet(path)
    return bad.sparkSession.read.parquet(path)


# --- Reference SQL (DuckDB) over the raw tables. ---


def _unmatched_sql(name: str, table: str, key: str, ref: str, ref_key: str) -> str:
    return (
        f"SELECT '{name}' AS check_name, CAST(count(*) AS BIGINT) AS rows FROM {table} t "
        f"WHERE t.{key} IS NOT NULL AND NOT EXISTS "
        f"(SELECT 1 FROM {ref} r WHERE r.{ref_key} = t.{key})"
    )


def _orders_without_sql(name: str, child: str) -> str:
    return (
        f"SELECT '{name}', CAST(count(DISTINCT o.order_id) AS BIGINT) FROM order_headers o "
        f"WHERE o.order_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM {child} c WHERE c.order_id = o.order_id)"
    )


ORPHAN_KEYS_REPORT_SQL = "\nUNION ALL ".join([
    _unmatched_sql("orders_unknown_customer", "order_headers", "customer_id", "buyers", "customer_id"),
    _unmatched_sql("items_unknown_order", "order_items", "order_id", "order_headers", "order_id"),
    _unmatched_sql("items_unknown_seller", "order_items", "seller_id", "sellers", "seller_id"),
    _unmatched_sql("items_unknown_product", "order_items", "product_id", "products", "product_id"),
    _unmatched_sql("payments_unknown_order", "order_payments", "order_id", "order_headers", "order_id"),
    _unmatched_sql("reviews_unknown_order", "order_reviews", "order_id", "order_headers", "order_id"),
    _unmatched_sql("buyers_zip_without_points", "buyers", "customer_zip_code_prefix", "geolocation",
                   "geolocation_zip_code_prefix"),
    _unmatched_sql("sellers_zip_without_points", "sellers", "seller_zip_code_prefix", "geolocation",
                   "geolocation_zip_code_prefix"),
    _orders_without_sql("orders_without_items", "order_items"),
    _orders_without_sql("orders_without_payments", "order_payments"),
    _orders_without_sql("orders_without_reviews", "order_reviews"),
])

RAW_DUPLICATE_REPORT_SQL = "\nUNION ALL ".join(
    f"SELECT '{t}' AS table_name, CAST(count(*) AS BIGINT) AS rows, "
    f"CAST(count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM {t})) AS BIGINT) AS exact_copies, "
    f"[{', '.join(repr(k) for k in keys)}] AS key_columns, "
    f"CAST(count(*) - (SELECT count(*) FROM (SELECT DISTINCT {', '.join(keys)} FROM {t})) AS BIGINT) "
    f"AS key_surplus FROM {t}"
    for t, keys in NATURAL_KEYS.items()
)

_TOKENS_SQL = ", ".join("'" + t.replace("'", "''") + "'" for t in NULL_TOKENS)

QUARANTINE_BAD_DATES_SQL = "\nUNION ALL ".join(
    f"SELECT '{table}' AS table_name, {id_col} AS row_id, '{c}' AS column_name, "
    f"CAST({c} AS VARCHAR) AS bad_text FROM {table} "
    f"WHERE {c} IS NOT NULL AND {c} NOT IN ({_TOKENS_SQL}) AND ({parse_timestamp_sql(c)}) IS NULL"
    for table, (id_col, cols) in DATE_SOURCES.items()
    for c in cols
)


def _raw_null_sql(table: str) -> str:
    parts = []
    for c, t in RAW_SCHEMAS[table]:
        kind = t.simpleString()
        if kind == "string":
            cond = f"{c} IS NULL OR {c} IN ({_TOKENS_SQL})"
        elif kind == "double":
            cond = f"{c} IS NULL OR isnan({c})"
        else:
            cond = f"{c} IS NULL"
        parts.append(
            f"SELECT '{table}' AS table_name, '{c}' AS column_name, CAST(count(*) AS BIGINT) AS rows, "
            f"CAST(count(*) FILTER (WHERE {cond}) AS BIGINT) AS null_count, "
            f"CAST(count(*) FILTER (WHERE {cond}) AS DOUBLE) / count(*) AS null_share FROM {table}"
        )
    return "\nUNION ALL ".join(parts)


RAW_NULL_PROFILE_SQL = "\nUNION ALL ".join(_raw_null_sql(t) for t in RAW_SCHEMAS)
