"""Profiles of a table: null counts, duplicates, coverage, cohort sizes, preview.

Each profile is one aggregation pass producing one wide row, reshaped to long form with
``unpivot``; only the final handful of rows is ranked, so no step moves table rows to a
single task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from orderlens.plans.clean import CLEAN_COLUMNS, DEDUPED_FACT_SQL, with_clean_sql
from orderlens.plans.fact import FACT_COLUMNS, FACT_SCHEMA, with_fact_sql


def is_missing(df: DataFrame, name: str) -> F.Column:
    c = F.col(name)
    dt = df.schema[name].dataType
    if isinstance(dt, (T.DoubleType, T.FloatType)):
        return c.isNull() | F.isnan(c)
    return c.isNull()


def null_counts(df: DataFrame) -> DataFrame:
    """``(column_name, null_count)`` for every column; NaN counts as null. One pass."""
    aggs = [F.count_if(is_missing(df, c)).alias(f"c{i}") for i, c in enumerate(df.columns)]
    wide = df.agg(*aggs)
    stacked = F.explode(
        F.array(*[
            F.struct(F.lit(c).alias("column_name"), F.col(f"c{i}").alias("null_count"))
            for i, c in enumerate(df.columns)
        ])
    )
    return wide.select(stacked.alias("s")).select("s.column_name", "s.null_count")


def _ranked(counts: DataFrame) -> DataFrame:
    # At most one row per column: ranking in a single partition is cheap.
    w = Window.orderBy(F.col("null_count").desc(), F.col("column_name").asc())
    return counts.select(
        F.row_number().over(w).cast("int").alias("rank"), "column_name", "null_count"
    )


def null_profile(df: DataFrame) -> DataFrame:
    """Null count of every column, largest first (ties by name), zeros included."""
    return _ranked(null_counts(df))


def remaining_nulls(df: DataFrame) -> DataFrame:
    """Columns that still hold nulls, largest count first."""
    return _ranked(null_counts(df).filter(F.col("null_count") > 0))


def duplicate_count(df: DataFrame, key: str = "order_id") -> DataFrame:
    """Rows, distinct keys (null is one key) and surplus rows that deduplication removes."""
    k = F.col(key)
    return df.agg(
        F.count(F.lit(1)).alias("total_rows"),
        (F.count_distinct(k) + F.coalesce(F.max(k.isNull().cast("int")), F.lit(0))).cast("bigint").alias("distinct_orders"),
    ).withColumn("surplus_rows", F.col("total_rows") - F.col("distinct_orders"))


def coverage_counts(fact: DataFrame) -> DataFrame:
    """All orders, delivered orders (any status) and orders with no seller."""
    return fact.agg(
        F.count(F.lit(1)).alias("total_orders"),
        F.count_if(F.col("order_delivered_customer_date").isNotNull()).alias("delivered_orders"),
        F.count_if(F.col("seller_id").isNull()).alias("no_seller_orders"),
    ).withColumn(
        "delivered_share",
        F.try_divide(F.col("delivered_orders").cast("double"), F.col("total_orders").cast("double")),
    )


def cohort_sizes(clean: DataFrame) -> DataFrame:
    """Sizes of the clean, delivered, reviewed and geo order sets, in one pass."""
    delivered = F.col("order_delivered_customer_date").isNotNull()
    wide = clean.agg(
        F.count(F.lit(1)).alias("clean"),
        F.count_if(delivered).alias("delivered"),
        F.count_if(delivered & F.col("review_score").isNotNull()).alias("reviewed"),
        F.count_if(delivered & F.col("distance_km").isNotNull()).alias("geo"),
    )
    return wide.unpivot([], ["clean", "delivered", "reviewed", "geo"], "cohort", "orders")


def satisfaction_target(fact: DataFrame, score: str = "review_score") -> DataFrame:
    """1 when the score is 4 or 5, else 0; an unreviewed order counts as not satisfied."""
    return fact.select(
        "order_id", score, F.when(F.col(score) >= 4, 1).otherwise(0).cast("int").alias("target")
    )


def preview(df: DataFrame, n: int = 5, key: str = "order_id") -> DataFrame:
    """The first ``n`` rows by key, ties by the other columns (nulls last).

    ``orderBy`` + ``limit`` plans a per-partition top-k, not a full sort.
    """
    others = [c for c in df.columns if c != key]
    return df.orderBy(F.col(key).asc_nulls_last(), *[F.col(c).asc_nulls_last() for c in others]).limit(n)


def table_null_profile(name: str, df: DataFrame) -> DataFrame:
    """``(table_name, column_name, rows, null_count, null_share)`` of one table, one pass."""
    aggs = [F.count(F.lit(1)).alias("_rows")] + [
        F.count_if(is_missing(df, c)).alias(f"c{i}") for i, c in enumerate(df.columns)
    ]
    wide = df.agg(*aggs)
    stacked = F.explode(
        F.array(*[
            F.struct(F.lit(c).alias("column_name"), F.col(f"c{i}").alias("null_count"))
            for i, c in enumerate(df.columns)
        ])
    )
    return wide.select(F.col("_rows").alias("rows"), stacked.alias("s")).select(
        F.lit(name).alias("table_name"),
        "s.column_name",
        "rows",
        "s.null_count",
        F.try_divide(F.col("s.null_count").cast("double"), F.col("rows").cast("double")).alias("null_share"),
    )


def null_profile_sql(columns: list[tuple[str, bool]], source: str) -> str:
    """Reference SQL of ``null_profile`` over ``source``; ``columns`` pairs names with is-double."""
    parts = []
    for name, is_double in columns:
        cond = f"{name} IS NULL" + (f" OR isnan({name})" if is_double else "")
        parts.append(
            f"SELECT '{name}' AS column_name, CAST(count(*) FILTER (WHERE {cond}) AS BIGINT) "
            f"AS null_count FROM {source}"
        )
    return " UNION ALL ".join(parts)


# --- Reference SQL (DuckDB) over the raw tables. ---

_DOUBLE_COLUMNS = {
    part.split()[0] for part in FACT_SCHEMA.split(", ") if part.split()[1] == "double"
}


def _ranked_sql(counts: str, positive_only: bool = False) -> str:
    cond = "WHERE null_count > 0" if positive_only else ""
    return (
        "SELECT CAST(row_number() OVER (ORDER BY null_count DESC, column_name) AS INTEGER) AS rank, "
        f"column_name, null_count FROM ({counts}) {cond}"
    )


NULL_PROFILE_SQL = with_fact_sql(_ranked_sql(
    null_profile_sql([(c, c in _DOUBLE_COLUMNS) for c in FACT_COLUMNS], "fact")
))

REMAINING_NULLS_SQL = with_clean_sql(_ranked_sql(
    null_profile_sql([(c, c in _DOUBLE_COLUMNS) for c in CLEAN_COLUMNS], "clean"), positive_only=True
))

DUPLICATE_ORDER_COUNT_SQL = with_fact_sql("""
SELECT CAST(count(*) AS BIGINT) AS total_rows,
  CAST(count(DISTINCT order_id) + CASE WHEN count(*) FILTER (WHERE order_id IS NULL) > 0
    THEN 1 ELSE 0 END AS BIGINT) AS distinct_orders,
  CAST(count(*) - count(DISTINCT order_id) - CASE WHEN count(*) FILTER (WHERE order_id IS NULL) > 0
    THEN 1 ELSE 0 END AS BIGINT) AS surplus_rows
FROM fact
""")

COVERAGE_COUNTS_SQL = with_fact_sql("""
SELECT CAST(count(*) AS BIGINT) AS total_orders,
  CAST(count(*) FILTER (WHERE order_delivered_customer_date IS NOT NULL) AS BIGINT) AS delivered_orders,
  CAST(count(*) FILTER (WHERE seller_id IS NULL) AS BIGINT) AS no_seller_orders,
  CAST(count(*) FILTER (WHERE order_delivered_customer_date IS NOT NULL) AS DOUBLE) / count(*)
    AS delivered_share
FROM fact
""")

COHORT_SIZES_SQL = with_clean_sql("""
, d AS (SELECT * FROM clean WHERE order_delivered_customer_date IS NOT NULL)
SELECT 'clean' AS cohort, CAST(count(*) AS BIGINT) AS orders FROM clean
UNION ALL SELECT 'delivered', CAST(count(*) AS BIGINT) FROM d
UNION ALL SELECT 'reviewed', CAST(count(*) AS BIGINT) FROM d WHERE review_score IS NOT NULL
UNION ALL SELECT 'geo', CAST(count(*) AS BIGINT) FROM d WHERE distance_km IS NOT NULL
""")

SATISFACTION_TARGET_SQL = with_fact_sql("""
SELECT order_id, review_score,
  CAST(CASE WHEN review_score >= 4 THEN 1 ELSE 0 END AS INTEGER) AS target
FROM fact
""")

FACT_PREVIEW_SQL = with_fact_sql(
    "SELECT * FROM fact ORDER BY "
    + ", ".join(f"{c} ASC NULLS LAST" for c in FACT_COLUMNS)
    + " LIMIT 5"
)

# One row per order id by the cleaning rule, without flags or fills.
DEDUPED_FACT_TABLE_SQL = with_fact_sql(DEDUPED_FACT_SQL)
