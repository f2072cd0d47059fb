"""Cleaning of the fact table: one row per order, gap flags, payment fills.

No order is dropped for holding nulls. Deduplication keeps, per ``order_id``, the row
that sorts first on the other columns (ascending, nulls last), so the result does not
depend on file or partition order. The row-number window gets Spark's group-limit
optimisation, which trims each order to one candidate row before the full sort.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderlens.operators.derive import ORDER_DATE_COLUMNS
from orderlens.plans.fact import FACT_COLUMNS, with_fact_sql

MISSING_FLAGS: tuple[str, ...] = (
    "distance_km_missing", "geoloc_missing", "review_score_missing", "approval_missing",
)
CLEAN_COLUMNS: tuple[str, ...] = (*FACT_COLUMNS, *MISSING_FLAGS)

#: What the order row itself says. Fact rows of one order that agree in it can differ only in
#: what comes from the buyer.
ORDER_ROW: tuple[str, ...] = ("customer_id", "order_status", *ORDER_DATE_COLUMNS)
FROM_BUYER: tuple[str, ...] = (
    "customer_unique_id", "customer_zip_code_prefix", "customer_city", "customer_state",
    "customer_lat", "customer_lon", "distance_km", "distance_km_missing", "geoloc_missing",
)


def dedupe_orders(fact: DataFrame, key: str = "order_id", order_by: list[str] | None = None) -> DataFrame:
    """Keep the first row per key, ordering by ``order_by`` (default: every other column)."""
    cols = order_by if order_by is not None else [c for c in fact.columns if c != key]
    w = Window.partitionBy(key).orderBy(*[F.col(c).asc_nulls_last() for c in cols])
    return fact.withColumn("_rn", F.row_number().over(w)).filter(F.col("_rn") == 1).drop("_rn")


def missing_flag_columns() -> dict[str, F.Column]:
    return {
        "distance_km_missing": F.col("distance_km").isNull().cast("int"),
        "geoloc_missing": (F.col("customer_lat").isNull() | F.col("seller_lat").isNull()).cast("int"),
        "review_score_missing": F.col("review_score").isNull().cast("int"),
        "approval_missing": F.col("order_approved_at").isNull().cast("int"),
    }


def fill_payments(df: DataFrame) -> DataFrame:
    """A missing payment takes the item total (freight excluded); missing instalments become 1."""
    return df.withColumns(
        {
            "payment_value": F.coalesce(F.col("payment_value"), F.col("price_total")),
            "payment_installments": F.coalesce(F.col("payment_installments"), F.lit(1).cast("bigint")),
        }
    )


def clean_orders(fact: DataFrame, columns: tuple[str, ...] = CLEAN_COLUMNS) -> DataFrame:
    """Deduplicate by order, flag gaps (before any fill), then fill payments.

    Asked only for ``columns`` that don't depend on the buyer, it compares an order's rows by
    ``ORDER_ROW`` alone: the values are the same, and the other columns need not be built.
    """
    order_by = None if set(columns) & set(FROM_BUYER) else list(ORDER_ROW)
    deduped = dedupe_orders(fact.select(*FACT_COLUMNS), order_by=order_by)
    return fill_payments(deduped.withColumns(missing_flag_columns())).select(*columns)


def delivered_cohort(clean: DataFrame) -> DataFrame:
    """Clean orders with a customer delivery date; the status is not consulted."""
    return clean.filter(F.col("order_delivered_customer_date").isNotNull())


def reviewed_cohort(clean: DataFrame) -> DataFrame:
    """Delivered clean orders that have a review score."""
    return delivered_cohort(clean).filter(F.col("review_score").isNotNull())


def geo_cohort(clean: DataFrame) -> DataFrame:
    """Delivered clean orders whose buyer-to-seller distance is known."""
    return delivered_cohort(clean).filter(F.col("distance_km").isNotNull())


# --- Reference SQL (DuckDB). ---

_OTHER = ", ".join(f"{c} ASC NULLS LAST" for c in FACT_COLUMNS if c != "order_id")

DEDUPED_FACT_SQL = f"""
SELECT {", ".join(FACT_COLUMNS)} FROM (
  SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY {_OTHER}) AS _rn FROM fact
) WHERE _rn = 1
"""

_CLEAN_SELECT = ", ".join(
    c if c not in ("payment_value", "payment_installments") else {
        "payment_value": "coalesce(payment_value, price_total) AS payment_value",
        "payment_installments": "CAST(coalesce(payment_installments, 1) AS BIGINT) AS payment_installments",
    }[c]
    for c in FACT_COLUMNS
)

CLEAN_ORDERS_SQL = with_fact_sql(f"""
, dd AS ({DEDUPED_FACT_SQL})
SELECT {_CLEAN_SELECT},
  CAST(distance_km IS NULL AS INTEGER) AS distance_km_missing,
  CAST(customer_lat IS NULL OR seller_lat IS NULL AS INTEGER) AS geoloc_missing,
  CAST(review_score IS NULL AS INTEGER) AS review_score_missing,
  CAST(order_approved_at IS NULL AS INTEGER) AS approval_missing
FROM dd
""")


def with_clean_sql(body: str) -> str:
    """Reference SQL reading the clean rows as a CTE named ``clean``."""
    return f"WITH clean AS ({CLEAN_ORDERS_SQL})\n{body}"


DELIVERED_COHORT_SQL = with_clean_sql(
    "SELECT * FROM clean WHERE order_delivered_customer_date IS NOT NULL"
)
REVIEWED_COHORT_SQL = with_clean_sql(
    "SELECT * FROM clean WHERE order_delivered_customer_date IS NOT NULL "
    "AND review_score IS NOT NULL"
)
GEO_COHORT_SQL = with_clean_sql(
    "SELECT * FROM clean WHERE order_delivered_customer_date IS NOT NULL "
    "AND distance_km IS NOT NULL"
)
