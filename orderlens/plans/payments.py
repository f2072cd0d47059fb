"""Orders whose payments do not add up to their items and freight."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.functions.missing import nan_to_null


def _ledger(rows: DataFrame, entry: str, amounts: list[str], total: str) -> DataFrame:
    """Per order: the exact ``total`` of ``amounts``, and whether any is missing; copies count once."""
    values = [nan_to_null(c).cast("decimal(18,4)").alias(c) for c in amounts]
    once = rows.where(F.col("order_id").isNotNull()).groupBy("order_id", entry).agg(F.min(F.struct(*values)).alias("v"))
    each = [F.col(f"v.{c}") for c in amounts]
    charged = sum((F.coalesce(c, F.lit(0)) for c in each[1:]), F.coalesce(each[0], F.lit(0)))
    missing = F.array_contains(F.array(*[c.isNull() for c in each]), True)
    return once.groupBy("order_id").agg(F.round(F.sum(charged), 2).alias(total), F.max(missing).alias(f"{total}_missing"))


def payment_reconciliation(items: DataFrame, payments: DataFrame) -> DataFrame:
    """List the orders that do not balance to the cent, each with the first issue that applies.

    ``no_items``, ``no_payments``, ``missing_amount`` (a price, freight or payment is unknown and
    left out of the sums), ``overpaid`` or ``underpaid``. Amounts are added as decimals.
    """
    charged = _ledger(items, "order_item_id", ["price", "freight_value"], "charged")
    paid = _ledger(payments, "payment_sequential", ["payment_value"], "paid")
    known = lambda c: F.coalesce(F.col(c), F.lit(0))
    difference = known("paid") - known("charged")
    issue = (
        F.when(F.col("charged").isNull(), "no_items").when(F.col("paid").isNull(), "no_payments")
        .when(F.col("charged_missing") | F.col("paid_missing"), "missing_amount")
        .when(difference > 0, "overpaid").when(difference < 0, "underpaid")
    )
    return charged.join(paid, "order_id", "full").select(
        "order_id", known("charged").cast("double").alias("charged"), known("paid").cast("double").alias("paid"),
        difference.cast("double").alias("difference"), issue.alias("issue"),
    ).where("issue IS NOT NULL")


# --- Reference SQL (DuckDB). ---

PAYMENT_RECONCILIATION_SQL = """
WITH i AS (SELECT DISTINCT order_id, order_item_id, CASE WHEN NOT isnan(price) THEN price END AS p,
    CASE WHEN NOT isnan(freight_value) THEN freight_value END AS f FROM order_items),
q AS (SELECT DISTINCT order_id, payment_sequential, CASE WHEN NOT isnan(payment_value) THEN payment_value END AS v FROM order_payments),
c AS (SELECT order_id, round(coalesce(sum(p), 0) + coalesce(sum(f), 0), 2) AS charged, bool_or(p IS NULL OR f IS NULL) AS gap FROM i GROUP BY order_id),
d AS (SELECT order_id, round(coalesce(sum(v), 0), 2) AS paid, bool_or(v IS NULL) AS gap FROM q GROUP BY order_id),
j AS (
  SELECT coalesce(c.order_id, d.order_id) AS order_id, coalesce(charged, 0) AS charged, coalesce(paid, 0) AS paid,
    round(coalesce(paid, 0) - coalesce(charged, 0), 2) AS difference,
    c.order_id IS NULL AS no_items, d.order_id IS NULL AS no_payments, coalesce(c.gap, false) OR coalesce(d.gap, false) AS gap
  FROM c FULL JOIN d ON c.order_id = d.order_id
)
SELECT order_id, charged, paid, difference,
  CASE WHEN no_items THEN 'no_items' WHEN no_payments THEN 'no_payments' WHEN gap THEN 'missing_amount'
    WHEN difference > 0 THEN 'overpaid' ELSE 'underpaid' END AS issue
FROM j WHERE no_items OR no_payments OR gap OR difference <> 0
"""
