"""What lateness does to buyers: late orders beside similar punctual ones, and delivery curves."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderlens.functions.spans import floor_days
from orderlens.plans.clean import with_clean_sql

log = logging.getLogger(__name__)

#: What a late order and its match have in common.
ALIKE = ["customer_state", "seller_state", "nb_items"]


def late_orders_matched(clean: DataFrame) -> DataFrame:
    """Pair each late, reviewed order with the punctual one closest in price.

    The match shares the buyer's state, the seller's state and the number of items; equal price
    gaps go to the smallest order id. A late order without a match keeps its row.

    Orders are first reduced to the prices that occur in a group, to the cent, each with its
    smallest punctual order id. Sorted by price, the closest punctual price is the last one
    before or the first one after. A group with many orders thus takes no longer to sort than
    it has prices, and no pairs of orders are formed.
    """
    cents = F.round(F.col("price_total") * 100).cast("long")
    rows = clean.where(F.col("delay_days").isNotNull() & F.col("review_score").isNotNull()).select(
        "order_id", "review_score", "price_total", "is_late", *ALIKE, cents.alias("cents")
    )
    late = rows.where("is_late = 1").drop("is_late")
    key = [*ALIKE, "cents"]
    match = F.when(F.col("is_late") == 0, F.struct("order_id", "review_score", "price_total", "cents"))
    prices = rows.dropna(subset=key).groupBy(*key).agg(F.min(match).alias("here"))
    near = lambda order: F.last("here", ignorenulls=True).over(
        Window.partitionBy(*ALIKE).orderBy(order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    found = lambda side: F.when(F.col(side).isNotNull(), F.struct(
        F.abs(F.col(f"{side}.cents") - F.col("cents")).alias("gap"), f"{side}.order_id", f"{side}.review_score", f"{side}.price_total"
    ))
    closest = prices.withColumns({"below": near(F.asc("cents")), "above": near(F.desc("cents"))}).select(
        *key, F.least(found("below"), found("above")).alias("match")
    )
    return late.join(closest, key, "left").select(
        "order_id", "review_score", "price_total", F.col("match.order_id").alias("match_order_id"),
        F.col("match.review_score").alias("match_score"), F.col("match.price_total").alias("match_price_total"),
        (F.col("review_score") - F.col("match.review_score")).alias("score_difference"),
    )


def match_report(matched: DataFrame) -> DataFrame:
    """Late orders ``matched`` and ``unmatched``, and the ``mean_difference`` of the pairs' scores."""
    return matched.agg(
        F.count("match_order_id").alias("matched"), F.count_if(F.col("match_order_id").isNull()).alias("unmatched"),
        F.avg("score_difference").alias("mean_difference"),
    )


def delivery_curve_by_state(clean: DataFrame) -> DataFrame:
    """Share of orders delivered within each number of days, per buyer state (Kaplan-Meier).

    Orders still on their way count as not delivered up to the day of the latest delivery.
    Canceled and unavailable orders are left out.
    """
    delivered = F.col("order_delivered_customer_date")
    rows = clean.where(
        F.col("order_purchase_timestamp").isNotNull() & F.col("customer_state").isNotNull()
        & ~F.coalesce("order_status", F.lit("")).isin("canceled", "unavailable")
    )
    latest = F.lit(rows.agg(F.max(delivered).cast("string")).first()[0]).cast("timestamp_ntz")
    day = F.when(delivered.isNotNull(), F.col("delivery_time_days")).otherwise(floor_days("order_purchase_timestamp", latest))
    days = rows.select("customer_state", day.alias("day"), delivered.isNotNull().alias("ends")).where("day >= 0").groupBy("customer_state", "day").agg(
        F.count("*").alias("orders"), F.count_if("ends").alias("deliveries")
    )
    state = Window.partitionBy("customer_state")
    left = 1 - F.col("deliveries") / F.col("at_risk")
    return (
        days.withColumn("at_risk", F.sum("orders").over(state.orderBy(F.desc("day"))))
        .withColumn("delivered_share", 1 - F.product(left).over(state.orderBy("day")))
        .where("deliveries > 0").select("customer_state", "day", "at_risk", "deliveries", "delivered_share")
    )


# --- Reference SQL (DuckDB): every pair of orders, and a running product by logarithms. ---

LATE_ORDERS_MATCHED_SQL = with_clean_sql("""
, r AS (
  SELECT *, CAST(round(price_total * 100) AS BIGINT) AS cents FROM clean
  WHERE delay_days IS NOT NULL AND review_score IS NOT NULL
), pairs AS (
  SELECT l.order_id, p.order_id AS match_order_id, p.review_score AS match_score, p.price_total AS match_price_total,
    row_number() OVER (PARTITION BY l.order_id ORDER BY abs(l.cents - p.cents), p.order_id) AS nth
  FROM r l JOIN r p ON l.customer_state = p.customer_state AND l.seller_state = p.seller_state AND l.nb_items = p.nb_items
  WHERE l.is_late = 1 AND p.is_late = 0 AND l.cents IS NOT NULL AND p.cents IS NOT NULL
)
SELECT l.order_id, l.review_score, l.price_total, match_order_id, match_score, match_price_total,
  l.review_score - match_score AS score_difference
FROM r l LEFT JOIN pairs p ON l.order_id = p.order_id AND nth = 1 WHERE l.is_late = 1
""")

DELIVERY_CURVE_BY_STATE_SQL = with_clean_sql("""
, r AS (
  SELECT * FROM clean WHERE order_purchase_timestamp IS NOT NULL AND customer_state IS NOT NULL
    AND order_status NOT IN ('canceled', 'unavailable')
), d AS (
  SELECT customer_state, order_delivered_customer_date IS NOT NULL AS ends,
    CASE WHEN order_delivered_customer_date IS NOT NULL THEN delivery_time_days ELSE
      CAST(floor((epoch_us((SELECT max(order_delivered_customer_date) FROM r)) - epoch_us(order_purchase_timestamp)) / 86400000000) AS BIGINT) END AS day
  FROM r
), n AS (
  SELECT customer_state, day, count(*) FILTER (WHERE ends) AS deliveries,
    CAST(sum(count(*)) OVER (PARTITION BY customer_state ORDER BY day DESC) AS BIGINT) AS at_risk
  FROM d WHERE day >= 0 GROUP BY customer_state, day
)
SELECT customer_state, day, at_risk, deliveries,
  1 - CASE WHEN bool_or(deliveries = at_risk) OVER w THEN 0 ELSE
    exp(sum(CASE WHEN deliveries < at_risk THEN ln(1 - deliveries / at_risk) END) OVER w) END AS delivered_share
FROM n WHERE deliveries > 0 WINDOW w AS (PARTITION BY customer_state ORDER BY day)
""")
