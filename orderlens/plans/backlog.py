"""How many orders were on their way at the end of each day, and where they stood."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderlens.plans.clean import with_clean_sql

_STATES = ["awaiting_approval", "with_seller", "with_carrier", "overdue"]


def daily_backlog(clean: DataFrame) -> DataFrame:
    """Count the open orders of each day, at its end, by their last known step, and those overdue.

    Each order adds one to a count on the day it enters a state and takes it off on the day it
    leaves. A day's count is the sum of all changes so far, so no order is repeated for its days.
    """
    day = lambda c: F.to_date(c)
    never = F.lit("9999-12-31").cast("date")
    due = F.col("order_estimated_delivery_date")
    orders = clean.where(
        F.col("order_purchase_timestamp").isNotNull() & ~F.coalesce("order_status", F.lit("")).isin("canceled", "unavailable")
    ).select(
        day("order_purchase_timestamp").alias("bought"), F.coalesce(day("order_approved_at"), never).alias("approved"),
        F.coalesce(day("order_delivered_carrier_date"), never).alias("sent"), day("order_delivered_customer_date").alias("arrived"),
        # Overdue from the first midnight that is a full day after the estimate.
        F.coalesce(F.when(day(due).cast("timestamp_ntz") == due, day(due)).otherwise(F.date_add(day(due), 1)), never).alias("overdue"),
    )
    end = F.coalesce("arrived", never)
    spans = {
        "awaiting_approval": (F.col("bought"), F.least("approved", "sent", end)),
        "with_seller": (F.greatest("bought", "approved"), F.least("sent", end)),
        "with_carrier": (F.greatest("bought", "sent"), end),
        "overdue": (F.greatest("bought", "overdue"), end),
    }
    moves = F.flatten(F.array(*(
        F.when(start < stop, F.array(
            F.struct(F.lit(state).alias("state"), start.alias("day"), F.lit(1).alias("change")),
            F.struct(F.lit(state).alias("state"), stop.alias("day"), F.lit(-1).alias("change")),
        )).otherwise(F.array()) for state, (start, stop) in spans.items()
    )))
    changes = orders.select(F.inline(moves)).groupBy("day").agg(
        *(F.sum(F.when(F.col("state") == s, F.col("change")).otherwise(0)).alias(s) for s in _STATES)
    )
    bounds = orders.agg(F.min("bought").alias("first"), F.greatest(F.max("bought"), F.max("arrived")).alias("last"))
    days = bounds.where("first is not null").select(F.explode(F.sequence("first", "last")).alias("day"))
    # One row per calendar day: small enough for one task at any number of orders.
    so_far = Window.orderBy("day")
    return days.join(changes, "day", "left").select(
        "day", *(F.sum(F.coalesce(s, F.lit(0))).over(so_far).cast("long").alias(s) for s in _STATES)
    )


# --- Reference SQL (DuckDB): every day with every order. ---

DAILY_BACKLOG_SQL = with_clean_sql("""
, o AS (
  SELECT order_purchase_timestamp AS p, order_approved_at AS a, order_delivered_carrier_date AS c,
    order_delivered_customer_date AS d, order_estimated_delivery_date AS e
  FROM clean WHERE order_purchase_timestamp IS NOT NULL AND coalesce(order_status, '') NOT IN ('canceled', 'unavailable')
), days AS (
  SELECT unnest(generate_series(min(p)::DATE::TIMESTAMP, greatest(max(p), max(d))::DATE::TIMESTAMP, INTERVAL 1 DAY)) AS day FROM o
), t AS (SELECT day, day + INTERVAL 1 DAY AS night FROM days),
x AS (SELECT * FROM t LEFT JOIN o ON p < night AND (d IS NULL OR d >= night))
SELECT CAST(day AS DATE) AS day, count(*) FILTER (WHERE p IS NOT NULL AND NOT coalesce(c < night, false) AND NOT coalesce(a < night, false)) AS awaiting_approval,
  count(*) FILTER (WHERE NOT coalesce(c < night, false) AND a < night) AS with_seller,
  count(*) FILTER (WHERE c < night) AS with_carrier, count(*) FILTER (WHERE e + INTERVAL 1 DAY <= night) AS overdue
FROM x GROUP BY day
""")
