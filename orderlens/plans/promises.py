"""Would delivery dates promised from earlier deliveries be tighter than the marketplace's?"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderlens.plans.clean import with_clean_sql

_ROUTE = ["customer_state", "seller_state"]


def delivery_promise_backtest(clean: DataFrame) -> DataFrame:
    """Compare, per purchase month, the given promises with ones proposed from earlier deliveries.

    For a month, only deliveries before its first day are known. The proposal for a route (buyer's
    and seller's state) is the shortest time that enough of its known deliveries kept to, where
    enough is the share of all known deliveries that kept the marketplace's promise. Orders
    are first counted by month, route and whole days; all else works on these counts.
    """
    month = lambda at: F.trunc(at, "month")
    counted = clean.dropna(subset=[
        "order_purchase_timestamp", "delivery_time_days", "estimated_delivery_time_days", *_ROUTE
    ]).groupBy(
        month("order_purchase_timestamp").alias("month"), month("order_delivered_customer_date").alias("delivered"), *_ROUTE,
        F.col("delivery_time_days").alias("took"), F.col("estimated_delivery_time_days").alias("promised"),
    ).agg(F.count("*").alias("orders"))
    last = counted.agg(F.max("month").alias("last"))
    later = F.explode(F.sequence(F.add_months("delivered", 1), "last", F.expr("interval 1 month"))).alias("month")
    known = counted.groupBy("delivered", *_ROUTE, "took").agg(
        F.sum("orders").alias("n"), F.sum(F.when(F.col("took") <= F.col("promised"), F.col("orders")).otherwise(0)).alias("kept")
    ).join(F.broadcast(last), F.col("delivered") < F.col("last")).select(later, *_ROUTE, "took", "n", "kept").groupBy(
        "month", *_ROUTE, "took"
    ).agg(F.sum("n").alias("n"), F.sum("kept").alias("kept"))
    whole = known.groupBy("month").agg(F.sum("n").alias("all_n"), F.sum("kept").alias("all_kept"))
    route = Window.partitionBy("month", *_ROUTE)
    exact = lambda c: F.col(c).cast("decimal(19,0)")
    proposed = known.select("month", *_ROUTE, "took", F.sum("n").over(route.orderBy("took")).alias("upto"), F.sum("n").over(route).alias("n")).join(
        whole, "month"
    ).where(exact("upto") * exact("all_n") >= exact("all_kept") * exact("n")).groupBy("month", *_ROUTE).agg(F.min("took").alias("proposed"))
    tested = counted.join(proposed, ["month", *_ROUTE])
    mean = lambda value: F.sum(value * F.col("orders")) / F.sum("orders")
    late = lambda promise: (F.col("took") > F.col(promise)).cast("int")
    return tested.groupBy(F.date_format("month", "yyyy-MM").alias("purchase_year_month")).agg(
        F.sum("orders").alias("orders"), mean(F.col("promised")).alias("promised_days"), mean(F.col("proposed")).alias("proposed_days"),
        mean(late("promised")).alias("promised_late_share"), mean(late("proposed")).alias("proposed_late_share"),
    )


# --- Reference SQL (DuckDB): every month with every delivery before it. ---

DELIVERY_PROMISE_BACKTEST_SQL = with_clean_sql("""
, o AS (
  SELECT date_trunc('month', order_purchase_timestamp) AS m, order_delivered_customer_date AS arrived, customer_state AS c, seller_state AS s,
    delivery_time_days AS took, estimated_delivery_time_days AS promised
  FROM clean WHERE order_purchase_timestamp IS NOT NULL AND delivery_time_days IS NOT NULL
    AND estimated_delivery_time_days IS NOT NULL AND customer_state IS NOT NULL AND seller_state IS NOT NULL
), k AS (SELECT months.m, o.* EXCLUDE (m) FROM (SELECT DISTINCT m FROM o) months JOIN o ON arrived < months.m),
q AS (SELECT m, count(*) AS n, count(*) FILTER (WHERE took <= promised) AS kept FROM k GROUP BY m),
r AS (SELECT m, c, s, count(*) AS n, list(took) AS days FROM k GROUP BY ALL),
p AS (
  SELECT r.m, c, s, list_min(list_filter(days, lambda d: len(list_filter(days, lambda e: e <= d)) * q.n >= q.kept * r.n)) AS proposed
  FROM r JOIN q ON r.m = q.m
)
SELECT strftime(o.m, '%Y-%m') AS purchase_year_month, count(*) AS orders, avg(promised) AS promised_days, avg(proposed) AS proposed_days,
  avg(CAST(took > promised AS INTEGER)) AS promised_late_share, avg(CAST(took > proposed AS INTEGER)) AS proposed_late_share
FROM o JOIN p ON o.m = p.m AND o.c = p.c AND o.s = p.s GROUP BY 1
""")
