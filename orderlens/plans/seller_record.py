"""What was known about a seller when an order was placed."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderlens.functions.dates import parse_timestamp
from orderlens.plans.clean import with_clean_sql

_FACTS = ["orders", "deliveries", "late", "reviews", "score"]


def seller_record_at_purchase(clean: DataFrame, reviews: DataFrame) -> DataFrame:
    """Give each order its seller's other orders, deliveries and reviews dated before its purchase.

    Facts are first added up per seller and day. An order takes the days before its own from
    these sums, and only its own day's facts one by one, so a seller with very many orders is
    divided by days. What an order itself brought in before its purchase (dates may be wrong) is
    taken off again.
    """
    orders = clean.where("first_seller_id is not null and order_purchase_timestamp is not null").select(
        "order_id", F.col("first_seller_id").alias("seller"), F.col("order_purchase_timestamp").alias("bought"),
        F.col("order_delivered_customer_date").alias("delivered"), "is_late",
    )
    answers = reviews.where("review_score is not null").select(
        "order_id", parse_timestamp("review_answer_timestamp").alias("at"), F.col("review_score").cast("long").alias("score")
    ).join(orders.select("order_id", "seller", "bought"), "order_id")

    def facts(rows: DataFrame, at: str, **counts) -> DataFrame:
        values = [F.lit(counts.get(c, 0)) if isinstance(counts.get(c, 0), int) else F.col(counts[c]) for c in _FACTS]
        return rows.where(F.col(at).isNotNull()).select(
            "seller", F.col(at).alias("at"), "order_id", F.lit(at == "bought").alias("asks"),
            *(v.cast("long").alias(c) for v, c in zip(values, _FACTS)),
        )

    dated = facts(orders, "bought", orders=1).union(facts(orders, "delivered", deliveries=1, late="is_late")).union(
        facts(answers, "at", reviews=1, score="score")
    ).withColumn("day", F.to_date("at"))
    days = dated.groupBy("seller", "day").agg(*(F.sum(c).alias(c) for c in _FACTS))
    past = Window.partitionBy("seller").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    before = days.select("seller", "day", *(F.coalesce(F.sum(c).over(past), F.lit(0)).alias(f"{c}_before") for c in _FACTS))
    second = F.timestamp_diff("MICROSECOND", F.col("day").cast("timestamp_ntz"), F.col("at"))
    today = Window.partitionBy("seller", "day").orderBy("micros").rangeBetween(Window.unboundedPreceding, -1)
    asked = dated.withColumn("micros", second).withColumns(
        {f"{c}_today": F.coalesce(F.sum(c).over(today), F.lit(0)) for c in _FACTS}
    ).where("asks").join(before, ["seller", "day"])
    own = answers.where(F.col("at") < F.col("bought")).groupBy("order_id").agg(
        F.count("*").alias("own_reviews"), F.sum("score").alias("own_score")
    ).join(orders.where("delivered < bought").select(
        "order_id", F.lit(1).alias("own_deliveries"), F.col("is_late").alias("own_late")
    ), "order_id", "full").withColumn("own_orders", F.lit(0))
    known = {c: F.col(f"{c}_before") + F.col(f"{c}_today") - F.coalesce(f"own_{c}", F.lit(0)) for c in _FACTS}
    share = lambda part, whole: F.when(F.col(whole) > 0, F.col(part) / F.col(whole))
    return asked.drop(*_FACTS).join(own, "order_id", "left").select("order_id", "seller", *(v.alias(c) for c, v in known.items())).select(
        "order_id", F.col("seller").alias("first_seller_id"), F.col("orders").alias("earlier_orders"),
        F.col("deliveries").alias("earlier_deliveries"), share("late", "deliveries").alias("late_share"),
        F.col("reviews").alias("earlier_reviews"), share("score", "reviews").alias("mean_score"),
    )


# --- Reference SQL (DuckDB): every order with every other one of its seller. ---

SELLER_RECORD_AT_PURCHASE_SQL = with_clean_sql("""
, o AS (
  SELECT order_id, first_seller_id AS s, order_purchase_timestamp AS bought, order_delivered_customer_date AS d, is_late
  FROM clean WHERE first_seller_id IS NOT NULL AND order_purchase_timestamp IS NOT NULL
), v AS (
  SELECT r.order_id, s, review_score, CASE WHEN regexp_full_match(trim(review_answer_timestamp), '[0-9]{4}-[0-9]{2}-[0-9]{2}( [0-9]{2}:[0-9]{2}(:[0-9]{2})?)?')
    THEN TRY_CAST(trim(review_answer_timestamp) AS TIMESTAMP) END AS at
  FROM order_reviews r JOIN o ON r.order_id = o.order_id WHERE review_score IS NOT NULL
), p AS (
  SELECT a.order_id, count(*) FILTER (WHERE b.bought < a.bought) AS n, count(*) FILTER (WHERE b.d < a.bought) AS nd,
    count(*) FILTER (WHERE b.d < a.bought AND b.is_late = 1) AS nl
  FROM o a JOIN o b ON a.s = b.s AND a.order_id <> b.order_id GROUP BY 1
), q AS (
  SELECT a.order_id, count(*) AS nr, avg(review_score) AS m FROM o a JOIN v ON a.s = v.s AND a.order_id <> v.order_id AND v.at < a.bought GROUP BY 1
)
SELECT o.order_id, s AS first_seller_id, coalesce(n, 0) AS earlier_orders, coalesce(nd, 0) AS earlier_deliveries,
  CASE WHEN nd > 0 THEN nl / nd END AS late_share, coalesce(nr, 0) AS earlier_reviews, m AS mean_score
FROM o LEFT JOIN p ON o.order_id = p.order_id LEFT JOIN q ON o.order_id = q.order_id
""")
