"""Dashboard and ranking tables over the fact table.

Each table is one grouped aggregate: Spark combines partial buffers inside every task
before the shuffle, so a hot group key (one seller holds a tenth of all items) costs one
small buffer per task, never one oversized partition. Shares divide with ``try_divide``
so an empty denominator gives null instead of an error under ANSI mode.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.functions.missing import nan_to_null
from orderlens.plans.clean import with_clean_sql
from orderlens.plans.fact import with_fact_sql

def _delivered() -> F.Column:
    return F.col("order_delivered_customer_date").isNotNull()


def _score() -> F.Column:
    return F.col("review_score")


def _share(num: F.Column, den: F.Column) -> F.Column:
    return F.try_divide(num.cast("double"), den.cast("double"))


def kpi_sales(clean: DataFrame) -> DataFrame:
    """Per purchase month: orders, item revenue, freight, payments, mean order value."""
    return (
        clean.filter(F.col("purchase_year_month").isNotNull())
        .groupBy("purchase_year_month")
        .agg(
            F.count(F.lit(1)).alias("orders"),
            F.sum("price_total").alias("item_revenue"),
            F.sum("freight_total").alias("freight"),
            F.sum("payment_value").alias("payments"),
            F.avg("payment_value").alias("mean_order_value"),
        )
    )


def kpi_satisfaction(clean: DataFrame) -> DataFrame:
    """Per lateness flag: score distribution, mean score, review rate, satisfied share."""
    return (
        clean.groupBy("is_late")
        .agg(
            F.count(F.lit(1)).alias("orders"),
            *[F.count_if(_score() == k).alias(f"score_{k}") for k in range(1, 6)],
            F.count(_score()).alias("reviewed"),
            F.avg(_score()).alias("mean_score"),
            F.count_if(_score() >= 4).alias("_satisfied"),
        )
        .select(
            F.col("is_late").cast("int").alias("is_late"), "orders",
            *[f"score_{k}" for k in range(1, 6)], "reviewed", "mean_score",
            _share(F.col("reviewed"), F.col("orders")).alias("review_rate"),
            _share(F.col("_satisfied"), F.col("reviewed")).alias("satisfied_share"),
        )
    )


def kpi_logistics(clean: DataFrame) -> DataFrame:
    """Per purchase month, delivered orders only: spans, delay and late rate."""
    return (
        clean.filter(_delivered() & F.col("purchase_year_month").isNotNull())
        .groupBy("purchase_year_month")
        .agg(
            F.count(F.lit(1)).alias("delivered_orders"),
            F.avg("delivery_time_days").alias("mean_delivery_days"),
            F.avg("estimated_delivery_time_days").alias("mean_promised_days"),
            F.avg("delay_days").alias("mean_delay_days"),
            F.avg("is_late").alias("late_rate"),
        )
    )


def kpi_geography(clean: DataFrame) -> DataFrame:
    """Per buyer zip prefix: its centroid, orders, revenue, mean distance and score.

    Every order of a prefix carries the same centroid, so ``max`` just reads it back
    without widening the grouping key.
    """
    return (
        clean.filter(F.col("customer_zip_code_prefix").isNotNull())
        .groupBy("customer_zip_code_prefix")
        .agg(
            F.max("customer_lat").alias("customer_lat"),
            F.max("customer_lon").alias("customer_lon"),
            F.count(F.lit(1)).alias("orders"),
            F.sum("price_total").alias("revenue"),
            F.avg("distance_km").alias("mean_distance_km"),
            F.avg(_score()).alias("mean_score"),
        )
    )


def seller_performance(clean: DataFrame) -> DataFrame:
    """Per first seller: orders, revenue, delivered orders, late rate and satisfaction."""
    return (
        clean.filter(F.col("first_seller_id").isNotNull())
        .groupBy("first_seller_id")
        .agg(
            F.count(F.lit(1)).alias("orders"),
            F.sum("price_total").alias("revenue"),
            F.count_if(_delivered()).alias("delivered"),
            F.count_if(_delivered() & (F.col("is_late") == 1)).alias("_late"),
            F.avg(_score()).alias("mean_score"),
            F.count(_score()).alias("_scored"),
            F.count_if(_score() >= 4).alias("_satisfied"),
        )
        .select(
            "first_seller_id", "orders", "revenue", "delivered",
            _share(F.col("_late"), F.col("delivered")).alias("late_rate"),
            "mean_score",
            _share(F.col("_satisfied"), F.col("_scored")).alias("satisfied_share"),
        )
    )


def state_flow(clean: DataFrame) -> DataFrame:
    """Per (buyer state, seller state): orders, distance, delivery time, lateness, score."""
    return (
        clean.filter(F.col("customer_state").isNotNull() & F.col("seller_state").isNotNull())
        .groupBy("customer_state", "seller_state")
        .agg(
            F.count(F.lit(1)).alias("orders"),
            F.avg("distance_km").alias("mean_distance_km"),
            F.avg("delivery_time_days").alias("mean_delivery_days"),
            F.avg(F.when(_delivered(), F.col("is_late"))).alias("late_rate"),
            F.avg(_score()).alias("mean_score"),
        )
    )


def satisfaction_by_delay(fact: DataFrame) -> DataFrame:
    """Per whole-day delay: orders, satisfied share (unreviewed count as not), score."""
    return (
        fact.filter(F.col("delay_days").isNotNull())
        .groupBy("delay_days")
        .agg(
            F.count(F.lit(1)).alias("orders"),
            F.avg(F.when(_score() >= 4, 1.0).otherwise(0.0)).alias("satisfied_share"),
            F.count(_score()).alias("reviewed"),
            F.avg(_score()).alias("mean_score"),
        )
    )


def _category_key(c: F.Column) -> F.Column:
    return F.lower(F.trim(c))


def category_satisfaction(
    items: DataFrame, products: DataFrame, translation: DataFrame, clean: DataFrame
) -> DataFrame:
    """Per product category: item rows, orders, revenue, lateness and score.

    Items are first reduced to one row per (category, order), so the join with the clean
    orders carries at most one row per item and the outcome means count each order once
    per category. The translation table is a fixed list of categories.
    """
    prod = products.select(
        "product_id", _category_key(F.col("product_category_name")).alias("category_name")
    )
    names = translation.groupBy(
        _category_key(F.col("product_category_name")).alias("category_name")
    ).agg(F.min("product_category_name_english").alias("category_name_english"))
    per_order = (
        items.select("order_id", "product_id", nan_to_null("price").alias("price"))
        .join(prod, "product_id", "left")
        .groupBy("category_name", "order_id")
        .agg(F.count(F.lit(1)).alias("_rows"), F.sum("price").alias("_revenue"))
    )
    outcome = clean.select("order_id", "is_late", "review_score")
    per_cat = (
        per_order.join(outcome, "order_id", "left")
        .groupBy("category_name")
        .agg(
            F.sum("_rows").cast("bigint").alias("item_rows"),
            F.count(F.lit(1)).alias("orders"),
            F.sum("_revenue").alias("revenue"),
            F.avg("is_late").alias("late_share"),
            F.avg("review_score").alias("mean_score"),
        )
    )
    return per_cat.join(names, per_cat["category_name"].eqNullSafe(names["category_name"]), "left").select(
        per_cat["category_name"], "category_name_english", "item_rows", "orders", "revenue",
        "late_share", "mean_score",
    )


def monthly_buyers_approx(clean: DataFrame, lg_k: int = 14) -> DataFrame:
    """Exact orders and HyperLogLog distinct buyers per purchase month.

    With 2^14 buckets the estimate's relative standard error is near 0.8%, well inside a
    5% tolerance; the sketch is a fixed-size buffer merged across tasks, so no month's
    buyer ids are ever gathered in one place.
    """
    return (
        clean.filter(F.col("purchase_year_month").isNotNull())
        .groupBy("purchase_year_month")
        .agg(
            F.count(F.lit(1)).alias("orders"),
            F.coalesce(
                F.hll_sketch_estimate(F.hll_sketch_agg("customer_unique_id", lg_k)), F.lit(0)
            ).cast("bigint").alias("buyers_estimate"),
        )
    )


def seller_delay_quantiles_approx(clean: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Exact delivered count and sketch-based median and 90th percentile delay per seller.

    ``percentile_approx`` keeps a Greenwald-Khanna summary per group whose rank error is at
    most ``n / accuracy``; summaries merge across tasks, so the hot seller is summarised
    in parallel rather than sorted in one task.
    """
    return (
        clean.filter(F.col("delay_days").isNotNull() & F.col("first_seller_id").isNotNull())
        .groupBy("first_seller_id")
        .agg(
            F.count(F.lit(1)).alias("delivered"),
            F.percentile_approx("delay_days", [0.5, 0.9], accuracy).alias("_q"),
        )
        .select(
            "first_seller_id", "delivered",
            F.col("_q")[0].cast("bigint").alias("delay_p50"),
            F.col("_q")[1].cast("bigint").alias("delay_p90"),
        )
    )


def repeat_buyers(clean: DataFrame) -> DataFrame:
    """Per person (``customer_unique_id``): orders, first and last purchase month, late
    deliveries, mean score, and whether the person's first order arrived late.

    The first order is the earliest by purchase time (order id breaks ties); orders without
    a purchase time never count as first. ``min_by`` over that ordering is a combinable
    aggregate, so a person with a huge share of orders still costs one buffer per task.
    ``first_order_late`` is null when the first order was never delivered.
    """
    ts = F.col("order_purchase_timestamp")
    first_key = F.when(ts.isNotNull(), F.struct(ts, F.col("order_id")))
    first_late = F.when(_delivered(), F.col("is_late").cast("int"))
    return (
        clean.filter(F.col("customer_unique_id").isNotNull())
        .groupBy("customer_unique_id")
        .agg(
            F.count(F.lit(1)).alias("orders"),
            F.min("purchase_year_month").alias("first_purchase_month"),
            F.max("purchase_year_month").alias("last_purchase_month"),
            F.count_if(_delivered()).alias("delivered_orders"),
            F.count_if(_delivered() & (F.col("is_late") == 1)).alias("late_orders"),
            F.avg(_score()).alias("mean_score"),
            F.min_by(first_late, first_key).alias("first_order_late"),
        )
    )


def repeat_rate_by_first_delivery(clean: DataFrame) -> DataFrame:
    """Per lateness of a person's first order (1 late, 0 on time, null never delivered):
    people, people who ordered again, and the share who did."""
    return (
        repeat_buyers(clean)
        .groupBy("first_order_late")
        .agg(
            F.count(F.lit(1)).alias("people"),
            F.count_if(F.col("orders") > 1).alias("repeat_people"),
        )
        .withColumn("repeat_share", _share(F.col("repeat_people"), F.col("people")))
    )


def instalment_band(n: F.Column) -> F.Column:
    """Instalment bands of the sales dashboard: 1 (also 0 or missing, which the cleaning
    rules read as a single payment), 2-3, 4-6, 7-12 and 13+."""
    return (
        F.when(n.isNull() | (n <= 1), F.lit("1"))
        .when(n <= 3, F.lit("2-3"))
        .when(n <= 6, F.lit("4-6"))
        .when(n <= 12, F.lit("7-12"))
        .otherwise(F.lit("13+"))
    )


def payment_mix_by_month(payments: DataFrame, clean: DataFrame) -> DataFrame:
    """Per purchase month, payment type and instalment band: orders, payment rows and value.

    Payment rows are first reduced per (order, type, band), so an order with very many
    payment rows reaches the join as a handful of rows; the join then shuffles both sides
    on ``order_id`` against the one-row-per-order clean table. An order paid two ways
    counts once under each type.
    """
    per_order = (
        payments.filter(F.col("order_id").isNotNull())
        .groupBy(
            "order_id", "payment_type",
            instalment_band(F.col("payment_installments")).alias("instalment_band"),
        )
        .agg(
            F.count(F.lit(1)).alias("payment_rows"),
            F.sum(nan_to_null("payment_value")).alias("payment_value"),
        )
    )
    months = clean.filter(F.col("purchase_year_month").isNotNull()).select("order_id", "purchase_year_month")
    return (
        per_order.join(months, "order_id")
        .groupBy("purchase_year_month", "payment_type", "instalment_band")
        .agg(
            F.count(F.lit(1)).alias("orders"),
            F.sum("payment_rows").alias("payment_rows"),
            F.sum("payment_value").alias("payment_value"),
        )
    )


PROMISE_QUANTILES = (0.1, 0.25, 0.5, 0.75, 0.9)


def delivery_promise_accuracy(clean: DataFrame) -> DataFrame:
    """Per buyer state and purchase month, the distribution of promised minus actual
    delivery days over delivered orders (positive: the order beat its estimate).

    Margins are whole days, so the exact ``percentile`` keeps one count per distinct
    margin: its buffer stays small however many orders a state and month hold, and it
    combines across tasks before the shuffle.
    """
    margin = (F.col("estimated_delivery_time_days") - F.col("delivery_time_days")).alias("margin_days")
    rows = clean.filter(
        _delivered() & F.col("customer_state").isNotNull() & F.col("purchase_year_month").isNotNull()
    ).select("customer_state", "purchase_year_month", margin).filter(F.col("margin_days").isNotNull())
    q = F.col("_q")
    return (
        rows.groupBy("customer_state", "purchase_year_month")
        .agg(
            F.count(F.lit(1)).alias("orders"),
            F.avg("margin_days").alias("mean_margin_days"),
            F.stddev("margin_days").alias("stddev_margin_days"),
            F.min("margin_days").alias("min_margin_days"),
            F.percentile("margin_days", list(PROMISE_QUANTILES)).alias("_q"),
            F.max("margin_days").alias("max_margin_days"),
            F.count_if(F.col("margin_days") > 0).alias("_early"),
            F.count_if(F.col("margin_days") == 0).alias("_on_day"),
        )
        .select(
            "customer_state", "purchase_year_month", "orders", "mean_margin_days",
            "stddev_margin_days", "min_margin_days",
            *[q[i].alias(f"p{round(p * 100)}_margin_days") for i, p in enumerate(PROMISE_QUANTILES)],
            "max_margin_days",
            _share(F.col("_early"), F.col("orders")).alias("early_share"),
            _share(F.col("_on_day"), F.col("orders")).alias("on_day_share"),
            _share(F.col("orders") - F.col("_early") - F.col("_on_day"), F.col("orders")).alias("late_share"),
        )
    )


def seller_review_text_profile(reviews: DataFrame, clean: DataFrame) -> DataFrame:
    """Per first seller: review rows, the share that carry a comment, mean comment length
    in characters, and the comment share among unhappy (score 1-2) and happy (4-5)
    reviews, to see whether unhappy buyers write more.

    A comment is a message that is not blank. Reviews are reduced per order before the
    join, so an order with very many review rows reaches the shuffle as one row.
    """
    msg = F.col("review_comment_message")
    commented = msg.isNotNull() & (F.length(F.trim(msg)) > 0)
    score = F.col("review_score")
    per_order = (
        reviews.filter(F.col("order_id").isNotNull())
        .groupBy("order_id")
        .agg(
            F.count(F.lit(1)).alias("reviews"),
            F.count_if(commented).alias("commented"),
            F.sum(F.when(commented, F.length(msg))).alias("comment_chars"),
            F.count_if(score <= 2).alias("unhappy"),
            F.count_if((score <= 2) & commented).alias("unhappy_commented"),
            F.count_if(score >= 4).alias("happy"),
            F.count_if((score >= 4) & commented).alias("happy_commented"),
        )
    )
    sellers = clean.filter(F.col("first_seller_id").isNotNull()).select("order_id", "first_seller_id")
    sums = ["reviews", "commented", "comment_chars", "unhappy", "unhappy_commented", "happy", "happy_commented"]
    g = per_order.join(sellers, "order_id").groupBy("first_seller_id").agg(*[F.sum(c).alias(c) for c in sums])
    return g.select(
        "first_seller_id", "reviews", "commented",
        _share(F.col("commented"), F.col("reviews")).alias("comment_share"),
        _share(F.col("comment_chars"), F.col("commented")).alias("mean_comment_chars"),
        _share(F.col("unhappy_commented"), F.col("unhappy")).alias("unhappy_comment_share"),
        _share(F.col("happy_commented"), F.col("happy")).alias("happy_comment_share"),
    )


def dashboard_tables(clean: DataFrame) -> dict[str, DataFrame]:
    """The four dashboard tables, all read from the same clean rows."""
    return {
        "kpi_sales": kpi_sales(clean),
        "kpi_satisfaction": kpi_satisfaction(clean),
        "kpi_logistics": kpi_logistics(clean),
        "kpi_geography": kpi_geography(clean),
    }


# --- Reference SQL (DuckDB) over the raw tables. ---

KPI_SALES_SQL = with_clean_sql("""
SELECT purchase_year_month, CAST(count(*) AS BIGINT) AS orders, sum(price_total) AS item_revenue,
  sum(freight_total) AS freight, sum(payment_value) AS payments, avg(payment_value) AS mean_order_value
FROM clean WHERE purchase_year_month IS NOT NULL GROUP BY purchase_year_month
""")

KPI_SATISFACTION_SQL = with_clean_sql("""
SELECT CAST(is_late AS INTEGER) AS is_late, CAST(count(*) AS BIGINT) AS orders,
  CAST(count(*) FILTER (WHERE review_score = 1) AS BIGINT) AS score_1,
  CAST(count(*) FILTER (WHERE review_score = 2) AS BIGINT) AS score_2,
  CAST(count(*) FILTER (WHERE review_score = 3) AS BIGINT) AS score_3,
  CAST(count(*) FILTER (WHERE review_score = 4) AS BIGINT) AS score_4,
  CAST(count(*) FILTER (WHERE review_score = 5) AS BIGINT) AS score_5,
  CAST(count(review_score) AS BIGINT) AS reviewed, avg(review_score) AS mean_score,
  CAST(count(review_score) AS DOUBLE) / count(*) AS review_rate,
  CASE WHEN count(review_score) > 0 THEN CAST(count(*) FILTER (WHERE review_score >= 4) AS DOUBLE)
    / count(review_score) END AS satisfied_share
FROM clean GROUP BY is_late
""")

KPI_LOGISTICS_SQL = with_clean_sql("""
SELECT purchase_year_month, CAST(count(*) AS BIGINT) AS delivered_orders,
  avg(delivery_time_days) AS mean_delivery_days, avg(estimated_delivery_time_days) AS mean_promised_days,
  avg(delay_days) AS mean_delay_days, avg(is_late) AS late_rate
FROM clean WHERE order_delivered_customer_date IS NOT NULL AND purchase_year_month IS NOT NULL
GROUP BY purchase_year_month
""")

KPI_GEOGRAPHY_SQL = with_clean_sql("""
SELECT customer_zip_code_prefix, max(customer_lat) AS customer_lat, max(customer_lon) AS customer_lon,
  CAST(count(*) AS BIGINT) AS orders, sum(price_total) AS revenue, avg(distance_km) AS mean_distance_km,
  avg(review_score) AS mean_score
FROM clean WHERE customer_zip_code_prefix IS NOT NULL GROUP BY customer_zip_code_prefix
""")

SELLER_PERFORMANCE_SQL = with_clean_sql("""
, g AS (
  SELECT first_seller_id, CAST(count(*) AS BIGINT) AS orders, sum(price_total) AS revenue,
    CAST(count(*) FILTER (WHERE order_delivered_customer_date IS NOT NULL) AS BIGINT) AS delivered,
    count(*) FILTER (WHERE order_delivered_customer_date IS NOT NULL AND is_late = 1) AS late,
    avg(review_score) AS mean_score, count(review_score) AS scored,
    count(*) FILTER (WHERE review_score >= 4) AS satisfied
  FROM clean WHERE first_seller_id IS NOT NULL GROUP BY first_seller_id
)
SELECT first_seller_id, orders, revenue, delivered,
  CASE WHEN delivered > 0 THEN CAST(late AS DOUBLE) / delivered END AS late_rate, mean_score,
  CASE WHEN scored > 0 THEN CAST(satisfied AS DOUBLE) / scored END AS satisfied_share
FROM g
""")

STATE_FLOW_SQL = with_clean_sql("""
SELECT customer_state, seller_state, CAST(count(*) AS BIGINT) AS orders,
  avg(distance_km) AS mean_distance_km, avg(delivery_time_days) AS mean_delivery_days,
  avg(CASE WHEN order_delivered_customer_date IS NOT NULL THEN is_late END) AS late_rate,
  avg(review_score) AS mean_score
FROM clean WHERE customer_state IS NOT NULL AND seller_state IS NOT NULL
GROUP BY customer_state, seller_state
""")

SATISFACTION_BY_DELAY_SQL = with_fact_sql("""
SELECT delay_days, CAST(count(*) AS BIGINT) AS orders,
  avg(CASE WHEN review_score >= 4 THEN 1.0 ELSE 0.0 END) AS satisfied_share,
  CAST(count(review_score) AS BIGINT) AS reviewed, avg(review_score) AS mean_score
FROM fact WHERE delay_days IS NOT NULL GROUP BY delay_days
""")

CATEGORY_SATISFACTION_SQL = with_clean_sql("""
, p AS (SELECT product_id, lower(trim(product_category_name)) AS category_name FROM products),
names AS (
  SELECT lower(trim(product_category_name)) AS category_name,
    min(product_category_name_english) AS category_name_english
  FROM category_translation GROUP BY 1
),
per_order AS (
  SELECT p.category_name, i.order_id, count(*) AS n_rows,
    sum(CASE WHEN isnan(i.price) THEN NULL ELSE i.price END) AS revenue
  FROM order_items i LEFT JOIN p ON i.product_id = p.product_id
  GROUP BY p.category_name, i.order_id
),
per_cat AS (
  SELECT po.category_name, CAST(sum(po.n_rows) AS BIGINT) AS item_rows, CAST(count(*) AS BIGINT) AS orders,
    sum(po.revenue) AS revenue, avg(c.is_late) AS late_share, avg(c.review_score) AS mean_score
  FROM per_order po LEFT JOIN clean c ON po.order_id = c.order_id
  GROUP BY po.category_name
)
SELECT pc.category_name, n.category_name_english, pc.item_rows, pc.orders, pc.revenue, pc.late_share,
  pc.mean_score
FROM per_cat pc LEFT JOIN names n ON pc.category_name IS NOT DISTINCT FROM n.category_name
""")

REPEAT_BUYERS_SQL = with_clean_sql("""
, firsts AS (
  SELECT customer_unique_id,
    CASE WHEN order_delivered_customer_date IS NOT NULL THEN CAST(is_late AS INTEGER) END AS first_order_late,
    row_number() OVER (PARTITION BY customer_unique_id
                       ORDER BY order_purchase_timestamp, order_id NULLS FIRST) AS rn
  FROM clean WHERE customer_unique_id IS NOT NULL AND order_purchase_timestamp IS NOT NULL
),
per_person AS (
  SELECT customer_unique_id, CAST(count(*) AS BIGINT) AS orders,
    min(purchase_year_month) AS first_purchase_month, max(purchase_year_month) AS last_purchase_month,
    CAST(count(*) FILTER (WHERE order_delivered_customer_date IS NOT NULL) AS BIGINT) AS delivered_orders,
    CAST(count(*) FILTER (WHERE order_delivered_customer_date IS NOT NULL AND is_late = 1) AS BIGINT)
      AS late_orders,
    avg(review_score) AS mean_score
  FROM clean WHERE customer_unique_id IS NOT NULL GROUP BY customer_unique_id
)
SELECT p.*, f.first_order_late
FROM per_person p LEFT JOIN firsts f ON p.customer_unique_id = f.customer_unique_id AND f.rn = 1
""")

REPEAT_RATE_BY_FIRST_DELIVERY_SQL = f"""
WITH rb AS ({REPEAT_BUYERS_SQL})
SELECT first_order_late, CAST(count(*) AS BIGINT) AS people,
  CAST(count(*) FILTER (WHERE orders > 1) AS BIGINT) AS repeat_people,
  CAST(count(*) FILTER (WHERE orders > 1) AS DOUBLE) / count(*) AS repeat_share
FROM rb GROUP BY first_order_late
"""

PAYMENT_MIX_BY_MONTH_SQL = with_clean_sql("""
, banded AS (
  SELECT order_id, payment_type,
    CASE WHEN payment_installments IS NULL OR payment_installments <= 1 THEN '1'
      WHEN payment_installments <= 3 THEN '2-3' WHEN payment_installments <= 6 THEN '4-6'
      WHEN payment_installments <= 12 THEN '7-12' ELSE '13+' END AS instalment_band,
    CASE WHEN isnan(payment_value) THEN NULL ELSE payment_value END AS payment_value
  FROM order_payments WHERE order_id IS NOT NULL
),
per_order AS (
  SELECT order_id, payment_type, instalment_band, count(*) AS payment_rows, sum(payment_value) AS payment_value
  FROM banded GROUP BY order_id, payment_type, instalment_band
)
SELECT c.purchase_year_month, p.payment_type, p.instalment_band, CAST(count(*) AS BIGINT) AS orders,
  CAST(sum(p.payment_rows) AS BIGINT) AS payment_rows, sum(p.payment_value) AS payment_value
FROM per_order p JOIN clean c ON p.order_id = c.order_id
WHERE c.purchase_year_month IS NOT NULL
GROUP BY c.purchase_year_month, p.payment_type, p.instalment_band
""")

DELIVERY_PROMISE_ACCURACY_SQL = with_clean_sql("""
, m AS (
  SELECT customer_state, purchase_year_month,
    estimated_delivery_time_days - delivery_time_days AS margin_days
  FROM clean
  WHERE order_delivered_customer_date IS NOT NULL AND customer_state IS NOT NULL
    AND purchase_year_month IS NOT NULL
    AND estimated_delivery_time_days IS NOT NULL AND delivery_time_days IS NOT NULL
)
SELECT customer_state, purchase_year_month, CAST(count(*) AS BIGINT) AS orders,
  avg(margin_days) AS mean_margin_days, stddev_samp(margin_days) AS stddev_margin_days,
  min(margin_days) AS min_margin_days,
  quantile_cont(margin_days, 0.1) AS p10_margin_days, quantile_cont(margin_days, 0.25) AS p25_margin_days,
  quantile_cont(margin_days, 0.5) AS p50_margin_days, quantile_cont(margin_days, 0.75) AS p75_margin_days,
  quantile_cont(margin_days, 0.9) AS p90_margin_days, max(margin_days) AS max_margin_days,
  CAST(count(*) FILTER (WHERE margin_days > 0) AS DOUBLE) / count(*) AS early_share,
  CAST(count(*) FILTER (WHERE margin_days = 0) AS DOUBLE) / count(*) AS on_day_share,
  CAST(count(*) FILTER (WHERE margin_days < 0) AS DOUBLE) / count(*) AS late_share
FROM m GROUP BY customer_state, purchase_year_month
""")

SELLER_REVIEW_TEXT_PROFILE_SQL = with_clean_sql("""
, r AS (
  SELECT order_id, review_score AS score, review_comment_message AS msg,
    review_comment_message IS NOT NULL AND length(trim(review_comment_message)) > 0 AS commented
  FROM order_reviews WHERE order_id IS NOT NULL
),
g AS (
  SELECT c.first_seller_id, CAST(count(*) AS BIGINT) AS reviews,
    CAST(count(*) FILTER (WHERE r.commented) AS BIGINT) AS commented,
    sum(CASE WHEN r.commented THEN length(r.msg) END) AS comment_chars,
    count(*) FILTER (WHERE r.score <= 2) AS unhappy,
    count(*) FILTER (WHERE r.score <= 2 AND r.commented) AS unhappy_commented,
    count(*) FILTER (WHERE r.score >= 4) AS happy,
    count(*) FILTER (WHERE r.score >= 4 AND r.commented) AS happy_commented
  FROM r JOIN clean c ON r.order_id = c.order_id
  WHERE c.first_seller_id IS NOT NULL GROUP BY c.first_seller_id
)
SELECT first_seller_id, reviews, commented,
  CAST(commented AS DOUBLE) / reviews AS comment_share,
  CASE WHEN commented > 0 THEN CAST(comment_chars AS DOUBLE) / commented END AS mean_comment_chars,
  CASE WHEN unhappy > 0 THEN CAST(unhappy_commented AS DOUBLE) / unhappy END AS unhappy_comment_share,
  CASE WHEN happy > 0 THEN CAST(happy_commented AS DOUBLE) / happy END AS happy_comment_share
FROM g
""")
