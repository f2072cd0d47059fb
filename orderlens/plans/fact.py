"""The one-row-per-order fact table (37 columns) from the seven raw tables.

One lazy plan: per-order reductions first (items, payments, reviews), then left joins that
can only add columns, never rows. Items get their seller's place while they are still narrow,
before they are summed up by order. Zip prefixes have five digits, so their centroids are few
enough to broadcast. So an order row moves twice, to its buyer and to its order id, and the
table comes out divided by ``order_id``, as its cleaning needs it. The items of one seller are
spread over many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.operators.aggregates import (
    first_review_score,
    order_item_summary,
    payments_per_order,
    seller_locations,
    zip_centroids,
)
from orderlens.operators.joins import spread_left_join
from orderlens.operators.derive import (
    ORDER_DATE_COLUMNS,
    calendar_columns,
    distance_column,
    flag_columns,
    parse_dates,
    span_columns,
)

FACT_COLUMNS: tuple[str, ...] = (
    "order_id", "customer_id", "order_status", *ORDER_DATE_COLUMNS,
    "customer_unique_id", "customer_zip_code_prefix", "customer_city", "customer_state",
    "nb_items", "nb_sellers", "price_total", "freight_total",
    "payment_value", "payment_installments", "review_score", "first_seller_id",
    "customer_lat", "customer_lon",
    "seller_id", "seller_city", "seller_state", "seller_lat", "seller_lon",
    "delivery_time_days", "estimated_delivery_time_days", "delay_days",
    "is_late", "has_review", "has_delivery_date", "distance_km",
    "purchase_year", "purchase_month", "purchase_year_month",
)

SELLER_COLUMNS = ("seller_id", "seller_city", "seller_state", "seller_lat", "seller_lon")

# Column types of the fact table, in order.
FACT_SCHEMA = (
    "order_id string, customer_id string, order_status string, "
    "order_purchase_timestamp timestamp_ntz, order_approved_at timestamp_ntz, "
    "order_delivered_carrier_date timestamp_ntz, order_delivered_customer_date timestamp_ntz, "
    "order_estimated_delivery_date timestamp_ntz, customer_unique_id string, "
    "customer_zip_code_prefix bigint, customer_city string, customer_state string, "
    "nb_items bigint, nb_sellers bigint, price_total double, freight_total double, "
    "payment_value double, payment_installments bigint, review_score bigint, "
    "first_seller_id string, customer_lat double, customer_lon double, seller_id string, "
    "seller_city string, seller_state string, seller_lat double, seller_lon double, "
    "delivery_time_days bigint, estimated_delivery_time_days bigint, delay_days bigint, "
    "is_late int, has_review int, has_delivery_date int, distance_km double, "
    "purchase_year int, purchase_month int, purchase_year_month string"
)


def build_fact_orders(tables: dict[str, DataFrame]) -> DataFrame:
    """Assemble the fact table from raw frames keyed by table name.

    ``order_reviews`` must carry its stored row order (see ``read_raw_tables``).
    """
    centroids = zip_centroids(tables["geolocation"])
    return assemble_fact(
        orders=tables["order_headers"],
        buyers=tables["buyers"],
        item_summary=located_item_summary(tables["order_items"], tables["sellers"], centroids),
        payments=payments_per_order(tables["order_payments"]),
        reviews=first_review_score(tables["order_reviews"]),
        centroids=centroids,
    )


def located_item_summary(items: DataFrame, sellers: DataFrame, centroids: DataFrame) -> DataFrame:
    """``order_item_summary`` with the first seller's row of ``seller_locations``, null if unknown."""
    place = F.min(F.struct(*SELLER_COLUMNS[1:])).alias("place")  # one row per seller, or items would count twice
    known = seller_locations(sellers, centroids).groupBy("seller_id").agg(place).select(
        F.col("seller_id").alias("_known_seller"), "place.*"
    )
    items = items.select("order_id", "order_item_id", "seller_id", "price", "freight_value")
    located = spread_left_join(items, known, "seller_id", "_known_seller", "order_id")
    return order_item_summary(located, "_known_seller", *SELLER_COLUMNS[1:]).withColumnRenamed("_known_seller", "seller_id")


def assemble_fact(
    orders: DataFrame,
    buyers: DataFrame,
    item_summary: DataFrame,
    payments: DataFrame,
    reviews: DataFrame,
    centroids: DataFrame,
) -> DataFrame:
    """Join order rows with their per-order reductions and derive the 37 columns.

    ``item_summary`` is ``located_item_summary``'s output, ``payments`` and ``reviews`` one
    row per order, ``centroids`` one row per zip prefix. Every join is a left join on a
    key unique on its right side, so the result has exactly one row per order row.
    """
    orders = parse_dates(
        orders.select("order_id", "customer_id", "order_status", *[
            c for c in ORDER_DATE_COLUMNS if c in orders.columns
        ]),
        ORDER_DATE_COLUMNS,
    )
    buyers = buyers.select(
        "customer_id", "customer_unique_id",
        F.col("customer_zip_code_prefix").cast("bigint").alias("customer_zip_code_prefix"),
        "customer_city", "customer_state",
    )
    customer_geo = centroids.select(
        F.col("zip_code_prefix").alias("customer_zip_code_prefix"),
        F.col("lat").alias("customer_lat"),
        F.col("lng").alias("customer_lon"),
    )

    fact = (
        orders.join(buyers, "customer_id", "left")
        .join(item_summary, "order_id", "left")
        .join(payments, "order_id", "left")
        .join(reviews, "order_id", "left")
        .join(F.broadcast(customer_geo), "customer_zip_code_prefix", "left")
    )
    fact = (
        fact.withColumns(span_columns())
        .withColumns(flag_columns())
        .withColumn("distance_km", distance_column())
        .withColumns(calendar_columns())
    )
    return fact.select(*FACT_COLUMNS)


# --- Reference SQL (DuckDB) of the fact table, over views named like the raw tables. ---

DATE_TEXT_REGEX_SQL = "'[0-9]{4}-[0-9]{2}-[0-9]{2}( [0-9]{2}:[0-9]{2}(:[0-9]{2})?)?'"


def parse_timestamp_sql(col: str) -> str:
    return (
        f"CASE WHEN regexp_full_match(trim({col}), {DATE_TEXT_REGEX_SQL}) "
        f"THEN TRY_CAST(trim({col}) AS TIMESTAMP) END"
    )


def floor_days_sql(start: str, end: str) -> str:
    return f"CAST(floor((epoch_us({end}) - epoch_us({start})) / 86400000000) AS BIGINT)"


def _nan_null(c: str) -> str:
    return f"CASE WHEN isnan({c}) THEN NULL ELSE {c} END"


FACT_ORDERS_SQL = f"""
WITH o AS (
  SELECT order_id, customer_id, order_status,
    {parse_timestamp_sql('order_purchase_timestamp')} AS order_purchase_timestamp,
    {parse_timestamp_sql('order_approved_at')} AS order_approved_at,
    {parse_timestamp_sql('order_delivered_carrier_date')} AS order_delivered_carrier_date,
    {parse_timestamp_sql('order_delivered_customer_date')} AS order_delivered_customer_date,
    {parse_timestamp_sql('order_estimated_delivery_date')} AS order_estimated_delivery_date
  FROM order_headers
),
it AS (
  SELECT order_id,
    CAST(count(order_item_id) AS BIGINT) AS nb_items,
    CAST(count(DISTINCT seller_id) AS BIGINT) AS nb_sellers,
    coalesce(sum({_nan_null('price')}), 0.0) AS price_total,
    coalesce(sum({_nan_null('freight_value')}), 0.0) AS freight_total,
    first(seller_id ORDER BY order_item_id ASC NULLS LAST, seller_id ASC)
      FILTER (WHERE seller_id IS NOT NULL) AS first_seller_id
  FROM order_items WHERE order_id IS NOT NULL GROUP BY order_id
),
pay AS (
  SELECT order_id, coalesce(sum({_nan_null('payment_value')}), 0.0) AS payment_value,
    CAST(max(payment_installments) AS BIGINT) AS payment_installments
  FROM order_payments WHERE order_id IS NOT NULL GROUP BY order_id
),
rv_rows AS (SELECT order_id, review_score, row_number() OVER () AS rn FROM order_reviews),
rv AS (
  SELECT order_id,
    CAST(first(review_score ORDER BY rn) FILTER (WHERE review_score IS NOT NULL) AS BIGINT)
      AS review_score
  FROM rv_rows WHERE order_id IS NOT NULL GROUP BY order_id
),
geo AS (
  SELECT geolocation_zip_code_prefix AS zip,
    avg(geolocation_lat) FILTER (WHERE NOT isnan(geolocation_lat)) AS lat,
    avg(geolocation_lng) FILTER (WHERE NOT isnan(geolocation_lng)) AS lng
  FROM geolocation WHERE geolocation_zip_code_prefix IS NOT NULL
  GROUP BY geolocation_zip_code_prefix
),
sl AS (
  SELECT s.seller_id, s.seller_city, s.seller_state, g.lat AS seller_lat, g.lng AS seller_lon
  FROM sellers s LEFT JOIN geo g ON s.seller_zip_code_prefix = g.zip
),
j AS (
  SELECT o.*, b.customer_unique_id, CAST(b.customer_zip_code_prefix AS BIGINT)
      AS customer_zip_code_prefix, b.customer_city, b.customer_state,
    it.nb_items, it.nb_sellers, it.price_total, it.freight_total,
    pay.payment_value, pay.payment_installments, rv.review_score, it.first_seller_id,
    cg.lat AS customer_lat, cg.lng AS customer_lon,
    sl.seller_id, sl.seller_city, sl.seller_state, sl.seller_lat, sl.seller_lon,
    {floor_days_sql('o.order_purchase_timestamp', 'o.order_delivered_customer_date')}
      AS delivery_time_days,
    {floor_days_sql('o.order_purchase_timestamp', 'o.order_estimated_delivery_date')}
      AS estimated_delivery_time_days,
    {floor_days_sql('o.order_estimated_delivery_date', 'o.order_delivered_customer_date')}
      AS delay_days
  FROM o
  LEFT JOIN buyers b ON o.customer_id = b.customer_id
  LEFT JOIN it ON o.order_id = it.order_id
  LEFT JOIN pay ON o.order_id = pay.order_id
  LEFT JOIN rv ON o.order_id = rv.order_id
  LEFT JOIN geo cg ON b.customer_zip_code_prefix = cg.zip
  LEFT JOIN sl ON it.first_seller_id = sl.seller_id
),
d AS (
  SELECT *,
    CASE WHEN (radians(seller_lat - customer_lat) IS NULL
           OR radians(seller_lon - customer_lon) IS NULL) THEN NULL ELSE
      pow(sin(radians(seller_lat - customer_lat) / 2), 2)
      + cos(radians(customer_lat)) * cos(radians(seller_lat))
        * pow(sin(radians(seller_lon - customer_lon) / 2), 2) END AS hav
  FROM j
)
SELECT order_id, customer_id, order_status, order_purchase_timestamp, order_approved_at,
  order_delivered_carrier_date, order_delivered_customer_date, order_estimated_delivery_date,
  customer_unique_id, customer_zip_code_prefix, customer_city, customer_state,
  nb_items, nb_sellers, price_total, freight_total, payment_value, payment_installments,
  review_score, first_seller_id, customer_lat, customer_lon,
  seller_id, seller_city, seller_state, seller_lat, seller_lon,
  delivery_time_days, estimated_delivery_time_days, delay_days,
  CAST(CASE WHEN coalesce(delay_days, 0) > 0 THEN 1 ELSE 0 END AS INTEGER) AS is_late,
  CAST(CASE WHEN review_score IS NOT NULL THEN 1 ELSE 0 END AS INTEGER) AS has_review,
  CAST(CASE WHEN order_delivered_customer_date IS NOT NULL THEN 1 ELSE 0 END AS INTEGER)
    AS has_delivery_date,
  2 * 6371.0 * asin(sqrt(CASE WHEN hav > 1 THEN 1.0 ELSE hav END)) AS distance_km,
  CAST(year(order_purchase_timestamp) AS INTEGER) AS purchase_year,
  CAST(month(order_purchase_timestamp) AS INTEGER) AS purchase_month,
  strftime(order_purchase_timestamp, '%Y-%m') AS purchase_year_month
FROM d
"""


def with_fact_sql(body: str) -> str:
    """Reference SQL that reads the fact table as a CTE named ``fact``."""
    return f"WITH fact AS ({FACT_ORDERS_SQL})\n{body}"


# Reference SQL of the fact table's building blocks, reusing its CTEs.
_BLOCKS = FACT_ORDERS_SQL[: FACT_ORDERS_SQL.index(",\nj AS (")]

PARSE_ORDER_DATES_SQL = _BLOCKS + "\nSELECT " + ", ".join(("order_id", *ORDER_DATE_COLUMNS)) + " FROM o"

PARSE_REVIEW_DATES_SQL = f"""
SELECT review_id, order_id,
  {parse_timestamp_sql('review_creation_date')} AS review_creation_date,
  {parse_timestamp_sql('review_answer_timestamp')} AS review_answer_timestamp
FROM order_reviews
"""

ITEMS_PER_ORDER_SQL = _BLOCKS + "\nSELECT order_id, nb_items, nb_sellers, price_total, freight_total FROM it"

PAYMENTS_PER_ORDER_SQL = _BLOCKS + "\nSELECT order_id, payment_value, payment_installments FROM pay"

FIRST_REVIEW_SCORE_SQL = _BLOCKS + "\nSELECT order_id, review_score FROM rv"

FIRST_SELLER_SQL = _BLOCKS + "\nSELECT order_id, first_seller_id FROM it WHERE first_seller_id IS NOT NULL"

ZIP_CENTROIDS_SQL = _BLOCKS + "\nSELECT CAST(zip AS BIGINT) AS zip_code_prefix, lat, lng FROM geo"

SELLER_LOCATIONS_SQL = _BLOCKS + "\nSELECT seller_id, seller_city, seller_state, seller_lat, seller_lon FROM sl"

BUYER_LOCATIONS_SQL = _BLOCKS + """
SELECT b.customer_id, CAST(b.customer_zip_code_prefix AS BIGINT) AS customer_zip_code_prefix,
  g.lat AS customer_lat, g.lng AS customer_lon
FROM buyers b LEFT JOIN geo g ON b.customer_zip_code_prefix = g.zip
"""

ORDER_DELIVERY_SPANS_SQL = _BLOCKS + f"""
, s AS (
  SELECT o.order_id, o.order_delivered_customer_date, rv.review_score,
    {floor_days_sql('o.order_purchase_timestamp', 'o.order_delivered_customer_date')} AS delivery_time_days,
    {floor_days_sql('o.order_purchase_timestamp', 'o.order_estimated_delivery_date')}
      AS estimated_delivery_time_days,
    {floor_days_sql('o.order_estimated_delivery_date', 'o.order_delivered_customer_date')} AS delay_days
  FROM o LEFT JOIN rv ON o.order_id = rv.order_id
)
SELECT order_id, delivery_time_days, estimated_delivery_time_days, delay_days,
  CAST(CASE WHEN coalesce(delay_days, 0) > 0 THEN 1 ELSE 0 END AS INTEGER) AS is_late,
  CAST(CASE WHEN review_score IS NOT NULL THEN 1 ELSE 0 END AS INTEGER) AS has_review,
  CAST(CASE WHEN order_delivered_customer_date IS NOT NULL THEN 1 ELSE 0 END AS INTEGER)
    AS has_delivery_date
FROM s
"""

PURCHASE_CALENDAR_SQL = _BLOCKS + """
SELECT order_id, CAST(year(order_purchase_timestamp) AS INTEGER) AS purchase_year,
  CAST(month(order_purchase_timestamp) AS INTEGER) AS purchase_month,
  strftime(order_purchase_timestamp, '%Y-%m') AS purchase_year_month
FROM o
"""

ORDER_DISTANCE_KM_SQL = with_fact_sql("SELECT order_id, distance_km FROM fact")
