"""The second fact table: one row per item, with its product, its own seller and its order's outcome."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.functions.dates import parse_timestamp
from orderlens.functions.geo import haversine_km
from orderlens.functions.missing import WHITE_SPACE, nan_to_null
from orderlens.operators.aggregates import seller_locations, zip_centroids
from orderlens.operators.joins import spread_left_join
from orderlens.plans.clean import with_clean_sql
from orderlens.plans.fact import parse_timestamp_sql

ITEM_COLUMNS = (
    "order_id", "order_item_id", "product_id", "seller_id", "category_name", "category_name_english", "price",
    "freight_value", "order_purchase_timestamp", "customer_state", "seller_state", "distance_km", "shipped_late",
    "delay_days", "is_late", "review_score",
)


def fact_order_items(tables: dict[str, DataFrame], clean: DataFrame) -> DataFrame:
    """Build the item table from the raw tables and the clean orders.

    Copies of an item count once, and no item is lost: an unknown order, product or seller
    leaves its columns null. Rows of one seller are spread over many tasks; there are far more
    products, and Spark itself divides the rows of one that fills a task.
    """
    details = F.struct("product_id", "seller_id", nan_to_null("price").alias("price"),
                       nan_to_null("freight_value").alias("freight_value"), "shipping_limit_date")
    items = tables["order_items"].groupBy("order_id", "order_item_id").agg(F.min(details).alias("i")).select(
        "order_id", "order_item_id", "i.*"
    )
    name = lambda c: F.lower(F.btrim(F.col(c), F.lit(WHITE_SPACE)))
    english = tables["category_translation"].groupBy(name("product_category_name").alias("_name")).agg(
        F.min("product_category_name_english").alias("category_name_english")
    )
    products = tables["products"].select(F.col("product_id").alias("_product"), name("product_category_name").alias("category_name"))
    products = products.join(english, F.col("category_name") == F.col("_name"), "left").drop("_name")
    sellers = seller_locations(tables["sellers"], zip_centroids(tables["geolocation"])).select(
        F.col("seller_id").alias("_seller"), "seller_state", "seller_lat", "seller_lon"
    )
    orders = clean.select(
        "order_id", "order_purchase_timestamp", "customer_state", "customer_lat", "customer_lon",
        "order_delivered_carrier_date", "delay_days", "is_late", "review_score",
    )
    rows = spread_left_join(items.join(orders, "order_id", "left"), sellers, "seller_id", "_seller", "order_id")
    rows = rows.join(products, F.col("product_id") == F.col("_product"), "left")  # too many products to repeat
    late = F.col("order_delivered_carrier_date") > parse_timestamp("shipping_limit_date")
    distance = haversine_km(*map(F.col, ("customer_lat", "customer_lon", "seller_lat", "seller_lon")))
    return rows.withColumns({"distance_km": distance, "shipped_late": late.cast("int")}).select(*ITEM_COLUMNS)


# --- Reference SQL (DuckDB). ---

FACT_ORDER_ITEMS_SQL = with_clean_sql(f"""
, i AS (
  SELECT order_id, order_item_id, min(product_id) AS product_id, min(seller_id) AS seller_id, min(price) AS price,
    min(freight_value) AS freight_value, min(shipping_limit_date) AS shipping_limit_date
  FROM order_items GROUP BY order_id, order_item_id
), e AS (
  SELECT lower(trim(product_category_name)) AS name, min(product_category_name_english) AS english FROM category_translation GROUP BY 1
), g AS (
  SELECT geolocation_zip_code_prefix AS zip, avg(geolocation_lat) FILTER (WHERE NOT isnan(geolocation_lat)) AS lat,
    avg(geolocation_lng) FILTER (WHERE NOT isnan(geolocation_lng)) AS lng
  FROM geolocation GROUP BY 1
), j AS (
  SELECT i.*, lower(trim(p.product_category_name)) AS category_name, e.english AS category_name_english,
    c.order_purchase_timestamp, c.customer_state, s.seller_state, c.delay_days, c.is_late, c.review_score,
    c.order_delivered_carrier_date AS carrier, {parse_timestamp_sql('i.shipping_limit_date')} AS due,
    pow(sin(radians(g.lat - c.customer_lat) / 2), 2) + cos(radians(c.customer_lat)) * cos(radians(g.lat))
      * pow(sin(radians(g.lng - c.customer_lon) / 2), 2) AS hav
  FROM i LEFT JOIN clean c ON i.order_id = c.order_id
  LEFT JOIN products p ON i.product_id = p.product_id LEFT JOIN e ON lower(trim(p.product_category_name)) = e.name
  LEFT JOIN sellers s ON i.seller_id = s.seller_id LEFT JOIN g ON s.seller_zip_code_prefix = g.zip
)
SELECT order_id, order_item_id, product_id, seller_id, category_name, category_name_english,
  CASE WHEN NOT isnan(price) THEN price END AS price, CASE WHEN NOT isnan(freight_value) THEN freight_value END AS freight_value,
  order_purchase_timestamp, customer_state, seller_state, 2 * 6371.0 * asin(sqrt(CASE WHEN hav > 1 THEN 1.0 ELSE hav END)) AS distance_km,
  CAST(carrier > due AS INTEGER) AS shipped_late, delay_days, is_late, review_score
FROM j
""")
