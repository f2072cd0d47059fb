"""Per-order and per-zip reductions that feed the fact table.

Every reduction aggregates before any join, so items, payments and reviews can never
multiply one another. Null group keys are dropped first: an order id that is null
belongs to no order. All use partial (map-side) aggregation, so a hot key costs one
small buffer per task rather than a skewed shuffle partition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.functions.missing import nan_to_null
from orderlens.sources.raw import SOURCE_FILE, SOURCE_ROW


def _sum_or_zero(c) -> F.Column:
    """Sum of the non-null values; a group of nulls only sums to 0.0, not null."""
    return F.coalesce(F.sum(nan_to_null(c)), F.lit(0.0))


def _first_seller_agg(*known: str) -> F.Column:
    """Seller of the lowest item number among rows with a seller; null item ids last,
    ties to the smallest seller id. The struct is null for rows without a seller, and
    ``min`` skips nulls. Columns ``known`` of the seller come along."""
    item = F.col("order_item_id")
    seller = F.col("seller_id")
    key = F.struct(
        item.isNull().alias("no_item"),
        F.coalesce(item, F.lit(0)).alias("item"),
        seller.alias("first_seller_id"),
        *known,
    )
    return F.min(F.when(seller.isNotNull(), key))


def _item_aggs() -> list[F.Column]:
    return [
        F.count("order_item_id").alias("nb_items"),
        F.size(F.collect_set("seller_id")).cast("bigint").alias("nb_sellers"),
        _sum_or_zero("price").alias("price_total"),
        _sum_or_zero("freight_value").alias("freight_total"),
    ]


def items_per_order(items: DataFrame) -> DataFrame:
    """Item rows, distinct sellers, price total and freight total per order."""
    return (
        items.filter(F.col("order_id").isNotNull())
        .groupBy("order_id")
        .agg(*_item_aggs())
    )


def first_seller(items: DataFrame) -> DataFrame:
    """First seller per order: the non-null seller of its lowest item number."""
    return (
        items.filter(F.col("order_id").isNotNull() & F.col("seller_id").isNotNull())
        .groupBy("order_id")
        .agg(_first_seller_agg().getField("first_seller_id").alias("first_seller_id"))
    )


def order_item_summary(items: DataFrame, *known: str) -> DataFrame:
    """``items_per_order`` and ``first_seller`` fused into one scan and one shuffle.

    Columns ``known`` of ``items`` that describe the item's seller are returned for the first seller.
    """
    summary = (
        items.filter(F.col("order_id").isNotNull())
        .groupBy("order_id")
        .agg(*_item_aggs(), _first_seller_agg(*known).alias("_first"))
    )
    return summary.select("*", *[F.col("_first").getField(c).alias(c) for c in ("first_seller_id", *known)]).drop("_first")


def payments_per_order(payments: DataFrame) -> DataFrame:
    """Total paid and the largest instalment count per order."""
    return (
        payments.filter(F.col("order_id").isNotNull())
        .groupBy("order_id")
        .agg(
            _sum_or_zero("payment_value").alias("payment_value"),
            F.max("payment_installments").cast("bigint").alias("payment_installments"),
        )
    )


def first_review_score(
    reviews: DataFrame, order_cols: tuple[str, ...] = (SOURCE_FILE, SOURCE_ROW)
) -> DataFrame:
    """First non-null score of each order in the reviews' stored row order.

    ``order_cols`` name the columns that give the row order (by default the file path and
    row position attached by the raw reader). Review dates play no part.
    """
    score = F.col("review_score")
    key = F.struct(*[F.col(c) for c in order_cols], score.alias("score"))
    return (
        reviews.filter(F.col("order_id").isNotNull())
        .groupBy("order_id")
        .agg(F.min(F.when(score.isNotNull(), key)).getField("score").cast("bigint").alias("review_score"))
    )


def zip_centroids(geolocation: DataFrame, *by: str) -> DataFrame:
    """Mean latitude and longitude of every zip prefix; NaN and null points skipped per column.

    Further columns ``by`` divide a prefix's points.
    """
    return (
        geolocation.filter(F.col("geolocation_zip_code_prefix").isNotNull())
        .groupBy(F.col("geolocation_zip_code_prefix").cast("bigint").alias("zip_code_prefix"), *by)
        .agg(
            F.avg(nan_to_null("geolocation_lat")).alias("lat"),
            F.avg(nan_to_null("geolocation_lng")).alias("lng"),
        )
    )


def seller_locations(sellers: DataFrame, centroids: DataFrame) -> DataFrame:
    """Every seller with its city, state and zip centroid (null when unknown)."""
    c = centroids.select(
        F.col("zip_code_prefix").alias("_zip"),
        F.col("lat").alias("seller_lat"),
        F.col("lng").alias("seller_lon"),
    )
    return sellers.join(c, sellers["seller_zip_code_prefix"] == c["_zip"], "left").select(
        "seller_id", "seller_city", "seller_state", "seller_lat", "seller_lon"
    )


def buyer_locations(buyers: DataFrame, centroids: DataFrame) -> DataFrame:
    """Every buyer id with its zip prefix and the prefix's centroid."""
    c = centroids.select(
        F.col("zip_code_prefix").alias("customer_zip_code_prefix"),
        F.col("lat").alias("customer_lat"),
        F.col("lng").alias("customer_lon"),
    )
    return buyers.select("customer_id", "customer_zip_code_prefix").join(
        c, "customer_zip_code_prefix", "left"
    ).select("customer_id", "customer_zip_code_prefix", "customer_lat", "customer_lon")
