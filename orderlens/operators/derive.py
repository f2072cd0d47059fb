"""Row-level order features: parsed dates, day spans, flags, distance and calendar."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.functions.dates import parse_timestamp
from orderlens.functions.geo import haversine_km
from orderlens.functions.spans import floor_days

ORDER_DATE_COLUMNS = (
    "order_purchase_timestamp",
    "order_approved_at",
    "order_delivered_carrier_date",
    "order_delivered_customer_date",
    "order_estimated_delivery_date",
)
REVIEW_DATE_COLUMNS = ("review_creation_date", "review_answer_timestamp")


def parse_dates(df: DataFrame, columns: tuple[str, ...]) -> DataFrame:
    """Replace date texts by ``TIMESTAMP_NTZ``; an absent column becomes all null."""
    present = set(df.columns)
    return df.withColumns(
        {
            c: parse_timestamp(c) if c in present else F.lit(None).cast("timestamp_ntz")
            for c in columns
        }
    )


def parse_order_dates(orders: DataFrame) -> DataFrame:
    """``order_id`` and the five order dates, parsed."""
    return parse_dates(orders, ORDER_DATE_COLUMNS).select("order_id", *ORDER_DATE_COLUMNS)


def parse_review_dates(reviews: DataFrame) -> DataFrame:
    """Review and order ids with the two review dates, parsed."""
    return parse_dates(reviews, REVIEW_DATE_COLUMNS).select(
        "review_id", "order_id", *REVIEW_DATE_COLUMNS
    )


def span_columns() -> dict[str, F.Column]:
    """Day spans of a frame holding the parsed order dates."""
    purchased = F.col("order_purchase_timestamp")
    delivered = F.col("order_delivered_customer_date")
    estimated = F.col("order_estimated_delivery_date")
    return {
        "delivery_time_days": floor_days(purchased, delivered),
        "estimated_delivery_time_days": floor_days(purchased, estimated),
        "delay_days": floor_days(estimated, delivered),
    }


def flag_columns() -> dict[str, F.Column]:
    """Lateness (at least one whole day past the estimate) and presence flags."""
    return {
        "is_late": (F.coalesce(F.col("delay_days"), F.lit(0)) > 0).cast("int"),
        "has_review": F.col("review_score").isNotNull().cast("int"),
        "has_delivery_date": F.col("order_delivered_customer_date").isNotNull().cast("int"),
    }


def calendar_columns() -> dict[str, F.Column]:
    ts = F.col("order_purchase_timestamp")
    return {
        "purchase_year": F.year(ts).cast("int"),
        "purchase_month": F.month(ts).cast("int"),
        "purchase_year_month": F.date_format(ts, "yyyy-MM"),
    }


def distance_column() -> F.Column:
    return haversine_km(
        F.col("customer_lat"), F.col("customer_lon"), F.col("seller_lat"), F.col("seller_lon")
    )


def order_delivery_spans(orders: DataFrame, review_scores: DataFrame) -> DataFrame:
    """Spans and flags per order row; ``review_scores`` is one row per order id."""
    parsed = parse_dates(orders, ORDER_DATE_COLUMNS).select(
        "order_id", "order_purchase_timestamp", "order_delivered_customer_date",
        "order_estimated_delivery_date",
    )
    joined = parsed.join(review_scores.select("order_id", "review_score"), "order_id", "left")
    return (
        joined.withColumns(span_columns())
        .withColumns(flag_columns())
        .select(
            "order_id", "delivery_time_days", "estimated_delivery_time_days", "delay_days",
            "is_late", "has_review", "has_delivery_date",
        )
    )


def purchase_calendar(orders: DataFrame) -> DataFrame:
    parsed = parse_dates(orders, ("order_purchase_timestamp",))
    return parsed.withColumns(calendar_columns()).select(
        "order_id", "purchase_year", "purchase_month", "purchase_year_month"
    )
