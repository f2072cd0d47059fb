"""Column expressions shared by the jobs: date parsing, day spans, distances, NaN handling."""

from orderlens.functions.dates import parse_timestamp, is_unreadable_date
from orderlens.functions.geo import haversine_km
from orderlens.functions.missing import nan_to_null, null_tokens_to_null, NULL_TOKENS
from orderlens.functions.names import normalize_name, normalize_names
from orderlens.functions.spans import floor_days

__all__ = [
    "parse_timestamp",
    "is_unreadable_date",
    "haversine_km",
    "nan_to_null",
    "null_tokens_to_null",
    "NULL_TOKENS",
    "normalize_name",
    "normalize_names",
    "floor_days",
]
