"""Whole-day spans between two timestamps, floored on exact elapsed time."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_MICROS_PER_DAY = 86_400_000_000


def floor_days(start: Column | str, end: Column | str) -> Column:
    """``floor((end - start) / 24h)`` as a long; null when either end is null.

    ``datediff`` counts calendar midnights and ``timestampdiff(DAY)`` truncates toward zero;
    neither floors elapsed time (two hours across midnight is 0 days, minus twelve hours is
    -1), so the difference is taken in microseconds.
    """
    s = F.col(start) if isinstance(start, str) else start
    e = F.col(end) if isinstance(end, str) else end
    micros = F.timestamp_diff("MICROSECOND", s, e)
    return F.floor(micros / F.lit(_MICROS_PER_DAY)).cast("bigint")
