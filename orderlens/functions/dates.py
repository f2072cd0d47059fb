"""Strict reading of date texts into wall-clock timestamps.

A text is a date only in one of three layouts: ``yyyy-MM-dd HH:mm:ss``, ``yyyy-MM-dd HH:mm``
or ``yyyy-MM-dd``, with a real calendar day and time. Other layouts (``dd/MM/yyyy``, ISO
``T`` separators, fractions, one-digit months), impossible days and words give null.

The layout check is a regular expression; the calendar check is ``try_cast`` to
``TIMESTAMP_NTZ``, which never consults the session time zone, so a daylight-saving gap
cannot shift or drop a value.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from orderlens.functions.missing import NULL_TOKENS, WHITE_SPACE

# Accepted layouts: date, date with hours and minutes, date with seconds.
DATE_TEXT_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}( [0-9]{2}:[0-9]{2}(:[0-9]{2})?)?$"


def _as_column(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_timestamp(text: Column | str) -> Column:
    """Read a date text as ``TIMESTAMP_NTZ``; null when it is not a readable date."""
    t = F.btrim(_as_column(text).cast("string"), F.lit(WHITE_SPACE))
    return F.when(t.rlike(DATE_TEXT_PATTERN), t.try_cast("timestamp_ntz"))


def is_unreadable_date(text: Column | str) -> Column:
    """True for a stored text that is neither null, a null token, nor a readable date."""
    c = _as_column(text).cast("string")
    return (
        c.isNotNull()
        & ~c.isin(*NULL_TOKENS)
        & parse_timestamp(c).isNull()
    )
