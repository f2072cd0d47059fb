"""Missing-value handling: NaN and textual null tokens become SQL NULL."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Texts that the loading job reads as missing (the pandas CSV reader's default list).
NULL_TOKENS = (
    "", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan", "1.#IND",
    "1.#QNAN", "<NA>", "N/A", "NA", "NULL", "NaN", "None", "n/a", "nan", "null",
)

#: Characters that count as white space around a value.
WHITE_SPACE = " \t\n\x0b\f\r"


def nan_to_null(c: Column | str) -> Column:
    """NaN is a value in Spark; treat it as missing, as the analyses do."""
    col = F.col(c) if isinstance(c, str) else c
    return F.when(~F.isnan(col), col)


def null_tokens_to_null(c: Column | str) -> Column:
    """Turn an exact null token into NULL; other texts stay as stored."""
    col = F.col(c) if isinstance(c, str) else c
    return F.when(~col.isin(*NULL_TOKENS), col)
