"""One name for every spelling of a city."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderlens.functions.missing import WHITE_SPACE
from orderlens.plans.review_words import decomposed


def city_spellings(buyers: DataFrame, sellers: DataFrame, geolocation: DataFrame) -> DataFrame:
    """Map each ``state`` and ``spelling`` to the ``city`` name that most rows use for that place.

    Case, accents, punctuation and spacing do not tell two places apart; the state does. Rows are
    counted per spelling first, and only spellings are compared.
    """
    rows = [
        t.select(F.col(f"{of}_state").alias("state"), F.col(f"{of}_city").alias("spelling"))
        for t, of in ((buyers, "customer"), (sellers, "seller"), (geolocation, "geolocation"))
    ]
    counted = rows[0].union(rows[1]).union(rows[2]).groupBy("state", "spelling").agg(F.count("*").alias("spelling_rows"))
    plain = F.regexp_replace(decomposed(F.lower("spelling")), r"\p{M}+", "")
    place, name = ["state", "reduced"], F.btrim("spelling", F.lit(WHITE_SPACE))
    named = counted.withColumns({"reduced": F.trim(F.regexp_replace(plain, r"[^\p{L}\p{Nd}]+", " ")), "name": name}).withColumn(
        "uses", F.sum("spelling_rows").over(Window.partitionBy(*place, "name"))
    )
    best = F.min(F.struct(-F.col("uses"), F.col("name").alias("name"))).over(Window.partitionBy(*place))
    return named.select("state", "spelling", "spelling_rows", F.when(F.col("reduced") != "", best["name"]).alias("city"))
