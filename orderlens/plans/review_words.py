"""The words that set unhappy buyers' comments apart from happy ones."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType


@F.pandas_udf(StringType())
def decomposed(text: pd.Series) -> pd.Series:
    """Split accented letters into letter and accent (canonical decomposition), which Spark cannot."""
    return text.str.normalize("NFD")


def complaint_words(reviews: DataFrame) -> DataFrame:
    """Per word: the unhappy (score 1 or 2) and happy (4 or 5) reviews that hold it, and their log-odds.

    Words are runs of letters in title or message, whatever their case and accents. Positive
    log-odds are typical of unhappy buyers; half a review is added to each count, so that words
    of one side only have a finite value.
    """
    score = F.col("review_score")
    text = F.lower(F.concat_ws("\n", "review_comment_title", "review_comment_message"))
    plain = F.regexp_replace(decomposed(text), r"\p{M}+", "")
    rows = reviews.where(score.isin(1, 2, 4, 5)).select(
        (score <= 2).alias("unhappy"), F.array_distinct(F.regexp_extract_all(plain, F.lit(r"\p{L}+"), 0)).alias("words")
    ).where(F.size("words") > 0)
    sides = {"unhappy_reviews": F.count_if("unhappy"), "happy_reviews": F.count_if(~F.col("unhappy"))}
    whole = rows.agg(*(n.alias(c) for c, n in sides.items())).first()
    odds = lambda c: F.log((F.col(c) + 0.5) / (whole[c] - F.col(c) + 0.5))
    words = rows.select("unhappy", F.explode("words").alias("word")).groupBy("word").agg(*(n.alias(c) for c, n in sides.items()))
    return words.withColumn("log_odds", odds("unhappy_reviews") - odds("happy_reviews"))
