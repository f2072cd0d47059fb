"""Sets of product categories that the same people buy."""

from __future__ import annotations

import math

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.functions.missing import WHITE_SPACE


def categories_per_person(headers: DataFrame, buyers: DataFrame, items: DataFrame, products: DataFrame) -> DataFrame:
    """``person`` and the distinct ``categories`` of everything they ordered.

    Rows shrink before each join: first to an order's categories, then to a buyer's.
    """
    name = F.lower(F.btrim("product_category_name", F.lit(WHITE_SPACE)))
    named = products.select("product_id", name.alias("category")).where("category <> ''")
    per_order = items.select("order_id", "product_id").join(named, "product_id").select("order_id", "category").distinct()
    per_buyer = per_order.join(headers.select("order_id", "customer_id").distinct(), "order_id").select("customer_id", "category").distinct()
    people = buyers.select("customer_id", F.col("customer_unique_id").alias("person")).dropna()
    return per_buyer.join(people, "customer_id").groupBy("person").agg(F.collect_set("category").alias("categories"))


def bought_together(baskets: DataFrame, least_people: int = 3, one_in: int = 10_000) -> DataFrame:
    """Every set of two or more ``categories`` that enough people bought, with its lift.

    Enough is ``least_people`` and one in ``one_in`` of all people. The search (FP-growth) grows
    sets from frequent ones only. A lift above 1 means that the set is bought more often than
    its categories would meet by chance.
    """
    baskets = baskets.select("categories").persist()
    people = baskets.count()
    least = max(least_people, math.ceil(people / one_in))
    # Half a person less, so that rounding cannot ask for one more; 1 is the largest share allowed.
    share = min(1.0, (least - 0.5) / max(people, 1))
    sets = FPGrowth(itemsCol="categories", minSupport=share).fit(baskets).freqItemsets.where(F.col("freq") >= least).checkpoint()
    baskets.unpersist()
    single = sets.where(F.size("items") == 1).select(F.col("items")[0].alias("item"), (F.col("freq") / people).alias("alone"))
    several = sets.where(F.size("items") > 1).select(F.array_sort("items").alias("categories"), F.col("freq").alias("people"))
    return several.withColumn("item", F.explode("categories")).join(single, "item").groupBy("categories", "people").agg(
        F.product("alone").alias("chance")
    ).select("categories", "people", (F.col("people") / people).alias("share"), (F.col("people") / people / F.col("chance")).alias("lift"))
