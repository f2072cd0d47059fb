"""When a seller became slower or faster: deliveries cut into periods of steady delay."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderlens.operators.ranking import preceding_sums

#: The columns of the clean orders that are read.
COLUMNS = ("order_id", "first_seller_id", "order_delivered_customer_date", "delay_days")
#: Orders of one seller that one task adds up at a time.
BLOCK = 1 << 16
_RUN = ["seller", "start"]


def _tested(rows: DataFrame) -> DataFrame:
    """Pettitt's test of every run: its size, start, mean, best place for a cut, and p-value.

    An order's share in the test, ``2 * rank - (n + 1)``, depends on its delay alone, and delays are
    whole days. So ranks come from counts per delay, and sums over the orders before a block
    from counts per block and delay; only the orders inside a block are added up one by one.
    """
    run, share = Window.partitionBy(*_RUN), F.col("orders") * F.col("weight")
    held = rows.groupBy(*_RUN, "block", "delay").agg(F.count("*").alias("orders"))
    total = F.sum("orders").over(run)
    weights = held.groupBy(*_RUN, "delay").agg(F.sum("orders").alias("orders")).select(
        *_RUN, "delay", total.alias("size"),
        (2 * F.sum("orders").over(run.orderBy("delay")) - F.col("orders") - total).alias("weight"),
    )
    earlier = F.sum(share).over(run.orderBy("block").rangeBetween(Window.unboundedPreceding, -1))
    blocks = held.join(weights, [*_RUN, "delay"]).withColumn("before", F.coalesce(earlier, F.lit(0))).drop("orders")
    inside = F.sum("weight").over(Window.partitionBy(*_RUN, "block").orderBy("pos"))
    height = F.when(F.col("pos") < F.col("start") + F.col("size") - 1, F.struct(
        F.abs(F.col("before") + F.col("inside")).alias("k"), (-F.col("pos")).alias("pos")
    ))
    best = rows.join(blocks, [*_RUN, "block", "delay"]).withColumn("inside", inside).groupBy(*_RUN).agg(
        F.count("*").alias("orders"), F.min("at").alias("starts_at"), F.avg("delay").alias("mean_delay_days"), F.max(height).alias("cut")
    )
    n, k = F.col("orders").cast("double"), F.col("cut.k").cast("double")
    p = F.least(F.lit(1.0), 2 * F.exp(-6 * k * k / (n * n * n + n * n)))
    return best.withColumn("p_value", p).withColumn("cut", -F.col("cut.pos"))


def seller_delay_shifts(clean: DataFrame, level: float = 0.01) -> DataFrame:
    """Cut each seller's deliveries, in order of delivery, wherever their delay shifts.

    A run of orders is cut at the likeliest place if its p-value is below ``level``, and both
    parts are tested again. All runs of all sellers are tested at once, so there are as many
    passes as cuts lie within one another, and only parts of runs just cut are read again. A
    seller may hold any share of the orders: a task adds up one block of them at a time.
    """
    when = F.struct("order_delivered_customer_date", "order_id").alias("when")
    orders = clean.where("first_seller_id is not null and delay_days is not null").select(
        F.col("first_seller_id").alias("seller"), when, F.col("delay_days").alias("delay"), F.lit(1).alias("one")
    )
    block = lambda pos: F.floor(pos / BLOCK)
    rows = preceding_sums(orders, "seller", "when", "one", "pos").select(
        "seller", F.lit(0).cast("long").alias("start"), block(F.col("pos")).alias("block"), "pos", "delay",
        F.col("when.order_delivered_customer_date").alias("at"),
    )
    steady = []
    while True:
        rows = rows.checkpoint()
        runs = _tested(rows).checkpoint()
        steady.append(runs.where(F.coalesce("p_value", F.lit(1.0)) >= level))
        cuts = runs.where(F.col("p_value") < level)
        if cuts.isEmpty():
            break
        spanned = F.sequence(block(F.col("start")), block(F.col("start") + F.col("orders") - 1))
        rows = rows.join(cuts.select(*_RUN, "cut", F.explode(spanned).alias("block")), [*_RUN, "block"]).withColumn(
            "start", F.when(F.col("pos") > F.col("cut"), F.col("cut") + 1).otherwise(F.col("start"))
        ).drop("cut")
    period = F.row_number().over(Window.partitionBy("seller").orderBy("start"))
    return reduce(DataFrame.union, steady).select(
        F.col("seller").alias("first_seller_id"), period.alias("period"), "starts_at", "orders", "mean_delay_days", "p_value"
    )
