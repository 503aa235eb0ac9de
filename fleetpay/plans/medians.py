"""Exact medians of amounts per group, without one task for each group."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def medians(df: DataFrame, amount: str, *keys: str) -> DataFrame:
    """``median`` (double) of the money column ``amount`` per group of ``keys``.

    Equal amounts are counted first.  The counts of each range of 100 units of
    money show which ranges hold the middle of a group, and only those are
    sorted.  A range has at most 10,000 different amounts, so no task holds
    all rows of a large group.  Nulls in ``amount`` or a key are left out.
    """
    counts = df.groupBy(*keys, F.floor(F.col(amount) / 100).alias("range"), F.col(amount).alias("value")).agg(
        F.count(F.col(amount)).alias("n")).filter("value is not null")
    group = Window.partitionBy(*keys)
    ranges = counts.groupBy(*keys, "range").agg(F.sum("n").alias("held")).select(
        *keys, "range", F.sum("held").over(group).alias("total"),
        (F.sum("held").over(group.orderBy("range")) - F.col("held")).alias("before"), "held")
    # Places of the two middle rows, counted from 1; the same row if their number is odd.
    low, high = F.expr("(total + 1) div 2"), F.expr("total div 2 + 1")
    middle = ranges.filter((F.col("before") < high) & (F.col("before") + F.col("held") >= low)).drop("held")
    upto = F.col("before") + F.sum("n").over(Window.partitionBy(*keys, "range").orderBy("value"))
    rows = counts.join(middle, [*keys, "range"]).withColumn("upto", upto)
    rows = rows.filter((F.col("upto") - F.col("n") < high) & (F.col("upto") >= low))
    return rows.groupBy(*keys).agg(
        ((F.min("value").cast("double") + F.max("value").cast("double")) / 2).alias("median"))
