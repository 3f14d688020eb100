"""Exact medians of groups too large for one task: count by range, then rank only the range that holds the middle."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hurstlab.functions.columns import join_on_keys


def medians(rows: DataFrame, keys: Sequence[str], value: str, range_width: float) -> DataFrame:
    """``keys, median`` of the non-NULL values; the mean of the two middle ones where their number is even.

    Values are counted in ranges of ``range_width``.  Equal values are counted together, so ties need no room.
    A NULL key is a group of its own; groups without a value give no row.
    """
    ranged = rows.where(F.col(value).isNotNull()).select(*keys, value, F.floor(F.col(value) / range_width).cast("long").alias("_range"))
    counts = ranged.groupBy(*keys, "_range").agg(F.count(F.lit(1)).alias("_cnt"))
    before = Window.partitionBy(*keys).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    counts = counts.select("*", F.coalesce(F.sum("_cnt").over(before), F.lit(0)).alias("_before"), F.sum("_cnt").over(Window.partitionBy(*keys)).alias("_n"))
    low, high = F.expr("(_n + 1) div 2"), F.expr("(_n + 2) div 2")
    middle = counts.where((F.col("_before") < high) & (F.col("_before") + F.col("_cnt") >= low)).drop("_cnt")
    held = join_on_keys(ranged, middle, [*keys, "_range"]).groupBy(*keys, "_range", "_before", "_n", value).agg(F.count(F.lit(1)).alias("_cnt"))
    upto = Window.partitionBy(*keys, "_range").orderBy(value).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    held = held.withColumn("_upto", F.col("_before") + F.sum("_cnt").over(upto))

    def ranked(rank: F.Column) -> F.Column:
        return F.max(F.when((F.col("_upto") >= rank) & (F.col("_upto") - F.col("_cnt") < rank), F.col(value)))

    return held.groupBy(*keys).agg(((ranked(low) + ranked(high)) / 2).alias("median"))
