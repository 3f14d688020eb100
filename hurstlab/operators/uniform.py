"""Bring irregular readings to evenly spaced times by linear interpolation."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hurstlab.operators.series import BLOCK, SeriesScan

# Values of a long gap are made in runs of this many, so that no array holds all of them.
RUN = 1 << 15
WHOLE = "decimal(38,0)"


def evenly_spaced(scan: SeriesScan) -> DataFrame:
    """``keys, idx, value``: n values of every good series at even times from its first reading to its last.

    The scan is ordered by time in whole units.  Readings of equal time count as one point with their mean.
    A series whose readings all have one time gives no row.  Each point makes the values from its own time up to
    the next point's; places are counted in whole numbers, so a value at a point's time is that point's.
    """
    keys, at = scan.ikeys, scan.order_by
    points = scan.blocked.groupBy(*keys, BLOCK, at).agg(F.avg(scan.value).alias("_v"))
    begins = points.groupBy(*keys, BLOCK).agg(F.min(at).alias("_first"), F.min_by("_v", at).alias("_fv"), F.max(at).alias("_last"))
    by_block, whole = Window.partitionBy(*keys).orderBy(BLOCK), Window.partitionBy(*keys)
    ranges = begins.select(*keys, BLOCK, F.lead("_first").over(by_block).alias("_nt"), F.lead("_fv").over(by_block).alias("_nv"),
                           F.min("_first").over(whole).alias("_a"), F.max("_last").over(whole).alias("_b"))
    good = scan.stats.where("n_bad = 0").select(*keys, "n")
    rows = points.join(ranges.join(good, keys).where("_a < _b").hint("shuffle_hash"), [*keys, BLOCK])
    within = Window.partitionBy(*keys, BLOCK).orderBy(at)
    rows = rows.select(*keys, "_v", "_a", "_b", "n", F.col(at).alias("_t"),
                       F.coalesce(F.lead(at).over(within), "_nt").alias("_to"), F.coalesce(F.lead("_v").over(within), "_nv").alias("_tv"))

    def place(t: str) -> F.Column:
        """The first place at or after a time."""
        return F.expr(f"cast((cast({t} - _a as {WHOLE}) * (n - 1) + (_b - _a - 1)) div (_b - _a) as bigint)")

    rows = rows.withColumn("_k", place("_t")).withColumn("_end", F.when(F.col("_to").isNull(), F.col("n")).otherwise(place("_to"))).where("_k < _end")
    runs = rows.withColumn("_from", F.explode(F.expr(f"sequence(_k, _end - 1, {RUN}L)")))
    values = runs.withColumn("idx", F.explode(F.expr(f"sequence(_from, least(_from + {RUN - 1}, _end - 1))")))
    past = F.expr(f"cast(cast(idx as {WHOLE}) * (_b - _a) - cast(_t - _a as {WHOLE}) * (n - 1) as double)") / (F.col("n") - 1)
    moved = F.col("_v") + (F.col("_tv") - F.col("_v")) * past / (F.col("_to") - F.col("_t"))
    return values.select(*keys, "idx", F.when(past == 0, F.col("_v")).otherwise(moved).alias("value"))
