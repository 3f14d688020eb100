"""Segmentation and detrending.

At each scale ``s`` a profile of ``n`` points is cut from the start into
``floor(n/s)`` non-overlapping segments ``[j*s, j*s + s - 1]``; the last
``n mod s`` points belong to no segment.  Each segment gets a local trend line
and the root mean square of the profile about it.

The trend line is an elastic-net fit of profile on position with an
unpenalised intercept and standardised regressor and response.  With one
regressor its optimum is a soft threshold, so every segment needs only its
count, mean, population variance and covariance with position -- mergeable
moments computed by one grouped aggregate over all segments of all scales and
series at once (partial aggregation runs before the shuffle).  For segment
length ``s``, position ``p = 0 .. s-1`` and profile ``Y``::

    sx = sqrt((s*s - 1) / 12)      v = var_pop(Y)      sy = sqrt(v)
    c  = covar_pop(Y, p) / sx
    g  = sign(c) * max(|c| - l1, 0) * sy / (sy + l2)     (g = 0 when sy = 0)
    slope = g / sx                 level = mean(Y) - slope * (s - 1) / 2
    rms   = sqrt(max(v - c*c, 0) + (c - g)**2)

``reg_param = 0`` gives ``g = c``: ordinary least squares.  Regressing on the
position within the segment rather than the absolute index keeps the fit exact
for arbitrarily long series.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hurstlab.functions.paramcols import Params, with_params, zero_residual_threshold
from hurstlab.operators.series import BLOCK, dealt

SCALE_KEYS = ("scale_idx", "scale")
# Segment numbers are generated in runs of this many, so no array holds all segments of a long series.
SEGMENT_RUN = 1 << 15
# This many consecutive segments of a series and scale stay together, and their RMS values are summed together.
SEGMENTS_TOGETHER = 4096


def segment_bounds(stats: DataFrame, ikeys: Sequence[str], params: Params) -> DataFrame:
    """``keys, scale_idx, scale, segment, start_idx, end_idx`` from per-series lengths ``n``.

    Scales above ``n`` give no rows; a repeated scale repeats its segments under
    each ``scale_idx``.
    """
    df, cols = with_params(stats.select(*ikeys, "n"), params, ["scales"])
    exploded = df.select(*ikeys, "n", F.posexplode(cols["scales"]).alias("scale_idx", "scale"))
    full = exploded.where(F.col("scale") <= F.col("n"))
    last = F.expr("n div scale") - 1
    runs = full.select(
        *ikeys,
        "scale_idx",
        "scale",
        last.alias("_last"),
        F.explode(F.sequence(F.lit(0).cast("long"), F.floor(last / SEGMENT_RUN))).alias("_run"),
    )
    first = F.col("_run") * SEGMENT_RUN
    segs = runs.select(
        *ikeys,
        "scale_idx",
        "scale",
        F.explode(F.sequence(first, F.least(first + SEGMENT_RUN - 1, F.col("_last")))).alias("segment"),
    )
    return segs.select(
        *ikeys,
        "scale_idx",
        "scale",
        "segment",
        (F.col("segment") * F.col("scale")).alias("start_idx"),
        (F.col("segment") * F.col("scale") + F.col("scale") - 1).alias("end_idx"),
    )


def assign_segments(profile: DataFrame, ikeys: Sequence[str], params: Params | None = None) -> DataFrame:
    """Place every profile point into its segment at each scale, dropping incomplete tails.

    Input ``keys, idx, profile`` with ``idx`` gap-free from 0 and, optionally, the
    series length ``n``.  Without ``params`` the profile has a ``scales`` column.  Output ``keys, scale_idx, scale, segment, pos, idx, profile``.
    """
    has_n = "n" in profile.columns
    if params is None:
        df, cols = profile, {"scales": F.col("scales")}
    else:
        base = profile.select(*ikeys, "idx", "profile", *(["n"] if has_n else []))
        df, cols = with_params(base, params, ["scales"])
    out = df.select(
        *ikeys,
        "idx",
        "profile",
        *(["n"] if has_n else []),
        F.posexplode(cols["scales"]).alias("scale_idx", "scale"),
    )
    out = out.withColumn("segment", F.expr("idx div scale")).withColumn(
        "pos", F.col("idx") - F.col("segment") * F.col("scale")
    )
    if has_n:
        out = out.where(F.col("segment") < F.expr("n div scale"))
    return out.select(*ikeys, "scale_idx", "scale", "segment", "pos", "idx", "profile")


def segment_moments(assigned: DataFrame, ikeys: Sequence[str]) -> DataFrame:
    """Count, mean, variance and covariance with position per segment; full segments only."""
    agg = assigned.groupBy(*ikeys, *SCALE_KEYS, "segment").agg(
        F.count(F.lit(1)).alias("_cnt"),
        F.avg("profile").alias("_mean"),
        F.var_pop("profile").alias("_var"),
        F.covar_pop("profile", "pos").alias("_cov"),
    )
    return agg.where(F.col("_cnt") == F.col("scale"))


def segments_together() -> Column:
    """The number of the run of :data:`SEGMENTS_TOGETHER` segments that a segment belongs to."""
    return F.expr(f"segment div {SEGMENTS_TOGETHER}")


def block_segment_moments(assigned: DataFrame, ikeys: Sequence[str], parts: int) -> DataFrame:
    """As :func:`segment_moments`, with the segments dealt into ``parts`` parts, so that tasks keep their size as series grow.

    ``assigned`` also has ``_block`` and is partitioned by series and block.  Moments are taken within each block
    first, and the few segments that reach over several blocks are put together afterwards.  Means are
    compared with the least mean of their segment, which keeps a constant stretch at variance 0.  Output has the column ``_run`` too.
    """
    pieces = assigned.groupBy(*ikeys, BLOCK, *SCALE_KEYS, "segment").agg(
        F.count(F.lit(1)).alias("_cnt"),
        F.avg("profile").alias("_mean"),
        F.min("profile").alias("_least"),
        F.var_pop("profile").alias("_var"),
        F.covar_pop("profile", "pos").alias("_cov"),
        F.avg("pos").alias("_pos"),
    )
    mean = F.when(F.col("_var") == 0, F.col("_least")).otherwise(F.col("_mean"))
    pieces = pieces.select(*ikeys, *SCALE_KEYS, segments_together().alias("_run"), "segment", "_cnt", mean.alias("_mean"), "_var", "_cov", "_pos")
    whole = [*ikeys, *SCALE_KEYS, "_run", "segment"]
    pieces = dealt(pieces, parts, [*ikeys, "scale", "_run"]).withColumn("_base", F.min("_mean").over(Window.partitionBy(*whole)))
    cnt, above = F.col("_cnt"), F.col("_mean") - F.col("_base")
    agg = pieces.groupBy(*whole).agg(
        F.sum("_cnt").alias("_cnt"),
        F.min("_base").alias("_base"),
        F.sum(cnt * above).alias("_above"),
        F.sum(cnt * (F.col("_var") + above * above)).alias("_squares"),
        F.sum(cnt * (F.col("_cov") + above * (F.col("_pos") - (F.col("scale") - 1) / 2))).alias("_products"),
    )
    rise = F.col("_above") / F.col("_cnt")
    return agg.where(F.col("_cnt") == F.col("scale")).select(
        *whole,
        "_cnt",
        (F.col("_base") + rise).alias("_mean"),
        F.greatest(F.col("_squares") / F.col("_cnt") - rise * rise, F.lit(0.0)).alias("_var"),
        (F.col("_products") / F.col("_cnt")).alias("_cov"),
    )


def _closed_form(moments: DataFrame, params: Params) -> tuple[DataFrame, dict]:
    df, p = with_params(moments, params, ["l1", "l2", "least_squares"])
    s = F.col("scale").cast("double")
    sx = F.sqrt((s * s - 1.0) / 12.0)
    v = F.col("_var")
    sy = F.sqrt(v)
    c = F.col("_cov") / sx
    g = F.when(sy == 0, F.lit(0.0)).otherwise(
        F.signum(c) * F.greatest(F.abs(c) - p["l1"], F.lit(0.0)) * sy / (sy + p["l2"])
    )
    return df, {"s": s, "sx": sx, "v": v, "c": c, "g": g, "least_squares": p["least_squares"]}


def segment_trend(moments: DataFrame, ikeys: Sequence[str], params: Params) -> DataFrame:
    """``keys, scale_idx, scale, segment, slope, level, intercept`` of the penalised trend line.

    ``level`` is the fitted value at the segment's first point and
    ``intercept`` the same line written on the absolute index.
    """
    df, e = _closed_form(moments, params)
    slope = e["g"] / e["sx"]
    level = F.col("_mean") - slope * (e["s"] - 1.0) / 2.0
    start = (F.col("segment") * F.col("scale")).cast("double")
    return df.select(
        *ikeys,
        *SCALE_KEYS,
        "segment",
        slope.alias("slope"),
        level.alias("level"),
        (level - slope * start).alias("intercept"),
    )


def segment_rms(moments: DataFrame, ikeys: Sequence[str], params: Params) -> DataFrame:
    """``keys, scale_idx, scale, segment, rms``: residual RMS about the trend line (divisor s).

    With least squares a residual variance at most 1e-13 of the profile
    variance is rounding noise on a straight stretch and counts as 0.
    """
    df, e = _closed_form(moments, params)
    v, c, g = e["v"], e["c"], e["g"]
    resid = v - c * c
    rms = F.sqrt(F.greatest(resid, F.lit(0.0)) + (c - g) * (c - g))
    rms = F.when(e["least_squares"] & (resid <= zero_residual_threshold() * v), F.lit(0.0)).otherwise(rms)
    return df.select(*ikeys, *SCALE_KEYS, "segment", rms.alias("rms"))
