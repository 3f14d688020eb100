"""Jobs over results delivered by other systems: profiles, fluctuation records and point sets.

Delivered tables may repeat a row (an exact copy); copies count once where the
job says so.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hurstlab.functions.columns import finite, round_doubles
from hurstlab.functions.grids import q_grid_column
from hurstlab.functions.paramcols import KeyedParams
from hurstlab.operators import spectrum
from hurstlab.operators.analysis import analyze_profile
from hurstlab.operators.fit import power_law_aggregates, power_law_estimates
from hurstlab.params import DEFAULT_PARAMS
from hurstlab.sources.profiles import valid_profiles
from hurstlab.sources.tables import output_dir, read_table, written


def power_law_fit(spark: SparkSession, data_dir: str, digits: int | None = None) -> DataFrame:
    """Power-law fit of every point set of ``loglog_points``, with and without intercept.

    Every row counts, repeats included; base 2.  Columns ``fit_id, n_points,
    slope, intercept, r2, mse`` and ``slope_0, r2_0, mse_0`` for the fit through
    the origin.
    """
    pts = read_table(spark, data_dir, "loglog_points")
    agg = pts.groupBy("fit_id").agg(*power_law_aggregates(F.col("x"), F.col("y"), F.lit(2.0)))
    with_i = power_law_estimates(F.lit(True))
    no_i = power_law_estimates(F.lit(False))
    out = agg.select(
        "fit_id",
        F.col("_n").cast("long").alias("n_points"),
        with_i["slope"].alias("slope"),
        with_i["intercept"].alias("intercept"),
        with_i["r2"].alias("r2"),
        with_i["mse"].alias("mse"),
        no_i["slope"].alias("slope_0"),
        no_i["r2"].alias("r2_0"),
        no_i["mse"].alias("mse_0"),
    )
    return round_doubles(out, digits)


def _fluctuation_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """``fluctuation_points`` with copies (equal curve_id, scale_idx) counted once."""
    fp = read_table(spark, data_dir, "fluctuation_points")
    one = fp.groupBy("curve_id", "scale_idx").agg(
        F.first(F.struct("scale", "f2", "fq", "q_min", "q_max")).alias("r")
    )
    return one.select("curve_id", "scale_idx", "r.*")


def fluctuation_hurst(spark: SparkSession, data_dir: str, digits: int | None = None) -> DataFrame:
    """``curve_id, n_scales, hurst, mse, r2``: power-law fit of delivered F2 against scale."""
    rows = _fluctuation_rows(spark, data_dir)
    agg = rows.groupBy("curve_id").agg(*power_law_aggregates(F.col("scale"), F.col("f2"), F.lit(2.0)))
    est = power_law_estimates(F.lit(True))
    out = agg.select(
        "curve_id",
        F.col("_n").cast("int").alias("n_scales"),
        est["slope"].alias("hurst"),
        est["mse"].alias("mse"),
        est["r2"].alias("r2"),
    )
    return round_doubles(out, digits)


def fluctuation_spectrum(spark: SparkSession, data_dir: str, digits: int | None = None) -> DataFrame:
    """Generalised Hurst exponents and spectrum of every delivered fluctuation curve.

    A curve's q grid has as many points as its longest ``fq`` list.  A curve is
    damaged when a list is shorter, an entry is not positive or not finite, it
    has fewer than two scales, or its q grid is unusable; damaged curves get NULL
    width and spectrum.
    """
    rows = _fluctuation_rows(spark, data_dir)
    curves = rows.groupBy("curve_id").agg(
        F.count(F.lit(1)).cast("int").alias("n_scales"),
        F.max(F.size("fq")).cast("int").alias("q_count"),
        F.min(F.size("fq")).alias("_min_len"),
        F.max(F.exists("fq", lambda v: ~finite(v) | (v <= 0)).cast("int")).alias("_bad_entry"),
        F.first("q_min").alias("q_min"),
        F.first("q_max").alias("q_max"),
    )
    curves = curves.withColumn("_grid", q_grid_column(F.col("q_min"), F.col("q_max"), F.col("q_count")))
    damaged = (
        (F.col("_min_len") < F.col("q_count"))
        | (F.col("_bad_entry") == 1)
        | (F.col("n_scales") < 2)
        | F.col("_grid.qs").isNull()
    )
    curves = curves.withColumn("damaged", damaged)
    good = curves.where(~F.col("damaged")).select(
        "curve_id", F.col("_grid.qs").alias("qs"), F.col("_grid.step").alias("q_step")
    )
    pts = rows.join(good.select("curve_id"), "curve_id", "left_semi").select(
        "curve_id", "scale", F.posexplode("fq").alias("q_idx", "fq")
    )
    agg = pts.groupBy("curve_id", "q_idx").agg(*power_law_aggregates(F.col("scale"), F.col("fq"), F.lit(2.0)))
    h = agg.select("curve_id", "q_idx", power_law_estimates(F.lit(True))["slope"].alias("h"))
    grid = good.select("curve_id", F.posexplode("qs").alias("q_idx", "q"))
    gh = grid.join(h, ["curve_id", "q_idx"], "left")
    params = KeyedParams(good.select("curve_id", "q_step"), ("curve_id",))
    tau = spectrum.mass_exponent(gh, ["curve_id"])
    spec = spectrum.singularity_spectrum(spectrum.singularity_strength(tau, ["curve_id"], params), ["curve_id"])
    summary = spectrum.spectrum_summary(spec, ["curve_id"])
    out = curves.join(summary, "curve_id", "left").select(
        "curve_id",
        "n_scales",
        "q_count",
        "damaged",
        F.when(~F.col("damaged"), F.col("width")).alias("width"),
        F.when(~F.col("damaged"), F.col("spectrum")).alias("spectrum"),
    )
    return round_doubles(out, digits)


def from_profile(
    spark: SparkSession, data_dir: str, digits: int | None = None, rejected: str | None = None
) -> DataFrame:
    """``profile_id, idx, profile``: points of every valid delivered profile, values unchanged.

    Rejected profiles are listed, with the reason, in the table ``rejected``
    (default: a new folder per run).
    """
    points, bad = valid_profiles(read_table(spark, data_dir, "profile_points"))
    written(bad, output_dir(spark, rejected, "rejected_profiles"))
    return round_doubles(points, digits)


def _profile_analysis(spark: SparkSession, data_dir: str):
    points, _ = valid_profiles(read_table(spark, data_dir, "profile_points"))
    return analyze_profile(points, "profile_id", DEFAULT_PARAMS)


def profile_fluctuation_table(spark: SparkSession, data_dir: str, digits: int | None = None) -> DataFrame:
    """``profile_id, scale_idx, scale, n_segments, f2, fq`` of every valid delivered profile."""
    return round_doubles(_profile_analysis(spark, data_dir).out("fluctuations"), digits)


def profile_hurst(spark: SparkSession, data_dir: str, digits: int | None = None) -> DataFrame:
    """``profile_id, n, n_scales, hurst, mse, r2, width`` of every valid delivered profile."""
    return round_doubles(_profile_analysis(spark, data_dir).out("results"), digits)
