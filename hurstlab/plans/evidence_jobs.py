"""How far a series' estimates can be trusted: other methods, confidence, regimes, even times, and known signals."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hurstlab.functions.keys import decode_keys
from hurstlab.operators.analysis import RESULT_COLUMNS, Analysis, analyze
from hurstlab.operators.fit import series_base
from hurstlab.operators.periodogram import spectral_hurst
from hurstlab.operators.regimes import steady_regimes
from hurstlab.operators.series import dealt, reading_parts, scan_series
from hurstlab.operators.uniform import evenly_spaced
from hurstlab.operators.wavelet import leader_cumulants
from hurstlab.params import DEFAULT_PARAMS, SHORT_SCALES, AnalysisParams
from hurstlab.plans.series_jobs import SERIES_KEY, readings, samples_analysis
from hurstlab.sources.tables import read_table

STRETCH = 1024
RESAMPLINGS = 200
# The limits leave out the four least and the four greatest of 200 resampled exponents.
LIMIT_RANK = 5
DRAW_RUN = 1 << 15
# This many consecutive stretches of a series stay together while redraws are added up.
STRETCHES_TOGETHER = 512


def wavelet_leader_cumulants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Is a series multifractal?  ``series_id, n, c1, c2`` from the wavelet leaders of its profile.

    ``c2`` is near 0 for a monofractal series and negative for a multifractal one.  Both are NULL for a bad
    series and for one too short or too flat to have a leader on every fitted level.
    """
    a = samples_analysis(readings(spark, data_dir))
    out = a.stats.select(*a.ikeys, "n").join(leader_cumulants(a.profile, a.ikeys), a.ikeys, "left")
    return decode_keys(out, a.keys)


def spectral_cross_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Does the power at low frequencies agree with the fluctuation analysis?

    ``series_id, n, hurst, hurst_spectral, difference``.  A trend or spikes move the two estimates apart.  The
    spectral one is NULL for bad series, for those shorter than 1,024 readings and where a power is zero.
    """
    a = samples_analysis(readings(spark, data_dir))
    long = a.profile.where(F.col("n") >= STRETCH).select(*a.ikeys, "idx", "centered", "n")
    out = a.hurst.select(*a.ikeys, "n", "hurst").join(spectral_hurst(long, a.ikeys), a.ikeys, "left")
    return decode_keys(out.withColumn("difference", F.col("hurst_spectral") - F.col("hurst")), a.keys)


def regime_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """When did a series change its scaling behaviour?

    ``series_id, regime, first_seq, last_seq, n_stretches, mean_hurst``.  Every 1,024 readings are analysed
    alone on short scales; their exponents are split into regimes of steady value
    (:func:`~hurstlab.operators.regimes.steady_regimes`).  A task holds one exponent for each 1,024 readings of a series.
    """
    samples = readings(spark, data_dir)
    parts = reading_parts(samples)
    scan = scan_series(samples, SERIES_KEY, "seq", "value", dedup_on=["sample_id"], parts=parts)
    rows = decode_keys(scan.indexed(good_only=True), scan.keys)
    rows = rows.withColumn("stretch", F.expr(f"idx div {STRETCH}")).where(f"stretch < n div {STRETCH}").select(SERIES_KEY, "stretch", "idx", "seq", "value")
    keys = [SERIES_KEY, "stretch"]
    hurst = analyze(rows, keys, "idx", "value", AnalysisParams(**SHORT_SCALES), parts=parts).out("hurst").where("hurst is not null")
    extent = rows.groupBy(*keys).agg(F.min("seq").alias("first_seq"), F.max("seq").alias("last_seq"))

    def split(table: pa.Table) -> pa.Table:
        table = table.sort_by("stretch")
        values = table["hurst"].to_numpy()
        starts = np.array(steady_regimes(values))
        sizes = np.diff(np.append(starts, len(values)))
        return pa.table({
            SERIES_KEY: table[SERIES_KEY].take(starts), "regime": pa.array(np.arange(len(starts), dtype=np.int32)),
            "first_seq": table["first_seq"].take(starts), "last_seq": table["last_seq"].take(starts + sizes - 1),
            "n_stretches": sizes, "mean_hurst": np.add.reduceat(values, starts) / sizes})

    stretches = hurst.select(*keys, "hurst").join(extent, keys)
    return stretches.groupBy(SERIES_KEY).applyInArrow(
        split, f"{SERIES_KEY} long, regime int, first_seq long, last_seq long, n_stretches long, mean_hurst double")


def redrawn_stretches(a: Analysis) -> DataFrame:
    """``keys, r, n0.., s0..``: the segments' number and sum of squares at each scale, for every stretch that a redraw draws.

    A segment belongs to the stretch in which it ends.  Draws follow from a hash, and are the same in every run.  Draws and
    sums meet by runs of stretches: a task then adds up the redraws of a few series, not of all.
    """
    scales = DEFAULT_PARAMS.scales
    lengths = a.stats.where((F.col("n_bad") == 0) & (F.col("n") >= 2 * STRETCH)).select(*a.ikeys, F.expr(f"n div {STRETCH}").alias("_stretches"))
    stretch = F.least(F.expr(f"(segment * scale + scale - 1) div {STRETCH}"), F.col("_stretches") - 1)
    at = [F.col("scale_idx") == i for i in range(len(scales))]
    square = F.col("rms") * F.col("rms")
    sums = a.rms.join(lengths, a.ikeys).groupBy(*a.ikeys, stretch.alias("_stretch")).agg(
        *[F.count(F.when(c, 1)).alias(f"n{i}") for i, c in enumerate(at)], *[F.coalesce(F.sum(F.when(c, square)), F.lit(0.0)).alias(f"s{i}") for i, c in enumerate(at)])
    draws = lengths.withColumn("r", F.explode(F.sequence(F.lit(1), F.lit(RESAMPLINGS))))
    draws = draws.withColumn("_run", F.explode(F.expr(f"sequence(1L, _stretches, {DRAW_RUN}L)")))
    draws = dealt(draws, a.parts, [*a.ikeys, "r", "_run"])
    draws = draws.withColumn("_i", F.explode(F.expr(f"sequence(_run, least(_run + {DRAW_RUN - 1}, _stretches))")))
    digest = F.sha2(F.concat_ws(":", a.keys[0], "r", "_i").cast("binary"), 256)
    drawn = F.conv(F.substring(digest, 1, 15), 16, 10).cast("long") % F.col("_stretches")
    rows = draws.select(*a.ikeys, "r", drawn.alias("_stretch")).unionByName(sums, allowMissingColumns=True)
    rows = dealt(rows.withColumn("_together", F.expr(f"_stretch div {STRETCHES_TOGETHER}")), a.parts, [*a.ikeys, "_together"])
    columns = [f"{c}{i}" for c in "ns" for i in range(len(scales))]
    met = rows.groupBy(*a.ikeys, "_together", "_stretch").agg(F.collect_list("r").alias("_r"), *[F.max(c).alias(c) for c in columns])
    return met.select(*a.ikeys, F.explode("_r").alias("r"), *columns)


def resampled_hurst(a: Analysis) -> DataFrame:
    """``keys, r, h``: the Hurst exponent of ``RESAMPLINGS`` redraws of each series' stretches of 1,024 readings.

    The sums of a stretch stand in one row, so a redraw only adds up the rows that it draws (:func:`redrawn_stretches`).
    """
    scales = DEFAULT_PARAMS.scales
    total = redrawn_stretches(a).groupBy(*a.ikeys, "r").agg(*[F.sum(f"{c}{i}").alias(f"{c}{i}") for c in "ns" for i in range(len(scales))])
    x = np.log(np.array(scales, float))
    weights = (x - x.mean()) / ((x - x.mean()) ** 2).sum()
    # The slope of log F2 is a fixed weighted sum; F2 is the root of the mean square, hence the half.
    h = sum((F.lit(float(w / 2)) * F.log(F.try_divide(f"s{i}", f"n{i}")) for i, w in enumerate(weights)), F.lit(0.0))
    return total.select(*a.ikeys, "r", h.alias("h"))


def hurst_confidence(spark: SparkSession, data_dir: str) -> DataFrame:
    """How certain is a series' Hurst exponent?  ``series_id, hurst, hurst_se, hurst_low, hurst_high``.

    Standard error and 95 % limits from 200 redraws of the series' stretches; NULL for series without an exponent
    or with fewer than two stretches.
    """
    a = samples_analysis(readings(spark, data_dir))
    spread = resampled_hurst(a).groupBy(*a.ikeys).agg(
        F.count("h").alias("_n"), F.stddev_samp("h").alias("hurst_se"), F.sort_array(F.collect_list("h")).alias("_h"))
    ends = {"hurst_se": F.col("hurst_se"), "hurst_low": F.get("_h", F.lit(LIMIT_RANK - 1)), "hurst_high": F.get("_h", F.lit(RESAMPLINGS - LIMIT_RANK))}
    known = F.col("hurst").isNotNull() & (F.col("_n") == RESAMPLINGS)
    out = a.hurst.select(*a.ikeys, "hurst").join(spread, a.ikeys, "left")
    return decode_keys(out.select(*a.ikeys, "hurst", *[F.when(known, c).alias(n) for n, c in ends.items()]), a.keys)


def uniform_time_analysis(spark: SparkSession, data_dir: str) -> DataFrame:
    """``series_id, n, n_scales, hurst, mse, r2, width`` after interpolating each series at even times.

    The analysis presumes evenly spaced readings; sensors with gaps and drifting clocks do not deliver them.
    Estimates are also NULL where all readings are equal or have one time.
    """
    timed = readings(spark, data_dir).select(SERIES_KEY, F.unix_micros("ts").alias("micros"), "value", "sample_id")
    parts = reading_parts(timed)
    scan = scan_series(timed, SERIES_KEY, "micros", "value", dedup_on=["sample_id"], parts=parts)
    even = decode_keys(evenly_spaced(scan), scan.keys)
    # An interpolated series has as many values as readings, so it need not be made once more to be counted.
    lengths = decode_keys(scan.stats.where("n_bad = 0").select(*scan.ikeys, "n"), scan.keys)
    found = analyze(even, SERIES_KEY, "idx", "value", parts=parts, lengths=lengths).results.drop("n", "n_scales")
    varied = scan.blocked.groupBy(*scan.ikeys).agg((F.min("value") < F.max("value")).alias("_varied"))
    # Without the mean this needs the same totals of blocks as the interpolation does, and Spark makes them once for both.
    base = series_base(scan.stats.drop("mean"), scan.ikeys, DEFAULT_PARAMS)
    out = base.join(found, scan.ikeys, "left").join(varied, scan.ikeys)
    estimates = [F.when(F.col("_good") & F.col("_varied"), F.col(c)).alias(c) for c in RESULT_COLUMNS[2:]]
    return decode_keys(out.select(*scan.ikeys, "n", "n_scales", *estimates), scan.keys)


def estimator_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """How closely does the analysis recover known exponents?

    ``exponent, amplitude, n, n_runs, n_estimated, bias, rmse, bias_ls, rmse_ls`` over recorded runs of fractional
    Gaussian noise, with default and with least-squares detrending.  Both share one pass over the readings.
    """
    runs = read_table(spark, data_dir, "calibration_runs")
    a = analyze(read_table(spark, data_dir, "calibration_samples"), "run_id", "idx", "value", dedup_on=["idx"])
    plain = Analysis(a.keys, a.ikeys, DEFAULT_PARAMS.with_(reg_param=0.0), a.stats, a.profile)
    plain.__dict__["moments"] = a.moments
    rows = runs.join(a.out("hurst").select("run_id", "n", "hurst"), "run_id", "left")
    rows = rows.join(plain.out("hurst").select("run_id", F.col("hurst").alias("hurst_ls")), "run_id", "left")
    both = F.col("hurst").isNotNull() & F.col("hurst_ls").isNotNull()
    error, error_ls = (F.when(both, F.col(c) - F.col("exponent")) for c in ("hurst", "hurst_ls"))
    return rows.withColumn("n", F.coalesce("n", F.lit(0).cast("long"))).groupBy("exponent", "amplitude", "n").agg(
        F.count(F.lit(1)).alias("n_runs"), F.count(F.when(both, 1)).alias("n_estimated"),
        F.avg(error).alias("bias"), F.sqrt(F.avg(error * error)).alias("rmse"),
        F.avg(error_ls).alias("bias_ls"), F.sqrt(F.avg(error_ls * error_ls)).alias("rmse_ls"))
