"""Analysis jobs over the landed sensor readings (the ``samples`` table).

A reading is a distinct ``sample_id`` (redelivered copies count once); a series
is all readings of one ``series_id``, ordered by ``seq``.  Every job takes the
folder holding the tables and returns a DataFrame; doubles keep full precision
unless ``digits`` asks for rounding.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hurstlab.functions.columns import round_doubles, utc_day
from hurstlab.functions.keys import decode_keys, encode_keys
from hurstlab.functions.paramcols import literal_columns
from hurstlab.operators.analysis import Analysis, analyze, analyze_profile
from hurstlab.operators.fit import CROSSOVER_COLUMNS, crossovers, series_estimates
from hurstlab.operators.series import dealt, reading_parts, scan_series
from hurstlab.params import DEFAULT_PARAMS, SHORT_SCALES, WIDE_Q, AnalysisParams
from hurstlab.sources.tables import output_dir, read_table, written

SERIES_KEY = "series_id"
# A reading is late when it landed more than this long after its measurement time.
LATE_AFTER = "INTERVAL 1 HOUR"
ROLLING_WINDOW = 4096
ROLLING_STEP = 1024
SHUFFLED_COPIES = 10
# Shuffled copies of a series of at most this many readings are made in one task.
SHORT_SERIES = 1 << 16


def readings(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "samples")


def samples_analysis(samples: DataFrame, params: AnalysisParams = DEFAULT_PARAMS, keys=(SERIES_KEY,)) -> Analysis:
    """The analysis of every series of ``samples`` (copies dropped, ordered by ``seq``)."""
    return analyze(samples, list(keys), "seq", "value", params, dedup_on=["sample_id"], parts=reading_parts(samples))


def dedup_samples(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """One row per distinct ``sample_id``, all columns unchanged (NULL, NaN and infinities kept).

    With ``output`` the curated table is written there (replacing earlier output).
    """
    out = readings(spark, data_dir).dropDuplicates(["sample_id"])
    if output:
        out.write.mode("overwrite").parquet(output)
        return spark.read.parquet(output)
    return out


def index_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """``series_id, idx, seq, value``: readings numbered 0 .. n-1 by ``seq``, however its values are spread."""
    samples = readings(spark, data_dir)
    scan = scan_series(samples, SERIES_KEY, "seq", "value", dedup_on=["sample_id"], split_rounds=2, parts=reading_parts(samples))
    out = scan.indexed().select(*scan.ikeys, "idx", "seq", "value")
    return decode_keys(out, scan.keys)


def series_stats(spark: SparkSession, data_dir: str, digits: int | None = None) -> DataFrame:
    """``series_id, n, n_bad, mean`` over all readings of every series."""
    a = samples_analysis(readings(spark, data_dir))
    return round_doubles(a.out("stats"), digits)


def center_series(spark: SparkSession, data_dir: str, digits: int | None = None) -> DataFrame:
    """``series_id, idx, centered``; bad series give no rows."""
    a = samples_analysis(readings(spark, data_dir))
    return round_doubles(decode_keys(a.profile.select(*a.ikeys, "idx", "centered"), a.keys), digits)


def build_profile(spark: SparkSession, data_dir: str, digits: int | None = None) -> DataFrame:
    """``series_id, idx, profile``: running sum of mean-centred values; bad series give no rows."""
    a = samples_analysis(readings(spark, data_dir))
    return round_doubles(decode_keys(a.profile.select(*a.ikeys, "idx", "profile"), a.keys), digits)


def segment_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """``series_id, scale_idx, scale, segment, start_idx, end_idx`` on the default grid."""
    return samples_analysis(readings(spark, data_dir)).out("bounds")


def assign_segments(spark: SparkSession, data_dir: str, digits: int | None = None) -> DataFrame:
    """``series_id, scale_idx, scale, segment, pos, idx, profile`` for points in full segments."""
    return round_doubles(samples_analysis(readings(spark, data_dir)).out("assigned"), digits)


def segment_trend(spark: SparkSession, data_dir: str, digits: int | None = None) -> DataFrame:
    """``series_id, scale_idx, scale, segment, slope, level, intercept`` (default penalty)."""
    return round_doubles(samples_analysis(readings(spark, data_dir)).out("trend"), digits)


def segment_rms(spark: SparkSession, data_dir: str, digits: int | None = None) -> DataFrame:
    """``series_id, scale_idx, scale, segment, rms`` (default penalty)."""
    return round_doubles(samples_analysis(readings(spark, data_dir)).out("rms"), digits)


def fluctuation_f2(spark: SparkSession, data_dir: str, digits: int | None = None) -> DataFrame:
    """``series_id, scale_idx, scale, n_segments, f2`` at every scale with a full segment."""
    return round_doubles(samples_analysis(readings(spark, data_dir)).out("f2"), digits)


def fluctuation_fq(spark: SparkSession, data_dir: str, digits: int | None = None) -> DataFrame:
    """``series_id, scale_idx, scale, q_idx, q, fq`` for every default q."""
    return round_doubles(samples_analysis(readings(spark, data_dir)).out("fq"), digits)


def fluctuation_f0(spark: SparkSession, data_dir: str, digits: int | None = None) -> DataFrame:
    """``series_id, scale_idx, scale, f0``: the geometric-mean fluctuation."""
    return round_doubles(samples_analysis(readings(spark, data_dir)).out("f0"), digits)


def fluctuation_table(
    spark: SparkSession, data_dir: str, digits: int | None = None, output: str | None = None
) -> DataFrame:
    """``series_id, scale_idx, scale, n_segments, f2, fq``: one record per scale, ``fq`` in q order.

    With ``output`` the table is written there for reuse by later fits.
    """
    out = round_doubles(samples_analysis(readings(spark, data_dir)).out("fluctuations"), digits)
    if output:
        out.write.mode("overwrite").parquet(output)
        return spark.read.parquet(output)
    return out


def hurst_exponent(spark: SparkSession, data_dir: str, digits: int | None = None) -> DataFrame:
    """``series_id, n, n_scales, hurst, mse, r2`` for every series."""
    return round_doubles(samples_analysis(readings(spark, data_dir)).out("hurst"), digits)


def generalized_hurst(spark: SparkSession, data_dir: str, digits: int | None = None) -> DataFrame:
    """``series_id, q_idx, q, h`` for every series and default q."""
    return round_doubles(samples_analysis(readings(spark, data_dir)).out("generalized_hurst"), digits)


def mass_exponent(spark: SparkSession, data_dir: str, digits: int | None = None) -> DataFrame:
    """``series_id, q_idx, q, h, tau`` with ``tau = q*h - 1``."""
    return round_doubles(samples_analysis(readings(spark, data_dir)).out("mass_exponent"), digits)


def singularity_strength(spark: SparkSession, data_dir: str, digits: int | None = None) -> DataFrame:
    """``series_id, q_idx, q, h, tau, alpha`` for every q but the last."""
    return round_doubles(samples_analysis(readings(spark, data_dir)).out("strength"), digits)


def singularity_spectrum(spark: SparkSession, data_dir: str, digits: int | None = None) -> DataFrame:
    """``series_id, q_idx, q, alpha, f_alpha``: the multifractal spectrum points."""
    return round_doubles(samples_analysis(readings(spark, data_dir)).out("spectrum"), digits)


def spectral_width(spark: SparkSession, data_dir: str, digits: int | None = None) -> DataFrame:
    """``series_id, width``: greatest minus least alpha."""
    return round_doubles(samples_analysis(readings(spark, data_dir)).out("width"), digits)


def spectrum_summary(spark: SparkSession, data_dir: str, digits: int | None = None) -> DataFrame:
    """``series_id, n, n_scales, width, spectrum`` with the spectrum ordered by q."""
    return round_doubles(samples_analysis(readings(spark, data_dir)).out("summary"), digits)


def analyze_series(
    spark: SparkSession, data_dir: str, digits: int | None = None, output: str | None = None
) -> DataFrame:
    """``series_id, n, n_scales, hurst, mse, r2, width``: the default analysis of every series."""
    out = round_doubles(samples_analysis(readings(spark, data_dir)).out("results"), digits)
    if output:
        out.write.mode("overwrite").parquet(output)
        return spark.read.parquet(output)
    return out


def least_squares_analysis(spark: SparkSession, data_dir: str, digits: int | None = None) -> DataFrame:
    """As :func:`analyze_series` with unpenalised (least-squares) detrending."""
    a = samples_analysis(readings(spark, data_dir), DEFAULT_PARAMS.with_(reg_param=0.0))
    return round_doubles(a.out("results"), digits)


def penalty_sensitivity(spark: SparkSession, data_dir: str, digits: int | None = None) -> DataFrame:
    """How much the default penalty moves the Hurst exponent and width against least squares."""
    samples = readings(spark, data_dir)
    d = samples_analysis(samples).out("results").select(
        SERIES_KEY, F.col("hurst").alias("hurst_default"), F.col("width").alias("width_default")
    )
    ls = samples_analysis(samples, DEFAULT_PARAMS.with_(reg_param=0.0)).out("results").select(
        SERIES_KEY, F.col("hurst").alias("hurst_ls"), F.col("width").alias("width_ls")
    )
    out = d.join(ls, SERIES_KEY, "full").select(
        SERIES_KEY,
        "hurst_default",
        "hurst_ls",
        (F.col("hurst_default") - F.col("hurst_ls")).alias("hurst_shift"),
        "width_default",
        "width_ls",
        (F.col("width_default") - F.col("width_ls")).alias("width_shift"),
    )
    return round_doubles(out, digits)


def wide_q_spectrum(spark: SparkSession, data_dir: str, digits: int | None = None) -> DataFrame:
    """Spectrum summary of every series on the wide q grid (-10, 10, 101)."""
    a = samples_analysis(readings(spark, data_dir), DEFAULT_PARAMS.with_(**WIDE_Q))
    return round_doubles(a.out("summary"), digits)


def integrated_series_hurst(spark: SparkSession, data_dir: str, digits: int | None = None) -> DataFrame:
    """Hurst exponent of each series and of its own profile taken as a new series.

    For noise-like series the profile is a walk and the shift is near 1.
    """
    samples = readings(spark, data_dir)
    a = samples_analysis(samples)
    raw = a.out("hurst").select(SERIES_KEY, F.col("hurst").alias("hurst_raw"))
    prof = decode_keys(a.profile.select(*a.ikeys, "idx", "profile"), a.keys)
    b = analyze(prof, SERIES_KEY, "idx", "profile", DEFAULT_PARAMS, parts=reading_parts(samples))
    integ = b.out("hurst").select(SERIES_KEY, F.col("hurst").alias("hurst_integrated"))
    out = raw.join(integ, SERIES_KEY, "left").select(
        SERIES_KEY,
        "hurst_raw",
        "hurst_integrated",
        (F.col("hurst_integrated") - F.col("hurst_raw")).alias("shift"),
    )
    return round_doubles(out, digits)


def hurst_by_day(spark: SparkSession, data_dir: str, digits: int | None = None) -> DataFrame:
    """``series_id, day, n, n_scales, hurst, mse, r2``: each UTC day of a series analysed alone.

    Short scale grid 16 .. 128 (7 points); a day is ordered by ``seq``.
    """
    s = readings(spark, data_dir).withColumn("day", utc_day(F.col("ts")))
    a = samples_analysis(s, AnalysisParams(**SHORT_SCALES), keys=(SERIES_KEY, "day"))
    return round_doubles(a.out("hurst"), digits)


def rolling_analysis(samples: DataFrame) -> tuple[Analysis, DataFrame]:
    """The analysis of windows of 4096 consecutive readings, stepping 1024, and each window's extent.

    Windows start at idx 0, 1024, ... while ``start + 4096 <= n``; each window is
    its own series with its own mean and profile.  Bad series give no rows.
    Every reading joins the (at most four) windows that cover it.  A window's
    rows are already numbered, so its profile is a running sum within the
    window (a partition of exactly 4096 rows) and feeds the profile analysis
    directly, without a second series scan.
    """
    # Copies are equal in every column, so ts only rides along.
    scan = scan_series(samples, SERIES_KEY, "seq", "value", dedup_on=["sample_id", "ts"], parts=reading_parts(samples))
    idx = decode_keys(scan.indexed(good_only=True), scan.keys)
    w, st = ROLLING_WINDOW, ROLLING_STEP
    last_start = F.expr(f"(n - {w}) div {st}")
    first_k = F.greatest(F.ceil((F.col("idx") - (w - 1)) / F.lit(st)).cast("long"), F.lit(0).cast("long"))
    last_k = F.least(F.expr(f"idx div {st}"), last_start)
    # Readings in the tail after the last full window have first_k > last_k
    # (sequence() would count down), so they are dropped first.
    rows = idx.where((F.col("n") >= w) & (first_k <= last_k)).select(
        SERIES_KEY, "idx", "seq", "ts", "value", F.explode(F.sequence(first_k, last_k)).alias("_k")
    )
    keys = [SERIES_KEY, "window_start"]
    start = F.col("_k") * st
    rows = rows.select(
        SERIES_KEY, start.alias("window_start"), (F.col("idx") - start).alias("idx"), "seq", "ts", "value"
    )
    rows = dealt(rows, reading_parts(samples, ROLLING_WINDOW // ROLLING_STEP), keys)
    whole = Window.partitionBy(*keys)
    running = whole.orderBy("idx").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    centred = rows.withColumn("_c", F.col("value") - F.avg("value").over(whole))
    profile = centred.select(*keys, "idx", F.sum("_c").over(running).alias("profile"))
    extent = rows.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n"), F.lit(0).cast("long").alias("n_bad"),
        F.min("seq").alias("first_seq"), F.max("seq").alias("last_seq"),
        F.min_by("ts", "seq").alias("first_ts"), F.max_by("ts", "seq").alias("last_ts"),
    )
    return analyze_profile(profile, keys, DEFAULT_PARAMS, stats=extent.select(*keys, "n", "n_bad")), extent


def rolling_hurst(spark: SparkSession, data_dir: str, digits: int | None = None) -> DataFrame:
    """``series_id, window_start, first_seq, last_seq, hurst, mse, r2`` of every window (:func:`rolling_analysis`)."""
    a, extent = rolling_analysis(readings(spark, data_dir))
    out = a.out("hurst").join(extent, on=a.keys).select(*a.keys, "first_seq", "last_seq", "hurst", "mse", "r2")
    return round_doubles(out, digits)


def rolling_spectrum(spark: SparkSession, data_dir: str) -> DataFrame:
    """When does a series turn multifractal?  The spectrum width of every window (:func:`rolling_analysis`).

    ``series_id, window_start, first_ts, last_ts, width``.
    """
    a, extent = rolling_analysis(readings(spark, data_dir))
    return a.out("width").join(extent, on=a.keys).select(*a.keys, "first_ts", "last_ts", "width")


def crossover_scale(spark: SparkSession, data_dir: str) -> DataFrame:
    """The scale that best separates short- from long-range behaviour of every series.

    ``series_id, crossover_scale, hurst_short, hurst_long, slope_change``
    (:func:`hurstlab.operators.fit.crossovers`); NULL where the series has no
    Hurst exponent.
    """
    a = samples_analysis(readings(spark, data_dir))
    found = crossovers(a.f2, a.ikeys, len(DEFAULT_PARAMS.scales))
    out = a.hurst.select(*a.ikeys, "hurst").join(found, a.ikeys, "left")
    has = F.col("hurst").isNotNull()
    return decode_keys(out.select(*a.ikeys, *[F.when(has, F.col(c)).alias(c) for c in CROSSOVER_COLUMNS]), a.keys)


def shuffle_digest() -> Column:
    """What orders a reading in a shuffled copy of its series: the SHA-256 digest of ``sample_id:copy``."""
    return F.sha2(F.concat_ws(":", "sample_id", "copy").cast("binary"), 256)


def copies_of_long_series(samples: DataFrame, keys: list[str]) -> DataFrame:
    """``keys, copy, hurst, width`` of shuffled copies of series, each spread over many tasks.

    A reading is placed by the digest's first 60 bits; the whole digest is made again to break ties.
    """
    rows = samples.select(*keys, "sample_id", "value", F.explode(F.sequence(F.lit(1), F.lit(SHUFFLED_COPIES))).alias("copy"))
    rows = rows.withColumn("position", F.conv(F.substring(shuffle_digest(), 1, 15), 16, 10).cast("long"))
    parts = reading_parts(samples, SHUFFLED_COPIES)
    a = analyze(rows, [*keys, "copy"], "position", "value", tie_break=[shuffle_digest()], dedup_on=["sample_id"], parts=parts)
    return a.results.select(*keys, "copy", "hurst", "width")


def copies_of_short_series(samples: DataFrame, stats: DataFrame, keys: list[str]) -> DataFrame:
    """``keys, copy, hurst, width`` of shuffled copies of series, all made where the series' readings meet.

    So each reading is sent once, not once for each copy.
    """
    rows = dealt(samples.select(*keys, "sample_id", "value"), reading_parts(samples, SHUFFLED_COPIES), keys).dropDuplicates([*keys, "sample_id"])
    good = stats.where("n_bad = 0").select(*keys, "n", "mean")
    rows = rows.join(good.hint("shuffle_hash"), keys).withColumn("copy", F.explode(F.sequence(F.lit(1), F.lit(SHUFFLED_COPIES))))
    rows = rows.select(*keys, "copy", "n", (F.col("value") - F.col("mean")).alias("centered"), F.unhex(shuffle_digest()).alias("digest"))
    order = Window.partitionBy(*keys, "copy").orderBy("digest")
    running = F.sum("centered").over(order.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    profile = rows.select(*keys, "copy", "n", (F.row_number().over(order) - 1).cast("long").alias("idx"), running.alias("profile"))
    ikeys = [*keys, "copy"]
    a = Analysis(ikeys, ikeys, DEFAULT_PARAMS, stats, profile)
    return series_estimates(a.fluct, ikeys, DEFAULT_PARAMS).select(*ikeys, "hurst", "width")


def shuffled_series_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Do persistence and multifractality come from the order of the readings, or only from their values?

    ``series_id, hurst, width, hurst_shuffled, width_shuffled, n_as_wide``: the estimates of every series,
    their means over ten shuffled copies, and how many copies are at least as wide as the series.  A mean is
    NULL when a copy lacks the estimate.
    """
    samples = readings(spark, data_dir)
    a = samples_analysis(samples)
    keys = a.ikeys
    samples, _ = encode_keys(samples, [SERIES_KEY])
    # Few by their size, whatever the number of series.
    long = F.broadcast(samples.groupBy(*keys).count().where(F.col("count") > SHORT_SERIES).select(*keys))
    copies = copies_of_long_series(samples.join(long, keys, "left_semi"), keys).unionByName(
        copies_of_short_series(samples.join(long, keys, "left_anti"), a.stats, keys))
    own = a.results.select(*keys, "hurst", "width")

    def mean_of_copies(c: str) -> Column:
        return F.when(F.count(c) == SHUFFLED_COPIES, F.avg(c)).alias(f"{c}_shuffled")

    found = copies.join(own.select(*keys, F.col("width").alias("own_width")), keys).groupBy(*keys).agg(
        mean_of_copies("hurst"), mean_of_copies("width"),
        F.sum((F.col("width") >= F.col("own_width")).cast("int")).cast("int").alias("n_as_wide"),
    )
    known = F.col("width").isNotNull() & F.col("width_shuffled").isNotNull()
    out = own.join(found, keys, "left").withColumn("n_as_wide", F.when(known, F.col("n_as_wide")))
    return decode_keys(out, a.keys)


def lateness(samples: DataFrame) -> DataFrame:
    """``series_id, sample_id, late``: whether each reading landed late (1 or 0), copies dropped in tasks of bounded size."""
    late = F.col("ingested_at") > F.col("ts") + F.expr(LATE_AFTER)
    rows = samples.select(SERIES_KEY, "sample_id", late.cast("long").alias("late"))
    return dealt(rows, reading_parts(samples), ["sample_id"]).dropDuplicates(["sample_id"])


def late_data_impact(spark: SparkSession, data_dir: str, digits: int | None = None) -> DataFrame:
    """Per series, how readings that landed over an hour late change the Hurst exponent."""
    samples = readings(spark, data_dir)
    all_ = samples_analysis(samples).out("hurst").select(SERIES_KEY, F.col("hurst").alias("hurst_all"))
    on_time = samples.where(F.col("ingested_at") <= F.col("ts") + F.expr(LATE_AFTER))
    ot = samples_analysis(on_time).out("hurst").select(SERIES_KEY, F.col("hurst").alias("hurst_on_time"))
    late = lateness(samples).groupBy(SERIES_KEY).agg(F.sum("late").alias("n_late"))
    out = (
        late.join(all_, SERIES_KEY, "left")
        .join(ot, SERIES_KEY, "left")
        .select(
            SERIES_KEY,
            "n_late",
            "hurst_on_time",
            "hurst_all",
            (F.col("hurst_all") - F.col("hurst_on_time")).alias("shift"),
        )
    )
    return round_doubles(out, digits)


def analysis_to_tables(
    spark: SparkSession, data_dir: str, output: str | None = None, digits: int | None = None
) -> DataFrame:
    """Run the analysis once and write three tables under ``output``.

    ``fluctuations`` (series and scale_idx), ``results`` (one row per series)
    and ``spectrum`` (series and q_idx, with h and tau).  All are derived from one written
    table of series and their fluctuations, so they agree.  A rerun replaces the
    earlier output.  Returns the results table.
    """
    out = output_dir(spark, output, "analysis_tables")
    a = samples_analysis(readings(spark, data_dir))
    series = a.stats.join(a.fluctuations, a.ikeys, "left")
    run = written(round_doubles(decode_keys(series, a.keys), digits), os.path.join(out, "series"))
    stats = run.select(SERIES_KEY, "n", "n_bad").distinct()
    fl = written(run.where("scale_idx is not null").drop("n", "n_bad", "mean"), os.path.join(out, "fluctuations"))
    b = analysis_from_fluctuations(fl, stats, [SERIES_KEY], DEFAULT_PARAMS)
    res_path, sp_path = os.path.join(out, "results"), os.path.join(out, "spectrum")
    round_doubles(b.results, digits).write.mode("overwrite").parquet(res_path)
    spec = b.strength.join(b.spectrum.select(SERIES_KEY, "q_idx", "f_alpha"), [SERIES_KEY, "q_idx"])
    round_doubles(spec, digits).write.mode("overwrite").parquet(sp_path)
    return spark.read.parquet(res_path)


def analysis_from_fluctuations(
    table: DataFrame, stats: DataFrame, keys: list[str], params: AnalysisParams
) -> Analysis:
    """An analysis that starts from a stored fluctuation table (``f2`` and the ``fq`` array)."""
    a = Analysis(keys, keys, params, stats.select(*keys, "n", "n_bad"), None)
    a.__dict__["f2"] = table.select(*keys, "scale_idx", "scale", "n_segments", "f2")
    a.__dict__["fq"] = table.select(
        *keys, "scale_idx", "scale", F.posexplode("fq").alias("q_idx", "fq")
    )
    qs = literal_columns(params)["qs"]
    a.__dict__["fluct"] = table.select(
        *keys, "scale_idx", "scale", "n_segments", "f2", F.posexplode("fq").alias("q_idx", "fq")
    ).withColumn("q", F.get(qs, F.col("q_idx")))
    return a

