"""Jobs over analysis requests: each asks to analyse one series with its own parameters.

NULL parameters take the defaults.  Requests for the same series with the same
effective parameters share one computation, and all requests for a series share
its profile and the segment moments at each distinct scale.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hurstlab.functions.columns import round_doubles
from hurstlab.functions.grids import q_grid_column, scale_grid_column
from hurstlab.functions.paramcols import KeyedParams
from hurstlab.operators.analysis import RESULT_COLUMNS, Analysis
from hurstlab.params import (
    DEFAULT_INTERCEPT,
    DEFAULT_L1_RATIO,
    DEFAULT_LOG_BASE,
    DEFAULT_Q_COUNT,
    DEFAULT_Q_MAX,
    DEFAULT_Q_MIN,
    DEFAULT_REG_PARAM,
    DEFAULT_SCALE_COUNT,
    DEFAULT_SCALE_MAX,
    DEFAULT_SCALE_MIN,
)
from hurstlab.plans.series_jobs import SERIES_KEY, readings
from hurstlab.operators.segments import SEGMENTS_TOGETHER, assign_segments, block_segment_moments, segment_moments
from hurstlab.operators.series import BLOCK, SeriesScan, dealt, reading_parts, scan_series
from hurstlab.sources.tables import output_dir, read_table, written

# Effective parameter columns of a request, their types and defaults.
PARAM_DEFAULTS = {
    "q_min": ("double", DEFAULT_Q_MIN),
    "q_max": ("double", DEFAULT_Q_MAX),
    "q_count": ("int", DEFAULT_Q_COUNT),
    "scale_min": ("int", DEFAULT_SCALE_MIN),
    "scale_max": ("int", DEFAULT_SCALE_MAX),
    "scale_count": ("int", DEFAULT_SCALE_COUNT),
    "reg_param": ("double", DEFAULT_REG_PARAM),
    "l1_ratio": ("double", DEFAULT_L1_RATIO),
    "log_base": ("double", DEFAULT_LOG_BASE),
    "intercept": ("boolean", DEFAULT_INTERCEPT),
}
PARAM_COLUMNS = tuple(PARAM_DEFAULTS)
# The number that stands for a parameter set while segments are measured: its columns would fill most of a segment's row.
PARAM_SET = "_set"
RESULT_TABLE_COLUMNS = ("series_id", "request_id", "requested_at", *RESULT_COLUMNS)


def _reason() -> F.Column:
    c = F.col
    return (
        F.when(~(c("q_count") >= 2), F.lit("q_count"))
        .when(~(c("scale_count") >= 2), F.lit("scale_count"))
        .when(~(c("q_min") < c("q_max")), F.lit("q_range"))
        .when(~((c("scale_min") >= 2) & (c("scale_min") < c("scale_max"))), F.lit("scale_range"))
        .when(~((c("reg_param") >= 0) & (c("l1_ratio") >= 0) & (c("l1_ratio") <= 1)), F.lit("penalty"))
        .when(~((c("log_base") > 0) & (c("log_base") != 1)), F.lit("log_base"))
    )


def resolve_requests(requests: DataFrame, samples: DataFrame) -> DataFrame:
    """Effective parameters, ``known_series``, ``reason`` and ``valid`` per distinct request."""
    req = requests.dropDuplicates(["request_id"])
    eff = req.select(
        "request_id",
        "series_id",
        "requested_at",
        *[F.coalesce(F.col(k).cast(t), F.lit(d).cast(t)).alias(k) for k, (t, d) in PARAM_DEFAULTS.items()],
    )
    known = samples.select(SERIES_KEY).distinct().withColumn("known_series", F.lit(True))
    out = eff.join(known, SERIES_KEY, "left").withColumn(
        "known_series", F.coalesce(F.col("known_series"), F.lit(False))
    )
    return out.withColumn("reason", _reason()).withColumn("valid", F.col("reason").isNull())


def request_validation(spark: SparkSession, data_dir: str, rejected: str | None = None) -> DataFrame:
    """One row per request: effective parameters, ``known_series``, ``reason`` and ``valid``.

    With ``rejected`` the rejected requests and their reason are written there.
    """
    out = resolve_requests(read_table(spark, data_dir, "analysis_requests"), readings(spark, data_dir))
    out = out.select("request_id", "series_id", *PARAM_COLUMNS, "known_series", "reason", "valid")
    if rejected:
        out.where(~F.col("valid")).write.mode("overwrite").parquet(rejected)
    return out


def _valid_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return resolve_requests(
        read_table(spark, data_dir, "analysis_requests"), readings(spark, data_dir)
    ).where(F.col("valid"))


def scale_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """``request_id, scale_idx, scale``: the log-spaced scale grid of every valid request."""
    v = _valid_requests(spark, data_dir)
    g = v.select("request_id", scale_grid_column(F.col("scale_min"), F.col("scale_max"), F.col("scale_count")).alias("g"))
    return g.select("request_id", F.posexplode("g").alias("scale_idx", "scale"))


def q_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """``request_id, q_idx, q, step``: the q grid of every valid request."""
    v = _valid_requests(spark, data_dir)
    g = v.select("request_id", q_grid_column(F.col("q_min"), F.col("q_max"), F.col("q_count")).alias("g"))
    return g.select("request_id", F.posexplode("g.qs").alias("q_idx", "q"), F.col("g.step").alias("step"))


def parameter_table(param_sets: DataFrame) -> KeyedParams:
    """Grids and penalty weights for each distinct parameter set (keyed by the parameter columns)."""
    keys = list(PARAM_COLUMNS)
    qg = q_grid_column(F.col("q_min"), F.col("q_max"), F.col("q_count"))
    table = param_sets.select(*keys).distinct().select(
        *keys,
        scale_grid_column(F.col("scale_min"), F.col("scale_max"), F.col("scale_count")).alias("scales"),
        qg.alias("_qg"),
        (F.col("reg_param") * F.col("l1_ratio")).alias("l1"),
        (F.col("reg_param") * (F.lit(1.0) - F.col("l1_ratio"))).alias("l2"),
        (F.col("reg_param") == 0).alias("least_squares"),
    )
    table = table.select(*keys, "scales", F.col("_qg.qs").alias("qs"), F.col("_qg.step").alias("q_step"),
                         "l1", "l2", "least_squares")
    # log_base and intercept are keys and parameters at once.
    return KeyedParams(table, tuple(keys))


def requested_moments(scan: SeriesScan, wanted: DataFrame, parts: int | None = None) -> DataFrame:
    """Segment moments of every (series, parameter set), computed once per series and distinct scale.

    ``wanted`` has the series keys, the number of the parameter set and its ``scales``.
    The scales of a series join at block level (a table of blocks, not readings),
    so the profile keeps its partitioning and a much-requested series stays spread.
    With ``parts`` the segments are dealt into as many parts, where the parameter sets come to them.
    """
    by_scale = wanted.select(*scan.ikeys, PARAM_SET, F.posexplode("scales").alias("scale_idx", "scale"))
    scales = by_scale.groupBy(*scan.ikeys).agg(F.array_sort(F.collect_set("scale")).alias("scales"))
    good_blocks = scan.blocks.where((F.col("n_bad") == 0) & F.col("mean").isNotNull())
    block_scales = good_blocks.select(*scan.ikeys, BLOCK).join(scales, scan.ikeys)
    profile = scan.profile().select(*scan.ikeys, BLOCK, "idx", "profile", "n").join(
        block_scales.hint("shuffle_hash"), [*scan.ikeys, BLOCK]
    )
    if not parts:
        moments = segment_moments(assign_segments(profile, scan.ikeys), scan.ikeys)
        return moments.drop("scale_idx").join(by_scale, [*scan.ikeys, "scale"])
    moments = block_segment_moments(assign_segments(profile, [*scan.ikeys, BLOCK]), scan.ikeys, parts)
    last_run = F.expr(f"n div scale div {SEGMENTS_TOGETHER}")
    by_run = by_scale.join(scan.stats.select(*scan.ikeys, "n"), scan.ikeys).withColumn("_run", F.explode(F.sequence(F.lit(0).cast("long"), last_run))).drop("n")
    place = [*scan.ikeys, "scale", "_run"]
    return moments.drop("scale_idx").join(dealt(by_run, parts, place).hint("shuffle_hash"), place).drop("_run")


def requested_analysis_plan(param_sets: DataFrame, params: KeyedParams, samples: DataFrame) -> Analysis:
    """The analysis of every (series, parameter set) of ``param_sets``."""
    parts = reading_parts(samples)
    # Requests name a series.  A key that cannot be NULL needs no flag, which Spark would drop from some join keys only
    # and then deal the segments out again, in as few parts as other shuffles have.
    named = samples.where(F.col(SERIES_KEY).isNotNull()).withColumn(SERIES_KEY, F.coalesce(SERIES_KEY, F.lit(0)))
    scan = scan_series(named, SERIES_KEY, "seq", "value", dedup_on=["sample_id"], parts=parts)
    sets = params.df.withColumn(PARAM_SET, F.row_number().over(Window.orderBy(*PARAM_COLUMNS)))
    wanted = param_sets.join(sets, list(PARAM_COLUMNS)).select(SERIES_KEY, PARAM_SET, "scales")
    stats = scan.stats.join(wanted.drop("scales"), scan.ikeys)
    a = Analysis([*scan.keys, PARAM_SET], [*scan.ikeys, PARAM_SET], KeyedParams(sets, (PARAM_SET,)), stats, None)
    a.__dict__["moments"] = requested_moments(scan, wanted, parts)
    a.__dict__["results"] = a.results.join(sets.select(PARAM_SET, *PARAM_COLUMNS), PARAM_SET).drop(PARAM_SET)
    return a


def requested_analysis(
    spark: SparkSession, data_dir: str, digits: int | None = None, output: str | None = None
) -> DataFrame:
    """``request_id, series_id, n, n_scales, hurst, mse, r2, width`` per valid request of a known series.

    Each request uses its own grids, penalty, log base and intercept choice.
    Tables written under ``output`` (default: a new folder per run): ``results``;
    ``requests`` with the effective parameters, and the reason where a request
    is rejected; and ``parameters`` with the grids of each distinct set.
    """
    out_dir = output_dir(spark, output, "requested_analysis")
    samples = readings(spark, data_dir)
    requests = written(
        resolve_requests(read_table(spark, data_dir, "analysis_requests"), samples), os.path.join(out_dir, "requests")
    )
    valid = requests.where(F.col("valid") & F.col("known_series"))
    param_sets = valid.select(SERIES_KEY, *PARAM_COLUMNS).distinct()
    params = parameter_table(param_sets)
    params = KeyedParams(written(params.df, os.path.join(out_dir, "parameters")), params.keys)
    res = requested_analysis_plan(param_sets, params, samples).out("results")
    out = valid.select("request_id", SERIES_KEY, *PARAM_COLUMNS).join(res, [SERIES_KEY, *PARAM_COLUMNS])
    out = round_doubles(out.select("request_id", SERIES_KEY, *RESULT_COLUMNS), digits)
    return written(out, os.path.join(out_dir, "results"))


def merge_latest(table: DataFrame | None, batch: DataFrame) -> DataFrame:
    """Upsert request results into a per-series table, keeping each series' latest request.

    Latest means greatest ``requested_at``, ties broken by the greater
    ``request_id``.  The merge is order-independent and idempotent: merging
    the same rows again, or in other batches, gives the same table.
    """
    rows = batch.select(*RESULT_TABLE_COLUMNS)
    if table is not None:
        rows = table.select(*RESULT_TABLE_COLUMNS).unionByName(rows)
    latest = rows.groupBy(SERIES_KEY).agg(
        F.max_by(F.struct(*RESULT_TABLE_COLUMNS[1:]), F.struct("requested_at", "request_id")).alias("r")
    )
    return latest.select(SERIES_KEY, "r.*")


def upsert_latest(spark: SparkSession, batch: DataFrame, table_dir: str) -> DataFrame:
    """Add request results to the stored table ``table_dir`` and return its current rows.

    The table keeps every merged batch, and its current row per series is that
    of :func:`merge_latest`.  A merge only adds files, so one that is cut short
    or repeated does no harm.
    """
    batch.select(*RESULT_TABLE_COLUMNS).write.mode("append").parquet(table_dir)
    return merge_latest(None, spark.read.parquet(table_dir))


def latest_result_per_series(
    spark: SparkSession, data_dir: str, digits: int | None = None, table: str | None = None
) -> DataFrame:
    """Per series, the result of its latest valid request, merged into the stored results ``table``.

    Without ``table`` a new one is begun (see :func:`upsert_latest`).
    """
    requests = read_table(spark, data_dir, "analysis_requests")
    res = requested_analysis(spark, data_dir, digits)
    when = requests.dropDuplicates(["request_id"]).select("request_id", "requested_at")
    return upsert_latest(spark, res.join(when, "request_id"), output_dir(spark, table, "latest_results"))
