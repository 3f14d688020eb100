"""Analysis jobs over the ``events`` and ``orders`` tables.

Every event row counts, repeated rows too.  A series is event ``value`` in
``event_id`` order; rows with equal ``event_id`` are ordered by value ascending,
NULL last (equal values are interchangeable).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hurstlab.functions.columns import round_doubles
from hurstlab.operators.analysis import RESULT_COLUMNS, Analysis, analyze
from hurstlab.params import DEFAULT_PARAMS, SHORT_SCALES, SMALL_SCALES, AnalysisParams
from hurstlab.sources.tables import read_table


def events_analysis_plan(events: DataFrame, keys=(), params: AnalysisParams = DEFAULT_PARAMS) -> Analysis:
    """The analysis of event values per ``keys`` (no keys: one long series)."""
    return analyze(
        events, list(keys), "event_id", "value", params, tie_break=[F.col("value").asc_nulls_last()]
    )


def events_analysis(spark: SparkSession, data_dir: str, digits: int | None = None) -> DataFrame:
    """``n, n_scales, hurst, mse, r2, width`` of all event values as one series, default parameters."""
    a = events_analysis_plan(read_table(spark, data_dir, "events"))
    return round_doubles(a.out("results").select(*RESULT_COLUMNS), digits)


def events_spectrum(spark: SparkSession, data_dir: str, digits: int | None = None) -> DataFrame:
    """``q_idx, q, h, tau, alpha, f_alpha`` of the whole event-value series (alpha NULL at the last q)."""
    a = events_analysis_plan(read_table(spark, data_dir, "events"))
    k = a.ikeys
    spec = a.strength.join(a.spectrum.select(*k, "q_idx", "f_alpha"), [*k, "q_idx"])
    out = a.mass_exponent.join(spec.select(*k, "q_idx", "alpha", "f_alpha"), [*k, "q_idx"], "left")
    return round_doubles(out.select("q_idx", "q", "h", "tau", "alpha", "f_alpha"), digits)


def events_type_hurst(spark: SparkSession, data_dir: str, digits: int | None = None) -> DataFrame:
    """One series per ``event_type`` (NULL is its own type), short scale grid 16 .. 128."""
    a = events_analysis_plan(read_table(spark, data_dir, "events"), ["event_type"], AnalysisParams(**SHORT_SCALES))
    return round_doubles(a.out("results"), digits)


def events_user_hurst(spark: SparkSession, data_dir: str, digits: int | None = None) -> DataFrame:
    """One short series per ``user_id`` (NULL is its own user), small scale grid 4 .. 32."""
    a = events_analysis_plan(read_table(spark, data_dir, "events"), ["user_id"], AnalysisParams(**SMALL_SCALES))
    return round_doubles(a.out("results"), digits)


def order_price_hurst(spark: SparkSession, data_dir: str, digits: int | None = None) -> DataFrame:
    """``n, n_scales, hurst, mse, r2, width`` of order total prices in order-key order."""
    a = analyze(read_table(spark, data_dir, "orders"), [], "o_orderkey", "o_totalprice", DEFAULT_PARAMS)
    return round_doubles(a.out("results").select(*RESULT_COLUMNS), digits)


def events_short_scale_analysis(spark: SparkSession, data_dir: str, digits: int | None = None) -> DataFrame:
    """All event values as one series on the short scale grid 16 .. 128 (fits a thousand events)."""
    a = events_analysis_plan(read_table(spark, data_dir, "events"), params=AnalysisParams(**SHORT_SCALES))
    return round_doubles(a.out("results").select(*RESULT_COLUMNS), digits)
