"""The whole analysis as one lazy plan, from readings to estimates.

``analyze`` wires the operators together::

    readings -> blocks -> stats, profile
             -> segments at every scale -> moments -> trend, rms
             -> F2, Fq (all q) -> Hurst exponent, h(q) -> tau -> alpha, f(alpha) -> width

Every intermediate table is available as an attribute, so one plan can feed
several outputs (e.g. the per-series results, the fluctuation table and the
spectrum) and Spark reuses the shared exchanges.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, field
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hurstlab.functions.columns import key_list
from hurstlab.functions.keys import decode_keys
from hurstlab.functions.paramcols import Params
from hurstlab.operators import fit, fluctuation, segments, spectrum
from hurstlab.operators.series import BLOCK, scan_series
from hurstlab.params import DEFAULT_PARAMS

RESULT_COLUMNS = ("n", "n_scales", "hurst", "mse", "r2", "width")


@dataclass
class Analysis:
    """Lazy tables of one analysis; attributes keep internal keys, :meth:`out` restores them.

    With ``parts`` the profile is that of a :class:`~hurstlab.operators.series.SeriesScan`, and segments are dealt into as many parts.
    """

    keys: list[str]
    ikeys: list[str]
    params: Params
    stats: DataFrame
    profile: DataFrame | None
    parts: int | None = None
    _cache: dict = field(default_factory=dict, repr=False)

    def out(self, name: str) -> DataFrame:
        """A table by attribute name with the caller's key columns restored."""
        return decode_keys(getattr(self, name), self.keys)

    @cached_property
    def assigned(self) -> DataFrame:
        return segments.assign_segments(self.profile, self.ikeys, self.params)

    @cached_property
    def moments(self) -> DataFrame:
        if self.parts:
            by_block = segments.assign_segments(self.profile, [*self.ikeys, BLOCK], self.params)
            return segments.block_segment_moments(by_block, self.ikeys, self.parts)
        return segments.segment_moments(self.assigned, self.ikeys)

    @cached_property
    def trend(self) -> DataFrame:
        return segments.segment_trend(self.moments, self.ikeys, self.params)

    @cached_property
    def rms(self) -> DataFrame:
        return segments.segment_rms(self.moments, self.ikeys, self.params)

    @cached_property
    def bounds(self) -> DataFrame:
        return segments.segment_bounds(self.stats, self.ikeys, self.params)

    @cached_property
    def fluct(self) -> DataFrame:
        return fluctuation.fluctuations(self.rms, self.ikeys, self.params)

    @cached_property
    def f2(self) -> DataFrame:
        return fluctuation.fluctuation_f2(self.rms, self.ikeys)

    @cached_property
    def f0(self) -> DataFrame:
        return fluctuation.fluctuation_f0(self.rms, self.ikeys)

    @cached_property
    def fq(self) -> DataFrame:
        return self.fluct.select(*self.ikeys, "scale_idx", "scale", "q_idx", "q", "fq")

    @cached_property
    def fluctuations(self) -> DataFrame:
        return fluctuation.fluctuation_records(self.fluct, self.ikeys)

    @cached_property
    def hurst(self) -> DataFrame:
        """Hurst exponent alone: needs F2 only, so no q fan-out."""
        return fit.hurst_exponent(self.f2, self.stats, self.ikeys, self.params)

    @cached_property
    def generalized_hurst(self) -> DataFrame:
        return fit.generalized_hurst(self.fq, self.stats, self.ikeys, self.params)

    @cached_property
    def estimates(self) -> DataFrame:
        """``keys, n, n_scales, hurst, mse, r2, width, spectrum`` for every series of ``stats``."""
        est = fit.series_estimates(self.fluct, self.ikeys, self.params)
        out = fit.series_base(self.stats, self.ikeys, self.params).join(est, on=self.ikeys, how="left")
        good = F.col("_good")
        return out.select(
            *self.ikeys, "n", "n_scales",
            *[F.when(good, F.col(c)).alias(c) for c in ("hurst", "mse", "r2", "width", "spectrum")],
        )

    @cached_property
    def mass_exponent(self) -> DataFrame:
        return spectrum.mass_exponent(self.generalized_hurst, self.ikeys)

    @cached_property
    def strength(self) -> DataFrame:
        return spectrum.singularity_strength(self.mass_exponent, self.ikeys, self.params)

    @cached_property
    def spectrum(self) -> DataFrame:
        return spectrum.singularity_spectrum(self.strength, self.ikeys)

    @cached_property
    def width(self) -> DataFrame:
        return self.estimates.select(*self.ikeys, "width")

    @cached_property
    def summary(self) -> DataFrame:
        """``keys, n, n_scales, width, spectrum``."""
        sp = F.col("spectrum").cast(f"array<{spectrum.SPECTRUM_POINT}>")
        return self.estimates.select(*self.ikeys, "n", "n_scales", "width", sp.alias("spectrum"))

    @cached_property
    def results(self) -> DataFrame:
        """``keys, n, n_scales, hurst, mse, r2, width``: one row per series."""
        return self.estimates.select(*self.ikeys, *RESULT_COLUMNS)


def analyze(
    df: DataFrame,
    keys: str | Sequence[str] | None = "series_id",
    order_by: str = "seq",
    value: str = "value",
    params: Params = DEFAULT_PARAMS,
    tie_break: Sequence[Column] = (),
    dedup_on: Sequence[str] | None = None,
    parts: int | None = None,
    **scan_opts,
) -> Analysis:
    """Plan the analysis of every series of ``df`` (see :func:`scan_series` for the arguments)."""
    scan = scan_series(df, keys, order_by, value, tie_break, dedup_on, parts=parts, **scan_opts)
    return Analysis(scan.keys, scan.ikeys, params, scan.stats, scan.profile(), parts)


def analyze_profile(
    profile: DataFrame,
    keys: str | Sequence[str] | None,
    params: Params = DEFAULT_PARAMS,
    stats: DataFrame | None = None,
) -> Analysis:
    """Plan the analysis of profiles that already exist (``keys, idx, profile``).

    ``idx`` must run 0 .. n-1 without gaps.  ``stats`` (``keys, n, n_bad``) is
    derived from the profile when not given.  Keys must not be NULL.
    """
    keys = key_list(keys)
    if not keys:
        raise ValueError("analyze_profile needs key columns")
    if stats is None:
        stats = profile.groupBy(*keys).agg(
            F.count(F.lit(1)).cast("long").alias("n"), F.lit(0).cast("long").alias("n_bad")
        )
    return Analysis(keys, keys, params, stats, profile.select(*keys, "idx", "profile"))


def analyze_series(
    df: DataFrame,
    keys: str | Sequence[str] | None = "series_id",
    order_by: str = "seq",
    value: str = "value",
    params: Params = DEFAULT_PARAMS,
    tie_break: Sequence[Column] = (),
    dedup_on: Sequence[str] | None = None,
    **scan_opts,
) -> DataFrame:
    """``keys, n, n_scales, hurst, mse, r2, width``: one row per series.

    Bad series (a NULL or non-finite reading) and series shorter than the
    largest scale keep their row with NULL estimates.
    """
    a = analyze(df, keys, order_by, value, params, tie_break, dedup_on, **scan_opts)
    return a.out("results")
