"""Power-law fits and the scaling exponents built on them.

A power-law fit is unweighted least squares of ``w = log_b y`` on
``u = log_b x``.  With an intercept the sums ``Suu, Suw, Sww`` are centred,
without one they are raw sums::

    slope = Suw / Suu          intercept = mean(w) - slope * mean(u)   (or 0)
    SSE   = max(Sww - Suw^2 / Suu, 0)          r2 = 1 - SSE / Sww
    mse   = SSE / (n - 2) with an intercept, SSE / (n - 1) without

slope and intercept are NULL when ``n < 2`` or ``Suu = 0``, mse when ``n < 3``
and r2 when ``Sww = 0``.  If any point has a NULL, non-positive or non-finite
``x`` or ``y`` every estimate is NULL.  The base changes the intercept and mse
only.  All sums are mergeable aggregates, so any number of fits run as one
grouped aggregate.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hurstlab.functions.columns import finite
from hurstlab.functions.paramcols import Params, with_params
from hurstlab.operators.segments import SCALE_KEYS

FIT_COLUMNS = ("n_points", "slope", "intercept", "r2", "mse")
CROSSOVER_COLUMNS = ("crossover_scale", "hurst_short", "hurst_long", "slope_change")
# Each side of a crossover is fitted over at least this many scales; slope changes this close are equal.
CROSSOVER_MIN_POINTS = 4
CROSSOVER_TIE = 1e-9


def _valid_point(x: Column, y: Column) -> Column:
    return finite(x) & finite(y) & (x > 0) & (y > 0)


def power_law_aggregates(x: Column, y: Column, log_base: Column, prefix: str = "") -> list[Column]:
    """Aggregate columns from which :func:`power_law_estimates` derives a fit."""
    ok = _valid_point(x, y)
    lb = F.log(log_base)
    u = F.when(ok, F.log(x) / lb)
    w = F.when(ok, F.log(y) / lb)
    a = {
        "_n": F.count(F.lit(1)),
        "_nbad": F.sum(F.when(ok, 0).otherwise(1)),
        "_mu": F.avg(u),
        "_mw": F.avg(w),
        "_cuu": F.regr_sxx(w, u),
        "_cuw": F.regr_sxy(w, u),
        "_cww": F.regr_syy(w, u),
        "_ruu": F.sum(u * u),
        "_ruw": F.sum(u * w),
        "_rww": F.sum(w * w),
    }
    return [c.alias(prefix + name) for name, c in a.items()]


def power_law_estimates(intercept: Column, prefix: str = "") -> dict[str, Column]:
    """Fit columns over the output of :func:`power_law_aggregates`."""

    def c(name):
        return F.col(prefix + name)

    n = c("_n")
    ok = c("_nbad") == 0
    suu = F.when(intercept, c("_cuu")).otherwise(c("_ruu"))
    suw = F.when(intercept, c("_cuw")).otherwise(c("_ruw"))
    sww = F.when(intercept, c("_cww")).otherwise(c("_rww"))
    defined = ok & (n >= 2) & (suu != 0)
    slope = F.when(defined, suw / suu)
    icpt = F.when(defined, F.when(intercept, c("_mw") - slope * c("_mu")).otherwise(F.lit(0.0)))
    sse = F.when(defined, F.greatest(sww - suw * suw / suu, F.lit(0.0)))
    r2 = F.when(defined & (sww != 0), F.lit(1.0) - sse / sww)
    dof = F.when(intercept, n - 2).otherwise(n - 1)
    mse = F.when(defined & (n >= 3), sse / dof)
    return {"n_points": n, "slope": slope, "intercept": icpt, "r2": r2, "mse": mse}


def power_law_fit(
    points: DataFrame,
    keys: Sequence[str],
    x: str = "x",
    y: str = "y",
    log_base: float | Column = 2.0,
    intercept: bool | Column = True,
) -> DataFrame:
    """One fit per key: ``keys, n_points, slope, intercept, r2, mse``."""
    lb = log_base if isinstance(log_base, Column) else F.lit(float(log_base))
    ic = intercept if isinstance(intercept, Column) else F.lit(bool(intercept))
    agg = points.groupBy(*keys).agg(*power_law_aggregates(F.col(x), F.col(y), lb))
    est = power_law_estimates(ic)
    return agg.select(*keys, *[est[c].cast("long" if c == "n_points" else "double").alias(c) for c in FIT_COLUMNS])


def crossovers(f2: DataFrame, ikeys: Sequence[str], n_scales: int) -> DataFrame:
    """Where F2 against scale bends most: ``keys, crossover_scale, hurst_short, hurst_long, slope_change``.

    Every scale with enough scales on both sides is a candidate.  One power law is
    fitted up to it and one from it on; the greatest change of slope wins, and
    the smaller scale among equals.
    """
    k, side = F.col("_k"), F.col("_side")
    first, last = CROSSOVER_MIN_POINTS - 1, n_scales - CROSSOVER_MIN_POINTS
    pts = f2.select(*ikeys, *SCALE_KEYS, "f2", F.explode(F.sequence(F.lit(first), F.lit(last))).alias("_k"))
    pts = pts.withColumn("_side", F.explode(F.array(F.lit("short"), F.lit("long")))).where(
        F.when(side == "short", F.col("scale_idx") <= k).otherwise(F.col("scale_idx") >= k)
    )
    # The candidate scale is the last one of the short side.
    ends = pts.groupBy(*ikeys, "_k", "_side").agg(
        F.max("scale").alias("_end"), *power_law_aggregates(F.col("scale").cast("double"), F.col("f2"), F.lit(2.0))
    )
    slopes = ends.select(*ikeys, "_k", "_side", "_end", power_law_estimates(F.lit(True))["slope"].alias("_slope"))
    both = slopes.groupBy(*ikeys, "_k").agg(
        F.max(F.when(side == "short", F.col("_end"))).cast("int").alias("crossover_scale"),
        F.max(F.when(side == "short", F.col("_slope"))).alias("hurst_short"),
        F.max(F.when(side == "long", F.col("_slope"))).alias("hurst_long"),
    )
    both = both.withColumn("slope_change", F.col("hurst_long") - F.col("hurst_short"))
    # A handful of candidates per series, in order of scale.
    per_series = both.where(F.col("slope_change").isNotNull()).groupBy(*ikeys).agg(
        F.array_sort(F.collect_list(F.struct("_k", *CROSSOVER_COLUMNS))).alias("_all"),
        F.max(F.abs("slope_change")).alias("_most"),
    )
    best = F.filter("_all", lambda c: F.abs(c["slope_change"]) >= F.col("_most") - CROSSOVER_TIE)[0]
    return per_series.select(*ikeys, best.alias("_best")).select(*ikeys, *[f"_best.{c}" for c in CROSSOVER_COLUMNS])


def n_scales_column(n: Column, scales: Column) -> Column:
    """Number of grid scales with at least one full segment (scale <= n)."""
    return F.size(F.filter(scales, lambda s: s <= n)).cast("int")


def hurst_exponent(
    f2: DataFrame, stats: DataFrame, ikeys: Sequence[str], params: Params
) -> DataFrame:
    """``keys, n, n_scales, hurst, mse, r2`` for every series of ``stats``.

    The Hurst exponent is the power-law slope of F2 against scale over every
    scale of the grid (a repeated scale counts twice).  It is NULL for a bad
    series, when a scale exceeds the series (never fit on fewer scales), or when
    an F2 is 0.
    """
    pts = f2.select(*ikeys, *SCALE_KEYS, "f2")
    pts, p = with_params(pts, params, ["log_base", "intercept"])
    agg = pts.groupBy(*ikeys).agg(
        *power_law_aggregates(F.col("scale").cast("double"), F.col("f2"), p["log_base"]),
        F.first(p["intercept"]).alias("_icpt"),
    )
    est = power_law_estimates(F.col("_icpt"))
    fits = agg.select(*ikeys, "_n", est["slope"].alias("hurst"), est["mse"].alias("mse"), est["r2"].alias("r2"))
    base = series_base(stats, ikeys, params)
    base, sp = with_params(base, params, ["scales"])
    base = base.select(*ikeys, "n", "n_scales", "_good", F.size(sp["scales"]).alias("_grid"))
    out = base.join(fits, on=ikeys, how="left")
    usable = F.col("_good") & (F.col("n_scales") == F.col("_grid")) & (F.col("_n") == F.col("_grid"))
    return out.select(
        *ikeys,
        "n",
        "n_scales",
        *[F.when(usable, F.col(c)).alias(c) for c in ("hurst", "mse", "r2")],
    )


def generalized_hurst(
    fq: DataFrame, stats: DataFrame, ikeys: Sequence[str], params: Params
) -> DataFrame:
    """``keys, q_idx, q, h`` for every series of ``stats`` and every q of the grid.

    ``h(q)`` is the power-law slope of Fq against scale over all scales; NULL for
    a bad series, when a scale exceeds the series, or when an Fq is 0 or
    +Infinity.
    """
    pts = fq.select(*ikeys, *SCALE_KEYS, "q_idx", "fq")
    pts, p = with_params(pts, params, ["log_base", "intercept"])
    agg = pts.groupBy(*ikeys, "q_idx").agg(
        *power_law_aggregates(F.col("scale").cast("double"), F.col("fq"), p["log_base"]),
        F.first(p["intercept"]).alias("_icpt"),
    )
    est = power_law_estimates(F.col("_icpt"))
    fits = agg.select(*ikeys, "q_idx", "_n", est["slope"].alias("_h"))
    base, sp = with_params(stats.select(*ikeys, "n", "n_bad"), params, ["scales", "qs"])
    base = base.select(
        *ikeys,
        "n_bad",
        n_scales_column(F.col("n"), sp["scales"]).alias("_nsc"),
        F.size(sp["scales"]).alias("_grid"),
        F.posexplode(sp["qs"]).alias("q_idx", "q"),
    )
    out = base.join(fits, on=[*ikeys, "q_idx"], how="left")
    usable = (F.col("n_bad") == 0) & (F.col("_nsc") == F.col("_grid")) & (F.col("_n") == F.col("_grid"))
    return out.select(*ikeys, "q_idx", "q", F.when(usable, F.col("_h")).alias("h"))


def series_estimates(fluct: DataFrame, ikeys: Sequence[str], params: Params) -> DataFrame:
    """Per series with fluctuation rows: ``keys, hurst, mse, r2, width, spectrum``.

    Input: the output of :func:`~hurstlab.operators.fluctuation.fluctuations`.
    One grouped aggregate fits F2 and every Fq against scale per (series, q);
    a second gathers the ``q_count`` fits of a series (a bound set by the grid,
    not by the data) and derives ``tau``, ``alpha``, ``f(alpha)`` and the width
    with array functions, so the spectrum needs no window or join.  NULL rules
    as in :func:`hurst_exponent` and :func:`generalized_hurst`; ``width`` and
    ``spectrum`` are NULL unless every ``h(q)`` is defined.
    """
    pts, p = with_params(fluct.select(*ikeys, *SCALE_KEYS, "q_idx", "q", "f2", "fq"), params, ["log_base", "intercept"])
    x = F.col("scale").cast("double")
    per_q = pts.groupBy(*ikeys, "q_idx", "q").agg(
        *power_law_aggregates(x, F.col("fq"), p["log_base"], "g"),
        *power_law_aggregates(x, F.col("f2"), p["log_base"], "f"),
        F.first(p["intercept"]).alias("_icpt"),
    )
    g = power_law_estimates(F.col("_icpt"), "g")
    f = power_law_estimates(F.col("_icpt"), "f")
    first_q = F.col("q_idx") == 0
    per_series = per_q.groupBy(*ikeys).agg(
        F.array_sort(F.collect_list(F.struct("q_idx", "q", F.col("g_n").alias("n"), g["slope"].alias("h")))).alias("_pts"),
        F.max(F.when(first_q, F.col("f_n"))).alias("_fn"),
        *[F.max(F.when(first_q, f[c])).alias("_" + c) for c in ("slope", "mse", "r2")],
    )
    df, sp = with_params(per_series, params, ["scales", "qs", "q_step"])
    grid, qn = F.size(sp["scales"]), F.size(sp["qs"])
    pts_ = F.col("_pts")
    h_ok = (F.size(pts_) == qn) & F.forall(pts_, lambda e: (e["n"] == grid) & e["h"].isNotNull())
    f_ok = F.col("_fn") == grid
    tau = F.transform(pts_, lambda e: e["q"] * e["h"] - 1.0)
    df = df.select(*ikeys, "_pts", "_slope", "_mse", "_r2", h_ok.alias("_hok"), f_ok.alias("_fok"), tau.alias("_tau"), sp["q_step"].alias("_step"))
    t = F.col("_tau")
    alpha = F.transform(F.slice(t, 1, F.size(t) - 1), lambda v, i: (F.get(t, i + 1) - v) / F.col("_step"))
    df = df.withColumn("_alpha", alpha)
    a = F.col("_alpha")
    spec = F.transform(
        a,
        lambda v, i: F.struct(
            F.get(pts_, i)["q"].alias("q"), v.alias("alpha"), (F.get(pts_, i)["q"] * v - F.get(t, i)).alias("f_alpha")
        ),
    )
    hok = F.col("_hok")
    return df.select(
        *ikeys,
        *[F.when(F.col("_fok"), F.col("_" + c)).alias(n) for c, n in (("slope", "hurst"), ("mse", "mse"), ("r2", "r2"))],
        F.when(hok, F.array_max(a) - F.array_min(a)).alias("width"),
        F.when(hok, spec).alias("spectrum"),
    )


def series_base(stats: DataFrame, ikeys: Sequence[str], params: Params) -> DataFrame:
    """``keys, n, n_scales, _good`` for every series of ``stats``.

    ``_good`` marks a series without bad readings.  It is read from both
    ``n_bad`` and ``mean`` so that this branch aggregates the same block columns
    as the profile does, and Spark shuffles the readings once for both.
    """
    cols = [c for c in ("n_bad", "mean") if c in stats.columns]
    base, sp = with_params(stats.select(*ikeys, "n", *cols), params, ["scales"])
    good = F.lit(True)
    if "n_bad" in cols:
        good = good & (F.col("n_bad") == 0)
    if "mean" in cols:
        good = good & F.col("mean").isNotNull()
    return base.select(
        *ikeys, "n", n_scales_column(F.col("n"), sp["scales"]).alias("n_scales"), good.alias("_good")
    )
