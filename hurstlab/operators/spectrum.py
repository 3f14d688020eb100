"""Mass exponents and the multifractal spectrum.

``tau(q) = q*h(q) - 1``; the singularity strength is the forward difference
``alpha[i] = (tau[i+1] - tau[i]) / step`` (the last q has none) and
``f(alpha)[i] = q[i]*alpha[i] - tau[i]`` uses the left q and tau of each pair.
The width is ``max(alpha) - min(alpha)`` over all points, NULL if any alpha is.
All of this works on at most ``q_count`` rows per series.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hurstlab.functions.paramcols import Params, with_params

SPECTRUM_POINT = "struct<q:double,alpha:double,f_alpha:double>"


def mass_exponent(gh: DataFrame, ikeys: Sequence[str]) -> DataFrame:
    """Adds ``tau = q*h - 1`` to ``keys, q_idx, q, h``."""
    return gh.select(*ikeys, "q_idx", "q", "h", (F.col("q") * F.col("h") - 1.0).alias("tau"))


def singularity_strength(tau: DataFrame, ikeys: Sequence[str], params: Params) -> DataFrame:
    """``keys, q_idx, q, h, tau, alpha`` for every q but the last."""
    df, p = with_params(tau, params, ["q_step"])
    w = Window.partitionBy(*ikeys).orderBy("q_idx")
    nxt = df.select(
        *ikeys, "q_idx", "q", "h", "tau",
        F.lead("tau").over(w).alias("_next"),
        F.lead("q_idx").over(w).alias("_next_idx"),
        p["q_step"].alias("_step"),
    )
    alpha = (F.col("_next") - F.col("tau")) / F.col("_step")
    return nxt.where(F.col("_next_idx").isNotNull()).select(
        *ikeys, "q_idx", "q", "h", "tau", alpha.alias("alpha")
    )


def singularity_spectrum(strength: DataFrame, ikeys: Sequence[str]) -> DataFrame:
    """``keys, q_idx, q, alpha, f_alpha`` with ``f_alpha = q*alpha - tau``."""
    return strength.select(
        *ikeys, "q_idx", "q", "alpha", (F.col("q") * F.col("alpha") - F.col("tau")).alias("f_alpha")
    )


def spectral_width(spectrum: DataFrame, ikeys: Sequence[str]) -> DataFrame:
    """``keys, width``: greatest minus least alpha; NULL when any alpha is NULL."""
    return spectrum.groupBy(*ikeys).agg(
        F.when(
            F.count("alpha") == F.count(F.lit(1)), F.max("alpha") - F.min("alpha")
        ).alias("width")
    )


def spectrum_summary(spectrum: DataFrame, ikeys: Sequence[str]) -> DataFrame:
    """``keys, width, spectrum``: the width and the spectrum points ordered by q.

    Both are NULL when any alpha is NULL.
    """
    agg = spectrum.groupBy(*ikeys).agg(
        F.when(
            F.count("alpha") == F.count(F.lit(1)), F.max("alpha") - F.min("alpha")
        ).alias("width"),
        F.array_sort(F.collect_list(F.struct("q_idx", "q", "alpha", "f_alpha"))).alias("_pts"),
    )
    pts = F.transform(
        F.col("_pts"),
        lambda e: F.struct(e["q"].alias("q"), e["alpha"].alias("alpha"), e["f_alpha"].alias("f_alpha")),
    )
    return agg.select(
        *ikeys, "width", F.when(F.col("width").isNotNull(), pts).cast(f"array<{SPECTRUM_POINT}>").alias("spectrum")
    )
