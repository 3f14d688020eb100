"""Wavelet leaders: the largest local oscillation of a profile around every place, at every dyadic scale.

A block of ``2^j`` points has the coefficient ``|a - b - c + d|``, with the means of its four quarters.
Its leader is the greatest coefficient on its own and all finer levels within it and its two neighbours.
Moments of leaders stay finite where moments of small fluctuations do not.

A profile is cut into pieces of 1,024 points, each of which holds whole blocks of every level.  A piece's
pyramid of coefficients is built from arrays in its own row; only a few numbers pass to the next piece.
"""

from __future__ import annotations

from collections.abc import Sequence
from math import log

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

FINEST, FIRST_FITTED, COARSEST = 2, 4, 10
FITTED = range(FIRST_FITTED, COARSEST + 1)
# Leaders this small against the greatest point of the profile are rounding noise.
NOISE = 1e-10


def _shorter(values: Column, parts: int) -> Column:
    """As many elements as ``values`` has full groups of ``parts``."""
    return F.slice(values, F.lit(1), F.floor(F.size(values) / parts).cast("int"))


def peaks(profile: DataFrame, ikeys: Sequence[str]) -> DataFrame:
    """``keys, _piece, _top, m4 .. m10``: per block of a level, the greatest coefficient in it on that and finer levels."""
    pieces = profile.groupBy(*ikeys, F.expr(f"idx div {1 << COARSEST}").alias("_piece")).agg(
        F.sort_array(F.collect_list(F.struct("idx", "profile"))).alias("_points"), F.max(F.abs("profile")).alias("_top"))
    # Every level's arrays have names of their own, as lambdas would resolve a repeated name to the new column.
    df = pieces.select(*ikeys, "_piece", "_top", F.transform("_points", lambda p: p["profile"]).alias("_sums2"))
    fitted: list[str] = []
    for level in range(FINEST, COARSEST + 1):
        sums, finer, quarter = F.col(f"_sums{level}"), F.col(f"m{level - 1}"), float(1 << level - 2)

        def peak(_: Column, block: Column) -> Column:
            first, second, third, last = (F.get(sums, 4 * block + i) for i in range(4))
            own = F.abs(first - second - third + last) / quarter
            return own if level == FINEST else F.greatest(own, F.get(finer, 2 * block), F.get(finer, 2 * block + 1))

        pairs = F.transform(_shorter(sums, 2), lambda _, i: F.get(sums, 2 * i) + F.get(sums, 2 * i + 1))
        df = df.select(*ikeys, "_piece", "_top", *fitted, pairs.alias(f"_sums{level + 1}"), F.transform(_shorter(sums, 4), peak).alias(f"m{level}"))
        if level >= FIRST_FITTED:
            fitted.append(f"m{level}")
    return df.drop(f"_sums{COARSEST + 1}")


def leaders(profile: DataFrame, ikeys: Sequence[str]) -> DataFrame:
    """``keys, level, leader`` of every block with a neighbour on each side; noise is left out."""
    df = peaks(profile, ikeys)
    by_piece = Window.partitionBy(*ikeys).orderBy("_piece")  # a row for each 1,024 points
    last = F.struct(*[F.try_element_at(f"m{j}", F.lit(-1)).alias(f"m{j}") for j in FITTED])
    first = F.struct(*[F.get(f"m{j}", F.lit(0)).alias(f"m{j}") for j in FITTED])
    df = df.select("*", F.lag(last).over(by_piece).alias("_before"), F.lead(first).over(by_piece).alias("_after"),
                   F.max("_top").over(Window.partitionBy(*ikeys)).alias("_most"))

    def of_level(j: int) -> Column:
        row = F.array_compact(F.concat(F.array(F.col("_before")[f"m{j}"]), F.col(f"m{j}"), F.array(F.col("_after")[f"m{j}"])))
        inner = F.slice(row, F.lit(1), F.greatest(F.size(row) - 2, F.lit(0)))
        return F.struct(F.lit(j).alias("level"), F.transform(inner, lambda _, i: F.greatest(F.get(row, i), F.get(row, i + 1), F.get(row, i + 2))).alias("all"))

    rows = df.select(*ikeys, "_most", F.explode(F.array(*[of_level(j) for j in FITTED])).alias("_l"))
    rows = rows.select(*ikeys, "_most", "_l.level", F.explode("_l.all").alias("leader"))
    return rows.where(F.col("leader") > NOISE * F.col("_most")).drop("_most")


def leader_cumulants(profile: DataFrame, ikeys: Sequence[str]) -> DataFrame:
    """``keys, c1, c2``: how mean and variance of the leaders' logarithms grow with the logarithm of scale.

    Series that keep no leader on one of the levels give no row.
    """
    value = F.log("leader")
    per_level = leaders(profile, ikeys).groupBy(*ikeys, "level").agg(F.avg(value).alias("_mean"), F.var_pop(value).alias("_var"))
    x = F.col("level") * log(2)
    found = per_level.groupBy(*ikeys).agg(F.count(F.lit(1)).alias("_levels"), F.regr_slope("_mean", x).alias("c1"), F.regr_slope("_var", x).alias("c2"))
    return found.where(F.col("_levels") == len(FITTED)).drop("_levels")
