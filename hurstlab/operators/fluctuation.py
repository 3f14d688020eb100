"""Fluctuation functions: per series and scale, averages of segment RMS values.

``F2(s) = sqrt(mean(rms^2))``.  For ``q != 0``, ``Fq(s) = mean(t)^(1/q)`` with
``t = rms^q``; for ``q = 0`` the geometric mean ``exp(mean(ln rms))``.  A
segment with ``rms = 0`` contributes ``t = 0`` (``ln`` term 0) yet counts in the
mean, so when every RMS is zero ``Fq`` is 0, 1 and +Infinity for positive, zero
and negative ``q``.

The sums for all q stand in one array per series and scale, so that many short
series do not shuffle a row for each q.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hurstlab.functions.paramcols import Params, with_params
from hurstlab.operators.segments import SCALE_KEYS, segments_together


def fluctuation_f2(rms: DataFrame, ikeys: Sequence[str]) -> DataFrame:
    """``keys, scale_idx, scale, n_segments, f2``."""
    return rms.groupBy(*ikeys, *SCALE_KEYS).agg(
        F.count(F.lit(1)).alias("n_segments"),
        F.sqrt(F.avg(F.col("rms") * F.col("rms"))).alias("f2"),
    )


def _log_term():
    r = F.col("rms")
    return F.when(r == 0, F.lit(0.0)).otherwise(F.log(r))


def fluctuation_f0(rms: DataFrame, ikeys: Sequence[str]) -> DataFrame:
    """``keys, scale_idx, scale, f0``: geometric-mean fluctuation."""
    return rms.groupBy(*ikeys, *SCALE_KEYS).agg(F.exp(F.avg(_log_term())).alias("f0"))


def fluctuations(rms: DataFrame, ikeys: Sequence[str], params: Params) -> DataFrame:
    """``keys, scale_idx, scale, q_idx, q, n_segments, f2, fq``; F2 is repeated on each q row of its scale.

    The RMS values of a run of segments are gathered first and give one array of sums, an entry for each q.  The
    arrays of a series meet in one partition, where later steps by series find their rows without a shuffle.
    """
    r = F.col("rms")
    runs = rms.select(*ikeys, *SCALE_KEYS, segments_together().alias("_run"), "rms").groupBy(*ikeys, *SCALE_KEYS, "_run").agg(
        F.count(F.lit(1)).alias("_n"), F.sum(r * r).alias("_squares"), F.collect_list(F.when(r != 0, r)).alias("_rms")
    )
    runs, p = with_params(runs, params, ["qs"])

    def total(q: Column) -> Column:
        zero = F.lit(0.0)
        logs = F.aggregate("_rms", zero, lambda t, v: t + F.log(v))
        return F.when(q == 0, logs).otherwise(F.aggregate("_rms", zero, lambda t, v: t + F.pow(v, q)))

    sums = F.transform(p["qs"], lambda q: F.struct(q.alias("q"), total(q).alias("t")))
    runs = runs.select(*ikeys, *SCALE_KEYS, "_n", "_squares", sums.alias("_sums")).repartition(*ikeys)
    whole = runs.groupBy(*ikeys, *SCALE_KEYS).agg(
        F.sum("_n").alias("n_segments"), F.sum("_squares").alias("_squares"), F.collect_list("_sums").alias("_runs")
    )
    n, all_runs = F.col("n_segments"), F.col("_runs")
    means = F.transform(all_runs[0], lambda e, i: F.struct(
        e["q"].alias("q"), (F.aggregate(all_runs, F.lit(0.0), lambda t, s: t + F.get(s, i)["t"]) / n).alias("m")))
    each = whole.select(*ikeys, *SCALE_KEYS, "n_segments", F.sqrt(F.col("_squares") / n).alias("f2"), F.posexplode(means).alias("q_idx", "_e"))
    q, m = F.col("_e.q"), F.col("_e.m")
    fq = F.when(q == 0, F.exp(m)).otherwise(F.pow(m, F.try_divide(F.lit(1.0), q)))
    return each.select(*ikeys, *SCALE_KEYS, "q_idx", q.alias("q"), "n_segments", "f2", fq.alias("fq"))


def fluctuation_records(fluct: DataFrame, ikeys: Sequence[str]) -> DataFrame:
    """``keys, scale_idx, scale, n_segments, f2, fq``: one record per scale, ``fq`` in q order, from :func:`fluctuations`."""
    return fluct.groupBy(*ikeys, *SCALE_KEYS).agg(
        F.max("n_segments").alias("n_segments"),
        F.max(F.when(F.col("q_idx") == 0, F.col("f2"))).alias("f2"),
        F.transform(F.array_sort(F.collect_list(F.struct("q_idx", "fq"))), lambda e: e["fq"]).alias("fq"),
    )
