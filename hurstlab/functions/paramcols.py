"""Analysis parameters as Spark columns.

Every operator accepts either one :class:`~hurstlab.params.AnalysisParams` for all
series (its grids become literal arrays that Catalyst folds) or a
:class:`KeyedParams` table holding different parameters per series key, as when
each analysis request brings its own grids and penalty.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hurstlab.params import LEAST_SQUARES_ZERO_RESIDUAL, AnalysisParams

# Columns of a keyed parameter table, besides its keys.
PARAM_FIELDS = ("scales", "qs", "q_step", "l1", "l2", "least_squares", "log_base", "intercept")


@dataclass(frozen=True)
class KeyedParams:
    """Per-key parameters: ``df`` has ``keys`` plus the columns in ``PARAM_FIELDS``.

    ``scales`` is ``array<int>``, ``qs`` ``array<double>`` and ``q_step`` the q grid
    step; ``l1`` and ``l2`` are the penalty weights, ``least_squares`` marks
    ``reg_param = 0``.  The keys must be a subset of the analysed series' keys.
    """

    df: DataFrame
    keys: tuple[str, ...]


Params = AnalysisParams | KeyedParams


def _double_array(values: Sequence[float]) -> Column:
    # One SQL expression instead of a literal per element; the shortest repr
    # of a double reads back as exactly that double.
    return F.expr("array(" + ", ".join(f"CAST('{float(v)!r}' AS DOUBLE)" for v in values) + ")")


def _int_array(values: Sequence[int]) -> Column:
    return F.expr("array(" + ", ".join(str(int(v)) for v in values) + ")")


def literal_columns(params: AnalysisParams) -> dict[str, Column]:
    step, qs = params.q_step, params.qs
    return {
        "scales": _int_array(params.scales),
        "qs": _double_array(qs),
        "q_step": F.lit(float(step)),
        "l1": F.lit(float(params.l1)),
        "l2": F.lit(float(params.l2)),
        "least_squares": F.lit(params.reg_param == 0),
        "log_base": F.lit(float(params.log_base)),
        "intercept": F.lit(bool(params.intercept)),
    }


def with_params(
    df: DataFrame, params: Params, names: Sequence[str]
) -> tuple[DataFrame, dict[str, Column]]:
    """Make parameter values available as columns of ``df``.

    Static parameters are literals; keyed ones are joined from the (small)
    parameter table on its keys.
    """
    if isinstance(params, AnalysisParams):
        lits = literal_columns(params)
        return df, {n: lits[n] for n in names}
    keys = list(params.keys)
    cols = [n for n in names if n not in df.columns]
    if cols:
        df = df.join(params.df.select(*keys, *cols), on=keys, how="inner")
    return df, {n: F.col(n) for n in names}


def param_table(params: Params, keys_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """One row of parameters per distinct key of ``keys_df``."""
    if isinstance(params, AnalysisParams):
        lits = literal_columns(params)
        return keys_df.select(*keys, *[lits[n].alias(n) for n in PARAM_FIELDS])
    return keys_df.join(params.df.select(*params.keys, *PARAM_FIELDS), on=list(params.keys))


def zero_residual_threshold() -> Column:
    return F.lit(LEAST_SQUARES_ZERO_RESIDUAL)
