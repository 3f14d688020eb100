"""Per-row grid columns for tables of parameters (one grid per request or curve).

A grid needs exact decimal stepping (see :mod:`hurstlab.params`), which Spark's
bounded decimals cannot guarantee for every input, so these are vectorised
pandas UDFs over the small parameter tables; they never touch readings.
"""

from __future__ import annotations

import math
import sys

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

import hurstlab.params
from hurstlab.params import q_grid, scale_grid

# The grid functions travel with the UDFs, so executors need no installed copy of the package.
cloudpickle.register_pickle_by_value(hurstlab.params)
cloudpickle.register_pickle_by_value(sys.modules[__name__])

Q_GRID_TYPE = T.StructType(
    [T.StructField("step", T.DoubleType()), T.StructField("qs", T.ArrayType(T.DoubleType()))]
)


def _usable(*vals) -> bool:
    return all(v is not None and not (isinstance(v, float) and math.isnan(v)) for v in vals)


@F.pandas_udf(T.ArrayType(T.IntegerType()))
def _scale_grid_udf(lo: pd.Series, hi: pd.Series, count: pd.Series) -> pd.Series:
    out = []
    for a, b, c in zip(lo, hi, count):
        ok = _usable(a, b, c) and int(c) >= 2 and 2 <= int(a) < int(b)
        out.append(scale_grid(int(a), int(b), int(c)) if ok else None)
    return pd.Series(out, dtype=object)


@F.pandas_udf(Q_GRID_TYPE)
def _q_grid_udf(lo: pd.Series, hi: pd.Series, count: pd.Series) -> pd.DataFrame:
    steps, grids = [], []
    for a, b, c in zip(lo, hi, count):
        ok = _usable(a, b, c) and int(c) >= 2 and float(a) < float(b)
        if ok:
            step, qs = q_grid(float(a), float(b), int(c))
        else:
            step, qs = None, None
        steps.append(step)
        grids.append(qs)
    return pd.DataFrame({"step": pd.Series(steps, dtype=object), "qs": pd.Series(grids, dtype=object)})


def scale_grid_column(scale_min: Column, scale_max: Column, scale_count: Column) -> Column:
    """``array<int>`` of log-spaced scales; NULL for unusable parameters."""
    return _scale_grid_udf(scale_min.cast("int"), scale_max.cast("int"), scale_count.cast("int"))


def q_grid_column(q_min: Column, q_max: Column, q_count: Column) -> Column:
    """``struct<step, qs>`` of the evenly spaced q grid; NULL fields for unusable parameters."""
    return _q_grid_udf(q_min.cast("double"), q_max.cast("double"), q_count.cast("int"))
