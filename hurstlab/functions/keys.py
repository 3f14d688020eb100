"""Series keys that are safe for plain equi-joins.

A NULL key value is a series of its own.  Rather than null-safe joins, whose
derived join keys stop Spark from reusing an existing hash partitioning, every
key is replaced by a non-NULL value plus a NULL flag once, at the start of a
plan, and restored at the end.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

SINGLE_SERIES_KEY = "__series"


def _placeholder(dtype: T.DataType) -> Column:
    if isinstance(dtype, T.StringType):
        return F.lit("")
    if isinstance(dtype, T.BooleanType):
        return F.lit(False)
    if isinstance(dtype, T.DateType):
        return F.lit("1970-01-01").cast("date")
    if isinstance(dtype, (T.TimestampType, T.TimestampNTZType)):
        return F.lit("1970-01-01 00:00:00").cast(dtype)
    return F.lit(0).cast(dtype)


def null_flag(key: str) -> str:
    return f"__null_{key}"


def encode_keys(df: DataFrame, keys: Sequence[str]) -> tuple[DataFrame, list[str]]:
    """Return ``df`` with non-NULL key columns and the internal key list.

    With no keys the whole table is one series under a constant key.  The
    constant is derived from a column rather than written as a literal: Spark
    would fold a literal into partitioning expressions, and the repartitioned
    readings would then no longer satisfy later groupings and joins on the key.
    """
    keys = list(keys)
    if not keys:
        # A 32-bit hash divided (truncating) by 2^32 is always 0.
        zero = F.expr(f"cast(hash(`{df.columns[0]}`) as bigint) div 4294967296")
        return df.withColumn(SINGLE_SERIES_KEY, zero), [SINGLE_SERIES_KEY]
    ikeys: list[str] = []
    for k in keys:
        field = df.schema[k]
        if field.nullable:
            flag = null_flag(k)
            df = df.withColumn(flag, F.col(k).isNull()).withColumn(
                k, F.coalesce(F.col(k), _placeholder(field.dataType))
            )
            ikeys += [k, flag]
        else:
            ikeys.append(k)
    return df, ikeys


def decode_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Undo :func:`encode_keys`: restore NULL keys and drop the internal columns."""
    keys = list(keys)
    if not keys:
        return df.drop(SINGLE_SERIES_KEY) if SINGLE_SERIES_KEY in df.columns else df
    for k in keys:
        flag = null_flag(k)
        if flag in df.columns:
            df = df.withColumn(k, F.when(F.col(flag), F.lit(None)).otherwise(F.col(k))).drop(flag)
    return df
