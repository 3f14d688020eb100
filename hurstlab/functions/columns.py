"""Column and DataFrame helpers shared by the operators."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def key_list(keys: str | Sequence[str] | None) -> list[str]:
    if keys is None:
        return []
    if isinstance(keys, str):
        return [keys]
    return list(keys)


def join_on_keys(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Equi-join on ``keys`` that treats NULL keys as equal (a NULL key is its own series).

    Keeps the left side's key columns and every non-key column of the right side.
    """
    keys = list(keys)
    renamed = {k: f"__rk_{k}" for k in keys}
    r = right.select(
        *[F.col(k).alias(renamed[k]) for k in keys], *[c for c in right.columns if c not in keys]
    )
    if not keys:
        raise ValueError("join_on_keys needs at least one key column")
    cond = [left[k].eqNullSafe(r[renamed[k]]) for k in keys]
    return left.join(r, cond, how).drop(*renamed.values())


def freshly_shuffled(df: DataFrame) -> DataFrame:
    """The small side of a join on a skewed key, spread anew.

    The join then has a shuffle right below both sides, without which adaptive execution does not split a hot key's partition.
    """
    return df.repartition(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")))


def finite(c: Column) -> Column:
    """True when a double is neither NULL, NaN nor infinite."""
    return c.isNotNull() & ~F.isnan(c) & (F.abs(c) != F.lit(float("inf")))


def is_bad_value(c: Column) -> Column:
    """True for a NULL, NaN, +Infinity or -Infinity reading."""
    return ~finite(c)


def _round_expr(c: Column, dtype: T.DataType, digits: int) -> Column:
    if isinstance(dtype, (T.DoubleType, T.FloatType)):
        # Adding 0.0 turns a rounded -0.0 into 0.0.
        return F.round(c, digits) + F.lit(0.0)
    if isinstance(dtype, T.ArrayType):
        return F.transform(c, lambda e: _round_expr(e, dtype.elementType, digits))
    if isinstance(dtype, T.StructType):
        return F.struct(*[_round_expr(c[f.name], f.dataType, digits).alias(f.name) for f in dtype.fields])
    return c


def round_doubles(df: DataFrame, digits: int | None) -> DataFrame:
    """Round every double (also inside arrays and structs) to ``digits`` decimal places.

    Report queries round their output so that reruns, different partitionings and
    other engines give identical tables despite floating-point summation order.
    """
    if digits is None:
        return df
    out = []
    for f in df.schema.fields:
        expr = _round_expr(F.col(f"`{f.name}`"), f.dataType, digits)
        if isinstance(f.dataType, T.ArrayType | T.StructType):
            expr = F.when(F.col(f"`{f.name}`").isNull(), F.lit(None).cast(f.dataType)).otherwise(expr)
        out.append(expr.alias(f.name))
    return df.select(*out)


MICROS_PER_DAY = 86_400_000_000


def utc_day(ts: Column) -> Column:
    """UTC calendar day of a timestamp, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(MICROS_PER_DAY)).cast("int"))


def utc_day_start(day: Column) -> Column:
    """The instant a UTC calendar day begins."""
    return F.timestamp_micros(F.unix_date(day).cast("long") * F.lit(MICROS_PER_DAY))
