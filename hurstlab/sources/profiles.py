"""Delivered profiles: validation and headerless ``idx,yval`` text files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hurstlab.functions.columns import freshly_shuffled
from hurstlab.sources.uploads import NUMBER_PATTERN

# Text of a profile file's name that carries the profile id.
PROFILE_ID_PATTERN = r"profile_id=(-?[0-9]+)"


def valid_profiles(points: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split delivered profile points into accepted points and rejected profiles.

    Input ``profile_id, idx, yval``; exact copies count once.  A profile is valid
    when its distinct ``idx`` are exactly 0 .. n-1 and no ``idx`` carries two
    different values.  Returns ``(points, rejected)``: ``profile_id, idx,
    profile`` (values unchanged, neither centred nor summed) and ``profile_id,
    reason`` with reason ``'not_zero_based'``, ``'gap'`` or ``'conflicting_values'``.
    """
    per_idx = points.groupBy("profile_id", "idx").agg(
        F.min("yval").alias("_lo"), F.max("yval").alias("_hi")
    )
    per_profile = per_idx.groupBy("profile_id").agg(
        F.count(F.lit(1)).alias("_n"),
        F.min("idx").alias("_min"),
        F.max("idx").alias("_max"),
        F.sum((F.col("_lo") != F.col("_hi")).cast("long")).alias("_conflicts"),
    )
    reason = (
        F.when(F.col("_min") != 0, F.lit("not_zero_based"))
        .when(F.col("_max") != F.col("_n") - 1, F.lit("gap"))
        .when(F.col("_conflicts") > 0, F.lit("conflicting_values"))
    )
    verdict = per_profile.select("profile_id", reason.alias("reason"))
    accepted = verdict.where(F.col("reason").isNull()).select("profile_id")
    rejected = verdict.where(F.col("reason").isNotNull())
    # A semi join would move below the aggregate, which then keeps a long profile in one task.
    good = per_idx.join(freshly_shuffled(accepted), "profile_id").select(
        "profile_id", "idx", F.col("_lo").alias("profile")
    )
    return good, rejected


def read_profile_csv(
    spark: SparkSession, path: str, id_pattern: str = PROFILE_ID_PATTERN
) -> tuple[DataFrame, DataFrame]:
    """Read headerless ``idx,yval`` files under ``path`` with a fixed schema.

    The profile id is taken from each file's path with ``id_pattern``.  A line
    with a wrong field count or a non-numeric field fails its whole file.
    Returns ``(rows, rejected)``: ``profile_id, idx, yval`` for every line of an
    accepted file, and ``file_path, first_bad_line_text`` for failed files.
    """
    text = (
        spark.read.option("recursiveFileLookup", "true")
        .text(path)
        .select(F.col("value").alias("line"), F.col("_metadata.file_path").alias("file_path"))
        .where(~F.col("file_path").rlike(r"(^|/)[._][^/]*$"))
    )
    fields = F.split(F.col("line"), ",", -1)
    first, last = F.trim(fields.getItem(0)), F.trim(F.element_at(fields, 2))
    idx = F.when(first.rlike(r"\A[+-]?[0-9]+\z"), first.try_cast("bigint"))
    yval = F.when(last.rlike(NUMBER_PATTERN), last.try_cast("double"))
    ok = (F.size(fields) == 2) & idx.isNotNull() & yval.isNotNull()
    parsed = text.select(
        "file_path",
        "line",
        F.regexp_extract("file_path", id_pattern, 1).try_cast("bigint").alias("profile_id"),
        F.when(ok, idx).alias("idx"),
        F.when(ok, yval).alias("yval"),
        ok.alias("_ok"),
    )
    verdict = parsed.groupBy("file_path").agg(
        F.min(F.when(~F.col("_ok"), F.col("line"))).alias("first_bad_line_text"),
        F.sum((~F.col("_ok")).cast("long")).alias("_bad"),
    )
    rejected = verdict.where(F.col("_bad") > 0).select("file_path", "first_bad_line_text")
    good_files = verdict.where(F.col("_bad") == 0).select("file_path")
    rows = parsed.join(freshly_shuffled(good_files), "file_path", "left_semi").select("profile_id", "idx", "yval")
    return rows, rejected
