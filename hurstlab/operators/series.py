"""Series preparation: index, length and mean, centring and the profile.

A series can be far larger than one task can hold (one series may carry a third
of all readings), so nothing here windows over a whole series.  Instead every
series is cut into *blocks* of consecutive readings by its order column:

1. a tiny per-series pre-aggregate gives the order column's range and row
   count, from which each series gets a block span of about
   ``rows_per_block`` readings (at most ``max_blocks`` blocks per series);
2. readings are hash-partitioned once by (series, block); copies are dropped
   inside that partitioning, block totals are computed there, and the running
   index and running sum are windows within one block;
3. each block's offset is the exclusive running total over the small table of
   block totals, joined back on (series, block) without moving the readings.

The result is the same as a window over the whole series, with work spread over
all blocks.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from hurstlab.functions.columns import freshly_shuffled, is_bad_value, key_list
from hurstlab.functions.keys import decode_keys, encode_keys

ROWS_PER_BLOCK = 4096
MAX_BLOCKS_PER_SERIES = 1 << 20
# A task sorts and groups about this many readings at once, however many the table holds.
ROWS_PER_TASK = 1 << 19
# Exact sums of readings use this decimal type; values that do not fit fall back to doubles.
EXACT_SUM_TYPE = T.DecimalType(38, 18)
# The mean as a decimal for exact block offsets, and block row counts.
MEAN_TYPE = T.DecimalType(26, 18)
# Sums below SMALL_SUM are divided with 28 decimals, so that means in small units keep their digits.
SMALL_SUM_TYPE = T.DecimalType(38, 28)
SMALL_SUM = 10**9
COUNT_TYPE = T.DecimalType(12, 0)

BLOCK = "_block"


def exact_mean(total: Column, n: Column) -> Column:
    """``total / n`` of an exact decimal sum, divided as decimals and rounded to double once."""
    n = n.cast(COUNT_TYPE)
    small = (total.try_cast(SMALL_SUM_TYPE) / n).cast("double")
    return F.when(F.abs(total) < SMALL_SUM, small).otherwise((total / n).cast("double"))


def _order_columns(order_by: str, tie_break: Sequence[Column]) -> list[Column]:
    return [F.col(order_by).asc(), *tie_break]


def reading_parts(df: DataFrame, copies: int = 1) -> int | None:
    """Number of parts for ``copies`` times the rows of ``df``; None if there are so few that Spark's own choice is fine.

    Spark joins small parts until there is one for each core, which then grow with the table.
    """
    spark = df.sparkSession
    parts = -(-df.count() * copies // ROWS_PER_TASK)
    if parts <= spark.sparkContext.defaultParallelism:
        return None
    # With fewer parts than other shuffles have, a join would deal the readings out again.
    return max(parts, int(spark.conf.get("spark.sql.shuffle.partitions")))


def dealt(df: DataFrame, parts: int | None, keys: Sequence[str]) -> DataFrame:
    """``df`` hashed by ``keys`` into ``parts`` parts (None: as many as Spark finds right)."""
    return df.repartition(parts, *keys) if parts else df.repartition(*keys)


@dataclass
class SeriesScan:
    """Readings partitioned by (series, block), with block and series totals.

    ``ikeys`` are the internal (non-NULL) series keys; ``blocked`` holds one row
    per reading with ``_block``; ``blocks`` one row per block with the series
    totals and the block's offsets; ``stats`` one row per series with ``n``,
    ``n_bad`` and ``mean``.  ``blocked`` is referenced by identical plans only,
    so Spark shuffles the readings once and reuses that exchange.
    """

    keys: list[str]
    ikeys: list[str]
    order_by: str
    value: str
    tie_break: list[Column]
    blocked: DataFrame
    blocks: DataFrame
    stats: DataFrame
    _profile: DataFrame | None = field(default=None, repr=False)

    @property
    def block_keys(self) -> list[str]:
        return [*self.ikeys, BLOCK]

    def _local_window(self):
        return Window.partitionBy(*self.block_keys).orderBy(*_order_columns(self.order_by, self.tie_break))

    def _with_blocks(self, cols: list[str], good_only: bool) -> DataFrame:
        info = self.blocks
        if good_only:
            info = info.where(F.col("n_bad") == 0)
        info = info.select(*self.block_keys, *cols)
        return self.blocked.join(info.hint("shuffle_hash"), on=self.block_keys)

    def indexed(self, good_only: bool = False) -> DataFrame:
        """Every reading with ``idx`` = 0 .. n-1 in order; with ``good_only`` no bad series, and its length ``n``."""
        local = self._with_blocks(["_before", "n"] if good_only else ["_before"], good_only)
        rn = F.row_number().over(self._local_window())
        return local.withColumn("idx", (F.col("_before") + rn - 1).cast("long")).drop("_before")

    def profile(self) -> DataFrame:
        """Good series only: ``ikeys, _block, idx, profile, centered, n``.

        ``centered = value - mean`` and ``profile`` is its running sum up to
        ``idx``: the block's exact offset plus a running sum within the block.
        The rows stay partitioned by (series, ``_block``), so joins on those
        columns need no further shuffle of the readings.
        """
        if self._profile is not None:
            return self._profile
        local = self._with_blocks(["_before", "_offset", "mean", "n"], good_only=True)
        lw = self._local_window()
        centered = F.col(self.value) - F.col("mean")
        out = local.select(
            *self.ikeys,
            BLOCK,
            (F.col("_before") + F.row_number().over(lw) - 1).cast("long").alias("idx"),
            (F.col("_offset") + F.sum(centered).over(lw.rowsBetween(Window.unboundedPreceding, 0))).alias("profile"),
            centered.alias("centered"),
            "n",
        )
        self._profile = out
        return out


def reading_totals(value: str) -> list[Column]:
    """Aggregates over readings: rows, bad ones, exact decimal sum and how many values it could hold, and plain sum."""
    v = F.col(value)
    bad = is_bad_value(v)
    exact = F.when(~bad, v).try_cast(EXACT_SUM_TYPE)
    return [
        F.count(F.lit(1)).alias("_cnt"),
        F.sum(bad.cast("long")).alias("_nbad"),
        F.try_sum(exact).alias("_dsum"),
        F.count(exact).alias("_dok"),
        F.sum(F.when(~bad, v)).alias("_fsum"),
    ]


def _block_table(blocked: DataFrame, ikeys: list[str], value: str) -> DataFrame:
    """Per block: counts and sums, the series totals and mean, and the block's offsets.

    One window over the small block table gives both the series totals
    (whole-partition frame) and the exclusive running totals of earlier blocks.
    The centred offset of a block, the sum of ``value - mean`` over all earlier
    readings, is computed in exact decimal arithmetic from the exact block sums,
    so it does not lose digits however long the series is.
    """
    per_block = blocked.groupBy(*ikeys, BLOCK).agg(*reading_totals(value))
    whole = Window.partitionBy(*ikeys)
    before = Window.partitionBy(*ikeys).orderBy(BLOCK).rowsBetween(Window.unboundedPreceding, -1)
    # The exact path needs every block's decimal sum (no overflow, no value beyond the decimal range).
    block_exact = F.col("_dsum").isNotNull() & (F.col("_dok") == F.col("_cnt") - F.col("_nbad"))
    t = per_block.select(
        "*",
        F.sum("_cnt").over(whole).alias("n"),
        F.sum("_nbad").over(whole).alias("n_bad"),
        F.try_sum("_dsum").over(whole).alias("_tdsum"),
        F.min(block_exact.cast("int")).over(whole).alias("_all_exact"),
        F.sum("_fsum").over(whole).alias("_tfsum"),
        F.coalesce(F.sum("_cnt").over(before), F.lit(0)).alias("_before"),
    )
    exact_ok = (F.col("_all_exact") == 1) & F.col("_tdsum").isNotNull()
    mean = F.when(
        F.col("n_bad") == 0,
        F.when(exact_ok, exact_mean(F.col("_tdsum"), F.col("n"))).otherwise(F.col("_tfsum") / F.col("n")),
    )
    t = t.withColumn("mean", mean).withColumn("_exact", exact_ok)
    mean_dec = F.col("mean").try_cast(MEAN_TYPE)
    centred_dec = F.col("_dsum") - F.col("_cnt").cast(COUNT_TYPE) * mean_dec
    centred_dbl = F.col("_fsum") - F.col("_cnt") * F.col("mean")
    t = t.select(
        "*",
        F.coalesce(F.try_sum(centred_dec).over(before), F.lit(0).cast(EXACT_SUM_TYPE)).alias("_odec"),
        F.coalesce(F.sum(centred_dbl).over(before), F.lit(0.0)).alias("_odbl"),
        mean_dec.isNotNull().alias("_mean_ok"),
    )
    offset = F.when(F.col("_exact") & F.col("_mean_ok"), F.col("_odec").cast("double")).otherwise(F.col("_odbl"))
    return t.select(
        *ikeys,
        BLOCK,
        F.col("n").cast("long").alias("n"),
        F.col("n_bad").cast("long").alias("n_bad"),
        "mean",
        F.col("_before").cast("long").alias("_before"),
        offset.alias("_offset"),
    )


def _split_overfull(blocked: DataFrame, ikeys: list[str], order_by: str, rows_per_block: int, max_blocks: int) -> DataFrame:
    """Cut blocks of more than twice ``rows_per_block`` readings into equal spans of their own range.

    Only overfull blocks are joined, so the joined table is small and broadcast once measured, if it is not empty.
    """
    full = blocked.groupBy(*ikeys, BLOCK).agg(F.count(F.lit(1)).alias("_rows"), F.min(order_by).alias("_lo"), F.max(order_by).alias("_hi"))
    parts = F.least(F.ceil(F.col("_rows") / rows_per_block), F.lit(max_blocks))
    span = F.ceil((F.col("_hi").cast("double") - F.col("_lo").cast("double") + 1) / parts).cast("long")
    full = full.where(F.col("_rows") > 2 * rows_per_block).select(*ikeys, BLOCK, F.col("_lo").cast("long").alias("_lo"), span.alias("_span"))
    own = F.coalesce(F.expr(f"(cast(`{order_by}` as bigint) - _lo) div _span"), F.lit(0))
    return blocked.join(full, [*ikeys, BLOCK], "left").withColumn(BLOCK, F.col(BLOCK) * MAX_BLOCKS_PER_SERIES + own).drop("_lo", "_span")


def scan_series(
    df: DataFrame,
    keys: str | Sequence[str] | None,
    order_by: str,
    value: str = "value",
    tie_break: Sequence[Column] = (),
    dedup_on: Sequence[str] | None = None,
    rows_per_block: int = ROWS_PER_BLOCK,
    max_blocks: int = MAX_BLOCKS_PER_SERIES,
    split_rounds: int = 0,
    parts: int | None = None,
    lengths: DataFrame | None = None,
) -> SeriesScan:
    """Partition readings of keyed series into blocks (see the module docstring).

    ``order_by`` is an integer column giving the order within a series (ties,
    if any, are ordered by ``tie_break``).  ``dedup_on`` names columns whose
    equal values mark copies of one reading; copies must share ``order_by``.

    Blocks are equal spans of ``order_by``.  Where its values are clustered, as when one lies far off, most
    readings may fall into one span: up to two ``split_rounds`` cut each overfull block again, by its own range.
    ``parts`` is the number of parts that the blocks are dealt into (:func:`reading_parts`).
    Where ``order_by`` is known to run 0 .. n-1, ``lengths`` (``keys, n``) spares the pass over ``df`` that finds its range.
    """
    keys = key_list(keys)
    extra = [c for c in (dedup_on or []) if c not in (*keys, order_by, value)]
    base = df.select(*keys, order_by, value, *extra)
    base, ikeys = encode_keys(base, keys)

    if lengths is None:
        pre = base.groupBy(*ikeys).agg(
            F.count(F.lit(1)).alias("_rows"),
            F.min(order_by).alias("_lo"),
            F.max(order_by).alias("_hi"),
        )
    else:
        pre = encode_keys(lengths, keys)[0].select(*ikeys, F.col("n").alias("_rows"), F.lit(0).alias("_lo"), (F.col("n") - 1).alias("_hi"))
    nblocks = F.least(
        F.greatest(F.ceil(F.col("_rows") / F.lit(rows_per_block)), F.lit(1)), F.lit(max_blocks)
    )
    span = F.greatest(
        F.ceil((F.col("_hi").cast("double") - F.col("_lo").cast("double") + 1) / nblocks), F.lit(1)
    ).cast("long")
    spans = freshly_shuffled(pre.select(*ikeys, F.col("_lo").cast("long").alias("_lo"), span.alias("_span")))
    if parts:
        # Too many series and days to broadcast must not make Spark sort all readings, in as few tasks as other shuffles have.
        spans = spans.hint("shuffle_hash")

    blocked = (
        base.join(spans, on=ikeys)
        .withColumn(BLOCK, F.expr(f"(cast(`{order_by}` as bigint) - _lo) div _span"))
        .drop("_lo", "_span")
    )
    for _ in range(split_rounds):
        blocked = _split_overfull(blocked, ikeys, order_by, rows_per_block, max_blocks)
    blocked = dealt(blocked, parts, [*ikeys, BLOCK])
    if dedup_on:
        blocked = blocked.dropDuplicates([*ikeys, BLOCK, *dedup_on])
    blocks = _block_table(blocked, ikeys, value)
    first = blocks.where(F.col("_before") == 0)
    stats = first.select(*ikeys, "n", "n_bad", "mean")
    return SeriesScan(keys, ikeys, order_by, value, list(tie_break), blocked, blocks, stats)


def index_series(
    df: DataFrame,
    keys: str | Sequence[str] | None = "series_id",
    order_by: str = "seq",
    value: str = "value",
    tie_break: Sequence[Column] = (),
    dedup_on: Sequence[str] | None = None,
    **scan_opts,
) -> DataFrame:
    """Number each series' readings 0 .. n-1 in order; values are kept unchanged.

    Output: ``keys, idx, order_by, value``.
    """
    scan = scan_series(df, keys, order_by, value, tie_break, dedup_on, **scan_opts)
    out = scan.indexed().select(*scan.ikeys, "idx", order_by, value)
    return decode_keys(out, scan.keys)


def series_stats(
    df: DataFrame,
    keys: str | Sequence[str] | None = "series_id",
    order_by: str = "seq",
    value: str = "value",
    dedup_on: Sequence[str] | None = None,
    **scan_opts,
) -> DataFrame:
    """Length ``n``, count of bad readings ``n_bad`` and ``mean`` of every series.

    The mean is the exact decimal sum of the readings divided by ``n`` and is NULL
    for a bad series (one holding NULL, NaN or an infinity).
    """
    scan = scan_series(df, keys, order_by, value, (), dedup_on, **scan_opts)
    return decode_keys(scan.stats, scan.keys)


def center_series(
    df: DataFrame,
    keys: str | Sequence[str] | None = "series_id",
    order_by: str = "seq",
    value: str = "value",
    tie_break: Sequence[Column] = (),
    dedup_on: Sequence[str] | None = None,
    **scan_opts,
) -> DataFrame:
    """``keys, idx, centered`` with ``centered = value - mean``; bad series give no rows."""
    scan = scan_series(df, keys, order_by, value, tie_break, dedup_on, **scan_opts)
    out = scan.profile().select(*scan.ikeys, "idx", "centered")
    return decode_keys(out, scan.keys)


def build_profile(
    df: DataFrame,
    keys: str | Sequence[str] | None = "series_id",
    order_by: str = "seq",
    value: str = "value",
    tie_break: Sequence[Column] = (),
    dedup_on: Sequence[str] | None = None,
    **scan_opts,
) -> DataFrame:
    """``keys, idx, profile``: running sum of mean-centred values; bad series give no rows."""
    scan = scan_series(df, keys, order_by, value, tie_break, dedup_on, **scan_opts)
    out = scan.profile().select(*scan.ikeys, "idx", "profile")
    return decode_keys(out, scan.keys)
