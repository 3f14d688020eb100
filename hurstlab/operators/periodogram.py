"""Power of series at their lowest frequencies, by a Fourier transform that is spread over the series.

Only the lowest ``sqrt(n)`` of a series' frequencies are wanted.  The series is cut into parts of about that
many readings; each part's share of all wanted frequencies is a chirp transform, and the shares add up.
So the work is ``n log n``, no task holds more than a part, and no more shares than readings are shuffled.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

LEAST_PART = 4096
# Power this small against the series' own is rounding noise.
NOISE = 1e-20


def chirp_transform(x: np.ndarray, start: int, n: int, m: int) -> np.ndarray:
    """Sum of ``x[u] * exp(-2 pi i k (start + u) / n)`` for k = 1 .. m.

    With ``k u = (k^2 + u^2 - (k - u)^2) / 2`` the sum is a convolution.  Phases are reduced as integers.
    """
    def phase(squares: np.ndarray) -> np.ndarray:
        return np.exp(-1j * np.pi * (squares % (2 * n)) / n)

    u, k = np.arange(len(x)), np.arange(1, m + 1)
    size = 1 << int(len(x) + m).bit_length()
    chirp = np.zeros(size, complex)
    gaps = np.arange(1 - len(x), m + 1)  # k - u, down from the last u at k = 0
    chirp[gaps % size] = phase(gaps**2).conj()
    mixed = np.fft.ifft(np.fft.fft(x * phase(u**2), size) * np.fft.fft(chirp))[1 : m + 1]
    turned = np.array([start * int(i) % n for i in k], np.int64)
    return mixed * phase(k**2) * np.exp(-2j * np.pi * turned / n)


def low_power(centred: DataFrame, ikeys: Sequence[str]) -> DataFrame:
    """``keys, idx, centered, n`` -> ``keys, n, k, power`` for k = 1 .. floor(sqrt(n))."""
    names = list(ikeys)

    def share(table: pa.Table) -> pa.Table:
        table = table.sort_by("idx")
        n, start = table["n"][0].as_py(), table["idx"][0].as_py()
        m = int(np.sqrt(n))
        found = chirp_transform(table["centered"].to_numpy(), start, n, m)
        columns = [pa.array([table[c][0].as_py()] * m, table.schema.field(c).type) for c in (*names, "n")]
        return pa.table([*columns, pa.array(np.arange(1, m + 1)), pa.array(found.real), pa.array(found.imag)], [*names, "n", "k", "re", "im"])

    part = F.floor(F.col("idx") / F.greatest(F.lit(LEAST_PART), F.ceil(F.sqrt("n")))).alias("_part")
    rows = centred.select(*names, "idx", "centered", "n", part)
    kinds = ", ".join(f"`{c}` {rows.schema[c].dataType.simpleString()}" for c in names)
    shares = rows.groupBy(*names, "_part").applyInArrow(share, f"{kinds}, n long, k long, re double, im double")
    sums = shares.groupBy(*names, "n", "k").agg(F.sum("re").alias("re"), F.sum("im").alias("im"))
    return sums.select(*names, "n", "k", (F.col("re") * F.col("re") + F.col("im") * F.col("im")).alias("power"))


def spectral_hurst(centred: DataFrame, ikeys: Sequence[str]) -> DataFrame:
    """``keys, hurst_spectral``: (1 - slope) / 2 of log power against log frequency; NULL where a power is noise."""
    x = F.log(2 * F.sin(F.lit(np.pi) * F.col("k") / F.col("n")))
    total = centred.groupBy(*ikeys).agg(F.sum(F.col("centered") * F.col("centered")).alias("_total"))
    fit = low_power(centred, ikeys).groupBy(*ikeys).agg(
        F.regr_slope(F.log("power"), x).alias("_slope"), F.min("power").alias("_least"), F.first("n").alias("_n"))
    clear = F.col("_least") > NOISE * F.col("_n") * F.col("_total")
    return fit.join(total, list(ikeys)).select(*ikeys, F.when(clear, (1 - F.col("_slope")) / 2).alias("hurst_spectral"))
