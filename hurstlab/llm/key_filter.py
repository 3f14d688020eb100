"""Bloom filter of 64-bit keys with a fixed number of bits, small enough to send to every task.

More keys only let more others pass; what passes is always checked by a join or not harmful.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


class KeyFilter:
    def __init__(self, keys: DataFrame, bits: int = 24):
        """keys has one column, key, of well-mixed longs."""
        self.bits = bits
        high = F.shiftrightunsigned("key", 64 - bits)
        low = F.col("key").bitwiseAND(F.lit((1 << bits) - 1))
        words = keys.select(F.explode(F.array(high, low)).alias("place")).groupBy(F.shiftright("place", 6).alias("word")).agg(
            F.bit_or(F.expr("shiftleft(1L, cast(place & 63 as int))")).alias("set"))
        self.set = np.zeros(1 << bits - 6, np.int64)
        for row in words.toLocalIterator():  # at most 2 ** (bits - 6) rows
            self.set[row["word"]] = row["set"]

    def has(self, keys: np.ndarray) -> np.ndarray:
        """Which keys (unsigned) may be in the filter; none of its own keys is missed."""
        high = (keys >> np.uint64(64 - self.bits)).astype(np.int64)
        low = (keys & np.uint64((1 << self.bits) - 1)).astype(np.int64)
        return self._at(high) & self._at(low)

    def _at(self, place: np.ndarray) -> np.ndarray:
        return (self.set[place >> 6] >> (place & 63) & 1).astype(bool)
