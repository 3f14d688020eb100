"""All pairs of texts that may be near duplicates, by a prefix-filter join on their rarest shingles.

Put every text's shingles in one common order.  Two texts that share enough of them then share one
among the first few, so only those are joined.  The order is from rare to common: a passage that many
texts share stands last, and joins texts only if they have little else.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hurstlab.llm.stored import stored
from hurstlab.llm.words import slices

SLOT_BITS = 20


def shingle_counts(texts: DataFrame) -> np.ndarray:
    """How many shingles fall into each slot, a shingle's upper bits.  Rough counts do: any order finds all pairs."""

    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(1 << SLOT_BITS, np.int64)
        for batch in batches:
            for part in slices(batch, "shingles"):
                values = np.frombuffer(b"".join(part["shingles"].to_pylist()), "<u4")
                total += np.bincount(values >> np.uint32(32 - SLOT_BITS), minlength=len(total))
        slots = np.flatnonzero(total)
        yield pa.record_batch([pa.array(slots), pa.array(total[slots])], ["slot", "count"])

    found = texts.select("shingles").mapInArrow(each, "slot long, count long").groupBy("slot").agg(F.sum("count").alias("count")).toArrow()
    counts = np.zeros(1 << SLOT_BITS, np.uint64)
    counts[found["slot"].to_numpy()] = found["count"].to_numpy()
    return counts


def rarest(texts: DataFrame, counts: np.ndarray, similarity: float) -> DataFrame:
    """(id, root, shingles) -> id, root, size and, per shingle that a similar text may share first, shingle, rest and short.

    rest counts the shingles from this one on.  short: a text of the same size or longer may share it first.
    """

    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "shingles"):
                picked, sizes, rest, short = [], [], [], []
                for text in part["shingles"]:
                    values = np.frombuffer(text.as_py(), "<u4")
                    n = len(values)
                    ranks = np.sort(counts[values >> np.uint32(32 - SLOT_BITS)] << np.uint64(32) | values)
                    first = ranks[: n - int(np.ceil(similarity * n - 1e-9)) + 1]
                    left = n - np.arange(len(first))
                    picked.append((first & np.uint64(2**32 - 1)).astype(np.int64))
                    sizes.append(n)
                    rest.append(left)
                    short.append(left >= 2 * similarity / (1 + similarity) * n - 1e-9)
                lengths = [len(x) for x in picked]
                row = pa.array(np.repeat(np.arange(len(part)), lengths))
                yield pa.record_batch([part["id"].take(row), part["root"].take(row), pa.array(np.repeat(sizes, lengths)),
                                       *(pa.array(np.concatenate(x)) for x in (picked, rest, short))], ["id", "root", "size", "shingle", "rest", "short"])

    kind = texts.schema["id"].dataType.simpleString()
    return texts.select("id", "root", "shingles").mapInArrow(each, f"id {kind}, root {kind}, size long, shingle long, rest long, short boolean")


def possible_pairs(texts: DataFrame, similarity: float) -> DataFrame:
    """(id, root, shingles) -> all pairs (a, b), a < b, of different roots that may be similar.

    Most texts of a shingle may have one root.  They are joined only with its other texts, not among each other.
    """
    rows = stored(rarest(texts, shingle_counts(texts), similarity), "rarest")
    roots = rows.groupBy("shingle", "root").count().groupBy("shingle").agg(F.max_by("root", "count").alias("main"), F.count("*").alias("roots"))
    rows = stored(rows.join(roots.where("roots > 1"), "shingle").withColumn("other", F.col("root") != F.col("main")).drop("main", "roots"), "shared")
    shorter = rows.where("short").withColumn("part", ~F.col("other")).alias("s")
    parts = F.when(F.col("other"), F.array(F.lit(False), F.lit(True))).otherwise(F.array(F.lit(False)))
    longer = rows.withColumn("part", F.explode(parts)).alias("l")
    enough = F.least("s.rest", "l.rest") >= similarity / (1 + similarity) * (F.col("s.size") + F.col("l.size")) - 1e-9
    ordered = (F.col("s.size") < F.col("l.size")) | (F.col("s.size") == F.col("l.size")) & (F.col("s.id") < F.col("l.id"))
    same = (F.col("s.shingle") == F.col("l.shingle")) & (F.col("s.part") == F.col("l.part"))
    pairs = shorter.join(longer, same & (F.col("s.root") != F.col("l.root")) & ordered & enough)
    return pairs.select(F.least("s.id", "l.id").alias("a"), F.greatest("s.id", "l.id").alias("b")).distinct()
