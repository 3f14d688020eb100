"""How text filters interact: what each removes after every choice of earlier ones, per part of a corpus.

The rows that fail a filter form a sorted list of row numbers per part and range of rows.  One
galloping merge of a range's lists counts how many rows stand in exactly which lists.  Those counts add up
over all ranges, and give the sizes of all unions and differences of the lists, and so every order of the filters.
"""

from __future__ import annotations

from bisect import bisect_left
from collections import Counter
from collections.abc import Iterator, Sequence
from itertools import permutations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hurstlab.llm.stored import stored
from hurstlab.sources.tables import read_table

RANGE_BITS = 16
COUNTS = ("kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley")


def text_failures(text: Column) -> dict[str, Column]:
    """Too short, repetitive, shouting, and holding signs of code or markup."""
    words = F.array_remove(F.split(text, r"[\x20\x09-\x0D]+"), "")
    capitals = F.regexp_replace(text, "[^A-Z]+", "")
    return {
        "A": F.size(words) < 200,
        "B": 100 * F.size(F.array_distinct(words)).cast("long") < 50 * F.size(words).cast("long"),
        "C": 100 * F.length(capitals).cast("long") > 2 * F.length(text).cast("long"),
        "D": text.rlike("[#$%&*|]"),
    }


def gallop(ids: Sequence[int], value: int, at: int) -> int:
    """Where in ids, from `at` on, the first one not below value stands: doubling steps, then bisection."""
    step = 1
    while at + step < len(ids) and ids[at + step] < value:
        step *= 2
    return bisect_left(ids, value, at + step // 2, min(at + step + 1, len(ids)))


def overlaps(lists: Sequence[Sequence[int]]) -> Counter[int]:
    """How many ids stand in exactly which of the sorted lists, as a bit per list."""
    found: Counter[int] = Counter()
    at = [0] * len(lists)
    heads = {i: ids[0] for i, ids in enumerate(lists) if len(ids)}
    while heads:
        low = min(heads.values())
        holders = [i for i, head in heads.items() if head == low]
        if len(holders) == 1:  # all its ids below the other heads stand in this list alone
            i = holders[0]
            other = min((head for j, head in heads.items() if j != i), default=None)
            end = len(lists[i]) if other is None else gallop(lists[i], other, at[i])
            found[1 << i] += end - at[i]
            at[i] = end
        else:
            found[sum(1 << i for i in holders)] += 1
            for i in holders:
                at[i] += 1
        for i in holders:
            if at[i] < len(lists[i]):
                heads[i] = lists[i][at[i]]
            else:
                del heads[i]
    return found


def without(ids: Sequence[int], some: Sequence[int]) -> list[int]:
    """The ids that are not in `some`; both are sorted."""
    left, i, j = [], 0, 0
    while i < len(ids) and j < len(some):
        if ids[i] == some[j]:
            i, j = i + 1, j + 1
        elif ids[i] < some[j]:
            end = gallop(ids, some[j], i)
            left.extend(ids[i:end])
            i = end
        else:
            j = gallop(some, ids[i], j)
    return left + list(ids[i:])


def range_counts(rows: DataFrame, lists: int, copies: int) -> DataFrame:
    """(row, part, bits, first) -> part, bits and n: how many rows of a range stand in exactly these lists.

    Rows with `first` only name a row that is the first with its text; the others form the list `copies`.
    """

    def count(table: pa.Table) -> pa.Table:
        row, bits, first = (table[c].to_numpy() for c in ("row", "bits", "first"))
        firsts = np.sort(row[first]).tolist()
        row, bits, parts = row[~first], bits[~first], table["part"].combine_chunks().filter(pa.array(~first)).dictionary_encode()
        part = parts.indices.to_numpy(zero_copy_only=False)
        order = np.lexsort((row, part))
        found = []
        for name, own in zip(parts.dictionary.to_pylist(), np.split(order, np.cumsum(np.bincount(part))[:-1])):
            ids, held = row[own], bits[own]
            postings = [ids[held >> b & 1 == 1].tolist() for b in range(lists)]
            postings[copies] = without(ids.tolist(), firsts)
            sizes = overlaps(postings)
            sizes[0] = len(ids) - sum(sizes.values())
            found += [(name, b, n) for b, n in sizes.items() if n]
        names, sets, counts = zip(*found) if found else ((), (), ())
        return pa.table([pa.array(names, pa.string()), pa.array(sets, pa.int32()), pa.array(counts, pa.int64())], ["part", "bits", "n"])

    return rows.groupBy(F.shiftright("row", RANGE_BITS)).applyInArrow(count, "part string, bits int, n long")


def every_order(counts: DataFrame, filters: str) -> DataFrame:
    """(part, sets) -> a row per part, order of the filters and step.

    sets lists (bits, n): rows that fail exactly the filters in bits; two more bits tell good and toxic rows.
    """
    k = len(filters)
    failing = np.arange(1 << k)
    orders = ["".join(p) for p in permutations(filters)]
    steps = [(sum(1 << filters.index(c) for c in order[:i]), filters.index(order[i])) for order in orders for i in range(k)]
    before, own = np.array([s[0] for s in steps])[:, None], np.array([s[1] for s in steps])
    fails, passed = failing >> own[:, None] & 1 == 1, failing & before == 0
    kept, removed, redundant = ~fails & passed, fails & passed, fails & ~passed
    alone = failing == 1 << own[:, None]

    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, sets in zip(batch["part"].to_pylist(), batch["sets"].to_pylist()):
                table = np.zeros(4 << k, np.int64)
                for s in sets:
                    table[s["bits"]] = s["n"]
                table = table.reshape(2, 2, -1)  # toxic, good, failing filters
                rows, good, toxic = table.sum((0, 1)), table[:, 1].sum(0), table[1].sum(0)
                lost = removed @ rows
                total = np.bincount(own, lost).astype(np.int64)
                yield pa.record_batch([pa.array([part] * len(own)), pa.array(np.repeat(orders, k)), pa.array(np.tile(np.arange(1, k + 1, dtype=np.int32), len(orders))),
                                       *map(pa.array, (kept @ rows, lost, redundant @ rows, alone @ rows, removed @ good, removed @ toxic, total[own]))],
                                      ["part", "filter_order", "step", *COUNTS])

    return counts.mapInArrow(each, "part string, filter_order string, step int, " + ", ".join(f"{c} long" for c in COUNTS))


def audit(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", part_col: str = "source") -> DataFrame:
    """Per part, order of the filters A to E and step: rows kept and removed, and what the step's filter does otherwise.

    Filters A to D are those of `text_failures`; E removes texts that also stand at a smaller id, in
    whatever part.  redundant: rows that fail the filter but went earlier; unique_fails: rows that
    fail no other; good_lost and toxic_lost: removed rows with these labels; shapley: rows that the filter removes, summed over all orders.

    Null texts count as empty, null parts as ''.  Ids may repeat or be null: of rows with the same text only one
    passes E, one with the smallest id.  An empty table gives no row.  Other columns are not read.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    fails = text_failures(text)
    bits = sum((F.when(c, F.lit(1 << i)).otherwise(0) for i, c in enumerate(fails.values())), F.lit(0))
    rows = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(part_col).cast("string"), F.lit("")).alias("part"),
                       F.unhex(F.sha2(text, 256)).alias("digest"), bits.alias("fails"))
    rows = stored(rows.withColumn("row", F.monotonically_increasing_id()), "checked")
    firsts = rows.groupBy("digest").agg(F.coalesce(F.min_by("row", "id"), F.min("row")).alias("row"))
    good, toxic = 2 << len(fails), 4 << len(fails)
    marks = F.when(F.col("quality") == 1, good).otherwise(0) + F.when(F.col("toxic") == 1, toxic).otherwise(0)
    marked = labels.groupBy(F.col(id_col).alias("id")).agg(F.bit_or(marks).alias("marks"))
    listed = rows.join(marked, "id", "left").select("row", "part", (F.col("fails") + F.coalesce("marks", F.lit(0))).alias("bits"), F.lit(False).alias("first"))
    listed = listed.unionByName(firsts.select("row", F.lit("").alias("part"), F.lit(0).alias("bits"), F.lit(True).alias("first")))
    counts = range_counts(listed, len(fails) + 3, copies=len(fails)).groupBy("part", "bits").agg(F.sum("n").alias("n"))
    counts = counts.groupBy("part").agg(F.collect_list(F.struct("bits", "n")).alias("sets"))  # at most one for each set of lists
    return every_order(counts, "".join(fails) + "E")


def document_filter_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """How five text filters interact on each source's documents."""
    return audit(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels"))
