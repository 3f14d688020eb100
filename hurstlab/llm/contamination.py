"""Benchmark items inside long documents, by size-partitioned MinHash containment search.

Items are partitioned by their number of five-word shingles, up to 8, 16, 32, ...  For each partition
a document is seen through overlapping windows little longer than the partition's items, so that an
item's share of its window stays high however long the document is.  A window is a candidate for the
items with which it shares the minimum under one of the hash functions.  Candidates are verified by
the share of the item's shingles that the whole document holds, as an item may stand there in parts.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hurstlab.llm.key_filter import KeyFilter
from hurstlab.llm.stored import stored
from hurstlab.llm.words import mix, shingles_of, slices, words_of
from hurstlab.sources.tables import read_table

FUNCTIONS = 32
CONTAINMENT = 0.8
SMALLEST = 8
STEPS = 4

_FACTORS = mix(np.arange(1, FUNCTIONS + 1, dtype=np.uint64)) | np.uint64(1)


def keys_of(minima: np.ndarray, function: int, size: int) -> np.ndarray:
    """One 64-bit key for a minimum under a function in a size partition."""
    return mix(minima, 1000 * function + size.bit_length())


def item_signatures(items: DataFrame) -> DataFrame:
    """(id, text) -> item, size (its partition), shingles (different ones) and keys, one per hash function."""

    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            shingles, first, _ = shingles_of(words_of(batch["text"]))
            rows = []
            for i, (a, b) in enumerate(zip(first[:-1], first[1:])):
                own = np.unique(shingles[a:b])
                if len(own):
                    size = max(SMALLEST, 1 << int(b - a - 1).bit_length())
                    keys = [int(keys_of((own * f).min(keepdims=True), k, size).view(np.int64)[0]) for k, f in enumerate(_FACTORS)]
                    rows.append((i, size, own.view(np.int64), keys))
            if rows:
                at, size, own, keys = zip(*rows)
                yield pa.record_batch([batch["id"].take(pa.array(at)), pa.array(size, pa.int64()), pa.array(own, pa.list_(pa.int64())),
                                       pa.array(keys, pa.list_(pa.int64()))], ["item", "size", "shingles", "keys"])

    return items.mapInArrow(each, f"item {items.schema['id'].dataType.simpleString()}, size long, shingles array<long>, keys array<long>")


def windows(shingles: np.ndarray, first: np.ndarray, size: int, known: KeyFilter) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Texts and keys of the windows that share a minimum with an item, as far as the filter tells, per hash function.

    A window spans STEPS + 1 steps of size / STEPS shingles, and so holds every run of `size` shingles.
    """
    step = size // STEPS
    counts = np.diff(first)
    per_text = -(-counts // step)
    text = np.repeat(np.arange(len(counts)), per_text)
    at = np.arange(len(text)) - np.repeat(np.cumsum(per_text) - per_text, per_text)
    starts = first[text] + at * step
    reach = np.minimum(per_text[text] - at, STEPS + 1)
    for k, factor in enumerate(_FACTORS):
        part = np.minimum.reduceat(shingles * factor, starts)
        least = part.copy()
        for j in range(1, min(STEPS + 1, len(part))):
            further = reach[: len(part) - j] > j
            np.minimum(least[: len(part) - j], part[j:], out=least[: len(part) - j], where=further)
        keys = keys_of(least, k, size)
        hits = np.flatnonzero(known.has(keys))
        yield text[hits], keys[hits]


def candidates(docs: DataFrame, sizes: list[int], known: KeyFilter, wanted: KeyFilter) -> DataFrame:
    """(id, text) -> id, keys and shingles of the texts that may hold an item; only shingles that pass `wanted`."""

    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for part in slices(whole, "text"):
                shingles, first, _ = shingles_of(words_of(part["text"]))
                if not len(shingles):
                    continue
                text, keys = (np.concatenate(x) for x in zip(*(hit for size in sizes for hit in windows(shingles, first, size, known))))
                order = np.argsort(text, kind="stable")
                texts, starts = np.unique(text[order], return_index=True)
                if len(texts):
                    found = [np.unique(x).view(np.int64) for x in np.split(keys[order], starts[1:])]
                    own = [np.unique(x[wanted.has(x)]).view(np.int64) for x in (shingles[first[t] : first[t + 1]] for t in texts)]
                    yield pa.record_batch([part["id"].take(pa.array(texts)), pa.array(found, pa.list_(pa.int64())),
                                           pa.array(own, pa.list_(pa.int64()))], ["id", "keys", "shingles"])

    if not sizes:
        docs = docs.limit(0)
    return docs.mapInArrow(each, f"id {docs.schema['id'].dataType.simpleString()}, keys array<long>, shingles array<long>")


def contained_items(docs: DataFrame, items: DataFrame, id_col: str = "doc_id", text_col: str = "text", item_col: str = "item_id",
                    item_text_col: str = "text", containment: float = CONTAINMENT) -> DataFrame:
    """Pairs of a document and an item it holds: id, item, containment (share of the item's shingles).

    An item shorter than five words is one shingle, which only a document of the same words holds.
    Null texts, and texts without a word, hold nothing and are held by nothing.  Repeated ids count
    as one document or item, as do null ids; other columns are not read.
    """
    signatures = item_signatures(items.select(F.col(item_col).alias("id"), F.col(item_text_col).alias("text")))
    signatures = stored(signatures.withColumn("number", F.monotonically_increasing_id()), "items")
    sizes = sorted(r["size"] for r in signatures.select("size").distinct().collect())  # one per power of two
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    known, wanted = (KeyFilter(signatures.select(F.explode(c).alias("key"))) for c in ("keys", "shingles"))
    found = stored(candidates(rows, sizes, known, wanted).withColumn("row", F.monotonically_increasing_id()), "candidates")
    by_key = signatures.select("number", F.explode("keys").alias("key"))
    pairs = found.select("row", F.explode("keys").alias("key")).join(by_key, "key").select("row", "number").distinct()
    held = pairs.join(found.select("row", "id", F.col("shingles").alias("own")), "row")
    held = held.join(signatures.select("number", "item", "shingles"), "number")
    share = F.size(F.array_intersect("shingles", "own")) / F.size("shingles")
    held = held.groupBy("id", "item").agg(F.max(share).alias("containment")).where(F.col("containment") >= containment)
    return held.select(F.col("id").alias(id_col), F.col("item").alias("item_id" if item_col == id_col else item_col), "containment")


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that hold benchmark items, with the items."""
    return contained_items(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
