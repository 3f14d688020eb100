"""Draw the documents that resemble a target collection most, by importance resampling.

A text's words, and runs of words, are counted in hashed buckets.  A bucket's gain is the logarithm of its
share in the target texts against its share in all documents; a document's weight is the sum over its runs.
Adding Gumbel noise to the weights and taking the highest draws documents without replacement,
each with a chance that follows its weight.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Regex
from tokenizers.pre_tokenizers import Split

from hurstlab.llm.stored import stored
from hurstlab.sources.tables import read_table

SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
LONGEST_RUN = 1
BUCKETS = 10_000
LEAST_WORDS = 20
PERCENT = 10
SEED = 2024
PIECE = 1 << 19
PART_BITS = 33  # monotonically_increasing_id holds the partition above these bits


def run_buckets(text: str, splitter: Split, separator: re.Pattern, longest: int, buckets: int) -> tuple[int, list[int]]:
    """How many words a text has, and the bucket of every run of 1 to `longest` words.

    Long texts are split in pieces that end between words; `seen` words of the last piece begin the next.
    """
    lowered = text.encode().lower().decode()  # bytes lower ASCII letters only
    found, words, start, end, seen = [], 0, 0, 0, 0
    while end < len(lowered):
        cut = separator.search(lowered, end + PIECE)
        end = cut.start() if cut else len(lowered)
        piece = lowered[start:end]
        pairs = [offsets for _, offsets in splitter.pre_tokenize_str(piece)]
        words += len(pairs) - seen
        found += [crc32(piece[a:b].encode()) % buckets for a, b in pairs[seen:]]
        for size in range(2, longest + 1):
            fresh = pairs[max(0, seen - size + 1) :]
            found += [crc32(" ".join([piece[a:b] for a, b in run]).encode()) % buckets for run in zip(*(fresh[i:] for i in range(size)))]
        again = pairs[len(pairs) - longest + 1 :] if longest <= len(pairs) else pairs if longest > 1 else []
        start, seen = start + again[0][0] if again else end, len(again)
    return words, found


def bucket_lists(texts: DataFrame, longest: int = LONGEST_RUN, buckets: int = BUCKETS) -> DataFrame:
    """(id, text) -> id, words and buckets, one for each run of words."""

    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        splitter, separator = Split(Regex(SEPARATORS), "removed"), re.compile(SEPARATORS)
        for whole in batches:
            for start in range(0, len(whole), 256):
                batch = whole.slice(start, 256)
                words, found = zip(*(run_buckets(t.as_py() or "", splitter, separator, longest, buckets) for t in batch["text"]))
                ends = np.cumsum([0, *map(len, found)], dtype=np.int32)
                values = np.concatenate([np.array(x, np.int32) for x in found])
                yield pa.record_batch([batch["id"], pa.array(words, pa.int64()), pa.ListArray.from_arrays(pa.array(ends), pa.array(values))], ["id", "words", "buckets"])

    return texts.mapInArrow(each, f"id {texts.schema['id'].dataType.simpleString()}, words long, buckets array<int>")


def histogram(lists: DataFrame, buckets: int = BUCKETS) -> np.ndarray:
    """Runs per bucket, added up per task first; the driver gets one row per bucket."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, np.int64)
        for batch in batches:
            total += np.bincount(batch["buckets"].flatten().to_numpy(), minlength=buckets)
        yield pa.record_batch([pa.array(np.arange(buckets)), pa.array(total)], ["bucket", "n"])

    counts = np.zeros(buckets, np.int64)
    for r in lists.select("buckets").mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n")).collect():
        counts[r["bucket"]] = r["n"]
    return counts


def gains(source: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Per bucket, 1000 times the log of its smoothed share in the target against the source, rounded down."""
    k, s_all, t_all = len(source), int(source.sum()), int(target.sum())
    return np.array([math.floor(1000 * math.log((t + 1) * (s_all + k) / ((s + 1) * (t_all + k)))) for s, t in zip(source.tolist(), target.tolist())], np.int64)


def weighted(lists: DataFrame, gain: np.ndarray) -> DataFrame:
    """(id, words, buckets) -> id, words, n_features and weight, the sum of all gains."""

    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = batch["buckets"].value_lengths().to_numpy().astype(np.int64)
            total = np.append(0, np.cumsum(gain[batch["buckets"].flatten().to_numpy()]))
            ends = np.cumsum(sizes)
            yield pa.record_batch([batch["id"], batch["words"], pa.array(sizes), pa.array(total[ends] - total[ends - sizes])], ["id", "words", "n_features", "weight"])

    return lists.mapInArrow(each, f"id {lists.schema['id'].dataType.simpleString()}, words long, n_features long, weight long")


def gumbel_noise(id_col: str, seed: int = SEED) -> Column:
    """1000 times a Gumbel variate, rounded down, fixed by the seed and the row's id."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(id_col).cast("string"), F.lit(""))), 256)
    chance = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("long") + 0.5) / 4294967296.0
    return F.floor(-1000 * F.log(-F.log(chance)))


def ranked(rows: DataFrame, *order: Column) -> DataFrame:
    """Add place, from 1 in the given order of all rows, without bringing them together in one task.

    Rows are sorted within ranges; a range's places start after the rows of all ranges before it.
    """
    ranges = stored(rows.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("place", F.monotonically_increasing_id()), "ranges")
    part = F.shiftright("place", PART_BITS)
    sizes = {r["part"]: r["count"] for r in ranges.groupBy(part.alias("part")).count().collect()}  # one row per shuffle partition
    before = np.cumsum([0, *(sizes.get(i, 0) for i in range(max(sizes, default=0)))]).tolist()
    within = F.col("place").bitwiseAND(F.lit((1 << PART_BITS) - 1))
    return ranges.withColumn("place", within + 1 + F.element_at(F.lit(before), (part + 1).cast("int")))


def resample(docs: DataFrame, target: DataFrame, id_col: str = "doc_id", text_col: str = "text", target_text_col: str = "text",
             percent: int = PERCENT, least_words: int = LEAST_WORDS, longest: int = LONGEST_RUN) -> DataFrame:
    """Per row: id, n_features (runs of words), weight, score (weight and noise) and rank, null for rows not drawn.

    `percent` of the rows with at least `least_words` words are drawn, highest scores first, ties to smaller ids.
    Null and empty texts have no run and weight 0.  Repeated rows stay repeated, with the same score; rows
    with a null id share one noise.  Other columns are not read.
    """
    lists = stored(bucket_lists(docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")), longest), "buckets")
    wanted = bucket_lists(target.select(F.lit(0).alias("id"), F.col(target_text_col).alias("text")), longest)
    scored = weighted(lists, gains(histogram(lists), histogram(wanted)))
    scored = stored(scored.select("id", "n_features", "weight", (F.col("weight") + gumbel_noise("id")).alias("score"), (F.col("words") < least_words).alias("short")), "scores")
    drawn = scored.where("not short").count() * percent // 100
    found = ranked(scored, F.col("short"), F.desc("score"), F.asc_nulls_last("id"))
    return found.select(F.col("id").alias(id_col), "n_features", "weight", "score", F.when(F.col("place") <= drawn, F.col("place")).alias("rank"))


def benchmark_like_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's resemblance to the benchmark texts, and the tenth drawn by it."""
    return resample(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
