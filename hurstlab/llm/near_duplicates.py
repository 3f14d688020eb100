"""Near-duplicate texts by order MinHash, verified by banded alignment.

Texts are sketched as sequences of five-word shingles.  Each of a sketch's functions picks the two shingles
of smallest hash (a repeated shingle counts by its occurrence) and keeps their text order, so that
sketches agree as often as texts agree in content and order.  Two texts are near duplicates if an
alignment of their different shingles keeps at least 80 %: kept / (shingles of both - kept).  So are texts
whose words keep 85 %: a changed word costs one word, but up to five shingles, so lightly edited copies count.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hurstlab.llm.components import components
from hurstlab.llm.key_filter import KeyFilter
from hurstlab.llm.rare_shingles import possible_pairs
from hurstlab.llm.stored import stored
from hurstlab.llm.words import Words, mix, shingles_of, slices, words_of
from hurstlab.sources.tables import read_table

FUNCTIONS = 12
PICKED = 2
SIMILARITY = 0.8
WORD_SIMILARITY = 0.85
FILTER_BITS = 26
ALIGNED_TOGETHER = 128
FEW_EDITS = 0.97  # tried first, as its band is narrow
SALTS = 64


def fingerprints(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Two independent 64-bit hashes of each text's word sequence."""
    counts = words.counts()
    at = np.arange(len(words.hashes)) - np.repeat(words.first[:-1], counts)
    place = mix(at.astype(np.uint64), 7)
    found = []
    for seed in (8, 9):
        total = np.append(np.uint64(0), np.cumsum(mix(words.hashes ^ place, seed), dtype=np.uint64))
        found.append((total[words.first[1:]] - total[words.first[:-1]]).view(np.int64))
    return found[0], found[1]


def occurrences(shingles: np.ndarray, first: np.ndarray) -> np.ndarray:
    """How often each shingle stood in its text before."""
    text = np.repeat(np.arange(len(first) - 1), np.diff(first)).astype(np.uint64)
    key = shingles ^ mix(text, 3)
    order = np.argsort(key, kind="stable")
    new = np.append(True, key[order][1:] != key[order][:-1])[: len(key)]
    starts = np.flatnonzero(new)
    nth = np.empty(len(key), np.uint64)
    nth[order] = np.arange(len(key)) - np.repeat(starts, np.diff(np.append(starts, len(key))))
    return nth


def order_sketch(shingles: np.ndarray, first: np.ndarray, functions: int = FUNCTIONS) -> np.ndarray:
    """Per text and function, a hash of the picked shingles in text order; texts must have a shingle."""
    nth = occurrences(shingles, first)
    labelled = np.where(nth > 0, mix(shingles + nth, 4), shingles)
    counts, starts = np.diff(first), first[:-1]
    text = np.repeat(np.arange(len(counts)), counts)
    last = np.uint64(2**64 - 1)
    found = np.empty((len(counts), functions), np.int64)
    for k in range(functions):
        value = mix(labelled, 20 + k)
        picks = []
        for _ in range(PICKED):
            hit = np.flatnonzero(value == np.repeat(np.minimum.reduceat(value, starts), counts))
            hit = hit[np.append(True, text[hit][1:] != text[hit][:-1])]
            picks.append(hit)
            value[hit] = last
        total = np.zeros(len(counts), np.uint64)
        for at in np.sort(np.stack(picks), axis=0):
            total = mix(total + labelled[at], 5)
        found[:, k] = total.view(np.int64)
    return found


def sketch(docs: DataFrame) -> DataFrame:
    """(id, text) -> id, two fingerprints of the word sequence, and the sketch; texts without words are left out."""

    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for part in slices(whole, "text"):
                words = words_of(part["text"])
                shingles, first, _ = shingles_of(words)
                rows = np.flatnonzero(np.diff(first))
                if not len(rows):
                    continue
                one, two = (x[rows] for x in fingerprints(words))
                found = order_sketch(shingles, np.append(first[rows], len(shingles)))
                lists = pa.FixedSizeListArray.from_arrays(pa.array(found.ravel()), FUNCTIONS).cast(pa.list_(pa.int64()))
                yield pa.record_batch([part["id"].take(pa.array(rows)), pa.array(one), pa.array(two), lists], ["id", "one", "two", "sketch"])

    return docs.mapInArrow(each, f"id {docs.schema['id'].dataType.simpleString()}, one long, two long, sketch array<long>")


def packed(values: np.ndarray, first: np.ndarray) -> pa.Array:
    """Each text's values as the bytes of their upper 32 bits."""
    offsets = pa.py_buffer((first * 4).astype(np.int32))
    return pa.BinaryArray.from_buffers(pa.binary(), len(first) - 1, [None, offsets, pa.py_buffer((values >> np.uint64(32)).astype("<u4").tobytes())])


def sequences_of(docs: DataFrame, wanted: KeyFilter) -> DataFrame:
    """(id, text) -> id, the text's words and its different shingles in order of first occurrence, as 32-bit hashes.

    Only texts whose hashed id passes `wanted` are read; a few others may pass as well.
    """

    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            passed = wanted.has(whole["key"].to_numpy().view(np.uint64))
            for part in slices(whole.filter(pa.array(passed)), "text"):
                words = words_of(part["text"])
                shingles, first, _ = shingles_of(words)
                new = np.flatnonzero(occurrences(shingles, first) == 0)
                columns = [part["id"], packed(words.hashes, words.first), packed(shingles[new], np.searchsorted(new, first))]
                yield pa.record_batch(columns, ["id", "words", "shingles"])

    keyed = docs.withColumn("key", F.xxhash64("id"))
    return keyed.mapInArrow(each, f"id {docs.schema['id'].dataType.simpleString()}, words binary, shingles binary")


def kept_words(pairs: list[tuple[np.ndarray, np.ndarray]], similarity: float) -> np.ndarray:
    """Longest common subsequence of each pair (the shorter first), within the band that `similarity` allows."""
    n = max(len(a) for a, _ in pairs)
    most = [int((len(a) + len(b)) * (1 - similarity) / (1 + similarity)) + 1 for a, b in pairs]
    below = max((d - (len(b) - len(a))) // 2 + 1 for d, (a, b) in zip(most, pairs))
    above = max((d + (len(b) - len(a))) // 2 + 1 for d, (a, b) in zip(most, pairs))
    width = below + above + 1
    left = np.full((len(pairs), n), -1, np.int64)
    right = np.full((len(pairs), n + width + max(len(b) - len(a) for a, b in pairs)), -2, np.int64)
    for row, (a, b) in enumerate(pairs):
        left[row, : len(a)] = a
        right[row, below : below + len(b)] = b
    best = np.zeros((len(pairs), width), np.int32)
    up = np.zeros_like(best)
    for i in range(n):
        up[:, :-1] = best[:, 1:]
        best += right[:, i : i + width] == left[:, i : i + 1]
        np.maximum(best, up, out=best)
        np.maximum.accumulate(best, axis=1, out=best)
    return best.max(1)


def counted(sequence: np.ndarray) -> np.ndarray:
    """Sorted values, each made different from its repetitions by their number."""
    values = np.sort(sequence).astype(np.int64)
    return values << 31 | np.arange(len(values)) - np.searchsorted(values, values)


def shingle_sequence(words: np.ndarray) -> np.ndarray:
    """The different shingles of a text's words, in order of first occurrence."""
    own = words.astype(np.uint64)
    shingles, _, _ = shingles_of(Words(own, np.array([0, len(own)]), *[np.zeros(0, np.int64)] * 5))
    return shingles[np.sort(np.unique(shingles, return_index=True)[1])] >> np.uint64(32)


def near(pairs: list[tuple[np.ndarray, np.ndarray]]) -> np.ndarray:
    """Which pairs of word sequences are near duplicates, by their words or else by their shingles."""
    found = aligned(pairs, WORD_SIMILARITY)
    rest = np.flatnonzero(~found)
    found[rest] = aligned([(shingle_sequence(pairs[i][0]), shingle_sequence(pairs[i][1])) for i in rest], SIMILARITY)
    return found


def aligned(pairs: list[tuple[np.ndarray, np.ndarray]], similarity: float) -> np.ndarray:
    """For which pairs an alignment keeps `similarity` of both sequences.  What they share bounds it from above."""
    found = np.zeros(len(pairs), bool)
    needed = [similarity / (1 + similarity) * (len(a) + len(b)) - 1e-9 for a, b in pairs]
    close = []
    for i, (a, b) in enumerate(pairs):
        if min(len(a), len(b)) < needed[i]:
            continue
        values = np.sort(np.concatenate([counted(a), counted(b)]))
        if (values[1:] == values[:-1]).sum() >= needed[i]:
            close.append(i)
    close.sort(key=lambda i: len(pairs[i][0]) + len(pairs[i][1]))
    start = 0
    while start < len(close):
        end = start + 1
        size = len(pairs[close[start]][0])
        while end < len(close) and end - start < ALIGNED_TOGETHER and len(pairs[close[end]][0]) <= 1.2 * size + 20:
            end += 1
        rows = np.array(close[start:end])
        for least in (max(FEW_EDITS, similarity), similarity):
            # A narrow band has no room for pairs that differ more in length.
            fitting = np.array([i for i in rows if not found[i] and min(map(len, pairs[i])) >= least / (1 + least) * sum(map(len, pairs[i])) - 1e-9], int)
            if len(fitting):
                found[fitting] = kept_words([sorted(pairs[i], key=len) for i in fitting], least) >= [needed[i] for i in fitting]
        start = end
    return found


def verify(pairs: DataFrame, sequences: DataFrame) -> DataFrame:
    """(a, b) -> (a, b, same) by aligning the two texts."""

    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), 512):
                part = batch.slice(start, 512)
                left, right = ([np.frombuffer(x.as_py(), "<u4") for x in part[c]] for c in ("left", "right"))
                yield pa.record_batch([part["a"], part["b"], pa.array(near(list(zip(left, right))))], ["a", "b", "same"])

    kind = pairs.schema["a"].dataType.simpleString()
    joined = pairs.join(sequences.select(F.col("id").alias("b"), F.col("words").alias("right")), "b")
    joined = joined.join(sequences.select(F.col("id").alias("a"), F.col("words").alias("left")), "a")
    return joined.select("a", "b", "left", "right").mapInArrow(each, f"a {kind}, b {kind}, same boolean")


def near_classes(texts: DataFrame, sketches: DataFrame) -> DataFrame:
    """(id, root) of all texts with near duplicates, from verified links between different texts.

    Texts that agree in a function form a bucket, and each is compared with two of the bucket's texts.
    Where that leaves a bucket in parts, as among texts that share a long passage, its texts are searched
    for all further pairs by their rarest shingles.  So no bucket is compared pair by pair.
    """
    members = stored(in_buckets(sketches.select("id", "copies", F.posexplode("sketch").alias("function", "key"))), "buckets")
    wanted = KeyFilter(members.select(F.xxhash64("id").alias("key")).distinct(), FILTER_BITS)
    sequences = stored(sequences_of(texts, wanted), "sequences")
    links = stored(verify(pairs_of(members), sequences).where("same").select("a", "b"), "verified")
    apart = stored(sequences.join(in_parts(members, components(links)), "id"), "apart")
    further = verify(possible_pairs(apart, SIMILARITY), apart).where("same").select("a", "b")
    return components(links.unionByName(stored(further, "verified")))


def in_buckets(rows: DataFrame) -> DataFrame:
    """Add each bucket's number of texts (n) and two of its texts; buckets of one text are left out.

    `first` is the first in an order that each function has for itself, so that a text that differs from
    it meets others in its other buckets.  `common` has the most copies: others often derive from it.
    A large bucket's texts meet their bucket's row in SALTS shares.
    """
    rows = rows.withColumn("salt", F.pmod(F.xxhash64("id"), F.lit(SALTS)).cast("int"))
    first = F.min_by("id", F.xxhash64("id", "function", "key"))
    common = F.max_by("id", F.col("copies") + F.xxhash64("id") / 2.0**64)
    buckets = rows.groupBy("function", "key").agg(first.alias("first"), common.alias("common"), F.count("*").alias("n"), salts_of("salt"))
    return rows.join(each_salt(buckets.where("n > 1")), ["function", "key", "salt"])


def salts_of(salt: str) -> Column:
    """All salts of a group, as bits of a long."""
    return F.bit_or(F.expr(f"shiftleft(1L, {salt})")).alias("salts")


def each_salt(groups: DataFrame) -> DataFrame:
    """One row for each salt that a group has."""
    held = F.filter(F.sequence(F.lit(0), F.lit(SALTS - 1)), lambda s: F.expr("salts").bitwiseAND(F.call_function("shiftleft", F.lit(1).cast("long"), s)) != 0)
    return groups.withColumn("salt", F.explode(held)).drop("salts")


def pairs_of(members: DataFrame) -> DataFrame:
    """Different pairs (a, b), a < b, of a text and one of its bucket's two."""
    pairs = members.select("id", F.explode(F.array("first", "common")).alias("other")).where("id != other")
    return pairs.select(F.least("id", "other").alias("a"), F.greatest("id", "other").alias("b")).distinct()


def in_parts(members: DataFrame, roots: DataFrame) -> DataFrame:
    """(id, root) of the texts in buckets of more than two texts that are not all connected."""
    rows = members.where("n > 2").select("id", "function", "key", "salt").join(roots, "id", "left").withColumn("root", F.coalesce("root", "id"))
    parted = rows.groupBy("function", "key").agg(F.min("root").alias("least"), F.max("root").alias("most"), salts_of("salt")).where("least != most")
    return rows.join(each_salt(parted), ["function", "key", "salt"], "left_semi").select("id", "root").distinct()


def numbered(docs: DataFrame) -> DataFrame:
    """A written copy of docs with a unique number, row, for each row, as ids may repeat or be null."""
    return stored(docs.withColumn("row", F.monotonically_increasing_id()), "rows")


def row_classes(rows: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per numbered row: row, id, class_id (the smallest id of its class) and kept, the number of the one row to keep of its class."""
    texts = rows.select(F.col("row").alias("id"), F.col(text_col).alias("text"))
    sketches = stored(sketch(texts), "sketches").withColumnRenamed("id", "row")
    ids = rows.select("row", F.col(id_col).alias("id"))
    copies = sketches.join(ids, "row").groupBy("one", "two").agg(
        *smallest("row", "id"), F.first("sketch").alias("sketch"), F.count("*").alias("copies"))
    copies = stored(copies, "copies")
    roots = near_classes(texts, copies.select(F.col("kept").alias("id"), "copies", "sketch")).withColumnRenamed("id", "kept")
    joined = roots.join(copies.select("kept", "class_id"), "kept")
    near = joined.groupBy("root").agg(*smallest("kept", "class_id"))
    near = roots.withColumnRenamed("kept", "first").join(near, "root").drop("root")
    classes = copies.select("one", "two", F.col("kept").alias("first"), F.col("class_id").alias("own")).join(near, "first", "left")
    alone = F.col("kept").isNull()
    classes = classes.select("one", "two", F.when(alone, F.col("own")).otherwise(F.col("class_id")).alias("class_id"), F.coalesce("kept", "first").alias("kept"))
    found = sketches.select("row", "one", "two").join(classes, ["one", "two"]).select("row", "class_id", "kept")
    return ids.join(found, "row", "left").select("row", "id", F.coalesce("class_id", "id").alias("class_id"), F.coalesce("kept", "row").alias("kept"))


def smallest(row: str, id_col: str) -> tuple[Column, Column]:
    """The row of the smallest id, or the first row if all ids are null, and that id."""
    return F.coalesce(F.min_by(row, id_col), F.min(row)).alias("kept"), F.min(id_col).alias("class_id")


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per row: id and class_id, the smallest id of the texts that it is connected to by near duplicates.

    Texts with the same words in the same order are copies, whatever their punctuation.  A null text or
    one without words is a class of its own.  Repeated rows stay repeated; other columns are not read.
    """
    rows = numbered(docs.select(id_col, text_col))
    return row_classes(rows, id_col, text_col).select(F.col("id").alias(id_col), "class_id")


def one_of_each(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row of each class of near duplicates, that of the smallest id.  Rows without words all stay."""
    rows = numbered(docs)
    classes = row_classes(rows, id_col, text_col)
    return rows.join(classes.where("row = kept"), "row", "left_semi").drop("row")


def document_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """The class of near duplicates that every document belongs to."""
    return near_duplicates(read_table(spark, data_dir, "documents"))
