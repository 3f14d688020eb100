"""Pack tokenized documents into as few training sequences as possible (best-two-fit).

Only piece lengths decide where a piece goes, and there are at most `size` different lengths.  So
the plan is made from the histogram of lengths, with each bin's contents repeated while its lengths
last; every piece then finds its place from its rank among the pieces of its length.
"""

from __future__ import annotations

import functools
import os
import re
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from hurstlab.llm.chunks import chunks_of
from hurstlab.llm.stored import stored
from hurstlab.llm.words import slices
from hurstlab.sources.tables import read_table

SEQUENCE_TOKENS = 1024
END_OF_TEXT = 2
KEPT_BYTES = 48 << 20
ENTRY_BYTES = 250  # what Python adds to a remembered chunk and its ids
RANKED_TOGETHER = 20_000

# Unicode white space outside ASCII.  Before a space it joins that space in one token.
WIDE_SPACE_THEN_SPACE = r"[\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}] "

# A word that byte-level tokenizers never cut before they merge: an optional space, then Latin letters.
LATIN_LETTERS = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyzÀÁÂÃÄÅÆÇÈÉÊËÌÍÎÏÐÑÒÓÔÕÖØÙÚÛÜÝÞßàáâãäåæçèéêëìíîïðñòóôõöøùúûüýþÿ"
WORD = re.compile(f" ?[{LATIN_LETTERS}]+")


def byte_symbols(tokenizer: Tokenizer) -> dict[int, str] | None:
    """What a byte-level tokenizer writes for a space and each Latin letter; None for tokenizers of another kind."""
    cutter = tokenizer.pre_tokenizer
    if not isinstance(cutter, ByteLevel) or cutter.add_prefix_space or not cutter.use_regex or tokenizer.normalizer:
        return None
    return {ord(c): cutter.pre_tokenize_str(c)[0][0] for c in " " + LATIN_LETTERS}


class ChunkIds(dict):
    """Token ids (as little-endian 32-bit bytes) of chunks, remembered until they take about KEPT_BYTES."""

    def __init__(self, tokenizer_file: str):
        super().__init__()
        self.held = 0
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_file(tokenizer_file)
        self.special = "|".join(map(_escaped, (t.content for t in self.tokenizer.get_added_tokens_decoder().values())))
        self.symbols = byte_symbols(self.tokenizer)

    def encoded(self, texts: list[str]) -> list[bytes]:
        """Ids of each text.  Single words go straight to the merges, which takes a third of the time."""
        if self.symbols is None:
            return self.encoded_whole(texts)
        merged, symbols = self.tokenizer.model.tokenize, self.symbols
        found = [b"".join(t.id.to_bytes(4, "little") for t in merged(c.translate(symbols))) if WORD.fullmatch(c) else None for c in texts]
        others = iter(self.encoded_whole([c for c, ids in zip(texts, found) if ids is None]))
        return [next(others) if ids is None else ids for ids in found]

    def encoded_whole(self, texts: list[str]) -> list[bytes]:
        return [np.array(e.ids, "<u4").tobytes() for e in self.tokenizer.encode_batch(texts, add_special_tokens=False)]

    def of(self, chunks: list[str]) -> list[bytes]:
        if self.held > KEPT_BYTES:
            self.forget()
        new = [c for c in chunks if c not in self]
        for start in range(0, len(new), 20_000):
            part = new[start : start + 20_000]
            ids = self.encoded(part)
            self.held += ENTRY_BYTES * len(part) + sum(map(len, part)) + sum(map(len, ids))
            self.update(zip(part, ids))
        return [self[c] for c in chunks]

    def forget(self) -> None:
        self.clear()
        self.held = 0


def _escaped(text: str) -> str:
    return "".join(c if c.isalnum() else "\\" + c for c in text)


@functools.cache
def chunk_ids(tokenizer_file: str) -> ChunkIds:
    return ChunkIds(tokenizer_file)


def token_ids(texts: pa.Array, ids: ChunkIds) -> tuple[np.ndarray, np.ndarray]:
    """Token ids of all texts, end to end, each text closed by END_OF_TEXT, and each text's bounds.

    Texts holding a special token's own string, or wide white space before a space, are encoded whole.
    """
    texts = pc.fill_null(texts, "")
    odd = pc.match_substring_regex(texts, WIDE_SPACE_THEN_SPACE)
    if ids.special:
        odd = pc.or_(odd, pc.match_substring_regex(texts, ids.special))
    whole = np.flatnonzero(odd.to_numpy(zero_copy_only=False))
    codes, chunks, first = chunks_of(pc.if_else(odd, "", texts), at_marks=True)
    known = ids.of(chunks.to_pylist())
    known += ids.encoded_whole([texts[int(i)].as_py() for i in whole]) + [np.array([END_OF_TEXT], "<u4").tobytes()]
    n = len(texts)
    text = np.append(whole, np.arange(n))  # after a text's chunks: its code if encoded whole, then the closing token
    order = np.argsort(text, kind="stable")
    codes = np.insert(codes, first[text + 1][order], np.append(len(chunks) + np.arange(len(whole)), np.full(n, len(known) - 1))[order])
    bounds = first + np.arange(n + 1) + np.searchsorted(whole, np.arange(n + 1))
    sizes = np.fromiter(map(len, known), np.int64, len(known)) // 4
    flat = np.frombuffer(b"".join(known), "<u4")
    length = sizes[codes]
    to = np.cumsum(length)
    source = np.repeat((np.cumsum(sizes) - sizes)[codes] - (to - length), length) + np.arange(to[-1] if len(to) else 0)
    return flat[source], np.append(0, to)[bounds]


def cut_pieces(n: int, size: int) -> list[tuple[int, int]]:
    """Start and length of a document's pieces: the first takes what is over, all others are full."""
    first = n - (-(-n // size) - 1) * size
    return [(0, first), *((s, size) for s in range(first, n, size))]


def tokenized_pieces(docs: DataFrame, tokenizer_file: str, id_col: str = "doc_id", text_col: str = "text",
                     size: int = SEQUENCE_TOKENS, with_ids: bool = False) -> DataFrame:
    """Per piece of at most `size` tokens: id, piece, start, length, ids_crc32 and, if asked for, ids."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = chunk_ids(tokenizer_file)
        for whole in batches:
            for part in slices(whole, "text", 2 << 20):
                flat, first = token_ids(part["text"], known)
                rows = [(i, k, s, n, first[i] + s) for i in range(len(part))
                        for k, (s, n) in enumerate(cut_pieces(int(first[i + 1] - first[i]), size))]
                at, piece, start, length, place = np.array(rows, np.int64).T
                tokens = [flat[a : a + n] for a, n in zip(place, length)]
                columns = [part["id"].take(pa.array(at)), pa.array(piece.astype(np.int32)), pa.array(start),
                           pa.array(length), pa.array([zlib.crc32(t) for t in tokens], pa.int64())]
                if with_ids:
                    columns.append(pa.array([t.astype(np.int32) for t in tokens], pa.list_(pa.int32())))
                yield pa.record_batch(columns, names)
        known.forget()  # the worker may go on to other work

    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    schema = f"id {rows.schema['id'].dataType.simpleString()}, piece int, start long, length long, ids_crc32 long"
    names = ["id", "piece", "start", "length", "ids_crc32"] + ["ids"] * with_ids
    return rows.mapInArrow(cut, schema + ", ids array<int>" * with_ids)


def best_two_fit(counts: np.ndarray) -> tuple[list[tuple[list[int], int]], int]:
    """Bin contents with their number of repeats, and the number of bins, for counts[l] pieces of length l.

    A bin takes the longest piece that still fits, again and again.  Then its shortest piece makes
    way for the two pieces that together fill the widened gap best, if they fill more than it did.
    """
    left = counts.astype(np.int64).copy()
    size = len(left) - 1
    bins, total = [], 0
    while left.any():
        gap, used, free = size, [], left.copy()
        while gap and (fit := np.flatnonzero(free[1 : gap + 1])).size:
            length = int(fit[-1]) + 1
            times = 1 if not used else int(min(free[length], gap // length))
            used += [length] * times
            free[length] -= times
            gap -= length * times
        if gap and len(used) > 1:
            wide = gap + used[-1]
            have = np.flatnonzero(free[1:wide]) + 1
            if have.size:
                other = np.searchsorted(have, wide - have, "right") - 1
                fits = other >= 0
                a, b = have[fits], have[other[fits]]
                single = (a == b) & (free[a] < 2)
                b = np.where(single, np.where(other[fits] > 0, have[np.maximum(other[fits] - 1, 0)], 0), b)
                if (b > 0).any():
                    best = int(np.argmax(np.where(b > 0, a + b, 0)))
                    if a[best] + b[best] > used[-1]:
                        used[-1:] = [int(a[best]), int(b[best])]
        lengths, times = np.unique(used, return_counts=True)
        repeats = int((left[lengths] // times).min())
        left[lengths] -= times * repeats
        bins.append((used, repeats))
        total += repeats
    return bins, total


def places(bins: list[tuple[list[int], int]], size: int) -> dict[int, np.ndarray]:
    """Per length, rows of (first rank, first sequence, offset), by rank."""
    found: dict[int, list[tuple[int, int, int]]] = {}
    ranks = np.zeros(size + 1, np.int64)
    sequence = 0
    for used, repeats in bins:
        offset = 0
        for length in used:
            found.setdefault(length, []).append((int(ranks[length]), sequence, offset))
            ranks[length] += repeats
            offset += length
        sequence += repeats
    return {length: np.array(rows, np.int64) for length, rows in found.items()}


def ranked(pieces: DataFrame, rows: int) -> DataFrame:
    """Add rank, from 0 without gaps among the pieces of one length, ranking small hash groups apart."""
    groups = max(1, rows // RANKED_TOGETHER)
    pieces = pieces.withColumn("part", F.pmod(F.xxhash64("id", "piece"), F.lit(groups)))
    sizes = pieces.groupBy("length", "part").count()
    before = F.sum("count").over(Window.partitionBy("length").orderBy("part")) - F.col("count")
    sizes = sizes.select("length", "part", before.alias("before"))
    place = F.row_number().over(Window.partitionBy("length", "part").orderBy("id", "piece"))
    return pieces.join(sizes, ["length", "part"]).withColumn("rank", F.col("before") + place - 1).drop("part", "before")


def pack(docs: DataFrame, tokenizer_file: str, id_col: str = "doc_id", text_col: str = "text",
         size: int = SEQUENCE_TOKENS, with_ids: bool = False) -> DataFrame:
    """Cut documents into pieces of at most `size` tokens and give each piece a sequence and an offset.

    A null or empty text is one piece holding only the closing token.  Repeated rows are packed each.
    Other columns are not read.  An empty table gives an empty result.
    """
    pieces = stored(tokenized_pieces(docs, tokenizer_file, id_col, text_col, size, with_ids), "pieces")
    counts = np.zeros(size + 1, np.int64)
    for row in pieces.groupBy("length").count().collect():  # at most `size` rows
        counts[row["length"]] = row["count"]
    table = places(best_two_fit(counts)[0], size)

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            length, rank = batch["length"].to_numpy(), batch["rank"].to_numpy()
            sequence, offset = np.zeros(len(rank), np.int64), np.zeros(len(rank), np.int64)
            for n in np.unique(length):
                rows, of = np.flatnonzero(length == n), table[int(n)]
                at = of[np.searchsorted(of[:, 0], rank[rows], "right") - 1]
                sequence[rows], offset[rows] = at[:, 1] + rank[rows] - at[:, 0], at[:, 2]
            kept = [batch[c] for c in names]
            yield pa.record_batch([*kept, pa.array(sequence), pa.array(offset)], [*names, "sequence_id", "offset"])

    names = pieces.columns
    schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in pieces.schema)
    placed = ranked(pieces, int(counts.sum())).select(*names, "rank")
    return placed.mapInArrow(place, f"{schema}, sequence_id long, offset long").withColumnRenamed("id", id_col)


def packed_documents(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Where every document's tokens go in training sequences of 1,024 tokens."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    return pack(read_table(spark, data_dir, "documents"), os.path.join(folder, "byte_bpe_50k.json"))
