"""Words and shingles of many texts at once, as arrays of 64-bit hashes.

A word is a run of ASCII letters or digits and non-ASCII characters; everything else separates
words.  Working on one byte buffer per Arrow batch keeps the Python cost per batch, not per word.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SHINGLE = 5
BATCH_BYTES = 1 << 20

SPACE, LETTER, MARK = 0, 1, 2

_POWERS = np.cumprod(np.full(4096, 0x9E3779B97F4A7C15, np.uint64))


def _byte_classes() -> np.ndarray:
    classes = np.full(256, MARK, np.uint8)
    classes[:33] = SPACE
    classes[127] = SPACE
    classes[128:] = LETTER
    for c in range(128):
        if chr(c).isalnum():
            classes[c] = LETTER
    return classes


BYTE_CLASS = _byte_classes()


def mix(x: np.ndarray, seed: int = 0) -> np.ndarray:
    """Scramble 64-bit values; another seed gives an independent order of the same values."""
    x = (x ^ np.uint64((seed * 0xD1342543DE82EF95 + 0x2545F4914F6CDD1D) & (2**64 - 1))) * np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(29)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(32)
    return x


@dataclass
class Words:
    """Words of a batch in text order; text i owns words[first[i]:first[i + 1]]."""

    hashes: np.ndarray
    first: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    kinds: np.ndarray
    data: np.ndarray
    text_starts: np.ndarray

    def __len__(self) -> int:
        return len(self.first) - 1

    def counts(self) -> np.ndarray:
        return np.diff(self.first)


def text_buffer(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of all texts, end to end, and where each text starts (one more entry: the end)."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    n = len(texts)
    if n == 0:
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + n + 1]
    raw = texts.buffers()[2]
    data = np.frombuffer(raw, np.uint8)[offsets[0] : offsets[-1]] if raw is not None and raw.size else np.zeros(0, np.uint8)
    return data, offsets - offsets[0]


def words_of(texts: pa.Array, lower: bool = True, marks: bool = False) -> Words:
    """Split and hash every text.  marks: runs of punctuation are words of their own."""
    data, at = text_buffer(pc.utf8_lower(texts) if lower else texts)
    if len(data) == 0:
        none = np.zeros(0, np.int64)
        return Words(none.astype(np.uint64), np.zeros(len(at), np.int64), none, none, none.astype(np.uint8), data, at)
    kinds = BYTE_CLASS[data]
    new = np.empty(len(data), bool)
    new[0] = True
    np.not_equal(kinds[1:], kinds[:-1], out=new[1:])
    new[at[:-1][at[:-1] < len(data)]] = True
    starts = np.flatnonzero(new)
    ends = np.append(starts[1:], len(data))
    within = np.arange(len(data)) - np.repeat(starts, ends - starts)
    terms = _POWERS[within & 4095]
    terms *= data.astype(np.uint64) + np.uint64(1)
    hashes = np.add.reduceat(terms, starts)
    kinds = kinds[starts]
    keep = kinds > SPACE if marks else kinds == LETTER
    starts, ends = starts[keep], ends[keep]
    return Words(mix(hashes[keep]), np.searchsorted(starts, at), starts, ends, kinds[keep], data, at)


def shingles_of(words: Words, size: int = SHINGLE) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of all runs of `size` words, the bounds of each text's run in them, and the word each starts at.

    A text shorter than `size` words has one shingle holding all its words, or none if it has no word.
    """
    h, counts = words.hashes, words.counts()
    n = len(h)
    total = np.zeros(n, np.uint64)
    for j in range(min(size, n)):
        total[: n - j] += mix(h[j:], j + 1)
    left = np.repeat(words.first[1:], counts) - np.arange(n)
    keep = left >= size
    short = np.flatnonzero((counts > 0) & (counts < size))
    for i in short:
        a, b = words.first[i], words.first[i + 1]
        total[a] = sum((mix(h[a + j : a + j + 1], j + 1) for j in range(b - a)), np.zeros(1, np.uint64))[0]
        keep[a] = True
    at = np.flatnonzero(keep)
    return mix(total[at]), np.searchsorted(at, words.first), at


def slices(batch: pa.RecordBatch, column: str, limit: int = BATCH_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut a batch so that each part holds about `limit` bytes of text, and one text at least."""
    size = np.cumsum(pc.fill_null(pc.binary_length(batch[column]), 0).to_numpy(zero_copy_only=False))
    start = 0
    while start < len(size):
        end = max(start + 1, int(np.searchsorted(size, (size[start - 1] if start else 0) + limit, "right")))
        yield batch.slice(start, end - start)
        start = end
