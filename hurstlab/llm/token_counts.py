"""Token counts of whole texts under a SentencePiece byte-pair vocabulary, without making token ids.

Each chunk (white space and the word after it) is merged on its own: no piece of the vocabulary
spans the start of a word, so merges never cross chunks.  A heap yields the adjacent pair of lowest
rank, a linked list keeps the neighbours, and the count is the initial symbols minus the merges.
"""

from __future__ import annotations

import functools
import os
from collections.abc import Iterator
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hurstlab.llm.chunks import chunks_of
from hurstlab.llm.words import slices
from hurstlab.sources.tables import read_table

WORD_START = "▁"
MAX_TOKENS = 4096
KEPT_BYTES = 64 << 20
ENTRY_BYTES = 150  # what Python adds to a remembered chunk


class MergeCounter(dict):
    """Token count of a chunk, remembered until they take about KEPT_BYTES."""

    def __init__(self, ranks: dict[str, float]):
        super().__init__()
        self.ranks = ranks
        self.held = 0

    def __missing__(self, chunk: str) -> int:
        if self.held >= KEPT_BYTES:
            self.forget()
        self.held += ENTRY_BYTES + len(chunk)
        n = self[chunk] = merged_count(chunk.replace(" ", WORD_START), self.ranks)
        return n

    def forget(self) -> None:
        self.clear()
        self.held = 0


def merged_count(text: str, ranks: dict[str, float]) -> int:
    """Tokens of one text: symbols (a character outside the vocabulary counts its bytes) minus merges."""
    symbols: list[str | None] = list(text)
    n = len(symbols)
    count = n
    for c in symbols:
        if c not in ranks:
            count += len(c.encode()) - 1
    heap = []
    for i in range(n - 1):
        pair = symbols[i] + symbols[i + 1]
        if pair in ranks:
            heap.append((ranks[pair], i, pair))
    heapify(heap)
    after = list(range(1, n + 1))
    before = list(range(-1, n - 1))
    while heap:
        _, i, pair = heappop(heap)
        left = symbols[i]
        j = after[i]
        if left is None or j >= n or len(left) + len(symbols[j]) != len(pair):
            continue
        symbols[i], symbols[j] = pair, None
        count -= 1
        k = after[i] = after[j]
        if k < n:
            before[k] = i
            new = pair + symbols[k]
            if new in ranks:
                heappush(heap, (ranks[new], i, new))
        h = before[i]
        if h >= 0:
            new = symbols[h] + pair
            if new in ranks:
                heappush(heap, (ranks[new], h, new))
    return count


@functools.cache
def counter(model_file: str) -> MergeCounter:
    """Merge ranks of a model; its most likely piece has the lowest rank."""
    model = sentencepiece.SentencePieceProcessor(model_file=model_file)
    special = {i for i in range(model.vocab_size()) if model.is_control(i) or model.is_unknown(i) or model.is_byte(i)}
    ranks = {model.id_to_piece(i): -model.get_score(i) for i in range(model.vocab_size()) if i not in special}
    if any(WORD_START in p.lstrip(WORD_START) for p in ranks):
        raise ValueError(f"{model_file} has pieces that span words")
    return MergeCounter(ranks)


def count_batch(texts: pa.Array, counts: MergeCounter) -> np.ndarray:
    texts = pc.replace_substring(pc.fill_null(texts, ""), WORD_START, " ")
    prefix = pc.if_else(pc.equal(pc.binary_length(texts), 0), "", " ")
    codes, chunks, first = chunks_of(pc.binary_join_element_wise(prefix, texts, ""))
    each = np.fromiter(map(counts.__getitem__, chunks.to_pylist()), np.int64, len(chunks))
    total = np.append(0, np.cumsum(each[codes]))
    return total[first[1:]] - total[first[:-1]]


def count_tokens(docs: DataFrame, model_file: str, id_col: str = "doc_id", text_col: str = "text",
                 max_tokens: int = MAX_TOKENS) -> DataFrame:
    """Per row: id, n_bytes (UTF-8), n_tokens, over_limit (n_tokens > max_tokens).

    A null or empty text has no bytes and no tokens.  Repeated rows stay repeated; other columns
    are not read.  model_file must be readable on every executor.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = counter(model_file)
        for whole in batches:
            for part in slices(whole, "text"):
                n = count_batch(part["text"], counts)
                size = pc.cast(pc.fill_null(pc.binary_length(part["text"]), 0), pa.int64())
                yield pa.record_batch([part["id"], size, pa.array(n), pa.array(n > max_tokens)],
                                      ["id", "n_bytes", "n_tokens", "over_limit"])
        counts.forget()  # the worker may go on to other work

    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(count, f"id {kind}, n_bytes long, n_tokens long, over_limit boolean").withColumnRenamed("id", id_col)


def document_token_counts(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Token count of every document, to plan training budgets and find texts beyond the context length."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    return count_tokens(read_table(spark, data_dir, "documents"), os.path.join(folder, "piece_bpe_32k.model"))
