"""Language of every word, and so of every text, by a linear-chain conditional random field.

A word's scores are sums of learned weights of its affixes, byte n-grams and the word itself;
learned transitions tie neighbouring words, so that a text may switch languages.  Forward-backward
gives each word's probabilities.  Long texts are cut into blocks whose transfer matrices chain
exactly, which keeps the number of steps small for any length.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hurstlab.llm.words import BATCH_BYTES, Words, mix, slices, words_of
from hurstlab.sources.tables import read_table

BITS = 16
BLOCK = 32
TRAINING_TEXTS = 120
STEPS = 30
RATE = 0.2
DECAY = 1e-4
UNKNOWN = "und"


@dataclass
class LanguageModel:
    languages: list[str]
    weights: np.ndarray  # (hashed feature, language)
    transitions: np.ndarray  # (from, to), as factors


def word_features(words: Words, pick: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashed features of the picked words, end to end, and where each word's features start."""
    starts, sizes = words.starts[pick], words.ends[pick] - words.starts[pick]
    total = int(sizes.sum())
    word = np.repeat(np.arange(len(pick)), sizes)
    at = np.repeat(starts - (np.cumsum(sizes) - sizes), sizes) + np.arange(total)
    left = words.ends[pick][word] - at
    since = at - starts[word]
    padded = np.append(words.data, np.zeros(3, np.uint8)).astype(np.int64)
    one, two, three = padded[at], padded[at + 1], padded[at + 2]
    pair, triple = one << 8 | two, one << 16 | two << 8 | three
    none = -1
    columns = [
        np.where(left >= 2, pair | 1 << 32, none),
        np.where(left >= 3, triple | 2 << 32, none),
        np.where((since == 0) & (left >= 2), pair | 3 << 32, none),
        np.where((since == 0) & (left >= 3), triple | 4 << 32, none),
        np.where(left == 2, pair | 5 << 32, none),
        np.where(left == 3, triple | 6 << 32, none),
        np.where(since == 0, (words.hashes[pick][word] >> np.uint64(31)).astype(np.int64) | 7 << 33, none),
    ]
    grid = np.stack(columns, 1)
    used = grid >= 0
    codes = (mix(grid[used].astype(np.uint64)) >> np.uint64(64 - BITS)).astype(np.int64)
    per_word = np.add.reduceat(used.sum(1), np.cumsum(sizes) - sizes) if len(pick) else np.zeros(0, np.int64)
    return codes, np.cumsum(per_word) - per_word


def blocks(first: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Word numbers laid out in blocks (-1: none), each text's first block, and each text's blocks."""
    counts = np.diff(first)
    per_text = -(-counts // size)
    start = np.cumsum(per_text) - per_text
    number = np.full(int(per_text.sum()) * size, -1, np.int64)
    within = np.arange(first[-1] - first[0]) - np.repeat(first[:-1] - first[0], counts)
    number[np.repeat(start * size, counts) + within] = np.arange(first[0], first[-1])
    return number.reshape(-1, size), start, per_text


def forward_backward(scores: np.ndarray, first: np.ndarray, transitions: np.ndarray,
                     moves: bool = False) -> tuple[np.ndarray, np.ndarray | None]:
    """Probabilities of every word's language and, if asked for, the expected transition counts.

    scores are log factors per word and language.  Before its first word, a text is in any language alike.
    """
    n = scores.shape[1]
    ones = np.ones(n)
    number, start, per_text = blocks(first, BLOCK)
    real = number >= 0
    factors = np.exp(scores - scores.max(1, keepdims=True)).astype(np.float64) + 1e-12
    phi = np.where(real[..., None], factors[number], 1.0)
    transfer = np.broadcast_to(np.eye(n), (len(number), n, n)).copy()
    for t in range(BLOCK if per_text.max(initial=0) > 1 else 0):
        step = (transfer.reshape(-1, n) @ transitions).reshape(-1, n, n) * phi[:, t, None]
        if t % 8 == 7:
            step /= (step.reshape(-1, n * n) @ np.ones(n * n))[:, None, None]
        transfer = np.where(real[:, t, None, None], step, transfer)
    before, after = np.full((len(number), n), 1 / n), np.full((len(number), n), 1.0)
    longest = np.argsort(-per_text, kind="stable")
    active = np.searchsorted(-per_text[longest], -np.arange(1, per_text.max(initial=0)), "left")
    for k, m in enumerate(active):
        b = start[longest[:m]] + k
        v = np.einsum("bi,bij->bj", before[b], transfer[b])
        before[b + 1] = v / v.sum(1, keepdims=True)
        e = (start + per_text)[longest[:m]] - 1 - k
        v = np.einsum("bij,bj->bi", transfer[e], after[e])
        after[e - 1] = v / v.sum(1, keepdims=True)
    alpha, prior = np.empty_like(phi), np.empty_like(phi)
    v = before
    for t in range(BLOCK):
        prior[:, t] = v
        v = (v @ transitions) * phi[:, t]
        v /= (v @ ones)[:, None]
        alpha[:, t] = v
    beta = np.empty_like(phi)
    v = after
    for t in range(BLOCK - 1, -1, -1):
        beta[:, t] = v
        w = (v * phi[:, t]) @ transitions.T
        v = np.where(real[:, t, None], w / (w @ ones)[:, None], v)
    found = np.zeros(scores.shape)
    seen = alpha[real] * beta[real]
    found[number[real]] = seen / (seen @ ones)[:, None]
    if not moves:
        return found, None
    later = phi[real] * beta[real]
    scale = ((prior[real] @ transitions) * later) @ ones
    return found, transitions * (prior[real].T @ (later / scale[:, None]))


def word_scores(words: Words, weights: np.ndarray) -> np.ndarray:
    """Log factors of every word; features are looked up once per different word."""
    _, pick, of = np.unique(words.hashes, return_index=True, return_inverse=True)
    codes, at = word_features(words, pick)
    empty = np.diff(np.append(at, len(codes))) == 0
    each = np.add.reduceat(weights[codes], np.minimum(at, max(len(codes) - 1, 0)), axis=0)
    each[empty] = 0
    return each[of]


def switched(words: Words, labels: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Training sequences of up to BLOCK words, end to end: word numbers, languages and each sequence's bounds.

    Half of them switch to another text's language midway.
    """
    number, _, per_text = blocks(words.first, BLOCK)
    language = np.repeat(labels, per_text)
    other = np.random.default_rng(0).permutation(len(number))
    half = np.arange(len(number)) % 2 == 0
    late = np.arange(BLOCK) >= BLOCK // 2
    mixed = half[:, None] & late
    number, language = np.where(mixed, number[other], number), np.where(mixed, language[other][:, None], language[:, None])
    real = number >= 0
    sizes = real.sum(1)
    return number[real], language[real], np.append(0, np.cumsum(sizes[sizes > 0]))


def train(texts: list[str], languages: list[str], steps: int = STEPS) -> LanguageModel:
    """Fit weights and transitions by gradient ascent on the conditional log likelihood (Adam)."""
    names = sorted(set(languages))
    words = words_of(pa.array(texts, pa.string()))
    number, target, first = switched(words, np.array([names.index(x) for x in languages], np.int64))
    n, size = len(names), 1 << BITS
    if n < 2 or len(number) == 0:
        return LanguageModel(names or [UNKNOWN], np.zeros((size, max(n, 1)), np.float32), np.ones((max(n, 1),) * 2))
    _, pick, of = np.unique(words.hashes, return_index=True, return_inverse=True)
    codes, at = word_features(words, pick)
    sizes = np.diff(np.append(at, len(codes)))
    code_word = np.repeat(np.arange(len(pick)), sizes)
    flat = of[number]
    begins = np.zeros(len(flat), bool)
    begins[first[:-1]] = True
    previous = (target[:-1] * n + target[1:])[~begins[1:]]
    seen_moves = np.bincount(previous, minlength=n * n).reshape(n, n) + np.bincount(target[begins], minlength=n) / n
    seen = np.stack([np.bincount(flat[target == k], minlength=len(pick)) for k in range(n)], 1)
    values = [np.zeros((size, n)), np.zeros((n, n))]
    moments = [[np.zeros_like(v), np.zeros_like(v)] for v in values]
    for step in range(1, steps + 1):
        each = np.stack([np.bincount(code_word, values[0][codes, k], len(pick)) for k in range(n)], 1)
        found, moves = forward_backward(each[flat], first, np.exp(values[1]), moves=True)
        wrong = seen - np.stack([np.bincount(flat, found[:, k], len(pick)) for k in range(n)], 1)
        slopes = [np.stack([np.bincount(codes, wrong[code_word, k], size) for k in range(n)], 1), seen_moves - moves]
        for v, slope, m in zip(values, slopes, moments):
            slope = slope / len(flat) - DECAY * v / 10
            m[0] = 0.9 * m[0] + 0.1 * slope
            m[1] = 0.99 * m[1] + 0.01 * slope**2
            v += RATE * (m[0] / (1 - 0.9**step)) / (np.sqrt(m[1] / (1 - 0.99**step)) + 1e-7)
    return LanguageModel(names, values[0].astype(np.float32), np.exp(values[1]))


def label_texts(docs: DataFrame, model: LanguageModel, id_col: str = "doc_id", text_col: str = "text",
                with_spans: bool = False, with_text: bool = False) -> DataFrame:
    """Per row: id, lang_pred and score (the mean probability of that language over all words).

    with_spans adds the runs of words in one language: first word, words, lang; with_text the text.  A text that is null
    or has no letter is 'und' with score 0.  Repeated rows stay repeated; other columns are not read.
    """

    def label(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = np.array([*model.languages, UNKNOWN], object)
        together = 4 * BATCH_BYTES // max(4, len(model.languages))  # a word takes memory for each language
        for whole in batches:
            for part in slices(whole, "text", together):
                words = words_of(part["text"])
                counts = words.counts()
                found = np.zeros((len(words.hashes), len(model.languages)))
                if len(found):
                    found = forward_backward(word_scores(words, model.weights), words.first, model.transitions)[0]
                total = np.vstack([np.zeros(found.shape[1]), np.cumsum(found, 0)])
                mean = (total[words.first[1:]] - total[words.first[:-1]]) / np.maximum(counts, 1)[:, None]
                letters = pc.fill_null(pc.match_substring_regex(part["text"], r"\p{L}"), False).to_numpy(zero_copy_only=False)
                best = np.where(letters, mean.argmax(1), len(model.languages))
                score = np.where(letters, np.clip(mean.max(1), 0, 1), 0.0)
                columns = [part["id"], pa.array(names[best], pa.string()), pa.array(score)]
                if with_spans:
                    columns.append(pa.array(spans(found.argmax(1), words.first, names), SPAN_TYPE))
                columns += [part["text"]] * with_text
                yield pa.record_batch(columns, ["id", "lang_pred", "score", *["spans"] * with_spans, *["text"] * with_text])

    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    schema = f"id {rows.schema['id'].dataType.simpleString()}, lang_pred string, score double"
    schema += ", spans array<struct<word: int, words: int, lang: string>>" * with_spans + ", text string" * with_text
    return rows.mapInArrow(label, schema).withColumnRenamed("id", id_col)


SPAN_TYPE = pa.list_(pa.struct([("word", pa.int32()), ("words", pa.int32()), ("lang", pa.string())]))


def spans(labels: np.ndarray, first: np.ndarray, names: np.ndarray) -> list[list[dict]]:
    found = []
    for a, b in zip(first[:-1], first[1:]):
        own = labels[a:b]
        starts = np.flatnonzero(np.append(True, own[1:] != own[:-1])) if b > a else np.zeros(0, np.int64)
        ends = np.append(starts[1:], b - a)
        found.append([{"word": int(s), "words": int(e - s), "lang": names[own[s]]} for s, e in zip(starts, ends)])
    return found


def held_out(id_col: str = "doc_id") -> Column:
    """A fifth of all rows, by id, that no model learns from."""
    return F.crc32(F.col(id_col).cast("string")) % 5 == 0


def fit(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang",
        texts_per_language: int = TRAINING_TEXTS) -> LanguageModel:
    """Train on up to about `texts_per_language` texts of each language, chosen by a hash of their id."""
    known = docs.where(~held_out(id_col) & F.col(lang_col).isNotNull() & F.col(text_col).isNotNull())
    sizes = known.groupBy(F.col(lang_col).alias("lang")).count().collect()
    chance = (F.xxhash64(F.col(id_col), F.lit(3)) / 2.0**64) + 0.5
    share = F.coalesce(*[F.when(F.col(lang_col) == r["lang"], texts_per_language / r["count"]) for r in sizes], F.lit(0.0))
    rows = known.where(chance < share).select(F.col(text_col).alias("text"), F.col(lang_col).alias("lang")).collect()
    rows.sort()
    return train([r["text"] for r in rows], [r["lang"] for r in rows])


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document, learned from the labelled ones that are not held out."""
    docs = read_table(spark, data_dir, "documents")
    found = label_texts(docs, fit(docs))
    return found.select("doc_id", held_out().alias("held_out"), "lang_pred", "score")
