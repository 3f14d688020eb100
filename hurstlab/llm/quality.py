"""Text quality by naive Bayes support vectors.

Presence of word n-grams is scaled by the classes' log-count ratios, and a linear hinge-loss model
is fitted to it by dual coordinate descent.  Margins of folds left out turn into probabilities.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hurstlab.llm.labelled import labelled_sample
from hurstlab.llm.language import held_out
from hurstlab.llm.words import Words, mix, slices, words_of
from hurstlab.sources.tables import read_table

BITS = 18
TEXTS_PER_CLASS = 1500
COST = 1.0
EPOCHS = 8
FOLDS = 3
KEEP_FROM = 0.3


@dataclass
class QualityModel:
    weights: np.ndarray  # per hashed n-gram, log-count ratio included
    slope: float
    offset: float


def present(codes: np.ndarray, text: np.ndarray, texts: int, bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Different codes of each text, end to end, and each text's bounds."""
    keys = np.unique(text << bits | codes)
    return keys & ((1 << bits) - 1), np.searchsorted(keys, np.arange(texts + 1) << bits)


def ngrams(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Hashed words and word pairs that each text holds.  A word said twice in a row is one pair for all words."""
    h = words.hashes
    text = np.repeat(np.arange(len(words)), words.counts())
    pairs = mix(h[:-1], 1) + h[1:]
    pairs[h[:-1] == h[1:]] = 1
    inside = text[:-1] == text[1:]
    codes = np.append(h, mix(pairs[inside], 2)) >> np.uint64(64 - BITS)
    return present(codes.astype(np.int64), np.append(text, text[:-1][inside]), len(words), BITS)


def read_words(texts: pa.Array) -> Words:
    """Case and punctuation tell quality, so both stay."""
    return words_of(texts, lower=False, marks=True)


def training_ngrams(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """The n-grams of all texts, read a slice at a time, as reading takes many times a text's size."""
    codes, counts = [np.zeros(0, np.int32)], [np.zeros(1, np.int64)]
    for part in slices(pa.record_batch([pa.array(texts, pa.string())], ["text"]), "text"):
        found, first = ngrams(read_words(part["text"]))
        codes.append(found.astype(np.int32))
        counts.append(np.diff(first))
    return np.concatenate(codes), np.cumsum(np.concatenate(counts))


def log_count_ratio(codes: np.ndarray, first: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Per n-gram, log of its share in class 1 against class 0, smoothed by one."""
    good = np.repeat(y > 0, np.diff(first))
    p, q = (np.bincount(codes[m], minlength=1 << BITS) + 1.0 for m in (good, ~good))
    return np.log(p / p.sum()) - np.log(q / q.sum())


def support_vectors(codes: np.ndarray, first: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Weights of the linear hinge-loss model, by dual coordinate descent over unit-length texts."""
    ratio = log_count_ratio(codes, first, y)
    weights, share = np.zeros(1 << BITS), np.zeros(len(y))
    rows = []
    for a, b in zip(first[:-1], first[1:]):
        x = ratio[codes[a:b]]
        rows.append((codes[a:b], x / max(np.sqrt(b - a), 1), (x @ x) / max(b - a, 1)))
    order = np.random.default_rng(0)
    for _ in range(EPOCHS):
        for i in order.permutation(len(y)):
            at, x, length = rows[i]
            if length == 0:
                continue
            new = min(max(share[i] - (y[i] * (weights[at] @ x) - 1) / length, 0), COST)
            if new != share[i]:
                weights[at] += (new - share[i]) * y[i] * x
                share[i] = new
    return weights * ratio


def margins(weights: np.ndarray, codes: np.ndarray, first: np.ndarray) -> np.ndarray:
    total = np.append(0, np.cumsum(weights[codes]))
    return (total[first[1:]] - total[first[:-1]]) / np.sqrt(np.maximum(np.diff(first), 1))


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -40, 40)))


def calibrate(margin: np.ndarray, y: np.ndarray, weight: np.ndarray) -> tuple[float, float]:
    """Slope and offset that turn margins into probabilities (Newton steps on the smoothed log loss)."""
    target = np.where(y > 0, 1 - 1 / ((y > 0).sum() + 2), 1 / ((y <= 0).sum() + 2))
    x, v = np.stack([margin, np.ones(len(y))], 1), np.array([1.0, 0.0])
    for _ in range(30):
        p = sigmoid(x @ v)
        slope = x.T @ (weight * (p - target)) + 1e-3 * (v - [1, 0])
        curve = (x * (weight * p * (1 - p))[:, None]).T @ x + 1e-3 * np.eye(2)
        v = v - np.clip(np.linalg.solve(curve, slope), -2, 2)
    return float(v[0]), float(v[1])


def train(texts: list[str], labels: list[int], sizes: dict[int, int]) -> QualityModel:
    """Fit on texts with labels 0 or 1; sizes are the classes' sizes where the texts come from."""
    y = np.where(np.array(labels, int) == 1, 1, -1)
    share = (sizes.get(1, 0) + 1) / (sum(sizes.values()) + 2)
    if len(set(y)) < 2:
        return QualityModel(np.zeros(1 << BITS), 1.0, float(np.log(share / (1 - share))))
    codes, first = training_ngrams(texts)
    margin, fold = np.zeros(len(y)), np.arange(len(y)) % FOLDS
    for k in range(FOLDS):
        inside = np.repeat(fold != k, np.diff(first))
        bounds = np.append(0, np.cumsum(np.diff(first)[fold != k]))
        margin[fold == k] = margins(support_vectors(codes[inside], bounds, y[fold != k]), codes, first)[fold == k]
    weight = np.where(y > 0, share / (y > 0).sum(), (1 - share) / (y < 0).sum()) * len(y)
    return QualityModel(support_vectors(codes, first, y), *calibrate(margin, y, weight))


def fit(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", label: str = "quality",
        texts_per_class: int = TEXTS_PER_CLASS) -> QualityModel:
    """Train on about `texts_per_class` labelled texts of each class that are not held out."""
    sample, sizes = labelled_sample(docs, labels, label, texts_per_class, id_col, text_col)
    rows = sorted(sample.collect())
    return train([r["text"] for r in rows], [r["label"] for r in rows], sizes)


def score_texts(docs: DataFrame, model: QualityModel, id_col: str = "doc_id", text_col: str = "text", with_text: bool = False) -> DataFrame:
    """Per row: id and score, the probability that its text is good; with_text adds the text.

    A null or empty text has no n-gram and gets the score of a zero margin.  Repeated rows stay
    repeated; other columns are not read.
    """

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for part in slices(whole, "text"):
                margin = margins(model.weights, *ngrams(read_words(part["text"])))
                columns = [part["id"], pa.array(sigmoid(model.slope * margin + model.offset)), *[part["text"]] * with_text]
                yield pa.record_batch(columns, ["id", "score", *["text"] * with_text])

    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(score, f"id {kind}, score double" + ", text string" * with_text).withColumnRenamed("id", id_col)


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of every document, learned from the labelled ones that are not held out."""
    docs = read_table(spark, data_dir, "documents")
    found = score_texts(docs, fit(docs, read_table(spark, data_dir, "labels")))
    return found.select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= KEEP_FROM).cast("int").alias("predicted"))
