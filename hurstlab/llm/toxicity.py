"""Toxicity by a chain of linear classifiers, one for each labelled category.

Each category's model also sees the probabilities of the categories before it: whether a text is poor comes
first, as toxic texts often are, and whether it is toxic last.  In training the earlier probabilities
come from folds left out, so that later models meet them as uncertain as they will be.
Features are words and word beginnings; only those that tell the classes apart are kept, so that
the many harmless words of a long text do not add up.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hurstlab.llm.labelled import labelled_sample
from hurstlab.llm.quality import present, sigmoid
from hurstlab.llm.words import Words, mix, slices, words_of
from hurstlab.sources.tables import read_table

BITS = 20
TEXTS_PER_CLASS = 2000
FEATURES = 4000
FOLDS = 4
STEPS = 150
TOXIC_FROM = 0.5

@dataclass
class ToxicityModel:
    categories: list[str]
    slots: np.ndarray  # per hashed feature, its place among the kept ones, or -1
    weights: list[np.ndarray]  # per category: kept features, earlier probabilities, constant


def word_parts(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Hashed words and beginnings of 4, 5 and 6 bytes that each text holds."""
    text = np.repeat(np.arange(len(words)), words.counts())
    size = words.ends - words.starts
    data = np.append(words.data, np.zeros(6, np.uint8)).astype(np.uint64)
    codes, texts = [words.hashes], [text]
    head = np.zeros(len(size), np.uint64)
    for k in range(6):
        head = head << np.uint64(8) | data[words.starts + k]
        if k >= 3:
            codes.append(mix(head[size > k], k))
            texts.append(text[size > k])
    return present((np.concatenate(codes) >> np.uint64(64 - BITS)).astype(np.int64), np.concatenate(texts), len(words), BITS)


def training_parts(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """The features of all texts, read a slice at a time so that only different ones are held together."""
    codes, counts = [np.zeros(0, np.int32)], [np.zeros(1, np.int64)]
    for part in slices(pa.record_batch([pa.array(texts, pa.string())], ["text"]), "text"):
        found, first = word_parts(words_of(part["text"]))
        codes.append(found.astype(np.int32))
        counts.append(np.diff(first))
    return np.concatenate(codes), np.cumsum(np.concatenate(counts))


def telling(codes: np.ndarray, first: np.ndarray, y: np.ndarray, most: int) -> np.ndarray:
    """Features seen in at least three texts, those with the largest likelihood ratio against chance first."""
    a, b = (np.bincount(codes[np.repeat(y == k, np.diff(first))], minlength=1 << BITS).astype(float) for k in (1, 0))
    n, m = max((y == 1).sum(), 1), max((y == 0).sum(), 1)
    share = (a + b) / (n + m)
    gain = sum(x * np.log(np.maximum(x, 1e-9) / np.maximum(k * share, 1e-9)) for x, k in ((a, n), (b, m)))
    gain[(a + b < 3) | (gain < 6)] = 0
    best = np.argsort(-gain, kind="stable")[:most]
    return best[gain[best] > 0]


def logistic(slots: np.ndarray, text: np.ndarray, earlier: np.ndarray, y: np.ndarray, size: int) -> np.ndarray:
    """Weights of kept features, then of earlier probabilities, then a constant (Adam on the mean log loss)."""
    dense = np.hstack([earlier, np.ones((len(y), 1))])
    v = np.zeros(size + dense.shape[1])
    m, s = np.zeros_like(v), np.zeros_like(v)
    for step in range(1, STEPS + 1):
        wrong = sigmoid(np.bincount(text, v[slots], len(y)) + dense @ v[size:]) - y
        slope = np.append(np.bincount(slots, wrong[text], size), dense.T @ wrong) / len(y) + 1e-5 * v
        m, s = 0.9 * m + 0.1 * slope, 0.99 * s + 0.01 * slope**2
        v -= 0.1 * (m / (1 - 0.9**step)) / (np.sqrt(s / (1 - 0.99**step)) + 1e-8)
    return v


def probability(v: np.ndarray, slots: np.ndarray, text: np.ndarray, earlier: np.ndarray, size: int) -> np.ndarray:
    return sigmoid(np.bincount(text, v[slots], len(earlier)) + earlier @ v[size:-1] + v[-1])


def kept(codes: np.ndarray, first: np.ndarray, places: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    found = places[codes]
    return found[found >= 0], np.repeat(np.arange(len(first) - 1), np.diff(first))[found >= 0]


def train(texts: list[str], labels: dict[str, np.ndarray]) -> ToxicityModel:
    """Fit the chain in the order of `labels` (category: 0 or 1 per text, -1 if not known).

    Texts without a category's label take no part in its model.  A category without any gets probability 0.
    """
    codes, first = training_parts(texts)
    n = len(texts)
    chosen = np.unique(np.concatenate([telling(codes, first, y, FEATURES) for y in labels.values()] or [np.zeros(0, int)]))
    places = np.full(1 << BITS, -1, np.int32)
    places[chosen] = np.arange(len(chosen))
    slots, text = kept(codes, first, places)
    earlier, weights, fold = np.zeros((n, 0)), [], np.arange(n) % FOLDS
    def fitted(y: np.ndarray, learn: np.ndarray) -> np.ndarray:
        if not learn.any():
            return np.append(np.zeros(len(chosen) + earlier.shape[1]), -np.inf)
        rows, number = learn[text], np.cumsum(learn) - 1
        return logistic(slots[rows], number[text[rows]], earlier[learn], y[learn], len(chosen))

    for y in labels.values():
        weights.append(fitted(y, y >= 0))
        unseen = np.zeros(n)
        for k in range(FOLDS):
            v = fitted(y, (y >= 0) & (fold != k))
            unseen[fold == k] = probability(v, slots, text, earlier, len(chosen))[fold == k]
        earlier = np.hstack([earlier, unseen[:, None]])
    return ToxicityModel(list(labels), places, weights)


def predict(model: ToxicityModel, texts: pa.Array) -> np.ndarray:
    codes, first = word_parts(words_of(texts))
    slots, text = kept(codes, first, model.slots)
    found = np.zeros((len(first) - 1, 0))
    for v in model.weights:
        p = probability(v, slots, text, found, len(v) - found.shape[1] - 1)
        found = np.hstack([found, p[:, None]])
    return found


def score_texts(docs: DataFrame, model: ToxicityModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per row: id, toxic (the last category, from a probability of TOXIC_FROM on) and the probability of each category.

    A null or empty text has no feature and is judged by the constants alone.  Repeated rows stay
    repeated; other columns are not read.
    """

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for part in slices(whole, "text"):
                p = predict(model, part["text"])
                yield pa.record_batch([part["id"], pa.array(p[:, -1] >= TOXIC_FROM), *map(pa.array, p.T)], names)

    names = ["id", "toxic", *(f"{c}_score" for c in model.categories)]
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    schema = f"id {rows.schema['id'].dataType.simpleString()}, toxic boolean, " + ", ".join(f"{c} double" for c in names[2:])
    return rows.mapInArrow(score, schema).withColumnRenamed("id", id_col)


def fit(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", label: str = "toxic", quality: str = "quality",
        texts_per_class: int = TEXTS_PER_CLASS) -> ToxicityModel:
    """Train on about `texts_per_class` labelled texts of each class that are not held out."""
    sample, _ = labelled_sample(docs, labels, label, texts_per_class, id_col, text_col, [quality])
    poor = F.coalesce(1 - F.when(F.col(quality).isin(0, 1), F.col(quality)), F.lit(-1)).cast("int")
    rows = sample.select("text", "label", poor.alias("poor")).collect()
    rows.sort()
    return train([r["text"] for r in rows], {"poor": np.array([r["poor"] for r in rows], int), "toxic": np.array([r["label"] for r in rows], int)})


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document, learned from the labelled ones that are not held out."""
    docs = read_table(spark, data_dir, "documents")
    return score_texts(docs, fit(docs, read_table(spark, data_dir, "labels")))
