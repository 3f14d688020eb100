"""Prepare a text corpus for training: keep known languages and good texts, one of each group of near
duplicates, nothing that holds benchmark items, and pack what is left into training sequences.

Every stage takes the documents that the one before it kept, written as Parquet, and decides on those.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hurstlab.llm import contamination, language, near_duplicates, packing, quality
from hurstlab.llm.stored import stored
from hurstlab.sources.tables import read_table


def rows_and_texts(docs: DataFrame) -> DataFrame:
    """(row, text), where row holds the other columns: scored as the id, each row keeps its own, even if doc_id repeats or is null."""
    return docs.select(F.struct(*(c for c in docs.columns if c != "text")).alias("row"), "text")


def columns_of(scored: DataFrame, docs: DataFrame, **changed: Column) -> DataFrame:
    """The columns of docs from scored rows and texts; some may be changed."""
    return scored.select(*[changed.get(c, F.col("text") if c == "text" else F.col("row")[c]).alias(c) for c in docs.columns])


def known_language(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop texts without a letter; lang becomes the predicted language."""
    found = language.label_texts(rows_and_texts(docs), language.fit(docs), "row", with_text=True)
    return columns_of(found.where(F.col("lang_pred") != language.UNKNOWN), docs, lang=F.col("lang_pred"))


def good_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop texts that are likely poor."""
    scores = quality.score_texts(rows_and_texts(docs), quality.fit(docs, read_table(spark, data_dir, "labels")), "row", with_text=True)
    return columns_of(scores.where(F.col("score") >= quality.KEEP_FROM), docs)


def one_of_each(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each class of near duplicates."""
    return near_duplicates.one_of_each(docs)


def without_benchmarks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that hold benchmark items.  Documents are told apart by id and text, as ids may be null."""
    keyed = docs.withColumn("key", F.xxhash64("doc_id", "text"))
    found = contamination.contained_items(keyed, read_table(spark, data_dir, "benchmark"), "key")
    return keyed.join(found, "key", "left_anti").select(docs.columns)


def training_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Where each document's tokens go in sequences of 1,024."""
    return packing.pack(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


STAGES = [
    ("language", known_language),
    ("quality", good_quality),
    ("near_duplicates", one_of_each),
    ("decontamination", without_benchmarks),
    ("packing", training_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name)
    return docs
