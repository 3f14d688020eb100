"""Bounded, class-balanced samples of labelled texts for training classifiers."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hurstlab.llm.language import held_out


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, per_class: int, id_col: str = "doc_id",
                    text_col: str = "text", others: Sequence[str] = ()) -> tuple[DataFrame, dict[int, int]]:
    """About `per_class` texts (text, label) of each class, chosen by a hash of the id, and the class sizes.

    `others` are further columns of the labels to return.

    Held-out rows, and rows without a text or a label, take no part.  The chosen ids are broadcast, as
    `per_class` bounds them, so that no text is shuffled.
    """
    known = labels.where(~held_out(id_col) & F.col(label).isin(0, 1)).select(id_col, F.col(label).cast("int").alias("label"), *others)
    sizes = {r["label"]: r["count"] for r in known.groupBy("label").count().collect()}
    chance = (F.xxhash64(F.col(id_col), F.lit(5)) / 2.0**64) + 0.5
    share = F.when(F.col("label") == 1, per_class / max(sizes.get(1, 0), 1)).otherwise(per_class / max(sizes.get(0, 0), 1))
    texts = docs.where(F.col(text_col).isNotNull()).select(id_col, F.col(text_col).alias("text"))
    return texts.join(F.broadcast(known.where(chance < share)), id_col).select(id_col, "text", "label", *others), sizes
