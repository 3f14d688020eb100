"""Intermediate tables that survive lost executors: written to the shared folder and read again."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame

from hurstlab.sources.tables import shared_dir


def stored(df: DataFrame, name: str = "table") -> DataFrame:
    """Write df to a new folder under spark.checkpoint.dir and return the written table."""
    path = os.path.join(shared_dir(df.sparkSession), f"{name}-{uuid.uuid4().hex}")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
