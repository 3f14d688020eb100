"""Reading the input tables and choosing where jobs write their outputs."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One Parquet table ``<data_dir>/<name>.parquet``."""
    return spark.read.parquet(os.path.join(data_dir, f"{name}.parquet"))


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder for checkpoints and job outputs (``spark.checkpoint.dir``).

    On a local-mode session without that setting, a fresh folder is created and
    recorded as the checkpoint folder, since every task then shares one disk.
    A cluster session without it is an error: a machine-local folder would not
    be visible to the executors.
    """
    d = spark.conf.get("spark.checkpoint.dir", None)
    if not d:
        d = spark.sparkContext.getCheckpointDir()
    if d:
        return d
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise ValueError("set spark.checkpoint.dir to a shared folder, or pass an output location")
    d = tempfile.mkdtemp(prefix="hurstlab-")
    spark.sparkContext.setCheckpointDir(d)
    return d


def output_dir(spark: SparkSession, out: str | None, name: str) -> str:
    """``out`` when given, else a new folder of this run, ``<shared folder>/<name>-<unique>``."""
    if out:
        return out
    return os.path.join(shared_dir(spark), f"{name}-{uuid.uuid4().hex}")


def written(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` to ``path``, replacing an earlier table there, and return the written table."""
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
