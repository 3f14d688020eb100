"""Spark session settings the analysis relies on."""

from __future__ import annotations

from pyspark.sql import SparkSession

# Settings every session running the analysis should have.  Timestamps are UTC
# (days of measurement are UTC days); adaptive execution re-plans joins and
# coalesces partitions from runtime sizes and splits skewed partitions.  The
# analysis plans are built from many column expressions; recording the Python
# call site of each one (used only to annotate error messages) costs more time
# on the driver than small inputs take to run, so it is off.
SESSION_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
}


def get_session(master: str | None = None, shuffle_partitions: int | None = None, **conf) -> SparkSession:
    """Build (or reuse) a session with :data:`SESSION_CONF` applied."""
    builder = SparkSession.builder.appName("hurstlab")
    if master:
        builder = builder.master(master)
    for k, v in {**SESSION_CONF, **conf}.items():
        builder = builder.config(k, v)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    spark = builder.getOrCreate()
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark
