"""A series that holds most readings must not land in one task."""

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from hurstlab.operators import segments, series
from hurstlab.operators.analysis import analyze
from hurstlab.operators.selection import medians
from hurstlab.operators.series import reading_parts, scan_series
from hurstlab.params import AnalysisParams
from hurstlab.plans.request_jobs import PARAM_DEFAULTS, parameter_table, requested_analysis_plan
from hurstlab.plans.series_jobs import lateness
from hurstlab.sources.profiles import read_profile_csv, valid_profiles

# Thresholds small enough for the test's table, and no broadcast that would avoid the shuffled join.
SETTINGS = {
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "8k",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.5",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "8k",
}


@pytest.fixture
def no_broadcast(spark):
    before = {k: spark.conf.get(k, None) for k in SETTINGS}
    for k, v in SETTINGS.items():
        spark.conf.set(k, v)
    yield
    for k, v in before.items():
        spark.conf.unset(k) if v is None else spark.conf.set(k, v)


def is_split(df, n):
    assert len(df.collect()) == n
    return "SortMergeJoin(skew=true)" in df._jdf.queryExecution().executedPlan().toString()


def hot(spark, key):
    """40,000 rows, nine tenths of which have key 1."""
    return spark.range(0, 40000, 1, 8).select(F.when(F.col("id") % 10 == 0, F.col("id") % 100 + 10).otherwise(1).alias(key), "id", F.rand(1).alias("value"))


def test_join_of_a_hot_series_is_split(spark, no_broadcast):
    assert is_split(scan_series(hot(spark, "series_id").withColumnRenamed("id", "seq"), "series_id", "seq").blocked, 40000)


def test_join_of_a_long_delivered_profile_is_split(spark, no_broadcast, tmp_path):
    place = F.row_number().over(Window.partitionBy("profile_id").orderBy("id")).cast("long") - 1
    points = hot(spark, "profile_id").select("profile_id", place.alias("idx"), F.col("value").alias("yval"))
    points.repartition(8).write.parquet(str(tmp_path / "points"))
    assert is_split(valid_profiles(spark.read.parquet(str(tmp_path / "points")))[0], 40000)


def test_join_of_a_long_profile_file_is_split(spark, no_broadcast, tmp_path):
    lines = hot(spark, "k").select("k", F.concat_ws(",", "id", "value").alias("line"))
    lines.repartition("k").write.partitionBy("k").text(str(tmp_path / "files"))
    assert is_split(read_profile_csv(spark, str(tmp_path / "files"), r"k=(\d+)")[0], 40000)


def test_one_reading_far_off_leaves_no_large_block(spark):
    rows = hot(spark, "series_id").withColumn("seq", F.when(F.col("id") == 39999, F.lit(10**15)).when(F.col("id") > 30000, F.col("id") + 10**9).otherwise(F.col("id")))
    scan = scan_series(rows, "series_id", "seq", rows_per_block=500, split_rounds=2)
    assert scan.blocked.groupBy("series_id", "_block").count().agg(F.max("count")).first()[0] <= 1000
    order = Window.partitionBy("series_id").orderBy("seq")
    expected = rows.select("series_id", "seq", (F.row_number().over(order) - 1).cast("long").alias("idx"))
    assert scan.indexed().select("series_id", "seq", "idx").exceptAll(expected).count() == 0


def test_tasks_do_not_grow_with_the_table(spark, monkeypatch):
    monkeypatch.setattr(series, "ROWS_PER_TASK", 500)
    rows = hot(spark, "series_id").withColumnRenamed("id", "seq")
    blocked = scan_series(rows, "series_id", "seq", rows_per_block=100, parts=reading_parts(rows)).blocked
    assert blocked.groupBy(F.spark_partition_id()).count().agg(F.max("count")).first()[0] <= 2500


def test_readings_of_many_series_are_not_sorted_to_be_cut_into_blocks(spark, no_broadcast):
    rows = hot(spark, "series_id").withColumnRenamed("id", "seq")
    blocked = scan_series(rows, "series_id", "seq", parts=40).blocked
    assert len(blocked.collect()) == 40000
    plan = blocked._jdf.queryExecution().executedPlan().toString()
    assert "ShuffledHashJoin(skew=true)" in plan and "SortMergeJoin" not in plan


SHORT = AnalysisParams(scale_min=4, scale_max=64, scale_count=5, reg_param=0.0)


def test_tasks_that_measure_segments_do_not_grow_with_the_table(spark, monkeypatch):
    monkeypatch.setattr(segments, "SEGMENTS_TOGETHER", 64)
    rows = hot(spark, "series_id").withColumnRenamed("id", "seq")
    moments = analyze(rows, params=SHORT, rows_per_block=100, parts=80).moments
    tasks = moments.groupBy(F.spark_partition_id()).count().agg(F.count("count"), F.max("count"), F.sum("count")).first()
    assert tasks[0] > 60 and tasks[1] < tasks[2] / 15


def test_segments_over_several_blocks_equal_those_measured_whole(spark):
    # Series 2 stands still for a while, off its mean of 0; blocks of ten readings cut most segments.
    rows = spark.range(3000).select(F.expr("id % 3").alias("series_id"), "id", F.expr("if(id % 3 = 2, if(id < 30, 0.1, if(id < 2970, 0, -0.1)), sin(id * id) + id % 3)").alias("value"))
    rows = rows.withColumnRenamed("id", "seq")
    whole, cut = (analyze(rows, params=SHORT, rows_per_block=10, parts=parts) for parts in (None, 12))
    order = ["series_id", "scale_idx", "segment"]
    a, b = (x.moments.orderBy(*order).select(*order, "_cnt", "_mean", "_var", "_cov").toPandas() for x in (whole, cut))
    assert len(a) == len(b) and (a[order] == b[order]).all(axis=None)
    np.testing.assert_allclose(b, a, rtol=1e-11, atol=1e-12)
    assert ((a["_var"] == 0) == (b["_var"] == 0)).all() and (b["_var"] == 0).sum() > 100


def wanted_analyses(spark, rows):
    """Parameter sets on short scales from (series_id, reg_param)."""
    own = {"scale_min": 4, "scale_max": 64, "scale_count": 5}
    wanted = spark.createDataFrame(rows, "series_id long, reg_param double")
    return wanted.select("series_id", *[F.col(k) if k == "reg_param" else F.lit(own.get(k, v)).cast(t).alias(k) for k, (t, v) in PARAM_DEFAULTS.items()])


def test_requests_find_their_segments_in_every_part(spark):
    rows = hot(spark, "series_id").withColumnRenamed("id", "seq").withColumn("sample_id", F.col("seq"))
    wanted = wanted_analyses(spark, [(1, 0.0), (1, 0.5), (20, 0.5)])

    def found(parts):
        with pytest.MonkeyPatch.context() as m:
            m.setattr("hurstlab.plans.request_jobs.reading_parts", lambda df: parts)
            m.setattr(segments, "SEGMENTS_TOGETHER", 64)
            m.setattr("hurstlab.plans.request_jobs.SEGMENTS_TOGETHER", 64)
            a = requested_analysis_plan(wanted, parameter_table(wanted), rows.withColumn("series_id", F.col("series_id").cast("long")))
            return a.results.orderBy("series_id", "reg_param").select("series_id", "reg_param", "n", "hurst", "r2", "width").toPandas()

    whole, cut = found(None), found(20)
    assert len(cut) == 3 and cut["hurst"].notna().all()
    np.testing.assert_allclose(cut, whole, rtol=1e-9)


def test_requests_leave_segments_in_their_parts(spark, monkeypatch):
    # Readings without a series belong to no request, not even to one for series 0.
    rows = hot(spark, "series_id").select(F.expr("if(series_id = 20, null, cast(series_id as bigint))").alias("series_id"), F.col("id").alias("seq"), "value", F.col("id").alias("sample_id"))
    monkeypatch.setattr("hurstlab.plans.request_jobs.reading_parts", lambda df: 40)
    monkeypatch.setattr(segments, "SEGMENTS_TOGETHER", 64)
    monkeypatch.setattr("hurstlab.plans.request_jobs.SEGMENTS_TOGETHER", 64)
    wanted = wanted_analyses(spark, [(1, 0.0), (1, 0.5), (0, 0.5), (30, 0.5)])
    a = requested_analysis_plan(wanted, parameter_table(wanted), rows)
    assert a.moments.select(F.spark_partition_id()).distinct().count() > 20
    assert {(r.series_id, r.reg_param, r.n) for r in a.out("results").collect()} == {(1, 0.0, 36000), (1, 0.5, 36000), (30, 0.5, 400)}


def test_segments_do_not_carry_the_parameters_of_their_requests(spark):
    rows = hot(spark, "series_id").withColumnRenamed("id", "seq").withColumn("sample_id", F.col("seq"))
    wanted = wanted_analyses(spark, [(1, 0.0), (1, 0.5)])
    a = requested_analysis_plan(wanted, parameter_table(wanted), rows)
    assert not {*PARAM_DEFAULTS} & {*a.rms.columns} and {*PARAM_DEFAULTS} <= {*a.results.columns}


def test_tasks_that_find_late_readings_do_not_grow_with_the_table(spark, monkeypatch):
    monkeypatch.setattr(series, "ROWS_PER_TASK", 500)
    landed = F.when(F.col("id") % 4 == 0, 7200).otherwise(60)
    rows = hot(spark, "series_id").select("series_id", F.col("id").alias("sample_id"), F.timestamp_seconds("id").alias("ts"), F.timestamp_seconds(F.col("id") + landed).alias("ingested_at"))
    found = lateness(rows.unionAll(rows.where("sample_id < 1000")))
    assert found.agg(F.count("late"), F.sum("late")).first() == (40000, 10000)
    assert found.groupBy(F.spark_partition_id()).count().agg(F.max("count")).first()[0] <= 2500


def test_medians_equal_sorting(spark):
    r = np.random.default_rng(4)
    groups = {"a": r.normal(size=501), "b": r.normal(size=40), None: np.repeat([0.5, 0.25], [3, 3]), "c": [1.5], "d": [-0.1, -0.1, 7.0, 8.0]}
    rows = [(k, 1, float(v)) for k, own in groups.items() for v in own] + [("a", 1, None), ("none", 1, None)]
    got = {x.k: x.median for x in medians(spark.createDataFrame(rows, "k string, day int, v double"), ["k", "day"], "v", 1 / 64).collect()}
    assert got == {k: np.median(own) for k, own in groups.items()}
