"""Exact means, stored results, rejection lists, the site report and the command line's usage errors."""

import statistics
from collections import defaultdict
from datetime import datetime, timedelta
from fractions import Fraction

import pytest

from hurstlab.__main__ import main
from hurstlab.operators.segments import SEGMENT_RUN, segment_bounds
from hurstlab.params import AnalysisParams
from hurstlab.plans.delivered_jobs import from_profile
from hurstlab.plans.request_jobs import upsert_latest
from hurstlab.plans.series_jobs import hurst_by_day, series_stats
from hurstlab.sources.tables import read_table


def test_means_are_rounded_once(spark, sf001):
    values = defaultdict(list)
    for r in read_table(spark, sf001, "samples").dropDuplicates(["sample_id"]).collect():
        values[r.series_id].append(r.value)
    stats = [r for r in series_stats(spark, sf001).collect() if r.n_bad == 0]
    assert stats
    for r in stats:
        assert r.mean == float(sum(Fraction(repr(v)) for v in values[r.series_id]) / r.n)


def test_merging_results_in_any_order_or_twice_changes_nothing(spark, tmp_path):
    at = datetime(2026, 3, 2)
    schema = "series_id long, request_id long, requested_at timestamp, n long, n_scales int, hurst double, mse double, r2 double, width double"
    rows = [(i % 2, i, at + timedelta(hours=i // 4), 10, 1, float(i), 0.0, 1.0, 0.0) for i in range(8)]
    parts = [spark.createDataFrame(rows[i::3], schema) for i in range(3)]
    for name, order in (("a", (0, 1, 2)), ("b", (2, 0, 2, 1, 0))):
        for i in order:
            latest = upsert_latest(spark, parts[i], str(tmp_path / name))
        assert sorted((r.series_id, r.request_id) for r in latest.collect()) == [(0, 6), (1, 7)]


def test_segments_of_a_long_series_have_no_gap(spark):
    n = 16 * (2 * SEGMENT_RUN + 3) + 5
    stats = spark.createDataFrame([(1, n), (2, 17), (3, 5)], "series_id long, n long")
    params = AnalysisParams(scale_min=16, scale_max=1024, scale_count=2)
    rows = segment_bounds(stats, ["series_id"], params).where("scale = 16").toPandas()
    assert sorted(rows[rows.series_id == 1].segment) == list(range(n // 16))
    assert rows[rows.series_id == 2].end_idx.tolist() == [15] and not (rows.series_id == 3).any()


@pytest.mark.parametrize("option", [("--scale-min", "1"), ("--intercept", "maybe"), ("--q-count", "many")])
def test_bad_settings_end_with_a_usage_message(option, capsys):
    with pytest.raises(SystemExit) as stop:
        main(["in", "out", *option])
    assert stop.value.code == 2 and "usage:" in capsys.readouterr().err
