"""Analysis requests: the keyed run of all requests equals separate runs, one per request."""

import os

import pytest
from pyspark.sql import functions as F

from hurstlab.params import AnalysisParams
from hurstlab.plans import request_jobs as R
from hurstlab.plans.series_jobs import readings, samples_analysis
from hurstlab.sources.tables import read_table


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_requested_analysis_equals_separate_runs(spark, data_root, folder):
    d = os.path.join(data_root, folder)
    got = {r.request_id: r for r in R.requested_analysis(spark, d, digits=None).collect()}
    samples = readings(spark, d)
    valid = R.resolve_requests(read_table(spark, d, "analysis_requests"), samples).where(
        F.col("valid") & F.col("known_series")
    )
    expected = {}
    for req in valid.dropDuplicates(["request_id"]).collect():
        params = AnalysisParams(**{c: req[c] for c in R.PARAM_COLUMNS})
        one = samples.where(F.col("series_id") == req.series_id)
        rows = samples_analysis(one, params).out("results").collect()
        assert len(rows) == 1
        expected[req.request_id] = rows[0]
    assert sorted(got) == sorted(expected)
    for rid, e in expected.items():
        g = got[rid]
        assert g.series_id == e.series_id and g.n == e.n and g.n_scales == e.n_scales
        for c in ("hurst", "mse", "r2", "width"):
            if e[c] is None:
                assert g[c] is None, (rid, c)
            else:
                assert g[c] == pytest.approx(e[c], rel=1e-9, abs=1e-12), (rid, c)
