"""The batch job that writes results, fluctuation and spectrum tables."""

import math

import pytest

from hurstlab.plans import series_jobs as S


def test_written_tables_agree_with_direct_analysis(spark, sf001, tmp_path):
    written = {r.series_id: r for r in S.analysis_to_tables(spark, sf001, str(tmp_path)).collect()}
    direct = {r.series_id: r for r in S.analyze_series(spark, sf001).collect()}
    assert sorted(written) == sorted(direct)
    for sid, d in direct.items():
        w = written[sid]
        assert (w.n, w.n_scales) == (d.n, d.n_scales)
        for c, tol in (("hurst", 1e-4), ("mse", 1e-4), ("r2", 1e-4), ("width", 1e-2)):
            if d[c] is None:
                assert w[c] is None, (sid, c)
            else:
                assert w[c] == pytest.approx(d[c], abs=tol), (sid, c)
    spectrum = spark.read.parquet(str(tmp_path / "spectrum")).collect()
    fluct = spark.read.parquet(str(tmp_path / "fluctuations"))
    assert fluct.count() == S.fluctuation_table(spark, sf001).count()
    by_series = {}
    for r in spectrum:
        if r.alpha is not None:
            by_series.setdefault(r.series_id, []).append(r.alpha)
    for sid, alphas in by_series.items():
        if written[sid].width is not None:
            assert math.isclose(max(alphas) - min(alphas), written[sid].width, abs_tol=2e-6)
