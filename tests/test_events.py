"""Event-value series against independently computed values."""

import pytest
from pyspark.sql import functions as F

from hurstlab.plans import event_jobs
from hurstlab.params import AnalysisParams, SHORT_SCALES


def approx(x):
    return pytest.approx(x, abs=1e-6)


def test_events_default(spark, sf01):
    r = event_jobs.events_analysis(spark, sf01).first()
    assert (r.n, r.n_scales, r.hurst, r.mse, r.r2, r.width) == (10000, 19, approx(0.506597), approx(0.003365), approx(0.996502), approx(0.117254))
    spec = {x.q_idx: x for x in event_jobs.events_spectrum(spark, sf01).collect()}
    assert spec[0].h == approx(0.548670) and spec[100].h == approx(0.497315)
    assert spec[0].alpha == approx(0.591737) and spec[0].f_alpha == approx(0.784669)
    assert spec[100].alpha is None and spec[50].tau == approx(-1.0)


def test_events_penalty_depends_on_units(spark, sf01):
    ev = spark.read.parquet(f"{sf01}/events.parquet").withColumn("value", F.col("value") * 0.001)
    small = event_jobs.events_analysis_plan(ev).out("results").first()
    assert small.hurst == approx(0.426498) and small.width == approx(0.212533)
    ls = event_jobs.events_analysis_plan(ev, params=AnalysisParams(reg_param=0.0)).out("results").first()
    assert ls.hurst == approx(0.506600) and ls.width == approx(0.117291)


def test_events_per_type(spark, sf01):
    rows = {r.event_type: r for r in event_jobs.events_type_hurst(spark, sf01).collect()}
    assert rows["click"].n == 2006 and rows["click"].hurst == approx(0.505631)
    assert rows["view"].width == approx(0.428583) and rows["signup"].r2 == approx(0.999113)


def test_flagship_short_scales(spark, sf001):
    r = event_jobs.events_short_scale_analysis(spark, sf001).first()
    assert (r.hurst, r.mse, r.r2) == (approx(0.502773), approx(0.003876), approx(0.989119))
    full = event_jobs.events_analysis(spark, sf001).first()
    assert full.n == 1000 and full.n_scales == 18 and full.hurst is None


def test_random_walk_check(spark, sf01):
    ev = spark.read.parquet(f"{sf01}/events.parquet")
    a = event_jobs.events_analysis_plan(ev)
    from hurstlab.functions.keys import decode_keys
    from hurstlab.operators.analysis import analyze

    prof = decode_keys(a.profile.select(*a.ikeys, "idx", "profile"), a.keys)
    walk = analyze(prof, [], "idx", "profile").out("results").first()
    assert walk.hurst == approx(1.526397)
