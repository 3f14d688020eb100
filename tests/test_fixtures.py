"""Small fixed cases with values worked out independently (NumPy and the formulas)."""

import math

import pytest
from pyspark.sql import functions as F

from hurstlab.functions.keys import decode_keys
from hurstlab.operators import fit, fluctuation, segments
from hurstlab.operators.analysis import analyze, analyze_profile
from hurstlab.params import AnalysisParams

SIXTEEN = [3, 1, 4, 1, 5, 9, 2, 6, 5, 3, 5, 8, 9, 7, 9, 3]
F1_PARAMS = AnalysisParams(scale_min=4, scale_max=8, scale_count=3, q_min=-2, q_max=2, q_count=3)


def series_df(spark, values, key=1):
    return spark.createDataFrame(
        [(key, i, float(v) if v is not None else None) for i, v in enumerate(values)],
        "series_id long, seq long, value double",
    )


def approx(x, tol=1e-6):
    return pytest.approx(x, abs=tol)


def test_sixteen_samples_every_stage(spark):
    a = analyze(series_df(spark, SIXTEEN), "series_id", params=F1_PARAMS)
    prof = [r.profile for r in a.out("profile").orderBy("idx").collect()]
    assert prof == approx([-2, -6, -7, -11, -11, -7, -10, -9, -9, -11, -11, -8, -4, -2, 2, 0])
    rms = {
        (r.scale, r.segment): r.rms for r in a.out("rms").collect()
    }
    assert [rms[(4, j)] for j in range(4)] == approx([0.732087, 1.460958, 1.278530, 1.370644])
    assert [rms[(6, j)] for j in range(2)] == approx([2.241066, 1.105542])
    assert [rms[(8, j)] for j in range(2)] == approx([2.154525, 1.938789])
    fq = {(r.scale, r.q): r.fq for r in a.out("fq").collect()}
    f2 = {r.scale: r.f2 for r in a.out("f2").collect()}
    assert [fq[(s, -2.0)] for s in (4, 6, 8)] == approx([1.072358, 1.402144, 2.038143])
    assert [fq[(s, 0.0)] for s in (4, 6, 8)] == approx([1.170062, 1.574037, 2.043812])
    assert [f2[s] for s in (4, 6, 8)] == approx([1.243348, 1.767003, 2.049497])
    res = a.out("results").first()
    assert (res.hurst, res.mse, res.r2, res.width) == (approx(0.730610), approx(0.004804), approx(0.982485), approx(0.178455))
    spec = sorted((r.q, r.alpha, r.f_alpha) for r in a.out("spectrum").collect())
    assert [s[1] for s in spec] == approx([0.909066, 0.730610])
    assert [s[2] for s in spec] == approx([1.0, 1.0])


def test_sixteen_samples_least_squares(spark):
    a = analyze(series_df(spark, SIXTEEN), "series_id", params=F1_PARAMS.with_(reg_param=0.0))
    res = a.out("results").first()
    assert (res.hurst, res.mse, res.r2, res.width) == (approx(0.751995), approx(0.006273), approx(0.978498), approx(0.228230))
    spec = sorted((r.q, r.alpha) for r in a.out("spectrum").collect())
    assert [s[1] for s in spec] == approx([0.980225, 0.751995])


@pytest.mark.parametrize(
    "name, fn, slope, level, rms, rms_ls",
    [
        ("constant", lambda i: 3.0, 0.0, 3.0, 0.0, 0.0),
        ("line", lambda i: float(i), 0.935757, 0.481822, 0.296145, 0.0),
        ("small line", lambda i: 0.01 * i, 0.0, 0.075, 0.046098, 0.0),
        ("square", lambda i: float(i * i), 14.935435, -34.515764, 18.896788, 18.894444),
        ("parity", lambda i: float(i % 2), 0.0, 0.5, 0.5, 0.497050),
    ],
)
def test_single_segment_trend(spark, name, fn, slope, level, rms, rms_ls):
    prof = spark.createDataFrame([(1, i, fn(i)) for i in range(16)], "k long, idx long, profile double")
    p = AnalysisParams(scale_min=16, scale_max=32, scale_count=2)
    mom = segments.segment_moments(segments.assign_segments(prof, ["k"], p), ["k"])
    t = segments.segment_trend(mom, ["k"], p).first()
    assert (t.slope, t.level) == (approx(slope), approx(level))
    assert segments.segment_rms(mom, ["k"], p).first().rms == approx(rms)
    assert segments.segment_rms(mom, ["k"], p.with_(reg_param=0.0)).first().rms == approx(rms_ls)


@pytest.mark.parametrize(
    "rms, expected",
    [([0.0, 3.0], [4.242641, 1.732051, 2.121320]), ([0.0, 0.0], [math.inf, 1.0, 0.0])],
)
def test_zero_rms_segments(spark, rms, expected):
    df = spark.createDataFrame(
        [(1, 0, 4, j, r) for j, r in enumerate(rms)], "k long, scale_idx int, scale int, segment long, rms double"
    )
    p = AnalysisParams(q_min=-2, q_max=2, q_count=3)
    got = [r.fq for r in fluctuation.fluctuations(df, ["k"], p).orderBy("q_idx").collect()]
    assert got == approx(expected)


def test_fluctuations_meet_by_series_before_they_are_dealt_out_by_q(spark):
    df = spark.createDataFrame([(1, 0, 4, 0, 1.0)], "k long, scale_idx int, scale int, segment long, rms double")
    by_q = fluctuation.fluctuations(df, ["k"], AnalysisParams(q_count=3)).groupBy("k", "q_idx").count()
    plan = by_q._jdf.queryExecution().executedPlan().toString()
    assert "Generate" in plan and "Exchange" not in plan.split("Generate")[0]


@pytest.mark.parametrize(
    "points, intercept, slope, icpt, r2, mse",
    [
        ([(2, 2), (4, 8), (8, 4), (16, 32)], True, 1.1, 0.0, 0.691429, 1.35),
        ([(2, 2), (4, 8), (8, 4), (16, 32)], False, 1.1, 0.0, 0.930769, 0.9),
        ([(2, 2), (4, 8)], True, 2.0, -1.0, 1.0, None),
        ([(2, 2), (4, 8)], False, 1.4, 0.0, 0.98, None),
        ([(2, 4), (4, 4), (8, 4)], True, 0.0, 2.0, None, 0.0),
        ([(2, 2)], True, None, None, None, None),
        ([(2, 0), (4, 8), (8, 16)], True, None, None, None, None),
    ],
)
def test_power_law_fit(spark, points, intercept, slope, icpt, r2, mse):
    df = spark.createDataFrame([(1, float(x), float(y)) for x, y in points], "k long, x double, y double")
    r = fit.power_law_fit(df, ["k"], intercept=intercept).first()
    for got, want in ((r.slope, slope), (r.intercept, icpt), (r.r2, r2), (r.mse, mse)):
        assert (got is None) if want is None else got == approx(want)


def test_too_short_series_keeps_its_row(spark):
    r = analyze(series_df(spark, list(range(10))), "series_id").out("results").first()
    assert r.n == 10 and r.n_scales == 0 and r.hurst is None and r.width is None


def test_constant_series_gives_null_estimates(spark):
    r = analyze(series_df(spark, [3.0] * 2048), "series_id").out("results").first()
    assert r.n_scales == 19 and r.hurst is None and r.width is None


def test_bad_value_blanks_only_its_series(spark):
    import random

    rnd = random.Random(7)
    good = [rnd.gauss(0, 1) for _ in range(1100)]
    # Made-up readings: the second series carries a NaN and a NULL.
    bad = good[:500] + [float("nan")] + good[501:700] + [None] + good[701:]
    df = series_df(spark, good, 1).unionByName(series_df(spark, bad, 2))
    rows = {r.series_id: r for r in analyze(df, "series_id").out("results").collect()}
    assert rows[1].hurst is not None and rows[1].width is not None
    assert rows[2].hurst is None and rows[2].width is None and rows[2].n == 1100


def test_empty_table_gives_no_rows(spark):
    df = spark.createDataFrame([], "series_id long, seq long, value double")
    assert analyze(df, "series_id").out("results").count() == 0


def test_keyed_run_equals_separate_runs_and_log_base(spark):
    import random

    rnd = random.Random(3)
    a = [rnd.gauss(0, 1) for _ in range(1500)]
    b = [rnd.uniform(0, 5) for _ in range(1100)]
    both = series_df(spark, a, 1).unionByName(series_df(spark, b, 2))
    keyed = {r.series_id: r for r in analyze(both, "series_id").out("results").collect()}
    alone = analyze(series_df(spark, a, 1), "series_id").out("results").first()
    assert keyed[1].hurst == approx(alone.hurst, 1e-9) and keyed[1].width == approx(alone.width, 1e-9)
    b10 = analyze(both, "series_id", params=AnalysisParams(log_base=10)).out("results").collect()
    for r in b10:
        assert r.hurst == approx(keyed[r.series_id].hurst, 1e-9)
        assert r.r2 == approx(keyed[r.series_id].r2, 1e-9)
        assert r.width == approx(keyed[r.series_id].width, 1e-9)


def _cascade(spark):
    vals = [0.75 ** bin(i).count("1") * 0.25 ** (14 - bin(i).count("1")) for i in range(2**14)]
    return series_df(spark, vals)


@pytest.mark.parametrize(
    "reg, h_m5, h_2, h_5, width",
    [(0.0, 1.757215, 0.750230, 0.539450, 1.582925), (0.3, 0.968054, 0.736861, 0.500228, 0.672725)],
)
def test_binomial_cascade(spark, reg, h_m5, h_2, h_5, width):
    a = analyze(_cascade(spark), "series_id", params=AnalysisParams(reg_param=reg))
    h = {r.q_idx: r.h for r in a.out("generalized_hurst").collect()}
    assert (h[0], h[70], h[100]) == (approx(h_m5), approx(h_2), approx(h_5))
    assert a.out("width").first().width == approx(width)


def test_profile_input_is_not_recentred(spark):
    prof = spark.createDataFrame([(1, i, float(i % 7)) for i in range(2048)], "profile_id long, idx long, profile double")
    a = analyze_profile(prof, "profile_id")
    shifted = analyze_profile(prof.withColumn("profile", F.col("profile") + 1000.0), "profile_id")
    assert a.out("f2").count() == 19
    r1, r2 = a.out("results").first(), shifted.out("results").first()
    assert r1.hurst == approx(r2.hurst, 1e-6)
    assert decode_keys(a.profile, []).count() == 2048
