"""Sliding windows and crossovers against a NumPy brute force over the same readings."""

import datetime as dt
import math

import numpy as np
import pandas as pd
import pytest

from hurstlab.params import DEFAULT_PARAMS
from hurstlab.operators.analysis import analyze_series
from hurstlab.plans.series_jobs import (ROLLING_STEP, ROLLING_WINDOW, crossover_scale, fluctuation_f2, rolling_hurst,
                                        rolling_spectrum)


def residual_rms(x: np.ndarray, params=DEFAULT_PARAMS) -> list[np.ndarray]:
    """Per scale, each segment's RMS about its trend line, straight from the definitions."""
    y = np.cumsum(x - x.mean())
    l1, l2 = params.l1, params.l2
    found = []
    for s in params.scales:
        pos = np.arange(s)
        sx = math.sqrt((s * s - 1) / 12)
        rms = []
        for j in range(len(y) // s):
            seg = y[j * s:(j + 1) * s]
            v = seg.var()
            c = ((seg - seg.mean()) * (pos - pos.mean())).mean() / sx
            sy = math.sqrt(v)
            g = 0.0 if sy == 0 else math.copysign(max(abs(c) - l1, 0.0), c) * sy / (sy + l2)
            rms.append(math.sqrt(max(v - c * c, 0.0) + (c - g) ** 2))
        found.append(np.array(rms))
    return found


def dfa_hurst(x: np.ndarray, params=DEFAULT_PARAMS):
    """Hurst exponent, mse and r2 of one series."""
    u = np.log2(np.array(params.scales, dtype=float))
    w = np.log2([np.sqrt(np.mean(np.square(rms))) for rms in residual_rms(x, params)])
    slope, icpt = np.polyfit(u, w, 1)
    sse = float(np.sum((w - (slope * u + icpt)) ** 2))
    return slope, sse / (len(u) - 2), 1 - sse / float(np.sum((w - w.mean()) ** 2))


@pytest.fixture(scope="module")
def table(tmp_path_factory):
    # Made-up readings for this test: two walks with redelivered copies and seq gaps,
    # one series with a NaN reading and one too short for a window.
    rng = np.random.default_rng(7)
    t0 = dt.datetime(2026, 3, 2)
    rows, sid = [], 0
    lengths = {1: 6200, 2: ROLLING_WINDOW + 5, 3: 5000, 4: 300}
    for series, n in lengths.items():
        vals = np.cumsum(rng.standard_normal(n)) if series == 1 else rng.standard_normal(n)
        if series == 3:
            vals[100] = np.nan
        seqs = np.cumsum(rng.integers(1, 4, n)) + 50
        for i in range(n):
            sid += 1
            r = (sid, series, int(seqs[i]), t0 + dt.timedelta(seconds=int(seqs[i])), float(vals[i]), t0)
            rows.append(r)
            if i % 97 == 0:
                rows.append(r)
    rows = [rows[i] for i in rng.permutation(len(rows))]
    df = pd.DataFrame(rows, columns=["sample_id", "series_id", "seq", "ts", "value", "ingested_at"])
    d = tmp_path_factory.mktemp("rolling")
    df.to_parquet(d / "samples.parquet", index=False, coerce_timestamps="us")
    return str(d), lengths, df


def test_rolling_windows_match_brute_force(spark, table):
    d, lengths, df = table
    got = rolling_hurst(spark, d, digits=None).toPandas().set_index(["series_id", "window_start"]).sort_index()
    expected = {}
    for series in (1, 2):
        s = df[df.series_id == series].drop_duplicates("sample_id").sort_values("seq")
        x = s.value.to_numpy()
        for start in range(0, len(x) - ROLLING_WINDOW + 1, ROLLING_STEP):
            win = s.iloc[start:start + ROLLING_WINDOW]
            expected[(series, start)] = (int(win.seq.iloc[0]), int(win.seq.iloc[-1]), *dfa_hurst(win.value.to_numpy()))
    assert sorted(got.index) == sorted(expected)
    for key, (first, last, h, mse, r2) in expected.items():
        row = got.loc[key]
        assert (row.first_seq, row.last_seq) == (first, last)
        assert row.hurst == pytest.approx(h, abs=1e-9)
        assert row.mse == pytest.approx(mse, abs=1e-9)
        assert row.r2 == pytest.approx(r2, abs=1e-9)


def test_window_widths_equal_separate_analyses(spark, table):
    d, _, df = table
    got = {(r.series_id, r.window_start): r for r in rolling_spectrum(spark, d).collect()}
    assert sorted(got) == [(1, 0), (1, 1024), (1, 2048), (2, 0)]
    s = df[df.series_id == 1].drop_duplicates("sample_id").sort_values("seq").iloc[1024:1024 + ROLLING_WINDOW]
    alone = analyze_series(spark.createDataFrame(s[["series_id", "seq", "value"]])).first()
    row = got[(1, 1024)]
    assert row.width == pytest.approx(alone.width, abs=1e-9)
    assert (row.first_ts, row.last_ts) == (s.ts.iloc[0].to_pydatetime(), s.ts.iloc[-1].to_pydatetime())


def test_crossover_matches_brute_force(spark, table):
    d, _, _ = table
    got = {r.series_id: r for r in crossover_scale(spark, d).collect()}
    assert sorted(got) == [1, 2, 3, 4]
    assert got[3].crossover_scale is None and got[4].slope_change is None
    f2 = fluctuation_f2(spark, d).toPandas()
    for series in (1, 2):
        pts = f2[f2.series_id == series].sort_values("scale_idx")
        u, w = np.log2(pts.scale.to_numpy(dtype=float)), np.log2(pts.f2.to_numpy())
        fits = [(np.polyfit(u[:k + 1], w[:k + 1], 1)[0], np.polyfit(u[k:], w[k:], 1)[0]) for k in range(3, 16)]
        best = max(range(13), key=lambda i: abs(fits[i][1] - fits[i][0]))
        assert got[series].crossover_scale == pts.scale.iloc[best + 3]
        assert (got[series].hurst_short, got[series].hurst_long) == pytest.approx(fits[best], abs=1e-9)
