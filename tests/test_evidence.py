"""Wavelet leaders, low-frequency power, regimes, confidence and even times against plain NumPy; the sensors are made up."""

import datetime as dt
import hashlib

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from test_rolling import dfa_hurst

from hurstlab.operators.analysis import analyze
from hurstlab.operators.regimes import steady_regimes
from hurstlab.plans import evidence_jobs as jobs
from hurstlab.plans.series_jobs import analyze_series, hurst_exponent

START = dt.datetime(2026, 3, 2, tzinfo=dt.timezone.utc)
LONG = 7300  # of series 1; a whole number of neither blocks nor stretches


@pytest.fixture(scope="module")
def fleet(tmp_path_factory):
    """1: noise, then a walk; 2: two stretches; 3: too short; 4: constant; 5: with a NaN; 6: evenly spaced; 7: all at one time."""
    r = np.random.default_rng(8)
    noise = r.standard_normal(LONG)
    values = {1: np.append(noise[:4096], np.cumsum(noise[4096:])), 2: np.cumsum(r.standard_normal(2100)), 3: r.standard_normal(700),
              4: np.full(3000, 0.1), 5: np.append(r.standard_normal(2999), np.nan), 6: r.standard_normal(1500), 7: r.standard_normal(1100)}
    rows, sample = [], 0
    for series, own in values.items():
        gaps = {6: np.full(len(own), 1000), 7: np.zeros(len(own))}.get(series, r.integers(0, 5, len(own)) * 700 + (np.arange(len(own)) == 50) * 10**7)
        times = np.cumsum(gaps)
        for i, v in enumerate(own):
            sample += 1
            rows += [(sample, series, 10 * i, START + dt.timedelta(milliseconds=int(times[i])), float(v), START)] * (1 + (i % 91 == 0))
    table = pd.DataFrame(rows, columns=["sample_id", "series_id", "seq", "ts", "value", "ingested_at"])
    folder = tmp_path_factory.mktemp("evidence")
    table.sample(frac=1, random_state=2).to_parquet(folder / "samples.parquet", index=False, coerce_timestamps="us")
    return str(folder), values, table.drop_duplicates("sample_id")


def rows_of(df, key="series_id"):
    return {r[key]: r for r in df.collect()}


def cumulants(x):
    y = np.cumsum(x - x.mean())
    peaks, means, spreads = None, [], []
    for level in range(2, 11):
        blocks = len(y) >> level
        quarters = y[: blocks << level].reshape(blocks, 4, -1).mean(2)
        own = np.abs(quarters @ [1, -1, -1, 1])
        peaks = own if peaks is None else np.maximum(own, peaks[: 2 * blocks].reshape(-1, 2).max(1))
        if level >= 4:
            leaders = np.maximum(np.maximum(peaks[:-2], peaks[1:-1]), peaks[2:])
            logs = np.log(leaders[leaders > 1e-10 * np.abs(y).max()])
            means.append(logs.mean())
            spreads.append(logs.var())
    scale = np.arange(4, 11) * np.log(2)
    return np.polyfit(scale, means, 1)[0], np.polyfit(scale, spreads, 1)[0]


def test_wavelet_leaders(spark, fleet):
    folder, values, _ = fleet
    got = rows_of(jobs.wavelet_leader_cumulants(spark, folder))
    assert (got[1].c1, got[1].c2) == pytest.approx(cumulants(values[1]), rel=1e-8) and got[1].n == LONG
    assert sorted(got) == list(values) and all(got[i].c1 is None and got[i].c2 is None for i in (2, 3, 4, 5, 6, 7))


def test_low_frequency_power(spark, fleet):
    folder, values, _ = fleet
    got = rows_of(jobs.spectral_cross_check(spark, folder))
    hurst = rows_of(hurst_exponent(spark, folder))
    for i in (1, 2, 6, 7):
        x = values[i]
        n, k = len(x), np.arange(1, int(np.sqrt(len(x))) + 1)
        power = np.abs(np.fft.fft(x - x.mean())[k]) ** 2
        slope = np.polyfit(np.log(2 * np.sin(np.pi * k / n)), np.log(power), 1)[0]
        assert got[i].hurst_spectral == pytest.approx((1 - slope) / 2, rel=1e-8)
        assert got[i].difference == pytest.approx(got[i].hurst_spectral - hurst[i].hurst)
    assert all(got[i].hurst_spectral is None and got[i].n == len(values[i]) for i in (3, 4, 5))


def best_split(values):
    """All splits, tried one by one."""
    m = len(values)
    penalty = 4 * (np.mean(np.diff(values) ** 2) / 2 if m > 1 else 0) * np.log(m)
    splits = []
    for borders in range(1 << m - 1):
        starts = [0] + [i + 1 for i in range(m - 1) if borders >> i & 1]
        cost = sum(((p - p.mean()) ** 2).sum() for p in np.split(values, starts[1:])) + penalty * len(starts)
        splits.append((cost, len(starts), starts))
    least = min(s[0] for s in splits)
    return min(s[1:] for s in splits if s[0] <= least + 1e-9)[1]


def test_regimes_equal_the_best_of_all_splits():
    r = np.random.default_rng(5)
    for m in [1, 2, 3, 8, 11] * 8:
        values = np.repeat(r.choice([0.3, 0.5, 0.9], 4), 3)[:m] + r.choice([0, 0.05]) * r.standard_normal(m)
        assert steady_regimes(values) == best_split(values)


def test_regime_changes(spark, fleet):
    folder, values, _ = fleet
    got = jobs.regime_changes(spark, folder).orderBy("series_id", "regime").collect()
    one = [r for r in got if r.series_id == 1]
    assert [(r.regime, r.first_seq, r.last_seq, r.n_stretches) for r in one] == [(0, 0, 40950, 4), (1, 40960, 71670, 3)]
    assert one[0].mean_hurst < 0.8 < 1.2 < one[1].mean_hurst
    assert {r.series_id for r in got} == {1, 2, 6, 7}


def test_confidence(spark, fleet):
    folder, values, _ = fleet
    a = jobs.samples_analysis(jobs.readings(spark, folder))
    rms = a.rms.where("series_id = 1").toPandas()
    stretches = LONG // 1024
    own = np.minimum((rms.segment * rms.scale + rms.scale - 1) // 1024, stretches - 1)
    squares = (rms.rms**2).groupby([rms.scale_idx, own]).agg(["sum", "count"])
    total, count = (squares[c].unstack(fill_value=0).to_numpy() for c in ("sum", "count"))
    scales = rms.groupby("scale_idx").scale.first().to_numpy()
    found = []
    for k in range(1, 201):
        drawn = [int(hashlib.sha256(f"1:{k}:{i}".encode()).hexdigest()[:15], 16) % stretches for i in range(1, stretches + 1)]
        f2 = np.sqrt(total[:, drawn].sum(1) / count[:, drawn].sum(1))
        found.append(np.polyfit(np.log(scales), np.log(f2), 1)[0])
    got = rows_of(jobs.hurst_confidence(spark, folder))
    found.sort()
    assert (got[1].hurst_se, got[1].hurst_low, got[1].hurst_high) == pytest.approx((np.std(found, ddof=1), found[4], found[195]), rel=1e-8)
    assert got[2].hurst_low <= got[2].hurst_high and sorted(got) == list(values)
    assert got[6].hurst is not None and all(got[i].hurst_se is None for i in (3, 4, 5, 6, 7))


def test_a_task_adds_up_redraws_of_few_series(spark):
    rows = spark.range(40 * 2048).select(F.expr("id % 40").alias("series_id"), F.expr("id div 40").alias("seq"), F.rand(3).alias("value"))
    redraws = jobs.redrawn_stretches(analyze(rows, parts=40))
    tasks = redraws.groupBy(F.spark_partition_id()).agg(F.countDistinct("series_id").alias("series"), F.count("r").alias("draws"))
    assert tasks.agg(F.max("series") <= 10, F.sum("draws")).first() == (True, 40 * 2 * jobs.RESAMPLINGS)


def test_even_times(spark, fleet):
    folder, values, table = fleet
    got, as_read = rows_of(jobs.uniform_time_analysis(spark, folder)), rows_of(analyze_series(spark, folder))
    for i in (1, 2):
        own = table[table.series_id == i]
        times = (own.ts - START).dt.total_seconds()
        points = own.value.groupby(times).mean()
        even = np.interp(np.linspace(times.min(), times.max(), len(own)), points.index, points.to_numpy())
        assert got[i].hurst == pytest.approx(dfa_hurst(even)[0], abs=1e-7)
    assert tuple(got[6]) == pytest.approx(tuple(as_read[6]), rel=1e-9)
    assert all(got[i].n == len(values[i]) and got[i].hurst is None and got[i].width is None for i in (3, 4, 5, 7))


def test_readings_without_a_time_count_but_make_no_point(spark, fleet, tmp_path):
    own = fleet[2].query("series_id == 2")
    timeless = own.head(40).assign(sample_id=-own.sample_id.head(40), ts=pd.Series(pd.NaT, own.index[:40], own.ts.dtype))
    pd.concat([own, timeless]).to_parquet(tmp_path / "samples.parquet", index=False, coerce_timestamps="us")
    times = (own.ts - START).dt.total_seconds()
    points = own.value.groupby(times).mean()
    even = np.interp(np.linspace(times.min(), times.max(), len(own) + 40), points.index, points.to_numpy())
    got = rows_of(jobs.uniform_time_analysis(spark, str(tmp_path)))[2]
    assert got.n == len(own) + 40 and got.hurst == pytest.approx(dfa_hurst(even)[0], abs=1e-7)


def test_even_values_are_not_made_again_to_be_counted(spark, fleet):
    # Without adaptive execution the plan shows before the run which shuffles are shared.
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        plan = jobs.uniform_time_analysis(spark, fleet[0])._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    assert plan.count("FileScan parquet") <= 4


def test_known_exponents_are_recovered(spark, data_root):
    rows = jobs.estimator_calibration(spark, f"{data_root}/sf0.1").collect()
    assert sum(r.n_runs for r in rows) == spark.read.parquet(f"{data_root}/sf0.1/calibration_runs.parquet").count()
    assert all(abs(r.bias_ls) < 0.2 and r.rmse_ls >= abs(r.bias_ls) - 1e-12 for r in rows if r.n >= 2048)
