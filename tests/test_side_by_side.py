"""Jobs that compare estimates, and staged or delivered files, against NumPy and plain Python.  All rows are made up for the tests."""

import math
from datetime import datetime, timedelta
from pathlib import Path
from urllib.parse import unquote

import numpy as np
import pytest
from test_rolling import residual_rms

from hurstlab.params import DEFAULT_PARAMS, q_grid
from hurstlab.plans.delivered_jobs import fluctuation_spectrum
from hurstlab.plans.series_jobs import integrated_series_hurst, late_data_impact, penalty_sensitivity

LEAST_SQUARES = DEFAULT_PARAMS.with_(reg_param=0.0)
START = datetime(2026, 3, 1)


def spectrum_of(log_scales, log_fq, qs):
    """(q, alpha, f_alpha) of every q but the last; ``log_fq`` holds one column per q."""
    tau = np.array(qs) * np.polyfit(log_scales, log_fq, 1)[0] - 1
    alpha = np.diff(tau) / np.diff(qs)
    return list(zip(qs[:-1], alpha, np.array(qs[:-1]) * alpha - tau[:-1]))


def width_of(x, params=DEFAULT_PARAMS):
    fq = [[np.exp(np.mean(np.log(r))) if q == 0 else np.mean(r**q) ** (1 / q) for q in params.qs] for r in residual_rms(x, params)]
    alpha = [a for _, a, _ in spectrum_of(np.log2(params.scales), np.log2(fq), params.qs)]
    return max(alpha) - min(alpha)


def by_series(df):
    return {r.series_id: r for r in df.collect()}


def staged_lines(folder: Path) -> dict[str, list[list[str]]]:
    """Lines of every file staged under ``folder``, split at the comma, in the order of its parts."""
    found = {}
    for file_dir in folder.glob("file_name=*"):
        parts = sorted(file_dir.glob("part-*"))
        found[unquote(file_dir.name.removeprefix("file_name="))] = [x.split(",") for p in parts for x in p.read_text().splitlines()]
    return found


def test_spectrum_of_delivered_fluctuations(spark, tmp_path):
    scales, qs = [16, 32, 64, 128], q_grid(-2.0, 2.0, 5)[1]
    fq = np.exp(np.random.default_rng(2).standard_normal((4, 5)) * 0.1) * np.array(scales)[:, None] ** np.linspace(0.9, 0.5, 5)
    good = [(1, i, s, 1.0, fq[i].tolist(), -2.0, 2.0) for i, s in enumerate(scales)]
    damaged = {
        2: [[1.0, 2.0, 3.0], [1.0, 2.0]],
        3: [[1.0, 2.0], [1.0, 0.0]],
        4: [[1.0, 2.0], [1.0, math.inf]],
        5: [[1.0, 2.0]],
    }
    rows = good + good[:2] + [(k, i, scales[i], 1.0, f, -2.0, 2.0) for k, lists in damaged.items() for i, f in enumerate(lists)]
    schema = "curve_id long, scale_idx int, scale int, f2 double, fq array<double>, q_min double, q_max double"
    spark.createDataFrame(rows, schema).write.parquet(str(tmp_path / "fluctuation_points.parquet"))
    got = {r.curve_id: r for r in fluctuation_spectrum(spark, str(tmp_path)).collect()}
    assert {k: (r.n_scales, r.q_count, r.damaged) for k, r in got.items()} == {
        1: (4, 5, False), 2: (2, 3, True), 3: (2, 2, True), 4: (2, 2, True), 5: (1, 2, True)}
    want = spectrum_of(np.log2(scales), np.log2(fq), qs)
    assert np.array(got[1].spectrum) == pytest.approx(np.array(want), abs=1e-9)
    assert got[1].width == pytest.approx(max(a for _, a, _ in want) - min(a for _, a, _ in want), abs=1e-9)
    assert all(got[k].width is None and got[k].spectrum is None for k in damaged)
