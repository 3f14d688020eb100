"""Shuffled copies, cross-correlation of a site's sensors and missing estimates, against plain Python."""

import datetime as dt
import hashlib

import numpy as np
import pandas as pd
import pytest

from hurstlab.plans import series_jobs
from hurstlab.plans.delivered_jobs import profile_hurst
from hurstlab.plans.series_jobs import SHUFFLED_COPIES, hurst_exponent, shuffled_series_test
from test_rolling import dfa_hurst

START = dt.datetime(2026, 3, 2, tzinfo=dt.timezone.utc)


@pytest.fixture(scope="module")
def fleet(tmp_path_factory):
    # Made-up sensors: 1 and 2 share a signal, 3 mirrors it, 4 never changes, 5 has a NaN, 6 is at another site.
    rng = np.random.default_rng(3)
    shared, rows, sid = np.cumsum(rng.standard_normal(1200)), [], 0
    for series in range(1, 7):
        values = {3: -shared, 4: np.full(1200, 2.5)}.get(series, shared + rng.standard_normal(1200))
        if series == 5:
            values[7] = np.nan
        for i, v in enumerate(values):
            sid += 1
            if series == 2 and 480 <= i < 500:
                continue  # an incomplete day
            rows += [(sid, series, i, START + dt.timedelta(minutes=10 * i), float(v), START)] * (1 + (i % 83 == 0))
    table = pd.DataFrame(rows, columns=["sample_id", "series_id", "seq", "ts", "value", "ingested_at"])
    folder = tmp_path_factory.mktemp("fleet")
    table.sample(frac=1, random_state=1).to_parquet(folder / "samples.parquet", index=False, coerce_timestamps="us")
    sites = pd.DataFrame({"series_id": range(1, 7), "site": ["North", " north", "NORTH ", "north", "north", "south"]})
    sites.to_parquet(folder / "series_catalog.parquet", index=False)
    return str(folder), table.drop_duplicates("sample_id")


def test_shuffled_copies_match_brute_force(spark, fleet):
    folder, table = fleet
    got = {r.series_id: r for r in shuffled_series_test(spark, folder).collect()}
    assert sorted(got) == [1, 2, 3, 4, 5, 6]
    one = table[table.series_id == 1]
    copies = []
    for k in range(1, SHUFFLED_COPIES + 1):
        order = [hashlib.sha256(f"{i}:{k}".encode()).hexdigest() for i in one.sample_id]
        copies.append(dfa_hurst(one.value.to_numpy()[np.argsort(order)])[0])
    assert got[1].hurst == pytest.approx(dfa_hurst(one.sort_values("seq").value.to_numpy())[0], abs=1e-9)
    assert got[1].hurst_shuffled == pytest.approx(np.mean(copies), abs=1e-9)
    assert 0 <= got[1].n_as_wide <= SHUFFLED_COPIES and got[1].width_shuffled > 0
    for series in (4, 5):
        assert got[series][1:] == (None,) * 5


def test_shuffled_copies_of_long_series_equal_those_of_short_ones(spark, fleet, monkeypatch):
    short = shuffled_series_test(spark, fleet[0]).orderBy("series_id").toPandas()
    monkeypatch.setattr(series_jobs, "SHORT_SERIES", 100)
    long = shuffled_series_test(spark, fleet[0]).orderBy("series_id").toPandas()
    pd.testing.assert_frame_equal(short, long, rtol=1e-9)
