"""Interpolation against numpy's linear interpolation on generated series."""

from __future__ import annotations

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from swellgrade.operators import resample
from tests.helpers import utc

T0 = utc(2026, 3, 2, 0, 0)
HOUR = 3600


def _expected(samples, ws, we):
    by_t: dict[int, list[float]] = {}
    for t, v in samples:
        by_t.setdefault(t, []).append(v)
    xs = sorted(by_t)
    ys = [sum(by_t[t]) / len(by_t[t]) for t in xs]
    out = {}
    k = 0
    while ws + k * HOUR < we:
        t = ws + k * HOUR
        if xs[0] <= t <= xs[-1]:
            out[k] = float(np.interp(t, xs, ys))
        k += 1
    return out


@settings(max_examples=12, deadline=None)
@given(
    samples=st.lists(
        st.tuples(st.integers(min_value=-48, max_value=72).map(lambda m: m * 1800), st.floats(-50, 50, allow_nan=False)),
        min_size=1,
        max_size=12,
    ),
    start_half_hours=st.integers(min_value=-4, max_value=8),
    hours=st.integers(min_value=1, max_value=30),
)
def test_matches_numpy_interp(spark, samples, start_half_hours, hours):
    ws = start_half_hours * 1800
    we = ws + hours * HOUR
    rows = [("1", T0, "m", "v", t, v) for t, v in samples]
    s = spark.createDataFrame(rows, "spot_id string, fetched_at timestamp, model string, variable string, t long, value double")
    grids = spark.createDataFrame([("1", T0, ws, we)], "spot_id string, fetched_at timestamp, ws long, we long")
    deduped = s.groupBy("spot_id", "fetched_at", "model", "variable", "t").avg("value").withColumnRenamed("avg(value)", "value")
    got = {r.k: r.value for r in resample.interpolate(resample.segments(deduped), grids).collect()}
    expected = _expected(samples, ws, we)
    assert set(got) == set(expected)
    for k, v in expected.items():
        assert abs(got[k] - v) <= 1e-9 * max(1.0, abs(v))
