"""Rules of the forecast service, each on a few hand-made rows.

All payloads here, including the broken ones (junk cells, HTML, arrays in
place of objects), are made up for the tests.
"""

from __future__ import annotations

import math
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from swellgrade.operators import ingest as ing
from swellgrade.operators import registry as reg
from swellgrade.operators import resample, scoring, windows
from swellgrade.sources.tables import SCHEMAS
from tests.helpers import close, utc

T0 = utc(2026, 3, 2, 0, 0)


def responses(spark, bodies, model_id=3):
    rows = [(i + 1, "1", model_id, i, T0, T0, 200, b) for i, b in enumerate(bodies)]
    return spark.createDataFrame(rows, SCHEMAS["responses"])


def test_spot_id(spark):
    df = spark.createDataFrame([("https://h/65000//", None, None), ("https://h/5?x=1", None, None), ("plain", None, None)], SCHEMAS["spots"])
    assert [r.spot_id for r in reg.with_spot_id(df).collect()] == ["65000", "5?x=1", "plain"]


def test_manifest_order_and_empty(spark):
    spots = spark.createDataFrame([("https://h/1", None, None), ("https://h/1/", None, None)], SCHEMAS["spots"])
    got = sorted((r.model_id, r.request_pos) for r in reg.request_manifest(spots, [84, 3, 84]).collect())
    assert got == [(3, 1), (84, 0)]
    assert reg.request_manifest(spots, []).count() == 0


def test_alias_presence_and_priority(spark):
    df = responses(spark, [
        '{"fcst":{"hours":[0],"APCP":[],"RAIN":[1]}}',
        '{"fcst":{"hours":[0],"APCP1":[1],"PCPT":[2]}}',
    ])
    got = {r.response_id: (r.precipitation_mm, r.precip_key) for r in ing.resolve_series(df).collect()}
    assert got == {1: ([], "APCP"), 2: (["2"], "PCPT")}


def test_null_hours_removed_before_positions(spark):
    df = responses(spark, ['{"fcst":{"initstamp":0,"hours":[0,null,2],"TMP":[10,11,12]}}'])
    rows = sorted((r.hour_offset, r.raw_temperature_c) for r in ing.explode_series(ing.accepted_payloads(df)).collect())
    assert rows == [(0, "10"), (2, "11")]


def test_cells_markers_and_bad_rows(spark):
    df = responses(spark, [
        '{"fcst":{"initstamp":0,"hours":[0,1,2,3,4],"TMP":[0,"-","","null","2.5"]}}',
        '{"fcst":{"initstamp":0,"hours":[0,1],"TMP":[1,"x"],"TCDC":[5,6]}}',
        '{"fcst":{"initstamp":0,"hours":[0,1,2,3],"TMP":["NaN","1d","1_0",true]}}',
    ])
    models = spark.createDataFrame([(3, "GLOBE")], SCHEMAS["models"])
    fc = ing.parse_forecasts(df, models).orderBy("response_id", "pos").collect()
    first = [r.temperature_c for r in fc if r.response_id == 1]
    assert first == [0.0, None, None, None, 2.5]
    assert [(r.pos, r.temperature_c, r.cloud_cover_pct) for r in fc if r.response_id == 2] == [(0, 1.0, 5.0)]
    assert [(r.pos, r.temperature_c) for r in fc if r.response_id == 3] == [(0, None)]
    rej = sorted((r.response_id, r.pos, r.reason, tuple(r.bad_values)) for r in ing.rejected_rows(df).collect())
    assert rej == [
        (2, 1, "bad_cell", ("temperature_c=x",)),
        (3, 1, "bad_cell", ("temperature_c=1d",)),
        (3, 2, "bad_cell", ("temperature_c=1_0",)),
        (3, 3, "bad_cell", ("temperature_c=true",)),
    ]


def test_payload_rejections_and_valid_time(spark):
    df = responses(spark, [
        '{"fcst":[1]}',
        '{"fcst":{"initstamp":"abc","hours":[0]}}',
        '{"fcst":{"initstamp":0,"hours":[0,"x"]}}',
        '{"fcst":{"hours":[1]}}',
        '{"fcst":{"initstamp":"1772409600.0","hours":[1.7]}}',
    ])
    rej = sorted((r.response_id, r.reason) for r in ing.rejected_rows(df).collect())
    assert rej == [(1, "fcst_not_object"), (2, "bad_initstamp"), (3, "bad_hours")]
    vt = {r.response_id: r.ts for r in ing.with_valid_time(ing.explode_series(ing.accepted_payloads(df))).collect()}
    assert set(vt) == {4, 5}
    assert vt[4].astimezone(T0.tzinfo) == utc(1970, 1, 1, 1)
    assert vt[5].astimezone(T0.tzinfo) == utc(2026, 3, 2, 1)


def test_model_names(spark):
    df = responses(spark, ['{"model_name":5,"name":"  ","fcst":{}}', '{"model_name_short":"\\u00a0 EU \\u2003","fcst":{}}'], model_id=999)
    models = spark.createDataFrame([(3, "GLOBE")], SCHEMAS["models"])
    got = sorted((r.response_id, r.model) for r in ing.resolve_model_names(df, models).collect())
    assert got == [(1, "Model 999"), (2, "EU")]


@pytest.mark.parametrize("day,hours", [((2025, 3, 27), 167), ((2025, 6, 1), 168), ((2025, 10, 23), 169)])
def test_week_length_across_clock_changes(spark, day, hours):
    df = spark.createDataFrame([(utc(*day, 12, 0), None, "Europe/Lisbon")], "requested_at timestamp, week_from timestamp_ntz, zone string")
    w = windows.with_week_window(df)
    got = w.select(windows.elapsed_hours(F.col("window_start"), F.col("window_end")).alias("h")).first().h
    assert got == hours


def test_half_hour_zone_starts_at_half_past(spark):
    df = spark.createDataFrame([(utc(2026, 4, 1, 12), datetime(2026, 4, 2, 6, 45), "America/St_Johns")], "requested_at timestamp, week_from timestamp_ntz, zone string")
    ws = windows.with_week_window(df).select(F.unix_seconds("window_start").alias("s")).first().s
    assert ws % 3600 == 1800


def _interp(spark, samples, ws, we):
    rows = [("1", T0, "m", "v", t, v) for t, v in samples]
    s = spark.createDataFrame(rows, "spot_id string, fetched_at timestamp, model string, variable string, t long, value double")
    grids = spark.createDataFrame([("1", T0, ws, we)], "spot_id string, fetched_at timestamp, ws long, we long")
    out = resample.interpolate(resample.segments(s), grids).orderBy("k").collect()
    return [(r.k, r.value) for r in out]


def test_interpolation_anchors_outside_window_no_extrapolation(spark):
    h = 3600
    assert _interp(spark, [(-2 * h, 0.0), (2 * h, 8.0)], 0, 6 * h) == [(0, 4.0), (1, 6.0), (2, 8.0)]


def test_precipitation_is_a_level(spark):
    h = 3600
    assert _interp(spark, [(0, 0.0), (3 * h, 3.0)], 0, 5 * h) == [(0, 0.0), (1, 1.0), (2, 2.0), (3, 3.0)]


def test_lone_sample_only_on_grid(spark):
    h = 3600
    assert _interp(spark, [(h + 60, 1.0)], 0, 5 * h) == []
    assert _interp(spark, [(2 * h, 1.0)], 0, 5 * h) == [(2, 1.0)]


def test_mean_skips_missing(spark):
    vals = spark.createDataFrame(
        [("1", T0, 0, 3600, m, "temperature_c", 0, 0, v) for m, v in (("a", 10.0), ("b", 20.0))],
        "spot_id string, fetched_at timestamp, ws long, we long, model string, variable string, k long, t long, value double",
    )
    ticks = spark.createDataFrame([("1", T0, 0, 3600, 0, 0)], "spot_id string, fetched_at timestamp, ws long, we long, k long, t long")
    row = resample.ensemble(vals, ticks).first()
    assert row.temperature_c == 15.0 and row.wave_height_m is None and row.n_models == 2


@pytest.mark.parametrize(
    "value,lo,hi,expected",
    [(8.0, 12.0, 35.0, 4 / 23), (5.0, 5.0, 5.0, 0.0), (6.0, 5.0, 5.0, math.inf), (5.0, 6.0, 4.0, math.inf), (None, 0.0, 1.0, math.inf)],
)
def test_deviation(spark, value, lo, hi, expected):
    df = spark.createDataFrame([(value, lo, hi)], "value double, lo double, hi double")
    got = df.select(scoring.deviation(F.col("value"), F.col("lo"), F.col("hi")).alias("d")).first().d
    assert close(got, expected) if math.isfinite(expected) else got == expected


@pytest.mark.parametrize(
    "wind,gust,expected",
    [(20.0, None, "green"), (24.0, None, "yellow"), (24.1, None, "red"), (21.0, 26.0, "red"), (None, None, "red")],
)
def test_grades(spark, wind, gust, expected):
    from swellgrade.config import APP_PRESET, VARIABLES

    cols = {v: None for v in VARIABLES}
    cols["wind_speed_kmh"], cols["wind_gust_kmh"] = wind, gust
    row = [cols[v] for v in VARIABLES] + [x for v in VARIABLES for x in APP_PRESET[v]]
    schema = ", ".join([f"{v} double" for v in VARIABLES] + [f"{b}_{v} double" for v in VARIABLES for b in ("lo", "hi")])
    df = spark.createDataFrame([tuple(row)], schema)
    assert df.withColumns(scoring.grade_columns(0.2)).first().status == expected


def test_tolerance_edge_is_binary_float(spark):
    from swellgrade.config import VARIABLES

    def grade(var, value, lo, hi):
        cols = {v: None for v in VARIABLES}
        cols[var] = value
        ranges = [x for v in VARIABLES for x in ((lo, hi) if v == var else (0.0, 1.0))]
        schema = ", ".join([f"{v} double" for v in VARIABLES] + [f"{b}_{v} double" for v in VARIABLES for b in ("lo", "hi")])
        df = spark.createDataFrame([tuple([cols[v] for v in VARIABLES] + ranges)], schema)
        return df.withColumns(scoring.grade_columns(0.2)).first().status

    assert grade("wave_period_s", 14.4, 0.0, 12.0) == "red"
    assert grade("precipitation_mm", 2.4, 0.0, 2.0) == "yellow"


def test_measures_of_one_row_are_interpolated_over_their_own_gaps(spark):
    h = 3600
    rows = [("1", T0, "m", 0, 0.0, 1.0), ("1", T0, "m", h, None, 5.0), ("1", T0, "m", 2 * h, 4.0, None)]
    s = spark.createDataFrame(rows, "spot_id string, fetched_at timestamp, model string, t long, wave_height_m double, temperature_c double")
    grids = spark.createDataFrame([("1", T0, 0, 4 * h)], "spot_id string, fetched_at timestamp, ws long, we long")
    out = resample.interpolate(resample.segments(s), grids).orderBy("k").collect()
    assert [(r.k, r.wave_height_m, r.temperature_c) for r in out] == [(0, 0.0, 1.0), (1, 2.0, 5.0), (2, 4.0, None)]
