"""Operators with values worked out by hand, on made-up rows that must appear."""

from __future__ import annotations

import json
from datetime import datetime, timedelta

import pytest
from helpers import MODELS, utc, write_tables

from swellgrade.plans import ingest_reports, outlook

START = utc(2026, 3, 2)
PROFILE = "00000000000000aa"
ALL_FINE = {"HTSGW": [1, 1], "PERPW": [8, 8], "WINDSPD": [5, 5], "GUST": [10, 10], "APCP": [0, 3], "TMP": [20, 20], "TCDC": [10, 10]}


def response(number, at, model, pos, hours=(0, 3), base=None, **series):
    made_up = {"fcst": {"initstamp": int(at.timestamp()) if base is None else base, "hours": list(hours), **series}}
    return (number, "1", model, pos, at, at, 200, json.dumps(made_up))


@pytest.fixture(scope="module")
def base(spark, tmp_path_factory):
    old, new = START, START + timedelta(hours=6)
    return write_tables(
        spark, str(tmp_path_factory.mktemp("values")),
        models=MODELS,
        spots=[("https://spots.test/1", None, "America/New_York")],
        profiles=[(PROFILE, "temperature_c", 15.0, None), (PROFILE, "wave_height_m", 2.0, 11.0), (PROFILE, "tide_m", 0.0, 1.0)],
        watches=[(1, PROFILE, "https://spots.test/1", new, None), (2, PROFILE, "https://spots.test/1", new, datetime(2027, 3, 1, 9, 30))],
        responses=[response(1, old, 3, 0, TMP=[1, 1]), response(2, new, 3, 0, **ALL_FINE), response(3, new, 21, 1, TMP=[22, 24]), response(4, new, 37, 2, base=10**15, TMP=[5, 5])],
    )


def rows(df, *order):
    return [tuple(row) for row in df.orderBy(*order).collect()]


def test_raw_filter_keeps_rows_inside_all_ranges(spark, base):
    keep = lambda *ranges: rows(ingest_reports.filter_conditions(spark, base, *ranges).select("response_id", "pos"), "pos")
    assert keep() == [(2, 0), (2, 1)]
    assert keep({"precipitation_mm": (0, 2)}) == [(2, 0)]  # the other six ranges are the preset's


def test_good_hours_are_in_local_time(spark, base):
    found = rows(ingest_reports.good_hours(spark, base), "pos")
    assert [row[:5] for row in found] == [(2, 0, "1", datetime(2026, 3, 2, 1), "GLOBE-13")]
    assert found[0][5:] == pytest.approx((1.0, 8.0, 9.26, 18.52, 0.0, 20.0, 10.0))
    assert len(rows(ingest_reports.good_hours(spark, base, {"precipitation_mm": (0, 9)}), "pos")) == 2


def test_times_outside_the_calendar_are_dropped(spark, base):
    times = ingest_reports.with_local_time(spark, base).select("response_id", "zone", "local_time")
    assert rows(times.filter("response_id = 1"), "local_time") == [(1, "America/New_York", datetime(2026, 3, 1, 19)), (1, "America/New_York", datetime(2026, 3, 1, 22))]
    assert rows(times.filter("response_id = 4"), "local_time") == [(4, "America/New_York", None)] * 2
    assert {row["response_id"] for row in ingest_reports.drop_invalid_times(spark, base).collect()} == {1, 2, 3}


def test_newest_fetch_whole(spark, base):
    ids = lambda *as_of: {row["response_id"] for row in ingest_reports.latest_snapshot(spark, base, *as_of).collect()}
    assert ids() == {2, 3, 4}
    assert ids("2026-03-02 05:00:00") == {1}


def test_series_in_order_and_summary(spark, base):
    order = rows(ingest_reports.ordered_series(spark, base).filter("response_id > 1").select("seq", "response_id", "pos"), "seq")
    assert [row[1] for row in order] == [4, 4, 3, 3, 2, 2]
    summary = {row["fetched_at"]: row.asDict() for row in ingest_reports.forecast_summary(spark, base).collect()}
    assert sorted((row["payloads"], row["rows"], row["passing"]) for row in summary.values()) == [(1, 2, 0), (3, 6, 2)]


def test_profiles_are_completed_and_checked(spark, base):
    found = {row["variable"]: tuple(row)[2:] for row in ingest_reports.validate_profiles(spark, base).collect()}
    assert len(found) == 7
    assert found["temperature_c"] == (15.0, 35.0, True, False, 1)
    assert found["wave_height_m"] == (2.0, 11.0, False, True, 1)
    assert found["cloud_cover_pct"] == (0.0, 100.0, True, False, 1)


def test_a_week_without_data_is_replaced_by_the_data(spark, base):
    found = {row["watch_id"]: row for row in outlook.clamp_window(spark, base).collect()}
    assert [(found[i]["clamped"], found[i]["grid_hours"]) for i in (1, 2)] == [(False, 167), (True, 4)]  # clocks change on March 8


def test_dense_series_ranges_and_chart(spark, base):
    dense = rows(outlook.align_to_grid(spark, base).filter("watch_id = 2").select("model", "ts", "temperature_c"), "model", "ts")
    assert [(model, value) for model, _, value in dense][-8:] == [("CONT-7", 22.0), ("CONT-7", pytest.approx(22 + 2 / 3)), ("CONT-7", pytest.approx(22 + 4 / 3)), ("CONT-7", 24.0), *[("GLOBE-13", 20.0)] * 4]
    first = outlook.with_ranges(spark, base).filter("watch_id = 2 AND variable IN ('temperature_c', 'wave_height_m')").select("variable", "ts", "value", "lo", "hi", "in_range")
    by_variable = {row[0]: row[2:] for row in reversed(rows(first, "ts"))}
    assert by_variable == {"temperature_c": (21.0, 15.0, 35.0, True), "wave_height_m": (1.0, 2.0, 11.0, False)}
    chart = outlook.comparison_series(spark, base).filter("watch_id = 2 AND variable = 'temperature_c'").groupBy("kind", "series").count()
    assert rows(chart, "kind", "series") == [("mean", "mean", 4), ("model", "CONT-7", 4), ("model", "GLOBE-13", 4)]


def test_keys_of_payloads_with_their_types(spark, tmp_path):
    body = lambda **more: json.dumps({"fcst": {"initstamp": 0, "hours": [], "NEW": 1.5}, "id": True} | more)
    landed = [(i, "1", 3, i, START, START, 200, text) for i, text in enumerate([body(), body(id=None), '{"fcst":[1],"a":1,"a":"x"}', "{}"])]
    found = ingest_reports.payload_keys(spark, write_tables(spark, str(tmp_path), responses=[*landed, landed[0]]))
    assert {tuple(row)[1:6] + (row["is_read"],) for row in found.collect()} == {
        ("body", "fcst", "object", 2, 2 / 3, True), ("body", "fcst", "array", 1, 1 / 3, True), ("body", "a", "string", 1, 1 / 3, False),
        ("body", "id", "boolean", 1, 1 / 3, False), ("body", "id", "null", 1, 1 / 3, False), ("fcst", "initstamp", "number", 2, 2 / 3, True),
        ("fcst", "hours", "array", 2, 2 / 3, True), ("fcst", "NEW", "number", 2, 2 / 3, False),
    }
