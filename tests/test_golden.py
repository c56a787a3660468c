"""End-to-end golden case: landed JSON responses to graded spans.

One spot in Europe/Lisbon, three usable payloads, a week starting at local
midnight of 2025-10-23 (which holds the autumn clock change, so 169 hours),
graded with the app preset because the watch's profile is unknown. The
responses, including the failed ones, are made up for the test.
"""

from __future__ import annotations

from datetime import datetime

import pytest

from swellgrade.plans import ingest_reports, outlook
from tests.helpers import close, rows_of, utc, write_tables

FETCHED = utc(2025, 10, 22, 12, 0)
BODY_GLOBE = (
    '{"model_name":" GLOBE 13 km ","spot_name":"Cove","fcst":{"initstamp":1761177600,"hours":[0,3,6],'
    '"WINDSPD":[5,8,11],"GUST":[10,"-",13],"APCP":[0,0,3],"TMPE":[15,18,18],"TCDC":[20,50]}}'
)
BODY_SWELL = '{"fcst":{"initstamp":1761177600,"hours":[0,6],"HTSGW":[0.9,2.1],"PERPW":[8,8]}}'
RESPONSES = [
    (1, "1000", 3, 0, FETCHED, FETCHED, 200, BODY_GLOBE),
    (2, "1000", 84, 1, FETCHED, FETCHED, 200, BODY_SWELL),
    (3, "1000", 21, 2, FETCHED, FETCHED, 404, ""),
    (4, "1000", 37, 3, FETCHED, FETCHED, 200, '{"error":"x"}'),
    (5, "1000", 43, 4, FETCHED, FETCHED, 200, "<html>"),
    (6, "1000", 46, 5, FETCHED, FETCHED, 200, '{"fcst":{"initstamp":1761177600,"hours":[]}}'),
]


@pytest.fixture(scope="module")
def golden_dir(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("golden"))
    return write_tables(
        spark,
        folder,
        models=[(3, "GLOBE"), (84, "WW3"), (21, "CONT")],
        spots=[("https://h/1000", None, "Europe/Lisbon")],
        watches=[(7, "feedfeedfeedfeed", "https://h/1000/", utc(2025, 10, 22, 13, 0), datetime(2025, 10, 23, 0, 0))],
        responses=RESPONSES,
    )


def test_outcomes(spark, golden_dir):
    got = rows_of(ingest_reports.classify_responses(spark, golden_dir), ["response_id"])
    assert list(got.outcome) == ["accepted", "accepted", "http_error", "no_data", "error", "accepted"]


def test_forecast_rows_and_filter(spark, golden_dir):
    fc = rows_of(ingest_reports.parse_forecasts(spark, golden_dir), ["response_id", "pos"])
    assert len(fc) == 5
    assert set(fc.model) == {"GLOBE 13 km", "WW3"}
    assert ingest_reports.filter_conditions(spark, golden_dir).count() == 0


def test_ensemble_and_grades(spark, golden_dir):
    ens = rows_of(outlook.ensemble_mean(spark, golden_dir), ["ts"])
    ens = ens[(ens.ts >= datetime(2025, 10, 23, 0)) & (ens.ts <= datetime(2025, 10, 23, 6))]
    expected = [
        (0.9, 8, 9.26, 18.52, 0, 15, 20),
        (1.1, 8, 11.112, 19.446, 0, 16, 30),
        (1.3, 8, 12.964, 20.372, 0, 17, 40),
        (1.5, 8, 14.816, 21.298, 0, 18, 50),
        (1.7, 8, 16.668, 22.224, 1, 18, None),
        (1.9, 8, 18.52, 23.15, 2, 18, None),
        (2.1, 8, 20.372, 24.076, 3, 18, None),
    ]
    cols = ["wave_height_m", "wave_period_s", "wind_speed_kmh", "wind_gust_kmh", "precipitation_mm", "temperature_c", "cloud_cover_pct"]
    for (_, row), exp in zip(ens.iterrows(), expected):
        for c, e in zip(cols, exp):
            assert close(None if row[c] != row[c] else row[c], e), (row.ts, c, row[c], e)
    grades = rows_of(outlook.classify_hours(spark, golden_dir), ["ts"])
    first = grades[(grades.ts >= datetime(2025, 10, 23, 0)) & (grades.ts <= datetime(2025, 10, 23, 6))]
    assert list(first.status) == ["green"] * 4 + ["yellow"] * 2 + ["red"]


def test_spans(spark, golden_dir):
    spans = rows_of(outlook.weekly_outlook(spark, golden_dir), ["span_start"])
    got = [(r.span_start.to_pydatetime(), r.span_end.to_pydatetime(), r.status, r.hours) for r in spans.itertuples()]
    assert got == [
        (datetime(2025, 10, 22, 23), datetime(2025, 10, 23, 0), "red", 1),
        (datetime(2025, 10, 23, 0), datetime(2025, 10, 23, 4), "green", 4),
        (datetime(2025, 10, 23, 4), datetime(2025, 10, 23, 6), "yellow", 2),
        (datetime(2025, 10, 23, 6), datetime(2025, 10, 30, 0), "red", 162),
    ]
    assert spans.span_start_local.iloc[0].to_pydatetime() == datetime(2025, 10, 23, 0)
    assert sum(spans.hours) == 169
