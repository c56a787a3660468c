"""Forecast quality reports with values worked out by hand, on made-up responses."""

from __future__ import annotations

import json
from datetime import date, timedelta

import pytest
from helpers import MODELS, utc, write_tables
from swellgrade.plans import  outlook

START = utc(2026, 3, 2)
PROFILE = "00000000000000aa"
hours = lambda n: timedelta(hours=n)


def response(number, at=START, spot="1", model=3, landed=None, offsets=(0, 48), **series):
    made_up = {"fcst": {"initstamp": int(at.timestamp()), "hours": list(offsets), **series}}
    return (number, spot, model, number, at, landed or at, 200, json.dumps(made_up))


def tables(spark, folder, responses, ranges=(), watches=()):
    spots = [(f"https://spots.test/{i}", None, "UTC") for i in (1, 2, 3)]
    asked = [(i, PROFILE, f"https://spots.test/{spot}", at, None) for i, (spot, at) in enumerate(watches)]
    return write_tables(spark, folder, models=MODELS, spots=spots, profiles=[(PROFILE, *each) for each in ranges], watches=asked, responses=responses)


def test_trip_plan_names_the_best_spot_of_each_day(spark, scratch):
    responses = [response(1, TMP=[40, 40]), response(2, spot="2", TMP=[20, 20]), response(3, spot="3", offsets=(0, 1), TMP=[20, 20])]
    base = tables(spark, scratch, responses, [("temperature_c", 15.0, 30.0)], [("1", START), ("2", START), ("3", START)])
    rows = [tuple(row)[1:] for row in outlook.trip_plan(spark, base, "2026-03-02 12:00:00", "2026-03-03 00:00:00").orderBy("local_date").collect()]
    day = lambda n: date(2026, 3, 2) + timedelta(days=n)
    assert rows == [(day(1), "2", 24, 0, 2), (day(2), "2", 1, 0, 2), *[(day(n), "1", 0, 0, 2) for n in range(3, 8)]]
    spans = outlook.outlook(spark, base, "2026-03-02 12:00:00", week_from="2026-03-03 06:30:00").filter("spot_id = '2'").orderBy("span_start")
    local = spans.selectExpr("CAST(span_start AS string)", "status", "hours").collect()
    assert [tuple(row) for row in local] == [("2026-03-03 06:00:00", "green", 19), ("2026-03-04 01:00:00", "red", 149)]
