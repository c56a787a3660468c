"""Streams and stored results on tables that change, on rows made up for the tests."""

from __future__ import annotations

import json
from datetime import timedelta

from helpers import MODELS, utc, write_tables

from swellgrade.operators import ingest
from swellgrade.plans import outlook
from swellgrade.sources.tables import SCHEMAS

FETCH = utc(2026, 3, 2)
PROFILE = "00000000000000aa"


def _response(number: int, body: str | None = None, at=FETCH):
    made_up = {"fcst": {"initstamp": int(at.timestamp()), "hours": [0, 24], "TMP": [20, 22]}}
    return (number, "1", 3, number, at, at, 200, json.dumps(made_up) if body is None else body)


def _tables(spark, folder, **changed):
    rows = {
        "models": MODELS,
        "spots": [("https://spots.test/1", None, "UTC")],
        "profiles": [(PROFILE, "temperature_c", 15.0, 30.0)],
        "watches": [(1, PROFILE, "https://spots.test/1", FETCH + timedelta(hours=1), None)],
        "responses": [_response(1), _response(2)],
    }
    return write_tables(spark, folder, **(rows | changed))


def test_a_result_stays_readable_after_other_queries(spark, scratch):
    base = _tables(spark, scratch)
    weekly, daily = outlook.weekly_outlook(spark, base), outlook.daily_outlook(spark, base)
    good = outlook.good_hours_report(spark, base)
    assert weekly.join(daily, "watch_id").count() > 0
    assert good.count() >= 0


def test_text_after_the_json_is_an_error(spark):
    bodies = {'{"fcst":{}} trailing': "error", '{"fcst":{}}': "accepted", "null": "no_data", "": "error", '{"fcst":{}},"end-of-body"': "error"}
    responses = spark.createDataFrame([_response(i, body) for i, body in enumerate(bodies)], SCHEMAS["responses"])
    found = {row["response_id"]: row["outcome"] for row in ingest.classify_responses(responses).collect()}
    assert found == dict(enumerate(bodies.values()))


def test_hours_are_read_whatever_the_base_time(spark):
    body = json.dumps({"fcst": {"initstamp": "abc", "hours": [0, 1], "TMP": [10, "x"]}})
    responses = spark.createDataFrame([_response(1, body)], SCHEMAS["responses"])
    payloads = ingest.accepted_payloads(responses)
    assert ingest.explode_series(payloads).count() == 2
    assert ingest.with_valid_time(ingest.explode_series(payloads)).count() == 0
    profile = ingest.payload_profile(responses).first()
    assert (profile["kept_rows"], profile["rejected_rows"]) == (1, 1)
    assert {(row["pos"], row["reason"]) for row in ingest.rejected_rows(responses).collect()} == {(None, "bad_initstamp"), (1, "bad_cell")}


def test_a_graded_watch_of_an_unregistered_spot_is_served(spark, scratch):
    base = _tables(spark, scratch, spots=[])
    assert outlook.weekly_outlook(spark, base).count() > 0
    assert outlook.unserved_watches(spark, base).count() == 0


def test_calendar_labels_ignore_the_session_zone(spark, scratch):
    base = _tables(spark, scratch)
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        labels = outlook.calendar_labels(spark, base).selectExpr("CAST(tick_local AS string) AS local", "hour_label", "day_label").collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert labels and all(row["hour_label"] == row["local"][11:13] + "h" for row in labels)
    assert {row["day_label"] for row in labels} >= {"Mon 03/02", "Tue 03/03", None}
