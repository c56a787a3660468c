"""Repeated and bad hours of a fetch, on made-up responses."""

from __future__ import annotations

import json
import re

import pytest
from helpers import utc, write_tables

from swellgrade.plans import ingest_reports

AT = utc(2026, 3, 2)


def response(number, model_id, hours, temperatures, name):
    made_up = {"model_name": name, "fcst": {"initstamp": int(AT.timestamp()), "hours": hours, "TMP": temperatures}}
    return (number, "1", model_id, number, AT, AT, 200, json.dumps(made_up))


@pytest.fixture(scope="module")
def base(spark, tmp_path_factory):
    responses = [
        response(1, 3, [0, 1, 2], [10, 11, 12], "shared"),
        response(2, 21, [1, 2, 3], [11, None, 13], "shared"),
        response(3, 37, [0, 5, 5], [10, 15, 15], "repeats an hour"),
        response(4, 43, [0, 10**12, 10**13], [10, 11, 12], "leaves the calendar"),
        response(5, 46, [0, 1, 2], [10, 11, 12], "once"),
    ]
    return write_tables(spark, str(tmp_path_factory.mktemp("duplicates")), models=[(3, "A")], responses=[*responses, responses[-1]])


def test_repeated_hours_are_found_across_and_within_responses(spark, base):
    found = ingest_reports.duplicate_samples(spark, base).collect()
    hour = lambda row: None if row.ts is None else int(row.ts.timestamp() - AT.timestamp()) // 3600
    assert {(row.model, hour(row), row.n_rows, row.n_responses, row.conflicting) for row in found} == {
        ("shared", 1, 2, 2, False),
        ("shared", 2, 2, 2, True),
        ("repeats an hour", 5, 2, 1, False),
        ("leaves the calendar", None, 2, 1, True),
    }


def test_hours_are_not_moved_between_tasks(spark, base):
    plan = ingest_reports.duplicate_samples(spark, base)._jdf.queryExecution().executedPlan().toString()
    moved_by = re.findall(r"Exchange hashpartitioning\(([^)]*)\)", plan)
    assert moved_by and not any("ts#" in keys for keys in moved_by)


def test_profile_counts_bad_hours_without_unfolding_payloads(spark, tmp_path):
    odd = response(6, 3, [0, None, 1, 2], [10, "broken", "-"], "made up")
    words = response(7, 21, ["soon"], [10], "made up")
    profile = ingest_reports.payload_profile(spark, write_tables(spark, str(tmp_path), responses=[odd, odd, words]))
    found = {row.response_id: (row.n_hours, row.len_temperature_c, row.no_hours, row.rejected_rows, row.kept_rows) for row in profile.collect()}
    assert found == {6: (3, 3, False, 1, 2), 7: (1, 1, False, 0, 0)}
    assert "posexplode" not in profile._jdf.queryExecution().optimizedPlan().toString()
