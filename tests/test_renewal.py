"""Streams that continue and results that are renewed where inputs changed, on made-up rows."""

from __future__ import annotations

import json
import os

from helpers import MODELS, utc, write_tables
from swellgrade.sources.sinks import keep, remove_intermediates
from swellgrade.sources.tables import SCHEMAS

FETCH = utc(2026, 3, 2)
WARM, COLD = "00000000000000aa", "00000000000000bb"


def response(number: int, spot: str = "1", at=FETCH, temperature: float = 20.0, landed=None):
    made_up = {"fcst": {"initstamp": int(at.timestamp()), "hours": [0, 24], "TMP": [temperature, temperature]}}
    return (number, spot, 3, number, at, landed or at, 200, json.dumps(made_up))


def tables(spark, folder, **changed):
    rows = {
        "models": MODELS,
        "spots": [("https://spots.test/1", None, "UTC"), ("https://spots.test/2", None, "UTC")],
        "profiles": [(WARM, "temperature_c", 15.0, 30.0), (COLD, "temperature_c", -5.0, 5.0)],
        "watches": [(1, WARM, "https://spots.test/1", FETCH, None), (2, COLD, "https://spots.test/2", FETCH, None)],
        "responses": [response(1), response(2, "2")],
    }
    return write_tables(spark, folder, **(rows | changed))


def add_part(spark, base, rows):
    spark.createDataFrame(rows, SCHEMAS["responses"]).coalesce(1).write.mode("append").parquet(f"{base}/responses.parquet")


def test_intermediate_tables_can_be_removed(spark):
    kept = keep(spark.range(3), "test")
    folder = kept.inputFiles()[0].rsplit("/", 1)[0].removeprefix("file:").replace("///", "/")
    assert remove_intermediates(spark) >= 1
    assert not os.path.exists(folder)
    assert remove_intermediates(spark) == 0
