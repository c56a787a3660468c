"""Work on longer histories is split into more tasks."""

from __future__ import annotations

import json
from datetime import timedelta

from helpers import MODELS, utc, write_tables
from swellgrade.plans.watches import Landed

AT = utc(2026, 3, 2)


def made_up_history(spark, folder: str, fetches: int) -> str:
    """Fetches of two models whose waves are made up for the test: their mean is 1.6, the upper bound of green."""
    rows = []
    for n in range(fetches):
        for place, (model, height) in enumerate(((3, 1.5), (21, 1.7))):
            body = json.dumps({"fcst": {"initstamp": int(AT.timestamp()), "hours": [0, 3], "HTSGW": [height, height]}})
            at = AT + timedelta(minutes=n)
            rows.append((2 * n + place, "1", model, place, at, at, 200, body))
    return write_tables(spark, folder, models=MODELS, responses=rows)


def test_bodies_are_parsed_in_as_many_tasks_as_the_session_asks_for(spark, scratch):
    landed = Landed(spark, made_up_history(spark, scratch, 2))
    assert landed.forecast().rdd.getNumPartitions() == int(spark.conf.get("spark.sql.shuffle.partitions"))
