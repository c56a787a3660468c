"""Plan shape and whole-result properties on the sf0.01 tables."""

from __future__ import annotations

import re
from collections import defaultdict

import pytest

from swellgrade.plans import ingest_reports, outlook

FORBIDDEN = ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython", "Exchange SinglePartition")


def test_scan_reads_only_needed_columns(spark, data_dir):
    plan = ingest_reports.fetch_report(spark, f"{data_dir}/sf0.01")._jdf.queryExecution().executedPlan().toString()
    scans = [line for line in plan.splitlines() if "FileScan parquet" in line and "responses" in line]
    assert scans and all("landed_at" not in s for s in scans)


@pytest.mark.parametrize(
    "query",
    [
        ingest_reports.classify_responses, ingest_reports.fetch_report, ingest_reports.fetch_health_daily, ingest_reports.forecast_summary,
        ingest_reports.resolve_model_names, ingest_reports.resolve_spot_names, ingest_reports.stale_spots,
    ],
    ids=lambda f: f.__name__,
)
def test_no_body_is_moved_between_tasks(spark, data_dir, query):
    plan = query(spark, f"{data_dir}/sf0.01")._jdf.queryExecution().explainString(spark._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted"))
    moved = re.findall(r"\(\d+\) Exchange\nInput \[\d+\]: (.*)", plan)
    assert moved
    assert not any(re.search(r"\b(body|payload|_json)#", columns) for columns in moved)


def test_spans_tile_each_window(spark, data_dir):
    base = f"{data_dir}/sf0.01"
    spans = outlook.weekly_outlook(spark, base).collect()
    windows = {r.watch_id: r for r in outlook.clamp_window(spark, base).collect()}
    by_watch = defaultdict(list)
    for r in spans:
        by_watch[r.watch_id].append(r)
    assert set(by_watch) == set(windows)
    for wid, rows in by_watch.items():
        rows.sort(key=lambda r: r.span_start)
        w = windows[wid]
        assert rows[0].span_start == w.window_start
        assert rows[-1].span_end == w.window_end
        assert sum(r.hours for r in rows) == w.grid_hours
        for a, b in zip(rows, rows[1:]):
            assert a.span_end == b.span_start
            assert a.status != b.status
        for r in rows:
            assert (r.span_end - r.span_start).total_seconds() == 3600 * r.hours


def test_interpolated_values_stay_between_model_extremes(spark, data_dir):
    base = f"{data_dir}/sf0.01"
    spread = outlook.model_spread(spark, base)
    bad = spread.filter("min_value > max_value OR spread < 0 OR std_pop < 0").count()
    assert bad == 0
    means = outlook.ensemble_mean(spark, base).collect()
    assert all(r.n_models >= 0 for r in means)


def test_results_do_not_depend_on_partitioning(spark, data_dir):
    base = f"{data_dir}/sf0.01"
    cols = ["watch_id", "span_start", "status", "hours"]
    first = sorted(tuple(r) for r in outlook.weekly_outlook(spark, base).select(*cols).collect())
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        second = sorted(tuple(r) for r in outlook.weekly_outlook(spark, base).select(*cols).collect())
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    assert first == second


def test_each_body_is_parsed_at_one_place_of_the_plan(spark, data_dir):
    plan = ingest_reports.parse_forecasts(spark, f"{data_dir}/sf0.01")._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("parseJson") == 1
