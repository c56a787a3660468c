"""The grading plan: snapshot rows and subject windows in, graded hours out.

A *subject* is anything graded against one snapshot fetch over one window
with one set of ranges: a watch, a (spot, profile) pair at a given time, or a
whole fetch under the app preset. Interpolation and the ensemble mean depend
only on the fetch and the window (the *grid*), so they run once per distinct
grid and fan out to the subjects that share it; only the cheap per-hour
grading runs per subject.

Exchanges: the snapshot samples are hash-partitioned by fetch once, and the
segment window, the grid join and the mean reuse it. Graded hours are
re-partitioned by subject for span merging, which keeps one hot grid (many
profiles watching one spot) from landing in a single task.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from swellgrade.config import DEFAULT_TOLERANCE, VARIABLES
from swellgrade.functions.timecols import utc_to_local
from swellgrade.operators.resample import FETCH, GRID, by_variable, ensemble, interpolate, samples, segments, tasks_for
from swellgrade.operators.scoring import grade_columns, status_spans
from swellgrade.operators.windows import explode_ticks, with_clamped_window
from swellgrade.sources.sinks import keep

RANGE_COLUMNS = [f"{b}_{v}" for v in VARIABLES for b in ("lo", "hi")]


@dataclass
class GradingRun:
    keys: list[str]
    partition_keys: list[str]
    subjects: DataFrame
    grids: DataFrame
    ticks: DataFrame
    model_hours: DataFrame
    means: DataFrame

    @property
    def values(self) -> DataFrame:
        """Interpolated values, one row per grid tick, model and variable."""
        return by_variable(self.model_hours)

    def subject_ticks(self) -> DataFrame:
        """One row per subject and grid tick: keys, zone, ws, k, ts, tick_local."""
        s = self.subjects.select(*self.keys, *GRID, "zone")
        out = s.join(self.ticks, GRID)
        return out.withColumns(
            {"ts": F.timestamp_seconds("t"), "tick_local": utc_to_local(F.timestamp_seconds("t"), F.col("zone"))}
        )

    def hours(self, tolerance: float = DEFAULT_TOLERANCE) -> DataFrame:
        """Graded ticks: keys, zone, ws, k, ts, the seven means, n_models,
        lo_/hi_ ranges, n_present, n_ok and status."""
        s = self.subjects.select(*self.keys, *GRID, "zone", *RANGE_COLUMNS)
        j = s.join(self.means, GRID)
        graded = j.withColumns(grade_columns(tolerance))
        return graded.withColumn("ts", F.timestamp_seconds("t"))

    def spans(self, tolerance: float = DEFAULT_TOLERANCE) -> DataFrame:
        """Maximal equal-status runs per subject with local bounds."""
        hours = self.hours(tolerance).select(*self.keys, "zone", "ws", "k", "status")
        hours = hours.repartition(*self.partition_keys)
        spans = status_spans(hours, self.keys, carry=["zone"])
        return spans.withColumns(
            {
                "span_start_local": utc_to_local(F.col("span_start"), F.col("zone")),
                "span_end_local": utc_to_local(F.col("span_end"), F.col("zone")),
            }
        )


def snapshot_extents(snapshot: DataFrame) -> DataFrame:
    """Per fetch with rows: earliest and latest valid time (all rows count)."""
    return snapshot.groupBy(*FETCH).agg(
        F.min("ts").alias("data_min"), F.max("ts").alias("data_max"), F.count(F.lit(1)).alias("snapshot_rows")
    )


def plan_grading(
    subjects: DataFrame,
    forecast: DataFrame,
    keys: Sequence[str],
    partition_keys: Sequence[str] | None = None,
    all_graded: bool = False,
) -> GradingRun:
    """Build the grading plan. Only the time range of each fetch is stored at
    once, since each part of the plan needs it; the rest is lazy.

    `subjects` has `keys`, spot_id, fetched_at (the snapshot fetch), zone,
    window_start, window_end and lo_/hi_ columns per variable. Subjects whose
    fetch has no forecast rows are dropped; windows that miss their data
    altogether are clamped to it. `all_graded` says that every fetch of
    `forecast` has a subject, so that its rows need not be searched for theirs.
    """
    keys = list(keys)
    snap = forecast if all_graded else forecast.join(subjects.select(*FETCH).distinct(), FETCH, "left_semi")
    subj = with_clamped_window(subjects.join(keep(snapshot_extents(snap), "fetch-extents"), FETCH))
    grids = subj.select(*GRID).distinct()
    ticks = explode_ticks(grids).select(*GRID, "k", "t")
    model_hours = interpolate(segments(samples(snap, tasks_for(grids))), grids)
    means = ensemble(model_hours, ticks)
    return GradingRun(keys, list(partition_keys or keys), subj, grids, ticks, model_hours, means)
