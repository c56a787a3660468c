"""Week outlooks: graded spans per watch, and per (spot, profile) pair."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from swellgrade.config import DEFAULT_AS_OF, DEFAULT_TOLERANCE
from swellgrade.plans.grading import GradingRun, plan_grading
from swellgrade.plans.watches import Landed, pair_subjects, watch_subjects
from swellgrade.sources.sinks import materialize

WATCH_KEYS = ["watch_id", "spot_id", "profile_id"]
PAIR_KEYS = ["spot_id", "profile_id"]


def watch_inputs(landed: Landed):
    """(all watch subjects, those with a fetch, their snapshot forecast),
    each stored once so the plan's consumers do not re-parse payloads."""
    everyone = materialize(watch_subjects(landed), "watch_grading", landed.base, "subjects")
    subjects = everyone.filter(F.col("fetched_at").isNotNull())
    forecast = materialize(landed.forecast_of(subjects), "watch_grading", landed.base, "snapshot")
    return everyone, subjects, forecast


def watch_snapshots(landed: Landed):
    """(subjects with a fetch, snapshot forecast), stored once."""
    _, subjects, forecast = watch_inputs(landed)
    return subjects, forecast


def watch_grading(landed: Landed) -> GradingRun:
    subjects, forecast = watch_snapshots(landed)
    return plan_grading(subjects, forecast, WATCH_KEYS, partition_keys=["watch_id"], all_graded=True)


def pair_grading(landed: Landed, as_of: str = DEFAULT_AS_OF, week_from: str | None = None) -> GradingRun:
    subjects = materialize(pair_subjects(landed, as_of, week_from), "pair_grading", f"{landed.base}@{as_of}", "subjects")
    forecast = materialize(landed.forecast_of(subjects), "pair_grading", f"{landed.base}@{as_of}", "snapshot")
    return plan_grading(subjects, forecast, PAIR_KEYS, all_graded=True)


def weekly_outlook(spark: SparkSession, base: str, tolerance: float = DEFAULT_TOLERANCE) -> DataFrame:
    """Flagship: each watch's week graded hour by hour from its spot's newest
    fetch, merged into spans that tile the (possibly clamped) window."""
    spans = watch_grading(Landed(spark, base)).spans(tolerance)
    return spans.select(
        "watch_id",
        "spot_id",
        "profile_id",
        "span_start",
        "span_end",
        "span_start_local",
        "span_end_local",
        "status",
        "hours",
    )


def outlook(
    spark: SparkSession, base: str, as_of: str = DEFAULT_AS_OF, tolerance: float = DEFAULT_TOLERANCE, week_from: str | None = None
) -> DataFrame:
    """Every watched (spot, profile) pair graded at one time `as_of`, for the
    week from that day on or from `week_from`, a local time of each spot."""
    spans = pair_grading(Landed(spark, base), as_of, week_from).spans(tolerance)
    return spans.select("spot_id", "profile_id", "span_start", "span_end", "status", "hours")


# ---------------------------------------------------------------------------
# The stages of the week outlook, exposed per watch.
# ---------------------------------------------------------------------------


def forecast_window(spark: SparkSession, base: str) -> DataFrame:
    """Each watch's seven-day window in UTC and its length in hours."""
    from swellgrade.operators.registry import with_spot_id
    from swellgrade.operators.windows import elapsed_hours, with_week_window
    from swellgrade.plans.watches import with_zone

    landed = Landed(spark, base)
    w = with_week_window(with_zone(with_spot_id(landed.watches), landed.spots))
    return w.select(
        "watch_id",
        "spot_id",
        "zone",
        "window_start",
        "window_end",
        elapsed_hours(F.col("window_start"), F.col("window_end")).cast("int").alias("grid_hours"),
    )


def clamp_window(spark: SparkSession, base: str) -> DataFrame:
    """Windows replaced by the snapshot's data range when they miss it."""
    from swellgrade.operators.windows import n_ticks

    s = watch_grading(Landed(spark, base)).subjects
    return s.select(
        "watch_id",
        "data_min",
        "data_max",
        "window_start",
        "window_end",
        "clamped",
        n_ticks(F.col("ws"), F.col("we")).alias("grid_hours"),
    )


def hourly_grid(spark: SparkSession, base: str) -> DataFrame:
    t = watch_grading(Landed(spark, base)).subject_ticks()
    return t.select("watch_id", "ts", F.col("k").cast("int").alias("k"), "tick_local")


def _watch_values(run: GradingRun) -> DataFrame:
    """Interpolated values fanned out from grids to the watches using them."""
    from swellgrade.operators.resample import GRID

    s = run.subjects.select("watch_id", *GRID, "zone")
    return s.join(run.values, GRID)


def interpolate_hourly(spark: SparkSession, base: str) -> DataFrame:
    v = _watch_values(watch_grading(Landed(spark, base)))
    return v.select("watch_id", "model", "variable", F.timestamp_seconds("t").alias("ts"), "value")


def align_to_grid(spark: SparkSession, base: str) -> DataFrame:
    """Dense per-model series: every model with a snapshot row, every tick."""
    from swellgrade.config import VARIABLES
    from swellgrade.operators.resample import FETCH, GRID

    landed = Landed(spark, base)
    subjects, snap = watch_snapshots(landed)
    run = plan_grading(subjects, snap, WATCH_KEYS, partition_keys=["watch_id"], all_graded=True)
    models = snap.select(*FETCH, "model").distinct()
    dense = run.grids.join(models, FETCH).join(run.ticks, GRID)
    cells = dense.join(run.model_hours.drop("t"), GRID + ["model", "k"], "left")
    s = run.subjects.select("watch_id", *GRID)
    return s.join(cells, GRID).select("watch_id", "model", F.timestamp_seconds("t").alias("ts"), *VARIABLES)


def ensemble_mean(spark: SparkSession, base: str) -> DataFrame:
    from swellgrade.config import VARIABLES
    from swellgrade.operators.resample import GRID

    run = watch_grading(Landed(spark, base))
    s = run.subjects.select("watch_id", *GRID)
    return s.join(run.means, GRID).select(
        "watch_id", F.timestamp_seconds("t").alias("ts"), *VARIABLES, "n_models"
    )


def _long_ranges(hours: DataFrame) -> DataFrame:
    from swellgrade.config import VARIABLES

    entries = F.array(
        *[
            F.struct(
                F.lit(v).alias("variable"),
                F.col(v).alias("value"),
                F.col(f"lo_{v}").alias("lo"),
                F.col(f"hi_{v}").alias("hi"),
            )
            for v in VARIABLES
        ]
    )
    return hours.select("watch_id", "ts", F.inline(entries))


def with_ranges(spark: SparkSession, base: str) -> DataFrame:
    from swellgrade.operators.scoring import in_range

    long = _long_ranges(watch_grading(Landed(spark, base)).hours())
    return long.withColumn("in_range", in_range(F.col("value"), F.col("lo"), F.col("hi")))


def range_deviation(spark: SparkSession, base: str) -> DataFrame:
    from swellgrade.operators.scoring import deviation

    long = _long_ranges(watch_grading(Landed(spark, base)).hours())
    return long.select("watch_id", "ts", "variable", deviation(F.col("value"), F.col("lo"), F.col("hi")).alias("deviation"))


def classify_hours(spark: SparkSession, base: str, tolerance: float = DEFAULT_TOLERANCE) -> DataFrame:
    h = watch_grading(Landed(spark, base)).hours(tolerance)
    return h.select("watch_id", "ts", "n_present", "n_ok", "status")


def status_spans(spark: SparkSession, base: str, tolerance: float = DEFAULT_TOLERANCE) -> DataFrame:
    spans = watch_grading(Landed(spark, base)).spans(tolerance)
    return spans.select("watch_id", "span_start", "span_end", "span_start_local", "span_end_local", "status", "hours")


# ---------------------------------------------------------------------------
# Reports over the graded week.
# ---------------------------------------------------------------------------


def longest_green_span(spark: SparkSession, base: str) -> DataFrame:
    """Per watch with a green span: the longest (earliest on ties), with the
    count and total hours of its green spans."""
    g = weekly_outlook(spark, base).filter(F.col("status") == "green")
    best = F.min(F.struct((-F.col("hours")).alias("neg_hours"), "span_start", "span_end", "hours"))
    agg = g.groupBy("watch_id").agg(
        best.alias("b"),
        F.count(F.lit(1)).cast("int").alias("green_spans"),
        F.sum("hours").cast("int").alias("green_hours"),
    )
    return agg.select("watch_id", "b.span_start", "b.span_end", "b.hours", "green_spans", "green_hours")


def next_good_window(spark: SparkSession, base: str, min_hours: int = 3) -> DataFrame:
    """Per watch, the first green span still open after the request that
    lasts at least `min_hours` hours."""
    landed = Landed(spark, base)
    spans = weekly_outlook(spark, base).filter((F.col("status") == "green") & (F.col("hours") >= min_hours))
    req = landed.watches.select("watch_id", "requested_at")
    open_spans = spans.join(req, "watch_id").filter(F.col("span_end") > F.col("requested_at"))
    first = open_spans.groupBy("watch_id").agg(
        F.min(F.struct("span_start", "span_end", "hours", "requested_at")).alias("b")
    )
    usable_from = F.greatest(F.col("b.span_start"), F.col("b.requested_at"))
    usable_hours = (F.unix_micros(F.col("b.span_end")) - F.unix_micros(usable_from)) / F.lit(3_600_000_000.0)
    return first.select(
        "watch_id", "b.span_start", "b.span_end", "b.hours", usable_from.alias("usable_from"), usable_hours.alias("usable_hours")
    )


def best_spots_per_profile(spark: SparkSession, base: str, as_of: str = DEFAULT_AS_OF, top: int = 3) -> DataFrame:
    """Per profile, the watched spots with the most green hours at `as_of`."""
    from pyspark.sql import Window

    o = outlook(spark, base, as_of)
    totals = o.groupBy("profile_id", "spot_id").agg(
        F.sum(F.when(F.col("status") == "green", F.col("hours")).otherwise(0)).cast("int").alias("green_hours"),
        F.sum(F.when(F.col("status") == "yellow", F.col("hours")).otherwise(0)).cast("int").alias("yellow_hours"),
    )
    w = Window.partitionBy("profile_id").orderBy(F.desc("green_hours"), F.desc("yellow_hours"), F.asc("spot_id"))
    ranked = totals.withColumn("rank", F.row_number().over(w).cast("int"))
    return ranked.filter(F.col("rank") <= top).select("profile_id", "rank", "spot_id", "green_hours", "yellow_hours")


def trip_plan(
    spark: SparkSession, base: str, as_of: str = DEFAULT_AS_OF, week_from: str = "2026-04-13 00:00:00", tolerance: float = DEFAULT_TOLERANCE
) -> DataFrame:
    """Where to go each day of a week: per profile and local day, the watched spot with the most green hours.

    Ties go to more yellow hours, then to the lowest spot id. Spots whose
    newest fetch misses the week take no part.
    """
    from swellgrade.functions.timecols import utc_to_local

    run = pair_grading(Landed(spark, base), as_of, week_from)
    hours = run.hours(tolerance).join(run.subjects.filter("clamped").select(*PAIR_KEYS), PAIR_KEYS, "left_anti")
    day = utc_to_local(F.col("ts"), F.col("zone")).cast("date").alias("local_date")
    totals = hours.groupBy(*PAIR_KEYS, day).agg(*[F.count_if(F.col("status") == s).cast("int").alias(s) for s in ("green", "yellow")])
    best = F.min(F.struct((-F.col("green")).alias("green"), (-F.col("yellow")).alias("yellow"), "spot_id")).alias("best")
    days = totals.groupBy("profile_id", "local_date").agg(best, F.count("*").cast("int").alias("spots"))
    return days.select(
        "profile_id", "local_date", "best.spot_id", (-F.col("best.green")).alias("green_hours"), (-F.col("best.yellow")).alias("yellow_hours"), "spots"
    )


def daily_outlook(spark: SparkSession, base: str, tolerance: float = DEFAULT_TOLERANCE) -> DataFrame:
    """Per watch and local calendar day: hours of each grade."""
    from swellgrade.functions.timecols import utc_to_local

    h = watch_grading(Landed(spark, base)).hours(tolerance)
    day = utc_to_local(F.col("ts"), F.col("zone")).cast("date")
    g = h.groupBy("watch_id", day.alias("local_date")).agg(
        *[F.count_if(F.col("status") == s).cast("int").alias(s) for s in ("green", "yellow", "red")]
    )
    best = F.when(F.col("green") > 0, "green").when(F.col("yellow") > 0, "yellow").otherwise("red")
    return g.select(
        "watch_id", "local_date", "green", "yellow", "red",
        (F.col("green") + F.col("yellow") + F.col("red")).alias("hours"), best.alias("best_status"),
    )


def spot_week_heatmap(spark: SparkSession, base: str, as_of: str = DEFAULT_AS_OF, tolerance: float = DEFAULT_TOLERANCE) -> DataFrame:
    """Per spot and local day: hours of each grade at `as_of`, summed over the
    profiles that watch the spot. The table behind an overview of all spots."""
    from swellgrade.functions.timecols import utc_to_local

    h = pair_grading(Landed(spark, base), as_of).hours(tolerance)
    day = utc_to_local(F.col("ts"), F.col("zone")).cast("date").alias("local_date")
    grades = ("green", "yellow", "red")
    # One row per profile and day first, so that profiles are counted without a distinct count of hours.
    per_profile = h.groupBy(*PAIR_KEYS, day).agg(*[F.count_if(F.col("status") == s).alias(s) for s in grades])
    return per_profile.groupBy("spot_id", "local_date").agg(
        F.count("*").alias("profiles"), *[F.sum(s).alias(f"{s}_hours") for s in grades]
    )


def model_spread(spark: SparkSession, base: str) -> DataFrame:
    """Disagreement between models per watch, tick and variable (computed
    once per grid, then fanned out to its watches)."""
    from swellgrade.operators.resample import GRID

    run = watch_grading(Landed(spark, base))
    g = run.values.groupBy(*GRID, "t", "variable").agg(
        F.count(F.lit(1)).cast("int").alias("n_models"),
        F.min("value").alias("min_value"),
        F.max("value").alias("max_value"),
        F.stddev_pop("value").alias("std_pop"),
    )
    s = run.subjects.select("watch_id", *GRID)
    return s.join(g, GRID).select(
        "watch_id",
        F.timestamp_seconds("t").alias("ts"),
        "variable",
        "n_models",
        "min_value",
        "max_value",
        (F.col("max_value") - F.col("min_value")).alias("spread"),
        "std_pop",
    )


def model_coverage(spark: SparkSession, base: str) -> DataFrame:
    """How much of each watch's grid every model covers, per variable."""
    from swellgrade.config import VARIABLES
    from swellgrade.operators.resample import FETCH, GRID
    from swellgrade.operators.windows import n_ticks

    landed = Landed(spark, base)
    subjects, snap = watch_snapshots(landed)
    run = plan_grading(subjects, snap, WATCH_KEYS, partition_keys=["watch_id"], all_graded=True)
    models = snap.select(*FETCH, "model").distinct()
    cov = run.values.groupBy(*GRID, "model", "variable").agg(
        F.count(F.lit(1)).alias("valued_hours"), F.min("t").alias("t_first"), F.max("t").alias("t_last")
    )
    base_rows = run.grids.join(models, FETCH).select(*GRID, "model", F.explode(F.array(*[F.lit(v) for v in VARIABLES])).alias("variable"))
    j = base_rows.join(cov, GRID + ["model", "variable"], "left")
    s = run.subjects.select("watch_id", *GRID)
    grid_hours = n_ticks(F.col("ws"), F.col("we"))
    valued = F.coalesce("valued_hours", F.lit(0))
    return s.join(j, GRID).select(
        "watch_id",
        "model",
        "variable",
        valued.cast("int").alias("valued_hours"),
        grid_hours.cast("int").alias("grid_hours"),
        (valued / grid_hours).cast("double").alias("coverage"),
        F.timestamp_seconds("t_first").alias("first_ts"),
        F.timestamp_seconds("t_last").alias("last_ts"),
    )


def comparison_series(spark: SparkSession, base: str) -> DataFrame:
    """The data behind the comparison chart: each model's series, the mean
    series and the range band, per watch and variable."""
    from swellgrade.config import VARIABLES
    from swellgrade.functions.timecols import utc_to_local
    from swellgrade.operators.resample import GRID
    from swellgrade.plans.grading import RANGE_COLUMNS

    run = watch_grading(Landed(spark, base))
    ranges = run.subjects.select("watch_id", *GRID, "zone", *RANGE_COLUMNS)
    model_rows = run.values.select(*GRID, F.lit("model").alias("kind"), F.col("model").alias("series"), "variable", "t", "value")
    mean_entries = F.array(*[F.struct(F.lit(v).alias("variable"), F.col(v).alias("value")) for v in VARIABLES])
    mean_rows = (
        run.means.select(*GRID, "t", F.inline(mean_entries))
        .filter(F.col("value").isNotNull())
        .select(*GRID, F.lit("mean").alias("kind"), F.lit("mean").alias("series"), "variable", "t", "value")
    )
    rows = model_rows.unionByName(mean_rows)
    j = ranges.join(rows, GRID)
    lo = F.coalesce(*[F.when(F.col("variable") == v, F.col(f"lo_{v}")) for v in VARIABLES])
    hi = F.coalesce(*[F.when(F.col("variable") == v, F.col(f"hi_{v}")) for v in VARIABLES])
    ts = F.timestamp_seconds("t")
    return j.select(
        "watch_id", "variable", "kind", "series", ts.alias("ts"),
        utc_to_local(ts, F.col("zone")).alias("local_time"), "value", lo.alias("lo"), hi.alias("hi"),
    )


def calendar_labels(spark: SparkSession, base: str) -> DataFrame:
    """The chart's time axis per watch tick: local hour labels, a major flag
    every third local hour, day labels at local midnight and day bounds."""
    from pyspark.sql import Window

    t = watch_grading(Landed(spark, base)).subject_ticks()
    local = F.col("tick_local")
    midnight = (F.hour(local) == 0) & (F.minute(local) == 0) & (F.second(local) == 0)
    w = Window.partitionBy("watch_id")
    two_digits = lambda number: F.lpad(number.cast("string"), 2, "0")
    # date_format would read the local time in the session's zone.
    weekday = F.element_at(F.array(*map(F.lit, ("Sun", "Mon", "Tue", "Wed", "Thu", "Fri", "Sat"))), F.dayofweek(local))
    day_floor = local.cast("date").cast("timestamp_ntz")
    day_ceil = F.when(day_floor == local, local).otherwise(F.timestamp_add("DAY", F.lit(1), day_floor))
    return t.select(
        "watch_id",
        "ts",
        local.alias("tick_local"),
        F.concat(two_digits(F.hour(local)), F.lit("h")).alias("hour_label"),
        (F.hour(local) % 3 == 0).alias("major"),
        F.when(midnight, F.concat_ws(" ", weekday, F.concat_ws("/", two_digits(F.month(local)), two_digits(F.day(local))))).alias("day_label"),
        F.min(day_floor).over(w).alias("axis_start"),
        F.max(day_ceil).over(w).alias("axis_end"),
    )


def good_hours_of(subjects: DataFrame, forecast: DataFrame) -> DataFrame:
    """Snapshot rows meeting all seven of each watch's ranges, local time."""
    from swellgrade.config import VARIABLES
    from swellgrade.functions.timecols import utc_to_local
    from swellgrade.operators.resample import FETCH
    from swellgrade.operators.scoring import passes_ranges_columns
    from swellgrade.plans.grading import RANGE_COLUMNS

    j = subjects.select("watch_id", *FETCH, "zone", *RANGE_COLUMNS).join(forecast, FETCH)
    kept = j.filter(passes_ranges_columns())
    return kept.select(
        "watch_id", "response_id", "pos", utc_to_local(F.col("ts"), F.col("zone")).alias("local_time"), "model", *VARIABLES
    )


def good_hours_report(spark: SparkSession, base: str) -> DataFrame:
    """Per watch: raw rows of its snapshot meeting all seven of its ranges,
    in local time. No time window applies."""
    subjects, forecast = watch_snapshots(Landed(spark, base))
    return good_hours_of(subjects, forecast)


def unserved_watches(spark: SparkSession, base: str) -> DataFrame:
    """Watches that cannot be graded, with the first reason that applies."""
    from swellgrade.operators.registry import spot_registry
    from swellgrade.operators.resample import FETCH
    from swellgrade.plans.watches import watch_subjects

    landed = Landed(spark, base)
    subjects = watch_subjects(landed)
    known_spots = spot_registry(landed.spots).select("spot_id", F.lit(True).alias("spot_known"))
    with_rows = landed.forecast_of(subjects.filter(F.col("fetched_at").isNotNull())).select(*FETCH).distinct()
    with_rows = with_rows.withColumn("has_rows", F.lit(True))
    j = subjects.join(known_spots, "spot_id", "left").join(with_rows, FETCH, "left")
    # A spot missing from the registry is graded all the same if it has rows.
    j = j.filter(F.col("has_rows").isNull() | ~F.col("profile_known"))
    reason = (
        F.when(F.col("spot_known").isNull(), "unknown_spot")
        .when(F.col("fetched_at").isNull(), "no_fetch")
        .when(F.col("has_rows").isNull(), "no_rows")
        .when(~F.col("profile_known"), "unknown_profile")
    )
    return j.select("watch_id", "spot_id", reason.alias("reason")).filter(F.col("reason").isNotNull())
