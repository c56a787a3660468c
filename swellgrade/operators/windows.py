"""Grading windows and hourly grids.

Windows are computed per row from the spot's zone: seven wall-clock days
from local midnight of the request day (or from the requested start, on the
hour), converted to UTC instants, so a week holds 167, 168 or 169 hours
across a clock change and half-hour zones start at :30 UTC. Internally,
window bounds and grid ticks are epoch seconds.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from swellgrade.config import DEFAULT_ZONE, WEEK_DAYS
from swellgrade.functions.timecols import local_to_utc, utc_to_local

HOUR = 3600


def week_window(requested_at: Column, week_from: Column, zone: Column) -> tuple[Column, Column]:
    """(window_start, window_end) instants of a check's week."""
    local_req = utc_to_local(requested_at, zone)
    day_start = local_req.cast("date").cast("timestamp_ntz")
    hour_start = F.make_timestamp_ntz(
        F.year(week_from), F.month(week_from), F.dayofmonth(week_from), F.hour(week_from), F.lit(0), F.lit(0)
    )
    start_local = F.when(week_from.isNull(), day_start).otherwise(hour_start)
    end_local = F.timestamp_add("DAY", F.lit(WEEK_DAYS), start_local)
    return local_to_utc(start_local, zone), local_to_utc(end_local, zone)


def with_week_window(
    df: DataFrame, requested_col: str = "requested_at", week_from_col: str | None = "week_from"
) -> DataFrame:
    """Adds `window_start`, `window_end` (instants) to rows carrying `zone`."""
    week_from = F.col(week_from_col) if week_from_col else F.lit(None).cast("timestamp_ntz")
    zone = F.coalesce(F.col("zone"), F.lit(DEFAULT_ZONE))
    ws, we = week_window(F.col(requested_col), week_from, zone)
    return df.withColumn("zone", zone).withColumn("window_start", ws).withColumn("window_end", we)


def elapsed_hours(start: Column, end: Column) -> Column:
    """Number of grid ticks start + k hours that fall before end."""
    return F.ceil((F.unix_seconds(end) - F.unix_seconds(start)) / F.lit(float(HOUR))).cast("bigint")


def floor_hour(secs: Column) -> Column:
    return secs - F.pmod(secs, F.lit(HOUR))


def ceil_hour(secs: Column) -> Column:
    return secs + F.pmod(-secs, F.lit(HOUR))


def with_clamped_window(df: DataFrame) -> DataFrame:
    """Replaces the window by the data range when the two do not meet.

    Needs `window_start`, `window_end`, `data_min`, `data_max`. The tests are
    strict: a window ending exactly at the first sample is kept. Adds
    `clamped`, plus `ws`/`we`, the final bounds in epoch seconds.
    """
    clamped = (F.col("window_end") < F.col("data_min")) | (F.col("window_start") > F.col("data_max"))
    clamped = F.coalesce(clamped, F.lit(False))
    lo = floor_hour(F.unix_seconds("data_min"))
    hi = ceil_hour(F.unix_seconds("data_max")) + F.lit(HOUR)
    return df.withColumns(
        {
            "clamped": clamped,
            "ws": F.when(clamped, lo).otherwise(F.unix_seconds("window_start")),
            "we": F.when(clamped, hi).otherwise(F.unix_seconds("window_end")),
        }
    ).withColumns(
        {
            "window_start": F.timestamp_seconds("ws"),
            "window_end": F.timestamp_seconds("we"),
        }
    )


def n_ticks(ws: Column, we: Column) -> Column:
    return F.ceil((we - ws) / F.lit(float(HOUR))).cast("bigint")


def explode_ticks(df: DataFrame) -> DataFrame:
    """One row per grid tick k of each (ws, we) row; adds `k` and `t`."""
    n = n_ticks(F.col("ws"), F.col("we"))
    seq = F.when(n > 0, F.sequence(F.lit(0).cast("bigint"), n - 1))
    return df.withColumn("k", F.explode(seq)).withColumn("t", F.col("ws") + F.col("k") * F.lit(HOUR))
