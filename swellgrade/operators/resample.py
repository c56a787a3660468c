"""Per-model hourly interpolation and the ensemble mean.

Several values at one time are averaged, and each sample row gets the samples
around it through windows partitioned by (fetch, model) - a partition never
holds more than one model's series, whatever the spot. The hours between two
rows are clipped to the grid window before they are exploded, so a long gap
never materialises hours outside the window.

A row carries all measures of a model's hour. They are only unpivoted for
reports that list them one by one.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from swellgrade.config import VARIABLES

HOUR = 3600
FETCH = ["spot_id", "fetched_at"]
GRID = FETCH + ["ws", "we"]


# A grid of a week has up to about ten models with 168 hours each.
GRIDS_PER_TASK = 300


def tasks_for(grids: DataFrame) -> int | None:
    """How many tasks interpolate a table of grids, which are counted; None if the planner may choose.

    The planner goes by the size of the samples, but the hours between them
    take many times as much memory. So tasks grow in number, not in size.
    """
    tasks = math.ceil(grids.count() / GRIDS_PER_TASK)
    # The join with the grids would move all samples again if there were fewer than this.
    return None if tasks <= 1 else max(tasks, int(grids.sparkSession.conf.get("spark.sql.shuffle.partitions")))


def samples(forecast: DataFrame, tasks: int | None = None) -> DataFrame:
    """(spot_id, fetched_at, model, t, measures), one row per distinct t
    (several values at one t averaged, NULLs skipped). Hash-partitioned by
    fetch, which the segment windows, the grid join and the mean all reuse;
    into as many `tasks` if given (see `tasks_for`)."""
    rows = forecast.filter(F.col("ts").isNotNull()).select(*FETCH, "model", F.unix_seconds("ts").alias("t"), *VARIABLES)
    return (
        (rows.repartition(tasks, *FETCH) if tasks else rows.repartition(*FETCH))
        .groupBy(*FETCH, "model", "t")
        .agg(*[F.avg(v).alias(v) for v in VARIABLES])
    )


def _measures(df: DataFrame) -> list[str]:
    return [c for c in df.columns if c in (*VARIABLES, "value")]


def segments(samples: DataFrame) -> DataFrame:
    """Each sample row with the time of the next one (`t1`, NULL for the last) and, per
    measure, the nearest samples that have it: `from_` at or before the row, `to_` after it.

    A series is a model's rows of one fetch, or those of one `variable` if there is such a column.
    """
    series = [*FETCH, *[c for c in ("model", "variable") if c in samples.columns]]
    w = f"(PARTITION BY {', '.join(series)} ORDER BY t)"
    given = {m: f"CASE WHEN `{m}` IS NOT NULL THEN named_struct('t', t, 'v', `{m}`) END" for m in _measures(samples)}
    near = [F.expr(f"last({x}) IGNORE NULLS OVER {w}").alias(f"from_{m}") for m, x in given.items()]
    near += [F.expr(f"lead({x}) IGNORE NULLS OVER {w}").alias(f"to_{m}") for m, x in given.items()]
    return samples.select(*series, F.col("t").alias("t0"), F.expr(f"lead(t) OVER {w}").alias("t1"), *near)


def _ceil_div_hour(x):
    return F.ceil(x / F.lit(float(HOUR))).cast("bigint")


def interpolate(segs: DataFrame, grids: DataFrame) -> DataFrame:
    """Time-linear values at grid ticks, between the nearest samples only.

    `grids` holds distinct (spot_id, fetched_at, ws, we). Output: grid key,
    series, k, t, measures; ticks without any value are left out. A tick equal
    to a sample takes it as is; a tick between two samples gets slope * elapsed
    + first value with the slope per nanosecond; ticks before the first or
    after the last sample get nothing.
    """
    measures = [c.removeprefix("from_") for c in segs.columns if c.startswith("from_")]
    series = [c for c in ("model", "variable") if c in segs.columns]
    ws, we, t0, t1 = F.col("ws"), F.col("we"), F.col("t0"), F.col("t1")
    # The hours from this row until the next; after the last row, only one that falls on it.
    until = F.least(F.coalesce(t1, t0 + 1), we)
    # The slopes are taken here, once per row and not once per hour.
    lines = segs.select(*FETCH, *series, "t0", "t1", *[F.expr(sql).alias(f"{name}_{m}") for m in measures for name, sql in _line_sql(m).items()])
    # Whether any measure has a value between this row and the next, and at the row itself.
    given = {"between": F.coalesce(*[f"slope_{m}" for m in measures]).isNotNull(), "sampled": F.expr(" OR ".join(f"coalesce(start_{m} = t0, false)" for m in measures))}
    ranged = lines.withColumns(given).join(grids, FETCH).withColumns({"k_lo": _ceil_div_hour(F.greatest(t0, ws) - ws), "k_hi": _ceil_div_hour(until - ws) - 1})
    # The times themselves are exploded: each of the measures below reads them twice.
    ticks = F.sequence(ws + F.col("k_lo") * HOUR, ws + F.col("k_hi") * HOUR, F.lit(HOUR).cast("bigint"))
    rows = ranged.filter("k_lo <= k_hi").withColumn("t", F.explode(ticks)).filter("between OR (sampled AND t = t0)")
    values = [F.expr(_value_sql(m)).alias(m) for m in measures]
    return rows.select(*GRID, *series, F.expr(f"(t - ws) DIV {HOUR}").alias("k"), "t", *values)


def _line_sql(measure: str) -> dict[str, str]:
    """The line through the samples around a row: its start, and its slope per nanosecond (NULL after the last sample)."""
    before, after = f"from_{measure}", f"to_{measure}"
    slope = f"({after}.v - {before}.v) / (CAST({after}.t - {before}.t AS DOUBLE) * 1e9D)"
    return {"start": f"{before}.t", "value": f"{before}.v", "slope": slope}


def _value_sql(measure: str) -> str:
    start, value, slope = (f"{name}_{measure}" for name in ("start", "value", "slope"))
    return f"CASE WHEN t = {start} THEN {value} ELSE {slope} * (CAST(t - {start} AS DOUBLE) * 1e9D) + {value} END"


def by_variable(values: DataFrame) -> DataFrame:
    """One row per variable (`variable`, `value`) instead of one column each; missing values are left out."""
    pairs = F.array(*[F.struct(F.lit(v).alias("variable"), F.col(v).alias("value")) for v in VARIABLES])
    return values.select(*[c for c in values.columns if c not in VARIABLES], F.inline(pairs)).filter("value IS NOT NULL")


def _ordered_mean_sql(rows: str, variable: str) -> str:
    """Mean of one variable over rows that are in model-name order, with
    compensated (Kahan) summation, so the result never depends on partitioning
    or task order; NULL when no model has a value."""
    # The running sum, its compensation and the number of values; an array is built much faster than a struct here.
    total = "(acc[0] + (x - acc[1]))"
    step = f"(acc, x) -> CASE WHEN x IS NULL THEN acc ELSE array({total}, ({total} - acc[0]) - (x - acc[1]), acc[2] + 1.0D) END"
    return f"aggregate({rows}.`{variable}`, array(0.0D, 0.0D, 0.0D), {step}, acc -> CASE WHEN acc[2] > 0 THEN acc[0] / acc[2] END)"


def ensemble(values: DataFrame, ticks: DataFrame) -> DataFrame:
    """Mean across models per grid tick and variable, every tick kept.

    `values` are interpolated rows, with a column per variable or a row per
    variable; `ticks` has the grid key, k and t. One aggregation local to the
    fetch partitioning gathers each tick's rows (at most one per model); the
    means are then computed in a fixed order, and n_models counts models valued
    at the tick.
    """
    if "variable" in values.columns:
        columns = [F.max(F.when(F.col("variable") == v, F.col("value"))).alias(v) for v in VARIABLES]
        values = values.groupBy(*GRID, "model", "k").agg(*columns)
    per_tick = values.groupBy(*GRID, "k").agg(F.sort_array(F.collect_list(F.struct("model", *VARIABLES))).alias("rows"))
    means = per_tick.select(*GRID, "k", *[F.expr(_ordered_mean_sql("rows", v)).alias(v) for v in VARIABLES], F.size("rows").alias("n_models"))
    out = ticks.join(means, GRID + ["k"], "left")
    return out.withColumn("n_models", F.coalesce("n_models", F.lit(0)).cast("int"))
