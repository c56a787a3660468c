"""Range tests, deviation, hour grades, status spans and the raw-row filter."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from swellgrade.config import GREEN, LIBRARY_PRESET, RED, VARIABLES, YELLOW

INF = float("inf")


def in_range_sql(value: str, lo: str, hi: str) -> str:
    """Inclusive test as SQL; a missing value or an inverted range never holds."""
    return f"coalesce({value} IS NOT NULL AND {lo} <= {value} AND {value} <= {hi}, false)"


def deviation_sql(value: str, lo: str, hi: str) -> str:
    """Distance outside the range relative to its width as SQL: 0 inside,
    +inf when the value is missing, or when the range is empty (width <= 0)
    and missed. Operations keep the order (value - hi) / (hi - lo)."""
    inside = f"({lo} <= {value} AND {value} <= {hi})"
    return (
        f"CASE WHEN {value} IS NULL THEN double('inf') "
        f"WHEN {hi} - {lo} <= 0 THEN CASE WHEN {inside} THEN 0.0D ELSE double('inf') END "
        f"WHEN {inside} THEN 0.0D "
        f"WHEN {value} > {hi} THEN ({value} - {hi}) / ({hi} - {lo}) "
        f"ELSE ({lo} - {value}) / ({hi} - {lo}) END"
    )


def _miss_sql(distance: str, lo: str, hi: str) -> str:
    """`deviation_sql` of a value that is outside its range by `distance`."""
    return f"CASE WHEN {hi} <= {lo} THEN double('inf') ELSE ({distance}) / ({hi} - {lo}) END"


def in_range(value: Column, lo: Column, hi: Column) -> Column:
    """Inclusive test; a missing value or an inverted range never holds."""
    return F.coalesce(value.isNotNull() & (lo <= value) & (value <= hi), F.lit(False))


def deviation(value: Column, lo: Column, hi: Column) -> Column:
    """Column form of `deviation_sql`."""
    width = hi - lo
    inside = (lo <= value) & (value <= hi)
    return (
        F.when(value.isNull(), F.lit(INF))
        .when(width <= 0, F.when(inside, F.lit(0.0)).otherwise(F.lit(INF)))
        .when(inside, F.lit(0.0))
        .when(value > hi, (value - hi) / width)
        .otherwise((lo - value) / width)
    )


def grade_columns(tolerance: float, mean_prefix: str = "") -> dict[str, Column]:
    """n_present, n_ok and status from mean columns and lo_/hi_ columns.

    Red when no variable is present; green when all present ones are in
    range; yellow when exactly one present variable misses by at most
    `tolerance` of its range width; red otherwise.
    """
    vals = [(f"`{mean_prefix}{v}`", f"`lo_{v}`", f"`hi_{v}`") for v in VARIABLES]
    n_present = " + ".join(f"CAST({m} IS NOT NULL AS INT)" for m, _, _ in vals)
    n_ok = " + ".join(f"CAST({in_range_sql(m, lo, hi)} AS INT)" for m, lo, hi in vals)
    # NULL for a variable that is missing or in range. Kept short: the grading method has to stay small enough to be compiled.
    misses = ", ".join(f"CASE WHEN {m} > {hi} THEN {_miss_sql(f'{m} - {hi}', lo, hi)} WHEN {m} < {lo} THEN {_miss_sql(f'{lo} - {m}', lo, hi)} END" for m, lo, hi in vals)
    tol = repr(float(tolerance))
    status = (
        f"CASE WHEN ({n_present}) = 0 THEN '{RED}' WHEN ({n_ok}) = ({n_present}) THEN '{GREEN}' "
        f"WHEN ({n_ok}) = ({n_present}) - 1 AND greatest({misses}) <= {tol}D THEN '{YELLOW}' ELSE '{RED}' END"
    )
    return {
        "n_present": F.expr(f"CAST({n_present} AS INT)"),
        "n_ok": F.expr(f"CAST({n_ok} AS INT)"),
        "status": F.expr(status),
    }


def status_spans(hours: DataFrame, keys: Sequence[str], carry: Sequence[str] = ()) -> DataFrame:
    """Maximal runs of equal status per subject (gaps and islands).

    `hours` has the subject keys, `ws`, `k` and `status`, one row per tick;
    `carry` columns depend on the subject alone and are passed through. When
    the input is hash-partitioned by a subset of the keys, the window and
    the grouping reuse that partitioning.
    """
    keys = list(keys)
    w = Window.partitionBy(*keys, "status").orderBy("k")
    runs = hours.withColumn("_run", F.col("k") - F.row_number().over(w))
    spans = runs.groupBy(*keys, "status", "_run").agg(
        F.min("k").alias("k_first"),
        F.max("k").alias("k_last"),
        F.first("ws").alias("ws"),
        *[F.first(c).alias(c) for c in carry],
    )
    return spans.select(
        *keys,
        *carry,
        F.timestamp_seconds(F.col("ws") + F.col("k_first") * 3600).alias("span_start"),
        F.timestamp_seconds(F.col("ws") + (F.col("k_last") + 1) * 3600).alias("span_end"),
        "status",
        (F.col("k_last") - F.col("k_first") + 1).cast("int").alias("hours"),
    )


def filter_conditions(forecast: DataFrame, ranges: dict[str, tuple[float, float]] | None = None) -> DataFrame:
    """Raw rows whose seven measures are all present and inside their
    inclusive ranges (library preset by default). No time window applies."""
    return forecast.filter(passes(ranges))


def passes(ranges: dict[str, tuple[float, float]] | None = None) -> Column:
    """Row test: all seven measures present and inside the given inclusive
    ranges. Variables without a range take that of the library preset."""
    ranges = LIBRARY_PRESET | (ranges or {})
    cond = " AND ".join(
        in_range_sql(f"`{v}`", f"{float(ranges[v][0])!r}D", f"{float(ranges[v][1])!r}D") for v in VARIABLES
    )
    return F.expr(cond)


def passes_ranges_columns() -> Column:
    """Row test against per-row lo_/hi_ columns (all seven present and inside)."""
    return F.expr(" AND ".join(in_range_sql(f"`{v}`", f"`lo_{v}`", f"`hi_{v}`") for v in VARIABLES))
