"""Reference SQL (DuckDB) of the week outlook and the queries built on it.

An independent restatement of the grading plan: each watch's snapshot fetch
by a correlated max, its week through ICU time zones, the clamp, the grid as
a range, interpolation through two ASOF joins (latest sample at or before a
tick, earliest at or after it), the mean across models, grades and spans by
gaps and islands. It follows the parse-pipeline CTEs of `parse_sql.py`.
"""

from __future__ import annotations

from swellgrade.plans.parse_sql import PARSE_CTES, _first_name

_VARS = [
    "wave_height_m",
    "wave_period_s",
    "wind_speed_kmh",
    "wind_gust_kmh",
    "precipitation_mm",
    "temperature_c",
    "cloud_cover_pct",
]
# App preset and form limits per variable: (lo, hi, min, max).
_PRESET = {
    "wave_height_m": (0.0, 1.6, 0.0, 10.0),
    "wave_period_s": (0.0, 12.0, 0.0, 30.0),
    "wind_speed_kmh": (0.0, 20.0, 0.0, 100.0),
    "wind_gust_kmh": (0.0, 25.0, 0.0, 100.0),
    "precipitation_mm": (0.0, 2.0, 0.0, 50.0),
    "temperature_c": (12.0, 35.0, -10.0, 50.0),
    "cloud_cover_pct": (0.0, 100.0, 0.0, 100.0),
}
_SPOT_ID = "regexp_extract(regexp_replace(spot_url, '/+$', ''), '[^/]*$')"


def _in(v: str, lo: str, hi: str) -> str:
    return f"coalesce({v} IS NOT NULL AND {lo} <= {v} AND {v} <= {hi}, false)"


def _dev(v: str, lo: str, hi: str) -> str:
    inside = f"({lo} <= {v} AND {v} <= {hi})"
    return (
        f"CASE WHEN {v} IS NULL THEN 'inf'::DOUBLE WHEN {hi} - {lo} <= 0 THEN "
        f"CASE WHEN {inside} THEN 0.0::DOUBLE ELSE 'inf'::DOUBLE END WHEN {inside} THEN 0.0::DOUBLE "
        f"WHEN {v} > {hi} THEN ({v} - {hi}) / ({hi} - {lo}) ELSE ({lo} - {v}) / ({hi} - {lo}) END"
    )


_n_present = " + ".join(f"CAST(m_{v} IS NOT NULL AS INTEGER)" for v in _VARS)
_n_ok = " + ".join(f"CAST({_in(f'm_{v}', f'lo_{v}', f'hi_{v}')} AS INTEGER)" for v in _VARS)
_miss = ", ".join(
    f"CASE WHEN m_{v} IS NOT NULL AND NOT {_in(f'm_{v}', f'lo_{v}', f'hi_{v}')} THEN {_dev(f'm_{v}', f'lo_{v}', f'hi_{v}')} END"
    for v in _VARS
)
_range_cols = ", ".join(
    f"coalesce(max(CASE WHEN variable = '{v}' THEN lo END), {_PRESET[v][0]}::DOUBLE) AS lo_{v}, "
    f"coalesce(max(CASE WHEN variable = '{v}' THEN hi END), {_PRESET[v][1]}::DOUBLE) AS hi_{v}"
    for v in _VARS
)

# Subjects graded like a watch: (watch_id, profile_id, requested_at,
# week_from, spot_id). A NULL profile_id takes the app preset.
WATCH_SUBJECTS = f"SELECT watch_id, profile_id, requested_at, week_from, {_SPOT_ID} AS spot_id FROM watches"
AS_OF = "TIMESTAMPTZ '2026-04-12 12:00:00+00'"
PAIR_SUBJECTS = f"""
    SELECT row_number() OVER (ORDER BY spot_id, profile_id) AS watch_id, profile_id,
           {AS_OF} AS requested_at, NULL::TIMESTAMP AS week_from, spot_id
    FROM (SELECT DISTINCT {_SPOT_ID} AS spot_id, profile_id FROM watches)
"""
FETCH_SUBJECTS = """
    SELECT row_number() OVER (ORDER BY spot_id, fetched_at) AS watch_id, NULL::VARCHAR AS profile_id,
           fetched_at AS requested_at, NULL::TIMESTAMP AS week_from, spot_id
    FROM (SELECT DISTINCT spot_id, fetched_at FROM forecast)
"""


def grading_ctes(subjects: str) -> str:
    """The parse CTEs, then everything up to graded ticks and spans of the
    given subjects."""
    return PARSE_CTES + f""",
reg AS (
    SELECT {_SPOT_ID} AS spot_id, time_zone FROM spots
),
zones AS (SELECT spot_id, coalesce(min(time_zone), 'Europe/Lisbon') AS zone FROM reg GROUP BY spot_id),
fetches AS (SELECT DISTINCT spot_id, fetched_at FROM r),
w AS ({subjects}),
wz AS (
    SELECT w.*, coalesce(z.zone, 'Europe/Lisbon') AS zone,
           (SELECT max(f.fetched_at) FROM fetches f WHERE f.spot_id = w.spot_id AND f.fetched_at <= w.requested_at) AS fetched_at
    FROM w LEFT JOIN zones z USING (spot_id)
),
win AS (
    SELECT *, CASE WHEN week_from IS NULL THEN date_trunc('day', timezone(zone, requested_at))
                   ELSE date_trunc('hour', week_from) END AS start_local
    FROM wz
),
win2 AS (
    SELECT *, timezone(zone, start_local) AS w_start, timezone(zone, start_local + INTERVAL 7 DAY) AS w_end FROM win
),
prof_rows AS (SELECT DISTINCT profile_id, variable, lo, hi FROM profiles),
ranges AS (SELECT profile_id, {_range_cols} FROM prof_rows GROUP BY profile_id),
ext AS (
    SELECT spot_id, fetched_at, min(ts) AS data_min, max(ts) AS data_max FROM forecast GROUP BY spot_id, fetched_at
),
cl AS (
    SELECT win2.*, ext.data_min, ext.data_max,
           coalesce(win2.w_end < ext.data_min OR win2.w_start > ext.data_max, false) AS clamped
    FROM win2 JOIN ext ON ext.spot_id = win2.spot_id AND ext.fetched_at = win2.fetched_at
),
subjects AS (
    SELECT cl.*,
           CASE WHEN clamped THEN CAST(floor((epoch_us(data_min) // 1000000) / 3600) * 3600 AS BIGINT)
                ELSE epoch_us(w_start) // 1000000 END AS ws,
           CASE WHEN clamped THEN CAST(ceil((epoch_us(data_max) // 1000000) / 3600) * 3600 + 3600 AS BIGINT)
                ELSE epoch_us(w_end) // 1000000 END AS we,
           {", ".join(f"coalesce(rg.lo_{v}, {_PRESET[v][0]}::DOUBLE) AS lo_{v}, coalesce(rg.hi_{v}, {_PRESET[v][1]}::DOUBLE) AS hi_{v}" for v in _VARS)}
    FROM cl LEFT JOIN ranges rg USING (profile_id)
),
ticks AS (
    SELECT s.watch_id, s.spot_id, s.fetched_at, s.zone, g.k, s.ws + 3600 * g.k AS t
    FROM subjects s, range(CAST(ceil((s.we - s.ws) / 3600.0) AS BIGINT)) AS g(k)
),
unp AS (
    UNPIVOT (SELECT spot_id, fetched_at, model, epoch_us(ts) // 1000000 AS t, {", ".join(_VARS)} FROM forecast WHERE ts IS NOT NULL)
    ON {", ".join(_VARS)} INTO NAME variable VALUE value
),
samples AS MATERIALIZED (
    SELECT spot_id, fetched_at, model, variable, t, avg(value) AS value FROM unp
    WHERE value IS NOT NULL
      AND (spot_id, fetched_at) IN (SELECT DISTINCT spot_id, fetched_at FROM subjects)
    GROUP BY spot_id, fetched_at, model, variable, t
),
series AS (SELECT DISTINCT spot_id, fetched_at, model, variable FROM samples),
tick_series AS MATERIALIZED (
    SELECT ticks.*, series.model, series.variable FROM ticks JOIN series USING (spot_id, fetched_at)
),
before AS (
    SELECT ts_.*, s.t AS t0, s.value AS v0 FROM tick_series ts_ ASOF JOIN samples s
    ON ts_.spot_id = s.spot_id AND ts_.fetched_at = s.fetched_at AND ts_.model = s.model
       AND ts_.variable = s.variable AND ts_.t >= s.t
),
interp AS MATERIALIZED (
    SELECT b.*, s.t AS t1, s.value AS v1,
           CASE WHEN b.t0 = b.t THEN b.v0
                ELSE (s.value - b.v0) / ((s.t - b.t0) * 1e9) * ((b.t - b.t0) * 1e9) + b.v0 END AS value
    FROM before b ASOF JOIN samples s
    ON b.spot_id = s.spot_id AND b.fetched_at = s.fetched_at AND b.model = s.model
       AND b.variable = s.variable AND b.t <= s.t
),
per_var AS (
    SELECT watch_id, k, variable,
           list_reduce(
               list_transform(list(value ORDER BY model), lambda v: struct_pack(s := v, c := 0.0::DOUBLE)),
               lambda acc, x: struct_pack(s := acc.s + (x.s - acc.c), c := ((acc.s + (x.s - acc.c)) - acc.s) - (x.s - acc.c))
           ).s / count(*) AS mean
    FROM interp GROUP BY watch_id, k, variable
),
n_mod AS (SELECT watch_id, k, count(DISTINCT model)::INTEGER AS n_models FROM interp GROUP BY watch_id, k),
means AS (
    SELECT t_.watch_id, t_.k, t_.t,
           {", ".join(f"max(p.mean) FILTER (WHERE p.variable = '{v}') AS m_{v}" for v in _VARS)},
           coalesce(any_value(n.n_models), 0)::INTEGER AS n_models
    FROM ticks t_
    LEFT JOIN per_var p ON p.watch_id = t_.watch_id AND p.k = t_.k
    LEFT JOIN n_mod n ON n.watch_id = t_.watch_id AND n.k = t_.k
    GROUP BY t_.watch_id, t_.k, t_.t
),
graded AS (
    SELECT m.*, s.zone, s.spot_id, s.profile_id, s.ws,
           {", ".join(f"s.lo_{v}, s.hi_{v}" for v in _VARS)},
           ({_n_present})::INTEGER AS n_present,
           ({_n_ok})::INTEGER AS n_ok
    FROM means m JOIN subjects s USING (watch_id)
),
graded_hours AS MATERIALIZED (
    SELECT *, CASE WHEN n_present = 0 THEN 'red' WHEN n_ok = n_present THEN 'green'
                   WHEN n_ok = n_present - 1 AND greatest({_miss}) <= 0.2::DOUBLE THEN 'yellow'
                   ELSE 'red' END AS status
    FROM graded
),
runs AS (
    SELECT *, k - row_number() OVER (PARTITION BY watch_id, status ORDER BY k) AS run FROM graded_hours
),
spans AS (
    SELECT watch_id, any_value(spot_id) AS spot_id, any_value(profile_id) AS profile_id, any_value(zone) AS zone,
           status, to_timestamp(any_value(ws) + 3600 * min(k)) AS span_start,
           to_timestamp(any_value(ws) + 3600 * (max(k) + 1)) AS span_end,
           (max(k) - min(k) + 1)::INTEGER AS hours
    FROM runs GROUP BY watch_id, status, run
)
"""


GRADING_CTES = grading_ctes(WATCH_SUBJECTS)

WEEKLY_OUTLOOK_SQL = GRADING_CTES + """
SELECT watch_id, spot_id, profile_id, span_start, span_end,
       timezone(zone, span_start) AS span_start_local, timezone(zone, span_end) AS span_end_local, status, hours
FROM spans
"""
STATUS_SPANS_SQL = GRADING_CTES + """
SELECT watch_id, span_start, span_end,
       timezone(zone, span_start) AS span_start_local, timezone(zone, span_end) AS span_end_local, status, hours
FROM spans
"""
CLAMP_WINDOW_SQL = GRADING_CTES + """
SELECT watch_id, data_min, data_max, to_timestamp(ws) AS window_start, to_timestamp(we) AS window_end, clamped,
       CAST(ceil((we - ws) / 3600.0) AS BIGINT) AS grid_hours
FROM subjects
"""
HOURLY_GRID_SQL = GRADING_CTES + """
SELECT watch_id, to_timestamp(t) AS ts, k::INTEGER AS k, timezone(zone, to_timestamp(t)) AS tick_local FROM ticks
"""
INTERPOLATE_HOURLY_SQL = GRADING_CTES + """
SELECT watch_id, model, variable, to_timestamp(t) AS ts, value FROM interp
"""
ENSEMBLE_MEAN_SQL = GRADING_CTES + f"""
SELECT watch_id, to_timestamp(t) AS ts, {", ".join(f"m_{v} AS {v}" for v in _VARS)}, n_models FROM means
"""
CLASSIFY_HOURS_SQL = GRADING_CTES + """
SELECT watch_id, to_timestamp(t) AS ts, n_present, n_ok, status FROM graded_hours
"""
_long = " UNION ALL ".join(
    f"SELECT watch_id, to_timestamp(t) AS ts, '{v}' AS variable, m_{v} AS value, lo_{v} AS lo, hi_{v} AS hi FROM graded_hours"
    for v in _VARS
)
WITH_RANGES_SQL = GRADING_CTES + f"""
, long AS ({_long})
SELECT watch_id, ts, variable, value, lo, hi, {_in('value', 'lo', 'hi')} AS in_range FROM long
"""
RANGE_DEVIATION_SQL = GRADING_CTES + f"""
, long AS ({_long})
SELECT watch_id, ts, variable, {_dev('value', 'lo', 'hi')} AS deviation FROM long
"""
DAILY_OUTLOOK_SQL = GRADING_CTES + """
, d AS (SELECT watch_id, CAST(timezone(zone, to_timestamp(t)) AS DATE) AS local_date, status FROM graded_hours)
SELECT watch_id, local_date,
       count(*) FILTER (WHERE status = 'green')::INTEGER AS green,
       count(*) FILTER (WHERE status = 'yellow')::INTEGER AS yellow,
       count(*) FILTER (WHERE status = 'red')::INTEGER AS red,
       count(*)::INTEGER AS hours,
       CASE WHEN count(*) FILTER (WHERE status = 'green') > 0 THEN 'green'
            WHEN count(*) FILTER (WHERE status = 'yellow') > 0 THEN 'yellow' ELSE 'red' END AS best_status
FROM d GROUP BY watch_id, local_date
"""
LONGEST_GREEN_SPAN_SQL = GRADING_CTES + """
, g AS (SELECT * FROM spans WHERE status = 'green'),
best AS (
    SELECT watch_id, arg_min(span_start, (-hours, span_start)) AS span_start,
           arg_min(span_end, (-hours, span_start)) AS span_end, max(hours) AS hours,
           count(*)::INTEGER AS green_spans, sum(hours)::INTEGER AS green_hours
    FROM g GROUP BY watch_id
)
SELECT watch_id, span_start, span_end, hours, green_spans, green_hours FROM best
"""
MODEL_SPREAD_SQL = GRADING_CTES + """
SELECT watch_id, to_timestamp(t) AS ts, variable, count(*)::INTEGER AS n_models,
       min(value) AS min_value, max(value) AS max_value, max(value) - min(value) AS spread,
       stddev_pop(value) AS std_pop
FROM interp GROUP BY watch_id, t, variable
"""
GOOD_HOURS_REPORT_SQL = GRADING_CTES + f"""
SELECT s.watch_id, f.response_id, f.pos, timezone(s.zone, f.ts) AS local_time, f.model,
       {", ".join(f"f.{v}" for v in _VARS)}
FROM subjects s JOIN forecast f ON f.spot_id = s.spot_id AND f.fetched_at = s.fetched_at
WHERE {" AND ".join(_in(f"f.{v}", f"s.lo_{v}", f"s.hi_{v}") for v in _VARS)}
"""
FORECAST_WINDOW_SQL = f"""
WITH reg AS (SELECT {_SPOT_ID} AS spot_id, time_zone FROM spots),
zones AS (SELECT spot_id, coalesce(min(time_zone), 'Europe/Lisbon') AS zone FROM reg GROUP BY spot_id),
w AS (SELECT watch_id, requested_at, week_from, {_SPOT_ID} AS spot_id FROM watches),
win AS (
    SELECT w.*, coalesce(z.zone, 'Europe/Lisbon') AS zone FROM w LEFT JOIN zones z USING (spot_id)
),
win2 AS (
    SELECT *, CASE WHEN week_from IS NULL THEN date_trunc('day', timezone(zone, requested_at))
                   ELSE date_trunc('hour', week_from) END AS start_local
    FROM win
)
SELECT watch_id, spot_id, zone, timezone(zone, start_local) AS window_start,
       timezone(zone, start_local + INTERVAL 7 DAY) AS window_end,
       CAST(ceil((epoch_us(timezone(zone, start_local + INTERVAL 7 DAY)) - epoch_us(timezone(zone, start_local))) / 3600000000.0) AS INTEGER) AS grid_hours
FROM win2
"""

GRADING_QUERIES: dict[str, str] = {
    "weekly_outlook": WEEKLY_OUTLOOK_SQL,
    "status_spans": STATUS_SPANS_SQL,
    "clamp_window": CLAMP_WINDOW_SQL,
    "hourly_grid": HOURLY_GRID_SQL,
    "interpolate_hourly": INTERPOLATE_HOURLY_SQL,
    "ensemble_mean": ENSEMBLE_MEAN_SQL,
    "classify_hours": CLASSIFY_HOURS_SQL,
    "with_ranges": WITH_RANGES_SQL,
    "range_deviation": RANGE_DEVIATION_SQL,
    "daily_outlook": DAILY_OUTLOOK_SQL,
    "longest_green_span": LONGEST_GREEN_SPAN_SQL,
    "model_spread": MODEL_SPREAD_SQL,
    "good_hours_report": GOOD_HOURS_REPORT_SQL,
    "forecast_window": FORECAST_WINDOW_SQL,
}

REFRESH_SUBJECTS = f"""
    SELECT row_number() OVER (ORDER BY p.spot_id, p.profile_id) AS watch_id, p.profile_id,
           nf.fetched_at AS requested_at, NULL::TIMESTAMP AS week_from, p.spot_id
    FROM (SELECT DISTINCT {_SPOT_ID} AS spot_id, profile_id FROM watches) p
    JOIN (SELECT spot_id, max(fetched_at) AS fetched_at FROM responses GROUP BY spot_id) nf USING (spot_id)
"""
# Each watched pair at each of its spot's two newest fetches with rows.
ALERT_SUBJECTS = f"""
    SELECT row_number() OVER (ORDER BY p.spot_id, p.profile_id, f.fetched_at) AS watch_id, p.profile_id,
           f.fetched_at AS requested_at, NULL::TIMESTAMP AS week_from, p.spot_id
    FROM (SELECT DISTINCT {_SPOT_ID} AS spot_id, profile_id FROM watches) p
    JOIN (
        SELECT spot_id, fetched_at FROM (
            SELECT spot_id, fetched_at, row_number() OVER (PARTITION BY spot_id ORDER BY fetched_at DESC) AS rk
            FROM (SELECT DISTINCT spot_id, fetched_at FROM forecast)
        ) WHERE rk <= 2
    ) f USING (spot_id)
"""

OUTLOOK_SQL = grading_ctes(PAIR_SUBJECTS) + """
SELECT spot_id, profile_id, span_start, span_end, status, hours FROM spans
"""
BEST_SPOTS_PER_PROFILE_SQL = grading_ctes(PAIR_SUBJECTS) + """
, totals AS (
    SELECT profile_id, spot_id,
           coalesce(sum(hours) FILTER (WHERE status = 'green'), 0)::INTEGER AS green_hours,
           coalesce(sum(hours) FILTER (WHERE status = 'yellow'), 0)::INTEGER AS yellow_hours
    FROM spans GROUP BY profile_id, spot_id
), ranked AS (
    SELECT *, row_number() OVER (PARTITION BY profile_id ORDER BY green_hours DESC, yellow_hours DESC, spot_id) AS rk
    FROM totals
)
SELECT profile_id, rk::INTEGER AS rank, spot_id, green_hours, yellow_hours FROM ranked WHERE rk <= 3
"""
BACKFILL_GRADES_SQL = grading_ctes(FETCH_SUBJECTS) + """
SELECT s.spot_id, s.fetched_at, to_timestamp(h.t) AS ts, h.status
FROM graded_hours h JOIN subjects s USING (watch_id)
"""
SPOT_WEEK_HEATMAP_SQL = grading_ctes(PAIR_SUBJECTS) + """
, h AS (
    SELECT s.spot_id, g.watch_id, g.status, CAST(timezone(g.zone, to_timestamp(g.t)) AS DATE) AS local_date
    FROM graded_hours g JOIN subjects s USING (watch_id)
)
SELECT spot_id, local_date, count(DISTINCT watch_id) AS profiles,
       count(*) FILTER (WHERE status = 'green') AS green_hours,
       count(*) FILTER (WHERE status = 'yellow') AS yellow_hours,
       count(*) FILTER (WHERE status = 'red') AS red_hours
FROM h GROUP BY spot_id, local_date
"""
USUAL_GOOD_HOURS_SQL = grading_ctes(FETCH_SUBJECTS) + """
, h AS (
    SELECT s.spot_id, g.status, g.t, hour(timezone(g.zone, to_timestamp(g.t))) AS local_hour
    FROM graded_hours g JOIN subjects s USING (watch_id)
    WHERE to_timestamp(g.t) >= s.fetched_at
    QUALIFY row_number() OVER (PARTITION BY s.spot_id, g.t ORDER BY s.fetched_at DESC) = 1
)
SELECT spot_id, local_hour::INTEGER AS local_hour,
       count(*) FILTER (WHERE status = 'green') AS green,
       count(*) FILTER (WHERE status = 'yellow') AS yellow,
       count(*) FILTER (WHERE status = 'red') AS red,
       count(*) FILTER (WHERE status = 'green') / count(*) AS green_share
FROM h GROUP BY spot_id, local_hour
"""
REFRESH_OUTLOOK_SQL = grading_ctes(REFRESH_SUBJECTS) + """
SELECT sp.spot_id, sp.profile_id, s.fetched_at, sp.span_start, sp.span_end, sp.status, sp.hours
FROM spans sp JOIN subjects s USING (watch_id)
"""
STATUS_CHANGE_ALERTS_SQL = grading_ctes(ALERT_SUBJECTS) + """
, g AS (
    SELECT s.spot_id, s.profile_id, s.fetched_at, h.t, h.status,
           dense_rank() OVER (PARTITION BY s.spot_id, s.profile_id ORDER BY s.fetched_at DESC) AS rk
    FROM graded_hours h JOIN subjects s USING (watch_id)
)
SELECT n.spot_id, n.profile_id, n.fetched_at, o.fetched_at AS prev_fetched_at, to_timestamp(n.t) AS ts,
       o.status AS old_status, n.status AS new_status
FROM g n JOIN g o ON n.spot_id = o.spot_id AND n.profile_id = o.profile_id AND n.t = o.t AND n.rk = 1 AND o.rk = 2
WHERE n.status <> o.status
"""
SNAPSHOT_REVISIONS_SQL = grading_ctes(FETCH_SUBJECTS) + """
, long AS (
    UNPIVOT (SELECT s.spot_id, s.fetched_at, m.t, """ + ", ".join(f"m.m_{v} AS {v}" for v in _VARS) + """
             FROM means m JOIN subjects s USING (watch_id))
    ON """ + ", ".join(_VARS) + """ INTO NAME variable VALUE value
), fr AS (
    SELECT spot_id, fetched_at, lag(fetched_at) OVER (PARTITION BY spot_id ORDER BY fetched_at) AS prev_fetched_at
    FROM (SELECT DISTINCT spot_id, fetched_at FROM subjects)
)
SELECT c.spot_id, c.fetched_at, fr.prev_fetched_at, to_timestamp(c.t) AS ts, c.variable,
       p.value AS prev_value, c.value, c.value - p.value AS delta
FROM long c
JOIN fr ON fr.spot_id = c.spot_id AND fr.fetched_at = c.fetched_at
JOIN long p ON p.spot_id = c.spot_id AND p.fetched_at = fr.prev_fetched_at AND p.t = c.t AND p.variable = c.variable
WHERE c.value IS NOT NULL AND p.value IS NOT NULL
"""
NEXT_GOOD_WINDOW_SQL = GRADING_CTES + """
, cand AS (
    SELECT sp.*, w.requested_at FROM spans sp JOIN watches w USING (watch_id)
    WHERE sp.status = 'green' AND sp.hours >= 3 AND sp.span_end > w.requested_at
), first_ AS (
    SELECT *, row_number() OVER (PARTITION BY watch_id ORDER BY span_start) AS rn FROM cand
)
SELECT watch_id, span_start, span_end, hours, greatest(span_start, requested_at) AS usable_from,
       (epoch_us(span_end) - epoch_us(greatest(span_start, requested_at))) / 3600000000.0 AS usable_hours
FROM first_ WHERE rn = 1
"""
UNSERVED_WATCHES_SQL = GRADING_CTES + """
, flags AS (
    SELECT wz.watch_id, wz.spot_id,
           wz.spot_id IN (SELECT spot_id FROM reg) AS spot_known,
           wz.fetched_at IS NOT NULL AS has_fetch,
           EXISTS (SELECT 1 FROM forecast f WHERE f.spot_id = wz.spot_id AND f.fetched_at = wz.fetched_at) AS has_rows,
           wz.profile_id IN (SELECT profile_id FROM profiles) AS profile_known
    FROM wz
)
SELECT watch_id, spot_id,
       CASE WHEN NOT spot_known THEN 'unknown_spot' WHEN NOT has_fetch THEN 'no_fetch'
            WHEN NOT has_rows THEN 'no_rows' ELSE 'unknown_profile' END AS reason
FROM flags
WHERE NOT (has_rows AND profile_known)
"""
CALENDAR_LABELS_SQL = GRADING_CTES + """
, tl AS (SELECT watch_id, to_timestamp(t) AS ts, timezone(zone, to_timestamp(t)) AS tick_local FROM ticks)
SELECT watch_id, ts, tick_local, strftime(tick_local, '%H') || 'h' AS hour_label,
       hour(tick_local) % 3 = 0 AS major,
       CASE WHEN tick_local = date_trunc('day', tick_local) THEN strftime(tick_local, '%a %m/%d') END AS day_label,
       min(date_trunc('day', tick_local)) OVER (PARTITION BY watch_id) AS axis_start,
       max(CASE WHEN tick_local = date_trunc('day', tick_local) THEN tick_local
                ELSE date_trunc('day', tick_local) + INTERVAL 1 DAY END) OVER (PARTITION BY watch_id) AS axis_end
FROM tl
"""

_ZONES = f"""
, zreg AS (SELECT {_SPOT_ID} AS spot_id, time_zone FROM spots),
zz AS (SELECT spot_id, coalesce(min(time_zone), 'Europe/Lisbon') AS zone FROM zreg GROUP BY spot_id),
fz AS (SELECT f.*, coalesce(zz.zone, 'Europe/Lisbon') AS zone FROM forecast f LEFT JOIN zz USING (spot_id))
"""
WITH_LOCAL_TIME_SQL = PARSE_CTES + _ZONES + """
SELECT response_id, pos, ts, zone, timezone(zone, ts) AS local_time FROM fz
"""
_APP_PASS = " AND ".join(
    f"coalesce({v} IS NOT NULL AND {_PRESET[v][0]}::DOUBLE <= {v} AND {v} <= {_PRESET[v][1]}::DOUBLE, false)" for v in _VARS
)
GOOD_HOURS_SQL = PARSE_CTES + _ZONES + f"""
SELECT response_id, pos, spot_id, timezone(zone, ts) AS local_time, model, {", ".join(_VARS)}
FROM fz WHERE {_APP_PASS}
"""
CURRENT_FORECAST_UPSERT_SQL = PARSE_CTES + f"""
, cur AS (SELECT spot_id, max(fetched_at) AS fetched_at FROM accepted GROUP BY spot_id)
SELECT f.response_id, f.pos, f.spot_id, f.fetched_at, f.model_id, f.model, f.ts, {", ".join(f"f.{v}" for v in _VARS)}
FROM forecast f JOIN cur ON cur.spot_id = f.spot_id AND cur.fetched_at = f.fetched_at
"""
GRADING_QUERIES.update(
    {
        "outlook": OUTLOOK_SQL,
        "best_spots_per_profile": BEST_SPOTS_PER_PROFILE_SQL,
        "spot_week_heatmap": SPOT_WEEK_HEATMAP_SQL,
        "next_good_window": NEXT_GOOD_WINDOW_SQL,
        "unserved_watches": UNSERVED_WATCHES_SQL,
        "calendar_labels": CALENDAR_LABELS_SQL,
        "with_local_time": WITH_LOCAL_TIME_SQL,
        "good_hours": GOOD_HOURS_SQL,
    }
)

_SPOT_NAMES = f"""
, all_fetches AS (SELECT DISTINCT spot_id, fetched_at FROM r),
ov AS (
    SELECT spot_id, min(name_override) FILTER (WHERE length(name_override) > 0) AS name_override
    FROM (SELECT {_SPOT_ID} AS spot_id, name_override FROM spots) GROUP BY spot_id
),
first_acc AS (
    SELECT spot_id, fetched_at, arg_min(body, (request_pos, response_id)) AS body
    FROM classified WHERE outcome = 'accepted' GROUP BY spot_id, fetched_at
),
named AS (SELECT spot_id, fetched_at, {_first_name(["spot_name", "spot", "location", "name", "spot_name_long"])} AS payload_name FROM first_acc),
spot_names AS (
    SELECT f.spot_id, f.fetched_at, coalesce(ov.name_override, named.payload_name, 'Spot ' || f.spot_id) AS spot_name,
           CASE WHEN ov.name_override IS NOT NULL THEN 'override'
                WHEN named.payload_name IS NOT NULL THEN 'payload' ELSE 'default' END AS source
    FROM all_fetches f
    LEFT JOIN named ON named.spot_id = f.spot_id AND named.fetched_at = f.fetched_at
    LEFT JOIN ov ON ov.spot_id = f.spot_id
),
watch_names AS (
    SELECT wz.watch_id, coalesce(sn.spot_name, ov.name_override, 'Spot ' || wz.spot_id) AS spot_name
    FROM wz
    LEFT JOIN spot_names sn ON sn.spot_id = wz.spot_id AND sn.fetched_at = wz.fetched_at
    LEFT JOIN ov ON ov.spot_id = wz.spot_id
)
"""
RESOLVE_SPOT_NAMES_SQL = GRADING_CTES + _SPOT_NAMES + """
SELECT spot_id, fetched_at, spot_name, source FROM spot_names
"""
WRITE_RESULTS_SQL = GRADING_CTES + _SPOT_NAMES + """
SELECT 'forecast_' || replace(lower(wn.spot_name), ' ', '_') AS file_stem,
       sp.watch_id, sp.spot_id, sp.profile_id, sp.span_start, sp.span_end,
       timezone(sp.zone, sp.span_start) AS span_start_local, timezone(sp.zone, sp.span_end) AS span_end_local,
       sp.status, sp.hours
FROM spans sp JOIN watch_names wn USING (watch_id)
"""
_GOOD = " AND ".join(_in(f"f.{v}", f"s.lo_{v}", f"s.hi_{v}") for v in _VARS)
FORECAST_CHECK_RUN_SQL = GRADING_CTES + _SPOT_NAMES + f"""
, snap_rows AS (
    SELECT spot_id, fetched_at, count(*) AS n FROM forecast GROUP BY spot_id, fetched_at
), good AS (
    SELECT s.watch_id, count(*) AS n
    FROM subjects s JOIN forecast f ON f.spot_id = s.spot_id AND f.fetched_at = s.fetched_at
    WHERE {_GOOD} GROUP BY s.watch_id
), grades AS (
    SELECT watch_id,
           count(*) FILTER (WHERE status = 'green') AS green, count(*) FILTER (WHERE status = 'yellow') AS yellow,
           count(*) FILTER (WHERE status = 'red') AS red
    FROM graded_hours GROUP BY watch_id
), nspans AS (SELECT watch_id, count(*) AS n FROM spans GROUP BY watch_id)
SELECT wz.watch_id, wz.spot_id, wn.spot_name,
       coalesce(sr.n, 0) > 0 AS data_found,
       coalesce(sr.n, 0)::BIGINT AS forecast_rows,
       coalesce(good.n, 0)::BIGINT AS good_rows,
       coalesce(grades.green, 0)::INTEGER AS green_hours,
       coalesce(grades.yellow, 0)::INTEGER AS yellow_hours,
       coalesce(grades.red, 0)::INTEGER AS red_hours,
       coalesce(nspans.n, 0)::INTEGER AS spans,
       'forecast_' || replace(lower(wn.spot_name), ' ', '_') AS file_stem
FROM wz
JOIN watch_names wn USING (watch_id)
LEFT JOIN snap_rows sr ON sr.spot_id = wz.spot_id AND sr.fetched_at = wz.fetched_at
LEFT JOIN good USING (watch_id)
LEFT JOIN grades USING (watch_id)
LEFT JOIN nspans USING (watch_id)
"""
_MODELS = """
, snap_models AS (
    SELECT DISTINCT s.watch_id, f.model
    FROM subjects s JOIN forecast f ON f.spot_id = s.spot_id AND f.fetched_at = s.fetched_at
)
"""
ALIGN_TO_GRID_SQL = GRADING_CTES + _MODELS + f"""
, wide AS (
    SELECT watch_id, k, model, {", ".join(f"max(value) FILTER (WHERE variable = '{v}') AS {v}" for v in _VARS)}
    FROM interp GROUP BY watch_id, k, model
)
SELECT t_.watch_id, sm.model, to_timestamp(t_.t) AS ts, {", ".join(f"wide.{v}" for v in _VARS)}
FROM ticks t_ JOIN snap_models sm USING (watch_id)
LEFT JOIN wide ON wide.watch_id = t_.watch_id AND wide.k = t_.k AND wide.model = sm.model
"""
MODEL_COVERAGE_SQL = GRADING_CTES + _MODELS + f"""
, vars(variable) AS (VALUES {", ".join(f"('{v}')" for v in _VARS)}),
cov AS (
    SELECT watch_id, model, variable, count(*) AS n, min(t) AS t_first, max(t) AS t_last
    FROM interp GROUP BY watch_id, model, variable
)
SELECT sm.watch_id, sm.model, vars.variable, coalesce(cov.n, 0)::INTEGER AS valued_hours,
       CAST(ceil((s.we - s.ws) / 3600.0) AS INTEGER) AS grid_hours,
       coalesce(cov.n, 0)::DOUBLE / CAST(ceil((s.we - s.ws) / 3600.0) AS DOUBLE) AS coverage,
       to_timestamp(cov.t_first) AS first_ts, to_timestamp(cov.t_last) AS last_ts
FROM snap_models sm CROSS JOIN vars
JOIN subjects s ON s.watch_id = sm.watch_id
LEFT JOIN cov ON cov.watch_id = sm.watch_id AND cov.model = sm.model AND cov.variable = vars.variable
"""
_mean_long = " UNION ALL ".join(
    f"SELECT watch_id, '{v}' AS variable, 'mean' AS kind, 'mean' AS series, t, m_{v} AS value FROM means WHERE m_{v} IS NOT NULL"
    for v in _VARS
)
COMPARISON_SERIES_SQL = GRADING_CTES + f"""
, rows_ AS (
    SELECT watch_id, variable, 'model' AS kind, model AS series, t, value FROM interp
    UNION ALL {_mean_long}
)
SELECT r_.watch_id, r_.variable, r_.kind, r_.series, to_timestamp(r_.t) AS ts,
       timezone(s.zone, to_timestamp(r_.t)) AS local_time, r_.value,
       CASE r_.variable {" ".join(f"WHEN '{v}' THEN s.lo_{v}" for v in _VARS)} END AS lo,
       CASE r_.variable {" ".join(f"WHEN '{v}' THEN s.hi_{v}" for v in _VARS)} END AS hi
FROM rows_ r_ JOIN subjects s USING (watch_id)
"""
GRADING_QUERIES.update(
    {
        "resolve_spot_names": RESOLVE_SPOT_NAMES_SQL,
        "align_to_grid": ALIGN_TO_GRID_SQL,
        "model_coverage": MODEL_COVERAGE_SQL,
        "comparison_series": COMPARISON_SERIES_SQL,
    }
)
