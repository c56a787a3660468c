"""Reference SQL (DuckDB) of the parse pipeline and the queries built on it.

One chain of common table expressions restates, independently of the Spark
plan, how landed responses become forecast rows: classification, alias
choice by key presence, null-free hour positions, valid time, cell cleaning,
unit conversion and model names. Each query's SQL is that chain followed by
its own final SELECT. The tests run it on DuckDB and compare with Spark.
"""

from __future__ import annotations

# Unicode white space at either end of a name (Python's str.strip set).
_WS = r"[\t\n\x{0B}\f\r\x{1C}-\x{1F} \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"
_DEC = r"^\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$"
_NAN = r"^\s*[+-]?[nN][aA][nN]\s*$"


def _strip(x: str) -> str:
    return f"regexp_replace({x}, '^{_WS}+|{_WS}+$', '', 'g')"


def _text(e: str) -> str:
    """Text of one JSON element: string content, JSON text otherwise."""
    return f"CASE json_type({e}) WHEN 'NULL' THEN NULL WHEN 'VARCHAR' THEN json_extract_string({e}, '$') ELSE {e}::VARCHAR END"


def _first_name(keys: list[str]) -> str:
    whens = " ".join(
        f"WHEN json_type(body, '$.{k}') = 'VARCHAR' AND length({_strip(f"json_extract_string(body, '$.{k}')")}) > 0 "
        f"THEN {_strip(f"json_extract_string(body, '$.{k}')")}"
        for k in keys
    )
    return f"CASE {whens} END"


def _series(keys: list[str]) -> str:
    whens = " ".join(f"WHEN json_exists(fc, '$.{k}') THEN json_extract(fc, '$.{k}[*]')" for k in keys)
    return f"[{_text('x')} FOR x IN CASE {whens} ELSE [] END]"


def _key(keys: list[str]) -> str:
    whens = " ".join(f"WHEN json_exists(fc, '$.{k}') THEN '{k}'" for k in keys)
    return f"CASE {whens} END"


_SERIES = {
    "wave_height_m": ["HTSGW"],
    "wave_period_s": ["PERPW"],
    "wind_speed_kmh": ["WINDSPD"],
    "wind_gust_kmh": ["GUST"],
    "precipitation_mm": ["APCP", "PRECIP", "RAIN", "PCPT", "APCP1"],
    "temperature_c": ["TMP", "TMPE"],
    "cloud_cover_pct": ["TCDC"],
}
_VARS = list(_SERIES)
_CLEAN = {v: v.replace("_kmh", "_kn") if v in ("wind_speed_kmh", "wind_gust_kmh") else v for v in _VARS}


def _cell(raw: str) -> tuple[str, str]:
    missing = f"({raw} IS NULL OR {raw} IN ('-', '', 'null') OR regexp_full_match({raw}, '{_NAN}'))"
    number = f"regexp_full_match({raw}, '{_DEC}')"
    return (
        f"CASE WHEN NOT {missing} AND {number} THEN TRY_CAST(trim({raw}) AS DOUBLE) END",
        f"(NOT {missing} AND NOT {number})",
    )


_cells = {v: _cell(f"raw_{v}") for v in _VARS}
_init_text = (
    "CASE json_type(fc, '$.initstamp') WHEN 'NULL' THEN NULL WHEN 'VARCHAR' THEN json_extract_string(fc, '$.initstamp') "
    "ELSE json_extract(fc, '$.initstamp')::VARCHAR END"
)

# The landed responses through classification, alias choice, hour positions,
# valid time and cell cleaning. Ends with CTEs `payloads`, `hours` (one row
# per remaining hour with raw cells, values and bad-cell list) and
# `forecast` (the typed forecast rows).
PARSE_CTES = f"""
WITH r AS (SELECT DISTINCT * FROM responses),
classified AS (
    SELECT r.*,
           CASE WHEN http_status IS NOT NULL AND http_status <> 200 THEN 'http_error'
                WHEN http_status IS NULL OR body IS NULL OR NOT json_valid(body) THEN 'error'
                WHEN json_type(body) <> 'OBJECT' OR NOT json_exists(body, '$.fcst') THEN 'no_data'
                ELSE 'accepted' END AS outcome
    FROM r
),
accepted AS (
    SELECT c.*, json_extract(body, '$.fcst') AS fc,
           coalesce({_first_name(["model_name", "model_name_short", "name", "model"])}, m.catalog_name,
                    'Model ' || c.model_id::VARCHAR) AS model
    FROM classified c LEFT JOIN models m ON m.model_id = c.model_id
    WHERE outcome = 'accepted'
),
payloads AS (
    SELECT response_id, spot_id, fetched_at, model_id, request_pos, model,
           json_type(fc) = 'OBJECT' AS fc_object,
           {", ".join(f"{_series(k)} AS s_{v}" for v, k in _SERIES.items())},
           {_key(_SERIES["precipitation_mm"])} AS precip_key,
           {_key(_SERIES["temperature_c"])} AS temp_key,
           list_filter([{_text('x')} FOR x IN json_extract(fc, '$.hours[*]')], lambda x: x IS NOT NULL) AS hours,
           json_type(fc, '$.hours') = 'ARRAY' AS hours_array,
           json_exists(fc, '$.initstamp') AS init_present,
           {_init_text} AS init_text
    FROM accepted
),
verdicts AS (
    SELECT p.*,
           CASE WHEN NOT init_present THEN 0
                ELSE CAST(trunc(TRY_CAST(trim(init_text) AS DOUBLE)) AS BIGINT) END AS base_epoch,
           CASE WHEN NOT fc_object THEN 'fcst_not_object'
                WHEN init_present AND NOT coalesce(regexp_full_match(init_text, '{_DEC}'), false) THEN 'bad_initstamp'
                WHEN len(list_filter(hours, lambda h: NOT regexp_full_match(h, '{_DEC}'))) > 0 THEN 'bad_hours'
           END AS reject_reason,
           NOT init_present OR coalesce(regexp_full_match(init_text, '{_DEC}'), false) AS init_ok,
           coalesce(len(list_filter(hours, lambda h: NOT regexp_full_match(h, '{_DEC}'))), 0) = 0 AS hours_ok
    FROM payloads p
),
exploded AS (
    SELECT v.*, t.pos::INTEGER AS pos,
           CAST(trunc(TRY_CAST(trim(v.hours[t.pos + 1]) AS DOUBLE)) AS BIGINT) AS hour_offset,
           {", ".join(f"v.s_{k}[t.pos + 1] AS raw_{k}" for k in _VARS)}
    FROM verdicts v, range(len(v.hours)) AS t(pos)
    WHERE v.hours_ok AND v.fc_object
),
hours AS MATERIALIZED (
    SELECT e.*,
           {", ".join(f"{_cells[v][0]} AS c_{_CLEAN[v]}" for v in _VARS)},
           list_filter([{", ".join(f"CASE WHEN {_cells[v][1]} THEN '{v}=' || raw_{v} END" for v in _VARS)}], lambda x: x IS NOT NULL) AS bad_values,
           base_epoch + 3600 * hour_offset AS secs
    FROM exploded e
),
forecast AS MATERIALIZED (
    SELECT response_id, pos, spot_id, fetched_at, model_id, model,
           CASE WHEN secs BETWEEN -62135596800 AND 253402300799 THEN to_timestamp(secs) END AS ts,
           c_wave_height_m AS wave_height_m, c_wave_period_s AS wave_period_s,
           c_wind_speed_kn * 1.852 AS wind_speed_kmh, c_wind_gust_kn * 1.852 AS wind_gust_kmh,
           c_precipitation_mm AS precipitation_mm, c_temperature_c AS temperature_c,
           c_cloud_cover_pct AS cloud_cover_pct, request_pos
    FROM hours
    WHERE len(bad_values) = 0 AND init_ok
)
"""

_MEASURES = ", ".join(_VARS)
_FORECAST_COLS = f"response_id, pos, spot_id, fetched_at, model_id, model, ts, {_MEASURES}"


def _in(v: str, lo: float, hi: float) -> str:
    return f"({v} IS NOT NULL AND {lo!r}::DOUBLE <= {v} AND {v} <= {hi!r}::DOUBLE)"


_LIBRARY = {"wave_height_m": (0.0, 1.6), "wave_period_s": (0.0, 12.0), "wind_speed_kmh": (0.0, 20.0), "wind_gust_kmh": (0.0, 25.0),
            "precipitation_mm": (0.0, 5.0), "temperature_c": (10.0, 35.0), "cloud_cover_pct": (0.0, 100.0)}
_APP = dict(_LIBRARY, precipitation_mm=(0.0, 2.0), temperature_c=(12.0, 35.0))
_PASS_LIBRARY = " AND ".join(_in(v, *_LIBRARY[v]) for v in _VARS)
_PASS_APP = " AND ".join(_in(v, *_APP[v]) for v in _VARS)

PARSE_FORECASTS_SQL = PARSE_CTES + f"SELECT {_FORECAST_COLS} FROM forecast"
FILTER_CONDITIONS_SQL = PARSE_CTES + f"SELECT {_FORECAST_COLS} FROM forecast WHERE {_PASS_LIBRARY}"
DROP_INVALID_TIMES_SQL = PARSE_CTES + f"SELECT {_FORECAST_COLS} FROM forecast WHERE ts IS NOT NULL"
RESOLVE_SERIES_SQL = PARSE_CTES + (
    "SELECT response_id, " + ", ".join(f"s_{v} AS {v}" for v in _VARS) + ", precip_key, temp_key FROM verdicts WHERE fc_object"
)
EXPLODE_SERIES_SQL = PARSE_CTES + (
    "SELECT response_id, pos, hour_offset, " + ", ".join(f"raw_{v}" for v in _VARS) + " FROM exploded"
)
WITH_VALID_TIME_SQL = PARSE_CTES + (
    "SELECT response_id, pos, base_epoch::BIGINT AS base_epoch, "
    "CASE WHEN secs BETWEEN -62135596800 AND 253402300799 THEN to_timestamp(secs) END AS ts FROM hours WHERE init_ok"
)
CLEAN_MEASURES_SQL = PARSE_CTES + (
    "SELECT response_id, pos, " + ", ".join(f"c_{_CLEAN[v]} AS {_CLEAN[v]}" for v in _VARS)
    + " FROM hours WHERE len(bad_values) = 0"
)
CONVERT_UNITS_SQL = PARSE_CTES + (
    "SELECT response_id, pos, c_wind_speed_kn * 1.852 AS wind_speed_kmh, c_wind_gust_kn * 1.852 AS wind_gust_kmh "
    "FROM hours WHERE len(bad_values) = 0"
)
RESOLVE_MODEL_NAMES_SQL = PARSE_CTES + "SELECT response_id, model_id, model FROM accepted"
REJECTED_ROWS_SQL = PARSE_CTES + """
SELECT response_id, NULL::INTEGER AS pos, reject_reason AS reason, NULL::VARCHAR[] AS bad_values
FROM verdicts WHERE reject_reason IS NOT NULL
UNION ALL
SELECT response_id, pos, 'bad_cell' AS reason, bad_values FROM hours WHERE len(bad_values) > 0
"""
PAYLOAD_PROFILE_SQL = PARSE_CTES + f"""
, counts AS (
    SELECT response_id, count(*) FILTER (WHERE len(bad_values) > 0) AS rejected_rows,
           count(*) FILTER (WHERE len(bad_values) = 0) AS kept_rows
    FROM hours GROUP BY response_id
)
SELECT v.response_id,
       CASE WHEN v.hours_array THEN len(v.hours) ELSE 0 END::INTEGER AS n_hours,
       {", ".join(f"len(v.s_{k})::INTEGER AS len_{k}" for k in _VARS)},
       CASE WHEN v.hours_array THEN len(v.hours) ELSE 0 END = 0 AS no_hours,
       coalesce(c.rejected_rows, 0)::INTEGER AS rejected_rows,
       coalesce(c.kept_rows, 0)::INTEGER AS kept_rows
FROM verdicts v LEFT JOIN counts c USING (response_id)
WHERE v.fc_object
"""
FORECAST_SUMMARY_SQL = PARSE_CTES + f"""
, pay AS (SELECT spot_id, fetched_at, count(*)::INTEGER AS payloads FROM accepted GROUP BY spot_id, fetched_at),
rows AS (
    SELECT spot_id, fetched_at, count(*) AS n, min(ts) AS first_ts, max(ts) AS last_ts,
           count(*) FILTER (WHERE {_PASS_LIBRARY}) AS passing
    FROM forecast GROUP BY spot_id, fetched_at
)
SELECT pay.spot_id, pay.fetched_at, pay.payloads, coalesce(rows.n, 0)::BIGINT AS rows,
       rows.first_ts, rows.last_ts, coalesce(rows.passing, 0)::BIGINT AS passing
FROM pay LEFT JOIN rows ON rows.spot_id = pay.spot_id AND rows.fetched_at = pay.fetched_at
"""
ORDERED_SERIES_SQL = PARSE_CTES + """
SELECT response_id, pos, spot_id, fetched_at, model, ts,
       row_number() OVER (PARTITION BY spot_id, fetched_at ORDER BY model, ts, request_pos, pos)::INTEGER AS seq
FROM forecast
"""
DUPLICATE_SAMPLES_SQL = PARSE_CTES + f"""
SELECT spot_id, fetched_at, model, ts, count(*)::INTEGER AS n_rows,
       count(DISTINCT response_id)::INTEGER AS n_responses,
       count(DISTINCT ({_MEASURES})) > 1 AS conflicting
FROM forecast GROUP BY spot_id, fetched_at, model, ts HAVING count(*) > 1
"""
MODEL_NAME_MAP_SQL = PARSE_CTES + """
, pairs AS (SELECT model_id, model, count(*) AS responses FROM accepted GROUP BY model_id, model)
SELECT model_id, model, responses,
       (count(*) OVER (PARTITION BY model_id))::INTEGER AS id_names,
       (count(*) OVER (PARTITION BY model))::INTEGER AS name_ids
FROM pairs
"""

PARSE_QUERIES: dict[str, str] = {
    "parse_forecasts": PARSE_FORECASTS_SQL,
    "filter_conditions": FILTER_CONDITIONS_SQL,
    "drop_invalid_times": DROP_INVALID_TIMES_SQL,
    "resolve_series": RESOLVE_SERIES_SQL,
    "explode_series": EXPLODE_SERIES_SQL,
    "with_valid_time": WITH_VALID_TIME_SQL,
    "clean_measures": CLEAN_MEASURES_SQL,
    "convert_units": CONVERT_UNITS_SQL,
    "resolve_model_names": RESOLVE_MODEL_NAMES_SQL,
    "rejected_rows": REJECTED_ROWS_SQL,
    "payload_profile": PAYLOAD_PROFILE_SQL,
    "forecast_summary": FORECAST_SUMMARY_SQL,
    "ordered_series": ORDERED_SERIES_SQL,
    "duplicate_samples": DUPLICATE_SAMPLES_SQL,
    "model_name_map": MODEL_NAME_MAP_SQL,
}
