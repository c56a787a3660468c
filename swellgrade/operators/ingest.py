"""Ingest: landed JSON responses to the typed forecast table.

Every stage is a projection or a generator over the response table; none of
them shuffles. Each body is parsed once into a VARIANT and then read through
typed struct casts, so key presence, JSON types and element text are exact
and no Python runs per row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from swellgrade.config import (
    ACCEPTED,
    ERROR,
    HTTP_ERROR,
    KMH_PER_KNOT,
    KNOT_VARIABLES,
    MISSING_MARKERS,
    MODEL_NAME_KEYS,
    NO_DATA,
    SERIES_ALIASES,
    SPOT_NAME_KEYS,
    VARIABLES,
)
from swellgrade.functions.payload import as_object, first_named_string_sql
from swellgrade.functions.text import is_decimal_sql, is_nan_sql
from swellgrade.functions.timecols import MAX_EPOCH_SECONDS, MIN_EPOCH_SECONDS, ts_from_seconds

BODY_KEYS = MODEL_NAME_KEYS + SPOT_NAME_KEYS + ("fcst",)
FCST_KEYS = ("initstamp", "hours") + tuple(k for keys in SERIES_ALIASES.values() for k in keys)
FORECAST_COLUMNS = [
    "response_id",
    "pos",
    "spot_id",
    "fetched_at",
    "model_id",
    "model",
    "ts",
    *VARIABLES,
]
# Raw cell column of each variable; wind and gust are in knots until converted.
RAW = {v: f"raw_{v}" for v in VARIABLES}
CLEAN_NAME = {v: (v.replace("_kmh", "_kn") if v in KNOT_VARIABLES else v) for v in VARIABLES}
# Each series as numbers, and the text of its bad cells (NULL if it has none).
NUMBERS = {v: f"numbers_{v}" for v in VARIABLES}
BAD_TEXTS = {v: f"bad_{v}" for v in VARIABLES}
# A series that holds only numbers and nulls is read at once. Only the cells of others are judged one by one.
PLAIN_NUMBERS = r"^\[[-0-9.,nul]*\]$"


BODY_END = "end-of-body"


def annotate_outcomes(responses: DataFrame, whole: bool = False) -> DataFrame:
    """Adds `payload` (top-level keys), `outcome` and `accepted`; and the `json` as a variant if `whole`.

    Only status-200 bodies are parsed; other statuses are decided first. The
    JSON parser stops after the first value, so a body is parsed as the first
    of two array elements: text after its value breaks that array. Of repeated
    keys in an object, the last one counts; the session has to allow them.

    The parsed body comes out of a generator, so that filters on what is read
    from it stay behind it. They would parse the body again otherwise.
    """
    responses.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    status, body = F.col("http_status"), F.col("body")
    framed = F.try_parse_json(F.concat(F.lit("["), body, F.lit(f',"{BODY_END}"]')))
    parsed = responses.select("*", F.explode_outer(F.array(F.when(status == 200, framed))).alias("_framed"))
    is_whole = "try_variant_get(_framed, '$[1]', 'string') = '" + BODY_END + "' AND try_variant_get(_framed, '$[2]', 'variant') IS NULL"
    parsed = parsed.withColumn("_whole", F.expr(f"coalesce({is_whole}, false)"))
    with_payload = parsed.withColumn("payload", F.when(F.col("_whole"), as_object(F.col("_framed"), BODY_KEYS, "$[0]")))
    outcome = (
        F.when(status.isNotNull() & (status != 200), F.lit(HTTP_ERROR))
        .when(status.isNull() | body.isNull() | ~F.col("_whole"), F.lit(ERROR))
        .when(F.col("payload").isNull() | F.col("payload")["fcst"].isNull(), F.lit(NO_DATA))
        .otherwise(F.lit(ACCEPTED))
    )
    judged = with_payload.withColumn("outcome", outcome).withColumn("accepted", F.col("outcome") == F.lit(ACCEPTED))
    if whole:
        judged = judged.withColumn("json", F.expr("CASE WHEN _whole THEN try_variant_get(_framed, '$[0]', 'variant') END"))
    return judged.drop("_framed", "_whole")


def classify_responses(responses: DataFrame) -> DataFrame:
    """Outcome of every landed response; one failure never affects others."""
    return annotate_outcomes(responses).select(
        "response_id", "spot_id", "model_id", "fetched_at", "outcome", "accepted"
    )


def _first_present_sql(fc: str, keys: tuple[str, ...], value_of) -> str:
    whens = " ".join(f"WHEN {fc}.`{k}` IS NOT NULL THEN {value_of(k)}" for k in keys)
    return f"CASE {whens} END"


def accepted_payloads(responses: DataFrame) -> DataFrame:
    """Accepted responses with `fc` (the fcst object, NULL if not an object),
    the chosen series per variable, the cleaned hour list and the payload
    rejection reason (`reject_reason` NULL when the payload may give rows).
    """
    return with_series(annotate_outcomes(responses).filter(F.col("accepted")))


def with_series(annotated: DataFrame) -> DataFrame:
    """The columns that `accepted_payloads` adds to annotated responses."""
    # Out of a generator as well: the filters below are then on `fc`, not on the body.
    acc = annotated.select("*", F.explode_outer(F.array(as_object(F.col("payload")["fcst"], FCST_KEYS))).alias("fc"))
    acc = acc.withColumns({f"_json_{v}": F.expr(f"try_variant_get({_first_present_sql('fc', keys, lambda k: f'fc.`{k}`')}, '$', 'string')") for v, keys in SERIES_ALIASES.items()})
    acc = acc.withColumn("_json_hours", F.expr("try_variant_get(fc.hours, '$', 'string')"))
    plain = {f"_plain_{v}": F.expr(_numbers_sql(f"_json_{v}")) for v in VARIABLES}
    acc = acc.withColumns(plain | {"_plain_hours": F.expr(f"array_compact({_numbers_sql('_json_hours')})")})
    acc = acc.drop("_json_hours", *[f"_json_{v}" for v in VARIABLES])
    odd = {f"_odd_{v}": F.expr(f"CASE WHEN `_plain_{v}` IS NULL THEN try_variant_get({_first_present_sql('fc', keys, lambda k: f'fc.`{k}`')}, '$', 'array<string>') END") for v, keys in SERIES_ALIASES.items()}
    acc = acc.withColumns(odd)
    cols = {}
    for var, keys in SERIES_ALIASES.items():
        chosen = _first_present_sql("fc", keys, lambda k: f"fc.`{k}`")
        cols[var] = F.expr(f"coalesce(try_variant_get({chosen}, '$', 'array<string>'), CAST(array() AS array<string>))")
        value, bad = _cell_sql("cell")
        cols[NUMBERS[var]] = F.expr(f"coalesce(`_plain_{var}`, transform(`_odd_{var}`, cell -> {value}))")
        texts = f"transform(`_odd_{var}`, cell -> CASE WHEN {bad} THEN concat('{var}=', cell) END)"
        cols[BAD_TEXTS[var]] = F.expr(f"CASE WHEN exists(`_odd_{var}`, cell -> {bad}) THEN {texts} END")
    cols["precip_key"] = F.expr(_first_present_sql("fc", SERIES_ALIASES["precipitation_mm"], lambda k: f"'{k}'"))
    cols["temp_key"] = F.expr(_first_present_sql("fc", SERIES_ALIASES["temperature_c"], lambda k: f"'{k}'"))
    given = "try_variant_get(fc.hours, '$', 'array<string>')"
    cols["hours"] = F.expr(f"array_compact({given})")
    # Where each hour stood before null hours were removed; nulls keep their place.
    cols["hour_places"] = F.expr(f"transform({given}, (h, i) -> CASE WHEN h IS NOT NULL THEN i END)")
    init_text = "try_variant_get(fc.initstamp, '$', 'string')"
    cols["init_ok"] = F.expr(f"fc.initstamp IS NULL OR coalesce({is_decimal_sql(init_text)}, false)")
    cols["base_epoch"] = F.expr(
        f"CASE WHEN fc.initstamp IS NULL THEN 0L ELSE try_cast(try_cast({init_text} AS DOUBLE) AS BIGINT) END"
    )
    compact = f"array_compact({given})"
    cols["hours_ok"] = F.expr(f"_plain_hours IS NOT NULL OR coalesce(forall({compact}, h -> {is_decimal_sql('h')}), true)")
    # The remaining hours as numbers.
    cols["offsets"] = F.expr(f"coalesce(_plain_hours, transform({compact}, h -> try_cast(h AS DOUBLE)))")
    cols["reject_reason"] = F.expr(
        "CASE WHEN fc IS NULL THEN 'fcst_not_object' WHEN NOT init_ok THEN 'bad_initstamp' "
        "WHEN NOT hours_ok THEN 'bad_hours' END"
    )
    out = acc.withColumns({k: v for k, v in cols.items() if k not in ("hours_ok", "reject_reason")})
    out = out.withColumn("hours_ok", cols["hours_ok"])
    return out.withColumn("reject_reason", cols["reject_reason"]).drop("_plain_hours", *plain, *odd)


def _numbers_sql(json: str) -> str:
    """The doubles of a JSON array that holds only numbers and nulls, given as text; NULL for any other."""
    return f"CASE WHEN {json} RLIKE r'{PLAIN_NUMBERS}' THEN from_json({json}, 'array<double>') END"


def resolve_series(responses: DataFrame) -> DataFrame:
    """Raw series of each variable by alias key presence, per accepted payload
    whose fcst is an object."""
    p = accepted_payloads(responses).filter(F.col("fc").isNotNull())
    return p.select("response_id", *VARIABLES, "precip_key", "temp_key")


def explode_series(payloads: DataFrame, realign: bool = False) -> DataFrame:
    """One row per remaining hour offset of each payload with numeric offsets,
    with the raw cell of every variable at the same position (NULL past a
    short series). The base epoch plays no part here.

    Null hours are removed before positions are paired, so they move later
    values to an earlier hour. With `realign`, each hour takes the cell at the
    `place` it had among the nulls.
    """
    usable = F.when(F.col("fc").isNotNull() & F.col("hours_ok"), F.col("offsets"))
    # The outer form, since the other one tests the hours before it, which reads them twice.
    rows = payloads.select("*", F.posexplode_outer(usable).alias("pos", "_hour")).filter("pos IS NOT NULL")
    rows = rows.withColumn("place", F.expr("get(array_compact(hour_places), pos)"))
    return rows.withColumns({"hour_offset": F.expr("try_cast(_hour AS BIGINT)"), **_cells("place" if realign else "pos")}).drop("_hour")


def _cells(place: str) -> dict[str, Column]:
    """Each variable's cell at a place of its series: its whole text, and what `with_cleaned_cells` reads."""
    series = {RAW[v]: v for v in VARIABLES} | {f"cell_{name}": name for name in (*NUMBERS.values(), *BAD_TEXTS.values())}
    return {cell: F.expr(f"get(`{name}`, {place})") for cell, name in series.items()}


def with_valid_time(hours: DataFrame) -> DataFrame:
    """ts = base_epoch + 3600 * hour_offset as a UTC instant; NULL when the
    sum leaves the representable range. A payload whose initstamp is not a
    number gives no rows."""
    hours = hours.filter("init_ok")
    secs = F.expr("try_add(base_epoch, try_multiply(hour_offset, 3600L))")
    return hours.withColumn("ts", ts_from_seconds(secs))


def _cell_sql(raw: str) -> tuple[str, str]:
    """(value, bad) SQL of one raw cell."""
    markers = ", ".join(f"'{m}'" for m in MISSING_MARKERS)
    missing = f"({raw} IS NULL OR {raw} IN ({markers}) OR {is_nan_sql(raw)})"
    number = is_decimal_sql(raw)
    value = f"CASE WHEN NOT {missing} AND {number} THEN try_cast({raw} AS DOUBLE) END"
    return value, f"(NOT {missing} AND NOT {number})"


def cell_value_sql(raw: str) -> str:
    """The number in a raw cell as SQL; NULL if it is missing or no number."""
    return _cell_sql(raw)[0]


def with_cleaned_cells(hours: DataFrame) -> DataFrame:
    """Adds the seven doubles (wind and gust in knots), `bad_values` and `bad`."""
    bad = ", ".join(f"cell_{BAD_TEXTS[v]}" for v in VARIABLES)
    cols = {CLEAN_NAME[v]: F.col(f"cell_{NUMBERS[v]}") for v in VARIABLES}
    cols |= {"bad_values": F.expr(f"array_compact(array({bad}))"), "bad": F.expr(f"coalesce({bad}) IS NOT NULL")}
    return hours.withColumns(cols)


def clean_measures(hours: DataFrame) -> DataFrame:
    cleaned = with_cleaned_cells(hours).filter(~F.col("bad"))
    return cleaned.select("response_id", "pos", *[CLEAN_NAME[v] for v in VARIABLES])


def convert_units(cleaned: DataFrame) -> DataFrame:
    """Wind speed and gust from knots to km/h (NULL stays NULL)."""
    return cleaned.withColumns(
        {v: F.col(CLEAN_NAME[v]) * F.lit(KMH_PER_KNOT) for v in KNOT_VARIABLES}
    ).drop(*[CLEAN_NAME[v] for v in KNOT_VARIABLES])


def with_model_names(payloads: DataFrame, models: DataFrame) -> DataFrame:
    """Adds `model`: a non-blank JSON-string name from the payload, else the
    catalog name, else 'Model <id>'."""
    cat = models.select("model_id", "catalog_name").dropDuplicates(["model_id"])
    joined = payloads.join(cat, "model_id", "left")
    name = F.expr(
        f"coalesce({first_named_string_sql('payload', MODEL_NAME_KEYS)}, catalog_name, "
        "concat('Model ', CAST(model_id AS STRING)))"
    )
    return joined.withColumn("model", name).drop("catalog_name")


def resolve_model_names(responses: DataFrame, models: DataFrame) -> DataFrame:
    acc = annotate_outcomes(responses).filter(F.col("accepted"))
    return with_model_names(acc, models).select("response_id", "model_id", "model")


def forecast_rows(payloads: DataFrame, models: DataFrame, extra: tuple[str, ...] = (), realign: bool = False) -> DataFrame:
    """Typed forecast rows of usable payloads (see `parse_forecasts`);
    `extra` payload columns (such as request_pos) are kept."""
    return named_rows(with_model_names(payloads, models), extra, realign)


def named_rows(named: DataFrame, extra: tuple[str, ...] = (), realign: bool = False) -> DataFrame:
    """`forecast_rows` of payloads that have their `model` name already."""
    hours = with_valid_time(explode_series(named, realign))
    cleaned = with_cleaned_cells(hours).filter(~F.col("bad"))
    conv = convert_units(cleaned)
    return conv.select(*FORECAST_COLUMNS, *extra)


def repeats_a_time() -> Column:
    """Whether a payload gives two hours with one valid time; times outside the calendar count as one."""
    seconds = "try_add(base_epoch, try_multiply(try_cast(h AS BIGINT), 3600L))"
    times = f"transform(offsets, h -> CASE WHEN {seconds} BETWEEN {MIN_EPOCH_SECONDS} AND {MAX_EPOCH_SECONDS} THEN {seconds} END)"
    return F.expr(f"coalesce(size(array_distinct({times})) < size(offsets), false)")


def parse_forecasts(responses: DataFrame, models: DataFrame, realign: bool = False) -> DataFrame:
    """The typed forecast table: one row per kept (response, hour position).

    `realign` keeps values at their own hour where null hours precede them
    (see `explode_series`).

    Rows of all models are appended without merging; rows whose measures are
    all NULL stay; ts is NULL only when the valid time is not representable.
    """
    return forecast_rows(accepted_payloads(responses), models, realign=realign)


def rejected_rows(responses: DataFrame) -> DataFrame:
    """Quarantine: hours dropped for a bad cell, and payloads rejected whole."""
    payloads = accepted_payloads(responses)
    whole = payloads.filter(F.col("reject_reason").isNotNull()).select(
        "response_id",
        F.lit(None).cast("int").alias("pos"),
        F.col("reject_reason").alias("reason"),
        F.lit(None).cast("array<string>").alias("bad_values"),
    )
    cells = (
        with_cleaned_cells(explode_series(payloads))
        .filter(F.col("bad"))
        .select("response_id", "pos", F.lit("bad_cell").alias("reason"), "bad_values")
    )
    return whole.unionByName(cells)


FORECAST, BAD_CELL, LOG = "forecast", "bad_cell", "log"
LOG_COLUMNS = ["response_id", "spot_id", "model_id", "fetched_at", "outcome", "accepted"]


def parsed_rows(responses: DataFrame, models: DataFrame, extra: tuple[str, ...] = ()) -> DataFrame:
    """Forecast, fetch log and quarantine in one table, from one parse of each body.

    `kind` tells them apart: one `log` row per response, with its outcome and
    the reason if its payload is rejected whole; a `forecast` row per kept hour;
    a `bad_cell` row per dropped hour. `forecast_part`, `log_part` and
    `quarantine_part` give the tables that `parse_forecasts`,
    `classify_responses` and `rejected_rows` return. `extra` columns of the
    responses are kept.
    """
    payloads = with_model_names(with_series(annotate_outcomes(responses)), models)
    usable = F.col("accepted") & F.col("fc").isNotNull() & F.col("hours_ok")
    # One slot for the response itself, then one for each of its hours.
    slots = F.concat(F.array(F.lit(None).cast("double")), F.coalesce(F.when(usable, F.col("offsets")), F.array().cast("array<double>")))
    rows = payloads.select("*", F.posexplode_outer(slots).alias("_slot", "_hour")).withColumn("pos", F.col("_slot") - 1)
    rows = rows.withColumns({"hour_offset": F.expr("try_cast(_hour AS BIGINT)"), **_cells("CASE WHEN pos >= 0 THEN pos END")})
    secs = F.expr("try_add(base_epoch, try_multiply(hour_offset, 3600L))")
    rows = convert_units(with_cleaned_cells(rows.withColumn("ts", ts_from_seconds(secs))))
    is_log = F.col("pos") < 0
    kind = F.when(is_log, LOG).when(F.col("bad"), BAD_CELL).when(F.col("init_ok"), FORECAST)
    rows = rows.withColumns({"kind": kind, "reason": F.when(is_log & F.col("accepted"), F.col("reject_reason")).when(F.col("bad"), BAD_CELL)})
    return rows.filter(F.col("kind").isNotNull()).select(*FORECAST_COLUMNS, "outcome", "accepted", "reason", "bad_values", "kind", *extra)


def forecast_part(parsed: DataFrame) -> DataFrame:
    return parsed.filter(F.col("kind") == FORECAST).select(*FORECAST_COLUMNS)


def log_part(parsed: DataFrame) -> DataFrame:
    return parsed.filter(F.col("kind") == LOG).select(*LOG_COLUMNS)


def quarantine_part(parsed: DataFrame) -> DataFrame:
    dropped = parsed.filter(F.col("kind").isin(LOG, BAD_CELL) & F.col("reason").isNotNull())
    hour = F.col("kind") == BAD_CELL
    return dropped.select("response_id", F.when(hour, F.col("pos")).alias("pos"), "reason", F.when(hour, F.col("bad_values")).alias("bad_values"))


def payload_profile(responses: DataFrame) -> DataFrame:
    """Per accepted payload with an object fcst: hour count, chosen series
    lengths, a no-hours flag, and kept / rejected hour rows.

    Hours are only looked at one by one in payloads that have a bad cell, and
    they are counted in place.
    """
    payloads = accepted_payloads(responses).filter(F.col("fc").isNotNull())
    # The numbers of a series are as many as its raw cells, and are read faster.
    length = lambda name: F.expr(f"size(coalesce(`{name}`, array()))")
    usable = F.when(F.col("hours_ok"), length("offsets")).otherwise(0)
    texts = [BAD_TEXTS[v] for v in VARIABLES]
    is_bad = " OR ".join(f"get({each}, i) IS NOT NULL" for each in texts)
    rejected = F.expr(f"CASE WHEN coalesce({', '.join(texts)}) IS NULL OR _usable = 0 THEN 0 ELSE size(filter(sequence(0, _usable - 1), i -> {is_bad})) END")
    profile = payloads.withColumn("_usable", usable).withColumn("rejected_rows", rejected)
    return profile.select(
        "response_id",
        length("offsets").alias("n_hours"),
        *[length(NUMBERS[v]).alias(f"len_{v}") for v in VARIABLES],
        (length("offsets") == 0).alias("no_hours"),
        "rejected_rows",
        (F.col("_usable") - F.col("rejected_rows")).alias("kept_rows"),
    )
