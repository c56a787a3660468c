"""Entry points of the ingest, registry and fetch-log reports.

Each function takes a SparkSession and the folder of the landed tables and
returns a lazy DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from swellgrade.functions.timecols import utc_literal

from swellgrade.config import ACCEPTED, APP_PRESET, DEFAULT_AS_OF, ERROR, HTTP_ERROR, NO_DATA, VARIABLES
from swellgrade.functions.timecols import utc_to_local
from swellgrade.operators import ingest as ing
from swellgrade.operators import registry as reg
from swellgrade.operators.resample import FETCH
from swellgrade.operators import scoring
from swellgrade.plans.watches import Landed, with_zone
from swellgrade.sources.tables import dedupe_landed, once, read_table

OUTCOMES = (ACCEPTED, HTTP_ERROR, ERROR, NO_DATA)


def _at(as_of: str):
    return utc_literal(as_of)


def request_manifest(spark: SparkSession, base: str, model_ids=None) -> DataFrame:
    return reg.request_manifest(Landed(spark, base).spots, model_ids)


def read_responses(spark: SparkSession, base: str) -> DataFrame:
    """Landed responses under the declared schema, each response_id once."""
    return Landed(spark, base).responses


def with_spot_id(spark: SparkSession, base: str) -> DataFrame:
    return reg.with_spot_id(Landed(spark, base).spots)


def spot_registry(spark: SparkSession, base: str) -> DataFrame:
    return reg.spot_registry(Landed(spark, base).spots)


def validate_profiles(spark: SparkSession, base: str) -> DataFrame:
    return reg.validate_profiles(Landed(spark, base).profiles)


def classify_responses(spark: SparkSession, base: str) -> DataFrame:
    return once(ing.classify_responses(Landed(spark, base).responses_raw))


def resolve_series(spark: SparkSession, base: str) -> DataFrame:
    return ing.resolve_series(Landed(spark, base).responses)


def explode_series(spark: SparkSession, base: str) -> DataFrame:
    rows = ing.explode_series(ing.accepted_payloads(Landed(spark, base).responses))
    return rows.select("response_id", "pos", "hour_offset", *[ing.RAW[v] for v in VARIABLES])


def with_valid_time(spark: SparkSession, base: str) -> DataFrame:
    rows = ing.with_valid_time(ing.explode_series(ing.accepted_payloads(Landed(spark, base).responses)))
    return rows.select("response_id", "pos", "base_epoch", "ts")


def clean_measures(spark: SparkSession, base: str) -> DataFrame:
    return ing.clean_measures(ing.explode_series(ing.accepted_payloads(Landed(spark, base).responses)))


def convert_units(spark: SparkSession, base: str) -> DataFrame:
    cleaned = clean_measures(spark, base)
    return ing.convert_units(cleaned).select("response_id", "pos", "wind_speed_kmh", "wind_gust_kmh")


def parse_forecasts(spark: SparkSession, base: str) -> DataFrame:
    return Landed(spark, base).forecast()


def resolve_model_names(spark: SparkSession, base: str) -> DataFrame:
    landed = Landed(spark, base)
    return once(ing.resolve_model_names(landed.responses_raw, landed.models))


def resolve_spot_names(spark: SparkSession, base: str) -> DataFrame:
    landed = Landed(spark, base)
    resp = landed.responses_raw
    return reg.resolve_spot_names(resp, ing.annotate_outcomes(resp), landed.spots)  # copies change no minimum


def rejected_rows(spark: SparkSession, base: str) -> DataFrame:
    return ing.rejected_rows(Landed(spark, base).responses)


def payload_profile(spark: SparkSession, base: str) -> DataFrame:
    return once(ing.payload_profile(Landed(spark, base).responses_raw))


def dedupe_responses(spark: SparkSession, base: str) -> DataFrame:
    """Response ids landed more than once, with the copy count and whether
    the copies are identical in every column."""
    raw = read_table(spark, base, "responses")
    repeated = raw.groupBy("response_id").agg(F.count(F.lit(1)).alias("copies")).filter("copies > 1")
    rows = raw.join(repeated.select("response_id"), "response_id", "left_semi")
    whole = F.struct(*[F.col(c) for c in raw.columns])
    variants = rows.groupBy("response_id").agg(F.count_distinct(whole).alias("n_variants"))
    return repeated.join(variants, "response_id").select(
        "response_id", F.col("copies").cast("int"), (F.col("n_variants") == 1).alias("identical")
    )


def latest_snapshot(spark: SparkSession, base: str, as_of: str | None = None) -> DataFrame:
    """Each spot's newest fetch not after `as_of` (no limit by default), whole."""
    resp = Landed(spark, base).responses
    scope = resp if as_of is None else resp.filter(F.col("fetched_at") <= _at(as_of))
    newest = scope.groupBy("spot_id").agg(F.max("fetched_at").alias("fetched_at"))
    return scope.join(newest, FETCH, "left_semi").select(*resp.columns)


def fetch_report(spark: SparkSession, base: str) -> DataFrame:
    """Per fetch: requests by outcome and the first accepted model."""
    c = once(ing.annotate_outcomes(Landed(spark, base).responses_raw).select(*FETCH, "request_pos", "response_id", "model_id", "outcome", "accepted"))
    first = F.min(F.when(F.col("accepted"), F.struct("request_pos", "response_id", "model_id")))
    agg = c.groupBy(*FETCH).agg(
        F.count(F.lit(1)).cast("int").alias("requested"),
        *[F.count_if(F.col("outcome") == o).cast("int").alias(o) for o in OUTCOMES],
        first["model_id"].alias("first_accepted_model"),
    )
    return agg.select(
        *FETCH,
        "requested",
        *OUTCOMES,
        (F.col(ACCEPTED) == 0).alias("empty_fetch"),
        "first_accepted_model",
    )


def forecast_summary(spark: SparkSession, base: str) -> DataFrame:
    """Per fetch with an accepted response: payloads, rows, valid-time range
    and rows passing the default filter."""
    landed = Landed(spark, base)
    # Summed up per landed copy first, so that only one short row of each is moved.
    copies = landed.responses_raw.withColumn("copy", F.monotonically_increasing_id())
    parsed = ing.parsed_rows(copies, landed.models, extra=("copy",))
    is_row = F.col("kind") == ing.FORECAST
    per_copy = parsed.groupBy(*FETCH, "response_id", "copy").agg(
        F.count_if((F.col("kind") == ing.LOG) & F.col("accepted")).alias("payloads"),
        F.count_if(is_row).alias("rows"),
        F.min(F.when(is_row, F.col("ts"))).alias("first_ts"),
        F.max(F.when(is_row, F.col("ts"))).alias("last_ts"),
        F.count_if(is_row & scoring.passes()).alias("passing"),
    )
    summary = once(per_copy).groupBy(*FETCH).agg(
        F.sum("payloads").cast("int").alias("payloads"), F.sum("rows").alias("rows"),
        F.min("first_ts").alias("first_ts"), F.max("last_ts").alias("last_ts"), F.sum("passing").alias("passing"),
    )
    return summary.filter("payloads > 0")


def ordered_series(spark: SparkSession, base: str) -> DataFrame:
    """Forecast rows numbered per fetch by model name, time, request
    position and hour position."""
    landed = Landed(spark, base)
    rows = ing.forecast_rows(ing.accepted_payloads(landed.responses), landed.models, extra=("request_pos",))
    w = Window.partitionBy(*FETCH).orderBy("model", "ts", "request_pos", "pos")
    return rows.select(
        "response_id", "pos", *FETCH, "model", "ts", F.row_number().over(w).cast("int").alias("seq")
    )


def duplicate_samples(spark: SparkSession, base: str) -> DataFrame:
    """Hours given more than once for one model name within one fetch.

    The responses of a fetch are brought together before they are parsed, so
    none of their many hours has to move. Only series that can hold a repeated
    hour are unfolded: a name given by several responses, or a response that
    repeats a time.
    """
    landed = Landed(spark, base)
    responses = dedupe_landed(landed.responses_raw.repartition(*FETCH))
    named = ing.with_model_names(ing.accepted_payloads(responses), landed.models).withColumn("repeats", ing.repeats_a_time())
    sharing = F.count("*").over(Window.partitionBy(*FETCH, "model"))
    rows = ing.named_rows(named.withColumn("sharing", sharing).filter("sharing > 1 OR repeats"))
    key = [*FETCH, "model", "ts"]
    spread = [f(v).alias(f"{name}_{v}") for v in VARIABLES for name, f in (("low", F.min), ("high", F.max), ("given", F.count))]
    by_response = rows.groupBy(*key, "response_id").agg(F.count("*").alias("n"), *spread)
    sums = [f(f"{name}_{v}").alias(f"{name}_{v}") for v in VARIABLES for name, f in (("low", F.min), ("high", F.max), ("given", F.sum))]
    groups = by_response.groupBy(*key).agg(F.sum("n").alias("n_rows"), F.count("*").alias("n_responses"), *sums)
    differs = " OR ".join(f"coalesce(low_{v} <> high_{v}, false) OR given_{v} NOT IN (0, n_rows)" for v in VARIABLES)
    return groups.filter("n_rows > 1").select(*key, F.col("n_rows").cast("int"), F.col("n_responses").cast("int"), F.expr(differs).alias("conflicting"))


def fetch_health_daily(spark: SparkSession, base: str) -> DataFrame:
    """Per model and UTC day: requests by outcome, accepted share and late
    arrivals (landed more than an hour after the fetch)."""
    c = once(ing.annotate_outcomes(Landed(spark, base).responses_raw).select("response_id", "model_id", "fetched_at", "landed_at", "outcome"))
    day = F.date_from_unix_date(F.floor(F.unix_seconds("fetched_at") / 86400).cast("int"))
    late = F.unix_micros("landed_at") > F.unix_micros("fetched_at") + F.lit(3_600_000_000)
    g = c.groupBy("model_id", day.alias("fetch_date")).agg(
        F.count(F.lit(1)).alias("requests"),
        *[F.count_if(F.col("outcome") == o).alias(o) for o in OUTCOMES],
        F.count_if(late).alias("late"),
    )
    return g.select(
        "model_id",
        "fetch_date",
        "requests",
        *OUTCOMES,
        (F.col(ACCEPTED) / F.col("requests")).cast("double").alias("accepted_share"),
        "late",
    )


def model_name_map(spark: SparkSession, base: str) -> DataFrame:
    """Which ids resolve to which names; ids with several names and names
    shared by several ids."""
    names = resolve_model_names(spark, base)
    pairs = names.groupBy("model_id", "model").agg(F.count(F.lit(1)).alias("responses"))
    by_id = Window.partitionBy("model_id")
    by_name = Window.partitionBy("model")
    return pairs.select(
        "model_id",
        "model",
        "responses",
        F.count(F.lit(1)).over(by_id).cast("int").alias("id_names"),
        F.count(F.lit(1)).over(by_name).cast("int").alias("name_ids"),
    )


JSON_TYPES = {"OBJECT": "object", "ARRAY": "array", "STRING": "string", "BOOLEAN": "boolean", "VOID": "null"}


def payload_keys(spark: SparkSession, base: str) -> DataFrame:
    """Every key that accepted payloads have had, in the body and in its `fcst` object, per model and JSON type.

    A key that parsing doesn't look at (`is_read`), or one whose type changed,
    tells of a change of format that would otherwise pass unnoticed.
    """
    accepted = ing.annotate_outcomes(Landed(spark, base).responses_raw, whole=True).filter("accepted")

    def keys(level: str, json: str) -> str:
        kind = "split_part(split_part(schema_of_variant(e.value), '<', 1), '(', 1)"
        entries = f"coalesce(map_entries(try_variant_get({json}, '$', 'map<string, variant>')), array())"
        return f"transform({entries}, e -> named_struct('level', '{level}', 'key', e.key, 'type', {kind}))"

    # One more entry, without a key, counts the response itself.
    itself = "array(named_struct('level', 'response', 'key', CAST(NULL AS STRING), 'type', CAST(NULL AS STRING)))"
    entries = F.expr(f"concat({itself}, {keys('body', 'json')}, {keys('fcst', 'payload.fcst')})")
    found = accepted.select("response_id", "model_id", "fetched_at", F.inline(entries)).dropDuplicates(["response_id", "level", "key"])
    json_type = F.coalesce(F.create_map(*[F.lit(x) for pair in JSON_TYPES.items() for x in pair])[F.col("type")], F.when(F.col("type").isNotNull(), "number"))
    counts = found.groupBy("model_id", "level", "key", json_type.alias("json_type")).agg(
        F.count("*").alias("payloads"), F.min("fetched_at").alias("first_fetched_at"), F.max("fetched_at").alias("last_fetched_at")
    )
    responses = F.max(F.when(F.col("level") == "response", F.col("payloads"))).over(Window.partitionBy("model_id"))
    is_read = ((F.col("level") == "body") & F.col("key").isin(*ing.BODY_KEYS)) | ((F.col("level") == "fcst") & F.col("key").isin(*ing.FCST_KEYS))
    shares = counts.withColumns({"share": F.col("payloads") / responses, "is_read": is_read}).filter("level <> 'response'")
    return shares.select("model_id", "level", "key", "json_type", "payloads", "share", "first_fetched_at", "last_fetched_at", "is_read")


def stale_spots(spark: SparkSession, base: str, as_of: str = DEFAULT_AS_OF, max_age_hours: float = 24.0) -> DataFrame:
    """Registry spots whose newest accepted data is older than `max_age_hours`
    at `as_of`, or missing."""
    landed = Landed(spark, base)
    at = _at(as_of)
    acc = ing.classify_responses(landed.responses_raw).filter(F.col("accepted") & (F.col("fetched_at") <= at))
    last = acc.groupBy("spot_id").agg(F.max("fetched_at").alias("last_accepted"))
    spots = reg.spot_registry(landed.spots).select("spot_id")
    j = spots.join(last, "spot_id", "left")
    age = (F.unix_micros(at) - F.unix_micros("last_accepted")) / F.lit(3_600_000_000.0)
    return j.select(
        "spot_id",
        "last_accepted",
        age.alias("age_hours"),
        (F.col("last_accepted").isNull() | (age > F.lit(float(max_age_hours)))).alias("stale"),
    )


def filter_conditions(spark: SparkSession, base: str, ranges=None) -> DataFrame:
    """Raw forecast rows inside all seven ranges (library preset by default)."""
    return scoring.filter_conditions(Landed(spark, base).forecast(), ranges)


def drop_invalid_times(spark: SparkSession, base: str) -> DataFrame:
    return Landed(spark, base).forecast().filter(F.col("ts").isNotNull())


def with_local_time(spark: SparkSession, base: str) -> DataFrame:
    """Each forecast row's wall-clock time in its spot's zone."""
    landed = Landed(spark, base)
    fc = with_zone(landed.forecast(), landed.spots)
    return fc.select("response_id", "pos", "ts", "zone", utc_to_local(F.col("ts"), F.col("zone")).alias("local_time"))


def good_hours(spark: SparkSession, base: str, ranges=None) -> DataFrame:
    """Forecast rows passing the ranges (app preset by default), as local
    time, model and the seven measures."""
    landed = Landed(spark, base)
    kept = scoring.filter_conditions(landed.forecast(), APP_PRESET | (ranges or {}))
    kz = with_zone(kept, landed.spots)
    return kz.select(
        "response_id",
        "pos",
        "spot_id",
        utc_to_local(F.col("ts"), F.col("zone")).alias("local_time"),
        "model",
        *VARIABLES,
    )


def repeated_watches(spark: SparkSession, base: str, within_seconds: int = 60) -> DataFrame:
    """Check requests repeated for the same profile and spot within a minute,
    with the first request of their chain.

    One (profile, spot) pair may hold a large share of all watches, so no
    window spans a whole pair: windows run per (pair, time bucket of
    `within_seconds`), the predecessor of a bucket's first watch is the
    previous bucket's last one, and the chain start comes from a running max
    over per-bucket summaries (one row per active bucket).
    """
    pair = ["profile_id", "spot_id"]
    w = reg.with_spot_id(Landed(spark, base).watches).select("watch_id", *pair, "requested_at")
    w = w.withColumns(
        {
            "_us": F.unix_micros("requested_at"),
            "_b": F.floor(F.unix_micros("requested_at") / F.lit(within_seconds * 1_000_000)).cast("bigint"),
        }
    )
    key = F.struct(F.col("_us"), F.col("watch_id"))
    in_bucket = Window.partitionBy(*pair, "_b").orderBy("_us", "watch_id")
    w = w.withColumn("_prev", F.lag(key).over(in_bucket))
    last_of_bucket = w.groupBy(*pair, "_b").agg(F.max(key).alias("_prev_bucket_last")).withColumn(
        "_b", F.col("_b") + 1
    )
    w = w.join(last_of_bucket, [*pair, "_b"], "left")
    prev_us = F.coalesce(F.col("_prev._us"), F.col("_prev_bucket_last._us"))
    gap = (F.col("_us") - prev_us) / F.lit(1e6)
    w = w.withColumn("gap_seconds", gap.cast("double"))
    w = w.withColumn("_start", F.coalesce(F.col("gap_seconds") > F.lit(float(within_seconds)), F.lit(True)))
    start_key = F.when(F.col("_start"), key)
    # Latest chain start at or before each watch within its bucket ...
    upto_row = in_bucket.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    w = w.withColumn("_start_here", F.max(start_key).over(upto_row))
    # ... else the latest chain start of the earlier buckets of the pair.
    summary = w.groupBy(*pair, "_b").agg(F.max(start_key).alias("_bucket_start"))
    earlier = Window.partitionBy(*pair).orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    summary = summary.withColumn("_start_before", F.max("_bucket_start").over(earlier)).drop("_bucket_start")
    w = w.join(summary, [*pair, "_b"], "left")
    first = F.coalesce(F.col("_start_here"), F.col("_start_before"))
    return w.filter(~F.col("_start")).select("watch_id", first["watch_id"].alias("first_watch_id"), "gap_seconds")
