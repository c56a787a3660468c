"""Spot registry, request manifest, spot names and range profiles."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from swellgrade.config import (
    APP_PRESET,
    DEFAULT_MODEL_IDS,
    DEFAULT_ZONE,
    FORM_LIMITS,
    REQUEST_URL_PREFIX,
    REQUEST_URL_SPOT,
    SPOT_NAME_KEYS,
    VARIABLES,
)
from swellgrade.functions.payload import first_named_string
from swellgrade.functions.text import spot_id_from_url


def with_spot_id(spots: DataFrame, url_col: str = "spot_url") -> DataFrame:
    """Adds `spot_id` derived from the URL; rows are kept as they are."""
    return spots.withColumn("spot_id", spot_id_from_url(F.col(url_col)))


def spot_registry(spots: DataFrame) -> DataFrame:
    """One clean row per spot id, merging repeated rows and URL variants."""
    s = with_spot_id(spots)
    override = F.when(F.length("name_override") > 0, F.col("name_override"))
    return s.groupBy("spot_id").agg(
        F.array_sort(F.collect_set("spot_url")).alias("urls"),
        F.min(override).alias("name_override"),
        F.coalesce(F.min("time_zone"), F.lit(DEFAULT_ZONE)).alias("time_zone"),
        F.col("spot_id").rlike("^[0-9]+$").alias("numeric_id"),
    )


def spot_zones(spots: DataFrame) -> DataFrame:
    """(spot_id, zone, name_override) per registered spot."""
    return spot_registry(spots).select(
        "spot_id", F.col("time_zone").alias("zone"), "name_override"
    )


def request_manifest(spots: DataFrame, model_ids: Sequence[int] | None = None) -> DataFrame:
    """One request per spot and distinct model id, numbered in first-occurrence
    order, with its request URL. An empty id list gives no rows."""
    ids = list(DEFAULT_MODEL_IDS if model_ids is None else model_ids)
    distinct_ids = list(dict.fromkeys(int(i) for i in ids))
    pairs = F.array(
        *[F.struct(F.lit(i).cast("int").alias("model_id"), F.lit(p).cast("int").alias("request_pos"))
          for p, i in enumerate(distinct_ids)]
    )
    spot_ids = with_spot_id(spots).select("spot_id").distinct()
    if distinct_ids:
        joined = spot_ids.select("spot_id", F.inline(pairs))
    else:
        joined = spot_ids.select(
            "spot_id", F.lit(None).cast("int").alias("model_id"), F.lit(None).cast("int").alias("request_pos")
        ).filter(F.lit(False))
    url = F.concat(
        F.lit(REQUEST_URL_PREFIX),
        F.col("model_id").cast("string"),
        F.lit(REQUEST_URL_SPOT),
        F.col("spot_id"),
    )
    return joined.select("spot_id", "model_id", "request_pos", url.alias("request_url"))


def resolve_spot_names(responses: DataFrame, payloads: DataFrame, spots: DataFrame) -> DataFrame:
    """Display name of a spot per fetch.

    `payloads` are responses with `outcome` and `payload` (see
    `annotate_outcomes`). A non-empty registry override wins as stored; else
    the fetch's first accepted payload (lowest request_pos) decides alone;
    else 'Spot <id>'.
    """
    fetches = responses.select("spot_id", "fetched_at").distinct()
    first = (
        payloads.filter(F.col("accepted"))
        .select(
            "spot_id",
            "fetched_at",
            F.struct(
                F.col("request_pos"),
                F.col("response_id"),
                first_named_string("payload", SPOT_NAME_KEYS).alias("name"),
            ).alias("cand"),
        )
        .groupBy("spot_id", "fetched_at")
        .agg(F.min("cand")["name"].alias("payload_name"), F.lit(True).alias("has_accepted"))
    )
    overrides = spot_registry(spots).select("spot_id", "name_override")
    j = fetches.join(first, ["spot_id", "fetched_at"], "left").join(overrides, "spot_id", "left")
    name = F.coalesce(
        F.col("name_override"),
        F.col("payload_name"),
        F.concat(F.lit("Spot "), F.col("spot_id")),
    )
    source = (
        F.when(F.col("name_override").isNotNull(), F.lit("override"))
        .when(F.col("payload_name").isNotNull(), F.lit("payload"))
        .otherwise(F.lit("default"))
    )
    return j.select("spot_id", "fetched_at", name.alias("spot_name"), source.alias("source"))


def _variable_entries() -> list:
    """The seven variables with their app preset and form limits."""
    return [
        F.struct(
            F.lit(i).alias("var_pos"),
            F.lit(v).alias("variable"),
            F.lit(APP_PRESET[v][0]).alias("preset_lo"),
            F.lit(APP_PRESET[v][1]).alias("preset_hi"),
            F.lit(FORM_LIMITS[v][0]).alias("min_limit"),
            F.lit(FORM_LIMITS[v][1]).alias("max_limit"),
        )
        for i, v in enumerate(VARIABLES)
    ]


def validate_profiles(profiles: DataFrame) -> DataFrame:
    """Every profile's seven ranges, completed from the app preset.

    Rows match a variable only by exact name; others are counted per profile
    in `unknown_rows`. `lo > hi` is kept as given.
    """
    distinct_rows = profiles.dropDuplicates(["profile_id", "variable", "lo", "hi"])
    is_known = F.col("variable").isin(*VARIABLES)
    known = distinct_rows.filter(is_known)
    unknown = (
        distinct_rows.filter(~is_known)
        .groupBy("profile_id")
        .agg(F.count(F.lit(1)).alias("unknown_rows"))
    )
    given = known.groupBy("profile_id", "variable").agg(
        F.first(F.nanvl("lo", F.lit(None).cast("double")), ignorenulls=True).alias("lo_given"),
        F.first(F.nanvl("hi", F.lit(None).cast("double")), ignorenulls=True).alias("hi_given"),
    )
    ids = profiles.select("profile_id").distinct()
    grid = ids.select("profile_id", F.inline(F.array(*_variable_entries())))
    j = grid.join(given, ["profile_id", "variable"], "left").join(unknown, "profile_id", "left")
    lo = F.coalesce("lo_given", "preset_lo")
    hi = F.coalesce("hi_given", "preset_hi")
    out_of_limits = (
        (lo < F.col("min_limit")) | (lo > F.col("max_limit")) | (hi < F.col("min_limit")) | (hi > F.col("max_limit"))
    )
    return j.select(
        "profile_id",
        "variable",
        lo.alias("lo"),
        hi.alias("hi"),
        (F.col("lo_given").isNull() | F.col("hi_given").isNull()).alias("filled"),
        out_of_limits.alias("out_of_limits"),
        F.coalesce("unknown_rows", F.lit(0)).cast("int").alias("unknown_rows"),
    )


def profile_ranges_wide(profiles: DataFrame) -> DataFrame:
    """One row per profile with `lo_<variable>` and `hi_<variable>` columns."""
    v = validate_profiles(profiles)
    aggs = []
    for var in VARIABLES:
        aggs.append(F.max(F.when(F.col("variable") == var, F.col("lo"))).alias(f"lo_{var}"))
        aggs.append(F.max(F.when(F.col("variable") == var, F.col("hi"))).alias(f"hi_{var}"))
    return v.groupBy("profile_id").agg(*aggs)


def preset_columns(preset: dict[str, tuple[float, float]]) -> dict[str, object]:
    """Literal lo/hi columns of a preset."""
    cols = {}
    for var in VARIABLES:
        cols[f"lo_{var}"] = F.lit(float(preset[var][0]))
        cols[f"hi_{var}"] = F.lit(float(preset[var][1]))
    return cols


def with_profile_ranges(df: DataFrame, profiles: DataFrame, profile_col: str = "profile_id") -> DataFrame:
    """Attach the profile's validated ranges; an absent profile gets the app
    preset. Adds `profile_known`."""
    wide = profile_ranges_wide(profiles).withColumn("profile_known", F.lit(True))
    j = df.join(wide, df[profile_col] == wide["profile_id"], "left").drop(wide["profile_id"])
    cols = {}
    for var in VARIABLES:
        cols[f"lo_{var}"] = F.coalesce(F.col(f"lo_{var}"), F.lit(float(APP_PRESET[var][0])))
        cols[f"hi_{var}"] = F.coalesce(F.col(f"hi_{var}"), F.lit(float(APP_PRESET[var][1])))
    cols["profile_known"] = F.coalesce(F.col("profile_known"), F.lit(False))
    return j.withColumns(cols)
