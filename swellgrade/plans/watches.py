"""Subjects of the check form: watches, and (spot, profile) pairs at a time.

A watch is graded from its spot's newest fetch not after the request, over
the week it asks for, with its profile's ranges (the app preset when the
profile is unknown). The snapshot fetch is found with a bucketed as-of
lookup over fetch keys only, and only the chosen fetches are parsed.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from swellgrade.functions.timecols import utc_literal

from swellgrade.config import DEFAULT_AS_OF, DEFAULT_ZONE
from swellgrade.operators.asof import asof_latest
from swellgrade.operators.ingest import parse_forecasts
from swellgrade.operators.registry import spot_zones, with_profile_ranges, with_spot_id
from swellgrade.operators.resample import FETCH
from swellgrade.operators.windows import with_week_window
from swellgrade.sources.tables import dedupe_landed, read_models, read_profiles, read_spots, read_table, read_watches


@dataclass
class Landed:
    """The landed tables of one source folder."""

    spark: SparkSession
    base: str

    @property
    def responses_raw(self) -> DataFrame:
        return read_table(self.spark, self.base, "responses")

    @property
    def responses(self) -> DataFrame:
        return dedupe_landed(self.responses_raw)

    @property
    def models(self) -> DataFrame:
        return read_models(self.spark, self.base)

    @property
    def spots(self) -> DataFrame:
        return read_spots(self.spark, self.base)

    @property
    def profiles(self) -> DataFrame:
        return read_profiles(self.spark, self.base)

    @property
    def watches(self) -> DataFrame:
        return read_watches(self.spark, self.base)

    def fetch_keys(self) -> DataFrame:
        return self.responses_raw.select(*FETCH).distinct()

    def forecast_of(self, fetches: DataFrame) -> DataFrame:
        """parse_forecasts of the given fetches only."""
        wanted = fetches.select(*FETCH).filter(F.col("fetched_at").isNotNull()).distinct()
        resp = dedupe_landed(self.responses_raw.join(wanted, FETCH, "left_semi"))
        return parse_forecasts(resp, self.models)

    def forecast(self) -> DataFrame:
        return parse_forecasts(self.responses, self.models)


def with_zone(df: DataFrame, spots: DataFrame) -> DataFrame:
    """Adds `zone` from the registry; unknown spots get the default zone."""
    zones = spot_zones(spots).select("spot_id", "zone")
    j = df.join(zones, "spot_id", "left")
    return j.withColumn("zone", F.coalesce("zone", F.lit(DEFAULT_ZONE)))


def watch_subjects(landed: Landed) -> DataFrame:
    """Every watch with spot_id, zone, snapshot fetched_at (NULL if none),
    week window and ranges."""
    w = with_zone(with_spot_id(landed.watches), landed.spots)
    w = asof_latest(w, landed.fetch_keys(), ["spot_id"], "requested_at", "fetched_at", "fetched_at")
    w = with_week_window(w)
    return with_profile_ranges(w, landed.profiles)


def pair_subjects(landed: Landed, as_of: str = DEFAULT_AS_OF, week_from: str | None = None) -> DataFrame:
    """Distinct (spot_id, profile_id) of watches, graded at one time `as_of`
    (a UTC time) from the spot's newest fetch not after it.

    The week starts on the local day of `as_of`, or at `week_from`, a wall-clock
    time in each spot's own zone."""
    at = utc_literal(as_of)
    pairs = with_spot_id(landed.watches).select("spot_id", "profile_id").distinct()
    newest = (
        landed.responses_raw.filter(F.col("fetched_at") <= at)
        .groupBy("spot_id")
        .agg(F.max("fetched_at").alias("fetched_at"))
    )
    p = with_zone(pairs.join(newest, "spot_id"), landed.spots).withColumn("as_of", at)
    p = with_week_window(p.withColumn("week_from", F.lit(week_from).cast("timestamp_ntz")), "as_of")
    return with_profile_ranges(p, landed.profiles)
