"""Readers of the landed tables, always under a declared schema.

`base` is a folder holding one Parquet dataset per table
(`<base>/<name>.parquet`). Nothing is inferred, so a schema drift in the
landed data fails loudly instead of changing column types downstream.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

SCHEMAS: dict[str, T.StructType] = {
    "models": T.StructType(
        [T.StructField("model_id", T.IntegerType()), T.StructField("catalog_name", T.StringType())]
    ),
    "spots": T.StructType(
        [
            T.StructField("spot_url", T.StringType()),
            T.StructField("name_override", T.StringType()),
            T.StructField("time_zone", T.StringType()),
        ]
    ),
    "profiles": T.StructType(
        [
            T.StructField("profile_id", T.StringType()),
            T.StructField("variable", T.StringType()),
            T.StructField("lo", T.DoubleType()),
            T.StructField("hi", T.DoubleType()),
        ]
    ),
    "watches": T.StructType(
        [
            T.StructField("watch_id", T.LongType()),
            T.StructField("profile_id", T.StringType()),
            T.StructField("spot_url", T.StringType()),
            T.StructField("requested_at", T.TimestampType()),
            T.StructField("week_from", T.TimestampNTZType()),
        ]
    ),
    "responses": T.StructType(
        [
            T.StructField("response_id", T.LongType()),
            T.StructField("spot_id", T.StringType()),
            T.StructField("model_id", T.IntegerType()),
            T.StructField("request_pos", T.IntegerType()),
            T.StructField("fetched_at", T.TimestampType()),
            T.StructField("landed_at", T.TimestampType()),
            T.StructField("http_status", T.IntegerType()),
            T.StructField("body", T.StringType()),
        ]
    ),
}


def table_path(base: str, name: str) -> str:
    return f"{base.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(base, name))


def read_models(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "models")


def read_spots(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "spots")


def read_profiles(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "profiles")


def read_watches(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "watches")


def dedupe_landed(responses: DataFrame) -> DataFrame:
    """Each response_id once. Copies of a response are identical rows, so any
    copy may stay. They are partitioned by fetch, which per-fetch work reuses.

    The number of tasks is given, since the planner would merge short bodies
    into about one task per core, though parsing them takes long: a core with
    one more task than the others would keep all of them waiting.
    """
    tasks = int(responses.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return responses.repartition(tasks, "spot_id", "fetched_at").dropDuplicates(["spot_id", "fetched_at", "response_id"])


def once(rows: DataFrame) -> DataFrame:
    """One row per response of a table with a row for each landed copy.

    For short results: parse first, then compare copies, so that no body is
    moved between tasks.
    """
    return rows.dropDuplicates(["response_id"])


def read_responses(spark: SparkSession, base: str) -> DataFrame:
    """The landed responses, each response_id exactly once."""
    return dedupe_landed(read_table(spark, base, "responses"))
