"""As-of lookup: the latest right-hand time not after each left-hand time.

Spark has no as-of join. A per-key window over all events would put a hot
key (one spot polled far more often than the rest) into a single task, so
the lookup is split in two bounded parts:

* within the same time bucket, an equi-join on (key, bucket) plus a range
  filter and a max; each left time meets at most one bucket of right times;
* before the bucket, a running max over per-bucket maxima, one row per
  (key, bucket) on either side, so a key's window holds one row per active
  bucket rather than one per event.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def asof_latest(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    left_time: str,
    right_time: str,
    out_col: str,
    bucket_seconds: int = 3600,
) -> DataFrame:
    """Adds `out_col` to `left`: the greatest `right_time` <= `left_time`
    among `right` rows with equal keys, NULL if there is none."""
    keys = list(keys)

    def bucket(c):
        return F.floor(F.unix_seconds(F.col(c)) / F.lit(bucket_seconds)).cast("bigint")

    rt = right.select(*keys, F.col(right_time).alias("_rt")).distinct().withColumn("_b", bucket("_rt"))
    lq = left.select(*keys, F.col(left_time).alias("_lt")).distinct().withColumn("_b", bucket("_lt"))

    same = (
        lq.join(rt, keys + ["_b"])
        .where(F.col("_rt") <= F.col("_lt"))
        .groupBy(*keys, "_lt")
        .agg(F.max("_rt").alias("_same"))
    )

    per_bucket = rt.groupBy(*keys, "_b").agg(F.max("_rt").alias("_bmax")).withColumn("_kind", F.lit(1))
    asked = lq.select(*keys, "_b").distinct().withColumn("_bmax", F.lit(None).cast("timestamp"))
    asked = asked.withColumn("_kind", F.lit(0))
    w = Window.partitionBy(*keys).orderBy("_b", "_kind").rowsBetween(Window.unboundedPreceding, -1)
    before = (
        per_bucket.unionByName(asked)
        .withColumn("_prev", F.last("_bmax", ignorenulls=True).over(w))
        .filter(F.col("_kind") == 0)
        .select(*keys, "_b", "_prev")
    )

    answer = (
        lq.join(same, keys + ["_lt"], "left")
        .join(before, keys + ["_b"], "left")
        .select(*keys, "_lt", F.coalesce("_same", "_prev").alias(out_col))
    )
    renamed = answer.select(
        *[F.col(k).alias(f"_ak{i}") for i, k in enumerate(keys)], F.col("_lt").alias("_alt"), out_col
    )
    cond = F.col(left_time) == F.col("_alt")
    for i, k in enumerate(keys):
        cond = cond & F.col(k).eqNullSafe(F.col(f"_ak{i}"))
    joined = left.join(renamed, cond, "left")
    return joined.drop("_alt", *[f"_ak{i}" for i in range(len(keys))])
