"""Stored tables of the jobs.

Stored tables live under the cluster's shared checkpoint folder
(`spark.checkpoint.dir`), so every executor can read them and they survive
the loss of any executor. A folder of our own is made only when the session
names none, which is the case in local tests.
"""

from __future__ import annotations

import hashlib
import tempfile
import uuid

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, SparkSession

_OWN_ROOT: dict[int, str] = {}
# Folders of intermediate tables, by the application that made them.
_MADE: dict[str, list[str]] = {}
# Version of the stored tables and stream state. A change to what a job
# stores bumps it, so a new release never resumes state written by an old one.
STATE_VERSION = "v8"


def work_root(spark: SparkSession) -> str:
    """Shared folder for stored tables and stream checkpoints."""
    conf = spark.sparkContext.getConf()
    root = conf.get("spark.checkpoint.dir", None) or spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder that the driver and all executors share")
        key = id(spark.sparkContext)
        if key not in _OWN_ROOT:
            _OWN_ROOT[key] = tempfile.mkdtemp(prefix="swellgrade-")
            spark.sparkContext.setCheckpointDir(_OWN_ROOT[key])
        root = _OWN_ROOT[key]
    return root.rstrip("/")


def stored_path(spark: SparkSession, job: str, source: str, table: str) -> str:
    """Deterministic location of one stored table of a job over one source."""
    tag = hashlib.sha1(source.encode("utf-8")).hexdigest()[:12]
    return f"{work_root(spark)}/swellgrade/{STATE_VERSION}/{job}/{tag}/{table}"


def file_system(spark: SparkSession, path: str) -> tuple[JavaObject, JavaObject]:
    """The session's file system for `path`, and the path as it takes it."""
    target = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), target


def listed_files(spark: SparkSession, pattern: str) -> dict[str, tuple[int, int]]:
    """Size and modification time of each file that a path or pattern matches, or that lies in a matched folder; hidden files aside."""
    files, path = file_system(spark, pattern)
    found = [each for top in files.globStatus(path) or [] for each in (files.listStatus(top.getPath()) if top.isDirectory() else [top])]
    shown = [each for each in found if each.getPath().getName()[0] not in "._"]
    return {str(each.getPath()): (each.getLen(), each.getModificationTime()) for each in shown}


def fresh_path(spark: SparkSession, label: str) -> str:
    """A folder name under the shared folder that no other call gets."""
    return f"{work_root(spark)}/swellgrade/runs/{label}-{uuid.uuid4().hex}"


def remove_intermediates(spark: SparkSession) -> int:
    """Delete the intermediate tables that `keep` stored in this application; returns their number.

    For the end of a job, when its results are written: DataFrames that were
    built on these tables can't be read afterwards.
    """
    made = _MADE.pop(spark.sparkContext.applicationId, [])
    for each in made:
        files, path = file_system(spark, each)
        files.delete(path, True)
    return len(made)


def keep(df: DataFrame, label: str) -> DataFrame:
    """Write `df` once to a folder of its own and return it read back.

    Used where one plan would otherwise recompute an expensive input (such
    as parsed payloads) for each of its consumers; it also cuts lineage, so
    a lost executor replays from the stored table, not from the raw scan.
    No later call writes to the same folder, so the returned table stays
    readable until `remove_intermediates`.
    """
    spark = df.sparkSession
    path = fresh_path(spark, label)
    _MADE.setdefault(spark.sparkContext.applicationId, []).append(path)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def materialize(df: DataFrame, job: str, source: str, table: str) -> DataFrame:
    """`keep` for one named input of a job over one source."""
    return keep(df, f"{job}-{table}")
