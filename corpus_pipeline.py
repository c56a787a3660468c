"""The corpus pipeline: from raw documents to token-id files.

Each stage takes the session, the documents that the stage before it kept and
the folder of the other tables. All but the last return documents with their
columns unchanged, further columns included. An empty table stays empty in
every stage. A null text counts as the empty text.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from swellgrade.llm.decontamination import without_benchmark_text
from swellgrade.llm.mixing import mixed_documents
from swellgrade.llm.quality import good_documents
from swellgrade.llm.simhash import one_of_each
from swellgrade.llm.token_files import tokenize
from swellgrade.sources.sinks import fresh_path


def keep_good_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop what the quality rules reject. Texts without words are scored by the same rules."""
    return good_documents(spark, docs, folder)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near duplicates: the smallest doc_id.

    Texts without words are one group. Rows that share a doc_id stay together,
    and rows without one are left out.
    """
    return one_of_each(docs)


def drop_benchmark_text(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that consist of benchmark passages to a twentieth or more.

    Texts without words have no passages and stay. Without benchmark items all stay.
    """
    return without_benchmark_text(docs, spark.read.parquet(f"{folder}/benchmark.parquet"))


def mix_domains(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Repeat documents of small domains until the domains meet their target weights.

    Every row stays at least once, those without words or a language included.
    """
    return mixed_documents(docs)


def write_tokens(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Write the documents' token ids to files; one row per document, read back from them.

    A text without words has its end id only. Rows without a doc_id are left out.
    """
    return tokenize(spark, docs)


Stage = Callable[[SparkSession, DataFrame, str], DataFrame]

STAGES: list[tuple[str, Stage]] = [
    ("quality", keep_good_quality),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_benchmark_text),
    ("mixing", mix_domains),
    ("token_files", write_tokens),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the folder's documents; each result is stored and read by the next stage."""
    docs = spark.read.parquet(os.path.join(folder, "documents.parquet"))
    path = fresh_path(spark, "corpus")
    for number, (name, stage) in enumerate(STAGES):
        stored = f"{path}/{number}-{name}"
        stage(spark, docs, folder).write.parquet(stored)
        docs = spark.read.parquet(stored)
    return docs
