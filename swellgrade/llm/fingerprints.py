"""Document fingerprints: bottom-k sketches of word-shingle hashes.

A sketch keeps the k smallest distinct hashes of a text's shingles. The sketch
of several parts is the k smallest of their sketches together, so sketches
merge; two sketches estimate resemblance and containment, and one alone the
number of distinct shingles.
"""

from __future__ import annotations

import base64
import hashlib
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from swellgrade.llm.ordering import block_of, block_starts

SHINGLE_WORDS = 5
SKETCH_SIZE = 128
_STEP = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0x85EBCA77C2B2AE63, 0x27D4EB2F165667C5], dtype="uint64")


class _WordHashes(dict):
    """Hash of each distinct word, computed at its first lookup; bounded."""

    def __missing__(self, word: bytes) -> int:
        if len(self) > 500_000:
            self.clear()
        value = self[word] = xxhash.xxh64_intdigest(word)
        return value


_HASHES = _WordHashes()


def shingle_hashes(text: str) -> np.ndarray:
    """A hash for each run of five words, ASCII letters in lower case.

    Four empty words stand before the text, so short texts have shingles too
    and keep those of their beginning when their end changes.
    """
    words = text.encode("utf-8").lower().split()
    padded = np.zeros(len(words) + SHINGLE_WORDS - 1, dtype="uint64")
    padded[SHINGLE_WORDS - 1 :] = np.fromiter(map(_HASHES.__getitem__, words), "uint64", len(words))
    mixed = np.zeros(len(words), dtype="uint64")
    for i in range(SHINGLE_WORDS):
        mixed += padded[i : i + len(words)] * _STEP[i]
    mixed ^= mixed >> np.uint64(32)
    mixed *= np.uint64(0xD6E8FEB86659FD93)
    mixed ^= mixed >> np.uint64(32)
    return mixed


def sketch(text: str, size: int = SKETCH_SIZE) -> np.ndarray:
    """The `size` smallest distinct shingle hashes, ascending."""
    return np.unique(shingle_hashes(text))[:size]


def merge(sketches: Iterable[np.ndarray], size: int = SKETCH_SIZE) -> np.ndarray:
    """The sketch of all parts together, from the parts' sketches."""
    return np.unique(np.concatenate([np.empty(0, "uint64"), *sketches]))[:size]


def distinct_shingles(one: np.ndarray, size: int = SKETCH_SIZE) -> float:
    """Estimated number of distinct shingles; exact below the sketch size."""
    return float(len(one)) if len(one) < size else (size - 1) / ((float(one[-1]) + 1) / 2.0**64)


def resemblance(a: np.ndarray, b: np.ndarray, size: int = SKETCH_SIZE) -> float:
    """Estimated share of common shingles among all of both texts. Texts without words are alike."""
    together = merge([a, b], size)
    if not len(together):
        return 1.0
    return len(np.intersect1d(np.intersect1d(a, b, assume_unique=True), together, assume_unique=True)) / len(together)


def containment(a: np.ndarray, b: np.ndarray, size: int = SKETCH_SIZE) -> float:
    """Estimated share of a's shingles that b has too."""
    if not len(a):
        return 1.0
    common = resemblance(a, b, size) * distinct_shingles(merge([a, b], size), size)
    return min(1.0, common / distinct_shingles(a, size))


def as_text(one: np.ndarray) -> str:
    """A sketch as text: its hashes as little-endian bytes in base64."""
    return base64.b64encode(one.astype("<u8").tobytes()).decode()


def from_text(text: str) -> np.ndarray:
    return np.frombuffer(base64.b64decode(text), dtype="<u8")


RESULT = (
    "doc_id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string,"
    " near_edited double, near_next double, kept_in_edited double, n_shingles double"
)


def _compare(rows: Iterator[tuple]) -> Iterator[tuple]:
    """Each row beside the one after it in its block; the rows come sorted."""
    before = None
    for block, doc_id, text in rows:
        current = (block, doc_id, text, sketch(text))
        if before is not None and before[0] == block:
            _, last_id, last, own = before
            half = len(last) // 2
            edited = last[: len(last) - half] + text[:half]
            changed = sketch(edited)
            yield (
                last_id, len(last), hashlib.sha256(edited.encode("utf-8")).hexdigest(),
                as_text(own), as_text(changed), resemblance(own, changed), resemblance(own, current[3]),
                containment(own, changed), distinct_shingles(own),
            )
        before = current


def edit_likeness(docs: DataFrame) -> DataFrame:
    """Fingerprints of every text and of an edited copy of it, compared.

    The edited copy has its last half replaced by the beginning of the next
    document (by id; the first one follows the last). Rows are sorted within
    id blocks, and the first document of a block also closes the block before
    it, so the texts move once. Rows that share an id are ordered by their
    text; rows without an id have no place in the order and are left out. An
    empty table gives no rows.
    """
    docs = docs.where(F.col("doc_id").isNotNull()).select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))
    starts = block_starts(docs, "doc_id")
    own = docs.select(block_of(F.col("doc_id"), starts).alias("block"), F.lit(0).alias("closing"), "doc_id", "text")
    # One row per block, and blocks are bounded in number.
    closers = docs.sparkSession.createDataFrame([(start, (i - 1) % len(starts)) for i, start in enumerate(starts)], "doc_id long, block int")
    first = docs.join(F.broadcast(closers), "doc_id").groupBy("block", "doc_id").agg(F.min("text").alias("text"))
    closing = first.select("block", F.lit(1).alias("closing"), "doc_id", "text")

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        names = [field.split()[0] for field in RESULT.split(",")]
        made = []
        for row in _compare(row for batch in batches for row in zip(batch["block"], batch["doc_id"], batch["text"], strict=True)):
            made.append(row)
            if len(made) == 500:
                yield pd.DataFrame(made, columns=names)
                made = []
        if made:
            yield pd.DataFrame(made, columns=names)

    together = own.unionByName(closing).repartition("block")
    return together.sortWithinPartitions("block", "closing", "doc_id", "text").mapInPandas(compare, RESULT)


def fingerprint_edits(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprints of all documents, each compared with its edited copy and with the next document."""
    return edit_likeness(spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text"))
