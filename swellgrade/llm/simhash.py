"""SimHash near-duplicates, found exactly with vantage-point trees.

Distinct 64-bit fingerprints are dealt to shards by their Hamming distance to
vantage points. Points near a boundary go to both sides, so by the triangle
inequality every pair within the allowed distance meets in some shard. Inside a
shard the same rule splits on until the parts are small enough to compare.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from swellgrade.llm.components import components
from swellgrade.sources.sinks import keep

SHINGLE_WORDS = 3
MOST_BITS = 2
SEED = 42
# Fingerprints that the shards' tree is fitted on, and those that a shard should get.
SAMPLE_SIZE = 50_000
SHARD_SIZE = 4_000
# Parts of a shard up to this size are compared directly.
PART_SIZE = 256


def simhash(text: str, shingle_words: int = SHINGLE_WORDS) -> int:
    """Bit i is 1 if it is set in over half of the shingles' XXH64 hashes; 0 for a text without words.

    ASCII letters are lower-cased and words end at ASCII white space. A text
    with fewer words than a shingle is one shingle.
    """
    words = text.encode().lower().split()
    if not words:
        return 0
    joined, run = b" ".join(words), min(shingle_words, len(words))
    sizes = np.fromiter(map(len, words), "int64", len(words))
    ends = np.cumsum(sizes + 1) - 1
    shingles = map(slice, (ends - sizes)[: len(words) - run + 1].tolist(), ends[run - 1 :].tolist())
    digest = xxhash.xxh64_intdigest
    hashes = np.fromiter((digest(joined[part], SEED) for part in shingles), ">u8", len(words) - run + 1)
    votes = np.zeros(64, dtype="int64")
    for i in range(0, len(hashes), 1 << 16):
        part = hashes[i : i + (1 << 16)]
        votes += np.unpackbits(part.view("uint8")).reshape(-1, 64).sum(axis=0, dtype="int64")
    return int.from_bytes(np.packbits(2 * votes > len(hashes)).tobytes(), "big")


def simhash_of(text: Column, shingle_words: int = SHINGLE_WORDS) -> Column:
    """The fingerprint of a text column, as a signed 64-bit integer."""

    @F.pandas_udf("long")
    def fingerprint(texts: pd.Series) -> pd.Series:
        return pd.Series(np.array([simhash(text, shingle_words) for text in texts], dtype="uint64").view("int64"))

    return fingerprint(F.coalesce(text, F.lit("")))


class VantageTree:
    """Splits fingerprints into overlapping parts that keep every close pair together.

    A node has a vantage point and a radius. Points up to the radius plus
    `bits` go inside, points beyond the radius go outside: of a pair within
    `bits`, either both lie beyond the radius, or one lies within it and the
    other at most `bits` further.
    """

    def __init__(self, sample: np.ndarray, part_size: float, bits: int = MOST_BITS, seed: int = 1):
        self.bits, self.leaves = bits, 0
        self.root = self._grow(sample, part_size, np.random.default_rng(seed))

    def _grow(self, points: np.ndarray, part_size: float, random: np.random.Generator):
        if len(points) > part_size:
            best = None
            for vantage in random.choice(points, 8):
                distance = np.bitwise_count(points ^ vantage)
                # The radius whose larger side is smallest.
                upto = np.cumsum(np.bincount(distance, minlength=65 + self.bits))
                larger = np.maximum(upto[self.bits :], len(points) - upto[: len(upto) - self.bits])
                if best is None or larger.min() < best[0]:
                    best = (larger.min(), vantage, int(larger.argmin()), distance)
            larger, vantage, radius, distance = best
            if larger <= 0.8 * len(points):
                inner = self._grow(points[distance <= radius + self.bits], part_size, random)
                return vantage, radius, inner, self._grow(points[distance > radius], part_size, random)
        self.leaves += 1
        return self.leaves - 1

    def parts(self, points: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
        """Leaf numbers with the positions of the points that belong there."""
        open_parts = [(self.root, np.arange(len(points)))]
        while open_parts:
            node, at = open_parts.pop()
            if isinstance(node, int):
                yield node, at
            elif len(at):
                vantage, radius, inner, outer = node
                distance = np.bitwise_count(points[at] ^ vantage)
                open_parts += [(inner, at[distance <= radius + self.bits]), (outer, at[distance > radius])]


def local_roots(points: np.ndarray, bits: int = MOST_BITS) -> np.ndarray:
    """For each of some distinct fingerprints, the position of one member of its group; groups are exact."""
    parent = np.arange(len(points))

    def root(i: int) -> int:
        while parent[i] != i:
            parent[i] = parent[parent[i]]
            i = parent[i]
        return i

    tree = VantageTree(points, PART_SIZE, bits)
    for _, at in tree.parts(points):
        for one, other in _tied(points[at], bits):
            a, b = root(at[one]), root(at[other])
            parent[max(a, b)] = min(a, b)
    return np.array([root(i) for i in range(len(points))], dtype="int64")


def _tied(points: np.ndarray, bits: int) -> Iterator[tuple[int, int]]:
    """Links that join each group of close points, fewer than there are points.

    Each point is compared once with those that no group has taken yet.
    """
    if len(points) <= PART_SIZE:
        close = np.bitwise_count(points[:, None] ^ points) <= bits
        if np.count_nonzero(close) == len(points):
            return
    free = np.arange(len(points))
    while len(free):
        front, free = free[:1], free[1:]
        while len(front) and len(free):
            near = np.bitwise_count(points[free][:, None] ^ points[front[:64]]) <= bits
            hit = near.any(axis=1)
            for position, partner in zip(free[hit], front[:64][near[hit].argmax(axis=1)], strict=True):
                yield int(position), int(partner)
            front, free = np.concatenate([front[64:], free[hit]]), free[~hit]


def close_groups(fingerprints: DataFrame, bits: int = MOST_BITS) -> DataFrame:
    """(fingerprint, root) of the distinct fingerprints that have another within `bits`, directly or by a chain."""
    rows = fingerprints.count()
    fraction = min(1.0, 1.2 * SAMPLE_SIZE / max(rows, 1))
    # The tree is fitted on a bounded sample; every fingerprint is dealt out by it.
    sample = fingerprints.sample(fraction, seed=1).limit(SAMPLE_SIZE).toPandas()["fingerprint"].to_numpy("int64").view("uint64")
    tree = VantageTree(np.sort(sample), max(16, SHARD_SIZE * len(sample) / max(rows, 1)), bits)
    shared = fingerprints.sparkSession.sparkContext.broadcast(tree)

    def deal(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            values = batch["fingerprint"].to_numpy("int64")
            for shard, at in shared.value.parts(values.view("uint64")):
                yield pd.DataFrame({"shard": shard, "fingerprint": values[at]})

    def link(shard: pd.DataFrame) -> pd.DataFrame:
        values = np.sort(shard["fingerprint"].to_numpy("int64"))
        roots = local_roots(values.view("uint64"), bits)
        linked = roots != np.arange(len(values))
        return pd.DataFrame({"a": values[linked], "b": values[roots[linked]]})

    links = fingerprints.mapInPandas(deal, "shard int, fingerprint long").groupBy("shard").applyInPandas(link, "a long, b long")
    return components(links).withColumnRenamed("node", "fingerprint")


def near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, bits: int = MOST_BITS) -> DataFrame:
    """(doc_id, fingerprint, component_id) of every row.

    Rows whose fingerprints differ in at most `bits` bits are linked;
    component_id is the smallest doc_id that links lead to. Null and empty
    texts have fingerprint 0 and are linked like others. Rows without a doc_id
    join their component without naming it; a component of such rows alone has
    a null id.
    """
    marked = keep(docs.select("doc_id", simhash_of(F.col("text"), shingle_words).alias("fingerprint")), "fingerprints")
    # Equal fingerprints are one node from here on, however many rows share them.
    nodes = keep(marked.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")), "distinct-fingerprints")
    groups = close_groups(nodes.select("fingerprint"), bits)
    placed = nodes.join(groups, "fingerprint", "left").withColumn("root", F.coalesce("root", "fingerprint"))
    named = placed.groupBy("root").agg(F.min("first_id").alias("component_id"))
    by_fingerprint = placed.select("fingerprint", "root").join(named, "root").select("fingerprint", "component_id")
    return marked.join(by_fingerprint, "fingerprint").select("doc_id", "fingerprint", "component_id")


def document_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint and near-duplicate component of every document."""
    found = near_duplicates(spark.read.parquet(f"{folder}/documents.parquet"))
    return found.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))


def one_of_each(docs: DataFrame) -> DataFrame:
    """One document of each near-duplicate component, with all its columns: the one with the smallest doc_id.

    Rows that share a doc_id are one document and stay together. Rows without
    a doc_id can't be told apart and are left out.
    """
    kept = near_duplicates(docs).where("doc_id = component_id").select("doc_id").distinct()
    return docs.join(kept, "doc_id", "left_semi")
