"""Language identification by cross-parsing.

Each language has a suffix automaton of sample text. A document is cut greedily
into the longest phrases that occur in the sample; text of the same language
needs few long phrases, other text many short ones. The language whose phrases
cost the fewest bits wins.
"""

from __future__ import annotations

from collections.abc import Iterable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

# Sample text of a language: at most so many excerpts of at most so many characters.
MOST_EXCERPTS = 256
EXCERPT_CHARS = 160
# Cells of the table that every Python worker holds; samples get shorter if there are too many languages.
MOST_CELLS = 1 << 25
# Texts are read side by side in blocks of so many bytes; a phrase ends with its block.
BLOCK_BYTES = 4096
BLOCKS_AT_ONCE = 1 << 14
UNKNOWN = "und"

# Every ASCII character but letters is a gap between words.
_WORDS = bytes(c if c > 127 or chr(c).isalpha() else 32 for c in range(256))
_GAP = 0


def words_only(text: str) -> bytes:
    """Lower-cased UTF-8 text with one space for each run of ASCII characters that are no letters."""
    return b" " + b" ".join(text.lower().encode().translate(_WORDS).split()) + b" "


def _automaton(texts: Iterable[bytes]) -> tuple[list[dict[int, int]], list[int]]:
    """The steps of a generalised suffix automaton, and the byte that leads to each state."""
    steps: list[dict[int, int]] = [{}]
    link, length, entered = [-1], [0], [-1]

    def add(ways: dict[int, int], size: int, up: int, byte: int) -> int:
        steps.append(ways)
        link.append(up)
        length.append(size)
        entered.append(byte)
        return len(steps) - 1

    def shorter_runs(state: int, byte: int) -> int:
        """The state for exactly the runs of `state` followed by `byte`; split off if longer runs share it."""
        target = steps[state][byte]
        if length[target] == length[state] + 1:
            return target
        copy = add(dict(steps[target]), length[state] + 1, link[target], byte)
        link[target] = copy
        while state >= 0 and steps[state].get(byte) == target:
            steps[state][byte] = copy
            state = link[state]
        return copy

    for text in texts:
        last = 0
        for byte in text:
            if byte in steps[last]:
                last = shorter_runs(last, byte)
                continue
            made, above = add({}, length[last] + 1, 0, byte), last
            while above >= 0 and byte not in steps[above]:
                steps[above][byte] = made
                above = link[above]
            if above >= 0:
                link[made] = shorter_runs(above, byte)
            last = made
    return steps, entered


class PhraseCounter:
    """Counts the phrases of many texts under the samples of all languages at once.

    The automata share one table with a row per state and a column per byte in
    use. A cell holds where the byte leads, and how many phrases it ends: none
    if the phrase goes on, one if it starts the next phrase, one more if the
    sample lacks the byte, which then is a phrase by itself. Repeated gaps
    count once.
    """

    ENDS = 29

    def __init__(self, samples: dict[str, list[bytes]]):
        self.languages = sorted(samples)
        used = sorted({byte for texts in samples.values() for text in texts for byte in text} - {32})
        self.symbol = np.full(256, len(used) + 1, dtype="uint8")  # the last column is for bytes that no sample has
        self.symbol[[32, *used]] = np.arange(len(used) + 1)
        for byte in range(128):
            if _WORDS[byte] == 32:
                self.symbol[byte] = _GAP
        width, rows, roots, bits = len(used) + 2, [], [], []
        for language in self.languages:
            steps, entered = _automaton(samples[language])
            base = sum(map(len, rows))
            part = np.zeros((len(steps), width), dtype="int64")
            known = np.zeros(part.shape, dtype=bool)
            at = np.array([(state, self.symbol[byte], target) for state, ways in enumerate(steps) for byte, target in ways.items()], dtype="int64").reshape(-1, 3)
            part[at[:, 0], at[:, 1]] = at[:, 2]
            known[at[:, 0], at[:, 1]] = True
            after_gap = np.array(entered) == 32
            part[after_gap, _GAP], known[after_gap, _GAP] = np.flatnonzero(after_gap), True
            ends = np.where(known, 0, np.where(known[0], 1, 2))
            ends[0] = ~known[0]
            part = np.where(known, part, part[0])
            rows.append((part + base) * width + (ends << self.ENDS))
            roots.append(base * width)
            bits.append(np.log2(1 + sum(map(len, samples[language]))))
        self.table = np.concatenate(rows).astype("uint32").ravel() if rows else np.zeros(0, "uint32")
        self.roots = np.array(roots, dtype="uint32")
        self.bits_a_phrase = np.array(bits)

    def count(self, data: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        """Phrases of each text (rows) under each language; texts are slices of the bytes `data`."""
        blocks = -(-sizes // BLOCK_BYTES)
        text = np.repeat(np.arange(len(sizes)), blocks)
        within = (np.arange(len(text)) - np.repeat(np.cumsum(blocks) - blocks, blocks)) * BLOCK_BYTES
        at, size = starts[text] + within, np.minimum(sizes[text] - within, BLOCK_BYTES)
        found = np.zeros((len(sizes), len(self.languages)), dtype="int64")
        for i in range(0, len(text), BLOCKS_AT_ONCE):
            part = slice(i, i + BLOCKS_AT_ONCE)
            phrases = self._count_blocks(data, at[part], size[part])
            for k, column in enumerate(phrases):
                found[:, k] += np.bincount(text[part], weights=column, minlength=len(sizes)).astype("int64")
        return found

    def _count_blocks(self, data: np.ndarray, at: np.ndarray, size: np.ndarray) -> np.ndarray:
        longest_first = np.argsort(-size, kind="stable")
        at, size = at[longest_first].copy(), size[longest_first]
        active = np.searchsorted(-size, -np.arange(size[0]), side="left") if len(size) else []
        state = np.repeat(self.roots[:, None], len(at), axis=1)
        phrases = np.zeros(state.shape, dtype="int64")
        place = np.uint32((1 << self.ENDS) - 1)
        for n in active:
            cells = self.table.take(state[:, :n] + self.symbol[data[at[:n]]])
            phrases[:, :n] += cells >> self.ENDS
            state[:, :n] = cells & place
            at[:n] += 1
        phrases += state != self.roots[:, None]
        result = np.empty_like(phrases)
        result[:, longest_first] = phrases
        return result

    def judge(self, texts: pa.Array) -> tuple[list[str], np.ndarray]:
        """The language of each text, and by what share its phrases cost fewer bits than the runner-up's."""
        texts = texts.cast(pa.large_binary())
        ends = np.frombuffer(texts.buffers()[1], dtype="int64")[texts.offset : texts.offset + len(texts) + 1]
        data = np.frombuffer(texts.buffers()[2] or b"", dtype="uint8")
        cost = self.count(data, ends[:-1], np.diff(ends)) * self.bits_a_phrase
        best = cost.argmin(axis=1)
        lowest = cost[np.arange(len(cost)), best]
        cost[np.arange(len(cost)), best] = np.inf
        score = 1 - np.divide(lowest, cost.min(axis=1), out=np.ones(len(cost)), where=cost.min(axis=1) > 0)
        return [self.languages[i] for i in best], score


def language_samples(labelled: DataFrame) -> dict[str, list[bytes]]:
    """Sample text of every language in `labelled` (text, lang).

    A language gets excerpts of at most `MOST_EXCERPTS` texts, chosen by a hash
    of the text, each from a place that the hash chooses too. Equal texts are
    taken once. Rows without a language or without letters teach nothing.
    """
    sizes = labelled.where("lang is not null").groupBy("lang").count().collect()  # one row a language
    if not sizes:
        return {}
    # An even share of each language, a few times what is needed, so that only that much is moved.
    shares = F.create_map(*[F.lit(part) for lang, rows in sizes for part in (lang, max(1, rows // (8 * MOST_EXCERPTS)))])
    rows = labelled.withColumn("h", F.xxhash64("text")).where(F.pmod("h", shares[F.col("lang")]) == 0).where(F.col("text").rlike(r"\p{L}"))
    hashed = rows.select("lang", "h", F.length("text").alias("n"), "text")
    start = F.pmod("h", F.greatest(F.col("n") - EXCERPT_CHARS, F.lit(0)) + 1).cast("int") + 1
    excerpts = hashed.select("lang", "h", F.substring("text", start, F.lit(EXCERPT_CHARS)).alias("excerpt")).distinct()
    order = Window.partitionBy("lang").orderBy(F.xxhash64("h"), "excerpt")
    chosen = excerpts.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= MOST_EXCERPTS)
    samples: dict[str, list[bytes]] = {}
    for row in chosen.orderBy("rank", "lang").collect():  # bounded by languages x MOST_EXCERPTS
        samples.setdefault(row["lang"], []).append(words_only(row["excerpt"]))
    # An automaton has fewer than two states a byte, and a column for each byte in use.
    most = MOST_CELLS // (2 * 128 * max(1, len(samples)))
    for texts in samples.values():
        while len(texts) > 1 and sum(map(len, texts)) > most:
            texts.pop()
    return samples


def with_language(docs: DataFrame, samples: dict[str, list[bytes]], text: Column | None = None) -> DataFrame:
    """(row, language, score): the likeliest language of each document, and how clear it is.

    The score is the share of bits saved against the second best language: 0
    for a tie, towards 1 for a clear case. Ties go to the first language by
    name. With one language only, its score is 1. Null texts, texts without a
    letter, and all texts if there is no sample, are `und` with score 0.
    """
    text = F.col("text") if text is None else text
    result = "language string, score double"
    if not samples:
        return docs.select(F.struct("*").alias("row"), F.lit(UNKNOWN).alias("language"), F.lit(0.0).alias("score"))
    shared = docs.sparkSession.sparkContext.broadcast(PhraseCounter(samples))

    @F.arrow_udf(result)
    def judge(texts: pa.Array) -> pa.Array:
        languages, score = shared.value.judge(texts)
        return pa.StructArray.from_arrays([pa.array(languages, pa.string()), pa.array(score, pa.float64())], names=["language", "score"])

    has_letter = F.coalesce(text.rlike(r"\p{L}"), F.lit(False))
    judged = docs.select(F.struct("*").alias("row"), has_letter.alias("known"), judge(F.when(has_letter, F.lower(text)).otherwise(F.lit(""))).alias("found"))
    return judged.select(
        "row",
        F.when(F.col("known"), F.col("found.language")).otherwise(F.lit(UNKNOWN)).alias("language"),
        F.when(F.col("known"), F.col("found.score")).otherwise(F.lit(0.0)).alias("score"),
    )


def is_held_out(doc_id: Column) -> Column:
    """Whether a document is kept from learning, to measure the operator on: about a third are."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 3 == 1, F.lit(False))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The predicted language of every document, learned from the languages of those not held out."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    samples = language_samples(docs.where(~is_held_out(F.col("doc_id"))).select("text", "lang"))
    judged = with_language(docs.select("doc_id", "text"), samples)
    return judged.select("row.doc_id", is_held_out(F.col("row.doc_id")).alias("held_out"), F.col("language").alias("lang_pred"), "score")
