"""Benchmark decontamination with a generalised suffix automaton of the test items.

The automaton holds every run of words of every item. A document is streamed
through it word by word; the length of the longest run that ends at each word
shows where windows of an item occur.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterable, Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from swellgrade.sources.sinks import keep

WINDOW_WORDS = 13
MOST_COVERAGE = 0.05
# Item words of one automaton, which every worker holds. More items make more automata.
AUTOMATON_WORDS = 200_000

# ASCII letters in lower case; all other ASCII characters but digits end a word.
_NORMAL = bytes(c if chr(c).isalnum() or c > 127 else 32 for c in range(128)).lower() + bytes(range(128, 256))
_WORD = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")

FOUND = "n_words long, hits array<struct<first: int, last: int, item: string>>"


def words_of(text: str) -> list[bytes]:
    """Runs of letters, digits and non-ASCII characters, ASCII letters in lower case."""
    return text.encode().translate(_NORMAL).split()


class ItemAutomaton:
    """Generalised suffix automaton over words, with the items that each state's runs occur in."""

    def __init__(self, items: Iterable[tuple[str | None, list[bytes]]], window: int = WINDOW_WORDS):
        self.window = window
        self.step: list[dict[bytes, int]] = [{}]
        self.link, self.length = [-1], [0]
        items = [(item, words) for item, words in items if words]
        for _, words in items:
            last = 0
            for word in words:
                last = self._extend(last, word)
        # Items by state, for states whose longest run fills a window; short items end in one state.
        self.items_at: dict[int, list[str | None]] = defaultdict(list)
        self.short_at: dict[int, list[tuple[int, str | None]]] = defaultdict(list)
        for item, words in items:
            state, seen = 0, set()
            for word in words:
                state = above = self.step[state][word]
                while self.length[above] >= window and above not in seen:
                    seen.add(above)
                    self.items_at[above].append(item)
                    above = self.link[above]
            if len(words) < window:
                self.short_at[state].append((len(words), item))
        # The nearest state up the links, itself included, where a short item ends; 0 for none.
        self.short_up = [0] * len(self.step)
        for state in sorted(range(1, len(self.step)), key=self.length.__getitem__):
            self.short_up[state] = state if state in self.short_at else self.short_up[self.link[state]]

    def _extend(self, last: int, word: bytes) -> int:
        """The state of `last`'s runs followed by `word`; made if the automaton lacks it."""
        known = self.step[last].get(word)
        if known is not None:
            return known if self.length[known] == self.length[last] + 1 else self._split(last, word, known)
        made = self._add({}, self.length[last] + 1)
        while last >= 0 and word not in self.step[last]:
            self.step[last][word] = made
            last = self.link[last]
        if last >= 0:
            target = self.step[last][word]
            self.link[made] = target if self.length[target] == self.length[last] + 1 else self._split(last, word, target)
        return made

    def _add(self, steps: dict[bytes, int], length: int, link: int = 0) -> int:
        self.step.append(steps)
        self.length.append(length)
        self.link.append(link)
        return len(self.step) - 1

    def _split(self, last: int, word: bytes, state: int) -> int:
        """Give the shorter runs of `state` a state of their own."""
        shorter = self._add(dict(self.step[state]), self.length[last] + 1, self.link[state])
        self.link[state] = shorter
        while last >= 0 and self.step[last].get(word) == state:
            self.step[last][word] = shorter
            last = self.link[last]
        return shorter

    def hits(self, words: list[bytes]) -> list[tuple[int, int, str | None]]:
        """(first word, last word, item) of the parts of `words` that windows of an item cover."""
        found: dict[str | None, list[list[int]]] = defaultdict(list)
        step, link, length, short_up, window = self.step, self.link, self.length, self.short_up, self.window
        state = matched = 0
        for at, word in enumerate(words):
            after = step[state].get(word)
            while after is None and state:
                state = link[state]
                matched = length[state]
                after = step[state].get(word)
            if after is None:
                continue
            state, matched = after, matched + 1
            if matched >= window:
                holder = state
                while length[link[holder]] >= window:
                    holder = link[holder]
                for item in self.items_at[holder]:
                    _cover(found[item], at - window + 1, at)
            ends = short_up[state]
            while ends:
                for size, item in self.short_at[ends]:
                    if size <= matched:
                        _cover(found[item], at - size + 1, at)
                ends = short_up[link[ends]]
        return [(first, last, item) for item, spans in found.items() for first, last in spans]


def _cover(spans: list[list[int]], first: int, last: int) -> None:
    if spans and first <= spans[-1][1] + 1:
        spans[-1][1] = last
    else:
        spans.append([first, last])


def with_hits(docs: DataFrame, items: DataFrame, window: int = WINDOW_WORDS) -> DataFrame:
    """(row, found): every input row with its word count and the word spans that windows of `items` cover.

    `items` has item_id and text. A window is `window` consecutive words of an
    item, or a shorter item as a whole. Null and empty texts have no words.
    Hits of items without an id count, but name no item. Every automaton has a
    bounded size: with more items, the documents are passed through several in
    turn, and stored in between.
    """
    items = items.select(F.col("item_id").cast("string").alias("item_id"), "text").where("text is not null")
    size = items.agg(F.coalesce(F.sum(F.length("text") / 4), F.lit(0))).first()[0]
    parts = max(1, -(-int(size) // AUTOMATON_WORDS))
    result = docs.select(F.struct("*").alias("row"), F.lit(None).cast(f"struct<{FOUND.replace(' long', ': bigint').replace('hits ', 'hits: ')}>").alias("found"))
    for part in range(parts):
        own = items.where(F.pmod(F.xxhash64("text"), F.lit(parts)) == part).orderBy("item_id", "text").collect()
        found = _hits_of(F.col("row.text"), ItemAutomaton([(item, words_of(text)) for item, text in own], window), docs.sparkSession)
        result = result.select("row", "found", found.alias("more"))
        earlier = F.coalesce("found.hits", F.array().cast("array<struct<first: int, last: int, item: string>>"))
        result = result.select("row", F.struct("more.n_words", F.concat(earlier, "more.hits").alias("hits")).alias("found"))
        if part + 1 < parts:
            result = keep(result, "benchmark-hits")
    return result


def _hits_of(text: Column, automaton: ItemAutomaton, spark: SparkSession) -> Column:
    shared = spark.sparkContext.broadcast(automaton)

    @F.pandas_udf(FOUND)
    def find(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            rows = []
            for words in map(words_of, texts):
                rows.append((len(words), [{"first": first, "last": last, "item": item} for first, last, item in shared.value.hits(words)]))
            yield pd.DataFrame(rows, columns=["n_words", "hits"])

    return find(F.coalesce(text, F.lit("")))


def covered_words(hits: Column) -> Column:
    """Number of words inside at least one hit."""
    start = F.struct(F.lit(0).alias("n"), F.lit(-1).alias("upto"))

    def add(so_far: Column, hit: Column) -> Column:
        new = F.greatest(hit["last"] - F.greatest(hit["first"] - 1, so_far["upto"]), F.lit(0))
        return F.struct((so_far["n"] + new).alias("n"), F.greatest(so_far["upto"], hit["last"]).alias("upto"))

    return F.aggregate(F.array_sort(hits), start, add, lambda end: end["n"].cast("long"))


def is_contaminated(n_hit: Column, n_words: Column, most_coverage: float = MOST_COVERAGE) -> Column:
    """Whether hit words make up at least a share of the text."""
    return (n_hit > 0) & (n_hit >= n_words * most_coverage)


def benchmark_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """How much of every document consists of passages of benchmark items, and of how many items."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    found = with_hits(docs, spark.read.parquet(f"{folder}/benchmark.parquet"))
    rows = found.select(
        "row.doc_id", "found.n_words", covered_words(F.col("found.hits")).alias("n_hit"),
        F.array_sort(F.array_distinct(F.filter("found.hits.item", lambda item: item.isNotNull()))).alias("items"), "found.hits",
    )
    return rows.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", "items").cast("binary"), 256).alias("items_sha256"),
        is_contaminated(F.col("n_hit"), F.col("n_words")).alias("contaminated"), "hits",
    )


def without_benchmark_text(docs: DataFrame, items: DataFrame, most_coverage: float = MOST_COVERAGE, most_span: int | None = None) -> DataFrame:
    """`docs` without benchmark text, all columns kept.

    A document that hits cover to `most_coverage` or more is left out whole.
    With `most_span`, longer spans are cut from the texts of the others. Their
    texts stay as they are otherwise.
    """
    found = with_hits(docs, items)
    n_hit = covered_words(F.col("found.hits"))
    clean = found.where(~is_contaminated(n_hit, F.col("found.n_words"), most_coverage))
    if most_span is not None:
        long_hits = F.filter("found.hits", lambda hit: hit["last"] - hit["first"] >= most_span)
        cut = F.when(F.size(long_hits) > 0, cut_words(F.col("row.text"), long_hits)).otherwise(F.col("row.text"))
        clean = clean.select(F.col("row").withField("text", cut).alias("row"))
    return clean.select("row.*")


def cut_words(text: Column, hits: Column) -> Column:
    """The text without the word spans of its hits; what stands between words goes with the word before it."""

    @F.pandas_udf("string")
    def cut(texts: pd.Series, spans: pd.Series) -> pd.Series:
        return pd.Series([_cut(*row) for row in zip(texts, spans, strict=True)])

    return cut(text, hits)


def _cut(text: str | None, spans: Iterable[dict]) -> str | None:
    if text is None:
        return None
    words = [match.start() for match in _WORD.finditer(text)] + [len(text)]
    kept, upto = [], 0
    for first, last in sorted((span["first"], span["last"]) for span in spans):
        kept.append(text[upto : max(upto, words[first])])
        upto = max(upto, words[last + 1])
    return "".join([*kept, text[upto:]])
