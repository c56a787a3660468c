"""Language-model scores by logistic mixing of bit predictors with contexts.

A text is a row of words and an end mark. Each word is spelled bit by bit, and
its end is spelled too. Five contexts predict each bit from what the training
documents held: the last letters and the word's whole beginning, with and
without the text's language group. A gate picks the weights that combine them,
by which contexts are known; a last table, learned from the mixed predictions
themselves, corrects them. The language group of a text is not given: its score
is the mixture over all groups, so the text's own words decide.

Contexts end at the word's start. So a word has one score per group, and each
distinct word of the corpus is scored once, however often it occurs. The
weights, too, are fitted on distinct words, each with its number of uses.

While a text is read, one more predictor learns from the text itself: it
expects the words used so far. Its weight follows how often it was right.

The distinct words are dealt over ranges of the alphabet, so words that begin
alike lie together and a range counts its beginnings itself. Counts of contexts
that ranges share are added up by context and sent back to the ranges that have
them. No table holds all counts, and none has a fixed size.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from swellgrade.sources.sinks import keep

PREDICTORS = 5
# Language groups with contexts of their own; all further ones share one more.
MOST_GROUPS = 5
# The most frequent words: tasks look them up without a join.
FREQUENT_WORDS = 60_000
# Rare words of documents that a task collects before it passes them on.
MOST_WAITING = 20_000
# Bytes of distinct words in one range of the alphabet, about.
RANGE_BYTES = 300_000
# Distinct beginnings that are scored at a time.
BATCH = 10_000
# The mixing weights are fitted until a step would save less than this share of the coding cost.
MOST_STEPS, LEAST_GAIN = 12, 1e-3
END = ""  # the end mark is an empty word


def _mix(value: np.ndarray, salt: int) -> np.ndarray:
    value = (value + np.uint64(salt)) * np.uint64(0x9E3779B97F4A7C15)
    value ^= value >> np.uint64(29)
    return value * np.uint64(0xBF58476D1CE4E5B9)


def node_totals(context: np.ndarray, letter: np.ndarray, times: np.ndarray) -> np.ndarray:
    """(row, 0 to 8, group): how often the context was followed by a byte with the same first 0 to 8 bits as the row's.

    Rows are a context, the byte after it and its uses by group; they may repeat.
    """
    order = np.lexsort((letter, context))
    context, letter, times = context[order], letter[order], times[order]
    totals = np.empty((len(order), 9, times.shape[1]))
    for bits in range(9):
        node = letter >> np.uint8(8 - bits) if bits else np.zeros_like(letter)
        new = np.ones(len(order), dtype=bool)
        new[1:] = (context[1:] != context[:-1]) | (node[1:] != node[:-1])
        if len(order):
            totals[order, bits] = np.add.reduceat(times, np.flatnonzero(new))[np.cumsum(new) - 1]
    return totals


def _odds(totals: np.ndarray, without: int) -> np.ndarray:
    """Log odds of each bit of a row's byte against the opposite bit, `without` uses of the byte; 0 for a context without counts."""
    taken = totals[:, 1:]
    return np.log((np.maximum(taken - without, 0) + 0.25) / (totals[:, :-1] - taken + 0.25)).astype("float32")


class WordRange:
    """The distinct words of a range of the alphabet, spelled with a space after each.

    Contexts depend on a word's beginning only. So each distinct beginning is
    held once, with the byte it ends in and its uses by group; `place` leads
    from every byte to it.

    `context`, `letter` and `times` are what other ranges may have too: the last
    one, three and four letters, and the beginnings of the first and last word.
    """

    def __init__(self, words: list[bytes], times: np.ndarray):
        sizes = np.fromiter(map(len, words), "int64", len(words)) + 1
        letters = np.frombuffer(b" ".join([*words, b""]), dtype="uint8").astype("uint64")
        self.starts = np.cumsum(sizes) - sizes
        word = np.repeat(np.arange(len(words)), sizes)
        within = np.arange(len(letters)) - self.starts[word]
        before = np.zeros(len(letters), dtype="uint64")
        last = []
        for back in range(1, 5):  # the last letters of the word, up to four
            before[back:] |= np.where(within[back:] >= back, letters[:-back], 0).astype("uint64") << np.uint64(8 * back - 8)
            last.append(before.copy())
        powers = np.cumprod(np.full(int(sizes.max(initial=1)), 0x100000001B3, dtype="uint64"))
        sums = np.concatenate([np.zeros(1, "uint64"), np.cumsum((letters + np.uint64(1)) * powers[within])])
        _, distinct, self.place = np.unique(sums[1:] - sums[self.starts][word], return_index=True, return_inverse=True)
        self.letters = letters[distinct].astype("uint8")
        self.uses = self._add_up(self.place, times[word], len(distinct))
        self.beginning = _mix((sums[:-1] - sums[self.starts][word])[distinct], 104)

        self.at, shared = [], []
        for salt, letters_before in enumerate([last[0], last[2], last[3]], 101):
            context = _mix(letters_before[distinct], salt)
            _, first, at = np.unique(context + self.letters, return_index=True, return_inverse=True)
            self.at.append(at + sum(len(part[0]) for part in shared))
            shared.append((context[first], self.letters[first], self._add_up(at, self.uses, len(first))))
        edges = [words.index(edge(words)) for edge in (min, max)]
        of_edges = np.concatenate([self.place[self.starts[i] : self.starts[i] + sizes[i]] for i in edges])
        self.open = np.flatnonzero(np.isin(self.beginning, self.beginning[of_edges]))
        shared.append((self.beginning[self.open], self.letters[self.open], self.uses[self.open]))
        self.context, self.letter, self.times = map(np.concatenate, zip(*shared, strict=True))

    @staticmethod
    def _add_up(place: np.ndarray, times: np.ndarray, size: int) -> np.ndarray:
        return np.stack([np.bincount(place, own, size) for own in times.T], axis=1)

    def predict(self, totals: np.ndarray) -> None:
        """Take the node totals of the shared contexts over all ranges."""
        self.shared = totals
        self.own = node_totals(self.beginning, self.letters, self.uses)
        self.own[self.open] = totals[len(totals) - len(self.open) :]

    def odds(self, rows: np.ndarray, group: int, without: int = 0) -> list[np.ndarray]:
        """Each predictor's log odds (row, bit) of the bytes that some beginnings end in."""
        one, three, four = (self.shared[at[rows]] for at in self.at)
        own = self.own[rows]
        return [_odds(totals, without) for totals in (one[..., group], three.sum(axis=2), four[..., group], own.sum(axis=2), own[..., group])]

    def signs(self, rows: np.ndarray) -> np.ndarray:
        """1 for each one and -1 for each zero of the bytes that some beginnings end in."""
        return np.unpackbits(self.letters[rows][:, None], axis=1).astype("float32") * 2 - 1

    def learned(self, groups: int) -> Iterator[tuple[list[np.ndarray], np.ndarray, np.ndarray]]:
        """Odds, signs and uses of all training bits, each predicted as if the counts lacked it."""
        for group in range(groups):
            used = np.flatnonzero(self.uses[:, group])
            for start in range(0, len(used), BATCH):
                rows = used[start : start + BATCH]
                odds = [odd.reshape(-1) for odd in self.odds(rows, group, without=1)]
                yield odds, self.signs(rows).reshape(-1), np.repeat(self.uses[rows, group], 8)


class Mixer:
    """Combines the predictors' log odds with weights that a gate selects, and corrects the result."""

    GATES = 1 << PREDICTORS
    # What is assumed before any text is seen: weights, and how much they count.
    FIRST, TRUST = np.array([0.3] * PREDICTORS + [0.0]), 10.0
    # The coding cost; by gate, its second derivatives and their product with its least point; ones and all bits by gate and rounded log odds.
    SHAPES = [(1,), (GATES, PREDICTORS + 1, PREDICTORS + 2), (2, GATES, 25)]

    def __init__(self):
        self.weights = np.tile(self.FIRST, (self.GATES, 1))
        centres = np.arange(-12, 13, dtype="float64")
        # How often a one followed a mixed prediction, by gate and rounded log odds.
        self.ones = np.tile(30 / (1 + np.exp(-centres)), (self.GATES, 1))
        self.seen = np.full((self.GATES, len(centres)), 30.0)

    def mixed(self, odds: list[np.ndarray], sign: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The gate, and the log odds of a one, from the odds of the bits that `sign` tells."""
        gate = sum((odd != 0).astype("int32") << i for i, odd in enumerate(odds))
        weights = self.weights.T.astype("float32")
        mixed = weights[-1][gate]
        for own, odd in zip(weights, odds, strict=False):
            mixed += own[gate] * odd * sign
        return gate, np.clip(mixed, -12, 12)

    def log_odds(self, odds: list[np.ndarray], sign: np.ndarray) -> np.ndarray:
        gate, mixed = self.mixed(odds, sign)
        nearest = np.rint(mixed)
        corrections = np.log(self.ones / (self.seen - self.ones)).astype("float32")
        corrected = corrections.reshape(-1)[gate * corrections.shape[1] + nearest.astype("int32") + 12]
        return mixed + (corrected - nearest) / 2

    def measure(self, words: WordRange, groups: int) -> np.ndarray:
        """What the range's training words say about the weights; sums over ranges, flat as in `SHAPES`."""
        cost, curves, outcomes = (np.zeros(shape) for shape in self.SHAPES)
        cells = self.seen.shape[1]
        for odds, sign, uses in words.learned(groups):
            gate, mixed = self.mixed(odds, sign)
            cell = gate * cells + np.rint(mixed).astype("int64") + 12
            outcomes += np.stack([np.bincount(cell, own, self.seen.size) for own in (uses * (sign > 0), uses)]).reshape(outcomes.shape)
            miss = 1 / (1 + np.exp(mixed * sign))
            cost -= uses @ np.log1p(-miss)
            order = np.argsort(gate.astype("uint8"), kind="stable")
            inputs, pull, bend = np.stack([*odds, sign], axis=1)[order], (uses * miss)[order], (uses * miss * (1 - miss))[order].astype("float32")
            ends = np.cumsum(np.bincount(gate, minlength=self.GATES))
            for i in np.unique(gate):
                at = slice(ends[i - 1] if i else 0, ends[i])
                second = inputs[at].T @ (inputs[at] * bend[at, None])
                curves[i] += np.column_stack([second, second @ self.weights[i] + pull[at] @ inputs[at]])
        return np.concatenate([cost.reshape(-1), curves.reshape(-1), outcomes.reshape(-1)])


def word_scores(words: WordRange, mixer: Mixer, groups: int) -> np.ndarray:
    """(word, group): log10 probability of each word, its end included, in a text of the group."""
    cost = np.zeros((len(words.letters), groups))
    for start in range(0, len(cost), BATCH):
        rows = np.arange(start, min(start + BATCH, len(cost)))
        sign = words.signs(rows)
        for group in range(groups):
            cost[rows, group] = -np.log1p(np.exp(-sign * mixer.log_odds(words.odds(rows, group), sign))).sum(axis=1)
    return np.add.reduceat(cost[words.place], words.starts) / np.log(10)


def _tokens(text: str) -> list[str]:
    """Runs without ASCII white space, ASCII letters in lower case, and the end mark."""
    return [word.decode() for word in text.encode().lower().split()] + [END]


def count_words(docs: DataFrame, groups: int) -> DataFrame:
    """(token, counts): every distinct word of `docs` (group, text) with its count in each group's training documents.

    Documents with a null group are not learned from; their words have rows too.
    """

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        found: dict[int, Counter[str]] = {group: Counter() for group in range(-1, groups)}

        def rows() -> Iterator[pd.DataFrame]:
            for group, words in found.items():
                token = pd.Series(list(words), dtype=object)
                yield pd.DataFrame({"token": token, "times": pd.Series([*words.values()], dtype="int64")}).assign(group=group)[["token", "group", "times"]]
                words.clear()

        for batch in batches:
            for group, text in zip(batch["group"], batch["text"], strict=True):
                found[group].update(_tokens(text))
            if sum(map(len, found.values())) > 400_000:
                yield from rows()
        yield from rows()

    counted = docs.select(F.coalesce("group", F.lit(-1)).alias("group"), "text").mapInPandas(count, "token string, group int, times long")
    by_group = [F.coalesce(F.sum(F.when(F.col("group") == group, F.col("times"))), F.lit(0)) for group in range(groups)]
    return counted.groupBy("token").agg(F.array(*by_group).alias("counts"))


class Ranges:
    """The vocabulary (token, counts), dealt over ranges of the alphabet, with the counts that these share."""

    def __init__(self, vocabulary: DataFrame, groups: int):
        self.groups = groups
        size = vocabulary.agg(F.coalesce(F.sum(F.octet_length("token") + 1), F.lit(0))).first()[0]
        ranges = max(8, -(-size // RANGE_BYTES))

        def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            words, times = [], []
            for batch in batches:
                words += [token.encode() for token in batch["token"]]
                times += [np.stack(batch["counts"].to_list()).astype("int64")] if len(batch) else []
            if words:
                yield pd.DataFrame({"range": [TaskContext.get().partitionId()], "words": [b"\n".join(words)], "times": [np.concatenate(times).tobytes()]})

        def ask(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for batch in batches:
                for number, words, times in zip(batch["range"], batch["words"], batch["times"], strict=True):
                    own = _unpack(words, times, groups)
                    order, ends = _shares(own, ranges)
                    parts = {name: [part.tobytes() for part in np.split(getattr(own, name)[order], ends)] for name in ("context", "letter", "times")}
                    yield pd.DataFrame({"share": np.arange(ranges), "range": number, **parts})

        def answer(asked: pd.DataFrame) -> pd.DataFrame:
            context, letter, times = (np.frombuffer(b"".join(asked[name]), kind) for name, kind in [("context", "uint64"), ("letter", "uint8"), ("times", "float64")])
            totals = node_totals(context, letter, times.reshape(-1, groups))
            ends = np.cumsum([len(letters) for letters in asked["letter"]])[:-1]
            return asked[["share", "range"]].assign(totals=[pa.compress(part.tobytes(), "zstd", asbytes=True) for part in np.split(totals, ends)])

        dealt = vocabulary.repartitionByRange(ranges, "token")
        self.words = keep(dealt.mapInPandas(pack, "range int, words binary, times binary"), "word-ranges")
        asked = self.words.mapInPandas(ask, "share int, range int, context binary, letter binary, times binary")
        self.totals = keep(asked.groupBy("share").applyInPandas(answer, "share int, range int, totals binary"), "context-totals")
        self.shares = ranges

    def apply(self, use: Callable[[list[bytes], np.ndarray, WordRange], pd.DataFrame], schema: str) -> DataFrame:
        """What `use` gives for the words of each range, their uses by group, and their contexts."""
        groups, shares = self.groups, self.shares

        def with_totals(words: pd.DataFrame, answers: pd.DataFrame) -> pd.DataFrame:
            own = _unpack(words["words"][0], words["times"][0], groups)
            totals = np.empty((len(own.context), 9, groups))
            order, ends = _shares(own, shares)
            parts = np.split(order, ends)
            for i, packed in zip(answers["share"], answers["totals"], strict=True):
                size = len(parts[i]) * 9 * groups * 8
                totals[parts[i]] = np.frombuffer(pa.decompress(packed, size, "zstd")).reshape(-1, 9, groups)
            own.predict(totals)
            return use(words["words"][0].split(b"\n"), np.frombuffer(words["times"][0], "int64").reshape(-1, groups), own)

        return self.words.groupBy("range").cogroup(self.totals.groupBy("range")).applyInPandas(with_totals, schema)

    def total(self, measure: Callable[[WordRange], np.ndarray]) -> np.ndarray | float:
        """The sum over all ranges of a small array, flat; 0 without words."""
        parts = self.apply(lambda words, times, own: pd.DataFrame({"part": [measure(own).tobytes()]}), "part binary")
        return sum((np.frombuffer(row["part"]) for row in parts.collect()), 0.0)


def _unpack(words: bytes, times: bytes, groups: int) -> WordRange:
    return WordRange(words.split(b"\n"), np.frombuffer(times, "int64").reshape(-1, groups))


def _shares(words: WordRange, shares: int) -> tuple[np.ndarray, np.ndarray]:
    """An order of the range's shared contexts that deals them over shares, and where each share but the last ends."""
    share = (words.context % np.uint64(shares)).astype("int64")
    order = np.argsort(share, kind="stable")
    return order, np.searchsorted(share[order], np.arange(1, shares))


def fit_mixer(total: Callable[[Callable[[WordRange], np.ndarray]], np.ndarray | float], groups: int) -> Mixer:
    """Weights and corrections from all training words; `total` adds up a measure of every range."""
    mixer = Mixer()
    before, least = mixer.weights, np.inf
    ends = np.cumsum([np.prod(shape) for shape in Mixer.SHAPES])
    for step in range(MOST_STEPS):
        found = total(lambda own: mixer.measure(own, groups)) + np.zeros(ends[-1])
        cost, curves, (ones, seen) = (part.reshape(shape) for part, shape in zip(np.split(found, ends[:-1]), Mixer.SHAPES, strict=True))
        if cost[0] > least * (1 + 1e-3) and step + 1 < MOST_STEPS:  # a step too far
            mixer.weights = (mixer.weights + before) / 2
            continue
        bend = curves[..., :-1] + Mixer.TRUST * np.eye(PREDICTORS + 1)
        better = np.linalg.solve(bend, curves[..., -1:] + Mixer.TRUST * Mixer.FIRST[:, None])[..., 0]
        gain = np.einsum("gi,gij,gj", better - mixer.weights, bend, better - mixer.weights) / 2
        if gain <= LEAST_GAIN * cost[0] or step + 1 == MOST_STEPS:
            break
        before, least, mixer.weights = mixer.weights, cost[0], better
    mixer.ones, mixer.seen = mixer.ones + ones * 0.999, mixer.seen + seen
    return mixer


def language_groups(docs: DataFrame) -> tuple[Column, list[int]]:
    """The number of a row's language group, and the groups' sizes in `docs`: the largest ones, then one of all others."""
    counted = docs.groupBy("group").count()
    largest = counted.orderBy(F.desc("count"), "group").limit(MOST_GROUPS).collect()
    sizes = [row["count"] for row in largest]
    others = (counted.agg(F.sum("count")).first()[0] or 0) - sum(sizes) if len(sizes) == MOST_GROUPS else 0
    number = F.lit(len(sizes))
    for i, row in enumerate(largest):
        number = F.when(F.col("group").eqNullSafe(F.lit(row["group"])), i).otherwise(number)
    return number, [*sizes, others] if others else sizes or [1]


def text_scores(docs: DataFrame) -> DataFrame:
    """Scores of all documents (doc_id, text, learn, group); the model learns from those with `learn`.

    Returns doc_id, n_tokens, n_known, train_tokens, base_score (add-one word
    frequencies), score and bits_per_byte. A null text is an empty one and has
    an end mark only. Every row has a result of its own, repeated ids included.
    Without training documents each bit costs one bit.
    """
    number, sizes = language_groups(docs.where("learn"))
    groups = len(sizes)
    docs = docs.select("doc_id", "learn", F.coalesce("text", F.lit("")).alias("text"), F.when(F.col("learn"), number).cast("int").alias("group"))
    prior = np.log10(np.array(sizes) / sum(sizes))

    vocabulary = keep(count_words(docs, groups), "word-counts")
    times = F.aggregate("counts", F.lit(0).cast("long"), lambda total, part: total + part)
    known, trained = vocabulary.select(times.alias("n")).agg(F.count_if(F.col("n") > 0), F.coalesce(F.sum("n"), F.lit(0))).first()
    ranges = Ranges(vocabulary, groups)
    mixer = fit_mixer(ranges.total, groups)

    def score(words: list[bytes], times: np.ndarray, own: WordRange) -> pd.DataFrame:
        return pd.DataFrame({"token": [word.decode() for word in words], "times": times.sum(axis=1), "scores": list(word_scores(own, mixer, groups))})

    base = F.log10((F.col("times") + 1) / F.lit(float(trained + known + 1)))
    scored = keep(ranges.apply(score, "token string, times long, scores array<double>").withColumn("base", base), "word-scores")
    sums = _document_sums(docs, scored, groups)
    by_group = F.zip_with("scores", F.array(*map(F.lit, prior.tolist())), lambda score, share: score + share)
    likeliest = F.array_max("by_group")
    mixture = likeliest + F.log10(F.aggregate("by_group", F.lit(0.0), lambda total, one: total + F.pow(F.lit(10.0), one - likeliest)))
    rows = sums.withColumn("by_group", by_group).withColumn("score", mixture)
    return rows.select(
        "doc_id", "n_tokens", "n_known", F.lit(trained).cast("long").alias("train_tokens"), F.col("base").alias("base_score"), "score",
        (-F.col("score") * F.log2(F.lit(10.0)) / F.col("n_bytes")).alias("bits_per_byte"),
    )


class Reader:
    """Reads a text word by word, and mixes in what the text itself has taught so far.

    The next word comes from the trained model, or repeats an earlier word of
    the text, each with the chance that it had so far. The weight between the
    two is the share of words that were repeats, refined with every word.
    """

    def __init__(self, words: list[bytes], known: np.ndarray, base: np.ndarray, scores: np.ndarray):
        self.places = {word: i for i, word in enumerate(words)}
        self.known, self.base, self.chance = known, base, 10.0**scores

    def read(self, text: str) -> tuple[int, int, int, float, np.ndarray, list[str], np.ndarray]:
        """Words, bytes, known words, base score and scores by group; and the words that it has no place for, with their uses.

        The trained scores of those words have to be added, once each: only a
        word's first use comes from the trained model, and for the repeats of a
        rare word its part is too small to matter.
        """
        words = [*text.encode().lower().split(), END.encode()]
        number = dict.fromkeys(words)
        number = dict(zip(number, range(len(number)), strict=True))
        ids = np.fromiter(map(number.__getitem__, words), "int64", len(words))
        place = np.fromiter((self.places.get(word, -1) for word in number), "int64", len(number))
        uses = np.bincount(ids)
        # How often each word had been used before.
        order = np.argsort(ids, kind="stable")
        before = np.empty(len(ids), dtype="int64")
        before[order] = np.arange(len(ids)) - np.repeat(np.cumsum(uses) - uses, uses)
        repeats = before > 0
        so_far = np.arange(len(ids))
        weight = np.where(so_far > 0, (np.cumsum(repeats) - repeats + 0.5) / (so_far + 2), 0.0)
        again = weight * before / np.maximum(so_far, 1)
        at = place[ids]
        has_place = at >= 0
        scores = np.log10((1 - weight[has_place, None]) * self.chance[at[has_place]] + again[has_place, None]).sum(axis=0)
        scores = scores + np.log10(np.where(repeats, again, 1 - weight)[~has_place]).sum()
        found, counts = place[place >= 0], uses[place >= 0]
        rare = [word.decode() for word, i in zip(number, place.tolist(), strict=True) if i < 0]
        return len(words), sum(map(len, words)) + len(words), int(counts @ self.known[found]), float(counts @ self.base[found]), scores, rare, uses[place < 0]


def _document_sums(docs: DataFrame, scored: DataFrame, groups: int) -> DataFrame:
    """Each document's sums over its words.

    The frequent words, a bounded number, are looked up where the text lies.
    Only the rare words of a document travel to their scores.
    """
    top = scored.orderBy(F.desc("times"), "token").limit(FREQUENT_WORDS).toPandas()
    scores = np.stack(top["scores"].to_list()) if len(top) else np.empty((0, groups))
    reader = Reader([token.encode() for token in top["token"]], (top["times"] > 0).to_numpy("int64"), top["base"].to_numpy("float64"), scores)
    shared = docs.sparkSession.sparkContext.broadcast(reader)
    columns = ["row_id", "doc_id", "n_tokens", "n_bytes", "n_known", "base", "scores", "rare", "uses"]

    def add_up(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        reader = shared.value
        row_id = TaskContext.get().partitionId() << 40
        for batch in batches:
            rows, waiting = [], 0
            for doc_id, text in zip(batch["doc_id"], batch["text"], strict=True):
                rows.append((row_id, doc_id, *reader.read(text)))
                row_id, waiting = row_id + 1, waiting + len(rows[-1][-2])
                if waiting > MOST_WAITING:
                    yield pd.DataFrame(rows, columns=columns)
                    rows, waiting = [], 0
            yield pd.DataFrame(rows, columns=columns)

    schema = f"row_id long, doc_id {dict(docs.dtypes)['doc_id']}, n_tokens long, n_bytes long, n_known long, base double, scores array<double>, rare array<string>, uses array<long>"
    own = keep(docs.select("doc_id", "text").mapInPandas(add_up, schema), "document-sums")
    rare = own.select("row_id", F.inline(F.arrays_zip(F.col("rare").alias("token"), F.col("uses").alias("n")))).join(scored, "token")
    rare = rare.groupBy("row_id").agg(
        F.sum(F.when(F.col("times") > 0, F.col("n")).otherwise(0)).alias("more_known"), F.sum(F.col("n") * F.col("base")).alias("more_base"),
        *[F.sum(F.col("scores")[group]).alias(f"more_{group}") for group in range(groups)],
    )
    more = lambda name: F.coalesce(name, F.lit(0))
    return own.drop("rare", "uses").join(rare, "row_id", "left").select(
        "doc_id", "n_tokens", "n_bytes", (F.col("n_known") + more("more_known")).alias("n_known"), (F.col("base") + more("more_base")).alias("base"),
        F.array(*[F.col("scores")[group] + more(f"more_{group}") for group in range(groups)]).alias("scores"),
    )


def is_held_out(doc_id: Column) -> Column:
    """Whether a document is kept from learning, to measure the model on: about a seventh are."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 7 == 2, F.lit(False))


def document_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Language-model scores of all documents, and whether the model learned from them."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    rows = text_scores(docs.select("doc_id", "text", (~is_held_out(F.col("doc_id"))).alias("learn"), F.col("lang").alias("group")))
    return rows.select("doc_id", is_held_out(F.col("doc_id")).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score", "bits_per_byte")
