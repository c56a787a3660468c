"""Document operators against plain versions, on small rows made up for the tests."""

from __future__ import annotations

import os
import random
import zlib

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest

from swellgrade.llm import context_mixing, decontamination, fingerprints, mixing, quality, simhash, token_counts, token_files, urls

DOCS = "doc_id long, text string, lang string, score string"
# Odd rows: no text, an empty text, white space only, a repeated text and a very long word.
ODD = [(1, None, None, "x"), (2, "", "en", "x"), (3, " \n\t ", "en", "x"), (4, "one two", "en", "x"), (5, "one two", None, "x"), (6, "a" * 20_000, "fr", "x")]


@pytest.fixture(scope="module")
def tokenizer_dir():
    return os.environ["TOKENIZER_DIR"]


def test_trie_counts_equal_the_best_segmentation():
    draw = random.Random(1)
    pieces = {"".join(draw.choices("abc", k=draw.randint(1, 4))): -draw.random() * 9 for _ in range(25)}
    trie = token_counts.PieceTrie(pieces)

    def best(word):
        found = [(0.0, 0)]
        for end in range(1, len(word) + 1):
            ways = [(found[end - 1][0] + trie.byte_score, found[end - 1][1] + 1)]
            ways += [(found[i][0] + pieces[word[i:end]], found[i][1] + 1) for i in range(end) if word[i:end] in pieces]
            found.append(max(ways))
        return found[-1][1]

    for _ in range(500):
        word = "".join(draw.choices("abcd", k=draw.randint(0, 9)))
        assert trie.count(word) == best(word)


def test_sketches_merge_and_estimate():
    words = [f"w{i}" for i in range(3000)]
    whole, half = fingerprints.sketch(" ".join(words)), fingerprints.sketch(" ".join(words[:1500]))
    assert abs(fingerprints.resemblance(whole, half) - 0.5) < 0.15
    assert abs(fingerprints.distinct_shingles(whole) / 3000 - 1) < 0.3
    assert (fingerprints.merge([whole, half]) == whole).all()
    assert (fingerprints.from_text(fingerprints.as_text(whole)) == whole).all()


def test_edits_take_the_next_document_around_the_end(spark):
    rows = {row["doc_id"]: row for row in fingerprints.edit_likeness(spark.createDataFrame(ODD, DOCS)).collect()}
    assert sorted(rows) == [1, 2, 3, 4, 5, 6]
    assert rows[4]["near_next"] == 1.0 and rows[4]["fingerprint"] == rows[5]["fingerprint"]
    assert rows[6]["n_chars"] == 20_000
    assert fingerprints.edit_likeness(spark.createDataFrame([], DOCS)).count() == 0


def test_token_files_read_back_what_the_tokenizer_gives(spark, tokenizer_dir):
    path = os.path.join(tokenizer_dir, token_files.TOKENIZER_FILE)
    encoder = token_files.TextEncoder.load(path)
    draw = random.Random(2)
    texts = ["".join(draw.choices(["a", "B", " ", "\n", "\t", "'s", "1", ".", "é", "　", "\u1c89", "\U00031350", "<|endoftext|>"], k=draw.randint(0, 12))) for _ in range(3000)]
    assert list(encoder.encode(pa.array(texts, pa.string()))) == [encoder._whole(text) for text in texts]
    rows = sorted(token_files.tokenize(spark, spark.createDataFrame(ODD, DOCS), tokenizer_dir).collect())
    start = 0
    for (doc_id, text, *_), row in zip(ODD, rows, strict=True):
        ids = encoder._whole(text or "") + bytes(4)
        assert (row["doc_id"], row["start"], row["n_tokens"], row["ids_crc32"]) == (doc_id, start, len(ids) // 4, zlib.crc32(ids))
        assert token_files.TokenFile(row["path"]).tokens(row["frame"]).tobytes() == ids
        start += len(ids) // 4


def test_automaton_finds_every_window():
    draw = random.Random(3)
    for _ in range(500):
        items = [(str(i), [draw.choice([b"a", b"b", b"c"]) for _ in range(draw.randint(0, 9))]) for i in range(4)]
        words = [draw.choice([b"a", b"b", b"c", b"d"]) for _ in range(25)]
        expected = set()
        for item, own in items:
            for i in range(max(1, len(own) - 3) if own else 0):
                window = own[i : i + 4]
                for at in range(len(words) - len(window) + 1):
                    if words[at : at + len(window)] == window:
                        expected |= {(place, item) for place in range(at, at + len(window))}
        found = decontamination.ItemAutomaton(items, 4).hits(words)
        assert {(place, item) for first, last, item in found for place in range(first, last + 1)} == expected


def test_benchmark_text_goes_and_clean_documents_stay(spark):
    passage = " ".join(f"q{i}" for i in range(20))
    long_text = " ".join(f"w{i}" for i in range(900))
    docs = spark.createDataFrame([*ODD, (7, f"See: {passage.upper()}!", "en", "x"), (8, f"{long_text} {passage} end", "en", "x")], DOCS)
    items = spark.createDataFrame([(1, passage), (2, None), (3, "")], "item_id long, text string")
    kept = decontamination.without_benchmark_text(docs, items)
    assert kept.columns == docs.columns and {row["doc_id"] for row in kept.collect()} == {1, 2, 3, 4, 5, 6, 8}
    cut = decontamination.without_benchmark_text(docs, items, most_span=15).where("doc_id = 8").first()
    assert cut["text"] == f"{long_text} end"


def test_simhash_groups_equal_brute_force():
    draw = np.random.default_rng(4)
    points = draw.integers(0, 2**63, 600, dtype="uint64")
    near = points[:300] ^ (np.uint64(1) << draw.integers(0, 64, 300, dtype="uint64")) ^ (np.uint64(1) << draw.integers(0, 64, 300, dtype="uint64"))
    points = np.unique(np.concatenate([points, near, points[0] ^ (np.uint64(1) << np.arange(64, dtype="uint64"))]))
    close = np.bitwise_count(points[:, None] ^ points) <= 2
    expected = np.arange(len(points))
    while (least := np.where(close, expected, len(points)).min(axis=1)).tolist() != expected.tolist():
        expected = least
    found = simhash.local_roots(points)
    assert len(set(zip(found.tolist(), expected.tolist(), strict=True))) == len(set(expected.tolist())) == len(set(found.tolist()))


def test_near_duplicates_of_odd_rows(spark):
    found = {row["doc_id"]: row["component_id"] for row in simhash.near_duplicates(spark.createDataFrame(ODD, DOCS)).collect()}
    assert found == {1: 1, 2: 1, 3: 1, 4: 4, 5: 4, 6: 6}


def test_url_parts_and_longest_rule(spark):
    rows = [(1, "HTTP://A.Example.ORG/es/x?y"), (2, "http://b.org/z"), (3, None), (4, "no scheme"), (5, "http://x.com?u=http://b.org/"), (6, "http://aorg/")]
    found = {row["page_id"]: row for row in urls.judged(spark.createDataFrame(rows, "page_id long, url string")).select("row.page_id", "host", "path", "rule", "verdict").collect()}
    assert tuple(found[1])[1:] == ("a.example.org", "/es/x", "example.org/es/", "block")
    assert tuple(found[2])[1:] == ("b.org", "/z", "org/", "allow")
    assert [found[i]["host"] for i in (3, 4, 5, 6)] == ["", "", "x.com", "aorg"]
    assert all(found[i]["rule"] is None and found[i]["verdict"] for i in (3, 4, 5, 6))


def test_quality_rules_tell_held_out_documents(spark):
    draw = random.Random(5)
    word = lambda: "".join(draw.choices("abcdefgh", k=draw.randint(2, 8)))
    good = [" ".join(word() for _ in range(60)) + "." for _ in range(150)]
    junk = [" ".join(word() + "###" for _ in range(60)) for _ in range(150)]
    docs = spark.createDataFrame([(i, text) for i, text in enumerate(good + junk)], "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i < 150)) for i in range(300) if i % 2], "doc_id long, label int")
    rows = quality.scored(docs, quality.fit_rules(docs, labels)).select("row.doc_id", "score").collect()
    assert all((row["score"] >= 0.5) == (row["doc_id"] < 150) for row in rows)


def test_rates_bring_domains_to_their_targets(spark):
    rows = [(100, [0.9, 0.1])] * 30 + [(50, [0.2, 0.8])] * 10 + [(0, [0.5, 0.5])]
    measured = spark.createDataFrame(rows, "n_tokens long, posterior array<double>")
    steps = mixing.fit_rates(measured, [2000.0, 1500.0], least=0.0, most=50.0)
    rated = measured.withColumn("rate", mixing.rate_of(measured["posterior"], steps, 0.0, 50.0)).collect()
    totals = [sum(row["rate"] * row["n_tokens"] * row["posterior"][k] for row in rated) for k in (0, 1)]
    assert np.allclose(totals, [2000, 1500], rtol=0.01)


def test_mixing_keeps_odd_rows(spark):
    for rows in (ODD, ODD[:2], []):
        mixed = mixing.mixed_documents(spark.createDataFrame(rows, DOCS))
        assert mixed.columns == ["doc_id", "text", "lang", "score"]
        assert {row["doc_id"] for row in mixed.collect()} == {row[0] for row in rows}


def spelled_alone(words, times):
    """The mixer and word scores of one group, with all words in one range."""
    own = context_mixing.WordRange([word.encode() for word in words], np.array(times)[:, None])
    own.predict(context_mixing.node_totals(own.context, own.letter, own.times))
    mixer = context_mixing.fit_mixer(lambda measure: measure(own).reshape(-1), 1)
    return mixer, context_mixing.word_scores(own, mixer, 1)[:, 0]


def test_word_probabilities_add_up_to_less_than_one():
    words = [a + b for a in "abcdefgh" for b in ["", *"abcdefgh"]]
    _, scores = spelled_alone(words, [*range(1, 21), *[0] * (len(words) - 20)])
    assert 0.3 < (10**scores).sum() <= 1.0
    assert scores[:20].mean() > scores[20:].mean()


def test_every_training_word_teaches_its_whole_beginning(spark):
    draw = random.Random(3)
    words = sorted({"".join(draw.choices("abcdefgh", k=draw.randint(5, 9))) for _ in range(600)})
    times = [[0, 1, 0, 9][i % 4] for i in range(len(words))]
    _, alone = spelled_alone(words, times)
    assert alone[1::4].mean() > alone[::2].mean() + 0.3  # seen once, against never
    # Words dealt over ranges of the alphabet have the counts of all ranges.
    ranges = context_mixing.Ranges(spark.createDataFrame([(word, [n]) for word, n in zip(words, times, strict=True)], "token string, counts array<long>"), 1)
    assert ranges.words.count() > 2
    totals = lambda names, _, own: pd.DataFrame({"token": [name.decode() for name in names], "n": own.own[own.place[own.starts], 0, 0]})
    assert {row["n"] for row in ranges.apply(totals, "token string, n double").collect()} == {sum(times)}


def test_mixing_weights_see_every_training_word():
    words, times = ["", "at", "be", "cat"], [70_000, 50_000, 3, 1]
    mixer, _ = spelled_alone(words, times)
    assert (mixer.seen - 30).sum() == sum(8 * (len(word) + 1) * n for word, n in zip(words, times, strict=True))


def test_rare_languages_share_a_group_of_their_own(spark):
    names = ["en"] * 4 + ["fr", "de", "es", None] * 2 + ["fi", "is"]
    docs = spark.createDataFrame([(name,) for name in names], "group string")
    number, sizes = context_mixing.language_groups(docs)
    found = {row["group"]: row["number"] for row in docs.select("group", number.alias("number")).collect()}
    assert sizes == [4, 2, 2, 2, 2, 2]
    assert found["fi"] == found["is"] == 5 and sorted(found[name] for name in ("en", "fr", "de", "es", None)) == [0, 1, 2, 3, 4]
