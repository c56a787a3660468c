"""Document operators against brute-force versions, on texts made up for the tests."""

from __future__ import annotations

import hashlib
import os
import random

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

import corpus_pipeline
from swellgrade.llm import fingerprints, mixing, quality, simhash, token_counts

DOCS = "doc_id long, text string, lang string, n_tokens string"


def made_up_docs(n: int, seed: int = 8) -> list[tuple]:
    draw = random.Random(seed)
    words = ["".join(draw.choices("abcdefghij", k=draw.randint(1, 7))) for _ in range(80)]
    rows = [(i, " ".join(draw.choices(words, k=draw.randint(0, 50))), draw.choice(["aa", "bb"]), "x") for i in range(0, 3 * n, 3)]
    # Near copies: another last word, which changes few bits of a long text's fingerprint.
    return rows + [(i + 1, f"{text} {draw.choice(words)}", lang, "x") for i, text, lang, _ in rows[: n // 2]]


def test_edited_texts_equal_a_plain_version(spark):
    docs = sorted([*made_up_docs(60), (1001, None, "aa", ""), (1002, "é" * 9, "aa", "")])
    texts = [text or "" for _, text, *_ in docs]
    rows = fingerprints.edit_likeness(spark.createDataFrame(docs, DOCS).repartition(4)).orderBy("doc_id").collect()
    assert [row["doc_id"] for row in rows] == [doc[0] for doc in docs]
    for i, row in enumerate(rows):
        own, following = texts[i], texts[(i + 1) % len(texts)]
        half = len(own) // 2
        edited = own[: len(own) - half] + following[:half]
        assert row["edited_sha256"] == hashlib.sha256(edited.encode()).hexdigest()
        assert row["near_next"] == fingerprints.resemblance(fingerprints.sketch(own), fingerprints.sketch(following))
        assert fingerprints.as_text(fingerprints.sketch(edited)) == row["edited_fingerprint"]


def plain_simhash(text: str) -> int:
    words = text.lower().split()
    shingles = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def test_near_duplicates_in_many_shards_equal_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(simhash, "SHARD_SIZE", 20)
    docs = made_up_docs(300)
    marks = {doc_id: plain_simhash(text) for doc_id, text, *_ in docs}
    component = {doc_id: doc_id for doc_id in marks}
    for _ in range(len(marks)):
        nearest = {a: min(component[b] for b in marks if (marks[a] ^ marks[b]).bit_count() <= 2) for a in marks}
        if nearest == component:
            break
        component = nearest
    found = {row["doc_id"]: row for row in simhash.near_duplicates(spark.createDataFrame(docs, DOCS)).collect()}
    assert {doc_id: row["fingerprint"] % 2**64 for doc_id, row in found.items()} == marks
    assert {doc_id: row["component_id"] for doc_id, row in found.items()} == component
    assert len(set(component.values())) < len(component)


def test_compiled_quality_rules_equal_their_conditions(spark):
    docs = spark.createDataFrame([*made_up_docs(80), (1001, None, None, ""), (1002, "", None, "")], DOCS)
    labels = docs.select("doc_id", (F.length("text") > 100).cast("int").alias("label")).where("label IS NOT NULL")
    rules = quality.fit_rules(docs, labels)
    measured, names = quality.with_statistics(docs, F.col("text"))
    statistics = {row[0]: list(row[1]) for row in measured.select("row.doc_id", "statistics").collect()}
    for row in quality.scored(docs, rules).select("row.doc_id", "score").collect():
        values = statistics[row["doc_id"]]
        met = lambda rule: all(values[i] <= limit if at_most else values[i] > limit for i, at_most, limit in rule)
        assert row["score"] == pytest.approx(1 / (1 + np.exp(-sum(weight for rule, weight in rules if met(rule)))))


def test_a_text_without_spaces_counts_like_its_words():
    draw = random.Random(9)
    pieces = {"".join(draw.choices("abc", k=draw.randint(1, 4))): -draw.random() * 9 for _ in range(25)}
    trie = token_counts.PieceTrie(pieces)
    for _ in range(50):
        word = "".join(draw.choices("abcdé", k=draw.randint(1, 200)))
        assert trie._count_alone(word) == trie.count(word)
    assert trie.count("abcd" * 250_000) > 250_000
    assert len(trie.score) < 12_000


def test_token_counts_keep_other_columns(spark):
    docs = spark.createDataFrame([(1, "ab a", None, "own"), (2, None, None, "own"), (3, "", None, "own")], DOCS)
    rows = token_counts.with_token_counts(docs, {"▁ab": -1.0, "▁a": -1.0}).select("row.doc_id", "row.n_tokens", "n_tokens").collect()
    assert [tuple(row) for row in rows] == [(1, "own", 2), (2, "own", 0), (3, "own", 0)]


def test_domains_meet_given_weights(spark):
    """One domain needs a rate below 1, the other one above 8."""
    draw = random.Random(10)
    text = lambda letters: " ".join("".join(draw.choices(letters, k=3)) for _ in range(50))
    docs = spark.createDataFrame([(i, text("abc" if i % 20 else "xyz"), "aa" if i % 20 else "bb", "") for i in range(400)], DOCS)
    labelled = docs.select("doc_id", "text", F.col("lang").alias("domain"))
    mix = mixing.mixing_rates(docs, labelled, {"aa": 1.0, "bb": 1.0})
    assert mix.expected == pytest.approx(mix.target, rel=0.01) and mix.target == pytest.approx([10_000, 10_000], rel=0.01)
    rates = sorted(row["rate"] for row in mix.narrow.collect())
    assert rates[0] < 1 and rates[-1] > 8
    missed = mixing.mixing_rates(docs.where("lang = 'aa'"), labelled, {"bb": 1.0})
    assert missed.expected[missed.domains.index("bb")] < missed.target[missed.domains.index("bb")] * 0.9


def test_the_pipeline_keeps_good_documents_once(spark, scratch):
    draw = random.Random(11)
    sentence = lambda: " ".join("".join(draw.choices("abcdefgh", k=draw.randint(2, 8))) for _ in range(60)) + "."
    good = [sentence() for _ in range(120)]
    docs = [(i, text, "aa", "") for i, text in enumerate(good + good[:20])] + [(i + 200, text.replace(" ", "### "), "bb", "") for i, text in enumerate(good)]
    docs += [(998, None, None, ""), (999, "", None, "")]
    write = lambda rows, schema, name: spark.createDataFrame(rows, schema).write.parquet(f"{scratch}/{name}.parquet")
    write(docs, DOCS, "documents")
    write([(i, int(i < 200), 0) for i, *_ in docs if i < 900], "doc_id long, quality int, toxic int", "labels")
    write([("item", good[5]), (None, None)], "item_id string, text string", "benchmark")
    assert os.environ["TOKENIZER_DIR"]
    found = {row["doc_id"] for row in corpus_pipeline.run(spark, scratch).collect()}
    assert {i for i in found if i < 900} == set(range(120)) - {5}


def test_every_stage_takes_an_empty_table(spark, scratch):
    empty = lambda schema: spark.createDataFrame([], schema)
    empty("item_id string, text string").write.parquet(f"{scratch}/benchmark.parquet")
    empty("doc_id long, quality int, toxic int").write.parquet(f"{scratch}/labels.parquet")
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, empty(DOCS), scratch).count() == 0
