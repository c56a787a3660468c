"""Language-model scores of made-up texts against plain versions."""

from __future__ import annotations

import math
import random
from collections import Counter

import numpy as np
import pytest

from swellgrade.llm import context_mixing

DOCS = "doc_id long, text string, learn boolean, group string, score string"


def made_up_docs():
    draw = random.Random(6)
    words = {"aa": ["sol", "mar", "onda", "VIENTO", "ola"], "bb": ["wind", "welle", "sturm", "küste", "boot"]}
    text = lambda lang: " ".join(draw.choices(words[lang], k=draw.randint(3, 60)))
    docs = [(i, text(lang), i % 5 > 0, lang, "x") for i, lang in enumerate(["aa", "bb"] * 60)]
    return docs + [(900, None, True, None, "x"), (901, "", False, "aa", "x"), (902, "new\n\tword new", False, None, "x"), (902, "new\n\tword new", False, None, "x")]


def tokens(text):
    lower = "".join(char.lower() if char.isascii() else char for char in text or "")
    return [*lower.split(), ""]


def test_counts_and_base_scores_equal_a_plain_version(spark):
    docs = made_up_docs()
    counts = Counter(word for _, text, learn, *_ in docs if learn for word in tokens(text))
    total, distinct = sum(counts.values()), len(counts)
    rows = context_mixing.text_scores(spark.createDataFrame(docs, DOCS)).collect()
    assert len(rows) == len(docs)
    found = {row["doc_id"]: row for row in rows}
    for doc_id, text, *_ in docs:
        row, words = found[doc_id], tokens(text)
        assert (row["n_tokens"], row["n_known"], row["train_tokens"]) == (len(words), sum(word in counts for word in words), total)
        assert row["base_score"] == pytest.approx(sum(math.log10((counts[word] + 1) / (total + distinct + 1)) for word in words))
        assert row["score"] < 0 and row["bits_per_byte"] > 0
    held_out = [row for doc_id, _, learn, *_ in docs[:120] if not learn for row in [found[doc_id]]]
    assert sum(row["score"] for row in held_out) > sum(row["base_score"] for row in held_out)


def test_a_reader_learns_from_the_text():
    """Word chances of the trained model and of the text so far, mixed word by word."""
    reader = context_mixing.Reader([b"a", b"b", b""], np.ones(3, "int64"), np.zeros(3), np.log10([[0.5], [0.25], [0.1]]))
    text, trained = "a b a rare a rare", {"a": 0.5, "b": 0.25, "": 0.1}
    so_far, repeats, expected = [], 0, 0.0
    for word in tokens(text):
        weight, n = (repeats + 0.5) / (len(so_far) + 2) if so_far else 0.0, so_far.count(word)
        again = weight * n / max(1, len(so_far))
        expected += math.log10(again if word == "rare" and n else (1 - weight) * trained.get(word, 1.0) + again)
        repeats += n > 0
        so_far.append(word)
    n_tokens, n_bytes, n_known, _, scores, rare, uses = reader.read(text)
    assert (n_tokens, n_bytes, n_known, rare, uses.tolist()) == (7, 19, 5, ["rare"], [2])
    assert scores == pytest.approx([expected])


def test_empty_tables_have_no_scores(spark):
    assert context_mixing.text_scores(spark.createDataFrame([], DOCS)).count() == 0
