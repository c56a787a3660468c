"""Cross-parsing against a plain parser, and language identification on made-up texts."""

from __future__ import annotations

import random

import numpy as np
import pyarrow as pa

from swellgrade.llm import languages

DOCS = "doc_id long, text string, lang string, language string"
WORDS = {"aa": ["sol", "mar", "onda", "viento"], "bb": ["wind", "welle", "sturm", "küste"], "cc": ["море", "ветер", "волна"]}


def made_up_text(draw: random.Random, lang: str, words: int) -> str:
    return " ".join(draw.choices(WORDS[lang], k=words))


def plain_phrases(text: bytes, sample: list[bytes]) -> int:
    """Greedy longest phrases of a text; a byte that the sample lacks is a phrase."""
    at = phrases = 0
    while at < len(text):
        end = at + 1
        while end < len(text) and any(text[at : end + 1] in part for part in sample):
            end += 1
        at, phrases = end, phrases + 1
    return phrases


def test_phrases_equal_a_plain_greedy_parser():
    draw = random.Random(3)
    samples = {lang: [languages.words_only(made_up_text(draw, lang, 9)) for _ in range(4)] for lang in WORDS}
    counter = languages.PhraseCounter(samples)
    texts = ["".join(draw.choices("solmarwindkü вет", k=draw.randint(1, 60))) for _ in range(300)] + ["", "x", "sol"]
    texts = [" ".join(text.split()).encode() for text in texts]
    ends = np.cumsum([0, *map(len, texts)])
    found = counter.count(np.frombuffer(b"".join(texts), dtype="uint8"), ends[:-1], np.diff(ends))
    assert counter.languages == sorted(WORDS)
    for text, row in zip(texts, found.tolist(), strict=True):
        assert row == [plain_phrases(text, samples[lang]) for lang in sorted(WORDS)]


def test_repeated_gaps_and_long_texts_are_read_whole():
    counter = languages.PhraseCounter({"aa": [b" sol mar "], "bb": [b" wind "]})
    plain, spaced, long = "sol mar", "sol \n 12 -- mar", "mar " * 5000 + "wind " * 20_000
    names, score = counter.judge(pa.array(["", plain, spaced, long]).slice(1))
    assert names == ["aa", "aa", "bb"]
    assert score[0] == score[1] > 0


def test_held_out_texts_get_their_language(spark):
    draw = random.Random(4)
    rows = [(i, made_up_text(draw, lang, draw.randint(1, 40)), lang, "clash") for i, lang in enumerate(sorted(WORDS) * 40)]
    odd = [(900, None, "aa", ""), (901, "", "bb", ""), (902, "12 34 !", None, ""), (903, "sol mar sol", None, ""), (903, "sol mar sol", None, "")]
    docs = spark.createDataFrame(rows + odd, DOCS)
    samples = languages.language_samples(docs.where("doc_id % 4 > 0"))
    judged = languages.with_language(docs, samples).selectExpr("row.*", "language as found", "score").collect()
    found = {row[0]: row for row in judged}
    assert len(judged) == len(rows) + len(odd)
    assert all(found[i][4] == lang for i, _, lang, _ in rows)
    assert [found[i][4] for i in (900, 901, 902, 903)] == ["und", "und", "und", "aa"]
    assert all(0 <= row["score"] <= 1 for row in judged)


def test_without_samples_every_language_is_unknown(spark):
    docs = spark.createDataFrame([(1, "sol", None, "")], DOCS)
    assert languages.language_samples(docs) == {}
    assert languages.with_language(docs, {}).select("language", "score").collect() == [("und", 0.0)]
    assert languages.with_language(docs.limit(0), {"aa": [b" sol "]}).count() == 0
