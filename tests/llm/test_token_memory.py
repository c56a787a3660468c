"""What an encoding worker keeps between tasks stays small."""

from __future__ import annotations

from swellgrade.llm.token_files import _Remembered


def test_few_words_are_remembered_however_many_are_seen():
    words = _Remembered(str.encode)
    for number in range(500_000):
        assert words[f"word{number}"]
    assert len(words) + len(words.older) <= 200_000
    assert words["word1"] == b"word1"
