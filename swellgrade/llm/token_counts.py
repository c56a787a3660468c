"""Token counts under a unigram vocabulary, from a trie of pre-tokens.

A text's most likely segmentation into vocabulary pieces is found per
pre-token. The distinct pre-tokens go into a trie, and each trie node keeps the
best score and token count of its prefix. Pre-tokens that start alike share
that work, and a pre-token seen again costs one lookup.
"""

from __future__ import annotations

import math
import os
from array import array
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

WORD_START = "▁"
VOCABULARY_FILE = "piece_bpe_32k.model"
# Nodes of one trie, and pre-tokens whose counts are remembered. What is full is
# started anew: counts stay the same, only prefixes met again are scored again.
MOST_NODES, MOST_WORDS = 400_000, 1_000_000
# Longer pre-tokens, such as texts without spaces, have no beginning worth sharing.
LONGEST_SHARED = 1_000


def zipf_pieces(model_file: str) -> dict[str, float]:
    """Pieces of a sentencepiece vocabulary with log probabilities.

    Vocabularies list pieces by falling frequency. Zipf's law turns the rank
    into a probability, so no corpus is needed to score pieces.
    """
    from sentencepiece import SentencePieceProcessor

    vocabulary = SentencePieceProcessor(model_file=model_file)
    ordinary = [
        vocabulary.id_to_piece(i)
        for i in range(vocabulary.get_piece_size())
        if not (vocabulary.is_control(i) or vocabulary.is_unknown(i) or vocabulary.is_byte(i))
    ]
    log_total = math.log(sum(1 / rank for rank in range(1, len(ordinary) + 1)))
    return {piece: -math.log(rank) - log_total for rank, piece in enumerate(ordinary, 1)}


class PieceTrie:
    """Token counts of pre-tokens; forward scores are computed once per prefix.

    A character that no piece covers costs one token per UTF-8 byte. Of
    segmentations with equal scores, the one ending in the longest piece wins.
    """

    def __init__(self, pieces: dict[str, float], most_nodes: int = MOST_NODES):
        # Every beginning of a piece, with the piece's score if it is one itself.
        self.beginnings: dict[str, float | None] = {piece[:end]: None for piece in pieces for end in range(1, len(piece))}
        self.beginnings.update(pieces)
        self.byte_score = min(pieces.values(), default=0.0) - 10.0
        self.most_nodes = most_nodes
        self.terminal: dict[str, int] = {}
        self.clear()

    def clear(self) -> None:
        self.children: dict[tuple[int, str], int] = {}
        self.score, self.tokens = [0.0], [0]
        # Where the pieces begin that may still go on behind a node.
        self.begun: list[tuple[int, ...]] = [()]

    def count(self, pretoken: str) -> int:
        known = self.terminal.get(pretoken)
        if known is not None:
            return known
        if len(pretoken) > LONGEST_SHARED:
            return self._count_alone(pretoken)
        if len(self.score) > self.most_nodes:
            self.clear()
        path = [0]
        for end, character in enumerate(pretoken, 1):
            step = (path[-1], character)
            node = self.children.get(step)
            if node is None:
                node = self.children[step] = self._extend(pretoken, end, path)
            path.append(node)
        if len(self.terminal) >= MOST_WORDS:
            self.terminal.clear()
        self.terminal[pretoken] = tokens = self.tokens[path[-1]]
        return tokens

    def _count_alone(self, text: str) -> int:
        """The count of a very long pre-token, in a few bytes a character and without a trace in the trie."""
        score, tokens, begun = array("d", [0.0]), array("q", [0]), []
        for end, character in enumerate(text, 1):
            size = len(character.encode("utf-8"))
            best, count = score[-1] + size * self.byte_score, tokens[-1] + size
            begun = [start for start in (end - 1, *begun) if text[start:end] in self.beginnings]
            for start in begun:
                gain = self.beginnings[text[start:end]]
                if gain is not None and score[start] + gain >= best:
                    best, count = score[start] + gain, tokens[start] + 1
            score.append(best)
            tokens.append(count)
        return tokens[-1]

    def _extend(self, text: str, end: int, path: list[int]) -> int:
        """A new node for text[:end]: the best piece that ends there."""
        size = len(text[end - 1].encode("utf-8"))
        best, tokens = self.score[path[-1]] + size * self.byte_score, self.tokens[path[-1]] + size
        begun = []
        for start in (end - 1, *self.begun[path[-1]]):
            piece = text[start:end]
            if piece in self.beginnings:
                begun.append(start)
                gain = self.beginnings[piece]
                if gain is not None and self.score[path[start]] + gain >= best:
                    best, tokens = self.score[path[start]] + gain, self.tokens[path[start]] + 1
        self.begun.append(tuple(begun))
        self.score.append(best)
        self.tokens.append(tokens)
        return len(self.score) - 1


def with_token_counts(docs: DataFrame, pieces: dict[str, float]) -> DataFrame:
    """(row, n_tokens): every row of `docs` (text, ...) with the number of tokens of its whole text; null and empty texts have 0.

    Pre-tokens are runs without white space, each with the word-start mark in
    front. No shuffle: each task keeps a trie of bounded size.
    """
    shared = docs.sparkSession.sparkContext.broadcast(pieces)

    @F.pandas_udf("long")
    def count(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        trie = PieceTrie(shared.value)
        for texts in batches:
            yield pd.Series([sum(trie.count(WORD_START + word) for word in (text or "").split()) for text in texts], dtype="int64")

    return docs.select(F.struct("*").alias("row"), count(F.col("text")).alias("n_tokens"))


def document_token_counts(spark: SparkSession, folder: str, tokenizer_dir: str | None = None) -> DataFrame:
    """(doc_id, n_chars, n_tokens) of every document, to plan token budgets."""
    pieces = zipf_pieces(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], VOCABULARY_FILE))
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    counted = with_token_counts(docs, pieces)
    return counted.select("row.doc_id", F.length(F.coalesce("row.text", F.lit(""))).cast("long").alias("n_chars"), "n_tokens")
