"""Token counts under a unigram vocabulary, without producing tokens.

An Aho-Corasick automaton lists the vocabulary's pieces in a word, and a
Viterbi pass carries the best score and its number of pieces.  Equal scores go
to the piece that starts first; characters without a piece of their own cost
the lowest score less a penalty and count as their UTF-8 bytes.  Blanks are
written as U+2581 before the word behind them, so words are counted alone.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import lru_cache

import ahocorasick
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

BLANK = "▁"
UNKNOWN_PENALTY = 10.0
#: Words whose counts a Python worker remembers.
REMEMBERED = 1_000_000


def vocabulary(path: str) -> list[tuple[str, float]]:
    """Pieces of a sentencepiece model with log frequencies.

    The scores of a BPE model are negative ranks; a piece's frequency is taken
    to fall with its rank (Zipf's law).
    """
    model = SentencePieceProcessor(model_file=path)
    return [(model.id_to_piece(i), -math.log(1 - model.get_score(i))) for i in range(model.get_piece_size())]


class TokenCounter(dict):
    """Tokens by word; words met for the first time are counted."""

    def __init__(self, pieces: list[tuple[str, float]]):
        self.pieces = ahocorasick.Automaton()
        for piece, score in pieces:
            self.pieces.add_word(piece, (len(piece), score))
        self.pieces.make_automaton()
        self.unknown = min(score for _, score in pieces) - UNKNOWN_PENALTY

    def __missing__(self, word: str) -> int:
        if len(self) >= REMEMBERED:
            self.clear()
        self[word] = n = self.count_word(BLANK + word)
        return n

    def count_word(self, word: str) -> int:
        ending: list[list[tuple[int, float]]] = [[] for _ in word]
        for end, piece in self.pieces.iter(word):
            ending[end].append(piece)
        scores, counts = [0.0], [0]
        for end, pieces in enumerate(ending, 1):
            pieces.sort(reverse=True)  # the longest starts first
            top, count = -math.inf, 0
            for length, score in pieces:
                score += scores[end - length]
                if score > top:
                    top, count = score, counts[end - length] + 1
            if not pieces or pieces[-1][0] > 1:
                score = self.unknown + scores[end - 1]
                if score > top:
                    top, count = score, counts[end - 1] + len(word[end - 1].encode())
            scores.append(top)
            counts.append(count)
        return counts[-1]

    def count(self, text: str | None) -> int:
        if not text:
            return 0
        return sum(map(self.__getitem__, text.replace(BLANK, " ").removeprefix(" ").split(" ")))


@lru_cache(maxsize=1)
def counter(path: str) -> TokenCounter:
    return TokenCounter(vocabulary(path))


def token_count(text: Column, path: str) -> Column:
    """Number of tokens of each whole text under the vocabulary in ``path``; 0 for null and empty texts."""

    def count(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            yield pd.Series([counter(path).count(t) for t in batch], dtype="int64")

    return F.pandas_udf(count, "long")(text)
