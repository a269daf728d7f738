"""Counting the tokens of a unigram tokenizer without making them."""

from __future__ import annotations

import math
import os
import re

import ahocorasick
import sentencepiece
from pyspark.sql import DataFrame, SparkSession

from tessera.llm.rows import per_text
from tessera.llm.words import Memo

#: What a character outside the vocabulary costs beyond the least likely piece.
UNKNOWN_PENALTY = 10.0

#: No piece joins a space to a character before it, so texts are cut there.
find_stretches = re.compile(r" *[^ ]+| +").findall


class UnigramCounter:
    """Number of pieces in the likeliest segmentation of a text.

    An Aho-Corasick automaton lists the vocabulary's matches; a dynamic programme carries
    the best score and its number of pieces to every position. Of equal scores the one
    whose last piece is longest wins, as in the tokenizer, which keeps the first of equal
    candidates and tries starts from left to right. A character without a piece of its
    own may be passed as unknown, which counts as one token per UTF-8 byte."""

    def __init__(self, pieces: list[tuple[str, float]]):
        self.automaton = ahocorasick.Automaton()
        for piece, score in pieces:
            self.automaton.add_word(piece, (len(piece), score))
        self.automaton.make_automaton()
        self.single = {piece for piece, _ in pieces if len(piece) == 1}
        self.unknown = min(score for _, score in pieces) - UNKNOWN_PENALTY
        self.counted = Memo(self.viterbi)

    def __call__(self, text: str) -> int:
        """Tokens of a text; a space is put before it, as the tokenizer does."""
        return sum(map(self.counted.__getitem__, find_stretches(" " + text))) if text else 0

    def viterbi(self, text: str) -> int:
        text = text.replace(" ", "▁")
        matches: list[list[tuple[int, float]]] = [[] for _ in text]
        for end, match in self.automaton.iter(text):
            matches[end].append(match)
        best, counts = [0.0], [0]
        for end, character in enumerate(text):
            top, count, longest = -math.inf, 0, 0
            for length, score in matches[end]:
                score += best[end + 1 - length]
                if score > top or score == top and length > longest:
                    top, count, longest = score, counts[end + 1 - length] + 1, length
            if character not in self.single and best[end] + self.unknown > top:
                top, count = best[end] + self.unknown, counts[end] + len(character.encode())
            best.append(top)
            counts.append(count)
        return counts[-1]


def unigram_pieces(model: str) -> list[tuple[str, float]]:
    """The ordinary pieces of a vocabulary file, with log-probabilities by Zipf's law.

    The file lists its pieces from frequent to rare and gives no probabilities; the
    piece of rank r is taken to be 1/r as likely as the first."""
    vocabulary = sentencepiece.SentencePieceProcessor(model_file=model)
    ordinary = [
        vocabulary.id_to_piece(number)
        for number in range(vocabulary.get_piece_size())
        if not (vocabulary.is_byte(number) or vocabulary.is_control(number) or vocabulary.is_unknown(number))
    ]
    return [(piece, -math.log(rank)) for rank, piece in enumerate(ordinary, 1)]


def count_tokens(documents: DataFrame, pieces: list[tuple[str, float]]) -> DataFrame:
    """``documents`` with ``n_tokens`` of each whole text in place of ``text``.

    A null or empty text has no tokens. Repeated rows stay; an empty table gives an empty
    table; a column ``n_tokens`` is replaced."""
    shared = documents.sparkSession.sparkContext.broadcast(pieces)

    def make():
        counter = UnigramCounter(shared.value)
        return lambda text: (counter(text),)

    return per_text(documents, "n_tokens long", make)


def document_token_counts(spark: SparkSession, root: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Token count of every document, for budgeting a training run."""
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return count_tokens(spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text"), unigram_pieces(path))
