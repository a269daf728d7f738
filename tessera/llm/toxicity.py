"""Toxicity classifier that reads through disguised spelling.

Disguises (``1d10t``, ``s t u p i d``, ``loooser``, ``i.d.i.o.t``) are undone by a noisy
channel: every written character could stand for some intended letters, at a price, and a
Viterbi search picks the reading that a letter language model finds likeliest. A logistic
regression then scores the restored words."""

from __future__ import annotations

import re
import unicodedata
import zlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm import ftrl
from tessera.llm.rows import in_fold, per_text
from tessera.llm.words import Memo, find_words

#: Letters that a digit or symbol can stand for.
LEET = {
    "0": "o", "1": "il", "2": "z", "3": "e", "4": "a", "5": "s", "6": "g", "7": "t", "8": "b", "9": "g",
    "@": "a", "$": "s", "!": "il", "|": "il", "+": "t", "(": "c", "€": "e", "*": "aeiou",
}
#: What the channel charges (negative natural logarithms) for a letter written as another
#: character, a letter written once more, a separator put between letters, and for a space
#: between letters to be a real one.
SUBSTITUTED, REPEATED, SEPARATED, SPACE = 1.0, 0.5, 0.5, 3.0

#: The language model knows a-z and 0, the edge of a word; accented letters count as plain.
LETTERS = 27
BITS = 20

_LEET = re.escape("".join(LEET))
_disguised = re.compile(rf"[{_LEET}]|([^\W\d_])\1\1|[^\W\d_][\W_][^\W\d_][\W_][^\W\d_]").search
_spaced = re.compile(rf"(?<!\S)(?:[\w{_LEET}] ){{2,}}[\w{_LEET}](?!\S)").findall
_letter = re.compile(r"[^\W\d_]").search
_decoration = re.compile(r"^[\W_]+|(?<=\w\w\w)([\W_])\1+$|[.,;:?\"')\]}]+$")
_surroundings = re.compile(rf"^(?:_|[^\w{_LEET}])+|(?:_|[^\w{_LEET}])+$")


def _plain(character: str) -> str:
    """The lower-case letter without its accents."""
    return unicodedata.normalize("NFD", character.lower())[:1]


def letter_trigrams(texts: DataFrame) -> DataFrame:
    """``gram, n``: how often each sequence of three letters occurs in all of ``text``."""

    def run(batches):
        table = np.zeros(0x110000, np.int32)
        for point in range(0x250):
            if "a" <= (letter := _plain(chr(point))) <= "z":
                table[point] = ord(letter) - 96
        total = np.zeros(LETTERS**3, np.int64)
        for batch in batches:
            for text in batch.column(0).to_pylist():
                codes = table[np.frombuffer(f" {text or ''} ".encode("utf-32-le", "replace"), np.uint32)]
                grams = (codes[:-2] * LETTERS + codes[1:-1]) * LETTERS + codes[2:]
                total += np.bincount(grams, minlength=LETTERS**3)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], names=["gram", "n"])

    return texts.select("text").mapInArrow(run, "gram long, n long").groupBy("gram").agg(F.sum("n").alias("n"))


def letter_costs(trigrams: DataFrame) -> np.ndarray:
    """Cost of each letter after two others: at most 27**3 numbers, whatever the corpus."""
    seen = trigrams.toPandas()
    counts = np.full(LETTERS**3, 0.1)
    counts[seen["gram"].to_numpy(int)] += seen["n"]
    counts = counts.reshape(LETTERS, LETTERS, LETTERS)
    return -np.log(counts / counts.sum(axis=2, keepdims=True))


def decode(written: str, costs: list) -> str:
    """The likeliest intended letters of ``written``, real spaces included.

    Of readings that cost the same, the first in the alphabet is taken."""
    states = {(0, 0): (0.0, "")}
    before = ""
    for character in written.lower():
        letter = _plain(character)
        if "a" <= letter <= "z":
            moves = [(0.0, letter)] + ([(REPEATED, "")] if letter == before else [])
        elif character in LEET:
            moves = [(SUBSTITUTED, x) for x in LEET[character]]
            if letter == before:
                moves.append((REPEATED, ""))
            elif not character.isdigit():
                moves.append((SPACE, ""))
        else:
            moves = [(SEPARATED, "")] + ([(SPACE, " ")] if character.isspace() else [])
        before = letter
        reached: dict = {}
        for (a, b), (cost, text) in states.items():
            for price, chosen in moves:
                if chosen:
                    c = 0 if chosen == " " else ord(chosen) - 96
                    key, new = (b, c), (cost + price + costs[a][b][c], text + chosen)
                else:
                    key, new = (a, b), (cost + price, text)
                if key not in reached or new < reached[key]:
                    reached[key] = new
        states = reached
    return min((cost + costs[a][b][0], text) for (a, b), (cost, text) in states.items())[1]


class Restorer:
    """Gives the distinct words of a text in plain lower-case spelling."""

    def __init__(self, costs: np.ndarray):
        self.costs = costs.tolist()
        self.restored = Memo(self._restore)

    def _restore(self, word: str) -> tuple[str, ...]:
        core = _decoration.sub("", word).lower()
        found = [core]
        # symbols around a word can be decoration or stand for its first and last letters
        for written in {core, _surroundings.sub("", word).lower()}:
            if _letter(written) and _disguised(written):
                found += decode(written, self.costs).split()
        return tuple(found)

    def __call__(self, text: str) -> set[str]:
        found = {plain for word in set(find_words(text)) for plain in self.restored[word]}
        for letters in _spaced(text):
            found.update(decode(letters, self.costs).split())
        return found


def _features(word: str) -> tuple[int, ...]:
    """Hashes of the word and of its beginnings, which inflected forms share."""
    parts = {word, *(f"{word[:n]}-" for n in range(3, 7) if len(word) >= n)}
    return tuple(sorted({zlib.crc32(part.encode("utf-8", "replace")) >> 32 - BITS for part in parts}))


def train(
    documents: DataFrame, labels: DataFrame, costs: np.ndarray, label: str = "toxic", max_rows: int = 10_000
) -> np.ndarray:
    """Weights of word features, learnt from at most about ``max_rows`` labelled documents."""

    def reader():
        restore, features = Restorer(costs), Memo(_features)

        def read(text: str) -> tuple[np.ndarray, np.ndarray]:
            numbers = [number for word in restore(text) for number in features[word]]
            index, counts = np.unique(np.array(numbers, np.int64), return_counts=True)
            return np.append(index, 1 << BITS), np.append(np.minimum(counts, 3) * 1.0, 1.0)

        return read

    rows = ftrl.bounded_labels(labels, label, max_rows)
    size = (1 << BITS) + 1
    return ftrl.fit(documents, rows, reader, size, alpha=1.0, l1=1.0, l2=0.05, additive=True, shards=1, passes=5)


def score(documents: DataFrame, weights: np.ndarray, costs: np.ndarray, keep_text: bool = False) -> DataFrame:
    """``documents`` without ``text`` (unless ``keep_text``), with ``score`` from 0 (clean) to 1 (toxic).

    Every distinct word of the whole text counts once, so that long texts are not
    diluted. A null text counts as empty; an empty text gets the score of the constant
    feature alone. Repeated rows stay and score alike; an empty table gives an empty
    table. A column ``score`` of the input is replaced."""
    shared = documents.sparkSession.sparkContext.broadcast((weights, costs))

    def make():
        weights, costs = shared.value
        restore = Restorer(costs)
        weight = Memo(lambda word: float(sum(weights[number] for number in _features(word))))

        def one(text: str) -> tuple[float]:
            return (float(ftrl.sigmoid(weights[-1] + sum(map(weight.__getitem__, restore(text))))),)

        return one

    return per_text(documents, "score double", make, keep_text)


def toxicity_scores(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity of every document, learnt from the labels outside a held-out fifth."""
    documents = spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text")
    labels = spark.read.parquet(f"{root}/labels.parquet").where(~in_fold(5, 0))
    costs = letter_costs(letter_trigrams(documents))
    scored = score(documents, train(documents, labels, costs), costs)
    return scored.select(
        "doc_id", in_fold(5, 0).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted")
    )
