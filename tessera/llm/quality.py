"""Quality classifier: logistic regression over hashed word n-grams."""

from __future__ import annotations

import re
import zlib

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm import ftrl
from tessera.llm.rows import in_fold, per_text
from tessera.llm.words import Memo, find_words

BITS = 18
_RUN = re.compile(r"(.)\1+")
_MIX = np.uint64(0x9E3779B97F4A7C15)


def _shape(word: str) -> str:
    """The word's outline: letters by case, digits as 0, repeats once: ``Ab-12!!`` is ``Aa-0!``."""
    kinds = "".join("A" if c.isupper() else "a" if c.isalpha() else "0" if c.isdigit() else c for c in word)
    return _RUN.sub(r"\1", kinds)


def _codes(word: str) -> int:
    """Hashes of the word and of its outline, in one number."""
    return zlib.crc32(word.lower().encode("utf-8", "replace")) << 32 | zlib.crc32(_shape(word).encode("utf-8", "replace"))


def _hashed(codes: np.ndarray, salt: int) -> np.ndarray:
    return ((codes + np.uint64(salt)) * _MIX >> np.uint64(64 - BITS)).astype(np.int64)


class Ngrams:
    """Feature numbers of a text: one- and two-word n-grams of the words and of their outlines.

    A word that repeats the one before it makes the same two-word feature whatever the
    word is, so that stuttering text looks alike in every language."""

    def __init__(self):
        self.codes = Memo(_codes)

    def __call__(self, text: str) -> np.ndarray:
        found = find_words(text)
        codes = np.fromiter(map(self.codes.__getitem__, found), np.uint64, len(found))
        word, shape = codes >> np.uint64(32), codes & np.uint64(0xFFFFFFFF)
        pairs = word[:-1] * np.uint64(31) + word[1:]
        pairs[word[:-1] == word[1:]] = 0
        outlines = shape[:-1] * np.uint64(31) + shape[1:]
        return np.concatenate([_hashed(x, salt) for salt, x in enumerate((word, shape, pairs, outlines), 1)])


def _features():
    ngrams = Ngrams()

    def read(text: str) -> tuple[np.ndarray, np.ndarray]:
        index, counts = np.unique(ngrams(text), return_counts=True)
        value = counts * (SCALE / max(counts.sum(), 1))
        return np.append(index, 1 << BITS), np.append(value, 1.0)

    return read


#: Values of a text's n-grams add up to this; the constant feature has the value 1.
SCALE = 20.0


def train(documents: DataFrame, labels: DataFrame, label: str = "quality", max_rows: int = 20_000) -> np.ndarray:
    """The classifier's weights, learnt from at most about ``max_rows`` labelled documents."""
    rows = ftrl.bounded_labels(labels, label, max_rows)
    return ftrl.fit(documents, rows, _features, (1 << BITS) + 1, alpha=0.5, l1=0.02, l2=0.01)


def score(documents: DataFrame, weights: np.ndarray, keep_text: bool = False) -> DataFrame:
    """``documents`` without ``text`` (unless ``keep_text``), with ``score`` from 0 (poor) to 1 (good).

    The score is the logistic function of the weights' sparse dot product with the
    n-grams of the whole text. A null text counts as empty; an empty text gets the score
    of the constant feature alone. Repeated rows stay and score alike; an empty table
    gives an empty table. A column ``score`` of the input is replaced."""
    shared = documents.sparkSession.sparkContext.broadcast(weights)

    def make():
        values, ngrams = shared.value, Ngrams()

        def one(text: str) -> tuple[float]:
            index = ngrams(text)
            return (float(ftrl.sigmoid(values[-1] + (values[index].mean() * SCALE if len(index) else 0))),)

        return one

    return per_text(documents, "score double", make, keep_text)


def quality_scores(spark: SparkSession, root: str) -> DataFrame:
    """Quality of every document, learnt from the labels outside a held-out third."""
    documents = spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text")
    labels = spark.read.parquet(f"{root}/labels.parquet").where(~in_fold(3, 1))
    scored = score(documents, train(documents, labels))
    return scored.select(
        "doc_id", in_fold(3, 1).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted")
    )
