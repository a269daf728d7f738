"""Logistic regression over hashed features, trained with follow-the-regularised-leader
updates (FTRL-Proximal)."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


class Leader:
    """One learner: ``z`` and ``n`` per feature, weights derived from them on use.

    With ``additive``, no feature but the last, constant one gets a weight below 0: then
    evidence only adds up, and nothing else in an example can outweigh it."""

    def __init__(self, size: int, alpha: float, l1: float, l2: float, additive: bool = False, beta: float = 1.0):
        self.z, self.n = np.zeros(size), np.zeros(size)
        self.least = np.full(size, 0.0 if additive else -np.inf)
        self.least[-1] = -np.inf
        self.alpha, self.beta, self.l1, self.l2 = alpha, beta, l1, l2

    def weights(self, index=slice(None)) -> np.ndarray:
        z, n = self.z[index], self.n[index]
        shrunk = np.sign(z) * np.maximum(np.abs(z) - self.l1, 0)
        return np.maximum(-shrunk / ((self.beta + np.sqrt(n)) / self.alpha + self.l2), self.least[index])

    def learn(self, index: np.ndarray, value: np.ndarray, label: int) -> None:
        """``index`` holds each feature of the example once."""
        weights = self.weights(index)
        gradient = (sigmoid(weights @ value) - label) * value
        n = self.n[index]
        grown = n + gradient**2
        self.z[index] += gradient - (np.sqrt(grown) - np.sqrt(n)) / self.alpha * weights
        self.n[index] = grown


def sigmoid(x):
    return 1 / (1 + np.exp(-np.clip(x, -50, 50)))


def bounded_labels(labels: DataFrame, label: str, max_rows: int) -> DataFrame:
    """``doc_id, label`` for about ``max_rows`` labelled documents at most, picked by a
    hash of the id, so that what training reads does not grow with the corpus.

    Rows without an id or a label are left out; of repeated ids one row stays."""
    known = labels.where(F.col("doc_id").isNotNull() & F.col(label).isNotNull())
    share = max_rows / max(known.count(), 1)
    picked = F.pmod(F.xxhash64("doc_id", F.lit("label")), F.lit(1_000_000)) < int(share * 1_000_000)
    return known.where(picked).groupBy("doc_id").agg(F.max(label).alias("label"))


def fit(
    documents: DataFrame,
    labels: DataFrame,
    features: Callable[[], Callable[[str], tuple[np.ndarray, np.ndarray]]],
    size: int,
    alpha: float,
    l1: float,
    l2: float,
    additive: bool = False,
    shards: int = 4,
    passes: int = 3,
) -> np.ndarray:
    """Weights for ``size`` features, learnt from ``documents`` with a row in ``labels``.

    ``labels`` comes from :func:`bounded_labels`, so it is small enough to broadcast.
    Each shard trains one learner on an executor; their mean is the model. ``features()``
    makes the function from a text to its feature numbers and values."""

    def train(rows: pd.DataFrame) -> pd.DataFrame:
        learner, read = Leader(size, alpha, l1, l2, additive), features()
        rows = rows.sort_values(["order", "doc_id"])
        examples = []
        for text, label in zip(rows["text"], rows["label"], strict=True):
            index, value = read(text or "")
            examples.append((index.astype(np.int32), value.astype(np.float32), label))
        for _ in range(passes):
            for index, value, label in examples:
                learner.learn(index, value, label)
        weights = learner.weights()
        used = np.flatnonzero(weights)
        return pd.DataFrame({"feature": used, "weight": weights[used]})

    sample = documents.select("doc_id", "text").join(F.broadcast(labels), "doc_id")
    order = F.xxhash64("doc_id", F.lit("order"))
    learnt = (
        sample.select("doc_id", "text", F.col("label").cast("int"), order.alias("order"))
        .groupBy(F.pmod("order", F.lit(shards)).alias("shard"))
        .applyInPandas(train, "feature long, weight double")
        .groupBy("feature")
        .agg((F.sum("weight") / shards).alias("weight"))
        .toPandas()
    )
    weights = np.zeros(size, np.float32)
    weights[learnt["feature"].to_numpy(int)] = learnt["weight"]
    return weights
