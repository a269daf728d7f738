"""Squared Euclidean distance as a column expression."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

from tessera.functions._cols import col


def squared_distance(features, query: list[float]) -> Column:
    """Sum over i of (features[i] - query[i])^2, added in order of i, no root.

    Unrolled into plain arithmetic so it stays inside generated code; a
    higher-order ``aggregate(zip_with(...))`` would not."""
    f = col(features)
    terms = []
    for i, q in enumerate(query):
        diff = f.getItem(i) - F.lit(float(q))
        terms.append(diff * diff)
    return reduce(lambda a, b: a + b, terms)
