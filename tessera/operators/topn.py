"""Top-n operators."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame


def top_n(df: DataFrame, order: Sequence[Column], n: int) -> DataFrame:
    """First n rows in a total order. Planned as TakeOrderedAndProject: each task keeps
    its own n best rows and only those are merged, so nothing is globally sorted."""
    return df.orderBy(*order).limit(n)
