"""Quartiles per group."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.operators.ordering import running_sum

QUARTILES = {"q1": 0.25, "median": 0.5, "q3": 0.75}


def quartiles(df: DataFrame, group: str, value: str) -> DataFrame:
    """``group, n, q1, median, q3``: exact quartiles of the values of each group.

    Quantile p of n sorted values is interpolated at position p * (n - 1), counted from 0.
    Null values don't count. Values are counted first, and running totals of the counts then
    tell which values hold the wanted positions, so no task has to hold a whole group, however
    many rows or distinct values it has."""
    counts = df.where(F.col(value).isNotNull()).groupBy(group, F.col(value).cast("double").alias("value")).agg(F.count("*").alias("rows"))
    ranked = running_sum(counts, [group], ["value"], "rows", "upto", total="n")

    def at(position: Column) -> Column:
        """The value that holds a position, from the one row that covers it."""
        return F.max(F.when((position < F.col("upto")) & (position >= F.col("upto") - F.col("rows")), F.col("value")))

    picked, found = [], []
    for name, share in QUARTILES.items():
        position = share * (F.col("n") - 1)
        picked += [at(F.floor(position)).alias(f"{name}_low"), at(F.ceil(position)).alias(f"{name}_high")]
        low, high = F.col(f"{name}_low"), F.col(f"{name}_high")
        found.append((low + (high - low) * (position - F.floor(position))).alias(name))
    return ranked.groupBy(group, "n").agg(*picked).select(group, "n", *found)


def approximate_quartiles(value: str, accuracy: int = 10000) -> Column:
    """An array of quartiles from a mergeable sketch: each one is among the group's values, at
    most ``n / accuracy`` places, or half a place, away from the exact position.

    The sketch returns the value at place ``ceil(p * n)``. For p = 1/4 and n divisible by 4 that
    lies below the position by three quarters of a place, so slightly more is asked for."""
    return F.percentile_approx(value, [0.25 + 1e-9, 0.5, 0.75], accuracy)
