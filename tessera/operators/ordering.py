"""Row numbers and running sums over groups of any size.

A window per group puts a whole group into one task. Here the rows are sorted across the
cluster first, so that every task holds one stretch of the order, and each stretch starts
from what the earlier ones add up to."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.tables import stored


def _sorted_stretches(df: DataFrame, keys: list[str]) -> DataFrame:
    """``df`` in order, written with the number of each row's stretch and its place in the order.

    Where the stretches end depends on a sample, so they are written once rather than worked
    out again by every reader."""
    rows = df.repartitionByRange(*keys).sortWithinPartitions(*keys) if keys else df
    place = F.monotonically_increasing_id()
    return stored(rows.select("*", F.spark_partition_id().alias("__stretch"), place.alias("__place")), "in-order")


def _same(left: DataFrame, right: DataFrame, names: list[str]) -> Column:
    return reduce(Column.__and__, (left[name].eqNullSafe(right[name]) for name in names))


def _with_earlier(rows: DataFrame, stretches: DataFrame, group: list[str], amount: Column) -> DataFrame:
    """``rows`` with ``stretches``' columns, ``__earlier`` and ``__all``: the amounts of the
    group's earlier stretches and of all of them. There is one row per group and stretch."""
    earlier = Window.partitionBy(*group).orderBy("__stretch").rowsBetween(Window.unboundedPreceding, -1)
    stretches = stretches.select(
        "*",
        F.coalesce(F.sum(amount).over(earlier), F.lit(0)).alias("__earlier"),
        F.sum(amount).over(Window.partitionBy(*group)).alias("__all"),
    )
    keys = ["__stretch", *group]
    joined = rows.join(stretches, _same(rows, stretches, keys))
    return joined.drop(*(stretches[name] for name in keys))


def numbered(df: DataFrame, group: list[str], order: list[str], number: str = "number", size: str = "size") -> DataFrame:
    """``df`` with each row's ``number`` in its group, from 0, and the group's ``size``.

    Without ``order`` rows are numbered in the order of their partitions. Null
    is a group like any other and comes first in the order. Rows that tie get different
    numbers, in any order."""
    rows = _sorted_stretches(df, [*group, *order] if order else [])
    stretches = rows.groupBy("__stretch", *group).agg(F.min("__place").alias("__first"), F.count("*").alias("__rows"))
    found = _with_earlier(rows, stretches, group, F.col("__rows"))
    own = F.col("__place") - F.col("__first") + F.col("__earlier")
    return found.select(*df.columns, own.alias(number), F.col("__all").alias(size))


def numbered_as_read(df: DataFrame, number: str = "number") -> DataFrame:
    """``df``, rows read from files, with their numbers from 0 in the order of the files' names
    and of the rows within each file."""
    block = [F.col(f"_metadata.{name}").alias(f"__{name}") for name in ("file_path", "file_block_start")]
    rows = df.select("*", *block, F.monotonically_increasing_id().alias("__line"))
    return numbered(rows, [], ["__file_path", "__file_block_start", "__line"], number).select(*df.columns, number)


def running_sum(
    df: DataFrame, group: list[str], order: list[str], value: str, out: str = "running", total: str | None = None
) -> DataFrame:
    """``df`` with ``out``: the sum of ``value`` over the rows of the same group up to this one.

    ``total`` names a column for the sum over the whole group. Rows that tie are added up in any order. Null is a group like any other."""
    rows = _sorted_stretches(df, [*group, *order])
    stretches = rows.groupBy("__stretch", *group).agg(F.sum(value).alias("__sum"))
    so_far = Window.partitionBy("__stretch", *group).orderBy("__place").rowsBetween(Window.unboundedPreceding, 0)
    found = _with_earlier(rows.withColumn("__own", F.sum(value).over(so_far)), stretches, group, F.col("__sum"))
    whole = [F.col("__all").alias(total)] if total else []
    return found.select(*df.columns, (F.col("__own") + F.col("__earlier")).alias(out), *whole)


def counts_until(events: DataFrame, moments: DataFrame, group: str, time: str, out: str = "events") -> DataFrame:
    """``moments`` with ``out``: how many ``events`` of the same group happened at or before each.

    Only ``group`` and ``time`` of the events are read. One pass in order of time answers all
    moments, however many events a group has."""
    happened = events.select(group, time, F.lit(0).alias("__moment"), F.lit(1).alias("__event"))
    asked = moments.select("*", F.lit(1).alias("__moment"), F.lit(0).alias("__event"))
    both = asked.unionByName(happened, allowMissingColumns=True)
    return running_sum(both, [group], [time, "__moment"], "__event", out).where("__moment = 1").select(*moments.columns, out)
