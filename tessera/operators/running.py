"""The largest earlier value per group, without putting a whole group in one task."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def prior_max(
    df: DataFrame,
    group: str,
    order_time: str,
    order_tie: str,
    value: str,
    out: str,
    chunk_seconds: int = 31 * 86400,
    distinct: bool = False,
) -> DataFrame:
    """Add ``out``: the maximum of ``value`` over the rows of the same ``group`` that
    come earlier in (``order_time``, ``order_tie``) order; NULL when there is none.

    A plain window partitioned by ``group`` sends a whole group to one task, and a
    single patient or key may hold a large share of all rows. Rows are therefore cut
    into time chunks per group and shuffled once by (group, chunk): a window there
    gives the maximum within the chunk, a second, much smaller window over one row
    per (group, chunk) gives the maximum of all earlier chunks, and the two are
    combined. The chunk maxima are aggregated map-side before their shuffle, so
    only the rows themselves cross the network once. With ``distinct`` identical
    rows are dropped inside that shuffle (copies share group and time, hence chunk).
    ``order_time`` must be a non-NULL number of seconds.
    """
    base = df.withColumn("__chunk", F.floor(F.col(order_time) / F.lit(chunk_seconds)))
    chunked = base.repartition(group, "__chunk")
    if distinct:
        chunked = chunked.distinct()
    within = Window.partitionBy(group, "__chunk").orderBy(order_time, order_tie).rowsBetween(Window.unboundedPreceding, -1)
    local = chunked.withColumn("__local", F.max(value).over(within))

    earlier_chunks = Window.partitionBy(group).orderBy("__chunk").rowsBetween(Window.unboundedPreceding, -1)
    carry = (
        base.groupBy(group, "__chunk")
        .agg(F.max(value).alias("__chunk_max"))
        .select(group, "__chunk", F.max("__chunk_max").over(earlier_chunks).alias("__carry"))
        .where(F.col("__carry").isNotNull())
    )
    joined = local.join(carry, [group, "__chunk"], "left")
    return joined.withColumn(out, F.greatest("__local", "__carry")).drop("__chunk", "__local", "__carry")
