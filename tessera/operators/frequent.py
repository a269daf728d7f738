"""Heavy hitters: values holding at least a given share of all rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def heavy_hitters(df: DataFrame, column: str, share: float = 0.01, sketch_share: float | None = None) -> DataFrame:
    """Every value of ``column`` (NULL included) with at least ``share`` of all rows,
    with its row count as ``approx_count``.

    Candidates come from Spark's frequent-items sketch, a mergeable aggregate whose
    per-task state is bounded by 1 / sketch_share counters and which returns every
    value above that share (plus possibly a few others). A second scan counts only
    those candidates, so no full group-by of a high-cardinality column is needed
    and the counts are exact."""
    sketch_share = sketch_share or share / 2
    n_row = df.agg(F.count(F.lit(1)).alias("n")).first()
    n = n_row["n"]
    if n == 0:
        return df.sparkSession.createDataFrame([], f"{column} string, approx_count bigint")
    items = df.where(F.col(column).isNotNull()).stat.freqItems([column], sketch_share).first()[0]
    wanted = F.col(column).isin(list(items)) | F.col(column).isNull()
    counts = df.where(wanted).groupBy(column).agg(F.count(F.lit(1)).alias("approx_count"))
    return counts.where(F.col("approx_count") >= F.lit(share * n))
