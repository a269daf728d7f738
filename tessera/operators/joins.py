"""Join helpers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def lookup(few: DataFrame, table: DataFrame, few_key: str, table_key: str) -> DataFrame:
    """Left outer join of ``few`` rows, such as the result of a top-n, to a ``table`` of any size.

    A left outer join can only broadcast its right side, so it would shuffle the whole table.
    Instead the few rows are fetched, and their keys become an ``IN`` filter that the scan
    of the table can push down."""
    rows = few.collect()
    fetched = few.sparkSession.createDataFrame(rows, few.schema)
    keys = sorted({row[few_key] for row in rows if row[few_key] is not None})
    matched = table.where(F.col(table_key).isin(keys))
    return fetched.join(matched, fetched[few_key] == matched[table_key], "left")
