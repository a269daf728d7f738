"""Turning raw hospital exports into typed tables with a quarantine for junk rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions import matches, parse_utc
from tessera.sources.schemas import GUARDS, TIME_COLUMNS
from tessera.tables import HOSPITAL_TABLES


def typed(name: str, df: DataFrame) -> DataFrame:
    """Time columns parsed to UTC timestamps (NULL when unparsable); others unchanged."""
    times = TIME_COLUMNS.get(name, ())
    return df.select(*[parse_utc(c).alias(c) if c in times else F.col(c) for c in df.columns])


def ingest_hospital(spark: SparkSession, tables: dict[str, DataFrame], out_root: str) -> DataFrame:
    """Write each table's rows that pass its guard, typed, to ``<out_root>/typed/<table>``
    and the others, whole, to ``<out_root>/quarantine/<table>`` as Parquet.

    Every write replaces its folder, so a rerun or a restart after a stop leaves
    exactly one copy of each row. Returns rows in, written and quarantined per
    table, the last two counted from the written files."""
    out_root = out_root.rstrip("/")
    tagged = []
    for name in HOSPITAL_TABLES:
        df = tables[name]
        column, pattern = GUARDS[name]
        ok = matches(column, pattern)
        typed_path = f"{out_root}/typed/{name}"
        quarantine_path = f"{out_root}/quarantine/{name}"
        typed(name, df.where(ok)).write.mode("overwrite").parquet(typed_path)
        df.where(~ok).write.mode("overwrite").parquet(quarantine_path)
        for what, rows in (
            ("in", df),
            ("written", spark.read.parquet(typed_path)),
            ("quarantined", spark.read.parquet(quarantine_path)),
        ):
            tagged.append(rows.select(F.lit(name).alias("table_name"), F.lit(what).alias("what")))
    allrows = tagged[0]
    for part in tagged[1:]:
        allrows = allrows.unionByName(part)
    return allrows.groupBy("table_name").agg(
        F.count_if(F.col("what") == "in").alias("rows_in"),
        F.count_if(F.col("what") == "written").alias("rows_written"),
        F.count_if(F.col("what") == "quarantined").alias("rows_quarantined"),
    )
