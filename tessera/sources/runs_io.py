"""Reading and writing run logs.

Run logs come in two layouts. The canonical one has one row per run with its
settings, outcome, time and error text. The script layout has records instead
of data_size, execution_time instead of execution_time_sec, readable labels and
log counters, and no test_id; reading it numbers runs from 1 in file order.

Snapshots are written as a timestamped copy ``knn_results_<stamp>.<fmt>`` plus a
``knn_results_latest.<fmt>`` copy that each new snapshot replaces. CSV copies
have a header and quote text holding commas, quotes or line breaks; JSON copies
are JSON Lines with every field present, NULL ones as null.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tessera.operators.ordering import numbered_as_read
from tessera.sources.schemas import RUNS, SCRIPT_RUNS


def _csv_reader(spark: SparkSession):
    return spark.read.option("header", True).option("multiLine", True).option("quote", '"').option("escape", '"')


def _cast_by_name(df: DataFrame, schema: StructType) -> DataFrame:
    present = {c.lower(): c for c in df.columns}
    cols = []
    for f in schema.fields:
        if f.name.lower() in present:
            cols.append(F.col(f"`{present[f.name.lower()]}`").try_cast(f.dataType).alias(f.name))
        else:
            cols.append(F.lit(None).cast(f.dataType).alias(f.name))
    return df.select(*cols)


def read_layout(spark: SparkSession, path: str, schema: StructType, fmt: str = "csv", json_array: bool = False) -> DataFrame:
    """Rows of a CSV (header) or JSON file with columns matched by name and cast to
    ``schema``; absent columns are NULL. ``json_array`` reads one JSON document
    holding an array of records instead of JSON Lines."""
    if fmt == "csv":
        return _cast_by_name(_csv_reader(spark).csv(path), schema)
    if fmt == "json":
        return spark.read.schema(schema).option("multiLine", json_array).json(path)
    raise ValueError(f"unknown format {fmt!r}")


def read_runs(spark: SparkSession, path: str, fmt: str = "csv", layout: str = "canonical", json_array: bool = False) -> DataFrame:
    """A run log of either layout in the canonical run schema."""
    if layout == "canonical":
        return read_layout(spark, path, RUNS, fmt, json_array)
    if layout != "script":
        raise ValueError(f"unknown layout {layout!r}")
    rows = read_layout(spark, path, SCRIPT_RUNS, fmt, json_array)
    return numbered_as_read(rows).select(
        (F.col("number") + 1).alias("test_id"),
        "data_file",
        F.col("records").alias("data_size"),
        "block_size",
        F.lit(None).cast("bigint").alias("block_size_bytes"),
        F.col("num_mappers").cast("int").alias("num_mappers"),
        "num_reducers",
        "success",
        F.col("execution_time").alias("execution_time_sec"),
        F.lit(None).cast("bigint").alias("map_time_ms"),
        F.lit(None).cast("bigint").alias("reduce_time_ms"),
        F.lit(None).cast("string").alias("error"),
    )


def snapshot_paths(root: str, stamp: str, fmt: str) -> tuple[str, str]:
    root = root.rstrip("/")
    return f"{root}/knn_results_{stamp}.{fmt}", f"{root}/knn_results_latest.{fmt}"


def _write(df: DataFrame, path: str, fmt: str) -> None:
    w = df.write.mode("overwrite")
    if fmt == "csv":
        (
            w.option("header", True)
            .option("quote", '"')
            .option("escape", '"')
            .option("ignoreLeadingWhiteSpace", False)
            .option("ignoreTrailingWhiteSpace", False)
            .csv(path)
        )
    elif fmt == "json":
        w.option("ignoreNullFields", False).json(path)
    else:
        raise ValueError(f"unknown format {fmt!r}")


def write_snapshot(df: DataFrame, root: str, stamp: str, fmt: str, schema: StructType = RUNS) -> DataFrame:
    """Write the timestamped copy, then replace the latest copy with the same
    content (copied from the written files, so both hold identical rows).
    Returns the latest copy read back."""
    stamped, latest = snapshot_paths(root, stamp, fmt)
    spark = df.sparkSession
    _write(df.select(*[f.name for f in schema.fields]), stamped, fmt)
    _write(read_layout(spark, stamped, schema, fmt), latest, fmt)
    return read_layout(spark, latest, schema, fmt)


REPORT_SCHEMA = (
    "timestamp string, test_parameters struct<mappers:array<int>,reducers:array<int>,"
    "block_sizes:array<string>,data_sizes:array<bigint>>, "
    "summary struct<total_tests:bigint,successful_tests:bigint,failed_tests:bigint>"
)


def sweep_report(runs: DataFrame, stamp: str) -> DataFrame:
    """One row: the stamp, the tested levels of each parameter over all runs, and
    total, successful and failed run counts. Levels are gathered with bounded
    per-level sets, never by collecting runs."""
    runs = runs.dropDuplicates(["test_id"])
    block = F.sort_array(F.collect_set(F.struct("block_size_bytes", "block_size")))
    agg = runs.agg(
        F.sort_array(F.collect_set("num_mappers")).alias("mappers"),
        F.sort_array(F.collect_set("num_reducers")).alias("reducers"),
        F.array_distinct(F.transform(block, lambda s: s["block_size"])).alias("block_sizes"),
        F.sort_array(F.collect_set("data_size")).alias("data_sizes"),
        F.count(F.lit(1)).alias("total_tests"),
        F.count_if(F.col("success")).alias("successful_tests"),
        F.count_if(~F.col("success")).alias("failed_tests"),
    )
    return agg.select(
        F.lit(stamp).alias("timestamp"),
        F.struct("mappers", "reducers", "block_sizes", "data_sizes").alias("test_parameters"),
        F.struct("total_tests", "successful_tests", "failed_tests").alias("summary"),
    )


def write_report(runs: DataFrame, root: str, stamp: str) -> DataFrame:
    """Write the sweep report as one JSON document ``knn_report_<stamp>.json`` under
    ``root`` and the run records beside it as a JSON snapshot. Returns the report
    read back."""
    spark = runs.sparkSession
    path = f"{root.rstrip('/')}/knn_report_{stamp}.json"
    sweep_report(runs, stamp).coalesce(1).write.mode("overwrite").json(path)
    write_snapshot(runs, root, stamp, "json")
    return spark.read.schema(REPORT_SCHEMA).json(path)
