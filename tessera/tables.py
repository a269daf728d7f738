"""Loading the Parquet tables a job reads, by name, from a root folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tessera.session import run_dir

HOSPITAL_TABLES = ("payers", "organizations", "patients", "encounters", "procedures")
KNN_TABLES = ("training_lines", "query_lines")
RUN_TABLES = ("runs", "job_logs", "data_files")


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """One table stored as ``<root>/<name>.parquet``."""
    return spark.read.parquet(table_path(root, name))


def read_tables(spark: SparkSession, root: str, names) -> dict[str, DataFrame]:
    return {name: read_table(spark, root, name) for name in names}


def stored(rows: DataFrame, name: str) -> DataFrame:
    """``rows`` written to the cluster's shared folder and read back, so that what follows
    neither repeats the work behind them nor depends on the executors that did it."""
    path = run_dir(rows.sparkSession, name)
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)
