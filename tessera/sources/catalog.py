"""Registering the hospital tables in a SQL database."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.session import run_dir
from tessera.sources.schemas import HOSPITAL
from tessera.tables import HOSPITAL_TABLES, table_path


def _location(spark: SparkSession, qualified: str) -> str | None:
    rows = spark.sql(f"DESCRIBE TABLE EXTENDED {qualified}").where("col_name = 'Location'").collect()
    return rows[0]["data_type"] if rows else None


def _expose(spark: SparkSession, qualified: str, path: str, definition: str) -> None:
    """Create an external table over ``path``, unless it is there already; one that points
    elsewhere is pointed to ``path``."""
    if spark.catalog.tableExists(qualified):
        where = _location(spark, qualified)
        if where is not None and where.rstrip("/").split(":", 1)[-1].lstrip("/") != path.rstrip("/").split(":", 1)[-1].lstrip("/"):
            spark.sql(f"DROP TABLE {qualified}")
    spark.sql(f"CREATE TABLE IF NOT EXISTS {qualified} {definition} LOCATION '{path}'")


def register_tables(spark: SparkSession, root: str, db: str = "hospital_db", fmt: str = "parquet") -> DataFrame:
    """Expose ``<root>/<table>.parquet`` for the five hospital tables as external
    tables ``db.<table>``. Idempotent: the database and each table are created only
    if absent, and a table left pointing elsewhere is re-pointed, so a rerun or a
    restart after a stop leaves the same catalog. Returns each registered table
    with the row count of a full scan, computed lazily by Spark."""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {db}")
    counts = []
    for name in HOSPITAL_TABLES:
        qualified = f"{db}.{name}"
        _expose(spark, qualified, table_path(root, name), f"USING {fmt}")
        counts.append(spark.table(qualified).agg(F.lit(name).alias("table_name"), F.count(F.lit(1)).alias("rows")))
    out = counts[0]
    for part in counts[1:]:
        out = out.unionByName(part)
    return out


def register_csv_folders(spark: SparkSession, root: str, db: str) -> None:
    """Expose the folders ``<root>/<table>`` of CSV files as tables ``db.<table>``.

    Every file starts with a header line, which is skipped; columns go by position. Empty
    fields are null, and so are numbers that can't be read, such as ``n/a``; ``NaN`` stays.
    Quoted fields may hold commas, doubled quotes and line breaks. Files added to a folder
    show up in its table. A rerun leaves the same catalog."""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {db}")
    options = {"header": "true", "escape": '"', "multiLine": "true", "mode": "PERMISSIVE", "enforceSchema": "true"}
    listed = ", ".join(f"'{key}' '{value}'" for key, value in options.items())
    for name in HOSPITAL_TABLES:
        columns = ", ".join(f"`{field.name}` {field.dataType.simpleString()}" for field in HOSPITAL[name])
        _expose(spark, f"{db}.{name}", f"{root.rstrip('/')}/{name}", f"({columns}) USING csv OPTIONS ({listed})")


def save_table(rows: DataFrame, qualified: str) -> DataFrame:
    """``rows`` saved as a table, in place of an earlier one of that name, and read back.

    Each run writes to a new folder, so a run that stops half-way never leaves a table of
    half the rows."""
    spark = rows.sparkSession
    path = run_dir(spark, qualified.replace(".", "-"))
    rows.write.parquet(path)
    spark.sql(f"DROP TABLE IF EXISTS {qualified}")
    spark.sql(f"CREATE TABLE {qualified} USING parquet LOCATION '{path}'")
    return spark.table(qualified)
