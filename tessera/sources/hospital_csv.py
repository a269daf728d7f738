"""Reading hospital exports from comma-delimited text.

Three ways, as the exports are used:

* ``read_table``: by position with the table's fixed schema, skipping each file's
  header line. A double field that is not a number and a missing trailing field
  read as NULL; extra fields are dropped; an empty field is NULL.
* ``read_table_guarded``: every line, header lines included, then only rows whose
  guard column looks like data (id starting with a digit or a-f).
* ``read_columns``: chosen columns by header name, as text, ignoring a byte-order
  mark, with lower-case names.

Fields may be quoted (``"x, y"``) and span lines; a quote inside a quoted field is
doubled. With ``quoted=False`` every comma splits, as plain delimited readers do.
Multi-line parsing reads each file in one task, so parallelism comes from the
number of files; pass ``multiline=False`` for exports known to be single-line,
which Spark can split within a file.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from tessera.functions import matches
from tessera.sources.schemas import GUARDS, HOSPITAL


def _reader(spark: SparkSession, quoted: bool, multiline: bool):
    r = spark.read.option("mode", "PERMISSIVE").option("multiLine", multiline and quoted)
    if quoted:
        return r.option("quote", '"').option("escape", '"')
    return r.option("quote", "")


def _empty_as_null(df: DataFrame) -> DataFrame:
    return df.select(
        *[
            F.when(F.col(f.name) != "", F.col(f.name)).alias(f.name) if isinstance(f.dataType, StringType) else F.col(f.name)
            for f in df.schema.fields
        ]
    )


def read_table(spark: SparkSession, name: str, path: str, quoted: bool = True, multiline: bool = True) -> DataFrame:
    """A hospital table from CSV files with a header line, read by position."""
    df = _reader(spark, quoted, multiline).schema(HOSPITAL[name]).option("header", True).csv(path)
    return _empty_as_null(df)


def read_table_guarded(spark: SparkSession, name: str, path: str, quoted: bool = True, multiline: bool = True) -> DataFrame:
    """Every line of the files with the fixed schema, header lines included, then
    only rows whose guard column matches its pattern (NULL never matches)."""
    column, pattern = GUARDS[name]
    df = _reader(spark, quoted, multiline).schema(HOSPITAL[name]).option("header", False).csv(path)
    return _empty_as_null(df).where(matches(column, pattern))


def read_columns(spark: SparkSession, path: str, columns: list[str], multiline: bool = True) -> DataFrame:
    """The named columns (matched case-insensitively against the header) as text,
    renamed to lower case. A UTF-8 byte-order mark never reaches the first name."""
    df = _reader(spark, True, multiline).option("header", True).option("encoding", "UTF-8").csv(path)
    by_name = {c.lstrip("﻿").lower(): c for c in df.columns}
    missing = [c for c in columns if c.lower() not in by_name]
    if missing:
        raise ValueError(f"columns not in header: {missing}")
    return df.select(*[F.col(f"`{by_name[c.lower()]}`").alias(c.lower()) for c in columns])
