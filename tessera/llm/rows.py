"""Running a Python function over each document's text, whatever other columns there are."""

from __future__ import annotations

from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType


def per_text(
    rows: DataFrame, columns: str, make: Callable[[], Callable[[str], tuple]], keep_text: bool = False
) -> DataFrame:
    """``rows`` with ``columns`` (a DDL list), worked out from each text, in place of ``text``.

    With ``keep_text`` the text stays too, as the column before the new ones.
    ``make()`` runs once per task and gives a function from a text (null: empty) to one
    value per new column. Other columns pass through; those with a new column's name
    are replaced."""
    new = StructType.fromDDL(columns)
    rest = rows.drop("text", *new.names)
    types = [to_arrow_type(field.dataType) for field in new]
    ordered = rows.select(*(rows[name] for name in [*rest.columns, "text"]))
    kept = len(ordered.columns) if keep_text else len(rest.columns)
    schema = StructType([*ordered.schema[:kept], *new])
    names = schema.names

    def run(batches):
        work = make()
        for batch in batches:
            found = [work(text or "") for text in batch.column(batch.num_columns - 1).to_pylist()]
            values = list(zip(*found, strict=True)) or [()] * len(types)
            added = [pa.array(value, kind) for value, kind in zip(values, types, strict=True)]
            yield pa.RecordBatch.from_arrays([*batch.columns[:kept], *added], names=names)

    return ordered.mapInArrow(run, schema)


def in_fold(folds: int, fold: int):
    """Whether a document belongs to one of several folds, by a checksum of its id."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % folds == fold, F.lit(False))
