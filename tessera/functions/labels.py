"""Readable labels used in run reports."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tessera.functions._cols import col

KIB = 1024
MIB = 1024 * 1024


def format_time(seconds) -> Column:
    """``59.50s`` below a minute, otherwise ``1m 1.50s``; NULL stays NULL."""
    t = col(seconds)
    minutes = F.floor(t / 60)
    return (
        F.when(t.isNull(), F.lit(None).cast("string"))
        .when(t < 60, F.format_string("%.2fs", t))
        .otherwise(F.format_string("%dm %.2fs", minutes, t - minutes * 60))
    )


def format_size(num_bytes) -> Column:
    """``512B``, ``116.63KB`` or ``1.14MB`` (base 1024, nothing above MB)."""
    b = col(num_bytes)
    return (
        F.when(b.isNull(), F.lit(None).cast("string"))
        .when(b < KIB, F.format_string("%dB", b))
        .when(b < MIB, F.format_string("%.2fKB", b / KIB))
        .otherwise(F.format_string("%.2fMB", b / MIB))
    )


def records_from_name(name) -> Column:
    """The record count in a data file name: ``knn_6_1000.csv`` gives 1000."""
    stem = F.regexp_extract(col(name), r"_([^_]*)\.csv$", 1)
    return F.when(stem.rlike("^[0-9]+$"), stem.try_cast("bigint"))


def count_label(n, style: str = "thousands") -> Column:
    """Readable counts: ``50K`` (whole thousands) or ``50,000`` (grouped digits)."""
    c = col(n)
    if style == "thousands":
        return F.when(c.isNotNull(), F.concat(F.floor(c / 1000).cast("string"), F.lit("K")))
    if style == "grouped":
        return F.format_number(c, 0)
    raise ValueError(f"unknown style {style!r}")
