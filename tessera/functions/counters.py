"""Counters in job logs."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tessera.functions._cols import col


def first_counter(log, name: str) -> Column:
    """Digits right after the first ``<name>=`` in the log; 0 when it or they are absent."""
    digits = F.regexp_extract(col(log), _quote(name) + r"=(\d*)", 1)
    return F.coalesce(digits.try_cast("bigint"), F.lit(0).cast("bigint"))


def last_line_counter(log, marker: str) -> Column:
    """On the last line containing ``marker``, the digits after ``=`` and any spaces; 0 if none."""
    lines = F.filter(F.split(col(log), "\n"), lambda line: line.contains(marker))
    last = F.try_element_at(lines, F.lit(-1))
    digits = F.regexp_extract(last, r"=\s*(\d+)", 1)
    return F.coalesce(digits.try_cast("bigint"), F.lit(0).cast("bigint"))


def _quote(text: str) -> str:
    return "".join("\\" + ch if ch in r"\.^$|?*+()[]{}" else ch for ch in text)
