"""Column expressions shared by the jobs. All are built-in Spark SQL functions,
so they run inside whole-stage code generation."""

from tessera.functions.labels import format_size, format_time, records_from_name
from tessera.functions.numbers import is_decimal, nan_to_null
from tessera.functions.text import clean_timestamp_text, first_line, full_name, matches
from tessera.functions.times import duration_seconds, epoch_seconds, parse_utc, utc_date, utc_quarter, utc_year

__all__ = [
    "clean_timestamp_text",
    "duration_seconds",
    "epoch_seconds",
    "first_line",
    "format_size",
    "format_time",
    "full_name",
    "is_decimal",
    "matches",
    "nan_to_null",
    "parse_utc",
    "records_from_name",
    "utc_date",
    "utc_quarter",
    "utc_year",
]
