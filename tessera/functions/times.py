"""Timestamps held as ISO-8601 UTC text.

Hospital exports write times as ``yyyy-MM-ddTHH:mm:ssZ`` or, at minute precision,
``yyyy-MM-ddTHH:mmZ``. Anything else (empty, ``bad``, ``2019/03/01 10:00``, an
impossible date such as 30 February) is no time at all. Parsing uses the ``X``
offset letter, so the instant never depends on the session time zone, and the
calendar fields are computed from epoch days for the same reason.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tessera.functions._cols import col

# Seconds are optional; the trailing Z is read as the UTC offset.
ISO_UTC_PATTERN = "yyyy-MM-dd'T'HH:mm[:ss]X"
ISO_UTC_SHAPE = r"^\d{4}-\d\d-\d\dT\d\d:\d\d(:\d\d)?Z\z"
SECONDS_PER_DAY = 86400


def parse_utc(c) -> Column:
    """Timestamp for text of one of the two exact forms; NULL for anything else."""
    c = col(c)
    return F.when(c.rlike(ISO_UTC_SHAPE), F.try_to_timestamp(c, F.lit(ISO_UTC_PATTERN)))


def epoch_seconds(c) -> Column:
    """Whole seconds since 1970-01-01T00:00:00Z, or NULL when the text does not parse."""
    return F.unix_seconds(parse_utc(c))


def duration_seconds(start, stop) -> Column:
    """Stop minus start in seconds; NULL unless both parse. Negative values stay."""
    return epoch_seconds(stop) - epoch_seconds(start)


def utc_date(ts) -> Column:
    """The UTC calendar date of a timestamp, independent of the session zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(col(ts)) / SECONDS_PER_DAY).cast("int"))


def utc_year(ts) -> Column:
    return F.year(utc_date(ts))


def utc_quarter(ts) -> Column:
    return F.quarter(utc_date(ts))
