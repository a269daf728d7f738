"""Text predicates and small string builders."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tessera.functions._cols import col

# Guards that tell data rows from stray header lines and junk in raw exports.
HEX_ID = "^[0-9a-f]"  # ids are lower-case uuids
YEAR_PREFIX = "^[0-9]{4}-"  # start times begin with a four-digit year


def matches(c, pattern: str) -> Column:
    """True when the text matches the regular expression; NULL never matches."""
    return F.coalesce(col(c).rlike(pattern), F.lit(False))


def full_name(first, last) -> Column:
    """``first + ' ' + last``; NULL when either part is NULL."""
    return F.concat(col(first), F.lit(" "), col(last))


def clean_timestamp_text(c) -> Column:
    """Turn each ``T`` into a space and drop each ``Z``: ``2022-03-13 01:30:00``."""
    return F.translate(col(c), "TZ", " ")


def first_line(c) -> Column:
    """Text before the first line break of any kind, without white space around it; NULL stays NULL."""
    return F.regexp_replace(F.split(col(c), r"[\r\n]", 2)[0], r"^\s+|\s+$", "")
