"""Numeric clean-up."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tessera.functions._cols import col

# A plain decimal number: optional sign, digits with an optional fraction, optional exponent.
DECIMAL_NUMBER = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"


def nan_to_null(c) -> Column:
    """NaN, and text that is no number, becomes NULL, so averages and sums skip it as pandas does."""
    return F.nanvl(col(c).try_cast("double"), F.lit(None).cast("double"))


def is_decimal(c) -> Column:
    """True when the text is a plain decimal number; NULL is not."""
    return F.coalesce(col(c).rlike(DECIMAL_NUMBER), F.lit(False))


def round_to(c, digits: int | None = 2) -> Column:
    """Half-even rounding to ``digits`` places, as pandas rounds; ``None`` keeps the value."""
    return col(c) if digits is None else F.bround(col(c), digits)
