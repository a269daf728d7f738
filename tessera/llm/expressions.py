"""Column expressions over the words of a text, evaluated without leaving the JVM."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

from tessera.llm.words import SPACE_PATTERN

SPACES = " \t\n\x0b\x0c\r"


def let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` worked out once, however often it is used."""
    return F.transform(F.array(value), use)[0]


def once(value: Column) -> Column:
    """For ``select``: a column that later columns can use without working it out again."""
    return F.explode(F.array(value))


def words_of(text: Column) -> Column:
    """The words of a text; none if it is null, empty or blank."""
    trimmed = F.btrim(F.coalesce(text, F.lit("")), F.lit(SPACES))
    return F.when(trimmed == "", F.array().cast("array<string>")).otherwise(F.split(trimmed, SPACE_PATTERN))


def positions(count: Column) -> Column:
    """The numbers from 0 to ``count - 1``, and 0 alone if there are none."""
    return F.sequence(F.lit(0), F.greatest(count - 1, F.lit(0)))


def grams_of(codes: Column, length: int) -> Column:
    """Hashes of every ``length`` word hashes in a row; of fewer, one hash of them all."""
    starts = positions(F.size(codes) - (length - 1))
    return F.transform(starts, lambda i: F.xxhash64(*(F.get(codes, i + n) for n in range(length))))


def gram_hashes(words: Column, length: int) -> Column:
    """Hashes of every ``length`` words in a row; of fewer words, one hash of them all."""
    return let(F.transform(words, lambda word: F.xxhash64(word)), lambda codes: grams_of(codes, length))
