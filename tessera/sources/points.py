"""Parsing k-NN text lines into points and query points.

Training lines hold six numbers and a class label separated by commas; files
start with a ``feature_0,...`` header. Query lines hold K and six numbers.
Tokens are split on commas, empty tokens are dropped (a doubled comma counts
once) and each token is trimmed. A feature must be a plain decimal number.
The label stays text, so ``1`` and ``1.0`` are different classes.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.functions.numbers import DECIMAL_NUMBER

DIM = 6
# White space trimmed from tokens: space and the ASCII tab, line and form feeds.
TRIM_CHARS = " \t\n\r\f\u000b"
_W = "[ \\t\\n\\r\\f\\x0B]*"
_NUM = "[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)([eE][+-]?[0-9]+)?"


def valid_point_pattern(dim: int = DIM) -> str:
    """A whole training line that parses: ``dim`` numbers, each followed by one or
    more commas, then a non-empty label token (later tokens are ignored)."""
    return f"^,*({_W}{_NUM}{_W},+){{{dim}}}[^,]"


def valid_query_pattern(dim: int = DIM) -> str:
    """A whole query line that parses: a whole number K of at least 1, then ``dim``
    numbers; later tokens are ignored."""
    return f"^,*{_W}[+]?0*[1-9][0-9]*{_W}(,+{_W}{_NUM}{_W}){{{dim}}}(,.*)?$"


class InvalidLineError(ValueError):
    """A training line that is neither a header, a blank line nor a valid point."""


def tokens(line) -> Column:
    """Comma-separated tokens with empty ones dropped (``a,,b`` gives two tokens).

    A single-character split and ``array_remove`` need no regular expression and
    no lambda, so the tokenizer stays cheap even where the optimizer copies it
    into a pushed-down filter."""
    line = F.col(line) if isinstance(line, str) else line
    return F.array_remove(F.split(line, ",", -1), "")


def token(tok: Column, i: int) -> Column:
    """The i-th token (0-based), trimmed; NULL past the end."""
    return F.btrim(F.get(tok, F.lit(i)), F.lit(TRIM_CHARS))


def _as_doubles(tok: Column, start: int, count: int) -> Column:
    return F.array(*[token(tok, i).try_cast("double") for i in range(start, start + count)])


def _parsed_once(parsed: Column) -> Column:
    """Emit the parsed fields through a one-row generator.

    Filters on parsed values (a distance cut, a bucket match) are otherwise
    pushed below the projection with the whole parse copied into them once per
    reference; a generator's output is computed once per row and filters on it
    stay above it."""
    return F.inline(F.array(parsed))


def _skipped(line: Column) -> Column:
    return line.startswith("feature_0") | (F.btrim(line, F.lit(TRIM_CHARS)) == "")


def read_points(lines: DataFrame, strict: bool = False, dim: int = DIM) -> DataFrame:
    """Valid training lines as ``point_id`` (the line id), ``features`` and ``label``.

    Header and blank lines are skipped. Validity is one anchored pattern over the
    raw line, so the filter stays cheap wherever the optimizer places it, and only
    valid lines are split into tokens. In strict mode any other malformed line
    fails the job (checked with one extra pass); otherwise such lines are left
    out, and ``rejected_lines`` lists them for quarantine."""
    line = F.col("line")
    ok = F.coalesce(line.rlike(valid_point_pattern(dim)), F.lit(False)) & ~_skipped(line)
    if strict:
        bad = lines.where(~ok & ~_skipped(line)).select("line_id").limit(1).collect()
        if bad:
            raise InvalidLineError(f"line {bad[0]['line_id']} is not a valid point")
    tok = F.col("__tok")
    parsed = F.struct(_as_doubles(tok, 0, dim).alias("features"), token(tok, dim).alias("label"))
    return (
        lines.where(ok)
        .select(F.col("line_id").alias("point_id"), tokens("line").alias("__tok"))
        .select("point_id", _parsed_once(parsed))
    )


def rejected_lines(lines: DataFrame, dim: int = DIM) -> DataFrame:
    """Lines that are not valid points, with the reason: ``bad_number`` when one of
    the first six tokens is not a number, else ``missing_field``. Header and blank
    lines are skipped, not rejected."""
    line = F.col("line")
    bad = ~F.coalesce(line.rlike(valid_point_pattern(dim)), F.lit(False)) & ~_skipped(line)
    tok = F.col("__tok")
    numbers_ok = F.lit(True)
    for i in range(dim):
        t = token(tok, i)
        numbers_ok = numbers_ok & (t.isNull() | F.coalesce(t.rlike(DECIMAL_NUMBER), F.lit(False)))
    reason = F.when(~numbers_ok, F.lit("bad_number")).otherwise(F.lit("missing_field"))
    return (
        lines.where(bad)
        .select("line_id", "file", "line", tokens("line").alias("__tok"))
        .select("line_id", "file", "line", reason.alias("reason"))
    )


def _valid_query(dim: int) -> Column:
    """Whether a line gives a query point: the pattern holds and K fits an int."""
    fits = token(tokens("line"), 0).try_cast("int").isNotNull()
    return F.coalesce(F.col("line").rlike(valid_query_pattern(dim)), F.lit(False)) & fits


def read_query_points(lines: DataFrame, dim: int = DIM) -> DataFrame:
    """Valid query lines as ``query_id``, ``k`` (at least 1) and ``features``."""
    tok = F.col("__tok")
    parsed = F.struct(token(tok, 0).try_cast("int").alias("k"), _as_doubles(tok, 1, dim).alias("features"))
    return (
        lines.where(_valid_query(dim))
        .select("query_id", tokens("line").alias("__tok"))
        .select("query_id", _parsed_once(parsed))
    )


def rejected_query_lines(lines: DataFrame, dim: int = DIM) -> DataFrame:
    """Query lines that give no query point (K below 1 or beyond an int, too few or bad numbers)."""
    return lines.where(~_valid_query(dim)).select("query_id", "line")


def parse_params(text: str, dim: int = DIM) -> tuple[int, list[float]]:
    """A parameter line ``K,f0,...,f5`` as (K, query features)."""
    parts = [p.strip() for p in text.split(",") if p != ""]
    if len(parts) < dim + 1:
        raise ValueError(f"parameter line needs K and {dim} numbers: {text!r}")
    return int(parts[0]), [float(p) for p in parts[1 : dim + 1]]


def load_points(lines: DataFrame, quarantine_dir: str, strict: bool = False, dim: int = DIM) -> DataFrame:
    """Valid points, after writing every rejected line with its reason to
    ``quarantine_dir`` (Parquet, replacing what was there). Strict mode fails on
    the first invalid line instead, before anything is written."""
    points = read_points(lines, strict, dim)
    rejected_lines(lines, dim).write.mode("overwrite").parquet(quarantine_dir)
    return points


def load_query_points(lines: DataFrame, quarantine_dir: str, dim: int = DIM) -> DataFrame:
    """Valid query points, after writing the query lines that give none to
    ``quarantine_dir`` (Parquet, replacing what was there)."""
    rejected_query_lines(lines, dim).write.mode("overwrite").parquet(quarantine_dir)
    return read_query_points(lines, dim)
