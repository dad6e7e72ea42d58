"""Lenient text-to-integer coercion."""

from __future__ import annotations

from pyspark.sql import Column

from rosterkit.functions.sql import arg, expr, text
from rosterkit.functions.text import null_tokens_sql, strip_space_sql

# A decimal number: optional sign, digits with an optional fraction (or a
# bare fraction), optional exponent.
DECIMAL_TEXT = r"^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$"
FRACTION = r"\.([0-9]*?)0*([eE]|$)"
ZERO_TEXT = r"^[+-]?[0.]*([eE]|$)"
INTEGER_TEXT = r"^[+-]?\d+$"


def to_integer_sql(x: str) -> str:
    v = strip_space_sql(null_tokens_sql(f"CAST({x} AS STRING)"))
    dec = f"try_cast({v} AS DECIMAL(38, 18))"
    # Digits after the point, without closing zeros, and the power of ten that moves it.
    fraction = f"length(regexp_extract({v}, {text(FRACTION)}, 1))"
    power = f"coalesce(try_cast(regexp_extract({v}, {text('[eE]([+-]?[0-9]+)$')}, 1) AS INT), 0)"
    return (
        f"CASE WHEN {v} RLIKE {text(INTEGER_TEXT)} THEN try_cast({v} AS BIGINT)"
        f" WHEN {v} RLIKE {text(DECIMAL_TEXT)} AND {dec} = floor({dec})"
        f" AND ({dec} <> 0 OR {v} RLIKE {text(ZERO_TEXT)}) AND ({fraction} = 0 OR {fraction} <= {power})"
        f" THEN try_cast({dec} AS BIGINT) END"
    )


def to_integer(c: str) -> Column:
    """Text to a nullable 64-bit integer.

    After null tokens and trimming, a value that reads as a decimal number
    whose value is whole and fits 64 bits becomes that integer: ``123.0``,
    `` 12 ``, ``007`` and ``1e3`` all work. Fractions, junk and overflow
    give null. Plain integers are cast directly so that no precision is lost.
    """
    return expr(to_integer_sql(arg(c)))


def to_integer_strict(c: str) -> Column:
    """Like :func:`to_integer`, but a non-null value that fails raises an error."""
    x = arg(c)
    raw = strip_space_sql(null_tokens_sql(f"CAST({x} AS STRING)"))
    out = to_integer_sql(x)
    message = text(f"column {c}: not a whole number: ")
    return expr(
        f"CASE WHEN {raw} IS NOT NULL AND ({out}) IS NULL"
        f" THEN CAST(raise_error(concat({message}, {raw})) AS BIGINT) ELSE {out} END"
    )
