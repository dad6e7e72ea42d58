"""Yes/no flags: reading export text and printing list values."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from rosterkit.functions.sql import arg, expr
from rosterkit.functions.text import null_tokens_sql, strip_space_sql


def parse_flag_sql(x: str) -> str:
    v = f"lower({strip_space_sql(null_tokens_sql(x))})"
    return f"CASE {v} WHEN 'true' THEN true WHEN 'false' THEN false END"


def parse_flag(c: str) -> Column:
    """Reads an export flag as a boolean.

    White space is stripped and case folded first: ``TRUE`` and `` false ``
    read as true and false. Anything else (``Y``, ``0``, ``maybe``, a null
    token) and null give null.
    """
    return expr(parse_flag_sql(arg(c)))


def flag_is_false(c: str) -> Column:
    """True only when the flag column reads as an explicit false."""
    return expr(f"coalesce(NOT ({parse_flag_sql(arg(c))}), false)")


def flag_is_true(c: str) -> Column:
    """True only when the flag column reads as true."""
    return expr(f"coalesce({parse_flag_sql(arg(c))}, false)")


def flag_not_false(c: str) -> Column:
    """True unless the flag column reads as an explicit false; null allows."""
    return expr(f"coalesce({parse_flag_sql(arg(c))}, true)")


def render_flag(flag: Column, yes: str = "Y", no: str | None = None) -> Column:
    """Prints a boolean as ``Y``, and false or null as ``no``."""
    out = F.when(flag, F.lit(yes))
    return out if no is None else out.otherwise(F.lit(no))
