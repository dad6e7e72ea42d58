"""Small helpers for writing rules as Spark SQL expression text.

A rule written as SQL text becomes one ``Column`` through a single
``F.expr`` call, parsed on the JVM side, instead of dozens of Python-to-JVM
calls for a nested Column expression. The resulting plans are identical.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def ident(name: str) -> str:
    """A column name quoted for SQL text."""
    return "`" + name.replace("`", "``") + "`"


def text(value: str) -> str:
    """A string literal for SQL text."""
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def text_list(values) -> str:
    return ", ".join(text(v) for v in values)


def arg(c: str | Column) -> str:
    """SQL text for a column name; rules take column names, not Column objects."""
    if isinstance(c, str):
        return ident(c)
    raise TypeError("rules take a column name; add the Column as a named column first")


def expr(sql: str) -> Column:
    return F.expr(sql)
