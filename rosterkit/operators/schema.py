"""Column-level contracts: required columns, renaming, defaults and types.

These operators change only the plan's projection; none starts a Spark job.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rosterkit.functions.numbers import to_integer_strict
from rosterkit.functions.sql import ident


def q(name: str) -> Column:
    """A column by exact name, safe for names holding dots or spaces."""
    return F.col(f"`{name}`")


def missing_columns(columns: Iterable[str], required: Iterable[str]) -> list[str]:
    """Required names absent from ``columns`` (exact case), in required order."""
    have = set(columns)
    return [c for c in required if c not in have]


def require_columns(df: DataFrame, required: Iterable[str]) -> DataFrame:
    """Returns ``df`` unchanged, or raises ``ValueError`` naming every absent column.

    Extra columns are allowed.
    """
    missing = missing_columns(df.columns, required)
    if missing:
        raise ValueError(f"missing columns: {', '.join(missing)}")
    return df


def rename_by_map(df: DataFrame, mapping: Mapping[str, str]) -> DataFrame:
    """Renames all mapped columns at once; order kept, unmapped columns pass through.

    A single ``select`` of aliases, so swaps such as ``a -> b, b -> a`` work.
    """
    return df.selectExpr(*[f"{ident(c)} AS {ident(mapping.get(c, c))}" for c in df.columns])


def fill_defaults(df: DataFrame, values: Mapping[str, object]) -> DataFrame:
    """Replaces nulls with a default per column, skipping absent columns."""
    present = set(df.columns)
    return df.withColumns(
        {c: F.coalesce(q(c), F.lit(v)) for c, v in values.items() if c in present}
    )


def enforce_types(df: DataFrame, types: Mapping[str, str]) -> DataFrame:
    """Casts columns to ``bigint`` or ``string``, skipping absent columns.

    Integer columns use the lenient integer rule, except that a non-null
    value that is not a whole number fails the job.
    """
    present = set(df.columns)
    out = {}
    for c, t in types.items():
        if c not in present:
            continue
        out[c] = to_integer_strict(c) if t == "bigint" else q(c).cast(t)
    return df.withColumns(out)
