"""Row rules: masking cells, title flags and per-member roll-ups."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rosterkit.functions.sql import ident, text_list
from rosterkit.operators.schema import q


def mask(df: DataFrame, condition: Column, cols: Iterable[str]) -> DataFrame:
    """Sets ``cols`` to null on rows where ``condition`` is true; rows stay.

    A null condition leaves the row untouched.
    """
    keep = ~F.coalesce(condition, F.lit(False))
    return df.withColumns({c: F.when(keep, q(c)) for c in cols})


def title_flags(title: str, rules: Mapping[str, Iterable[str]]) -> dict[str, Column]:
    """One boolean per rule: the title column equals one of its values exactly.

    Case and white space count; a null title sets no flag.
    """
    x = ident(title)
    return {name: F.expr(f"coalesce({x} IN ({text_list(values)}), false)") for name, values in rules.items()}


def any_of(cols: Iterable[Column]) -> Column:
    return reduce(lambda a, b: a | b, cols)


def rollup_flags(df: DataFrame, key: str, flags: Iterable[str]) -> DataFrame:
    """One row per non-null key, each flag OR-ed over the key's rows.

    Aggregates partially before the shuffle, so a key with very many rows
    costs one row per map task on the wire.
    """
    flags = list(flags)
    return (
        df.where(q(key).isNotNull())
        .groupBy(key)
        .agg(*[F.bool_or(q(f)).alias(f) for f in flags])
    )
