"""Stacking columns into rows and keeping one row per key.

Keeping the first or latest row per key is a ``row_number() == 1`` window.
Spark plans it with a partial ``WindowGroupLimit`` before the shuffle, so
each map task sends at most one row per key: a key that holds a large share
of all rows does not land whole in one task.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rosterkit.functions.sql import ident
from rosterkit.operators.schema import q

_RN = "__rn"


def stack_columns(
    df: DataFrame,
    ids: Sequence[str],
    sources: Mapping[str, str],
    into: str,
    label: str = "source",
    rank: str | None = None,
) -> DataFrame:
    """Stacks several columns into one, a row per non-null value.

    ``sources`` maps each stacked column to its label. With ``rank``, a
    column holding the source's position in ``sources`` is added, so that a
    later dedupe can put every value of the first source before any of the
    second.
    """
    names = list(sources)
    entries = [
        F.struct(
            F.lit(sources[c]).alias(label),
            F.lit(i).alias("__rank"),
            q(c).alias(into),
        )
        for i, c in enumerate(names)
    ]
    exploded = df.select(*[q(c) for c in ids], F.inline(F.array(*entries)))
    exploded = exploded.where(q(into).isNotNull())
    if rank:
        return exploded.withColumnRenamed("__rank", rank)
    return exploded.drop("__rank")


def keep_first(df: DataFrame, keys: Sequence[str], order_by: Sequence[Column]) -> DataFrame:
    """The first row per key under ``order_by``.

    Null keys form one group, as they do in the row order of an export.
    ``order_by`` must make the order total, or the survivor is arbitrary.
    """
    w = Window.partitionBy(*[ident(k) for k in keys]).orderBy(*order_by)
    return df.withColumn(_RN, F.row_number().over(w)).where(F.col(_RN) == 1).drop(_RN)


def keep_latest(
    df: DataFrame,
    keys: Sequence[str],
    by: Column,
    tiebreak: Column,
    nulls_win: bool = False,
) -> DataFrame:
    """The row with the greatest ``by`` per key; ties go to the greatest ``tiebreak``.

    A null ``by`` loses to any value unless ``nulls_win``.
    """
    order = by.desc_nulls_first() if nulls_win else by.desc_nulls_last()
    return keep_first(df, keys, [order, tiebreak.desc()])


def distinct_rows(df: DataFrame, cols: Iterable[str]) -> DataFrame:
    """Removes exact repeats over ``cols`` (null equal to null)."""
    return df.select(*[ident(c) for c in cols]).distinct()
