"""Joins: lookup recoding, many-to-one enrichment and fan-out enrichment."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rosterkit.functions.sql import ident
from rosterkit.operators.schema import q

# Null join keys never match; they are spread over this many salt values so
# that a column full of nulls does not pile into one shuffle partition.
NULL_KEY_SALTS = 64


class DuplicateLookupKey(ValueError):
    """A lookup's key column holds the same value twice."""


def require_unique_key(lookup: DataFrame, key: str) -> None:
    """Raises :class:`DuplicateLookupKey` naming a few keys when any repeats."""
    repeated = lookup.groupBy(q(key)).count().where("count > 1").limit(5).collect()
    if repeated:
        raise DuplicateLookupKey(f"lookup key {key} repeats: {sorted(str(r[0]) for r in repeated)}")


def recode(df: DataFrame, col: str, lookup: DataFrame, key: str, value: str,
           into: str | None = None, checked: bool = False) -> DataFrame:
    """Translates ``col`` through ``lookup`` by exact match; unmatched gives null.

    The result goes to ``into``, or replaces ``col`` in place. A repeated
    lookup key is an error, looked for at once unless the caller has ``checked``
    the lookup. Spark broadcasts the lookup while it is small.
    """
    into = into or col
    if not checked:
        require_unique_key(lookup, key)
    pairs = lookup.select(q(key).alias("__code"), q(value).alias("__value"))
    joined = left_enrich(df.withColumn("__code", q(col)), pairs, "__code")
    out = [F.col("__value").alias(into) if c == into else q(c) for c in df.columns]
    if into not in df.columns:
        out.append(F.col("__value").alias(into))
    return joined.select(*out)


def _salt_for_nulls(key: Column, salt_source: list[Column]) -> Column:
    return F.when(key.isNull(), F.pmod(F.xxhash64(*salt_source), F.lit(NULL_KEY_SALTS))).otherwise(0)


def left_enrich(left: DataFrame, right: DataFrame, on: str, null_safe: bool = False) -> DataFrame:
    """Left join ``right`` onto ``left`` by the column ``on``; rows with no match stay.

    The key column appears once, from ``left``. By default a null key
    matches nothing and null-key rows are salted across partitions. With
    ``null_safe`` a null key matches every null key on the right, as an
    in-memory merge does; the right's null-key rows are then replicated over
    the salts so that each left row still meets each of them exactly once.
    """
    rcols = [c for c in right.columns if c != on]
    lsalt = _salt_for_nulls(q(on), [q(c) for c in left.columns])
    lk = left.withColumn("__salt", lsalt)
    if null_safe:
        rk = right.withColumn(
            "__salts",
            F.when(q(on).isNull(), F.sequence(F.lit(0), F.lit(NULL_KEY_SALTS - 1)))
            .otherwise(F.array(F.lit(0))),
        ).select(q(on).alias("__rkey"), F.explode("__salts").alias("__rsalt"), *[q(c) for c in rcols])
        cond = F.col("__rkey").eqNullSafe(q(on)) & (F.col("__rsalt") == F.col("__salt"))
    else:
        # The right side's salt must be an expression, not a literal: a literal
        # would be folded out of the join keys and the nulls would meet again.
        rsalt = _salt_for_nulls(q(on), [q(c) for c in right.columns])
        rk = right.select(q(on).alias("__rkey"), rsalt.alias("__rsalt"), *[q(c) for c in rcols])
        cond = (F.col("__rkey") == q(on)) & (F.col("__rsalt") == F.col("__salt"))
    return lk.join(rk, cond, "left").select(*[ident(c) for c in left.columns], *[ident(c) for c in rcols])


def attach_values(left: DataFrame, pairs: DataFrame, on: str, value: str, into: str) -> DataFrame:
    """Repeats each ``left`` row once per distinct ``value`` that ``pairs`` gives its key.

    With none, the row stays once with ``into`` null.
    """
    distinct = pairs.selectExpr(ident(on), f"{ident(value)} AS {ident(into)}").where(
        f"{ident(into)} IS NOT NULL").distinct()
    return left.join(distinct, on=on, how="left").select(*[ident(c) for c in left.columns], ident(into))
