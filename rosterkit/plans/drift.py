"""Tells how far the dates of a new export have drifted from earlier ones.

Each export is summed up once, in a row per date column with a quantile sketch.
Summaries stay small however large the export is, and are compared without its
rows, so that a broken export can be stopped before lists are built from it.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rosterkit.functions import with_dates
from rosterkit.plans.history import DATE_COLUMNS

# Sketches of this size tell a value's rank within 0.2 % of all values.
SKETCH_SIZE = 2000
# Evenly spaced quantiles that are compared; they add at most 1 / QUANTILES to the error.
QUANTILES = 400


def summarize_dates(tables: Mapping[str, DataFrame]) -> DataFrame:
    """``table_name, column_name, date_values, sketch`` for every date column of an export's tables.

    Null and unreadable dates are left out. A column without any readable date has a null sketch.
    """
    def summary(table: str) -> DataFrame:
        columns = DATE_COLUMNS[table]
        dated = with_dates(tables[table], {f"__{c}": c for c in columns})
        seconds = {c: F.unix_seconds(F.col(f"__{c}").cast("timestamp")) for c in columns}
        found = dated.select(*[s.alias(c) for c, s in seconds.items()]).agg(
            *[F.struct(F.count(c).alias("n"), F.kll_sketch_agg_bigint(c, SKETCH_SIZE).alias("sketch")).alias(c) for c in columns])
        each = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c)["n"].alias("date_values"),
                                  F.when(F.col(c)["n"] > 0, F.col(c)["sketch"]).alias("sketch")) for c in columns])
        return found.select(F.lit(table).alias("table_name"), F.inline(each))

    return reduce(DataFrame.unionAll, [summary(table) for table in DATE_COLUMNS])


def compare_summaries(old: DataFrame, new: DataFrame) -> DataFrame:
    """The drift of every date column between two sets of summaries.

    Either side may hold the summaries of several exports, which are merged. ``drift`` is the
    greatest difference, over all points in time, between the shares of old and new dates up
    to then: 0 for equal distributions, 1 if all dates of one side precede the other's. It is
    within 0.01 of the exact figure, and null if a side has no readable date.
    """
    ranks = F.array(*[F.lit((i + 0.5) / QUANTILES) for i in range(QUANTILES)])

    def merged(summaries: DataFrame, side: str) -> DataFrame:
        sums = summaries.groupBy("table_name", "column_name").agg(
            F.sum("date_values").alias(f"{side}_values"), F.kll_merge_agg_bigint("sketch", SKETCH_SIZE).alias("sketch"))
        sketch = F.when(F.col(f"{side}_values") > 0, F.col("sketch"))
        return sums.select("table_name", "column_name", f"{side}_values", F.kll_sketch_get_quantile_bigint(sketch, ranks).alias(side))

    share = lambda side, at: F.size(F.filter(side, lambda v: v <= at)) / QUANTILES
    gaps = F.transform(F.array_union("old", "new"), lambda at: F.abs(share("old", at) - share("new", at)))
    return merged(old, "old").join(merged(new, "new"), ["table_name", "column_name"]).select(
        "table_name", "column_name", "old_values", "new_values", F.array_max(gaps).alias("drift"))
