"""Mixes sources to target weights by Pareto order sampling.

Each source gets a share of the corpus by weight, at most ``max_copies`` times
its own size. A source whose target is 2.3 times its size gives every document
two certain copies, and the remaining 0.3 is a sample: documents are ranked by
their random odds divided by their inclusion odds (Rosén's Pareto sampling), and
the first ones are taken until their words fill the gap.

Very long documents would overshoot a small gap, so their inclusion odds are
lower: a document's chance falls with the share of the gap that it would fill.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rosterkit.session import checkpoint_root

WORDS = r"[^\x20\x09-\x0D]+"
WEIGHTS = (5, 2, 1)
MAX_COPIES = 3
# Ranks are cut with two histograms of this many bins each, never by sorting a source.
BINS = 1024
# Documents added after the cut to close what is left of the gap.
TOP_UPS = 4
BROADCAST_SOURCES = 10_000


def word_count(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORDS)), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS, max_copies: int = MAX_COPIES) -> DataFrame:
    """Adds ``target`` to rows ``(source, source_size)``, one per source.

    Weights repeat over the sources by code point, null last. All sizes together
    are shared by weight; a source never gets more than ``max_copies`` times its
    size, and what it can't take is shared among the others by weight. Sources
    reach their limit in the order of size per weight, so one running sum finds
    the level at which the rest are filled. One row per source meets in one task.
    """
    by_name = Window.orderBy(F.col("source").cast("binary").asc_nulls_last())
    weight = F.element_at(F.array(*map(F.lit, weights)), (F.pmod(F.row_number().over(by_name) - 1, F.lit(len(weights))) + 1).cast("int"))
    rows = sizes.withColumn("__w", weight.cast("double")).withColumn("__cap", F.col("source_size") * float(max_copies))
    order = Window.orderBy(F.col("__cap") / F.col("__w"), F.col("source").cast("binary").asc_nulls_last())
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    everyone = Window.partitionBy()
    rows = (
        rows.withColumn("__total", F.sum("source_size").over(everyone))
        .withColumn("__filled", F.coalesce(F.sum("__cap").over(before), F.lit(0.0)))
        .withColumn("__open", F.sum("__w").over(everyone) - F.coalesce(F.sum("__w").over(before), F.lit(0.0)))
        .withColumn("__level", (F.col("__total") - F.col("__filled")) / F.col("__open"))
        # The level is right at the first source that stays below its limit.
        .withColumn("__level", F.min(F.when(F.col("__level") * F.col("__w") <= F.col("__cap"), F.struct(F.col("__filled"), F.col("__level")))).over(everyone)["__level"])
    )
    level = F.coalesce(F.col("__level"), F.lit(float("inf")))
    return rows.select("source", "source_size", F.least(level * F.col("__w"), "__cap").alias("target"))


def _unit(*columns) -> Column:
    """A number in (0, 1), fixed by the columns' values."""
    return (F.shiftrightunsigned(F.xxhash64(*columns), 11).cast("double") + 0.5) / float(1 << 53)


def plan_copies(docs: DataFrame, weights: tuple[int, ...] = WEIGHTS, max_copies: int = MAX_COPIES, seed: int = 7) -> DataFrame:
    """How often the mix takes each document: ``doc_id, source, size, source_size, target, copies``.

    ``docs`` has ``doc_id, source, text``; other columns are ignored. A null
    text has size 0, null is a source of its own, and documents without words
    take the certain copies of their source. Repeated rows share a rank and are
    taken or left together. Reruns choose the same documents. An empty table gives no rows.

    A source may hold most of the rows: its sizes are aggregated before the
    shuffle, and the cut is found from histograms of the ranks.
    """
    checkpoint_root(docs.sparkSession)
    sized = docs.select("doc_id", "source", word_count(F.col("text")).alias("size"),
                        _unit(F.lit(seed), "doc_id", F.xxhash64("text")).alias("__u")).checkpoint()
    targets = source_targets(sized.groupBy("source").agg(F.sum("size").alias("source_size")), weights, max_copies).checkpoint()
    named = lambda df: df.withColumn("__s", F.coalesce(F.concat(F.lit("="), "source"), F.lit("")))
    rows = _attach(named(sized), named(targets).drop("source"))

    ratio = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    rows = rows.withColumn("__whole", F.least(F.floor(ratio + 1e-9), F.lit(max_copies)).cast("int")).withColumn(
        "__gap", F.greatest(F.col("target") - F.col("__whole") * F.col("source_size"), F.lit(0.0)))
    share = F.col("__gap") / F.greatest(F.col("source_size"), F.lit(1))
    # A document that would fill much of the gap alone is less likely to be taken.
    chance = F.least(share / (1 + F.col("size") / F.greatest(F.col("__gap"), F.lit(1.0))), F.lit(1 - 1e-9))
    odds = lambda p: p / (1 - p)
    drawn = (F.col("__whole") < max_copies) & (F.col("size") > 0) & (F.col("__gap") >= 1)
    rank = F.when(drawn & (chance > 0), odds(F.col("__u")) / odds(chance))
    # x / (1 + x) keeps the order and lies in (0, 1), so bins have fixed edges.
    rows = rows.withColumn("__q", rank / (1 + rank)).checkpoint()
    return _take_until_full(rows)


def _attach(rows: DataFrame, by_source: DataFrame) -> DataFrame:
    """Adds columns kept per source; few sources are broadcast, many are joined by shuffle."""
    few = by_source.count() <= BROADCAST_SOURCES
    return rows.join(F.broadcast(by_source) if few else by_source, "__s", "left")


def _take_until_full(rows: DataFrame) -> DataFrame:
    """Marks the first ranks of each source whose words fit its gap, then tops up."""
    ranked = rows.where(F.col("__q").isNotNull())
    cut = ranked.groupBy("__s").agg(F.first("__gap").alias("__left"), F.lit(0.0).alias("__from")).checkpoint()
    width = 1.0
    for _ in range(2):
        width /= BINS
        bins = (
            _attach(ranked, cut).withColumn("__b", F.floor((F.col("__q") - F.col("__from")) / width))
            .where(F.col("__b").between(0, BINS - 1))
            .groupBy("__s", "__b").agg(F.sum("size").alias("__n"), F.first("__left").alias("__room"))
            .withColumn("__sum", F.sum("__n").over(Window.partitionBy("__s").orderBy("__b")))
        )
        fits = F.col("__sum") <= F.col("__room")
        step = bins.groupBy("__s").agg(F.max(F.when(fits, F.col("__sum"))).alias("__taken"), F.min(F.when(~fits, F.col("__b"))).alias("__full"))
        cut = cut.join(step, "__s", "left").select(
            "__s", (F.col("__left") - F.coalesce("__taken", F.lit(0))).alias("__left"),
            (F.col("__from") + F.coalesce("__full", F.lit(BINS)) * width).alias("__from")).checkpoint()
    marked = _attach(rows, cut).withColumn("__in", F.coalesce(F.col("__q") < F.col("__from"), F.lit(False)))
    identity = F.struct("size", (-F.col("__q")).alias("q"), "doc_id")
    for _ in range(TOP_UPS):
        free = ~F.col("__in") & F.col("__q").isNotNull() & (F.col("size") <= F.col("__left"))
        best = marked.where(free).groupBy("__s").agg(F.max(identity).alias("__best")).checkpoint()
        marked = (
            _attach(marked, best)
            .withColumn("__in", F.col("__in") | F.coalesce(identity == F.col("__best"), F.lit(False)))
            .withColumn("__left", F.col("__left") - F.coalesce(F.col("__best")["size"], F.lit(0)))
            .drop("__best")
        )
    return marked.select("doc_id", "source", "size", "source_size", "target",
                         (F.col("__whole") + F.col("__in").cast("int")).alias("copies"))
