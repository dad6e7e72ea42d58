"""Finds exact duplicates, screening new batches against immutable snapshots.

Texts are equal when they agree after removing ASCII white space. A snapshot
keeps one entry per distinct text and, per shard of their digests, a static
binary fuse filter. Texts of a new batch are grouped among themselves first.
Only groups that pass the filters are joined with the snapshot's entries and
compared byte by byte; the rest is new and needs no join.

``find_duplicates`` does this once for a whole table. ``write_snapshot`` keeps the
entries and filters, so that later batches are screened without the old documents.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rosterkit.llm import fuse
from rosterkit.llm.workers import ship
from rosterkit.session import checkpoint_root

# Distinct texts per filter; a filter is built and read as a whole in one task.
SHARD_KEYS = 500_000


def normalised(text: Column) -> Column:
    return F.translate(F.coalesce(text, F.lit("")), " \t\n\x0b\x0c\r", "")


def _groups(digests: DataFrame) -> DataFrame:
    """One row per text: the copy that stays (most code points, then smallest id) and the number of copies."""
    return digests.groupBy("text_sha256").agg(
        F.max(F.struct("n_chars", (-F.col("doc_id")).alias("neg_id"))).alias("best"), F.count(F.lit(1)).alias("n"))


def _shard(shards: int) -> Column:
    return F.pmod(F.conv(F.substring("text_sha256", 1, 8), 16, 10).cast("long"), F.lit(shards)).cast("int").alias("shard")


def _key() -> Column:
    """60 of a digest's bits; the shard uses others."""
    return F.conv(F.substring("text_sha256", 17, 15), 16, 10).cast("long").alias("key")


def build_filters(entries: DataFrame, shards: int) -> DataFrame:
    """A filter per shard of a snapshot's entries: ``shard, seed, segment, segments, marks``."""

    def build(rows: pd.DataFrame) -> pd.DataFrame:
        f = fuse.build(rows["key"].to_numpy().astype(np.uint64))
        return pd.DataFrame([{"shard": rows["shard"].iloc[0], **f._asdict()}])

    return entries.select(_shard(shards), _key()).groupBy("shard").applyInPandas(
        build, "shard int, seed long, segment long, segments long, marks binary")


def screen(groups: DataFrame, filters: DataFrame, shards: int) -> DataFrame:
    """Digests of the groups that a snapshot may hold: ``text_sha256``."""

    def probe(new: pd.DataFrame, known: pd.DataFrame) -> pd.DataFrame:
        if not len(known):
            return new.loc[[], ["text_sha256"]]
        f = fuse.Filter(*(int(known[k].iloc[0]) for k in ("seed", "segment", "segments")), known["marks"].iloc[0])
        return new.loc[fuse.contains(f, new["key"].to_numpy().astype(np.uint64)), ["text_sha256"]]

    return groups.select("text_sha256", _shard(shards), _key()).groupBy("shard").cogroup(filters.groupBy("shard")).applyInPandas(
        probe, "text_sha256 string")


def find_duplicates(docs: DataFrame, in_snapshot: Column) -> DataFrame:
    """The copy that stays for every document: ``doc_id, keep_id, group_size, kept, text_sha256``.

    ``docs`` has ``doc_id`` and ``text``; other columns are ignored. Rows where
    ``in_snapshot`` is true form the snapshot, the others arrive as a new batch.
    Of equal texts the one with the most code points before normalisation stays,
    then the smallest id. A null text counts as empty. Repeated rows count as
    copies. An empty table gives no rows.

    Copies are counted before the shuffle, so a text that most documents share
    sends one row per task.
    """
    spark = docs.sparkSession
    checkpoint_root(spark)
    ship(spark)
    digests = docs.select(
        "doc_id", F.coalesce(in_snapshot, F.lit(False)).alias("old"),
        F.sha2(normalised(F.col("text")).cast("binary"), 256).alias("text_sha256"),
        F.coalesce(F.length("text"), F.lit(0)).alias("n_chars")).checkpoint()
    old = _groups(digests.where("old")).checkpoint()
    new = _groups(digests.where("not old")).checkpoint()
    shards = max(1, -(-max(old.count(), new.count()) // SHARD_KEYS))
    passed = screen(new, build_filters(old, shards), shards)

    met = (
        new.join(passed, "text_sha256").join(old.select("text_sha256", F.col("best").alias("old_best"), F.col("n").alias("old_n")), "text_sha256")
        .select("text_sha256", F.greatest("best", "old_best").alias("best"), (F.col("n") + F.col("old_n")).alias("n"),
                F.explode(F.array(-F.col("best")["neg_id"], -F.col("old_best")["neg_id"])).alias("doc_id"))
    ).checkpoint()
    # One text of each side is compared byte by byte: the smallest and the largest must be the same.
    bytes_ = normalised(F.col("text"))
    same = (
        docs.select("doc_id", "text").join(met.select("doc_id", "text_sha256").distinct(), "doc_id")
        .groupBy("text_sha256").agg(F.min(bytes_).alias("low"), F.max(bytes_).alias("high")).where("low = high").select("text_sha256")
    )
    joint = met.drop("doc_id").distinct().join(same, "text_sha256").select(
        "text_sha256", F.col("best").alias("joint_best"), F.col("n").alias("joint_n"))
    groups = (
        old.withColumn("old", F.lit(True)).unionByName(new.withColumn("old", F.lit(False)))
        .join(joint, "text_sha256", "left")
        .select("text_sha256", "old", (-F.coalesce("joint_best", "best")["neg_id"]).alias("keep_id"),
                F.coalesce("joint_n", "n").alias("group_size"))
    ).checkpoint()
    return digests.join(groups, ["text_sha256", "old"]).select(
        "doc_id", "keep_id", "group_size", (F.col("doc_id") == F.col("keep_id")).alias("kept"), "text_sha256")


def write_snapshot(docs: DataFrame, path: str, earlier: Sequence[str] = ()) -> None:
    """Writes a batch as a new immutable snapshot at ``path``, which must not exist yet.

    ``earlier`` are the paths of the snapshots before it. Texts that none of them holds
    are stored with their filters in ``entries`` and ``filters``. For the others,
    ``repeats`` has the batch's best copy and number of copies. Odd rows count as in
    ``find_duplicates``. An empty batch gives a snapshot without texts.
    """
    spark = docs.sparkSession
    checkpoint_root(spark)
    ship(spark)
    text = normalised(F.col("text"))
    rows = docs.select("doc_id", text.alias("text"), F.sha2(text.cast("binary"), 256).alias("text_sha256"), F.coalesce(F.length("text"), F.lit(0)).alias("n_chars"))
    groups = rows.groupBy("text_sha256").agg(
        F.max(F.struct("n_chars", (-F.col("doc_id")).alias("neg_id"))).alias("best"), F.count(F.lit(1)).alias("n"), F.min("text").alias("text")).checkpoint()
    repeated = groups.select("text_sha256").limit(0)
    for snapshot in earlier:
        filters = spark.read.parquet(f"{snapshot}/filters")
        shards = filters.agg(F.max("shards")).first()[0]
        if shards:
            passed = groups.join(screen(groups, filters.drop("shards"), shards), "text_sha256")
            held = spark.read.parquet(f"{snapshot}/entries").select("text_sha256", "text")
            repeated = repeated.union(passed.join(held, ["text_sha256", "text"]).select("text_sha256"))
    repeated = repeated.checkpoint()
    groups.join(repeated, "text_sha256", "left_anti").write.parquet(f"{path}/entries")
    groups.join(repeated, "text_sha256", "left_semi").drop("text").write.parquet(f"{path}/repeats")
    entries = spark.read.parquet(f"{path}/entries")
    shards = max(1, -(-entries.count() // SHARD_KEYS))
    build_filters(entries, shards).withColumn("shards", F.lit(shards)).write.parquet(f"{path}/filters")


def kept_copies(spark: SparkSession, snapshots: Sequence[str]) -> DataFrame:
    """The copy that stays of every text in all snapshots: ``text_sha256, keep_id, group_size``."""
    parts = spark.read.parquet(*[f"{s}/{part}" for s in snapshots for part in ("entries", "repeats")])
    return parts.groupBy("text_sha256").agg((-F.max("best")["neg_id"]).alias("keep_id"), F.sum("n").alias("group_size"))
