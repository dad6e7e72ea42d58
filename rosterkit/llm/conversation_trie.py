"""Prefix trie of conversations: which openings they share, and what sharing them saves.

A node is a distinct sequence of first turns. Texts never leave their row: a turn
is known by a digest, and a prefix by the running sum of digests that are mixed
with their depth, so a prefix of any length is two numbers.

1. Identical conversations collapse into one weighted sequence with the list of
   conversations that end there.
2. Sequences that are proper prefixes of others are dropped by an anti-join; the
   rest are the leaves.
3. The weighted sequences' prefixes are aggregated into nodes. What a node saves is
   booked on its smallest member's sequence, so a subtree's total is a sum along
   that sequence and one more aggregation.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rosterkit.llm.mixing import word_count
from rosterkit.session import checkpoint_root

NODE = ["depth", "key_a", "key_b"]
# Conversation ids are listed in runs of this many possible values (a power of two).
RUN_BITS = 12


def _lanes(*columns: Column) -> list[Column]:
    """Four 32-bit numbers made of the columns' values; sums of billions of them fit a long."""
    hashes = F.xxhash64(F.lit(1), *columns), F.xxhash64(F.lit(2), *columns)
    return [part for h in hashes for part in (h.bitwiseAND(F.lit(0xFFFFFFFF)), F.shiftrightunsigned(h, 32))]


def _prefixes(turns: DataFrame) -> DataFrame:
    """Every conversation's prefixes by depth, from 1: their keys, their parents' keys and the last text's words."""
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    known = turns.where(F.col("conv_id").isNotNull()).select(
        "conv_id", "turn", word_count(text).alias("words"), F.sha2(F.concat(F.length(role).cast("string"), F.lit(":"), role, text), 256).alias("digest"))
    order = Window.partitionBy("conv_id").orderBy(F.col("turn").asc_nulls_first(), "digest")
    rows = known.select("conv_id", "words", "digest", F.row_number().over(order).cast("long").alias("depth"))
    lanes = _lanes(F.col("depth"), F.col("digest"))
    rows = rows.select("conv_id", "words", "depth", *[x.alias(f"lane_{i}") for i, x in enumerate(lanes)])
    by_depth = Window.partitionBy("conv_id").orderBy("depth")

    def key(low: int, high: int, last: int) -> Column:
        total = lambda i: F.coalesce(F.sum(f"lane_{i}").over(by_depth.rowsBetween(Window.unboundedPreceding, last)), F.lit(0))
        return F.shiftleft(total(high), 32).bitwiseOR(total(low).bitwiseAND(F.lit(0xFFFFFFFF)))

    return rows.select("conv_id", "depth", "words", key(0, 1, 0).alias("key_a"), key(2, 3, 0).alias("key_b"),
                       key(0, 1, -1).alias("parent_a"), key(2, 3, -1).alias("parent_b"))


def _end_lists(ends: DataFrame) -> DataFrame:
    """SHA-256 of the ascending, comma-joined ids of the conversations that end at each node.

    Ids are joined in short runs first. A digest needs its bytes in order, so a
    node's runs pass through one task, which never holds more than one batch.
    """
    runs = ends.groupBy(*NODE, F.shiftright("conv_id", RUN_BITS).alias("run")).agg(
        F.array_join(F.sort_array(F.collect_list("conv_id")).cast("array<string>"), ",").alias("ids"))

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        at, total = None, None
        row = lambda: pa.RecordBatch.from_arrays([*[pa.array([x], pa.int64()) for x in at], pa.array([total.hexdigest()])], names=[*NODE, "ends"])
        for batch in batches:
            done = []
            for *node, ids in zip(*[batch[c].to_pylist() for c in [*NODE, "ids"]]):
                if node == at:
                    total.update(b"," + ids.encode())
                    continue
                if at is not None:
                    done.append(row())
                at, total = node, hashlib.sha256(ids.encode())
            if done:
                yield pa.Table.from_batches(done).combine_chunks().to_batches()[0]
        if at is not None:
            yield row()

    ordered = runs.repartition(*NODE).sortWithinPartitions(*NODE, "run")
    return ordered.select(*NODE, "ids").mapInArrow(digest, "depth long, key_a long, key_b long, ends string")


def build_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row per node of the prefix trie of all conversations.

    ``turns`` has ``conv_id, turn, role, text``; other columns are ignored. Turns are
    ordered by ``turn``, null first; rows of the same turn keep a fixed order that
    follows from their content. Null roles and texts count as empty; rows
    without ``conv_id`` belong to no conversation and are left out. A repeated row is
    a turn of its own. ``conversations`` may add ids (``conv_id``) that have no turns.

    Returns ``conv_id`` (the smallest member), ``depth``, ``parent_conv_id`` (null for
    the root), ``n_convs`` (members), ``n_children``, ``n_leaves`` and ``saved_tokens``
    (words of shared turns beyond their first copy) over the subtree, and
    ``ends_sha256``, a digest of the ids that end at the node. Tables without any
    conversation give no rows.
    """
    checkpoint_root(turns.sparkSession)
    steps = _prefixes(turns).checkpoint()
    ids = turns.select("conv_id") if conversations is None else turns.select("conv_id").union(conversations.select("conv_id"))
    last = steps.groupBy("conv_id").agg(F.max(F.struct(*NODE)).alias("end"))
    zero = F.lit(0).cast("long")
    ends = ids.where("conv_id is not null").distinct().join(last, "conv_id", "left").select(
        "conv_id", *[F.coalesce(F.col("end")[c], zero).alias(c) for c in NODE]).checkpoint()

    sequences = ends.groupBy(*NODE).agg(F.min("conv_id").alias("conv_id"), F.count(F.lit(1)).alias("weight"))
    sequences = sequences.select("conv_id", "weight", *NODE).checkpoint()
    root = sequences.select("conv_id", zero.alias("depth"), zero.alias("words"), *[zero.alias(c) for c in ("key_a", "key_b", "parent_a", "parent_b")])
    paths = steps.unionByName(root).join(sequences.select("conv_id", "weight", F.col("depth").alias("length")), "conv_id")
    inner = paths.where("depth < length").select(*NODE).distinct()
    leaves = sequences.join(inner, NODE, "left_anti").select("conv_id", F.lit(1).alias("leaf"))
    paths = paths.join(leaves, "conv_id", "left").checkpoint()

    nodes = paths.groupBy(*NODE).agg(
        F.min("conv_id").alias("conv_id"), F.sum("weight").alias("n_convs"), F.count("leaf").alias("n_leaves"),
        F.first("words").alias("words"), F.first("parent_a").alias("parent_a"), F.first("parent_b").alias("parent_b")).checkpoint()
    own = nodes.select("conv_id", "depth", ((F.col("n_convs") - 1) * F.col("words")).alias("saved"))
    below = Window.partitionBy("conv_id").orderBy(F.desc("depth"))
    totals = (
        paths.join(own, ["conv_id", "depth"], "left").withColumn("saved", F.sum(F.coalesce("saved", zero)).over(below))
        .groupBy(*NODE).agg(F.sum("saved").alias("saved_tokens"))
    )
    parent = [(F.col("depth") - 1).alias("depth"), F.col("parent_a").alias("key_a"), F.col("parent_b").alias("key_b")]
    children = nodes.where("depth > 0").groupBy(*parent).agg(F.count(F.lit(1)).alias("n_children"))
    # A parent of very many children is one row here, which Spark's skew handling repeats for parts of them.
    parents = nodes.where("depth > 0").select("conv_id", F.col("depth").alias("at"), *parent).join(
        nodes.select(*NODE, F.col("conv_id").alias("parent_conv_id")), NODE).select("conv_id", F.col("at").alias("depth"), "parent_conv_id")
    return (
        nodes.join(totals, NODE).join(children, NODE, "left").join(_end_lists(ends), NODE, "left").join(parents, ["conv_id", "depth"], "left")
        .select("conv_id", "depth", "parent_conv_id", "n_convs", F.coalesce("n_children", zero).alias("n_children"), "n_leaves", "saved_tokens",
                F.coalesce("ends", F.sha2(F.lit(""), 256)).alias("ends_sha256"))
    )
