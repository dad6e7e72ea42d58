"""Connected components over DataFrames.

The edge list is rewired until every component is a star around its smallest
node; that node labels the component. Each round has two steps:

1. Every task links the nodes of its own edges to the smallest node that they
   lead to. A node then has one edge per task to a smaller one, so edges can be
   dealt by their larger end, without large groups, and linked once more.
2. What is left to do between tasks is a "large-star" step (Kiveris et al.,
   "Connected Components in MapReduce and Beyond", SoCC 2014): each node links
   its larger neighbours to the smallest node of its closed neighbourhood.

Edges that fit one task are done after the first step. Every round is a join
and an aggregation, and the number of rounds doesn't grow with the graph's
diameter, unlike that of label propagation. Few jobs also keep the Spark driver small.

Every round's edges are written with ``checkpoint()`` to the session's
checkpoint folder, so the lineage stays one round deep and a lost executor
never forces a replay of earlier rounds.

A node may hold a large part of all edges. What is known per node is therefore
written before it is joined to the edges: both sides of the join then come
straight from a shuffle, and adaptive execution can deal such a node's edges to
many tasks. It can't do so above an aggregation.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rosterkit.session import checkpoint_root

MAX_ROUNDS = 64
# Edges that a task links at a time, which bounds its memory.
LINKED_EDGES = 1 << 19


def _undirected(edges: DataFrame) -> DataFrame:
    """Edges ``(u, v)`` with ``u < v``; self-loops and null ends dropped."""
    return edges.where(F.col("src") != F.col("dst")).select(F.least("src", "dst").alias("u"), F.greatest("src", "dst").alias("v"))


def _linked_locally(e: DataFrame, at_a_time: int) -> DataFrame:
    """Each task's edges ``(u, v)`` as stars around the smallest nodes that they lead to."""
    # Nested, so that executors need not have this library.
    def roots(a: np.ndarray, b: np.ndarray, n: int) -> np.ndarray:
        root = np.arange(n)
        while True:
            x, y = root[a], root[b]
            low, new = np.minimum(x, y), root.copy()
            np.minimum.at(new, x, low)
            np.minimum.at(new, y, low)
            while not np.array_equal(new, new[new]):
                new = new[new]
            if np.array_equal(new, root):
                return root
            root = new

    def stars(edges: pa.Table) -> pa.RecordBatch:
        ends = pa.concat_arrays([c for name in ("u", "v") for c in edges[name].chunks])
        code = pc.rank(ends, tiebreaker="dense").to_numpy().astype(np.int64) - 1
        n = int(code.max()) + 1
        at = np.empty(n, np.int64)
        at[code] = np.arange(len(code))
        root = roots(code[:len(code) // 2], code[len(code) // 2:], n)
        moved = np.flatnonzero(root != np.arange(n))
        return pa.RecordBatch.from_arrays([ends.take(pa.array(at[root[moved]])), ends.take(pa.array(at[moved]))], names=["u", "v"])

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, n = [], 0
        for batch in batches:
            if not batch.num_rows:
                continue
            held.append(batch)
            n += batch.num_rows
            if n >= at_a_time:
                done = stars(pa.Table.from_batches(held))
                yield done
                # Edges of the last node may go on: its link leads from these to the next.
                last = done.filter(pc.equal(done["v"], batch["v"][-1]))
                held, n = [last] if last.num_rows else [], last.num_rows
        if held:
            yield stars(pa.Table.from_batches(held))

    return e.mapInArrow(link, e.schema)


def _linked(e: DataFrame, at_a_time: int) -> DataFrame:
    by_end = _linked_locally(e, at_a_time).repartition("v").sortWithinPartitions("v")
    return _linked_locally(by_end, at_a_time).checkpoint()


def _smallest_near(e: DataFrame) -> DataFrame:
    """The smallest node ``low`` of every node's closed neighbourhood, and the largest ``high`` that isn't above the node.

    Once both are the same everywhere, all components are stars.
    """
    near = e.select(F.col("v").alias("id"), "u").unionByName(e.select(F.col("u").alias("id"), "u"))
    return near.groupBy("id").agg(F.min("u").alias("low"), F.max("u").alias("high")).checkpoint()


def _large_star(e: DataFrame, near: DataFrame | None = None) -> DataFrame:
    """Links each node's larger neighbours to the smallest node of its closed neighbourhood."""
    near = _smallest_near(e) if near is None else near
    return e.join(near.select(F.col("id").alias("u"), "low"), "u").select(F.col("low").alias("u"), "v")


def connected_components(nodes: DataFrame, edges: DataFrame, max_rounds: int = MAX_ROUNDS, at_a_time: int = LINKED_EDGES) -> DataFrame:
    """Labels every node with the smallest node id of its connected component.

    ``nodes`` has a column ``id``; ``edges`` has ``src`` and ``dst`` (any
    direction, repeats allowed). Returns ``(id, component)``; isolated nodes
    label themselves.
    """
    checkpoint_root(nodes.sparkSession)
    e = _linked(_undirected(edges), at_a_time)
    for _ in range(max_rounds):
        near = _smallest_near(e)
        if near.where("low <> high").isEmpty():
            break
        e = _linked(_large_star(e, near), at_a_time)
    else:
        raise RuntimeError(f"connected components did not converge in {max_rounds} rounds")
    return (
        nodes.select("id").distinct()
        .join(near.select("id", "low"), "id", "left")
        .select("id", F.coalesce("low", "id").alias("component"))
    )


def component_sizes(labels: DataFrame) -> DataFrame:
    """Adds the number of nodes in each node's component as ``size``."""
    checkpoint_root(labels.sparkSession)
    sizes = labels.groupBy("component").agg(F.count(F.lit(1)).alias("size")).checkpoint()
    return labels.join(sizes, "component").select("id", "component", "size")


# A key's members are spread over this many buckets before they are linked.
LINK_SALTS = 64


def link_by_key(members: DataFrame, key: str, member: str = "member_id", salts: int = LINK_SALTS) -> DataFrame:
    """Edges that connect all members holding the same key, never all pairs.

    Members are spread over ``salts`` buckets per key by a hash of the member;
    each member links to its bucket's smallest member, and each bucket's
    smallest member links to the key's smallest member. A key shared by
    ``k`` members gives fewer than ``k + salts`` edges. The member-level
    join is keyed on (key, bucket), so a key held by a third of all members
    is spread over up to ``salts`` tasks instead of landing in one.
    """
    rows = (
        members.where(F.col(key).isNotNull() & F.col(member).isNotNull())
        .select(key, member).distinct()
        .withColumn("__salt", F.pmod(F.xxhash64(member), F.lit(salts)))
    )
    bucket_low = rows.groupBy(key, "__salt").agg(F.min(member).alias("__low"))
    to_bucket = rows.join(bucket_low, [key, "__salt"]).select(
        F.col(member).alias("src"), F.col("__low").alias("dst"))
    key_low = bucket_low.groupBy(key).agg(F.min("__low").alias("__top"))
    to_key = bucket_low.join(key_low, key).select(F.col("__low").alias("src"), F.col("__top").alias("dst"))
    both = to_bucket.unionByName(to_key)
    return both.where(F.col("src") != F.col("dst"))
