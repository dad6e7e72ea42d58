"""Links near-duplicate documents by b-bit MinHash.

A document is its set of distinct word shingles. Two documents are linked when
their sets' intersection is at least ``SIMILARITY`` percent of their union.

1. Minima of 128 hash functions over each set give band keys, and the low bits of
   all minima are packed into a 64-byte signature.
2. Documents with the same set are one node from here on.
3. Nodes that share a band key are candidates. Counting equal low bits estimates
   their similarity, corrected for low bits that agree by chance.
   Every set also has a row of bits, each telling whether an odd number of shingles
   falls on it. Two sets differ in at least as many shingles as these bits.
4. Pairs that may reach the limit are compared on their full sets.
5. Links leave most keys with nodes of one component, and nothing to compare. Pairs
   of the others are compared if few nodes share the key.
6. Large keys get a reference node, and each of their nodes is reduced to the shingles
   that only it or the reference holds. Nodes that are both close to the reference are
   in one component. Two others can only be similar if these differences have much in
   common, so such pairs are found by their rarest differing shingles (prefix filter).
   This loses no link, and most pairs of a large group never meet.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rosterkit.llm.words import shingles, slices, word_hashes
from rosterkit.llm.workers import ship, tidy
from rosterkit.operators.graph import connected_components
from rosterkit.session import checkpoint_root

SIMILARITY = 80  # percent
HASHES, BITS = 128, 4
# Documents at the limit share one of 24 keys of 4 minima with probability 0.999997.
BANDS, ROWS = 24, 4
# 4.5 standard deviations of the estimate below the limit.
ESTIMATE_SLACK = 0.165
# Keys of more nodes are compared through a reference node.
FEW_NODES = 32
BROADCAST_IDS = 1_000_000
# Texts whose signatures leave a worker together.
SIGNED_ROWS = 500

_FACTORS = np.random.default_rng(11).integers(0, 2**31, HASHES, dtype=np.uint32) * np.uint32(2) + np.uint32(1)
_BAND_FACTORS = np.random.default_rng(12).integers(1, 2**62, (BANDS, ROWS), dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_LOW_BITS = np.uint64(4) * np.arange(16, dtype=np.uint64)

SIGNATURE = "doc_id long, n_shingles long, set_a long, set_b long, bands array<long>, bits array<long>, odd array<long>"


def shingle_sets(texts: pa.Array, size: int) -> Iterator[np.ndarray]:
    """Each text's distinct shingles, sorted."""
    for _, part in slices(texts):
        hashes, _, _, _, first = word_hashes(part)
        for a, b in zip(first[:-1], first[1:]):
            yield np.unique(shingles(hashes[a:b], size))


def _minima(found: np.ndarray) -> np.ndarray:
    low = np.full(HASHES, 0xFFFFFFFF, np.uint32)
    short = (found >> np.uint64(32)).astype(np.uint32)
    for i in range(0, len(short), 1024):
        np.minimum(low, (_FACTORS[:, None] * short[i:i + 1024]).min(axis=1), out=low)
    return low


def _odd_bits(found: np.ndarray) -> np.ndarray:
    """Parities of the number of shingles per bit, over at least four bits a shingle."""
    n = max(64, 1 << (4 * len(found) - 1).bit_length()) if len(found) else 64
    counts = np.bincount((found & np.uint64(n - 1)).astype(np.int64), minlength=n)
    return np.packbits((counts & 1).astype(np.uint8), bitorder="little").view("<i8")


def _sign(size: int):
    def arrays(m: np.ndarray) -> pa.Array:
        return pa.ListArray.from_arrays(pa.array(np.arange(0, m.size + 1, m.shape[1]), pa.int32()), pa.array(m.view(np.int64).ravel()))

    def signatures(part: pa.RecordBatch) -> pa.RecordBatch:
        n, sums, minima, odd = [], [], [], []
        for found in shingle_sets(part["text"], size):
            n.append(len(found))
            sums.append((int(found.sum()), int((found * (found >> np.uint64(7) | np.uint64(1))).sum())))
            minima.append(_minima(found))
            odd.append(_odd_bits(found))
        low = np.array(minima, np.uint32).reshape(-1, HASHES)
        bands = (low[:, :BANDS * ROWS].reshape(-1, BANDS, ROWS).astype(np.uint64) * _BAND_FACTORS).sum(axis=2, dtype=np.uint64)
        bands = (bands ^ (bands >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9) + np.arange(BANDS, dtype=np.uint64)
        few = (low * np.uint32(0x9E3779B1) >> np.uint32(32 - BITS)).astype(np.uint64).reshape(-1, HASHES // 16, 16)
        packed = (few << _LOW_BITS).sum(axis=2, dtype=np.uint64)
        sums = np.array(sums, np.uint64).reshape(-1, 2).view(np.int64)
        return pa.RecordBatch.from_arrays(
            [part["doc_id"], pa.array(n, pa.int64()), pa.array(sums[:, 0]), pa.array(sums[:, 1]), arrays(bands), arrays(packed), pa.array(odd, pa.list_(pa.int64()))],
            names=["doc_id", "n_shingles", "set_a", "set_b", "bands", "bits", "odd"])

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(0, batch.num_rows, SIGNED_ROWS):
                yield signatures(batch.slice(i, SIGNED_ROWS))
    return sign


def estimated_similarity(a: Column, b: Column) -> Column:
    """Jaccard similarity from two packed signatures, less the chance that low bits agree."""
    def differing(x: Column, y: Column) -> Column:
        z = F.expr("0L") + x.bitwiseXOR(y)
        z = z.bitwiseOR(F.shiftrightunsigned(z, 1))
        z = z.bitwiseOR(F.shiftrightunsigned(z, 2))
        return F.bit_count(z.bitwiseAND(F.lit(0x1111111111111111)))
    equal = 1 - F.aggregate(F.zip_with(a, b, differing), F.lit(0), lambda s, x: s + x) / float(HASHES)
    chance = 2.0 ** -BITS
    return (equal - chance) / (1 - chance)


def _least_difference(a: Column, b: Column) -> Column:
    """A number of shingles that two sets differ in at least, from their odd bits; 0 if one has over twice as many bits."""
    xor = lambda x, y: x.bitwiseXOR(y)
    half = lambda x, n: F.when(F.size(x) == 2 * n, F.zip_with(F.slice(x, 1, n), F.slice(x, n + 1, n), xor)).otherwise(x)
    short = F.least(F.size(a), F.size(b))
    a, b = half(a, short), half(b, short)
    return F.when(F.size(a) == F.size(b), F.aggregate(F.zip_with(a, b, xor), F.lit(0), lambda s, x: s + F.bit_count(x))).otherwise(0)


def _texts_of(ids: DataFrame, docs: DataFrame) -> DataFrame:
    # Few ids are sent to the scan, so that other texts aren't shuffled.
    ids = ids.checkpoint()
    return docs.join(F.broadcast(ids) if ids.count() <= BROADCAST_IDS else ids, "doc_id", "left_semi")


def _with_texts(pairs: DataFrame, docs: DataFrame) -> DataFrame:
    wanted = _texts_of(pairs.select(F.explode(F.array("a", "b")).alias("doc_id")).distinct(), docs)
    text = lambda side: wanted.select(F.col("doc_id").alias(side), F.col("text").alias(f"text_{side}"))
    return pairs.select("a", "b").join(text("a"), "a").join(text("b"), "b")


def _confirm(pairs: DataFrame, docs: DataFrame, size: int, similarity: int) -> DataFrame:
    """Pairs ``(a, b)`` whose full shingle sets are similar enough, as edges ``(src, dst)``."""
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = []
            for x, y in zip(shingle_sets(batch["text_a"], size), shingle_sets(batch["text_b"], size)):
                both = len(np.intersect1d(x, y, assume_unique=True))
                keep.append(100 * both >= similarity * (len(x) + len(y) - both))
            yield pa.RecordBatch.from_arrays([batch["a"], batch["b"]], names=["src", "dst"]).filter(pa.array(keep, pa.bool_()))

    return _with_texts(pairs, docs).mapInArrow(tidy(compare), "src long, dst long")


def _differences(pairs: DataFrame, docs: DataFrame, size: int) -> DataFrame:
    """A row for every ``shingle`` that only one of ``ref`` and ``node`` holds, with both sets' sizes and the number of such shingles."""
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = zip(batch["a"].to_pylist(), batch["b"].to_pylist())
            for (ref, node), x, y in zip(ids, shingle_sets(batch["text_a"], size), shingle_sets(batch["text_b"], size)):
                found = np.setxor1d(x, y, assume_unique=True).view(np.int64)
                for i in range(0, len(found), 1 << 16):
                    part = found[i:i + (1 << 16)]
                    same = [pa.array(np.full(len(part), v, np.int64)) for v in (ref, node, len(x), len(y), len(found))]
                    yield pa.RecordBatch.from_arrays([*same, pa.array(part)], names=["ref", "node", "n_ref", "n", "differ", "shingle"])

    return _with_texts(pairs, docs).mapInArrow(tidy(compare), "ref long, node long, n_ref long, n long, differ long, shingle long")


def _pairs_by_difference(differences: DataFrame, labels: DataFrame, similarity: int) -> DataFrame:
    """Pairs ``(a, b)`` of different components that can be similar enough, by their differences from a shared reference.

    Of two such nodes, one at least is not similar to the reference. Then more than half of
    the other's differing shingles, corrected for the sizes of the sets, must be common to both.
    """
    plus, less = 100 + similarity, 100 - similarity
    shared = differences.groupBy("ref", "shingle").agg(
        F.min("node").alias("low"), F.max("node").alias("high"), F.count(F.lit(1)).alias("held")).where("low <> high")
    node = Window.partitionBy("ref", "node")
    rows = (
        differences.join(shared.select("ref", "shingle", "held"), ["ref", "shingle"])
        .withColumn("known", F.count(F.lit(1)).over(node)).where(similarity * (F.col("differ") - F.col("known")) <= less * F.col("n"))
        .withColumn("i", F.row_number().over(node.orderBy("held", "shingle")))
        .join(labels, "node", "left").withColumn("label", F.coalesce("label", "node")).checkpoint()
    )
    common = F.greatest(F.floor((plus * F.col("differ") + less * (F.col("n_ref") - F.col("n"))) / (2 * plus)) + 1, F.lit(1))
    rarest = rows.where(F.col("i") <= F.col("known") - common + 1)
    far = rows.where((plus * F.col("differ") > less * (F.col("n") + F.col("n_ref"))) & (F.col("label") != F.col("ref")))
    side = lambda df, s: df.select("ref", "shingle", *[F.col(c).alias(f"{c}_{s}") for c in ("node", "label", "n", "differ", "known")])
    apart = F.col("differ_x") + F.col("differ_y") - 2 * F.least("known_x", "known_y")
    return (
        side(rarest, "x").join(side(far, "y"), ["ref", "shingle"])
        .where((F.col("label_x") != F.col("label_y")) & (plus * apart <= less * (F.col("n_x") + F.col("n_y"))))
        .select(F.least("node_x", "node_y").alias("a"), F.greatest("node_x", "node_y").alias("b"))
    )


def link_near_duplicates(docs: DataFrame, shingle_words: int = 5, similarity: int = SIMILARITY) -> DataFrame:
    """The component of every document: ``doc_id, n_shingles, component_id``.

    ``docs`` has ``doc_id`` and ``text``; other columns are ignored. Words are
    runs without ASCII white space, A-Z lower-cased. A text with fewer words
    than a shingle is one shingle; one without words, or null, has none and is
    linked with nothing. ``component_id`` is the smallest ``doc_id`` that links
    lead to. Repeated rows get the same answer. An empty table gives no rows.
    """
    spark = docs.sparkSession
    checkpoint_root(spark)
    ship(spark)
    docs = docs.select("doc_id", "text")
    signed = docs.mapInArrow(tidy(_sign(shingle_words)), SIGNATURE).checkpoint()
    same = ["set_a", "set_b", "n_shingles"]
    sets = signed.where("n_shingles > 0").groupBy(*same).agg(F.min("doc_id").alias("node")).checkpoint()
    nodes = signed.join(sets.select(F.col("node").alias("doc_id")), "doc_id", "left_semi").dropDuplicates(["doc_id"])
    nodes = nodes.select(F.col("doc_id").alias("node"), "n_shingles", "bits", "odd", "bands").checkpoint()

    by_key = nodes.select("node", F.explode("bands").alias("key"))
    shared = by_key.groupBy("key").agg(F.min("node").alias("leader"), F.count(F.lit(1)).alias("n")).where("n > 1").checkpoint()
    members = by_key.join(shared.select("key", "leader"), "key").checkpoint()
    pairs = members.where("node <> leader").select(F.col("leader").alias("a"), F.col("node").alias("b"))

    labels = _links(docs, nodes, members.drop("leader"), pairs, shingle_words, similarity)
    found = signed.select("doc_id", *same).join(sets, same, "left").join(labels, "node", "left")
    return found.select("doc_id", "n_shingles", F.coalesce("label", "node", "doc_id").alias("component_id"))


def _links(docs, nodes, members, pairs, size, similarity) -> DataFrame:
    """Components ``(node, label)`` of the nodes that have links."""
    def likely(pairs: DataFrame) -> DataFrame:
        side = lambda s: nodes.select(*[F.col(c).alias(f"{n}{s}") for c, n in (("node", ""), ("bits", "bits_"), ("odd", "odd_"), ("n_shingles", "n_"))])
        return (
            pairs.distinct().join(side("a"), "a").join(side("b"), "b")
            .where(100 * F.least("n_a", "n_b") >= similarity * F.greatest("n_a", "n_b"))
            .where((100 + similarity) * _least_difference(F.col("odd_a"), F.col("odd_b")) <= (100 - similarity) * (F.col("n_a") + F.col("n_b")))
            .select("a", "b", estimated_similarity(F.col("bits_a"), F.col("bits_b")).alias("estimate"))
            .where(F.col("estimate") >= similarity / 100 - ESTIMATE_SLACK)
        )

    def joined(edges: DataFrame) -> DataFrame:
        ends = edges.select(F.col("src").alias("id")).union(edges.select("dst"))
        return connected_components(ends, edges).select(F.col("id").alias("node"), F.col("component").alias("label")).checkpoint()

    def between(pairs: DataFrame, labels: DataFrame) -> DataFrame:
        """Pairs whose nodes are in different components."""
        label = lambda s: labels.select(F.col("node").alias(s), F.col("label").alias(f"label_{s}"))
        return pairs.join(label("a"), "a", "left").join(label("b"), "b", "left").where(
            F.coalesce("label_a", "a") != F.coalesce("label_b", "b")).select("a", "b")

    # Each node's likeliest partner first: most other pairs then lie within a component.
    waiting = likely(pairs).checkpoint()
    best = waiting.groupBy("b").agg(F.max(F.struct("estimate", "a")).alias("m")).select(F.col("m")["a"].alias("a"), "b").checkpoint()
    labels = joined(_confirm(best, docs, size, similarity).checkpoint())
    waiting = between(waiting.join(best, ["a", "b"], "left_anti"), labels)

    # Keys whose nodes are in several components.
    members = members.join(nodes.select("node", F.col("n_shingles").alias("n")), "node").join(labels, "node", "left").withColumn(
        "label", F.coalesce("label", "node")).checkpoint()
    keys = members.groupBy("key", "label").agg(F.count(F.lit(1)).alias("count"), F.min(F.struct("n", "node")).alias("least")).groupBy("key").agg(
        F.sum("count").alias("members"), F.count(F.lit(1)).alias("labels"), F.min("least").alias("least"),
        F.min(F.struct(-F.col("count"), "label"))["label"].alias("main")).where("labels > 1").checkpoint()
    few = members.join(keys.where(F.col("members") <= FEW_NODES).select("key"), "key")
    other = few.select("key", F.col("node").alias("b"), F.col("label").alias("label_b"))
    close = few.withColumnRenamed("node", "a").join(other, "key").where("a < b and label <> label_b").select("a", "b")

    # A reference much larger than the key's smallest set would make long differences.
    large = keys.where(F.col("members") > FEW_NODES).join(nodes.select(F.col("node").alias("main"), "n_shingles"), "main").select(
        "key", F.when(F.col("n_shingles") <= 4 * F.col("least.n"), F.col("main")).otherwise(F.col("least.node")).alias("a"))
    differences = _differences(members.join(large, "key").where("a <> node").select("a", F.col("node").alias("b")).distinct(), docs, size).checkpoint()
    similar = differences.where((100 + similarity) * F.col("differ") <= (100 - similarity) * (F.col("n") + F.col("n_ref"))).select(
        F.col("ref").alias("src"), F.col("node").alias("dst")).distinct()
    known = labels.select(F.col("node").alias("src"), F.col("label").alias("dst"))
    labels = joined(known.union(similar).union(_confirm(waiting, docs, size, similarity)).checkpoint())

    waiting = between(likely(close.union(_pairs_by_difference(differences, labels, similarity))), labels).checkpoint()
    if waiting.isEmpty():
        return labels
    known = labels.select(F.col("node").alias("src"), F.col("label").alias("dst"))
    return joined(known.union(_confirm(waiting, docs, size, similarity)).checkpoint())
