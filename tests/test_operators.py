import random

import pytest
from pyspark.sql import functions as F

from rosterkit.operators.dedupe import keep_first, keep_latest, stack_columns
from rosterkit.operators.graph import _large_star, _undirected, component_sizes, connected_components
from rosterkit.operators.joins import DuplicateLookupKey, attach_values, left_enrich, recode
from rosterkit.operators.schema import rename_by_map, require_columns
from tests.conftest import rows


def test_require_columns_names_every_missing(spark):
    df = spark.createDataFrame([(1,)], "a int")
    with pytest.raises(ValueError, match="b, c"):
        require_columns(df, ["a", "b", "c"])


def test_rename_swaps(spark):
    df = spark.createDataFrame([(1, 2, 3)], "a int, b int, c int")
    out = rename_by_map(df, {"a": "b", "b": "a"})
    assert out.columns == ["b", "a", "c"] and tuple(out.first()) == (1, 2, 3)


def test_stack_and_keep_first(spark):
    df = spark.createDataFrame(
        [(1, "x", "y"), (2, "y", None), (3, None, "x")], "ord int, home string, ext string")
    st = stack_columns(df, ["ord"], {"home": "home", "ext": "external"}, "email", rank="r")
    first = keep_first(st, ["email"], [F.col("r"), F.col("ord")])
    # Home beats external even when the external row comes first.
    assert rows(first.select("email", "ord", "source")) == [("x", 1, "home"), ("y", 2, "home")]


def test_keep_latest_nulls_lose_and_ties_go_to_later(spark):
    df = spark.createDataFrame(
        [("k", 1, 5), ("k", 2, 5), ("k", 3, None), ("j", 4, None)], "k string, ord int, d int")
    out = keep_latest(df, ["k"], F.col("d"), F.col("ord"))
    assert rows(out.select("k", "ord")) == [("j", 4), ("k", 2)]


def test_recode_rejects_repeated_keys(spark):
    df = spark.createDataFrame([("8",)], "u string")
    lk = spark.createDataFrame([("8", "A"), ("8", "B")], "k string, v string")
    with pytest.raises(DuplicateLookupKey):
        recode(df, "u", lk, "k", "v")


def test_recode_at_any_size(spark):
    df = spark.createDataFrame([("7",), ("11000",), ("none",), (None,)], "u string")
    lk = spark.range(12_000).selectExpr("string(id) k", "if(id = 7, null, concat('v', id)) v")
    assert rows(recode(df, "u", lk, "k", "v", into="c")) == [
        ("11000", "v11000"), ("7", None), ("none", None), (None, None)]
    with pytest.raises(DuplicateLookupKey):
        recode(df, "u", lk.union(lk.where("k = '9'")), "k", "v")


def test_recode_exact_text(spark):
    df = spark.createDataFrame([("8",), ("08",), ("ZZ",), (None,)], "u string")
    lk = spark.createDataFrame([("8", "GG"), ("08", "GG2")], "k string, v string")
    assert rows(recode(df, "u", lk, "k", "v", into="c")) == [
        ("08", "GG2"), ("8", "GG"), ("ZZ", None), (None, None)]


def test_left_enrich_null_keys(spark):
    left = spark.createDataFrame([(1, 10), (2, None), (3, None)], "id int, job int")
    right = spark.createDataFrame([(10, "a"), (10, "b"), (None, "n1"), (None, "n2")], "job int, site string")
    plain = left_enrich(left, right, "job")
    assert rows(plain) == [(1, 10, "a"), (1, 10, "b"), (2, None, None), (3, None, None)]
    safe = left_enrich(left, right, "job", null_safe=True)
    assert rows(safe) == [(1, 10, "a"), (1, 10, "b"), (2, None, "n1"), (2, None, "n2"),
                          (3, None, "n1"), (3, None, "n2")]


def test_attach_values_keeps_unmatched(spark):
    left = spark.createDataFrame([(1, "p1"), (2, "p2")], "m int, e string")
    pairs = spark.createDataFrame([(1, "w1"), (1, "w1"), (1, "w2")], "m int, w string")
    assert rows(attach_values(left, pairs, "m", "w", "w")) == [(1, "p1", "w1"), (1, "p1", "w2"), (2, "p2", None)]


def _union_find(nodes, edges):
    parent = {n: n for n in nodes}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    comps = {}
    for n in nodes:
        comps.setdefault(find(n), []).append(n)
    return {n: (min(c), len(c)) for c in comps.values() for n in c}


def test_connected_components_matches_brute_force(spark):
    rnd = random.Random(5)
    nodes = list(range(1, 400))
    # A long chain, a dense cluster, repeated edges, self loops and isolated nodes.
    edges = [(i, i + 1) for i in range(1, 120)]
    edges += [(rnd.randint(150, 200), rnd.randint(150, 200)) for _ in range(300)]
    edges += [(rnd.randint(201, 399), rnd.randint(201, 399)) for _ in range(90)]
    edges += [(5, 5), (7, 8), (7, 8)]
    n_df = spark.createDataFrame([(n,) for n in nodes], "id long")
    e_df = spark.createDataFrame(edges, "src long, dst long")
    got = {r.id: (r.component, r.size) for r in component_sizes(connected_components(n_df, e_df)).collect()}
    assert got == _union_find(nodes, edges)


@pytest.mark.parametrize("limit", [{}, {"at_a_time": 40}], ids=["whole", "parts"])
def test_long_chain_takes_few_jobs(spark, limit):
    """Jobs leave plans and task results on the Spark driver, so labelling must not need hundreds."""
    ids = [(i * 7919) % 6000 for i in range(6000)]
    chain = list(zip(ids[:4000], ids[1:4000])) + list(zip(ids[4000:], ids[4001:]))
    edges = spark.createDataFrame(chain, "src long, dst long")
    group = f"chain-{len(limit)}"
    spark.sparkContext.setJobGroup(group, "label a long chain")
    try:
        got = {r.id: r.component for r in connected_components(spark.range(6001), edges, **limit).collect()}
        jobs = len(spark.sparkContext.statusTracker().getJobIdsForGroup(group))
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert got == {i: min(part) for part in (ids[:4000], ids[4000:], [6000]) for i in part}
    assert jobs <= 50


def test_hub_edges_are_dealt_to_many_tasks(spark):
    """One node holds a third of all edges; the limits above which a task counts as too large are lowered to fit."""
    hub = [(0, i) for i in range(1, 40_001)]
    pairs = [(i, i + 1) for i in range(100_000, 260_000, 2)]
    edges = spark.createDataFrame(hub + pairs, "src long, dst long").repartition(8)
    limits = {
        "spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k", "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k", "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.2",
    }
    before = {k: spark.conf.get(k, None) for k in limits}
    for k, v in limits.items():
        spark.conf.set(k, v)
    try:
        starred = _large_star(_undirected(edges).checkpoint())
        starred.collect()
        assert "skew=true" in starred._jdf.queryExecution().executedPlan().toString()
        nodes = edges.selectExpr("explode(array(src, dst)) AS id")
        got = {r.id: (r.component, r.size) for r in component_sizes(connected_components(nodes, edges)).collect()}
    finally:
        for k, v in before.items():
            spark.conf.unset(k) if v is None else spark.conf.set(k, v)
    assert got == {i: (0, 40_001) for i in range(40_001)} | {n: (a, 2) for a, b in pairs for n in (a, b)}


def test_hot_key_links_without_pairs(spark):
    from rosterkit.operators.graph import LINK_SALTS, link_by_key
    # One key held by 2,000 members, plus a few small keys.
    rows = [("hot", m) for m in range(1, 2001)] + [("a", 5000), ("a", 5001), ("b", 6000)]
    df = spark.createDataFrame(rows, "k string, member_id long")
    edges = link_by_key(df, "k")
    assert edges.count() < 2000 + LINK_SALTS + 1
    plan = edges._jdf.queryExecution().executedPlan().toString()
    assert "__salt" in plan
    nodes = df.select(F.col("member_id").alias("id"))
    labels = {r.id: r.component for r in connected_components(nodes, edges).collect()}
    assert {labels[m] for m in range(1, 2001)} == {1}
    assert labels[5001] == 5000 and labels[6000] == 6000
