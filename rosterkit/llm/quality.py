"""Scores the quality of texts with a sparse ensemble of rules.

Statistics of a text (shares of symbols, capitals, repeated words, ...) feed small
trees. Every path from a root becomes a rule, a conjunction of thresholds. A
logistic model with a lasso penalty weighs the rules and drops most of them
(Friedman and Popescu's RuleFit). What remains is compiled into one Spark
expression, so scoring needs no model at run time.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rosterkit.llm.words import slices, text_bytes, word_hashes
from rosterkit.llm.workers import ship

TREES, DEPTH = 24, 3
PENALTY = 0.0005

Rule = tuple[tuple[str, bool, float], ...]  # (statistic, at most, threshold), all of which hold


class RuleModel(NamedTuple):
    rules: tuple[tuple[Rule, float], ...]
    intercept: float


def _marks(*bytes_: int) -> np.ndarray:
    table = np.zeros(256, np.int64)
    table[list(bytes_)] = 1
    return table


# Bytes counted per word or per byte of a text.
PER_WORD = {"symbols": _marks(*b"#$%&*|<>{}[]=~^@\\_+"), "shouts": _marks(*b"!?"), "stops": _marks(*b".,;:")}
PER_BYTE = {"capitals": _marks(*range(65, 91)), "digits": _marks(*range(48, 58)), "line_breaks": _marks(10)}
STATISTICS = ["log_bytes", "word_length", "short_words", "distinct_words", *PER_WORD, *PER_BYTE]


def _measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for i, part in slices(batch["text"]):
            hashes, starts, ends, data, first = word_hashes(part)
            at = text_bytes(part)[1]
            per_text = lambda values, bounds: np.diff(np.concatenate([[0], np.cumsum(values)])[bounds])
            size, words = np.diff(at), np.diff(first)
            share = lambda n, of: n / np.maximum(of, 1)
            distinct = np.array([len(np.unique(hashes[a:b])) for a, b in zip(first[:-1], first[1:])], np.int64)
            columns = [np.log1p(size), share(per_text(ends - starts, first), words), share(per_text(ends - starts <= 3, first), words), share(distinct, words)]
            columns += [share(per_text(t[data], at), words) for t in PER_WORD.values()]
            columns += [share(per_text(t[data], at), size) for t in PER_BYTE.values()]
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"].slice(i, len(part)), *(pa.array(c, pa.float64()) for c in columns)], names=["doc_id", *STATISTICS])


def with_statistics(docs: DataFrame) -> DataFrame:
    """``doc_id`` and what a score depends on; all statistics are 0 for a null or empty text."""
    ship(docs.sparkSession)
    return docs.select("doc_id", "text").mapInArrow(_measure, "doc_id long, " + ", ".join(f"{k} double" for k in STATISTICS))


def _holds(rule: Rule) -> Column:
    out = F.lit(True)
    for name, at_most, threshold in rule:
        out = out & ((F.col(name) <= threshold) if at_most else (F.col(name) > threshold))
    return out


def _paths(node, names: list[str], above: Rule = ()) -> list[Rule]:
    """Every path from the root to a node below it."""
    found = [above] if above else []
    if node.subtreeDepth() > 0:
        split = node.split()
        name, threshold = names[split.featureIndex()], float(split.threshold())
        found += _paths(node.leftChild(), names, (*above, (name, True, threshold)))
        found += _paths(node.rightChild(), names, (*above, (name, False, threshold)))
    return found


def fit(labelled: DataFrame, trees: int = TREES, depth: int = DEPTH, penalty: float = PENALTY, seed: int = 5) -> RuleModel:
    """Learns from statistics with a 0/1 column ``label``; rows with a null label are ignored.

    Without rows every text scores 0.5, and with one label only, 0 or 1.
    """
    names = STATISTICS
    rows = labelled.where("label is not null").select(F.col("label").cast("double").alias("label"), *names).persist()
    labels = {r["label"] for r in rows.select("label").distinct().collect()}
    if len(labels) < 2:
        return RuleModel((), 0.0 if not labels else 40.0 if labels == {1.0} else -40.0)
    vectors = rows.withColumn("features", array_to_vector(F.array(*names)))
    forest = RandomForestClassifier(numTrees=trees, maxDepth=depth, seed=seed, featureSubsetStrategy="onethird").fit(vectors)
    rules = sorted({rule for tree in forest.trees for rule in _paths(tree._java_obj.rootNode(), names)})
    held = rows.select("label", array_to_vector(F.array(*(_holds(r).cast("double") for r in rules))).alias("features"))
    model = LogisticRegression(elasticNetParam=1.0, regParam=penalty, standardization=False, maxIter=60).fit(held)
    rows.unpersist()
    weights = model.coefficients.toArray()
    return RuleModel(tuple((r, float(w)) for r, w in zip(rules, weights) if w), float(model.intercept))


def score(model: RuleModel) -> Column:
    """The probability of label 1 as an expression over the statistics' columns."""
    total = F.lit(model.intercept)
    for rule, weight in model.rules:
        total = total + F.when(_holds(rule), weight).otherwise(0.0)
    return 1 / (1 + F.exp(-total))
