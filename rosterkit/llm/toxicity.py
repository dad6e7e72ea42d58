"""Scores texts for toxicity by a learnt lexicon that also catches misspelled terms.

The lexicon is learnt from labelled texts: whole words and word stems that toxic
texts hold far more often. Its trie is intersected with Levenshtein automata, so one
walk along a word finds every term within the edits that the term's length allows.
The product's states are made when a word first needs them; most words leave it after
a few letters.

A hit is judged by the words around it: within quotation marks it reports abuse, next
to other hits it is abuse. A logistic model weighs these counts.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rosterkit.llm.workers import hold, ship

# Labelled texts per class that the model is learnt from, chosen by a hash of the text.
SAMPLE = 10_000
STEM_CHARS = range(4, 13)
# A term is held by so many toxic texts at least.
LEAST_TEXTS = 4
MAX_TERMS = 1000
# Hits so many words apart support each other; a quotation is looked for in so many characters on each side.
NEAR_WORDS, QUOTE_CHARS = 12, 200
MAX_STATES = 100_000

WORD = re.compile(r"[^\W_]+")
QUOTED_BEFORE = re.compile(r"[“„«»\"][^“”„«»\"\n]*$")
QUOTED_AFTER = re.compile(r"^[^“”„«»\"\n]*[”“«»\"]")


class Term(NamedTuple):
    text: str
    stem: bool  # found at the start of longer words, else as a whole word


def allowed_edits(term: str) -> int:
    """Short terms must match exactly, since other words are too close to them."""
    return 0 if len(term) < 5 else 1 if len(term) < 9 else 2


class LexiconAutomaton:
    """Finds the term nearest to a word, if any is within the edits allowed for it."""

    def __init__(self, terms: Iterable[Term]):
        self.children: list[dict[str, int]] = [{}]
        self.allowed, self.words, self.stems = [0], {}, {}
        for i, (term, stem) in enumerate(terms):
            node, edits = 0, allowed_edits(term)
            self.allowed[0] = max(self.allowed[0], edits)
            for c in term:
                if c not in self.children[node]:
                    self.children[node][c] = len(self.children)
                    self.children.append({})
                    self.allowed.append(0)
                node = self.children[node][c]
                self.allowed[node] = max(self.allowed[node], edits)
            (self.stems if stem else self.words)[node] = i, edits
        self._reset()

    def _reset(self) -> None:
        self.number, self.steps, self.found = {}, [], []
        self.members: list[tuple[tuple[int, int], ...]] = []
        self._state({})  # no term can be reached any more
        self.start = self._state({0: 0})

    def _state(self, places: dict[int, int]) -> int:
        """The state of being at trie nodes with some edits made; ``~node`` is past the end of a stem."""
        waiting = list(places.items())
        while waiting:  # letters of a term that the word leaves out
            node, edits = waiting.pop()
            if node >= 0 and edits == places[node]:
                for child in self.children[node].values():
                    if edits < self.allowed[child] and edits + 1 < places.get(child, 99):
                        places[child] = edits + 1
                        waiting.append((child, edits + 1))
        members = tuple(sorted(places.items()))
        if members not in self.number:
            self.number[members] = len(self.steps)
            self.steps.append({})
            self.members.append(members)
            ends = [(edits, *(self.words.get(node, (0, -1)) if node >= 0 else self.stems[~node])) for node, edits in members]
            self.found.append(min(((edits, term) for edits, term, most in ends if edits <= most), default=None))
        return self.number[members]

    def _step(self, state: int, letter: str) -> int:
        places: dict[int, int] = {}

        def reach(node: int, edits: int) -> None:
            if edits <= self.allowed[node if node >= 0 else ~node] and edits < places.get(node, 99):
                places[node] = edits

        for node, edits in self.members[state]:
            if node < 0:
                reach(node, edits)
                continue
            if node in self.stems and edits <= self.stems[node][1]:
                reach(~node, edits)
            reach(node, edits + 1)  # a letter too many
            for c, child in self.children[node].items():
                reach(child, edits + (c != letter))
        after = self.steps[state][letter] = self._state(places)
        return after

    def find(self, word: str) -> tuple[int, int] | None:
        """``(edits, term)`` of the term with the fewest edits."""
        if len(self.steps) > MAX_STATES:
            self._reset()
        state, steps = self.start, self.steps
        for letter in word:
            after = steps[state].get(letter)
            state = self._step(state, letter) if after is None else after
            if not state:
                return None
        return self.found[state]


def find_hits(text: str, automaton: LexiconAutomaton) -> tuple[int, Counter]:
    """The number of words, and hits counted by ``(term, edits, quoted, near another hit)``."""
    text = text.lower()
    words = WORD.findall(text)
    known = {w: hit for w in set(words) if (hit := automaton.find(w))}
    hits: Counter = Counter()
    if known:
        at = [(i, m, known[m.group()]) for i, m in enumerate(WORD.finditer(text)) if m.group() in known]
        for j, (i, m, (edits, term)) in enumerate(at):
            near = any(abs(i - at[k][0]) <= NEAR_WORDS for k in (j - 1, j + 1) if 0 <= k < len(at))
            quoted = bool(QUOTED_BEFORE.search(text[max(0, m.start() - QUOTE_CHARS):m.start()]) and QUOTED_AFTER.search(text[m.end():m.end() + QUOTE_CHARS]))
            hits[term, edits, quoted, near] += 1
    return len(words), hits


class Model(NamedTuple):
    terms: list[Term]
    weights: dict[tuple[int, int], float]  # by term and edits
    center: np.ndarray
    scale: np.ndarray
    slopes: np.ndarray
    intercept: float

    def score(self, n_words: int, hits: Counter) -> float:
        x = (_features(n_words, hits, self.weights) - self.center) / self.scale
        return float(1 / (1 + np.exp(-np.clip(x @ self.slopes + self.intercept, -30, 30))))


def _features(n_words: int, hits: Counter, weights: dict[tuple[int, int], float]) -> np.ndarray:
    abuse = close = quotation = 0.0
    for (term, edits, quoted, near), n in hits.items():
        weight = n * weights.get((term, edits), 0.0)
        if quoted:
            quotation += weight
        else:
            abuse += weight
            close += weight * near
    return np.log1p([abuse, close, quotation, 100 * abuse / max(n_words, 20), n_words])


def _sample(docs: DataFrame, labels: DataFrame, size: int) -> DataFrame:
    """Distinct texts, at most ``size`` of each label, with what share of its class each stands for."""
    hashes = docs.where("text is not null").select("doc_id", F.xxhash64("text").alias("h"))
    known = labels.where("label is not null").groupBy("doc_id").agg(F.max("label").alias("label"))
    texts = hashes.join(known, "doc_id").groupBy("h").agg(F.min("doc_id").alias("doc_id"), F.max("label").alias("label")).checkpoint()
    counts = dict(texts.groupBy("label").count().collect())
    chosen = texts.limit(0).withColumn("weight", F.lit(1.0))
    for k, n in counts.items():
        chosen = chosen.union(texts.where(F.col("label") == k).orderBy("h").limit(size).withColumn("weight", F.lit(max(1.0, n / size))))
    # ``size`` rows of a few numbers per label at most, so they are sent to the scan of the texts.
    return docs.where("text is not null").select("doc_id", "text").join(F.broadcast(chosen.drop("h")), "doc_id").dropDuplicates(["doc_id"]).checkpoint()


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How many texts of each label hold each whole word, and each stem within longer words."""
    counts: tuple[Counter, Counter] = Counter(), Counter()

    def rows() -> pa.RecordBatch:
        terms = list(counts[0].keys() | counts[1].keys())
        split = [pa.array([t[1] for t in terms], pa.string()), pa.array([t[0] for t in terms], pa.bool_())]
        return pa.RecordBatch.from_arrays([*split, *[pa.array([c[t] for t in terms], pa.int64()) for c in counts]], names=["term", "stem", "clean", "toxic"])

    for batch in batches:
        for text, label in zip(batch["text"], batch["label"].to_pylist()):
            words = set(WORD.findall(text.as_py().lower()))
            counts[label].update({(False, w) for w in words if len(w) >= STEM_CHARS[0]} | {(True, w[:n]) for w in words for n in STEM_CHARS if n < len(w)})
            if len(counts[0]) + len(counts[1]) > 500_000:
                yield rows()
                counts[0].clear()
                counts[1].clear()
    yield rows()


def _lexicon(sample: DataFrame) -> list[Term]:
    """Terms that tell toxic texts from clean ones; of terms that contain each other, the most telling."""
    totals = dict(sample.groupBy("label").count().collect())
    n = [float(totals.get(k, 0)) for k in (0, 1)]
    if not min(n):
        return []
    counts = sample.select("text", "label").mapInArrow(_count_terms, "term string, stem boolean, clean long, toxic long")
    counts = counts.groupBy("term", "stem").agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic")).checkpoint()
    # The likelihood ratio that the best of so many candidates reaches by chance.
    chance = 2 * float(np.log(max(counts.count(), 2)))
    share = (F.col("clean") + F.col("toxic")) / sum(n)

    def likelihood(k: Column, of: float, p: Column) -> Column:
        part = lambda k, p: F.when(k > 0, k * F.log(p)).otherwise(0.0)
        return part(k, p) + part(of - k, 1 - p)

    ratio = 2 * sum(likelihood(F.col(c), m, F.col(c) / m) - likelihood(F.col(c), m, share) for c, m in zip(("clean", "toxic"), n))
    telling = counts.where((F.col("toxic") >= LEAST_TEXTS) & (F.col("toxic") / n[1] > 3 * F.col("clean") / n[0])).withColumn("ratio", ratio)
    best = telling.where(F.col("ratio") >= chance).orderBy(F.desc("ratio"), F.desc(F.length("term")), "stem", "term").limit(20 * MAX_TERMS)
    kept: list[Term] = []
    for term, stem in best.select("term", "stem").collect():
        if len(kept) < MAX_TERMS and not any(term.startswith(k.text) or k.text.startswith(term) for k in kept):
            kept.append(Term(term, stem))
    return kept


def learn(docs: DataFrame, labels: DataFrame, size: int = SAMPLE) -> Model:
    """Learns lexicon and weights from ``docs`` (``doc_id, text``) and ``labels`` (``doc_id, label``; 1 is toxic).

    At most ``size`` distinct texts of each label are used, whole. Rows without text or
    label are left out; a document labelled twice counts as toxic if any label says so. If
    no text of a label is known, every text gets the same score.
    """
    ship(docs.sparkSession)
    sample = _sample(docs, labels, size)
    terms = _lexicon(sample)

    def hits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton = LexiconAutomaton(terms)
        for batch in batches:
            found = [find_hits(t.as_py(), automaton) for t in batch["text"]]
            yield pa.RecordBatch.from_arrays([
                batch["label"], batch["weight"], pa.array([n for n, _ in found], pa.int64()),
                pa.array([[[*map(int, k), v] for k, v in h.items()] for _, h in found], pa.list_(pa.list_(pa.int64())))], names=["label", "weight", "n_words", "hits"])

    rows = sample.select("text", F.col("label").cast("long"), "weight").mapInArrow(hits, "label long, weight double, n_words long, hits array<array<long>>").collect()
    texts = [(r["n_words"], Counter({(t, e, bool(q), bool(c)): n for t, e, q, c, n in r["hits"]})) for r in rows]
    label, weight = np.array([r["label"] for r in rows], float), np.array([r["weight"] for r in rows], float)
    return _fit(terms, texts, label, weight)


def _fit(terms: list[Term], texts: list[tuple[int, Counter]], label: np.ndarray, weight: np.ndarray) -> Model:
    # A term counts by how much oftener it stands among the words of toxic texts; misspellings are judged apart from it.
    words, seen = [1.0, 1.0], {}
    for (n, hits), k in zip(texts, label):
        words[int(k)] += n
        for (term, edits, _, _), count in hits.items():
            seen.setdefault((term, edits), [0.5, 0.5])[int(k)] += count
    weights = {k: float(np.log(toxic / words[1] * words[0] / clean)) for k, (clean, toxic) in seen.items()}
    weights = {k: w for k, w in weights.items() if w > 1}
    # Misspellings that the sample doesn't hold count half as much as the term.
    for i, term in enumerate(terms):
        for edits in range(1, allowed_edits(term.text) + 1):
            if (i, edits) not in seen:
                weights[i, edits] = weights.get((i, 0), 0.0) / 2

    x = np.array([_features(n, hits, weights) for n, hits in texts]).reshape(-1, 5)
    center = x.mean(axis=0) if len(x) else np.zeros(5)
    scale = np.maximum(x.std(axis=0), 1e-3) if len(x) else np.ones(5)
    x = np.column_stack([(x - center) / scale, np.ones(len(x))])
    ridge = np.diag([0.1] * 5 + [1e-3])
    beta = np.zeros(6)
    for _ in range(50):  # Newton's method
        p = 1 / (1 + np.exp(-np.clip(x @ beta, -30, 30)))
        step = np.linalg.solve((x * (weight * p * (1 - p))[:, None]).T @ x + ridge, x.T @ (weight * (label - p)) - ridge @ beta)
        beta += step
        if np.abs(step).max() < 1e-8:
            break
    return Model(terms, weights, center, scale, beta[:5], float(beta[5]))


def toxicity_of(text: str, model: Model) -> Column:
    """The toxicity of a text column, from 0 to 1. Null counts as empty; every text gets a score."""

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        automaton = hold(("lexicon", tuple(model.terms)), lambda: LexiconAutomaton(model.terms))
        return pd.Series([model.score(*find_hits(t or "", automaton)) for t in texts], dtype=float)

    return score(F.col(text))
