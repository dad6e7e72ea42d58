"""Identifies languages by cross-parsing texts against labelled samples.

A text is parsed greedily into the longest phrases that occur in a language's
sample; text in that language needs few of them (Ziv and Merhav's
cross-parsing estimate of relative entropy). The substrings of each sample are
held in a suffix automaton, so a parse is one walk: follow arcs while they
exist, then start a new phrase. Phrase counts are divided by what labelled text
of the language itself needs, and the language with the fewest wins.

Only the samples travel to the workers. Each builds the automata once, as one
table, and walks many pieces of text side by side.
"""

from __future__ import annotations

import sys
from collections import Counter, defaultdict
from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rosterkit.llm.workers import hold, ship

# Labelled excerpts a language learns from at most, and their length in characters.
EXCERPTS = 50
EXCERPT_CHARS = 500
# Every fifth excerpt is kept out of the automata to measure the phrases a language needs.
MEASURED = 5
# Letters with an arc column of their own; rarer ones share the rest by code point.
OWN_LETTERS, SHARED_LETTERS = 80, 16
# Texts are walked in pieces of this many characters, so that a long one takes no longer.
PIECE = 1024
UNDETERMINED = "und"


class Samples(NamedTuple):
    """Labelled excerpts: ``((language, (text, ...)), ...)``."""

    excerpts: tuple[tuple[str, tuple[str, ...]], ...]


def learn(labelled: DataFrame, excerpts: int = EXCERPTS, chars: int = EXCERPT_CHARS) -> Samples:
    """Draws excerpts from rows ``(text, lang)``; rows with a null in either are ignored.

    The sample is bounded: per language about ``excerpts`` texts, chosen by their
    hash, and ``chars`` characters from a place that the hash picks. Copies count
    once. The same rows give the same sample, however they are distributed.
    """
    known = labelled.where(F.col("text").isNotNull() & F.col("lang").isNotNull()).select("text", "lang")
    counts = {r["lang"]: r["count"] for r in known.groupBy("lang").agg(F.count_distinct(F.xxhash64("text")).alias("count")).collect()}
    if not counts:
        return Samples(())
    share = F.create_map(*(F.lit(x) for lang, n in counts.items() for x in (lang, min(1.0, 1.5 * excerpts / n))))
    h = F.xxhash64("text")
    draw = F.pmod(h, F.lit(1_000_003)) / 1_000_003.0
    start = F.pmod(F.shiftright(h, 20), F.greatest(F.length("text") - chars, F.lit(1))).cast("int") + 1
    rows = known.where(draw < share[F.col("lang")]).select("lang", h.alias("h"), F.substr("text", start, F.lit(chars)).alias("t")).distinct().collect()
    by = defaultdict(list)
    for r in sorted(rows, key=lambda r: (r["h"] % 1_000_003, r["h"])):
        if len(by[r["lang"]]) < excerpts:
            by[r["lang"]].append(r["t"])
    return Samples(tuple((lang, tuple(by[lang])) for lang in sorted(by)))


@lru_cache(maxsize=1)
def _letters() -> np.ndarray:
    """For every code point its lower-case letter, or 0 where it is no letter."""
    table = np.zeros(sys.maxunicode + 1, np.uint32)
    for cp in range(sys.maxunicode + 1):
        c = chr(cp)
        if c.isalpha():
            low = c.lower()
            table[cp] = ord(low) if len(low) == 1 else cp
    return table


def _fold(text: str) -> np.ndarray:
    """The text's lower-case letters as code points; whatever lies between words is one 0."""
    letters = _letters()[np.frombuffer(text.encode("utf-32-le", "replace"), np.uint32)]
    keep = letters != 0
    keep[1:] |= letters[:-1] != 0
    return letters[keep]


def _automaton(codes: list[int]) -> list[dict[int, int]]:
    """Arcs of the suffix automaton of a sequence: every path from state 0 is one of its substrings."""
    arcs, link, length, last = [{}], [-1], [0], 0
    for c in codes:
        state = len(arcs)
        arcs.append({})
        length.append(length[last] + 1)
        link.append(0)
        p = last
        while p >= 0 and c not in arcs[p]:
            arcs[p][c] = state
            p = link[p]
        if p >= 0:
            q = arcs[p][c]
            if length[q] == length[p] + 1:
                link[state] = q
            else:
                copy = len(arcs)
                arcs.append(dict(arcs[q]))
                length.append(length[p] + 1)
                link.append(link[q])
                link[q] = link[state] = copy
                while p >= 0 and arcs[p].get(c) == q:
                    arcs[p][c] = copy
                    p = link[p]
        last = state
    return arcs


class _Parser:
    """The automata of all languages as one table of ``next row * 4 + phrases ended``."""

    def __init__(self, samples: Samples):
        self.languages = [lang for lang, _ in samples.excerpts]
        folded = [[_fold(t) for t in texts] for _, texts in samples.excerpts]
        seen = Counter(int(c) for texts in folded for t in texts for c in t if c)
        self.column = np.zeros(sys.maxunicode + 1, np.uint8)
        self.column[1:] = 1 + OWN_LETTERS + np.arange(1, sys.maxunicode + 1) % SHARED_LETTERS
        own = sorted(sorted(seen), key=lambda c: -seen[c])[:OWN_LETTERS]
        self.column[own] = np.arange(1, len(own) + 1)
        used = np.unique(self.column)
        self.column = np.searchsorted(used, self.column).astype(np.uint8)
        self.width = len(used) + 1  # the last column pads short pieces

        tables, self.first, at = [], [], 0
        for texts in folded:
            learnt = [t for i, t in enumerate(texts) if len(texts) < MEASURED or i % MEASURED]
            codes = self.column[np.concatenate([np.append(t, 0) for t in learnt])].tolist()
            arcs = _automaton(codes)
            kind = np.int32 if 16 * len(codes) * self.width * len(folded) < 2**31 else np.int64  # fewer than two states a character
            root = np.full(self.width, at * self.width * 4 + 1, kind)
            for c, to in arcs[0].items():
                root[c] += (to * self.width) * 4
            table = np.tile(root, (len(arcs), 1))  # where an arc is missing a phrase ends and the next begins
            for s, out in enumerate(arcs):
                if out:
                    table[s, list(out)] = (np.fromiter(out.values(), kind, len(out)) + kind(at)) * self.width * 4
            table[:, -1] = (np.arange(len(arcs)) + at) * self.width * 4
            del arcs
            tables.append(table)
            self.first.append(at * self.width)
            at += len(table)
        self.table = np.concatenate(tables).ravel()
        self.first = np.array(self.first, self.table.dtype)
        self.needed = np.ones(len(folded))
        needed = np.array([self._own_rate(i, texts) for i, texts in enumerate(folded)])
        self.needed = np.where(np.isnan(needed), np.nanmean(needed) if not np.isnan(needed).all() else 1.0, needed)

    def _own_rate(self, i: int, texts: list[np.ndarray]) -> float:
        kept = [t for k, t in enumerate(texts) if len(texts) >= MEASURED and k % MEASURED == 0 and len(t)]
        return float(self.phrases(kept)[:, i].sum() / sum(map(len, kept))) if kept else float("nan")

    def phrases(self, folded: list[np.ndarray]) -> np.ndarray:
        """Phrases that each text needs in each language."""
        pieces = np.array([-(-len(t) // PIECE) for t in folded])
        lanes = np.full((int(pieces.sum()), PIECE), self.width - 1, np.uint8)
        at = 0
        for t, n in zip(folded, pieces):
            lanes[at:at + n].reshape(-1)[:len(t)] = self.column[t]
            at += n
        order = np.argsort([-min(PIECE, len(t) - k * PIECE) for t, n in zip(folded, pieces) for k in range(n)], kind="stable")
        steps = np.ascontiguousarray(lanes[order].T)
        live = (steps != self.width - 1).sum(axis=1)
        state = np.repeat(self.first[:, None], len(order), axis=1)
        count = np.ones(state.shape, np.int32)  # the phrase that the end cuts off counts too
        for codes, n in zip(steps, live):
            if not n:
                break
            to = self.table[state[:, :n] + codes[:n]]
            count[:, :n] += to & 3
            state[:, :n] = to >> 2
        by_piece = np.empty_like(count)
        by_piece[:, order] = count
        sums = np.concatenate([np.zeros((len(self.first), 1), np.int64), by_piece.cumsum(axis=1, dtype=np.int64)], axis=1)
        ends = pieces.cumsum()
        return (sums[:, ends] - sums[:, ends - pieces]).T

    def predict(self, texts: list[str | None]) -> list[dict]:
        folded = [_fold(t or "") for t in texts]
        counts = self.phrases(folded) / self.needed
        best = counts.argmin(axis=1)
        low = counts[np.arange(len(best)), best]
        counts[np.arange(len(best)), best] = np.inf
        second = counts.min(axis=1)
        score = np.where(np.isinf(second), 1.0, 1 - low / np.maximum(low + second, 1e-9))
        return [{"lang": self.languages[b], "score": float(s)} if t.any() else {"lang": UNDETERMINED, "score": 0.0}
                for t, b, s in zip(folded, best, score)]


def _runs(texts: pa.Array, chars: int = 1_000_000) -> Iterator[list[str | None]]:
    """Parts of a column with about so many characters, so that little is held at a time."""
    run, size = [], 0
    for t in texts:
        run.append(t.as_py())
        size += len(run[-1] or "")
        if size >= chars:
            yield run
            run, size = [], 0
    if run:
        yield run


def language_of(text: Column | str, samples: Samples) -> Column:
    """A struct ``(lang, score)`` for whole texts.

    ``lang`` is the language of ``samples`` that needs the fewest phrases; the
    first by name wins a tie. ``score`` compares it with the runner-up: 0.5 is a
    tie, 1 a language without rivals. A text that is null or has no letter, and
    every text if there are no samples, gives ``und`` with score 0.
    """

    def predict(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        kind = pa.struct([("lang", pa.string()), ("score", pa.float64())])
        for batch in batches:
            out = []
            for run in _runs(batch):
                out += hold(samples, lambda: _Parser(samples)).predict(run) if samples.excerpts else [{"lang": UNDETERMINED, "score": 0.0}] * len(run)
            yield pa.array(out, kind)

    # Type hints are given as objects so that Spark can read them.
    predict.__annotations__ = {"batches": Iterator[pa.Array], "return": Iterator[pa.Array]}
    ship(SparkSession.active())
    return F.arrow_udf(predict, "lang string, score double")(text)
