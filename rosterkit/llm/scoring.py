"""Scores texts with a smoothed language model held as a weighted backoff automaton.

The automaton's arcs are the n-grams of training texts, up to ``ORDER`` words long
(see ``automaton``). The probabilities of all words after a state add up to one.
Without any context they are the add-one smoothed counts; all words that training
has not seen share one place in the vocabulary.

The model grows with the corpus and is never held in one place. Texts are dealt
into blocks. Each block sends the counts of its own n-grams in parts, by their
hash; each part adds up the counts of all blocks and answers only where other
blocks have met a block's n-grams too. A block then builds the automaton of its own
n-grams and reads its texts with it.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rosterkit.llm.automaton import Automaton, before
from rosterkit.llm.mixing import word_count
from rosterkit.llm.words import scramble, slices, word_hashes
from rosterkit.llm.workers import release, ship

BLOCK_BYTES = 16 << 20
ORDER = 3  # words of an n-gram
# A shorter context's probabilities weigh as much as this many observations.
PRIOR = 256.0

# An n-gram shares its hash with another one less often than once in 2 ** SPARE_BITS; words have WORD_BITS.
SPARE_BITS, WORD_BITS = 20, 63

_END = np.uint64(0x9E3779B97F4A7C15)  # the token after a text's last word


def _ngrams(texts: pa.Array, bits: int) -> tuple[list[np.ndarray], np.ndarray]:
    """Hashes of the n-grams that end at each token, for every order, and each text's first token.

    A text begins as if ends stood before it.
    """
    words, first = [np.zeros(0, np.uint64)], [0]
    for _, part in slices(texts):
        hashes, _, _, _, at = word_hashes(part)
        words.append(hashes)
        first.extend((at[1:] + first[-1]).tolist())
    first = np.array(first)
    tokens = gram = np.insert(np.concatenate(words), first[1:], _END)
    first += np.arange(len(first))
    grams = [tokens >> np.uint64(64 - WORD_BITS)]
    while len(grams) < ORDER:
        gram = scramble(before(gram, first, _END) * np.uint64(3) + tokens)
        grams.append(gram >> np.uint64(64 - bits))
    return grams, first


def _learnt(texts: pa.Table, first: np.ndarray) -> np.ndarray:
    return np.repeat(texts["learn"].to_numpy(zero_copy_only=False).astype(bool), np.diff(first))


def _pack(keys: np.ndarray, counts: np.ndarray) -> bytes:
    """Sorted keys as differences, and their counts: all lowest bytes, then the next ones, and so on."""
    both = np.concatenate([np.diff(keys, prepend=np.uint64(0)), counts.astype(np.uint64)])
    return pa.compress(both.view(np.uint8).reshape(2, -1, 8).transpose(0, 2, 1).tobytes(), "zstd", asbytes=True)


def _unpack(data: bytes, n: int) -> tuple[np.ndarray, np.ndarray]:
    planes = np.frombuffer(pa.decompress(data, 16 * n, "zstd", asbytes=True), np.uint8).reshape(2, 8, n)
    steps, counts = np.ascontiguousarray(planes.transpose(0, 2, 1)).view(np.uint64).reshape(2, n)
    return np.cumsum(steps, dtype=np.uint64), counts.astype(np.int64)


_ASKED = pa.schema([("part", pa.int32()), ("block", pa.int32()), ("n", pa.int32()), ("counts", pa.binary())])
_ANSWERED = pa.schema([("block", pa.int32()), ("part", pa.int32()), ("distinct", pa.int64()), ("asked", pa.int32()), ("n", pa.int32()), ("counts", pa.binary())])


def _part_ends(keys: np.ndarray, parts: int, bits: int) -> np.ndarray:
    """Where each part begins in sorted keys, and the end of the last."""
    return np.searchsorted((keys >> np.uint64(bits - 32)) * np.uint64(parts) >> np.uint64(32), np.arange(parts + 1, dtype=np.uint64))


def _ask(parts: int, bits: int):
    """A block's n-grams and their counts; part ``p`` of order ``n`` has the number ``(n - 1) * parts + p``."""
    def ask(key: tuple, texts: pa.Table) -> pa.Table:
        release()
        grams, first = _ngrams(texts["text"].combine_chunks(), bits)
        learnt, rows = _learnt(texts, first).astype(np.uint64), []
        for order, of_order in enumerate(grams):
            marked = np.sort(of_order << np.uint64(1) | learnt)
            keys = marked >> np.uint64(1)
            start = np.flatnonzero(np.append(True, keys[1:] != keys[:-1]))
            keys, counts = keys[start], np.add.reduceat(marked & np.uint64(1), start)
            ends = _part_ends(keys, parts, bits if order else WORD_BITS)
            for p in np.flatnonzero(np.diff(ends)).tolist():
                mine = slice(ends[p], ends[p + 1])
                rows.append({"part": order * parts + p, "block": key[0].as_py(), "n": ends[p + 1] - ends[p], "counts": _pack(keys[mine], counts[mine])})
        return pa.Table.from_pylist(rows, _ASKED)
    return ask


def _answer(parts: int, blocks: int):
    """Adds up a part's counts; a block hears the places of its n-grams whose total differs from its own count."""
    def answer(key: tuple, asked: pa.Table) -> pa.Table:
        release()
        part = key[0].as_py()
        found = [_unpack(c.as_py(), n.as_py()) for c, n in zip(asked["counts"], asked["n"])]
        ends = np.cumsum([0, *(len(keys) for keys, _ in found)])
        _, number = np.unique(np.concatenate([keys for keys, _ in found]), return_inverse=True)
        totals = np.bincount(number, np.concatenate([counts for _, counts in found])).astype(np.int64)
        rows = []
        if part < parts:  # every block needs the size of the vocabulary, also of parts in which it has no word
            rows = [{"block": b, "part": part, "distinct": int((totals > 0).sum()), "asked": 0, "n": 0, "counts": None} for b in range(blocks)]
        for block, (keys, counts), start, end in zip(asked["block"].to_pylist(), found, ends, ends[1:]):
            total = totals[number[start:end]]
            other = np.flatnonzero(total != counts)
            if len(other):
                rows.append({"block": block, "part": part, "distinct": 0, "asked": len(keys), "n": len(other), "counts": _pack(other.astype(np.uint64), total[other])})
        return pa.Table.from_pylist(rows, _ANSWERED)
    return answer


def _score(tokens: int, texts_learnt: int, parts: int, bits: int):
    def score(key: tuple, texts: pa.Table, answers: pa.Table) -> pa.Table:
        kind = pa.schema([("doc_id", pa.int64()), ("held_out", pa.bool_()), ("n_tokens", pa.int64()), ("n_known", pa.int64()),
                          ("train_tokens", pa.int64()), ("base_score", pa.float64()), ("score", pa.float64())])
        if not texts.num_rows:
            return kind.empty_table()
        release()
        grams, first = _ngrams(texts["text"].combine_chunks(), bits)
        learnt = _learnt(texts, first)
        part, vocabulary = answers["part"].to_numpy(), sum(answers["distinct"].to_pylist()) + 1
        per_text = lambda values: np.add.reduceat(values, first[:-1])
        numbers, totals = [], []
        while grams:
            order = len(numbers)
            known, number = np.unique(grams.pop(0), return_inverse=True)
            counts = np.bincount(number[learnt], minlength=len(known))
            ends = _part_ends(known, parts, bits if order else WORD_BITS)
            for row in np.flatnonzero((part // parts == order) & (answers["n"].to_numpy() > 0)).tolist():
                start, end = ends[part[row] % parts:][:2]
                if end - start != answers["asked"][row].as_py():
                    raise RuntimeError("a block's texts changed between two reads of the corpus")
                places, total = _unpack(answers["counts"][row].as_py(), answers["n"][row].as_py())
                counts[start + places.astype(np.int64)] = total
            numbers.append(number.astype(np.int32))
            del known, number
            totals.append(counts)
        rare = 1 / (tokens + vocabulary)
        seen = totals[0][numbers[0]]
        n_known, base = per_text((seen > 0).astype(np.int64)), per_text(np.log10((seen + 1) * rare))
        chance = Automaton(numbers, totals, first, texts_learnt, rare, PRIOR).walk(numbers[0], first)
        held_out = [not x for x in texts["learn"].to_pylist()]
        return pa.table([texts["doc_id"], pa.array(held_out), pa.array(np.diff(first)), pa.array(n_known),
                         pa.array(np.full(len(held_out), tokens)), pa.array(base), pa.array(per_text(chance))], schema=kind)
    return score


def score_texts(docs: DataFrame, learn, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Scores every text: ``doc_id, held_out, n_tokens, n_known, train_tokens, base_score, score``.

    ``docs`` has ``doc_id`` and ``text``; other columns are ignored. The model
    learns from rows where the column ``learn`` is true. Tokens are runs without
    ASCII white space, A-Z lower-cased, and one end per text. ``n_known`` counts
    tokens seen in training. ``base_score`` is the text's log10-probability under
    add-one smoothed token counts, ``score`` that of the automaton. A null text
    counts as empty and has the end alone. An empty table gives no rows.
    """
    ship(docs.sparkSession)
    rows = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"), F.coalesce(learn, F.lit(False)).alias("learn"))
    size, tokens, texts = rows.agg(
        F.sum(F.octet_length("text")), F.sum(F.when(F.col("learn"), word_count(F.col("text")) + 1)), F.count_if("learn")).first()
    blocks = max(1, -(-(size or 0) // block_bytes))
    rows = rows.withColumn("block", F.pmod(F.xxhash64("doc_id"), F.lit(blocks)).cast("int"))
    bits = min(WORD_BITS, max(32, (size or 0).bit_length() + SPARE_BITS))
    asked = rows.groupBy("block").applyInArrow(_ask(blocks, bits), "part int, block int, n int, counts binary")
    answers = asked.groupBy("part").applyInArrow(_answer(blocks, blocks), "block int, part int, distinct long, asked int, n int, counts binary")
    return rows.groupBy("block").cogroup(answers.groupBy("block")).applyInArrow(
        _score(tokens or 0, texts, blocks, bits),
        "doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double")
