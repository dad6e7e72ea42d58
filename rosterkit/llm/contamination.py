"""Finds documents that hold benchmark items, also with other numbers, names or units.

Texts become templates: numbers, names and units turn into typed placeholders and
everything else into lower-case words. Every window of five template tokens of a
document is looked up among the windows of all items. A document holds an item if
it has at least ``SHARE`` percent of the item's windows, and if within each
passage the placeholders are filled consistently: the same number, name or unit of
the item always stands for the same one in the document.

A capitalised word that begins a sentence may be a name or not, so texts are read
both ways. Items with few windows are also looked up word for word. Such an item may
be an everyday phrase, so those that many documents hold are marked as common.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rosterkit.llm.words import shingles
from rosterkit.llm.workers import hold, ship, tidy
from rosterkit.session import checkpoint_root

WINDOW = 5
SHARE = 80  # percent
# A window counts if at least this many of its tokens are words, not placeholders.
LITERAL = 2
# Items with fewer windows than this are also looked up word for word.
FEW = 5
# Such an item is common if several documents hold it, and more than this part of all documents.
COMMON = 1e-4
# Readings of a text: words that begin sentences are plain words, or names; from EXACT on, runs of (reading - EXACT) tokens as they stand.
PLAIN, NAMES, EXACT = 0, 1, 2
# Bits of the screen that documents' windows pass before they are joined with items.
SCREEN_BITS = 1 << 25
# Texts that are compared with the screen at a time; one with more than LONG tokens ends its group.
TOGETHER, LONG = 50, 20_000
# Tokens whose codes a worker remembers.
KNOWN_TOKENS = 200_000

UNITS = frozenset(
    "mm cm m km inch inches foot feet ft yard yards mile miles mg g kg gram grams kilogram kilograms ton tons tonne tonnes oz ounce ounces "
    "lb lbs pound pounds ml l liter liters litre litres gallon gallons second seconds minute minutes hour hours day days week weeks month months "
    "year years percent degree degrees dollar dollars euro euros cent cents mph kmh volt volts watt watts".split())
_TOKEN = re.compile(r"\d+(?:[.,:/]\d+)*|[^\W\d_]+|[.!?\n]")
_WORD, _NUMBER, _TITLE, _STOP, _UNIT = range(5)
_SLOT = np.array([0, 0xA1, 0xB2, 0, 0xC3], np.uint64)  # a placeholder's code by the kind of its token


class _Codes(dict):
    """Tokens' codes: a hash of the lower-case form with the token's kind in the lowest bits."""

    def __missing__(self, token: str) -> int:
        if token[0].isdigit():
            kind = _NUMBER
        elif token in ".!?\n":
            kind = _STOP
        elif token.lower() in UNITS:
            kind = _UNIT
        else:
            kind = _TITLE if token.istitle() and len(token) > 1 else _WORD
        h = int.from_bytes(_digest(token.lower()), "little") << 3 & 0x7FFFFFFFFFFFFFFF | kind
        if len(self) < KNOWN_TOKENS:
            self[token] = h
        return h


def _digest(token: str) -> bytes:
    return blake2b(token.encode("utf-8", "replace"), digest_size=8).digest()


def _template(raw: np.ndarray, reading: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Template codes, which of them are placeholders, their tokens' numbers, and which are capitalised and begin a sentence."""
    kind = (raw & np.uint64(7)).astype(np.int64)
    if reading >= EXACT:
        keep = np.flatnonzero(kind != _STOP)
        return (raw[keep] >> np.uint64(3)) + np.uint64(reading), np.zeros(len(keep), bool), keep, np.zeros(len(keep), bool)
    before = np.concatenate([[_STOP], kind[:-1]])[:len(kind)]
    # A capitalised word is a name unless it begins a sentence; a unit is one only after a number.
    begins = (kind == _TITLE) & (before == _STOP)
    name = (kind == _TITLE) & (~begins | (reading == NAMES))
    slot = name | (kind == _NUMBER) | (kind == _UNIT) & (before == _NUMBER)
    keep = np.flatnonzero((kind != _STOP) & ~(name & np.concatenate([[False], name[:-1]])[:len(name)]))
    codes = np.where(slot, _SLOT[kind], raw >> np.uint64(3))[keep]
    return codes, slot[keep], keep, begins[keep]


def _find_windows(raw: np.ndarray, owner: np.ndarray, reading: int, passed: np.ndarray | None) -> Iterator[tuple[int, int, int, list[int]]]:
    """Windows of texts that stand one after the other: ``(text, at, window, tokens of its placeholders)``.

    Each text begins with a stop; ``owner`` has the text of every token. A text
    shorter than a window has itself as its only one, except in exact readings.
    """
    codes, slot, where, begins = _template(raw, reading)
    width, text = reading - EXACT if reading >= EXACT else WINDOW, owner[where]
    if not len(codes):
        return
    first = np.flatnonzero(np.concatenate([[True], text[1:] != text[:-1]]))
    lengths = np.diff(np.append(first, len(text)))
    if reading < EXACT and len(first) > 1:
        for i in text[first[lengths < width]]:
            yield from _find_windows(raw[owner == i], owner[owner == i], reading, passed)
    size = min(width, len(codes))
    if size < width and (reading >= EXACT or len(first) > 1):
        return
    keys = shingles(codes, width)
    literal = np.concatenate([[0], np.cumsum(~slot)])
    good = literal[size:] - literal[:-size] >= (min(LITERAL, size) if reading < EXACT else 0)
    good &= text[size - 1:] == text[:len(text) - size + 1]
    if passed is not None:
        bit = (keys % np.uint64(SCREEN_BITS)).astype(np.int64)
        good &= (passed[bit >> 3] >> (bit & 7) & 1).astype(bool)
        if reading == NAMES:  # the others are the same as in the plain reading
            starts = np.concatenate([[0], np.cumsum(begins)])
            good &= starts[size:] > starts[:-size]
    at = np.flatnonzero(good)
    if reading >= EXACT:  # no placeholders to compare, so one place of each is enough
        at = at[np.unique(np.stack([text[at].astype(np.uint64), keys[at]]), axis=1, return_index=True)[1]] if len(at) else at
    start = np.repeat(first, lengths)
    for k in at.tolist():
        yield int(text[k]), k - int(start[k]), keys[k], [int(where[j]) for j in range(k, k + size) if slot[j]]


def _windows(id_name: str, screen=None, exact: tuple[int, ...] = ()):
    """Windows of texts as rows ``(id, reading, at, window, slots)``.

    With a screen, these are documents: only windows that pass it are given, and
    exact ones of the readings ``exact``, each once. Items get all their readings.
    """
    def windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = hold("template codes", _Codes)
        passed = np.frombuffer(screen.value, np.uint8) if screen else None
        # Items are read one by one, since their number of windows decides on further readings.
        together = TOGETHER if screen else 1
        for batch in batches:
            texts, rows = [], []
            for i, text in enumerate(batch["text"]):
                texts.append(["\n", *_TOKEN.findall(text.as_py() or "")])
                if len(texts) < together and len(texts[-1]) < LONG and i + 1 < batch.num_rows:
                    continue
                tokens = [t for found in texts for t in found]
                raw = np.fromiter(map(known.__getitem__, tokens), np.int64, len(tokens)).astype(np.uint64)
                owner = np.repeat(np.arange(i + 1 - len(texts), i + 1), [len(t) for t in texts])
                todo, fewest = [PLAIN, NAMES, *exact], WINDOW
                for reading in todo:
                    found = list(_find_windows(raw, owner, reading, passed))
                    rows += [(batch[id_name][t].as_py(), reading, at, int(key.astype(np.int64)), [tokens[j].lower() for j in slots])
                             for t, at, key, slots in found]
                    if not screen and reading < EXACT:
                        fewest = min(fewest, len(found))
                        words = int(((raw & np.uint64(7)) != _STOP).sum())
                        if reading == NAMES and fewest < FEW and words:
                            todo.append(EXACT + min(WINDOW, words))
                texts = []
            columns = zip(*rows) if rows else [[]] * 5
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.int32(), pa.int32(), pa.int64(), pa.list_(pa.string())))],
                names=["id", "reading", "at", "window", "slots"])
    return windows


_WINDOWS = "id long, reading int, at int, window long, slots array<string>"


def find_contamination(docs: DataFrame, items: DataFrame, share: int = SHARE) -> DataFrame:
    """Documents that hold benchmark items: ``doc_id, item_id, n_windows, share, reworded, common``.

    ``docs`` has ``doc_id, text``, ``items`` has ``item_id, text``; other columns
    are ignored. ``n_windows`` counts the item's distinct windows, ``share`` is
    the part of them found, and ``reworded`` tells that a number, name or unit
    differs. An item shorter than a window matches where its words and numbers
    stand in the same order, or a text of the same template. ``common`` marks everyday
    phrases: items with few windows that more than one document and more than a part
    ``COMMON`` of all documents hold. Null and empty texts match nothing. Repeated rows
    count once. Clean documents have no row.

    The screen is a bitmap of fixed size, whatever the number of items; what
    passes it is compared exactly by joins. A document that holds enough of an item has
    at least one of the item's rarest windows, so only those look for pairs. A phrase
    that many items share is compared within these pairs alone.
    """
    spark = docs.sparkSession
    checkpoint_root(spark)
    ship(spark)
    items = items.select("item_id", "text").mapInArrow(tidy(_windows("item_id")), _WINDOWS).dropDuplicates(["id", "reading", "window"]).withColumnRenamed("id", "item_id").checkpoint()
    bit = F.col("window").bitwiseAND(F.lit(SCREEN_BITS - 1)).cast("int")
    bytes_ = items.select(bit.alias("b")).groupBy((F.col("b") / 8).cast("int").alias("at")).agg(F.bit_or(F.expr("shiftleft(1, b % 8)")).alias("v")).collect()
    screen = np.zeros(SCREEN_BITS // 8, np.uint8)
    for r in bytes_:
        screen[r["at"]] = r["v"]
    screen = spark.sparkContext.broadcast(screen.tobytes())

    exact = tuple(r["reading"] for r in items.where(F.col("reading") >= EXACT).select("reading").distinct().collect())
    met = docs.select("doc_id", "text").mapInArrow(tidy(_windows("doc_id", screen, exact)), _WINDOWS).withColumnRenamed("id", "doc_id").drop("reading").checkpoint()
    sizes = items.groupBy("item_id", "reading").agg(F.count(F.lit(1)).alias("n_windows")).checkpoint()
    rarest = Window.partitionBy("item_id", "reading").orderBy("held_by", "window")
    rare = (
        items.join(items.groupBy("window").agg(F.count(F.lit(1)).alias("held_by")), "window").join(sizes, ["item_id", "reading"])
        .withColumn("place", F.row_number().over(rarest)).where(100 * (F.col("place") - 1) <= (100 - share) * F.col("n_windows"))
    )
    candidates = met.select("doc_id", "window").distinct().join(rare.select("item_id", "reading", "window"), "window").select("doc_id", "item_id", "reading").distinct()
    theirs = items.select("item_id", "reading", "window", F.col("at").alias("item_at"), F.col("slots").alias("item_slots"))
    pairs = met.join(candidates.join(theirs, ["item_id", "reading"]), ["doc_id", "window"])
    # One passage keeps the distance between its places in the document and in the item.
    passages = pairs.groupBy("doc_id", "item_id", "reading", (F.col("at") - F.col("item_at")).alias("shift")).agg(
        F.collect_set("item_at").alias("found"),
        F.array_distinct(F.flatten(F.collect_set(F.arrays_zip(F.col("item_slots").alias("item"), F.col("slots").alias("doc"))))).alias("filled"))
    filled = F.col("filled")
    consistent = passages.where(F.size(F.array_distinct(F.transform(filled, lambda s: s["item"]))) == F.size(filled))
    found = consistent.groupBy("doc_id", "item_id", "reading").agg(
        F.size(F.array_distinct(F.flatten(F.collect_set("found")))).alias("n_found"),
        F.max(F.exists("filled", lambda s: s["item"] != s["doc"])).alias("reworded"))
    held = found.join(sizes, ["item_id", "reading"]).where(100 * F.col("n_found") >= share * F.col("n_windows"))
    first = held.groupBy("doc_id", "item_id").agg(F.min(F.struct("reading", "n_windows", "n_found", "reworded")).alias("r"))
    found = first.select("doc_id", "item_id", "r.n_windows", (F.col("r.n_found") / F.col("r.n_windows")).alias("share"), "r.reworded").checkpoint()
    short = items.where(F.col("reading") >= EXACT).select("item_id").distinct()
    common = found.join(short, "item_id", "left_semi").groupBy("item_id").count().where(
        (F.col("count") > 1) & (F.col("count") > COMMON * docs.count())).select("item_id", F.lit(True).alias("common"))
    return found.join(common, "item_id", "left").select(*found.columns, F.coalesce("common", F.lit(False)).alias("common"))
