"""Aligns the tokens of two tokenizers that cut the same text differently.

Both tokenizers' tokens cover the same bytes. Where tokens of both end at the same
byte, the text is cut into groups; tokens whose bytes overlap are linked.

1. Texts are shuffled whole, so that equal ones meet: each distinct text is encoded
   and aligned once, and its multiplicity weighs what it adds to the counts.
2. Texts are kept in blocks of a few megabytes. A block names each of its id pairs
   once, so a pair that every text holds still has only one row a block, both when
   the documents are counted and when the blocks ask for the counts.
3. Each block's texts are measured by its counts, and the measures are joined to the
   documents by the text's digest.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from pathlib import Path
from uuid import uuid4

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rosterkit.llm.workers import hold, ship
from rosterkit.session import checkpoint_root

# Bytes of text after which a block or a slice of texts ends.
BLOCK_BYTES, SLICE_BYTES = 16 << 20, 1 << 20
COUNTS = ["n_a", "n_b", "n_groups", "n_links"]
ALIGNED = "block long, digest string, n_docs long, " + ", ".join(f"{c} long" for c in COUNTS) + ", groups_sha256 string, pairs binary, counts binary"


def byte_of_symbol() -> dict[str, int]:
    """The byte behind each symbol of a byte-level vocabulary: printable bytes stand for themselves, others follow from 256 on."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}


class Aligner:
    """Encodes texts with a byte-level tokenizer (A) and a piece tokenizer (B) and links their tokens."""

    def __init__(self, definition: str, model: bytes):
        # Spark runs a worker per core already.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from sentencepiece import SentencePieceProcessor
        from tokenizers import Tokenizer

        self.a, self.b = Tokenizer.from_str(definition), SentencePieceProcessor(model_proto=model)
        self.a.encode_special_tokens = True
        symbols = byte_of_symbol()
        names = {i: t for t, i in self.a.get_vocab().items()}
        self.bytes_a = [bytes(symbols.get(c, 0x3F) for c in names.get(i, "")) for i in range(max(names) + 1)]
        self.bytes_b = [
            bytes([int(p[3:5], 16)]) if self.b.is_byte(i) else p.replace("▁", " ").encode()
            for i, p in enumerate(self.b.id_to_piece(list(range(self.b.get_piece_size()))))]
        self.size_b = len(self.bytes_b)
        self.lengths_a, self.lengths_b = (np.array([len(x) for x in t], np.int64) for t in (self.bytes_a, self.bytes_b))
        # Each id in print with what follows it: "," within a group, else "|" after A's ids and ";" after B's.
        self.printed = [f"{i}{end}".encode() for n, last in ((len(self.bytes_a), "|"), (self.size_b, ";")) for i in range(n) for end in (",", last)]

    def encode(self, texts: list[str]) -> list[tuple[list[int], list[int]]]:
        """Both tokenizers' ids of each text; none where their bytes differ from a space and the text."""
        out = []
        spaced = [" " + t for t in texts]
        for text, a, b in zip(spaced, self.a.encode_batch_fast(spaced, add_special_tokens=False), self.b.encode(texts, num_threads=1)):
            whole, a = text.encode(), a.ids
            same = len(whole) > 1 and b"".join(map(self.bytes_a.__getitem__, a)) == whole == b"".join(map(self.bytes_b.__getitem__, b))
            out.append((a, b) if same else ([], []))
        return out

    def align(self, texts: list[str]) -> tuple[np.ndarray, list[str], np.ndarray, np.ndarray, np.ndarray]:
        """Links all texts at once.

        Returns a row of counts per text, each text's groups in print, and per distinct id pair
        of a text: the text, the pair as ``a * size_b + b``, and how many links it has there.
        """
        ids = self.encode(texts)
        n_a, n_b = (np.array([len(x[side]) for x in ids], np.int64) for side in (0, 1))
        a, b = (np.fromiter((i for x in ids for i in x[side]), np.int64, n.sum()) for side, n in ((0, n_a), (1, n_b)))
        # Both cover the same bytes, so ends are comparable over all texts.
        ends_a, ends_b = self.lengths_a[a].cumsum(), self.lengths_b[b].cumsum()
        cuts = np.intersect1d(ends_a, ends_b, assume_unique=True)
        links = np.union1d(ends_a, ends_b)  # a link ends where one of its tokens does
        first_a, first_b = (np.concatenate([[0], n.cumsum()]) for n in (n_a, n_b))
        text_ends = np.concatenate([[0], ends_a])[first_a]
        per_text = lambda at: np.diff(np.searchsorted(at, text_ends, "right"))
        counts = np.stack([n_a, n_b, per_text(cuts), per_text(links)], axis=1)

        group_a, group_b = np.searchsorted(cuts, ends_a), np.searchsorted(cuts, ends_b)
        order = np.empty(len(a) + len(b), np.int64)
        last = lambda ends, group: (cuts[group] == ends).astype(np.int64)
        order[np.arange(len(a)) + np.searchsorted(group_b, group_a)] = 2 * a + last(ends_a, group_a)
        order[np.arange(len(b)) + np.searchsorted(group_a, group_b, "right")] = 2 * (len(self.bytes_a) + b) + last(ends_b, group_b)
        at = first_a + first_b
        groups = [b"".join(map(self.printed.__getitem__, order[i:j].tolist()))[:-1] for i, j in zip(at[:-1], at[1:])]

        pair = a[np.searchsorted(ends_a, links)] * self.size_b + b[np.searchsorted(ends_b, links)]
        text = np.searchsorted(text_ends[1:], links)
        by = np.lexsort((pair, text))
        pair, text = pair[by], text[by]
        fresh = np.flatnonzero(np.concatenate([[True], (pair[1:] != pair[:-1]) | (text[1:] != text[:-1])])) if len(pair) else np.zeros(0, np.int64)
        return counts, groups, text[fresh], pair[fresh], np.diff(np.append(fresh, len(pair)))


def _pack(numbers: np.ndarray, ascending: bool = False) -> bytes:
    """Compressed 64-bit numbers, as steps if they ascend."""
    return zstandard.compress((np.diff(numbers, prepend=0) if ascending else numbers).astype("<i8").view(np.uint8).reshape(-1, 8).T.tobytes(), 1)


def _unpack(packed: bytes, ascending: bool = False) -> np.ndarray:
    numbers = np.frombuffer(zstandard.decompress(packed), np.uint8).reshape(8, -1).T.copy().view("<i8").ravel()
    return numbers.cumsum() if ascending else numbers


def _merge(pairs: list[np.ndarray], docs: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Distinct pairs with their added-up numbers of documents."""
    if not pairs:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    found, place = np.unique(np.concatenate(pairs), return_inverse=True)
    total = np.zeros(len(found), np.int64)
    np.add.at(total, place, np.concatenate(docs))
    return found, total


def _align_texts(aligner):
    """Rows of texts (with ``digest``) and rows of whole blocks (without), as ``ALIGNED``."""
    from hashlib import sha256

    names = [f.split()[0] for f in ALIGNED.split(", ")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tool = aligner()
        block, size, pairs, docs = TaskContext.get().partitionId() << 32, 0, [], []

        def closed() -> pa.RecordBatch:
            found, total = _merge(pairs, docs)
            row = [block, None, None, None, None, None, None, None, _pack(found, True), _pack(total)]
            return pa.RecordBatch.from_pylist([dict(zip(names, row))], schema)

        schema = pa.schema([(n, pa.string() if n in ("digest", "groups_sha256") else pa.binary() if n in ("pairs", "counts") else pa.int64()) for n in names])
        for batch in batches:
            lengths = batch["size"].to_numpy().cumsum()
            start = 0
            while start < batch.num_rows:
                before = lengths[start - 1] if start else 0
                stop = max(start + 1, int(np.searchsorted(lengths, before + SLICE_BYTES)))
                part = batch.slice(start, stop - start)
                counts, groups, text, pair, links = tool.align(part["text"].to_pylist())
                at = np.searchsorted(text, np.arange(part.num_rows + 1))
                weights = part["n_docs"].to_numpy()
                found, total = _merge([pair], [weights[text]])
                pairs.append(found)
                docs.append(total)
                yield pa.RecordBatch.from_arrays([
                    pa.array(np.full(part.num_rows, block)), part["digest"], part["n_docs"], *map(pa.array, counts.T.copy()),
                    pa.array([sha256(g).hexdigest() if g else "" for g in groups]),
                    pa.array([_pack(pair[i:j], True) for i, j in zip(at[:-1], at[1:])], pa.binary()),
                    pa.array([_pack(links[i:j]) for i, j in zip(at[:-1], at[1:])], pa.binary())], schema=schema)
                size += lengths[stop - 1] - before
                start = stop
                if size >= BLOCK_BYTES:
                    yield closed()
                    block, size, pairs, docs = block + 1, 0, [], []
        if size:
            yield closed()
    return run


def _spread(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows ``block, pair, docs`` of packed blocks."""
    for batch in batches:
        for block, pairs, docs in zip(batch["block"].to_pylist(), batch["pairs"], batch["counts"]):
            pairs, docs = _unpack(pairs.as_py(), True), _unpack(docs.as_py())
            for i in range(0, len(pairs), 1 << 16):
                p = pairs[i:i + (1 << 16)]
                yield pa.RecordBatch.from_arrays([pa.array(np.full(len(p), block)), pa.array(p), pa.array(docs[i:i + len(p)])], names=["block", "pair", "docs"])


def _measure(key, texts: pa.Table, counts: pa.Table) -> pa.Table:
    """Each text's links on their A id's best pair, and the sum of its links' counts."""
    counts = counts.sort_by("pair")
    pair, docs, best = (counts[c].to_numpy() for c in ("pair", "docs", "best"))
    n_best, total = [], []
    for packed, links in zip(texts["pairs"], texts["counts"]):
        at, links = np.searchsorted(pair, _unpack(packed.as_py(), True)), _unpack(links.as_py())
        n_best.append(int(links[best[at]].sum()))
        total.append(int((links * docs[at]).sum()))
    return pa.table([texts["digest"], pa.array(n_best, pa.int64()), pa.array(total, pa.int64())], ["digest", "n_best", "count_sum"])


def align_documents(docs: DataFrame, tokenizer_a: str, model_b: str) -> DataFrame:
    """How two tokenizers' tokens match on every document.

    ``docs`` has ``doc_id`` and ``text``; other columns are ignored. ``tokenizer_a`` is the
    file of a byte-level tokenizer and gets a space before the text, ``model_b`` that of a piece
    tokenizer that adds the space itself. Null and empty texts, and those that a tokenizer
    doesn't give back byte by byte, have no tokens: their numbers are 0 and
    ``groups_sha256`` is empty. Every row counts as a document, repeated rows too.
    An empty table gives no rows.

    Returns ``doc_id``; ``n_a``, ``n_b``, ``n_groups`` and ``n_links`` (overlapping tokens);
    ``n_best``, the links whose id pair is held by as many documents as any pair of its A id;
    ``count_sum``, the documents that hold each link's pair, added up; ``groups_sha256``, a
    digest of all groups as ``a1,a2|b1;a3|b2,b3``.
    """
    spark = docs.sparkSession
    ship(spark)
    folder = f"{checkpoint_root(spark)}/alignment-{uuid4().hex}"
    files = spark.sparkContext.broadcast((Path(tokenizer_a).read_text(encoding="utf-8"), Path(model_b).read_bytes()))

    def aligner() -> Aligner:
        return hold(("aligner", hash(files.value)), lambda: Aligner(*files.value))

    digest = F.sha2("text", 256)
    texts = docs.where("text <> ''").groupBy("text").agg(F.count(F.lit(1)).alias("n_docs")).select(
        "text", "n_docs", digest.alias("digest"), F.octet_length("text").cast("long").alias("size"))
    texts.mapInArrow(_align_texts(aligner), ALIGNED).write.option("compression", "uncompressed").parquet(folder)
    aligned = spark.read.schema(ALIGNED).parquet(folder)

    asked = aligned.where("digest is null").select("block", "pairs", "counts").mapInArrow(_spread, "block long, pair long, docs long")
    counts = asked.groupBy("pair").agg(F.sum("docs").alias("docs")).withColumn("a", F.expr(f"pair div {_size_b(model_b)}"))
    best = counts.groupBy("a").agg(F.max("docs").alias("top"))
    counts = counts.join(best, "a").select("pair", "docs", (F.col("docs") == F.col("top")).alias("best")).checkpoint()
    answers = asked.select("block", "pair").join(counts, "pair")
    measured = aligned.where("digest is not null").select("block", "digest", "pairs", "counts").groupBy("block").cogroup(
        answers.groupBy("block")).applyInArrow(_measure, "digest string, n_best long, count_sum long")

    measures = aligned.where("digest is not null").select("digest", *COUNTS, "groups_sha256").join(measured, "digest")
    # Documents without text get a key of their own, so that they don't meet in one task.
    keyed = docs.select("doc_id", F.when(F.col("text") != "", digest).otherwise(F.concat(F.lit("-"), F.xxhash64("doc_id").cast("string"))).alias("digest"))
    number = lambda c: F.coalesce(c, F.lit(0).cast("long")).alias(c)
    return keyed.join(measures, "digest", "left").select(
        "doc_id", *map(number, [*COUNTS, "n_best", "count_sum"]), F.coalesce("groups_sha256", F.lit("")).alias("groups_sha256"))


def _size_b(model_b: str) -> int:
    from sentencepiece import SentencePieceProcessor

    return SentencePieceProcessor(model_file=model_b).get_piece_size()
