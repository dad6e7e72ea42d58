"""Writes a corpus as compressed token ids and reads it back.

A corpus folder holds two Parquet tables: ``code``, the canonical Huffman code
made from the counts of all ids, and ``blocks``. A block holds whole documents in
ascending ``doc_id`` order with their ids as one bit string, and can be decoded
without any other block. Parts and blocks are numbered in corpus order, and
every part's first position is known from the sizes of those before it.
"""

from __future__ import annotations

import os
import re
import zlib
from array import array
from collections.abc import Iterator
from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rosterkit.llm.huffman import Code, Decoder, Encoder, make_code
from rosterkit.llm.workers import hold, ship

# A block ends with the document that brings it to this many ids.
BLOCK_IDS = 1 << 18
# Pieces of text whose ids a worker remembers, and their longest length.
KNOWN_PIECES, KNOWN_CHARS = 250_000, 40
ENCODED_PIECES = 1000

BLOCKS = "part int, block int, doc_ids array<long>, sizes array<int>, checkpoints array<long>, bits binary"


class _Tokenizer:
    """Encodes texts piece by piece, a piece being a word with the white space before it.

    The tokenizer never joins a character with white space after it, so a text's
    ids are those of its pieces in order, and a repeated piece is encoded once.
    """

    PIECES = re.compile(r"[ \n]*[^ \n]+|[ \n]+")
    OTHER_SPACE = re.compile(r"[^\S \n]")
    AFTER_WORD = re.compile(r"(?<=\S)(?=[ \n])")

    def __init__(self, definition: str):
        # Spark runs a worker per core already.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(definition)
        self.known: dict[str, bytes] = {}
        self.met = bytearray(1 << 22)  # pieces met before, by hash: most never come again and aren't kept

    def encode(self, texts: list[str]) -> list[bytes]:
        split = [self.AFTER_WORD.split(t) if self.OTHER_SPACE.search(t) else self.PIECES.findall(t) for t in texts]
        pieces = set().union(*split)
        new = [p for p in pieces if p not in self.known]
        found = {}
        for i in range(0, len(new), ENCODED_PIECES):  # the library's results take much more room than the ids
            part = new[i:i + ENCODED_PIECES]
            found.update(zip(part, (array("I", e.ids).tobytes() for e in self.tokenizer.encode_batch_fast(part, add_special_tokens=False))))
        known = self.known.get
        out = [b"".join([known(p) or found[p] if p else b"" for p in ps]) for ps in split]
        for p in new:
            h = hash(p) & 0x3FFFFF
            if self.met[h] and len(p) <= KNOWN_CHARS:
                if len(self.known) >= KNOWN_PIECES:
                    self.known.clear()
                self.known[p] = found[p]
            self.met[h] = 1
        return out


def _pack(ids: np.ndarray) -> bytes:
    return zstandard.compress(ids.astype("<u4").view(np.uint8).reshape(-1, 4).T.tobytes(), 1)


def _unpack(packed: bytes) -> np.ndarray:
    return np.frombuffer(zstandard.decompress(packed), np.uint8).reshape(4, -1).T.copy().view("<u4").ravel()


def tokenize(docs: DataFrame, tokenizer_file: str, end_id: int) -> DataFrame:
    """``doc_id``, ``n`` and the packed ``ids`` of every text, each followed by ``end_id``.

    A null text counts as empty and gives the end id alone.
    """
    ship(docs.sparkSession)
    definition = docs.sparkSession.sparkContext.broadcast(Path(tokenizer_file).read_text(encoding="utf-8"))
    end = np.array([end_id], "<u4").tobytes()

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = hold(("tokenizer", definition.value), lambda: _Tokenizer(definition.value))
        for batch in batches:
            for i in range(0, batch.num_rows, 300):
                part = batch.slice(i, 300)
                ids = [np.frombuffer(b + end, "<u4") for b in tokenizer.encode([t or "" for t in part["text"].to_pylist()])]
                yield pa.RecordBatch.from_arrays(
                    [part["doc_id"], pa.array(map(len, ids), pa.int64()), pa.array(map(_pack, ids), pa.binary())], names=["doc_id", "n", "ids"])

    return docs.select("doc_id", "text").mapInArrow(encode, "doc_id long, n long, ids binary")


def _count_ids(tokens: DataFrame) -> DataFrame:
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(0, np.int64)
        for batch in batches:
            for packed in batch["ids"]:
                got = np.bincount(_unpack(packed.as_py()), minlength=len(total))
                got[:len(total)] += total
                total = got
        ids = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(ids), pa.array(total[ids])], names=["id", "n"])

    return tokens.select("ids").mapInArrow(count, "id long, n long").groupBy("id").agg(F.sum("n").alias("n"))


def write_corpus(docs: DataFrame, folder: str, tokenizer_file: str, end_id: int) -> None:
    """Encodes ``docs`` (``doc_id``, ``text``; other columns are ignored) into a new corpus folder.

    Rows with the same id stay side by side. An empty table gives a corpus without blocks.
    """
    spark = docs.sparkSession
    tokenize(docs, tokenizer_file, end_id).write.option("compression", "uncompressed").parquet(f"{folder}/tokens")
    tokens = spark.read.parquet(f"{folder}/tokens")
    # One row per id of the vocabulary.
    counts = _count_ids(tokens).orderBy("id").toPandas()
    code = make_code(counts["id"].to_numpy(np.int64), counts["n"].to_numpy(np.int64))
    spark.createDataFrame(list(zip(code.ids.tolist(), code.lengths.tolist())), "id long, length int").coalesce(1).write.parquet(f"{folder}/code")

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, part, block = Encoder(code), TaskContext.get().partitionId(), 0
        doc_ids, ids, size = [], [], 0

        def full() -> pa.RecordBatch:
            bits, at = encoder.encode(np.concatenate(ids))
            row = {"part": part, "block": block, "doc_ids": doc_ids, "sizes": [len(x) for x in ids], "checkpoints": at, "bits": bits}
            return pa.RecordBatch.from_arrays(
                [pa.array([row[k]], t) for k, t in (("part", pa.int32()), ("block", pa.int32()), ("doc_ids", pa.list_(pa.int64())),
                                                    ("sizes", pa.list_(pa.int32())), ("checkpoints", pa.list_(pa.int64())), ("bits", pa.binary()))], names=list(row))

        for batch in batches:
            for doc_id, packed in zip(batch["doc_id"].to_pylist(), batch["ids"]):
                doc_ids.append(doc_id)
                ids.append(_unpack(packed.as_py()))
                size += len(ids[-1])
                if size >= BLOCK_IDS:
                    yield full()
                    doc_ids, ids, size, block = [], [], 0, block + 1
        if ids:
            yield full()

    ordered = tokens.repartitionByRange("doc_id").sortWithinPartitions("doc_id", "n")
    ordered.select("doc_id", "ids").mapInArrow(encode, BLOCKS).write.option("compression", "uncompressed").parquet(f"{folder}/blocks")


def read_corpus(spark: SparkSession, folder: str) -> DataFrame:
    """Every document as it stands in the files: ``doc_id, start, n_tokens, ids_crc32``.

    ``start`` counts the ids of all documents before it; ``ids_crc32`` is the
    unsigned CRC of its ids as little-endian unsigned 32-bit integers.
    """
    ship(spark)
    rows = sorted((r["length"], r["id"]) for r in spark.read.parquet(f"{folder}/code").collect())
    code = Code(np.array([i for _, i in rows], np.int64), np.array([n for n, _ in rows], np.int64))
    blocks = spark.read.parquet(f"{folder}/blocks")
    # Sizes by part and block: a few numbers for every quarter of a million ids.
    sizes = blocks.select("part", "block", F.aggregate("sizes", F.lit(0).cast("long"), lambda s, n: s + n).alias("n"))
    parts = sorted(sizes.groupBy("part").agg(F.sum("n")).collect())
    first = dict(zip((p for p, _ in parts), accumulate((n for _, n in parts), initial=0)))
    before = F.sum("n").over(Window.partitionBy("part").orderBy("block").rowsBetween(Window.unboundedPreceding, -1))
    starts = sizes.select("part", "block", F.coalesce(before, F.lit(0)).alias("start"))

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        decoder = Decoder(code)
        for batch in batches:
            for row in range(batch.num_rows):
                r = {k: batch[k][row] for k in batch.schema.names}
                n = r["sizes"].values.to_numpy().astype(np.int64)
                ends = n.cumsum()
                ids = decoder.decode(r["bits"].as_py(), r["checkpoints"].values.to_numpy(), int(ends[-1])).astype("<u4")
                start = first[r["part"].as_py()] + r["start"].as_py()
                yield pa.RecordBatch.from_arrays(
                    [r["doc_ids"].values, pa.array(start + ends - n), pa.array(n), pa.array([zlib.crc32(ids[e - k:e].tobytes()) for e, k in zip(ends, n)], pa.int64())],
                    names=["doc_id", "start", "n_tokens", "ids_crc32"])

    return blocks.join(starts, ["part", "block"]).mapInArrow(decode, "doc_id long, start long, n_tokens long, ids_crc32 long")
