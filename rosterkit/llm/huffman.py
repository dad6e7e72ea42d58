"""Canonical Huffman coding of integer ids with bounded code length, on numpy arrays.

Codes are at most ``LIMIT`` bits, so one table lookup decodes an id. Every
``STRIDE`` ids the bit position is kept; decoding starts at all these positions
at once, or at the one nearest to the ids wanted.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

LIMIT = 20
STRIDE = 256


class Code(NamedTuple):
    ids: np.ndarray  # in canonical order: by length, then id
    lengths: np.ndarray


def code_lengths(counts: np.ndarray, limit: int = LIMIT) -> np.ndarray:
    """Optimal code lengths of at most ``limit`` bits for positive counts (package-merge)."""
    n = len(counts)
    if n <= 1:
        return np.ones(n, np.int64)
    if n > 1 << limit:
        raise ValueError(f"{n} ids need codes of more than {limit} bits")
    order = np.argsort(counts, kind="stable")
    coins = counts[order].astype(np.float64)
    row, levels = coins, [np.ones(n, bool)]
    for _ in range(limit - 1):
        pairs = row[:len(row) // 2 * 2].reshape(-1, 2).sum(axis=1)
        both = np.concatenate([coins, pairs])
        by = np.argsort(both, kind="stable")
        row = both[by]
        levels.append(by < n)
    lengths, take = np.zeros(n, np.int64), 2 * n - 2
    for is_coin in reversed(levels):
        used = int(is_coin[:take].sum())
        lengths[:used] += 1
        take = 2 * (take - used)
    out = np.empty(n, np.int64)
    out[order] = lengths
    return out


def make_code(ids: np.ndarray, counts: np.ndarray) -> Code:
    lengths = code_lengths(counts)
    order = np.lexsort((ids, lengths))
    return Code(ids[order].astype(np.int64), lengths[order])


def _words(code: Code) -> np.ndarray:
    """Each id's bits, left-aligned in ``LIMIT`` bits."""
    room = np.left_shift(1, LIMIT - code.lengths)
    return np.cumsum(room) - room


class Encoder:
    def __init__(self, code: Code):
        size = int(code.ids.max()) + 1 if len(code.ids) else 1
        self.bits, self.lengths = np.zeros(size, np.uint64), np.zeros(size, np.int64)
        self.bits[code.ids] = _words(code)
        self.lengths[code.ids] = code.lengths

    def encode(self, ids: np.ndarray) -> tuple[bytes, np.ndarray]:
        """The packed bits and the bit position of every ``STRIDE``-th id."""
        lengths = self.lengths[ids]
        at = np.cumsum(lengths) - lengths
        # A code touches two neighbouring 32-bit words at most; codes share no bit, so sums are unions.
        shifted = self.bits[ids] << (np.uint64(64 - LIMIT) - (at & 31).astype(np.uint64))
        word, total = at >> 5, int(lengths.sum())
        size = (total >> 5) + 2
        packed = np.bincount(word, (shifted >> np.uint64(32)).astype(np.float64), size)
        packed += np.bincount(word + 1, (shifted & np.uint64(0xFFFFFFFF)).astype(np.float64), size)
        return packed.astype(np.uint64).astype(">u4").tobytes()[:(total + 7) // 8], at[::STRIDE]


class Decoder:
    def __init__(self, code: Code):
        room = np.left_shift(1, LIMIT - code.lengths)
        self.ids = np.zeros(1 << LIMIT, np.uint32)
        self.lengths = np.zeros(1 << LIMIT, np.uint8)
        self.ids[:room.sum()] = np.repeat(code.ids, room)
        self.lengths[:room.sum()] = np.repeat(code.lengths, room)

    def decode(self, packed: bytes, checkpoints: np.ndarray, n: int) -> np.ndarray:
        """The first ``n`` ids."""
        data = np.frombuffer(packed + b"\0" * 8, np.uint8).astype(np.uint32)
        words = data[:-3] << 24 | data[1:-2] << 16 | data[2:-1] << 8 | data[3:]
        at = np.array(checkpoints, np.int64)
        out = np.empty((STRIDE, len(at)), np.uint32)
        last = n - (len(at) - 1) * STRIDE  # ids of the last stretch
        for i in range(min(STRIDE, n)):
            if i == last:
                at = at[:-1]
            key = (words[at >> 3] >> (32 - LIMIT - (at & 7)).astype(np.uint32)) & np.uint32((1 << LIMIT) - 1)
            out[i, :len(at)] = self.ids[key]
            at = at + self.lengths[key]
        return out.T.ravel()[:n]
