"""Binary fuse filters: static sets of 64-bit keys at nine bits a key.

A filter answers "surely absent" or "probably present" (about 1 in 256 absent
keys passes). It is built once over an immutable set (Graf and Lemire, 2022).
"""

from __future__ import annotations

from math import ceil, floor, log
from typing import NamedTuple

import numpy as np


class Filter(NamedTuple):
    seed: int
    segment: int  # slots per segment, a power of two
    segments: int  # segments that a key's first slot may lie in
    marks: bytes


def mix(keys: np.ndarray, seed: int) -> np.ndarray:
    """Well-spread 64-bit hashes of 64-bit keys."""
    h = keys.astype(np.uint64) + np.uint64(seed * 0x9E3779B97F4A7C15 & 0xFFFFFFFFFFFFFFFF)
    for shift, factor in ((33, 0xFF51AFD7ED558CCD), (33, 0xC4CEB9FE1A85EC53)):
        h ^= h >> np.uint64(shift)
        h *= np.uint64(factor)
    return h ^ (h >> np.uint64(33))


def _slots(h: np.ndarray, segment: int, segments: int) -> np.ndarray:
    first = ((h >> np.uint64(32)) * np.uint64(segment * segments)) >> np.uint64(32)
    mask, one = np.uint64(segment - 1), np.uint64(segment)
    return np.stack([first, (first + one) ^ ((h >> np.uint64(18)) & mask), (first + one + one) ^ (h & mask)]).astype(np.int64)


def _marks(h: np.ndarray) -> np.ndarray:
    return ((h ^ (h >> np.uint64(32))) & np.uint64(255)).astype(np.uint8)


def build(keys: np.ndarray) -> Filter:
    """A filter over ``keys``; repeated keys count once, no keys give a filter that knows none."""
    keys = np.unique(keys.astype(np.uint64))
    n = len(keys)
    if not n:
        return Filter(0, 1, 0, b"")
    segment = 1 << min(18, max(2, floor(log(n) / log(3.33) + 2.25))) if n > 1 else 4
    slots_wanted = ceil(n * max(1.125, 0.875 + 0.25 * log(1e6) / log(max(n, 2))))
    segments = max(1, ceil(slots_wanted / segment) - 2)
    size = segment * (segments + 2)
    for seed in range(1, 1000):
        h = mix(keys, seed)
        at = _slots(h, segment, segments)
        count = np.bincount(at.ravel(), minlength=size)
        ids = np.bincount(at.ravel(), weights=np.tile(np.arange(n, dtype=float), 3), minlength=size).astype(np.int64)
        # Peel: a slot that only one key uses can be set last to whatever that key needs.
        order, left, free = [], n, np.flatnonzero(count == 1)
        while len(free):
            key, one = np.unique(ids[free], return_index=True)
            order.append((key, free[one]))
            left -= len(key)
            touched = at[:, key].ravel()
            np.subtract.at(count, touched, 1)
            np.subtract.at(ids, touched, np.tile(key, 3))
            touched = np.unique(touched)
            free = touched[count[touched] == 1]
        if not left:
            marks, wanted = np.zeros(size, np.uint8), _marks(h)
            for key, slot in reversed(order):
                marks[slot] = wanted[key] ^ np.bitwise_xor.reduce(marks[at[:, key]], axis=0)
            return Filter(seed, segment, segments, marks.tobytes())
    raise RuntimeError("no seed gave a filter; are the keys well spread?")


def contains(f: Filter, keys: np.ndarray) -> np.ndarray:
    """False where a key is surely not in the filter's set."""
    if not f.segments:
        return np.zeros(len(keys), bool)
    h = mix(keys, f.seed)
    marks = np.frombuffer(f.marks, np.uint8)
    return np.bitwise_xor.reduce(marks[_slots(h, f.segment, f.segments)], axis=0) == _marks(h)
