"""Words of many texts at once, as 64-bit hashes in numpy arrays.

Words are runs of bytes other than ASCII white space, with A-Z lower-cased. A
whole Arrow column is hashed with prefix sums, without a Python object per word.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

SPACES = np.zeros(256, bool)
SPACES[[0x20, *range(0x09, 0x0E)]] = True
_BYTE_CODES = np.random.default_rng(20240229).integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_BYTE_CODES[65:91] = _BYTE_CODES[97:123]
_STEP = 0x2545F4914F6CDD1D  # odd, so that positions can be divided out again
WINDOW = 1 << 16

_powers = np.ones(1, np.uint64)
_inverse = np.ones(1, np.uint64)


def _grow(n: int) -> None:
    global _powers, _inverse
    if len(_powers) < n:
        n = max(n, WINDOW + 1)
        step = np.full(n, _STEP, np.uint64)
        back = np.full(n, pow(_STEP, -1, 1 << 64), np.uint64)
        step[0] = back[0] = 1
        _powers, _inverse = np.cumprod(step), np.cumprod(back)


def scramble(h: np.ndarray) -> np.ndarray:
    """Spreads 64-bit values so that any of their bits can be used alone."""
    h = h ^ (h >> np.uint64(33))
    h *= np.uint64(0xFF51AFD7ED558CCD)
    h ^= h >> np.uint64(33)
    h *= np.uint64(0xC4CEB9FE1A85EC53)
    return h ^ (h >> np.uint64(33))


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a string column and each text's start in them; null counts as empty."""
    texts = texts.cast(pa.large_string()).fill_null("")
    _, offsets, data = texts.buffers()
    at = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1] if len(texts) else np.zeros(1, np.int64)
    data = np.frombuffer(data, np.uint8)[at[0]:at[-1]] if data else np.zeros(0, np.uint8)
    return data, at - at[0]


def word_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Words of a string column.

    Returns their hashes, where they start and end in the bytes, the bytes, and
    ``first``: words of text ``i`` are those from ``first[i]`` to ``first[i + 1]``.
    """
    data, at = text_bytes(texts)
    found = [], [], []
    pos = 0
    while pos < len(data):
        size = WINDOW
        while True:  # a window ends at a white space, so no word is cut
            stop = min(pos + size, len(data))
            space = SPACES[data[pos:stop]]
            if stop == len(data):
                break
            if len(cuts := np.flatnonzero(space)):
                stop = pos + int(cuts[-1]) + 1
                space = space[:stop - pos]
                break
            size *= 2
        n = stop - pos
        _grow(n + 1)
        edge = np.ones(n + 1, bool)
        edge[1:n] = space[:-1]
        inner = at[np.searchsorted(at, pos):np.searchsorted(at, stop)] - pos
        edge[inner] = True
        starts = np.flatnonzero(edge[:-1] & ~space)
        edge[1:n] = space[1:]
        edge[inner] = True
        edge[n] = True
        ends = np.flatnonzero(edge[1:] & ~space) + 1
        sums = np.zeros(n + 1, np.uint64)
        np.cumsum(_BYTE_CODES[data[pos:stop]] * _powers[:n], out=sums[1:])
        found[0].append(scramble((sums[ends] - sums[starts]) * _inverse[starts]))
        found[1].append(starts + pos)
        found[2].append(ends + pos)
        pos = stop
    hashes, starts, ends = (np.concatenate(x) if x else np.zeros(0, t) for x, t in zip(found, (np.uint64, np.int64, np.int64)))
    return hashes, starts, ends, data, np.searchsorted(starts, at)


def shingles(words: np.ndarray, size: int) -> np.ndarray:
    """Hashes of every run of ``size`` words; fewer words make one run, none make none."""
    if not len(words):
        return words
    if len(words) < size:
        return scramble(np.array([(words * _powers[1:len(words) + 1]).sum() + np.uint64(len(words))], np.uint64))
    n = len(words) - size + 1
    total = np.full(n, size, np.uint64)
    for i in range(size):
        total += words[i:i + n] * _powers[i + 1]
    return scramble(total)


def slices(texts: pa.Array, rows: int = 500) -> Iterator[tuple[int, pa.Array]]:
    """Parts of a column with their first row, so that arrays made of them stay small."""
    for i in range(0, len(texts), rows):
        yield i, texts.slice(i, rows)


_grow(WINDOW + 1)
