"""Words and word runs of whole texts as 64-bit hashes, computed with whole-array arithmetic.

A word is a run of characters other than blank, tab, line feed, vertical tab, form feed and carriage return;
the letters A to Z count as a to z. Every other character, of any script, is part of a word as it is.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_SEED = np.random.default_rng(20250101)
#: A random value for each byte; A to Z share those of a to z.
_BYTE = _SEED.integers(1, 2**63, 256, dtype=np.uint64) | np.uint64(1)
_BYTE[65:91] = _BYTE[97:123]
_SPACE = np.zeros(256, dtype=bool)
_SPACE[[32, 9, 10, 11, 12, 13]] = True
_STEP = np.uint64(0x9E3779B97F4A7C15)
_BACK = np.uint64(pow(0x9E3779B97F4A7C15, -1, 2**64))
_POWERS = {}
_BLOCK = 1 << 17


def mix(h: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that any bits of the result serve as a hash."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The powers 0 to n of the hash's base and of its inverse, modulo 2**64."""
    if _POWERS.get("n", -1) < n:
        size = max(n, 1 << 16) + 1
        for name, base in (("up", _STEP), ("down", _BACK)):
            steps = np.full(size, base, dtype=np.uint64)
            steps[0] = 1
            _POWERS[name] = np.cumprod(steps, dtype=np.uint64)
        _POWERS["n"] = size - 1
    return _POWERS["up"], _POWERS["down"]


def column_words(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the words of a whole text column, and where each row's words start in them.

    Row i has the words ``hashes[starts[i]:starts[i + 1]]``. The bytes are worked through in blocks that end
    between words, so memory follows the number of words, however long a single text is.
    """
    column = pc.fill_null(column.cast(pa.large_binary()), b"")
    offsets = np.frombuffer(column.buffers()[1], dtype=np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(column.buffers()[2] or b"", dtype=np.uint8)[: offsets[-1]]
    edge = np.zeros(len(data) + 2, dtype=bool)
    edge[offsets] = True
    hashes, places, low = [], [], int(offsets[0])
    while low < len(data):
        high = min(low + _BLOCK, len(data))
        while high < len(data):  # move the end to a blank or to the next row
            ahead = data[high : high + _BLOCK]
            stops = np.flatnonzero(_SPACE[ahead] | edge[high : high + len(ahead)])
            high += int(stops[0]) if len(stops) else len(ahead)
            if len(stops):
                break
        part = data[low:high]
        blank = np.ones(len(part) + 2, dtype=bool)
        blank[1:-1] = _SPACE[part]
        inside = ~blank[1:-1]
        start = np.flatnonzero(inside & (blank[:-2] | edge[low:high]))
        end = np.flatnonzero(inside & (blank[2:] | edge[low + 1 : high + 1])) + 1
        hashes.append(_hashes(part, start, end))
        places.append(start + low)
        low = high
    if not hashes:
        return np.zeros(0, dtype=np.uint64), np.zeros(len(column) + 1, dtype=np.int64)
    return np.concatenate(hashes), np.searchsorted(np.concatenate(places), offsets)


def word_hashes(text: str | None) -> np.ndarray:
    """One hash for each word of one text, in order; none for a null or blank text."""
    return column_words(pa.array([text], pa.string()))[0]


def _hashes(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Hashes of the byte runs from start to end: differences of a running polynomial, moved to power 0."""
    up, down = _powers(len(data))
    total = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum(_BYTE[data] * up[: len(data)], out=total[1:])
    return mix((total[end] - total[start]) * down[start])


def run_hashes(words: np.ndarray, k: int) -> np.ndarray:
    """One hash for each run of k consecutive words, in order; none for fewer words."""
    n = len(words) - k + 1
    if n < 1:
        return np.zeros(0, dtype=np.uint64)
    total = words[:n].copy()
    for i in range(1, k):
        total = total * _STEP + words[i : i + n]
    return mix(total)


def shingles(words: np.ndarray, k: int) -> np.ndarray:
    """The sorted set of the k-word runs; fewer words have their whole sequence as the only one, none have none."""
    return np.unique(run_hashes(words, min(k, len(words)))) if len(words) else words
