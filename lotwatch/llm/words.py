"""Words and word shingles of Arrow text columns, hashed with numpy.

A word is a run of bytes other than ASCII white space, with A-Z lower-cased
unless asked otherwise.
All functions work on the UTF-8 buffers of a column, so a batch needs no
Python loop over words.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

#: Text handled at once; bounds the numpy work arrays of a task.
CHUNK_BYTES = 2_000_000

_SPACES = b" \t\n\x0b\x0c\r"
_STEP = np.uint64(0x9E3779B97F4A7C15)
#: A number for every byte, 0 for white space; the second table makes no difference between A-Z and a-z.
CASED_LETTERS = np.random.default_rng(7).integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
CASED_LETTERS[list(_SPACES)] = 0
_LETTER = CASED_LETTERS.copy()
_LETTER[65:91] = _LETTER[97:123]
_POWERS: dict[str, np.ndarray] = {}


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit hashes."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    if len(_POWERS.get("up", ())) < n:
        size = max(n, CHUNK_BYTES + 1)
        for key, base in (("up", int(_STEP)), ("down", pow(int(_STEP), -1, 2**64))):
            steps = np.full(size, np.uint64(base))
            steps[0] = 1
            _POWERS[key] = np.cumprod(steps, dtype=np.uint64)
    return _POWERS["up"][:n], _POWERS["down"]


def run_hashes(words: np.ndarray, width: int) -> np.ndarray:
    """Hash of every run of ``width`` consecutive word hashes, also across rows."""
    n = max(0, len(words) - width + 1)
    up, down = _powers(len(words) + 1)
    sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(words * up[: len(words)], dtype=np.uint64)))
    return mix((sums[width:] - sums[:n]) * down[:n]) if n else np.zeros(0, np.uint64)


def text_chunks(column: pa.Array, size: int = CHUNK_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(first row, UTF-8 bytes, row offsets) of consecutive row ranges; null counts as empty."""
    column = column.cast(pa.large_string()).fill_null("")
    if not len(column):
        return
    _, offsets, data = column.buffers()
    ends = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    first = 0
    while first < len(column):
        last = max(first + 1, int(np.searchsorted(ends, ends[first] + size, "right")) - 1)
        yield first, data[ends[first] : ends[last]], ends[first : last + 1] - ends[first]
        first = last


def _word_starts(inside: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    start = inside.copy()
    start[1:] &= ~inside[:-1]
    rows = offsets[:-1][offsets[:-1] < len(inside)]
    start[rows] |= inside[rows]
    return start


def word_bounds(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First byte of every word, and the byte after its last."""
    inside = CASED_LETTERS[data] != 0
    start = _word_starts(inside, offsets)
    end = inside.copy()
    end[:-1] &= ~inside[1:] | start[1:]
    return np.flatnonzero(start), np.flatnonzero(end) + 1


def word_hashes(data: np.ndarray, offsets: np.ndarray, letters: np.ndarray = _LETTER) -> tuple[np.ndarray, np.ndarray]:
    """(hash of every word, position of each row's first word, with the total last)."""
    values = letters[data]
    starts = np.flatnonzero(_word_starts(values != 0, offsets))
    if not len(starts):
        return np.zeros(0, np.uint64), np.zeros(len(offsets), np.int64)
    up, down = _powers(len(data))
    values *= up
    return mix(np.add.reduceat(values, starts) * down[starts]), np.searchsorted(starts, offsets)


def shingle_sets(data: np.ndarray, offsets: np.ndarray, width: int) -> Iterator[np.ndarray]:
    """Each row's sorted distinct hashes of ``width`` consecutive words.

    A row with fewer words gives its whole sequence as one shingle, a row
    without words an empty set.
    """
    words, first = word_hashes(data, offsets)
    n = max(0, len(words) - width + 1)
    joined = np.zeros(n, np.uint64)
    for i in range(width):
        joined = joined * _STEP + words[i : i + n]
    joined = mix(joined)
    for a, b in zip(first[:-1], first[1:], strict=True):
        if b - a >= width:
            yield np.unique(joined[a : b - width + 1])
        elif b > a:
            whole = np.uint64(b - a)
            for w in words[a:b]:
                whole = np.uint64((int(whole) * int(_STEP) + int(w)) % 2**64)
            yield mix(np.array([whole]))
        else:
            yield np.zeros(0, np.uint64)
