"""Hashes of words and word windows over whole Arrow batches at once."""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa

_U = np.uint64
#: An odd multiplier and its inverse modulo 2**64.
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)
#: Texts are hashed in pieces of about so many bytes, whole texts each.
PIECE = 2 << 20


def mix(x: np.ndarray) -> np.ndarray:
    """A bijective scramble of 64-bit values, so that every bit can deal rows out."""
    x = (x ^ (x >> _U(30))) * _U(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> _U(27))) * _U(0x94D049BB133111EB)
    return x ^ (x >> _U(31))


@lru_cache(2)
def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    out = []
    for factor in (_BASE, _INVERSE):
        p = np.full(n, factor, _U)
        p[0] = 1
        out.append(np.cumprod(p, dtype=_U))
    return out[0], out[1]


def powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the multiplier and of its inverse, at least ``n`` of each."""
    return _powers(1 << max(21, int(n - 1).bit_length()))


@lru_cache(8)
def _letters(fold: bool, separators: bytes) -> np.ndarray:
    """A random value per byte; 0 marks the bytes that separate words."""
    t = mix(np.arange(1, 257, dtype=_U) * _U(_BASE))
    if fold:
        t[65:91] = t[97:123]
    t[np.frombuffer(separators, np.uint8)] = 0
    return t


def word_hashes(data: np.ndarray, ends: np.ndarray, fold: bool = False,
                separators: bytes = b" \t\n\x0b\x0c\r") -> tuple[np.ndarray, np.ndarray]:
    """The hash of every word of texts laid end to end, and the words per text.

    ``data`` holds the bytes, ``ends`` where each text ends.  ``fold`` treats
    A-Z as a-z.
    """
    return placed_word_hashes(data, ends, fold, separators)[:2]


def placed_word_hashes(data: np.ndarray, ends: np.ndarray, fold: bool = False,
                       separators: bytes = b" \t\n\x0b\x0c\r") -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``word_hashes``, and the byte at which each word starts."""
    if not len(data):
        return np.empty(0, _U), np.zeros(len(ends), np.int64), np.empty(0, np.int64)
    values = _letters(fold, separators)[data]
    inside = values != 0
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    first = np.concatenate(([0], ends[:-1]))
    first = first[first < len(data)]
    begins[first] = inside[first]
    starts = np.flatnonzero(begins)
    counts = np.diff(np.searchsorted(starts, np.concatenate(([0], ends))))
    if not len(starts):
        return np.empty(0, _U), counts, starts
    up, down = powers(len(data))
    values *= up[: len(data)]
    return mix(np.add.reduceat(values, starts) * down[starts]), counts, starts


def span_hashes(data: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """The hash of every span of ``data``; each reaches to the next one's start."""
    up, down = powers(len(data))
    return mix(np.add.reduceat(_letters(False, b"")[data] * up[: len(data)], starts) * down[starts])


def window_hashes(words: np.ndarray, counts: np.ndarray, width: int,
                  short: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """Rolling hashes of every ``width`` consecutive words of each text, and the windows per text.

    With ``short``, a text of fewer words is one window.
    """
    windows = np.maximum(counts - width + 1, (counts > 0) & short)
    if not windows.any():
        return np.empty(0, _U), windows
    up, down = powers(len(words) + 1)
    sums = np.zeros(len(words) + 1, _U)
    np.cumsum(words * up[: len(words)], out=sums[1:])
    at = positions(windows) + np.repeat(np.cumsum(counts) - counts, windows)
    end = np.minimum(at + width, np.repeat(np.cumsum(counts), windows)) if short else at + width
    return mix((sums[end] - sums[at]) * down[at]), windows


def positions(counts: np.ndarray) -> np.ndarray:
    """0, 1, ... within each group of ``counts`` rows."""
    return np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)


def pieces(column: pa.Array, size: int = PIECE) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Runs of whole texts of a binary column: first and last row, bytes, and where each text ends."""
    if not len(column):
        return
    kind = np.int64 if pa.types.is_large_binary(column.type) else np.int32
    ends = np.frombuffer(column.buffers()[1], kind)[column.offset: column.offset + len(column) + 1].astype(np.int64)
    data = np.frombuffer(column.buffers()[2] or b"", np.uint8)
    a = 0
    while a < len(column):
        b = max(a + 1, int(np.searchsorted(ends, ends[a] + size, "right")) - 1)
        yield a, b, data[ends[a]: ends[b]], ends[a + 1: b + 1] - ends[a]
        a = b


def parts_for(size: int, each: int = 8 << 20) -> int:
    """A power of two of parts, at least 64, with about ``each`` bytes of text per part."""
    return 1 << max(6, (max(size, 1) // each).bit_length())
