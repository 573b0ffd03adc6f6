"""Hashes of word sequences, for many texts at once."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np

_RNG = np.random.default_rng(20)
_BYTE = _RNG.integers(0, 1 << 64, (64, 256), dtype=np.uint64)
_STEP = np.uint64(0x9E3779B97F4A7C15)
_MIX = np.uint64(0xD6E8FEB86659FD93)
_SPACE = np.zeros(256, bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True


def mix(x: np.ndarray) -> np.ndarray:
    """Spread each number over all 64 bits, one to one."""
    x = (x ^ x >> np.uint64(32)) * _MIX
    return (x ^ x >> np.uint64(32)) * _MIX


def word_hashes(texts: Sequence[str], lower: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """A 64-bit hash of every word, and where each text's words end.

    Words are parted by ASCII white space; `lower` reads A to Z as a to z.
    """
    raw = [t.encode() + b" " for t in texts]
    joined = b"".join(raw)
    data = np.frombuffer(joined.lower() if lower else joined, np.uint8)
    space = _SPACE[data]
    first = ~space
    first[1:] &= space[:-1]
    at = np.flatnonzero(first)
    ends = np.searchsorted(at, np.cumsum([len(r) for r in raw]))
    if not len(at):
        return np.zeros(0, np.uint64), ends
    solid = np.flatnonzero(~space)
    begins = np.flatnonzero(first[solid])
    place = np.arange(len(solid)) - np.repeat(begins, np.diff(np.append(begins, len(solid))))
    values = _BYTE.ravel()[(place & 63) << 8 | data[solid]]
    if place.max() > 63:
        values *= (2 * (place >> 6) + 1).astype(np.uint64)
    return mix(np.add.reduceat(values, begins)), ends


def windows(words: np.ndarray, size: int) -> np.ndarray:
    """A hash of the `size` words from each word on; fewer than `size` words have none."""
    n = len(words) - size + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    total = words[:n].copy()
    for i in range(1, size):
        total = total * _STEP + words[i:n + i]
    return mix(total)


def batches(texts: Sequence[str], characters: int = 1_500_000) -> Iterator[slice]:
    """Slices of neighbouring texts with about so many characters each, one text at least."""
    start, size = 0, 0
    for i, t in enumerate(texts):
        if size and size + len(t) > characters:
            yield slice(start, i)
            start, size = i, 0
        size += len(t)
    if len(texts) > start:
        yield slice(start, len(texts))
