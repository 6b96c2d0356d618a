"""Hashes of every word of a text, and of every run of words, as numpy arrays."""

from __future__ import annotations

import numpy as np

# Word characters after A-Z are lower-cased: digits, a-z and every byte of a non-ASCII character.
_WORD = np.zeros(256, bool)
_WORD[[*range(0x30, 0x3A), *range(0x61, 0x7B), *range(0x80, 0x100)]] = True
_RANDOM = np.random.Generator(np.random.PCG64(20250101))
_BYTE_VALUE = _RANDOM.integers(0, 1 << 64, 256, np.uint64)
_PLACE = _RANDOM.integers(0, 1 << 64, 64, np.uint64) | np.uint64(1)
_BASE = np.uint64(0x9E3779B97F4A7C15)
_BASE_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))


def _mix(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(29))


def _powers(base: np.uint64, n: int) -> np.ndarray:
    return np.cumprod(np.concatenate([np.ones(1, np.uint64), np.full(max(n - 1, 0), base)]))


class WordHasher:
    """Hashes words; keeps the power tables that grow with the longest text seen."""

    def __init__(self) -> None:
        self._up = self._down = np.ones(1, np.uint64)

    def words(self, text: str | None) -> np.ndarray:
        """One 64-bit hash per word of ``text``, in order; equal words have equal hashes."""
        raw = np.frombuffer((text or "").encode("utf-8", "replace").lower(), np.uint8)
        if len(raw) >= len(self._up):
            self._up, self._down = (_powers(b, 2 * len(raw)) for b in (_BASE, _BASE_INVERSE))
        edges = np.flatnonzero(np.diff(_WORD[raw].view(np.int8), prepend=0, append=0))
        starts, ends = edges[::2], edges[1::2]
        sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(_BYTE_VALUE[raw] * self._up[: len(raw)])])
        return _mix((sums[ends] - sums[starts]) * self._down[starts] + (ends - starts).astype(np.uint64))


def run_hashes(words: np.ndarray, length: int) -> np.ndarray:
    """A hash of each run of ``length`` consecutive words; none if there are fewer."""
    count = len(words) - length + 1
    if count <= 0:
        return np.empty(0, np.uint64)
    total = np.full(count, length, np.uint64)
    for place in range(length):
        total += words[place : place + count] * _PLACE[place]
    return _mix(total)
