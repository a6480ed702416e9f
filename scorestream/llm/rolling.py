"""Vectorised rolling (Karp-Rabin) hashes over bytes and words of many texts at once.

All hashes are sums of random 64-bit values times powers of an odd base,
modulo 2**64, so any window's hash is a difference of two prefix sums.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import lru_cache

import numpy as np

BASE = 0x5851F42D4C957F2D
INVERSE = pow(BASE, -1, 1 << 64)
#: Bytes between words: space, tab, line feed, vertical tab, form feed, carriage return.
WHITE_SPACE = b" \t\n\x0b\x0c\r"


@lru_cache(maxsize=4)
def _byte_values(seed: int) -> np.ndarray:
    return np.random.default_rng(seed).integers(0, 1 << 64, 256, dtype=np.uint64) | np.uint64(1)


_powers: dict[int, np.ndarray] = {}


def powers(base: int, count: int) -> np.ndarray:
    """``base ** 0 .. base ** (count - 1)`` modulo 2**64."""
    known = _powers.get(base)
    if known is None or len(known) < count:
        known = np.full(max(count, 1 << 16), base, np.uint64)
        known[0] = 1
        _powers[base] = np.multiply.accumulate(known)
        if count > 1 << 23:  # one very long text shouldn't hold on to its memory
            return _powers.pop(base)
    return _powers[base][:count]


def prefix_sums(values: np.ndarray) -> np.ndarray:
    """Prefix sums from which ``window`` takes the hash of any range."""
    sums = np.empty(len(values) + 1, np.uint64)
    sums[0] = 0
    np.cumsum(values * powers(BASE, len(values)), out=sums[1:])
    return sums


def window(sums: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Hash of each range ``start:end``, the same wherever the range lies."""
    return mix((sums[end] - sums[start]) * powers(INVERSE, len(sums))[start] + (end - start).astype(np.uint64))


def mix(code: np.ndarray) -> np.ndarray:
    """Spread all bits of a hash over all others."""
    code = code ^ (code >> np.uint64(32))
    code *= np.uint64(0xD6E8FEB86659FD93)
    code ^= code >> np.uint64(32)
    code *= np.uint64(0xD6E8FEB86659FD93)
    code ^= code >> np.uint64(32)
    return code


@dataclass
class Words:
    """The words of several texts in one row: where each lies, whose it is, and its hash."""

    buffer: bytes
    start: np.ndarray
    end: np.ndarray
    text: np.ndarray
    code: np.ndarray
    first: np.ndarray

    def of(self, text: int) -> slice:
        """The range of words that one text has."""
        return slice(int(self.first[text]), int(self.first[text + 1]))

    def windows(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Where each run of ``width`` words of one text begins, and its hash."""
        last = len(self.code) - width + 1
        if last <= 0:
            return np.empty(0, np.int64), np.empty(0, np.uint64)
        at = np.flatnonzero(self.text[:last] == self.text[width - 1 :])
        return at, window(prefix_sums(self.code), at, at + width)


def split_words(texts: list[bytes], separators: bytes = WHITE_SPACE, seed: int = 1) -> Words:
    """Words are maximal runs without a separator; white space always separates."""
    buffer = b" ".join(texts) + b" "
    data = np.frombuffer(buffer, np.uint8)
    apart = np.zeros(256, bool)
    apart[list(separators + WHITE_SPACE)] = True
    inside = np.zeros(len(data) + 1, np.int8)
    inside[1:] = ~apart[data]
    edge = np.diff(inside, append=np.int8(0))
    start, end = np.flatnonzero(edge == 1), np.flatnonzero(edge[1:] == -1) + 1
    code = window(prefix_sums(_byte_values(seed)[data]), start, end)
    ends = np.cumsum([len(text) + 1 for text in texts])
    first = np.append(0, np.searchsorted(start, ends))
    return Words(buffer, start, end, np.repeat(np.arange(len(texts)), np.diff(first)), code, first)
