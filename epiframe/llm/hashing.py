"""Hashes of all the words, shingles and substrings of a text, in whole arrays."""

from __future__ import annotations

import numpy as np

BASES = (np.uint64(0x9E3779B97F4A7C15), np.uint64(0xC2B2AE3D27D4EB4F))
_powers: dict[int, tuple[np.ndarray, np.ndarray]] = {}


def _power_tables(which: int, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of an odd base and of its inverse, modulo 2**64."""
    if which not in _powers or len(_powers[which][0]) < size:
        base = int(BASES[which])
        tables = []
        for factor in (base, pow(base, -1, 1 << 64)):
            steps = np.full(max(size, 1 << 17), factor, np.uint64)
            steps[0] = 1
            tables.append(np.multiply.accumulate(steps))
        _powers[which] = tuple(tables)
    return _powers[which]


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole number."""
    values = (values ^ values >> np.uint64(32)) * np.uint64(0xD6E8FEB86659FD93)
    values = (values ^ values >> np.uint64(32)) * np.uint64(0xD6E8FEB86659FD93)
    return values ^ values >> np.uint64(32)


class Substrings:
    """Hash of any substring of a byte array, from one pass over it."""

    def __init__(self, data: np.ndarray, which: int = 0):
        self.powers, self.inverses = _power_tables(which, len(data) + 1)
        self.sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum((data.astype(np.uint64) + np.uint64(1)) * self.powers[: len(data)], out=self.sums[1:])

    def hashes(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mixed((self.sums[ends] - self.sums[starts]) * self.inverses[starts])


# ASCII letters in lower case and digits stay; other ASCII characters separate words.
_WORDS = bytes(c if c >= 128 or chr(c).isalnum() else 32 for c in range(256))


def word_hashes(text: str) -> np.ndarray:
    """One hash for each word, case and punctuation aside."""
    data = np.frombuffer(text.lower().encode("utf-8", "replace").translate(_WORDS), np.uint8)
    inside = np.zeros(len(data) + 2, np.int8)
    inside[1:-1] = data != 32
    edges = np.flatnonzero(np.diff(inside))
    return Substrings(data).hashes(edges[::2], edges[1::2])


def shingle_hashes(words: np.ndarray, size: int = 5) -> np.ndarray:
    """Hash of every run of `size` words; of all words where there are fewer."""
    size = min(size, len(words))
    count = len(words) - size + 1 if size else 0
    total = np.full(count, size, np.uint64)
    for i in range(size):
        total = mixed(total * BASES[1] + words[i : i + count])
    return total
