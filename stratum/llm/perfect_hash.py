"""Minimal perfect hashing: distinct keys to the slots 0 to n-1, in about 4 bits a key.

A key is a pair of 64-bit hashes. Keys fall on a level of twice as many bits as
there are keys. A bit that one key alone falls on is set and is that key's; all
other keys fall on the next, smaller level. A key's slot is the number of bits
set before its own.
"""

from __future__ import annotations

import numpy as np

SPACE = 2


def _places(first: np.ndarray, second: np.ndarray, level: int, size: int) -> np.ndarray:
    """The bit that each key falls on, among ``size``."""
    x = first + np.uint64(level) * (second | np.uint64(1))
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return ((x ^ (x >> np.uint64(31))) % np.uint64(size)).astype(np.int64)


def build(first: np.ndarray, second: np.ndarray) -> tuple[list[int], np.ndarray]:
    """The sizes of all levels, and their bits one after the other. Keys must be distinct."""
    sizes, levels = [], [np.zeros(0, bool)]
    while len(first):
        sizes.append(SPACE * len(first))
        places = _places(first, second, len(sizes), sizes[-1])
        levels.append(np.bincount(places, minlength=sizes[-1]) == 1)
        left = ~levels[-1][places]
        first, second = first[left], second[left]
    return sizes, np.concatenate(levels)


def slots(first: np.ndarray, second: np.ndarray, sizes: list[int], bits: np.ndarray) -> np.ndarray:
    """The slot of each key; -1 or any slot for keys that the hash was not built from."""
    before = np.cumsum(bits) - 1
    found = np.full(len(first), -1)
    left, start = np.arange(len(first)), 0
    for level, size in enumerate(sizes, 1):
        at = start + _places(first[left], second[left], level, size)
        hit = bits[at]
        found[left[hit]] = before[at[hit]]
        left, start = left[~hit], start + size
    return found
