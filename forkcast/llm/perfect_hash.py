"""A minimal perfect hash: each of n known keys gets its own slot from 0 to n - 1, at about three bits a key.

On each level the keys that are left pick a place among twice as many.  Those
alone at their place are marked there, and the others go on to the next level.
A key's slot is the number of marks before its own.
"""

from __future__ import annotations

import numpy as np

from forkcast.llm.words import mix


def _places(keys: np.ndarray, level: int, size: int) -> np.ndarray:
    seed = np.uint64(level * 0x9E3779B97F4A7C15 % (1 << 64))
    return (mix(keys.astype(np.uint64) + seed) % np.uint64(size)).astype(np.int64)


def build(keys: np.ndarray) -> tuple[list[int], np.ndarray]:
    """The size of each level and the marks of all levels as packed bits, for distinct ``keys``."""
    sizes, marks = [], []
    while len(keys):
        size = 2 * len(keys)
        places = _places(keys, len(sizes), size)
        alone = np.bincount(places, minlength=size) == 1
        keys = keys[~alone[places]]
        sizes.append(size)
        marks.append(alone)
    return sizes, np.packbits(np.concatenate(marks)) if marks else np.zeros(0, np.uint8)


class PerfectHash:
    """Slots of the keys that ``build`` was given."""

    def __init__(self, sizes: list[int], marks: np.ndarray):
        self.sizes = sizes
        self.marks = np.unpackbits(marks).astype(bool)
        self.slot = (np.cumsum(self.marks) - 1).astype(np.int32)

    def slots(self, keys: np.ndarray) -> np.ndarray:
        """The slot of each key.  A key that was not built in gets any slot, or -1."""
        out, left, start = np.full(len(keys), -1, np.int64), np.arange(len(keys)), 0
        for level, size in enumerate(self.sizes):
            at = start + _places(keys[left], level, size)
            found = self.marks[at]
            out[left[found]] = self.slot[at[found]]
            left, start = left[~found], start + size
        return out
