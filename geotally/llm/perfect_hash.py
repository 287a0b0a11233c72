"""Minimal perfect hash over integer keys, built and queried as arrays.

Level by level, keys that fall alone on a bit claim it and the others go on to the next
level. A key's slot is the number of claimed bits before its own, so n keys fill slots
0 to n-1. Keys are not stored; callers keep a fingerprint per slot to tell strangers.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

BITS_PER_KEY = 2


def mixed(keys: np.ndarray, seed: int) -> np.ndarray:
    """A 64-bit hash of each key (the finalizer of SplitMix64)."""
    x = keys.astype(np.uint64) + np.uint64((seed + 1) * 0x9E3779B97F4A7C15 & (1 << 64) - 1)
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


@dataclass
class PerfectHash:
    sizes: np.ndarray  # bits of each level
    bits: np.ndarray   # all levels' bits, one after another, as booleans

    @classmethod
    def build(cls, keys: np.ndarray) -> PerfectHash:
        """``keys`` must be distinct."""
        sizes, levels, left = [], [], keys
        while len(left):
            size = BITS_PER_KEY * len(left) + 1
            at = (mixed(left, len(sizes)) % np.uint64(size)).astype(np.int64)
            alone = np.bincount(at, minlength=size) == 1
            sizes.append(size)
            levels.append(alone)
            left = left[~alone[at]]
        return cls(np.array(sizes, np.int64), np.concatenate(levels) if levels else np.zeros(0, bool))

    def slots(self, keys: np.ndarray) -> np.ndarray:
        """Each key's slot; -1 where no level claims it, which only strangers meet."""
        before = np.concatenate([[0], np.cumsum(self.bits)])
        found, open_, base = np.full(len(keys), -1, np.int64), np.arange(len(keys)), 0
        for level, size in enumerate(self.sizes.tolist()):
            at = (mixed(keys[open_], level) % np.uint64(size)).astype(np.int64) + base
            hit = self.bits[at]
            found[open_[hit]] = before[at[hit]]
            open_, base = open_[~hit], base + size
        return found
