"""Hashed word shingles of whole texts, computed on byte arrays."""

from __future__ import annotations

import numpy as np

BASE = 0x9E3779B97F4A7C15
PLACES = np.array([0xD6E8FEB86659FD93, 0xA0761D6478BD642F, 0xE7037ED1A0B428DB, 0x8EBC6AF09C88C6E3, 0x589965CC75374CC3], np.uint64)
SPACE = np.zeros(256, bool)
SPACE[[9, 10, 11, 12, 13, 32]] = True


def mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


class Powers:
    """Powers of an odd base and of its inverse modulo 2**64, extended on demand."""

    def __init__(self, base: int = BASE) -> None:
        self.base, self.inverse = base, pow(base, -1, 1 << 64)
        self.up = self.down = np.ones(1, np.uint64)

    def upto(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(self.up) < n:
            self.up, self.down = (np.cumprod(np.r_[np.uint64(1), np.full(n, b, np.uint64)], dtype=np.uint64) for b in (self.base, self.inverse))
        return self.up, self.down


POWERS = Powers()


def word_hashes(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """A hash of every lower-cased word, and the index of its text. Words end at ASCII white space."""
    encoded = [(t or "").lower().encode("utf-8", "replace") for t in texts]
    raw = np.frombuffer(b" ".join(encoded) + b" ", np.uint8)
    begins = np.cumsum([0] + [len(e) + 1 for e in encoded])
    space = SPACE[raw]
    before = np.r_[True, space[:-1]]
    first, last = np.flatnonzero(~space & before), np.flatnonzero(space & ~before)
    up, down = POWERS.upto(len(raw))
    total = np.r_[np.uint64(0), np.cumsum((raw + np.uint64(1)) * up[:len(raw)], dtype=np.uint64)]
    return mixed((total[last] - total[first]) * down[first]), np.searchsorted(begins, first, "right") - 1


def shingle_sets(texts: list[str | None], size: int = 5) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingles of ``size`` words per text: hashes in order, and each text's first place.

    A text of fewer words has one shingle of all its words; a text without words has none.
    """
    words, text = word_hashes(texts)
    number = np.bincount(text, minlength=len(texts))
    begin = np.cumsum(number) - number
    span = np.minimum(np.maximum(number, 1), size)
    starts = np.flatnonzero(np.arange(len(words)) <= (begin + number - span)[text]) if len(words) else np.zeros(0, np.int64)
    of, hashes = text[starts], np.zeros(len(starts), np.uint64)
    for k in range(size):
        inside = k < span[of]
        hashes[inside] += (words[starts[inside] + k] + np.uint64(k)) * PLACES[k % len(PLACES)]
    hashes = mixed(hashes)
    order = np.lexsort((hashes, of))
    of, hashes = of[order], hashes[order]
    new = np.ones(len(of), bool)
    new[1:] = (of[1:] != of[:-1]) | (hashes[1:] != hashes[:-1])
    return hashes[new], np.searchsorted(of[new], np.arange(len(texts) + 1))
