"""Hashes of the words and word sequences of texts, computed for many texts at once.

A word is a run of bytes other than ASCII white space.  Its hash depends on its
bytes alone, so it is the same in every task and on every machine.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

PIECE_BYTES = 1 << 20  # bytes hashed at once; bounds the temporary arrays

_SPACE = np.zeros(256, bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True
_random = np.random.default_rng(20240229)
_CODES = _random.integers(1, 1 << 63, 256, dtype=np.uint64)
_CODES[_SPACE] = 0
_LOWER_CODES = _CODES.copy()
_LOWER_CODES[ord("A") : ord("Z") + 1] = _CODES[ord("a") : ord("z") + 1]
_BASE = np.uint64(0x9E3779B97F4A7C15)
_STEP = np.uint64(0xD1342543DE82EF95)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over the 64 output bits."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def _powers(base: np.uint64, count: int) -> np.ndarray:
    powers = np.full(count, base, np.uint64)
    powers[:1] = 1
    return np.multiply.accumulate(powers)


@dataclass
class Words:
    """``hashes`` of all words in order; the words of text i are ``hashes[first[i]:first[i + 1]]``."""

    hashes: np.ndarray
    first: np.ndarray

    def of(self, text: int) -> np.ndarray:
        return self.hashes[self.first[text] : self.first[text + 1]]


def hash_words(data: np.ndarray, bounds: np.ndarray, lower: bool = False) -> Words:
    """Words of the texts that ``data`` holds one after another; ``lower`` reads A-Z as a-z."""
    begins = ~_SPACE[data]
    after = np.ones(len(data), bool)
    after[1:] = ~begins[:-1]
    after[bounds[:-1][bounds[:-1] < len(data)]] = True
    starts = np.flatnonzero(begins & after)
    hashes = np.zeros(len(starts), np.uint64)
    if len(starts):
        codes = _LOWER_CODES if lower else _CODES
        lengths = np.diff(starts, append=len(data))
        powers = _powers(_BASE, int(lengths.max()))
        cuts = np.unique(np.append(np.searchsorted(starts, np.arange(0, len(data), PIECE_BYTES)), len(starts)))
        for i, j in zip(cuts[:-1], cuts[1:]):
            begin, end = starts[i], starts[j] if j < len(starts) else len(data)
            place = np.arange(begin, end) - np.repeat(starts[i:j], lengths[i:j])
            hashes[i:j] = np.add.reduceat(codes[data[begin:end]] * powers[place], starts[i:j] - begin)
    return Words(mix(hashes), np.searchsorted(starts, bounds))


def hash_runs(hashes: np.ndarray, length: int) -> np.ndarray:
    """Hash of each run of ``length`` consecutive words, by the place of its first word."""
    count = len(hashes) - length + 1
    if count <= 0:
        return np.zeros(0, np.uint64)
    total = np.zeros(count, np.uint64)
    for j in range(length):
        total = total * _STEP + hashes[j : j + count]
    return mix(total)


def prefix_sums(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sums from which ``hash_spans`` gets the hash of any run of words."""
    powers = _powers(_STEP, len(hashes) + 1)
    sums = np.zeros(len(hashes) + 1, np.uint64)
    np.cumsum(hashes * powers[:-1], out=sums[1:])
    return sums, powers


def hash_spans(sums: np.ndarray, powers: np.ndarray, begin: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Hash of words ``begin`` to ``end`` (exclusive), the same wherever the run stands."""
    inverse = np.uint64(pow(int(_STEP), -1, 1 << 64))
    back = _powers(inverse, len(powers))
    return mix((sums[end] - sums[begin]) * back[begin] + (end - begin).astype(np.uint64))
