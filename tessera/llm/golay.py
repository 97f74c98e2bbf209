"""The binary Golay code as a fuzzy hash of 23-bit words.

The code has 4,096 words of 23 bits, any two of which differ in at least 7
bits, and every 23-bit word lies within 3 bits of exactly one of them.  A
word's keys are the numbers of all code words within 4 bits: one key for
words within 2 bits of the code, six for the others.  Two words that differ
in at most 2 bits always share a key.
"""

from __future__ import annotations

from functools import cache
from itertools import combinations

import numpy as np

GENERATOR = 0b101011100011  # x^11 + x^9 + x^7 + x^6 + x^5 + x + 1
BITS, DATA_BITS, CHECK_BITS = 23, 12, 11
MOST_KEYS = 6


def _remainder(word: int) -> int:
    for bit in range(BITS - 1, CHECK_BITS - 1, -1):
        if word >> bit & 1:
            word ^= GENERATOR << (bit - CHECK_BITS)
    return word


@cache
def _tables() -> tuple[np.ndarray, np.ndarray]:
    """The remainder of every possible 12-bit upper part, and for every
    remainder the upper parts of the error patterns of up to 4 bits that
    leave it (-1 where there are fewer than six)."""
    upper = np.array([_remainder(u << CHECK_BITS) for u in range(1 << DATA_BITS)])
    single = [_remainder(1 << b) for b in range(BITS)]
    patterns: list[list[int]] = [[] for _ in range(1 << CHECK_BITS)]
    for weight in range(5):
        for bits in combinations(range(BITS), weight):
            left = 0
            for b in bits:
                left ^= single[b]
            patterns[left].append(sum(1 << b for b in bits) >> CHECK_BITS)
    table = np.full((1 << CHECK_BITS, MOST_KEYS), -1)
    for left, uppers in enumerate(patterns):
        table[left, : len(uppers)] = uppers
    return upper, table


def keys(words: np.ndarray) -> np.ndarray:
    """The keys (0 to 4095) of each 23-bit word, one row of six per word,
    filled up with -1."""
    upper, table = _tables()
    high = words >> CHECK_BITS
    errors = table[upper[high] ^ (words & (1 << CHECK_BITS) - 1)]
    return np.where(errors < 0, -1, errors ^ high[:, None])
