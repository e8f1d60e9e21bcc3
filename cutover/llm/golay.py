"""Fuzzy keys for segments of bits, by the perfect binary Golay code.

Every word of 23 bits lies within three bits of exactly one of the code's 4,096
codewords. Two words that differ in one bit therefore share a codeword among those
that either reaches by changing at most one bit: one to six per word.
"""

from __future__ import annotations

import functools
from itertools import combinations

import numpy as np

LENGTH, CHECK_BITS = 23, 11
GENERATOR = 0b101011100011


def _remainder(word: int) -> int:
    for bit in range(LENGTH - 1, CHECK_BITS - 1, -1):
        if word >> bit & 1:
            word ^= GENERATOR << (bit - CHECK_BITS)
    return word


@functools.lru_cache(maxsize=1)
def _tables() -> tuple[np.ndarray, np.ndarray]:
    """Remainders of words whose low bits are zero, by their high bits, and the error that each remainder tells of."""
    high = np.array([_remainder(word << CHECK_BITS) for word in range(1 << (LENGTH - CHECK_BITS))], dtype=np.int32)
    errors = np.zeros(1 << CHECK_BITS, dtype=np.int32)
    for weight in range(1, 4):
        for bits in combinations(range(LENGTH), weight):
            error = sum(1 << bit for bit in bits)
            errors[_remainder(error)] = error
    return high, errors


def nearest(words: np.ndarray) -> np.ndarray:
    """Index, from 0 to 4095, of the codeword nearest to each 23-bit word."""
    high, errors = _tables()
    remainder = high[words >> CHECK_BITS] ^ (words & (1 << CHECK_BITS) - 1)
    return (words ^ errors[remainder]) >> CHECK_BITS


def reachable(words: np.ndarray, width: int) -> np.ndarray:
    """Per word, the indices nearest to it and to each word that differs in one of its low ``width`` bits.

    A row holds ``width + 1`` indices, many of them equal; its first is the word's own.
    """
    flips = np.concatenate([[0], 1 << np.arange(width)]).astype(np.int32)
    return nearest(words.astype(np.int32)[:, None] ^ flips)
