"""Hash functions for words and word windows that are deterministic across processes."""

from collections.abc import Sequence
from functools import cache

import numpy as np
from xxhash import xxh3_64_intdigest


def hash_words(words: Sequence[str]) -> np.ndarray:
    """Return a 64-bit hash of each word."""
    return np.fromiter(
        map(xxh3_64_intdigest, map(str.encode, words)), np.uint64, len(words)
    )


def hash_windows(word_hashes: np.ndarray, width: int) -> np.ndarray:
    """Return a 64-bit hash per sliding window of ``width`` words; empty if there are too few."""
    if len(word_hashes) < width:
        return word_hashes[:0]
    return np.correlate(word_hashes, odd_multipliers("window", width), "valid")


@cache
def odd_multipliers(purpose: str, count: int) -> np.ndarray:
    """Return fixed pseudo-random multipliers, odd so that each is a bijection modulo 2**64."""
    return hash_words(
        [f"{purpose} {count} {index}" for index in range(count)]
    ) | np.uint64(1)
