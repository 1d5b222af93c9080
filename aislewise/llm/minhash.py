"""MinHash signatures over word shingles, with Bayesian pruning of candidate pairs.

Pruning uses BayesLSH-Lite (Satuluri and Parthasarathy, 2012) with a uniform prior.
"""

import math
from collections.abc import Iterable
from dataclasses import dataclass
from functools import cached_property

import numpy as np

from aislewise.llm.hashing import odd_multipliers, hash_windows, hash_words

VALUE_TYPE = np.dtype("<u2")

_VALUES_PER_STEP = 32
_SHINGLE_BATCH_SIZE = 1024


@dataclass(frozen=True)
class MinHasher:
    """Finds candidate text pairs that may have a Jaccard similarity of at least ``threshold``.

    ``tolerance`` bounds both the probability that a pair at the threshold shares no LSH band of
    ``band_size`` values, and the posterior probability at which a pair is pruned.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    tolerance: float = 1e-7
    band_size: int = 5

    def __post_init__(self) -> None:
        if not (0 < self.threshold <= 1 and 0 < self.tolerance < 1):
            raise ValueError("threshold and tolerance must lie between 0 and 1")
        if min(self.shingle_words, self.band_size) < 1:
            raise ValueError("shingle_words and band_size must be positive")

    @cached_property
    def n_bands(self) -> int:
        """The minimum number of bands that keeps the false negative rate within the tolerance."""
        band_miss_prob = 1 - self.threshold**self.band_size
        return (
            math.ceil(math.log(self.tolerance, band_miss_prob)) if band_miss_prob else 1
        )

    def shingles(self, text: str) -> Iterable[tuple[str, ...]]:
        """Return lowercase word n-grams. A text with fewer than n words is a single shingle."""
        words = self._words(text)
        return zip(
            *(words[start:] for start in range(min(self.shingle_words, len(words))))
        )

    def signature(self, text: str) -> bytes:
        """Return the minimum shingle hash under each permutation, XOR-folded to 16 bits."""
        words = self._words(text)
        hashes = hash_windows(hash_words(words), min(self.shingle_words, len(words)))
        shingles = (hashes >> 32).astype(np.uint32)
        permutations = odd_multipliers("minhash", self.n_bands * self.band_size).astype(
            np.uint32
        )
        min_hashes = np.full(len(permutations), 2**32 - 1, np.uint32)
        for start in range(0, len(shingles), _SHINGLE_BATCH_SIZE):
            permuted = (
                permutations[:, None] * shingles[start : start + _SHINGLE_BATCH_SIZE]
            )
            np.minimum(min_hashes, permuted.min(axis=1), out=min_hashes)
        return (min_hashes ^ (min_hashes >> 16)).astype(VALUE_TYPE).tobytes()

    def share_a_band(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return a boolean matrix marking the left and right signatures that share an LSH band."""
        weights = odd_multipliers("band", self.band_size)
        left_bands, right_bands = (
            side.reshape(len(side), self.n_bands, self.band_size) @ weights
            for side in (left, right)
        )
        return (left_bands[:, None] == right_bands).any(axis=2)

    def prune(self, signatures: np.ndarray, pairs: np.ndarray) -> np.ndarray:
        """Compare signatures incrementally, dropping pairs unlikely to reach the threshold."""
        matches = np.zeros(len(pairs), np.int64)
        for value_slice, min_matches in self._schedule:
            chunk = signatures[:, value_slice]
            matches += (chunk[pairs[:, 0]] == chunk[pairs[:, 1]]).sum(axis=1)
            keep_mask = matches >= min_matches
            pairs = pairs[keep_mask]
            matches = matches[keep_mask]
            if not len(pairs):
                break
        return pairs

    def posterior(self, n_compared: int) -> np.ndarray:
        """Return P(similarity >= threshold) for each match count from 0 to ``n_compared``.

        After m matches in n values the similarity is Beta(m + 1, n - m + 1). Its tail above t is
        the probability of at most m successes in n + 1 trials with success probability t.
        """
        trials = n_compared + 1
        successes = np.arange(n_compared + 1)
        prob = min(self.threshold, 1 - self.tolerance)
        log_binom = np.append(
            0, np.log((trials - successes[:-1]) / successes[1:]).cumsum()
        )
        log_sequence_prob = successes * math.log(prob) + (
            trials - successes
        ) * math.log1p(-prob)
        return np.exp(log_binom + log_sequence_prob).cumsum()

    @cached_property
    def _schedule(self) -> list[tuple[slice, int]]:
        """The signature slice and minimum cumulative match count for each pruning step."""
        n_values = self.n_bands * self.band_size
        starts = range(0, n_values, _VALUES_PER_STEP)
        steps = [
            slice(start, min(start + _VALUES_PER_STEP, n_values)) for start in starts
        ]
        return [
            (step, self.posterior(step.stop).searchsorted(self.tolerance))
            for step in steps
        ]

    @staticmethod
    def _words(text: str) -> list[str]:
        return text.lower().split() or [""]
