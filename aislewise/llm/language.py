"""Identify languages with a string kernel and kernel ridge regression.

The blended-spectrum presence kernel is the cosine similarity of two texts' sets of character
n-grams of length one to four. The Nyström method approximates each language's one-vs-rest
regression using kernel values against a few landmark texts. Tasks compute partial sums of the
normal equations, so the size of the collected matrices is bounded by the number of landmarks.
"""

import zlib
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import cache
from itertools import islice

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from aislewise.llm.characters import LETTER, character_classes, code_points, folded_case
from aislewise.llm.shuffles import checkpoint_and_release
from aislewise.llm.tasks import decode, map_rows, text_bytes, map_texts

UNDETERMINED = "und"

_MAX_NGRAM_LENGTH = 4
_FEATURE_BITS = 18
_N_FEATURES = 2**_FEATURE_BITS
_FEATURE_BATCH_SIZE = 2048
_TEXT_BATCH_SIZE = 64
_TRAINING_TASKS = 8
_OVERSAMPLING = 1.25
_SPACE = ord(" ")
# The 32-bit multiplier for Fibonacci hashing.
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)


@dataclass(frozen=True)
class LanguageModel:
    """A language classifier with one weight per hashed n-gram and language.

    The weights are the product of the landmarks' n-gram matrix and the regression coefficients.
    Precomputing it gives the same scores as evaluating the kernel, at a fraction of the cost.
    """

    languages: Sequence[str]
    weights: np.ndarray

    @classmethod
    def fit(
        cls,
        training_data: DataFrame,
        max_texts_per_language: int = 4000,
        n_landmarks: int = 512,
        ridge: float = 0.01,
    ) -> "LanguageModel":
        """Train on ``text`` and ``lang``, ignoring null labels and texts with no letters.

        Up to ``max_texts_per_language`` distinct texts per language are sampled by hash. Landmarks
        are split evenly across languages.
        """
        valid_texts = training_data.filter(
            F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}")
        )
        hashed_texts = valid_texts.select(
            "lang", text_bytes().alias("text"), F.xxhash64("text").alias("hash")
        )
        text_counts = (
            hashed_texts.groupBy("lang")
            .agg(F.approx_count_distinct("hash"))
            .take(n_landmarks + 1)
        )
        languages = sorted(dict(text_counts))
        if len(languages) > n_landmarks:
            raise ValueError(
                f"{n_landmarks} landmarks are too few for all the languages"
            )
        if not languages:
            return cls([], np.zeros((_N_FEATURES, 0)))
        sample = _sample_per_language(
            hashed_texts, dict(text_counts), max_texts_per_language
        )
        landmarks = _Landmarks.of(
            sample.filter(F.col("rank") <= n_landmarks // len(languages))
        )
        gram, moments = _build_normal_equations(sample, landmarks, languages)
        regularised_gram = gram + ridge * landmarks.own_kernel()
        coefficients = np.linalg.pinv(regularised_gram, 1e-12, hermitian=True) @ moments
        return cls(languages, landmarks.times(coefficients))

    def scores(self, texts: Sequence[str]) -> np.ndarray:
        """Return each text's score per language: near 1 for its own and near 0 for the others."""
        features, presence = build_presence_matrix(texts)
        return presence @ self.weights[features] / _row_norms(presence)

    def predict(self, texts: Sequence[str]) -> Iterator[tuple[str, float]]:
        """Yield each text's highest-scoring language and its score, clipped to [0, 1]."""
        for text, scores in zip(texts, self.scores(texts).round(6)):
            if self.languages and any(map(str.isalpha, text)):
                yield self.languages[scores.argmax()], min(
                    max(float(scores.max()), 0.0), 1.0
                )
            else:
                yield UNDETERMINED, 0.0


def identify_languages(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred`` and a ``score`` in [0, 1], based only on each document's full text.

    Scores are low for very short texts, mixed-language texts and unseen languages. Ties are broken
    by language name. Null texts, texts with no letters, and all texts under an empty model get
    ``und`` with a score of 0. No shuffle is required.
    """
    broadcast_model = documents.sparkSession.sparkContext.broadcast(model)
    return map_texts(
        documents,
        lambda texts: broadcast_model.value.predict(texts),
        "lang_pred string, score double",
    )


def build_presence_matrix(texts: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
    """Return the hashed n-grams found in ``texts`` and a binary text-by-n-gram presence matrix."""
    ngrams_per_text = [_hash_ngrams(text) for text in texts]
    is_present = np.zeros(_N_FEATURES, bool)
    for ngrams in ngrams_per_text:
        is_present[ngrams] = True
    features = np.flatnonzero(is_present)
    column_indices = is_present.cumsum() - 1
    presence = np.zeros((len(texts), len(features)), np.float32)
    for row, ngrams in zip(presence, ngrams_per_text):
        row[column_indices[ngrams]] = 1
    return features, presence


@dataclass(frozen=True)
class _Landmarks:
    """A bit-packed n-gram-by-landmark presence matrix and the L2 norm of each landmark."""

    bits: np.ndarray
    norms: np.ndarray

    @classmethod
    def of(cls, texts: DataFrame) -> "_Landmarks":
        """Collect each landmark as a compressed bitset, at most 32 kB regardless of text length."""

        def encode_bitsets(rows: Iterator[tuple]) -> Iterator[tuple]:
            for (text,) in rows:
                is_present = (
                    np.bincount(_hash_ngrams(decode(text)), minlength=_N_FEATURES) > 0
                )
                yield (zlib.compress(np.packbits(is_present)),)

        encoded_texts = map_rows(texts.select("text"), encode_bitsets, "bits binary")
        bitsets = sorted(row.bits for row in encoded_texts.collect())
        bits = np.zeros((_N_FEATURES, (len(bitsets) + 7) // 8), np.uint8)
        ngram_counts = []
        for index, bitset in enumerate(bitsets):
            ngrams = np.flatnonzero(
                np.unpackbits(np.frombuffer(zlib.decompress(bitset), np.uint8))
            )
            bits[ngrams, index // 8] |= 0x80 >> index % 8
            ngram_counts.append(len(ngrams))
        return cls(bits, np.sqrt(ngram_counts))

    def kernel(self, texts: Sequence[str]) -> np.ndarray:
        """Return the kernel matrix between the texts and the landmarks."""
        features, presence = build_presence_matrix(texts)
        n_shared = sum(
            presence[:, batch_slice] @ rows
            for batch_slice, rows in self._unpacked(features)
        )
        return n_shared / _row_norms(presence) / self.norms

    def own_kernel(self) -> np.ndarray:
        """Return the pairwise kernel matrix of the landmarks."""
        active_features = np.flatnonzero(self.bits.any(axis=1))
        n_shared = sum(rows.T @ rows for _, rows in self._unpacked(active_features))
        return n_shared / np.outer(self.norms, self.norms)

    def times(self, coefficients: np.ndarray) -> np.ndarray:
        """Convert per-landmark coefficients to per-n-gram weights."""
        scaled = coefficients / self.norms[:, None]
        active_features = np.flatnonzero(self.bits.any(axis=1))
        weights = np.zeros((_N_FEATURES, scaled.shape[1]))
        for batch_slice, rows in self._unpacked(active_features):
            weights[active_features[batch_slice]] = rows @ scaled
        return weights

    def _unpacked(self, features: np.ndarray) -> Iterator[tuple[slice, np.ndarray]]:
        for start in range(0, len(features), _FEATURE_BATCH_SIZE):
            batch_slice = slice(start, start + _FEATURE_BATCH_SIZE)
            rows = np.unpackbits(
                self.bits[features[batch_slice]], axis=1, count=len(self.norms)
            )
            yield batch_slice, rows.astype(np.float32)


def _sample_per_language(
    hashed_texts: DataFrame, text_counts: Mapping[str, int], sample_size: int
) -> DataFrame:
    """Return the ``sample_size`` lowest-hash distinct texts per language, with their ``rank``.

    Hashes are uniformly distributed, so a hash cutoff can be estimated from each language's text
    count. Only slightly more rows than the sample are shuffled, however many the language has.
    """
    fractions = [
        _OVERSAMPLING * (sample_size + 20) / max(count, 1)
        for count in text_counts.values()
    ]
    fraction = F.map_from_arrays(F.lit(list(text_counts)), F.lit(fractions))[
        F.col("lang")
    ]
    candidates = hashed_texts.filter(
        F.col("hash") / 2.0**64 + 0.5 <= fraction
    ).distinct()
    rank = F.row_number().over(Window.partitionBy("lang").orderBy("hash"))
    sample = candidates.withColumn("rank", rank).filter(F.col("rank") <= sample_size)
    return checkpoint_and_release(
        sample.repartition(_TRAINING_TASKS, "hash").sortWithinPartitions("hash", "lang")
    )


def _build_normal_equations(
    sample: DataFrame, landmarks: _Landmarks, languages: Sequence[str]
) -> tuple[np.ndarray, np.ndarray]:
    """Return K'K and K'Y, where K is the sample's kernel matrix and Y its one-hot labels."""
    broadcast_landmarks = sample.sparkSession.sparkContext.broadcast(landmarks)
    shape = len(landmarks.norms), len(landmarks.norms) + len(languages)

    def sum_partition(rows: Iterator[tuple]) -> Iterator[tuple]:
        total = np.zeros(shape)
        while batch := list(islice(rows, _TEXT_BATCH_SIZE)):
            kernel = broadcast_landmarks.value.kernel(
                [decode(text) for text, _ in batch]
            )
            targets = [
                [label == language for language in languages] for _, label in batch
            ]
            total += kernel.T @ np.hstack([kernel, targets])
        yield (total.tobytes(),)

    # Each task returns a full matrix, so cap the task count regardless of input partitioning.
    coalesced_sample = sample.select("text", "lang").coalesce(_TRAINING_TASKS)
    partial_sums = map_rows(coalesced_sample, sum_partition, "sums binary").collect()
    total = sum(np.frombuffer(row.sums).reshape(shape) for row in partial_sums)
    return total[:, : shape[0]], total[:, shape[0] :]


def _hash_ngrams(text: str) -> np.ndarray:
    """Hash character n-grams after lowercasing and collapsing runs of non-letters to one space."""
    codes = _build_lowercase_table()[code_points(f" {text} ")]
    codes = codes[np.append(True, (codes[1:] != _SPACE) | (codes[:-1] != _SPACE))]
    hashes = [codes * _HASH_MULTIPLIER]
    for length in range(1, _MAX_NGRAM_LENGTH):
        prefix_hashes = hashes[-1][:-1]
        hashes.append(
            (prefix_hashes ^ (prefix_hashes >> 15) ^ codes[length:]) * _HASH_MULTIPLIER
        )
    ngrams = (np.concatenate(hashes) >> (32 - _FEATURE_BITS)).astype(np.intp)
    return np.flatnonzero(np.bincount(ngrams)) if len(ngrams) > _N_FEATURES else ngrams


def _row_norms(presence: np.ndarray) -> np.ndarray:
    return np.sqrt(presence.sum(axis=1, keepdims=True), dtype=np.float64)


@cache
def _build_lowercase_table() -> np.ndarray:
    """Build a code point table mapping letters and marks to lowercase, and the rest to a space."""
    return np.where(character_classes() == LETTER, folded_case(), np.uint32(_SPACE))
