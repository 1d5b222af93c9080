"""Score text quality with a compression-based classifier.

A Zstandard dictionary is trained on each class, good and bad. A text's margin is the number of
bytes the good dictionary saves over the bad one, per byte of text. A calibration curve, fitted on
labelled texts held out from dictionary training, maps the margin to the probability of being good.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace
from functools import lru_cache

import zstandard
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from aislewise.llm.calibration import Calibration
from aislewise.llm.shuffles import checkpoint_and_release
from aislewise.llm.tasks import text_bytes, map_texts

# Compress in chunks, because a dictionary only helps until a text can back-reference itself.
_CHUNK_BYTES = 512
# Short texts give noisy margins, so smooth each with this many pseudo-bytes at the mean margin.
_PRIOR_BYTES = 128
_COMPRESSION_LEVEL = 3
_MARGIN_DECIMALS = 4


@dataclass(frozen=True)
class CompressionClassifier:
    """A binary classifier with one compression dictionary per class and a calibrated margin."""

    good: bytes
    bad: bytes
    usual_margin: float = 0.0
    calibration: Calibration = Calibration()

    @classmethod
    def fit(
        cls,
        documents: DataFrame,
        labels: DataFrame,
        max_rows: int = 20_000,
        max_chunks_per_class: int = 8000,
        dictionary_bytes: int = 64 * 1024,
    ) -> "CompressionClassifier":
        """Train on the documents whose ``doc_id`` has a ``label`` of 1 (good) or 0 (bad).

        At most ``max_rows`` labels are sampled by hash. Half of each class is held out for
        calibration. The other half supplies up to ``max_chunks_per_class`` 512-byte chunks for
        dictionary training. Other labels and null ids are ignored, duplicates count once, and a
        text with both labels counts for both classes. If either class has no dictionary, every
        text is scored as the smoothed fraction of good texts.
        """
        sample = _sample_labelled_texts(documents, labels, max_rows)
        chunks = _sample_chunks(
            sample.filter(~F.col("calibrates")), max_chunks_per_class
        )
        good_dict, bad_dict = (
            _train_dictionary(chunks[label], dictionary_bytes) for label in (1, 0)
        )
        model = cls(good_dict, bad_dict) if good_dict and bad_dict else cls(b"", b"")
        calibration_set = sample.filter("calibrates") if model.good else sample
        return model._calibrated(calibration_set)

    def savings(self, texts: Sequence[str]) -> Iterator[tuple[int, int]]:
        """Yield (bytes saved by the good dictionary over the bad one, byte size) for each text."""
        compress_good = _build_compressor(self.good).compress
        compress_bad = _build_compressor(self.bad).compress
        for data in map(str.encode, texts):
            chunks = (
                data[i : i + _CHUNK_BYTES] for i in range(0, len(data), _CHUNK_BYTES)
            )
            yield sum(
                len(compress_bad(chunk)) - len(compress_good(chunk)) for chunk in chunks
            ), len(data)

    def margin(
        self, bytes_saved: Column | int, n_bytes: Column | int
    ) -> Column | float:
        """Return the bytes saved per input byte, shrunk toward the mean margin for short texts."""
        return (bytes_saved + self.usual_margin * _PRIOR_BYTES) / (
            n_bytes + _PRIOR_BYTES
        )

    def scores(self, texts: Sequence[str]) -> list[float]:
        """Return the probability that each text is good."""
        margins = [self.margin(*saving) for saving in self.savings(texts)]
        return self.calibration.chances(margins).tolist()

    def _calibrated(self, labelled: DataFrame) -> "CompressionClassifier":
        """Return a copy calibrated on a margin histogram, whose size is bounded by rounding."""
        broadcast_model = labelled.sparkSession.sparkContext.broadcast(self)
        savings = map_texts(
            labelled,
            lambda texts: broadcast_model.value.savings(texts),
            "saved bigint, size bigint",
        )
        metrics = checkpoint_and_release(savings.drop("text"))
        mean_margin = F.try_divide(F.sum("saved"), F.sum("size"))
        centred = replace(
            self, usual_margin=metrics.select(mean_margin).first()[0] or 0.0
        )
        margin_bin = F.round(
            centred.margin(F.col("saved"), F.col("size")), _MARGIN_DECIMALS
        )
        histogram = (
            metrics.groupBy(margin_bin).agg(F.count("*"), F.sum("label")).collect()
        )
        return replace(centred, calibration=Calibration.fit(histogram))


def score_quality(documents: DataFrame, model: CompressionClassifier) -> DataFrame:
    """Add ``score``, the probability that a document is good, based only on its full text.

    A null or empty text gives no evidence, so it is scored at the mean margin. There is no shuffle.
    """
    broadcast_model = documents.sparkSession.sparkContext.broadcast(model)
    return map_texts(
        documents,
        lambda texts: zip(broadcast_model.value.scores(texts)),
        "score double",
    )


def _sample_labelled_texts(
    documents: DataFrame, labels: DataFrame, max_rows: int
) -> DataFrame:
    """Return distinct labelled texts, sampling labels first so only their texts are shuffled."""
    valid_labels = (
        labels.filter(F.col("label").isin(0, 1)).select("doc_id", "label").distinct()
    )
    matched_labels = valid_labels.join(
        documents.select("doc_id").distinct().hint("merge"), "doc_id", "left_semi"
    )
    sampled_labels = checkpoint_and_release(
        matched_labels.orderBy(F.xxhash64("doc_id"), "label").limit(max_rows)
    )
    texts = documents.select("doc_id", text_bytes().alias("text"))
    sample = checkpoint_and_release(
        texts.join(F.broadcast(sampled_labels), "doc_id").drop("doc_id").distinct()
    )
    # Alternate rows within each class so even a tiny class has both training and calibration data.
    hashed = sample.withColumn("hash", F.xxhash64("text"))
    bounded = hashed.drop("text").orderBy("hash", "label").limit(max_rows)
    rank = F.row_number().over(Window.partitionBy("label").orderBy("hash"))
    splits = checkpoint_and_release(bounded.withColumn("calibrates", rank % 2 == 0))
    return hashed.join(F.broadcast(splits), ["label", "hash"])


def _sample_chunks(sample: DataFrame, max_chunks: int) -> dict[int, list[bytes]]:
    """Sample up to ``max_chunks`` chunks per label by hash, from anywhere in its texts."""
    starts = F.sequence(F.lit(1), F.length("text"), F.lit(_CHUNK_BYTES))
    chunks = (
        sample.filter(F.length("text") > 0)
        .withColumn("start", F.explode(starts))
        .select(
            "label", F.substring("text", F.col("start"), _CHUNK_BYTES).alias("piece")
        )
        .orderBy(F.xxhash64("piece"))
    )
    # Checkpoint first to avoid collecting every partition's top chunks to the driver.
    by_label = {
        label: checkpoint_and_release(
            chunks.filter(F.col("label") == label).limit(max_chunks)
        )
        for label in (0, 1)
    }
    return {
        label: [row.piece for row in df.collect()] for label, df in by_label.items()
    }


def _train_dictionary(chunks: list[bytes], size: int) -> bytes:
    """Train a dictionary, falling back to the raw chunks if there is too little training data."""
    try:
        return zstandard.train_dictionary(
            size, chunks, k=200, d=6, level=_COMPRESSION_LEVEL
        ).as_bytes()
    except zstandard.ZstdError:
        return b"".join(chunks)[:size]


@lru_cache(maxsize=4)
def _build_compressor(dictionary: bytes) -> zstandard.ZstdCompressor:
    compression_dict = zstandard.ZstdCompressionDict(dictionary)
    return zstandard.ZstdCompressor(
        _COMPRESSION_LEVEL, compression_dict, write_dict_id=False
    )
