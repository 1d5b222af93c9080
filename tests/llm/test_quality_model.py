import random
import zlib

import numpy as np
import pytest

from aislewise.llm.quality_model import CompressionClassifier, score_quality
from aislewise.llm.queries import quality_scores
from aislewise.operators.frames import literal_frame
from tests.llm.corpus import collect_sorted_by_id, make_documents_df, words
from tests.support.tables import read_parquet_records


def generate_text_for_label(label, seed, num_words=150):
    """Generate synthetic prose for a positive label, otherwise spam from a different vocabulary."""
    vocabulary = (
        words(0, 200) if label else [f"{word.upper()}!!" for word in words(1, 200)]
    )
    return " ".join(random.Random(seed).choices(vocabulary, k=num_words))


def make_labels_df(spark, rows):
    return literal_frame(spark, rows, "doc_id bigint, label int")


def test_held_out_scores_are_accurate_and_calibrated(spark, sample_tables):
    actual = collect_sorted_by_id(
        quality_scores(spark, sample_tables), "held_out", "score", "predicted"
    )

    label_rows = read_parquet_records(sample_tables, "labels")
    labelled_results = [(row["quality"], *actual[row["doc_id"]]) for row in label_rows]
    labels, _, scores, predictions = np.array(
        [row for row in labelled_results if row[1]]
    ).T
    assert [row[0] for row in actual] == [
        zlib.crc32(b"%d" % n) % 5 == 0 for n in range(len(actual))
    ]
    assert all(
        0 <= score <= 1 and prediction == (score >= 0.3)
        for _, score, prediction in actual
    )
    assert np.mean(labels == predictions) > 0.93
    assert np.mean((labels - scores) ** 2) < labels.var() / 2


def test_scores_edge_case_rows_and_long_text_with_misleading_prefix(spark):
    train_df = make_documents_df(
        spark,
        [*(generate_text_for_label(n % 2, n) for n in range(80)), None, (None, "x")],
    )
    labels = [
        *((n, n % 2) for n in range(81)),
        (0, 0),
        (1, None),
        (None, 1),
        (2, 7),
        (999, 1),
    ]
    model = CompressionClassifier.fit(
        train_df, make_labels_df(spark, labels), max_rows=60
    )
    misleading_text = f"{generate_text_for_label(1, 99, 2000)} {generate_text_for_label(0, 99, 100_000)}"
    texts = [
        generate_text_for_label(1, 99),
        generate_text_for_label(0, 99),
        misleading_text,
        None,
        "",
    ]

    scored_df = score_quality(make_documents_df(spark, texts), model)
    prose_score, spam_score, mostly_spam_score, null_score, empty_score = (
        collect_sorted_by_id(scored_df, "score")
    )

    assert prose_score > 0.8 and spam_score < 0.2 and mostly_spam_score < 0.2
    assert 0 < null_score == empty_score < 1


def test_single_class_model_returns_smoothed_prior(spark):
    documents_df = make_documents_df(
        spark,
        [
            generate_text_for_label(1, 0),
            generate_text_for_label(1, 1),
            generate_text_for_label(0, 2),
        ],
    )

    model = CompressionClassifier.fit(
        documents_df, make_labels_df(spark, [(0, 1), (1, 1)])
    )

    assert collect_sorted_by_id(
        score_quality(documents_df, model), "score"
    ) == pytest.approx([0.75] * 3)
