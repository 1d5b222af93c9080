import zlib

import numpy as np
import pytest

from aislewise.llm.language import LanguageModel, identify_languages
from aislewise.llm.queries import language_id
from aislewise.operators.frames import literal_frame
from tests.llm.corpus import collect_sorted_by_id, make_documents_df, generate_prose
from tests.support.tables import read_parquet_records

ALPHABETS = {"el": "αβγδεζη", "la": "abcdefg", "lb": "defghij"}


def fit_language_model(spark, rows, **fit_kwargs):
    return LanguageModel.fit(
        literal_frame(spark, rows, "text string, lang string"), **fit_kwargs
    )


def kernel(left_texts, right_texts):
    def extract_char_ngrams(text):
        padded = f" {text.rstrip('.')} "
        return {
            padded[i : i + n] for n in range(1, 5) for i in range(len(padded) - n + 1)
        }

    left_ngrams, right_ngrams = (
        list(map(extract_char_ngrams, texts)) for texts in (left_texts, right_texts)
    )
    return np.array(
        [
            [len(a & b) / (len(a) * len(b)) ** 0.5 for b in right_ngrams]
            for a in left_ngrams
        ]
    )


def test_matches_exact_kernel_ridge_regression_when_all_texts_are_landmarks(spark):
    rows = [
        (generate_prose(seed, 8, ALPHABETS[lang]), lang)
        for lang in ALPHABETS
        for seed in range(10)
    ]
    train_texts = [text for text, _ in rows]
    test_texts = [generate_prose(99, 8, alphabet) for alphabet in ALPHABETS.values()]

    model = fit_language_model(spark, rows, ridge=0.5)

    targets = [[lang == language for language in ALPHABETS] for _, lang in rows]
    dual_coefs = np.linalg.solve(
        kernel(train_texts, train_texts) + 0.5 * np.eye(len(rows)), targets
    )
    assert model.scores(test_texts) == pytest.approx(
        kernel(test_texts, train_texts) @ dual_coefs, abs=0.01
    )


def test_handles_edge_cases(spark):
    rows = [
        (generate_prose(seed, 40, ALPHABETS[lang]), lang)
        for lang in ALPHABETS
        for seed in range(60)
    ]
    rows += [(None, "xx"), ("123", "xx"), ("unlabelled", None), *rows[:1] * 50]
    model = fit_language_model(spark, rows, max_texts_per_language=50, n_landmarks=30)
    greek_text = generate_prose(99, 30, ALPHABETS["el"])
    unknown_lang_text = "漢字" + generate_prose(0, 30, "жзикл")
    texts = [
        None,
        "",
        "12 + 3 😀",
        greek_text.upper(),
        "1 " * 500_000 + greek_text,
        unknown_lang_text,
    ]

    predictions = collect_sorted_by_id(
        identify_languages(make_documents_df(spark, texts), model), "lang_pred", "score"
    )

    assert model.languages == ["el", "la", "lb"]
    assert predictions[:3] == [("und", 0.0)] * 3
    assert predictions[3] == predictions[4] == ("el", pytest.approx(0.9, abs=0.1))
    assert predictions[5][1] < 0.1


def test_held_out_accuracy(spark, sample_tables):
    predictions = collect_sorted_by_id(
        language_id(spark, sample_tables), "held_out", "lang_pred", "score"
    )

    labels = [row["lang"] for row in read_parquet_records(sample_tables, "documents")]
    is_correct = [
        label == lang
        for label, (held_out, lang, _) in zip(labels, predictions)
        if held_out
    ]
    assert [row[0] for row in predictions] == [
        zlib.crc32(b"%d" % n) % 4 == 2 for n in range(len(labels))
    ]
    assert np.mean(is_correct) > 0.98
    assert all(0 <= score <= 1 for *_, score in predictions)
