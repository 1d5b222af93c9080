import random
import re
from collections import Counter

import pytest

from aislewise.llm.quality_rules import QualityRules, apply_quality_rules
from aislewise.llm.queries import quality_rules
from tests.llm.corpus import collect_sorted_by_id, make_documents_df, generate_prose
from tests.support.plans import get_physical_plan
from tests.support.tables import evaluate_column_function, read_parquet_records

METRIC_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)
WORD_PATTERN = re.compile(r"[^\x20\x09-\x0D]+")


def brute_force_quality_metrics(text):
    words = WORD_PATTERN.findall(text)
    lines = [line for line in text.split("\n") if WORD_PATTERN.search(line)]
    ngrams = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        i + n
        for i, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for n in range(5)
    }
    return (
        len(words),
        sum(map(len, words)),
        sum(char in "#*$%&|<>" for char in text),
        len(lines) - len(set(lines)),
        len(repeated_positions),
        len(words) < 10 or 100 * len(repeated_positions) > 20 * len(words),
    )


def test_metrics_match_brute_force(spark, either_ansi_mode):
    rng, fragments = random.Random(0), [
        "a ",
        "a ",
        "b ",
        "😀 # ",
        "\n",
        "\r\n",
        "\x0b",
        "a\n",
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(60))) for _ in range(300)]
    texts += [
        None,
        "",
        "a a a a a",
        "a a a a a a",
        f"{generate_prose(1, 60_000)} {generate_prose(1, 40_000)}",
    ]

    metrics_df = apply_quality_rules(make_documents_df(spark, texts))

    assert collect_sorted_by_id(metrics_df, *METRIC_COLUMNS) == [
        brute_force_quality_metrics(text or "") for text in texts
    ]


def test_line_fault_returns_first_violated_rule(spark):
    expected = {
        "A plain sentence.": None,
        'She said "stop." And then': None,
        "这是一个句子。": None,
        "It costs $5.": None,
        " ": None,
        f"Our privacy policy changed, and {generate_prose(0, 40)}": None,
        "Copyright 2024. ALL RIGHTS RESERVED.": "boilerplate",
        "Home | Shop | Blog | Help.": "navigation",
        "Read more...": "navigation",
        "a heading without an end": "punctuation",
        "BUY!! NOW!! CHEAP!!": "punctuation",
    }

    assert evaluate_column_function(spark, QualityRules().line_fault, expected) == list(
        expected.values()
    )


def test_rejects_document_when_more_than_half_of_text_is_removed(spark):
    sentence = generate_prose(0, 12)
    texts = [
        f"{sentence}\n{'x' * (len(sentence) + length_delta)}"
        for length_delta in (-1, 0)
    ]

    result_df = apply_quality_rules(make_documents_df(spark, [*texts, None]))

    assert collect_sorted_by_id(
        result_df, "clean_text", "n_punctuation_lines", "lost_share", "kept"
    ) == [
        (sentence, 1, 0.5, True),
        (sentence, 1, pytest.approx(0.503, abs=0.002), False),
        ("", 0, 0.0, False),
    ]


def test_short_text_tolerates_one_boilerplate_line_but_not_two(spark):
    notice = "This work is licensed under the terms that are given on our site."
    texts = [
        f"A short note.\n{notice}",
        f"A short note.\n{notice}\nAll rights reserved.",
        notice,
    ]

    assert collect_sorted_by_id(
        apply_quality_rules(make_documents_df(spark, texts)), "kept"
    ) == [True, False, False]


def test_query_matches_labels_without_python_udfs_or_shuffle(spark, sample_tables):
    result_df = quality_rules(spark, sample_tables)

    quality_flags = collect_sorted_by_id(result_df, "kept", "base_failed")
    label_rows = read_parquet_records(sample_tables, "labels")
    labelled_results = [
        (row["quality"], *quality_flags[row["doc_id"]]) for row in label_rows
    ]
    assert all(
        kept or base_failed for label, kept, base_failed in labelled_results if label
    )
    assert sum(kept for label, kept, _ in labelled_results if not label) <= 1
    assert not re.search("Python|Exchange", get_physical_plan(result_df))
