"""Tests for benchmark decontamination. The benchmark questions defined here are synthetic."""

import re

from aislewise.llm.decontamination import drop_contaminated, flag_contamination
from aislewise.llm.queries import benchmark_contamination
from aislewise.llm.tables import CORPUS_SCHEMAS
from aislewise.llm.templates import NAME, NUMBER, UNIT, build_canonical_views
from aislewise.operators.frames import literal_frame
from tests.llm.corpus import (
    collect_sorted_by_id,
    make_documents_df,
    generate_prose,
    words,
)
from tests.support.tables import read_parquet_records

QUESTION_TEMPLATE = (
    "{} walks {} to meet {}, and then walks {} back. How many {} does {} walk in all?"
)
BENCHMARK_ITEM = QUESTION_TEMPLATE.format(
    "Tom", "3 miles", "Ann", "2 miles", "miles", "Tom"
)


def make_benchmark_df(spark, rows):
    return literal_frame(spark, rows, CORPUS_SCHEMAS["benchmark"])


def test_template_slots_are_typed_and_can_span_multiple_words():
    _, template = build_canonical_views(
        "If Mary Ann pays $1,200.50 for twenty-five kg, Bo gets 5km."
    )

    assert template.slots(0, 99) == [
        (1, NAME, "mary ann"),
        (3, NUMBER, "1,200.50"),
        (5, NUMBER, "twenty five"),
        (6, UNIT, "kg"),
        (7, NAME, "bo"),
        (9, NUMBER, "5"),
        (10, UNIT, "km"),
    ]


def test_flags_reparameterised_items_only_with_consistent_substitutions(
    spark, like_large_data
):
    expected_flags = {
        BENCHMARK_ITEM: (True, False),
        BENCHMARK_ITEM.upper().replace(",", " --"): (True, False),
        QUESTION_TEMPLATE.format(
            "Li Na", "7.5 km", "Omar", "twelve km", "km", "Li Na"
        ): (True, True),
        QUESTION_TEMPLATE.format("Li", "4 km", "Omar", "4 km", "km", "Li"): (
            True,
            True,
        ),
        QUESTION_TEMPLATE.format("Li", "7 km", "Omar", "9 hours", "grams", "Omar"): (
            False,
            False,
        ),
        QUESTION_TEMPLATE.format("Li", "7 km", "Omar", "9 km", "km", "Omar"): (
            False,
            False,
        ),
        "Li runs 7 km to see Omar, and then rides 9 km home. How far is that?": (
            False,
            False,
        ),
    }
    docs_df = make_documents_df(
        spark,
        [
            f"{generate_prose(0, 20)} {text} {generate_prose(1, 20)}"
            for text in expected_flags
        ],
    )

    flagged_df = flag_contamination(
        docs_df, make_benchmark_df(spark, [(7, BENCHMARK_ITEM)])
    )

    assert collect_sorted_by_id(flagged_df, "contaminated", "reparameterised") == list(
        expected_flags.values()
    )


def test_handles_edge_cases_and_partial_matches(spark):
    passage = words(2, 40)
    short_text = generate_prose(3, 6)
    items = [
        (1, None),
        (2, ""),
        (3, "too short"),
        (None, BENCHMARK_ITEM),
        (4, " ".join(passage)),
    ]
    benchmark_df = make_benchmark_df(
        spark, [*items, (6, short_text), (5, short_text), (5, short_text)]
    )
    rows = [
        (0, None),
        (1, "too short"),
        (2, " ".join(passage[10:22])),
        (3, " ".join(passage[10:23])),
        (4, " ".join([*passage[:9], "inserted", *passage[9:18]])),
        (5, short_text),
        (5, short_text),
        (None, f"{generate_prose(4, 100_000)} {BENCHMARK_ITEM}"),
    ]
    docs_df = make_documents_df(spark, rows)

    flagged_df = flag_contamination(docs_df, benchmark_df)

    assert collect_sorted_by_id(flagged_df, "n_items", "item_id", "matched_words") == [
        *[(0, None, 0)] * 3,
        (1, 4, 13),
        (1, 4, 18),
        *[(2, 5, 6)] * 2,
        (1, None, 21),
    ]
    assert collect_sorted_by_id(drop_contaminated(docs_df, benchmark_df), "doc_id") == [
        0,
        1,
        2,
    ]


def test_query_flags_exactly_the_documents_containing_benchmark_items(
    spark, sample_tables
):
    def read_normalized_texts(table):
        texts = (
            row["text"].casefold() for row in read_parquet_records(sample_tables, table)
        )
        return [" ".join(re.findall(r"\w+", text)) for text in texts]

    items = read_normalized_texts("benchmark")
    expected = [
        any(item in text for item in items)
        for text in read_normalized_texts("documents")
    ]

    assert any(expected)
    assert (
        collect_sorted_by_id(
            benchmark_contamination(spark, sample_tables), "contaminated"
        )
        == expected
    )
