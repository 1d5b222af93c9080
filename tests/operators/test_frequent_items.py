from collections import Counter

from aislewise.operators.frames import literal_frame
from aislewise.operators.frequent_items import (
    SUMMARY_SCHEMA,
    update_summary,
    frequent_items,
)
from tests.support.tables import assert_same_rows, collect_rows

CAPACITY = 9


def build_summary(spark, batches):
    summary_df = literal_frame(spark, [], SUMMARY_SCHEMA)
    for batch in batches:
        batch_df = literal_frame(spark, [(value,) for value in batch], "value string")
        updated_rows = collect_rows(
            update_summary(summary_df, batch_df, "value", CAPACITY)
        )
        assert len(updated_rows) <= CAPACITY + 1
        summary_df = literal_frame(spark, updated_rows, SUMMARY_SCHEMA)
    return summary_df


def test_counts_are_exact_within_capacity(spark):
    summary_df = build_summary(spark, [["a", "b", "a", None], [], ["a"]])

    assert_same_rows(summary_df, [("a", 3), ("b", 1), (None, 0)])


def test_finds_heavy_hitter_that_is_never_most_frequent_in_a_batch(spark):
    batches = [
        ["steady"] * 20
        + [f"burst {batch_id}"] * 25
        + [f"rare {batch_id} {n // 5}" for n in range(55)]
        for batch_id in range(4)
    ]
    true_counts = Counter(value for batch in batches for value in batch)

    estimated_counts = dict(
        collect_rows(
            frequent_items(build_summary(spark, batches), CAPACITY, min_share=0.2)
        )
    )

    assert list(estimated_counts) == ["steady"]
    assert (
        0
        <= true_counts["steady"] - estimated_counts["steady"]
        <= true_counts.total() / (CAPACITY + 1)
    )
