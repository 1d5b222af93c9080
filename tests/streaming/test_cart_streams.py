from collections import Counter
from functools import partial
from unittest.mock import Mock

from pyspark.sql import functions as F

from aislewise.plans.cart.reasons import ABANDONMENT_TABLE
from aislewise.plans.cart.shoppers import HABITS
from aislewise.plans.cart.sql import CART_ABANDONMENT_BATCH_SQL, PARSE_CART_EVENTS_SQL
from aislewise.sources.streams import temporary_inbox
from aislewise.streaming import cart_counts, cart_windows, dead_letters, queries
from tests.support.plain_kmeans import ReferenceSegmentation
from tests.support.records import message
from tests.support.tables import (
    assert_same_rows,
    make_raw_table,
    collect_rows,
    run_sql,
    read_parquet_records,
)


def select_hourly_counts(counts_df):
    return counts_df.select(
        F.day("window_start"), F.hour("window_start"), *counts_df.columns[2:]
    )


def test_reason_counts_process_only_new_messages_after_restart(
    spark, lake, stopping_job, capsys
):
    job = stopping_job("cart_events", cart_counts.start_reason_counts)

    job.receive(message(1, "price"), message(2, None))
    assert job.receive(message(1, "price")) == 1
    assert job.resume() == 0
    job.redo_last_batch()

    expected = [("price", 2), (None, 1)]
    assert_same_rows(lake.serving.read(ABANDONMENT_TABLE), expected)
    assert_same_rows(spark.table(cart_counts.LIVE_COUNTS_VIEW), expected)
    assert capsys.readouterr().out.count("price") == 3


def test_query_with_trigger_interval_keeps_running(spark, lake):
    messages_df = make_raw_table(spark, "cart_events", [message(1, "price")])

    with temporary_inbox(messages_df) as inbox:
        query = cart_counts.start_reason_counts(
            inbox.stream(), lake, every="100 milliseconds"
        )
        try:
            for count in (1, 2):
                inbox.deliver(messages_df)
                query.processAllAvailable()
                assert collect_rows(lake.serving.read(ABANDONMENT_TABLE)) == [
                    ("price", count)
                ]
        finally:
            query.stop()


def test_deduplicates_redelivered_messages_across_restarts(spark, lake, stopping_job):
    job = stopping_job("cart_events", cart_counts.start_distinct_counts)
    early_messages = [message(n, "price") for n in (-1, 0, 63, 64)]

    job.receive(*early_messages, *early_messages)
    job.receive(
        message(99, None, hour=500),
        message(0, "price", partition_id=1),
        *early_messages,
    )
    job.redo_last_batch()

    counts_df = lake.serving.read(cart_counts.DISTINCT_COUNTS_TABLE)
    assert_same_rows(counts_df, [("price", 5), (None, 1)])
    state_df = spark.read.parquet(
        f"{lake.checkpoint(cart_counts.DISTINCT_COUNTS_TABLE)}/seen/*"
    )
    assert "string" not in dict(state_df.dtypes).values()


def test_each_batch_is_scored_once_and_added_to_segment_counts(
    spark, lake, stopping_job
):
    scored_batches = []

    def score(combinations_df):
        scored_batches.append(
            collect_rows(combinations_df.select("abandonment_reason", "count"))
        )
        return combinations_df.withColumn("segment", F.lit(0))

    def start_query(messages_df, lake):
        return cart_counts.start_segment_counts(messages_df, Mock(score=score), lake)

    job = stopping_job("cart_events", start_query)
    job.receive(message(1, "price"), message(2, "price"))
    job.receive(message(3, "price"))
    assert scored_batches == [[("price", 2)], [("price", 1)]]
    job.redo_last_batch()

    assert collect_rows(lake.serving.read(cart_counts.SEGMENT_COUNTS_TABLE)) == [
        (0, "price", 3)
    ]


def test_late_message_updates_its_hourly_window(spark, lake, stopping_job):
    job = stopping_job("cart_events", cart_windows.start_hourly_trend)

    job.receive(message(1, None), message(2, "price"), message(3, "price", hour=241))
    job.receive(message(4, None))
    job.redo_last_batch(f"{lake.curated(cart_windows.HOURLY_TREND)}/day=2024-10-07")

    trend_df = select_hourly_counts(cart_windows.read_hourly_trend(spark, lake))
    assert_same_rows(
        trend_df, [(7, 0, None, 2), (7, 0, "price", 1), (17, 1, "price", 1)]
    )


def test_watermark_drops_late_messages_only_for_closed_windows(
    spark, lake, stopping_job
):
    job = stopping_job("cart_events", cart_windows.start_closed_hours)

    job.receive(*(message(hour, "price", hour) for hour in (0, 5, 10)))
    job.receive(*(message(hour, "price", hour) for hour in (0, 5, 13)))

    closed_hours_df = select_hourly_counts(cart_windows.read_closed_hours(spark, lake))
    assert_same_rows(closed_hours_df, [(7, 0, "price", 1), (7, 5, "price", 2)])
    assert cart_windows.count_dropped_late_rows(job.last_run) == 1


def test_routes_each_message_to_usable_or_dead_letters_exactly_once(
    spark, lake, stopping_job
):
    job = stopping_job("cart_events", dead_letters.start_message_triage)

    # The corrupt message body is synthetic test data.
    job.receive(message(1, " "), message(2, None), message(3, "", body=b"\xff{"))
    job.receive(message(4, float("nan")), message(5, "", body=None))
    job.redo_last_batch()

    usable_df = spark.read.parquet(lake.processed(dead_letters.USABLE_EVENTS))
    assert_same_rows(
        usable_df.select("sequence_number", "abandonment_reason"),
        [(1, " "), (4, "NaN")],
    )
    assert_same_rows(
        dead_letters.read_dead_letters(spark, lake).select("problem", "body"),
        [
            ("no_reason", message(2, None)["body"]),
            ("not_an_object", b"\xff{"),
            ("empty", None),
        ],
    )


def test_frequent_reasons_state_stays_bounded_after_replay(spark, lake, stopping_job):
    start_query = partial(cart_counts.start_frequent_reasons, min_share=0.3, capacity=5)
    job = stopping_job("cart_events", start_query)

    for batch_id in range(3):
        free_text_messages = (message(n, f"typed {batch_id} {n}") for n in range(20))
        job.receive(*free_text_messages, *[message(0, "price")] * 20)
    job.redo_last_batch()

    assert collect_rows(lake.serving.read(cart_counts.FREQUENT_REASONS_TABLE)) == [
        ("price", 57)
    ]
    summary_glob = f"{lake.checkpoint(cart_counts.FREQUENT_REASONS_TABLE)}/summary/*"
    assert spark.read.parquet(summary_glob).count() <= 2 * (5 + 1)


def test_frequent_reason_estimates_are_within_error_bound(spark, sample_tables):
    exact_counts = dict(
        collect_rows(run_sql(CART_ABANDONMENT_BATCH_SQL, sample_tables))
    )
    del exact_counts[None]
    total = sum(exact_counts.values())

    estimates = dict(
        collect_rows(queries.frequent_reasons_approx(spark, sample_tables))
    )

    assert {
        reason for reason, count in exact_counts.items() if count >= 0.002 * total
    } <= set(estimates)
    for reason, estimate in estimates.items():
        assert exact_counts[reason] >= 0.001 * total
        assert abs(estimate - exact_counts[reason]) <= 0.001 * total


def test_counts_messages_by_nearest_segment(spark, data_dir):
    reference = ReferenceSegmentation(
        read_parquet_records(data_dir, "survey_responses")
    )
    counts = Counter(
        (
            reference.place(reference.indexes(event, HABITS))[0],
            event["abandonment_reason"],
        )
        for event in run_sql(PARSE_CART_EVENTS_SQL, data_dir).to_pylist()
    )

    expected = [(*group_key, count) for group_key, count in counts.items()]
    assert_same_rows(queries.cart_segment_stream(spark, data_dir), expected)
