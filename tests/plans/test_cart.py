import random
from datetime import date, timedelta

import pytest

from aislewise.plans.cart import audit, trends
from aislewise.plans.cart.events import (
    MESSAGE_FIELDS,
    parse_events,
    build_survey_messages,
)
from aislewise.sources.tables import load_table
from tests.support.records import message
from tests.support.tables import assert_same_rows, make_raw_table, collect_rows, utc


def make_daily_events_df(spark, counts_by_day):
    """Build parsed cart events from ``{day: {reason: count}}``, where day 0 is a Monday."""
    records = [
        message(0, reason, hour=24 * day)
        for day, counts in counts_by_day.items()
        for reason, count in counts.items()
        for _ in range(count)
    ]
    return parse_events(make_raw_table(spark, "cart_events", records))


def test_survey_messages_round_trip(spark, awkward_tables):
    survey = load_table(spark, awkward_tables, "survey_responses")

    parsed = parse_events(build_survey_messages(survey))

    assert_same_rows(parsed, survey.select("response_id", *MESSAGE_FIELDS.values()))


def test_detects_spike_at_exactly_twice_previous_week_share(spark):
    counts_by_day = {
        0: {"fault": 1, "usual": 5},
        7: {"fault": 5, "usual": 10},
        15: {"after a pause": 9},
    }

    spikes = trends.detect_spike_days(make_daily_events_df(spark, counts_by_day))

    assert_same_rows(spikes, [(date(2024, 10, 14), "fault", 5, 1 / 3, 1 / 6)])


def test_weekly_movers_include_previous_rank_outside_top_n(spark):
    counts_by_day = {0: {"a": 3, "b": 2, "c": 2}, 13: {"c": 4}, 21: {"c": 1}}

    movers = trends.weekly_movers(make_daily_events_df(spark, counts_by_day), size=1)

    assert_same_rows(
        movers,
        [
            (date(2024, 10, 7), 1, "a", 3, None, 0),
            (date(2024, 10, 14), 1, "c", 4, 3, 2),
            (date(2024, 10, 28), 1, "c", 1, None, 0),
        ],
    )


def test_detects_sequence_gaps_within_and_across_blocks(spark):
    sequence_numbers = [-1, 0, 0, 3, 63, 64, 200, 202]

    result = audit.audit_deliveries(
        make_raw_table(spark, "cart_events", [message(n, "") for n in sequence_numbers])
    )

    assert collect_rows(result) == [(0, 8, 7, 1, -1, 202, 4, 2 + 59 + 135 + 1, 135)]


def test_retry_requires_same_body_and_new_sequence_number_within_one_minute(spark):
    def make_message(sequence_number, reason, minute, second):
        return message(
            sequence_number, reason, enqueued_time=utc(2024, 1, 1, 0, minute, second)
        )

    first = make_message(1, "a", 0, 0)
    records = [
        first,
        first,
        make_message(2, "b", 0, 5),
        make_message(3, "a", 1, 0),
        make_message(4, "a", 2, 1),
    ]

    retries = audit.estimate_sender_retries(
        make_raw_table(spark, "cart_events", records)
    )

    assert collect_rows(retries) == [(None, 4, 1, 0, 1, 0.25)]


@pytest.mark.parametrize("true_retries", [0, 1000])
def test_retry_estimate_excludes_coincidental_duplicate_bodies(spark, true_retries):
    rng = random.Random(0)
    events = [(str(rng.randrange(100)), rng.uniform(0, 86_400)) for _ in range(20_000)]
    events += [(body, second + 2) for body, second in events[:true_retries]]
    records = [
        message(
            sequence_number,
            body,
            enqueued_time=utc(2024, 1, 1) + timedelta(seconds=second),
        )
        for sequence_number, (body, second) in enumerate(events)
    ]

    result = audit.estimate_sender_retries(
        make_raw_table(spark, "cart_events", records)
    ).first()

    assert result.repeats > 2000 + true_retries
    assert result.retries == pytest.approx(true_retries, abs=200)
