"""Audit messages for producer retries, redeliveries, sequence gaps and late arrivals."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aislewise.operators.frames import grand_total
from aislewise.operators.ordered import with_lag, with_running_totals
from aislewise.workspace import materialize

_SECONDS_PER_HOUR = 3600

# Tie-break order for events with the same timestamp, which makes both window bounds inclusive.
_OPENING, _SENDING, _CLOSING = range(3)


def sequence_block() -> Column:
    """Return the index of the block of 64 sequence numbers that contains the message."""
    return F.shiftright("sequence_number", 6)


def sequence_bit() -> Column:
    """Return a single-bit bigint mask for the message's position in its block."""
    return F.expr("shiftleft(1L, int(sequence_number & 63))")


def audit_deliveries(messages_df: DataFrame) -> DataFrame:
    """Report redeliveries and sequence number gaps for each broker partition.

    Each block of 64 sequence numbers is aggregated into a bigint bitmap. Setting a bit is
    idempotent, so only blocks are shuffled, regardless of how often a message is redelivered.
    """
    blocks_df = messages_df.groupBy(
        "partition_id", sequence_block().alias("block")
    ).agg(
        F.count("*").alias("deliveries"),
        F.bit_or(sequence_bit()).alias("seen"),
        F.min("sequence_number").alias("first"),
        F.max("sequence_number").alias("last"),
    )
    lagged_df = with_lag(blocks_df, ["partition_id"], ["block"], "last", "last_before")
    gap_before = F.coalesce(F.col("first") - F.col("last_before") - 1, F.lit(0))
    # A gap inside a block is a run of zeros between two ones; the longest such run sorts last.
    gaps_inside = F.regexp_extract_all(F.bin("seen"), F.lit("0+(?=1)"), 0)
    distinct_count = F.sum(F.bit_count("seen"))
    return lagged_df.groupBy("partition_id").agg(
        F.sum("deliveries").alias("deliveries"),
        distinct_count.alias("messages"),
        (F.sum("deliveries") - distinct_count).alias("redeliveries"),
        F.min("first").alias("first_sequence"),
        F.max("last").alias("last_sequence"),
        (F.count_if(gap_before > 0) + F.sum(F.size(gaps_inside))).alias("gaps"),
        (F.max("last") - F.min("first") + 1 - distinct_count).alias("missing_messages"),
        F.max(F.greatest(gap_before, F.length(F.array_max(gaps_inside)))).alias(
            "longest_gap"
        ),
    )


def estimate_sender_retries(
    messages_df: DataFrame, window_seconds: int = 60, control_lag_seconds: int = 600
) -> DataFrame:
    """Estimate producer retries per storefront from recent duplicate bodies above a baseline.

    A retry gets a new sequence number, so it can only be detected by its body and timing. However,
    different shoppers on a busy storefront also send identical bodies. ``chance_repeats`` measures
    this baseline using a control window of equal length that is too far back for a retry.
    ``retries`` is the excess, scaled up to account for retries that coincide with chance
    duplicates. Broker redeliveries are excluded.
    """
    # Compare bodies by SHA-256 digest to reduce shuffle size.
    digest = F.unhex(F.sha2("body", 256)).alias("digest")
    message_key = ("partition_id", "sequence_number")
    deduped_df = messages_df.select(
        "publisher", digest, "enqueued_time", *message_key
    ).distinct()

    def build_event(
        offset_seconds: int, phase: int, recent: int = 0, control: int = 0
    ) -> Column:
        timestamp_micros = F.unix_micros("enqueued_time") + offset_seconds * 1_000_000
        return F.struct(timestamp_micros, F.lit(phase), F.lit(recent), F.lit(control))

    # Each message emits open and close events for both windows; running totals count the open ones.
    events = F.array(
        build_event(0, _SENDING, recent=1),
        build_event(window_seconds, _CLOSING, recent=-1),
        build_event(control_lag_seconds, _OPENING, control=1),
        build_event(control_lag_seconds + window_seconds, _CLOSING, control=-1),
    )
    timeline_df = deduped_df.select(
        "*", F.inline(events).alias("instant", "phase", "recent", "control")
    )
    totals = {"n_recent": F.col("recent"), "n_control": F.col("control")}
    order_by = ["instant", "phase", *message_key]
    window_counts_df = with_running_totals(
        timeline_df, ["publisher", "digest"], order_by, totals
    )
    repeats = F.count_if(F.col("n_recent") > 1)
    baseline = F.count_if(F.col("n_control") > 0)
    retry_rate = F.greatest(repeats - baseline, F.lit(0)) / (F.count("*") - baseline)
    return (
        window_counts_df.filter(F.col("phase") == _SENDING)
        .groupBy("publisher")
        .agg(
            F.count("*").alias("messages"),
            repeats.alias("repeats"),
            baseline.alias("chance_repeats"),
            (retry_rate * F.count("*")).alias("retries"),
            retry_rate.alias("retry_rate"),
        )
    )


def measure_arrival_lateness(deliveries_df: DataFrame) -> DataFrame:
    """Count arrivals per observed delay and the data lost if that were the allowed lateness.

    The delay is the number of clock hours from a message's enqueue hour to its arrival hour. A
    message is lost only if its first delivery is dropped. Rows that arrive before their enqueue
    time are ignored.
    """
    epoch_seconds = (
        F.unix_seconds(column) for column in ("arrived_at", "enqueued_time")
    )
    epoch_hours = [F.floor(seconds / _SECONDS_PER_HOUR) for seconds in epoch_seconds]
    delays_df = deliveries_df.filter(
        F.col("arrived_at") >= F.col("enqueued_time")
    ).withColumn("delay_hours", epoch_hours[0] - epoch_hours[1])
    arrival_order = F.struct("arrived_at", "delivery_id")
    first_delay = F.min_by("delay_hours", arrival_order).alias("delay_hours")
    first_delays_df = delays_df.groupBy("partition_id", "sequence_number").agg(
        first_delay
    )
    message_counts_df = first_delays_df.groupBy("delay_hours").agg(
        F.count("*").alias("messages")
    )
    delivery_counts_df = delays_df.groupBy("delay_hours").agg(
        F.count("*").alias("deliveries")
    )
    histogram_df = materialize(
        delivery_counts_df.join(message_counts_df, "delay_hours", "left").fillna(0)
    )
    totals = {
        "dropped_deliveries": F.col("deliveries"),
        "lost_messages": F.col("messages"),
    }
    return (
        with_running_totals(histogram_df, [], [F.desc("delay_hours")], totals)
        .withColumns(
            {
                name: F.col(name) - current_count
                for name, current_count in totals.items()
            }
        )
        .withColumn(
            "lost_share", F.col("lost_messages") / grand_total(histogram_df, "messages")
        )
    )
