"""Running counts of abandonment reasons over the cart messages."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from aislewise.operators.frequent_items import (
    SUMMARY_SCHEMA,
    update_summary,
    frequent_items,
)
from aislewise.plans.cart.audit import sequence_bit, sequence_block
from aislewise.plans.cart.events import (
    MESSAGE_FIELDS,
    REASON,
    parse_events,
    parse_reasons,
)
from aislewise.plans.cart.reasons import ABANDONMENT_TABLE, reason_counts
from aislewise.plans.cart.shoppers import HABITS
from aislewise.plans.segments.model import SegmentModel
from aislewise.sinks.lake import Lake
from aislewise.streaming.keyed_state import update_state
from aislewise.streaming.runner import add_to_totals, apply_batch_update, for_each_batch
from aislewise.workspace import materialize

LIVE_COUNTS_VIEW = "live_abandonment_counts"
DISTINCT_COUNTS_TABLE = "distinct_abandonment_counts"
SEGMENT_COUNTS_TABLE = "abandonment_by_segment"
FREQUENT_REASONS_TABLE = "frequent_abandonment_reasons"


def start_reason_counts(
    messages: DataFrame,
    lake: Lake,
    every: str | None = None,
    console_rows: int = 20,
    checkpoint: str | None = None,
) -> StreamingQuery:
    """Publish the running count of each reason since the stream began.

    One query writes to three sinks: the serving table, the temp view ``LIVE_COUNTS_VIEW``, and
    the console, which shows the top ``console_rows`` counts.
    """

    def publish_counts(counts: DataFrame, _batch_id: int) -> None:
        published = lake.serve(ABANDONMENT_TABLE, counts)
        published.createOrReplaceTempView(LIVE_COUNTS_VIEW)
        if console_rows:
            published.orderBy(F.desc("count"), REASON).show(console_rows, truncate=60)

    checkpoint = checkpoint or lake.checkpoint(ABANDONMENT_TABLE)
    counts = reason_counts(parse_events(messages))
    return for_each_batch(counts, "complete", publish_counts, checkpoint, every)


def start_distinct_counts(
    messages: DataFrame, lake: Lake, every: str | None = None
) -> StreamingQuery:
    """Publish reason counts over deduplicated messages, however late a duplicate arrives.

    Redelivery delay is unbounded, so the state tracks every message, but only as one bit in a
    bitmap of 64 sequence numbers. Each batch counts the messages whose bits were not yet set.
    """
    checkpoint = lake.checkpoint(DISTINCT_COUNTS_TABLE)
    key_cols = ["block", "partition_id"]

    def publish_counts(batch_df: DataFrame, batch_id: int) -> None:
        bitmap_cols = {"block": sequence_block(), "bit": sequence_bit()}
        incoming = materialize(batch_df.distinct().withColumns(bitmap_cols))
        bitmaps = incoming.groupBy(*key_cols).agg(F.bit_or("bit").alias("value"))
        changes = update_state(
            bitmaps, key_cols, Column.bitwiseOR, f"{checkpoint}/seen", batch_id
        )
        is_new = F.coalesce("before", F.lit(0)).bitwiseAND(F.col("bit")) == 0
        batch_counts = reason_counts(
            incoming.join(changes.hint("merge"), key_cols).filter(is_new)
        )
        counts = add_to_totals(batch_counts, [REASON], f"{checkpoint}/counts", batch_id)
        lake.serving.replace(DISTINCT_COUNTS_TABLE, counts)

    reasons = parse_reasons(messages.select("partition_id", "sequence_number", "body"))
    return for_each_batch(reasons, "append", publish_counts, checkpoint, every)


def start_segment_counts(
    messages: DataFrame, model: SegmentModel, lake: Lake, every: str | None = None
) -> StreamingQuery:
    """Publish reason counts per segment; the segment is null for rows the model cannot score.

    Each batch is pre-aggregated by its answers, so the model scores only distinct combinations.
    """
    checkpoint = lake.checkpoint(SEGMENT_COUNTS_TABLE)
    group_cols = ["segment", REASON]

    def publish_counts(batch_df: DataFrame, batch_id: int) -> None:
        scored = model.score(materialize(batch_df.groupBy(*batch_df.columns).count()))
        batch_counts = scored.select(*group_cols, "count")
        counts = add_to_totals(
            batch_counts, group_cols, f"{checkpoint}/counts", batch_id
        )
        lake.serving.replace(SEGMENT_COUNTS_TABLE, counts)

    answer_cols = [F.col(field).alias(MESSAGE_FIELDS[field]) for field in HABITS]
    events = parse_events(messages).select(*answer_cols, REASON)
    return for_each_batch(events, "append", publish_counts, checkpoint, every)


def start_frequent_reasons(
    messages: DataFrame,
    lake: Lake,
    every: str | None = None,
    min_share: float = 0.002,
    capacity: int = 2_000,
) -> StreamingQuery:
    """Publish every reason with at least ``min_share`` of the messages, using a bounded summary.

    State is limited to ``capacity`` counters, regardless of the number of distinct reasons. Counts
    are underestimated by at most ``1 / capacity`` of the total message count.
    """
    checkpoint = lake.checkpoint(FREQUENT_REASONS_TABLE)

    def publish_counts(batch_df: DataFrame, batch_id: int) -> None:
        def add_batch(summary: DataFrame) -> DataFrame:
            return update_summary(summary, batch_df, REASON, capacity)

        summary_dir = f"{checkpoint}/summary"
        summary = apply_batch_update(
            batch_df.sparkSession, summary_dir, SUMMARY_SCHEMA, batch_id, add_batch
        )
        frequent = frequent_items(summary, capacity, min_share)
        lake.serving.replace(
            FREQUENT_REASONS_TABLE, frequent.toDF(REASON, "estimated_count")
        )

    reasons = parse_reasons(messages.select("body"))
    return for_each_batch(reasons, "append", publish_counts, checkpoint, every)
