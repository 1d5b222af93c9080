"""Trends in abandonment reasons over time. Day and week boundaries are in UTC."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aislewise.functions.arithmetic import exact_product, sum_where
from aislewise.functions.dates import day_range_window, utc_date, week_start
from aislewise.operators.joins import Lookup
from aislewise.operators.ranking import with_rank
from aislewise.plans.cart.events import REASON
from aislewise.workspace import materialize


def windowed_counts(events: DataFrame, window_duration: str = "1 hour") -> DataFrame:
    """Count batch or streaming events per reason in tumbling windows on ``enqueued_time``."""
    counts = events.groupBy(F.window("enqueued_time", window_duration), REASON).count()
    return counts.select(
        F.col("window.start").alias("window_start"),
        F.col("window.end").alias("window_end"),
        REASON,
        "count",
    )


def daily_trend(events: DataFrame) -> DataFrame:
    """Return each reason's daily count, daily share and rolling seven-day count."""
    rolling_count = F.sum("count").over(day_range_window(REASON, "event_date", -6, 0))
    daily_counts = _daily_counts(events)
    return (
        _day_totals(daily_counts)
        .join_to(
            daily_counts.withColumn("count_7d", rolling_count), ["event_date"], "inner"
        )
        .withColumn("share", F.col("count") / F.col("day_total"))
        .select("event_date", REASON, "count", "share", "count_7d")
    )


def detect_spike_days(
    events: DataFrame, min_count: int = 5, min_percent: int = 5, min_ratio: int = 2
) -> DataFrame:
    """Find days when a reason's share is at least ``min_ratio`` times its prior seven-day share.

    A spike also requires at least ``min_count`` events and ``min_percent`` of the daily total.
    """
    count = F.col("count")
    day_total = F.col("day_total")
    prior_count = F.col("prior_count")
    prior_total = F.col("prior_total")
    prior_7d_sum = F.sum("count").over(day_range_window(REASON, "event_date", -7, -1))
    daily_counts = _daily_counts(events.dropna(subset=REASON))
    candidates = daily_counts.withColumn(
        "prior_count", F.coalesce(prior_7d_sum, F.lit(0))
    )
    return (
        _day_totals(daily_counts)
        .join_to(candidates.filter(count >= min_count), ["event_date"], "inner")
        .filter((prior_total > 0) & (100 * count >= min_percent * day_total))
        .filter(
            exact_product(count, prior_total)
            >= exact_product(min_ratio * prior_count, day_total)
        )
        .select(
            "event_date",
            REASON,
            "count",
            (count / day_total).alias("share"),
            (prior_count / prior_total).alias("baseline_share"),
        )
    )


def weekly_movers(events: DataFrame, size: int = 10) -> DataFrame:
    """Return the top ``size`` reasons per week, with their previous week's rank and count.

    The previous values are included even if the reason was outside the top ``size`` that week.
    """
    week_col = week_start(utc_date(F.col("enqueued_time"))).alias("week_start")
    weekly_counts = events.dropna(subset=REASON).groupBy(week_col, REASON).count()
    ranked = with_rank(
        weekly_counts, ["week_start"], [F.desc("count"), REASON], "rank"
    ).select(
        "week_start", F.col("rank").cast("int").alias("reason_rank"), REASON, "count"
    )
    previous_week = ranked.select(
        F.date_add("week_start", 7).alias("week_start"),
        REASON,
        F.col("reason_rank").alias("previous_rank"),
        F.col("count").alias("previous_count"),
    )
    return (
        ranked.filter(F.col("reason_rank") <= size)
        .join(previous_week, ["week_start", REASON], "left")
        .select(*ranked.columns, "previous_rank", "previous_count")
        .fillna({"previous_count": 0})
    )


def _daily_counts(events: DataFrame) -> DataFrame:
    event_date = utc_date(F.col("enqueued_time")).alias("event_date")
    return materialize(events.groupBy(event_date, REASON).count())


def _day_totals(daily_counts: DataFrame) -> Lookup:
    """Build a lookup of each day's event total and the total for the preceding seven days."""
    daily_totals = daily_counts.groupBy("event_date").agg(F.sum("count").alias("count"))
    day_offset = F.explode(F.sequence(F.lit(0), F.lit(7)))
    return Lookup.of(
        daily_totals.withColumn("days_later", day_offset)
        .groupBy(F.date_add("event_date", "days_later").alias("event_date"))
        .agg(
            sum_where(F.col("days_later") == 0, "count").alias("day_total"),
            sum_where(F.col("days_later") > 0, "count").alias("prior_total"),
        )
    )
