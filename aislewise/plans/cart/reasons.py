"""Count and rank the abandonment reasons of parsed cart events."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aislewise.functions.arithmetic import most_frequent_label
from aislewise.functions.parsing import parse_number
from aislewise.functions.text import spelling_key
from aislewise.operators.frames import grand_total
from aislewise.operators.joins import Lookup
from aislewise.operators.ranking import top_per_group
from aislewise.plans.cart.events import REASON
from aislewise.workspace import materialize

ABANDONMENT_TABLE = "CartAbandonmentAnalysis"


def reason_counts(events: DataFrame) -> DataFrame:
    """Count batch or streaming events per raw reason. Missing reasons are grouped under null."""
    return events.groupBy(REASON).count()


def top_reasons(events: DataFrame, size: int = 10) -> DataFrame:
    """Return the top ``size`` reasons with their share and average shopper satisfaction."""
    avg_satisfaction = F.avg(parse_number(F.col("satisfaction"))).alias(
        "avg_satisfaction"
    )
    reason_stats = materialize(
        events.dropna(subset=REASON)
        .groupBy(REASON)
        .agg(F.count("*").alias("count"), avg_satisfaction)
    )
    share = (F.col("count") / grand_total(reason_stats, "count")).alias("share")
    return top_per_group(
        reason_stats, [], [F.desc("count"), REASON], size, "reason_rank"
    ).select("reason_rank", REASON, "count", share, "avg_satisfaction")


def top_reasons_by_publisher(events: DataFrame, size: int = 3) -> DataFrame:
    """Return the top ``size`` reasons per publisher, with their ``lift`` over the overall share."""
    counts = materialize(
        events.dropna(subset=REASON).groupBy("publisher", REASON).count()
    )
    top_n = top_per_group(
        counts, ["publisher"], [F.desc("count"), REASON], size, "reason_rank"
    )
    publisher_totals = counts.groupBy(F.col("publisher").alias("sender")).agg(
        F.sum("count").alias("sent")
    )
    reason_totals = Lookup.of(
        counts.groupBy(REASON).agg(F.sum("count").alias("everywhere"))
    )
    share = F.col("count") / F.col("sent")
    lift = share / (F.col("everywhere") / grand_total(counts, "count"))
    return (
        reason_totals.join_to(top_n, [REASON], "inner")
        .join(publisher_totals, F.col("publisher").eqNullSafe(F.col("sender")))
        .select(
            "publisher",
            "reason_rank",
            REASON,
            "count",
            share.alias("share"),
            lift.alias("lift"),
        )
    )


def merge_reason_variants(events: DataFrame) -> DataFrame:
    """Count events per normalized reason and report its most frequent spelling.

    Normalization removes differences in case, whitespace and Unicode form.
    """
    variant_counts = reason_counts(events.dropna(subset=REASON))
    return (
        variant_counts.withColumn("reason_key", spelling_key(F.col(REASON)))
        .filter(~F.col("reason_key").isin("", "nan"))
        .groupBy("reason_key")
        .agg(
            F.sum("count").alias("count"),
            F.count("*").alias("spellings"),
            most_frequent_label(F.col(REASON), F.col("count"))["label"].alias(
                "usual_spelling"
            ),
        )
    )


def compare_with_survey(events: DataFrame, survey: DataFrame) -> DataFrame:
    """Compare each reason's share of survey responses with its share of stream events."""
    survey_reasons = survey.select(
        F.col("cart_abandonment_factors").alias(REASON), F.lit(False).alias("live")
    )
    counts = materialize(
        survey_reasons.unionByName(events.select(REASON, F.lit(True).alias("live")))
        .dropna(subset=REASON)
        .groupBy(REASON)
        .agg(
            F.count_if(~F.col("live")).alias("survey_count"),
            F.count_if("live").alias("stream_count"),
        )
    )
    share_cols = {
        f"{source}_share": F.try_divide(
            f"{source}_count", grand_total(counts, f"{source}_count")
        )
        for source in ("survey", "stream")
    }
    return counts.withColumns(share_cols).withColumn(
        "share_ratio", F.try_divide("stream_share", "survey_share")
    )
