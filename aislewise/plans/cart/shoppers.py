"""Analyze cart abandonment reasons by shopper attributes."""

from collections.abc import Sequence
from functools import reduce
from itertools import combinations
from operator import add

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aislewise.functions.arithmetic import most_frequent_label, exact_product
from aislewise.functions.parsing import parse_number
from aislewise.operators.frames import grand_total
from aislewise.plans.cart.events import REASON
from aislewise.workspace import materialize

HABITS = ("purchase_frequency", "browsing_frequency", "cart_completion")


def build_habit_cube(events: DataFrame) -> DataFrame:
    """Build a cube of message count, average satisfaction and top reason over ``HABITS``.

    ``rolled_up`` is a bitmask of the rolled-up dimensions: 4, 2 and 1 in ``HABITS`` order.
    """
    rating = parse_number(F.col("satisfaction"))
    measures = ("messages", "rating_sum", "ratings")
    # Pre-aggregate to the finest grain, because the cube expands each input row eight times.
    base_totals = events.groupBy(*HABITS, REASON).agg(
        F.count("*").alias("messages"),
        F.sum(rating).alias("rating_sum"),
        F.count(rating).alias("ratings"),
    )
    reason_cube = _cube_by_reason(base_totals, HABITS, measures)
    habit_cube = reason_cube.groupBy("rolled_up", *HABITS).agg(
        F.sum("messages").alias("messages"),
        F.try_divide(F.sum("rating_sum"), F.sum("ratings")).alias("avg_satisfaction"),
        most_frequent_label(F.col(REASON), F.col("messages")).alias("top"),
    )
    return habit_cube.withColumns(
        {
            "top_reason": F.col("top.label"),
            "top_reason_count": F.coalesce("top.count", F.lit(0)),
        }
    ).drop("top")


def mine_association_rules(
    events: DataFrame, min_support_percent: int = 1
) -> DataFrame:
    """Mine association rules from answer combinations to reasons, keeping those with lift > 1.

    A rule's antecedent constrains a subset of the habit and satisfaction columns; the rest are
    null. With so few dimensions, counting every antecedent in one cube is exact and cheaper than
    iterative frequent itemset mining.
    """
    if min_support_percent < 1:
        raise ValueError("min_support_percent must be at least 1")
    dimensions = (*HABITS, "satisfaction")
    events_with_reason = events.dropna(subset=REASON)
    base_counts = events_with_reason.groupBy(*dimensions, REASON).agg(
        F.count("*").alias("support")
    )
    null_count = reduce(add, (F.col(name).isNull().cast("int") for name in dimensions))
    counts = materialize(
        _cube_by_reason(base_counts, dimensions, ["support"])
        .filter(null_count == F.bit_count("rolled_up"))
        .select(
            F.struct(*dimensions).alias("condition"),
            REASON,
            "support",
            null_count.alias("free"),
        )
    )
    is_unconditional = F.col("free") == len(dimensions)
    total = grand_total(counts.filter(is_unconditional), "support")
    # With support of at least 1%, each grouping set has at most 100 frequent rows, which bounds
    # the broadcast sizes.
    frequent_itemsets = counts.withColumn("total", total).filter(
        100 * F.col("support") >= min_support_percent * F.col("total")
    )
    reason_totals = frequent_itemsets.filter(is_unconditional).select(
        REASON, F.col("support").alias("with_reason")
    )
    rules = frequent_itemsets.filter(~is_unconditional).join(
        F.broadcast(reason_totals), REASON
    )
    antecedent_totals = counts.groupBy("condition").agg(
        F.sum("support").alias("with_condition")
    )
    confidence = F.col("support") / F.col("with_condition")
    lift = confidence / (F.col("with_reason") / F.col("total"))
    return (
        antecedent_totals.join(F.broadcast(rules), "condition")
        .filter(
            exact_product(F.col("support"), F.col("total"))
            > exact_product(F.col("with_condition"), F.col("with_reason"))
        )
        .select(
            "condition.*",
            REASON,
            "support",
            confidence.alias("confidence"),
            lift.alias("lift"),
        )
    )


def _cube_by_reason(
    counts: DataFrame, dimensions: Sequence[str], measures: Sequence[str]
) -> DataFrame:
    """Sum measures per reason for every subset of dimensions; ``rolled_up`` is the grouping ID."""
    sizes = range(len(dimensions) + 1)
    grouping_sets = [
        [REASON, *subset] for size in sizes for subset in combinations(dimensions, size)
    ]
    return counts.groupingSets(grouping_sets, REASON, *dimensions).agg(
        F.grouping_id().cast("int").alias("rolled_up"),
        *(F.sum(name).alias(name) for name in measures)
    )
