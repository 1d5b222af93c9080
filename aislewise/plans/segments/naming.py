"""Assign business-friendly names to segments.

Segment IDs and centres are not interpretable, since a label index only ranks labels by frequency.
Each segment is therefore named after a trait that at least half of its responses match and that is
clearly more prevalent than in any other segment. Segments with no such trait get a default name.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aislewise.functions.arithmetic import sum_where
from aislewise.operators.frames import literal_frame

NAMED_SEGMENTS_TABLE = "CustomerSegmentNames"

DEFAULT_SEGMENT_NAME = "Mainstream Shopper"
UNCLASSIFIED = "Unclassified"

_MIN_SHARE = 0.5
_MIN_SHARE_MARGIN = 0.1


@dataclass(frozen=True)
class Trait:
    """A named shopper type, defined by case-insensitive regex patterns on answer columns."""

    name: str
    patterns: Mapping[str, str]

    def applies(self) -> Column:
        """Return a predicate for responses that match every pattern."""
        matches = (
            F.col(column).rlike(f"(?i){regex}")
            for column, regex in self.patterns.items()
        )
        return reduce(and_, matches)


_FREQUENT_PATTERN = "daily|day|week"
_INFREQUENT_PATTERN = "hardly|rarely|seldom|never|not once|few months|less than"

TRAITS = (
    Trait("Frequent Shopper", {"purchase_frequency": _FREQUENT_PATTERN}),
    Trait(
        "Price-Sensitive Browser",
        {
            "browsing_frequency": _FREQUENT_PATTERN,
            "cart_abandonment_factors": "cheaper|price|coupon|voucher|discount",
        },
    ),
    Trait("Occasional Shopper", {"purchase_frequency": _INFREQUENT_PATTERN}),
    Trait(
        "Decisive Buyer",
        {"cart_completion_frequency": "always|every time|usually|often"},
    ),
    Trait(
        "Hesitant Buyer",
        {"cart_completion_frequency": f"half|sometimes|{_INFREQUENT_PATTERN}"},
    ),
    Trait("Regular Browser", {"browsing_frequency": _FREQUENT_PATTERN}),
    Trait("Rare Visitor", {"browsing_frequency": f"month|{_INFREQUENT_PATTERN}"}),
)


def derive_segment_names(
    responses: DataFrame, traits: Sequence[Trait] = TRAITS
) -> dict[int, tuple[str, float | None]]:
    """Map each segment to its name and the share of its responses that match the named trait.

    If several traits qualify, use the one with the largest margin over the other segments.
    """
    questions = sorted({question for trait in traits for question in trait.patterns})
    answer_counts = (
        responses.dropna(subset="segment").groupBy("segment", *questions).count()
    )
    size = F.sum("count")
    trait_shares = F.array(
        *(sum_where(trait.applies(), "count") / size for trait in traits)
    )
    shares_by_segment = dict(
        answer_counts.groupBy("segment").agg(trait_shares).collect()
    )

    def choose_name(segment: int) -> tuple[str, float | None]:
        other_shares = [
            shares for other, shares in shares_by_segment.items() if other != segment
        ]
        margins = {
            (trait.name, share): share
            - max((shares[i] for shares in other_shares), default=1.0)
            for i, (trait, share) in enumerate(zip(traits, shares_by_segment[segment]))
            if share >= _MIN_SHARE
        }
        candidates = [
            key for key, margin in margins.items() if margin >= _MIN_SHARE_MARGIN
        ]
        return max(candidates, key=margins.get, default=(DEFAULT_SEGMENT_NAME, None))

    return {segment: choose_name(segment) for segment in shares_by_segment}


def with_segment_names(
    responses: DataFrame, traits: Sequence[Trait] = TRAITS
) -> DataFrame:
    """Add ``segment_name`` and ``trait_share``. A response without a segment is unclassified."""
    rows = [
        (segment, *entry)
        for segment, entry in derive_segment_names(responses, traits).items()
    ]
    schema = "segment int, segment_name string, trait_share double"
    name_lookup = literal_frame(responses.sparkSession, rows, schema)
    joined = responses.join(F.broadcast(name_lookup), "segment", "left")
    return joined.fillna({"segment_name": UNCLASSIFIED})


def shopper_type(traits: Sequence[Trait] = TRAITS) -> Column:
    """Return the name of a response's first matching trait; it may differ from the segment name."""
    matched_names = (F.when(trait.applies(), trait.name) for trait in traits)
    return F.coalesce(*matched_names, F.lit(DEFAULT_SEGMENT_NAME))
