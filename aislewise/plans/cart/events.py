"""Build cart messages from survey responses, publish them and parse them."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aislewise.functions.messages import decode_body, encode_body
from aislewise.operators.json_objects import with_json_object
from aislewise.sinks.topics import send_messages

REASON = "abandonment_reason"

# Maps each message key, in serialization order, to its source survey column.
MESSAGE_FIELDS = {
    "purchase_frequency": "purchase_frequency",
    "browsing_frequency": "browsing_frequency",
    "cart_completion": "cart_completion_frequency",
    "abandonment_reason": "cart_abandonment_factors",
    "satisfaction": "shopping_satisfaction",
}
MESSAGE_KEYS = tuple(MESSAGE_FIELDS)


def build_survey_messages(survey_df: DataFrame) -> DataFrame:
    """Build one message per response, with its ``response_id`` and a binary ``body``."""
    fields = {key: F.col(column) for key, column in MESSAGE_FIELDS.items()}
    return survey_df.select("response_id", encode_body(fields).alias("body"))


def publish_survey(survey_df: DataFrame, sink: str, options: Mapping[str, str]) -> None:
    """Publish each response as a cart message to a broker or a streaming source directory."""
    send_messages(build_survey_messages(survey_df), sink, options)


def with_parsed_body(df: DataFrame, keys: Sequence[str] = MESSAGE_KEYS) -> DataFrame:
    """Add a ``fields`` struct, which is null if the body is not a single JSON object."""
    return with_json_object(df, decode_body(F.col("body")), keys, "fields")


def parse_events(df: DataFrame, keys: Sequence[str] = MESSAGE_KEYS) -> DataFrame:
    """Replace ``body`` with its parsed string fields in a batch or stream, keeping every message.

    Parsing dominates the runtime of every cart job, and requesting fewer ``keys`` speeds it up.
    """
    return with_parsed_body(df, keys).select(*df.drop("body").columns, "fields.*")


def parse_reasons(df: DataFrame) -> DataFrame:
    """Replace ``body`` with only its abandonment reason."""
    return parse_events(df, [REASON])
