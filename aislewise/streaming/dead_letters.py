"""Split the cart messages into valid events and dead letters."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from aislewise.plans.cart.events import REASON, with_parsed_body
from aislewise.sinks.datasets import BATCH_COLUMN, read_dataset, write_batch
from aislewise.sinks.lake import Lake
from aislewise.sources.tables import TABLE_SCHEMAS
from aislewise.streaming.runner import cached, for_each_batch

USABLE_EVENTS = "usable_cart_events"
DEAD_LETTERS = "cart_messages"


def start_message_triage(
    messages: DataFrame, lake: Lake, every: str | None = None
) -> StreamingQuery:
    """Write each message exactly once: parsed if it has a reason, otherwise raw to quarantine.

    A quarantined message's ``problem`` is ``empty``, ``not_an_object`` or ``no_reason``.
    """
    error_code = (
        F.when(F.coalesce(F.octet_length("body"), F.lit(0)) == 0, "empty")
        .when(F.col("fields").isNull(), "not_an_object")
        .when(F.col("fields")[REASON].isNull(), "no_reason")
    )
    is_valid = F.col("problem").isNull()

    def route_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df):
            events = batch_df.filter(is_valid).select(
                *messages.drop("body").columns, "fields.*"
            )
            dead_letters = batch_df.filter(~is_valid).drop("fields")
            write_batch(events, lake.processed(USABLE_EVENTS), batch_id)
            write_batch(dead_letters, lake.quarantine(DEAD_LETTERS), batch_id)

    # The batch is cached across both writes, so null out valid messages' bodies to save memory.
    validated = (
        with_parsed_body(messages)
        .withColumn("problem", error_code)
        .withColumn("body", F.when(~is_valid, F.col("body")))
    )
    return for_each_batch(
        validated, "append", route_batch, lake.checkpoint(DEAD_LETTERS), every
    )


def read_dead_letters(spark: SparkSession, lake: Lake) -> DataFrame:
    """Read the quarantined messages, with their raw body and their ``problem``."""
    schema = f"{TABLE_SCHEMAS['cart_events']}, problem string"
    return read_dataset(spark, lake.quarantine(DEAD_LETTERS), schema).drop(BATCH_COLUMN)
