"""Upsert order updates into the stored orders, and build each order's status history."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aislewise.operators.joins import Lookup
from aislewise.operators.ordered import with_run_numbers
from aislewise.operators.versions import last_per_key
from aislewise.plans.supply.curation import CURATED_ORDERS_SCHEMA
from aislewise.sinks.change_log import ChangeLog
from aislewise.workspace import materialize

APPLIED_UPDATES = "applied_order_updates"
UPDATE_ORDER = ("received_at", "update_id")

_MICROSECONDS_PER_HOUR = 3_600_000_000
_UPDATE_SCHEMA = f"{CURATED_ORDERS_SCHEMA}, update_id bigint, received_at timestamp"


def latest_updates(updates: DataFrame) -> DataFrame:
    """Return the latest cleaned update for each order, from batch or streaming input."""
    return last_per_key(updates, ["order_id"], UPDATE_ORDER)


class OrderTable:
    """A merge-on-read table that applies each order's latest update to a curated extract.

    A merge writes only new or newer updates, to a change log at ``path``. The extract is never
    rewritten, so a crash cannot lose an order, and a newer extract can replace it while reusing
    the same change log.
    """

    def __init__(self, extract: DataFrame, path: str):
        self._extract = extract
        self.applied = ChangeLog(
            extract.sparkSession, path, _UPDATE_SCHEMA, ["order_id"]
        )

    def merge(self, updates: DataFrame) -> None:
        """Upsert each order's latest cleaned update, replacing all rows for that order.

        Updates that are no newer than the version already applied are ignored.
        """
        latest = materialize(latest_updates(updates))
        version = F.struct(*UPDATE_ORDER)
        applied_versions = self.applied.look_up(latest).select(
            "order_id", version.alias("held")
        )
        joined = latest.join(applied_versions.hint("merge"), "order_id", "left")
        newer = materialize(
            joined.filter(F.col("held").isNull() | (version > F.col("held")))
        )
        if not newer.isEmpty():
            self.applied.write(newer.drop("held"))

    def read(self) -> DataFrame:
        """Return the current orders, each with its ``update_id`` and ``change_kind``."""
        updates = self.applied.read().drop("received_at")
        updated_ids = Lookup.of(updates.select("order_id"))
        unchanged = updated_ids.join_to(self._extract, ["order_id"], "left_anti")
        matched_ids = updated_ids.join_to(
            self._extract.select("order_id"), ["order_id"], "left_semi"
        )
        change_kinds = (
            matched_ids.distinct()
            .withColumn("change_kind", F.lit("updated"))
            .hint("merge")
        )
        return (
            updates.join(change_kinds, "order_id", "left")
            .fillna({"change_kind": "inserted"})
            .unionByName(
                unchanged.withColumn("change_kind", F.lit("kept")),
                allowMissingColumns=True,
            )
        )


def build_status_history(updates: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history from cleaned updates, with one row per order status period.

    ``valid_to`` is the start of the next period, and null for the current one.
    """
    return _build_status_periods(updates).drop("next_status")


def count_status_transitions(updates: DataFrame) -> DataFrame:
    """Count each status transition, with the average hours spent in the preceding status."""
    hours = (
        F.unix_micros("valid_to") - F.unix_micros("valid_from")
    ) / _MICROSECONDS_PER_HOUR
    return (
        _build_status_periods(updates)
        .dropna(subset="valid_to")
        .groupBy("status", "next_status")
        .agg(F.count("*").alias("transitions"), F.avg(hours).alias("avg_hours"))
    )


def _build_status_periods(updates: DataFrame) -> DataFrame:
    deduplicated = updates.select("order_id", *UPDATE_ORDER, "status").distinct()
    versioned = with_run_numbers(
        deduplicated, ["order_id"], UPDATE_ORDER, "status", "version_no"
    )
    periods = versioned.groupBy(
        "order_id", F.col("version_no").cast("int").alias("version_no"), "status"
    ).agg(F.min("received_at").alias("valid_from"), F.count("*").alias("updates"))
    next_periods = periods.select(
        "order_id",
        (F.col("version_no") - 1).alias("version_no"),
        F.col("valid_from").alias("valid_to"),
        F.col("status").alias("next_status"),
    )
    return periods.join(next_periods, ["order_id", "version_no"], "left").select(
        "order_id",
        "version_no",
        "status",
        "valid_from",
        "valid_to",
        "updates",
        "next_status",
    )
