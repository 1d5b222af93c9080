import pytest
from pyspark.sql import functions as F

from aislewise.operators.frames import literal_frame
from aislewise.operators.joins import SALT, HotKeys, Lookup, as_of_join, salted_join
from tests.support.plans import get_physical_plan
from tests.support.settings import session_settings
from tests.support.tables import assert_same_rows, collect_rows


@pytest.fixture(scope="module")
def facts(spark):
    """Return a skewed fact table: a third of the rows have key 0 and a third have a null key."""
    bucket = F.col("id") % 3
    key = F.when(bucket == 0, 0).when(bucket == 1, F.col("id") % 500)
    day = F.when(F.col("id") % 11 > 0, F.col("id") % 11)
    return spark.range(30_000).select(key.alias("key"), "id", day.alias("day"))


@pytest.fixture(scope="module")
def names(spark):
    return spark.range(0, 400, 2).select(
        F.col("id").alias("key"), F.hex("id").alias("name")
    )


def test_only_hot_keys_are_salted(facts):
    salted_df = HotKeys.find(facts, ["key"]).scatter(facts)

    salted_keys_df = salted_df.filter(F.col(SALT) > 0).select("key").distinct()
    assert_same_rows(salted_keys_df, [(0,), (None,)])
    assert salted_df.groupBy("key", SALT).count().agg(F.max("count")).first()[0] < 1_500


def test_duplicate_rows_are_spread_across_salts(spark):
    duplicates_df = spark.range(0, 30_000, numPartitions=16).select(
        F.lit("same").alias("key")
    )

    salted_df = HotKeys.find(duplicates_df, ["key"]).scatter(duplicates_df)

    assert salted_df.select(SALT).distinct().count() > 8


@pytest.mark.usefixtures("like_large_data")
@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(facts, names, how):
    assert_same_rows(
        salted_join(facts, names, ["key"], how), facts.join(names, "key", how)
    )


@pytest.mark.parametrize(
    ("limit", "is_small"), [("10MB", True), ("1k", False), ("-1", False)]
)
def test_lookup_is_broadcast_only_within_threshold(
    spark, facts, names, limit, is_small
):
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": limit}):
        lookup = Lookup.of(names)

        assert lookup.is_small == is_small
        assert_same_rows(
            lookup.join_to(facts, ["key"]), facts.join(names, "key", "left")
        )


@pytest.mark.parametrize("wrap", [F.coalesce, F.struct, F.array])
def test_lookup_with_few_large_rows_is_not_broadcast(spark, wrap):
    texts_df = spark.range(3).withColumn("text", wrap(F.repeat(F.hex("id"), 4_000_000)))

    joined_df = Lookup.of(texts_df).join_to(spark.range(1_000), ["id"])

    assert "Broadcast" not in get_physical_plan(joined_df)


@pytest.mark.usefixtures("like_large_data")
def test_as_of_join_selects_latest_strictly_earlier_entry(spark, facts):
    entries = [
        (0, 3, "a"),
        (0, 7, None),
        (0, None, "undated"),
        (1, 5, "b"),
        (None, 1, "no key"),
    ]
    history_df = literal_frame(spark, entries, "key bigint, since bigint, state string")

    def get_latest_entry(key, day):
        valid_entries = [entry for entry in entries if None not in (key, day, entry[1])]
        earlier_entries = [
            (since, state)
            for entry_key, since, state in valid_entries
            if entry_key == key and since < day
        ]
        return max(earlier_entries, default=(None, None))

    expected = [
        (key, row_id, day, *get_latest_entry(key, day))
        for key, row_id, day in collect_rows(facts)
    ]
    assert_same_rows(as_of_join(facts, history_df, ["key"], "day", "since"), expected)
