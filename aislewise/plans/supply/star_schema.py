"""The dashboard's star schema: fact tables that reference shared dimensions by surrogate key."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from aislewise.functions.arithmetic import sum_where
from aislewise.operators.frames import literal_frame
from aislewise.operators.joins import Lookup
from aislewise.operators.ranking import with_rank
from aislewise.sinks.lake import Lake
from aislewise.workspace import materialize

ORDER_FACTS = "fact_orders"
LOT_FACTS = "fact_lots"

DIMENSIONS = ("warehouse", "product", "region", "supplier")
_DIMENSIONS_BY_FACT = {
    ORDER_FACTS: ("warehouse", "product", "region"),
    LOT_FACTS: ("warehouse", "product", "supplier"),
}
# Per fact table: (quantity column, row count alias, quantity sum alias).
_MEASURES_BY_FACT = {
    ORDER_FACTS: ("order_qty", "orders", "units"),
    LOT_FACTS: ("stock_level", "lots", "stock_units"),
}


class ReferentialIntegrityError(RuntimeError):
    """A foreign key in a fact table matches no dimension member, or more than one."""


def load_star_schema(orders: DataFrame, lots: DataFrame, lake: Lake) -> None:
    """Publish the four dimensions and both fact tables, from cleaned orders and current lots.

    Dimensions are append-only and published first, so surrogate keys are stable and dashboards
    never see orphaned facts. Nulls and empty strings are treated as regular dimension members.
    """
    facts = {ORDER_FACTS: orders, LOT_FACTS: materialize(lots)}
    labels = materialize(
        _unpivot_dimensions(facts, "").select("dimension", "value").distinct()
    )
    dimensions = {
        name: Lookup.of(
            _extend_dimension(labels.filter(F.col("dimension") == name), name, lake)
        )
        for name in DIMENSIONS
    }
    keyed_facts = {
        table: _with_surrogate_keys(df, _DIMENSIONS_BY_FACT[table], dimensions)
        for table, df in facts.items()
    }
    check_referential_integrity(
        keyed_facts, {name: lookup.table for name, lookup in dimensions.items()}
    )
    for name, lookup in dimensions.items():
        lake.publish(f"dim_{name}", lookup.table)
    for table, df in keyed_facts.items():
        lake.publish(table, df)


def check_referential_integrity(
    facts: Mapping[str, DataFrame], dimensions: Mapping[str, DataFrame]
) -> None:
    """Raise unless every foreign key in the fact tables matches exactly one dimension member."""
    fact_keys = _unpivot_dimensions(facts, "_key").select(
        "dimension", F.col("value").alias("member_key")
    )
    key_counts = _union_dimensions(dimensions).groupBy(*fact_keys.columns).count()
    unique_keys = key_counts.filter("count = 1").hint("merge")
    if (
        violation := fact_keys.distinct()
        .join(unique_keys, fact_keys.columns, "left_anti")
        .first()
    ):
        raise ReferentialIntegrityError(
            f"{violation.dimension} has no single member {violation.member_key}"
        )


def compute_member_totals(spark: SparkSession, lake: Lake) -> DataFrame:
    """Aggregate orders, units, lots and stock per dimension member in the published facts."""
    facts = {table: lake.published(spark, table) for table in _DIMENSIONS_BY_FACT}
    members = _union_dimensions(
        {name: lake.published(spark, f"dim_{name}") for name in DIMENSIONS}
    )
    measures = {}
    for table, (_, count_alias, sum_alias) in _MEASURES_BY_FACT.items():
        in_table = F.col("table") == table
        measures |= {
            count_alias: F.count_if(in_table),
            sum_alias: sum_where(in_table, "quantity"),
        }
    totals = (
        _unpivot_dimensions(facts, "_key")
        .groupBy("dimension", F.col("value").alias("member_key"))
        .agg(*(measure.alias(name) for name, measure in measures.items()))
    )
    joined = totals.join(members.hint("merge"), ["dimension", "member_key"])
    return joined.select("dimension", "member", "member_key", *measures)


def _extend_dimension(labels: DataFrame, name: str, lake: Lake) -> DataFrame:
    """Return the existing members plus new labels, assigned the next keys in label order."""
    try:
        existing = lake.published(labels.sparkSession, f"dim_{name}")
    except FileNotFoundError:
        existing = literal_frame(
            labels.sparkSession, [], "member string, member_key bigint"
        )
    new_members = labels.select(F.col("value").alias("member")).subtract(
        existing.select("member")
    )
    max_key = existing.select(F.max("member_key")).first()[0] or 0
    ranked = with_rank(new_members, [], ["member"], "rank")
    return existing.union(ranked.select("member", F.col("rank") + max_key))


def _with_surrogate_keys(
    df: DataFrame, dimension_names: tuple[str, ...], dimensions: Mapping[str, Lookup]
) -> DataFrame:
    for name in dimension_names:
        key = F.col("member_key").alias(f"{name}_key")
        lookup = dimensions[name].narrowed(
            F.lit(True), _null_safe_join_key("member").alias(name), key
        )
        df = lookup.join_to(
            df.withColumn(name, _null_safe_join_key(name)), [name]
        ).drop(name)
    return materialize(df)


def _null_safe_join_key(col_name: str) -> Column:
    """Wrap the column in an array so that nulls match in an equi-join."""
    return F.array(col_name)


def _unpivot_dimensions(facts: Mapping[str, DataFrame], suffix: str) -> DataFrame:
    """Unpivot the ``<dimension><suffix>`` columns to one ``value`` per fact row and dimension."""

    def unpivot_fact(table: str, df: DataFrame) -> DataFrame:
        id_cols = [
            F.lit(table).alias("table"),
            F.col(_MEASURES_BY_FACT[table][0]).alias("quantity"),
        ]
        value_cols = [
            F.col(f"{name}{suffix}").alias(name) for name in _DIMENSIONS_BY_FACT[table]
        ]
        return df.select(*id_cols, *value_cols).unpivot(
            ["table", "quantity"], None, "dimension", "value"
        )

    return reduce(
        DataFrame.unionByName, (unpivot_fact(*entry) for entry in facts.items())
    )


def _union_dimensions(dimensions: Mapping[str, DataFrame]) -> DataFrame:
    tagged_dfs = (
        df.withColumn("dimension", F.lit(name)) for name, df in dimensions.items()
    )
    return reduce(DataFrame.unionByName, tagged_dfs)
