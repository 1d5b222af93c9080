"""K-means on one-hot encoded labels, without building the vectors.

A centre consists of each label's share of a cluster's members, so centres are stored as a table
with one row per label. A point has a single 1 per column, so its squared distance to a centre is::

    columns - 2 * (sum of its own labels' shares) + (sum of all squared shares)

Each iteration takes one lookup join per column and one aggregation, regardless of cardinality.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from aislewise.functions.arithmetic import exact_product, sum_where
from aislewise.operators.joins import Lookup
from aislewise.operators.kmeans import ConvergenceError, nearest_centre_index
from aislewise.workspace import materialize


def one_hot_kmeans(
    points_df: DataFrame,
    columns: Sequence[str],
    initial_centres: Sequence[Row],
    max_iterations: int,
) -> DataFrame:
    """Add ``cluster`` and ``squared_distance`` to distinct label combinations with a ``weight``.

    Iterates until convergence and raises ``ConvergenceError`` if ``max_iterations`` is exhausted.
    An empty cluster is reseeded at the point farthest from its assigned centre.
    """
    assigned_df = _assign_nearest_cluster(
        points_df, _distances_to_points(columns, initial_centres)
    )
    if not initial_centres:
        return assigned_df
    centres = None
    for _ in range(max_iterations):
        previous = centres
        centres = _Centres.of(assigned_df, columns, len(initial_centres), like=centres)
        if 0 in centres.sizes:
            assigned_df = _reseed_cluster(
                centres.assign(points_df, columns), columns, centres.sizes.index(0)
            )
        elif previous and (previous.sizes, previous.squares) == (
            centres.sizes,
            centres.squares,
        ):
            # Converged: these totals determine the cost, which drops whenever a centre moves.
            return assigned_df
        else:
            assigned_df = centres.assign(points_df, columns)
    raise ConvergenceError(f"Centres still move after {max_iterations} iterations")


def spread_starts(points_df: DataFrame, columns: Sequence[str], k: int) -> list[Row]:
    """Select up to ``k`` initial centres: highest weight first, then weighted farthest-first."""
    centres: list[Row] = []
    while len(centres) < k:
        distance = F.array_min(_distances_to_points(columns, centres)) if centres else 1
        costs_df = points_df.withColumn("cost", F.col("weight") * distance)
        candidate = costs_df.orderBy(F.desc("cost"), *columns).first()
        if candidate is None or candidate.cost == 0:
            break
        centres.append(candidate)
    return centres


@dataclass(frozen=True)
class _Centres:
    """Per-cluster ``weights`` by ``label``, plus each cluster's size and sum of squared weights."""

    labels: Lookup
    sizes: list[int]
    squares: list[int]

    @classmethod
    def of(
        cls,
        assigned_df: DataFrame,
        columns: Sequence[str],
        k: int,
        like: "_Centres | None",
    ) -> "_Centres":
        """Compute cluster means, reusing the size check of ``like``, which has the same labels."""
        weights = F.array(
            *(sum_where(F.col("cluster") == i, "weight") for i in range(k))
        )
        weights_df = (
            assigned_df.withColumn(
                "label", F.explode(F.array(*map(_label_struct, columns)))
            )
            .groupBy("label")
            .agg(weights.alias("weights"))
        )
        labels = (
            Lookup(materialize(weights_df), like.labels.is_small)
            if like
            else Lookup.of(weights_df)
        )
        totals = sorted(
            labels.table.select(F.posexplode("weights").alias("cluster", "weight"))
            .groupBy("cluster")
            .agg(
                F.sum("weight"), F.sum(exact_product(F.col("weight"), F.col("weight")))
            )
            .collect()
        )
        sizes = [weight // len(columns) for _, weight, _ in totals]
        return cls(
            labels, sizes, [int(sum_of_squares) for _, _, sum_of_squares in totals]
        )

    def assign(self, points_df: DataFrame, columns: Sequence[str]) -> DataFrame:
        """Assign each point to the nearest non-empty cluster."""
        joined_df = points_df
        for name in columns:
            labelled_df = self.labels.join_to(
                joined_df.withColumn("label", _label_struct(name)), ["label"]
            )
            joined_df = labelled_df.drop("label").withColumnRenamed(
                "weights", f"_{name}"
            )

        def distance_to(cluster: int) -> Column:
            if not (size := self.sizes[cluster]):
                return F.lit(None)
            matching_weight = reduce(
                add, (F.col(f"_{name}")[cluster] for name in columns)
            )
            return (
                len(columns)
                + self.squares[cluster] / size**2
                - 2 * matching_weight / size
            )

        assigned_df = _assign_nearest_cluster(
            joined_df, F.array(*map(distance_to, range(len(self.sizes))))
        )
        return assigned_df.drop(*(f"_{name}" for name in columns))


def _label_struct(column: str) -> Column:
    return F.struct(F.lit(column).alias("column"), F.col(column).alias("text"))


def _distances_to_points(columns: Sequence[str], points: Sequence[Row]) -> Column:
    """Return squared distances to ``points``. Each label mismatch flips two one-hot indicators."""
    mismatches = (
        reduce(add, ((F.col(name) != point[name]).cast("int") for name in columns))
        for point in points
    )
    return F.array(*(2 * count for count in mismatches)).cast("array<double>")


def _assign_nearest_cluster(points_df: DataFrame, distances: Column) -> DataFrame:
    return points_df.withColumn("distances", distances).select(
        *points_df.columns,
        nearest_centre_index(F.col("distances")).alias("cluster"),
        F.array_min("distances").alias("squared_distance"),
    )


def _reseed_cluster(df: DataFrame, columns: Sequence[str], cluster: int) -> DataFrame:
    farthest_point = df.orderBy(F.desc("squared_distance"), *columns).first()
    is_farthest = _distances_to_points(columns, [farthest_point])[0] == 0
    return df.withColumn(
        "cluster", F.when(is_farthest, cluster).otherwise(F.col("cluster"))
    )
