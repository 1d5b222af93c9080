"""Evaluate clusterings by within-cluster sum of squares and silhouette score."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aislewise.operators.kmeans import Centres, WeightedPoints


def score_clusterings(points: WeightedPoints, fits: Sequence[Centres]) -> DataFrame:
    """Return one row per fit and cluster: ``k, cluster, centre, size, cost, silhouette``.

    Each centre must be the mean of its cluster. The mean squared distance from a point to a
    cluster's members then equals its squared distance to the centre plus the cluster's variance,
    so the exact silhouette can be computed in one pass without pairwise distances.
    """
    assigned_df = points.assign(fits)
    cluster_stats_df = assigned_df.groupBy("fit", "cluster").agg(
        F.sum("weight").alias("size"),
        F.sum(F.col("weight") * F.array_min("distances")).alias("cost"),
    )
    # Collect the statistics of all k clusters into one row per fit.
    fit_stats_df = cluster_stats_df.groupBy("fit").agg(
        F.sort_array(F.collect_list(F.struct("cluster", "size", "cost"))).alias(
            "clusters"
        )
    )
    return (
        assigned_df.join(F.broadcast(fit_stats_df), "fit")
        .groupBy("fit", "centres", "clusters")
        .agg(
            (F.sum(F.col("weight") * _silhouette()) / F.sum("weight")).alias(
                "silhouette"
            )
        )
        .select("centres", "silhouette", F.inline("clusters"))
        .select(
            F.size("centres").alias("k"),
            "cluster",
            F.col("centres")[F.col("cluster")].alias("centre"),
            "size",
            "cost",
            "silhouette",
        )
    )


def _silhouette() -> Column:
    def mean_distance(stats: Column) -> Column:
        return F.col("distances")[stats["cluster"]] + stats["cost"] / stats["size"]

    own_cluster = F.filter(
        "clusters", lambda stats: stats["cluster"] == F.col("cluster")
    )[0]
    other_clusters = F.filter(
        "clusters", lambda stats: stats["cluster"] != F.col("cluster")
    )
    within = F.try_divide(
        mean_distance(own_cluster) * own_cluster["size"], own_cluster["size"] - 1
    )
    between = F.array_min(F.transform(other_clusters, mean_distance))
    return F.coalesce(
        F.try_divide(between - within, F.greatest(within, between)), F.lit(0.0)
    )
