"""Distributed connected components using randomized contraction.

Each iteration first reduces bounded partitions of the edges to star graphs. Every node then merges
into its neighbor with the lowest random rank, which shrinks any graph by a constant factor on
average (Bögeholz, Brand and Todor, 2020).
"""

import math
from collections.abc import Hashable, Iterable, Iterator
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aislewise.llm.shuffles import join_group_table, checkpoint_and_release
from aislewise.llm.tasks import map_rows
from aislewise.operators.joins import Lookup


def connected_components(edges: DataFrame, edges_per_task: int = 250_000) -> DataFrame:
    """Label each ``node`` with a representative node of its ``component``.

    ``edges`` has ``node`` and ``neighbour`` columns. Self-loops and edges with a null endpoint are
    ignored, so only nodes connected to another node are returned.
    """
    leader_mappings = []
    for iteration in count():
        edges = checkpoint_and_release(
            edges.filter(F.col("node") != F.col("neighbour")).distinct()
        )
        n_tasks = max(math.ceil(edges.count() / edges_per_task), 1)
        stars = checkpoint_and_release(
            _build_local_stars(
                edges.repartition(n_tasks, "node", "neighbour"), iteration
            )
        )
        if n_tasks == 1:
            break
        leader_mapping, edges = _contract_stars(stars, iteration)
        leader_mappings.append(leader_mapping)
    labels = stars.select("node", F.col("neighbour").alias("component"))
    for leader_mapping in reversed(leader_mappings):
        joined = Lookup.of(labels.withColumnRenamed("node", "leader")).join_to(
            leader_mapping, ["leader"]
        )
        labels = joined.select(
            "node", F.coalesce("component", "leader").alias("component")
        )
    return labels


def find_component_roots(edges: Iterable[tuple[Hashable, Hashable]]) -> dict:
    """Map each node to the smallest node in its connected component, using union-find."""
    parents = {}

    def find_root(node: Hashable) -> Hashable:
        while (parent := parents.setdefault(node, node)) != node:
            parents[node] = parents[parent]
            node = parents[node]
        return node

    for src, dst in edges:
        min_root, max_root = sorted((find_root(src), find_root(dst)))
        parents[max_root] = min_root
    return {node: find_root(node) for node in parents}


def _build_local_stars(edges: DataFrame, iteration: int) -> DataFrame:
    """Replace each partition's edges with stars centered on each component's lowest-ranked node."""

    def reduce_partition(rows: Iterator[tuple]) -> Iterator[tuple]:
        roots = find_component_roots((row[:2], row[2:]) for row in rows)
        return ((node, root) for (_, node), (_, root) in roots.items())

    node_type = edges.schema["node"].dataType.simpleString()
    ranked = edges.select(
        _rank("node", iteration), "node", _rank("neighbour", iteration), "neighbour"
    )
    return map_rows(
        ranked, reduce_partition, f"node {node_type}, neighbour {node_type}"
    )


def _contract_stars(stars: DataFrame, iteration: int) -> tuple[DataFrame, DataFrame]:
    """Return the ``node`` to ``leader`` mapping and the remaining edges between leaders."""
    symmetric_edges = stars.union(stars.select("neighbour", "node"))
    leader = F.min_by("neighbour", _rank("neighbour", iteration)).alias("leader")
    leader_mapping = checkpoint_and_release(
        symmetric_edges.groupBy("node").agg(leader, F.count("*").alias("n_rows"))
    )
    edges = stars
    for _ in range(2):
        # Relabel one endpoint and reverse the edge, so that the second pass relabels the other.
        joined = join_group_table(edges, leader_mapping, "node")
        edges = joined.select(
            F.col("neighbour").alias("node"), F.col("leader").alias("neighbour")
        )
    return leader_mapping.drop("n_rows"), edges


def _rank(node_col: str, iteration: int) -> Column:
    return F.xxhash64(F.lit(iteration), node_col)
