"""K-means on distinct points, each weighted by the number of rows it represents.

Survey answers have few distinct combinations, so each iteration processes a small fraction of the
rows. An iteration is a single aggregation that collects only the updated centres.

MLlib's ``KMeans`` is unsuitable here. It ignores weights during initialization, so rare
misspellings get their own cluster; its result depends on the partitioning; and it cannot
warm-start from saved centres.
"""

import json
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

Centre = tuple[float, ...]
Centres = list[Centre]


class ConvergenceError(RuntimeError):
    """Raised when a fit that is required to converge does not do so within the iteration limit."""


def squared_distance(features: Sequence[str], centre: Centre | Column) -> Column:
    """Return the row's squared Euclidean distance to a literal or array-column centre."""
    return reduce(
        add,
        (F.pow(F.col(name) - centre[axis], 2) for axis, name in enumerate(features)),
    )


def nearest_centre_index(distances: Column) -> Column:
    """Return the zero-based index of the smallest distance, breaking ties by lowest index."""
    return (F.array_position(distances, F.array_min(distances)) - 1).cast("int")


@dataclass(frozen=True)
class WeightedPoints:
    """A materialized table of distinct points with ``features`` columns and a ``weight`` column."""

    table: DataFrame
    features: Sequence[str]

    def spread_starts(self, k: int, seed: int | None = None) -> Centres:
        """Select up to ``k`` initial centres by weighted farthest-first traversal.

        The first centre is the highest-weight point, or a weighted random sample if ``seed`` is
        set. The result for a smaller ``k`` is a prefix of this one.
        """
        centres = [] if seed is None else self._draw_by_weight(seed)
        while (
            len(centres) < k and (candidate := self._worst_served(centres)) is not None
        ):
            centres.append(candidate)
        return centres

    def fit(
        self,
        initial_centres: Sequence[Centres],
        max_iterations: int,
        refill_empty: bool = False,
        must_settle: bool = False,
    ) -> list[Centres]:
        """Run Lloyd's algorithm from several initializations, sharing each pass over the data.

        An empty cluster keeps its centre, or with ``refill_empty`` is reseeded at the point with
        the highest cost under the other centres. With ``must_settle``, raises ``ConvergenceError``
        if any fit has not converged after ``max_iterations``.
        """
        fits = [list(centres) for centres in initial_centres]
        active_ids = [fit_id for fit_id, centres in enumerate(fits) if centres]
        distances = self._distances()
        cluster = nearest_centre_index(F.col("distances"))
        weighted_mean = F.array(
            *(
                F.sum(F.col(name) * F.col("weight")) / F.sum("weight")
                for name in self.features
            )
        )
        for _ in range(max_iterations):
            if not active_ids:
                break
            old_fits = [fits[fit_id] for fit_id in active_ids]
            distances_df = self._against(old_fits).withColumn("distances", distances)
            means = distances_df.groupBy("fit", cluster).agg(weighted_mean).collect()
            means_by_cluster = {
                (active_ids[fit], i): tuple(centre) for fit, i, centre in means
            }
            for fit_id in active_ids:
                new_centres = [
                    means_by_cluster.get((fit_id, i)) for i in range(len(fits[fit_id]))
                ]
                fits[fit_id] = self._replace_empty(
                    new_centres, fits[fit_id], refill_empty
                )
            active_ids = [
                fit_id
                for fit_id, old in zip(active_ids, old_fits)
                if fits[fit_id] != old
            ]
        if active_ids and must_settle:
            raise ConvergenceError(
                f"Centres still move after {max_iterations} iterations"
            )
        return fits

    def best(self, fits: Sequence[Centres]) -> Centres:
        """Return the fit with the lowest weighted within-cluster sum of squares."""
        if all(centres == fits[0] for centres in fits):
            return fits[0]
        cost = F.sum(F.col("weight") * F.array_min("distances")).alias("cost")
        return fits[
            self.assign(fits)
            .groupBy("fit")
            .agg(cost)
            .orderBy("cost", "fit")
            .first()
            .fit
        ]

    def assign(self, fits: Sequence[Centres]) -> DataFrame:
        """Return a row per point and ``fit`` with ``centres``, ``distances`` and ``cluster``."""
        distances_df = self._against(fits).withColumn("distances", self._distances())
        return distances_df.withColumn(
            "cluster", nearest_centre_index(F.col("distances"))
        )

    def _against(self, fits: Sequence[Centres]) -> DataFrame:
        """Pair each point with each fit, passing centres as data to avoid per-iteration codegen."""
        all_centres = F.from_json(
            F.lit(json.dumps(fits)), "array<array<array<double>>>"
        )
        return self.table.select("*", F.posexplode(all_centres).alias("fit", "centres"))

    def _distances(self) -> Column:
        return F.transform(
            "centres", lambda centre: squared_distance(self.features, centre)
        )

    def _replace_empty(
        self, new: list[Centre | None], old: Centres, reseed: bool
    ) -> Centres:
        centres = list(new)
        for i, centre in enumerate(new):
            if centre is None:
                other_centres = [other for other in centres if other is not None]
                centres[i] = (
                    self._worst_served(other_centres) if reseed else None
                ) or old[i]
        return centres

    def _draw_by_weight(self, seed: int) -> Centres:
        """Sample one point by weight, taking the smallest exponential draw with rate ``weight``."""
        uniform = (F.hash(F.lit(seed), *self.features) + 0.5) / 2**32 + 0.5
        sorted_df = self.table.orderBy(
            -F.log(uniform) / F.col("weight"), *self.features
        )
        return [tuple(point) for point in sorted_df.select(*self.features).take(1)]

    def _worst_served(self, centres: Centres) -> Centre | None:
        """Return the highest-cost point (the smallest on ties), or None if no cost is positive."""
        cost = F.col("weight") * (F.array_min(self._distances()) if centres else 1.0)
        costs_df = self._against([centres]).select(cost.alias("cost"), *self.features)
        max_cost_row = costs_df.orderBy(F.desc("cost"), *self.features).first()
        return max_cost_row[1:] if max_cost_row and max_cost_row.cost > 0 else None
