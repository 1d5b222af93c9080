"""Pure Python reference implementation of k-means segmentation, used to verify the Spark jobs."""

from collections import Counter

from aislewise.plans.segments.features import FEATURE_COLUMNS, PUBLISHED_ANSWERS


def squared_distance(point, centre):
    return sum((x - c) ** 2 for x, c in zip(point, centre))


def find_nearest_centre(point, centres):
    return min(range(len(centres)), key=lambda i: squared_distance(point, centres[i]))


def mean(points):
    return tuple(sum(axis_values) / len(points) for axis_values in zip(*points))


def run_lloyd_iterations(points, centres, iterations=20):
    for _ in range(iterations):
        assignments = {
            point: find_nearest_centre(point, centres) for point in set(points)
        }
        clusters = [
            [p for p in points if assignments[p] == i] for i in range(len(centres))
        ]
        centres = [
            mean(cluster) if cluster else centre
            for cluster, centre in zip(clusters, centres)
        ]
    return centres


def compute_mode(values):
    return min(Counter(values).items(), key=lambda item: (-item[1], item[0]))[0]


class ReferenceSegmentation:
    """Label indexes, feature vectors and deterministic cluster centres fitted to survey records."""

    def __init__(self, survey):
        self.kept = [
            r for r in survey if all(r[name] is not None for name in PUBLISHED_ANSWERS)
        ]
        self.dictionaries = []
        for feature in FEATURE_COLUMNS:
            counts = Counter(response[feature] for response in self.kept)
            ranked_labels = sorted(counts, key=lambda label: (-counts[label], label))
            self.dictionaries.append(
                {label: float(rank) for rank, label in enumerate(ranked_labels)}
            )
        self.points = [self.indexes(response) for response in self.kept]
        weights = Counter(self.points)
        initial_centres = [compute_mode(self.points)]
        while len(initial_centres) < min(3, len(weights)):
            costs = {
                p: n * min(squared_distance(p, c) for c in initial_centres)
                for p, n in weights.items()
            }
            initial_centres.append(min(costs, key=lambda point: (-costs[point], point)))
        self.centres = sorted(run_lloyd_iterations(self.points, initial_centres))

    def indexes(self, record, features=FEATURE_COLUMNS):
        return tuple(
            lookup.get(record[feature])
            for lookup, feature in zip(self.dictionaries, features)
        )

    def place(self, point):
        """Return the nearest segment and squared distance, both None if any feature is None."""
        if None in point:
            return None, None
        segment = find_nearest_centre(point, self.centres)
        return segment, squared_distance(point, self.centres[segment])
