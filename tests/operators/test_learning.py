import pytest
from pyspark.sql import Observation, Row
from pyspark.sql import functions as F

from aislewise.operators.classifier import Classifier
from aislewise.operators.frames import literal_frame
from aislewise.operators.kmeans import ConvergenceError, WeightedPoints
from aislewise.operators.label_index import LabelIndex
from aislewise.operators.one_hot_kmeans import one_hot_kmeans
from tests.support.tables import assert_same_rows, collect_rows


def make_1d_points(spark, weights):
    points_df = literal_frame(spark, list(weights.items()), "x double, weight bigint")
    return WeightedPoints(points_df, ["x"])


def test_labels_are_indexed_by_frequency_then_code_point(spark):
    labels = [(label, 1) for label in ["z", "z", "b", "a", "B", "😀", "\uff21", None]]
    index = LabelIndex.fit(
        literal_frame(spark, labels, "answer string, n int"), ["answer"], "n"
    )
    expected = [
        ("z", 0),
        ("B", 1),
        ("a", 2),
        ("\uff21", 4),
        ("😀", 5),
        ("new", None),
        (None, None),
    ]
    test_df = literal_frame(spark, [(label,) for label, _ in expected], "answer string")

    assert_same_rows(index.encode(test_df, {"answer": "index"}), expected)


def test_centroid_init_uses_weighted_distance_and_is_capped_at_point_count(spark):
    points = make_1d_points(spark, {0.0: 200, 1.0: 150, 10.0: 1})

    assert points.spread_starts(5) == [(0.0,), (1.0,), (10.0,)]


def test_seeded_init_samples_first_centroid_by_weight(spark):
    rare_points = {float(x): 1 for x in range(2, 50)}
    points = make_1d_points(spark, {0.0: 100_000, 1.0: 100_000, **rare_points})

    assert {points.spread_starts(1, seed)[0] for seed in range(12)} == {(0.0,), (1.0,)}


def test_centroid_init_breaks_ties_by_smallest_point(spark):
    assert make_1d_points(spark, {4.0: 1, 2.0: 2, 0.0: 1}).spread_starts(2) == [
        (2.0,),
        (0.0,),
    ]


def test_equidistant_point_is_assigned_to_first_centroid(spark):
    points = make_1d_points(spark, {0.0: 1, 1.0: 1, 2.0: 1})

    assert points.fit([[(2.0,), (0.0,)]], 20) == [[(1.5,), (0.0,)]]


def test_empty_cluster_keeps_centroid_unless_refill_empty_is_set(spark):
    points = make_1d_points(spark, {0.0: 3, 4.0: 1})
    initial_centroids = [[(0.0,), (99.0,)]]

    assert points.fit(initial_centroids, 20) == [[(1.0,), (99.0,)]]
    assert points.fit(initial_centroids, 20, refill_empty=True) == [[(0.0,), (4.0,)]]


def test_one_hot_kmeans_reinitializes_empty_clusters(spark):
    points_df = literal_frame(
        spark, [("a", 5), ("b", 3), ("c", 1)], "answer string, weight bigint"
    )
    degenerate_centroids = [
        Row(answer="a"),
        Row(answer="unknown"),
        Row(answer="unknown"),
    ]

    clustered_df = one_hot_kmeans(
        points_df, ["answer"], degenerate_centroids, max_iterations=20
    )

    assert_same_rows(
        clustered_df.drop("weight"), [("a", 0, 0.0), ("c", 1, 0.0), ("b", 2, 0.0)]
    )


def fit_and_predict(spark, train_rows, categories):
    train_df = literal_frame(spark, train_rows, "kind string, outcome int")
    model = Classifier.fit(
        train_df, {"kind": F.col("kind")}, F.col("outcome"), 2, 1.0, 64
    )
    test_df = literal_frame(
        spark, [(category,) for category in categories], "kind string"
    )
    return dict(collect_rows(model.with_probabilities(test_df)))


def test_classifier_scores_null_and_unseen_categories_neutrally(spark):
    # Once a session has observed a metric, Spark can no longer serialise it with a model's summary.
    spark.range(1).observe(Observation(), F.count("*")).collect()

    probabilities = fit_and_predict(
        spark, [("a", 0), ("b", 1)] * 50, ["a", "b", "unseen", None]
    )

    assert probabilities["a"][0] > 0.9 and probabilities["b"][1] > 0.9
    assert (
        probabilities["unseen"]
        == probabilities[None]
        == pytest.approx([0.5, 0.5], abs=0.01)
    )


@pytest.mark.parametrize(
    ("training", "prior"), [([("a", 1)], [0.0, 1.0]), ([], [0.5, 0.5])]
)
def test_classifier_returns_prior_for_single_class_or_empty_training_data(
    spark, training, prior
):
    assert fit_and_predict(spark, training, ["a"]) == {"a": prior}


def test_fit_requiring_convergence_raises_at_max_iterations(spark):
    points = make_1d_points(spark, {0.0: 1, 1.0: 1, 10.0: 1})
    categories_df = literal_frame(
        spark, [("a", 2), ("b", 1)], "answer string, weight bigint"
    )

    assert points.fit([[(0.0,), (1.0,)]], 3, must_settle=True) == [[(0.5,), (10.0,)]]
    with pytest.raises(ConvergenceError):
        points.fit([[(0.0,), (1.0,)]], 2, must_settle=True)
    with pytest.raises(ConvergenceError):
        one_hot_kmeans(categories_df, ["answer"], [Row(answer="a")], 1)
