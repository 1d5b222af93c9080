import math
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.ml.clustering import KMeans
from pyspark.sql import functions as F

from aislewise.plans.segments import alternatives, naming, publishing, queries
from aislewise.plans.segments.features import (
    FEATURE_COLUMNS,
    INDEX_COLUMNS,
    PUBLISHED_ANSWERS,
)
from aislewise.plans.segments.model import SegmentModel
from aislewise.plans.survey.sql import score_ctes
from aislewise.sources.tables import load_table
from tests.support.plain_kmeans import (
    ReferenceSegmentation,
    compute_mode,
    squared_distance,
    run_lloyd_iterations,
    mean,
    find_nearest_centre,
)
from tests.support.tables import (
    assert_same_rows,
    make_raw_table,
    collect_rows,
    run_sql,
    read_parquet_records,
)


@pytest.fixture
def plain(data_dir):
    return ReferenceSegmentation(read_parquet_records(data_dir, "survey_responses"))


@pytest.fixture
def scores(data_dir):
    scored = run_sql(f"WITH {score_ctes()} SELECT * FROM scored", data_dir).to_pylist()
    return {response["response_id"]: response for response in scored}


def compute_mean(responses, column):
    values = [
        response[column] for response in responses if response[column] is not None
    ]
    return sum(values) / len(values) if values else None


def make_survey_df(spark, feature_rows):
    defaults = dict.fromkeys(PUBLISHED_ANSWERS, "3")
    responses = [
        defaults | dict(zip(FEATURE_COLUMNS, features)) for features in feature_rows
    ]
    records = [
        {"response_id": response_id, **answers}
        for response_id, answers in enumerate(responses)
    ]
    return make_raw_table(spark, "survey_responses", records)


def assert_converged(points, segments):
    """Assert that each point is assigned to its nearest centroid and return the squared distances."""
    points, segments = np.array(points), np.array(segments)
    centroids = np.array(
        [
            points[segments == segment].mean(axis=0)
            for segment in range(segments.max() + 1)
        ]
    )
    distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
    assigned_distances = distances[np.arange(len(points)), segments]
    assert (assigned_distances <= distances.min(axis=1) + 1e-9).all()
    return assigned_distances


def test_customer_segments_converge_on_indexed_features(spark, data_dir, plain):
    rows = collect_rows(queries.customer_segments(spark, data_dir))

    expected = [
        (
            response["response_id"],
            *map(response.get, PUBLISHED_ANSWERS),
            *point,
            point[0],
        )
        for response, point in zip(plain.kept, plain.points)
    ]
    assert_same_rows([row[:-1] for row in rows], expected)
    assert {row[-1] for row in rows} == {0, 1, 2}
    assert_converged([row[-5:-2] for row in rows], [row[-1] for row in rows])


def test_clustering_cost_is_comparable_to_mllib_on_full_dataset(
    spark, sample_tables, lake
):
    publishing.publish_segments(
        load_table(spark, sample_tables, "survey_responses"), lake
    )
    curated = spark.read.parquet(lake.curated(publishing.SEGMENTS_DATASET))

    points, segments = zip(
        *collect_rows(curated.select(F.array(*INDEX_COLUMNS), "prediction"))
    )

    mllib_cost = (
        KMeans(k=3, seed=1).fit(curated.select("features")).summary.trainingCost
    )
    assert assert_converged(points, segments).sum() <= 1.05 * mllib_cost
    assert min(Counter(segments).values()) > 0.1 * len(segments)


def test_feature_vectors_are_published_to_lake_only(spark, lake):
    publishing.publish_segments(
        make_survey_df(spark, ["aaa", "aaa", "bab", "cbc"]), lake
    )

    curated = spark.read.parquet(lake.curated(publishing.SEGMENTS_DATASET)).orderBy(
        "response_id"
    )
    vectors = [list(row.features.toArray()) for row in curated.collect()]
    assert vectors == [[0, 0, 0], [0, 0, 0], [1, 0, 1], [2, 1, 2]]
    assert curated.select("prediction").distinct().count() == 3
    serving = lake.serving.read(publishing.SEGMENTS_TABLE)
    assert_same_rows(serving.drop("feature"), curated.drop("features"))


@pytest.mark.parametrize("habits", [[], ["aaa", "aaa"], ["aaa", "aaa", "aab"]])
def test_fewer_than_k_distinct_points_get_one_segment_each(spark, habits):
    survey = make_survey_df(spark, habits)
    distinct_count = len(set(habits))

    clustered = SegmentModel.fit(survey, seed=1).score(survey)
    for assignments in (clustered, alternatives.fit_categorical_segments(survey)):
        assert {
            segment for (segment,) in collect_rows(assignments.select("segment"))
        } == set(range(distinct_count))
    assert len(SegmentModel.fit(survey).centres) == distinct_count


def test_segment_profiles_aggregate_responses_by_nearest_centroid(
    spark, data_dir, plain, scores
):
    rows = sorted(collect_rows(queries.segment_profiles(spark, data_dir)))

    centroids = [row[1:4] for row in rows]
    expected = []
    questions = (
        *FEATURE_COLUMNS,
        "cart_abandonment_factors",
        "recommendation_helpfulness",
    )
    for segment in range(3):
        members = [
            r
            for r in plain.kept
            if find_nearest_centre(plain.indexes(r), centroids) == segment
        ]
        centroid = mean([plain.indexes(member) for member in members])
        modes = (
            compute_mode(member[question] for member in members)
            for question in questions
        )
        satisfaction = compute_mean(
            [scores[m["response_id"]] for m in members], "shopping_satisfaction"
        )
        share = len(members) / len(plain.kept)
        expected.append((segment, *centroid, len(members), share, *modes, satisfaction))
    assert_same_rows(rows, expected)


def test_reproducible_segments_match_reference(spark, data_dir, plain):
    expected = [(r["response_id"], *plain.place(plain.indexes(r))) for r in plain.kept]

    assert_same_rows(queries.reproducible_segments(spark, data_dir), expected)


def test_model_is_independent_of_row_order_and_partitioning(spark, small_tables):
    shuffled = load_table(spark, small_tables, "survey_responses").repartition(
        7, F.rand(1)
    )

    reference = ReferenceSegmentation(
        read_parquet_records(small_tables, "survey_responses")
    )
    assert SegmentModel.fit(shuffled).centres == reference.centres


def test_next_wave_scoring_matches_reference(spark, data_dir, plain):
    expected = []
    for response in read_parquet_records(data_dir, "survey_next_wave"):
        point = plain.indexes(response)
        outcome = "unseen_label" if None in point else "scored"
        if any(response[feature] is None for feature in FEATURE_COLUMNS):
            outcome = "incomplete"
        expected.append((response["response_id"], *point, outcome, *plain.place(point)))

    assert {row[4] for row in expected} == {"scored", "unseen_label", "incomplete"}
    assert_same_rows(queries.score_next_wave(spark, data_dir), expected)


def test_refit_preserves_segment_ids(spark, data_dir, plain):
    wave_points = map(plain.indexes, read_parquet_records(data_dir, "survey_next_wave"))
    points = [point for point in wave_points if None not in point]
    new_centroids = run_lloyd_iterations(points, plain.centres)
    migrations = Counter(
        (
            find_nearest_centre(point, plain.centres),
            find_nearest_centre(point, new_centroids),
        )
        for point in points
    )

    expected = [
        (old, new, count, math.dist(plain.centres[new], new_centroids[new]))
        for (old, new), count in migrations.items()
    ]
    assert_same_rows(queries.segment_refit_migration(spark, data_dir), expected)


def test_recommendations_by_segment_match_reference(spark, data_dir, plain, scores):
    groups = defaultdict(list)
    for response, point in zip(plain.kept, plain.points):
        scored = scores[response["response_id"]]
        if scored["freq_score"] is not None:
            groups[
                find_nearest_centre(point, plain.centres), scored["freq_score"]
            ].append(scored)

    expected = []
    for (segment, score), members in groups.items():
        satisfaction = compute_mean(members, "shopping_satisfaction")
        uplift = satisfaction - compute_mean(
            groups[segment, 0], "shopping_satisfaction"
        )
        helpfulness = compute_mean(members, "helpfulness_score")
        expected.append(
            (segment, score, len(members), helpfulness, satisfaction, uplift)
        )
    assert_same_rows(queries.recommendation_by_segment(spark, data_dir), expected)


def pairwise_silhouette(weights, centroids):
    points = np.array(list(weights))
    counts = np.array(list(weights.values()))
    membership = np.eye(len(centroids))[
        [find_nearest_centre(point, centroids) for point in weights]
    ]
    distance_sums = ((points[:, None] - points) ** 2).sum(axis=2) @ (
        membership * counts[:, None]
    )
    cluster_sizes = counts @ membership
    within = (distance_sums * membership).sum(axis=1) / np.maximum(
        membership @ cluster_sizes - 1, 1
    )
    between = np.where(membership, np.inf, distance_sums / cluster_sizes).min(axis=1)
    silhouettes = np.where(
        membership @ cluster_sizes > 1,
        (between - within) / np.maximum(within, between),
        0,
    )
    return float(np.average(silhouettes, weights=counts))


def test_segment_count_selection_uses_exact_silhouette(spark, data_dir, plain):
    rows = sorted(collect_rows(queries.segment_count_selection(spark, data_dir)))

    weights, expected = Counter(plain.points), []
    for k in range(2, 9):
        centroids = [row[2:5] for row in rows if row[0] == k]
        silhouette = pairwise_silhouette(weights, centroids)
        segment_by_point = {
            point: find_nearest_centre(point, centroids) for point in weights
        }
        for segment in range(k):
            members = [
                point for point in plain.points if segment_by_point[point] == segment
            ]
            cost = sum(squared_distance(point, centroids[segment]) for point in members)
            expected.append(
                (k, segment, *mean(members), len(members), cost, silhouette)
            )
    assert_same_rows(rows, expected)


def test_one_hot_segments_converge_on_encoded_features(spark, data_dir, plain):
    assignments = {
        row[0]: row[1:]
        for row in collect_rows(queries.one_hot_segments(spark, data_dir))
    }

    labels = [
        (feature, label)
        for feature, vocabulary in zip(FEATURE_COLUMNS, plain.dictionaries)
        for label in vocabulary
    ]
    one_hot_vectors = [
        [float(r[feature] == label) for feature, label in labels] for r in plain.kept
    ]
    segments, distances = zip(
        *(assignments[response["response_id"]] for response in plain.kept)
    )
    assert len(assignments) == len(plain.kept)
    assert set(segments) == {0, 1, 2}
    assert distances == pytest.approx(assert_converged(one_hot_vectors, segments))


def test_every_respondent_gets_published_segment_name(spark, sample_tables):
    rows = collect_rows(queries.segment_naming(spark, sample_tables))

    published = queries.customer_segments(spark, sample_tables).select(
        "response_id", "segment"
    )
    names = {row[1:4] for row in rows}
    assert len(rows) == len(read_parquet_records(sample_tables, "survey_responses"))
    assert set(collect_rows(published)) <= {row[:2] for row in rows}
    assert len(names) == 4 and (None, naming.UNCLASSIFIED, None) in names
    assert min(share for *_, share in names if share is not None) >= 0.5


def test_segment_names_use_only_distinguishing_traits(spark):
    price_sensitive = {
        "browsing_frequency": "Daily",
        "cart_abandonment_factors": "Found it cheaper",
    }
    segments = [
        [{"purchase_frequency": "Weekly"}, {}],
        [price_sensitive],
        [
            {"cart_completion_frequency": label}
            for label in ("Seldom", "Not once", "Seldom", None)
        ],
        [{"cart_completion_frequency": "Usually"}, {}, {}],
        [{"purchase_frequency": "Hardly ever"}],
        [{"purchase_frequency": "Hardly ever"}] * 19 + [{}],
    ]
    records = [
        {"response_id": n, **answers}
        for n, responses in enumerate(segments)
        for answers in responses
    ]
    members = make_raw_table(spark, "survey_responses", records).withColumnRenamed(
        "response_id", "segment"
    )

    assert naming.derive_segment_names(members) == {
        0: ("Frequent Shopper", 0.5),
        1: ("Price-Sensitive Browser", 1.0),
        2: ("Hesitant Buyer", 0.75),
        **dict.fromkeys([3, 4, 5], (naming.DEFAULT_SEGMENT_NAME, None)),
    }
    assert_same_rows(
        members.filter("segment < 2").select(naming.shopper_type()),
        [
            ("Frequent Shopper",),
            (naming.DEFAULT_SEGMENT_NAME,),
            ("Price-Sensitive Browser",),
        ],
    )
