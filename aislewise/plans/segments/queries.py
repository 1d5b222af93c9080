"""Segmentation jobs and reports that run on the raw tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from aislewise.operators.label_index import LabelIndex
from aislewise.plans.segments import alternatives, insights, naming, publishing
from aislewise.plans.segments.features import (
    FEATURE_COLUMNS,
    INDEX_COLUMNS,
    PUBLISHED_SEED,
    filter_complete_responses,
    count_feature_combinations,
)
from aislewise.plans.segments.model import (
    SEGMENT_MODEL,
    SegmentModel,
    compute_segment_migration,
)
from aislewise.sinks.datasets import replace_dataset
from aislewise.sinks.lake import Lake
from aislewise.sources.survey import as_survey_export, read_survey
from aislewise.sources.tables import load_table


def customer_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster the survey's CSV export into three segments, and publish the labelled responses."""
    lake = Lake.fresh(spark)
    with as_survey_export(_load_survey(spark, data_dir)) as export:
        publishing.publish_segments(read_survey(spark, export), lake)
    return lake.serving.read(publishing.SEGMENTS_TABLE, split_by="response_id")


def survey_label_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and save the label index for the three clustering features."""
    combinations = count_feature_combinations(
        filter_complete_responses(_load_survey(spark, data_dir))
    )
    labels = LabelIndex.fit(combinations, FEATURE_COLUMNS, "weight")
    return replace_dataset(labels.table, Lake.fresh(spark).model("survey_labels"))


def segment_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each segment's centre, size and most frequent answers to support manual naming."""
    survey = _load_survey(spark, data_dir)
    model = SegmentModel.fit(survey, seed=PUBLISHED_SEED)
    return insights.build_segment_profiles(
        model.score(filter_complete_responses(survey)), model.centres
    )


def reproducible_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and save segments that are deterministic across Spark clusters and row orderings."""
    survey = _load_survey(spark, data_dir)
    model = SegmentModel.fit(survey)
    model.save(Lake.fresh(spark).model(SEGMENT_MODEL))
    scored = model.score(filter_complete_responses(survey))
    return scored.select("response_id", "segment", "squared_distance")


def score_next_wave(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the next survey wave with the saved model, without refitting."""
    model = fit_and_save_model(spark, data_dir, Lake.fresh(spark))
    return model.score(
        _next_wave(spark, data_dir).select("response_id", *FEATURE_COLUMNS)
    ).select("response_id", *INDEX_COLUMNS, "outcome", "segment", "squared_distance")


def segment_refit_migration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refit the saved model on the next wave, keep both versions, and report segment migration."""
    lake = Lake.fresh(spark)
    wave = _next_wave(spark, data_dir)
    old_model = fit_and_save_model(spark, data_dir, lake)
    new_model = old_model.refit(wave)
    new_model.save(lake.model(f"{SEGMENT_MODEL}_next_wave"))
    return compute_segment_migration(wave, old_model, new_model)


def recommendation_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report helpfulness and satisfaction by segment and recommendation frequency."""
    survey = _load_survey(spark, data_dir)
    scored = SegmentModel.fit(survey).score(filter_complete_responses(survey))
    return insights.compute_recommendation_effect(scored)


def segment_naming(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each respondent's published segment name and shopper type to the serving table."""
    survey = _load_survey(spark, data_dir)
    named = naming.with_segment_names(
        SegmentModel.fit(survey, seed=PUBLISHED_SEED).score(survey)
    )
    shopper_type = naming.shopper_type().alias("shopper_type")
    result = named.select(
        "response_id", "segment", "segment_name", "trait_share", shopper_type
    )
    return Lake.fresh(spark).serve(naming.NAMED_SEGMENTS_TABLE, result)


def segment_count_selection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare segmentations for k from 2 to 8 to evaluate the default of 3."""
    return alternatives.compare_segment_counts(_load_survey(spark, data_dir))


def one_hot_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit three segments, treating the answers as unordered categorical features."""
    return alternatives.fit_categorical_segments(_load_survey(spark, data_dir))


def fit_and_save_model(spark: SparkSession, data_dir: str, lake: Lake) -> SegmentModel:
    """Fit a model on the survey in ``data_dir``, save it to the lake, and reload it."""
    SegmentModel.fit(_load_survey(spark, data_dir)).save(lake.model(SEGMENT_MODEL))
    return SegmentModel.load(spark, lake.model(SEGMENT_MODEL))


def _load_survey(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_table(spark, data_dir, "survey_responses")


def _next_wave(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_table(spark, data_dir, "survey_next_wave")
