"""Profile the survey's answers and measure their drift between waves.

All questions are unpivoted and counted in one scan, however many there are.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aislewise.functions.arithmetic import most_frequent_label, sum_where
from aislewise.functions.text import fold_label
from aislewise.operators.frames import literal_frame
from aislewise.operators.joins import Lookup
from aislewise.sources.feeds import SURVEY
from aislewise.workspace import materialize


def profile_answers(survey: DataFrame) -> DataFrame:
    """Profile each question: missing answers, distinct raw and case-folded labels, and the mode."""
    label, count = F.col("label"), F.col("count")
    label_counts = _unpivot_answers(survey, []).groupBy("question", "label").count()
    profile = label_counts.groupBy("question").agg(
        sum_where(label.isNull(), count).alias("null_answers"),
        sum_where(F.trim(label) == "", count).alias("blank_answers"),
        F.count(label).alias("distinct_labels"),
        F.count_distinct(fold_label(label)).alias("folded_labels"),
        most_frequent_label(label, count)["label"].alias("top_label"),
        most_frequent_label(label, count)["count"].alias("top_count"),
    )
    return _fill_missing_questions(profile).fillna(0)


def compute_wave_drift(old_wave: DataFrame, new_wave: DataFrame) -> DataFrame:
    """Compute each question's total variation distance and count of labels only in the new wave."""
    waves = _unpivot_answers(
        old_wave.withColumn("is_new", F.lit(False)), ["is_new"]
    ).unionByName(
        _unpivot_answers(new_wave.withColumn("is_new", F.lit(True)), ["is_new"])
    )
    label_counts = materialize(
        waves.dropna(subset="label")
        .groupBy("question", "label")
        .agg(
            F.count_if(~F.col("is_new")).alias("old"), F.count_if("is_new").alias("new")
        )
    )
    question_totals = label_counts.groupBy("question").agg(
        F.sum("old").alias("old_answers"), F.sum("new").alias("new_answers")
    )
    is_unseen = F.col("old") == 0
    share_diff = F.try_divide("new", "new_answers") - F.try_divide("old", "old_answers")
    drift = (
        label_counts.join(F.broadcast(question_totals), "question")
        .groupBy(*question_totals.columns)
        .agg(
            F.count_if(is_unseen).alias("unseen_labels"),
            sum_where(is_unseen, "new").alias("unseen_answers"),
            (F.sum(F.abs(share_diff)) / 2).alias("drift"),
        )
    )
    return _fill_missing_questions(drift).fillna(0, drift.drop("drift").columns)


def find_duplicate_responses(survey: DataFrame) -> DataFrame:
    """Return duplicate responses (same timestamp and answers), each with its ``original_id``.

    Responses without a timestamp are skipped: many shoppers give the same answers by chance.
    """
    answers_json = F.to_json(F.struct(*SURVEY.columns))
    dedup_keys = ["submitted_at", "digest"]
    hashed_responses = survey.dropna(subset="submitted_at").select(
        "response_id",
        "submitted_at",
        F.unhex(F.sha2(answers_json, 256)).alias("digest"),
    )
    submission_counts = hashed_responses.groupBy(*dedup_keys).agg(
        F.min("response_id").alias("original_id"), F.count("*").alias("copies")
    )
    return (
        Lookup.of(submission_counts.filter("copies > 1").drop("copies"))
        .join_to(hashed_responses, dedup_keys, "inner")
        .filter(F.col("response_id") != F.col("original_id"))
        .select("response_id", "original_id", "submitted_at")
    )


def _unpivot_answers(survey: DataFrame, id_cols: list[str]) -> DataFrame:
    return survey.unpivot(id_cols, list(SURVEY.columns), "question", "label")


def _fill_missing_questions(question_stats: DataFrame) -> DataFrame:
    """Add a row of nulls for each question that nobody answered."""
    rows = [(name,) for name in SURVEY.columns]
    questions = literal_frame(question_stats.sparkSession, rows, "question string")
    return questions.join(F.broadcast(question_stats), "question", "left")
