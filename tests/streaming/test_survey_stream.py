from functools import partial

from pyspark.sql import functions as F

from aislewise.streaming.recommendations import (
    LIVE_EFFECTIVENESS_TABLE,
    start_effectiveness_report,
)
from tests.support.tables import make_raw_table, collect_rows


def response(helpfulness, satisfaction):
    return {
        "personalized_recommendation_frequency": "Yes",
        "recommendation_helpfulness": helpfulness,
        "shopping_satisfaction": satisfaction,
    }


def test_reads_history_once_and_weights_responses_equally(spark, lake, stopping_job):
    history_df = make_raw_table(spark, "survey_responses", [response("No", "1")] * 3)
    unreadable_df = history_df.filter(
        F.raise_error("the history was read again").isNull()
    )

    initial_job = stopping_job(
        "survey_next_wave", partial(start_effectiveness_report, history_df)
    )
    initial_job.receive(response("Yes", "n/a"))
    restarted_job = stopping_job(
        "survey_next_wave", partial(start_effectiveness_report, unreadable_df)
    )
    restarted_job.receive(response("Maybe", "5"))
    restarted_job.redo_last_batch()

    assert collect_rows(lake.serving.read(LIVE_EFFECTIVENESS_TABLE)) == [
        (2, 5, 0.5, 2.0)
    ]
