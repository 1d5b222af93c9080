"""Results do not depend on executor-local state and are deterministic when recomputed."""

from collections import Counter
from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from aislewise.llm import queries
from aislewise.llm.tables import load_corpus_table
from tests.support.settings import LARGE_DATA_SETTINGS, session_settings

QUERIES = [
    queries.secret_scan,
    queries.line_dedup,
    queries.warc_round_trip,
    queries.source_mix,
    queries.benchmark_contamination,
    queries.language_id,
    queries.quality_rules,
    queries.token_counts,
    queries.jaccard_join,
    queries.quality_scores,
]
STAGES = [stage for _, stage in corpus_pipeline.STAGES]


def simulate_executor_loss(spark):
    """Drop all shuffle output and cached blocks, as if the only executor had been replaced."""
    jsc = spark.sparkContext._jsc
    spark_env = jsc.sc().env()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    for rdd in jsc.getPersistentRDDs().values():
        rdd.unpersist(True)


def collect_row_counts(df):
    return Counter(map(repr, df.collect()))


@pytest.fixture(scope="module")
def first_runs(spark, small_tables):
    documents_df = load_corpus_table(spark, small_tables, "documents")

    def run_job(job):
        result_df = (
            job(spark, documents_df, small_tables)
            if job in STAGES
            else job(spark, small_tables)
        )
        return result_df, collect_row_counts(result_df)

    with session_settings(spark, LARGE_DATA_SETTINGS), ThreadPoolExecutor(8) as pool:
        return {job: pool.submit(run_job, job) for job in QUERIES + STAGES}


def test_shuffle_is_recomputed_only_after_executor_loss(spark):
    nano_time = F.reflect(F.lit("java.lang.System"), F.lit("nanoTime"))
    timestamped_df = spark.range(1).select("id", nano_time).repartition(2, "id")
    initial_counts = collect_row_counts(timestamped_df)
    assert collect_row_counts(timestamped_df) == initial_counts

    simulate_executor_loss(spark)

    assert collect_row_counts(timestamped_df) != initial_counts


@pytest.mark.parametrize("job", QUERIES + STAGES, ids=lambda job: job.__name__)
def test_results_are_unchanged_after_executor_loss(spark, first_runs, job):
    result_df, initial_counts = first_runs[job].result()

    simulate_executor_loss(spark)

    assert initial_counts and collect_row_counts(result_df) == initial_counts
