"""Helpers for inspecting physical plans and tracking Spark jobs."""

import io
import uuid
from contextlib import contextmanager, redirect_stdout


def get_physical_plan(df, mode="simple"):
    with redirect_stdout(io.StringIO()) as buffer:
        df.explain(mode=mode)
    return buffer.getvalue()


def get_executed_plan(df):
    """Run the query and return its final plan after adaptive query execution (AQE)."""
    df.collect()
    return get_physical_plan(df).partition("== Initial Plan ==")[0]


@contextmanager
def started_jobs(spark):
    """Yield a list that is populated on exit with the IDs of Spark jobs started in the block."""
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    job_ids = []
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        yield job_ids
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    job_ids += sc.statusTracker().getJobIdsForGroup(job_group)
