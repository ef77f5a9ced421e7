"""Tests that results are unchanged when shuffle output is lost and recomputed, as after an executor failure."""

from concurrent.futures import ThreadPoolExecutor, wait

import pytest

from corpus_pipeline import run
from rooftally.llm import jobs
from tests.builders import collect_sorted_rows


def rounded_components(spark, folder):
    """Return the whitened components, rounded because floating-point sums depend on summation order."""
    return jobs.whitened_components(spark, folder).selectExpr(
        "vec_id", "component", "deviation", "round(whitened, 5)"
    )


def run_with_shuffle_loss(spark, job, folder):
    """Run `job`, dropping all shuffle output once per Spark job, and return its rows and the stage retry count."""
    status_tracker = spark.sparkContext.statusTracker()
    spark_env = spark.sparkContext._jsc.sc().env()
    affected_job_ids = set()
    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(lambda: collect_sorted_rows(job(spark, folder)))
        while wait([future], timeout=0.001).not_done:
            if new_job_ids := set(status_tracker.getActiveJobsIds()) - affected_job_ids:
                spark_env.mapOutputTracker().removeOutputsOnExecutor(
                    spark_env.executorId()
                )
                affected_job_ids |= new_job_ids
    stage_ids = {
        stage_id
        for job_id in affected_job_ids
        for stage_id in status_tracker.getJobInfo(job_id).stageIds
    }
    return future.result(), sum(
        info.currentAttemptId
        for info in map(status_tracker.getStageInfo, stage_ids)
        if info
    )


@pytest.mark.parametrize(
    "job",
    [
        run,
        jobs.token_round_trip,
        jobs.near_duplicate_texts,
        jobs.near_duplicate_vectors,
        jobs.shard_layout,
        jobs.training_triples,
        rounded_components,
    ],
)
def test_results_are_unchanged_after_shuffle_loss(spark, small_tables, job):
    rows, n_retries = run_with_shuffle_loss(spark, job, small_tables)
    assert n_retries > 0
    assert rows == collect_sorted_rows(job(spark, small_tables))
