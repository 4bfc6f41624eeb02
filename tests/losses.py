"""Simulate shuffle output loss from an executor failure in a local Spark session."""

from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from threading import Event

import pytest
from pyspark.sql import SparkSession

# With more tasks than cores, a stage reads a mix of original and recomputed shuffle output.
_MULTI_WAVE_SETTINGS = {
    "spark.sql.shuffle.partitions": "12",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}
_POLL_SECONDS = 0.002


def _inject_shuffle_loss(spark: SparkSession, done: Event) -> int:
    """Unregister all shuffle output once per job and return the number of retried stages."""
    tracker = spark.sparkContext.statusTracker()
    map_output_tracker = spark.sparkContext._jsc.sc().env().mapOutputTracker()
    injected_jobs = set()
    while not done.wait(_POLL_SECONDS):
        active_jobs = set(tracker.getActiveJobsIds())
        if active_jobs - injected_jobs and tracker.getActiveStageIds():
            injected_jobs |= active_jobs
            map_output_tracker.removeOutputsOnExecutor(
                spark.conf.get("spark.executor.id")
            )
    stage_ids = {
        stage
        for job in filter(None, map(tracker.getJobInfo, injected_jobs))
        for stage in job.stageIds
    }
    return sum(
        stage.currentAttemptId > 0
        for stage in filter(None, map(tracker.getStageInfo, stage_ids))
    )


@contextmanager
def losing_shuffle_output(spark: SparkSession) -> Iterator[None]:
    """Inject shuffle loss into each Spark job in the block; skip the test if no stage is retried."""
    original_conf = {name: spark.conf.get(name) for name in _MULTI_WAVE_SETTINGS}
    done = Event()
    for name, value in _MULTI_WAVE_SETTINGS.items():
        spark.conf.set(name, value)
    with ThreadPoolExecutor(1) as pool:
        retry_count_future = pool.submit(_inject_shuffle_loss, spark, done)
        try:
            yield
        finally:
            done.set()
            for name, value in original_conf.items():
                spark.conf.set(name, value)
    if not retry_count_future.result():
        pytest.skip("every loss came too late to disturb a stage")
