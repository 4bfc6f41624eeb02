"""Measure the elapsed time and Spark task count of a block of code."""

import time
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark import SparkContext
from pyspark.sql import SparkSession

_POLL_SECONDS = 0.02
_MAX_POLLS = 250


def _count_completed_tasks(sc: SparkContext, tag: str) -> int:
    tracker = sc.statusTracker()
    # Poll because status events are asynchronous and arrive shortly after the action returns.
    for _ in range(_MAX_POLLS):
        job_ids = sc._jsc.sc().statusTracker().getJobIdsForTag(tag)
        jobs = list(filter(None, map(tracker.getJobInfo, job_ids)))
        if all(job.status != "RUNNING" for job in jobs):
            break
        time.sleep(_POLL_SECONDS)
    stages = map(
        tracker.getStageInfo, {stage_id for job in jobs for stage_id in job.stageIds}
    )
    return sum(stage.numCompletedTasks for stage in stages if stage)


@contextmanager
def measured(spark: SparkSession) -> Iterator[dict]:
    """Yield a dict populated on exit with the block's elapsed ``seconds`` and completed ``tasks``."""
    sc = spark.sparkContext
    tag = f"pagestrata-{uuid.uuid4().hex}"
    metrics = {}
    sc.addJobTag(tag)
    start_time = time.perf_counter()
    try:
        yield metrics
    finally:
        sc.removeJobTag(tag)
    metrics.update(
        seconds=time.perf_counter() - start_time, tasks=_count_completed_tasks(sc, tag)
    )
