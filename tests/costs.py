"""Collect Spark job metrics for tests that limit how much work a load may do."""

from __future__ import annotations

import uuid
from collections import Counter
from collections.abc import Iterator
from contextlib import contextmanager

from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession


@contextmanager
def capture_spark_metrics(spark: SparkSession) -> Iterator[Counter]:
    """Yield a counter populated on exit with rows ``shuffled``, rows ``written`` and summed peak execution ``memory``."""
    jvm_context = spark.sparkContext._jsc.sc()
    metrics = Counter()
    job_tag = uuid.uuid4().hex

    def get_stage_ids() -> set[int]:
        jvm_context.listenerBus().waitUntilEmpty()
        tracker = spark.sparkContext.statusTracker()
        job_ids = jvm_context.statusTracker().getJobIdsForTag(job_tag)
        return {
            stage_id
            for job_id in job_ids
            for stage_id in tracker.getJobInfo(job_id).stageIds
        }

    spark.sparkContext.addJobTag(job_tag)
    try:
        yield metrics
    finally:
        spark.sparkContext.removeJobTag(job_tag)
    completed_stages = 0
    for stage_id in get_stage_ids():
        try:
            stage = jvm_context.statusStore().lastStageAttempt(stage_id)
        except Py4JJavaError as error:
            # In long sessions the status store evicts skipped stages first. They processed no data, so ignore them.
            if "No stage with id" not in str(error):
                raise
            continue
        completed_stages += stage.status().name() == "COMPLETE"
        metrics.update(
            shuffled=stage.shuffleWriteRecords(), written=stage.outputRecords()
        )
        metrics.update(memory=stage.peakExecutionMemory())
    jobs = map(
        jvm_context.statusStore().job,
        jvm_context.statusTracker().getJobIdsForTag(job_tag),
    )
    assert completed_stages >= sum(
        job.numCompletedStages() for job in jobs
    ), "A stage that ran was not counted"
