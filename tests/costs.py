"""Measure the rows read and shuffled by a block of code using Spark stage metrics."""

import uuid
from collections import Counter
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession


@contextmanager
def costs(spark: SparkSession) -> Iterator[Counter]:
    """Yield a counter that is populated with `rows_read` and `rows_shuffled` on exit."""
    sc = spark.sparkContext
    job_tag = uuid.uuid4().hex
    metrics = Counter()
    sc.addJobTag(job_tag)
    try:
        yield metrics
    finally:
        sc.removeJobTag(job_tag)
    jvm_sc = sc._jsc.sc()
    jvm_sc.listenerBus().waitUntilEmpty()
    jobs = map(
        sc.statusTracker().getJobInfo, jvm_sc.statusTracker().getJobIdsForTag(job_tag)
    )
    for stage_id in {stage_id for job in jobs for stage_id in job.stageIds}:
        # Spark evicts skipped stages from the status store first.
        if sc.statusTracker().getStageInfo(stage_id):
            stage = jvm_sc.statusStore().lastStageAttempt(stage_id)
            metrics.update(
                rows_read=stage.inputRecords(),
                rows_shuffled=stage.shuffleWriteRecords(),
            )
