"""Helpers for measuring the shuffle and spill of a code block from Spark's stage metrics."""

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import SparkSession


@dataclass
class ShuffleMetrics:
    """Shuffle write and disk spill totals across the executed stages."""

    shuffled_bytes: int = 0
    shuffled_rows: int = 0
    spilled_bytes: int = 0


def session_without_broadcast_joins(spark: SparkSession) -> SparkSession:
    """Create a session with auto-broadcast disabled, so small tables join like large ones."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    return session


@contextmanager
def traffic(spark: SparkSession) -> Iterator[ShuffleMetrics]:
    """Yield shuffle metrics for the enclosed block. They are populated when the block exits."""
    scala_context = spark.sparkContext._jsc.sc()
    metrics = ShuffleMetrics()
    first_job_id = scala_context.dagScheduler().numTotalJobs()
    yield metrics
    scala_context.listenerBus().waitUntilEmpty()
    tracker = spark.sparkContext.statusTracker()
    jobs = map(
        tracker.getJobInfo,
        range(first_job_id, scala_context.dagScheduler().numTotalJobs()),
    )
    stage_ids = {stage_id for job in jobs for stage_id in job.stageIds}
    # Ignore stages missing from the status store; Spark evicts skipped stages first.
    for stage_id in filter(tracker.getStageInfo, stage_ids):
        stage = scala_context.statusStore().lastStageAttempt(stage_id)
        metrics.shuffled_bytes += stage.shuffleWriteBytes()
        metrics.shuffled_rows += stage.shuffleWriteRecords()
        metrics.spilled_bytes += stage.diskBytesSpilled()
