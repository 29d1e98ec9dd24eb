"""Collect shuffle and task metrics from Spark's status store for jobs run inside a `with` block."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from uuid import uuid4

from pyspark.sql import SparkSession


@dataclass
class Usage:
    """Shuffle and task metrics, populated when the `usage_of` context exits."""

    shuffled_rows: int = 0
    shuffled_bytes: int = 0
    most_tasks: int = 0


@contextmanager
def usage_of(spark: SparkSession) -> Iterator[Usage]:
    """Aggregate stage metrics for the Spark jobs started inside the context."""
    sc = spark.sparkContext
    job_group = uuid4().hex
    usage = Usage()
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        yield usage
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty(120_000)
    tracker = sc.statusTracker()
    for stage_id in {
        stage
        for job in tracker.getJobIdsForGroup(job_group)
        for stage in tracker.getJobInfo(job).stageIds
    }:
        # Spark evicts skipped stages from the status store first, so their info may be missing.
        if tracker.getStageInfo(stage_id) is None:
            continue
        stage = sc._jsc.sc().statusStore().lastStageAttempt(stage_id)
        usage.shuffled_rows += stage.shuffleWriteRecords()
        usage.shuffled_bytes += stage.shuffleWriteBytes()
        usage.most_tasks = max(usage.most_tasks, stage.numCompleteTasks())
