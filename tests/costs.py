"""Measure the execution cost of a Spark action from its recorded task metrics."""

from collections.abc import Callable
from dataclasses import dataclass
from uuid import uuid4

from pyspark.sql import SparkSession


@dataclass(frozen=True)
class ExecutionCost:
    """Total shuffle records written and the highest peak execution memory of any task, in bytes."""

    shuffled_rows: int
    task_memory: int


def measure_cost(spark: SparkSession, action: Callable[[], object]) -> ExecutionCost:
    sc, job_group = spark.sparkContext, uuid4().hex
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        action()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    status_store = sc._jsc.sc().statusStore()
    jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup(job_group))
    task_metrics = []
    for stage_id in {stage_id for job in jobs for stage_id in job.stageIds}:
        tasks = status_store.taskList(stage_id, 0, 2**31 - 1)
        optional_metrics = (tasks.apply(i).taskMetrics() for i in range(tasks.size()))
        task_metrics += [
            metrics.get() for metrics in optional_metrics if metrics.isDefined()
        ]
    return ExecutionCost(
        sum(task.shuffleWriteMetrics().recordsWritten() for task in task_metrics),
        max(task.peakExecutionMemory() for task in task_metrics),
    )
