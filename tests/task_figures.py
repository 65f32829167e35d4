"""Helpers for capturing task metrics and join strategies from Spark jobs."""

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import SparkSession


@dataclass(frozen=True)
class StageMetrics:
    """A stage's task count, total rows written to files, and highest per-task peak execution memory in bytes."""

    tasks: int
    rows_written: int
    task_memory: int


@contextmanager
def stages_run(spark: SparkSession) -> Iterator[list[StageMetrics]]:
    """Yield a list that is populated on exit with the metrics of each stage run inside the block."""
    status_store = spark.sparkContext._jsc.sc().statusStore()
    stages = []
    start_stage_id = _run_marker_stage(spark)
    yield stages
    for stage_id in range(start_stage_id + 1, _run_marker_stage(spark)):
        tasks = status_store.taskList(stage_id, 0, 10_000)
        metrics = [tasks.apply(i).taskMetrics().get() for i in range(tasks.size())]
        row_count = sum(m.outputMetrics().recordsWritten() for m in metrics)
        stages.append(
            StageMetrics(
                len(metrics),
                row_count,
                max((m.peakExecutionMemory() for m in metrics), default=0),
            )
        )


@contextmanager
def joins_run(spark: SparkSession) -> Iterator[set[str]]:
    """Yield a set that is populated on exit with the join operators in the final plans of the block's queries."""
    status_store = spark._jsparkSession.sharedState().statusStore()
    joins = set()
    _run_marker_stage(spark)
    start_execution_id = status_store.executionsList().last().executionId()
    yield joins
    _run_marker_stage(spark)
    for execution_id in range(
        start_execution_id + 1, status_store.executionsList().last().executionId()
    ):
        nodes = status_store.planGraph(execution_id).allNodes()
        node_names = [nodes.apply(i).name() for i in range(nodes.size())]
        joins.update(name for name in node_names if "Join" in name)


def _run_marker_stage(spark: SparkSession) -> int:
    """Run a single-task stage, wait for the listener bus to drain, and return the stage ID."""
    spark.range(1, numPartitions=1).collect()
    sc = spark.sparkContext._jsc.sc()
    sc.listenerBus().waitUntilEmpty(60_000)
    return sc.statusStore().jobsList(None).head().stageIds().head()
