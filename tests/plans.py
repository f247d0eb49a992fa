"""Helpers for inspecting physical plans, stage metrics and table scans."""

from __future__ import annotations

import io
import uuid
from collections.abc import Iterator, Mapping
from contextlib import contextmanager, redirect_stdout
from typing import NamedTuple
from unittest import mock

from pyspark.sql import DataFrame, SparkSession

from courtledger.storage.table import PARTITION, Table

# Disable automatic broadcast joins so that Spark plans as it would for large tables.
NO_BROADCAST = {"spark.sql.autoBroadcastJoinThreshold": "-1"}


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    original_values = {name: spark.conf.get(name) for name in values}
    try:
        for name, value in values.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in original_values.items():
            spark.conf.set(name, value)


def get_physical_plan(df: DataFrame, mode: str = "simple") -> str:
    """Return the physical plan. After ``df.collect()``, this is the final adaptive (AQE) plan."""
    with redirect_stdout(io.StringIO()) as output:
        df.explain(mode=mode)
    return output.getvalue().split("== Initial Plan ==")[0]


def count_scanned_rows(df: DataFrame) -> int:
    """Return the number of rows read from files by ``df.collect()``. The plan must have no shuffle."""
    leaves = df._jdf.queryExecution().executedPlan().collectLeaves()
    scans = (leaves.apply(i) for i in range(leaves.size()))
    return sum(scan.metrics().apply("numOutputRows").value() for scan in scans)


class StageMetrics(NamedTuple):
    tasks: int
    rows_read: int
    rows_shuffled: int
    rows_written: int


@contextmanager
def stages_run(spark: SparkSession) -> Iterator[list[StageMetrics]]:
    """Yield a list that is populated on exit with metrics for the stages run inside the block."""
    jvm_context = spark.sparkContext._jsc.sc()

    def run_marker_stage() -> int:
        job_group = uuid.uuid4().hex
        tracker = spark.sparkContext.statusTracker()
        jvm_context.setLocalProperty("spark.jobGroup.id", job_group)
        spark.range(1, numPartitions=1).collect()
        jvm_context.setLocalProperty("spark.jobGroup.id", None)
        jvm_context.listenerBus().waitUntilEmpty()
        return tracker.getJobInfo(tracker.getJobIdsForGroup(job_group)[0]).stageIds[0]

    stages = []
    first_stage_id = run_marker_stage() + 1
    yield stages
    for stage_id in range(first_stage_id, run_marker_stage()):
        if spark.sparkContext.statusTracker().getStageInfo(stage_id):
            attempt = jvm_context.statusStore().lastStageAttempt(stage_id)
            row_counts = (
                attempt.inputRecords(),
                attempt.shuffleWriteRecords(),
                attempt.outputRecords(),
            )
            stages.append(StageMetrics(attempt.numCompleteTasks(), *row_counts))


def count_large_shuffles(stages: list[StageMetrics], min_rows: int) -> int:
    """Return the number of stages that shuffled at least ``min_rows`` rows."""
    return sum(stage.rows_shuffled >= min_rows for stage in stages)


class FolderScanTracker(list):
    """A list of the folders read by table scans."""

    def partitions(self, table: Table) -> set[str]:
        table_folders = (
            folder for folder in self if folder.startswith(f"{table.path}/")
        )
        return {folder.rpartition(f"{PARTITION}=")[2] for folder in table_folders}


@contextmanager
def folders_read() -> Iterator[FolderScanTracker]:
    tracker = FolderScanTracker()
    original_scan = Table._scan

    def record_and_scan(table: Table, folders: list[str]) -> DataFrame:
        tracker.extend(folders)
        return original_scan(table, folders)

    with mock.patch.object(Table, "_scan", record_and_scan):
        yield tracker
