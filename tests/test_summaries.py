"""Tests that incremental summaries count each key exactly once across failures and replays."""

from datetime import date

import pytest
from pyspark.sql import functions as F

from courtledger.storage.table import Table
from courtledger.streaming.summaries import IncrementalSummary, figures
from tests.builders import frame
from tests.compare import assert_same_rows
from tests.faults import stopped_before_writing
from tests.plans import folders_read

EVENTS_SCHEMA = {"id": "bigint", "day": "date", "amount": "bigint"}
SUMMARY_SCHEMA = {"day": "date", "amount": "bigint", "batch_no": "bigint"}
JANUARY = date(2024, 1, 1)
FEBRUARY = date(2024, 2, 1)


@pytest.fixture
def log(spark, tmp_path):
    return Table(
        spark, str(tmp_path / "log"), EVENTS_SCHEMA | {"batch_no": "bigint"}, "day"
    )


@pytest.fixture
def sums(spark, tmp_path):
    return Table(spark, str(tmp_path / "sums"), SUMMARY_SCHEMA, "day")


@pytest.fixture
def run(spark, log, sums):
    """Return a function that starts a job summing non-null amounts by day over the given batches."""

    def merge(new_df):
        new_df = new_df.dropna(subset="amount")
        partitions = sums.partitions_of(new_df)
        combined_df = figures(sums, partitions).union(new_df.select("day", "amount"))
        return (
            combined_df.groupBy("day").agg(F.sum("amount").alias("amount")),
            partitions,
        )

    def run_job(*batches):
        summary = IncrementalSummary(log, ["id", "day"], sums, merge)
        for batch in batches:
            summary.add(frame(spark, EVENTS_SCHEMA, batch))
        return summary

    return run_job


def test_interrupted_batch_is_recovered_without_redelivery(run, log, sums):
    run([(1, JANUARY, 1)])
    with stopped_before_writing(sums):
        run([(1, JANUARY, 1), (2, JANUARY, 10)])
    with stopped_before_writing(sums):
        run()
    assert_same_rows(figures(sums), [(JANUARY, 1)])
    log_folders_before = log.folders()

    run([(3, FEBRUARY, 100)])
    assert_same_rows(sums.read(), [(JANUARY, 11, 2), (FEBRUARY, 100, 3)])
    assert set(log_folders_before) < set(log.folders()) and log.unused_folders() == []


def test_replay_with_different_batch_boundaries_counts_rows_once(run, log, sums):
    first = (1, JANUARY, 1)
    second = (2, FEBRUARY, 10)
    third = (3, None, 100)
    with stopped_before_writing(log):
        run([third])
    with stopped_before_writing(sums):
        run([first, second])
    run([second, third], [first], [])
    assert_same_rows(figures(sums), [(JANUARY, 1), (FEBRUARY, 10), (None, 100)])
    assert_same_rows(log.read().select("id", "batch_no"), [(1, 1), (2, 1), (3, 2)])


def test_interrupted_batch_after_noop_batch_is_not_double_counted(spark, run, sums):
    summary = run([(1, JANUARY, 1)], [(2, JANUARY, None)])
    with stopped_before_writing(sums):
        summary.add(frame(spark, EVENTS_SCHEMA, [(3, JANUARY, 10)]))
    run()
    run()
    assert_same_rows(figures(sums), [(JANUARY, 11)])


def test_failed_batch_is_recovered_when_same_job_continues(spark, run, sums):
    summary = run([(1, JANUARY, 1)])
    with stopped_before_writing(sums):
        summary.add(frame(spark, EVENTS_SCHEMA, [(2, JANUARY, 10)]))
    summary.add(frame(spark, EVENTS_SCHEMA, [(2, JANUARY, 10), (3, JANUARY, 100)]))
    run()
    assert_same_rows(figures(sums), [(JANUARY, 111)])


def test_batch_reads_only_affected_partitions(spark, run, log, sums):
    summary = run([(1, JANUARY, 1), (2, FEBRUARY, 10)])
    with folders_read() as reads:
        summary.add(frame(spark, EVENTS_SCHEMA, [(3, FEBRUARY, 100)]))
    assert reads.partitions(log) == reads.partitions(sums) == {"2024-02"}
