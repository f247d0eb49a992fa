"""Incremental streaming aggregates with exactly-once semantics.

Rows with new keys are appended to a *log* table with the next ``batch_no``. They are then merged
into the summary table, whose rewritten rows get the same number. The summary's maximum ``batch_no``
is therefore a high-water mark, and the pending log rows are exactly those above it.

Both writes are safe to retry, and neither is ever rolled back. Correctness does not depend on the
stream's checkpoint or on an interrupted batch being redelivered.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courtledger.storage.table import Table
from courtledger.storage.writes import get_max_id, insert_if_absent

BATCH_NO = "batch_no"

# Takes new log rows and returns the new contents and the names of the affected partitions.
MergeFunction = Callable[[DataFrame], tuple[DataFrame, set[str]]]


class IncrementalSummary:
    """Maintains ``summary_table`` as the ``merge`` of ``log_table``, which is unique on ``keys``.

    Rows that were logged but never merged are recovered on initialization and in the batch after a
    failure. Otherwise, a batch reads only the partitions it touches.
    ``merge`` may filter out new rows, but must not empty a partition of the summary.
    """

    def __init__(
        self,
        log_table: Table,
        keys: Sequence[str],
        summary_table: Table,
        merge: MergeFunction,
    ) -> None:
        self._log = log_table
        self._keys = keys
        self._summary = summary_table
        self._merge = merge
        # The high-water mark; None from the start of a batch until it succeeds.
        self._counted_up_to: int | None = self._catch_up()

    def add(self, df: DataFrame) -> None:
        """Merge the rows with unseen keys into the summary. ``df`` must have one row per key."""
        batch_no = (
            self._catch_up() if self._counted_up_to is None else self._counted_up_to
        )
        self._counted_up_to = None
        logged_df = insert_if_absent(
            self._log, _with_batch_no(df, batch_no + 1), self._keys
        )
        if not logged_df.isEmpty():
            batch_no += 1
            self._count(logged_df, batch_no)
        self._counted_up_to = batch_no

    def _catch_up(self) -> int:
        """Merge all pending log batches under the latest batch number, and return that number."""
        last_merged = get_max_id(self._summary, BATCH_NO)
        last_logged = get_max_id(self._log, BATCH_NO, at_least=last_merged)
        if last_logged > last_merged:
            self._count(
                self._log.read().filter(F.col(BATCH_NO) > last_merged), last_logged
            )
        return last_logged

    def _count(self, logged_df: DataFrame, batch_no: int) -> None:
        merged_df, partitions = self._merge(logged_df)
        self._summary.replace(_with_batch_no(merged_df, batch_no), partitions)


def figures(summary_table: Table, partitions: set[str] | None = None) -> DataFrame:
    """Read an incremental summary table without its ``batch_no`` column."""
    return summary_table.read(partitions).drop(BATCH_NO)


def _with_batch_no(df: DataFrame, batch_no: int) -> DataFrame:
    return df.withColumn(BATCH_NO, F.lit(batch_no))
