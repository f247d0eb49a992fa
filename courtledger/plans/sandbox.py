"""A temporary warehouse for running jobs without modifying the source dataset."""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import Column, DataFrame, SparkSession

from courtledger.sources import replay
from courtledger.sources.csv_files import read_csv_files
from courtledger.sources.dataset import load, table_path
from courtledger.sources.text_files import read_text_files
from courtledger.storage.scratch import ScratchDir
from courtledger.streaming.inbox import FileStreamSource
from courtledger.warehouse import Warehouse

_TEXT_FILE_WRITERS = {
    "nightly_reports": replay.deliver_reports,
    "totals_reports": replay.deliver_reports,
    "archive_reports": replay.deliver_archive,
    "roster_files": replay.deliver_csv_files,
    "profile_files": replay.deliver_csv_files,
}


class Sandbox:
    """An empty warehouse in the shared scratch directory, kept until the application exits."""

    def __init__(
        self, spark: SparkSession, data_dir: str, **layout_options: object
    ) -> None:
        self._spark = spark
        self._data_dir = data_dir
        self._scratch = ScratchDir(spark)
        self.warehouse = Warehouse(
            spark, self._scratch.path("warehouse"), **layout_options
        )

    def load(self, table_name: str) -> DataFrame:
        """Load a table from the source dataset."""
        return load(self._spark, self._data_dir, table_name)

    def store(self, table_name: str) -> Sandbox:
        """Copy a dataset table into the warehouse table of the same name."""
        getattr(self.warehouse, table_name).append(self.load(table_name))
        return self

    def adopt(self, table_name: str) -> Sandbox:
        """Like :meth:`store`, but copy-on-write: only partitions that a job modifies are copied."""
        getattr(self.warehouse, table_name).adopt(
            table_path(self._data_dir, table_name)
        )
        return self

    def deliver(self, table_name: str, df: DataFrame | None = None) -> str:
        """Write a table, or its subset ``df``, in the source file format; return the directory."""
        write = _TEXT_FILE_WRITERS.get(table_name, replay.deliver_rows)
        return write(
            self.load(table_name) if df is None else df, self._scratch.path(table_name)
        )

    def text_files(self, table_name: str) -> DataFrame:
        """Write a table of reports as text files and read them back."""
        return read_text_files(self._spark, self.deliver(table_name))

    def csv_files(self, table_name: str) -> DataFrame:
        """Write a table of CSV documents as files and read them back."""
        return read_csv_files(self._spark, self.deliver(table_name))

    def arrivals(
        self, table_name: str, order_col: Column, num_batches: int = 2
    ) -> Iterator[FileStreamSource]:
        """Write a table in batches ordered by ``order_col``; yield its stream source after each."""
        df = self.load(table_name)
        for batch_filter in replay.quantile_range_filters(df, order_col, num_batches):
            yield FileStreamSource(
                self.deliver(table_name, df.filter(batch_filter(order_col)))
            )
