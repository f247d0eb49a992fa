"""Recreate the source files recorded in a dataset, so that jobs can be replayed against them.

The executors write each file's content byte for byte, with nothing added or changed.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator
from itertools import pairwise

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from courtledger.sources.text_files import tagged_name_prefix
from courtledger.storage.folders import Folder
from courtledger.storage.scratch import ScratchDir
from courtledger.storage.table import Table


def deliver_reports(reports: DataFrame, folder: str) -> str:
    """Write nightly or cumulative reports to ``folder`` and return its path."""
    prefix = tagged_name_prefix(
        id=F.col("report_id"), league=F.col("league_id"), at=F.unix_micros("fetched_at")
    )
    return _write_files(reports, F.concat(prefix, F.lit(".txt")), folder)


def deliver_csv_files(files: DataFrame, folder: str) -> str:
    """Write roster or profile files to ``folder`` and return its path."""
    prefix = tagged_name_prefix(id=F.col("file_id"), at=F.unix_micros("received_at"))
    return _write_files(files, F.concat(prefix, F.lit(".csv")), folder)


def deliver_archive(files: DataFrame, folder: str) -> str:
    """Write archived reports to their recorded subdirectories of ``folder`` and return its path."""
    # Sanitize recorded paths to prevent path traversal, a leading dot or underscore (hidden from
    # Spark), names too long for the file system, and extensions that imply compression.
    path = F.regexp_replace("file_path", r"[^\w ()./-]|(?<![^/])[._]", "-")
    path = F.regexp_replace(path, r"([^/]{100})(?=[^/])", "$1/-")
    path = F.regexp_replace(path, r"(?<!\.txt|\.csv)\z", ".txt")
    parent_dir = F.regexp_extract(F.regexp_replace(path, r"(?<![^/])/", ""), r"^.*/", 0)
    file_name = F.concat_ws(
        "_", tagged_name_prefix(id=F.col("file_id")), F.substring_index(path, "/", -1)
    )
    return _write_files(files, F.concat(parent_dir, file_name), folder)


def deliver_rows(rows: DataFrame, folder: str) -> str:
    """Append typed rows to ``folder`` as Parquet files and return its path."""
    rows.write.mode("append").parquet(folder)
    return folder


def append_by_load(rows: DataFrame, table: Table, load_key: Column) -> None:
    """Simulate one append per ``load_key`` value, so that no two loads share a data file."""
    rows = rows.withColumn(
        "_file", F.struct(table.partition().alias("place"), load_key.alias("load"))
    )
    task_id = (
        F.row_number().over(Window.partitionBy("_file.place").orderBy("_file.load")) - 1
    )
    with ScratchDir(table.spark) as scratch:
        file_tasks = scratch.pin(
            rows.select("_file").distinct().withColumn("_task", task_id)
        )
        num_tasks = (file_tasks.agg(F.max("_task")).first()[0] or 0) + 1
        repartitioned = rows.join(file_tasks, "_file").repartitionById(
            num_tasks, "_task"
        )
        table.swap(table.stage(arranged=repartitioned), partitions=())


def quantile_range_filters(
    rows: DataFrame, order_col: Column, num_ranges: int
) -> list[Callable[[Column], Column]]:
    """Return predicates that split ``rows`` into ``num_ranges`` quantile ranges of ``order_col``.

    Each predicate takes the column to filter on, so other tables can use the same boundaries.
    """

    def make_range_filter(low: float, high: float) -> Callable[[Column], Column]:
        return lambda column: (column.cast("double") > low) & (
            column.cast("double") <= high
        )

    probabilities = [i / num_ranges for i in range(1, num_ranges)]
    quantiles = rows.select(order_col.cast("double").alias("place")).approxQuantile(
        "place", probabilities, 0.01
    )
    return [
        make_range_filter(*bounds)
        for bounds in pairwise([float("-inf"), *quantiles, float("inf")])
    ]


def _write_files(df: DataFrame, relative_path: Column, folder: str) -> str:
    target = Folder(df.sparkSession, folder)
    target.create()
    # Hadoop and Arrow use different URI schemes for S3.
    target_uri = target.uri().replace("s3a://", "s3://", 1)

    def write_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, root = FileSystem.from_uri(target_uri)
        for batch in batches:
            for path, text in zip(
                batch["path"].to_pylist(), batch["raw_text"].to_pylist()
            ):
                parent_dir = f"{root}/{path}".rpartition("/")[0]
                fs.create_dir(parent_dir)
                # Write then rename, so a failed task leaves at most a hidden temp file behind.
                temp_path = f"{parent_dir}/.draft-{uuid.uuid4().hex}"
                with fs.open_output_stream(temp_path, compression=None) as stream:
                    stream.write((text or "").encode())
                fs.move(temp_path, f"{root}/{path}")
            yield batch.select(["path"])

    files = df.select(relative_path.alias("path"), "raw_text")
    files.mapInArrow(write_batches, "path string").write.format("noop").mode(
        "append"
    ).save()
    return folder
