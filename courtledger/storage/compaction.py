"""Compact the small files left by repeated appends, without changing the table's data.

Compaction is a regular Spark job: read some partitions, repartition their rows into new files,
and swap those in.
"""

from __future__ import annotations

from itertools import accumulate

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from courtledger.storage.clustered import ClusteredTable
from courtledger.storage.scratch import ScratchDir
from courtledger.storage.table import PARTITION, Table

ROWS_PER_FILE = 1_000_000


def compact(
    table: Table, rows_per_file: int = ROWS_PER_FILE, *, thorough: bool = True
) -> set[str]:
    """Rewrite the partitions that need compaction, in one step, and return their names.

    A compact partition has as few files as ``rows_per_file`` allows, and none with more than twice
    that many rows. If ``thorough`` is false, only partitions with more than twice their target file
    count are rewritten. This limits the amortised cost to about one full file per small file,
    however often compaction runs.

    Rows keep their write order, and a :class:`ClusteredTable` keeps its bucketing. Adopted external
    files are not rewritten until their partition is appended to. Like any write, this must not run
    concurrently with another writer to the table.
    """
    if rows_per_file < 1 or table.file_format != "parquet":
        raise ValueError(
            "Compaction needs a Parquet table and at least one row for each file."
        )
    segments = table.parts()
    managed_partitions = {segment.partition for segment in segments if segment.is_own}
    mixed_partitions = managed_partitions & {
        segment.partition for segment in segments if not segment.is_own
    }
    if mixed_partitions:
        table.replace(table.read(mixed_partitions), mixed_partitions)
    if not thorough:
        managed_partitions = {
            name
            for name, folders in table.version().folders.items()
            if len(folders) > 2
        }
    if not managed_partitions:
        return mixed_partitions

    is_clustered = isinstance(table, ClusteredTable)
    with ScratchDir(table.spark) as scratch:
        files_df = scratch.pin(file_sizes(table, managed_partitions))
        target_counts = {}
        partition_stats = files_df.groupBy(PARTITION).agg(
            F.count("*"), F.sum("rows"), F.max("rows")
        )
        for name, num_files, num_rows, max_file_rows in partition_stats.collect():
            target_files = max(
                -(-num_rows // rows_per_file), table.buckets if is_clustered else 1
            )
            needs_split = not is_clustered and (
                num_files < target_files or max_file_rows > 2 * rows_per_file
            )
            if (
                (num_files > target_files or needs_split)
                if thorough
                else num_files > 2 * target_files
            ):
                target_counts[name] = target_files
        if target_counts and is_clustered:
            table.replace(table.read(target_counts), target_counts)
        elif target_counts:
            table.swap(
                table.stage(
                    arranged=_repartition_for_compaction(table, files_df, target_counts)
                ),
                target_counts,
            )
    return mixed_partitions | set(target_counts)


def file_sizes(table: Table, partitions: set[str] | None = None) -> DataFrame:
    """Return ``(period, file_name, written_at, rows)`` per managed file, reading no data columns."""
    locations_df = table.read_located(
        [segment for segment in table.parts(partitions) if segment.is_own]
    )
    partition = F.substring_index("folder", f"/{PARTITION}=", -1).alias(PARTITION)
    return locations_df.groupBy(partition, "file_name", "written_at").agg(
        F.count("*").alias("rows")
    )


def _repartition_for_compaction(
    table: Table, files_df: DataFrame, target_counts: dict[str, int]
) -> DataFrame:
    """Read the partitions in ``target_counts`` and repartition them to one task per output file.

    A row's position in its partition is its index within its file plus the row count of all older
    files. Output files therefore differ by at most one row, without sorting or sampling the data.
    """
    *task_offsets, num_tasks = accumulate(target_counts.values(), initial=0)
    plan = pa.table(
        {
            PARTITION: list(target_counts),
            "wanted": list(target_counts.values()),
            "first": task_offsets,
        }
    )
    partition_window = Window.partitionBy(PARTITION)
    write_order_window = partition_window.orderBy("written_at", "file_name")
    file_position = F.struct(
        "first",
        "wanted",
        (F.sum("rows").over(write_order_window) - F.col("rows")).alias("before"),
        F.sum("rows").over(partition_window).alias("total"),
    )
    file_plan_df = files_df.join(table.spark.createDataFrame(plan), PARTITION)
    task_id = F.expr(
        "int(_at.first + (_at.before + row_in_file) * _at.wanted DIV _at.total)"
    )
    return (
        table.read_located(table.parts(target_counts))
        .join(file_plan_df.select("file_name", file_position.alias("_at")), "file_name")
        .select(*table.columns, task_id.alias("_task"))
        .repartitionById(num_tasks, "_task")
    )
