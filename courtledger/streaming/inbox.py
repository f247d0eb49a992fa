"""A streaming source that processes files from a landing directory in micro-batches.

These streams have no watermark: a game or an API call may arrive months late and must still be
counted. Job state is stored in date-partitioned tables instead, and each batch reads only the
partitions it touches.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader

from courtledger.schemas import Columns, to_ddl
from courtledger.session import SETTINGS, defaults, task_slots
from courtledger.sources.text_files import (
    BINARY_FILE_SCHEMA,
    ChunkingConfig,
    defer_large_files,
    read_deferred_files,
)
from courtledger.storage.compaction import compact
from courtledger.storage.scratch import ScratchDir
from courtledger.storage.table import Table
from courtledger.warehouse import Warehouse

BatchHandler = Callable[[DataFrame], None]

# By default, Spark ignores files that are more than a week older than the newest one.
_UNLIMITED_FILE_AGE = "36500d"
_OPEN_COST_CONF = "spark.sql.files.openCostInBytes"
_ROCKSDB_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)


@dataclass(frozen=True)
class FileStreamSource:
    """The landing directory and trigger settings for a streaming job.

    By default, a job processes the available files and returns. With a ``poll_every`` interval,
    such as ``"1 minute"``, it keeps running instead. Small output files are compacted every
    ``compact_every`` batches, counted across runs. ``splitting`` determines which text files are
    too large for a single task.
    """

    path: str
    files_per_batch: int | None = None
    poll_every: str | None = None
    compact_every: int | None = 10
    splitting: ChunkingConfig = ChunkingConfig()

    def text_files(self, spark: SparkSession) -> DataFrame:
        """Stream one row per text file, deferring large files' content to :meth:`with_texts`."""
        files_stream = self._reader(spark).load(
            self.path, "binaryFile", BINARY_FILE_SCHEMA
        )
        return defer_large_files(files_stream, self.splitting)

    def with_texts(self, handler: BatchHandler) -> BatchHandler:
        """Wrap ``handler`` to first read the large files from :meth:`text_files` in chunks."""

        def read_and_process(files_df: DataFrame) -> None:
            with ScratchDir(files_df.sparkSession) as scratch:
                handler(
                    read_deferred_files(files_df, self.path, self.splitting, scratch)
                )

        return read_and_process

    def rows(self, spark: SparkSession, schema: Columns) -> DataFrame:
        """Return a streaming DataFrame over the directory's Parquet files."""
        return self._reader(spark).schema(to_ddl(schema)).parquet(self.path)

    def rows_so_far(self, spark: SparkSession, schema: Columns) -> DataFrame:
        """Batch-read all Parquet files currently in the directory, processed or not."""
        return spark.read.schema(to_ddl(schema)).parquet(
            self.path, recursiveFileLookup=True
        )

    def drain(
        self,
        stream: DataFrame,
        job_name: str,
        warehouse: Warehouse,
        handler: BatchHandler,
        output_tables: Sequence[Table] = (),
        output_mode: str = "append",
    ) -> None:
        """Pass each micro-batch of ``stream`` to ``handler``, which appends to ``output_tables``.

        The checkpoint is stored in the warehouse. A restart replays the in-flight batch, and a lost
        checkpoint replays every file, so ``handler`` must be idempotent in both cases.
        """

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            handler(batch_df)
            if self.compact_every and (batch_id + 1) % self.compact_every == 0:
                for table in output_tables:
                    compact(table, thorough=False)

        trigger = (
            {"processingTime": self.poll_every}
            if self.poll_every
            else {"availableNow": True}
        )
        writer = (
            stream.writeStream.foreachBatch(process_batch)
            .outputMode(output_mode)
            .option("checkpointLocation", f"{warehouse.root}/checkpoints/{job_name}")
            .trigger(**trigger)
        )
        conf = {
            # State is never evicted, so store it on disk rather than on the heap.
            "spark.sql.streaming.stateStore.providerClass": _ROCKSDB_PROVIDER,
            # The default open cost of 4 MB per file limits each task to 32 small files.
            _OPEN_COST_CONF: SETTINGS[_OPEN_COST_CONF],
            # By default, Spark launches one listing task per file in the batch.
            "spark.sql.sources.parallelPartitionDiscovery.parallelism": str(
                task_slots(warehouse.spark)
            ),
        }
        with defaults(warehouse.spark, conf):
            writer.start().awaitTermination()

    def _reader(self, spark: SparkSession) -> DataStreamReader:
        reader = spark.readStream.options(
            recursiveFileLookup=True, maxFileAge=_UNLIMITED_FILE_AGE
        )
        if self.files_per_batch:
            reader = reader.option("maxFilesPerTrigger", self.files_per_batch)
        return reader
