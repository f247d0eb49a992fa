"""Intermediate results, materialised to shared storage so that they survive executor loss."""

from __future__ import annotations

import itertools
import tempfile

from pyspark.sql import DataFrame, SparkSession

from courtledger.storage.folders import OwnedFolder


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``.

    Only a session on a single machine may leave it unset; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    configured_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if configured_dir:
        return configured_dir
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that every executor can reach."
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="courtledger-"))
    return sc.getCheckpointDir()


class ScratchDir:
    """A private temporary directory under the shared checkpoint directory.

    It is deleted at the end of a ``with`` block, or otherwise when the application exits.
    """

    def __init__(self, spark: SparkSession) -> None:
        self._spark = spark
        self._folder = OwnedFolder(spark, f"{get_checkpoint_dir(spark)}/courtledger")
        self._folder.remove_at_exit()
        self._serial = itertools.count()

    def __enter__(self) -> ScratchDir:
        return self

    def __exit__(self, *_: object) -> None:
        self.close()

    def close(self) -> None:
        """Delete the directory. DataFrames materialised in it can no longer be read."""
        self._folder.remove()

    def path(self, name: str) -> str:
        """Return a path inside the directory for the caller's own files."""
        return f"{self._folder.path}/{name}"

    def pin(self, rows: DataFrame, row_group_bytes: int | None = None) -> DataFrame:
        """Materialise ``rows`` to Parquet and read them back.

        This truncates the lineage and, unlike a checkpoint, gives Spark accurate size statistics
        and allows column pruning. Spark reads batches of thousands of rows, but never more than
        one row group, so ``row_group_bytes`` bounds memory use for wide rows.
        """
        path = self.path(f"pinned-{next(self._serial)}")
        options = {"parquet.block.size": row_group_bytes} if row_group_bytes else {}
        rows.write.options(**options).parquet(path)
        return self._spark.read.schema(rows.schema).parquet(path)


def pin(rows: DataFrame, row_group_bytes: int | None = None) -> DataFrame:
    """Call :meth:`ScratchDir.pin` in a directory that is kept until the application exits.

    Use this when a returned DataFrame will keep reading the materialised rows.
    """
    return ScratchDir(rows.sparkSession).pin(rows, row_group_bytes)


class LoopState:
    """The materialised DataFrame carried between loop iterations. Only the latest one is kept."""

    def __init__(self, rows: DataFrame) -> None:
        self._scratch = ScratchDir(rows.sparkSession)
        self.rows = self._scratch.pin(rows)

    def advance(self, rows: DataFrame) -> None:
        """Materialise the next state, then delete the previous one it was computed from."""
        previous_scratch, self._scratch = self._scratch, ScratchDir(rows.sparkSession)
        self.rows = self._scratch.pin(rows)
        previous_scratch.close()
