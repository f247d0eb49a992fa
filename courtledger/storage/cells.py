"""Co-partitioning that lets a join and the subsequent write share a single shuffle.

A *cell* is a slice of one table partition, roughly the size of a target file. When both sides of a
join are repartitioned by cell, the join tasks can write their files without another shuffle.
"""

from __future__ import annotations

from collections.abc import Collection, Sequence
from contextlib import AbstractContextManager
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from courtledger.functions.packing import packed, unpacked
from courtledger.session import overridden
from courtledger.storage.table import PartitionSegment, Table

CELL = "_cell"
CELL_ROWS = 250_000

_CELLS_PER_TASK = 2
# Without this, Spark would reshuffle both sides of a join on the full set of join keys.
_COPARTITIONED_JOIN_CONF = {"spark.sql.requireAllClusterKeysForCoPartition": "false"}


@dataclass(frozen=True)
class CellPartitioner:
    """Partitions rows by cell for ``table``. If ``tasks`` is None, each step shuffles by itself."""

    table: Table
    cell: Column
    tasks: int | None

    @classmethod
    def of(cls, table: Table, df: DataFrame, key_col: str) -> CellPartitioner:
        """Build a partitioner sized for ``df``.

        Within a partition, rows with the same ``key_col`` value share a cell. If one key exceeds
        the cell size, shuffling is left to Spark, which can split skewed keys.
        """
        total_rows, max_partition_rows, max_key_rows = (
            df.groupBy(table.partition().alias(CELL), key_col)
            .count()
            .groupBy(CELL)
            .agg(F.sum("count").alias("size"), F.max("count").alias("hottest"))
            .agg(*map(F.zeroifnull, (F.sum("size"), F.max("size"), F.max("hottest"))))
            .first()
        )
        bucket = F.pmod(F.xxhash64(key_col), max_partition_rows // CELL_ROWS + 1)
        parallelism = table.spark.sparkContext.defaultParallelism
        num_tasks = max(total_rows // (CELL_ROWS * _CELLS_PER_TASK), parallelism)
        return cls(
            table,
            F.hash(table.partition(), bucket),
            num_tasks if max_key_rows <= CELL_ROWS else None,
        )

    def mark(self, df: DataFrame) -> DataFrame:
        """Add the :data:`CELL` column if it is missing."""
        return df if CELL in df.columns else df.withColumn(CELL, self.cell)

    def deal(self, df: DataFrame, pack_cols: Collection[str] = ()) -> DataFrame:
        """Repartition by cell. Later steps keyed by :data:`CELL` preserve this partitioning.

        The ``int`` columns in ``pack_cols``, which should hold mostly small values, are packed for
        the shuffle.
        """
        df = self.mark(df)
        if not self.tasks:
            return df
        pack_cols = [
            name for name, dtype in df.dtypes if name in pack_cols and dtype == "int"
        ]
        partitioned_df = packed(df, pack_cols).repartition(self.tasks, CELL)
        return unpacked(partitioned_df, pack_cols).select(*df.columns)

    def join(
        self,
        partitioned_df: DataFrame,
        lookup_df: DataFrame,
        keys: Sequence[str],
        how: str,
    ) -> DataFrame:
        """Co-partition ``lookup_df`` with ``partitioned_df`` and join them null-safely on ``keys``."""
        aliases = {key: f"_lookup_{key}" for key in (*keys, CELL)}
        key_conditions = [f"`{key}` <=> `{aliases[key]}`" for key in keys]
        # Spark only recognises the co-partitioning if the cell is compared with plain equality.
        condition = " AND ".join([*key_conditions, f"{CELL} = {aliases[CELL]}"])
        lookup_df = self.deal(lookup_df).withColumnsRenamed(aliases).hint("merge")
        return partitioned_df.join(lookup_df, F.expr(condition), how).drop(
            *aliases.values()
        )

    def in_place(self) -> AbstractContextManager[None]:
        """Return a context manager in which :meth:`join` runs without an extra shuffle."""
        return overridden(
            self.table.spark, _COPARTITIONED_JOIN_CONF if self.tasks else {}
        )

    def stage(self, partitioned_df: DataFrame) -> list[PartitionSegment]:
        """Call :meth:`Table.stage` on rows already partitioned by :meth:`deal`."""
        if not self.tasks:
            return self.table.stage(partitioned_df)
        with self.in_place():
            return self.table.stage(arranged=partitioned_df)
