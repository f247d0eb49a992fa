"""A table stored with Spark's native bucketing, so joins on the bucket key never shuffle it."""

from __future__ import annotations

import hashlib
import uuid
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, DataFrameWriter
from pyspark.sql import functions as F

from courtledger.schemas import to_ddl
from courtledger.storage.folders import Folder
from courtledger.storage.table import DATA_DIR, PARTITION, UNDATED_PARTITION, Table


@dataclass(frozen=True)
class ClusteredTable(Table):
    """A table with no date partitioning, written with ``bucketBy(buckets, bucketed_by)``.

    Spark only gets bucketing metadata from its catalog, so reads register an external table with
    one partition per folder. Any session can recreate this registration.
    """

    def partition(self) -> Column:
        """Return the table's only partition. Each of its folders has a file per non-empty bucket."""
        return F.lit(UNDATED_PARTITION)

    def read_beside(self, df: DataFrame) -> DataFrame:
        """Read the current rows of only those buckets that the keys in ``df`` hash to.

        Adopted external files are not bucketed, so the whole table is read until compaction has
        rewritten them.
        """
        segments = self.parts()
        if not segments or not all(segment.is_own for segment in segments):
            return self.read()
        bucket_ids = [
            row[0] for row in df.select(self._spread_by()).distinct().collect()
        ]
        file_bucket_id = F.regexp_extract("_metadata.file_name", r"_(\d+)\.", 1).cast(
            "int"
        )
        table_df = self._catalogued([segment.folder for segment in segments])
        return table_df.filter(file_bucket_id.isin(bucket_ids)).select(*self.columns)

    def _spread_by(self) -> list[Column]:
        return [F.pmod(F.hash(self.bucketed_by), self.buckets)]

    def _save(self, writer: DataFrameWriter, folder: Folder) -> None:
        temp_table = f"courtledger_write_{uuid.uuid4().hex}"
        writer = writer.bucketBy(self.buckets, self.bucketed_by).sortBy(
            self.bucketed_by
        )
        writer.option("path", folder.address()).saveAsTable(temp_table)
        # The table is external, so dropping it keeps the data files.
        self.spark.sql(f"DROP TABLE {temp_table}")

    def _read_own(self, folders: list[str]) -> DataFrame:
        return (
            self._catalogued(folders).select(*self.columns)
            if folders
            else self._scan([])
        )

    def _catalogued(self, folders: list[str]) -> DataFrame:
        root = Folder(self.spark, self.path).address()
        table_ddl = (
            f"({to_ddl(self.columns)}, _folder string) USING {self.file_format}"
            f" PARTITIONED BY (_folder) CLUSTERED BY (`{self.bucketed_by}`)"
            f" SORTED BY (`{self.bucketed_by}`) INTO {self.buckets} BUCKETS"
            f" LOCATION {_quote_sql_string(f'{root}/{DATA_DIR}')}"
        )
        table_name = (
            f"courtledger_{hashlib.sha256(table_ddl.encode()).hexdigest()[:24]}"
        )
        partition_specs = " ".join(
            f"PARTITION (_folder = {_quote_sql_string(folder)}) LOCATION {_quote_sql_string(f'{root}/{folder}')}"
            for folder in folders
        )
        self.spark.sql(f"CREATE TABLE IF NOT EXISTS {table_name} {table_ddl}")
        self.spark.sql(f"ALTER TABLE {table_name} ADD IF NOT EXISTS {partition_specs}")
        return self.spark.table(table_name).filter(F.col("_folder").isin(folders))


def _quote_sql_string(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"
