"""Read input tables from a dataset, a directory that stores each one as ``<name>.parquet``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from courtledger.schemas import DATASET, TEXT_FILES, conform_to_schema, to_ddl


def table_path(data_dir: str, name: str) -> str:
    """Return the path of a table within a dataset."""
    return f"{data_dir}/{name}.parquet"


def load(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one table of a dataset with its declared schema."""
    return spark.read.schema(to_ddl(DATASET[name])).parquet(table_path(data_dir, name))


def load_texts(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table of reports or CSV files and conform it to the ``TEXT_FILES`` schema."""
    df = load(spark, data_dir, name).withColumnsRenamed(
        {"report_id": "file_id", "fetched_at": "received_at", "file_name": "file_path"}
    )
    return conform_to_schema(df, TEXT_FILES)
