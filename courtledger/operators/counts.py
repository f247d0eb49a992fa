"""Row counts for load summaries."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courtledger.operators.keyed import anti_join


def row_counts(**tables: DataFrame) -> DataFrame:
    """Return one row with the row count of each DataFrame, computed in a single query."""
    counts = [
        df.select(F.count("*")).scalar().alias(name) for name, df in tables.items()
    ]
    spark = next(iter(tables.values())).sparkSession
    return spark.range(1, numPartitions=1).select(*counts)


def load_preview(
    stored_df: DataFrame, batch_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return one row with the stored and batch row counts and the number of new keys."""
    new_keys = anti_join(batch_df.select(*keys).distinct(), stored_df, keys)
    return row_counts(stored_rows=stored_df, batch_rows=batch_df, new_keys=new_keys)
