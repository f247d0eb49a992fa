"""Helpers for building small test corpora. All text is synthetic."""

from __future__ import annotations

import random
from collections.abc import Iterable
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Names that the operators use for their own intermediate columns.
COLLIDING_COLUMNS = (
    "found",
    "FOUND_",
    "key",
    "id",
    "digest",
    "count",
    "start",
    "end",
    "component",
    "a",
)


def random_text(seed: object, num_words: int) -> str:
    """Generate random text that shares no phrase with text from a different seed."""
    rng = random.Random(str(seed))
    word_chars = (
        rng.choices("aeioubdklmnrsté", k=rng.randint(3, 8)) for _ in range(num_words)
    )
    return " ".join(map("".join, word_chars))


def table(
    spark: SparkSession, rows: Iterable[tuple], id_col: str = "doc_id"
) -> DataFrame:
    """Build a DataFrame with three partitions from ``(id, text)`` rows."""
    rows = list(rows)
    ids = [row[0] for row in rows]
    texts = [row[1] for row in rows]
    columns = {id_col: pa.array(ids, pa.int64()), "text": pa.array(texts, pa.string())}
    return spark.createDataFrame(pa.table(columns)).repartition(3)


def numbered(
    spark: SparkSession, texts: Iterable[str | None], id_col: str = "doc_id"
) -> DataFrame:
    """Build a DataFrame of texts with sequential ids starting at 0."""
    return table(spark, enumerate(texts), id_col)


def with_colliding_columns(df: DataFrame, *output_cols: str) -> DataFrame:
    """Add string columns whose names collide with intermediate columns and ``output_cols``."""
    return df.withColumns(
        {name: F.lit("mine") for name in (*COLLIDING_COLUMNS, *output_cols)}
    )


def are_colliding_columns_preserved(rows: list[dict]) -> bool:
    """Return whether the non-output columns from :func:`with_colliding_columns` are unchanged."""
    return all(row[name] == "mine" for row in rows for name in COLLIDING_COLUMNS)


def records(df: DataFrame, *sort_cols: str) -> list[dict]:
    """Collect the rows as dictionaries, sorted by ``sort_cols`` with nulls last."""
    rows = df.toArrow().to_pylist()
    return sorted(
        rows, key=lambda row: [(row[name] is None, row[name]) for name in sort_cols]
    )


def read_sample_rows(data_dir: Path, name: str) -> list[dict]:
    """Read a table from a sample dataset, sorted by its first column."""
    arrow_table = pq.read_table(data_dir / f"{name}.parquet")
    return arrow_table.sort_by(arrow_table.column_names[0]).to_pylist()


def find_component_ids(
    nodes: Iterable[int], edges: Iterable[tuple[int, int]]
) -> list[int]:
    """Return the smallest node in each node's connected component, in input order."""
    labels = {node: node for node in nodes}
    edges, changed = list(edges), True
    while changed:
        changed = False
        for a, b in edges:
            if labels[a] != labels[b]:
                labels[a] = labels[b] = min(labels[a], labels[b])
                changed = True
    return list(labels.values())
