"""DataFrame helpers shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from courtledger.operators.graph import connected_components
from courtledger.operators.keyed import join_lookup
from courtledger.session import defaults, ship_library
from courtledger.storage.scratch import LoopState, ScratchDir

Outputs = Callable[[Column], Mapping[str, Column]]

MAX_HOT_KEYS = 1 << 14
# A pinned result never rereads its upstream shuffles, so their files can be deleted immediately.
_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


@contextmanager
def workspace(spark: SparkSession) -> Iterator[ScratchDir]:
    """Yield a scratch directory on shared storage for intermediate tables, cleaned up on exit."""
    ship_library(spark)
    with defaults(spark, _SHUFFLE_CLEANUP_CONF), ScratchDir(spark) as scratch:
        yield scratch


def text_digest(text: Column | str) -> Column:
    """Return a 128-bit hash of the text, treating null as an empty string."""
    return F.unhex(F.substring(F.sha2(F.coalesce(text, F.lit("")), 256), 1, 32))


def row_key(id_col: str, content_col: str) -> Column:
    """Build a non-null join key that distinguishes rows with the same id but different content."""
    return F.struct(F.col(id_col).alias("id"), F.xxhash64(content_col).alias("content"))


def with_outputs(df: DataFrame, result: Column, outputs: Outputs) -> DataFrame:
    """Evaluate ``result`` once per row and add the columns that ``outputs`` derives from it."""
    temp_col = _unused_column_prefix(df)
    return (
        df.withColumn(temp_col, result)
        .withColumns(dict(outputs(F.col(temp_col))))
        .drop(temp_col)
    )


def join_outputs(
    df: DataFrame, key: Column, results_df: DataFrame, outputs: Outputs
) -> DataFrame:
    """Left-join ``df`` to ``results_df``, which has one row per ``key``, and add derived columns.

    ``outputs`` receives the matching row as a struct, or null if there is no match. If ``results_df``
    is an aggregate by ``key`` and no output column is used, Spark eliminates the join.
    """
    temp_col = _unused_column_prefix(df)
    left_key = f"{temp_col}wanted"
    right_key = f"{temp_col}offered"
    # The lookup table grows with the corpus, so it is never broadcast. A hash join avoids sorting
    # the text, and a separate key column avoids shuffling it unless the result needs it.
    lookup_df = results_df.select(
        F.col("key").alias(right_key), F.struct("*").alias(temp_col)
    )
    join_condition = F.col(left_key) == F.col(right_key)
    joined_df = df.withColumn(left_key, key).join(
        lookup_df.hint("shuffle_hash"), join_condition, "left"
    )
    return joined_df.withColumns(dict(outputs(F.col(temp_col)))).drop(
        left_key, right_key, temp_col
    )


def skew_aware_join(
    df: DataFrame, lookup_df: DataFrame, key: str, count_col: str
) -> DataFrame:
    """Inner-join ``df`` to a table with one row per ``key`` and its frequency in ``count_col``.

    A key is hot if it accounts for more than one in :data:`MAX_HOT_KEYS` of all occurrences, which
    bounds the number of hot keys. Hot keys use a broadcast join, so only the remaining rows are
    shuffled. Both inputs are scanned more than once.
    """
    total = lookup_df.agg(F.sum(count_col)).first()[0] or 0
    is_hot = F.col(count_col) > total // MAX_HOT_KEYS + 1
    hot_lookup_df = F.broadcast(lookup_df.filter(is_hot))
    cold_joined_df = df.join(hot_lookup_df, key, "left_anti").join(
        lookup_df.filter(~is_hot), key
    )
    return df.join(hot_lookup_df, key).union(cold_joined_df)


def reduce_over_blocks(
    df: DataFrame,
    side_df: DataFrame,
    row_size: Column,
    block_size: int,
    step: Callable[[DataFrame, DataFrame], DataFrame],
) -> DataFrame:
    """Apply ``step(df, block)`` sequentially for each block of the deduplicated ``side_df``.

    ``side_df`` is hash-partitioned into blocks whose total ``row_size`` is about ``block_size``,
    so each step can broadcast its block regardless of the size of ``side_df``.
    """
    n_blocks = (side_df.agg(F.sum(row_size)).first()[0] or 0) // block_size + 1
    block_id = F.pmod(F.xxhash64(*side_df.columns), n_blocks)
    df = step(df, side_df.filter(block_id == 0))
    if n_blocks > 1:
        state = LoopState(df)
        for i in range(1, n_blocks):
            state.advance(step(state.rows, side_df.filter(block_id == i)))
        df = state.rows
    return df


def find_connected_components(edges: DataFrame) -> DataFrame:
    """Return ``(node, component)`` for ``edges (a, b)``, labeling components by their minimum node."""
    labels = connected_components(edges)
    min_nodes = labels.groupBy("component").agg(F.min("node").alias("smallest"))
    return join_lookup(labels, min_nodes, ["component"]).selectExpr(
        "node", "smallest AS component"
    )


def with_component_columns(
    df: DataFrame, id_col: str, components: DataFrame
) -> DataFrame:
    """Add ``component_id`` and ``kept``. Rows with a null id have a null component and are kept."""

    def build_outputs(match: Column) -> dict[str, Column]:
        component = F.coalesce(match["component"], F.col(id_col))
        return {"component_id": component, "kept": component.eqNullSafe(F.col(id_col))}

    return join_outputs(
        df, F.col(id_col), components.withColumnRenamed("node", "key"), build_outputs
    )


def _unused_column_prefix(df: DataFrame) -> str:
    """Return a prefix that no column name in ``df`` starts with."""
    prefix = "found"
    while any(column.lower().startswith(prefix) for column in df.columns):
        prefix += "_"
    return prefix
