"""Skew-tolerant joins and deduplication by key."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def join_lookup(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join ``df`` to a lookup table that has one row, or a few, per key.

    The join is null-safe, so drop null keys from ``lookup_df`` if they should not match. The
    null-safe condition also makes Spark reshuffle ``lookup_df`` even if it was just aggregated on
    the same keys, which adaptive query execution needs in order to split a skewed key of ``df``
    across tasks. No join hint is set: Spark broadcasts ``lookup_df`` if it is small enough.
    """
    key_aliases = {key: f"_lookup_{key}" for key in keys}
    join_condition = " AND ".join(
        f"`{key}` <=> `{alias}`" for key, alias in key_aliases.items()
    )
    joined_df = df.join(
        lookup_df.withColumnsRenamed(key_aliases), F.expr(join_condition), how
    )
    return joined_df.drop(*key_aliases.values())


def semi_join(df: DataFrame, other: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the rows whose key occurs in ``other``, which may contain duplicate keys."""
    return join_lookup(df, other.select(*keys).distinct(), keys, "left_semi")


def anti_join(df: DataFrame, other: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the rows whose key does not occur in ``other``."""
    return join_lookup(df, other.select(*keys).distinct(), keys, "left_anti")


def split_by_bloom_filter(
    df: DataFrame, keys_df: DataFrame, num_words: int
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into rows that may match a key in ``keys_df`` and rows that definitely do not.

    The key hashes are broadcast as a bitmap of ``num_words`` 64-bit words, so ``df`` is not
    shuffled. More keys raise the false positive rate but do not enlarge the bitmap.
    """
    keys = (F.col(key).try_cast(df.schema[key].dataType) for key in keys_df.columns)
    bit_index = F.pmod(F.xxhash64(*keys), 64 * num_words)
    word = F.shiftright(bit_index, 6)
    bit = (bit_index % 64).cast("int")
    mask = F.call_function("shiftleft", F.lit(1).cast("bigint"), bit)
    bitmap = keys_df.groupBy(word.alias("_word")).agg(F.bit_or(mask).alias("_bits"))
    joined_df = df.join(F.broadcast(bitmap), word == F.col("_word"), "left")
    may_match = F.bit_get("_bits", bit).eqNullSafe(1)
    return joined_df.filter(may_match).select(*df.columns), joined_df.filter(
        ~may_match
    ).select(*df.columns)


def with_min_as_of(
    df: DataFrame,
    history_df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    as_of_col: str,
    overall_min_col: str | None = None,
) -> DataFrame:
    """Add the minimum ``value_col`` in ``history_df`` for each row's key, as of ``as_of_col``.

    A history record is effective from its ``since`` onwards, or always if that is null. The records
    that lower a key's running minimum are first collected into one array, so the join does not fan
    out. If ``overall_min_col`` is given, the same join adds the all-time minimum under that name.
    """
    preceding = (
        Window.partitionBy(*keys)
        .orderBy("since")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    running_mins = (
        history_df.dropna(subset=list(keys))
        .groupBy(*keys, "since")
        .agg(F.min(value_col).alias("lowest"))
        .withColumn("lowest_before", F.min("lowest").over(preceding))
        .filter("lowest_before IS NULL OR lowest < lowest_before")
        .groupBy(*keys)
        .agg(F.collect_list(F.struct("since", "lowest")).alias("_steps"))
    )
    effective_values = f"filter(_steps, step -> step.since IS NULL OR step.since <= `{as_of_col}`).lowest"
    joined_df = join_lookup(df, running_mins, keys).withColumn(
        value_col, F.array_min(F.expr(effective_values))
    )
    if overall_min_col:
        joined_df = joined_df.withColumn(overall_min_col, F.array_min("_steps.lowest"))
    return joined_df.drop("_steps")


def first_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str | Column],
    *extra_aggs: Column,
) -> DataFrame:
    """Return the first row per key in ascending ``order_by``, along with any ``extra_aggs``.

    Uses an aggregation instead of a window, so each task shuffles only one row per key, however
    many duplicates it reads.
    """
    return _select_per_key(F.min_by, df, keys, order_by, extra_aggs)


def last_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str | Column],
    *extra_aggs: Column,
) -> DataFrame:
    """Return the last row per key; otherwise the same as :func:`first_per_key`."""
    return _select_per_key(F.max_by, df, keys, order_by, extra_aggs)


def _select_per_key(
    agg_func: Callable[[Column, Column], Column],
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str | Column],
    extra_aggs: Sequence[Column],
) -> DataFrame:
    value_cols = ", ".join(f"`{name}`" for name in df.columns if name not in keys)
    selected_row = agg_func(F.expr(f"struct({value_cols})"), F.struct(*order_by)).alias(
        "_picked"
    )
    return (
        df.groupBy(*keys)
        .agg(selected_row, *extra_aggs)
        .select("*", "_picked.*")
        .drop("_picked")
    )
