"""Idempotent keyed writes that rewrite only the partitions containing changed rows.

The batch is evaluated more than once, so materialize it first if it is expensive to compute.
"""

from __future__ import annotations

from collections.abc import Collection, Iterator, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from courtledger.operators.keyed import (
    first_per_key,
    join_lookup,
    anti_join,
    split_by_bloom_filter,
)
from courtledger.schemas import conform_to_schema
from courtledger.storage.cells import CELL, CellPartitioner
from courtledger.storage.scratch import ScratchDir
from courtledger.storage.table import Table

# Maximum number of keys to broadcast when finding the rows to replace (tens of megabytes).
MAX_BROADCAST_KEYS = 1_000_000
# Number of ids per batch that use point lookups. The rest use a range scan.
PROBED_IDS = 512

_ID_BUCKETS = 65_536
# Ids above this leave no room to continue the sequence, and generated ids will never reach them.
_ID_CEILING = 2**63 - 2**56


def read_candidate_rows(
    table: Table, batch_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Read the stored rows that may match the batch, pruning by partition or else by id."""
    if table.dated_by in keys:
        return table.read(table.partitions_of(batch_df))
    if table.columns[keys[0]] != "bigint":
        return table.read()
    return reduce(
        DataFrame.union,
        map(table.read().where, _build_id_range_filters(batch_df, keys[0])),
    )


def filter_new_rows(
    table: Table, batch_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the rows of ``batch_df`` whose key is not in the table, using null-safe equality."""
    if not table.partitions():
        return batch_df
    return anti_join(batch_df, read_candidate_rows(table, batch_df, keys), keys)


def filter_by_keys(stored_df: DataFrame, wanted: DataFrame) -> DataFrame:
    """Semi-join ``stored_df`` to the distinct keys in ``wanted``, shuffling few unmatched rows."""
    if wanted.count() <= MAX_BROADCAST_KEYS:
        return join_lookup(stored_df, F.broadcast(wanted), wanted.columns, "left_semi")
    candidates_df, _ = split_by_bloom_filter(stored_df, wanted, MAX_BROADCAST_KEYS)
    return join_lookup(candidates_df, wanted, wanted.columns, "left_semi")


def find_partitions_with_keys(
    table: Table, batch_df: DataFrame, keys: Sequence[str]
) -> set[str]:
    """Return the partitions that contain keys from ``batch_df``, reading only keys and dates.

    ``batch_df`` must have one row per key.
    """
    if not table.partitions():
        return set()
    stored_df = read_candidate_rows(table, batch_df, keys)
    keys_df = batch_df.select(*keys)
    if table.dated_by in keys:
        return table.partitions_of(join_lookup(stored_df, keys_df, keys, "left_semi"))
    # Without a date key this may scan the whole table, and a plain join would sort all its keys.
    return table.partitions_of(filter_by_keys(stored_df, keys_df))


def insert_if_absent(
    table: Table,
    batch_df: DataFrame,
    keys: Sequence[str],
    first_by: Sequence[str] = (),
    cells: CellPartitioner | None = None,
) -> DataFrame:
    """Append the rows with new keys and return them. Existing rows are never modified.

    If the batch may contain duplicate keys, pass ``first_by`` to keep the first row in that order.
    A batch already partitioned by ``cells`` is written as is, unless key comparison reshuffles it.
    """
    if first_by:
        batch_df = first_per_key(batch_df, keys, first_by)
    new_df = filter_new_rows(table, batch_df, keys)
    if cells and not first_by and not table.partitions():
        return table.swap(cells.stage(new_df), partitions=())
    return table.append(new_df)


def upsert(
    table: Table,
    batch_df: DataFrame,
    keys: Sequence[str],
    partitions: Collection[str] | None = None,
) -> None:
    """Insert or replace whole rows, one per key. A row whose date changes moves partition.

    If the ``partitions`` containing the existing rows are known, pass them to skip the lookup.
    """
    if partitions is None:
        partitions = find_partitions_with_keys(table, batch_df, keys)
    replace_keys(table, batch_df.select(*keys), batch_df, partitions)


def replace_keys(
    table: Table,
    delete_keys_df: DataFrame,
    insert_df: DataFrame,
    partitions: Collection[str],
) -> None:
    """Delete the distinct keys in ``delete_keys_df`` from ``partitions`` and add ``insert_df``.

    Retained rows are rewritten without a shuffle. If there are too many keys to broadcast, a Bloom
    filter is broadcast instead, and only the possible matches are shuffled.
    """
    stored_df = table.read(partitions)
    keys = delete_keys_df.columns
    if delete_keys_df.count() <= MAX_BROADCAST_KEYS:
        retained_df = join_lookup(
            stored_df, F.broadcast(delete_keys_df), keys, "left_anti"
        )
        table.replace(insert_df, partitions, carried=retained_df)
    else:
        candidates_df, retained_df = split_by_bloom_filter(
            stored_df, delete_keys_df, MAX_BROADCAST_KEYS
        )
        false_positives_df = join_lookup(
            candidates_df, delete_keys_df, keys, "left_anti"
        )
        table.replace(
            false_positives_df.union(conform_to_schema(insert_df, table.columns)),
            partitions,
            carried=retained_df,
        )


def update_by_key(table: Table, updates_df: DataFrame, keys: Sequence[str]) -> None:
    """Overwrite the columns present in ``updates_df``, including with nulls; never insert rows.

    ``updates_df`` must have one row per key.
    """
    update_columns = [name for name in updates_df.columns if name not in keys]
    with ScratchDir(table.spark) as scratch:
        updates_df = scratch.pin(updates_df)
        partitions = find_partitions_with_keys(table, updates_df, keys)
        lookup_df = updates_df.select(*keys, F.struct(*update_columns).alias("_new"))
        update_exprs = {
            name: F.expr(f"IF(_new IS NULL, `{name}`, _new.`{name}`)")
            for name in update_columns
        }
        # Co-partition the updates by cell so the wider stored rows are shuffled only once.
        stored_df = table.read(partitions)
        cells = CellPartitioner.of(table, stored_df, keys[0])
        key_cells_df = cells.mark(stored_df).select(*keys, CELL).distinct()
        cell_updates_df = join_lookup(key_cells_df, lookup_df, keys, "inner")
        updated_df = cells.join(
            cells.deal(stored_df), cell_updates_df, keys, "left"
        ).withColumns(update_exprs)
        table.swap(cells.stage(updated_df), partitions)


def get_max_id(table: Table, id_column: str, at_least: int = 0) -> int:
    """Return the table's maximum id, skipping files whose ids are all below ``at_least``."""
    segments = table.parts()
    scans = [table.read()] if segments else []
    if table.dated_by is None and len(segments) > 1:
        # The latest append most likely has the maximum id, which lets the other files be skipped.
        scans.insert(0, table.read_located(segments[-1:]))
    for df in scans:
        in_range_df = df.filter(F.col(id_column).between(at_least, _ID_CEILING))
        at_least = in_range_df.agg(
            F.greatest(F.max(id_column), F.lit(at_least))
        ).first()[0]
    return at_least


def with_new_ids(
    df: DataFrame, id_column: str, keys: Sequence[str], after: int
) -> DataFrame:
    """Assign unique, deterministic ids greater than ``after`` to rows with distinct ``keys``.

    Rows are hashed into n buckets that are numbered in parallel, each taking every n-th id.
    """
    bucket = F.pmod(F.xxhash64(*keys), _ID_BUCKETS)
    row_number = (
        F.row_number().over(Window.partitionBy(bucket).orderBy(*keys)).cast("bigint")
    )
    return df.withColumn(
        id_column, (row_number - 1) * _ID_BUCKETS + bucket + (after + 1)
    )


def _build_id_range_filters(batch_df: DataFrame, id_column: str) -> Iterator[Column]:
    """Yield disjoint predicates that cover every id in ``batch_df`` and allow row group skipping.

    Ids increase over time and most changes are recent, so the lowest ids are the outliers. Those
    use point lookups against the Bloom filters. Any remaining ids use a range predicate against
    min/max statistics. Parquet does not combine the two, so each predicate needs its own scan.
    """
    id_col = F.col(id_column)
    lowest_ids = [
        row[0]
        for row in batch_df.select(id_col)
        .distinct()
        .orderBy(id_col)
        .take(PROBED_IDS + 2)
    ]
    non_null_ids = [value for value in lowest_ids if value is not None]
    in_list = ", ".join(f"{value}L" for value in non_null_ids[:PROBED_IDS])
    yield F.expr(f"`{id_column}` IN ({in_list})") if in_list else F.lit(False)
    if len(non_null_ids) > PROBED_IDS:
        yield id_col.between(
            non_null_ids[PROBED_IDS], batch_df.agg(F.max(id_col)).first()[0]
        )
    if None in lowest_ids:
        yield id_col.isNull()
