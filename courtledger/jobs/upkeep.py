"""Full-table maintenance: backfill, deduplicate and audit the box scores, and repartition tables."""

from __future__ import annotations

from pyspark.sql import DataFrame

from courtledger.stats.derived import with_derived_stats
from courtledger.stats.quality import deduplicate_player_games, failing_lines
from courtledger.warehouse import Warehouse


def backfill_derived_stats(box_scores: DataFrame, warehouse: Warehouse) -> None:
    """Overwrite the stored box scores with ``box_scores`` and their derived ratios.

    ``box_scores`` may be read from the table being overwritten.
    """
    warehouse.box_scores.replace(with_derived_stats(box_scores))


def deduplicate(box_scores: DataFrame, warehouse: Warehouse) -> None:
    """Write one line per player-game, recording the number of copies and whether they differed."""
    warehouse.player_games.replace(deduplicate_player_games(box_scores))


def audit(box_scores: DataFrame, warehouse: Warehouse) -> None:
    """Validate box-score arithmetic and write failing and clean lines to separate tables."""
    warehouse.failing_box_scores.replace(failing_lines(box_scores))
    invalid_lines = warehouse.failing_box_scores.read()
    warehouse.clean_box_scores.replace(
        box_scores.join(invalid_lines, "id", "left_anti")
    )


def repartition(warehouse: Warehouse) -> list[str]:
    """Repartition every table to the period, buckets and split configured on ``warehouse``.

    Use this to add buckets to a registry that has outgrown them. No other job may run concurrently.
    If interrupted, each table is left intact in its old or new layout, and a rerun finishes the rest.
    Returns the names of the tables that changed.
    """
    return [
        name
        for name in warehouse.table_names()
        if getattr(warehouse, name).repartition()
    ]
