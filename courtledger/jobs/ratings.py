"""Write the ratings table and keep it in sync with the box scores.

A job that is about to change box scores first queues their games with
:func:`queue_ratings_refresh`, and :func:`refresh_ratings` clears the queue only after it has
recomputed their ratings. The next refresh therefore recovers from a failure at any point in between.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courtledger.operators.keyed import semi_join, join_lookup
from courtledger.stats.games import FormulaMode
from courtledger.stats.ratings import (
    DEFENSIVE_COLUMNS,
    LINE_LABELS,
    OFFENSIVE_COLUMNS,
    advanced_stats,
)
from courtledger.storage.cells import CellPartitioner
from courtledger.storage.scratch import ScratchDir
from courtledger.storage.table import PartitionSegment, Table
from courtledger.storage.writes import (
    insert_if_absent,
    find_partitions_with_keys,
    replace_keys,
    filter_by_keys,
    update_by_key,
)
from courtledger.warehouse import Warehouse

_TEAM_DATE_KEYS = ["team", "game_date"]


def ratings_table(
    warehouse: Warehouse, formula_mode: FormulaMode = FormulaMode.HOUSE
) -> Table:
    """Return the ratings table for a formula mode. Each mode has its own, so results never mix."""
    is_house = FormulaMode(formula_mode) is FormulaMode.HOUSE
    return warehouse.advanced_stats if is_house else warehouse.advanced_stats_standard


def rebuild_ratings(
    box_scores: DataFrame,
    warehouse: Warehouse,
    formula_mode: FormulaMode = FormulaMode.HOUSE,
) -> DataFrame:
    """Overwrite the ratings table with the ratings of ``box_scores`` and return its contents."""
    table = ratings_table(warehouse, formula_mode)
    table.swap(stage_ratings(box_scores, table, formula_mode))
    return table.read()


def stage_ratings(
    box_scores: DataFrame, table: Table, formula_mode: FormulaMode = FormulaMode.HOUSE
) -> list[PartitionSegment]:
    """Stage the ratings of all ``box_scores``, computing each row in the task that writes it."""
    partitioner = CellPartitioner.of(table, box_scores, "team")
    return partitioner.stage(advanced_stats(box_scores, formula_mode, partitioner))


def insert_defensive_ratings(
    box_scores: DataFrame,
    warehouse: Warehouse,
    formula_mode: FormulaMode = FormulaMode.HOUSE,
) -> None:
    """Insert defensive ratings for lines not yet in the table, leaving existing rows unchanged."""
    table = ratings_table(warehouse, formula_mode)
    partitioner = CellPartitioner.of(table, box_scores, "team")
    defensive_ratings = advanced_stats(box_scores, formula_mode, partitioner).select(
        *LINE_LABELS, *DEFENSIVE_COLUMNS
    )
    with partitioner.in_place():
        insert_if_absent(table, defensive_ratings, ["id"], cells=partitioner)


def update_offensive_ratings(
    box_scores: DataFrame,
    warehouse: Warehouse,
    formula_mode: FormulaMode = FormulaMode.HOUSE,
) -> None:
    """Update the offensive ratings of lines that already exist in the ratings table."""
    table = ratings_table(warehouse, formula_mode)
    partitioner = CellPartitioner.of(table, box_scores, "team")
    offensive_ratings = advanced_stats(box_scores, formula_mode, partitioner).select(
        "id", *OFFENSIVE_COLUMNS
    )
    with partitioner.in_place():
        update_by_key(table, offensive_ratings, ["id"])


def queue_ratings_refresh(lines: DataFrame, warehouse: Warehouse) -> None:
    """Queue the team-date keys of ``lines`` for the next refresh, if any ratings table exists."""
    if any(
        ratings_table(warehouse, formula_mode).exists() for formula_mode in FormulaMode
    ):
        warehouse.unrated_games.append(
            lines.select(_TEAM_DATE_KEYS).dropna().distinct()
        )


def refresh_ratings(warehouse: Warehouse) -> None:
    """Recompute the ratings of the queued games from the stored box scores.

    If the house ratings table is missing, it is built from the full history. The standard ratings
    table is refreshed only if it exists.
    """
    queue = warehouse.unrated_games
    existing_modes = [
        formula_mode
        for formula_mode in FormulaMode
        if ratings_table(warehouse, formula_mode).exists()
    ]
    if FormulaMode.HOUSE not in existing_modes:
        rebuild_ratings(warehouse.box_scores.read(), warehouse)
    if not queue.partitions():
        return
    changed_keys = queue.read()
    box_scores = warehouse.box_scores.read(
        warehouse.box_scores.partitions_of(changed_keys)
    )
    with ScratchDir(warehouse.spark) as scratch:
        refresh_scope = scratch.pin(_get_refresh_scope(changed_keys, box_scores))
        stale_keys = refresh_scope.filter("is_stale").select(_TEAM_DATE_KEYS)
        lines = filter_by_keys(box_scores, refresh_scope.select(_TEAM_DATE_KEYS))
        for formula_mode in existing_modes:
            table = ratings_table(warehouse, formula_mode)
            new_ratings = join_lookup(
                advanced_stats(lines, formula_mode),
                stale_keys,
                _TEAM_DATE_KEYS,
                "left_semi",
            )
            replace_keys(
                table,
                stale_keys,
                new_ratings,
                find_partitions_with_keys(table, stale_keys, _TEAM_DATE_KEYS),
            )
    queue.clear()


def _get_refresh_scope(changed_keys: DataFrame, box_scores: DataFrame) -> DataFrame:
    """Return the team-date keys a refresh must read, flagging those whose ratings are stale.

    A change invalidates the ratings of the team itself and of every team that lists it as an
    opponent on that date. Recomputing those also requires the lines of their other opponents.
    """
    matchups = box_scores.select("team", "opponent", "game_date").dropna().distinct()
    opponent_keys = changed_keys.withColumnRenamed("team", "opponent")
    affected_matchups = semi_join(matchups, opponent_keys, ["opponent", "game_date"])
    stale_keys = changed_keys.unionByName(affected_matchups.select(_TEAM_DATE_KEYS))
    dependency_keys = semi_join(matchups, stale_keys, _TEAM_DATE_KEYS).selectExpr(
        "opponent AS team", "game_date"
    )
    return (
        stale_keys.withColumn("is_stale", F.lit(True))
        .unionByName(dependency_keys.withColumn("is_stale", F.lit(False)))
        .groupBy(_TEAM_DATE_KEYS)
        .agg(F.max("is_stale").alias("is_stale"))
    )
