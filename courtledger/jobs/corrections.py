"""Apply typed corrections to the stored box scores.

Each stored row tracks the last correction applied to it, so stale or duplicate corrections are
no-ops regardless of batch order. Rows are written with their player id and derived stats, and
their games are queued for :func:`courtledger.jobs.ratings.refresh_ratings`.
"""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courtledger.jobs.ingest import record_missing_players
from courtledger.jobs.ratings import queue_ratings_refresh
from courtledger.operators.keyed import (
    first_per_key,
    semi_join,
    anti_join,
    last_per_key,
)
from courtledger.operators.ordering import Ordering
from courtledger.schemas import COUNTS, LINE
from courtledger.session import run_in_parallel
from courtledger.stats.derived import with_derived_stats
from courtledger.stats.identity import link_by_name, link_lines, row_id
from courtledger.storage.scratch import ScratchDir
from courtledger.storage.writes import (
    find_partitions_with_keys,
    filter_by_keys,
    upsert,
    read_candidate_rows,
)
from courtledger.warehouse import Warehouse

UPDATE_ORDER_COLUMNS = ("issued_at", "update_id")


def insert_missing_rows(updates: DataFrame, warehouse: Warehouse) -> None:
    """Insert the earliest version of each new id, leaving existing rows unchanged."""
    table = warehouse.box_scores
    with ScratchDir(warehouse.spark) as scratch:
        earliest_df = scratch.pin(first_per_key(updates, ["id"], UPDATE_ORDER_COLUMNS))
        existing_df = read_candidate_rows(table, earliest_df, ["id"]).join(
            earliest_df, "id", "left_semi"
        )
        new_df = scratch.pin(
            link_lines(
                earliest_df.join(existing_df, "id", "left_anti"),
                warehouse.roster.read(),
            )
        )
        run_in_parallel(
            table.spark,
            lambda: queue_ratings_refresh(new_df, warehouse),
            lambda: record_missing_players(
                new_df, "player_name", warehouse.missing_players(table)
            ),
        )
        inserts_df = new_df.selectExpr(
            "*", "issued_at AS loaded_at", "'inserted' AS change_type"
        )
        table.append(with_derived_stats(inserts_df))


def correct_counts(updates: DataFrame, warehouse: Warehouse) -> None:
    """Update the counts of existing rows from their latest version, without inserting rows."""
    _apply_latest_updates(updates, warehouse, COUNTS, whole_rows=False)


def merge_corrections(updates: DataFrame, warehouse: Warehouse) -> None:
    """Upsert whole rows, using the latest version of each id."""
    _apply_latest_updates(updates, warehouse, LINE, whole_rows=True)


def write_version_history(
    box_scores: DataFrame, updates: DataFrame, warehouse: Warehouse
) -> None:
    """Write every distinct version of each row with its validity period (SCD Type 2).

    Only corrected ids are sorted; all others have just their stored version.
    """
    line_struct = f"struct({', '.join(LINE)}) AS line"
    stored_df = box_scores.selectExpr("id", "loaded_at AS valid_from", line_struct)
    updates_df = updates.selectExpr(
        "id", "issued_at AS valid_from", line_struct, *UPDATE_ORDER_COLUMNS
    ).distinct()
    # The stored row has a null issued_at, so it sorts first.
    ordering = Ordering(["id"], UPDATE_ORDER_COLUMNS)
    change_flag = {
        "differs": ~F.col("line").eqNullSafe(F.lag("line").over(ordering.window))
    }
    with ScratchDir(warehouse.spark) as scratch:
        corrected_df = semi_join(stored_df, updates, ["id"])
        events_df = scratch.pin(
            updates_df.unionByName(corrected_df, allowMissingColumns=True)
        )
        changes_df = ordering.look_back(
            ordering.sliced(events_df), 1, change_flag
        ).filter("differs")
        versions_df = scratch.pin(
            ordering.running_total(changes_df, "version_no", F.lit(1))
        )
        valid_to_df = versions_df.selectExpr(
            "id", "version_no - 1 AS version_no", "valid_from AS valid_to"
        )
        uncorrected_df = anti_join(stored_df, events_df, ["id"]).withColumn(
            "version_no", F.lit(1)
        )
        warehouse.box_score_history.replace(
            versions_df.join(valid_to_df, ["id", "version_no"], "left")
            .unionByName(uncorrected_df, allowMissingColumns=True)
            .select("*", "line.*")
        )


def _apply_latest_updates(
    updates: DataFrame, warehouse: Warehouse, columns: Collection[str], whole_rows: bool
) -> None:
    """Write ``columns`` from each id's latest update, and recompute the derived columns."""
    table = warehouse.box_scores
    with ScratchDir(warehouse.spark) as scratch:
        latest_df = scratch.pin(last_per_key(updates, ["id"], UPDATE_ORDER_COLUMNS))
        stored_df = table.read(find_partitions_with_keys(table, latest_df, ["id"]))
        old_df = filter_by_keys(stored_df, latest_df.select("id")).selectExpr(
            "id", "struct(*) AS old"
        )
        joined_df = latest_df.join(old_df, "id", "left" if whole_rows else "inner")
        # Keep the existing player_id unless the row is new, its name changed, or the id is null.
        player_id_expr = (
            "nvl(IF(player_name <=> old.player_name, old.player_id, NULL), player_id)"
        )
        changed_df = link_by_name(
            _build_changed_rows(joined_df, columns, whole_rows), warehouse.roster.read()
        )
        changed_df = scratch.pin(
            changed_df.withColumn("player_id", F.expr(player_id_expr))
        )
        old_games_df = changed_df.filter("old IS NOT NULL").select(
            "old.team", "old.game_date"
        )
        partitions, *_ = run_in_parallel(
            table.spark,
            lambda: table.partitions_of(old_games_df),
            lambda: queue_ratings_refresh(
                old_games_df.union(changed_df.select("team", "game_date")), warehouse
            ),
            lambda: record_missing_players(
                changed_df, "player_name", warehouse.missing_players(table)
            ),
        )
        upserts_df = with_derived_stats(changed_df).withColumn("row_id", row_id())
        upsert(table, upserts_df, ["id"], partitions)


def _build_changed_rows(
    joined_df: DataFrame, columns: Collection[str], whole_rows: bool
) -> DataFrame:
    """Build the rows to write from updates joined to their stored row, if any, as ``old``.

    An update that was applied only to the counts can still be reapplied to the whole row.
    """
    values_match = " AND ".join(f"{name} <=> old.{name}" for name in columns)
    is_replay = "update_id <=> old.update_id"
    is_unchanged = f"old IS NOT NULL AND {values_match} AND NOT ({is_replay} AND old.change_type != 'unchanged')"
    loaded_at = (
        f"IF({is_unchanged}, old.loaded_at, issued_at)"
        if whole_rows
        else "old.loaded_at"
    )
    is_newer = "old.update_id IS NULL OR (issued_at, update_id) > (old.issued_at, old.update_id)"
    is_partially_applied = (
        f"{is_replay} AND NOT ({values_match} AND {loaded_at} <=> old.loaded_at)"
    )
    return joined_df.filter(f"{is_newer} OR {is_partially_applied}").selectExpr(
        "id",
        "old",
        "old.feed",
        "old.file_id",
        "old.loaded_player_id",
        *UPDATE_ORDER_COLUMNS,
        *(name if name in columns else f"old.{name}" for name in LINE),
        f"{loaded_at} AS loaded_at",
        f"CASE WHEN old IS NULL THEN 'inserted' WHEN {is_unchanged} THEN 'unchanged'"
        " ELSE 'updated' END AS change_type",
    )
