"""Load nightly and archived reports into the box scores table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courtledger.jobs.ratings import queue_ratings_refresh
from courtledger.operators.keyed import first_per_key
from courtledger.schemas import COUNTS, PLAYER_GAME
from courtledger.session import run_in_parallel
from courtledger.sources import reports
from courtledger.sources.reports import Feed
from courtledger.stats.derived import with_derived_stats
from courtledger.stats.identity import (
    UNMATCHED_ID,
    Linker,
    link_lines,
    make_cell_linker,
)
from courtledger.storage.cells import CellPartitioner
from courtledger.storage.scratch import ScratchDir
from courtledger.storage.table import Table
from courtledger.storage.writes import (
    get_max_id,
    insert_if_absent,
    filter_new_rows,
    with_new_ids,
)
from courtledger.warehouse import Warehouse

# Corrections can insert rows with their own ids, so ids for report rows start far above them.
LOADED_IDS_START = 2**48


def ingest_box_scores(
    files_df: DataFrame,
    roster_df: DataFrame,
    warehouse: Warehouse,
    feed: Feed = reports.NIGHTLY,
    linker: Linker = link_lines,
) -> DataFrame:
    """Insert the player-games in ``files_df`` that are not stored yet, and return those rows.

    Duplicate player-games keep their first delivery. Unparseable lines are quarantined. Players
    missing from the roster are still loaded, so that team totals stay complete.
    """
    with ScratchDir(warehouse.spark) as scratch:
        lines_df = scratch.pin(reports.data_lines(files_df, feed))
        inserted_df, _ = run_in_parallel(
            warehouse.spark,
            lambda: store_box_score_lines(lines_df, roster_df, warehouse, feed, linker),
            lambda: quarantine(reports.rejected_lines(lines_df, feed), warehouse),
        )
    return inserted_df


def store_box_score_lines(
    lines_df: DataFrame,
    roster_df: DataFrame,
    warehouse: Warehouse,
    feed: Feed,
    linker: Linker = link_lines,
) -> DataFrame:
    """Append the new player-games from a feed's data lines, and return them.

    The box scores are written last, so a retry after an earlier failure finds the same new rows.
    The preceding writes are idempotent.
    """
    table = warehouse.box_scores
    with ScratchDir(warehouse.spark) as scratch:
        deduplicated_df = first_per_key(
            reports.box_score_lines(lines_df), PLAYER_GAME, feed.line_order
        )
        new_df = scratch.pin(
            linker(filter_new_rows(table, deduplicated_df, PLAYER_GAME), roster_df)
        )
        max_id, *_ = run_in_parallel(
            warehouse.spark,
            lambda: get_max_id(table, "id", at_least=LOADED_IDS_START),
            lambda: record_missing_players(
                new_df, "player_name", warehouse.missing_players(table)
            ),
            lambda: queue_ratings_refresh(new_df, warehouse),
        )
        with_ids_df = with_new_ids(new_df, "id", PLAYER_GAME, after=max_id)
        lineage_columns = {"loaded_at": F.col("received_at"), "feed": F.lit(feed.name)}
        return table.append(
            with_derived_stats(with_ids_df).withColumns(lineage_columns)
        )


def append_linked_lines(
    lines_df: DataFrame, roster_df: DataFrame, table: Table, with_ratios: bool = False
) -> None:
    """Append typed box-score rows with their player id, ``row_id`` and optional derived stats."""
    partitioner = CellPartitioner.of(table, lines_df, "team")
    linked_df = link_lines(
        partitioner.deal(lines_df, COUNTS),
        roster_df,
        make_cell_linker(partitioner, lines_df),
    )
    table.swap(
        partitioner.stage(with_derived_stats(linked_df) if with_ratios else linked_df),
        partitions=(),
    )


def quarantine(rejected_df: DataFrame, warehouse: Warehouse) -> None:
    """Insert rejected report lines into the rejects table, skipping those already stored."""
    insert_if_absent(
        warehouse.report_rejects,
        rejected_df,
        ["source_id", "page_no", "line_no", "feed"],
    )


def record_missing_players(
    linked_df: DataFrame, name_column: str, table: Table
) -> None:
    """Record the distinct names missing from the roster, so that they can be added manually."""
    unmatched_df = linked_df.filter(F.col("player_id") == UNMATCHED_ID).select(
        F.col(name_column).alias("player_name")
    )
    insert_if_absent(table, unmatched_df.dropna().distinct(), ["player_name"])
