"""Maintain each league's season and playoff totals from its latest cumulative report."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courtledger.jobs.ingest import record_missing_players, quarantine
from courtledger.operators.keyed import join_lookup, anti_join
from courtledger.schemas import PLAYOFFS, REGULAR
from courtledger.session import run_in_parallel
from courtledger.sources import layouts, reports
from courtledger.sources.layouts import Layout
from courtledger.stats.identity import link_by_name, link_with_fallback
from courtledger.storage.scratch import ScratchDir
from courtledger.storage.table import Table
from courtledger.warehouse import Warehouse


@dataclass(frozen=True)
class SnapshotConfig:
    """Target table, layout and name-linking function for one phase of the cumulative feed."""

    phase: str
    target: str
    layout: Layout
    link: Callable[[DataFrame, DataFrame, str], DataFrame]

    def table(self, warehouse: Warehouse) -> Table:
        """Return the table that stores this phase's totals."""
        return getattr(warehouse, self.target)


SEASON_SNAPSHOT = SnapshotConfig(
    REGULAR, "season_totals", layouts.SEASON_TOTALS, link_with_fallback
)
PLAYOFF_SNAPSHOT = SnapshotConfig(
    PLAYOFFS, "playoff_totals", layouts.PLAYOFF_TOTALS, link_by_name
)


def refresh_totals(
    files: DataFrame,
    roster: DataFrame,
    warehouse: Warehouse,
    snapshots: Sequence[SnapshotConfig] = (SEASON_SNAPSHOT, PLAYOFF_SNAPSHOT),
) -> None:
    """Replace a league's totals for a phase when ``files`` contain a newer report for that phase.

    Reports that are older, empty or missing the phase replace nothing, so the refresh is idempotent
    and files may arrive in any order.
    """
    phase_filter = F.col("phase").isin([snapshot.phase for snapshot in snapshots])
    with ScratchDir(warehouse.spark) as scratch:
        lines = scratch.pin(
            reports.data_lines(files, reports.TOTALS).filter(phase_filter)
        )
        run_in_parallel(
            warehouse.spark,
            lambda: quarantine(
                reports.rejected_lines(lines, reports.TOTALS), warehouse
            ),
            *(
                partial(store_total_lines, lines, roster, warehouse, config)
                for config in snapshots
            ),
        )


def store_total_lines(
    lines: DataFrame, roster: DataFrame, warehouse: Warehouse, snapshot: SnapshotConfig
) -> None:
    """Replace the totals of each league that has a newer report in ``lines``.

    Only those reports are parsed, and only the buckets of those leagues are rewritten.
    """
    table = snapshot.table(warehouse)
    valid_lines = lines.filter(
        F.col("reason").isNull() & (F.col("phase") == snapshot.phase)
    )
    valid_lines = valid_lines.withColumnsRenamed(
        {"file_id": "report_id", "received_at": "fetched_at"}
    )
    stored_totals = table.read(
        table.partitions_of(valid_lines) if table.exists() else ()
    )
    with ScratchDir(warehouse.spark) as scratch:
        newer_reports = scratch.pin(
            _get_latest_reports(valid_lines, "offered")
            .join(_get_latest_reports(stored_totals, "held"), "league_id", "left")
            .filter("held IS NULL OR offered > held")
            .select("league_id", "offered.report_id")
        )
        buckets = table.partitions_of(newer_reports)
        if table.exists() and not buckets:
            return
        latest_lines = join_lookup(
            valid_lines, newer_reports, ["report_id", "league_id"], "left_semi"
        )
        name_col = snapshot.layout.name_field
        linked_totals = scratch.pin(
            snapshot.link(
                reports.accepted(latest_lines, snapshot.layout), roster, name_col
            )
        )
        record_missing_players(
            linked_totals, name_col, warehouse.missing_players(table)
        )
        unchanged_totals = anti_join(table.read(buckets), newer_reports, ["league_id"])
        table.replace(
            unchanged_totals.unionByName(linked_totals.select(*table.columns)), buckets
        )


def read_current_totals(warehouse: Warehouse) -> DataFrame:
    """Return the main stats from the stored season and playoff totals in a common schema."""
    columns_by_snapshot = {
        SEASON_SNAPSHOT: ("name_team", "games_played", "tot_min", "tot_pts"),
        PLAYOFF_SNAPSHOT: ("name", "gms", "minutes", "pts"),
    }
    season_totals, playoff_totals = (
        snapshot.table(warehouse)
        .read()
        .selectExpr(
            "league_id",
            f"'{snapshot.phase}' AS phase",
            "report_id",
            "page_no",
            "line_no",
            "team",
            f"{name_col} AS player_name",
            "player_id",
            f"{games_col} AS games",
            f"{minutes_col} AS minutes",
            f"{points_col} AS points",
        )
        for snapshot, (
            name_col,
            games_col,
            minutes_col,
            points_col,
        ) in columns_by_snapshot.items()
    )
    return season_totals.unionByName(playoff_totals)


def _get_latest_reports(lines: DataFrame, output_col: str) -> DataFrame:
    return lines.groupBy("league_id").agg(
        F.max(F.struct("fetched_at", "report_id")).alias(output_col)
    )
