"""Definitions of all tables that the jobs maintain under one root directory."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import SparkSession

from courtledger import schemas
from courtledger.schemas import Columns, columns_of_type
from courtledger.sources import layouts, mappings
from courtledger.sources.csv_files import mapped_columns
from courtledger.stats.derived import DERIVED
from courtledger.stats.ratings import DEFENSIVE_COLUMNS, LINE_LABELS, OFFENSIVE_COLUMNS
from courtledger.storage.clustered import ClusteredTable
from courtledger.storage.table import Table

STORED_BOX_SCORES: Columns = {
    **schemas.BOX_SCORES,
    "player_id": "bigint",
    "row_id": "string",
    **DERIVED,
    # The line's source report, and the player id matched from the roster at load time.
    "feed": "string",
    "file_id": "bigint",
    "loaded_player_id": "bigint",
    # The latest correction applied to the line, and its change type.
    "update_id": "bigint",
    "issued_at": "timestamp",
    "change_type": "string",
}
RATINGS: Columns = {
    **{name: schemas.BOX_SCORES[name] for name in LINE_LABELS},
    **columns_of_type("double", *DEFENSIVE_COLUMNS, *OFFENSIVE_COLUMNS),
}
PARTITION_FOLDERS: Columns = columns_of_type("string", "partition", "folder")
NAME_INDEX: Columns = {
    **columns_of_type("string", "name_key", "player_name"),
    "player_id": "bigint",
    **PARTITION_FOLDERS,
}
HISTORY: Columns = {
    "id": "bigint",
    "version_no": "int",
    **columns_of_type("timestamp", "valid_from", "valid_to"),
    **schemas.LINE,
}
LINE_SOURCE_COLUMNS: Columns = {
    "source": "string",
    "source_id": "bigint",
    **columns_of_type("int", "page_no", "line_no"),
}
# Rebuilt lines have no id, so they and their ratings are keyed by date, team and player.
REBUILT_RATINGS: Columns = {
    name: sql_type for name, sql_type in RATINGS.items() if name != "id"
}
REBUILT_BOX_SCORES: Columns = {
    **schemas.LINE,
    **LINE_SOURCE_COLUMNS,
    "is_sound": "boolean",
    **columns_of_type("bigint", "candidate_count", "player_id"),
    "row_id": "string",
}

_SNAPSHOT_LINE_COLUMNS: Columns = {
    **columns_of_type("bigint", "league_id", "report_id"),
    "fetched_at": "timestamp",
    **columns_of_type("int", "page_no", "line_no"),
}
SEASON_TOTALS: Columns = {
    **_SNAPSHOT_LINE_COLUMNS,
    **layouts.SEASON_TOTALS.columns,
    "player_id": "bigint",
}
PLAYOFF_TOTALS: Columns = {
    **_SNAPSHOT_LINE_COLUMNS,
    **{
        name: sql_type
        for name, sql_type in layouts.PLAYOFF_TOTALS.columns.items()
        if name not in layouts.UNSTORED_PLAYOFF_FIELDS
    },
    "player_id": "bigint",
}

# Lineage of a CSV record. Sorting by these columns orders records from oldest to newest.
INGESTION_COLUMNS: Columns = {
    "received_at": "timestamp",
    "file_id": "bigint",
    "record_no": "int",
}

REPORT_REJECTS: Columns = {
    "feed": "string",
    "source_id": "bigint",
    **columns_of_type("int", "page_no", "line_no"),
    **columns_of_type("string", "phase", "line", "reason", "file_path"),
}
CSV_REJECTS: Columns = {
    "target": "string",
    "file_id": "bigint",
    "record_no": "int",
    **columns_of_type("string", "record", "reason", "file_path"),
}
LOAD_SUMMARY: Columns = {
    "target": "string",
    **columns_of_type(
        "bigint",
        "rows_before",
        "data_lines",
        "rejected_lines",
        "unmatched_rows",
        "rows_after",
    ),
}

GAME_DOCUMENTS: Columns = {
    "phase": "string",
    "game_date": "date",
    **columns_of_type("string", "team", "opponent"),
    **columns_of_type("bigint", "points", "opponent_points"),
    "players": (
        "array<struct<id:bigint,player_name:string,minutes_played:int,points_scored:int,"
        "total_rebounds:int,assists:int>>"
    ),
}
PLAYER_DIRECTORY: Columns = {
    "player_id": "bigint",
    "full_name": "string",
    "is_active": "boolean",
    "birthdate": "date",
    **columns_of_type("string", "country", "player_position", "jersey"),
    "last_game": "date",
    "last_team": "string",
    "career": (
        "array<struct<season:int,phase:string,team:string,games:bigint,minutes:bigint,"
        "points:bigint>>"
    ),
}
GAME_RESULTS: Columns = {
    "phase": "string",
    "game_date": "date",
    **columns_of_type("string", "team_a", "team_b"),
    **columns_of_type("bigint", "points_a", "points_b"),
    "winner": "string",
    "line_count": "bigint",
    **columns_of_type("timestamp", "paired_at", "last_loaded_at"),
}
PLAYER_TOTALS: Columns = {
    "season": "int",
    **columns_of_type("string", "phase", "player_name"),
    **columns_of_type("bigint", "games", "minutes", "points", "rebounds", "assists"),
    "last_game": "date",
}
AGGREGATED_LINES: Columns = {
    **{name: schemas.LINE[name] for name in (*schemas.PLAYER_GAME, "phase")},
    **columns_of_type(
        "int", "minutes_played", "points_scored", "total_rebounds", "assists"
    ),
}

HOURLY_VALIDATION: Columns = {
    "hour_start": "timestamp",
    "route": "string",
    **columns_of_type("bigint", "valid_calls", "invalid_calls", "missing_key_calls"),
}
API_SESSIONS: Columns = {
    "api_key": "string",
    **columns_of_type("timestamp", "session_start", "session_end"),
    **columns_of_type("bigint", "calls", "nightly_calls"),
}
CALLER_SKETCHES: Columns = {
    "call_day": "date",
    "log_rows": "bigint",
    **columns_of_type("binary", "keys", "ips"),
}
CALL_VALIDATION_RESULTS: Columns = {
    **{name: schemas.API_CALLS[name] for name in ("call_id", "called_at", "route")},
    "key_id": "bigint",
    "is_valid": "boolean",
}

# The batch that logged an input row of an incremental aggregate, or last wrote an aggregate row.
_BATCH_NO_COLUMN: Columns = {"batch_no": "bigint"}


class _TableDescriptor:
    """Descriptor that opens the warehouse table named after the attribute."""

    def __init__(
        self,
        columns: Columns,
        dated_by: str | None = None,
        kind: type = Table,
        **layout: object,
    ) -> None:
        self._kind = kind
        self._layout = {"columns": columns, "dated_by": dated_by, **layout}

    def __set_name__(self, owner: type, name: str) -> None:
        self._name = name

    def __get__(self, warehouse: Warehouse | None, owner: type) -> Table:
        if warehouse is None:
            return self
        path = f"{warehouse.root}/{self._name}"
        num_buckets = warehouse.buckets if "bucketed_by" in self._layout else 1
        layout = {"period": warehouse.period, "buckets": num_buckets, **self._layout}
        if not warehouse.by_phase:
            layout.pop("split_by", None)
        return self._kind(warehouse.spark, path, **layout)


@dataclass(frozen=True)
class Warehouse:
    """The tables stored under ``root``. Each table is created on first write.

    Game tables are partitioned by ``period``; if ``by_phase`` is set, box scores are also
    partitioned by phase. Totals, the name index and the API key registry are hash-bucketed into
    ``buckets`` buckets. Change these three settings only through ``jobs.upkeep.repartition``.
    A batch rewrites only the partitions it affects, so prefer ``"day"`` and the largest bucket
    count that avoids small files.
    """

    spark: SparkSession
    root: str
    period: str = "month"
    buckets: int = 16
    by_phase: bool = False

    box_scores = _TableDescriptor(
        STORED_BOX_SCORES, "game_date", split_by="phase", searched_by="id"
    )
    advanced_stats = _TableDescriptor(RATINGS, "game_date", searched_by="id")
    advanced_stats_standard = _TableDescriptor(RATINGS, "game_date", searched_by="id")
    name_index = _TableDescriptor(NAME_INDEX, bucketed_by="name_key")
    name_indexed_parts = _TableDescriptor(PARTITION_FOLDERS)
    unrated_games = _TableDescriptor({"team": "string", "game_date": "date"})
    season_totals = _TableDescriptor(SEASON_TOTALS, bucketed_by="league_id")
    playoff_totals = _TableDescriptor(PLAYOFF_TOTALS, bucketed_by="league_id")
    roster = _TableDescriptor({**schemas.ROSTER, **INGESTION_COLUMNS})
    player_profiles = _TableDescriptor(
        {**mapped_columns(mappings.PROFILE), **INGESTION_COLUMNS}
    )

    report_rejects = _TableDescriptor(REPORT_REJECTS)
    csv_rejects = _TableDescriptor(CSV_REJECTS)
    load_summaries = _TableDescriptor({"finished_at": "timestamp", **LOAD_SUMMARY})

    box_score_history = _TableDescriptor(HISTORY, "game_date")
    rebuilt_box_scores = _TableDescriptor(REBUILT_BOX_SCORES, "game_date")
    rebuilt_ratings = _TableDescriptor(REBUILT_RATINGS, "game_date")
    left_out_lines = _TableDescriptor(
        {**LINE_SOURCE_COLUMNS, "reason": "string", **schemas.LINE}
    )
    clean_box_scores = _TableDescriptor(schemas.BOX_SCORES, "game_date")
    failing_box_scores = _TableDescriptor(
        {**schemas.BOX_SCORES, "rules": "array<string>"}
    )
    player_games = _TableDescriptor(
        {**schemas.BOX_SCORES, "copies": "bigint", "has_conflict": "boolean"},
        "game_date",
    )

    ordered_export = _TableDescriptor(
        {"row_no": "bigint", **schemas.BOX_SCORES},
        "game_date",
        period="month",
        sorted_by=("row_no",),
    )
    game_documents = _TableDescriptor(GAME_DOCUMENTS, "game_date", file_format="json")
    player_directory = _TableDescriptor(PLAYER_DIRECTORY, file_format="json")
    game_results = _TableDescriptor(GAME_RESULTS, "game_date")
    player_totals = _TableDescriptor(
        PLAYER_TOTALS | {"season_start": "date"} | _BATCH_NO_COLUMN,
        "season_start",
        bucketed_by="player_name",
    )
    totalled_player_games = _TableDescriptor(
        AGGREGATED_LINES | _BATCH_NO_COLUMN, "game_date"
    )
    archetype_centres = _TableDescriptor(
        {"archetype": "int", "members": "bigint", "centre": "array<double>"}
    )

    api_keys = _TableDescriptor(
        schemas.ISSUED_KEYS, kind=ClusteredTable, bucketed_by="email"
    )
    call_answers = _TableDescriptor(CALL_VALIDATION_RESULTS, "called_at", period="day")
    signups = _TableDescriptor(schemas.SIGNUPS, "requested_at", period="day")
    validated_calls = _TableDescriptor(
        schemas.API_CALLS | {"is_valid": "boolean"} | _BATCH_NO_COLUMN,
        "called_at",
        period="day",
    )
    refused_calls = _TableDescriptor(schemas.API_CALLS, "called_at", period="day")
    hourly_validation = _TableDescriptor(
        HOURLY_VALIDATION | _BATCH_NO_COLUMN, "hour_start", period="month"
    )
    sessioned_calls = _TableDescriptor(
        schemas.API_CALLS | _BATCH_NO_COLUMN, "called_at", period="day"
    )
    api_sessions = _TableDescriptor(
        API_SESSIONS | _BATCH_NO_COLUMN, "session_end", period="day"
    )
    caller_sketches = _TableDescriptor(CALLER_SKETCHES)

    @classmethod
    def table_names(cls) -> list[str]:
        """Return the names of all table attributes."""
        return [
            name
            for name, attr in vars(cls).items()
            if isinstance(attr, _TableDescriptor)
        ]

    def missing_players(self, target_table: Table) -> Table:
        """Return the table of names that had no roster match when loaded into ``target_table``."""
        path = f"{self.root}/missing_players/{target_table.name}"
        return Table(self.spark, path, {"player_name": "string"})
