"""Explicit schemas for the input tables. The library never uses schema inference."""

from __future__ import annotations

from pyspark.sql import DataFrame

Columns = dict[str, str]

# The 18 counting stats in a box-score line, mapped to the abbreviations used in formulas.
COUNTS = {
    "games_played": "gp",
    "minutes_played": "mp",
    "field_goals": "fgm",
    "field_goal_attempts": "fga",
    "three_point_field_goals": "tpm",
    "three_point_field_goal_attempts": "tpa",
    "free_throws": "ftm",
    "free_throw_attempts": "fta",
    "offensive_rebounds": "orb",
    "defensive_rebounds": "drb",
    "total_rebounds": "trb",
    "assists": "ast",
    "personal_fouls": "pf",
    "disqualifications": "dq",
    "steals": "stl",
    "turnovers": "tov",
    "blocks": "blk",
    "points_scored": "pts",
}

REGULAR = "regular"
PLAYOFFS = "playoffs"

# Natural key of a player's stat line in a game, independent of its surrogate id.
PLAYER_GAME = ("game_date", "team", "player_name")

# Scorers aggregate all unlisted players into one stat line under this placeholder name.
POOLED_NAME = "Others, Bench"


def columns_of_type(sql_type: str, *names: str) -> Columns:
    """Declare several columns of the same SQL type."""
    return dict.fromkeys(names, sql_type)


def to_ddl(schema: Columns) -> str:
    """Format a schema as a DDL string for Spark readers."""
    return ", ".join(f"`{name}` {sql_type}" for name, sql_type in schema.items())


def conform_to_schema(df: DataFrame, schema: Columns) -> DataFrame:
    """Select and cast the columns in ``schema`` from ``df``, filling missing ones with null."""
    existing_columns = set(df.columns)
    return df.selectExpr(
        *(
            f"CAST({f'`{name}`' if name in existing_columns else 'NULL'} AS {sql_type}) AS `{name}`"
            for name, sql_type in schema.items()
        )
    )


LINE: Columns = {
    "phase": "string",
    "game_date": "date",
    **columns_of_type("string", "team", "opponent", "player_name", "player_position"),
    **columns_of_type("int", *COUNTS),
}
BOX_SCORES: Columns = {"id": "bigint", **LINE, "loaded_at": "timestamp"}
BOX_SCORE_UPDATES: Columns = {
    "update_id": "bigint",
    "issued_at": "timestamp",
    "id": "bigint",
    **LINE,
}
REPORTS: Columns = {
    **columns_of_type("bigint", "report_id", "league_id"),
    "fetched_at": "timestamp",
    "raw_text": "string",
}
ARCHIVE_REPORTS: Columns = {
    "file_id": "bigint",
    **columns_of_type("string", "file_path", "raw_text"),
}
ROSTER: Columns = {
    "id": "bigint",
    **columns_of_type("string", "full_name", "first_name", "last_name"),
    "is_active": "boolean",
}
CSV_FILES: Columns = {
    "file_id": "bigint",
    "file_name": "string",
    "received_at": "timestamp",
    "raw_text": "string",
}
TEXT_FILES: Columns = {
    **columns_of_type("bigint", "file_id", "league_id"),
    "received_at": "timestamp",
    **columns_of_type("string", "file_path", "raw_text"),
}
API_KEYS: Columns = {
    "key_id": "bigint",
    **columns_of_type("string", "email", "api_key"),
}
ISSUED_KEYS: Columns = {**API_KEYS, "issued_at": "timestamp"}
SIGNUPS: Columns = {
    "signup_id": "bigint",
    "requested_at": "timestamp",
    "email": "string",
}
API_CALLS: Columns = {
    "call_id": "bigint",
    "called_at": "timestamp",
    **columns_of_type("string", "api_key", "ip", "route"),
}

DATASET: dict[str, Columns] = {
    "box_scores": BOX_SCORES,
    "box_score_updates": BOX_SCORE_UPDATES,
    "nightly_reports": REPORTS,
    "totals_reports": REPORTS,
    "archive_reports": ARCHIVE_REPORTS,
    "roster": ROSTER,
    "roster_files": CSV_FILES,
    "profile_files": CSV_FILES,
    "api_keys": API_KEYS,
    "signups": SIGNUPS,
    "api_calls": API_CALLS,
}
