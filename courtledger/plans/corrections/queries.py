"""Queries that write to a sandbox copy of the box scores and return the resulting table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courtledger.functions.dates import utc_day
from courtledger.jobs import corrections
from courtledger.jobs.ingest import append_linked_lines
from courtledger.jobs.ratings import rebuild_ratings, refresh_ratings
from courtledger.operators.counts import load_preview
from courtledger.plans.sandbox import Sandbox
from courtledger.schemas import BOX_SCORES, ROSTER
from courtledger.sources.dataset import load
from courtledger.sources.replay import append_by_load
from courtledger.stats.identity import active_players
from courtledger.storage.compaction import compact
from courtledger.streaming.box_scores import follow_corrections

_CHANGE_TYPE = "coalesce(change_type, 'unchanged') AS change_type"


def table_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create the typed box-score table with an append and read it back."""
    warehouse = Sandbox(spark, data_dir).store("box_scores").warehouse
    return warehouse.box_scores.read().select(*BOX_SCORES)


def snapshot_replace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Atomically overwrite the roster table with its active rows."""
    roster_table = Sandbox(spark, data_dir).store("roster").warehouse.roster
    roster_table.replace(active_players(roster_table.read()))
    return roster_table.read().select(*ROSTER)


def box_score_compaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact the small files from nightly loads and return each row with its file name."""
    sandbox = Sandbox(spark, data_dir, by_phase=True)
    table = sandbox.warehouse.box_scores
    append_by_load(sandbox.load("box_scores"), table, utc_day("loaded_at"))
    compact(table, rows_per_file=1_000_000)
    return table.read_located(table.parts()).select(*BOX_SCORES, "file_name")


def row_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the existing box-score rows and the rows that the pending batch would add."""
    return load_preview(
        load(spark, data_dir, "box_scores"),
        load(spark, data_dir, "box_score_updates"),
        ["id"],
    )


def insert_if_absent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insert pending rows with new ids, leaving existing rows unchanged."""
    sandbox = Sandbox(spark, data_dir).store("box_scores")
    corrections.insert_missing_rows(
        sandbox.load("box_score_updates"), sandbox.warehouse
    )
    return _read_stored_box_scores(sandbox, "update_id IS NOT NULL AS inserted")


def update_by_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update the counting stats of existing rows from their latest corrections, without inserts."""
    sandbox = Sandbox(spark, data_dir).adopt("box_scores")
    corrections.correct_counts(sandbox.load("box_score_updates"), sandbox.warehouse)
    return _read_stored_box_scores(sandbox, "update_id IS NOT NULL AS matched")


def box_score_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert corrections and missing rows, keeping the latest version of each row."""
    sandbox = Sandbox(spark, data_dir).adopt("box_scores")
    corrections.merge_corrections(sandbox.load("box_score_updates"), sandbox.warehouse)
    return _read_stored_box_scores(sandbox, _CHANGE_TYPE)


def linked_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge corrections into roster-linked box scores, keeping player ids and ratios populated."""
    sandbox = Sandbox(spark, data_dir).adopt("roster")
    table = sandbox.warehouse.box_scores
    append_linked_lines(
        sandbox.load("box_scores"), sandbox.load("roster"), table, with_ratios=True
    )
    old_player_ids = table.read().selectExpr("id", "player_id AS old_player_id")
    corrections.merge_corrections(sandbox.load("box_score_updates"), sandbox.warehouse)
    # Only corrected rows can have a different player id, so only they need the join.
    corrected = (
        table.read().filter("update_id IS NOT NULL").join(old_player_ids, "id", "left")
    )
    unchanged = (
        table.read()
        .filter("update_id IS NULL")
        .selectExpr("*", "player_id AS old_player_id")
    )
    return corrected.unionByName(unchanged).selectExpr(
        "id",
        "game_date",
        "team",
        "player_name",
        _CHANGE_TYPE,
        "old_player_id",
        "player_id",
        "row_id",
        "field_goal_percentage",
        "three_point_percentage",
        "free_throw_percentage",
        "assist_to_turnover",
        "dbl_trpl_double",
    )


def box_score_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every row version with its validity period (SCD Type 2), for auditing corrections."""
    sandbox = Sandbox(spark, data_dir)
    corrections.write_version_history(
        sandbox.load("box_scores"), sandbox.load("box_score_updates"), sandbox.warehouse
    )
    return sandbox.warehouse.box_score_history.read()


def ratings_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge corrections into the box scores and recompute ratings for the affected games only."""
    sandbox = _seed_ratings(Sandbox(spark, data_dir).adopt("box_scores"))
    corrections.merge_corrections(sandbox.load("box_score_updates"), sandbox.warehouse)
    refresh_ratings(sandbox.warehouse)
    return sandbox.warehouse.advanced_stats.read()


def stream_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream out-of-order corrections and return the final box scores with their ratings."""
    sandbox = _seed_ratings(Sandbox(spark, data_dir, period="day").store("box_scores"))
    for source in sandbox.arrivals("box_score_updates", F.col("update_id")):
        follow_corrections(source, sandbox.warehouse)
    ratings = sandbox.warehouse.advanced_stats.read().select(
        "id", "def_rating", "off_rating"
    )
    box_scores = sandbox.warehouse.box_scores.read().select(
        "id",
        "update_id",
        "phase",
        "game_date",
        "team",
        "opponent",
        "player_name",
        "minutes_played",
        "points_scored",
    )
    return box_scores.join(ratings, "id", "left")


def _read_stored_box_scores(sandbox: Sandbox, status_expr: str) -> DataFrame:
    return sandbox.warehouse.box_scores.read().selectExpr(*BOX_SCORES, status_expr)


def _seed_ratings(sandbox: Sandbox) -> Sandbox:
    rebuild_ratings(sandbox.load("box_scores"), sandbox.warehouse)
    return sandbox
