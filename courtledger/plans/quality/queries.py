"""Queries that validate the box scores and compute row-level derived stats."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from courtledger.jobs import upkeep
from courtledger.plans.sandbox import Sandbox
from courtledger.sources.dataset import load
from courtledger.stats import quality
from courtledger.stats.derived import DERIVED, with_derived_stats
from courtledger.stats.games import with_short_names


def shooting_percentages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each stat line's shooting percentages to two decimal places."""
    percentage_columns = (name for name in DERIVED if "percentage" in name)
    return with_derived_stats(load(spark, data_dir, "box_scores")).select(
        "id", *percentage_columns
    )


def assist_to_turnover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each stat line's assist-to-turnover ratio to two decimal places."""
    box_scores = with_derived_stats(load(spark, data_dir, "box_scores"))
    return box_scores.select("id", "assist_to_turnover")


def double_digit_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count how many of the five main categories reach double digits in each stat line."""
    return with_derived_stats(load(spark, data_dir, "box_scores")).select(
        "id", "dbl_trpl_double"
    )


def derived_stats_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the box scores' ratios and double-digit count, and return those columns."""
    sandbox = Sandbox(spark, data_dir)
    upkeep.backfill_derived_stats(sandbox.load("box_scores"), sandbox.warehouse)
    return sandbox.warehouse.box_scores.read().select("id", *DERIVED)


def player_game_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate by player-game and return the totals, flagging conflicting duplicates."""
    sandbox = Sandbox(spark, data_dir)
    upkeep.deduplicate(sandbox.load("box_scores"), sandbox.warehouse)
    return with_short_names(sandbox.warehouse.player_games.read()).selectExpr(
        "id",
        "phase",
        "game_date",
        "team",
        "opponent",
        "player_name",
        "made AS player_fg",
        "att AS player_fga",
        "reb AS player_trb",
        "copies",
        "has_conflict",
    )


def box_score_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the box scores into valid and invalid tables and return one row per rule violation."""
    sandbox = Sandbox(spark, data_dir)
    upkeep.audit(sandbox.load("box_scores"), sandbox.warehouse)
    invalid_rows = sandbox.warehouse.failing_box_scores.read()
    return invalid_rows.selectExpr("id", "explode(rules) AS rule_name")


def incomplete_games(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find team-games with a missing opponent, several opponents that day or mismatched minutes."""
    return quality.incomplete_games(load(spark, data_dir, "box_scores"))


def load_lateness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure ingestion lag per game date, to size the lookback window for refreshes."""
    return quality.load_lateness(load(spark, data_dir, "box_scores"))
