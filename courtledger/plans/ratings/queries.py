"""Queries for team totals, possessions and ratings, using the in-house formulas unless noted."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from courtledger.jobs.ratings import (
    insert_defensive_ratings,
    rebuild_ratings,
    update_offensive_ratings,
)
from courtledger.plans.sandbox import Sandbox
from courtledger.sources.dataset import load
from courtledger.stats import games, ratings
from courtledger.stats.games import SIDE, FormulaMode


def team_game_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate player stat lines into team and opponent totals per game."""
    return games.team_game_totals(load(spark, data_dir, "box_scores"))


def opponent_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate each team's totals by date, as used in its opponents' ratings."""
    stat_columns = "mp pts made att ftm fta orb drb reb tov".split()
    return games.opponent_totals(_load_lines(spark, data_dir), stat_columns)


def opponent_pairing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return both teams' minutes and points for team-games whose opponent has rows that day."""
    matchups = games.paired_sides(
        _load_lines(spark, data_dir), ("mp", "pts"), ("mp", "pts")
    )
    return matchups.select(*SIDE, "t_mp", "t_pts", "o_mp", "o_pts")


def player_team_context(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each stat line with team and opponent totals and the player's share of them."""
    return games.player_shares(load(spark, data_dir, "box_scores"))


def team_possessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate team and opponent possessions for each game."""
    return ratings.team_possessions(load(spark, data_dir, "box_scores"))


def game_possessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average the two teams' possession estimates for each game, in both formula modes."""
    return ratings.game_possessions(load(spark, data_dir, "box_scores"))


def team_offense_factors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return scoring possessions, play rate and offensive rebound share and weight by team-game."""
    team_games = ratings.rated_sides(load(spark, data_dir, "box_scores"))
    return team_games.select(
        *SIDE, "team_scores", "orb_share", "play_rate", "orb_weight", "kept"
    )


def team_def_rating(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute points allowed per 100 possessions for each team-game."""
    return ratings.rated_sides(load(spark, data_dir, "box_scores")).select(
        *SIDE, "team_def_rating"
    )


def defensive_stops(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each player's defensive stops (opponent possessions ended) and stop percentage."""
    return _load_rating_terms(spark, data_dir, "stops", "stops_pct")


def def_rating(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each player's defensive rating, weighted 80% team and 20% individual."""
    return _load_rating_terms(spark, data_dir, "def_rating")


def game_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each stat line's game score; no opponent data is required."""
    return _load_lines(spark, data_dir).select(
        "id", ratings.game_score().alias("game_score")
    )


def eff_fg_pct(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each stat line's effective field-goal percentage; no opponent data is required."""
    percentage = ratings.effective_field_goal_percentage()
    return _load_lines(spark, data_dir).select("id", percentage.alias("eff_fg_pct"))


def usage_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the percentage of team plays that each player used while on court."""
    return _load_rating_terms(spark, data_dir, "usage_rate")


def player_possessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each player's scoring, missed-shot, missed-free-throw and total possessions."""
    scoring_columns = ("fg_part", "ast_part", "ft_part", "orb_part", "scoring_poss")
    return _load_rating_terms(
        spark, data_dir, *scoring_columns, "fg_lost", "ft_lost", "total_poss"
    )


def points_produced(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the points each player produced through shots, assists, free throws and rebounds."""
    return _load_rating_terms(
        spark, data_dir, "prod_fg", "prod_ast", "prod_orb", "points_produced"
    )


def off_rating(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each player's points produced per 100 possessions used."""
    return _load_rating_terms(spark, data_dir, "off_rating")


def defensive_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insert the defensive ratings into the ratings table and read them back."""
    sandbox = Sandbox(spark, data_dir)
    insert_defensive_ratings(sandbox.load("box_scores"), sandbox.warehouse)
    return sandbox.warehouse.advanced_stats.read().drop(*ratings.OFFENSIVE_COLUMNS)


def offensive_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update the stored defensive rating rows with offensive ratings and read those back."""
    sandbox = Sandbox(spark, data_dir)
    insert_defensive_ratings(sandbox.load("box_scores"), sandbox.warehouse)
    update_offensive_ratings(sandbox.load("box_scores"), sandbox.warehouse)
    return sandbox.warehouse.advanced_stats.read().select(
        "id", *ratings.OFFENSIVE_COLUMNS
    )


def advanced_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the full ratings table, computing defence and offence in a single query plan."""
    sandbox = Sandbox(spark, data_dir)
    return rebuild_ratings(sandbox.load("box_scores"), sandbox.warehouse)


def advanced_stats_standard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the ratings table with the standard formulas, to compare with published numbers."""
    sandbox = Sandbox(spark, data_dir)
    return rebuild_ratings(
        sandbox.load("box_scores"), sandbox.warehouse, FormulaMode.STANDARD
    )


def _load_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return games.with_short_names(load(spark, data_dir, "box_scores"))


def _load_rating_terms(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    return ratings.rated_lines(load(spark, data_dir, "box_scores")).select(
        "id", *columns
    )
