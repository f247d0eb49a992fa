"""Queries for player and team season and career statistics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courtledger.plans.sandbox import Sandbox
from courtledger.sources.dataset import load
from courtledger.stats import careers, players, teams
from courtledger.stats.win_shares import season_win_shares
from courtledger.streaming.box_scores import follow_game_results, follow_player_totals
from courtledger.streaming.summaries import figures


def player_season_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate nightly stat lines into season totals per player and team."""
    return players.season_totals(load(spark, data_dir, "box_scores"))


def season_to_date_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each player's running season totals as of every date they played."""
    return players.season_to_date_totals(load(spark, data_dir, "box_scores"))


def player_season_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate game ratings into season ratings, weighted by minutes."""
    return players.season_ratings(load(spark, data_dir, "box_scores"))


def approx_rating_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate quantiles for low, typical and high game ratings per season and phase."""
    return players.rating_quantiles(load(spark, data_dir, "box_scores"))


def win_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each player's offensive and defensive win shares per season."""
    return season_win_shares(load(spark, data_dir, "box_scores"))


def season_leaders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten per-game averages in the five main categories per season and phase."""
    return players.season_leaders(load(spark, data_dir, "box_scores"))


def nightly_top_performers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten stat lines by game score for each game date."""
    return players.top_performers(load(spark, data_dir, "box_scores"))


def playoff_vs_regular(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each player's playoff scoring and shooting with the same regular season."""
    return players.compare_playoffs_to_regular(load(spark, data_dir, "box_scores"))


def position_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each player's scoring, rebounding and passing rates within position and season."""
    return players.position_percentiles(load(spark, data_dir, "box_scores"))


def stat_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up stats by season, phase, team and position, with subtotals and a grand total."""
    return players.rollup(load(spark, data_dir, "box_scores"))


def rolling_form(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each player's rolling five-game and 30-day stats as of every game."""
    return careers.rolling_form(load(spark, data_dir, "box_scores"))


def double_double_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each player's double-doubles, triple-doubles and longest double-double streak."""
    return careers.double_double_streaks(load(spark, data_dir, "box_scores"))


def player_team_stints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive each player's team history, including trades, from the order of their games."""
    return careers.team_stints(load(spark, data_dir, "box_scores"))


def team_standings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each team's season record and longest winning streak."""
    return teams.standings(load(spark, data_dir, "box_scores"))


def team_season_efficiency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each team's season pace, points per 100 possessions and four factors."""
    return teams.season_efficiency(load(spark, data_dir, "box_scores"))


def head_to_head(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the games between each pair of teams, including the top-scoring stat line."""
    return teams.head_to_head(load(spark, data_dir, "box_scores"))


def rest_day_splits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down results and scoring by a team's rest days before a game."""
    return teams.rest_day_splits(load(spark, data_dir, "box_scores"))


def defense_by_position(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the points each team allows to each position with the season average."""
    return teams.defense_by_position(load(spark, data_dir, "box_scores"))


def schedule_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the connected components of a season's schedule, within which ratings are comparable."""
    return teams.schedule_components(load(spark, data_dir, "box_scores"))


def stream_game_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the box scores in load order and return the incrementally updated results table."""
    sandbox = Sandbox(spark, data_dir)
    for source in sandbox.arrivals("box_scores", F.col("loaded_at")):
        follow_game_results(source, sandbox.warehouse)
    return sandbox.warehouse.game_results.read()


def stream_player_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the box scores in load order and return season totals, deduplicated by player-game."""
    sandbox = Sandbox(spark, data_dir)
    for source in sandbox.arrivals("box_scores", F.col("loaded_at")):
        follow_player_totals(source, sandbox.warehouse)
    return figures(sandbox.warehouse.player_totals).drop("season_start")
