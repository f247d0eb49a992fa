"""Queries that fit a model to the box scores."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from courtledger.models import anomalies, elo, forecasts, persons, strength, styles
from courtledger.plans.sandbox import Sandbox
from courtledger.sources import mappings
from courtledger.sources.csv_files import (
    CsvMapping,
    accepted_records,
    parse_csv_records,
)
from courtledger.sources.dataset import load, load_texts
from courtledger.storage.scratch import pin

# Forecast models train on seasons before this date and predict from this date onward.
CURRENT_SEASON_START = date(2023, 8, 1)


def schedule_adjusted_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rate each team's offence and defence per season, adjusted for strength of schedule."""
    return strength.schedule_adjusted_ratings(load(spark, data_dir, "box_scores"))


def player_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each player's effect on final margin, controlling for teammates and opponents."""
    return strength.player_impact(load(spark, data_dir, "box_scores"))


def four_factor_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the effect of shooting, turnovers, rebounding and free throws on point margin."""
    return strength.four_factor_weights(load(spark, data_dir, "box_scores"))


def team_elo(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each team's full Elo rating history."""
    return elo.compute_elo_history(load(spark, data_dir, "box_scores"))


def similar_players(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each player-season's five most similar players in that season, across all leagues."""
    return styles.similar_players(load(spark, data_dir, "box_scores"))


def player_archetypes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster player-seasons into six playing styles by their per-minute statistics."""
    sandbox = Sandbox(spark, data_dir)
    return styles.cluster_archetypes(sandbox.load("box_scores"), sandbox.warehouse)


def position_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each current player's position from their playing statistics."""
    return forecasts.predict_positions(
        load(spark, data_dir, "box_scores"), CURRENT_SEASON_START
    )


def points_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each player's points in current-season games, using only prior games."""
    return forecasts.forecast_points(
        load(spark, data_dir, "box_scores"), CURRENT_SEASON_START
    )


def win_probability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each team's win probability in current-season games, using only prior results."""
    return forecasts.win_probabilities(
        load(spark, data_dir, "box_scores"), CURRENT_SEASON_START
    )


def stat_line_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag likely scorer errors: internally consistent lines that are outliers for the player."""
    return anomalies.find_anomalous_lines(load(spark, data_dir, "box_scores"))


def player_identity_resolution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each stat line to a stable player identity.

    Merges name variants and duplicate ids, and separates different players who share a name.
    """

    def load_valid_records(table_name: str, mapping: CsvMapping) -> DataFrame:
        return accepted_records(
            parse_csv_records(load_texts(spark, data_dir, table_name), mapping)
        )

    imported_roster = load_valid_records("roster_files", mappings.ROSTER).select(
        *mappings.ROSTER
    )
    roster = load(spark, data_dir, "roster").unionByName(imported_roster)
    profiles = pin(load_valid_records("profile_files", mappings.PROFILE))
    return persons.resolve_persons(
        load(spark, data_dir, "box_scores"), roster, profiles
    )
