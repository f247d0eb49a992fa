"""Publish one document per player with their roster details, latest profile and career stats."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courtledger.functions.dates import season
from courtledger.operators.keyed import last_per_key
from courtledger.stats.games import sums
from courtledger.stats.identity import link_with_fallback
from courtledger.warehouse import INGESTION_COLUMNS, Warehouse

_PROFILE_COLUMNS = ("birthdate", "country", "player_position", "jersey")
_STINT_KEYS = ("season", "phase", "team")
_STAT_COLUMNS = ("games", "minutes", "points")


def publish_directory(warehouse: Warehouse) -> None:
    """Rebuild the player directory from the stored profiles, box scores and merged roster."""
    roster_df = warehouse.roster.read()
    profiles_df = last_per_key(
        warehouse.player_profiles.read(), ["player_id"], list(INGESTION_COLUMNS)
    )
    warehouse.player_directory.replace(
        roster_df.selectExpr("id AS player_id", "full_name", "is_active")
        .join(profiles_df.select("player_id", *_PROFILE_COLUMNS), "player_id", "left")
        .join(
            _aggregate_careers(warehouse.box_scores.read(), roster_df),
            "player_id",
            "left",
        )
        .withColumn("career", F.coalesce("career", F.array()))
    )


def _aggregate_careers(box_scores: DataFrame, roster_df: DataFrame) -> DataFrame:
    """Pre-aggregate stats by name, then link them to players, including inactive ones."""
    totals_by_name_df = (
        box_scores.filter("game_date IS NOT NULL AND team IS NOT NULL")
        .withColumn("season", season())
        .groupBy("player_name", *_STINT_KEYS)
        .agg(
            F.count("*").alias("games"),
            F.sum("minutes_played").alias("minutes"),
            F.sum("points_scored").alias("points"),
            F.max(F.struct("game_date", "id")).alias("last_line"),
        )
    )
    return (
        link_with_fallback(
            totals_by_name_df, roster_df.withColumn("is_active", F.lit(True))
        )
        .filter("matched_by != 'none'")
        .groupBy("player_id", *_STINT_KEYS)
        .agg(*sums(_STAT_COLUMNS), F.max("last_line").alias("last_line"))
        .groupBy("player_id")
        .agg(
            F.max("last_line.game_date").alias("last_game"),
            F.max_by("team", "last_line").alias("last_team"),
            F.sort_array(F.collect_list(F.struct(*_STINT_KEYS, *_STAT_COLUMNS))).alias(
                "career"
            ),
        )
    )
