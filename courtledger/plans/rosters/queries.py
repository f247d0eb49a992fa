"""Queries that import rosters and match player names against them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from courtledger.functions import names
from courtledger.jobs.directory import publish_directory
from courtledger.jobs.ingest import append_linked_lines
from courtledger.plans.sandbox import Sandbox
from courtledger.session import run_in_parallel
from courtledger.sources import mappings
from courtledger.sources.csv_files import accepted_records, parse_csv_records
from courtledger.sources.dataset import load, load_texts
from courtledger.stats import identity
from courtledger.storage.scratch import pin


def csv_mapped_import(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the valid roster file records, selected, renamed and cast by the column mapping."""
    records = parse_csv_records(
        load_texts(spark, data_dir, "roster_files"), mappings.ROSTER
    )
    return accepted_records(records).select("file_id", "record_no", *mappings.ROSTER)


def active_roster(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the active roster rows, which are the candidates for name matching."""
    return identity.active_players(load(spark, data_dir, "roster"))


def name_parts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the two name tokens used as join keys to the roster from each stat line."""
    box_scores = identity.with_name_words(load(spark, data_dir, "box_scores"))
    return box_scores.select("id", "player_name", "last_word", "first_word")


def display_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each distinct player name in the box scores as "First Last"."""
    distinct_names = (
        load(spark, data_dir, "box_scores").select("player_name").dropna().distinct()
    )
    return distinct_names.withColumn("display_name", names.display_name("player_name"))


def resolve_by_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Link each stat line to an active player by first and last name."""
    linked = identity.link_lines(*_load_lines_and_roster(spark, data_dir))
    return linked.select("id", "last_word", "first_word", "player_id", "row_id")


def player_game_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each stat line's composite key with the game date and player id it is built from."""
    linked = identity.link_lines(*_load_lines_and_roster(spark, data_dir))
    return linked.select("id", "game_date", "player_id", "row_id")


def resolve_with_fallback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a name-to-player lookup with fallbacks for suffixes and multi-word surnames."""
    return identity.name_lookup(*_load_lines_and_roster(spark, data_dir))


def unmatched_players(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the names with no roster match, with the cause and impact of each miss."""
    return identity.unmatched_names(*_load_lines_and_roster(spark, data_dir))


def roster_name_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find names shared by several active players, which the lookup silently resolves to one."""
    return identity.name_conflicts(*_load_lines_and_roster(spark, data_dir))


def suggest_roster_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest the closest active player within edit distance 2 for each name no rule matches."""
    return identity.suggest_matches(*_load_lines_and_roster(spark, data_dir))


def name_variant_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group each name's variants, across typos and trades, under a canonical spelling."""
    return identity.spelling_groups(load(spark, data_dir, "box_scores"))


def _load_lines_and_roster(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return load(spark, data_dir, "box_scores"), load(spark, data_dir, "roster")
