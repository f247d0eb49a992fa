"""Update game results, player totals and ratings from streams of box scores and corrections."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courtledger.functions.dates import season, season_start
from courtledger.jobs.corrections import merge_corrections
from courtledger.jobs.ratings import refresh_ratings
from courtledger.operators.keyed import first_per_key
from courtledger.schemas import BOX_SCORE_UPDATES, BOX_SCORES, PLAYER_GAME
from courtledger.stats.games import GAME, game_results, sums
from courtledger.storage.scratch import ScratchDir
from courtledger.storage.writes import upsert
from courtledger.streaming.clock import Clock, TimedRows
from courtledger.streaming.inbox import FileStreamSource
from courtledger.streaming.summaries import IncrementalSummary, figures
from courtledger.warehouse import AGGREGATED_LINES, Warehouse


def follow_game_results(inbox: FileStreamSource, warehouse: Warehouse) -> None:
    """Upsert a game's score once both teams have box score rows, and again as more rows arrive.

    Spark's state store holds one small aggregate row per game.
    """

    def process_batch(changed_games_df: DataFrame) -> None:
        with ScratchDir(warehouse.spark) as scratch:
            upsert(warehouse.game_results, scratch.pin(changed_games_df), GAME)

    results_stream = game_results(inbox.rows(warehouse.spark, BOX_SCORES))
    inbox.drain(
        results_stream,
        "game_results",
        warehouse,
        process_batch,
        [warehouse.game_results],
        "update",
    )


def follow_player_totals(inbox: FileStreamSource, warehouse: Warehouse) -> None:
    """Add incoming box scores to season totals, counting only the first row per player-game.

    Among pending duplicates, the earliest ``loaded_at`` wins regardless of batch boundaries. Each
    batch reads and rewrites only the buckets for its own players and seasons.
    """
    log_table = warehouse.totalled_player_games
    totals_table = warehouse.player_totals

    def merge_totals(new_box_scores_df: DataFrame) -> tuple[DataFrame, set[str]]:
        group_keys = ("season_start", "season", "phase", "player_name")
        with_season_df = new_box_scores_df.withColumns(
            {"season_start": season_start(), "season": season()}
        )
        delta_df = with_season_df.selectExpr(
            *group_keys,
            "1 AS games",
            "minutes_played AS minutes",
            "points_scored AS points",
            "total_rebounds AS rebounds",
            "assists",
            "game_date AS last_game",
        )
        partitions = totals_table.partitions_of(delta_df)
        sum_exprs = sums(("games", "minutes", "points", "rebounds", "assists"))
        grouped = (
            figures(totals_table, partitions).unionByName(delta_df).groupBy(*group_keys)
        )
        return (
            grouped.agg(*sum_exprs, F.max("last_game").alias("last_game")),
            partitions,
        )

    def process_batch(box_scores_df: DataFrame) -> None:
        valid_df = box_scores_df.select(*AGGREGATED_LINES, "loaded_at", "id").dropna(
            subset=PLAYER_GAME
        )
        summary.add(first_per_key(valid_df, PLAYER_GAME, ["loaded_at", "id"]))

    summary = IncrementalSummary(log_table, PLAYER_GAME, totals_table, merge_totals)
    box_score_source = TimedRows(inbox, BOX_SCORES, "loaded_at")
    Clock("player_totals", warehouse, box_score_source, in_order=True).follow(
        process_batch, written=[log_table]
    )


def follow_corrections(inbox: FileStreamSource, warehouse: Warehouse) -> None:
    """Merge incoming corrections and recompute ratings for each affected row's old and new game.

    Each batch rewrites the partitions it touches, so partition the warehouse by day.
    """

    def process_batch(updates_df: DataFrame) -> None:
        merge_corrections(updates_df, warehouse)
        refresh_ratings(warehouse)

    updates_stream = inbox.rows(warehouse.spark, BOX_SCORE_UPDATES)
    output_tables = [
        warehouse.box_scores,
        warehouse.advanced_stats,
        warehouse.advanced_stats_standard,
    ]
    inbox.drain(updates_stream, "corrections", warehouse, process_batch, output_tables)
