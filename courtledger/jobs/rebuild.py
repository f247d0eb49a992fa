"""Rebuild a single linked and rated history from the stored lines, nightly feed and archive."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courtledger.jobs.ingest import quarantine
from courtledger.jobs.ratings import stage_ratings
from courtledger.operators.keyed import first_per_key
from courtledger.schemas import BOX_SCORES, COUNTS, LINE, PLAYER_GAME, conform_to_schema
from courtledger.session import run_in_parallel
from courtledger.sources import reports
from courtledger.sources.reports import ARCHIVE, NIGHTLY, Feed
from courtledger.stats.games import with_short_names
from courtledger.stats.identity import link_lines, make_cell_linker
from courtledger.stats.quality import SINGLE_LINE_RULES
from courtledger.storage.cells import CELL, CellPartitioner
from courtledger.storage.scratch import ScratchDir
from courtledger.storage.table import PartitionSegment
from courtledger.warehouse import LINE_SOURCE_COLUMNS, Warehouse

STORED_SOURCE = "stored"
# In priority order, most trusted source first.
SOURCES = [STORED_SOURCE, NIGHTLY.name, ARCHIVE.name]

_CANDIDATE_SCHEMA = {**LINE_SOURCE_COLUMNS, "received_at": "timestamp", **LINE}


def rebuild_history(
    nightly_files: DataFrame, archive_files: DataFrame, warehouse: Warehouse
) -> None:
    """Overwrite the rebuilt box scores and their ratings without modifying the stored box scores.

    For each player-game, keep the first candidate that passes every audit rule, falling back to the
    first candidate. Candidates are ordered by :data:`SOURCES`, then by delivery order. Those
    missing a date, team or name are written to ``left_out_lines``.

    All three tables are staged before any is swapped in, so a failed job leaves the old ones
    intact. Lines and ratings are keyed by date, team and player, so even a failure between two
    swaps can only leave a line with its own previous rating, or none.
    """
    stored_candidates = warehouse.box_scores.read().selectExpr(
        f"'{STORED_SOURCE}' AS source", "id AS source_id", *LINE
    )
    missing_key_reason = F.coalesce(
        *(F.when(F.isnull(name), f"missing_{name}") for name in PLAYER_GAME)
    )
    with ScratchDir(warehouse.spark) as scratch:
        feed_candidates = [
            _read_feed_candidates(files, feed, warehouse, scratch)
            for files, feed in ((nightly_files, NIGHTLY), (archive_files, ARCHIVE))
        ]
        conformed_dfs = (
            conform_to_schema(df, _CANDIDATE_SCHEMA)
            for df in (stored_candidates, *feed_candidates)
        )
        candidates = reduce(DataFrame.union, conformed_dfs).withColumn(
            "reason", missing_key_reason
        )
        staged_rejects, staged_lines = run_in_parallel(
            warehouse.spark,
            lambda: warehouse.left_out_lines.stage(
                candidates.filter("reason IS NOT NULL")
            ),
            lambda: _stage_best_candidates(
                candidates.filter("reason IS NULL"), warehouse
            ),
        )
        rebuilt_box_scores = conform_to_schema(
            warehouse.rebuilt_box_scores.read_staged(staged_lines), BOX_SCORES
        )
        staged_ratings = stage_ratings(rebuilt_box_scores, warehouse.rebuilt_ratings)
        warehouse.left_out_lines.swap(staged_rejects)
        warehouse.rebuilt_box_scores.swap(staged_lines)
        warehouse.rebuilt_ratings.swap(staged_ratings)


def read_rebuilt_history(warehouse: Warehouse) -> DataFrame:
    """Return the rebuilt lines, with ratings where the team is paired with an opponent."""
    ratings = warehouse.rebuilt_ratings.read().drop("opponent")
    return warehouse.rebuilt_box_scores.read().join(ratings, list(PLAYER_GAME), "left")


def _read_feed_candidates(
    files: DataFrame, feed: Feed, warehouse: Warehouse, scratch: ScratchDir
) -> DataFrame:
    lines = scratch.pin(reports.data_lines(files, feed))
    quarantine(reports.rejected_lines(lines, feed), warehouse)
    return reports.box_score_lines(lines).selectExpr(
        f"'{feed.name}' AS source", "file_id AS source_id", *feed.line_order, *LINE
    )


def _stage_best_candidates(
    candidates: DataFrame, warehouse: Warehouse
) -> list[PartitionSegment]:
    """Deduplicate, link and write each player-game in one task, so it is shuffled only once."""
    partitioner = CellPartitioner.of(warehouse.rebuilt_box_scores, candidates, "team")
    best_candidates = _select_best_candidates(partitioner.deal(candidates, COUNTS))
    name_linker = make_cell_linker(partitioner, candidates)
    return partitioner.stage(
        link_lines(best_candidates, warehouse.roster.read(), name_linker)
    )


def _select_best_candidates(candidates: DataFrame) -> DataFrame:
    is_valid = F.expr(
        f"({' OR '.join(SINGLE_LINE_RULES.values())}) IS NOT TRUE AS is_sound"
    )
    source_priority = F.array_position(F.lit(SOURCES), F.col("source"))
    return first_per_key(
        with_short_names(candidates).select(*_CANDIDATE_SCHEMA, CELL, is_valid),
        [*PLAYER_GAME, CELL],
        [
            ~F.col("is_sound"),
            source_priority,
            "received_at",
            "source_id",
            "page_no",
            "line_no",
        ],
        F.count("*").alias("candidate_count"),
    )
