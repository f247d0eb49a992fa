"""Queries that parse the report feeds and load them into a warehouse."""

from __future__ import annotations

from datetime import timedelta
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courtledger.jobs import totals
from courtledger.jobs.corrections import merge_corrections
from courtledger.jobs.ingest import ingest_box_scores
from courtledger.jobs.nightly import run_nightly
from courtledger.jobs.rebuild import rebuild_history, read_rebuilt_history
from courtledger.plans.sandbox import Sandbox
from courtledger.schemas import LINE
from courtledger.session import run_in_parallel
from courtledger.sources import layouts, reports
from courtledger.sources.dataset import load, load_texts
from courtledger.sources.layouts import Layout
from courtledger.sources.replay import quantile_range_filters
from courtledger.sources.reports import ARCHIVE, NIGHTLY, TOTALS, Feed
from courtledger.stats import feeds
from courtledger.stats.ratings import DEFENSIVE_COLUMNS, OFFENSIVE_COLUMNS
from courtledger.storage.writes import get_max_id
from courtledger.streaming.inbox import FileStreamSource
from courtledger.warehouse import Warehouse

_INGESTED_COLUMNS = (
    *LINE,
    "player_id",
    "row_id",
    "field_goal_percentage",
    "three_point_percentage",
    "free_throw_percentage",
    "assist_to_turnover",
    "dbl_trpl_double",
)
_LOCATION_COLUMNS = ("file_id AS report_id", "page_no", "line_no")
_RELINK_COLUMNS = (
    "game_date",
    "team",
    "player_name",
    "file_id AS report_id",
    "loaded_player_id",
    "player_id",
    "row_id",
)


def report_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the pages of both feeds with their phase and line counts, to detect broken downloads."""
    sandbox = Sandbox(spark, data_dir)
    nightly_pages, totals_pages = run_in_parallel(
        spark,
        lambda: reports.page_index(sandbox.text_files("nightly_reports"), NIGHTLY),
        lambda: reports.page_index(sandbox.text_files("totals_reports"), TOTALS),
    )
    return nightly_pages.unionByName(totals_pages).withColumnRenamed(
        "file_id", "report_id"
    )


def page_phase(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the nightly feed's lines with their phase, excluding banners, headers and blanks."""
    return _load_data_lines(spark, data_dir, NIGHTLY).selectExpr(
        *_LOCATION_COLUMNS, "phase", "line"
    )


def box_score_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the nightly feed's valid lines into typed columns, keeping duplicates."""
    lines = reports.box_score_lines(_load_data_lines(spark, data_dir, NIGHTLY))
    return lines.selectExpr(*_LOCATION_COLUMNS, *LINE)


def game_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each nightly data line's raw date field and, if it is valid, the parsed date."""
    date_field = layouts.NIGHTLY.fields["game_date"]
    return _load_data_lines(spark, data_dir, NIGHTLY).selectExpr(
        *_LOCATION_COLUMNS,
        f"{date_field.text} AS date_text",
        f"{date_field.value} AS game_date",
    )


def season_totals_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the valid regular-season lines of all cumulative reports into typed columns."""
    lines = reports.season_total_lines(_load_data_lines(spark, data_dir, TOTALS))
    return _placed(lines, layouts.SEASON_TOTALS)


def playoff_totals_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the valid playoff lines of all cumulative reports into typed columns."""
    lines = reports.playoff_total_lines(_load_data_lines(spark, data_dir, TOTALS))
    return _placed(lines, layouts.PLAYOFF_TOTALS)


def playoff_totals_project(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the parsed playoff lines without the fields that are not stored."""
    return playoff_totals_scan(spark, data_dir).drop(*layouts.UNSTORED_PLAYOFF_FIELDS)


def backfill_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the valid lines in the nightly report archive directory into typed columns."""
    files = Sandbox(spark, data_dir).text_files("archive_reports")
    lines = reports.box_score_lines(reports.data_lines(files, ARCHIVE))
    return lines.select("file_id", "page_no", "line_no", *LINE)


def report_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the rejected lines of all three feeds with their location and rejection reason."""
    rejects = (
        reports.rejected_lines(_load_data_lines(spark, data_dir, feed), feed)
        for feed in (NIGHTLY, TOTALS, ARCHIVE)
    )
    table = Sandbox(spark, data_dir).warehouse.report_rejects
    return table.append(reduce(DataFrame.unionByName, rejects)).drop("file_path")


def report_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the scorer corrections that first-write-wins ingestion discards."""
    return feeds.find_revisions(load_texts(spark, data_dir, "nightly_reports"))


def totals_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find players added, removed or changed between a league's consecutive cumulative reports."""
    return feeds.totals_changes(load_texts(spark, data_dir, "totals_reports"))


def totals_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each cumulative report with the box scores as of then, to find missing games."""
    return feeds.reconcile_totals(
        load_texts(spark, data_dir, "totals_reports"),
        load(spark, data_dir, "box_scores"),
    )


def nightly_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the nightly report files into the box-score table and return the inserted rows."""
    return _ingest(spark, data_dir, NIGHTLY).select(*_INGESTED_COLUMNS)


def archive_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill missing box scores from the archived reports and return the inserted rows."""
    return _ingest(spark, data_dir, ARCHIVE).select("file_id", *_INGESTED_COLUMNS)


def season_totals_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store each league's latest regular-season totals, linked to the roster."""
    warehouse = _refresh_totals(spark, data_dir, totals.SEASON_SNAPSHOT)
    return warehouse.season_totals.read().drop("fetched_at")


def playoff_totals_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store each league's latest playoff totals, linked to the roster."""
    warehouse = _refresh_totals(spark, data_dir, totals.PLAYOFF_SNAPSHOT)
    return warehouse.playoff_totals.read().drop("fetched_at")


def totals_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the latest totals for both phases in a single pass over the cumulative reports."""
    return totals.read_current_totals(
        _refresh_totals(
            spark, data_dir, totals.SEASON_SNAPSHOT, totals.PLAYOFF_SNAPSHOT
        )
    )


def nightly_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest both feeds, compute ratings and return a per-table run summary."""
    sandbox = Sandbox(spark, data_dir)
    nightly_path, totals_path, _ = run_in_parallel(
        spark,
        lambda: sandbox.deliver("nightly_reports"),
        lambda: sandbox.deliver("totals_reports"),
        lambda: sandbox.adopt("box_scores"),
    )
    summary = run_nightly(
        nightly_path, totals_path, sandbox.load("roster"), sandbox.warehouse
    )
    return summary.drop("finished_at")


def history_rebuild(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild history with roster links and ratings.

    Combines the corrected box-score table, the nightly feed and the archive.
    """
    sandbox = Sandbox(spark, data_dir).adopt("roster").adopt("box_scores")
    warehouse = sandbox.warehouse
    nightly_files, archive_files, _ = run_in_parallel(
        spark,
        lambda: sandbox.text_files("nightly_reports"),
        lambda: sandbox.text_files("archive_reports"),
        lambda: merge_corrections(sandbox.load("box_score_updates"), warehouse),
    )
    rebuild_history(nightly_files, archive_files, warehouse)
    return read_rebuilt_history(warehouse).select(
        "phase",
        "game_date",
        "team",
        "opponent",
        "player_name",
        "source",
        "source_id",
        "is_sound",
        "candidate_count",
        "player_id",
        "minutes_played",
        "points_scored",
        "def_rating",
        "off_rating",
    )


def _load_data_lines(spark: SparkSession, data_dir: str, feed: Feed) -> DataFrame:
    return reports.data_lines(load_texts(spark, data_dir, f"{feed.name}_reports"), feed)


def _placed(lines: DataFrame, layout: Layout) -> DataFrame:
    return lines.selectExpr(*_LOCATION_COLUMNS, *layout.columns)


def _ingest(spark: SparkSession, data_dir: str, feed: Feed) -> DataFrame:
    sandbox = Sandbox(spark, data_dir)
    files, _ = run_in_parallel(
        spark,
        lambda: sandbox.text_files(f"{feed.name}_reports"),
        lambda: sandbox.adopt("box_scores"),
    )
    return ingest_box_scores(files, sandbox.load("roster"), sandbox.warehouse, feed)


def _refresh_totals(
    spark: SparkSession, data_dir: str, *snapshots: totals.SnapshotConfig
) -> Warehouse:
    sandbox = Sandbox(spark, data_dir)
    files = sandbox.text_files("totals_reports")
    totals.refresh_totals(files, sandbox.load("roster"), sandbox.warehouse, snapshots)
    return sandbox.warehouse
