"""Run the jobs and the predefined queries from the command line."""

from __future__ import annotations

import argparse
import inspect
import json
from collections.abc import Callable, Sequence
from datetime import timedelta
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from courtledger.jobs import corrections, publish, ratings, registry, rosters, upkeep
from courtledger.jobs.directory import publish_directory
from courtledger.jobs.ingest import ingest_box_scores
from courtledger.jobs.nightly import run_nightly
from courtledger.jobs.rebuild import rebuild_history
from courtledger.operators.counts import row_counts
from courtledger.plans import catalog
from courtledger.schemas import BOX_SCORE_UPDATES, SIGNUPS, to_ddl
from courtledger.session import build_session
from courtledger.sources.csv_files import read_csv_files
from courtledger.sources.reports import ARCHIVE
from courtledger.sources.text_files import read_text_files
from courtledger.stats.games import FormulaMode
from courtledger.storage.compaction import ROWS_PER_FILE, compact, file_sizes
from courtledger.storage.database import Database
from courtledger.streaming import box_scores, reports, service
from courtledger.streaming.inbox import FileStreamSource
from courtledger.warehouse import Warehouse

STREAMS: dict[str, Callable[[FileStreamSource, Warehouse], None]] = {
    "nightly-reports": reports.ingest_new_reports,
    "totals-reports": reports.follow_totals,
    "corrections": box_scores.follow_corrections,
    "game-results": box_scores.follow_game_results,
    "player-totals": box_scores.follow_player_totals,
    "signups": service.follow_signups,
    "key-validation": service.validate_calls,
    "sessions": service.follow_sessions,
}


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Run one command, and show its result, if any, or write it to ``--output``."""
    options = _build_parser().parse_args(argv)
    if options.command == "list":
        for name, query in catalog.queries().items():
            print(f"{name:28}{inspect.getdoc(query).splitlines()[0]}")
        return
    spark = spark or build_session()
    if options.command == "query":
        result = catalog.queries()[options.name](spark, options.dataset)
    else:
        layout = options.period, options.buckets, options.by_phase
        result = options.job(Warehouse(spark, options.warehouse, *layout), options)
    if result is not None and options.output:
        result.write.parquet(options.output)
    elif result is not None:
        result.show(truncate=False)


def _adopt_parquet_files(warehouse: Warehouse, options: argparse.Namespace) -> None:
    """Initialize a warehouse table from existing Parquet files, without copying them."""
    getattr(warehouse, options.table).adopt(options.path)


def _import_roster(warehouse: Warehouse, options: argparse.Namespace) -> DataFrame:
    """Load roster CSV files, then relink the stored box scores whose player match has changed."""
    load_roster = rosters.merge_roster if options.merge else rosters.import_roster
    load_roster(read_csv_files(warehouse.spark, options.path), warehouse)
    roster_df = warehouse.roster.read()
    relinked_df = rosters.relink_box_scores(roster_df, warehouse)
    return row_counts(roster_rows=roster_df, relinked_lines=relinked_df)


def _import_profiles(warehouse: Warehouse, options: argparse.Namespace) -> DataFrame:
    """Append player-profile CSV files."""
    files_df = read_csv_files(warehouse.spark, options.path)
    return row_counts(added_rows=rosters.import_profiles(files_df, warehouse))


def _run_nightly_load(warehouse: Warehouse, options: argparse.Namespace) -> DataFrame:
    """Load both report feeds and refresh the ratings."""
    return run_nightly(
        options.nightly, options.totals, warehouse.roster.read(), warehouse
    )


def _backfill(warehouse: Warehouse, options: argparse.Namespace) -> DataFrame:
    """Backfill from a directory tree of archived nightly reports, and refresh the ratings."""
    files_df = read_text_files(warehouse.spark, options.path)
    inserted_df = ingest_box_scores(
        files_df, warehouse.roster.read(), warehouse, ARCHIVE
    )
    ratings.refresh_ratings(warehouse)
    return row_counts(added_rows=inserted_df)


def _apply_corrections(warehouse: Warehouse, options: argparse.Namespace) -> None:
    """Merge corrections from Parquet files, and refresh the ratings of the affected games."""
    updates = warehouse.spark.read.schema(to_ddl(BOX_SCORE_UPDATES)).parquet(
        options.path
    )
    corrections.merge_corrections(updates, warehouse)
    ratings.refresh_ratings(warehouse)


def _rebuild(warehouse: Warehouse, options: argparse.Namespace) -> DataFrame:
    """Rebuild the history, with ratings, from stored box scores, nightly feed and archive."""
    file_dfs = (
        read_text_files(warehouse.spark, path)
        for path in (options.nightly, options.archive)
    )
    rebuild_history(*file_dfs, warehouse)
    return warehouse.rebuilt_box_scores.read().groupBy("source", "is_sound").count()


def _rebuild_ratings_table(
    warehouse: Warehouse, options: argparse.Namespace
) -> DataFrame:
    """Rebuild a ratings table from all stored box scores."""
    ratings_df = ratings.rebuild_ratings(
        warehouse.box_scores.read(), warehouse, options.formulas
    )
    return row_counts(rated_lines=ratings_df)


def _audit(warehouse: Warehouse, _options: argparse.Namespace) -> DataFrame:
    """Validate the stored box scores and split them into a clean and a failing table."""
    upkeep.audit(warehouse.box_scores.read(), warehouse)
    violations_df = warehouse.failing_box_scores.read().selectExpr(
        "explode(rules) AS rule"
    )
    return violations_df.groupBy("rule").count()


def _compact(warehouse: Warehouse, options: argparse.Namespace) -> DataFrame:
    """Compact a table's small files. No other job may write to it at the same time."""
    table = getattr(warehouse, options.table)
    sizes_before = file_sizes(table)
    compact(table, options.rows_per_file)
    return row_counts(files_before=sizes_before, files_after=file_sizes(table))


def _repartition(warehouse: Warehouse, _options: argparse.Namespace) -> None:
    """Repartition the tables using --period, --buckets and --by-phase, and print their names."""
    for name in upkeep.repartition(warehouse):
        print(name)


def _export(warehouse: Warehouse, _options: argparse.Namespace) -> None:
    """Write the sorted export and the JSON game documents."""
    publish.export_in_game_order(warehouse.box_scores.read(), warehouse)
    publish.publish_game_documents(warehouse.box_scores.read(), warehouse)


def _export_player_directory(
    warehouse: Warehouse, _options: argparse.Namespace
) -> None:
    """Write one JSON document per player in the merged roster."""
    publish_directory(warehouse)


def _publish(warehouse: Warehouse, options: argparse.Namespace) -> DataFrame:
    """Insert missing box scores into a JDBC table, and show its control totals."""
    properties = (
        json.loads(Path(options.properties).read_text()) if options.properties else {}
    )
    database = Database(warehouse.spark, options.url, properties)
    target_df = publish.publish_to_database(
        warehouse.box_scores.read(), database, options.table
    )
    return publish.control_totals(target_df)


def _register(warehouse: Warehouse, options: argparse.Namespace) -> DataFrame:
    """Issue API keys for sign-ups in Parquet files. Keys are written to --output, never printed."""
    signups_df = warehouse.spark.read.schema(to_ddl(SIGNUPS)).parquet(options.path)
    responses_df = registry.register_emails(signups_df, warehouse)
    return responses_df if options.output else responses_df.groupBy("status").count()


def _run_stream(warehouse: Warehouse, options: argparse.Namespace) -> None:
    """Incrementally process new files in a directory."""
    STREAMS[options.stream](_build_inbox(options), warehouse)


def _stream_with_rosters(warehouse: Warehouse, options: argparse.Namespace) -> None:
    """Ingest the nightly report stream together with the roster file stream."""
    sources = _build_inbox(options), _build_inbox(options, options.rosters)
    reports.follow_reports_and_rosters(
        *sources, warehouse, timedelta(minutes=options.lag_minutes)
    )


def _stream_api_calls(warehouse: Warehouse, options: argparse.Namespace) -> None:
    """Process the API call stream together with the stream of newly issued keys."""
    sources = _build_inbox(options), _build_inbox(options, options.issued_keys)
    service.answer_calls(*sources, warehouse, timedelta(minutes=options.lag_minutes))


def _build_inbox(
    options: argparse.Namespace, path: str | None = None
) -> FileStreamSource:
    batch_settings = options.files_per_batch, options.poll_every, options.compact_every
    return FileStreamSource(path or options.path, *batch_settings)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="courtledger", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True)

    def add_command(name: str, summary: str) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(name, help=summary, description=summary)
        subparser.add_argument(
            "--output", help="a new folder for the result, as Parquet"
        )
        return subparser

    def add_job(
        name: str, handler: Callable, *path_args: str
    ) -> argparse.ArgumentParser:
        subparser = add_command(name, handler.__doc__)
        subparser.set_defaults(job=handler)
        subparser.add_argument(
            "--warehouse", required=True, help="the root folder of the tables"
        )
        subparser.add_argument(
            "--period",
            choices=("month", "day"),
            default="month",
            help="how it is partitioned",
        )
        subparser.add_argument(
            "--buckets",
            type=int,
            default=Warehouse.buckets,
            help="how its lookups are hashed",
        )
        subparser.add_argument(
            "--by-phase", action="store_true", help="keep the phases' lines apart"
        )
        for path_arg in path_args:
            subparser.add_argument(path_arg)
        return subparser

    def add_stream(
        name: str, handler: Callable, *extra_path_args: str
    ) -> argparse.ArgumentParser:
        subparser = add_job(name, handler, "path", *extra_path_args)
        subparser.add_argument("--files-per-batch", type=int)
        subparser.add_argument(
            "--poll-every", help='keep running, and look again after, say, "1 hour"'
        )
        subparser.add_argument(
            "--compact-every",
            type=int,
            default=FileStreamSource.compact_every,
            help="batches, or 0 for never",
        )
        if extra_path_args:
            subparser.add_argument(
                "--lag-minutes",
                type=float,
                default=0,
                help="how late the second feed may come",
            )
        return subparser

    subparsers.add_parser("list", help="Name and describe the ready-made queries.")
    query_parser = add_command("query", "Run a ready-made query on a dataset folder.")
    query_parser.add_argument("name", choices=catalog.queries(), metavar="name")
    query_parser.add_argument("dataset")

    add_job("adopt", _adopt_parquet_files, "path").add_argument(
        "--table", choices=("box_scores", "roster", "api_keys"), required=True
    )
    add_job("import-roster", _import_roster, "path").add_argument(
        "--merge",
        action="store_true",
        help="keep one row per player instead of appending",
    )
    add_job("import-profiles", _import_profiles, "path")
    add_job("nightly", _run_nightly_load, "nightly", "totals")
    add_job("backfill", _backfill, "path")
    add_job("correct", _apply_corrections, "path")
    add_job("rebuild", _rebuild, "nightly", "archive")
    add_job("rate", _rebuild_ratings_table).add_argument(
        "--formulas",
        choices=[mode.value for mode in FormulaMode],
        default=FormulaMode.HOUSE.value,
    )
    add_job("audit", _audit)
    compact_parser = add_job("compact", _compact)
    compact_parser.add_argument(
        "--table", choices=Warehouse.table_names(), default="box_scores"
    )
    compact_parser.add_argument("--rows-per-file", type=int, default=ROWS_PER_FILE)
    add_job("repartition", _repartition)
    add_job("export", _export)
    add_job("directory", _export_player_directory)
    publish_parser = add_job("publish", _publish, "url")
    publish_parser.add_argument("--table", default="box_scores")
    publish_parser.add_argument(
        "--properties", help="a JSON file with the user, password and so on"
    )
    add_job("register", _register, "path")
    add_stream("follow", _run_stream).add_argument(
        "--stream", choices=STREAMS, required=True
    )
    add_stream("follow-with-rosters", _stream_with_rosters, "rosters")
    add_stream("answer-calls", _stream_api_calls, "issued_keys")
    return parser
