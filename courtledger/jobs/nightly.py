"""Nightly job: load both feeds, refresh the ratings and record a load summary for each table."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courtledger.jobs.ingest import quarantine, store_box_score_lines
from courtledger.jobs.ratings import refresh_ratings
from courtledger.jobs.totals import (
    PLAYOFF_SNAPSHOT,
    SEASON_SNAPSHOT,
    SnapshotConfig,
    store_total_lines,
)
from courtledger.operators.counts import row_counts
from courtledger.operators.keyed import anti_join
from courtledger.session import run_in_parallel
from courtledger.sources import reports
from courtledger.sources.text_files import read_text_files
from courtledger.stats.identity import UNMATCHED_ID
from courtledger.storage.scratch import ScratchDir
from courtledger.warehouse import LOAD_SUMMARY, Warehouse

Summary = dict[str, object]


def run_nightly(
    nightly_path: str, totals_path: str, roster_df: DataFrame, warehouse: Warehouse
) -> DataFrame:
    """Load the reports in both directories and return the stored summary, one row per table.

    Reruns are idempotent for the data tables, even after a partial failure.
    """
    spark = warehouse.spark
    with ScratchDir(spark) as scratch:

        def read_data_lines(path: str, feed: reports.Feed) -> DataFrame:
            return scratch.pin(reports.data_lines(read_text_files(spark, path), feed))

        nightly_df, totals_df = run_in_parallel(
            spark,
            lambda: read_data_lines(nightly_path, reports.NIGHTLY),
            lambda: read_data_lines(totals_path, reports.TOTALS),
        )
        rejected_df = reports.rejected_lines(nightly_df, reports.NIGHTLY).unionByName(
            reports.rejected_lines(totals_df, reports.TOTALS)
        )
        (box_score_summary, ratings_summary), season_summary, playoff_summary, _ = (
            run_in_parallel(
                spark,
                lambda: [
                    _load_box_scores(nightly_df, roster_df, warehouse),
                    _refresh_advanced_stats(warehouse),
                ],
                lambda: _load_totals(totals_df, roster_df, warehouse, SEASON_SNAPSHOT),
                lambda: _load_totals(totals_df, roster_df, warehouse, PLAYOFF_SNAPSHOT),
                lambda: quarantine(rejected_df, warehouse),
            )
        )
    arrow_table = pa.Table.from_pylist(
        [box_score_summary, season_summary, playoff_summary, ratings_summary]
    )
    summary_df = spark.createDataFrame(arrow_table)
    return warehouse.load_summaries.append(
        summary_df.withColumn("finished_at", F.now())
    )


def _load_box_scores(
    lines_df: DataFrame, roster_df: DataFrame, warehouse: Warehouse
) -> Summary:
    before_df = warehouse.box_scores.read()
    inserted_df = store_box_score_lines(lines_df, roster_df, warehouse, reports.NIGHTLY)
    return _summary(
        "box_scores", before_df, warehouse.box_scores.read(), lines_df, inserted_df
    )


def _load_totals(
    lines_df: DataFrame,
    roster_df: DataFrame,
    warehouse: Warehouse,
    snapshot: SnapshotConfig,
) -> Summary:
    before_df = snapshot.table(warehouse).read()
    store_total_lines(lines_df, roster_df, warehouse, snapshot)
    after_df = snapshot.table(warehouse).read()
    inserted_df = anti_join(
        after_df, before_df, ["report_id", "league_id", "fetched_at"]
    )
    phase_lines_df = lines_df.filter(F.col("phase") == snapshot.phase)
    return _summary(snapshot.target, before_df, after_df, phase_lines_df, inserted_df)


def _refresh_advanced_stats(warehouse: Warehouse) -> Summary:
    before_df = warehouse.advanced_stats.read()
    refresh_ratings(warehouse)
    return _summary("advanced_stats", before_df, warehouse.advanced_stats.read())


def _summary(
    target: str,
    before_df: DataFrame,
    after_df: DataFrame,
    lines_df: DataFrame | None = None,
    inserted_df: DataFrame | None = None,
) -> Summary:
    dfs_by_metric = {"rows_before": before_df, "rows_after": after_df}
    if lines_df is not None:
        dfs_by_metric |= {
            "data_lines": lines_df,
            "rejected_lines": lines_df.filter("reason IS NOT NULL"),
            "unmatched_rows": inserted_df.filter(F.col("player_id") == UNMATCHED_ID),
        }
    metrics = row_counts(**dfs_by_metric).first().asDict()
    return dict.fromkeys(LOAD_SUMMARY, 0) | metrics | {"target": target}
