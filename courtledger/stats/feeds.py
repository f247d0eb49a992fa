"""Revision tracking, snapshot diffs and box-score reconciliation for the report feeds."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from courtledger.functions.dates import season, utc_day
from courtledger.operators.keyed import first_per_key, join_lookup
from courtledger.operators.ordering import Ordering
from courtledger.schemas import COUNTS, PLAYER_GAME, REGULAR
from courtledger.sources import reports
from courtledger.storage.scratch import pin


def find_revisions(nightly_reports: DataFrame) -> DataFrame:
    """Return one row per stat that differs between a player-game's first and last delivery.

    Ingestion keeps only the first line, so these are the corrections it discards.
    """
    lines = reports.box_score_lines(
        reports.data_lines(nightly_reports, reports.NIGHTLY)
    )
    delivery_expr = f"struct({', '.join(reports.NIGHTLY.line_order)}, array({', '.join(COUNTS)}) counts)"
    comparison_structs = ", ".join(
        f"struct('{stat}' AS stat, old.counts[{index}] old_value, new.counts[{index}] new_value)"
        for index, stat in enumerate(COUNTS)
    )
    return (
        lines.selectExpr(*PLAYER_GAME, f"{delivery_expr} AS delivery")
        .groupBy(*PLAYER_GAME)
        .agg(
            F.min("delivery").alias("old"),
            F.max("delivery").alias("new"),
            F.count("*").alias("deliveries"),
        )
        .filter("old.counts != new.counts")
        .selectExpr(
            *PLAYER_GAME,
            f"inline(array({comparison_structs}))",
            "old.file_id AS old_report_id",
            "new.file_id AS new_report_id",
            "deliveries",
        )
        .filter("old_value != new_value")
    )


def totals_changes(totals_reports: DataFrame) -> DataFrame:
    """Return the players added, removed or changed between each league's consecutive snapshots."""
    deltas = {
        "games_delta": "games_played",
        "minutes_delta": "tot_min",
        "points_delta": "tot_pts",
    }
    report_keys = ["league_id", "received_at", "file_id"]
    player_keys = ["team", "name_team"]
    lines = _season_totals(totals_reports).select(
        *report_keys, *player_keys, "page_no", "line_no", *deltas.values()
    )
    deduplicated = pin(
        first_per_key(lines, [*report_keys, *player_keys], ["page_no", "line_no"])
    )

    ordering = Ordering(["league_id"], reports.TOTALS.arrival)
    lag_columns = {"previous_report_id": F.lag("file_id").over(ordering.window)}
    # Sign the current snapshot +1 and the previous one -1, so that summing gives their difference.
    signed_reports = (
        ordering.look_back(
            ordering.sliced(pin(deduplicated.select(*report_keys).distinct())),
            1,
            lag_columns,
        )
        .dropna(subset="previous_report_id")
        .selectExpr(
            "file_id AS report_id",
            "previous_report_id",
            "stack(2, file_id, 1, previous_report_id, -1) AS (file_id, sign)",
        )
    )
    return (
        join_lookup(deduplicated, signed_reports, ["file_id"], "inner")
        .groupBy("league_id", "report_id", "previous_report_id", *player_keys)
        .agg(
            F.expr(
                "CASE sum(sign) WHEN 1 THEN 'added' WHEN -1 THEN 'removed' ELSE 'changed' END"
            ).alias("change_type"),
            *(
                F.expr(f"int(sum(sign * {field})) AS {delta}")
                for delta, field in deltas.items()
            ),
        )
        .filter(
            " OR ".join(
                ["change_type != 'changed'", *(f"{delta} != 0" for delta in deltas)]
            )
        )
    )


def reconcile_totals(totals_reports: DataFrame, box_scores: DataFrame) -> DataFrame:
    """Reconcile each snapshot line with the regular-season box scores dated before the snapshot.

    The as-of join is implemented as a running total over the union of game days and snapshot
    days, aggregated to one row per player and day.
    """
    player_day_keys = ["player_name", "team", "day"]
    feed_totals = pin(
        _season_totals(totals_reports).select(
            F.col("file_id").alias("report_id"),
            "page_no",
            "line_no",
            "team",
            F.substring_index("name_team", ",", 2).alias("player_name"),
            F.col("games_played").alias("feed_games"),
            F.col("tot_pts").alias("feed_points"),
            utc_day("received_at").alias("day"),
        )
    )
    regular_season_lines = (
        box_scores.filter(F.col("phase") == REGULAR)
        .selectExpr(
            "player_name",
            "team",
            "game_date AS day",
            "true AS is_game",
            "points_scored",
        )
        .dropna(subset=player_day_keys)
    )
    prior_days_window = (
        Window.partitionBy("player_name", "team", season("day"))
        .orderBy("day")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    stored_totals = (
        regular_season_lines.unionByName(
            feed_totals.select(*player_day_keys), allowMissingColumns=True
        )
        .groupBy(*player_day_keys)
        .agg(
            F.count("is_game").alias("games"),
            F.sum("points_scored").alias("points"),
            F.expr("any(is_game IS NULL) AS has_snapshot"),
        )
        .select(
            *player_day_keys,
            "has_snapshot",
            F.zeroifnull(F.sum("games").over(prior_days_window)).alias("stored_games"),
            F.zeroifnull(F.sum("points").over(prior_days_window)).alias(
                "stored_points"
            ),
        )
        .filter("has_snapshot")
    )
    return join_lookup(feed_totals, stored_totals, player_day_keys).selectExpr(
        "* EXCEPT (day, has_snapshot)",
        "CASE WHEN stored_games < feed_games THEN 'games_missing'"
        " WHEN stored_games > feed_games THEN 'games_extra'"
        " WHEN stored_points != feed_points THEN 'points_differ' ELSE 'ok' END AS status",
    )


def _season_totals(totals_reports: DataFrame) -> DataFrame:
    return reports.season_total_lines(
        reports.data_lines(totals_reports, reports.TOTALS)
    )
