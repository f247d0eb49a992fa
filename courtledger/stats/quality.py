"""Data quality checks on box scores: invalid lines, duplicates, incomplete games and late loads."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from courtledger.functions.dates import utc_day
from courtledger.operators.keyed import first_per_key, join_lookup
from courtledger.schemas import COUNTS, PLAYER_GAME
from courtledger.stats.games import aggregate_sides, with_short_names, with_side_totals
from courtledger.storage.scratch import pin

# Maps each rule name to its failure condition. A condition that evaluates to null is not a failure.
ARITHMETIC_RULES = {
    "missing_count": " OR ".join(f"{stat} IS NULL" for stat in COUNTS),
    "negative_count": f"least({', '.join(COUNTS)}) < 0",
    "made_over_attempts": "fgm > fga OR tpm > tpa OR ftm > fta",
    "rebound_sum": "trb != orb + drb",
    "point_sum": "pts != 2 * fgm + tpm + ftm",
}
SINGLE_LINE_RULES = {
    "missing_key": "game_date IS NULL OR team IS NULL OR opponent IS NULL OR player_name IS NULL",
    **ARITHMETIC_RULES,
}
LINE_RULES = {**SINGLE_LINE_RULES, "repeat": "id > first_id"}


def failed_checks(conditions: dict[str, str]) -> Column:
    """Build an array column with the names of the checks whose failure condition is true."""
    check_exprs = (
        f"IF({condition}, '{name}', NULL)" for name, condition in conditions.items()
    )
    return F.expr(f"array_compact(array({', '.join(check_exprs)}))")


def failing_lines(box_scores: DataFrame) -> DataFrame:
    """Return the lines that fail validation, with the failed rule names in ``rules``."""
    duplicate_keys = (
        box_scores.groupBy(*PLAYER_GAME)
        .agg(F.min("id").alias("first_id"), F.count("*").alias("copies"))
        .filter("copies > 1")
    )
    return (
        join_lookup(with_short_names(box_scores), duplicate_keys, PLAYER_GAME)
        .filter(" OR ".join(LINE_RULES.values()))
        .select(*box_scores.columns, failed_checks(LINE_RULES).alias("rules"))
    )


def deduplicate_player_games(box_scores: DataFrame) -> DataFrame:
    """Keep the line with the lowest id per player-game, adding ``copies`` and ``has_conflict``."""
    stats_struct = f"struct({', '.join(COUNTS)})"
    return first_per_key(
        box_scores,
        PLAYER_GAME,
        ["id"],
        F.count("*").alias("copies"),
        F.expr(f"min({stats_struct}) != max({stats_struct}) AS has_conflict"),
    )


def incomplete_games(box_scores: DataFrame) -> DataFrame:
    """Flag sides with no matching opponent side, multiple opponents or mismatched minutes.

    Only flagged sides are returned. Their ratings are unreliable.
    """
    all_sides = pin(aggregate_sides(with_short_names(box_scores), ["mp"]))
    opponent_sides = all_sides.filter("team != opponent").selectExpr(
        "phase",
        "game_date",
        "opponent AS team",
        "team AS opponent",
        "t_mp AS mirror_mp",
        "true AS mirrored",
    )
    team_day_keys = ["team", "game_date", "phase"]
    multi_opponent_days = (
        all_sides.groupBy(*team_day_keys)
        .agg(F.count("*").alias("opponents"))
        .filter("opponents > 1")
    )
    return (
        join_lookup(
            with_side_totals(all_sides, opponent_sides, "left"),
            multi_opponent_days,
            team_day_keys,
        )
        .selectExpr(
            *all_sides.columns,
            "mirror_mp",
            "mirrored IS NULL AS no_mirror",
            "opponents IS NOT NULL AS several_opponents",
            "mirrored IS NOT NULL AND coalesce(t_mp != mirror_mp, true) AS minutes_differ",
        )
        .filter("no_mirror OR several_opponents OR minutes_differ")
    )


def load_lateness(box_scores: DataFrame) -> DataFrame:
    """Summarize the load delay, in days, for each game date.

    The exact p99 is computed from a histogram of delays, which stays small with one bucket per day.
    """
    date_window = Window.partitionBy("game_date")
    return (
        box_scores.filter("game_date IS NOT NULL")
        .groupBy(
            "game_date", F.datediff(utc_day("loaded_at"), "game_date").alias("delay")
        )
        .agg(F.count("*").alias("lines"))
        .withColumns(
            {
                "so_far": F.sum("lines").over(date_window.orderBy("delay")),
                "total": F.sum("lines").over(date_window),
            }
        )
        .groupBy("game_date")
        .agg(
            F.sum("lines").alias("line_count"),
            F.expr("sum(IF(delay > 1, lines, 0)) AS late_lines"),
            F.expr("min(delay) FILTER (WHERE 100 * so_far >= 99 * total) AS p99_delay"),
            F.max("delay").alias("max_delay"),
            F.count("*").alias("load_days"),
        )
    )
