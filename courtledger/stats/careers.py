"""Statistics over each player's ordered games: rolling form, streaks and team history.

The data can be heavily skewed by player name, especially for the pooled bench line, so these
functions avoid putting all of a player's lines in a single window partition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from courtledger.operators.keyed import join_lookup
from courtledger.operators.ordering import Ordering
from courtledger.schemas import POOLED_NAME
from courtledger.stats.derived import double_digit_count
from courtledger.stats.games import with_short_names

_CAREER_ORDERING = Ordering(["player_name"], ["game_date", "id"])


def rolling_form(box_scores: DataFrame) -> DataFrame:
    """Compute the player's rolling five-game stats and 30-day minutes total for each line."""
    lines = with_short_names(_filter_named_and_dated(box_scores)).select(
        "id", "player_name", "game_date", "mp", "pts", "fgm", "fga"
    )
    last5_window = _CAREER_ORDERING.window.rowsBetween(-4, Window.currentRow)
    rolling_metrics = {
        "last5_games": F.count("*").over(last5_window).cast("int"),
        "last5_points": F.avg("pts").over(last5_window),
        "last5_fg_pct": F.try_divide(
            F.sum("fgm").over(last5_window), F.sum("fga").over(last5_window)
        ),
    }
    rolling_stats = _CAREER_ORDERING.look_back(
        _CAREER_ORDERING.sliced(lines), 4, rolling_metrics
    )

    # Pre-aggregating to one row per player and day bounds the size of each window partition.
    window_30d = (
        Window.partitionBy("player_name")
        .orderBy(F.unix_date("game_date"))
        .rangeBetween(-29, 0)
    )
    rolling_minutes = (
        lines.groupBy("player_name", "game_date")
        .agg(F.sum("mp").alias("mp"))
        .select(
            "player_name",
            "game_date",
            F.sum("mp").over(window_30d).alias("minutes_30d"),
        )
    )
    return join_lookup(
        rolling_stats, rolling_minutes, ["player_name", "game_date"]
    ).select("id", "player_name", "game_date", *rolling_metrics, "minutes_30d")


def double_double_streaks(box_scores: DataFrame) -> DataFrame:
    """Count each player's double- and triple-doubles, and find their earliest longest streak."""
    lines = _filter_named_and_dated(box_scores).select(
        "id", "player_name", "game_date", double_digit_count().alias("categories")
    )
    is_double_double = F.col("categories") >= 2
    # Gaps and islands: all lines in a streak share the same running count of misses.
    streaks = (
        _CAREER_ORDERING.accumulate(lines, "misses", (~is_double_double).cast("int"))
        .filter(is_double_double)
        .groupBy("player_name", "misses")
        .agg(
            F.count("*").alias("length"),
            F.count_if(F.col("categories") >= 3).alias("triples"),
            F.min("game_date").alias("streak_start"),
            F.max("game_date").alias("streak_end"),
        )
    )
    streak_summary = streaks.groupBy("player_name").agg(
        F.sum("length").alias("double_doubles"),
        F.sum("triples").alias("triple_doubles"),
        F.max("length").alias("longest_streak"),
        F.expr("max_by(streak_start, struct(length, -misses)) AS streak_start"),
        F.expr("max_by(streak_end, struct(length, -misses)) AS streak_end"),
    )
    return (
        lines.groupBy("player_name")
        .agg(F.count("*").alias("games"))
        .join(streak_summary, "player_name", "left")
        .fillna(0, ["double_doubles", "triple_doubles", "longest_streak"])
    )


def team_stints(box_scores: DataFrame) -> DataFrame:
    """Return each player's continuous stints with a team, excluding the pooled bench line."""
    lines = (
        _filter_named_and_dated(box_scores)
        .filter(F.col("team").isNotNull() & (F.col("player_name") != POOLED_NAME))
        .select("id", "player_name", "game_date", "team")
    )
    lag_columns = {"previous_team": F.lag("team").over(_CAREER_ORDERING.window)}
    with_previous_team = _CAREER_ORDERING.look_back(
        _CAREER_ORDERING.sliced(lines), 1, lag_columns
    )
    team_changed = ~F.col("team").eqNullSafe(F.col("previous_team"))
    return (
        _CAREER_ORDERING.running_total(
            with_previous_team, "stint_no", team_changed.cast("int")
        )
        .groupBy("player_name", F.col("stint_no").cast("int").alias("stint_no"), "team")
        .agg(
            F.max(F.when(team_changed, F.col("previous_team"))).alias("previous_team"),
            F.min("game_date").alias("first_game"),
            F.max("game_date").alias("last_game"),
            F.count("*").alias("games"),
        )
    )


def _filter_named_and_dated(box_scores: DataFrame) -> DataFrame:
    return box_scores.filter("player_name IS NOT NULL AND game_date IS NOT NULL")
