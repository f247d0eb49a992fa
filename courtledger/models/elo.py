"""Elo ratings without a step per date and without gathering the teams that meet.

Each team replays its own games against the ratings that its opponents had in the previous pass,
and hands its new ratings to them. The only fixed point of that is the true history. A game passes
on at most 3% of an opponent's error, so the number of passes follows the games per team, about
twenty for two hundred, and not the number of teams or dates.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courtledger.session import ship_library, task_slots
from courtledger.stats.games import unpivot_game_sides, games, with_short_names
from courtledger.storage.scratch import LoopState

INITIAL_RATING = 1500.0
# The most that a game can move a rating, and the lead at which the odds are ten to one.
K_FACTOR = 20
ELO_SCALE = 400
# The ratings have settled when none moves by more than this.
TOLERANCE = 1e-7
SIDES_PER_TASK = 1_000_000

_SIDES_SCHEMA = (
    "team string, opponent string, day int, score double, rating double, "
    "opponent_rating double, opponent_after double, moved double"
)


def compute_elo_history(box_scores: DataFrame) -> DataFrame:
    """Each team's rating before and after every date on which it has a game.

    All games of a date use the ratings from before that date.
    """
    ship_library(box_scores.sparkSession)
    sides = LoopState(
        unpivot_game_sides(games(with_short_names(box_scores))).selectExpr(
            "team",
            "opponent",
            "unix_date(game_date) AS day",
            "(1 + signum(margin)) / 2 AS score",
            f"{INITIAL_RATING}D AS rating",
            f"{INITIAL_RATING}D AS opponent_rating",
        )
    )
    tasks = sides.rows.count() // SIDES_PER_TASK + task_slots(box_scores.sparkSession)
    while True:
        dealt = sides.rows.withColumn("task", F.pmod(F.xxhash64("team"), tasks))
        sides.advance(dealt.groupBy("task").applyInArrow(_replay_games, _SIDES_SCHEMA))
        if sides.rows.filter(F.col("moved") > TOLERANCE).isEmpty():
            break
    team_day = F.expr("opponent AS team"), F.expr(
        "date_from_unix_date(day) AS game_date"
    )
    return sides.rows.groupBy(*team_day).agg(
        F.count("*").alias("games"),
        F.max("opponent_rating").alias("rating_before"),
        F.max("opponent_after").alias("rating_after"),
    )


def _replay_games(sides: pa.Table) -> pa.Table:
    """Replay some teams side by side, and return their games as their opponents see them."""
    sides = sides.sort_by("day")
    teams = sides["team"].combine_chunks().dictionary_encode().indices.to_numpy()
    days, scores, faced = (
        sides[name].to_numpy() for name in ("day", "score", "opponent_rating")
    )
    ratings = np.full(teams.max() + 1, INITIAL_RATING)
    before, after = np.empty((2, len(sides)))
    for today in np.split(np.arange(len(sides)), np.flatnonzero(np.diff(days)) + 1):
        before[today] = ratings[teams[today]]
        expected = 1 / (1 + 10 ** ((faced[today] - before[today]) / ELO_SCALE))
        np.add.at(ratings, teams[today], K_FACTOR * (scores[today] - expected))
        after[today] = ratings[teams[today]]
    return pa.table(
        {
            "team": sides["opponent"],
            "opponent": sides["team"],
            "day": days,
            "score": 1 - scores,
            "rating": faced,
            "opponent_rating": before,
            "opponent_after": after,
            "moved": np.abs(before - sides["rating"].to_numpy()),
        }
    )
