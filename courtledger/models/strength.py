"""Least-squares models of what wins games: team strength, player impact and the four factors."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from courtledger.functions.dates import season
from courtledger.operators.keyed import join_lookup
from courtledger.operators.ridge import fit_ridge
from courtledger.stats.games import (
    unpivot_game_sides,
    games,
    with_short_names,
    with_side_totals,
)
from courtledger.storage.scratch import pin

TEAM_PENALTY = 1.0
PLAYER_PENALTY = 10.0


def schedule_adjusted_ratings(box_scores: DataFrame) -> DataFrame:
    """Return each team's points scored and allowed per season, adjusted for strength of schedule.

    A team's points in a game are modelled as the season mean plus the team's attack coefficient
    plus the opponent's defence coefficient.
    """
    games_df = _with_game_numbers(games(with_short_names(box_scores)))
    season_means = games_df.groupBy("season").agg(
        F.expr("avg(a_pts + b_pts) / 2 AS mean_points")
    )
    sides = pin(join_lookup(unpivot_game_sides(games_df), season_means, ["season"]))
    entries = sides.selectExpr(
        "season AS block",
        "2 * game_no + int(team < opponent) AS case_id",
        "explode(array(concat('+', team), concat('-', opponent))) AS term",
        "1 AS x",
        "t_pts - mean_points AS target",
    )
    coefficients = (
        fit_ridge(entries, TEAM_PENALTY, 1e-5)
        .groupBy(F.expr("substring(term, 2) AS team"), F.col("block").alias("season"))
        .agg(
            F.expr("max(weight) FILTER (WHERE term LIKE '+%') AS attack"),
            F.expr("max(weight) FILTER (WHERE term LIKE '-%') AS defence"),
        )
    )
    return (
        sides.groupBy("team", "season", "mean_points")
        .agg(F.count("*").alias("games"))
        .join(coefficients, ["team", "season"])
        .selectExpr(
            "season",
            "team",
            "games",
            "mean_points + attack AS adjusted_points_for",
            "mean_points + defence AS adjusted_points_against",
        )
    )


def player_impact(box_scores: DataFrame) -> DataFrame:
    """Estimate each player's effect on the final margin per season.

    This is regularised adjusted plus-minus (RAPM), which controls for teammates and opponents.
    It uses each player's share of the minutes in place of line-up data.
    """
    stat_lines = with_short_names(box_scores)
    games_df = _with_game_numbers(
        games(stat_lines, ["mp"]).filter("a_mp > 0 AND b_mp > 0")
    )
    sides = unpivot_game_sides(games_df.withColumn("target", F.expr("a_pts - b_pts")))
    entries = pin(
        with_side_totals(stat_lines.dropna(subset="player_name"), sides)
        .withColumnsRenamed(
            {"season": "block", "game_no": "case_id", "player_name": "term"}
        )
        .groupBy("case_id", "term", "block", "target")
        .agg(
            F.expr("sum(IF(team < opponent, 5, -5) * coalesce(mp, 0) / t_mp) AS x"),
            F.count("*").alias("lines"),
        )
    )
    return (
        entries.groupBy("term", "block")
        .agg(F.sum("lines").alias("line_count"))
        .join(fit_ridge(entries, PLAYER_PENALTY, 0.005), ["term", "block"])
        .selectExpr(
            "block AS season", "term AS player_name", "line_count", "weight AS impact"
        )
    )


def four_factor_weights(box_scores: DataFrame) -> DataFrame:
    """Regress the point margin on the four-factor differentials, per season.

    A single aggregation builds each season's normal equations. If they have no unique solution,
    the weights and ``r_squared`` are null.
    """
    factors = {
        "efg": "try_divide({0}_fgm + 0.5D * {0}_tpm, {0}_fga)",
        "tov": "try_divide({0}_tov, {0}_fga + 0.44D * {0}_fta + {0}_tov)",
        "orb": "try_divide({0}_orb, {0}_orb + {1}_drb)",
        "ft": "try_divide({0}_ftm, {0}_fga)",
    }
    diffs = [
        f"{sql.format('a', 'b')} - {sql.format('b', 'a')} AS {n}"
        for n, sql in factors.items()
    ]
    terms = [*factors, "margin"]
    moments = ", ".join(f"sum({left} * {right})" for left in terms for right in terms)
    output_cols = [*(f"{name}_weight" for name in factors), "r_squared"]

    @F.arrow_udf("array<double>")
    def solve_normal_equations(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        def fit_season(cross_products: list[float]) -> list[float | None] | None:
            gram = np.reshape(cross_products, (len(terms), len(terms)))
            xtx = gram[:-1, :-1]
            xty = gram[:-1, -1]
            yty = gram[-1, -1]
            if np.linalg.matrix_rank(xtx, hermitian=True, rtol=1e-13) < len(xtx):
                return None
            weights = np.linalg.solve(xtx, xty)
            return [*weights, weights @ xty / yty if yty else None]

        for batch in batches:
            yield pa.array(map(fit_season, batch.to_pylist()), pa.list_(pa.float64()))

    return (
        games(with_short_names(box_scores), "fgm tpm fga ftm fta tov orb drb".split())
        .selectExpr("game_date", *diffs, "double(a_pts - b_pts) AS margin")
        .dropna()
        .groupBy(season().alias("season"))
        .agg(F.count("*").alias("games"), F.expr(f"array({moments}) AS moments"))
        .withColumn("fit", solve_normal_equations("moments"))
        .selectExpr(
            "season",
            "games",
            *(f"fit[{i}] AS {name}" for i, name in enumerate(output_cols)),
        )
    )


def _with_game_numbers(games_df: DataFrame) -> DataFrame:
    """Add ``season`` and ``game_no`` to each game, materialising the result to keep ids stable.

    Games are ordered by the lowest team code within a few hops in the matchup graph. This gives
    adjacent ids to the games of teams that play each other, so few teams and players span
    multiple tiles of the ridge fit.
    """
    games_df = pin(games_df.withColumn("season", season()))
    edges_expr = "inline(array(struct(team_a, team_b), struct(team_b AS team_a, team_a AS team_b)))"
    matchups = games_df.selectExpr(edges_expr).distinct()
    clusters = matchups.withColumn("circle", F.least("team_a", "team_b"))
    for team_col in ("team_a", "team_b") * 2:
        clusters = clusters.withColumn(
            "circle", F.min("circle").over(Window.partitionBy(team_col))
        )
    clustered_df = games_df.join(clusters, ["team_a", "team_b"])
    sorted_df = clustered_df.orderBy("circle", "season", "team_a", "team_b").drop(
        "circle"
    )
    return pin(sorted_df.withColumn("game_no", F.monotonically_increasing_id()))
