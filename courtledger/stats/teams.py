"""Team season statistics, all derived from player box score lines."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from courtledger.functions.dates import season
from courtledger.operators.graph import connected_components, with_component
from courtledger.operators.keyed import join_lookup
from courtledger.operators.ordering import Ordering
from courtledger.stats.games import unpivot_game_sides, games, sums, with_short_names
from courtledger.stats.ratings import games_with_possessions
from courtledger.storage.scratch import pin

_TEAM_SEASON = ("season", "phase", "team")

LONG_REST_DAYS = 7
NO_PREVIOUS_GAME = -1


def standings(box_scores: DataFrame) -> DataFrame:
    """Return each team's record and longest win streak per season and phase."""
    results = unpivot_game_sides(pin(games(with_short_names(box_scores)))).withColumn(
        "season", season()
    )
    game_order = Ordering(_TEAM_SEASON, ["game_date", "opponent"])
    agg_exprs = {
        "games": "count(*)",
        "wins": "count_if(margin > 0)",
        "losses": "count_if(margin < 0)",
        "draws": "count_if(margin = 0)",
        "points_for": "sum(t_pts)",
        "points_against": "sum(o_pts)",
    }
    # Gaps and islands: wins in the same streak share a running count of losses and draws.
    return (
        game_order.accumulate(results, "setbacks", F.expr("int(margin <= 0)"))
        .groupBy(*_TEAM_SEASON, "setbacks")
        .agg(*(F.expr(f"{expr} AS {name}") for name, expr in agg_exprs.items()))
        .groupBy(*_TEAM_SEASON)
        .agg(*sums(agg_exprs), F.max("wins").alias("longest_win_streak"))
        .withColumn("win_pct", F.expr("wins / games"))
    )


def season_efficiency(box_scores: DataFrame) -> DataFrame:
    """Compute pace, points per 100 possessions and the four factors using the standard formulas."""
    games_df = games_with_possessions(box_scores, "tpm", "ftm")
    stats = "t_pts o_pts t_fgm t_tpm t_fga t_ftm t_tov t_orb o_drb".split()
    return (
        unpivot_game_sides(games_df.dropna(subset="game_possessions_standard"))
        .withColumn("season", season())
        .groupBy(*_TEAM_SEASON)
        .agg(
            F.count("*").alias("games"),
            F.sum("game_possessions_standard").alias("possessions"),
            *sums(stats),
        )
        .selectExpr(
            *_TEAM_SEASON,
            "games",
            "possessions",
            "possessions / games AS pace",
            "try_divide(100 * t_pts, possessions) AS off_efficiency",
            "try_divide(100 * o_pts, possessions) AS def_efficiency",
            "try_divide(t_fgm + 0.5D * t_tpm, t_fga) AS efg",
            "try_divide(t_tov, possessions) AS turnover_rate",
            "try_divide(t_orb, t_orb + o_drb) AS orb_rate",
            "try_divide(t_ftm, t_fga) AS free_throw_rate",
        )
    )


def head_to_head(box_scores: DataFrame) -> DataFrame:
    """Aggregate all games between each pair of teams, including the top single-game scorer."""
    top_line = "min(IF(pts IS NULL, NULL, struct(-pts AS rank, id, player_name, points_scored)))"
    return (
        games(with_short_names(box_scores), (), F.expr(f"{top_line} AS top"))
        .groupBy("team_a", "team_b")
        .agg(
            F.count("*").alias("games"),
            F.expr("count_if(a_pts > b_pts) AS a_wins"),
            F.expr("count_if(b_pts > a_pts) AS b_wins"),
            F.sum("a_pts").alias("a_points"),
            F.sum("b_pts").alias("b_points"),
            F.max("game_date").alias("last_game"),
            F.min("top")["player_name"].alias("top_scorer"),
            F.min("top")["points_scored"].alias("top_points"),
        )
    )


def rest_day_splits(box_scores: DataFrame) -> DataFrame:
    """Aggregate results and scoring by season and number of rest days before the game."""
    # At most one row per day, so the length of a season bounds each window partition.
    team_season_window = Window.partitionBy("team", "season").orderBy("game_date")
    days_off = F.datediff("game_date", F.lag("game_date").over(team_season_window)) - 1
    rest_days_df = (
        box_scores.select("team", "game_date")
        .dropna()
        .distinct()
        .withColumn("season", season())
        .withColumn(
            "rest_days",
            F.least(F.ifnull(days_off, F.lit(NO_PREVIOUS_GAME)), F.lit(LONG_REST_DAYS)),
        )
    )
    return (
        join_lookup(
            unpivot_game_sides(games(with_short_names(box_scores))),
            rest_days_df,
            ["team", "game_date"],
        )
        .groupBy("season", "rest_days")
        .agg(
            F.count("*").alias("side_count"),
            F.expr("count_if(margin > 0) AS wins"),
            F.sum("margin").alias("total_margin"),
            F.avg("t_pts").alias("mean_points"),
        )
    )


def defense_by_position(box_scores: DataFrame) -> DataFrame:
    """Compare the points each team allows to a position with that position's season average."""
    points_allowed_df = (
        with_short_names(box_scores.filter("minutes_played > 0"))
        .dropna(subset=("game_date", "opponent", "player_position", "pts"))
        .groupBy(
            season().alias("season"),
            F.col("opponent").alias("defending_team"),
            "player_position",
        )
        .agg(
            F.count("*").alias("line_count"),
            F.sum("mp").alias("minutes"),
            F.sum("pts").alias("points"),
        )
        .transform(pin)
    )
    position_keys = ["season", "player_position"]
    league_avg_df = points_allowed_df.groupBy(*position_keys).agg(
        F.expr("48 * sum(points) / sum(minutes) AS usual")
    )
    return join_lookup(points_allowed_df, league_avg_df, position_keys).selectExpr(
        *points_allowed_df.columns,
        "48 * points / minutes AS points_per48",
        "try_divide(48 * points / minutes, usual) AS relative_rate",
    )


def team_season_node(team_col: str) -> Column:
    """Build a team's node ID in the schedule graph, prefixed to keep seasons separate."""
    return F.concat_ws(":", "season", team_col)


def season_components(games_df: DataFrame) -> DataFrame:
    """Find connected components of :func:`team_season_node` nodes. Requires a ``season`` column."""
    edges = games_df.select(
        team_season_node("team_a").alias("a"), team_season_node("team_b").alias("b")
    )
    return connected_components(edges)


def schedule_components(box_scores: DataFrame) -> DataFrame:
    """Group the teams connected by a season's games, labelling each group by its lowest code."""
    games_df = games(with_short_names(box_scores)).withColumn("season", season())
    teams = (
        box_scores.select(season().alias("season"), "team")
        .dropna()
        .distinct()
        .withColumn("node", team_season_node("team"))
    )
    team_components = with_component(teams, "node", season_components(games_df))
    component_stats = team_components.groupBy("component").agg(
        F.min("team").alias("first_team"), F.count("*").alias("team_count")
    )
    return join_lookup(team_components, component_stats, ["component"]).selectExpr(
        "season", "team", "first_team AS component", "team_count"
    )
