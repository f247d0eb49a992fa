"""Possessions and individual ratings, based on Dean Oliver's *Basketball on Paper* (2004).

Team-level terms are computed once per side (one team in one game), then attached to the player
lines in a single join. Undefined values become null instead of failing the job. The ``D`` suffix
marks a literal as a double; without it Spark would use decimal arithmetic.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from courtledger.functions.rounding import two_places_of_float
from courtledger.schemas import COUNTS
from courtledger.stats.games import (
    GAME,
    SIDE,
    SIDE_JOIN,
    FormulaMode,
    games,
    paired_in_one_scan,
    paired_sides,
    with_short_names,
    with_side_totals,
)
from courtledger.storage.cells import CellPartitioner

LINE_LABELS = ("id", "game_date", "team", "opponent", "player_name")
DEFENSIVE_COLUMNS = ("stops", "stops_pct", "team_def_rating", "def_rating")
OFFENSIVE_COLUMNS = ("game_score", "usage_rate", "eff_fg_pct", "off_rating")

_TEAM_STATS = "mp pts made att tpm ftm fta orb drb ast pf stl blk tov".split()
_OPPONENT_STATS = "mp pts made att ftm fta orb drb tov".split()

Pairing = Callable[[DataFrame, Sequence[str], Sequence[str]], DataFrame]


def advanced_stats(
    box_scores: DataFrame,
    formulas: FormulaMode = FormulaMode.HOUSE,
    partitioner: CellPartitioner | None = None,
) -> DataFrame:
    """Compute the eight ratings for each line of a paired side, using ``partitioner`` if given."""
    rated_df = rated_lines(box_scores, formulas, paired_in_one_scan, partitioner)
    return rated_df.select(*LINE_LABELS, *DEFENSIVE_COLUMNS, *OFFENSIVE_COLUMNS)


def rated_lines(
    box_scores: DataFrame,
    formulas: FormulaMode = FormulaMode.HOUSE,
    pairing_fn: Pairing = paired_sides,
    partitioner: CellPartitioner | None = None,
) -> DataFrame:
    """Return the player lines of paired sides with all ratings and intermediate terms.

    Select only the columns you need; Spark prunes the rest from both the computation and the scan.
    """
    house = FormulaMode(formulas) is FormulaMode.HOUSE
    # Both inputs grow with the data, so neither is worth broadcasting. The shuffle also keeps the
    # team and player formulas in separate codegen methods, each small enough for the JIT.
    team_sides = rated_sides(box_scores, formulas, pairing_fn).hint("merge")
    if partitioner:
        partitioned_df = with_short_names(
            partitioner.deal(box_scores, COUNTS), formulas
        )
        lines = partitioner.join(partitioned_df, team_sides, SIDE_JOIN, "inner")
    else:
        lines = with_side_totals(with_short_names(box_scores, formulas), team_sides)
    return (
        lines.transform(_with_defence, house)
        .transform(_with_possessions_used, house)
        .transform(_with_points_produced)
        .transform(_with_offence)
    )


def rated_sides(
    box_scores: DataFrame,
    formulas: FormulaMode = FormulaMode.HOUSE,
    pairing_fn: Pairing = paired_sides,
) -> DataFrame:
    """Return paired sides with possessions and the team-level offensive and defensive terms."""
    house = FormulaMode(formulas) is FormulaMode.HOUSE
    paired = _with_expressions(
        pairing_fn(
            with_short_names(box_scores, formulas), _TEAM_STATS, _OPPONENT_STATS
        ),
        orb_share="try_divide(t_orb, t_orb + o_drb)",
        opp_orb_share="try_divide(o_orb, o_orb + t_drb)",
        team_possessions=_possessions_sql("t", "o"),
        opp_possessions=_possessions_sql("o", "t"),
    )
    return paired.transform(_with_team_defence, house).transform(_with_team_offence)


def team_possessions(
    box_scores: DataFrame, formulas: FormulaMode = FormulaMode.HOUSE
) -> DataFrame:
    """Return team and opponent possessions for each paired side, with the underlying totals."""
    aliases = {
        "fg": "made",
        "fga": "att",
        "fta": "fta",
        "orb": "orb",
        "drb": "drb",
        "tov": "tov",
    }
    return rated_sides(box_scores, formulas).selectExpr(
        *SIDE,
        *(f"t_{stat} AS team_{alias}" for alias, stat in aliases.items()),
        *(f"o_{stat} AS opp_{alias}" for alias, stat in aliases.items()),
        "team_possessions",
        "opp_possessions",
    )


def games_with_possessions(box_scores: DataFrame, *stats: str) -> DataFrame:
    """Return games with ``stats`` totals and the two teams' mean possessions, in both modes."""
    required_stats = ("made", "att", "fgm", "fga", "fta", "orb", "drb", "tov")

    def mean_possessions_sql(*shot_cols: str) -> str:
        return f"0.5D * (({_possessions_sql('a', 'b', *shot_cols)}) + ({_possessions_sql('b', 'a', *shot_cols)}))"

    return _with_expressions(
        games(with_short_names(box_scores), (*required_stats, *stats)),
        game_possessions=mean_possessions_sql("made", "att"),
        game_possessions_standard=mean_possessions_sql("fgm", "fga"),
    )


def game_possessions(box_scores: DataFrame) -> DataFrame:
    """Return each game's possession count in both formula modes."""
    return games_with_possessions(box_scores).select(
        *GAME, "game_possessions", "game_possessions_standard"
    )


def game_score() -> Column:
    """Compute John Hollinger's Game Score for a player line. Expects the short column names."""
    return _round_expression(
        "pts + 0.4D * made - 0.7D * att - 0.4D * (fta - ftm) + 0.7D * orb + 0.3D * drb"
        " + stl + 0.7D * ast + 0.7D * blk - 0.4D * pf - tov"
    )


def effective_field_goal_percentage() -> Column:
    """Compute eFG%, counting a three-pointer as 1.5 field goals; 0 if there are no attempts."""
    return _round_expression("coalesce(try_divide(fgm + 0.5D * tpm, att), 0)")


def _possessions_sql(team: str, opp: str, made: str = "made", att: str = "att") -> str:
    orb_share = f"try_divide({team}_orb, {team}_orb + {opp}_drb)"
    missed = f"({team}_{att} - {team}_{made})"
    return f"{team}_{att} + 0.4D * {team}_fta - 1.07D * {orb_share} * {missed} + {team}_tov"


def _with_team_defence(paired: DataFrame, house: bool) -> DataFrame:
    # The house formula applies the rebound adjustment to all attempts, not just misses, and then
    # also subtracts made shots.
    house_possessions = (
        "t_att + 0.4D * t_fta - 1.07D * orb_share * t_att - t_made + t_tov"
    )
    paired = _with_expressions(
        paired,
        opp_fg_rate="try_divide(o_made, o_att)",
        opp_ft_both_missed=_square_sql("1 - try_divide(o_ftm, o_fta)"),
        def_poss=house_possessions if house else "team_possessions",
    )
    forced_miss_term = "opp_fg_rate * (1 - opp_orb_share)"
    paired = _with_expressions(
        paired,
        miss_weight=f"try_divide({forced_miss_term}, {forced_miss_term} + (1 - opp_fg_rate) * opp_orb_share)",
        miss_ends_possession="1 - 1.07D * opp_orb_share",
        points_allowed_rate="100 * try_divide(o_pts, def_poss)",
        opp_pts_per_score="try_divide(o_pts, o_made + (1 - opp_ft_both_missed) * o_fta * 0.4D)",
    )
    return _with_expressions(
        paired,
        shared_stops_per_minute=(
            "try_divide(o_att - o_made - t_blk, t_mp) * miss_weight * miss_ends_possession"
            " + try_divide(o_tov - t_stl, t_mp)"
        ),
    ).withColumn("team_def_rating", _round_expression("points_allowed_rate"))


def _with_team_offence(paired: DataFrame) -> DataFrame:
    ft_both_missed = _square_sql("1 - try_divide(t_ftm, t_fta)")
    scoring_term = "(1 - orb_share) * play_rate"
    paired = _with_expressions(
        paired, team_scores=f"t_made + (1 - {ft_both_missed}) * t_fta * 0.4D"
    )
    paired = _with_expressions(
        paired, play_rate="try_divide(team_scores, t_att + t_fta * 0.4D + t_tov)"
    )
    paired = _with_expressions(
        paired,
        orb_weight=f"try_divide({scoring_term}, {scoring_term} + orb_share * (1 - play_rate))",
    )
    return _with_expressions(
        paired,
        kept="1 - try_divide(t_orb, team_scores) * orb_weight * play_rate",
        pts_per_score="try_divide(t_pts, team_scores)",
        team_plays="t_att + 0.44D * t_fta + t_tov",
    )


def _with_defence(lines: DataFrame, house: bool) -> DataFrame:
    player_stops = (
        "stl + blk * miss_weight * miss_ends_possession + drb * (1 - miss_weight)"
    )
    foul_stops = "try_divide(pf, t_pf) * 0.4D * o_fta * opp_ft_both_missed"
    # The house formula divides a player's stops by team minutes rather than player minutes.
    minutes_col = "t_mp" if house else "mp"
    lines = _with_expressions(
        lines, stops=f"{player_stops} + shared_stops_per_minute * mp + {foul_stops}"
    )
    lines = _with_expressions(
        lines, stops_pct=f"try_divide(stops * o_mp, def_poss * {minutes_col})"
    )
    individual_rating = "100 * opp_pts_per_score * (1 - stops_pct)"
    return _with_expressions(
        lines,
        def_rating=f"points_allowed_rate + 0.2D * ({individual_rating} - points_allowed_rate)",
    )


def _with_possessions_used(lines: DataFrame, house: bool) -> DataFrame:
    # The house formula charges no free-throw possessions to a player who misses every free throw.
    free_throws_made = "nullif(ftm, 0)" if house else "ftm"
    lines = _with_expressions(
        lines,
        floor_share="try_divide(mp, t_mp / 5)",
        mate_efficiency="try_divide((t_pts - t_ftm) - (pts - ftm), 2 * (t_att - att))",
        ft_both_missed=_square_sql(f"1 - try_divide({free_throws_made}, fta)"),
    )
    # The second fraction uses only whole numbers, so rounding error cannot mask a zero divisor.
    assisted_share = (
        "floor_share * (1.14D * try_divide(t_ast - ast, t_made))"
        " + try_divide(5D * t_ast * mp - double(ast) * t_mp,"
        " 5D * t_made * mp - double(made) * t_mp) * (1 - floor_share)"
    )
    lines = _with_expressions(
        lines,
        own_credit=f"1 - 0.5D * try_divide(nullif(pts - ftm, 0), 2 * att) * ({assisted_share})",
    )
    lines = _with_expressions(
        lines,
        fg_part="coalesce(made * own_credit, 0)",
        ast_part="0.5D * mate_efficiency * ast",
        ft_part="coalesce((1 - ft_both_missed) * 0.4D * fta, 0)",
        orb_part="orb * orb_weight * play_rate",
        fg_lost="(att - made) * (1 - 1.07D * orb_share)",
        ft_lost="coalesce(ft_both_missed * 0.4D * fta, 0)",
    )
    lines = _with_expressions(
        lines, scoring_poss="(fg_part + ast_part + ft_part) * kept + orb_part"
    )
    return _with_expressions(lines, total_poss="scoring_poss + fg_lost + ft_lost + tov")


def _with_points_produced(lines: DataFrame) -> DataFrame:
    teammate_pts_per_fg = (
        "2 * try_divide(t_made - made + 0.5D * (t_tpm - tpm), t_made - made)"
    )
    lines = _with_expressions(
        lines,
        prod_fg="coalesce(2 * (made + 0.5D * tpm) * own_credit, 0)",
        prod_ast=f"{teammate_pts_per_fg} * 0.5D * mate_efficiency * ast",
        prod_orb="orb_part * pts_per_score",
    )
    return _with_expressions(
        lines, points_produced="(prod_fg + prod_ast + ftm) * kept + prod_orb"
    )


def _with_offence(lines: DataFrame) -> DataFrame:
    usage = (
        "try_divide(100 * ((att + 0.44D * fta + tov) * (t_mp / 5)), mp * team_plays)"
    )
    return lines.withColumns(
        {
            "game_score": game_score(),
            "usage_rate": _round_expression(usage),
            "eff_fg_pct": effective_field_goal_percentage(),
            "off_rating": _round_expression(
                "coalesce(100 * try_divide(points_produced, total_poss), 0)"
            ),
        }
    )


def _with_expressions(df: DataFrame, **exprs: str) -> DataFrame:
    return df.selectExpr("*", *(f"{expr} AS {name}" for name, expr in exprs.items()))


def _square_sql(expr: str) -> str:
    return f"(({expr}) * ({expr}))"


def _round_expression(expr: str) -> Column:
    return two_places_of_float(F.expr(expr))
