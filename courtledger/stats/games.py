"""Aggregate player box-score lines to side and game level.

A *side* is a team's lines against one opponent on one date; ``t_x`` is its sum of ``x``. ``o_x``
is the same sum over all of the opponent's lines on that date, and a side is *paired* if any exist.
A *game* is two sides that list each other as the opponent, both with non-null points.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from enum import Enum

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from courtledger.functions.evaluation import shared
from courtledger.operators.keyed import join_lookup
from courtledger.schemas import COUNTS

SIDE = ("phase", "game_date", "team", "opponent")
GAME = ("phase", "game_date", "team_a", "team_b")

# A sort-merge join sorts fastest on its first key, so the highest-cardinality key goes first.
SIDE_JOIN = ("team", "game_date", "opponent", "phase")
_OPPONENT_JOIN = ("opponent", "game_date", "phase")


class FormulaMode(str, Enum):
    """Formula set used for ratings. Results differ substantially; see the README for details."""

    HOUSE = "house"
    STANDARD = "standard"


def with_short_names(
    lines: DataFrame, formula_mode: FormulaMode = FormulaMode.HOUSE
) -> DataFrame:
    """Add short ``bigint`` aliases for the counting stats, plus ``made``, ``att`` and ``reb``.

    Field goals already include three-pointers. The house formulas count them a second time.
    """
    is_house = FormulaMode(formula_mode) is FormulaMode.HOUSE
    aliased = lines.selectExpr(
        "*", *(f"bigint({name}) AS {alias}" for name, alias in COUNTS.items())
    )
    return aliased.selectExpr(
        "*",
        f"{'fgm + tpm' if is_house else 'fgm'} AS made",
        f"{'fga + tpa' if is_house else 'fga'} AS att",
        "orb + drb AS reb",
    )


def sums(stats: Iterable[str], prefix: str = "") -> list[Column]:
    """Build a sum expression for each stat, aliased as ``<prefix><stat>``."""
    return [F.expr(f"sum({stat}) AS {prefix}{stat}") for stat in stats]


def aggregate_sides(
    lines: DataFrame, stats: Sequence[str], *extra_aggs: Column
) -> DataFrame:
    """Aggregate to one row per side, with ``line_count``, the ``t_`` sums and ``extra_aggs``."""
    return (
        lines.filter(_not_null_filter(*SIDE))
        .groupBy(*SIDE)
        .agg(F.count("*").alias("line_count"), *sums(stats, "t_"), *extra_aggs)
    )


def opponent_totals(lines: DataFrame, stats: Sequence[str]) -> DataFrame:
    """Compute ``o_`` sums per phase, date and team, across all of the team's opponents.

    ``team`` is aliased to ``opponent`` for use as a join key.
    """
    return (
        lines.filter(_not_null_filter("phase", "game_date", "team"))
        .groupBy("phase", "game_date", F.col("team").alias("opponent"))
        .agg(*sums(stats, "o_"))
    )


def join_opponent_totals(
    team_sides: DataFrame, opponents: DataFrame, how: str = "inner"
) -> DataFrame:
    """Join sides to :func:`opponent_totals` and add ``is_paired``.

    A left join keeps unpaired sides.
    """
    flagged = opponents.select(F.lit(True).alias("is_paired"), "*")
    joined = join_lookup(team_sides, flagged, _OPPONENT_JOIN, how)
    return joined.withColumn("is_paired", F.col("is_paired").isNotNull())


def paired_sides(
    lines: DataFrame, own: Sequence[str], opposing: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Return sides with team totals for ``own`` stats and opponent totals for ``opposing``."""
    return join_opponent_totals(
        aggregate_sides(lines, own), opponent_totals(lines, opposing), how
    )


def paired_in_one_scan(
    lines: DataFrame, own: Sequence[str], opposing: Sequence[str]
) -> DataFrame:
    """Compute :func:`paired_sides`, deriving the opponent totals from the per-side aggregates.

    The input is scanned once instead of twice, but unused sums cannot be pruned.
    """
    totals = shared(
        lines.filter(_not_null_filter("phase", "game_date", "team"))
        .groupBy(*SIDE)
        .agg(F.count("*").alias("line_count"), *sums(dict.fromkeys((*own, *opposing))))
    )
    own_sums = (f"{stat} AS t_{stat}" for stat in own)
    team_sides = totals.filter(_not_null_filter("opponent")).selectExpr(
        *SIDE, "line_count", *own_sums
    )
    return join_opponent_totals(team_sides, opponent_totals(totals, opposing))


def with_side_totals(
    lines: DataFrame, team_sides: DataFrame, how: str = "inner"
) -> DataFrame:
    """Join each line to its side's totals. A left join keeps lines with no matching side."""
    return join_lookup(lines, team_sides, SIDE_JOIN, how)


def games(
    lines: DataFrame, stats: Sequence[str] = (), *extra_aggs: Column
) -> DataFrame:
    """Return one row per game, with team sums of ``pts`` and ``stats`` as ``a_x`` and ``b_x``.

    ``team_a`` is the team code that sorts first. Both sides are summed in a single aggregation to
    avoid a join; expressions in ``extra_aggs`` can use ``is_a`` to distinguish them.
    """
    team_sums = [
        F.expr(f"sum(IF({condition}, {stat}, NULL)) AS {prefix}_{stat}")
        for prefix, condition in (("a", "is_a"), ("b", "NOT is_a"))
        for stat in dict.fromkeys(("pts", *stats))
    ]
    return (
        lines.filter(f"{_not_null_filter(*SIDE)} AND team != opponent")
        .selectExpr(
            "*",
            "least(team, opponent) AS team_a",
            "greatest(team, opponent) AS team_b",
            "team < opponent AS is_a",
        )
        .groupBy(*GAME)
        .agg(*team_sums, *extra_aggs)
        .dropna(subset=("a_pts", "b_pts"))
    )


def unpivot_game_sides(games_df: DataFrame) -> DataFrame:
    """Unpivot :func:`games` to one row per side, with ``t_`` and ``o_`` sums and ``margin``."""
    stats = [
        name.removeprefix("a_") for name in games_df.columns if name.startswith("a_")
    ]
    common_columns = [
        name for name in games_df.columns if not name.startswith(("a_", "b_", "team_"))
    ]

    def build_side_struct(own: str, other: str) -> str:
        totals = [
            f"{own}_{stat} AS t_{stat}, {other}_{stat} AS o_{stat}" for stat in stats
        ]
        return (
            f"struct(team_{own} AS team, team_{other} AS opponent, {', '.join(totals)})"
        )

    sides_expr = (
        f"inline(array({build_side_struct('a', 'b')}, {build_side_struct('b', 'a')}))"
    )
    return games_df.selectExpr(*common_columns, sides_expr).selectExpr(
        "*", "t_pts - o_pts AS margin"
    )


def team_game_totals(box_scores: DataFrame) -> DataFrame:
    """Return team and opponent totals per side. Opponent totals are null for unpaired sides."""
    own = "mp pts made att tpm ftm fta orb drb ast pf stl blk tov".split()
    opposing = "mp pts made att ftm fta orb drb reb tov".split()
    return paired_sides(with_short_names(box_scores), own, opposing, "left")


def player_shares(box_scores: DataFrame) -> DataFrame:
    """Return each line's team and opponent totals and its share of minutes, points and rebounds."""
    lines = with_short_names(box_scores)
    totals = paired_sides(lines, ("mp", "pts", "trb"), ("pts", "trb"), "left")
    return with_side_totals(lines, totals, "left").selectExpr(
        "id",
        "coalesce(is_paired, false) AS is_paired",
        "t_mp",
        "t_pts",
        "t_trb",
        "o_pts",
        "o_trb",
        "try_divide(mp, t_mp / 5) AS floor_share",
        "try_divide(pts, t_pts) AS points_share",
        "try_divide(trb, t_trb + o_trb) AS rebound_share",
    )


def game_results(box_scores: DataFrame) -> DataFrame:
    """Return each game's score, winner and load timestamps. Supports batch and streaming input."""
    first_load_exprs = "min(IF(is_a, loaded_at, NULL)), min(IF(is_a, NULL, loaded_at))"
    return games(
        with_short_names(box_scores),
        (),
        F.count("*").alias("line_count"),
        F.expr(f"greatest({first_load_exprs}) AS paired_at"),
        F.max("loaded_at").alias("last_loaded_at"),
    ).selectExpr(
        *GAME,
        "a_pts AS points_a",
        "b_pts AS points_b",
        "CASE WHEN a_pts > b_pts THEN team_a WHEN a_pts < b_pts THEN team_b END AS winner",
        "line_count",
        "paired_at",
        "last_loaded_at",
    )


def _not_null_filter(*columns: str) -> str:
    """Build a not-null predicate that, unlike ``dropna``, is pushed down to the Parquet scan."""
    return " AND ".join(f"{column} IS NOT NULL" for column in columns)
