"""Win shares: points a player added or saved relative to a marginal player, converted to wins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courtledger.functions.dates import season
from courtledger.operators.keyed import join_lookup
from courtledger.stats.games import FormulaMode
from courtledger.stats.ratings import rated_lines, rated_sides

# Multiples of league-average points per possession: what a marginal offence scores, what a marginal
# defence allows, and the margin over a game's possessions that is worth one win.
MARGINAL_OFFENCE = 0.92
MARGINAL_DEFENCE = 1.08
MARGIN_PER_WIN = 0.32


def season_win_shares(box_scores: DataFrame) -> DataFrame:
    """Compute each player's win shares per season, phase and team using the standard formulas.

    A line is included only if its side has a positive possession count and both its offensive and
    defensive shares are non-null.
    """
    league_avg_df = (
        rated_sides(box_scores, FormulaMode.STANDARD)
        .filter("t_pts IS NOT NULL AND def_poss > 0")
        .groupBy(season().alias("season"), "phase")
        .agg(F.expr("sum(t_pts) / sum(def_poss) AS usual"))
    )
    lines = rated_lines(box_scores, FormulaMode.STANDARD).filter(
        "player_name IS NOT NULL"
    )
    margin_per_win = MARGIN_PER_WIN * F.col("usual")
    points_added = F.col("points_produced") - MARGINAL_OFFENCE * F.col("usual") * F.col(
        "total_poss"
    )
    points_saved_per_poss = (
        MARGINAL_DEFENCE * F.col("usual") - F.col("def_rating") / 100
    )
    shares = {
        "offence": F.try_divide(points_added, margin_per_win * F.col("def_poss")),
        "defence": F.try_divide(
            F.try_divide("mp", "t_mp") * points_saved_per_poss, margin_per_win
        ),
    }
    # Filter inside the aggregates: a row filter would be pushed down, duplicating every formula.
    non_null_filter = "FILTER (WHERE offence IS NOT NULL AND defence IS NOT NULL)"
    return (
        # Broadcast the one row per season and phase; a shuffle would send all its lines to one task.
        join_lookup(
            lines.withColumn("season", season()),
            F.broadcast(league_avg_df),
            ["season", "phase"],
        )
        .filter("def_poss > 0")
        .withColumns(shares)
        .groupBy("season", "phase", "team", "player_name")
        .agg(
            F.expr(f"count(*) {non_null_filter} AS games"),
            F.expr(f"sum(mp) {non_null_filter} AS minutes"),
            F.expr(f"sum(offence) {non_null_filter} AS off_win_shares"),
            F.expr(f"sum(defence) {non_null_filter} AS def_win_shares"),
        )
        .filter("games > 0")
        .withColumn("win_shares", F.col("off_win_shares") + F.col("def_win_shares"))
    )
