"""Detect stat lines that pass arithmetic checks but are outliers for the player and minutes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courtledger.functions.evaluation import shared
from courtledger.operators.keyed import join_lookup, last_per_key
from courtledger.stats.games import sums, with_short_names
from courtledger.stats.quality import ARITHMETIC_RULES
from courtledger.storage.scratch import pin

# "shots" is field goal attempts plus free throw attempts.
CHECKED_STATS = "pts shots fga tpa fta orb drb ast stl blk tov".split()
# A 48-minute game plus four overtimes.
MAX_MINUTES = 68
# Each player's rates are smoothed with a prior of this many minutes at league-average rates.
PRIOR_MINUTES = 60

_CHI_SQUARED_80TH_PERCENTILE = 1.642
_ID_COLUMNS = ("id", "game_date", "team", "player_name", "minutes_played")
_HALF_DEVIANCE_SQL = (
    "IF(observed > 0, observed * ln(observed / expected), 0) - observed + expected"
)


def find_anomalous_lines(box_scores: DataFrame, threshold: float = 4.0) -> DataFrame:
    """Return lines with a stat at least ``threshold`` standard deviations from its expected value.

    Expected values use the player's leave-one-out per-minute rate. ``score`` is the signed square
    root of the Poisson deviance, scaled for the stat's overdispersion across the table and for the
    uncertainty in the player's rate. Each line is reported once, with its most extreme ``stat``.
    Lines over ``MAX_MINUTES`` are reported as ``mp`` regardless of their other stats.

    The default threshold detects 80% of tripled lines with eight or more shots, at a false positive
    rate below 0.1%. A tripled line with two shots is still plausible and is not detected.
    """
    violation_sql = " OR ".join(ARITHMETIC_RULES.values())
    lines = with_short_names(box_scores).filter(
        f"player_name IS NOT NULL AND NOT ({violation_sql})"
    )
    lines = lines.withColumn("shots", F.expr("fga + fta"))
    career_totals = pin(
        lines.groupBy("player_name").agg(*sums(("mp", *CHECKED_STATS), "career_"))
    )
    league_rates = career_totals.selectExpr(
        *(
            f"(zeroifnull(sum(career_{stat})) + 1) / (zeroifnull(sum(career_mp)) + 1)"
            for stat in CHECKED_STATS
        )
    ).first()
    stack_args = ", ".join(
        f"'{stat}', {stat}, career_{stat} - {stat} + {PRIOR_MINUTES * rate}D"
        for stat, rate in zip(CHECKED_STATS, league_rates)
    )
    valid_lines = lines.filter(F.col("mp") <= MAX_MINUTES).select(
        *_ID_COLUMNS, *CHECKED_STATS
    )
    deviances = (
        # Reuse one shuffle for both the dispersion estimate and the outlier filter.
        shared(join_lookup(valid_lines, career_totals, ["player_name"]))
        .withColumn("mp", F.col("minutes_played").cast("bigint"))
        .selectExpr(
            *_ID_COLUMNS,
            # Minutes are recorded as integers, so 0 may represent half a minute of play.
            f"greatest(mp, 0.5D) / (career_mp - mp + {PRIOR_MINUTES}) AS exposure",
            f"stack({len(CHECKED_STATS)}, {stack_args}) AS (stat, observed, elsewhere)",
        )
        .withColumn("expected", F.expr("exposure * elsewhere"))
        .withColumn(
            "deviance",
            F.expr(f"2 * greatest({_HALF_DEVIANCE_SQL}, 0) / (1 + exposure)"),
        )
    )
    # One row per checked stat. Unlike a mean, a percentile is robust to the outliers being detected.
    dispersion = F.percentile_approx("deviance", 0.8) / _CHI_SQUARED_80TH_PERCENTILE
    dispersions = deviances.groupBy("stat").agg(
        F.greatest(dispersion, F.lit(1)).alias("dispersion")
    )
    outliers = (
        deviances.filter(F.col("deviance") >= threshold**2)
        .join(F.broadcast(dispersions), "stat")
        .selectExpr(
            *_ID_COLUMNS,
            "stat",
            "observed",
            "expected",
            "signum(observed - expected) * sqrt(deviance / dispersion) AS score",
        )
        .filter(F.abs("score") >= threshold)
    )
    invalid_minutes = lines.filter(F.col("mp") > MAX_MINUTES).selectExpr(
        *_ID_COLUMNS,
        "'mp' AS stat",
        "mp AS observed",
        f"{MAX_MINUTES}D AS expected",
        f"{threshold}D * mp / {MAX_MINUTES} AS score",
    )
    return last_per_key(outliers, ["id"], [F.abs("score"), "stat"]).unionByName(
        invalid_minutes
    )
