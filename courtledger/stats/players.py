"""Player season statistics and rankings."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from courtledger.functions.dates import season
from courtledger.operators.keyed import join_lookup
from courtledger.operators.ordering import Ordering
from courtledger.schemas import PLAYOFFS, REGULAR
from courtledger.stats.games import sums, with_short_names
from courtledger.stats.ratings import game_score, rated_lines
from courtledger.storage.scratch import pin

_PLAYER_SEASON = ("season", "phase", "team", "player_name")


def season_totals(box_scores: DataFrame) -> DataFrame:
    """Aggregate season totals per player and team, mirroring the layout of the cumulative feed."""
    stats = "mp fgm fga tpm tpa ftm fta orb drb trb ast pf stl tov blk pts".split()
    return (
        _season_lines(box_scores)
        .dropna(subset=("phase", "team"))
        .groupBy(*_PLAYER_SEASON)
        .agg(
            F.count("*").alias("games"),
            *sums(stats),
            F.max("points_scored").alias("high"),
        )
        .selectExpr(
            "* EXCEPT (high)",
            "try_divide(fgm, fga) AS fg_pct",
            "try_divide(tpm, tpa) AS fg3_pct",
            "try_divide(ftm, fta) AS ft_pct",
            "pts / games AS ppg",
            "high",
        )
    )


def season_to_date_totals(box_scores: DataFrame) -> DataFrame:
    """Compute running totals per player, season and phase, up to and including each game date.

    Lines are pre-aggregated by date, so a window partition has at most one row per day of the year.
    """
    stat_columns = {
        "minutes": "mp",
        "points": "pts",
        "rebounds": "trb",
        "assists": "ast",
    }
    running_window = Window.partitionBy("phase", "player_name", "season").orderBy(
        "game_date"
    )
    player_day_keys = ("phase", "player_name", "game_date", "season")
    return (
        _season_lines(box_scores)
        .groupBy(*player_day_keys)
        .agg(
            F.count("*").alias("games"),
            *sums(stat_columns.values()),
            F.max("points_scored").alias("high"),
        )
        .select(
            *player_day_keys,
            F.sum("games").over(running_window).alias("games"),
            *(
                F.sum(stat).over(running_window).alias(name)
                for name, stat in stat_columns.items()
            ),
            F.max("high").over(running_window).alias("high"),
        )
    )


def season_ratings(box_scores: DataFrame) -> DataFrame:
    """Average each player's game ratings over the season, weighted by minutes played."""
    weighted_means = [
        F.expr(f"sum({rating} * mp) / sum(IF({rating} IS NULL, NULL, mp)) AS {rating}")
        for rating in ("usage_rate", "off_rating", "def_rating")
    ]
    return (
        rated_lines(box_scores)
        .filter("minutes_played > 0 AND player_name IS NOT NULL")
        .withColumn("season", season())
        .groupBy(*_PLAYER_SEASON)
        .agg(
            F.count("*").alias("games"),
            F.sum("mp").alias("minutes"),
            *weighted_means,
            F.max("game_score").alias("best_game_score"),
        )
    )


def rating_quantiles(
    box_scores: DataFrame, relative_error: float = 0.0005
) -> DataFrame:
    """Compute approximate game rating quantiles per season and phase using mergeable sketches."""
    metrics = ["game_score", "usage_rate", "off_rating", "def_rating"]
    quantiles = {"p10": 0.1, "p50": 0.5, "p90": 0.9, "p99": 0.99}
    summaries = [
        F.struct(
            F.count(metric).alias("value_count"),
            F.percentile_approx(
                metric, list(quantiles.values()), int(1 / relative_error)
            ).alias("at"),
        ).alias(metric)
        for metric in metrics
    ]
    return (
        rated_lines(box_scores)
        .groupBy(season().alias("season"), "phase")
        .agg(*summaries)
        .unpivot(["season", "phase"], metrics, "metric", "summary")
        .filter("summary.value_count > 0")
        .selectExpr(
            "season",
            "phase",
            "metric",
            "summary.value_count",
            *(f"summary.at[{index}] AS {name}" for index, name in enumerate(quantiles)),
        )
    )


def season_leaders(
    box_scores: DataFrame, top_n: int = 10, min_games: int = 5
) -> DataFrame:
    """Return the top players by per-game average for each season, phase and main category."""
    stats = ["pts", "trb", "ast", "stl", "blk"]
    averages = (
        _season_lines(box_scores)
        .groupBy("season", "phase", "player_name")
        .agg(
            *(
                F.expr(f"struct(count({s}) AS games, sum({s}) AS total) AS {s}")
                for s in stats
            )
        )
        .unpivot(["season", "phase", "player_name"], stats, "stat", "tally")
        .select("season", "phase", "stat", "player_name", "tally.*")
        .filter(F.col("games") >= min_games)
        .withColumn("per_game", F.try_divide("total", "games"))
    )
    order_by = [F.desc("per_game"), F.desc("games"), F.asc("player_name")]
    return _top_n_per_group(averages, ["season", "phase", "stat"], order_by, top_n)


def top_performers(box_scores: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the top lines by game score for each game date."""
    scored = (
        with_short_names(box_scores)
        .withColumn("game_score", game_score())
        .select("game_date", "id", "team", "player_name", "points_scored", "game_score")
        .dropna(subset=("game_date", "game_score"))
    )
    return _top_n_per_group(
        scored, ["game_date"], [F.desc("game_score"), F.asc("id")], top_n
    )


def compare_playoffs_to_regular(box_scores: DataFrame) -> DataFrame:
    """Compare each player's playoff scoring and shooting with their regular season."""

    def build_phase_aggs(prefix: str, phase: str) -> list[Column]:
        def phase_sum(stat: str) -> str:
            return f"sum({stat}) FILTER (WHERE phase = '{phase}')"

        return [
            F.expr(f"count_if(phase = '{phase}') AS {prefix}_games"),
            F.expr(
                f"try_divide(36 * {phase_sum('pts')}, {phase_sum('mp')}) AS {prefix}_per36"
            ),
            F.expr(
                f"try_divide({phase_sum('fgm')} + 0.5D * {phase_sum('tpm')}, {phase_sum('fga')}) AS {prefix}_efg"
            ),
        ]

    agg_pairs = zip(
        build_phase_aggs("regular", REGULAR), build_phase_aggs("playoff", PLAYOFFS)
    )
    return (
        _season_lines(box_scores)
        .groupBy("season", "player_name")
        .agg(*(agg for pair in agg_pairs for agg in pair))
        .filter("regular_games > 0 AND playoff_games > 0")
    )


def position_percentiles(box_scores: DataFrame, min_minutes: int = 100) -> DataFrame:
    """Compute each player's per-36-minute rates and exact percentiles by position and season.

    Position and season have low cardinality, so each ranking is distributed across many tasks.
    """
    metrics = {"points": "pts", "rebounds": "trb", "assists": "ast"}
    cohort_keys = ["season", "player_position"]
    player_columns = [*cohort_keys, "player_name", "minutes"]
    rates = pin(
        _season_lines(box_scores)
        .dropna(subset=("player_position", "mp", *metrics.values()))
        .groupBy(*cohort_keys, "player_name")
        .agg(
            F.sum("mp").alias("minutes"),
            *(
                F.expr(f"try_divide(36 * sum({s}), sum(mp)) AS {m}")
                for m, s in metrics.items()
            ),
        )
        .filter(F.col("minutes") >= min_minutes)
    ).unpivot(player_columns, list(metrics), "metric", "per36")

    ranking_keys = [*cohort_keys, "metric"]
    value_counts = pin(
        rates.groupBy(*ranking_keys, "per36").agg(F.count("*").alias("tied"))
    )
    cumulative_counts = Ordering(ranking_keys, ["per36"]).accumulate(
        value_counts, "at_most", F.col("tied")
    )
    group_sizes = value_counts.groupBy(*ranking_keys).agg(F.sum("tied").alias("size"))
    percentiles = join_lookup(cumulative_counts, group_sizes, ranking_keys).withColumn(
        "percentile", F.expr("at_most / size")
    )
    return (
        join_lookup(rates, percentiles, ["per36", *ranking_keys])
        .groupBy(*player_columns)
        .agg(
            *(
                F.expr(
                    f"max({measure}) FILTER (WHERE metric = '{metric}') AS {metric}_{measure}"
                )
                for measure in ("per36", "percentile")
                for metric in metrics
            )
        )
    )


def rollup(box_scores: DataFrame) -> DataFrame:
    """Roll up totals by season, phase, team and position; ``depth`` 0 is the grand total.

    Lines are pre-aggregated per player before they are expanded into the five grouping sets.
    """
    dimensions = ("season", "phase", "team", "player_position")
    return (
        with_short_names(box_scores)
        .withColumn("season", season())
        .groupBy(*dimensions, "player_name")
        .agg(F.count("*").alias("lines"), *sums(("mp", "pts", "fgm", "tpm", "fga")))
        .rollup(*dimensions)
        .agg(
            (len(dimensions) - F.bit_count(F.grouping_id())).alias("depth"),
            F.sum("lines").alias("line_count"),
            F.count_distinct("player_name").alias("player_count"),
            F.sum("mp").alias("minutes"),
            F.sum("pts").alias("points"),
            F.expr("try_divide(sum(fgm) + 0.5D * sum(tpm), sum(fga)) AS efg"),
        )
        .selectExpr("depth", "* EXCEPT (depth)")
    )


def _season_lines(box_scores: DataFrame) -> DataFrame:
    valid_lines = box_scores.filter("player_name IS NOT NULL AND game_date IS NOT NULL")
    return with_short_names(valid_lines).withColumn("season", season())


def _top_n_per_group(
    df: DataFrame, group_keys: list[str], order_by: list[Column], top_n: int
) -> DataFrame:
    """Return the top N rows per group. Spark applies the limit in each task before the shuffle."""
    row_number = F.row_number().over(Window.partitionBy(*group_keys).orderBy(*order_by))
    other_columns = [name for name in df.columns if name not in group_keys]
    return df.select(*group_keys, row_number.alias("place"), *other_columns).filter(
        F.col("place") <= top_n
    )
