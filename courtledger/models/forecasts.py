"""Models trained on games before a cutoff date and applied to games on or after it.

History is aggregated by date before any window function. This bounds each window partition by the
number of calendar days and prevents same-day data from leaking into a forecast.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from courtledger.functions.dates import season
from courtledger.operators.keyed import join_lookup
from courtledger.stats.games import (
    GAME,
    unpivot_game_sides,
    games,
    sums,
    with_short_names,
)
from courtledger.stats.ratings import game_score
from courtledger.storage.scratch import pin

POSITION_STATS = "fgm fga tpm tpa ftm fta orb drb ast pf stl tov blk".split()


def forecast_points(box_scores: DataFrame, cutoff: date) -> DataFrame:
    """Predict points for every line with a player name on or after ``cutoff``.

    Fits a linear regression on the player's average points above the global mean over three
    windows: career, recent games, and the current team and season.
    """
    lines = box_scores.dropna(subset=("player_name", "game_date")).select(
        "id", "player_name", "team", "game_date", "points_scored"
    )
    before_cutoff = F.col("game_date") < cutoff
    global_mean = (
        box_scores.filter(before_cutoff).agg(F.avg("points_scored")).first()[0] or 0.0
    )
    daily = lines.groupBy("player_name", "team", "game_date").agg(
        F.count("points_scored").alias("weight"),
        (F.sum("points_scored") - F.count("points_scored") * global_mean).alias(
            "excess"
        ),
    )
    daily = pin(daily)
    player_history = (
        daily.groupBy("player_name", "game_date")
        .agg(*sums(("weight", "excess")))
        .select(
            "player_name",
            "game_date",
            _shrunk_mean("excess", _prior_dates_window("player_name"), 2).alias(
                "career"
            ),
            _shrunk_mean(
                "excess", _prior_dates_window("player_name", dates=8), 1
            ).alias("lately"),
        )
    )
    team_season_excess = _shrunk_mean(
        "excess", _prior_dates_window("player_name", "team", season()), 3
    )
    history = pin(
        join_lookup(
            daily.withColumn("with_team", team_season_excess),
            player_history,
            ["player_name", "game_date"],
        )
    )
    training = history.filter(before_cutoff).withColumn(
        "label", F.try_divide("excess", "weight")
    )
    predicted_excess = _fit_linear(training, ["career", "lately", "with_team"])
    return join_lookup(
        lines.filter(~before_cutoff),
        history.filter(~before_cutoff),
        ["player_name", "team", "game_date"],
    ).select(
        "id",
        "player_name",
        "game_date",
        "points_scored",
        F.greatest(predicted_excess + global_mean, F.lit(0.0)).alias(
            "predicted_points"
        ),
    )


def win_probabilities(box_scores: DataFrame, cutoff: date) -> DataFrame:
    """Predict the probability that ``team_a`` wins each game on or after ``cutoff``.

    A linear regression predicts the margin from both teams' prior margins and game scores. The
    margin is scaled by the training RMSE and converted to a probability with a logistic function.
    """
    scored = with_short_names(box_scores).withColumn(
        "score", F.rint(game_score() * 100)
    )
    game_results = pin(games(scored, ["score"]))
    daily = (
        unpivot_game_sides(game_results)
        .groupBy("team", "game_date")
        .agg(
            F.count("*").alias("weight"),
            F.sum("margin").alias("margin"),
            F.expr("sum(t_score - o_score) / 100 AS score_margin"),
        )
    )
    features = {
        "season_margin": _shrunk_mean(
            "margin", _prior_dates_window("team", season()), 6
        ),
        "season_score": _shrunk_mean(
            "score_margin", _prior_dates_window("team", season()), 6
        ),
        "long_margin": _shrunk_mean("margin", _prior_dates_window("team", dates=40), 6),
    }
    history = daily.withColumns(features).selectExpr(
        "team", "game_date", f"struct({', '.join(features)})"
    )
    for side in "ab":
        side_history = history.toDF(f"team_{side}", "game_date", side)
        game_results = join_lookup(
            game_results, side_history, [f"team_{side}", "game_date"]
        )
    feature_diffs = (f"a.{name} - b.{name} AS {name}" for name in features)
    matchups = pin(
        game_results.selectExpr(
            *GAME, "double(a_pts - b_pts) label", "1 weight", *feature_diffs
        )
    )

    before_cutoff = F.col("game_date") < cutoff
    predicted_margin = _fit_linear(matchups.filter(before_cutoff), list(features))
    rmse = (
        matchups.filter(before_cutoff)
        .agg(F.sqrt(F.avg((F.col("label") - predicted_margin) ** 2)))
        .first()[0]
    )
    # Scaling by 1.7 approximates the normal CDF; clamping keeps probabilities away from 0 and 1.
    log_odds = F.greatest(
        F.least(1.7 * predicted_margin / max(rmse or 0, 1), F.lit(6.0)), F.lit(-6.0)
    )
    return matchups.filter(~before_cutoff).select(
        *GAME,
        (F.nullifzero("label") > 0).alias("a_won"),
        (1 / (1 + F.exp(-log_odds))).alias("a_probability"),
    )


def predict_positions(
    box_scores: DataFrame, cutoff: date, max_training_rows: int = 20_000
) -> DataFrame:
    """Predict the position of each player with games on or after ``cutoff``, using only their stats.

    Trains a multinomial logistic regression on per-minute rates from before the cutoff, with one
    example per (player, listed position). At most ``max_training_rows`` examples are sampled by a
    hash of that pair, and every position in the sample becomes a class.
    """
    lines = with_short_names(box_scores.dropna(subset="game_date"))
    totals = pin(
        lines.groupBy(
            "player_name",
            "player_position",
            (F.col("game_date") < cutoff).alias("past"),
        )
        .agg(F.count("*").alias("games"), *sums(("mp", *POSITION_STATS)))
        .fillna(0, ["mp", *POSITION_STATS])
    )
    # The square root stabilizes count variance; the added minutes smooth very short careers.
    rates_sql = ", ".join(
        f"sqrt(greatest({stat}, 0) / (greatest(mp, 0) + 5))" for stat in POSITION_STATS
    )
    features = array_to_vector(F.expr(f"array({rates_sql})")).alias("features")
    listed_filter = "NOT past AND player_position IS NOT NULL"
    players = (
        totals.dropna(subset="player_name")
        .groupBy("player_name")
        .agg(
            F.expr("sum(games) FILTER (WHERE NOT past) AS games"),
            F.expr(
                f"min_by(player_position, struct(-games, player_position)) FILTER (WHERE {listed_filter})"
            ).alias("listed_position"),
            *sums(("mp", *POSITION_STATS)),
        )
        .dropna(subset="games")
        .select("player_name", "games", "listed_position", features)
    )

    labelled = totals.filter("past AND player_position IS NOT NULL")
    sample_key = F.xxhash64("player_name", "player_position")
    training = pin(labelled.orderBy(sample_key).limit(max_training_rows))
    positions = sorted(
        row[0] for row in training.select("player_position").distinct().collect()
    )
    labels = F.lit(positions).cast("array<string>")
    if len(positions) > 1:
        examples = training.select(
            features,
            (F.array_position(labels, F.col("player_position")) - 1).alias("label"),
            F.log1p("games").alias("weight"),
        )
        estimator = LogisticRegression(
            weightCol="weight", regParam=1e-3, maxIter=50, tol=1e-4
        )
        players = estimator.fit(examples).transform(players)
        probabilities = vector_to_array(F.col("probability"))
    else:
        probabilities = F.lit([1.0] * len(positions)).cast("array<double>")
    predicted_index = (
        F.array_position("chances", F.array_max("chances")).cast("int") - 1
    )
    return players.withColumn("chances", probabilities).select(
        "player_name",
        "games",
        "listed_position",
        F.get(labels, predicted_index).alias("predicted_position"),
        F.zeroifnull(F.array_max("chances")).alias("confidence"),
    )


def _prior_dates_window(*keys: Column | str, dates: int | None = None) -> WindowSpec:
    """Return a window over each key's earlier dates, optionally limited to the last ``dates``."""
    start = -dates if dates else Window.unboundedPreceding
    return Window.partitionBy(*keys).orderBy("game_date").rowsBetween(start, -1)


def _shrunk_mean(total_col: str, window: WindowSpec, prior_weight: int) -> Column:
    """Return the mean over ``window``, shrunk toward zero by ``prior_weight`` pseudo-observations."""
    weight = F.zeroifnull(F.sum("weight").over(window)) + prior_weight
    return F.zeroifnull(F.sum(total_col).over(window)) / weight


def _fit_linear(training: DataFrame, features: Sequence[str]) -> Column:
    """Fit a weighted linear regression on ``label`` in one pass and return the prediction column.

    The prediction is 0 if there are no usable examples or the label is constant.
    """
    nonzero_filter = " OR ".join(f"{name} != 0" for name in features)
    examples = training.filter(f"weight > 0 AND ({nonzero_filter})")
    if not examples.agg(F.stddev_pop("label")).first()[0]:
        return F.lit(0.0)
    estimator = LinearRegression(
        weightCol="weight", fitIntercept=False, regParam=0.05, solver="normal"
    )
    model = estimator.fit(
        examples.withColumn("features", array_to_vector(F.array(*features)))
    )
    return sum(
        F.col(name) * float(coef) for name, coef in zip(features, model.coefficients)
    )
