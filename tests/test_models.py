"""Validate the models against brute-force reference implementations or held-out games."""

from collections import Counter, defaultdict
from datetime import date, timedelta
from itertools import combinations

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from courtledger import schemas
from courtledger.models import anomalies, elo, forecasts, strength, styles
from courtledger.plans import catalog
from courtledger.sources.dataset import load
from courtledger.stats.players import rating_quantiles
from tests import brute_force
from tests.builders import DAY, box_scores, build_game_lines, line, write_dataset
from tests.compare import assert_same_rows, run_sql, run_statement, to_tuples
from tests.league import generate_league_lines

CUTOFF = date(2023, 8, 1)
EXCLUDE_KNOWN_SAMPLE_ERROR = "NOT (minutes_played = 0 AND observed > 5)"


@pytest.fixture(scope="module", params=["built", "sf0.01"])
def sample(request, data_root, tmp_path_factory):
    if request.param == "built":
        return write_dataset(
            tmp_path_factory.mktemp("league"), box_scores=generate_league_lines()
        )
    return str(data_root / request.param)


@pytest.fixture(scope="module")
def lines(spark, sample):
    return load(spark, sample, "box_scores")


@pytest.fixture(scope="module")
def sides(sample):
    """Return one row per team per game, with team totals in ``t`` and opponent totals in ``o``."""
    return run_statement(sample, "game_sides").to_pylist()


def group_rows_by(key, rows):
    groups = defaultdict(list)
    for row in rows:
        groups[row[key]].append(row)
    return sorted(groups.items())


def result(day_offset, team_a, team_b, a_points, b_points, **overrides):
    common_fields = {"game_date": DAY + timedelta(day_offset), "mp": 10, **overrides}
    return [
        line(
            team=team_a,
            opponent=team_b,
            pts=a_points,
            player_name=f"Of, {team_a}",
            **common_fields,
        ),
        line(
            team=team_b,
            opponent=team_a,
            pts=b_points,
            player_name=f"Of, {team_b}",
            **common_fields,
        ),
    ]


class TestStrength:
    def test_adjusted_ratings_match_exact_ridge_solution(self, lines, sides):
        expected = []
        for season, season_sides in group_rows_by("season", sides):
            mean = np.mean([side["t"]["pts"] for side in season_sides])
            observations = [
                (
                    {(side["team"], 0): 1, (side["opponent"], 1): 1},
                    side["t"]["pts"] - mean,
                )
                for side in season_sides
            ]
            weights = brute_force.solve_ridge(observations, 1)
            expected += [
                (
                    season,
                    team,
                    len(team_sides),
                    mean + weights[team, 0],
                    mean + weights[team, 1],
                )
                for team, team_sides in group_rows_by("team", season_sides)
            ]
        assert_same_rows(
            strength.schedule_adjusted_ratings(lines), expected, tolerance=1e-6
        )

    def test_player_impact_matches_exact_ridge_solution(self, lines, sides):
        sides_by_key = {
            (s["phase"], s["game_date"], s["team"], s["opponent"]): s for s in sides
        }
        shares = defaultdict(lambda: defaultdict(Counter))
        margins = {}
        counts = Counter()
        for row in lines.dropna(subset="player_name").toArrow().to_pylist():
            side = sides_by_key.get(
                (row["phase"], row["game_date"], row["team"], row["opponent"])
            )
            if side and min(side["t"]["mp"] or 0, side["o"]["mp"] or 0) > 0:
                sign = 1 if row["team"] < row["opponent"] else -1
                key = (
                    row["phase"],
                    row["game_date"],
                    *sorted((row["team"], row["opponent"])),
                )
                share = 5 * (row["minutes_played"] or 0) / side["t"]["mp"]
                shares[side["season"]][key][row["player_name"]] += sign * share
                margins[key] = sign * side["margin"]
                counts[side["season"], row["player_name"]] += 1

        expected = {}
        for season, game_shares in shares.items():
            weights = brute_force.solve_ridge(
                [(x, margins[key]) for key, x in game_shares.items()], 10
            )
            expected |= {
                (season, name, counts[season, name]): w for name, w in weights.items()
            }
        actual = {row[:3]: row[3] for row in to_tuples(strength.player_impact(lines))}
        assert actual == pytest.approx(expected, abs=0.005)

    def test_four_factor_weights_match_least_squares(self, lines, sides):
        def compute_four_factors(team_totals, opponent_totals):
            stats = "fgm tpm fga ftm fta tov orb drb".split()
            t, o = (
                pd.Series({s: sums[s] for s in stats}, dtype=float)
                for sums in (team_totals, opponent_totals)
            )
            numerators = np.array([t.fgm + t.tpm / 2, t.tov, t.orb, t.ftm])
            denominators = np.array(
                [t.fga, t.fga + 0.44 * t.fta + t.tov, t.orb + o.drb, t.fga]
            )
            return numerators / np.where(denominators == 0, np.nan, denominators)

        expected = []
        for season, games in group_rows_by(
            "season", (s for s in sides if s["team"] < s["opponent"])
        ):
            x = np.array(
                [
                    compute_four_factors(s["t"], s["o"])
                    - compute_four_factors(s["o"], s["t"])
                    for s in games
                ]
            )
            valid_mask = ~np.isnan(x).any(axis=1)
            y = np.array([side["margin"] for side in games])[valid_mask]
            weights, (squared_error,), *_ = np.linalg.lstsq(x[valid_mask], y)
            expected.append((season, len(y), *weights, 1 - squared_error / (y @ y)))
        assert_same_rows(strength.four_factor_weights(lines), expected)

    def test_four_factor_weights_are_null_without_unique_solution(self, spark):
        repeated_rows = [
            row
            for n in range(9)
            for row in build_game_lines(1000 * n, game_date=DAY + timedelta(n))
        ]
        weights_df = strength.four_factor_weights(box_scores(spark, repeated_rows))
        assert to_tuples(weights_df) == [(2022, 9, None, None, None, None, None)]


class TestElo:
    def test_history_matches_sequential_reference(self, lines, sides):
        ratings = defaultdict(lambda: 1500.0)
        expected = []
        for day, day_sides in group_rows_by("game_date", sides):
            prior_ratings = ratings.copy()
            for team, team_sides in group_rows_by("team", day_sides):
                for side in team_sides:
                    win_prob = 1 / (
                        1
                        + 10
                        ** (
                            (prior_ratings[side["opponent"]] - prior_ratings[team])
                            / 400
                        )
                    )
                    ratings[team] += 20 * ((1 + np.sign(side["margin"])) / 2 - win_prob)
                expected.append(
                    (team, day, len(team_sides), prior_ratings[team], ratings[team])
                )
        assert_same_rows(elo.compute_elo_history(lines), expected)

    def test_same_day_updates_are_summed_and_draw_lowers_favourite_rating(self, spark):
        rows = (
            result(0, "A", "B", 9, 1)
            + result(0, "A", "C", 9, 1)
            + result(1, "B", "A", 5, 5)
        )
        rows += result(3, "A", "X", 1, None)
        rating_delta = 20 * (1 / (1 + 10 ** (-30 / 400)) - 0.5)
        next_day = DAY + timedelta(1)
        assert_same_rows(
            elo.compute_elo_history(box_scores(spark, rows)),
            [
                ("A", DAY, 2, 1500.0, 1520.0),
                ("B", DAY, 1, 1500.0, 1490.0),
                ("C", DAY, 1, 1500.0, 1490.0),
                ("A", next_day, 1, 1520.0, 1520 - rating_delta),
                ("B", next_day, 1, 1490.0, 1490 + rating_delta),
            ],
        )


class TestStyles:
    @pytest.fixture
    def profiles(self, sample):
        rate_exprs = ", ".join(
            f"coalesce(sum({stat}), 0) / sum(mp)" for stat in styles.STYLE_STATS
        )
        rows = to_tuples(
            run_sql(
                sample,
                f"SELECT season, player_name, {rate_exprs} FROM ({catalog.load_sql_statement('named_lines')}) "
                "GROUP BY ALL HAVING sum(mp) >= 200",
            )
        )
        vectors = np.array([row[2:] for row in rows])
        return dict(
            zip((row[:2] for row in rows), (vectors - vectors.mean(0)) / vectors.std(0))
        )

    def test_similar_players_have_high_nearest_neighbour_recall(self, lines, profiles):
        fifth_distances = {}
        for season in {season for season, _ in profiles}:
            season_keys = [key for key in profiles if key[0] == season]
            distances = brute_force.pairwise_distances(
                np.array([profiles[key] for key in season_keys])
            )
            fifth_distances |= dict(zip(season_keys, np.sort(distances)[:, 4]))

        actual = sorted(to_tuples(styles.similar_players(lines)))
        expected_ranks = [
            (*profile, rank) for profile in sorted(profiles) for rank in range(1, 6)
        ]
        assert [row[:3] for row in actual] == expected_ranks
        assert actual == sorted(actual, key=lambda row: (*row[:2], row[4], row[3]))
        for season, name, _, neighbour, distance in actual:
            diff = profiles[season, name] - profiles[season, neighbour]
            assert distance == pytest.approx(np.linalg.norm(diff))
        assert (
            np.mean([row[4] <= fifth_distances[row[:2]] + 1e-9 for row in actual])
            > 0.95
        )

    def test_archetype_clusters_are_compact_and_deterministic(
        self, lines, profiles, warehouse
    ):
        assignments = to_tuples(styles.cluster_archetypes(lines, warehouse))
        vectors = np.array([profiles[row[:2]] for row in assignments])
        labels, distances = (
            np.array([row[column] for row in assignments]) for column in (3, 4)
        )
        centroids = np.array([vectors[labels == label].mean(0) for label in range(6)])
        centroid_distances = np.linalg.norm(vectors[:, None] - centroids, axis=2)

        assert len(assignments) == len(profiles)
        assert np.allclose(
            distances, centroid_distances[np.arange(len(assignments)), labels]
        )
        assert np.mean(centroid_distances.argmin(1) == labels) > 0.97
        assert np.sum(distances**2) < np.sum(vectors**2) / 2
        stored_df = warehouse.archetype_centres.read().orderBy("archetype")
        assert np.allclose(
            [centroid for *_, centroid in to_tuples(stored_df)], centroids
        )
        assert_same_rows(
            styles.cluster_archetypes(lines.repartition(5), warehouse), assignments
        )


class TestForecasts:
    @staticmethod
    def with_other_counts_from(lines_df, start_date):
        should_perturb = F.col("game_date") >= start_date
        return lines_df.withColumns(
            {
                column: F.when(should_perturb, F.pmod(F.hash("id"), 30)).otherwise(
                    F.col(column)
                )
                for column in schemas.COUNTS
            }
        )

    def test_points_forecast_beats_mean_baseline_on_held_out_games(self, lines):
        mean = (
            lines.where(F.col("game_date") < CUTOFF)
            .agg(F.avg("points_scored"))
            .first()[0]
        )
        forecast_pdf = forecasts.forecast_points(lines, CUTOFF).toPandas()
        assert (forecast_pdf["predicted_points"] >= 0).all()
        model_rmse, baseline_rmse = (
            np.sqrt(np.mean((forecast_pdf["points_scored"] - prediction) ** 2))
            for prediction in (forecast_pdf["predicted_points"], mean)
        )
        assert model_rmse < 0.85 * baseline_rmse

    def test_win_probabilities_beat_chance_brier_score_on_held_out_games(self, lines):
        probabilities_df = forecasts.win_probabilities(lines, CUTOFF)
        assert probabilities_df.where(
            "(a_probability > 0 AND a_probability < 1) IS NOT TRUE"
        ).isEmpty()
        assert (
            probabilities_df.selectExpr(
                "avg(pow(a_probability - int(a_won), 2))"
            ).first()[0]
            < 0.24
        )

    @pytest.mark.parametrize(
        ("model", "outcome"),
        [
            (forecasts.forecast_points, "points_scored"),
            (forecasts.win_probabilities, "a_won"),
        ],
    )
    def test_forecast_does_not_leak_same_day_or_future_data(
        self, lines, model, outcome
    ):
        day = date(2023, 12, 1)
        original_df, perturbed_df = (
            model(history_df, CUTOFF).where(F.col("game_date") <= day).drop(outcome)
            for history_df in (lines, self.with_other_counts_from(lines, day))
        )
        assert not original_df.where(F.col("game_date") == day).isEmpty()
        assert_same_rows(perturbed_df, original_df)

    def test_position_predictions_beat_majority_class_without_label_leakage(
        self, lines
    ):
        predictions_df = forecasts.predict_positions(lines, CUTOFF)
        labelled_pdf = predictions_df.dropna(subset="listed_position").toPandas()
        majority_share = (
            labelled_pdf["listed_position"].value_counts(normalize=True).max()
        )
        assert (
            labelled_pdf["listed_position"] == labelled_pdf["predicted_position"]
        ).mean() > majority_share + 0.2

        masked_position = F.when(F.col("game_date") < CUTOFF, F.col("player_position"))
        masked_df = forecasts.predict_positions(
            lines.withColumn("player_position", masked_position), CUTOFF
        )
        assert_same_rows(
            masked_df.drop("listed_position"), predictions_df.drop("listed_position")
        )

    @pytest.mark.parametrize(
        ("past", "expected"), [("C", ("C", 1.0)), (None, (None, 0.0))]
    )
    def test_predicts_positions_with_one_or_no_training_class(
        self, spark, past, expected
    ):
        rows = [line(player_position=past), line(game_date=CUTOFF, mp=None, ast=None)]
        predictions_df = forecasts.predict_positions(box_scores(spark, rows), CUTOFF)
        assert to_tuples(predictions_df) == [("Stone, Ari", 1, "G", *expected)]

    def test_learns_many_position_classes_and_respects_max_training_rows(self, spark):
        stat_pairs = list(combinations(forecasts.POSITION_STATS, 2))[:40]
        rows = [
            line(
                game_date=game_date,
                player_name=f"Of, {a} {b}",
                player_position=a + b,
                **{a: 9, b: 9},
            )
            for a, b in stat_pairs
            for game_date in (DAY, CUTOFF)
        ]

        def collect_predictions(**kwargs):
            predictions_df = forecasts.predict_positions(
                box_scores(spark, rows), CUTOFF, **kwargs
            )
            return to_tuples(
                predictions_df.select("listed_position", "predicted_position")
            )

        assert [listed == predicted for listed, predicted in collect_predictions()] == [
            True
        ] * 40
        capped_predictions = collect_predictions(max_training_rows=5)
        assert (
            len(capped_predictions) == 40
            and len({predicted for _, predicted in capped_predictions}) == 5
        )

    def test_cold_start_teams_and_players_get_default_forecasts(self, spark):
        lines_df = box_scores(spark, result(365, "A", "B", 7, 7))
        assert to_tuples(forecasts.win_probabilities(lines_df, CUTOFF))[0][-2:] == (
            None,
            0.5,
        )
        assert {
            row[-1] for row in to_tuples(forecasts.forecast_points(lines_df, CUTOFF))
        } == {0.0}


def test_rating_quantiles_are_observed_values_within_rank_tolerance(lines, sample):
    ratings_pdf = run_statement(sample, "house_terms").to_pandas()
    actual = to_tuples(rating_quantiles(lines))
    assert len(actual) == 4 * ratings_pdf.groupby(["season", "phase"]).ngroups
    for season, phase, metric, count, *quantiles in actual:
        values = ratings_pdf[
            (ratings_pdf["season"] == season) & (ratings_pdf["phase"] == phase)
        ][metric].dropna()
        assert count == len(values)
        for probability, quantile in zip((0.1, 0.5, 0.9, 0.99), quantiles):
            min_rank = (values < quantile - 1e-9).sum() + 1
            max_rank = (values <= quantile + 1e-9).sum()
            assert min_rank <= max_rank
            assert (
                min_rank - (0.002 * count + 1)
                <= probability * count
                <= max_rank + (0.002 * count + 1)
            )


def test_flags_injected_scorer_errors_with_few_false_positives(spark, lines):
    frequent_player = (
        lines.where("player_name != 'Others, Bench'")
        .agg(F.mode("player_name"))
        .first()[0]
    )
    injected_rows = [
        line(id=-1, player_name=frequent_player, mp=3, fgm=15, fga=20, pts=30),
        line(
            id=-2,
            player_name=frequent_player,
            mp=20,
            fgm=3,
            fga=8,
            pts=6,
            drb=3,
            trb=3,
            blk=25,
        ),
        line(id=-3, player_name=frequent_player, mp=127),
        line(id=-4, player_name=frequent_player, mp=3, pts=90),
    ]
    flagged_df = anomalies.find_anomalous_lines(
        lines.union(box_scores(spark, injected_rows))
    )
    stat_by_id = dict(to_tuples(flagged_df.select("id", "stat")))
    assert stat_by_id[-1] in ("pts", "fga")
    assert (stat_by_id[-2], stat_by_id[-3]) == ("blk", "mp")
    assert -4 not in stat_by_id, "a line that does not add up is the audit's business"

    zero_minutes_df = lines.where("minutes_played = 0 AND field_goal_attempts >= 10")
    assert {
        line_id for (line_id,) in to_tuples(zero_minutes_df.select("id"))
    } <= stat_by_id.keys()
    false_positives_df = flagged_df.where("id >= 0").where(EXCLUDE_KNOWN_SAMPLE_ERROR)
    assert false_positives_df.count() < lines.count() / 1000


def test_anomaly_recall_and_precision_on_tripled_shooting_stats(lines):
    is_injected = F.expr("id % 40 = 0 AND field_goal_attempts >= 8")
    shooting_stats = ("fgm", "fga", "tpm", "tpa", "ftm", "fta", "pts")
    tripled_columns = {
        column: F.when(is_injected, 3 * F.col(column)).otherwise(F.col(column))
        for column, abbreviation in schemas.COUNTS.items()
        if abbreviation in shooting_stats
    }
    injected_ids = set(to_tuples(lines.where(is_injected).select("id")))
    flagged_df = anomalies.find_anomalous_lines(lines.withColumns(tripled_columns))
    true_positives = injected_ids & set(to_tuples(flagged_df.select("id")))
    false_positives = (
        set(to_tuples(flagged_df.where(EXCLUDE_KNOWN_SAMPLE_ERROR).select("id")))
        - injected_ids
    )
    assert len(injected_ids) > 40
    assert len(true_positives) / len(injected_ids) >= 0.8
    assert len(true_positives) / len(true_positives | false_positives) >= 0.9
