"""Test how often jobs scan and shuffle rows with auto-broadcast disabled. The league data is synthetic."""

from datetime import timedelta
from unittest import mock

import numpy as np
import pytest

from courtledger.functions.packing import packed, unpacked
from courtledger.jobs.corrections import correct_counts, merge_corrections
from courtledger.jobs.ingest import append_linked_lines
from courtledger.jobs.ratings import refresh_ratings
from courtledger.models import strength
from courtledger.operators.ridge import fit_ridge
from courtledger.plans import catalog
from courtledger.schemas import BOX_SCORES, COUNTS, columns_of_type
from courtledger.session import defaults
from courtledger.sources.dataset import load
from courtledger.stats.games import games, with_short_names
from courtledger.stats.identity import link_lines, link_lines_as_of_and_current
from courtledger.stats.ratings import advanced_stats
from courtledger.streaming.inbox import FileStreamSource
from tests import brute_force, builders, plans
from tests.compare import assert_same_rows, run_statement

QUERIES = catalog.queries()
GAMES = 240
LINES = GAMES * len(builders.build_game_lines())


@pytest.fixture(autouse=True)
def no_table_is_small(spark):
    with plans.settings(spark, plans.NO_BROADCAST):
        yield


@pytest.fixture(scope="module")
def league(tmp_path_factory):
    days = (builders.DAY + timedelta(offset) for offset in range(GAMES))
    lines = [
        row
        for i, day in enumerate(days)
        for row in builders.build_game_lines(1000 * i, game_date=day)
    ]
    lines[0]["player_name"], lines[1]["player_name"] = "Stone, Ari", "Moss, Gale"
    correction = {
        "update_id": 1,
        "issued_at": builders.NOON,
        "player_name": "Marsh, Eli",
    }
    new_player_csv = "id,full_name,first_name,last_name,is_active\n7,No103 Player,No103,Player,true\n"
    return builders.write_dataset(
        tmp_path_factory.mktemp("league"),
        box_scores=lines,
        box_score_updates=[lines[0] | correction],
        roster=builders.ROSTER_ROWS,
        roster_files=[(1, "players.csv", builders.NOON, new_player_csv)],
    )


def count_full_table_shuffles(spark, league, query_name):
    """Run a query, check it against its reference SQL if any, and count its full-table shuffles."""
    with plans.stages_run(spark) as stages:
        result = QUERIES[query_name](spark, league).toArrow()
    if catalog.load_sql_statement(query_name):
        assert_same_rows(result, run_statement(league, query_name))
    return plans.count_large_shuffles(stages, LINES)


def test_multi_tile_ridge_fit_matches_brute_force_and_shuffles_once(spark):
    rng = np.random.default_rng(5)
    samples = [
        (
            {term: rng.uniform(-1, 1) for term in ("hot", f"a{n // 9}", f"b{n // 70}")},
            n % 7,
        )
        for n in range(600)
    ]
    rows = [
        (1, n, term, x, y)
        for n, (terms, y) in enumerate(samples)
        for term, x in terms.items()
    ]
    schema = (
        columns_of_type("int", "block", "case_id")
        | {"term": "string"}
        | columns_of_type("double", "x", "target")
    )
    with plans.stages_run(spark) as stages:
        weights = fit_ridge(
            builders.frame(spark, schema, rows), 2.0, 1e-6, tile_entries=400
        )
    expected = [
        (1, *weight) for weight in brute_force.solve_ridge(samples, 2.0).items()
    ]
    assert_same_rows(weights, expected, tolerance=1e-6)
    assert plans.count_large_shuffles(stages, len(rows)) == 1


def test_games_in_same_connected_component_are_numbered_consecutively(spark):
    matchups = [
        (a, b) for a in range(12) for b in range(12) if a != b and a % 3 == b % 3
    ]
    lines = [builders.line(team=f"{a:02}", opponent=f"{b:02}") for a, b in matchups]
    games_df = games(with_short_names(builders.box_scores(spark, lines)))
    numbered_games = strength._with_game_numbers(games_df).orderBy("game_no").collect()
    assert [int(game.team_a) % 3 for game in numbered_games] == [0] * 6 + [1] * 6 + [
        2
    ] * 6


def create_small_file_source(folder, num_files):
    folder.mkdir()
    for i in range(num_files):
        (folder / f"id={i}_at={i}.txt").write_text("a made-up report")
    return FileStreamSource(str(folder))


def test_stream_packs_small_files_into_one_task_in_untuned_session(spark, tmp_path):
    untuned_session = spark.newSession()
    partition_counts = []
    untuned_session.conf.unset("spark.sql.files.openCostInBytes")
    untuned_session.conf.set("spark.sql.files.minPartitionNum", "1")
    source = create_small_file_source(tmp_path / "inbox", 300)
    warehouse = mock.Mock(spark=untuned_session, root=tmp_path)

    def process_batch(batch_df):
        partition_counts.append(batch_df.rdd.getNumPartitions())

    source.drain(
        source.text_files(untuned_session), "reports", warehouse, process_batch
    )
    assert partition_counts == [1]


def test_as_of_and_current_player_ids_are_linked_in_one_shuffle(spark):
    names = ["Stone, Ari", "STÓNE, Ari Jr.", "Moss, Gale", "Marsh, Eli", None]
    rows = [
        (name, builders.DAY, builders.at(minute))
        for name in names
        for minute in range(9)
    ]
    schema = {"player_name": "string", "game_date": "date", "received_at": "timestamp"}
    lines_df = builders.frame(spark, schema, rows)
    players = [
        (7, "Ari", "Stone", True, builders.at(2)),
        (3, "Ari", "Stone", True, builders.at(5)),
        (5, "Ari", "Stone", True, builders.at(7)),
        (1, "Ari", "Stone", False, None),
        (9, "Gale", "Moss", True, None),
    ]
    schema = {
        "id": "bigint",
        **columns_of_type("string", "first_name", "last_name"),
        "is_active": "boolean",
    }
    roster_df = builders.frame(spark, schema | {"received_at": "timestamp"}, players)
    linked_df = link_lines_as_of_and_current(lines_df, roster_df)
    with plans.stages_run(spark) as stages:
        actual = linked_df.select(
            *lines_df.columns, "loaded_player_id", "player_id", "row_id"
        ).toArrow()
    as_of_ids = [-1, -1, 7, 7, 7, 3, 3, 3, 3] * 2 + [9] * 9 + [-1] * 18
    current_ids = [3] * 18 + [9] * 9 + [-1] * 18
    assert_same_rows(
        actual,
        [
            (*row, a, b, f"20230415{b}")
            for row, a, b in zip(rows, as_of_ids, current_ids)
        ],
    )
    assert plans.count_large_shuffles(stages, len(rows)) == 1


def test_packed_counts_round_trip(spark):
    edge_values = [None, -1, 128, 2**31 - 1, -(2**31), 127, 0]
    rows = [
        (*range(index), value, *range(index, 17))
        for value in edge_values
        for index in (0, 8, 17)
    ]
    counts_df = builders.frame(spark, columns_of_type("int", *COUNTS), rows)
    assert_same_rows(
        unpacked(packed(counts_df, list(COUNTS)), list(COUNTS)).select(*COUNTS), rows
    )


def test_rebuild_shuffles_once_per_table_and_result_side(spark, league):
    assert count_full_table_shuffles(spark, league, "history_rebuild") == 4


@pytest.mark.parametrize(
    "cell_rows", [250_000, 200, 5], ids=["whole", "lanes", "hot team"]
)
def test_stored_player_links_are_independent_of_cell_size(
    spark, league, warehouse, cell_rows
):
    lines_df = load(spark, league, "box_scores")
    roster_df = load(spark, league, "roster")
    null_key_rows = [
        builders.line(**{name: None}) for name in ("team", "game_date", "player_name")
    ]
    lines_df = lines_df.union(builders.box_scores(spark, null_key_rows))
    with mock.patch("courtledger.storage.cells.CELL_ROWS", cell_rows):
        append_linked_lines(lines_df, roster_df, warehouse.box_scores)
    columns = [*BOX_SCORES, "player_id", "row_id"]
    expected_df = link_lines(lines_df, roster_df).select(columns)
    assert_same_rows(warehouse.box_scores.read().select(columns), expected_df)


def test_linked_corrections_shuffle_lines_and_previous_ids_once_each(spark, league):
    assert count_full_table_shuffles(spark, league, "linked_corrections") == 2


def test_win_shares_do_not_reshuffle_lines_by_season(spark, league):
    assert count_full_table_shuffles(spark, league, "win_shares") == 1


def test_correction_does_not_shuffle_unchanged_lines(spark, league, warehouse):
    lines_df = warehouse.box_scores.append(load(spark, league, "box_scores"))
    with plans.stages_run(spark) as stages:
        merge_corrections(load(spark, league, "box_score_updates"), warehouse)
    corrected_df = warehouse.box_scores.read().filter("change_type = 'updated'")
    assert_same_rows(corrected_df.select("id", "player_name"), [(101, "Marsh, Eli")])
    assert (
        plans.count_large_shuffles(
            stages, lines_df.filter("month(game_date) = 4").count()
        )
        == 0
    )


@pytest.mark.parametrize("most_keys", [1000, 1], ids=["broadcast", "bitmap"])
def test_refresh_does_not_shuffle_unchanged_lines(spark, league, warehouse, most_keys):
    lines_df = load(spark, league, "box_scores").filter("month(game_date) = 5")
    warehouse.box_scores.append(lines_df)
    refresh_ratings(warehouse)
    warehouse.unrated_games.append(lines_df.select("team", "game_date").limit(1))
    with mock.patch("courtledger.storage.writes.MAX_BROADCAST_KEYS", most_keys):
        with plans.stages_run(spark) as stages:
            refresh_ratings(warehouse)
    assert_same_rows(warehouse.advanced_stats.read(), advanced_stats(lines_df))
    # Only stale partition detection shuffles every line, and it reads just the key columns.
    assert plans.count_large_shuffles(stages, lines_df.count()) == 1


def test_full_ratings_refresh_shuffles_lines_once(spark, league, warehouse):
    lines_df = warehouse.box_scores.append(load(spark, league, "box_scores"))
    with plans.stages_run(spark) as stages:
        refresh_ratings(warehouse)
    assert_same_rows(warehouse.advanced_stats.read(), advanced_stats(lines_df))
    assert plans.count_large_shuffles(stages, LINES) == 1


def test_offence_and_defence_join_is_written_without_rebalancing(spark, league):
    with mock.patch(
        "courtledger.storage.table.Table._evened", side_effect=AssertionError
    ):
        result = QUERIES["offensive_ratings"](spark, league)
    assert_same_rows(result, run_statement(league, "offensive_ratings"))


def test_anomaly_detection_shuffles_lines_once(spark, league):
    assert count_full_table_shuffles(spark, league, "stat_line_anomalies") == 1


def test_table_rewrite_limits_data_copied_per_task(spark, league, warehouse):
    table = warehouse.box_scores
    original_df = table.append(load(spark, league, "box_scores"))
    single_task_conf = {
        "spark.sql.files.maxPartitionBytes": "1g",
        "spark.sql.files.openCostInBytes": "8m",
    }
    with plans.settings(spark, single_task_conf), plans.stages_run(spark) as stages:
        with defaults(spark, {"spark.sql.files.minPartitionNum": "1"}):
            table.replace(table.read(()), carried=original_df)
        assert spark.conf.get("spark.sql.files.maxPartitionBytes") == "1g"
    assert_same_rows(table.read(), original_df)
    assert (
        max(stage.tasks for stage in stages if stage.rows_written)
        >= len(table.parts()) / 2
    )


@pytest.mark.parametrize("most_keys", [1000, 20], ids=["broadcast", "bitmap"])
def test_corrections_across_partitions_do_not_shuffle_existing_ids(
    spark, league, warehouse, most_keys
):
    lines_df = warehouse.box_scores.append(load(spark, league, "box_scores"))
    updates_df = lines_df.filter("id % 1000 = 101").selectExpr(
        *BOX_SCORES, "id AS update_id", "loaded_at AS issued_at"
    )
    limits = {"MAX_BROADCAST_KEYS": most_keys, "PROBED_IDS": 2}
    with mock.patch.multiple("courtledger.storage.writes", **limits):
        with plans.stages_run(spark) as stages:
            correct_counts(
                updates_df.withColumn("steals", updates_df.id.cast("int")), warehouse
            )
    expected_df = lines_df.selectExpr(
        "id", "IF(id % 1000 = 101, int(id), steals) AS steals"
    )
    assert_same_rows(warehouse.box_scores.read().select("id", "steals"), expected_df)
    assert plans.count_large_shuffles(stages, LINES // 2) == 0
