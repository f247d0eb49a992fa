from datetime import date

import pytest
from pyspark.sql import functions as F

from courtledger import schemas
from courtledger.jobs import corrections
from courtledger.jobs.ratings import ratings_table, rebuild_ratings, refresh_ratings
from courtledger.stats.games import FormulaMode
from courtledger.stats.identity import link_lines
from courtledger.stats.ratings import advanced_stats
from tests.builders import at, box_scores, frame, build_game_lines, line, roster
from tests.compare import assert_same_rows
from tests.faults import stopped_before_writing

MAY, JUNE = date(2023, 5, 1), date(2023, 6, 1)


def updates(spark, *entries):
    """Build a corrections DataFrame from ``(update_id, issued_minute, line)`` tuples."""
    rows = [
        {"update_id": update_id, "issued_at": at(minute), **row}
        for update_id, minute, row in entries
    ]
    return frame(spark, schemas.BOX_SCORE_UPDATES, rows)


@pytest.mark.parametrize(
    ("job", "expected"),
    [
        (corrections.insert_missing_rows, [(1, "AAA", 1), (2, "AAA", 20)]),
        (corrections.correct_counts, [(1, "AAA", None)]),
        (corrections.merge_corrections, [(1, "NEW", None), (2, "AAA", 21)]),
    ],
)
def test_insert_update_and_upsert_are_correct_and_idempotent(
    spark, warehouse, job, expected
):
    table = warehouse.box_scores
    table.append(box_scores(spark, [line(pts=1)]))
    updates_df = updates(
        spark,
        (1, 9, line(id=1, team="NEW", pts=None)),
        (2, 8, line(id=1, pts=10)),
        (3, 5, line(id=2, pts=20)),
        (4, 5, line(id=2, pts=21)),
    )
    job(updates_df.union(updates_df), warehouse)
    assert_same_rows(table.read().select("id", "team", "points_scored"), expected)

    version = table.version()
    job(updates_df, warehouse)
    assert table.version() == version


@pytest.mark.parametrize("step", [1, -1], ids=["counts first", "whole rows first"])
def test_count_update_does_not_block_full_row_upsert(spark, warehouse, step):
    table = warehouse.box_scores
    table.append(box_scores(spark, [line()] * 3))
    updates_df = updates(
        spark,
        (1, 5, line(id=1, team="ZZZ", pts=9)),
        (2, 5, line(id=2, pts=8)),
        (3, 5, line(id=3)),
    )
    for job in [corrections.correct_counts, corrections.merge_corrections][::step]:
        job(updates_df, warehouse)
    assert_same_rows(
        table.read().select("team", "points_scored", "loaded_at", "change_type"),
        [
            ("ZZZ", 9, at(5), "updated"),
            ("AAA", 8, at(5), "updated"),
            ("AAA", 0, at(), "unchanged"),
        ],
    )


def test_correction_recomputes_ratios_and_player_links(spark, warehouse):
    warehouse.roster.append(roster(spark))
    warehouse.box_scores.append(
        link_lines(box_scores(spark, [line(), line()]), roster(spark))
    )
    moved_row = line(id=1, game_date=MAY, fgm=1, fga=2)
    renamed_row = line(id=2, player_name="Moss, Gale")
    unmatched_row = line(id=3, player_name="New, Io")
    updates_df = updates(
        spark, (1, 1, moved_row), (2, 1, renamed_row), (3, 1, unmatched_row)
    )
    corrections.merge_corrections(updates_df, warehouse)
    corrections.insert_missing_rows(updates(spark, (4, 1, line(id=4))), warehouse)
    assert_same_rows(
        warehouse.box_scores.read().select(
            "id", "player_id", "row_id", "field_goal_percentage"
        ),
        [
            (1, 101, "20230501101", 0.5),
            (2, 107, "20230415107", None),
            (3, -1, "20230415-1", None),
            (4, 101, "20230415101", None),
        ],
    )
    assert_same_rows(
        warehouse.missing_players(warehouse.box_scores).read(), [("New, Io",)]
    )


def test_refresh_after_failure_recomputes_old_and_new_games_of_moved_lines(
    spark, warehouse
):
    lines = [
        *build_game_lines(),
        *build_game_lines(1000, game_date=MAY)[:6],
        *build_game_lines(2000, game_date=JUNE),
    ]
    for formula_mode in FormulaMode:
        rebuild_ratings(box_scores(spark, lines), warehouse, formula_mode)
    warehouse.box_scores.append(box_scores(spark, lines))
    june_folders = warehouse.advanced_stats.version().folders["2023-06"]

    # Move all BBB lines from April to May, leaving the April game unpaired and completing the May game.
    updates_df = updates(
        spark,
        *((row["id"], 1, row | {"game_date": MAY}) for row in build_game_lines()[6:])
    )
    corrections.merge_corrections(updates_df, warehouse)
    with stopped_before_writing(warehouse.advanced_stats_standard):
        refresh_ratings(warehouse)
    corrections.merge_corrections(updates_df, warehouse)
    refresh_ratings(warehouse)

    for formula_mode in FormulaMode:
        expected_df = advanced_stats(warehouse.box_scores.read(), formula_mode)
        assert_same_rows(ratings_table(warehouse, formula_mode).read(), expected_df)
    assert warehouse.advanced_stats.partitions() == {"2023-05", "2023-06"}
    assert warehouse.advanced_stats.version().folders["2023-06"] == june_folders
    assert warehouse.unrated_games.read().isEmpty()


def test_refresh_does_not_recompute_other_games_on_same_date(spark, warehouse):
    # BBB lists two opponents: the corrected team AAA, and CCC, whose own game is against DDD.
    matchups = ["AB", "BA", "BC", "CD", "DC"]
    lines_df = box_scores(
        spark,
        [
            row | {"team": 3 * team, "opponent": 3 * opponent}
            for i, (team, opponent) in enumerate(matchups)
            for row in build_game_lines(1000 * i)[:5]
        ],
    )
    warehouse.box_scores.append(lines_df)
    warehouse.advanced_stats.append(
        advanced_stats(lines_df).withColumn("stops", F.lit(-1))
    )

    corrections.merge_corrections(
        updates(spark, (1, 1, build_game_lines()[0] | {"turnovers": 9})), warehouse
    )
    refresh_ratings(warehouse)

    expected_df = advanced_stats(warehouse.box_scores.read()).withColumn(
        "stops", F.expr("IF(team IN ('AAA', 'BBB'), stops, -1)")
    )
    assert_same_rows(warehouse.advanced_stats.read(), expected_df)
