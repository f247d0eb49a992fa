"""Tests for full-refresh jobs that derive tables from several sources and overwrite them on rerun."""

from datetime import date
from unittest import mock

import pytest

from courtledger.jobs.directory import publish_directory
from courtledger.jobs.rebuild import rebuild_history, read_rebuilt_history
from courtledger.storage.table import Table
from tests.builders import (
    DAY,
    at,
    box_scores,
    frame,
    build_game_lines,
    line,
    nightly_line,
    page,
    roster,
    text_files,
)
from tests.compare import assert_same_rows, to_tuples
from tests.faults import stopped_before_writing


def test_rebuild_selects_first_valid_candidate_or_falls_back_to_first(spark, warehouse):
    # Rows with pts=1 and no made shots fail validation.
    stored_rows = [
        line(),
        line(player_name="Moss, Gale", pts=1),
        line(player_name="Bad, Al", pts=1),
    ]
    nightly_rows = [line(mp=1), *stored_rows[1:]]
    archived_rows = [
        line(player_name="Moss, Gale"),
        line(team=None),
        line(player_name="No comma"),
    ]
    warehouse.roster.append(roster(spark))
    warehouse.box_scores.append(box_scores(spark, [*stored_rows, line(game_date=None)]))
    file_dfs = [
        text_files(spark, title + page(*(nightly_line(**row) for row in rows)))
        for title, rows in (("", nightly_rows), ("title\n", archived_rows))
    ]

    rebuild_history(*file_dfs, warehouse)
    rebuilt_df = warehouse.rebuilt_box_scores.read()
    assert_same_rows(
        rebuilt_df.select(
            "player_id", "source", "source_id", "is_sound", "candidate_count"
        ),
        [
            (101, "stored", 1, True, 2),
            (107, "archive", 1, True, 3),
            (-1, "stored", 3, False, 2),
        ],
    )
    assert_same_rows(
        warehouse.left_out_lines.read().select(
            "source", "source_id", "line_no", "reason"
        ),
        [("stored", 4, None, "missing_game_date"), ("archive", 1, 5, "missing_team")],
    )

    rebuild_history(*file_dfs, warehouse)
    assert_same_rows(warehouse.rebuilt_box_scores.read(), rebuilt_df)
    assert to_tuples(warehouse.report_rejects.read()[["feed", "reason"]]) == [
        ("archive", "bad_name")
    ]


def test_interrupted_rebuild_keeps_lines_and_ratings_consistent(spark, warehouse):
    def run_rebuild():
        rebuild_history(text_files(spark), text_files(spark), warehouse)

    def read_ratings():
        rated_df = read_rebuilt_history(warehouse).dropna(subset="game_score")
        return set(to_tuples(rated_df.select("source_id", "game_score", "def_rating")))

    def stage_or_fail(table, *args, **kwargs):
        if table.name == "rebuilt_ratings":
            raise OSError("the disk is full")
        return original_stage(table, *args, **kwargs)

    warehouse.box_scores.append(box_scores(spark, build_game_lines()))
    run_rebuild()
    initial_ratings = read_ratings()
    original_stage = Table.stage
    warehouse.box_scores.append(
        box_scores(spark, build_game_lines(-1000, game_date=date(2022, 1, 1), stl=9))
    )
    tables = (
        warehouse.left_out_lines,
        warehouse.rebuilt_box_scores,
        warehouse.rebuilt_ratings,
    )
    versions = [table.version() for table in tables]
    with mock.patch.object(Table, "stage", stage_or_fail), pytest.raises(
        OSError, match="full"
    ):
        run_rebuild()
    assert [table.version() for table in tables] == versions

    warehouse.box_scores.append(box_scores(spark, [line(team=None)]))
    for table in tables:
        with stopped_before_writing(table):
            run_rebuild()
        assert read_ratings() == initial_ratings
    run_rebuild()
    assert (
        len(read_ratings() - initial_ratings)
        == len(initial_ratings)
        == len(build_game_lines())
    )


def test_directory_merges_name_variants_and_keeps_inactive_and_zero_game_players(
    spark, warehouse
):
    warehouse.roster.append(roster(spark).filter("id IN (106, 107)"))
    profiles = [
        {
            "player_id": 106,
            "received_at": at(1),
            "file_id": 1,
            "record_no": 1,
            "jersey": "00",
        },
        {
            "player_id": 106,
            "received_at": at(0),
            "file_id": 2,
            "record_no": 1,
            "country": "Old",
        },
    ]
    warehouse.player_profiles.append(
        frame(spark, warehouse.player_profiles.columns, profiles)
    )
    lines = [
        line(player_name="Cole, Finn", pts=2),
        line(player_name="COLE, Finn", pts=3),
        line(
            player_name="Cole, Finn", team="ZZZ", game_date=date(2022, 1, 1), pts=None
        ),
        line(player_name="Cole, Finn", team=None),
    ]
    warehouse.box_scores.append(box_scores(spark, lines))
    publish_directory(warehouse)
    warehouse.box_scores.clear()
    with stopped_before_writing(warehouse.player_directory):
        publish_directory(warehouse)

    inactive_player, zero_game_player = sorted(
        warehouse.player_directory.read().collect()
    )
    assert inactive_player[:-1] == (
        106,
        "Finn Cole",
        False,
        None,
        None,
        None,
        "00",
        DAY,
        "AAA",
    )
    assert inactive_player.career == [
        (2021, "regular", "ZZZ", 1, 0, None),
        (2022, "regular", "AAA", 2, 0, 5),
    ]
    assert (zero_game_player.last_game, zero_game_player.career) == (None, [])
