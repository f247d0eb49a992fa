"""Tests for reading and parsing text reports. The malformed reports are synthetic."""

from datetime import date

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from courtledger import schemas
from courtledger.sources import layouts, replay, reports
from courtledger.sources.reports import ARCHIVE, NIGHTLY, TOTALS
from courtledger.sources.text_files import read_text_files
from tests.builders import (
    at,
    frame,
    nightly_line,
    page,
    playoff_line,
    render_fixed_width_line,
    season_line,
    text_files,
)
from tests.compare import assert_same_rows, to_tuples

LINE = nightly_line(pts=12)


def field_values_strategy(layout):
    def strategy_for(field):
        word = st.text("AbÉč𝔸'.-7", min_size=1, max_size=min(field.width, 10))
        if field.name == layout.name_field:
            return st.tuples(word, word).map(", ".join)
        return {
            "date": st.dates(date(1900, 1, 1), date(2100, 1, 1)),
            "string": st.none() | word,
            "int": st.integers(0, 10 ** (field.width - 1) - 1),
            "double": st.none() | st.integers(0, 999).map(lambda n: n / 10),
        }[field.sql_type]

    return st.fixed_dictionaries(
        {name: strategy_for(field) for name, field in layout.fields.items()}
    )


@pytest.mark.parametrize(
    ("feed", "layout", "playoffs"),
    [
        (NIGHTLY, layouts.NIGHTLY, False),
        (TOTALS, layouts.SEASON_TOTALS, False),
        (TOTALS, layouts.PLAYOFF_TOTALS, True),
    ],
)
@settings(max_examples=4, deadline=None, database=None)
@given(data=st.data())
def test_fixed_width_rows_round_trip(spark, feed, layout, playoffs, data):
    rows = data.draw(st.lists(field_values_strategy(layout), min_size=3, max_size=8))
    text = page(
        *(render_fixed_width_line(layout, row) for row in rows), playoffs=playoffs
    )
    parsed_df = reports.accepted(
        reports.data_lines(text_files(spark, text), feed), layout
    )
    expected = [tuple(row[name] for name in layout.columns) for row in rows]
    assert_same_rows(parsed_df.select(*layout.columns), expected)


@pytest.mark.parametrize("line_break", ["\n", "\r\n"])
def test_numbering_counts_blank_pages_and_lines(spark, line_break):
    pages = [
        page(LINE, "", LINE),
        " ",
        "\n\n" + page(LINE),
        "\n " + page(LINE, playoffs=True),
    ]
    text = "\n\n\n\n".join(pages).replace("\n", line_break)
    lines_df = reports.data_lines(text_files(spark, text), NIGHTLY)
    assert_same_rows(
        lines_df.select("page_no", "line_no", "phase", "line"),
        [(1, 4, "regular", LINE), (1, 6, "regular", LINE)]
        + [(3, 6, "regular", LINE), (4, 5, "playoffs", LINE)],
    )


def test_reports_without_data_yield_no_lines(spark):
    files_df = text_files(
        spark, None, "", "\n\n\n\n", "<html>503</html>", page(playoffs=True)
    )
    assert reports.data_lines(files_df, NIGHTLY).isEmpty()
    assert_same_rows(
        reports.page_index(files_df, NIGHTLY).select("file_id", "phase", "data_lines"),
        [(4, "regular", 0), (5, "playoffs", 0)],
    )


def test_rejection_reason_is_first_failed_validation(spark):
    cases = {
        nightly_line(game_date="02/29/2024"): None,
        nightly_line(team="ABCD", opponent="WXYZ", pts=1000): None,
        nightly_line(team=None) + " trailing remark": None,
        nightly_line(game_date="2/29/2023"): "bad_date",
        nightly_line(game_date="2/29/1500"): "bad_date",
        nightly_line(game_date="1/1/0000"): "bad_date",
        nightly_line(game_date="4/15/23"): "bad_date",
        nightly_line(game_date="2023-04-15", player_name="Stone"): "bad_date",
        nightly_line(player_name="Stone", ast=None): "bad_name",
        nightly_line(player_name=", Ari"): "bad_name",
        nightly_line(player_name=None): "bad_name",
        nightly_line(gp=None): "bad_count",
        nightly_line(ast=-1): "bad_count",
        nightly_line(ast="+1"): "bad_count",
        nightly_line(ast="1 1"): "bad_count",
        nightly_line(ast="٣"): "bad_count",
        nightly_line(ast="1\t"): "bad_count",
        LINE[:-4]: "bad_count",
    }
    lines_df = reports.data_lines(text_files(spark, page(*cases)), NIGHTLY)
    assert dict(to_tuples(lines_df.select("line", "reason"))) == cases


def test_invalid_percentage_parses_as_null_without_rejecting_line(spark):
    cases = {
        ".520": 0.52,
        "1.": 1.0,
        "": None,
        ".": None,
        "1e1": None,
        "-.5": None,
        "NaN": None,
    }
    cases["½𝔸"] = None
    report = page(*(season_line("Stone, Ari", fg_pct=text) for text in cases))
    lines_df = reports.season_total_lines(
        reports.data_lines(text_files(spark, report), TOTALS)
    )
    assert to_tuples(lines_df.orderBy("line_no").select("fg_pct")) == list(
        zip(cases.values())
    )


def test_totals_report_uses_separate_layout_per_phase(spark):
    regular_page = page(season_line("Stone, Ari, Aaa.", tot_pts=900))
    playoff_page = page(playoff_line("Stone, Ari", pts=80), playoffs=True)
    lines_df = reports.data_lines(
        text_files(spark, f"{regular_page}\n\n\n\n{playoff_page}"), TOTALS
    )
    assert to_tuples(reports.season_total_lines(lines_df).select("tot_pts")) == [(900,)]
    assert to_tuples(reports.playoff_total_lines(lines_df).select("pts")) == [(80,)]


def test_archive_feed_always_skips_first_line(spark):
    files_df = text_files(spark, f"{LINE}\r\n{page(LINE, playoffs=True)}", LINE)
    lines_df = reports.data_lines(files_df, ARCHIVE)
    assert to_tuples(lines_df.select("file_id", "line_no", "phase")) == [
        (1, 4, "playoffs")
    ]


class TestFiles:
    def test_delivered_reports_round_trip(self, spark, tmp_path):
        rows = [
            (-5, 2**62, at(microseconds=1), "Kovač 𝔸\r\n\n\r"),
            (6, 1, at(days=-30_000), "x"),
        ]
        folder = replay.deliver_reports(
            frame(spark, schemas.REPORTS, rows), f"{tmp_path}/in böx"
        )
        assert_same_rows(read_text_files(spark, folder).drop("file_path"), rows)

    def test_archive_paths_cannot_escape_directory_or_create_hidden_files(
        self, spark, tmp_path
    ):
        paths = [
            "a/b c/x.csv",
            "a/b c/x.csv",
            "../../up.txt",
            "/_hidden//.x",
            "k=v/[a]:*.gz",
            "",
        ]
        paths += ["n" * 300, "id=99_at=1.txt"]
        rows = [
            (file_id, path, f"text {file_id}") for file_id, path in enumerate(paths)
        ]
        archive_df = frame(spark, schemas.ARCHIVE_REPORTS, rows)
        folder = replay.deliver_archive(archive_df, f"{tmp_path}/archive")
        files_df = read_text_files(spark, folder).select("file_id", "raw_text")
        assert_same_rows(files_df, [(file_id, text) for file_id, _, text in rows])

    def test_untagged_files_get_distinct_ids(self, spark, tmp_path):
        for name in ("monday.txt", "tuesday.txt"):
            (tmp_path / name).write_text(LINE)
        files_df = read_text_files(spark, str(tmp_path)).filter(
            "received_at IS NOT NULL"
        )
        assert (
            files_df.filter("league_id = 0").select("file_id").distinct().count() == 2
        )

    def test_glob_pattern_selects_matching_folders(self, spark, tmp_path):
        for file_id, folder in enumerate(("league_1", "league_2", "other")):
            (tmp_path / folder).mkdir()
            (tmp_path / folder / f"id={file_id}.txt").write_text(LINE)
        files_df = read_text_files(spark, f"{tmp_path}/league_*")
        assert_same_rows(files_df.select("file_id"), [(0,), (1,)])
