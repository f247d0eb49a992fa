"""Small query tests with hand-computed results, each covering a tie, a null and a boundary value.

All emails and keys are synthetic.
"""

from datetime import UTC, date, datetime, timedelta

import pytest

from courtledger.plans import catalog
from tests.builders import DAY, at, line, nightly_line, page, season_line, write_dataset
from tests.compare import assert_same_rows, to_tuples

ARI = "Stone, Ari"
LAST_OF_SEASON = date(2023, 7, 31)
FIRST_OF_SEASON = date(2023, 8, 1)


@pytest.fixture
def query(spark, tmp_path):
    """Return a function that runs a query on box score lines (IDs from 1) and any other tables."""

    def run_query(name, lines=(), **tables):
        lines_with_ids = [{"id": row_id, **row} for row_id, row in enumerate(lines, 1)]
        dataset = write_dataset(tmp_path, box_scores=lines_with_ids, **tables)
        return catalog.queries()[name](spark, dataset)

    return run_query


def day(offset):
    return DAY + timedelta(offset)


def result(game_date, team_a, team_b, a_points, b_points):
    return [
        line(
            game_date=game_date,
            team=team_a,
            opponent=team_b,
            pts=a_points,
            player_name=f"Of, {team_a}",
        ),
        line(
            game_date=game_date,
            team=team_b,
            opponent=team_a,
            pts=b_points,
            player_name=f"Of, {team_b}",
        ),
    ]


def test_win_shares(query):
    # Two teams of two players, each making 2 of 5 field goals and both free throws, with one
    # offensive and one defensive rebound.
    # Each team scores 12 points on 10 + 1.6 - 1.07 * 6 / 2 = 8.39 possessions.
    stats = {
        "fgm": 2,
        "fga": 5,
        "ftm": 2,
        "fta": 2,
        "orb": 1,
        "drb": 1,
        "pf": 1,
        "pts": 6,
    }
    rosters = {
        ("A", "B"): (ARI, ARI),
        ("B", "A"): ("Moss, Gale", None),
        ("C", "D"): ("No, Rival",),
    }
    lines = [
        line(team=team, opponent=opponent, player_name=name, mp=20, **stats)
        for (team, opponent), players in rosters.items()
        for name in players
    ]
    # Each team scores on 5.6 of 11.6 plays. At a 50% offensive rebound rate, that ratio is also
    # the offensive rebound weight.
    league_ppp = 12 / 8.39
    orb_credit = (5.6 / 11.6) ** 2
    points_produced = 6 * (1 - orb_credit / 2.8) + orb_credit * 12 / 5.6
    possessions = 2.8 + 3 * (1 - 1.07 / 2)
    offensive_ws = (points_produced - 0.92 * league_ppp * possessions) / (0.32 * 12)
    stop_pct = 2 * (1 * 0.6 + 3 * 0.4 * (1 - 1.07 / 2)) / 8.39
    allowed_ppp = 0.8 * league_ppp + 0.2 * 12 / 5.6 * (1 - stop_pct)
    defensive_ws = (1.08 * league_ppp - allowed_ppp) / (0.32 * league_ppp) / 2
    assert offensive_ws == pytest.approx(1 / 8)
    win_shares = offensive_ws, defensive_ws, offensive_ws + defensive_ws
    assert_same_rows(
        query("win_shares", lines),
        [
            (2022, "regular", "A", ARI, 2, 40, *(2 * share for share in win_shares)),
            (2022, "regular", "B", "Moss, Gale", 1, 20, *win_shares),
        ],
    )


def test_rolling_form(query):
    games = [(0, 10, 1, 2), (0, None, 0, 0), (1, 20, 1, 2)]
    games += [(2, 30, 0, 4), (29, 0, 2, 2), (30, 2, 1, 2)]
    lines = [
        line(game_date=day(n), pts=pts, fgm=fgm, fga=fga, mp=10)
        for n, pts, fgm, fga in games
    ]
    lines += [line(player_name="Idle, Io", pts=None, mp=None), line(game_date=None)]
    assert_same_rows(
        query("rolling_form", lines).drop("player_name", "game_date"),
        [
            (1, 1, 10.0, 0.5, 20),
            (2, 2, 10.0, 0.5, 20),
            (3, 3, 15.0, 0.5, 30),
            (4, 4, 20.0, 0.25, 40),
            (5, 5, 15.0, 0.4, 50),
            (6, 5, 13.0, 0.4, 40),
            (7, 1, None, None, None),
        ],
    )


def test_double_double_streaks(query):
    stats = [(10, 10, 0), (10, 10, 10), (10, 9, None), (10, None, 10), (11, 10, 0)]
    lines = [
        line(game_date=day(n), pts=pts, trb=trb, ast=ast)
        for n, (pts, trb, ast) in enumerate(stats)
    ]
    lines += [line(player_name="Idle, Io"), line(player_name=None)]
    assert_same_rows(
        query("double_double_streaks", lines),
        [(ARI, 5, 4, 1, 2, day(0), day(1)), ("Idle, Io", 1, 0, 0, 0, None, None)],
    )


def test_player_team_stints(query):
    games = [(0, "A"), (400, "A"), (400, "B"), (401, None), (402, "B"), (403, "A")]
    lines = [line(game_date=day(offset), team=team) for offset, team in games]
    assert_same_rows(
        query("player_team_stints", [*lines, line(player_name="Others, Bench")]),
        [
            (ARI, 1, "A", None, day(0), day(400), 2),
            (ARI, 2, "B", "A", day(400), day(402), 2),
            (ARI, 3, "A", "B", day(403), day(403), 1),
        ],
    )


def test_team_standings(query):
    # On the second day, the draw with B sorts before the win over C, ending A's win streak.
    lines = result(day(0), "A", "B", 9, 1) + result(day(1), "A", "C", 7, 2)
    lines += result(day(1), "A", "B", 5, 5) + result(day(2), "A", "B", 3, None)
    lines += result(LAST_OF_SEASON, "A", "B", 0, 4) + result(
        FIRST_OF_SEASON, "A", "B", 0, 1
    )
    assert_same_rows(
        query("team_standings", lines).drop("phase"),
        [
            (2022, "A", 4, 2, 1, 1, 21, 12, 1, 0.5),
            (2022, "B", 3, 1, 1, 1, 10, 14, 1, 1 / 3),
            (2022, "C", 1, 0, 1, 0, 2, 7, 0, 0.0),
            (2023, "A", 1, 0, 1, 0, 0, 1, 0, 0.0),
            (2023, "B", 1, 1, 0, 0, 1, 0, 1, 1.0),
        ],
    )


def test_head_to_head(query):
    lines = result(day(0), "a", "B", 9, 9) + result(day(400), "B", "a", 8, 7)
    lines += result(day(401), "B", "a", 50, None)
    assert_same_rows(
        query("head_to_head", lines),
        [("B", "a", 2, 1, 0, 17, 16, day(400), "Of, a", 9)],
    )


def test_rest_day_splits(query):
    lines = result(day(0), "A", "B", 9, 1) + result(day(1), "A", "B", 5, 5)
    lines += [
        line(game_date=day(2), team="B", opponent=None),
        *result(day(9), "A", "B", 2, 6),
    ]
    assert_same_rows(
        query("rest_day_splits", lines + result(FIRST_OF_SEASON, "A", "B", 3, 4)),
        [
            (2022, -1, 2, 1, 0, 5.0),
            (2022, 0, 2, 0, 0, 5.0),
            (2022, 6, 1, 1, 4, 6.0),
            (2022, 7, 1, 0, -4, 2.0),
            (2023, -1, 2, 1, 0, 3.5),
        ],
    )


def test_position_percentiles(query):
    stats = [
        ("a", 100, 50, 0),
        ("b", 300, 150, 25),
        ("c", 100, 100, 25),
        ("d", 99, 99, 0),
    ]
    lines = [
        line(player_name=name, mp=mp, pts=pts, trb=trb) for name, mp, pts, trb in stats
    ]
    actual_df = query(
        "position_percentiles", [*lines, line(player_name="d", mp=50, ast=None)]
    )
    assert_same_rows(
        actual_df.drop("season", "player_position"),
        [
            ("a", 100, 18.0, 0.0, 0.0, 2 / 3, 1 / 3, 1.0),
            ("b", 300, 18.0, 3.0, 0.0, 2 / 3, 2 / 3, 1.0),
            ("c", 100, 36.0, 9.0, 0.0, 1.0, 1.0, 1.0),
        ],
    )


def test_stat_rollup(query):
    scoring_line = line(game_date=LAST_OF_SEASON, mp=10, pts=5, fgm=2, tpm=1, fga=5)
    null_line = line(
        game_date=None, team=None, player_name=None, player_position=None, pts=None
    )
    group_keys = (2022, "regular", "AAA", "G")
    null_keys = (None, "regular", None, None)
    expected = [(0, None, None, None, None, 3, 1, 20, 10, 0.5)]
    for depth in range(1, 5):
        padding = [None] * (4 - depth)
        expected.append((depth, *group_keys[:depth], *padding, 2, 1, 20, 10, 0.5))
        expected.append((depth, *null_keys[:depth], *padding, 1, 0, 0, None, None))
    assert_same_rows(
        query("stat_rollup", [scoring_line, scoring_line, null_line]), expected
    )


def test_totals_changes(query):
    unchanged = season_line("Same, Sam", team=None, tot_pts=1)
    older = page(
        unchanged, season_line(ARI, tot_pts=5), season_line("Gone, Gil", games_played=2)
    )
    newer = page(
        unchanged, season_line(ARI, tot_pts=6), season_line(ARI), season_line("New, Io")
    )
    reports = [
        (2, 1, at(), newer),
        (1, 1, at(), older),
        (3, 1, at(9), None),
        (4, 2, at(9), older),
    ]
    assert_same_rows(
        query("totals_changes", totals_reports=reports),
        [
            (1, 2, 1, "AAA", ARI, "changed", 0, 0, 1),
            (1, 2, 1, "AAA", "Gone, Gil", "removed", -2, 0, 0),
            (1, 2, 1, "AAA", "New, Io", "added", 0, 0, 0),
        ],
    )


def test_totals_reconciliation(query):
    games = [(LAST_OF_SEASON, 50), (FIRST_OF_SEASON, 7)]
    games += [(date(2024, 1, 9), None), (at().date(), 50)]
    reported_totals = [("AAA", 2, 7), ("AAA", 2, 8), ("AAA", 1, 7), (None, 1, 0)]
    name = f"{ARI}, Club"
    text = page(
        *(
            season_line(name, team=t, games_played=g, tot_pts=p)
            for t, g, p in reported_totals
        )
    )
    lines = [line(game_date=game_date, pts=pts) for game_date, pts in games]
    lines.append(line(game_date=FIRST_OF_SEASON, team=None))
    actual_df = query(
        "totals_reconciliation", lines, totals_reports=[(1, 1, at(), text)]
    )
    assert_same_rows(
        actual_df.select("line_no", "stored_games", "stored_points", "status"),
        [
            (4, 2, 7, "ok"),
            (5, 2, 7, "points_differ"),
            (6, 2, 7, "games_extra"),
            (7, 0, 0, "games_missing"),
        ],
    )


def test_report_revisions(query):
    def build_report(pts, ast):
        return page(nightly_line(team=None, pts=pts, ast=ast), nightly_line(pts=3))

    reports = [
        (9, 1, at(), build_report(1, 1)),
        (5, 1, at(1), build_report(3, 1)),
        (4, 1, at(1), build_report(2, 2)),
    ]
    assert_same_rows(
        query("report_revisions", nightly_reports=reports),
        [(DAY, None, ARI, "points_scored", 1, 3, 9, 5, 3)],
    )


def test_box_score_history(query):
    changes = [
        (1, -5, 1, 1),
        (3, 2, 1, 2),
        *[(2, 2, 1, None)] * 2,
        (4, 3, 1, 2),
        (5, 1, 7, 0),
    ]
    updates = [
        line(update_id=update_id, issued_at=at(m), id=row_id, pts=pts)
        for update_id, m, row_id, pts in changes
    ]
    actual_df = query("box_score_history", [line(pts=1)], box_score_updates=updates)
    assert_same_rows(
        actual_df.select("id", "version_no", "valid_from", "valid_to", "points_scored"),
        [
            (1, 1, at(), at(2), 1),
            (1, 2, at(2), at(2), None),
            (1, 3, at(2), None, 2),
            (7, 1, at(1), None, 0),
        ],
    )


def test_registry_audit(query):
    keys = [
        (1, "a@example.test", "a" * 30),
        (2, "a@example.test", "b" * 40),
        (3, " A@example.test", "c" * 29),
        (4, None, "d" * 41),
        (5, None, "a" * 30),
    ]
    calls = [(key_id, at(), key, None, None) for key_id, _, key in keys if key_id != 2]
    expected_issues = {
        1: "repeated_email email_variant shared_key",
        2: "repeated_email email_variant unused",
        3: "email_variant bad_key",
        4: "no_email bad_key",
        5: "no_email shared_key",
    }
    assert_same_rows(
        query("registry_audit", api_keys=keys, api_calls=calls),
        [
            (key_id, issue)
            for key_id, issues in expected_issues.items()
            for issue in issues.split()
        ],
    )


def test_api_usage_daily(query):
    midnight = at(hours=12)
    raw_calls = [
        (1, -61, "key", "ip-1", "/nightly"),
        (2, -60, "key", "ip-1", "/accrued"),
        (2, -60, "key", "ip-1", "/accrued"),
        (3, -1, "key", None, None),
        (4, 0, "key", "ip-2", "/Nightly"),
        (5, 0, None, "ip-1", "/nightly"),
        (6, 59, "KEY", "ip-2", None),
    ]
    calls = [
        (call_id, midnight + timedelta(seconds=s), *rest)
        for call_id, s, *rest in raw_calls
    ]
    keys = [(8, "late@example.test", "key"), (7, "first@example.test", "key")]
    assert_same_rows(
        query("api_usage_daily", api_keys=keys, api_calls=calls),
        [
            (date(2024, 1, 10), 7, "first@example.test", 3, 1, 1, 1, 2),
            (date(2024, 1, 11), 7, "first@example.test", 1, 0, 0, 1, 1),
            (date(2024, 1, 11), None, None, 2, 1, 0, 2, 2),
        ],
    )


def test_load_lateness(query):
    start = datetime(DAY.year, DAY.month, DAY.day, tzinfo=UTC)
    delays = [
        timedelta(seconds=-1),
        *[timedelta(2, -1)] * 97,
        timedelta(2),
        timedelta(30),
    ]
    lines = [line(loaded_at=start + delay) for delay in delays]
    actual_df = query("load_lateness", [*lines, line(game_date=None)])
    assert to_tuples(actual_df) == [(DAY, 100, 2, 2, 30, 4)]


def test_incomplete_games(query):
    matchups = ["AB", "BA", "AC", "DE", "ED", "FG", "GF", "HH", "JK", "KJ"]
    minutes = {"D": 239, "J": None, "K": None}
    lines = [
        line(team=team, opponent=opponent, mp=minutes.get(team, 240))
        for team, opponent in matchups
    ]
    assert_same_rows(
        query("incomplete_games", lines).drop("phase", "game_date", "line_count"),
        [
            ("A", "B", 240, 240, False, True, False),
            ("A", "C", 240, None, True, True, False),
            ("D", "E", 239, 240, False, False, True),
            ("E", "D", 240, 239, False, False, True),
            ("H", "H", 240, None, True, False, False),
            ("J", "K", None, None, False, False, True),
            ("K", "J", None, None, False, False, True),
        ],
    )
