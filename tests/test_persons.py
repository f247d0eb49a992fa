"""Tests for entity resolution: merge name variants and duplicate ids, and separate namesakes."""

from datetime import date, timedelta

import pytest

from courtledger import schemas
from courtledger.models.persons import resolve_persons
from courtledger.sources import mappings
from courtledger.sources.csv_files import mapped_columns
from tests import brute_force
from tests.builders import DAY, box_scores, frame, line
from tests.compare import to_tuples

ROSTER_NAMES = {
    1: "Ari Stone",
    9: "ARI STONE",
    4: "Ali Stone",
    2: "Eli Marsh",
    3: "Eli Marsh",
    5: "Kim Vale",
    6: "Kim Vale",
}
# (player_id, team_abbreviation, from_year, to_year)
PROFILES = [
    (1, "BBB", None, None),
    (2, "BBB", None, None),
    (3, "YYY", None, None),
    (5, "AAA", 2015, 2021),
    (6, "AAA", 2023, 2024),
]
OPPONENTS = {"AAA": "BBB", "BBB": "AAA", "XXX": "YYY", "YYY": "XXX", "FAR": "OFF"}
# Test case -> [(ground-truth person, name as spelled, team, weeks played)]
CAREERS = {
    "typos, a trade and a duplicate id": [
        (1, "Stone, Ari", "AAA", range(0, 5)),
        (1, "Stone, Ari", "BBB", range(5, 9)),
        (1, "Stonne, Ari", "BBB", range(8, 10)),
        (1, "Sotne, Ari", "BBB", range(10, 11)),
    ],
    "teammates with close names": [
        (4, "Stone, Ali", "AAA", range(0, 9)),
        ("unlisted teammate", "Stone, Abe", "AAA", range(0, 5)),
    ],
    "namesakes on different teams": [
        (2, "Marsh, Eli", "AAA", range(0, 4)),
        (2, "MARSH,Eli", "BBB", range(4, 9)),
        (3, "Marsh, Eli", "YYY", range(0, 9)),
        (3, "Marsh, Eli", "YYY", range(-50, -45)),
        (2, "Marsh, Eli", "FAR", range(-50, -45)),
    ],
    "namesakes on one team in different years": [
        (5, "Vale, Kim", "AAA", range(-78, -68)),
        (6, "Vale, Kim", "AAA", range(-5, 0)),
        (6, "Vale, Kim", "AAA", range(30, 35)),
    ],
    "unlisted namesakes": [
        ("one unlisted", "Nwman, Io", "AAA", range(9, 10)),
        ("one unlisted", "Newman, Io", "AAA", range(0, 9)),
        ("another", "Newman, Io", "XXX", range(0, 9)),
    ],
    "pooled and unnamed lines": [
        ("one bench", "Others, Bench", "AAA", range(0, 60, 30)),
        ("another bench", "Others, Bench", "BBB", range(0, 2)),
        ("one unnamed", None, "AAA", range(0, 1)),
        ("another unnamed", None, "AAA", range(1, 2)),
    ],
}
LINES = [
    (
        case,
        person,
        {"player_name": name, "team": team, "game_date": DAY + timedelta(weeks=week)},
    )
    for case, careers in CAREERS.items()
    for person, name, team, weeks in careers
    for week in weeks
]


@pytest.fixture(scope="module")
def found(spark):
    """Return the resolved ``person_id`` for each entry in :data:`LINES`, in order."""
    roster_df = frame(
        spark,
        schemas.ROSTER,
        [(n, name, *name.split(), n > 1) for n, name in ROSTER_NAMES.items()],
    )
    profile_columns = ("player_id", "team_abbreviation", "from_year", "to_year")
    profiles_df = frame(
        spark,
        {"file_id": "bigint", **mapped_columns(mappings.PROFILE)},
        [
            dict(zip(profile_columns, row), birthdate=date(1990 + row[0], 1, 1))
            for row in PROFILES
        ],
    )
    rows = [
        line(**fields, opponent=OPPONENTS[fields["team"]]) for _, _, fields in LINES
    ]
    resolved_df = resolve_persons(box_scores(spark, rows), roster_df, profiles_df)
    return [
        person_id
        for _, person_id in sorted(to_tuples(resolved_df.select("id", "person_id")))
    ]


def test_every_line_resolves_to_one_person_id(found):
    assert len(found) == len(LINES) and None not in found


@pytest.mark.parametrize("case", CAREERS)
def test_resolved_persons_match_ground_truth(found, case):
    expected = [
        (index, person)
        for index, (line_case, person, _) in enumerate(LINES)
        if line_case == case
    ]
    assert brute_force.group_by_label(expected) <= brute_force.group_by_label(
        enumerate(found)
    )
    for index, person in expected:
        assert found[index] < -1 if isinstance(person, str) else found[index] == person
