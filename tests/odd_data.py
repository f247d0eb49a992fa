"""Generate a small, deliberately corrupted dataset. All data, including addresses and keys, is synthetic.

Teams, names and dates have low cardinality to force key collisions. Any optional value may be
null, counts may be negative or very large, timestamps tie, and each key is skewed so that one
value accounts for about a third of the rows.
"""

from __future__ import annotations

import csv
import io
import random
from datetime import date, timedelta
from pathlib import Path

from courtledger.schemas import COUNTS, LINE, POOLED_NAME
from courtledger.sources import layouts, mappings
from tests.builders import (
    ROSTER_ROWS,
    at,
    build_game_lines,
    line,
    page,
    playoff_line,
    render_fixed_width_line,
    season_line,
    write_dataset,
)

TEAMS = ["AAA", "BBB", "CCCC", "aaa", "ÉEE", "Z1"]
NAMES = [
    POOLED_NAME,
    "Stone, Ari",
    "STONE,Ari",
    "Stone, Ari, Aaa.",
    "Stonne, Ari",
    "Sonne, Ari",
    "Reed, Blake Jr.",
    "Van Dorn, Cam",
    "KOVAC, Dario",
    "Kovač, Dário",
    "Marsh, Eli",
    "Amrsh, Eli",
    "Cole, Finn",
    "Moss, Gale Lee",
    "Moss,  Gale",
    "Newman, Io",
    "Stone",
    ", Ari",
]
DATES = [
    start_date + timedelta(days)
    for start_date in (date(2022, 12, 30), date(2023, 7, 30), date(2024, 1, 8))
    for days in (0, 1, 2, 5, 29, 30)
]
API_KEYS = [f"MadeUpForTests{i:017d}" for i in range(8)] + ["", "short"]
EMAILS = [f"user{i}@example.test" for i in range(12)] + [" USER1@example.test", ""]
IPS = ["192.0.2.1", "192.0.2.2", "2001:db8::1"]
ROUTES = ["/nightly", "/accrued", "/Nightly"]


class _EdgeCaseGenerator(random.Random):
    def skewed(self, values: list):
        return values[0] if self.random() < 1 / 3 else self.choice(values)

    def maybe(self, value, null_probability: float = 0.04):
        return None if self.random() < null_probability else value

    def time(self):
        return at(
            30 * self.randrange(4),
            days=self.randrange(-2, 2),
            hours=self.choice([0, 12]),
        )

    def count(self):
        if self.random() < 0.004:
            return self.choice([None, None, None, -3, 2**31 - 1])
        return self.choice([0, 0, 1, 2, 3, 8, 10, 11, 40])

    def line(self) -> dict:
        return {
            "phase": self.choice(["regular"] * 3 + ["playoffs"]),
            "game_date": self.maybe(self.skewed(DATES)),
            "team": self.maybe(self.skewed(TEAMS)),
            "opponent": self.maybe(self.choice(TEAMS)),
            "player_name": self.maybe(self.skewed(NAMES)),
            "player_position": self.maybe(self.choice("GFC")),
            **{name: self.count() for name in COUNTS},
        }

    def report(self, make_line) -> str | None:
        pages = []
        for _ in range(self.randrange(4)):
            playoffs = self.random() < 0.35
            lines = [make_line(playoffs) for _ in range(self.randrange(25))]
            lines = [
                text[: self.randrange(130)] if self.random() < 0.1 else text
                for text in lines
            ]
            pages.append(
                self.choice(["", "\n", "\n\n\n\n"]) + page(*lines, playoffs=playoffs)
            )
        return self.maybe(
            "\n\n\n\n".join(pages).replace("\n", self.choice(["\n", "\r\n"]))
        )

    def nightly(self, _playoffs: bool) -> str:
        return render_fixed_width_line(layouts.NIGHTLY, self.line())

    def totals(self, playoffs: bool) -> str:
        name = self.skewed(NAMES)
        team = self.maybe(self.skewed(TEAMS))
        if playoffs:
            return playoff_line(
                name, team=team, gms=self.randrange(3), pts=self.count()
            )
        stats = {"games_played": self.randrange(3), "tot_pts": self.count()}
        return season_line(
            name, team=team, ppg=self.choice(["1.5", "", "1.2."]), **stats
        )

    def downloads(self, make_line) -> list[tuple]:
        ids = self.sample(range(100), 16)
        return [
            (report_id, self.skewed([1, 2, 3]), self.time(), self.report(make_line))
            for report_id in ids
        ]

    def csv_files(self, mapping) -> list[tuple]:
        values_by_type = {
            "bigint": ["101", "7", "106", "300", "0300", "x", ""],
            "int": ["0", "2020", "", "-1", "1234567890"],
            "date": ["2000-02-29", "2001-02-29", "2000-1-1", ""],
            "boolean": ["1", "0", "TRUE", "false", "", "maybe"],
            "string": ["Io", "Newman", "Ari", "Stone", "", ' a,"b"\r\n\\', "AAA"],
        }
        files = []
        for file_id in range(8):
            columns = self.sample(list(mapping.values()), len(mapping) - (file_id == 1))
            rows = [
                [self.choice(values_by_type[c.sql_type]) for c in columns]
                for _ in range(30)
            ]
            rows = [
                row[: self.randrange(4)] if self.random() < 0.1 else row for row in rows
            ]
            buffer = io.StringIO()
            csv.writer(buffer).writerows([[column.header for column in columns], *rows])
            text = self.choice(["", "\ufeff"]) + buffer.getvalue() if file_id else ""
            files.append((file_id, "players.csv", self.time(), text))
        return files

    def updates(self, existing_rows: list[dict]) -> list[dict]:
        updates = []
        for update_id in self.sample(range(1000), 200):
            row = self.skewed(existing_rows)
            changes = [
                {},
                {"assists": self.count()},
                self.line(),
                {"id": self.randrange(2, 9)},
            ]
            updated_row = {name: row[name] for name in ("id", *LINE)} | self.choice(
                changes
            )
            updates.append(
                {"update_id": update_id, "issued_at": self.time(), **updated_row}
            )
        return self.twice(updates)

    def registry(self) -> list[tuple]:
        entries = [
            (self.skewed(EMAILS[:4]), self.choice(API_KEYS[:4])) for _ in range(7)
        ]
        entries += [
            (None, API_KEYS[0]),
            (EMAILS[1], "short"),
            (EMAILS[-2], "NeverUsed"),
        ]
        return [(key_id, *entry) for key_id, entry in enumerate(entries)]

    def calls(self) -> list[tuple]:
        def sample_nullable(values: list):
            return self.maybe(self.skewed(values))

        calls = [
            (
                at(10 * self.randrange(1300)),
                sample_nullable(API_KEYS),
                sample_nullable(IPS),
                sample_nullable(ROUTES),
            )
            for _ in range(900)
        ]
        calls += [
            (
                at(self.randrange(50)),
                f"guess{self.randrange(35)}",
                sample_nullable(IPS),
                None,
            )
            for _ in range(400)
        ]
        self.shuffle(calls)
        return self.twice([(call_id, *call) for call_id, call in enumerate(calls)])

    def twice(self, rows: list) -> list:
        return rows + self.sample(rows, len(rows) // 10)


def write_odd_dataset(folder: Path, seed: int = 0) -> str:
    generator = _EdgeCaseGenerator(seed)
    ids = generator.sample(range(-(2**40), 2**40), 1500)
    box_score_rows = [
        {"id": line_id, **generator.line(), "loaded_at": generator.time()}
        for line_id in ids
    ]
    box_score_rows += [
        *build_game_lines(),
        line(id=1, mp=127, player_name="Cole, Finn"),
    ]
    reactivated_player_csv = (
        "id,full_name,first_name,last_name,is_active\n106,Finn Cole,Finn,Cole,1"
    )
    return write_dataset(
        folder,
        box_scores=box_score_rows,
        box_score_updates=generator.updates(box_score_rows),
        nightly_reports=generator.downloads(generator.nightly),
        totals_reports=generator.downloads(generator.totals),
        archive_reports=[
            (
                report_id,
                "old one/copy.csv",
                f"{generator.nightly(False)}\n{generator.report(generator.nightly)}",
            )
            for report_id in range(6)
        ],
        roster=[
            *ROSTER_ROWS,
            (106, None, "Finn", "Cole", None),
            (109, "Eli Amsh", "", "", True),
        ],
        roster_files=[
            *generator.csv_files(mappings.ROSTER),
            (99, "late.csv", generator.time(), reactivated_player_csv),
        ],
        profile_files=generator.csv_files(mappings.PROFILE),
        api_keys=generator.registry(),
        signups=generator.twice(
            [
                (n, generator.time(), generator.maybe(generator.choice(EMAILS)))
                for n in range(80)
            ]
        ),
        api_calls=generator.calls(),
    )
