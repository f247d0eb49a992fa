"""Builders for small test inputs. All names, addresses and keys in the tests are fictional."""

from __future__ import annotations

import os
from collections.abc import Iterable, Mapping
from datetime import UTC, date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from courtledger import schemas
from courtledger.schemas import COUNTS, Columns
from courtledger.sources import layouts
from courtledger.sources.layouts import Layout

DAY = date(2023, 4, 15)
NOON = datetime(2024, 1, 10, 12, tzinfo=UTC)

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    "timestamp": pa.timestamp("us", "UTC"),
    "array<double>": pa.list_(pa.float64()),
}
_STAT_NAMES_BY_ABBREVIATION = {
    abbreviation: name for name, abbreviation in COUNTS.items()
}


def at(minutes: float = 0, **timedelta_kwargs: float) -> datetime:
    """Return the timestamp at the given offset from ``NOON``."""
    return NOON + timedelta(minutes=minutes, **timedelta_kwargs)


def arrow_table(columns: Columns, rows: Iterable[Mapping | tuple]) -> pa.Table:
    """Build an Arrow table from mappings, or from tuples in column order."""
    schema = pa.schema(
        (name, _ARROW_TYPES[sql_type]) for name, sql_type in columns.items()
    )
    records = [
        row if isinstance(row, Mapping) else dict(zip(columns, row)) for row in rows
    ]
    return pa.Table.from_pylist(records, schema)


def frame(
    spark: SparkSession, columns: Columns, rows: Iterable[Mapping | tuple]
) -> DataFrame:
    return spark.createDataFrame(arrow_table(columns, rows))


def write_dataset(folder: Path, **tables: Iterable[Mapping | tuple]) -> str:
    """Write a Parquet dataset with the given rows, leaving all other tables empty."""
    folder.mkdir(parents=True, exist_ok=True)
    for name, columns in schemas.DATASET.items():
        pq.write_table(
            arrow_table(columns, tables.get(name, [])), folder / f"{name}.parquet"
        )
    return str(folder)


def set_arrival_order(path: Path, position: int) -> None:
    """Set a file's modification time so that a file stream reads it in ``position`` order."""
    os.utime(path, (NOON.timestamp() + position,) * 2)


def line(**overrides: object) -> dict:
    """Build a box-score line with zeroed stats; overrides may use stat abbreviations."""
    return {
        "phase": "regular",
        "game_date": DAY,
        "team": "AAA",
        "opponent": "BBB",
        "player_name": "Stone, Ari",
        "player_position": "G",
        **dict.fromkeys(COUNTS, 0),
        "games_played": 1,
        "loaded_at": NOON,
        **{
            _STAT_NAMES_BY_ABBREVIATION.get(name, name): value
            for name, value in overrides.items()
        },
    }


def box_scores(spark: SparkSession, lines: Iterable[Mapping]) -> DataFrame:
    """Build a box-score DataFrame, defaulting each line's id to its 1-based position."""
    return frame(
        spark, schemas.BOX_SCORES, ({"id": i, **row} for i, row in enumerate(lines, 1))
    )


def render_fixed_width_line(layout: Layout, values: Mapping[str, object]) -> str:
    """Render a fixed-width line: text left-aligned, numbers right-aligned, omitted counts as 0."""
    cells = []
    for name, field in layout.fields.items():
        value = values.get(name, 0 if field.sql_type == "int" else None)
        if isinstance(value, date):
            value = f"{value.month}/{value.day}/{value.year}"
        text = "" if value is None else str(value)
        is_numeric = field.sql_type in ("int", "double")
        cells.append(text.rjust(field.width) if is_numeric else text.ljust(field.width))
    return "".join(cells)


def nightly_line(**overrides: object) -> str:
    return render_fixed_width_line(layouts.NIGHTLY, line(**overrides))


def season_line(name: str, **overrides: object) -> str:
    return render_fixed_width_line(
        layouts.SEASON_TOTALS, {"team": "AAA", "name_team": name, **overrides}
    )


def playoff_line(name: str, **overrides: object) -> str:
    return render_fixed_width_line(
        layouts.PLAYOFF_TOTALS, {"team": "AAA", "name": name, **overrides}
    )


def page(*lines: str, playoffs: bool = False) -> str:
    """Build a report page with a banner, a header row and the given lines."""
    banner = f"{'PLAYOFFS / ' * playoffs}INCLUDES GAMES OF SATURDAY, APRIL 15, 2023"
    return "\n".join(
        [banner, "", "DAY  TM  VS  PLAYER".ljust(80) + "MIN  3P  3PA  PTS", *lines]
    )


def text_files(spark: SparkSession, *texts: str | None | Mapping) -> DataFrame:
    """Build a DataFrame of files received a minute apart; a mapping overrides column values."""
    rows = [
        {"file_id": i, "league_id": 1, "received_at": at(i), "file_path": f"{i}.txt"}
        | (dict(text) if isinstance(text, Mapping) else {"raw_text": text})
        for i, text in enumerate(texts, 1)
    ]
    return frame(spark, schemas.TEXT_FILES, rows)


ROSTER_ROWS = [
    (101, "Ari Stone", "Ari", "Stone", True),
    (101, "Ari Stone", "Ari", "Stone", True),
    (102, "Blake Reed Jr.", "Blake", "Reed Jr.", True),
    (103, "Cam Van Dorn", "Cam", "Van Dorn", True),
    (104, "Dário Kovač", "Dário", "Kovač", True),
    (905, "Eli Marsh", "Eli", "Marsh", True),
    (105, "Eli Marsh", "Eli", "Marsh", True),
    (106, "Finn Cole", "Finn", "Cole", False),
    (107, "Gale Moss", "Gale", "Moss", True),
    (108, None, None, None, True),
]


def roster(spark: SparkSession) -> DataFrame:
    return frame(spark, schemas.ROSTER, ROSTER_ROWS)


_GAME_STAT_NAMES = "mp fgm fga tpm tpa ftm fta orb drb ast pf stl tov blk pts".split()
# Player 102 misses every free throw, 106 does not play and 204 attempts no field goals.
_GAME_STATS_BY_PLAYER = {
    101: (48, 10, 20, 2, 5, 6, 8, 2, 8, 11, 2, 2, 4, 1, 28),
    102: (48, 8, 15, 3, 7, 0, 2, 1, 4, 3, 3, 1, 2, 0, 19),
    103: (48, 7, 12, 0, 0, 4, 5, 5, 9, 1, 4, 0, 3, 3, 18),
    104: (48, 1, 8, 1, 4, 0, 0, 0, 3, 5, 1, 2, 0, 0, 3),
    105: (48, 9, 19, 4, 9, 3, 4, 2, 6, 4, 2, 1, 3, 1, 25),
    106: (0, 0, 0, 0, 0, 0, 0, 0, 0, 0, 0, 0, 0, 0, 0),
    201: (48, 11, 24, 3, 8, 5, 6, 1, 5, 7, 3, 1, 5, 0, 30),
    202: (48, 6, 14, 2, 6, 2, 2, 2, 6, 2, 2, 2, 1, 1, 16),
    203: (48, 5, 9, 0, 0, 1, 4, 6, 10, 2, 5, 0, 2, 2, 11),
    204: (48, 0, 0, 0, 0, 2, 2, 1, 2, 6, 4, 3, 1, 0, 2),
    205: (48, 10, 27, 4, 11, 0, 0, 1, 4, 3, 3, 1, 4, 1, 24),
}


def build_game_lines(id_offset: int = 0, **overrides: object) -> list[dict]:
    """Build all lines of one AAA vs. BBB game, with ids starting at ``id_offset + 101``."""
    lines = []
    for player_no, stat_values in _GAME_STATS_BY_PLAYER.items():
        stats = dict(zip(_GAME_STAT_NAMES, stat_values))
        team, opponent = ("AAA", "BBB") if player_no < 200 else ("BBB", "AAA")
        labels = {
            "team": team,
            "opponent": opponent,
            "player_name": f"Player, No{player_no}",
        }
        stats["trb"] = stats["orb"] + stats["drb"]
        lines.append(line(id=id_offset + player_no, **(labels | stats | overrides)))
    return lines
