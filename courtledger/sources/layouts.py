"""The three fixed-width report layouts, and the expressions that parse and validate them."""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from courtledger.functions.names import is_well_formed
from courtledger.schemas import Columns

BANNER = "INCLUDES GAMES OF "
PLAYOFF_BANNER = f"PLAYOFFS / {BANNER}"

_MONTH_DAY_YEAR = r"^(\d{1,2})/(\d{1,2})/(?!0000)(\d{4})\z"
_DECIMAL = r"^(\d+\.?\d*|\.\d+)\z"


@dataclass(frozen=True)
class Field:
    """A substring of the ``line`` or ``figures`` column; ``start`` is a 1-based character index."""

    name: str
    source: str
    start: int
    width: int
    sql_type: str

    @property
    def text(self) -> str:
        """SQL for the field's trimmed text."""
        source = "binary(figures)" if self.source == "figures" else self.source
        return f"trim(string(substring({source}, {self.start}, {self.width})))"

    @property
    def value(self) -> str:
        """SQL for the typed value, which is null if the text is empty or cannot be cast."""
        if self.sql_type == "date":
            iso_date = f"regexp_replace({self.text}, r'{_MONTH_DAY_YEAR}', '$3-$1-$2')"
            return f"IF({self.text} RLIKE r'{_MONTH_DAY_YEAR}', try_cast({iso_date} AS date), NULL)"
        if self.sql_type == "double":
            return f"IF({self.text} RLIKE r'{_DECIMAL}', double({self.text}), NULL)"
        if self.sql_type == "int":
            return f"try_cast({self.text} AS int)"
        return f"nullif({self.text}, '')"


class Layout:
    """A sequence of contiguous fixed-width fields; ``name_field`` holds the player's name.

    Label fields come first. The rest, from the first integer field on, is the line's *figures*.
    """

    def __init__(self, name_field: str, fields: Iterable[tuple[str, int, str]]) -> None:
        self.name_field = name_field
        self.fields: dict[str, Field] = {}
        source, start = "line", 1
        for name, width, sql_type in fields:
            if sql_type == "int" and source == "line":
                self._figures_start = start
                source = "figures"
                start = 1
            self.fields[name] = Field(name, source, start, width, sql_type)
            start += width

    @property
    def columns(self) -> Columns:
        """The names and types of the fields."""
        return {name: field.sql_type for name, field in self.fields.items()}

    def values(self) -> list[str]:
        """Return a SQL expression for each typed field, aliased to the field name."""
        return [f"{field.value} AS `{name}`" for name, field in self.fields.items()]

    def figures(self) -> Column:
        """Extract the numeric section of ``line`` as ASCII, so each character is one byte.

        Indexing UTF-8 by character takes a linear scan, while indexing by byte is constant time.
        Numbers never contain multi-byte characters, so those can all become one placeholder.
        """
        return F.regexp_replace(
            F.substr("line", F.lit(self._figures_start)), r"\P{ASCII}", "?"
        )

    def reject_reason(self) -> Column:
        """Return the first validation failure of a data line, or null if the line is valid."""
        invalid_date_sql = " OR ".join(
            f"{field.value} IS NULL" for field in self._of_type("date")
        )
        # Lines never contain newlines, so one regex can validate all counts joined by newlines.
        counts_sql = ", ".join(field.text for field in self._of_type("int"))
        all_digits = F.expr(rf"concat_ws('\n', {counts_sql})").rlike(
            r"^\d++(?:\n\d++)*+\z"
        )
        return (
            F.when(F.expr(invalid_date_sql or "false"), "bad_date")
            .when(
                ~is_well_formed(F.expr(self.fields[self.name_field].text)), "bad_name"
            )
            .when(~all_digits, "bad_count")
        )

    def _of_type(self, sql_type: str) -> list[Field]:
        return [field for field in self.fields.values() if field.sql_type == sql_type]


# Feed layouts: (field name, width in characters, SQL type), from left to right.
NIGHTLY = Layout(
    "player_name",
    [
        ("game_date", 11, "date"),
        ("team", 4, "string"),
        ("opponent", 4, "string"),
        ("player_name", 25, "string"),
        ("player_position", 7, "string"),
        ("games_played", 2, "int"),
        ("minutes_played", 5, "int"),
        ("field_goals", 3, "int"),
        ("field_goal_attempts", 4, "int"),
        ("three_point_field_goals", 4, "int"),
        ("three_point_field_goal_attempts", 5, "int"),
        ("free_throws", 3, "int"),
        ("free_throw_attempts", 4, "int"),
        ("offensive_rebounds", 4, "int"),
        ("defensive_rebounds", 4, "int"),
        ("total_rebounds", 4, "int"),
        ("assists", 5, "int"),
        ("personal_fouls", 4, "int"),
        ("disqualifications", 3, "int"),
        ("steals", 5, "int"),
        ("turnovers", 3, "int"),
        ("blocks", 4, "int"),
        ("points_scored", 4, "int"),
    ],
)

SEASON_TOTALS = Layout(
    "name_team",
    [
        ("scope", 6, "string"),
        ("team", 4, "string"),
        ("rs", 4, "string"),
        ("name_team", 38, "string"),
        ("games_played", 3, "int"),
        ("games_started", 3, "int"),
        ("tot_min", 6, "int"),
        ("fg", 5, "int"),
        ("fga", 6, "int"),
        ("fg_pct", 6, "double"),
        ("fg3", 5, "int"),
        ("fg3a", 5, "int"),
        ("fg3_pct", 6, "double"),
        ("ft", 5, "int"),
        ("fta", 5, "int"),
        ("ft_pct", 6, "double"),
        ("off_reb", 5, "int"),
        ("def_reb", 5, "int"),
        ("tot_reb", 5, "int"),
        ("ast", 5, "int"),
        ("pf", 5, "int"),
        ("dq", 5, "int"),
        ("st", 5, "int"),
        ("tr_ovr", 5, "int"),
        ("blks", 5, "int"),
        ("tot_pts", 6, "int"),
        ("ppg", 5, "double"),
        ("high", 3, "int"),
    ],
)

PLAYOFF_TOTALS = Layout(
    "name",
    [
        ("ident", 7, "string"),
        ("scope", 6, "string"),
        ("team", 4, "string"),
        ("roster_sts", 4, "string"),
        ("name", 24, "string"),
        ("team_name_2", 32, "string"),
        ("gms", 2, "int"),
        ("gms_start", 5, "int"),
        ("minutes", 6, "int"),
        ("fg", 5, "int"),
        ("fga", 5, "int"),
        ("fg3", 4, "int"),
        ("fg3a", 7, "int"),
        ("ft", 4, "int"),
        ("fta", 5, "int"),
        ("off_rbd", 5, "int"),
        ("def_rbd", 4, "int"),
        ("tot_rbd", 6, "int"),
        ("ast", 6, "int"),
        ("pf", 4, "int"),
        ("dq", 4, "int"),
        ("stl", 6, "int"),
        ("tov", 4, "int"),
        ("blk", 6, "int"),
        ("pts", 5, "int"),
        ("hi", 3, "int"),
    ],
)

# Fields of the playoff layout that are not stored.
UNSTORED_PLAYOFF_FIELDS = ("ident", "scope", "roster_sts", "team_name_2")
