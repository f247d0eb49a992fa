"""Season and UTC period expressions, all independent of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Durations in microseconds.
MICROS_PER_MINUTE = 60_000_000
MICROS_PER_HOUR = 60 * MICROS_PER_MINUTE
DAY = 24 * MICROS_PER_HOUR

FIRST_MONTH_OF_SEASON = 8


def season(day: Column | str = "game_date") -> Column:
    """Return the start year of the season containing ``day``. Seasons start on 1 August."""
    return F.year(day) - (F.month(day) < FIRST_MONTH_OF_SEASON).cast("int")


def season_start(day: Column | str = "game_date") -> Column:
    """Return the first day of the season containing ``day``."""
    return F.make_date(season(day), F.lit(FIRST_MONTH_OF_SEASON), F.lit(1))


def period_index(instant: Column | str, period_micros: int) -> Column:
    """Return the number of whole ``period_micros`` periods from the epoch to ``instant``."""
    micros = F.unix_micros(instant)
    return ((micros - F.pmod(micros, period_micros)) / period_micros).cast("bigint")


def utc_day(instant: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return F.date_from_unix_date(period_index(instant, DAY).cast("int"))


def utc_hour(instant: Column | str) -> Column:
    """Truncate a timestamp to the start of its UTC hour."""
    return F.timestamp_micros(period_index(instant, MICROS_PER_HOUR) * MICROS_PER_HOUR)
