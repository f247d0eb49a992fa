"""Round to two decimal places based on a number's exact binary value.

Spark's ``round`` and ``bround`` use a double's shortest decimal representation, so they treat 1/40
as a tie although the double is slightly above 0.025. Published ratios use the binary value.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def two_places(value: Column) -> Column:
    """Round a double as Python's ``round(value, 2)`` does: exactly, with ties to even."""
    scaled = value * 100
    # Scaling can turn a near tie into an apparent one. The high and low parts of the value each
    # scale exactly, so the rounding error shows which side of the tie the exact product is on.
    high = value.cast("float").cast("double")
    error = (high * 100 - scaled) + (value - high) * 100
    is_apparent_tie = F.abs(scaled - F.rint(scaled)) == 0.5
    return _from_hundredths(
        F.when(is_apparent_tie, scaled + F.signum(error) / 4).otherwise(scaled)
    )


def two_places_of_float(value: Column) -> Column:
    """Cast a double to single precision, then round it like :func:`two_places`."""
    return _from_hundredths(value.cast("float").cast("double") * 100)


def _from_hundredths(scaled: Column) -> Column:
    # Adding zero normalizes -0.0 to 0.0.
    return F.rint(scaled) / 100 + 0.0
