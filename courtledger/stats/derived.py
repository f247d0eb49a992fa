"""Derived statistics computed from a single box-score line."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from courtledger.functions.rounding import two_places
from courtledger.schemas import Columns, columns_of_type

# Numerator and denominator of each ratio. The house free-throw percentage divides attempts by
# attempts, so it is 1.0 wherever defined; the standard percentage is stored in a separate column.
RATIOS = {
    "field_goal_percentage": ("field_goals", "field_goal_attempts"),
    "three_point_percentage": (
        "three_point_field_goals",
        "three_point_field_goal_attempts",
    ),
    "free_throw_percentage": ("free_throw_attempts", "free_throw_attempts"),
    "free_throw_percentage_standard": ("free_throws", "free_throw_attempts"),
    "assist_to_turnover": ("assists", "turnovers"),
}
# The categories that count towards a double-double or a triple-double.
MAIN_CATEGORIES = ("assists", "blocks", "points_scored", "total_rebounds", "steals")

DERIVED: Columns = {**columns_of_type("double", *RATIOS), "dbl_trpl_double": "int"}


def double_digit_count() -> Column:
    """Count the main categories with a value of at least 10, ignoring nulls."""
    return F.expr(
        " + ".join(f"IF({category} >= 10, 1, 0)" for category in MAIN_CATEGORIES)
    )


def with_derived_stats(lines: DataFrame) -> DataFrame:
    """Add the rounded ratios and the double-digit count.

    A ratio is null unless its denominator is positive. A double-digit count of 0 becomes null.
    """
    ratio_columns = {
        name: F.expr(
            f"try_divide({numerator}, IF({denominator} > 0, {denominator}, NULL))"
        )
        for name, (numerator, denominator) in RATIOS.items()
    }
    return lines.withColumns(ratio_columns).withColumns(
        {
            **{name: two_places(F.col(name)) for name in RATIOS},
            "dbl_trpl_double": F.nullifzero(double_digit_count()),
        }
    )
