"""Optimizer barriers that control where Spark evaluates expensive expressions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def evaluate_once(expr: Column) -> Column:
    """Force ``expr`` to be evaluated only at this step. Use at most one per ``select``.

    Predicate pushdown inlines a column's expression into the filter once per reference. Wrapping
    the expression in a single-row generator prevents that, as Spark cannot push the filter below
    the generator.
    """
    return F.explode(F.array(expr))


def shared(df: DataFrame) -> DataFrame:
    """Add an optimizer barrier so that all branches of a plan reuse the shuffles of ``df``.

    Spark reuses an exchange only if it is identical in each branch. This generator blocks the
    predicate pushdown and column pruning that would make them differ.
    """
    return df.selectExpr("inline(array(struct(*)))")
