"""An exact edit-distance join that uses blocking keys to avoid a cross join.

Each string is split into equal segments. ``k`` edits affect at most ``k`` segments, so two strings
within distance ``k`` are equal once the right ``k`` segments are removed from one and the
corresponding substrings are removed from the other. Joining on the remainder finds every such
pair with few false positives, since most of the string has to match. Each string produces the
same number of join keys, regardless of its length.
"""

from __future__ import annotations

import itertools

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courtledger.functions.evaluation import evaluate_once
from courtledger.session import task_slots

SEGMENTS = 8


def fuzzy_match(
    query_df: DataFrame,
    reference_df: DataFrame,
    max_distance: int,
    within: str | None = None,
) -> DataFrame:
    """Match each ``text`` in ``query_df`` to those in ``reference_df`` within ``max_distance``.

    Returns ``(text, match, distance)``. If ``within`` names a column, both sides must be equal on
    it, and it is included in the output. ``query_df`` produces several times more join keys than
    ``reference_df``, so it should be the smaller side.
    """
    group_cols = [within] if within else []
    delta_range = range(-max_distance, max_distance + 1)
    length_deltas = [
        deltas
        for deltas in itertools.product(delta_range, repeat=max_distance)
        if sum(map(abs, deltas)) <= max_distance
    ]
    query_keys = _blocking_keys(query_df, group_cols, length_deltas)
    reference_keys = _blocking_keys(
        reference_df, group_cols, [(0,) * max_distance]
    ).withColumnRenamed("text", "match")
    return (
        # Force a sort-merge join: Spark's size estimates ignore the exploded keys on both sides.
        query_keys.join(reference_keys.hint("merge"), ["remainder", *group_cols])
        .select(*group_cols, "text", "match")
        .distinct()
        .withColumn(
            "distance", evaluate_once(F.levenshtein("text", "match", max_distance))
        )
        .filter("distance >= 0")
    )


def _blocking_keys(
    df: DataFrame, group_cols: list[str], length_deltas: list[tuple[int, ...]]
) -> DataFrame:
    """Hash each string once per combination of edited segments and their changes in length."""
    num_edits = len(length_deltas[0])
    edit_plans = ", ".join(
        f"array({', '.join(map(str, edited_segments + deltas))})"
        for edited_segments in itertools.combinations(range(SEGMENTS), num_edits)
        for deltas in length_deltas
    )

    def cumulative_delta(count: int) -> str:
        return " + ".join(["0", *(f"plan[{num_edits + i}]" for i in range(count))])

    def segment_offset(segment: str, prior_edits: int) -> str:
        return (
            f"int(({segment}) * size DIV {SEGMENTS}) + {cumulative_delta(prior_edits)}"
        )

    starts = ["0", *(segment_offset(f"plan[{i}] + 1", i + 1) for i in range(num_edits))]
    ends = [
        *(segment_offset(f"plan[{i}]", i) for i in range(num_edits)),
        "length(text)",
    ]
    substrings = [
        f"substring(text, {a} + 1, {b} - ({a}))" for a, b in zip(starts, ends)
    ]
    edited_segments = [f"plan[{i}]" for i in range(num_edits)]
    return (
        df.select(*group_cols, "text")
        .distinct()
        .repartition(task_slots(df.sparkSession))
        .selectExpr("*", f"explode(array({edit_plans})) AS plan")
        .selectExpr(
            "*", f"bigint(length(text) - ({cumulative_delta(num_edits)})) AS size"
        )
        .selectExpr(
            *group_cols,
            "text",
            f"xxhash64(size, {', '.join(edited_segments + substrings)}) AS remainder",
        )
    )
