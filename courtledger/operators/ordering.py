"""Exact running totals and look-back windows over ordered groups too large for one task.

A plain window sends all of a key's rows to a single task. Here a skewed key is range-partitioned
into consecutive slices. Windows are evaluated within each slice, and the state needed from
earlier slices (a total or a few trailing rows) is carried over separately.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from courtledger.functions.evaluation import evaluate_once
from courtledger.session import task_slots

# Slice id column; null for keys too small to need splitting. The high bits identify the key and
# the low bits hold the slice index within that key.
SLICE = "_slice"
_SLICE_BITS = 32

SLICES_PER_TASK_SLOT = 4
SAMPLES_PER_SLICE = 20
# Bounds everything this module collects or broadcasts, regardless of input size.
MAX_SAMPLE_ROWS = 1_000_000


@dataclass(frozen=True)
class Ordering:
    """Skew-tolerant windows partitioned by ``keys`` and sorted by ``order``, ascending, nulls first.

    ``order`` must be unique within a group. Call :meth:`sliced` first and pass its result to
    :meth:`running_total` or :meth:`look_back`. The input is read several times, so materialise it
    with ``pin`` if it is expensive to compute.
    """

    keys: Sequence[str]
    order: Sequence[str]

    @property
    def window(self) -> WindowSpec:
        """The per-slice window spec to use in the columns passed to :meth:`look_back`."""
        return Window.partitionBy(*self.keys, SLICE).orderBy(*self.order)

    def sliced(self, df: DataFrame) -> DataFrame:
        """Add the slice id column. Boundaries are sampled, which affects balance but not results."""
        keyed_df = df.withColumns(
            {
                "_group": F.struct(F.lit(0).alias("_all"), *self.keys),
                "_place": F.struct(*self.order),
            }
        )
        boundaries, max_boundaries = _sample_slice_boundaries(
            keyed_df.select("_group", "_place")
        )
        if max_boundaries == 0:
            return df.withColumn(SLICE, F.lit(None).cast("bigint"))
        if self.keys:
            search_df = keyed_df.join(F.broadcast(boundaries), "_group", "left")
        else:
            global_cols = {
                "_group_no": F.lit(0).cast("bigint"),
                "_cuts": boundaries.select("_cuts").scalar(),
            }
            search_df = keyed_df.withColumns(global_cols)
        search_df = search_df.withColumn("_passed", F.lit(0))
        # Binary search for the number of boundaries at or before the row, one step per bit.
        for bit in reversed(range(max_boundaries.bit_length())):
            step = f"IF(get(_cuts, _passed + {2**bit - 1}) <= _place, {2**bit}, 0)"
            search_df = search_df.withColumn("_passed", F.expr(f"_passed + {step}"))
        slice_id = F.shiftleft("_group_no", _SLICE_BITS) + F.col("_passed")
        # Block predicate pushdown: the filter expression would double in size at each search step.
        return search_df.select(*df.columns, evaluate_once(slice_id).alias(SLICE))

    def running_total(
        self, sliced_df: DataFrame, output_col: str, value: Column
    ) -> DataFrame:
        """Add the cumulative sum of a non-null ``value`` per group, including the current row."""
        key_window = Window.partitionBy(F.shiftright(SLICE, _SLICE_BITS)).orderBy(SLICE)
        slice_offsets = (
            sliced_df.filter(F.col(SLICE).isNotNull())
            .groupBy(SLICE)
            .agg(F.sum(value).alias("_own"))
            .select(
                SLICE,
                (F.sum("_own").over(key_window) - F.col("_own")).alias("_carried"),
            )
        )
        running_window = self.window.rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        return (
            sliced_df.withColumn(output_col, F.sum(value).over(running_window))
            .join(F.broadcast(slice_offsets), SLICE, "left")
            .withColumn(output_col, F.col(output_col) + F.zeroifnull("_carried"))
            .drop("_carried")
        )

    def look_back(
        self, sliced_df: DataFrame, max_lag: int, columns: Mapping[str, Column]
    ) -> DataFrame:
        """Add ``columns`` over :attr:`window`, each reading at most ``max_lag`` preceding rows."""
        if max_lag > SAMPLES_PER_SLICE:
            raise ValueError(f"A slice may hold as few as {SAMPLES_PER_SLICE} rows.")
        desc_window = Window.partitionBy(*self.keys, SLICE).orderBy(
            *map(F.desc, self.order)
        )
        overlap_df = (
            sliced_df.filter(F.col(SLICE).isNotNull())
            .withColumn("_borrowed", F.row_number().over(desc_window))
            .filter(F.col("_borrowed") <= max_lag)
            .withColumn(SLICE, F.col(SLICE) + 1)
        )
        return (
            sliced_df.unionByName(overlap_df, allowMissingColumns=True)
            .withColumns(dict(columns))
            .filter(F.col("_borrowed").isNull())
            .drop("_borrowed")
        )

    def accumulate(self, df: DataFrame, output_col: str, value: Column) -> DataFrame:
        """Slice ``df`` and add a single running total."""
        return self.running_total(self.sliced(df), output_col, value).drop(SLICE)

    def numbered(self, df: DataFrame, output_col: str) -> DataFrame:
        """Slice ``df`` and add a 1-based row number within each group."""
        return self.accumulate(df, output_col, F.lit(1))


def _sample_slice_boundaries(sort_keys: DataFrame) -> tuple[DataFrame, int]:
    """Return the slice boundaries of each large group and the maximum boundary count per group."""
    spark = sort_keys.sparkSession
    target_samples = SAMPLES_PER_SLICE * SLICES_PER_TASK_SLOT * task_slots(spark)
    stride = sort_keys.count() // min(target_samples, MAX_SAMPLE_ROWS // 2) + 1
    sample = (
        sort_keys.filter(F.pmod(F.xxhash64("_group", "_place"), stride) == 0)
        .orderBy("_group", "_place")
        .limit(MAX_SAMPLE_ROWS)
        .toArrow()
    )
    # Split a group only after it spans a full slice of the sample.
    candidates = sample.take(
        pa.array(range(0, len(sample), SAMPLES_PER_SLICE), pa.int64())
    )
    groups = candidates["_group"].to_pylist()
    is_boundary = [i > 0 and group == groups[i - 1] for i, group in enumerate(groups)]
    boundaries = candidates.filter(pa.array(is_boundary, pa.bool_()))

    groups = boundaries["_group"].to_pylist()
    offsets = [i for i, group in enumerate(groups) if i == 0 or group != groups[i - 1]]
    group_boundaries = pa.ListArray.from_arrays(
        [*offsets, len(boundaries)], boundaries["_place"].combine_chunks()
    )
    group_ids = pa.array(offsets, pa.int64())
    table = pa.table(
        {
            "_group": boundaries["_group"].take(group_ids),
            "_group_no": group_ids,
            "_cuts": group_boundaries,
        }
    )
    return spark.createDataFrame(table), max(map(len, group_boundaries), default=0)
