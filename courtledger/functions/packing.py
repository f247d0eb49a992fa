"""Bit-pack small counts to reduce shuffle size. Each column of a shuffled row takes eight bytes."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import batched

from pyspark.sql import DataFrame

_BITS, _PER_WORD = 7, 9
_MAX_PACKED_VALUE = 2**_BITS - 1


def packed(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Bit-pack the ``int`` ``columns``. Rows with a null or out-of-range value use an array."""
    if not columns:
        return df
    in_range = " AND ".join(
        f"{name} >= 0 AND {name} <= {_MAX_PACKED_VALUE}" for name in columns
    )
    words = (
        " | ".join(
            f"shiftleft(bigint({name}), {_BITS * slot})"
            for slot, name in enumerate(group)
        )
        for group in batched(columns, _PER_WORD)
    )
    return df.selectExpr(
        "*",
        *(f"{word} AS _packed_{word_index}" for word_index, word in enumerate(words)),
        f"IF({in_range}, NULL, array({', '.join(columns)})) AS _unpacked",
    ).drop(*columns)


def unpacked(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Losslessly restore the columns packed by :func:`packed`."""

    def unpack_expr(index: int) -> str:
        word_index, slot = divmod(index, _PER_WORD)
        decoded = f"int(shiftright(_packed_{word_index}, {_BITS * slot}) & {_MAX_PACKED_VALUE})"
        return f"IF(_unpacked IS NULL, {decoded}, _unpacked[{index}])"

    return df.selectExpr(
        "*", *(f"{unpack_expr(index)} AS {name}" for index, name in enumerate(columns))
    )
