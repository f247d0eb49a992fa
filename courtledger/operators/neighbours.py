"""Approximate nearest-neighbour search for low-dimensional vectors, linear in the number of points.

Points are sorted along a Z-order curve and split into cells of bounded size, and each point is
compared only with the others in its cell. A single curve separates many nearby points, so the
search is repeated on randomly rotated and shifted curves (after Zhang, Li and Jestes, EDBT 2012).
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courtledger.operators.keyed import join_lookup
from courtledger.operators.ordering import Ordering
from courtledger.storage.scratch import pin

NUM_CURVES = 8
POINTS_PER_CELL = 512


def nearest_neighbours(
    points: DataFrame,
    dimensions: int,
    k: int,
    num_curves: int = NUM_CURVES,
    cell_points: int = POINTS_PER_CELL,
) -> DataFrame:
    """Find the ``k`` nearest neighbours in the same pool for each of ``points (pool, name, vector)``.

    Vectors should be standardised. Returns ``(pool, name, place, neighbour, distance)`` with exact
    Euclidean distances. Every point gets ``k`` neighbours if its pool has that many, and a pool
    that fits in one cell is searched exactly. Identical points can be split across cells, so
    duplicates do not cause skew.
    """
    if cell_points < 2 * (k + 1):
        raise ValueError(
            "A half-full cell must still hold a point and all its neighbours."
        )

    def search_cell(cell: pd.DataFrame) -> pd.DataFrame:
        cell = cell.sort_values("name")
        names = cell["name"].to_numpy()
        vectors = np.stack(cell["vector"])
        # This differs from the squared distance by a per-row constant, so the ranking is the same.
        distance_scores = np.sum(vectors**2, axis=1) - 2 * vectors @ vectors.T
        np.fill_diagonal(distance_scores, np.inf)
        num_neighbours = min(k, len(cell) - 1)
        point_idx = np.repeat(np.arange(len(cell)), num_neighbours)
        neighbour_idx = np.argpartition(distance_scores, num_neighbours, axis=1)[
            :, :num_neighbours
        ].ravel()
        return pd.DataFrame(
            {
                "pool": cell["pool"].to_numpy()[point_idx],
                "name": names[point_idx],
                "neighbour": names[neighbour_idx],
                "distance": np.sqrt(
                    sum(
                        (axis[point_idx] - axis[neighbour_idx]) ** 2
                        for axis in vectors.T
                    )
                ),
            }
        )

    positions_df = pin(_with_curve_positions(points, dimensions, num_curves))
    ranked_df = Ordering(["pool", "curve"], ["position", "name"]).numbered(
        positions_df, "rank"
    )
    pool_sizes = points.groupBy("pool").agg(F.count("*").alias("size"))
    pair_schema = points.selectExpr(
        "pool", "name", "name AS neighbour", "0D AS distance"
    ).schema
    return (
        join_lookup(ranked_df, pool_sizes, ["pool"])
        .withColumn(
            "cell", F.expr(f"floor((rank - 1) / size * ceil(size / {cell_points}))")
        )
        .groupBy("pool", "curve", "cell")
        .applyInPandas(search_cell, pair_schema)
        # The collected set is bounded: a point has at most ``num_curves * k`` candidates.
        .groupBy("pool", "name")
        .agg(
            F.sort_array(F.collect_set(F.struct("distance", "neighbour"))).alias(
                "candidates"
            )
        )
        .select("pool", "name", F.posexplode(F.slice("candidates", 1, k)))
        .selectExpr("pool", "name", "pos + 1 AS place", "col.neighbour", "col.distance")
    )


def _with_curve_positions(
    points: DataFrame, dimensions: int, num_curves: int
) -> DataFrame:
    """Return one row per point and curve, with the point's Z-order value as ``position``."""
    rng = np.random.default_rng(0)
    rotations, _ = np.linalg.qr(rng.normal(size=(num_curves, dimensions, dimensions)))
    shifts = rng.uniform(-1, 1, (num_curves, 1, dimensions))
    bits_per_dim = 62 // dimensions

    @F.pandas_udf("array<bigint>")
    def encode_z_order(vectors: pd.Series) -> pd.Series:
        # tanh spreads normally distributed coordinates roughly uniformly over the grid.
        scaled = (1 + np.tanh(np.stack(vectors) @ rotations + shifts)) / 2
        quantised = (scaled * (2**bits_per_dim - 1)).astype(np.int64)
        interleaved = sum(
            (quantised[..., axis] >> bit & 1) << (bit * dimensions + axis)
            for bit in range(bits_per_dim)
            for axis in range(dimensions)
        )
        return pd.Series(list(interleaved.T))

    return points.select(
        "*", F.posexplode(encode_z_order("vector")).alias("curve", "position")
    )
