"""Distributed sparse ridge regression for models with one coefficient per player or team.

MLlib keeps the coefficient vector on one machine. Here the observations (cases) are partitioned
into *tiles* of bounded size, which are cached in place. A feature (term) used by only one tile is
solved locally in that tile. The *shared* terms are held in a DataFrame, and their reduced normal
equations (the Schur complement) are solved by the conjugate gradient method. Each iteration
therefore shuffles one value per shared term per tile that uses it, and no observations.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courtledger.session import ship_library
from courtledger.storage.scratch import LoopState, ScratchDir, pin

MAX_ITERATIONS = 10_000
TILE_ENTRIES = 250_000

_TERM_KEYS = ["term", "block"]
# A tile's sparse matrix in COO format (0-based case and term indices), plus each case's target.
_MATRIX_DTYPES = {
    "cases": np.int32,
    "columns": np.int32,
    "x": np.float64,
    "targets": np.float64,
}
# Tiles with fewer entries than this are not worth the task overhead, even if cores are idle.
_SMALL_TILE_THRESHOLD = 20_000
_ROW_GROUP_BYTES = 16 * 1024**2
# Relative residual tolerance of the per-tile solver, just above floating-point rounding error.
_PRECISION = 1e-13


def fit_ridge(
    entries: DataFrame,
    penalty: float,
    tolerance: float,
    tile_entries: int = TILE_ENTRIES,
) -> DataFrame:
    """Minimise the sum of squared errors plus ``penalty`` times the sum of squared weights.

    ``entries`` has one row ``(block, case_id, term, x, target)`` for each term of each case, with
    the case's target repeated. Each block is an independent regression, and case ids must be unique
    across blocks. Returns ``(block, term, weight)``, with each weight within ``tolerance`` of the
    exact solution. This is guaranteed by stopping only when the residual norm of the normal
    equations is below ``penalty * tolerance``.

    Tiles are range partitions of ``case_id``. Any numbering gives a correct result, but fewer terms
    are shared between tiles if cases with the same terms have nearby ids.
    """
    spark = entries.sparkSession
    ship_library(spark)
    with ScratchDir(spark) as scratch:
        numeric_cols = (
            f"zeroifnull(double({name})) AS {name}" for name in ("x", "target")
        )
        entries = scratch.pin(
            entries.selectExpr("block", "case_id", "term", *numeric_cols)
        )
        num_entries = entries.count()
        parallelism = min(
            spark.sparkContext.defaultParallelism, num_entries // _SMALL_TILE_THRESHOLD
        )
        num_tiles = max(num_entries // tile_entries + 1, parallelism)
        tiles = scratch.pin(_build_tiles(entries, num_tiles), _ROW_GROUP_BYTES)
        tile_terms = tiles.selectExpr(
            "tile", "posexplode(arrays_zip(block, term, square)) AS (column, used)"
        ).select("tile", "column", "used.*")
        shared_terms = scratch.pin(_shared_terms(tile_terms, penalty))
        # Unlike files, a cached DataFrame keeps its partitioning, so joins do not reshuffle it.
        matrix = (
            tiles.select("tile", *_MATRIX_DTYPES)
            .repartition(num_tiles, "tile")
            .persist()
        )
        try:
            matrix.count()
            shared_weights = _solve_conjugate_gradient(
                shared_terms,
                matrix,
                num_tiles,
                penalty,
                limit=(penalty * tolerance) ** 2,
            )
            tile_inputs = matrix.join(
                _scatter_to_tiles(shared_weights, "weight", num_tiles), "tile", "left"
            )
            local_weights = _map_tiles(
                tile_inputs,
                _local_weights,
                "tile int, column int, weight double",
                penalty,
            )
            weights = local_weights.union(
                shared_weights.selectExpr("uses[0].tile", "uses[0].column", "weight")
            )
            return pin(
                tile_terms.join(weights, ["tile", "column"]).select(
                    "block", "term", "weight"
                )
            )
        finally:
            matrix.unpersist()


def _build_tiles(entries: DataFrame, num_tiles: int) -> DataFrame:
    """Pack each tile into a row: :data:`_MATRIX_DTYPES` arrays, column keys and sums of squares."""
    dtypes = dict(entries.dtypes)
    fields = [
        "tile int",
        *(f"{name} array<{dtypes[name]}>" for name in _TERM_KEYS),
        "square array<double>",
        *(f"{name} binary" for name in _MATRIX_DTYPES),
    ]
    tiled_df = entries.repartitionByRange(num_tiles, "case_id").withColumn(
        "tile", F.spark_partition_id()
    )
    return tiled_df.mapInArrow(_pack_tile, ", ".join(fields))


def _pack_tile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    if not (non_empty_batches := [batch for batch in batches if batch.num_rows]):
        return
    entries = pa.Table.from_batches(non_empty_batches)

    def encode_column(name: str) -> np.ndarray:
        encoded = (
            entries[name].combine_chunks().dictionary_encode(null_encoding="encode")
        )
        return encoded.indices.to_numpy().astype(np.int64)

    keys = encode_column("block") * entries.num_rows + encode_column("term")
    _, first_indices, columns = np.unique(keys, return_index=True, return_inverse=True)
    cases = encode_column("case_id")
    x = entries["x"].to_numpy()
    targets = np.zeros(cases.max() + 1)
    targets[cases] = entries["target"].to_numpy()
    tile = {"tile": entries["tile"].chunk(0)[:1]}
    for name in _TERM_KEYS:
        key_values = entries[name].take(first_indices).combine_chunks()
        tile[name] = pa.ListArray.from_arrays([0, len(key_values)], key_values)
    tile["square"] = pa.array([np.bincount(columns, x * x)])
    for (name, dtype), values in zip(
        _MATRIX_DTYPES.items(), (cases, columns, x, targets)
    ):
        tile[name] = pa.array([values.astype(dtype).tobytes()])
    yield pa.record_batch(tile)


def _shared_terms(tile_terms: DataFrame, penalty: float) -> DataFrame:
    return (
        tile_terms.groupBy(*_TERM_KEYS)
        .agg(
            (F.sum("square") + penalty).alias("scale"),
            F.collect_list(F.struct("tile", "column")).alias("uses"),
        )
        .filter("size(uses) > 1")
        .select("scale", "uses", F.monotonically_increasing_id().alias("term_no"))
    )


def _solve_conjugate_gradient(
    shared_terms: DataFrame,
    matrix: DataFrame,
    num_tiles: int,
    penalty: float,
    limit: float,
) -> DataFrame:
    """Solve for the shared weights with the preconditioned conjugate gradient method.

    All vectors stay distributed; each iteration collects only five scalars to the driver.
    """

    def with_negative_gradient(
        terms: DataFrame, value_col: str, aimed: bool
    ) -> DataFrame:
        tile_inputs = matrix.join(
            _scatter_to_tiles(terms, value_col, num_tiles), "tile"
        )
        gradients = _map_tiles(
            tile_inputs,
            _shared_term_gradients,
            "term_no bigint, pull double",
            penalty,
            aimed,
        )
        return (
            gradients.groupBy("term_no")
            .agg(F.sum("pull").alias("pull"))
            .join(terms, "term_no")
        )

    def with_matvec(terms: DataFrame) -> DataFrame:
        matvec = penalty * F.col("direction") - F.col("pull")
        return (
            with_negative_gradient(terms, "direction", False)
            .withColumn("response", matvec)
            .drop("pull")
        )

    initial_df = with_negative_gradient(
        shared_terms.withColumn("weight", F.lit(0.0)), "weight", True
    )
    initial_df = initial_df.withColumnRenamed("pull", "residual")
    state = LoopState(initial_df.selectExpr("*", "residual / scale AS direction"))
    state.advance(with_matvec(state.rows))
    for _ in range(MAX_ITERATIONS):
        residual_sq_norm, rho, curvature, cross_term, matvec_sq_norm = (
            state.rows.selectExpr(
                "sum(residual * residual)",
                "sum(residual * residual / scale)",
                "sum(direction * response)",
                "sum(residual * response / scale)",
                "sum(response * response / scale)",
            ).first()
        )
        if (residual_sq_norm or 0) <= limit:
            return state.rows
        alpha = rho / curvature
        beta = (rho - 2 * alpha * cross_term + alpha**2 * matvec_sq_norm) / rho
        residual = F.col("residual") - alpha * F.col("response")
        updated_df = state.rows.withColumns(
            {
                "weight": F.col("weight") + alpha * F.col("direction"),
                "residual": residual,
                "direction": residual / F.col("scale") + beta * F.col("direction"),
            }
        )
        state.advance(with_matvec(updated_df.drop("response")))
    raise ArithmeticError("The ridge fit did not converge.")


def _scatter_to_tiles(
    shared_terms: DataFrame, value_col: str, num_tiles: int
) -> DataFrame:
    """Collect the ``value_col`` of each tile's shared terms into the array column ``given``."""
    return (
        shared_terms.select(
            F.inline("uses"), "term_no", F.col(value_col).alias("value")
        )
        .repartition(num_tiles, "tile")
        .groupBy("tile")
        .agg(F.collect_list(F.struct("column", "term_no", "value")).alias("given"))
        .hint("shuffle_hash")
    )


def _map_tiles(
    tiles: DataFrame, func: Callable, schema: str, *args: object
) -> DataFrame:
    def map_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_idx in range(batch.num_rows):
                tile = {name: batch[name][row_idx] for name in batch.schema.names}
                yield pa.record_batch(func(tile, *args))

    return tiles.mapInArrow(map_batches, schema)


def _shared_term_gradients(tile: dict, penalty: float, aimed: bool) -> dict:
    shared, (_, neg_gradient) = tile["given"].values, _solve_tile(tile, penalty, aimed)
    return {
        "term_no": shared.field("term_no"),
        "pull": neg_gradient[shared.field("column").to_numpy()],
    }


def _local_weights(tile: dict, penalty: float) -> dict:
    weights, _ = _solve_tile(tile, penalty, aimed=True)
    local_idx = np.arange(len(weights), dtype=np.int32)
    if (shared := tile["given"].values) is not None:
        local_idx = np.delete(local_idx, shared.field("column").to_numpy())
    return {
        "tile": np.full_like(local_idx, tile["tile"].as_py()),
        "column": local_idx,
        "weight": weights[local_idx],
    }


def _solve_tile(
    tile: dict, penalty: float, aimed: bool
) -> tuple[np.ndarray, np.ndarray]:
    """Solve for a tile's local weights while holding its shared weights fixed.

    Returns all of the tile's weights and the negative gradient of the unpenalised loss,
    ``X.T @ (y - X @ weights)``. If ``aimed`` is false, all targets are treated as zero.
    """
    cases, columns, x, targets = (
        np.frombuffer(tile[n].as_py(), t) for n, t in _MATRIX_DTYPES.items()
    )
    cases, columns = cases.astype(np.intp), columns.astype(np.intp)
    targets = targets if aimed else 0.0

    def negative_gradient(weights: np.ndarray, y: np.ndarray | float) -> np.ndarray:
        errors = y - np.bincount(cases, x * weights[columns])
        return np.bincount(columns, x * errors[cases])

    # The Jacobi preconditioner is set to zero for shared terms, so their weights stay fixed.
    preconditioner = 1 / (np.bincount(columns, x * x) + penalty)
    weights = np.zeros_like(preconditioner)
    if (shared := tile["given"].values) is not None:
        shared_idx = shared.field("column").to_numpy()
        weights[shared_idx], preconditioner[shared_idx] = (
            shared.field("value").to_numpy(),
            0,
        )
    residual = negative_gradient(weights, targets)
    direction = residual * preconditioner
    rho = initial_rho = (residual * direction).sum()
    for _ in range(MAX_ITERATIONS):
        if rho <= initial_rho * _PRECISION**2:
            return weights, negative_gradient(weights, targets)
        matvec = penalty * direction - negative_gradient(direction, 0.0)
        alpha = rho / (direction * matvec).sum()
        weights += alpha * direction
        residual -= alpha * matvec
        prev_rho = rho
        rho = (residual * residual * preconditioner).sum()
        direction = residual * preconditioner + rho / prev_rho * direction
    raise ArithmeticError("The ridge fit did not converge.")
