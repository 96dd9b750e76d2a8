"""Statistical risk factors: the leading right singular vectors of the returns matrix X.

Subspace iteration repeatedly multiplies a few basis vectors by X and its transpose, so the cost scales with the
number of returns rather than quadratically with the number of symbols.
"""

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    col,
    expr,
    lit,
    posexplode,
    transform,
    xxhash64,
    zip_with,
)

from tickloom.plans.frames import empty_dataframe
from tickloom.plans.scratch import materialize
from tickloom.plans.tiles import SeriesMatrix

# Extra basis vectors beyond the requested factors, to speed up convergence.
OVERSAMPLING_VECTORS = 7

# Stop iterating once the relative gain in explained variance is within this tolerance.
CONVERGENCE_TOLERANCE = 2e-5
MAX_PASSES = 200


def risk_factors(
    matrix: SeriesMatrix, factors: int = 3, max_passes: int = MAX_PASSES
) -> DataFrame:
    """Compute each symbol's `loading` on the leading orthonormal factors. Missing returns are treated as 0.

    Signs are chosen so that each factor's loadings have a non-negative sum. Raises RuntimeError if the factors do not
    converge within `max_passes` iterations.
    """
    if not matrix.size:
        return empty_dataframe(
            matrix.entries.sparkSession, "factor_no int, symbol string, loading double"
        )
    n_factors = min(factors, matrix.size)
    vectors = _run_subspace_iteration(matrix, n_factors, max_passes)
    totals = vectors.agg(*(F.sum(col("vector")[i]) for i in range(n_factors))).first()
    signs = np.diag(np.where(np.less(totals, 0), -1.0, 1.0))
    loadings = vectors.select("symbol", posexplode(_matmul(col("vector"), signs)))
    return loadings.select(
        (col("pos") + 1).alias("factor_no"), "symbol", col("col").alias("loading")
    )


def _top_eigenvectors(symmetric: np.ndarray, count: int) -> np.ndarray:
    return np.linalg.eigh(symmetric, UPLO="U").eigenvectors[:, ::-1][:, :count]


def _inner_products(df: DataFrame, size: int, *pairs: tuple[str, str]) -> np.ndarray:
    """Compute `left.T @ right` for each pair of array columns, treating each column as a tall matrix."""
    sums = [
        expr(f"sum({left}[{i}] * {right}[{j}])")
        for left, right in pairs
        for i in range(size)
        for j in range(size)
    ]
    return np.reshape(df.agg(*sums).collect()[0], (len(pairs), size, size))


def _matmul(vector: Column, weights: np.ndarray) -> Column:
    """Multiply an array column, treated as a row vector, by a small matrix."""

    def dot(column: Column) -> Column:
        return aggregate(
            zip_with(vector, column, lambda a, b: a * b),
            lit(0.0),
            lambda acc, x: acc + x,
        )

    return transform(lit(weights.T.tolist()), dot)


def _orthonormalize(vector: Column, gram_matrix: np.ndarray) -> Column:
    return _matmul(vector, np.linalg.inv(np.linalg.cholesky(gram_matrix)).T).alias(
        "vector"
    )


def _run_subspace_iteration(
    matrix: SeriesMatrix, n_factors: int, max_passes: int
) -> DataFrame:
    """Run subspace iteration using joins and sums. Vectors stay distributed; only inner products are collected."""
    size = min(n_factors + OVERSAMPLING_VECTORS, matrix.size)
    entries = matrix.entries.join(matrix.symbols, "symbol", "left_semi")
    weighted_sum = array(*(F.sum(col("value") * col("vector")[i]) for i in range(size)))

    initial_vector = array(*(xxhash64("symbol", lit(i)) / 2.0**63 for i in range(size)))
    basis = matrix.symbols.select("symbol", initial_vector.alias("vector"))
    basis = basis.select(
        "symbol",
        _orthonormalize(
            col("vector"), *_inner_products(basis, size, ("vector", "vector"))
        ),
    )
    explained = np.zeros(n_factors)
    for _ in range(max_passes):
        scores = (
            entries.join(basis, "symbol")
            .groupBy("row")
            .agg(weighted_sum.alias("vector"))
        )
        images = (
            entries.join(scores, "row")
            .groupBy("symbol")
            .agg(weighted_sum.alias("image"))
        )
        joined = materialize(basis.join(images, "symbol"))
        projected, gram = _inner_products(
            joined, size, ("vector", "image"), ("image", "image")
        )
        prev_explained = explained
        explained = np.cumsum(np.linalg.eigvalsh(projected)[::-1][:n_factors])
        if np.all(explained - prev_explained <= CONVERGENCE_TOLERANCE * explained):
            return joined.select(
                "symbol",
                _matmul(col("vector"), _top_eigenvectors(projected, n_factors)).alias(
                    "vector"
                ),
            )
        # Add a small multiple of the old basis to keep the new one linearly independent when returns have low rank.
        shift = 1e-3 * float(np.sqrt(np.trace(gram)))
        shifted = array(
            *(col("image")[i] + shift * col("vector")[i] for i in range(size))
        )
        basis = joined.select(
            "symbol",
            _orthonormalize(
                shifted, gram + 2 * shift * projected + shift**2 * np.eye(size)
            ),
        )
    raise RuntimeError(f"the risk factors did not settle in {max_passes} passes")
