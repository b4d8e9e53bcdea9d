"""Factor model of daily returns across tickers, using truncated singular value decomposition.

The returns matrix has one row per ticker and one column per date. Its date-by-date Gram matrix is
never materialised: each pass over the tickers multiplies it by a fixed number of vectors, so memory
is linear in the number of dates. The vectors are refined as in Knyazev, "Toward the Optimal
Preconditioned Eigensolver" (2001).
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from barmart.analytics.series import compute_daily_returns, build_nonzero_return_vectors
from barmart.functions.vectors import to_arrays, to_matrix
from barmart.runtime import collect_distinct_dates, materialize, create_local_df
from barmart.schemas import DATE, DOUBLE, schema

# Convergence tolerance for the residuals, relative to the largest eigenvalue.
_TOLERANCE = 1e-12
_MAX_ITERATIONS = 200


class FactorModel(NamedTuple):
    """A fitted factor model. Factors are numbered from 1 by descending singular value."""

    series: DataFrame
    """One row per ``trade_date``, with the value of each ``factor_N``."""
    loadings: DataFrame
    """Per-ticker ``loading_N`` and ``explained_N``, the fraction explained by factors 1 to N."""


def fit_factors(
    core: DataFrame, rank: int = 3, min_returns: int = 30, n_oversamples: int = 61
) -> FactorModel:
    """Fit the ``rank`` factors that best approximate the uncentred, unscaled daily returns.

    A higher ``n_oversamples`` uses more memory and fewer iterations without changing the result.
    """
    dates = collect_distinct_dates(core, "day")
    vectors = materialize(
        build_nonzero_return_vectors(compute_daily_returns(core), dates, min_returns)
    )
    singular_vectors = compute_top_singular_vectors(
        vectors, len(dates), rank, rank + n_oversamples
    )
    factors = np.zeros((len(dates), rank))
    factors[:, : singular_vectors.shape[1]] = singular_vectors

    factor_ids = range(1, rank + 1)
    series = create_local_df(
        core.sparkSession,
        ((day, *values) for day, values in zip(dates, factors.tolist(), strict=True)),
        schema(trade_date=DATE, **{f"factor_{n}": DOUBLE for n in factor_ids}),
    )

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            matrix = to_matrix(batch["returns"])
            loadings = matrix @ factors
            explained_ratios = (loadings**2).cumsum(axis=1) / (matrix**2).sum(
                axis=1, keepdims=True
            )
            yield (
                batch.drop_columns("returns")
                .append_column("loadings", to_arrays(loadings))
                .append_column("shares", to_arrays(np.minimum(explained_ratios, 1.0)))
            )

    projected = vectors.mapInArrow(
        project,
        "ticker STRING, return_count BIGINT, loadings ARRAY<DOUBLE>, shares ARRAY<DOUBLE>",
    )
    loadings = projected.selectExpr(
        "ticker",
        "return_count",
        *(f"loadings[{n - 1}] AS loading_{n}" for n in factor_ids),
        *(f"shares[{n - 1}] AS explained_{n}" for n in factor_ids),
    )
    return FactorModel(series, loadings)


def compute_top_singular_vectors(
    vectors: DataFrame, size: int, rank: int, block: int
) -> np.ndarray:
    """Compute the top ``rank`` right singular vectors of the ``returns`` rows of length ``size``.

    Each iteration searches the subspace spanned by the top ``block`` Ritz vectors, their residuals
    and the previous iteration's Ritz vectors. One iteration is therefore enough when
    ``size <= 3 * block``.
    """
    subspace = np.random.default_rng(0).standard_normal((size, 3 * block))
    for _ in range(_MAX_ITERATIONS):
        basis, _ = np.linalg.qr(subspace)
        gram_product = _compute_gram_product(vectors, basis)
        eigenvalues, eigenvectors = np.linalg.eigh(basis.T @ gram_product)
        eigenvalues = eigenvalues[::-1][:block]
        eigenvectors = eigenvectors[:, ::-1][:, :block]
        ritz_vectors = basis @ eigenvectors
        residuals = gram_product @ eigenvectors - ritz_vectors * eigenvalues
        max_residual = np.abs(residuals[:, :rank]).max(initial=0)
        if size <= 3 * block or max_residual <= _TOLERANCE * eigenvalues[0]:
            return ritz_vectors[:, :rank]
        subspace = np.hstack([ritz_vectors, residuals, subspace[:, :block]])
    raise ArithmeticError(f"The factors did not settle in {_MAX_ITERATIONS} passes.")


def _compute_gram_product(vectors: DataFrame, basis: np.ndarray) -> np.ndarray:
    """Multiply the Gram matrix of ``returns`` by ``basis``, summing per-partition products."""

    def multiply_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        partial_sum = np.zeros(basis.shape)
        for batch in batches:
            matrix = to_matrix(batch["returns"])
            partial_sum += matrix.T @ (matrix @ basis)
        rows, columns = np.nonzero(partial_sum)
        yield pa.record_batch(
            {"i": rows, "j": columns, "product": partial_sum[rows, columns]}
        )

    entries = (
        vectors.select("returns")
        .mapInArrow(multiply_partition, "i BIGINT, j BIGINT, product DOUBLE")
        .groupBy("i", "j")
        .agg(expr("sum(product) AS product"))
        .toArrow()
    )
    rows, columns, products = (column.to_numpy() for column in entries.columns)
    gram_product = np.zeros(basis.shape)
    gram_product[rows, columns] = products
    return gram_product
