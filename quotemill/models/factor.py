"""Compute the leading principal component of all tickers' returns.

With the tickers' unit vectors as the rows of X, the loadings are the leading eigenvector of the ticker-by-ticker
matrix X X^T, which is never materialized. The smaller day-by-day matrix X^T X has the same eigenvalue. It is not
materialized either: in each pass, Spark computes its product with a few vectors as a sum over tickers.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from quotemill.kernels.series import (
    matrix_to_list_array,
    flatten_column,
    split_batches,
    to_unit_vectors,
)
from quotemill.models.vectors import SeriesTable, array_sum, store_non_constant_series
from quotemill.session import create_local_dataframe

_SCHEMA = "ticker string, n_obs bigint, loading double, explained_share double"
_TOLERANCE = 1e-10


def leading_factor(
    returns: DataFrame, min_returns: int = 60, vectors_per_pass: int = 64
) -> DataFrame:
    """Return each ticker's loading on the leading factor, with the sign chosen so the loadings' sum is non-negative."""
    series = store_non_constant_series(returns, min_returns)
    if not series.size:
        return create_local_dataframe(returns.sparkSession, [], _SCHEMA)
    eigenvalue, factor = _leading_eigenpair(series, vectors_per_pass)
    axis = series.axis
    weights = factor / np.sqrt(eigenvalue)
    explained_share = float(eigenvalue / series.size)

    def compute_loadings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            columns = {
                "loading": to_unit_vectors(batch, axis) @ weights,
                "explained_share": np.full(len(batch), explained_share),
            }
            yield pa.record_batch(
                {"ticker": batch["ticker"], "n_obs": batch["n_obs"], **columns}
            )

    return series.rows.mapInArrow(compute_loadings, _SCHEMA)


def _leading_eigenpair(
    series: SeriesTable, vectors_per_pass: int
) -> tuple[float, np.ndarray]:
    """Find the leading eigenvalue and eigenvector of X^T X by block Lanczos iteration.

    Each pass extends the basis with the previous product. The result is exact once the basis spans all days.
    """
    n_days = len(series.axis)
    basis = products = np.empty((n_days, 0))
    product = np.random.default_rng(0).normal(size=(n_days, vectors_per_pass))
    while True:
        block = np.linalg.qr(np.hstack([basis, product])).Q[:, basis.shape[1] :]
        product, vector_sum = _gram_matrix_product(series, block)
        basis = np.hstack([basis, block])
        products = np.hstack([products, product])
        eigenvalues, eigenvectors = np.linalg.eigh(basis.T @ products)
        factor = basis @ eigenvectors[:, -1]
        residual = np.linalg.norm(
            products @ eigenvectors[:, -1] - eigenvalues[-1] * factor
        )
        if residual <= _TOLERANCE * eigenvalues[-1] or basis.shape[1] == n_days:
            return eigenvalues[-1], factor if vector_sum @ factor >= 0 else -factor


def _gram_matrix_product(
    series: SeriesTable, basis: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return X^T X times ``basis``, and the sum of the rows of X. Partial sums are aggregated by day in parallel."""
    axis = series.axis
    broadcast_basis = series.rows.sparkSession.sparkContext.broadcast(basis)

    def compute_partial_sum(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in split_batches(batches):
            vectors = to_unit_vectors(batch, axis)
            batch_product = vectors.T @ np.column_stack(
                [vectors @ broadcast_basis.value, np.ones(len(vectors))]
            )
            total = batch_product if total is None else total + batch_product
        if total is not None:
            yield pa.record_batch({"day": axis, "cells": matrix_to_list_array(total)})

    partial_sums = series.rows.mapInArrow(
        compute_partial_sum, "day int, cells array<double>"
    )
    totals = (
        partial_sums.groupBy("day")
        .agg(array_sum("cells").alias("cells"))
        .toArrow()
        .sort_by("day")
    )
    broadcast_basis.destroy()
    matrix = flatten_column(totals, "cells").reshape(len(axis), -1)
    return matrix[:, :-1], matrix[:, -1]
