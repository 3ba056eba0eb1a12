"""Fit GARCH(1,1) to each return series with a vectorized grid search over the likelihood.

With the long-run variance fixed at the mean squared return and normalized to 1, the conditional variance for
day t is ``1 + alpha * decayed_sums[t]``, where
``decayed_sums[t + 1] = (squared return - 1) + beta * decayed_sums[t]``. The recursion depends only on beta,
so it runs once per beta and each alpha needs only a multiplication.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

PARAM_GRID = np.arange(100) / 100
_SERIES_BATCH_SIZE = 16


def fit_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Replace ``days`` and ``returns`` with the fitted ``alpha``, ``beta``, ``log_likelihood`` and ``next_variance``."""
    for batch in batches:
        for start in range(0, batch.num_rows, _SERIES_BATCH_SIZE):
            chunk = batch.slice(start, _SERIES_BATCH_SIZE)
            squared_series = [
                returns.values.to_numpy()[days.values.to_numpy().argsort()] ** 2
                for days, returns in zip(chunk["days"], chunk["returns"])
            ]
            fits = np.array(
                [
                    _grid_search(series, decayed_sums)
                    for series, decayed_sums in zip(
                        squared_series, _decayed_sum_matrices(squared_series)
                    )
                ]
            )
            chunk = chunk.drop_columns(["days", "returns"])
            for name, values in zip(
                ("alpha", "beta", "log_likelihood", "next_variance"), fits.T
            ):
                chunk = chunk.append_column(name, pa.array(values))
            yield chunk


def _decayed_sum_matrices(squared_series: list[np.ndarray]) -> list[np.ndarray]:
    """Return a beta-by-day matrix of decayed sums per series. All series share a single loop over days."""
    decayed_sums = np.zeros(
        (max(map(len, squared_series)) + 1, len(squared_series), len(PARAM_GRID))
    )
    for i, series in enumerate(squared_series):
        decayed_sums[1 : len(series) + 1, i] = (series / series.mean() - 1)[:, None]
    for day in range(1, len(decayed_sums)):
        decayed_sums[day] += PARAM_GRID * decayed_sums[day - 1]
    return [
        decayed_sums[: len(series) + 1, i].T for i, series in enumerate(squared_series)
    ]


def _grid_search(
    squared_returns: np.ndarray, decayed_sums: np.ndarray
) -> tuple[float, float, float, float]:
    """Return the best alpha and beta, with their log-likelihood and next-day variance.

    The search is exhaustive because outliers create multiple local maxima. It runs in single precision, and
    the results are recomputed in double precision.
    """
    long_run_variance = squared_returns.mean()
    shocks = (squared_returns / long_run_variance).astype(np.float32)
    alphas = PARAM_GRID.astype(np.float32)[:, None]
    costs = np.full((len(PARAM_GRID), len(PARAM_GRID)), np.inf)
    for beta_idx, beta_sums in enumerate(
        np.ascontiguousarray(decayed_sums[:, :-1], np.float32)
    ):
        variances = alphas[: len(PARAM_GRID) - beta_idx] * beta_sums
        variances += 1
        costs[beta_idx, : len(variances)] = (
            np.log(variances).sum(axis=1) + np.reciprocal(variances) @ shocks
        )
    beta_idx, alpha_idx = np.unravel_index(costs.argmin(), costs.shape)
    variances = long_run_variance * (1 + PARAM_GRID[alpha_idx] * decayed_sums[beta_idx])
    log_likelihood = (
        -0.5 * (np.log(variances[:-1]) + squared_returns / variances[:-1]).sum()
    )
    return PARAM_GRID[alpha_idx], PARAM_GRID[beta_idx], log_likelihood, variances[-1]
