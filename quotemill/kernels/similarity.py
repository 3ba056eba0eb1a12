"""Compute pairwise similarities between two blocks of return series and reduce them to top matches or graph edges."""

import numpy as np
import pyarrow as pa

from quotemill.kernels.series import build_day_axis, to_dense_matrix, to_unit_vectors

# Below this fraction of the sum of squares, the one-pass variance is unreliable due to catastrophic cancellation.
_ILL_CONDITIONED_THRESHOLD = 1e-5


def pairwise_correlations(
    left: pa.Table, right: pa.Table, min_days: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the Pearson correlation of each pair of series over their shared days, and the shared day counts.

    The correlation is ``-inf`` for self-pairs, for pairs with fewer than ``min_days`` shared days, and if either
    series is constant on those days.
    """
    day_axis = build_day_axis(left, right)
    (x, has_x), (y, has_y) = to_dense_matrix(left, day_axis), to_dense_matrix(
        right, day_axis
    )
    mask_x = has_x.astype(float)
    mask_y = has_y.astype(float)
    shared_days = mask_x @ mask_y.T
    n = np.maximum(shared_days, 1)
    sum_x = x @ mask_y.T
    sum_y = mask_x @ y.T
    sum_sq_x = (x * x) @ mask_y.T
    sum_sq_y = mask_x @ (y * y).T
    centered_sq_x = sum_sq_x - sum_x**2 / n
    centered_sq_y = sum_sq_y - sum_y**2 / n
    is_valid = (shared_days >= min_days) & (sum_sq_x > 0) & (sum_sq_y > 0)
    is_stable = (
        is_valid
        & (centered_sq_x > _ILL_CONDITIONED_THRESHOLD * sum_sq_x)
        & (centered_sq_y > _ILL_CONDITIONED_THRESHOLD * sum_sq_y)
    )
    denominator = np.sqrt(np.where(is_stable, centered_sq_x * centered_sq_y, 1))
    scores = np.where(
        is_stable, np.clip((x @ y.T - sum_x * sum_y / n) / denominator, -1, 1), -np.inf
    )
    for row, column in zip(*np.nonzero(is_valid & ~is_stable)):
        overlap = has_x[row] & has_y[column]
        if np.ptp(x[row, overlap]) > 0 and np.ptp(y[column, overlap]) > 0:
            scores[row, column] = np.corrcoef(x[row, overlap], y[column, overlap])[0, 1]
    return _mask_self_pairs(scores, left, right), shared_days.astype(np.int64)


def _mask_self_pairs(scores: np.ndarray, left: pa.Table, right: pa.Table) -> np.ndarray:
    column_by_ticker = {
        ticker: column for column, ticker in enumerate(right["ticker"].to_pylist())
    }
    for row, ticker in enumerate(left["ticker"].to_pylist()):
        if ticker in column_by_ticker:
            scores[row, column_by_ticker[ticker]] = -np.inf
    return scores


def top_k_indices(scores: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the row and column indices of each row's top ``k`` finite scores, breaking ties by lowest column."""
    kth = max(scores.shape[1] - k, 0)
    cutoff = np.partition(scores, kth, axis=1)[:, kth, None]
    is_above = scores > cutoff
    is_tied = scores == cutoff
    remaining_slots = k - is_above.sum(axis=1, keepdims=True)
    return np.nonzero(
        (is_above | (is_tied & (is_tied.cumsum(axis=1) <= remaining_slots)))
        & (scores > -np.inf)
    )


def _top_k_peers(
    left: pa.Table,
    right: pa.Table,
    k: int,
    scores: np.ndarray,
    **extra_columns: np.ndarray
) -> pa.Table:
    indices = top_k_indices(scores, k)
    columns = {
        "ticker": left["ticker"].take(indices[0]),
        "peer": right["ticker"].take(indices[1]),
        "score": scores[indices],
    }
    return pa.table(
        columns | {name: matrix[indices] for name, matrix in extra_columns.items()}
    )


def find_most_correlated(
    tile_key: tuple, left: pa.Table, right: pa.Table, k: int, min_days: int
) -> pa.Table:
    """Return the ``k`` most correlated peers from the opposite block for each ticker in a symmetric tile."""
    left = left.sort_by("ticker")
    right = right.sort_by("ticker")
    scores, shared_days = pairwise_correlations(left, right, min_days)
    peer_tables = [_top_k_peers(left, right, k, scores, shared_days=shared_days)]
    if tile_key[1] != tile_key[2]:
        peer_tables.append(
            _top_k_peers(right, left, k, scores.T, shared_days=shared_days.T)
        )
    peers = pa.concat_tables(peer_tables)
    return peers.append_column("industry", pa.repeat(tile_key[0], peers.num_rows))


def find_spanning_edges(
    left: pa.Table, right: pa.Table, threshold: float, min_days: int
) -> pa.Table:
    """Return one edge per non-root ticker, preserving the connected components of a tile's correlation graph.

    Two tickers are adjacent in that graph if their correlation is at least ``threshold``.
    """
    rows, columns = np.nonzero(
        pairwise_correlations(left, right, min_days)[0] >= threshold
    )
    tickers = np.array(left["ticker"].to_pylist() + right["ticker"].to_pylist(), object)
    nodes, node_ids = np.unique(tickers, return_inverse=True)
    src = node_ids[rows]
    dst = node_ids[left.num_rows + columns]
    roots = np.arange(len(nodes))
    while (roots[src] != roots[dst]).any():
        np.minimum.at(
            roots,
            np.maximum(roots[src], roots[dst]),
            np.minimum(roots[src], roots[dst]),
        )
        while (roots != roots[roots]).any():
            roots = roots[roots]
    has_parent = roots != np.arange(len(nodes))
    return pa.table(
        {
            "node": pa.array(nodes[has_parent], "string"),
            "parent": pa.array(nodes[roots[has_parent]], "string"),
        }
    )


def find_most_similar(queries: pa.Table, candidates: pa.Table, k: int) -> pa.Table:
    """Return the top ``k`` candidates by cosine similarity for each query series."""
    candidates = candidates.sort_by("ticker")
    day_axis = build_day_axis(queries, candidates)
    scores = np.clip(
        to_unit_vectors(queries, day_axis) @ to_unit_vectors(candidates, day_axis).T,
        -1,
        1,
    )
    return _top_k_peers(
        queries, candidates, k, _mask_self_pairs(scores, queries, candidates)
    )
