"""Compute and match sector centroids of return series with the market component removed."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from quotemill.kernels.series import (
    flatten_column,
    split_batches,
    normalize_rows,
    sum_vectors_by_label,
    to_unit_vectors,
)

_EPSILON = 1e-6


def _market_residual_vectors(
    batch: pa.RecordBatch, day_axis: np.ndarray, market: np.ndarray
) -> np.ndarray:
    """Return each series' residual as a unit vector orthogonal to the market returns on the same days."""
    vectors = to_unit_vectors(batch, day_axis)
    market_vectors = normalize_rows(market * (vectors != 0))
    residuals = (
        vectors - (vectors * market_vectors).sum(axis=1, keepdims=True) * market_vectors
    )
    return normalize_rows(
        residuals * (np.linalg.norm(residuals, axis=1, keepdims=True) > _EPSILON)
    )


def sum_vectors_by_sector(
    batches: Iterator[pa.RecordBatch], day_axis: np.ndarray, market: np.ndarray
) -> Iterator[pa.RecordBatch]:
    """Yield the series count and residual vector sum per batch and known sector."""
    for batch in split_batches(batches):
        yield sum_vectors_by_label(
            batch["known_sector"], _market_residual_vectors(batch, day_axis, market)
        )


def find_nearest_sectors(
    batches: Iterator[pa.RecordBatch],
    day_axis: np.ndarray,
    market: np.ndarray,
    centroids: pa.Table,
) -> Iterator[pa.RecordBatch]:
    """Yield each series' nearest sector by cosine similarity, using a leave-one-out centroid for its own sector."""
    sectors = centroids["label"].combine_chunks()
    sector_sums = flatten_column(centroids, "total").reshape(
        len(sectors), len(day_axis)
    )
    sector_sizes = centroids["n"].to_numpy()
    candidates = pa.concat_arrays([pa.nulls(1, sectors.type), sectors])
    for batch in split_batches(batches):
        vectors = _market_residual_vectors(batch, day_axis, market)
        is_member = pc.index_in(batch["known_sector"], sectors).fill_null(
            -1
        ).to_numpy()[:, None] == np.arange(len(sectors))
        dot_products = vectors @ sector_sums.T
        vector_sq_norms = (vectors**2).sum(axis=1, keepdims=True)
        sector_sq_norms = (sector_sums**2).sum(axis=1) - is_member * (
            2 * dot_products - vector_sq_norms
        )
        cosines = np.round(
            (dot_products - is_member * vector_sq_norms)
            / np.sqrt(np.maximum(sector_sq_norms, _EPSILON)),
            9,
        )
        # The first candidate is a null fallback, selected only if no other ticker has a known sector.
        scores = np.column_stack(
            [
                np.full(len(batch), -2.0),
                np.where(sector_sizes > is_member, cosines, -np.inf),
            ]
        )
        best_matches = {
            "sector": candidates.take(scores.argmax(axis=1)),
            "score": scores.max(axis=1),
        }
        yield pa.record_batch(
            {
                "ticker": batch["ticker"],
                "known_sector": batch["known_sector"],
                **best_matches,
            }
        )
