"""Convert return series to matrices with one row per ticker and one column per day."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

ArrowRows = pa.Table | pa.RecordBatch

_MAX_MATRIX_ROWS = 1024


def flatten_column(rows: ArrowRows, column: str) -> np.ndarray:
    """Flatten an array column into a one-dimensional NumPy array."""
    return pc.list_flatten(rows[column]).to_numpy()


def build_day_axis(*tables: ArrowRows) -> np.ndarray:
    """Return the sorted, distinct days on which any series has a return."""
    return np.unique(
        np.concatenate(
            [pc.unique(pc.list_flatten(rows["days"])).to_numpy() for rows in tables]
        )
    )


def to_dense_matrix(
    rows: ArrowRows, day_axis: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-filled matrix of returns aligned to ``day_axis``, and a mask of the observed values."""
    row_indices = np.repeat(
        np.arange(rows.num_rows), pc.list_value_length(rows["days"]).to_numpy()
    )
    indices = row_indices, np.searchsorted(day_axis, flatten_column(rows, "days"))
    values = np.zeros((rows.num_rows, len(day_axis)))
    mask = np.zeros((rows.num_rows, len(day_axis)), bool)
    values[indices], mask[indices] = flatten_column(rows, "returns"), True
    return values, mask


def normalize_rows(matrix: np.ndarray) -> np.ndarray:
    """Scale each row to unit L2 norm, leaving all-zero rows unchanged."""
    norms = np.linalg.norm(matrix, axis=-1, keepdims=True)
    return matrix / np.where(norms > 0, norms, 1)


def to_unit_vectors(rows: ArrowRows, day_axis: np.ndarray) -> np.ndarray:
    """Mean-center each series, fill missing days with 0, and scale to unit norm."""
    values, mask = to_dense_matrix(rows, day_axis)
    means = values.sum(axis=1, keepdims=True) / mask.sum(axis=1, keepdims=True)
    return normalize_rows((values - means) * mask)


def split_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split batches into chunks of at most ``_MAX_MATRIX_ROWS`` rows to keep matrices small over long date ranges."""
    for batch in batches:
        for start in range(0, batch.num_rows, _MAX_MATRIX_ROWS):
            yield batch.slice(start, _MAX_MATRIX_ROWS)


def matrix_to_list_array(matrix: np.ndarray) -> pa.ListArray:
    """Convert a matrix to an Arrow list array with one list per row."""
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    return pa.ListArray.from_arrays(offsets, matrix.ravel())


def sum_vectors_by_label(labels: pa.Array, vectors: np.ndarray) -> pa.RecordBatch:
    """Return the vector count ``n`` and vector sum ``total`` for each distinct ``label``."""
    encoded = labels.dictionary_encode()
    membership = (
        np.arange(len(encoded.dictionary))[:, None] == encoded.indices.to_numpy()
    )
    totals = matrix_to_list_array(membership.astype(float) @ vectors)
    return pa.record_batch(
        {"label": encoded.dictionary, "n": membership.sum(axis=1), "total": totals}
    )
