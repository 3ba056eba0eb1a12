"""Vectorized array utilities. A ragged array is stored as flat values plus ``offsets`` of length rows + 1."""

from collections.abc import Callable

import numpy as np
import pyarrow as pa

_CHUNK_ROWS = 1 << 15


def lengths_to_offsets(lengths) -> np.ndarray:
    return np.concatenate(([0], np.cumsum(lengths, dtype=np.int64)))


def row_indices(lengths: np.ndarray) -> np.ndarray:
    """Return the row index of each value in a ragged array."""
    return np.repeat(np.arange(len(lengths)), lengths)


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the ranges ``[start, start + length)`` into one index array."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def row_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum each row of a ragged array. Empty rows sum to 0."""
    sums = np.zeros(
        len(offsets) - 1, np.float64 if values.dtype.kind == "f" else np.int64
    )
    non_empty = offsets[:-1] < offsets[1:]
    sums[non_empty] = np.add.reduceat(values, offsets[:-1][non_empty], dtype=sums.dtype)
    return sums


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Return a mask marking the first element of each run of equal values."""
    is_run_start = np.ones(len(values), bool)
    is_run_start[1:] = values[1:] != values[:-1]
    return is_run_start


def bit_length(values: np.ndarray) -> int:
    """Return the bit length of the largest value in an array of non-negative integers."""
    return int(values.max(initial=0)).bit_length()


def sort_with_indices(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sort non-negative integers and return the sorted keys with their original indices.

    When they fit, the indices are packed into the keys' low bits, as a plain sort is three times as fast as argsort.
    """
    index_bits = len(keys).bit_length()
    if bit_length(keys) + index_bits > 64:
        order = np.argsort(keys)
        return keys[order], order
    packed = keys.astype(np.uint64)
    packed <<= index_bits
    packed |= np.arange(len(keys), dtype=np.uint64)
    packed.sort()
    order = packed & ((1 << index_bits) - 1)
    packed >>= index_bits
    return packed.view(np.int64), order.view(np.int64)


def invert_permutation(order: np.ndarray) -> np.ndarray:
    """Return the inverse permutation, which maps each index to its position in ``order``."""
    inverse = np.empty_like(order)
    inverse[order] = np.arange(len(order))
    return inverse


def to_run_ids(is_run_start: np.ndarray) -> np.ndarray:
    """Convert a mask from ``run_start_mask`` to a zero-based run ID for each value."""
    run_ids = is_run_start.astype(np.int64)
    run_ids[:1] = 0
    return np.cumsum(run_ids, out=run_ids)


def dense_ranks(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the dense rank of each key and one representative index per rank."""
    sorted_keys, order = sort_with_indices(keys)
    is_run_start = run_start_mask(sorted_keys)
    ranks = np.empty(len(keys), np.int64)
    ranks[order] = to_run_ids(is_run_start)
    return ranks, order.compress(is_run_start)


def encode_pair_keys(major: np.ndarray, minor: np.ndarray) -> np.ndarray:
    """Encode each pair of non-negative integers as a single key that preserves the pairs' sort order."""
    minor_bits = bit_length(minor)
    if bit_length(major) + minor_bits > 63:
        return encode_pair_keys(dense_ranks(major)[0], dense_ranks(minor)[0])
    return major << minor_bits | minor


def dense_rank_pairs(
    major: np.ndarray, minor: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Compute ``dense_ranks`` for pairs of non-negative integers."""
    return dense_ranks(encode_pair_keys(major, minor))


def apply_in_chunks(
    func: Callable[..., np.ndarray], *columns: np.ndarray
) -> np.ndarray:
    """Evaluate the row-wise function ``func(*columns)`` in chunks small enough to fit in the CPU cache."""
    starts = range(0, max(len(columns[0]), 1), _CHUNK_ROWS)
    return np.concatenate(
        [
            func(*(column[start : start + _CHUNK_ROWS] for column in columns))
            for start in starts
        ]
    )


def find_sorted(sorted_values: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Return the index of each key in a sorted array, or -1 if it is not found."""
    if not len(sorted_values):
        return np.full(len(keys), -1)
    indices = np.searchsorted(sorted_values, keys)
    return np.where(sorted_values.take(indices, mode="clip") == keys, indices, -1)


def batch_binary_search(
    low: np.ndarray,
    high: np.ndarray,
    is_before: Callable[[np.ndarray, np.ndarray], np.ndarray],
) -> np.ndarray:
    """Run vectorized binary searches, each returning the first index in ``[low, high]`` not before its target.

    ``is_before`` is called with the indices to probe and the IDs of the corresponding searches.
    """
    result = low.astype(np.int64)
    search_ids = np.flatnonzero(low < high)
    lower = result[search_ids]
    sizes = high[search_ids] - lower
    while len(search_ids):
        half = sizes >> 1
        go_right = is_before(lower + half, search_ids)
        lower += go_right * (half + 1)
        sizes = (sizes - go_right) >> 1
        result[search_ids] = lower
        active = np.flatnonzero(sizes > 0)
        search_ids = search_ids[active]
        lower = lower[active]
        sizes = sizes[active]
    return result


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Hash 64-bit integers uniformly over the uint64 range with the bijective SplitMix64 finalizer."""
    values = values.view(np.uint64)
    values = (values ^ values >> 30) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ values >> 27) * np.uint64(0x94D049BB133111EB)
    return values ^ values >> 31


def to_list_array(values, offsets: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def to_struct_array(**fields) -> pa.StructArray:
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))
