"""Split texts into segments so that identical byte windows always get the same anchor.

A window's anchor is the minimum hash of its fixed-length substrings (a minimizer: Roberts et al., 2004). A
segment is a run of windows with the same anchor. Hashes are only used to partition the segments, so collisions
cannot affect results.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from quotemill.llm.kernels.arrays import (
    lengths_to_offsets,
    row_indices,
    concat_ranges,
    run_start_mask,
    splitmix64,
)
from quotemill.llm.kernels.suffixes import compute_lcp_array, build_suffix_array
from quotemill.llm.kernels.text import flatten_bytes

_WINDOWS_PER_CHUNK = 1 << 15
_INDEX_BATCH_BYTES = 1 << 19


def _doubling_shifts(width: int) -> list[int]:
    """Return the shifts that grow a sliding-window aggregate from one position to ``width`` by doubling."""
    return [
        min(1 << power, width - (1 << power))
        for power in range((width - 1).bit_length())
    ]


def _find_anchor_runs(
    data: np.ndarray, window: int, anchor_length: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the start and anchor of each run of windows, and whether the anchor may occur twice within the run."""
    hash_shifts = _doubling_shifts(anchor_length)
    *multipliers, final_multiplier = splitmix64(
        np.arange(1, len(hash_shifts) + 2)
    ) | np.uint64(1)
    runs = [(np.empty(0, np.int64), np.empty(0, np.uint64), np.empty(0, bool))]
    for chunk_start in range(0, len(data) - window + 1, _WINDOWS_PER_CHUNK):
        hashes = data[
            chunk_start : chunk_start + _WINDOWS_PER_CHUNK + window - 1
        ].astype(np.uint64)
        for shift, multiplier in zip(hash_shifts, multipliers):
            hashes = hashes[:-shift] * multiplier + hashes[shift:]
        min_hashes = hashes = hashes * final_multiplier
        for shift in _doubling_shifts(window - anchor_length + 1):
            min_hashes = np.minimum(min_hashes[:-shift], min_hashes[shift:])
        starts = np.flatnonzero(run_start_mask(min_hashes))
        anchors = min_hashes[starts]
        candidates = np.sort(hashes[hashes <= anchors.max()])
        runs.append(
            (
                starts + chunk_start,
                anchors,
                candidates.searchsorted(anchors, "right")
                - candidates.searchsorted(anchors)
                > 1,
            )
        )
    return tuple(map(np.concatenate, zip(*runs)))


@dataclass(frozen=True)
class Segments:
    """Segments of a batch of texts. Every window belongs to exactly one segment, which is shorter than two windows."""

    text: np.ndarray
    start: np.ndarray
    length: np.ndarray
    anchor: np.ndarray
    may_repeat_itself: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, window: int, anchor_length: int) -> "Segments":
        data, offsets = flatten_bytes(texts)
        run_starts, anchors, may_repeat = _find_anchor_runs(data, window, anchor_length)
        bounds = np.sort(np.concatenate((run_starts, offsets)), kind="stable")
        text_idx = np.searchsorted(offsets[:-1], bounds[:-1], "right") - 1
        ends = np.minimum(bounds[1:], offsets[text_idx + 1] - window + 1)
        max_windows = window - anchor_length + 1
        segment_counts = np.maximum(-((bounds[:-1] - ends) // max_windows), 0)
        span_idx = row_indices(segment_counts)
        starts = bounds[span_idx] + max_windows * concat_ranges(
            np.zeros_like(segment_counts), segment_counts
        )
        run_idx = np.searchsorted(run_starts, starts, "right") - 1
        lengths = np.minimum(ends[span_idx] - starts, max_windows) + window - 1
        return cls(
            text_idx[span_idx],
            starts - offsets[text_idx[span_idx]],
            lengths,
            splitmix64(anchors)[run_idx],
            may_repeat[run_idx],
        )


def find_repeated_ranges(
    segments: pa.Array, anchors: np.ndarray, window: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Find the byte ranges covered by duplicate windows in ``segments``, which must be grouped by anchor.

    Returns the segment index, start and end of each range. Identical segments are deduplicated before indexing.
    """
    encoded = pc.dictionary_encode(segments)
    codes = encoded.indices.to_numpy()
    distinct = encoded.dictionary
    frequencies = np.bincount(codes)
    offsets = flatten_bytes(distinct)[1]
    anchor_starts = codes[run_start_mask(anchors)]
    batch_starts = anchor_starts[
        run_start_mask(offsets[anchor_starts] // _INDEX_BATCH_BYTES)
    ]
    batch_bounds = zip(batch_starts, [*batch_starts[1:], len(distinct)])
    is_repeated = np.concatenate(
        [
            _repeated_window_mask(distinct[start:end], frequencies[start:end], window)
            for start, end in batch_bounds
        ]
    )

    continues_run = np.append(False, is_repeated[1:] & is_repeated[:-1])
    continues_run[offsets[:-1]] = False
    starts = np.flatnonzero(is_repeated & ~continues_run)
    last_window_starts = np.flatnonzero(
        is_repeated & ~np.append(continues_run[1:], False)
    )
    range_counts = np.diff(np.searchsorted(starts, offsets))
    range_idx = concat_ranges(
        lengths_to_offsets(range_counts)[codes], range_counts[codes]
    )
    segment_idx = row_indices(range_counts[codes])
    segment_offsets = offsets[codes[segment_idx]]
    return (
        segment_idx,
        starts[range_idx] - segment_offsets,
        last_window_starts[range_idx] + window - segment_offsets,
    )


def _repeated_window_mask(
    segments: pa.Array, frequencies: np.ndarray, window: int
) -> np.ndarray:
    """Return a mask over the bytes of distinct segments, true where a window that occurs more than once starts.

    Identical windows are adjacent in the suffix array. Windows that cross into the next segment get zero weight.
    """
    data, offsets = flatten_bytes(segments)
    window_counts = np.diff(offsets) - window + 1
    run_lengths = np.column_stack(
        (window_counts, np.full_like(window_counts, window - 1))
    ).ravel()
    weights = np.repeat(
        np.column_stack((np.minimum(frequencies, 2), 0 * frequencies))
        .ravel()
        .astype(np.uint8),
        run_lengths,
    )
    symbols = np.cumsum(np.bincount(data) > 0, dtype=np.uint16)[data]
    suffix_array = build_suffix_array(symbols, window)
    is_group_start = compute_lcp_array(symbols, suffix_array, window) < window
    occurrences = np.add.reduceat(
        weights[suffix_array], np.flatnonzero(is_group_start), dtype=np.int64
    )
    is_repeated = np.empty(len(data), bool)
    is_repeated[suffix_array] = (occurrences > 1)[np.cumsum(is_group_start) - 1]
    return is_repeated & (weights > 0)
