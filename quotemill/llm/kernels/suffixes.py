"""Suffix array construction, and longest common prefix (LCP) arrays via the Burrows-Wheeler transform (BWT)."""

import numpy as np

from quotemill.llm.kernels.arrays import (
    bit_length,
    concat_ranges,
    run_start_mask,
    sort_with_indices,
)


def build_suffix_array(symbols: np.ndarray, depth: int) -> np.ndarray:
    """Build the suffix array of a sequence of positive integers, sorted by the first ``depth`` symbols of each suffix.

    Uses prefix doubling (Larsson and Sadakane, 2007): each pass sorts only the suffixes that are still tied.
    """
    size = len(symbols)
    symbol_bits = max(bit_length(symbols), 1)
    prefix_length = min(max((63 - size.bit_length()) // symbol_bits, 1), depth)
    padded = np.concatenate((symbols, np.zeros(prefix_length, symbols.dtype)))
    keys = np.zeros(size, np.int64)
    for shift in range(prefix_length):
        keys = keys << symbol_bits | padded[shift : shift + size]

    suffix_array = np.empty(size, np.int64)
    rank = np.zeros(size + depth, np.int32)
    positions = suffixes = np.arange(size)
    while True:
        keys, sort_order = sort_with_indices(keys)
        suffix_array[positions] = suffixes = suffixes[sort_order]
        is_group_start = run_start_mask(keys)
        is_tied = ~(is_group_start & np.append(is_group_start[1:], True))
        if prefix_length >= depth or not is_tied.any():
            return suffix_array
        rank[suffixes] = group_ranks = (
            np.maximum.accumulate(positions * is_group_start) + 1
        )
        positions = positions[is_tied]
        suffixes = suffixes[is_tied]
        step = min(prefix_length, depth - prefix_length)
        keys = group_ranks[is_tied] << size.bit_length() | rank[suffixes + step]
        prefix_length += step


class BurrowsWheeler:
    """Run-length encoded BWT of a text. Rows are the sorted suffixes, starting with the empty suffix."""

    def __init__(self, symbols: np.ndarray, suffix_array: np.ndarray):
        preceding = np.concatenate((np.zeros(1, symbols.dtype), symbols))
        bwt = preceding[np.concatenate(([len(symbols)], suffix_array))]
        self.rows = len(bwt)
        self.last_to_first = np.empty(self.rows, np.int32)
        self.last_to_first[np.argsort(bwt, kind="stable")] = np.arange(
            self.rows, dtype=np.int32
        )

        is_run_start = run_start_mask(bwt)
        self.run_of = np.cumsum(is_run_start, dtype=np.int32) - 1
        self.run_starts = np.append(np.flatnonzero(is_run_start), self.rows).astype(
            np.int32
        )
        run_symbols = bwt[is_run_start]
        runs_by_symbol = np.argsort(run_symbols, kind="stable")
        repeat_idx = np.flatnonzero(~run_start_mask(run_symbols[runs_by_symbol]))
        self.previous_alike = np.full(len(run_symbols), -1, np.int32)
        self.next_alike = np.full(len(run_symbols), len(run_symbols), np.int32)
        self.previous_alike[runs_by_symbol[repeat_idx]] = runs_by_symbol[repeat_idx - 1]
        self.next_alike[runs_by_symbol[repeat_idx - 1]] = runs_by_symbol[repeat_idx]

    def extend_backwards(
        self, starts: np.ndarray, ends: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Map the disjoint row intervals of a set of strings to the intervals of all their one-symbol left extensions.

        A symbol's first row in an interval maps to the start of its new interval, and its last row to the end.
        """
        first_runs = self.run_of[starts]
        last_runs = self.run_of[ends - 1]
        is_multi_run = first_runs != last_runs
        run_counts = last_runs[is_multi_run] - first_runs[is_multi_run] + 1
        runs = concat_ranges(first_runs[is_multi_run], run_counts)
        intervals = np.repeat(np.flatnonzero(is_multi_run), run_counts)
        first_occurrences = np.flatnonzero(
            self.previous_alike[runs] < first_runs[intervals]
        )
        last_occurrences = np.flatnonzero(self.next_alike[runs] > last_runs[intervals])
        first_rows = np.maximum(
            self.run_starts[runs[first_occurrences]],
            starts[intervals[first_occurrences]],
        )
        end_rows = np.minimum(
            self.run_starts[runs[last_occurrences] + 1],
            ends[intervals[last_occurrences]],
        )
        return (
            np.sort(
                self.last_to_first[np.concatenate((starts[~is_multi_run], first_rows))]
            ),
            np.sort(
                self.last_to_first[np.concatenate((ends[~is_multi_run], end_rows)) - 1]
            )
            + 1,
        )


def compute_lcp_array(
    symbols: np.ndarray, suffix_array: np.ndarray, max_lcp: int
) -> np.ndarray:
    """Return the LCP length of each suffix and its predecessor in ``suffix_array``, capped at ``max_lcp``.

    Intervals are extended breadth first (Beller, Gog, Ohlebusch and Schnattinger, 2013), so level n finds
    exactly the interval boundaries with an LCP of n. Entries still unset after ``max_lcp`` levels have an LCP of
    at least ``max_lcp``. The suffixes only need to be sorted to that depth.
    """
    bwt = BurrowsWheeler(symbols, suffix_array)
    lcp = np.full(bwt.rows + 1, max_lcp, np.int32)
    starts, ends = np.array([0]), np.array([bwt.rows])
    for level in range(max_lcp):
        starts, ends = bwt.extend_backwards(starts, ends)
        is_unvisited = lcp[ends] == max_lcp
        starts = starts[is_unvisited]
        ends = ends[is_unvisited]
        if not len(ends):
            break
        lcp[ends] = level
    return lcp[1:-1]
