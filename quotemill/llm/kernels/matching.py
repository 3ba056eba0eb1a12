"""Search for the suffixes of benchmark items in the suffix array of one shard of training documents."""

from collections.abc import Iterator

import numpy as np
import pyarrow.compute as pc

from quotemill.llm.kernels.arrays import (
    batch_binary_search,
    row_indices,
    concat_ranges,
    run_start_mask,
)
from quotemill.llm.kernels.suffixes import build_suffix_array
from quotemill.llm.kernels.text import Words

# Word codes start at 2. _NO_WORD marks the end of an item or an out-of-vocabulary word, and never matches the shard.
_NO_WORD, _DOCUMENT_END, _FIRST_WORD = 0, 1, 2
_OCCURRENCE_BATCH_SIZE = 1 << 20


class ShardSearch:
    """For each item suffix, find the suffix array range with the longest common prefix, up to ``window`` words."""

    def __init__(self, documents: Words, items: Words, window: int):
        self._text = np.insert(
            documents.codes + _FIRST_WORD, documents.offsets[1:], _DOCUMENT_END
        )
        self._text_starts = documents.offsets + np.arange(len(documents.offsets))
        self._order = build_suffix_array(self._text, window)

        shard_codes = (
            pc.index_in(items.vocabulary, documents.vocabulary)
            .fill_null(_NO_WORD - _FIRST_WORD)
            .to_numpy()
        )
        self._tests = np.insert(
            shard_codes[items.codes] + _FIRST_WORD, items.offsets[1:], _NO_WORD
        )
        self._test_starts = items.offsets + np.arange(len(items.offsets))
        self._item_of = row_indices(items.lengths + 1)
        self._needed = np.clip(items.lengths, 1, window)[self._item_of]

        self._low, self._depth = np.zeros((2, len(self._tests)), np.int64)
        self._high = np.full(len(self._tests), len(self._text))
        active_suffixes = np.flatnonzero(self._tests)
        for depth in range(window):
            active_suffixes = self._narrow(active_suffixes, depth)

    def _narrow(self, suffixes: np.ndarray, depth: int) -> np.ndarray:
        """Narrow each item suffix's range by matching its next word, and return the suffixes that still match."""
        targets = self._tests[suffixes + depth]
        high = self._high[suffixes]
        low = batch_binary_search(
            self._low[suffixes],
            high,
            lambda mid, ids: self._text[self._order[mid] + depth] < targets[ids],
        )
        high = batch_binary_search(
            low,
            high,
            lambda mid, ids: self._text[self._order[mid] + depth] <= targets[ids],
        )
        found = low < high
        suffixes = suffixes[found]
        self._low[suffixes], self._high[suffixes], self._depth[suffixes] = (
            low[found],
            high[found],
            depth + 1,
        )
        return suffixes

    def _occurrences(self) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the start positions of every full-window match, in the items and in the shard, in bounded batches."""
        full_matches = np.flatnonzero(self._depth == self._needed)
        batch_ids = (
            np.cumsum(self._high[full_matches] - self._low[full_matches])
            // _OCCURRENCE_BATCH_SIZE
        )
        for batch in np.split(
            full_matches, np.flatnonzero(run_start_mask(batch_ids))[1:]
        ):
            counts = self._high[batch] - self._low[batch]
            yield np.repeat(batch, counts), self._order[
                concat_ranges(self._low[batch], counts)
            ]

    def maximal_matches(self) -> dict[str, np.ndarray]:
        """Return all matches of at least one window that cannot be extended left or right, ordered by shard position.

        A maximal match is a run of matching windows on one diagonal (shard position minus item position), so
        sorting by diagonal and position pairs each match's first window with its last.
        """
        first_windows, last_windows = [], []
        for item_pos, shard_pos in self._occurrences():
            coords = np.stack((item_pos, shard_pos - item_pos))
            window_lengths = self._needed[item_pos]
            first_windows.append(
                coords[:, self._tests[item_pos - 1] != self._text[shard_pos - 1]]
            )
            last_windows.append(
                coords[
                    :,
                    self._tests[item_pos + window_lengths]
                    != self._text[shard_pos + window_lengths],
                ]
            )
        (item_pos, diagonal), (last_pos, _) = (
            windows[:, np.lexsort(windows)]
            for windows in map(np.hstack, (first_windows, last_windows))
        )
        order = np.lexsort((item_pos, item_pos + diagonal))
        return self._located(
            item_pos[order],
            (item_pos + diagonal)[order],
            (last_pos - item_pos + self._needed[item_pos])[order],
        )

    def longest_matches(self) -> dict[str, np.ndarray]:
        """Return one longest match for each item that shares at least one word with the shard."""
        item_pos = np.flatnonzero(self._depth)
        capped = self._located(
            item_pos, self._order[self._low[item_pos]], self._depth[item_pos]
        )
        maximal = self.maximal_matches()
        matches = {
            name: np.concatenate((maximal[name], capped[name])) for name in maximal
        }
        order = np.lexsort((-matches["length"], matches["item"]))
        longest = order[run_start_mask(matches["item"][order])]
        return {name: values[longest] for name, values in matches.items()}

    def _located(
        self, item_pos: np.ndarray, shard_pos: np.ndarray, length: np.ndarray
    ) -> dict[str, np.ndarray]:
        item = self._item_of[item_pos]
        document = np.searchsorted(self._text_starts, shard_pos, "right") - 1
        return {
            "document": document,
            "start": shard_pos - self._text_starts[document],
            "length": length,
            "item": item,
            "item_start": item_pos - self._test_starts[item],
        }
