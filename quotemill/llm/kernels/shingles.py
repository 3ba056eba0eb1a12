"""Word shingle sets and their prefixes under several global orderings, for prefix filtering."""

from fractions import Fraction
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash

from quotemill.llm.kernels.arrays import (
    lengths_to_offsets,
    row_indices,
    concat_ranges,
    row_sums,
    run_start_mask,
    splitmix64,
)
from quotemill.llm.kernels.text import WHITESPACE_SPLIT_TABLE, Words


def compute_shingle_sets(
    texts: pa.Array, shingle_size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted, distinct 64-bit shingle hashes of each text as a ragged array.

    A text with fewer than ``shingle_size`` words yields a single shingle, and a text with no words yields none.
    """
    words = Words.of(texts, WHITESPACE_SPLIT_TABLE)
    padded = np.zeros(len(words.codes) + shingle_size * len(texts), np.uint64)
    padded[np.arange(len(words.codes)) + shingle_size * row_indices(words.lengths)] = (
        words.vocabulary_hashes()[words.codes]
    )
    hashes = np.zeros(len(padded) - shingle_size + 1, np.uint64)
    for position, multiplier in enumerate(
        splitmix64(np.arange(1, shingle_size + 1)) | np.uint64(1)
    ):
        hashes += padded[position : position + len(hashes)] * multiplier
    counts = np.maximum(words.lengths - shingle_size + 1, words.lengths > 0)
    hashes = splitmix64(
        hashes[
            concat_ranges(
                words.offsets[:-1] + shingle_size * np.arange(len(texts)), counts
            )
        ]
    )

    offsets = lengths_to_offsets(counts)
    for start, end in pairwise(offsets.tolist()):
        hashes[start:end].sort()
    is_first_occurrence = run_start_mask(hashes)
    is_first_occurrence[offsets[:-1][counts > 0]] = True
    return hashes[is_first_occurrence], lengths_to_offsets(
        row_sums(is_first_occurrence, offsets)
    )


def min_required_overlap(set_sizes: np.ndarray, threshold: Fraction) -> np.ndarray:
    """Return the minimum number of shingles each set must share with another to reach the similarity threshold."""
    return -(-set_sizes * threshold.numerator // threshold.denominator)


def build_prefix_filter_entry(
    hashes: np.ndarray, frequencies: np.ndarray, min_overlap: int, num_orderings: int
) -> dict:
    """Build the similarity join record for a set that must share at least ``min_overlap`` shingles with a match.

    Shingles unique to this document sort first in every ordering and are dropped, since they cannot match.
    The first ordering sorts the rest by ascending frequency. Each additional ordering traverses the hash ring
    from its own starting point, so its prefix is stored as a start index into ``shared``.
    """
    is_shared = frequencies > 1
    shared = hashes[is_shared]
    frequency_order = np.argsort(frequencies[is_shared], kind="stable")
    ring_starts = np.array(
        [(i << 64) // (num_orderings - 1) for i in range(num_orderings - 1)], np.uint64
    )
    return {
        "digest": xxhash.xxh3_128_digest(hashes),
        "commonness": float(np.log(frequencies).mean()),
        "shared": shared.view(np.int64),
        "prefix": shared[frequency_order[: len(shared) - min_overlap + 1]].view(
            np.int64
        ),
        "prefix_starts": np.searchsorted(shared, ring_starts).astype(np.int32),
    }
