"""Count, smooth and look up trigrams of word ids.

Each n-gram order is interpolated with the next lower order, down to the add-one unigram probability:

    P(w | h) = (c(h w) + m(h) P(w | shorter h)) / (c(h) + m(h)),    m(h) = PRIOR_SCALE * c(h) ^ PRIOR_GROWTH

This is Witten-Bell smoothing, with the number of distinct continuations modelled by Heaps' law. It only needs the
context count, so a shard can compute its final probabilities without seeing the context's other continuations.
"""

from dataclasses import dataclass
from functools import partial

import numpy as np

from quotemill.llm.kernels.arrays import (
    find_sorted,
    apply_in_chunks,
    invert_permutation,
    encode_pair_keys,
    run_start_mask,
    to_run_ids,
    splitmix64,
    sort_with_indices,
)
from quotemill.llm.kernels.elias_fano import Trie

# Boundary token id: terminates every text and also serves as its initial context.
BOUNDARY_ID = 0
PRIOR_SCALE = 8.0
PRIOR_GROWTH = 0.75

# Probabilities are quantized to one byte on a log scale, down to 1e-14. The last code represents zero probability.
_LOG10_STEP = 0.055
_NONE, _ALL = 255, 0
_DEQUANTIZATION_TABLE = np.append(10 ** (-_LOG10_STEP * np.arange(_NONE)), 0.0)


def quantised(probabilities: np.ndarray) -> np.ndarray:
    return np.minimum(
        np.rint(np.log10(probabilities) / -_LOG10_STEP), _NONE - 1
    ).astype(np.uint8)


def _prior_strength(context_counts: np.ndarray) -> np.ndarray:
    return PRIOR_SCALE * np.maximum(context_counts, 1) ** PRIOR_GROWTH


@dataclass(frozen=True)
class Unigrams:
    """Run-length encoded unigram counts. Ids are assigned by descending count, so equal counts form runs.

    N tokens have at most sqrt(2 N) distinct counts. The last run is the single id shared by all unknown words.
    """

    first_ids: np.ndarray
    counts: np.ndarray

    @property
    def unknown_id(self) -> int:
        return int(self.first_ids[-1])

    @property
    def n_tokens(self) -> int:
        return int(np.diff(self.first_ids) @ self.counts[:-1])

    def count_of(self, ids: np.ndarray) -> np.ndarray:
        return self.counts[np.searchsorted(self.first_ids, ids, "right") - 1]

    def probability(self, counts: np.ndarray) -> np.ndarray:
        vocabulary_size = self.unknown_id if self.n_tokens else 0
        return (counts + 1) / (self.n_tokens + vocabulary_size + 1)

    def ids_reaching(self, min_count: int) -> int:
        """Return an exclusive upper bound on the ids that occur at least ``min_count`` times."""
        return int(self.first_ids[1 + np.count_nonzero(self.counts[1:-1] >= min_count)])


@dataclass(frozen=True)
class ShardLayout:
    """Hash-partitions trigrams into shards by their leading bigram, salted with the third word if it is a hot key.

    A bigram is a hot key (``crowded_pairs``) if it would fill a shard, so there are no more hot keys than shards.
    Each is stored as ``first * frequent_ids + second``, along with its count.
    """

    shards: int
    frequent_ids: int
    crowded_pairs: np.ndarray
    crowded_counts: np.ndarray

    def crowded_count(self, first: np.ndarray, second: np.ndarray) -> np.ndarray:
        """Return the count of each bigram that is a hot key, and 0 for all others."""
        frequent_idx = np.flatnonzero(np.maximum(first, second) < self.frequent_ids)
        positions = find_sorted(
            self.crowded_pairs,
            first[frequent_idx] * self.frequent_ids + second[frequent_idx],
        )
        counts = np.zeros(len(first), np.int64)
        counts[frequent_idx] = np.append(self.crowded_counts, 0)[positions]
        return counts

    def shard_of(
        self, first: np.ndarray, second: np.ndarray, third: np.ndarray
    ) -> np.ndarray:
        salt = (third << 32) * (self.crowded_count(first, second) > 0)
        return (
            splitmix64(splitmix64(first).view(np.int64) + second + salt)
            % np.uint64(self.shards)
        ).view(np.int64)


def extract_trigrams(tokens: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the (previous, current, next) ids for each token. At the end of a text, the next id is always a boundary."""
    return (
        np.append(BOUNDARY_ID, tokens[:-1]),
        tokens,
        np.append(tokens[1:], BOUNDARY_ID) * (tokens != BOUNDARY_ID),
    )


@dataclass(frozen=True)
class Distinct:
    """Deduplicated trigrams, sorted by ids. ``order`` sorts the input, and ``heads`` marks first occurrences in that order."""

    trigrams: list[np.ndarray]
    order: np.ndarray
    heads: np.ndarray

    @classmethod
    def of(cls, first: np.ndarray, second: np.ndarray, third: np.ndarray) -> "Distinct":
        bigram_keys, bigram_order = sort_with_indices(encode_pair_keys(first, second))
        trigram_keys, trigram_order = sort_with_indices(
            encode_pair_keys(
                to_run_ids(run_start_mask(bigram_keys)), third.take(bigram_order)
            )
        )
        order = bigram_order.take(trigram_order)
        is_first_occurrence = run_start_mask(trigram_keys)
        distinct_idx = order.compress(is_first_occurrence)
        return cls(
            [word_ids.take(distinct_idx) for word_ids in (first, second, third)],
            order,
            is_first_occurrence,
        )

    def counts(self) -> np.ndarray:
        """Return the number of occurrences of each distinct trigram."""
        return np.diff(np.flatnonzero(self.heads), append=len(self.heads))

    def sums(self, values: np.ndarray) -> np.ndarray:
        """Sum ``values``, one per input trigram, grouped by distinct trigram."""
        return np.bincount(to_run_ids(self.heads), values.take(self.order))

    def spread(self, values: np.ndarray) -> np.ndarray:
        """Expand ``values`` from one row per distinct trigram to one row per input trigram."""
        inverse_idx = np.empty(len(self.order), np.int32)
        inverse_idx[self.order] = to_run_ids(self.heads)
        return values.take(inverse_idx, axis=0)


class TrigramBlock:
    """A block's distinct trigrams, sorted for the shuffle: by ``shards`` and then by ids."""

    def __init__(self, tokens: np.ndarray, layout: ShardLayout):
        self._distinct = Distinct.of(*extract_trigrams(tokens))
        self.shards, self._order = sort_with_indices(
            apply_in_chunks(layout.shard_of, *self._distinct.trigrams)
        )

    def trigrams(self) -> list[np.ndarray]:
        return [word_ids.take(self._order) for word_ids in self._distinct.trigrams]

    def counts(self) -> np.ndarray:
        return self._distinct.counts().take(self._order)

    def by_token(self, values: np.ndarray) -> np.ndarray:
        """Expand ``values`` from one row per distinct trigram to one row per token."""
        return self._distinct.spread(
            values.take(invert_permutation(self._order), axis=0)
        )


def _bigram_prob_and_backoff(
    first: np.ndarray, second: np.ndarray, counts: np.ndarray, unigrams: Unigrams
) -> np.ndarray:
    """Return the quantized probability P(second | first) and backoff weight of each bigram."""
    context_counts = unigrams.count_of(first)
    context_prior = _prior_strength(context_counts)
    bigram_prior = _prior_strength(counts)
    probability = (
        counts + context_prior * unigrams.probability(unigrams.count_of(second))
    ) / (context_counts + context_prior)
    return np.column_stack(
        (quantised(probability), quantised(bigram_prior / (counts + bigram_prior)))
    )


def write_shard(
    stream,
    trigrams: list[np.ndarray],
    counts: np.ndarray,
    unigrams: Unigrams,
    layout: ShardLayout,
) -> None:
    """Write a shard's sorted, distinct trigrams as a trie. Trigrams with a count of 0 are skipped."""
    observed_idx = np.flatnonzero(counts > 0)
    first, second, third, counts = (
        column.take(observed_idx) for column in (*trigrams, counts)
    )
    is_new_bigram = run_start_mask(first) | run_start_mask(second)
    first = first.compress(is_new_bigram)
    second = second.compress(is_new_bigram)
    bigram_idx = to_run_ids(is_new_bigram)
    bigram_counts = np.maximum(
        np.bincount(bigram_idx, counts), layout.crowded_count(first, second)
    )
    discounted_probs = counts / (bigram_counts + _prior_strength(bigram_counts)).take(
        bigram_idx
    )
    is_new_word = run_start_mask(first)
    levels = [
        (np.zeros_like(first[is_new_word]), first[is_new_word], np.empty(0, np.uint8)),
        (
            to_run_ids(is_new_word),
            second,
            apply_in_chunks(
                partial(_bigram_prob_and_backoff, unigrams=unigrams),
                first,
                second,
                bigram_counts,
            ),
        ),
        (bigram_idx, third, apply_in_chunks(quantised, discounted_probs)),
    ]
    Trie.write(stream, levels)


def lookup_trigrams(
    trie: Trie, trigrams: list[np.ndarray], unigrams: Unigrams, layout: ShardLayout
) -> np.ndarray:
    """Return a quantized row per trigram: its leading bigram's probability and backoff weight, and its discounted probability."""

    def lookup_chunk(
        first: np.ndarray, second: np.ndarray, third: np.ndarray
    ) -> np.ndarray:
        is_new_bigram = run_start_mask(first) | run_start_mask(second)
        first = first.compress(is_new_bigram)
        second = second.compress(is_new_bigram)
        bigram_idx = to_run_ids(is_new_bigram)
        is_new_word = run_start_mask(first)
        word_nodes = trie.children(
            0, np.zeros(is_new_word.sum(), np.int64), first.compress(is_new_word)
        )
        bigram_nodes = trie.children(1, word_nodes[to_run_ids(is_new_word)], second)
        bigram_values = trie.values(1, bigram_nodes, [_NONE, _ALL])
        # A hot-key bigram only has a node in the shards that hold some of its continuations, so recompute its values.
        counts = layout.crowded_count(first, second)
        hot_idx = np.flatnonzero(counts > 0)
        bigram_values[hot_idx] = _bigram_prob_and_backoff(
            first[hot_idx], second[hot_idx], counts[hot_idx], unigrams
        )
        discounted_probs = trie.values(
            2, trie.children(2, bigram_nodes[bigram_idx], third), [_NONE]
        )
        return np.column_stack(
            (*bigram_values.take(bigram_idx, axis=0).T, discounted_probs)
        )

    return apply_in_chunks(lookup_chunk, *trigrams)


def log_probabilities(
    tokens: np.ndarray, counts: np.ndarray, values: np.ndarray, unigrams: Unigrams
) -> np.ndarray:
    """Return each token's log10 probability, given its count and the ``lookup_trigrams`` row for the trigram centered on it."""
    bigram_prob, backoff_weight, discounted_prob = (
        _DEQUANTIZATION_TABLE.take(codes) for codes in values.T
    )
    context_counts = np.append(unigrams.counts[BOUNDARY_ID], counts[:-1])
    prior = _prior_strength(context_counts)
    probability = np.where(
        bigram_prob > 0,
        bigram_prob,
        prior / (context_counts + prior) * unigrams.probability(counts),
    )
    trigram_prob = discounted_prob[:-1] + backoff_weight[:-1] * probability[1:]
    probability[1:] = np.where(
        tokens[:-1] == BOUNDARY_ID, probability[1:], trigram_prob
    )
    return np.log10(np.minimum(probability, 1.0))
