"""Test the executor-side kernels against plain Python reference implementations."""

import io
import os
from bisect import bisect_left

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from quotemill.llm.kernels import bits, files
from quotemill.llm.kernels.arrays import dense_rank_pairs
from quotemill.llm.kernels.elias_fano import EliasFano
from quotemill.llm.kernels.parcels import (
    compress,
    decompress,
    decode_payloads,
    encode_payloads,
)
from quotemill.llm.kernels.rules import fit_lasso_logistic
from quotemill.llm.kernels.segments import Segments
from quotemill.llm.kernels.suffixes import compute_lcp_array, build_suffix_array
from quotemill.llm.kernels.text import (
    PUNCTUATION_SPLIT_TABLE,
    WHITESPACE_SPLIT_TABLE,
    Words,
    iter_block_bounds,
)
from quotemill.llm.kernels.token_file import TokenFile, TokenFileWriter
from quotemill.llm.kernels.trigrams import Distinct
from tests.llm.corpus import plain_words, spaced_words

no_deadline = settings(deadline=None)


def to_binary_array(texts) -> pa.Array:
    return pa.array([text.encode() for text in texts], pa.binary())


@no_deadline
@given(st.lists(st.text("aB é\n,_9😀", max_size=12), min_size=1, max_size=6))
def test_tokenization_matches_regex_reference(texts):
    for split_table, tokenize in (
        (WHITESPACE_SPLIT_TABLE, spaced_words),
        (PUNCTUATION_SPLIT_TABLE, plain_words),
    ):
        words = Words.of(to_binary_array(["cut off", *texts])[1:], split_table)
        tokens = [
            word.decode() for word in words.vocabulary.take(words.codes).to_pylist()
        ]
        assert [
            tokens[start:end] for start, end in zip(words.offsets, words.offsets[1:])
        ] == list(map(tokenize, texts))


@no_deadline
@given(st.lists(st.integers(0, 50), max_size=20))
def test_blocks_cover_each_row_exactly_once(sizes):
    bounds = iter_block_bounds(to_binary_array("x" * size for size in sizes), 30)
    assert [row for start, end in bounds for row in range(start, end)] == list(
        range(len(sizes))
    )


@no_deadline
@given(st.integers(0, bits.MAX_WIDTH), st.lists(st.integers(0, 2**57 - 1), max_size=40))
def test_bit_packed_values_support_random_access(width, values):
    values = np.array(values, np.int64) & ((1 << width) - 1)
    packed = bits.pack_bits(values, width)
    assert len(packed) == -(-len(values) * width // 8) + 8
    assert (
        bits.read(packed, width, np.arange(len(values))[::-1]).tolist()
        == values[::-1].tolist()
    )


@no_deadline
@given(st.lists(st.integers(-(2**63), 2**63 - 1), max_size=20))
def test_column_compression_round_trips(values):
    columns = (
        np.array(values, np.int64),
        np.zeros(len(values), np.int64),
        np.arange(len(values)),
    )
    assert [column.tolist() for column in decompress(compress(*columns))] == [
        column.tolist() for column in columns
    ]


@no_deadline
@given(st.lists(st.sampled_from([1, 2, 127, 128, 500]), max_size=6))
def test_small_and_large_payloads_round_trip_in_order(sizes):
    payload_ids = np.repeat(np.arange(len(sizes)), sizes)
    keys = np.random.default_rng(0).integers(
        2**64, size=len(payload_ids), dtype=np.uint64
    )
    destinations, payloads = encode_payloads(
        payload_ids * 7, keys, payload_ids.astype(np.uint8)
    )
    assert destinations.tolist() == list(range(0, 7 * len(sizes), 7))
    for payload_array in (
        payloads,
        pa.chunked_array([payloads[:1], payloads[1:]][: len(sizes)], pa.binary()),
    ):
        assert np.array_equal(
            decode_payloads(payload_array, 2),
            [payload_ids, keys.view(np.int64), payload_ids],
        )


@no_deadline
@given(
    st.lists(st.tuples(*[st.sampled_from([0, 1, 7, 2**31, 2**62])] * 2), max_size=30)
)
def test_dense_rank_pairs_handles_small_and_large_values(pairs):
    ranks, unique_indices = dense_rank_pairs(
        *np.array(pairs, np.int64).reshape(-1, 2).T
    )
    assert [pairs[index] for index in unique_indices] == sorted(set(pairs))
    assert [pairs[unique_indices[rank]] for rank in ranks] == pairs


@no_deadline
@given(
    st.lists(st.integers(0, 60) | st.integers(0, 2**40), max_size=50),
    st.lists(st.integers(0, 2**41), max_size=9),
)
def test_elias_fano_supports_indexing_and_successor_search(values, targets):
    values, targets = sorted(values), [
        *targets,
        *values,
        *(value + 1 for value in values),
    ]
    sequence = EliasFano(EliasFano.encode(np.array(values, np.int64)))
    assert sequence[np.arange(len(values))].tolist() == values
    assert sequence.successor(np.array(targets, np.int64)).tolist() == [
        bisect_left(values, target) for target in targets
    ]


@no_deadline
@given(st.lists(st.integers(0, 300), min_size=1, max_size=50), st.data())
def test_successor_search_respects_index_bounds(values, data):
    values, targets = sorted(values), np.arange(310)
    lo, hi = sorted(data.draw(st.tuples(*[st.integers(0, len(values) - 1)] * 2)))
    actual = EliasFano(EliasFano.encode(np.array(values))).successor(
        targets, lo, np.full_like(targets, hi)
    )
    assert actual.tolist() == [
        bisect_left(values, target, lo, hi) for target in targets
    ]


@no_deadline
@given(
    st.lists(st.tuples(*[st.sampled_from([0, 1, 7, 2**33, 2**62])] * 3), max_size=40)
)
def test_distinct_trigrams_are_counted_and_map_back_to_input(trigrams):
    distinct = Distinct.of(*np.array(trigrams, np.int64).reshape(-1, 3).T)
    expected = sorted(set(trigrams))
    assert list(zip(*distinct.trigrams)) == expected
    assert (
        distinct.counts().tolist()
        == distinct.sums(np.ones(len(trigrams))).tolist()
        == list(map(trigrams.count, expected))
    )
    assert (
        list(map(tuple, distinct.spread(np.column_stack(distinct.trigrams))))
        == trigrams
    )


def test_elias_fano_size_is_near_theoretical_bound():
    values = np.sort(np.random.default_rng(0).integers(0, 10_000 * 256, 10_000))
    assert len(EliasFano.encode(values)) * 8 / len(values) < 2 + 8 + 0.1


@settings(deadline=None, max_examples=300)
@given(
    st.lists(st.sampled_from([1, 1, 1, 2, 60_000]), min_size=1, max_size=90),
    st.integers(1, 40),
)
def test_suffix_and_lcp_arrays_match_reference_up_to_limit(symbols, limit):
    suffix_array = build_suffix_array(np.array(symbols, np.uint16), limit)
    prefixes = [symbols[start : start + limit] for start in suffix_array]
    assert sorted(suffix_array) == list(range(len(symbols))) and prefixes == sorted(
        prefixes
    )
    expected = [
        len(os.path.commonprefix(pair)) for pair in zip([[], *prefixes], prefixes)
    ]
    assert (
        compute_lcp_array(np.array(symbols, np.uint16), suffix_array, limit).tolist()
        == expected
    )


@settings(deadline=None, max_examples=300)
@given(
    st.lists(st.text("ab", max_size=50), min_size=1, max_size=4),
    st.integers(1, 9),
    st.integers(1, 9),
)
def test_segments_cover_each_window_once_and_equal_windows_share_anchor(
    texts, window, anchor_length
):
    segments = Segments.of(to_binary_array(texts), window, min(anchor_length, window))
    positions, anchors = [], {}
    for text_index, start, length, anchor, may_repeat in zip(*vars(segments).values()):
        windows = [
            texts[text_index][pos : pos + window]
            for pos in range(start, start + length - window + 1)
        ]
        positions += [(text_index, start + offset) for offset in range(len(windows))]
        assert all(anchors.setdefault(content, anchor) == anchor for content in windows)
        assert may_repeat or len(set(windows)) == len(windows)
    assert positions == [
        (i, pos)
        for i, text in enumerate(texts)
        for pos in range(len(text) - window + 1)
    ]


def test_lasso_satisfies_optimality_conditions_and_drops_noise_features():
    rng = np.random.default_rng(1)
    features = rng.random((2000, 8)) < 0.4
    labels = rng.random(2000) < 1 / (
        1 + np.exp(1 - 3 * features[:, 0] + 2 * features[:, 1])
    )
    intercept, weights = fit_lasso_logistic(features, labels, penalty=0.02)
    residuals = 1 / (1 + np.exp(-intercept - features @ weights)) - labels
    gradient = features.T @ residuals / len(labels)
    assert weights[0] > 0 > weights[1] and not weights[2:].any()
    assert abs(residuals.mean()) < 1e-4 and np.allclose(
        gradient[:2], [-0.02, 0.02], atol=1e-4
    )
    assert (np.abs(gradient[2:]) <= 0.02).all()


def test_token_file_supports_arbitrary_range_reads():
    token_ids = np.random.default_rng(2).integers(0, 2**13, 30)
    stream = io.BytesIO()
    writer = TokenFileWriter(stream, 13)
    writer.add_block(pa.array([None, 5]), token_ids[:11], np.array([4, 7]))
    writer.add_block(pa.array([9]), token_ids[11:], np.array([19]))
    writer.finish()
    token_file = TokenFile(stream.getvalue())
    assert (
        token_file.doc_ids.to_pylist() == [None, 5, 9]
        and token_file.document(1).tolist() == token_ids[4:11].tolist()
    )
    assert all(
        token_file.ids(start, end).tolist() == token_ids[start:end].tolist()
        for end in range(31)
        for start in range(end + 1)
    )
    with pytest.raises(IndexError):
        token_file.ids(0, 31)
    with pytest.raises(ValueError, match="not a whole"):
        TokenFile(stream.getvalue()[:-1])


def test_file_creation_is_atomic(tmp_path):
    uri = f"file:{tmp_path}/odd name 100%.bin"
    with pytest.raises(RuntimeError), files.created(uri) as stream:
        stream.write(b"half")
        raise RuntimeError("the task is lost")
    assert not (tmp_path / "odd name 100%.bin").exists()
    with files.created(uri) as stream:
        stream.write(b"whole")
    assert files.memory_map_file(uri).to_pybytes() == b"whole"
