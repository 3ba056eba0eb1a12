"""Tests for source mixing: hand-computed targets and schedule invariants."""

from collections import Counter, defaultdict

import pytest

from quotemill.llm import mixing, queries
from quotemill.session import create_local_dataframe
from tests.llm.corpus import (
    to_row_multiset,
    make_documents_df,
    listed,
    generate_text,
    load_sample_documents,
    spaced_words,
)
from tests.support import data_dir

# Sorted by code point with nulls last, the sources get weights 1, 2, 3, 1, 2. They contain 10,000 words in total.
RECORDS = [
    *((doc_id, generate_text(doc_id, 50), "Z") for doc_id in range(60)),
    (60, generate_text(60, 5000), "Z"),
    *((doc_id, generate_text(doc_id, 25), "a") for doc_id in range(100, 136)),
    *[(200, generate_text(200, 50), "é")] * 2,
    (300, None, "￮"),
    (301, " \n", "￮"),
    (None, generate_text(400, 400), None),
    (401, generate_text(401, 600), None),
]


@pytest.fixture(scope="module")
def sizes(spark):
    return mixing.compute_doc_sizes(make_documents_df(spark, RECORDS))


@pytest.fixture(scope="module")
def targets(sizes):
    return mixing.compute_source_targets(
        sizes, mixing.assign_cyclic_weights(sizes, (1, 2, 3))
    )


def test_excess_budget_of_small_sources_is_redistributed_iteratively(targets):
    actual = {row["source"]: row["target"] for row in listed(targets)}
    assert actual == pytest.approx({"￮": 0, "é": 300, "a": 2700, None: 3000, "Z": 4000})


def test_custom_weights_and_budget(spark, sizes):
    weights_df = create_local_dataframe(
        spark,
        [("Z", 1.0), ("Z", 2.0), (None, 1.0), ("a", None)],
        "source string, weight double",
    )
    for budget, expected in [
        (1000, {"Z": 750, None: 250}),
        (10**9, {"Z": 24_000, None: 3000}),
    ]:
        actual = {
            row["source"]: row["target"]
            for row in listed(mixing.compute_source_targets(sizes, weights_df, budget))
        }
        assert actual == pytest.approx({"a": 0, "é": 0, "￮": 0, **expected})


def test_schedule_has_full_blocks_and_proportional_prefixes(spark, sizes, targets):
    schedule_df = mixing.build_mix_schedule(sizes, targets, block_words=20)
    blocks = defaultdict(list)
    for segment in sorted(
        listed(schedule_df), key=lambda segment: (segment["slot"], segment["offset"])
    ):
        assert segment["offset"] == sum(
            previous["n_words"] for previous in blocks[segment["slot"]]
        )
        blocks[segment["slot"]].append(segment)
    expected_shares = {"é": 0.03, "a": 0.27, None: 0.3, "Z": 0.4}
    block_counts = Counter()
    for n_blocks, segments in enumerate(blocks.values(), 1):
        assert sum(segment["n_words"] for segment in segments) == 20
        (source,) = {segment["source"] for segment in segments}
        block_counts[source] += 1
        assert all(
            abs(block_counts[source] - share * n_blocks) < 4
            for source, share in expected_shares.items()
        )
    assert block_counts == {
        source: round(share * 500) for source, share in expected_shares.items()
    }

    segments = [segment for block in blocks.values() for segment in block]
    position_counts = Counter(
        (s["row"], s["pass"], s["first_word"] + offset)
        for s in segments
        for offset in range(s["n_words"])
    )
    assert set(position_counts.values()) == {1}
    reversed_input_schedule_df = mixing.build_mix_schedule(
        mixing.compute_doc_sizes(make_documents_df(spark, RECORDS[::-1], partitions=2)),
        targets,
        block_words=20,
    )
    assert to_row_multiset(
        reversed_input_schedule_df.drop("row"), "*"
    ) == to_row_multiset(schedule_df.drop("row"), "*")


def test_resampling_repeats_documents_by_sampled_word_count(spark, sizes, targets):
    docs_df = make_documents_df(spark, RECORDS)
    sampled_words_df = mixing.count_sampled_words(
        sizes, targets, mixing.build_mix_schedule(sizes, targets)
    )
    expected = Counter()
    for row in listed(sampled_words_df.filter("size > 0")):
        expected[row["doc_id"],] += int(row["taken"] / row["size"] + 0.5)
    resampled_df = mixing.resample_documents(docs_df, sampled_words_df)
    assert resampled_df.columns == docs_df.columns
    assert to_row_multiset(resampled_df, "doc_id") == expected and (
        expected[200,],
        expected[None,],
        expected[300,],
    ) == (6, 3, 0)


@pytest.mark.parametrize("records", [[], [(1, None, None), (2, "", "a")]])
def test_handles_empty_input_and_empty_texts(spark, records):
    sampled_words_df = queries.compute_mix_word_counts(
        make_documents_df(spark, records)
    )
    assert to_row_multiset(sampled_words_df, "doc_id", "target", "taken") == Counter(
        (record[0], 0, 0) for record in records
    )


def test_source_mix_query_on_sample_data(spark):
    texts = dict(load_sample_documents("sf0.001"))
    sampled_word_counts = Counter()
    result = listed(queries.source_mix(spark, data_dir("sf0.001")))
    assert sorted(row["doc_id"] for row in result) == sorted(texts)
    for row in result:
        assert (
            row["size"] == len(spaced_words(texts[row["doc_id"]]))
            and 0 <= row["taken"] <= 3 * row["size"]
        )
        sampled_word_counts[row["source"], row["target"]] += row["taken"]
    assert all(
        abs(n_words - target) <= 0.5
        for (_, target), n_words in sampled_word_counts.items()
    )
    assert sum(target for _, target in sampled_word_counts) == pytest.approx(
        sum(row["size"] for row in result)
    )
