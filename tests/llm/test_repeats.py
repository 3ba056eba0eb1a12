"""Tests for repeated substring removal against a brute-force count of every sliding window."""

import hashlib
import random
import re
from collections import Counter

import pytest

from quotemill.llm import queries
from quotemill.llm.repeats import remove_repeated_substrings
from tests.llm.corpus import (
    to_row_multiset,
    make_documents_df,
    apply_random_edits,
    listed,
    generate_text,
    load_sample_documents,
    with_edge_case_rows,
)
from tests.support import data_dir


def brute_force_remove_repeats(records, window: int) -> Counter:
    texts = [(text or "").encode() for _, text in records]
    window_counts = Counter(
        text[start : start + window]
        for text in texts
        for start in range(len(text) - window + 1)
    )
    expected = Counter()
    for (doc_id, _), text in zip(records, texts):
        removal_mask = bytearray(len(text))
        for start in range(len(text) - window + 1):
            if window_counts[text[start : start + window]] > 1:
                removal_mask[start : start + window] = b"\1" * window
        kept_bytes = bytes(
            byte for byte, is_removed in zip(text, removal_mask) if not is_removed
        )
        expected[
            doc_id,
            len(text),
            tuple(match.span() for match in re.finditer(b"\1+", removal_mask)),
            kept_bytes,
        ] += 1
    return expected


def run_remove_repeats(spark, records, window: int, **options) -> Counter:
    return Counter(
        (
            row["doc_id"],
            row["n_bytes"],
            tuple(tuple(span.values()) for span in row["removed"]),
            row["kept"],
        )
        for row in listed(
            remove_repeated_substrings(
                make_documents_df(spark, records), window, **options
            )
        )
    )


@pytest.mark.parametrize("segments_per_anchor", [4096, 2])
def test_removes_duplicates_shared_passages_and_periodic_text(
    spark, segments_per_anchor
):
    shared_passage = generate_text(1, 70)
    base_text = generate_text(2, 400)
    boundary_text = generate_text(3, 200)
    texts = [
        generate_text(4, 100),
        *(
            f"{generate_text(seed, 60)} {shared_passage} {generate_text(-seed, 60)}"
            for seed in range(10, 22)
        ),
        *(apply_random_edits(base_text, seed, 3) for seed in range(6)),
        *(
            "a" * 201,
            "b" * 200,
            "ab" * 101,
            "é" * 300,
            "word " * 9000,
            "short copy",
            "short copy",
        ),
        *(
            f"<{boundary_text[:200]}>",
            f"[{boundary_text[:200]}]",
            f"<{boundary_text[300:499]}>",
            f"[{boundary_text[300:499]}]",
        ),
        *(boundary_text[600:750], boundary_text[750:900], f"!{boundary_text[600:900]}"),
        f"{generate_text(5, 50)} and again: {generate_text(5, 50)}",
    ]
    records = with_edge_case_rows(texts)
    assert run_remove_repeats(
        spark, records, 200, segments_per_anchor=segments_per_anchor
    ) == brute_force_remove_repeats(records, 200)


@pytest.mark.parametrize("window, segments_per_anchor", [(1, 5), (12, 4096), (13, 3)])
def test_matches_brute_force_on_random_two_letter_texts(
    spark, window, segments_per_anchor
):
    rng = random.Random(window)
    records = [
        (doc_id, "".join(rng.choices("ab", k=rng.randrange(70))) + chr(99 + doc_id))
        for doc_id in range(40)
    ]
    assert run_remove_repeats(
        spark, records, window, segments_per_anchor=segments_per_anchor
    ) == brute_force_remove_repeats(records, window)


@pytest.mark.parametrize("records", [[], [(1, None), (2, "")]])
def test_handles_empty_input_and_empty_texts(spark, records):
    assert run_remove_repeats(spark, records, 200) == brute_force_remove_repeats(
        records, 200
    )


def test_repeated_passages_query_on_sample_data(spark):
    expected = Counter(
        (
            doc_id,
            n_bytes,
            n_bytes - len(kept_bytes),
            len(removed_spans),
            hashlib.sha256(kept_bytes).hexdigest(),
        )
        for doc_id, n_bytes, removed_spans, kept_bytes in brute_force_remove_repeats(
            load_sample_documents("sf0.01"), 200
        )
    )
    assert (
        to_row_multiset(queries.repeated_passages(spark, data_dir("sf0.01")), "*")
        == expected
    )
