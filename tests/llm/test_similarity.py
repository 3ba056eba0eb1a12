"""Tests for the Jaccard similarity join against a brute-force all-pairs comparison."""

import random
from collections import Counter
from fractions import Fraction
from itertools import combinations

import pytest

from quotemill.llm import queries, similarity
from quotemill.llm.similarity import (
    SimilarityConfig,
    deduplicate_by_similarity,
    find_similar_groups,
    find_similar_pairs,
)
from tests.llm.corpus import (
    to_row_multiset,
    make_documents_df,
    apply_random_edits,
    generate_text,
    load_sample_documents,
    spaced_words,
    with_edge_case_rows,
)
from tests.support import data_dir


def shingles(text: str | None, size: int) -> frozenset:
    words = spaced_words(text)
    return frozenset(
        tuple(words[start : start + size])
        for start in range(max(len(words) - size + 1, bool(words)))
    )


def brute_force_similar_pairs(
    records, config: SimilarityConfig
) -> dict[tuple[int, int], Fraction]:
    shingle_sets = sorted(
        (
            (doc_id, shingles(text, config.shingle_words))
            for doc_id, text in records
            if doc_id is not None
        )
    )
    overlaps = (
        (a, b, len(set_a & set_b), len(set_a) + len(set_b))
        for (a, set_a), (b, set_b) in combinations(shingle_sets, 2)
    )
    similarities = (
        ((a, b), Fraction(n_common, total_size - n_common))
        for a, b, n_common, total_size in overlaps
        if n_common
    )
    return {pair: jaccard for pair, jaccard in similarities if jaccard >= config.ratio}


def brute_force_clusters(records, config: SimilarityConfig) -> Counter:
    component_ids = {doc_id: doc_id for doc_id, _ in records}
    for a, b in brute_force_similar_pairs(records, config):
        low, high = sorted((component_ids[a], component_ids[b]))
        component_ids = {
            doc_id: low if component_id == high else component_id
            for doc_id, component_id in component_ids.items()
        }
    return Counter(
        (doc_id, len(shingles(text, config.shingle_words)), component_ids[doc_id])
        for doc_id, text in records
    )


def generate_overlapping_texts() -> list[str]:
    base_text = generate_text(1, 150)
    shared_passage = generate_text(2, 100)
    chain_words = generate_text(3, 400).split()
    return [
        *(apply_random_edits(base_text, seed, seed % 6) for seed in range(40)),
        *(
            f"{shared_passage} {generate_text(seed, seed % 30)}"
            for seed in range(100, 140)
        ),
        *(" ".join(chain_words[start : start + 100]) for start in range(0, 300, 9)),
        *("Four Words Are Few", "four  words are\nfew", "four words are", "É", "é"),
    ]


def test_clusters_near_duplicates_chains_and_shared_passages(spark, monkeypatch):
    monkeypatch.setattr(similarity, "SETS_PER_SLICE", 5)
    texts = generate_overlapping_texts()
    random.Random(0).shuffle(texts)
    records = with_edge_case_rows(
        [*texts, apply_random_edits(generate_text(-1, 60_000), 1, 50), ""]
    )
    assert to_row_multiset(
        find_similar_groups(make_documents_df(spark, records)), "*"
    ) == brute_force_clusters(records, SimilarityConfig())


@pytest.mark.parametrize(
    "rule", [SimilarityConfig(0.5, 1, 1), SimilarityConfig(0.35, 2, 6)]
)
def test_matches_brute_force_on_random_small_vocabulary_texts(spark, rule):
    rng = random.Random(rule.orders)
    words = "abcdefghijklmnopqrstuvwx"[: 24 // rule.shingle_words**2]
    records = [
        (doc_id, " ".join(rng.choices(words, k=rng.randrange(14))))
        for doc_id in range(150)
    ]
    expected = brute_force_clusters(records, rule)
    assert 20 < len({component_id for _, _, component_id in expected}) < 140
    assert (
        to_row_multiset(
            find_similar_groups(make_documents_df(spark, records), rule), "*"
        )
        == expected
    )


def test_similarity_threshold_is_inclusive(spark):
    records = [
        (1, "a b c d e f g h i"),
        (2, "a b c d e f g h"),
        (3, "p q r s t u v w"),
        (4, "p q r s t u v"),
    ]
    clusters = to_row_multiset(
        find_similar_groups(make_documents_df(spark, records)), "doc_id", "component_id"
    )
    assert set(clusters) == {(1, 1), (2, 1), (3, 3), (4, 4)}


def test_finds_all_similar_pairs_of_distinct_shingle_sets(spark):
    records = list(enumerate(generate_overlapping_texts()))
    members_df, pairs_df = find_similar_pairs(make_documents_df(spark, records))
    first_id_by_shingles = {}
    representative_ids = {
        doc_id: first_id_by_shingles.setdefault(shingles(text, 5), doc_id)
        for doc_id, text in records
    }
    expected = brute_force_similar_pairs(
        [record for record in records if representative_ids[record[0]] == record[0]],
        SimilarityConfig(),
    )
    assert to_row_multiset(members_df, "*") == Counter(representative_ids.items())
    assert to_row_multiset(pairs_df, "*") == Counter(
        (*pair, float(jaccard)) for pair, jaccard in expected.items()
    )


def test_deduplication_keeps_one_row_per_cluster_and_preserves_columns(spark):
    base_text = generate_text(1, 200)
    records = [
        (7, base_text),
        (3, apply_random_edits(base_text, 1, 1)),
        (3, apply_random_edits(base_text, 1, 1)),
        (4, None),
        (5, ""),
        (None, base_text),
    ]
    docs_df = make_documents_df(spark, records)
    deduplicated_df = deduplicate_by_similarity(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert to_row_multiset(deduplicated_df, "doc_id") == Counter(
        [(3,), (4,), (5,), (None,)]
    )


def test_handles_empty_input(spark):
    assert find_similar_groups(make_documents_df(spark, [])).count() == 0


def test_near_duplicate_groups_query_on_sample_data(spark):
    expected = brute_force_clusters(load_sample_documents("sf0.01"), SimilarityConfig())
    assert (
        to_row_multiset(queries.near_duplicate_groups(spark, data_dir("sf0.01")), "*")
        == expected
    )
