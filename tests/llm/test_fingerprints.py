"""Test I-Match fingerprints against term sets computed in plain Python."""

import math
from collections import Counter
from itertools import combinations

import pytest
import xxhash
from pyspark.sql import functions as F

from quotemill.llm.fingerprints import (
    format_fingerprint,
    compute_fingerprints,
    build_idf_lexicon,
    fingerprint_similarity,
)
from tests.llm.corpus import (
    to_row_multiset,
    make_documents_df,
    listed,
    plain_words,
    generate_text,
    with_edge_case_rows,
)

PAGE = generate_text(0, 400)
WORDS = PAGE.split()
RECORDS = with_edge_case_rows(
    [
        PAGE,
        f"{', '.join(reversed(WORDS)).upper()} {WORDS[0]} seenonlyonce",
        " ".join(WORDS[:-6] + generate_text(1, 6).split()),
        " ".join(WORDS[:200] + generate_text(2, 200).split()),
        *(generate_text(seed, 400) for seed in range(4, 40)),
        "unique words",
        "different ones",
    ]
)
IDF_RANGE = math.log(3), math.log(len(RECORDS) / 1.5)


@pytest.fixture(scope="module")
def lexicon(spark):
    return build_idf_lexicon(make_documents_df(spark, RECORDS), *IDF_RANGE)


def get_terms_in_idf_range() -> dict[str, float]:
    doc_freqs = Counter(term for _, text in RECORDS for term in set(plain_words(text)))
    term_idfs = (
        (term, math.log(len(RECORDS) / doc_freq))
        for term, doc_freq in doc_freqs.items()
    )
    return {term: idf for term, idf in term_idfs if IDF_RANGE[0] <= idf <= IDF_RANGE[1]}


def test_lexicon_matches_terms_in_idf_range(lexicon):
    expected = {
        xxhash.xxh3_64_intdigest(term.encode()): idf
        for term, idf in get_terms_in_idf_range().items()
    }
    assert {
        row["term"] % 2**64: row["idf"] for row in listed(lexicon)
    } == pytest.approx(expected)


def test_fingerprints_match_iff_retained_terms_match(spark, lexicon):
    result = listed(compute_fingerprints(make_documents_df(spark, RECORDS), lexicon))
    lexicon_terms = get_terms_in_idf_range().keys()
    assert len(result) == len(RECORDS)
    retained_terms = {
        doc_id: set(plain_words(text)) & lexicon_terms or set(plain_words(text))
        for doc_id, text in RECORDS
    }
    assert retained_terms[0] == retained_terms[1]
    for a, b in combinations(result, 2):
        same_terms = retained_terms[a["doc_id"]] == retained_terms[b["doc_id"]]
        assert (
            (a["signatures"][0] == b["signatures"][0])
            == (a["signatures"] == b["signatures"])
            == same_terms
        )


def test_similarity_decreases_with_edit_size(spark, lexicon):
    fingerprints_df = compute_fingerprints(
        make_documents_df(spark, RECORDS[:5]), lexicon
    )
    original_signatures = F.array(
        *(
            F.lit(value).cast("long")
            for value in fingerprints_df.filter("doc_id = 0").first().signatures
        )
    )
    similarities = dict(
        list(
            to_row_multiset(
                fingerprints_df,
                "doc_id",
                fingerprint_similarity("signatures", original_signatures),
            )
        )
    )
    assert (
        1
        == similarities[0]
        == similarities[1]
        > similarities[2]
        > 0.5
        > similarities[3]
        > similarities[4]
    )


def test_joined_lexicon_matches_broadcast_lexicon(spark, lexicon):
    docs_df = make_documents_df(spark, RECORDS)
    joined_df, broadcast_df = (
        compute_fingerprints(docs_df, lexicon, max_broadcast_terms=limit)
        for limit in (0, 10**6)
    )
    assert to_row_multiset(
        joined_df, "doc_id", format_fingerprint("signatures")
    ) == to_row_multiset(broadcast_df, "doc_id", format_fingerprint("signatures"))


@pytest.mark.parametrize("records", [[], [(1, None), (2, "?")]])
def test_handles_corpus_without_terms(spark, records):
    docs_df = make_documents_df(spark, records)
    fingerprints_df = compute_fingerprints(docs_df, build_idf_lexicon(docs_df))
    assert to_row_multiset(
        fingerprints_df, fingerprint_similarity("signatures", "signatures")
    ) == Counter([(1.0,)] * len(records))
