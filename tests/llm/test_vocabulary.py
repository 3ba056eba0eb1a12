"""Tests for word counts and word ID lookup against a dictionary-based reference."""

import zlib
from collections import Counter

import pytest

from quotemill.llm import vocabulary
from quotemill.llm.frames import saved
from quotemill.llm.kernels.parcels import decompress
from quotemill.session import create_local_dataframe
from tests.llm.corpus import (
    make_documents_df,
    listed,
    generate_text,
    spaced_words,
    with_edge_case_rows,
)

CHECKSUM_COLLISION_WORDS = ("plumless", "buckeroo")
RECORDS = with_edge_case_rows(
    [generate_text(seed, 50) for seed in range(8)]
    + ["plumless buckeroo PLUMLESS", "x" * 100_000]
)


@pytest.fixture(scope="module")
def split(spark):
    return saved(
        vocabulary.split_into_words(make_documents_df(spark, RECORDS, partitions=3)),
        "words",
    )


def test_word_counts_are_exact_despite_checksum_collisions(split):
    assert len({zlib.crc32(word.encode()) for word in CHECKSUM_COLLISION_WORDS}) == 1
    counts = [
        (row["word"].decode(), row["count"])
        for row in listed(vocabulary.word_counts(split))
    ]
    assert sorted(counts) == sorted(
        Counter(word for _, text in RECORDS for word in spaced_words(text)).items()
    )


def test_maps_words_to_ids_with_unknown_id_fallback(spark, split):
    word_ids = {
        word: 2**40 + index
        for index, word in enumerate(["plumless", *spaced_words(generate_text(3, 50))])
    }
    vocabulary_df = create_local_dataframe(
        spark,
        [(word.encode(), word_id) for word, word_id in word_ids.items()],
        "word binary, id long",
    )
    texts = dict(RECORDS)
    encoded_blocks = listed(
        vocabulary.with_word_ids(split, vocabulary_df, unknown_id=7)
    )
    assert sum(len(block["doc_ids"]) for block in encoded_blocks) == len(RECORDS)
    for block in encoded_blocks:
        expected_doc_tokens = (
            [*(word_ids.get(word, 7) for word in spaced_words(texts[doc_id])), 0]
            for doc_id in block["doc_ids"]
        )
        assert decompress(block["tokens"])[0].tolist() == [
            token for tokens in expected_doc_tokens for token in tokens
        ]
