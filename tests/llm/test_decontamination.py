"""Test benchmark decontamination against a brute-force sliding-window search."""

import hashlib
import os
import random
from collections import Counter, defaultdict

import pytest

from quotemill.llm import queries
from quotemill.llm.decontamination import (
    drop_contaminated,
    find_contamination,
    longest_matches,
)
from quotemill.session import create_local_dataframe
from tests.llm.corpus import (
    to_row_multiset,
    make_documents_df,
    listed,
    plain_words,
    generate_text,
    load_sample_documents,
    with_edge_case_rows,
)
from tests.support import data_dir


def make_benchmark_df(spark, items):
    return create_local_dataframe(spark, items, "item_id long, text string")


def brute_force_contamination(records, items, window: int = 10) -> Counter:
    item_ids_by_ngram = defaultdict(set)
    for item_id, text in items:
        words = plain_words(text)
        for start in range(max(len(words) - window + 1, bool(words))):
            item_ids_by_ngram[tuple(words[start : start + window])].add(item_id)
    expected = Counter()
    for doc_id, text in records:
        words = plain_words(text)
        hit_positions = set()
        item_ids = set()
        for size in set(map(len, item_ids_by_ngram)):
            for start in range(len(words) - size + 1):
                if matched_ids := item_ids_by_ngram.get(
                    tuple(words[start : start + size])
                ):
                    hit_positions.update(range(start, start + size))
                    item_ids |= matched_ids
        expected[
            doc_id,
            len(words),
            len(hit_positions),
            tuple(sorted(map(str, item_ids - {None}))),
        ] += 1
    return expected


def summarize_contamination(rows) -> Counter:
    return Counter(
        (row["doc_id"], row["n_words"], row["n_hit"], tuple(row["item_ids"]))
        for row in rows
    )


QUESTION = generate_text(1, 30).split()
ITEMS = [
    *[(9, " ".join(QUESTION))] * 2,
    (10, " ".join(QUESTION[15:] + ["tail"])),
    (11, "Tiny item!"),
    (12, None),
    (13, "?!"),
    (None, "item without id"),
    (14, "la " * 40),
]
RECORDS = with_edge_case_rows(
    [
        f"{generate_text(2, 20)} {', '.join(QUESTION).upper()} {generate_text(3, 20)}",
        " ".join(QUESTION[3:13]),
        " ".join(QUESTION[3:12]),
        *(" ".join(QUESTION[:5]), " ".join(QUESTION[5:10])),
        *("a tiny-item, tiny ITEM", "tiny items", "an item without id", "la " * 3000),
    ]
)


@pytest.mark.parametrize("lot_bytes", [1 << 20, 150])
def test_finds_and_drops_contamination_regardless_of_batch_size(spark, lot_bytes):
    docs_df = make_documents_df(spark, RECORDS)
    benchmark_df = make_benchmark_df(spark, ITEMS)
    expected = brute_force_contamination(RECORDS, ITEMS)
    assert (
        summarize_contamination(
            listed(find_contamination(docs_df, benchmark_df, lot_bytes=lot_bytes))
        )
        == expected
    )
    clean_df = drop_contaminated(docs_df, benchmark_df, lot_bytes=lot_bytes)
    assert clean_df.columns == docs_df.columns
    assert to_row_multiset(clean_df, "doc_id") == Counter(
        (doc_id,) for doc_id, _, n_hit, _ in expected.elements() if not n_hit
    )


def test_finds_all_maximal_matches_and_longest_match_per_item(spark):
    rng = random.Random(3)
    texts = [" ".join(rng.choices("abc", k=rng.randrange(4, 40))) for _ in range(24)]
    records, items = list(enumerate(texts[:12])), list(enumerate(texts[12:]))
    items += [(20, f"z {records[0][1]} z"), (21, "y z y z")]
    expected = set()
    for doc_id, doc_words in ((doc_id, text.split()) for doc_id, text in records):
        for item_id, item_words in ((item_id, text.split()) for item_id, text in items):
            expected.update(
                (
                    doc_id,
                    start,
                    len(
                        os.path.commonprefix(
                            [doc_words[start:], item_words[item_start:]]
                        )
                    ),
                    str(item_id),
                    item_start,
                )
                for start in range(len(doc_words))
                for item_start in range(len(item_words))
                if not (
                    start
                    and item_start
                    and doc_words[start - 1] == item_words[item_start - 1]
                )
            )
    result = listed(
        find_contamination(
            make_documents_df(spark, records), make_benchmark_df(spark, items), window=4
        )
    )
    assert summarize_contamination(result) == brute_force_contamination(
        records, items, window=4
    )
    actual = [
        (row["doc_id"], *match.values()) for row in result for match in row["matches"]
    ]
    assert sorted(actual) == sorted(match for match in expected if match[2] >= 4)

    longest = longest_matches(
        make_documents_df(spark, records), make_benchmark_df(spark, items)
    )
    longest = to_row_multiset(
        longest, "doc_id", "start", "length", "item_id", "item_start"
    )
    assert len(longest) == len(items)
    for match in longest:
        assert match[2] == max(other[2] for other in expected if other[3] == match[3])
        assert match in expected or match == (None, None, 0, "21", None)


@pytest.mark.parametrize(
    "records, items", [([], ITEMS), (RECORDS[:3], []), ([(1, None)], ITEMS)]
)
def test_handles_empty_corpus_or_benchmark(spark, records, items):
    result_df = find_contamination(
        make_documents_df(spark, records), make_benchmark_df(spark, items)
    )
    assert summarize_contamination(listed(result_df)) == brute_force_contamination(
        records, items
    )


def test_report_matches_brute_force_on_sample_tables(spark):
    items = load_sample_documents("sf0.01", "benchmark", ("item_id", "text"))
    expected = Counter(
        (
            doc_id,
            n_words,
            n_hit,
            len(ids),
            hashlib.sha256(",".join(ids).encode()).hexdigest(),
            n_hit > 0,
        )
        for doc_id, n_words, n_hit, ids in brute_force_contamination(
            load_sample_documents("sf0.01"), items
        )
    )
    assert (
        to_row_multiset(
            queries.benchmark_contamination(spark, data_dir("sf0.01")).drop(
                "longest_match"
            ),
            "*",
        )
        == expected
    )
