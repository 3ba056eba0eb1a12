"""Tests for the quality rule ensemble: text statistics, compiled rules and accuracy on held-out labels."""

import math
import zlib
from collections import Counter

import pytest

from quotemill.llm import queries
from quotemill.llm.quality import (
    STATISTICS,
    Rule,
    RuleEnsemble,
    fit_rules,
    filter_by_quality,
    score_quality,
    text_statistics,
)
from quotemill.session import create_local_dataframe
from tests.llm.corpus import (
    to_row_multiset,
    make_documents_df,
    listed,
    generate_text,
    load_sample_documents,
    with_edge_case_rows,
)
from tests.support import data_dir

# The first two entries leave the text unchanged; the other three generate synthetic low-quality text.
TEXT_CORRUPTIONS = [
    str,
    str,
    str.upper,
    lambda text: text.replace(" ", "### "),
    lambda text: "spam " * len(text.split()),
]
RECORDS = [
    (seed, TEXT_CORRUPTIONS[seed % 5](generate_text(seed, 30 + seed)))
    for seed in range(150)
]


def make_labels_df(spark, labels):
    return create_local_dataframe(spark, labels, "doc_id long, label int")


def test_text_statistics_match_hand_computed_values(spark):
    docs_df = make_documents_df(spark, [(1, "A b a b,\n#é 1 a b"), (2, None), (3, "")])
    result = listed(docs_df.select("doc_id", text_statistics().alias("measured")))
    stats_by_id = {row["doc_id"]: row["measured"] for row in result}
    byte_counts = {
        "upper": 1,
        "digit": 1,
        "space": 7,
        "stop": 1,
        "symbol": 1,
        "non_ascii": 2,
    }
    assert stats_by_id[1] == pytest.approx(
        {
            **{f"{name}_share": count / 18 for name, count in byte_counts.items()},
            **{"words": 8, "bytes_per_word": 18 / 8, "words_per_line": 4},
            **{
                "distinct_word_share": 5 / 8,
                "top_word_share": 3 / 8,
                "repeated_pair_share": 1 / 8,
            },
        }
    )
    assert stats_by_id[2] == stats_by_id[3] == dict.fromkeys(STATISTICS, 0)


def test_compiled_rules_sum_weights_and_compute_statistics_once(spark):
    long_lowercase_rule = Rule((("words", 2, True), ("upper_share", 0.5, False)), 3.0)
    model = RuleEnsemble(-1.0, (long_lowercase_rule, Rule((("words", 3, False),), 0.5)))
    docs_df = make_documents_df(
        spark, [(1, "a b c"), (2, "a b"), (3, "AA BB CC DD"), (4, None)]
    )
    scores = {
        row["doc_id"]: (row["score"], row["predicted"])
        for row in listed(score_quality(docs_df, model))
    }
    for doc_id, log_odds, predicted in [
        (1, 2.5, 1),
        (2, -0.5, 1),
        (3, -1, 0),
        (4, -0.5, 1),
    ]:
        assert scores[doc_id] == (
            pytest.approx(1 / (1 + math.exp(-log_odds))),
            predicted,
        )
    assert "+3.00 if words > 2 and upper_share <= 0.5" in str(model)
    assert (
        filter_by_quality(docs_df, model)
        ._jdf.queryExecution()
        .executedPlan()
        .toString()
        .count("by_blocks(")
        == 1
    )


def test_capped_training_sample_yields_small_model_that_classifies_unseen_texts(spark):
    labels = [(doc_id, int(doc_id % 5 < 2)) for doc_id in range(100)]
    edge_case_labels = [labels[0], (None, 1), (1, None), (2, 7), (999, 0)]
    model = fit_rules(
        make_documents_df(spark, RECORDS + RECORDS[:9]),
        make_labels_df(spark, labels + edge_case_labels),
        max_training_rows=80,
    )
    assert model == fit_rules(
        make_documents_df(spark, RECORDS, partitions=1),
        make_labels_df(spark, labels),
        max_training_rows=80,
    )
    assert 0 < len(model.rules) < 30
    unseen_df = make_documents_df(spark, RECORDS[100:])
    filtered_df = filter_by_quality(unseen_df, model)
    assert filtered_df.columns == unseen_df.columns
    assert to_row_multiset(filtered_df, "doc_id") == Counter(
        (doc_id,) for doc_id in range(100, 150) if doc_id % 5 < 2
    )

    edge_case_records = with_edge_case_rows(["plain text"])
    scores = listed(score_quality(make_documents_df(spark, edge_case_records), model))
    assert Counter(row["doc_id"] for row in scores) == Counter(
        doc_id for doc_id, _ in edge_case_records
    )
    assert all(0 <= row["score"] <= 1 for row in scores)
    assert listed(score_quality(make_documents_df(spark, []), model)) == []


@pytest.mark.parametrize(
    "given, score",
    [([], 1 / 2), ([(1, 1), (2, 1)], 3 / 4), ([(1, 1), (1, 0), (2, 0)], 2 / 5)],
)
def test_uninformative_features_fall_back_to_smoothed_positive_rate(
    spark, given, score
):
    docs_df = make_documents_df(spark, [(1, "same"), (2, "same"), (3, None)])
    scores = listed(
        score_quality(docs_df, fit_rules(docs_df, make_labels_df(spark, given)))
    )
    assert [row["score"] for row in scores] == pytest.approx([score] * 3)


def test_held_out_accuracy_on_sample_data(spark):
    true_labels = dict(load_sample_documents("sf0.1", "labels", ("doc_id", "quality")))
    result = listed(queries.quality_scores(spark, data_dir("sf0.1")))
    assert all(
        row["held_out"] == (zlib.crc32(str(row["doc_id"]).encode()) % 5 == 0)
        for row in result
    )
    for label in (0, 1):
        predictions = [
            row["predicted"]
            for row in result
            if row["held_out"] and true_labels.get(row["doc_id"]) == label
        ]
        assert predictions.count(label) > 0.95 * len(predictions)
