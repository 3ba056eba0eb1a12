"""Tests for the trigram language model against a dictionary-based reference with the same smoothing."""

import math
import zlib
from collections import Counter

import pytest
from pyspark.errors import AnalysisException

from quotemill.llm import language_model, queries
from quotemill.llm.kernels.trigrams import PRIOR_GROWTH, PRIOR_SCALE
from tests.llm.corpus import (
    make_documents_df,
    listed,
    generate_text,
    load_sample_documents,
    spaced_words,
    with_edge_case_rows,
)
from tests.support import data_dir

END_TOKEN = " "


class ReferenceLanguageModel:
    def __init__(self, records):
        ngrams = (ngram for _, text in records for ngram in self.grams(text))
        self.counts = Counter(
            ngram[start:] for ngram in ngrams for start in range(len(ngram))
        )
        unigram_counts = [
            count for ngram, count in self.counts.items() if len(ngram) == 1
        ]
        self.n_tokens = sum(unigram_counts)
        self.distinct = len(unigram_counts)

    @staticmethod
    def grams(text) -> list[tuple]:
        tokens = [END_TOKEN, *spaced_words(text), END_TOKEN]
        return [tuple(tokens[max(i - 2, 0) : i + 1]) for i in range(1, len(tokens))]

    def probability(self, ngram: tuple, quantize=lambda prob: prob) -> float:
        if len(ngram) == 1:
            return (self.counts[ngram] + 1) / (self.n_tokens + self.distinct + 1)
        count = self.counts[ngram]
        context_count = self.counts[ngram[:-1]]
        prior = PRIOR_SCALE * max(context_count, 1) ** PRIOR_GROWTH
        lower_order_prob = self.probability(ngram[1:], quantize)
        if len(ngram) == 2:
            return (quantize if count else float)(
                (count + prior * lower_order_prob) / (context_count + prior)
            )
        return min(
            quantize(count / (context_count + prior))
            + quantize(prior / (context_count + prior)) * lower_order_prob,
            1,
        )

    def scores(self, text) -> dict:
        def quantize_to_byte(prob: float) -> float:
            return prob and 10 ** (round(math.log10(prob) / 0.055) * 0.055)

        ngrams = self.grams(text)
        return {
            "n_tokens": len(ngrams),
            "n_known": sum(self.counts[ngram[-1:]] > 0 for ngram in ngrams),
            "base_score": sum(
                math.log10(self.probability(ngram[-1:])) for ngram in ngrams
            ),
            "score": sum(
                math.log10(self.probability(ngram, quantize_to_byte))
                for ngram in ngrams
            ),
        }


def assert_scores(
    result: list[dict], records, reference_model: ReferenceLanguageModel
) -> None:
    assert Counter(row["doc_id"] for row in result) == Counter(
        doc_id for doc_id, _ in records
    )
    texts = dict(records)
    for row in result:
        expected = reference_model.scores(texts[row["doc_id"]])
        assert {name: row[name] for name in expected} == pytest.approx(
            expected, rel=1e-9, abs=1e-9
        )


TRAINING_RECORDS = with_edge_case_rows(
    [
        f"of the {generate_text(seed, 1)} " * 3 + generate_text(seed, 40)
        for seed in range(60)
    ]
    + ["of the " * 9000]
)
HELD_OUT_RECORDS = [
    (1000, generate_text(500, 300)),
    (1001, "of the NEVER seen of the"),
    (1002, None),
    (1003, f"of the {generate_text(7, 2)}"),
]


def test_smoothed_probabilities_sum_to_one():
    reference_model = ReferenceLanguageModel(TRAINING_RECORDS[:20])
    words = [
        *(ngram[0] for ngram in reference_model.counts if len(ngram) == 1),
        "unknown",
    ]
    for context in [
        (END_TOKEN,),
        ("of", "the"),
        (END_TOKEN, "of"),
        ("never", "the"),
        ("never", "seen"),
    ]:
        assert sum(
            reference_model.probability((*context, word)) for word in words
        ) == pytest.approx(1)


@pytest.mark.parametrize("tokens_per_shard", [1_000_000, 1500])
def test_saved_model_scores_are_independent_of_sharding(
    spark, tmp_path, tokens_per_shard
):
    language_model.train(
        make_documents_df(spark, TRAINING_RECORDS), str(tmp_path), tokens_per_shard
    )
    model = language_model.load(spark, str(tmp_path))
    assert (len(model.layout.crowded_pairs) > 0) == (tokens_per_shard == 1500)
    scores_df = language_model.score(
        make_documents_df(spark, TRAINING_RECORDS + HELD_OUT_RECORDS, partitions=2),
        model,
    )
    assert_scores(
        listed(scores_df),
        TRAINING_RECORDS + HELD_OUT_RECORDS,
        ReferenceLanguageModel(TRAINING_RECORDS),
    )


@pytest.mark.parametrize(
    "training, held_out", [([], HELD_OUT_RECORDS), ([(1, None)], [])]
)
def test_handles_empty_input_and_rejects_overwrite(spark, tmp_path, training, held_out):
    _, scores_df = language_model.train_and_score(
        make_documents_df(spark, training),
        make_documents_df(spark, held_out),
        str(tmp_path),
    )
    assert_scores(
        listed(scores_df), training + held_out, ReferenceLanguageModel(training)
    )
    with pytest.raises(AnalysisException, match="already exists"):
        language_model.train(make_documents_df(spark, training), str(tmp_path))


def test_model_beats_unigram_baseline_on_held_out_sample_data(spark):
    records = load_sample_documents("sf0.01")
    held_out_ids = {
        doc_id for doc_id, _ in records if zlib.crc32(str(doc_id).encode()) % 7 == 2
    }
    reference_model = ReferenceLanguageModel(
        [record for record in records if record[0] not in held_out_ids]
    )
    result = listed(queries.language_model_scores(spark, data_dir("sf0.01")))
    assert_scores(result, records, reference_model)
    assert {row["doc_id"] for row in result if row["held_out"]} == held_out_ids
    assert {row["train_tokens"] for row in result} == {reference_model.n_tokens}
    assert (
        sum(row["score"] - row["base_score"] for row in result if row["held_out"]) > 0
    )
