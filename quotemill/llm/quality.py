"""An interpretable quality classifier: a small ensemble of weighted rules over text statistics.

Boosted trees generate candidate conjunctive rules, a lasso logistic regression selects and weights a few of them,
and those are compiled into one column expression. Scoring is a single scan without a shuffle.
"""

import math
import operator
import string
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quotemill.llm.frames import doc_id, make_block_udf, text_bytes_col
from quotemill.llm.kernels import rules as fitting
from quotemill.llm.kernels.arrays import (
    row_indices,
    dense_rank_pairs,
    row_sums,
    to_struct_array,
)
from quotemill.llm.kernels.text import (
    WHITESPACE_SPLIT_TABLE,
    Words,
    flatten_bytes,
    bytes_isin,
)

DEFAULT_THRESHOLD = 0.3

# Byte classes, keyed by the name of the statistic that measures their fraction of a text.
_BYTE_CLASSES = {
    "upper_share": string.ascii_uppercase.encode(),
    "digit_share": string.digits.encode(),
    "space_share": string.whitespace.encode(),
    "stop_share": b".,;:?",
    "symbol_share": string.punctuation.encode().translate(None, b".,;:?"),
    "non_ascii_share": bytes(range(128, 256)),
}
STATISTICS = (
    *_BYTE_CLASSES,
    "words",
    "bytes_per_word",
    "words_per_line",
    "distinct_word_share",
    "top_word_share",
    "repeated_pair_share",
)


def text_statistics() -> Column:
    """Return a struct column of ``STATISTICS`` computed over the full ``text``. All are 0 for a null or empty text."""
    return make_block_udf(
        _compute_statistics, ", ".join(f"{name} double" for name in STATISTICS)
    )(text_bytes_col())


def _compute_statistics(texts: pa.Array) -> pa.StructArray:
    data, offsets = flatten_bytes(texts)
    raw_bytes = data.tobytes()
    sizes = np.diff(offsets)

    def count_bytes(byte_class: bytes) -> np.ndarray:
        return row_sums(bytes_isin(raw_bytes, byte_class), offsets)

    words = Words.of(texts, WHITESPACE_SPLIT_TABLE)
    text_indices = row_indices(words.lengths)
    inverse_word_counts = 1 / np.maximum(words.lengths, 1)
    term_ids, term_positions = dense_rank_pairs(text_indices, words.codes)
    max_term_counts = np.zeros(len(texts), np.int64)
    np.maximum.at(max_term_counts, text_indices[term_positions], np.bincount(term_ids))
    bigram_starts = np.flatnonzero(text_indices[1:] == text_indices[:-1])
    _, bigram_positions = dense_rank_pairs(
        term_ids[bigram_starts], words.codes[bigram_starts + 1]
    )
    distinct_bigram_counts = np.bincount(
        text_indices[bigram_starts[bigram_positions]], minlength=len(texts)
    )
    return to_struct_array(
        **{
            name: count_bytes(byte_class) / np.maximum(sizes, 1)
            for name, byte_class in _BYTE_CLASSES.items()
        },
        words=words.lengths.astype(np.float64),
        bytes_per_word=sizes * inverse_word_counts,
        words_per_line=words.lengths / (count_bytes(b"\n") + 1),
        distinct_word_share=np.bincount(
            text_indices[term_positions], minlength=len(texts)
        )
        * inverse_word_counts,
        top_word_share=max_term_counts * inverse_word_counts,
        repeated_pair_share=(np.maximum(words.lengths - 1, 0) - distinct_bigram_counts)
        * inverse_word_counts,
    )


@dataclass(frozen=True)
class Rule:
    """A rule that adds ``weight`` to the log odds if all its (statistic, threshold, is_above) conditions hold."""

    conditions: tuple[tuple[str, float, bool], ...]
    weight: float

    def contribution(self, statistics: Column) -> Column:
        predicates = [
            statistics[name] > threshold if is_above else statistics[name] <= threshold
            for name, threshold, is_above in self.conditions
        ]
        return F.when(reduce(operator.and_, predicates), self.weight).otherwise(0.0)

    def __str__(self) -> str:
        predicates = (
            f"{name} {'>' if is_above else '<='} {threshold:.4g}"
            for name, threshold, is_above in self.conditions
        )
        return f"{self.weight:+.2f} if {' and '.join(predicates)}"


@dataclass(frozen=True)
class RuleEnsemble:
    """A fitted classifier. Printing it lists the rules."""

    intercept: float
    rules: tuple[Rule, ...] = ()

    def score(self) -> Column:
        """Return the probability that a row is high quality, based only on its ``text`` column."""
        statistics = text_statistics()
        terms = [
            F.lit(self.intercept),
            *(rule.contribution(statistics) for rule in self.rules),
        ]
        return 1 / (1 + F.exp(-reduce(operator.add, terms)))

    def __str__(self) -> str:
        return "\n".join([f"{self.intercept:+.2f} always", *map(str, self.rules)])


def fit_rules(
    docs: DataFrame,
    labels: DataFrame,
    max_training_rows: int = 20_000,
    num_trees: int = 40,
    max_depth: int = 3,
    l1_penalty: float = 0.001,
    seed: int = 0,
) -> RuleEnsemble:
    """Fit a rule ensemble to ``labels`` (``doc_id``, ``label``), where 1 is high quality and 0 is low quality.

    At most ``max_training_rows`` labelled documents are sampled, by smallest id hash, which bounds the data that
    is broadcast and collected. Other label values and null or unmatched ids are ignored, and duplicate rows count
    once; a document with both labels counts in both classes. If either class is missing there are no rules, and
    every text scores the add-one smoothed positive rate, which is 0.5 when there are no labels at all.
    """
    sample_key = F.xxhash64("doc_id", F.lit(seed))
    valid_labels = (
        labels.filter(F.col("label").isin(0, 1))
        .select(doc_id(), F.col("label").cast("int"))
        .dropna()
        .distinct()
    )
    sampled_labels = (
        valid_labels.join(docs.select(doc_id()), "doc_id", "left_semi")
        .orderBy(sample_key, "label")
        .limit(max_training_rows)
    )
    sample = (
        docs.select(doc_id(), "text")
        .join(F.broadcast(sampled_labels), "doc_id")
        .select("doc_id", "label", text_statistics().alias("statistics"))
        .select("doc_id", "label", "statistics.*")
        .distinct()
        .orderBy(sample_key, "label", *STATISTICS)
        .limit(max_training_rows)
        .toArrow()
    )
    targets = sample["label"].to_numpy()
    features = np.column_stack([sample[name].to_numpy() for name in STATISTICS])
    paths = (
        fitting.extract_tree_paths(features, targets, num_trees, max_depth, seed)
        if 0 < targets.sum() < len(targets)
        else []
    )
    if not paths:
        return RuleEnsemble(
            math.log((targets.sum() + 1) / (len(targets) - targets.sum() + 1))
        )
    rule_matrix = np.column_stack(
        [fitting.evaluate_path(path, features) for path in paths]
    )
    intercept, weights = fitting.fit_lasso_logistic(rule_matrix, targets, l1_penalty)
    rules = [
        Rule(
            tuple(
                (STATISTICS[feature], threshold, is_above)
                for feature, threshold, is_above in path
            ),
            float(weight),
        )
        for path, weight in zip(paths, weights)
        if weight
    ]
    return RuleEnsemble(
        intercept, tuple(sorted(rules, key=lambda rule: -abs(rule.weight)))
    )


def score_quality(
    docs: DataFrame, model: RuleEnsemble, threshold: float = DEFAULT_THRESHOLD
) -> DataFrame:
    """Return ``doc_id``, ``score`` (0 to 1) and ``predicted`` (1 if the score is at least ``threshold``, else 0).

    Every row is scored independently on its full text, including duplicates and rows with a null id. A null text
    is scored as an empty one.
    """
    scores = docs.select(doc_id(), model.score().alias("score"))
    return scores.withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def filter_by_quality(
    docs: DataFrame, model: RuleEnsemble, threshold: float = DEFAULT_THRESHOLD
) -> DataFrame:
    """Return the rows that ``score_quality`` predicts to be high quality, keeping all columns."""
    return docs.filter(model.score() >= threshold)
