"""Predefined corpus reports. Each takes ``(spark, data_dir)`` and runs an operator over the full ``documents`` table.

``data_dir`` contains ``documents.parquet`` and, where needed, ``labels.parquet`` and ``benchmark.parquet``.
"""

import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quotemill.llm import (
    decontamination,
    language_model,
    mixing,
    quality,
    repeats,
    secret_scan,
    similarity,
    token_counts,
    token_files,
)
from quotemill.sources.scan import table_path
from quotemill.storage.scratch import scratch_folder

PARAGRAPH_END_PATTERN = re.compile(r"\n\s*")
COUNTING_TOKENIZER = "byte_bpe_50k.tiktoken"
TRAINING_TOKENIZER = "word_bpe_49k.json"
END_OF_DOCUMENT_ID = 1
SOURCE_WEIGHT_CYCLE = (1, 2, 3)


def table(spark: SparkSession, data_dir: str, name: str = "documents") -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def _in_fold(fold: int, num_folds: int) -> Column:
    """Return whether ``doc_id`` hashes to ``fold`` out of ``num_folds`` deterministic folds. False for a null id."""
    return (F.crc32(F.col("doc_id").cast("string")) % num_folds).eqNullSafe(fold)


def paragraph_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and its breakdown by paragraph."""
    return token_counts.attribute_tokens(
        table(spark, data_dir), PARAGRAPH_END_PATTERN, COUNTING_TOKENIZER
    )


def train_quality_model(docs: DataFrame, data_dir: str) -> quality.RuleEnsemble:
    """Fit the quality classifier on the quality labels, holding out one of five folds."""
    labels = table(docs.sparkSession, data_dir, "labels").filter(~_in_fold(0, 5))
    return quality.fit_rules(
        docs, labels.select("doc_id", F.col("quality").alias("label"))
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality score and prediction, and whether its label was held out from training."""
    docs = table(spark, data_dir)
    scores = quality.score_quality(docs, train_quality_model(docs, data_dir))
    return scores.select(
        "doc_id", _in_fold(0, 5).alias("held_out"), "score", "predicted"
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log10 probability under a trigram model trained with one of seven folds held out."""
    docs = table(spark, data_dir)
    is_held_out = _in_fold(2, 7)
    folder = scratch_folder(spark, "trigrams").path
    model, scores = language_model.train_and_score(
        docs.filter(~is_held_out), docs.filter(is_held_out), folder
    )
    train_tokens = F.lit(model.unigrams.n_tokens).cast("long").alias("train_tokens")
    return scores.select(
        "doc_id", "held_out", "n_tokens", "n_known", train_tokens, "base_score", "score"
    )


def compute_mix_word_counts(docs: DataFrame) -> DataFrame:
    """Count the words sampled from each document in a corpus-sized mix, with source weights cycling through 1, 2, 3."""
    sizes = mixing.compute_doc_sizes(docs)
    targets = mixing.compute_source_targets(
        sizes, mixing.assign_cyclic_weights(sizes, SOURCE_WEIGHT_CYCLE)
    )
    return mixing.count_sampled_words(
        sizes, targets, mixing.build_mix_schedule(sizes, targets)
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words sampled from each document, along with its source's size and target."""
    return compute_mix_word_counts(table(spark, data_dir)).select(
        "doc_id", "size", "source_size", "target", "taken", "source"
    )


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's credentials as ``kind:start:end``, using ``doc_id`` as repository and ``source`` as owner."""

    def format_spans(spans: Column) -> Column:
        formatted = F.transform(
            spans,
            lambda span: F.concat_ws(":", span["kind"], span["start"], span["end"]),
        )
        return F.array_join(formatted, ",")

    def count_spans(field: str, value: str) -> Column:
        return (
            F.size(F.filter("spans", lambda span: span[field] == value))
            .cast("long")
            .alias(f"n_{value}")
        )

    pattern_spans = F.filter(
        "spans", lambda span: span["kind"].isin(*secret_scan.PATTERNS)
    )
    return secret_scan.find_secrets(table(spark, data_dir)).select(
        "doc_id",
        *(count_spans("kind", kind) for kind in secret_scan.PATTERNS),
        F.sha2(format_spans(pattern_spans), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
        count_spans("kind", "live"),
        count_spans("verdict", "example"),
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove repeated substrings of 200+ bytes and report each document's bytes removed and a hash of the remainder."""
    return repeats.remove_repeated_substrings(table(spark, data_dir)).selectExpr(
        "doc_id",
        "n_bytes",
        "n_bytes - length(kept) AS n_removed",
        "bigint(size(removed)) AS n_spans",
        "sha2(kept, 256) AS kept_sha256",
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate group, linking documents that share at least 80% of their 5-word shingles."""
    return similarity.find_similar_groups(table(spark, data_dir))


def write_and_read_token_ids(docs: DataFrame, folder: str | None = None) -> DataFrame:
    """Write token files, by default to a scratch folder, then read them back and summarize each document."""
    spark = docs.sparkSession
    folder = folder or scratch_folder(spark, "tokens").path
    token_files.write_token_files(docs, folder, TRAINING_TOKENIZER, END_OF_DOCUMENT_ID)
    stored_tokens = token_files.read_token_files(spark, folder)
    return stored_tokens.select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def packed_token_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the offset, length and checksum of each document in the bit-packed token files."""
    return write_and_read_token_ids(table(spark, data_dir))


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's benchmark overlap: matched word count, matched items and longest verbatim match."""
    contamination = decontamination.find_contamination(
        table(spark, data_dir), table(spark, data_dir, "benchmark")
    )
    return contamination.selectExpr(
        "doc_id",
        "n_words",
        "n_hit",
        "bigint(size(item_ids)) AS n_items",
        "sha2(array_join(item_ids, ','), 256) AS items_sha256",
        "n_hit > 0 AS contaminated",
        "coalesce(array_max(matches.length), 0L) AS longest_match",
    )
