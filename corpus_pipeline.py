"""Corpus pipeline from raw documents to token files: filter, deduplicate, decontaminate, mix and encode.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` contains the labels and the benchmark. Every stage
except the last returns rows of ``docs`` with the input schema preserved. Null text is treated as empty, and
empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession

from quotemill.llm import decontamination, mixing, quality, queries, similarity
from quotemill.llm.frames import saved

TOKEN_FOLDER_CONFIG_KEY = "spark.quotemill.tokenFolder"


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by a quality model trained on the labels. Keep all rows if none are labelled."""
    return quality.filter_by_quality(docs, queries.train_quality_model(docs, sf_dir))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the row with the lowest id in each near-duplicate cluster. Rows with a null id are always kept."""
    return similarity.deduplicate_by_similarity(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that share a word 10-gram with a benchmark item, or contain a shorter item in full."""
    return decontamination.drop_contaminated(
        docs, queries.table(spark, sf_dir, "benchmark")
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample each row zero to three times to match the target source weights. Rows with no words are dropped."""
    return mixing.resample_documents(docs, queries.compute_mix_word_counts(docs))


def write_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Write all rows, including duplicates, to bit-packed token files and return a read-back result for each.

    Files are written to the folder configured by ``TOKEN_FOLDER_CONFIG_KEY``. If it is unset, they are temporary
    and last only for the lifetime of the application.
    """
    return queries.write_and_read_token_ids(
        docs, spark.conf.get(TOKEN_FOLDER_CONFIG_KEY, None)
    )


STAGES = [
    ("quality", filter_quality),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", decontaminate),
    ("mixing", mix_sources),
    ("token_files", write_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, materializing each result as Parquet in the shared folder."""
    docs = queries.table(spark, sf_dir)
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, sf_dir), name)
    return docs
