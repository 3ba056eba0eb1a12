"""Train and score with a smoothed trigram language model of a whole corpus, stored as sharded Elias-Fano tries.

Nothing is pruned, so the model grows with the corpus and is never broadcast. Each block of documents shuffles its
distinct trigrams to the shards as packed arrays. In training, each shard sums the counts and writes its trie; in
scoring, it memory-maps the trie and returns quantised probabilities. See ``kernels.trigrams`` for the smoothing.

Text is split on ASCII whitespace, A-Z are lower-cased, and each text gets an end token. See ``vocabulary``
for how words are counted and assigned ids.
"""

import json
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotemill.llm.frames import (
    Scratch,
    cogroup_blocks,
    saved,
    group_by_partition_id,
    sum_column,
    materialize,
)
from quotemill.llm.kernels import files, trigrams
from quotemill.llm.kernels.arrays import lengths_to_offsets, row_sums
from quotemill.llm.kernels.elias_fano import Trie
from quotemill.llm.kernels.parcels import decompress, decode_payloads, encode_payloads
from quotemill.llm.kernels.text import iter_blocks
from quotemill.llm.kernels.trigrams import BOUNDARY_ID, ShardLayout, Unigrams
from quotemill.llm.vocabulary import split_into_words, with_word_ids, word_counts
from quotemill.operators.ranks import with_prefix_sum
from quotemill.session import shuffle_partitions
from quotemill.storage.folders import Folder

TOKENS_PER_SHARD = 1_000_000
_PAYLOAD_SCHEMA = "shard int, block long, parcel binary"
_SCORES_SCHEMA = (
    "doc_id long, n_tokens long, n_known long, base_score double, score double"
)


@dataclass(frozen=True)
class TrigramModel:
    """A trained model. Its folder contains ``vocabulary``, one trie per shard and ``model.json``, written last."""

    folder: str
    unigrams: Unigrams
    layout: ShardLayout

    def trie_path(self, shard: int) -> str:
        return f"{self.folder}/shard-{shard:07d}.trie"


def train(
    docs: DataFrame, folder: str, tokens_per_shard: int = TOKENS_PER_SHARD
) -> TrigramModel:
    """Train on all rows of ``docs``, including duplicates, and save to a folder that does not yet contain a model.

    A null or empty text contributes only its end token. If ``docs`` is empty, every text gets probability 1.
    Shard size does not affect the scores.
    """
    with Scratch(docs.sparkSession) as scratch:
        model, encoded = _prepare_training(docs, folder, tokens_per_shard, scratch)
        _write_tries(encoded, model, scratch, answer=False)
        return model


def load(spark: SparkSession, folder: str) -> TrigramModel:
    """Load the model that ``train`` saved to ``folder``."""
    model_folder = Folder(spark, folder)
    unigrams, layout = (
        {
            name: np.array(value, np.int64) if isinstance(value, list) else value
            for name, value in fields.items()
        }
        for fields in json.loads(model_folder.read_text("model.json"))
    )
    return TrigramModel(model_folder.path, Unigrams(**unigrams), ShardLayout(**layout))


def score(docs: DataFrame, model: TrigramModel) -> DataFrame:
    """Return ``doc_id``, ``n_tokens``, ``n_known`` (tokens seen in training) and two log10 probabilities per input row.

    Both cover the whole text: ``score`` uses the trigram model and ``base_score`` only its add-one smoothed unigrams.
    """
    with Scratch(docs.sparkSession) as scratch:
        encoded = _encode_for_scoring(docs, model, scratch)
        return _compute_scores(
            encoded, _query_tries(encoded, model, scratch), model
        ).drop("held_out")


def train_and_score(
    training: DataFrame,
    held_out: DataFrame,
    folder: str,
    tokens_per_shard: int = TOKENS_PER_SHARD,
) -> tuple[TrigramModel, DataFrame]:
    """Train on ``training`` and score both inputs, adding a ``held_out`` flag. Trigrams are shuffled only once."""
    with Scratch(training.sparkSession) as scratch:
        model, encoded = _prepare_training(training, folder, tokens_per_shard, scratch)
        encoded = encoded.union(_encode_for_scoring(held_out, model, scratch))
        return model, _compute_scores(
            encoded, _write_tries(encoded, model, scratch, answer=True), model
        )


def _prepare_training(
    docs: DataFrame, folder: str, tokens_per_shard: int, scratch: Scratch
) -> tuple[TrigramModel, DataFrame]:
    """Write the vocabulary and return the model, whose tries are not yet written, along with the encoded blocks."""
    spark = docs.sparkSession
    model_folder = Folder(docs.sparkSession, folder)
    with Scratch(spark) as local_scratch:
        tokenized = local_scratch.saved(split_into_words(docs), "words")
        unigrams = _write_vocabulary(tokenized, model_folder.path, local_scratch)
        encoded = scratch.saved(
            _encode_blocks(tokenized, model_folder.path, unigrams), "tokens"
        )
    return (
        TrigramModel(
            model_folder.path,
            unigrams,
            _plan_shard_layout(encoded, unigrams, tokens_per_shard),
        ),
        encoded,
    )


def _route_trigrams_to_shards(encoded: DataFrame, layout: ShardLayout) -> DataFrame:
    """Pack each block's distinct trigrams and counts into one payload per shard. Scoring-only blocks get counts of 0."""

    def partition_trigrams(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for block_id, tokens in _iter_token_blocks(batches):
            block = trigrams.TrigramBlock(tokens, layout)
            shards, payloads = encode_payloads(
                block.shards,
                *block.trigrams(),
                block.counts() * (block_id.as_py() >= 0),
            )
            block_ids = pa.repeat(block_id, len(shards))
            yield pa.record_batch(
                {
                    "shard": shards.astype(np.int32),
                    "block": block_ids,
                    "parcel": payloads,
                }
            )

    return encoded.select("block", "tokens").mapInArrow(
        partition_trigrams, _PAYLOAD_SCHEMA
    )


def _write_tries(
    encoded: DataFrame, model: TrigramModel, scratch: Scratch, *, answer: bool
) -> DataFrame:
    """Write the tries and model metadata. If ``answer`` is set, also query the written tries as ``_query_tries`` would."""

    def build_shard(shard: pa.Table) -> pa.Table:
        path = model.trie_path(shard["shard"][0].as_py())
        requests = shard.drop_null()
        payload_indices, *word_ids, counts = decode_payloads(requests["parcel"], 4)
        distinct = trigrams.Distinct.of(*word_ids)
        with files.created(path) as stream:
            trigrams.write_shard(
                stream,
                distinct.trigrams,
                distinct.sums(counts),
                model.unigrams,
                model.layout,
            )
        if not answer:
            return requests[:0]
        values = trigrams.lookup_trigrams(
            Trie(files.memory_map_file(path)),
            distinct.trigrams,
            model.unigrams,
            model.layout,
        )
        return requests.drop_columns("parcel").append_column(
            "parcel", encode_payloads(payload_indices, *distinct.spread(values).T)[1]
        )

    spark = encoded.sparkSession
    num_shards = model.layout.shards
    all_shards = spark.range(num_shards).selectExpr("int(id) AS shard")
    trigram_counts = _route_trigrams_to_shards(encoded, model.layout).unionByName(
        all_shards, allowMissingColumns=True
    )
    responses = scratch.saved(
        group_by_partition_id(trigram_counts, "shard", num_shards).applyInArrow(
            build_shard, _PAYLOAD_SCHEMA
        ),
        "answers",
    )
    metadata_json = json.dumps(
        [vars(model.unigrams), vars(model.layout)], default=np.ndarray.tolist
    )
    Folder(spark, model.folder).write_text("model.json", metadata_json)
    return responses


def _query_tries(
    encoded: DataFrame, model: TrigramModel, scratch: Scratch
) -> DataFrame:
    """Look up each block's trigrams, returning one payload of quantised probabilities per trigram payload."""

    def query_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trie = None
        for batch in batches:
            trie = trie or Trie(
                files.memory_map_file(model.trie_path(batch["shard"][0].as_py()))
            )
            for chunk in iter_blocks([batch], size=1 << 20, column="parcel"):
                payload_indices, *word_ids, _ = decode_payloads(chunk["parcel"], 4)
                _, payloads = encode_payloads(
                    payload_indices,
                    *trigrams.lookup_trigrams(
                        trie, word_ids, model.unigrams, model.layout
                    ).T,
                )
                yield pa.record_batch(
                    {
                        "shard": chunk["shard"],
                        "block": chunk["block"],
                        "parcel": payloads,
                    }
                )

    requests_by_shard = group_by_partition_id(
        _route_trigrams_to_shards(encoded, model.layout), "shard", model.layout.shards
    )
    return scratch.saved(
        requests_by_shard.applyInArrow(query_shard, _PAYLOAD_SCHEMA), "answers"
    )


def _compute_scores(
    encoded: DataFrame, responses: DataFrame, model: TrigramModel
) -> DataFrame:
    def score_block(block: pa.Table, block_responses: pa.Table) -> pa.Table:
        (tokens,) = decompress(block["tokens"][0].as_buffer())
        codes = [
            column.astype(np.uint8)
            for column in decode_payloads(
                block_responses.sort_by("shard")["parcel"], 3
            )[1:]
        ]
        values = trigrams.TrigramBlock(tokens, model.layout).by_token(
            np.column_stack(codes)
        )
        counts = model.unigrams.count_of(tokens)
        offsets = np.append(0, np.flatnonzero(tokens == BOUNDARY_ID) + 1)
        return pa.table(
            {
                "doc_id": block["doc_ids"][0].values,
                "n_tokens": np.diff(offsets),
                "n_known": row_sums(counts > 0, offsets),
                "base_score": row_sums(
                    np.log10(model.unigrams.probability(counts)), offsets
                ),
                "score": row_sums(
                    trigrams.log_probabilities(tokens, counts, values, model.unigrams),
                    offsets,
                ),
                "held_out": pa.repeat(block["block"][0].as_py() < 0, len(offsets) - 1),
            }
        )

    return saved(
        cogroup_blocks(
            encoded, responses, score_block, f"{_SCORES_SCHEMA}, held_out boolean"
        ),
        "scores",
    )


def _write_vocabulary(tokenized: DataFrame, folder: str, scratch: Scratch) -> Unigrams:
    """Write word ids, assigned from 1 by descending count. Only the count histogram is collected to the driver."""
    spark = tokenized.sparkSession
    words = scratch.saved(word_counts(tokenized), "counts")
    histogram = (
        words.groupBy("count")
        .agg(F.count("*").alias("size"))
        .toArrow()
        .sort_by([("count", "descending")])
    )
    first_ids = 1 + lengths_to_offsets(histogram["size"].to_numpy())
    first_id_by_count = spark.createDataFrame(
        pa.table({"count": histogram["count"], "first_id": first_ids[:-1]})
    )
    bucket = F.pmod(F.xxhash64("word"), 4 * shuffle_partitions(spark))
    ranked = with_prefix_sum(words, "rank", F.lit(1), ["count"], bucket, ["word"]).join(
        F.broadcast(first_id_by_count), "count"
    )
    materialize(
        ranked.selectExpr("word", "first_id + rank AS id"), f"{folder}/vocabulary"
    )
    counts = np.concatenate(
        ([sum_column(tokenized, F.size("doc_ids"))], histogram["count"].to_numpy(), [0])
    )
    return Unigrams(np.append(BOUNDARY_ID, first_ids), counts)


def _encode_blocks(tokenized: DataFrame, folder: str, unigrams: Unigrams) -> DataFrame:
    vocabulary = tokenized.sparkSession.read.schema("word binary, id long").parquet(
        f"{folder}/vocabulary"
    )
    return with_word_ids(tokenized, vocabulary, unigrams.unknown_id)


def _encode_for_scoring(
    docs: DataFrame, model: TrigramModel, scratch: Scratch
) -> DataFrame:
    """Encode scoring-only documents. Their block ids are negative so they cannot collide with training block ids."""
    with Scratch(docs.sparkSession) as local_scratch:
        tokenized = local_scratch.saved(
            split_into_words(docs).withColumn("block", -1 - F.col("block")), "words"
        )
        return scratch.saved(
            _encode_blocks(tokenized, model.folder, model.unigrams), "tokens"
        )


def _iter_token_blocks(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[pa.Scalar, np.ndarray]]:
    for batch in batches:
        for block_id, tokens in zip(batch["block"], batch["tokens"]):
            yield block_id, decompress(tokens.as_buffer())[0]


def _plan_shard_layout(
    encoded: DataFrame, unigrams: Unigrams, tokens_per_shard: int
) -> ShardLayout:
    """Choose the shard count and find hot bigrams that would fill a shard. Both words must be at least that frequent."""
    num_shards = max(
        unigrams.n_tokens // tokens_per_shard + 1,
        shuffle_partitions(encoded.sparkSession),
    )
    hot_threshold = unigrams.n_tokens // num_shards + 1
    num_frequent_ids = unigrams.ids_reaching(hot_threshold)

    def count_bigrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, tokens in _iter_token_blocks(batches):
            first, second, _ = trigrams.extract_trigrams(tokens)
            bigram_keys = (first * num_frequent_ids + second)[
                np.maximum(first, second) < num_frequent_ids
            ]
            yield pa.record_batch(
                list(np.unique(bigram_keys, return_counts=True)), ["pair", "count"]
            )

    bigram_counts = (
        encoded.mapInArrow(count_bigrams, "pair long, count long")
        .groupBy("pair")
        .agg(F.sum("count").alias("count"))
    )
    hot_bigrams = (
        bigram_counts.filter(F.col("count") >= hot_threshold).toArrow().sort_by("pair")
    )
    return ShardLayout(
        num_shards,
        num_frequent_ids,
        hot_bigrams["pair"].to_numpy(),
        hot_bigrams["count"].to_numpy(),
    )
