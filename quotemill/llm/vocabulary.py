"""Count the words in a corpus and map them to ids, without loading the full vocabulary into any task.

Words are not shuffled as rows. Each block of documents stores its distinct words sorted by CRC-32, so it can
send one packed slice to each checksum range. Checksums are used only for partitioning; words are compared by value.

Words are split on ASCII whitespace, and A-Z are lowercased.
"""

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotemill.llm.frames import (
    cogroup_by_key,
    doc_id,
    cogroup_blocks,
    group_by_partition_id,
    text_bytes_col,
    sum_column,
)
from quotemill.llm.kernels.arrays import (
    invert_permutation,
    lengths_to_offsets,
    sort_with_indices,
    to_list_array,
)
from quotemill.llm.kernels.parcels import (
    compress,
    decompress,
    decode_payloads,
    serialize_batch,
    encode_payloads,
    deserialize_batch,
)
from quotemill.llm.kernels.text import (
    WHITESPACE_SPLIT_TABLE,
    Words,
    iter_blocks,
    flatten_bytes,
    to_binary_array,
)
from quotemill.llm.kernels.trigrams import BOUNDARY_ID
from quotemill.session import shuffle_partitions

BYTES_PER_RANGE = 32 * 1024 * 1024
_CHECKSUM_BITS = 32


def split_into_words(docs: DataFrame) -> DataFrame:
    """Return one row per ``block`` of documents. ``tokens`` are 1-based indices into ``words``; 0 ends a document."""

    def tokenize_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in iter_blocks(batches):
            words = Words.of(block["text"], WHITESPACE_SPLIT_TABLE)
            checksums = np.fromiter(
                map(zlib.crc32, words.vocabulary.to_numpy(zero_copy_only=False)),
                np.int64,
            )
            checksums, order = sort_with_indices(checksums)
            codes = invert_permutation(order).take(words.codes)
            block_vocab = {
                "word": words.vocabulary.take(order),
                "checksum": checksums,
                "count": np.bincount(codes),
            }
            block_vocab = pa.record_batch(block_vocab)
            yield pa.record_batch(
                {
                    "doc_ids": to_list_array(block["doc_id"], [0, len(block)]),
                    "size": [block_vocab.nbytes],
                    "words": [serialize_batch(block_vocab)],
                    "tokens": [
                        compress(np.insert(codes + 1, words.offsets[1:], BOUNDARY_ID))
                    ],
                }
            )

    schema = "doc_ids array<long>, size long, words binary, tokens binary"
    texts = docs.select(doc_id(), text_bytes_col())
    return texts.mapInArrow(tokenize_blocks, schema).withColumn(
        "block", F.monotonically_increasing_id()
    )


def word_counts(blocks: DataFrame) -> DataFrame:
    """Return each distinct ``word`` and its ``count``, given the materialized output of ``split_into_words``."""

    def sum_counts(range_words: pa.Table) -> pa.Table:
        _, words, counts = _decode_range_words(range_words)
        encoded = pc.dictionary_encode(words)
        return pa.table(
            {
                "word": encoded.dictionary,
                "count": np.bincount(encoded.indices, counts).astype(np.int64),
            }
        )

    words_by_range, n_ranges = _partition_words_by_range(blocks)
    return group_by_partition_id(words_by_range, "range", n_ranges).applyInArrow(
        sum_counts, "word binary, count long"
    )


def with_word_ids(
    blocks: DataFrame, vocabulary: DataFrame, unknown_id: int
) -> DataFrame:
    """Map the ``tokens`` of materialized ``blocks`` to ids from ``vocabulary`` (``word``, ``id``). Document ends stay 0."""

    def look_up_ids(range_words: pa.Table, range_vocab: pa.Table) -> pa.Table:
        source_rows, words, _ = _decode_range_words(range_words)
        indices = (
            pc.index_in(words, range_vocab["word"].combine_chunks())
            .fill_null(-1)
            .to_numpy()
        )
        ids = np.append(range_vocab["id"].to_numpy(), unknown_id)[indices]
        return range_words.select(["range", "block"]).append_column(
            "parcel", encode_payloads(source_rows, ids)[1]
        )

    def remap_tokens(block: pa.Table, block_word_ids: pa.Table) -> pa.Table:
        (codes,) = decompress(block["tokens"][0].as_buffer())
        ids = np.append(
            BOUNDARY_ID,
            decode_payloads(block_word_ids.sort_by("range")["parcel"], 1)[1],
        )
        return block.select(["block", "doc_ids"]).append_column(
            "tokens", [[compress(ids.take(codes))]]
        )

    words_by_range, n_ranges = _partition_words_by_range(blocks)
    vocab_by_range = vocabulary.withColumn(
        "range", F.shiftright(F.crc32("word") * n_ranges, _CHECKSUM_BITS)
    )
    word_ids = cogroup_by_key(
        words_by_range, vocab_by_range, "range", n_ranges
    ).applyInArrow(look_up_ids, "range long, block long, parcel binary")
    schema = "block long, doc_ids array<long>, tokens binary"
    return cogroup_blocks(
        blocks.select("block", "doc_ids", "tokens"), word_ids, remap_tokens, schema
    )


def _partition_words_by_range(blocks: DataFrame) -> tuple[DataFrame, int]:
    """Return a DataFrame with one row per block and checksum range, and the number of ranges.

    ``letters`` holds the concatenated bytes of the words, and ``parcel`` encodes their lengths and counts.
    """
    n_ranges = max(
        sum_column(blocks, "size") // BYTES_PER_RANGE,
        shuffle_partitions(blocks.sparkSession),
    )

    def assign_ranges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block_id, serialized in zip(batch["block"], batch["words"]):
                words = deserialize_batch(serialized)
                word_bytes, offsets = flatten_bytes(words["word"])
                range_ids = words["checksum"].to_numpy() * n_ranges >> _CHECKSUM_BITS
                ranges, payloads = encode_payloads(
                    range_ids, np.diff(offsets), words["count"].to_numpy()
                )
                yield pa.record_batch(
                    {
                        "range": ranges,
                        "block": pa.repeat(block_id, len(ranges)),
                        "letters": to_binary_array(
                            word_bytes,
                            offsets[
                                np.searchsorted(range_ids, np.append(ranges, n_ranges))
                            ],
                        ),
                        "parcel": payloads,
                    }
                )

    schema = "range long, block long, letters binary, parcel binary"
    return blocks.select("block", "words").mapInArrow(assign_ranges, schema), n_ranges


def _decode_range_words(
    range_words: pa.Table,
) -> tuple[np.ndarray, pa.Array, np.ndarray]:
    """Decode rows from ``_partition_words_by_range`` into source row indices, words and per-block counts."""
    source_rows, lengths, counts = decode_payloads(range_words["parcel"], 2)
    return (
        source_rows,
        to_binary_array(
            flatten_bytes(range_words["letters"].combine_chunks())[0],
            lengths_to_offsets(lengths),
        ),
        counts,
    )
