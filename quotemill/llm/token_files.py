"""Write and read a corpus as bit-packed token ids for use in a training loop.

The output folder contains token files (see ``kernels.token_file``) and a Parquet ``manifest`` that lists them.
The manifest is committed last, and any file it does not list is an orphan from a failed task attempt.
"""

import uuid
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotemill.llm.frames import (
    doc_id,
    broadcast_with_worker_cache,
    text_bytes_col,
    materialize,
)
from quotemill.llm.kernels import files
from quotemill.llm.kernels.text import BLOCK_BYTES, iter_blocks, to_binary_array
from quotemill.llm.kernels.token_file import TokenFile, TokenFileWriter
from quotemill.llm.kernels.tokenizing import JsonTokenizer, read_vocabulary
from quotemill.operators.ranks import with_prefix_sum
from quotemill.session import shuffle_partitions
from quotemill.storage.folders import Folder

_MANIFEST_SCHEMA = "range int, part int, file string, n_documents long, n_tokens long"


def write_token_files(
    docs: DataFrame,
    folder: str,
    tokenizer_path: str,
    eos_id: int,
    tokens_per_file: int = 1 << 26,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Tokenize each full text, append ``eos_id``, and write the tokens in ``doc_id`` order. Returns the manifest.

    Token ids use the smallest bit width that fits both the largest vocabulary id and ``eos_id``. The texts are
    range-partitioned by ``doc_id`` in a single shuffle, and each task streams its partition into files of about
    ``tokens_per_file`` tokens.

    A null or empty text is written as just ``eos_id``. Null ``doc_id`` values sort first, and rows with the same
    ``doc_id`` are all written, ordered by text hash. Empty input produces no token files. The write fails if the
    folder already has a manifest.
    """
    if not 0 <= eos_id < 1 << 32:
        raise ValueError(f"end_id must be an unsigned 32-bit integer, not {eos_id}")
    output_folder = Folder(docs.sparkSession, folder)
    output_folder.make()
    root = output_folder.path
    vocabulary = read_vocabulary(tokenizer_path)
    bit_width = max(JsonTokenizer(vocabulary).greatest_id, eos_id).bit_length()
    get_tokenizer = broadcast_with_worker_cache(
        docs.sparkSession, JsonTokenizer, vocabulary
    )

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        partition_id = TaskContext.get().partitionId()
        blocks = iter_blocks(batches, block_bytes)
        for part, first_block in enumerate(blocks):
            file_name = f"{partition_id:06d}-{part:04d}-{uuid.uuid4().hex}.tokens"
            with files.created(f"{root}/{file_name}") as stream:
                writer = TokenFileWriter(stream, bit_width)
                for block in chain([first_block], blocks):
                    ids, offsets = get_tokenizer().ids(block["text"])
                    writer.add_block(
                        block["doc_id"],
                        np.insert(ids, offsets[1:], eos_id),
                        np.diff(offsets) + 1,
                    )
                    if writer.n_tokens >= tokens_per_file:
                        break
                writer.finish()
            file_info = {
                "range": np.int32([partition_id]),
                "part": np.int32([part]),
                "file": [file_name],
            }
            yield pa.record_batch(
                {
                    **file_info,
                    "n_documents": [writer.n_documents],
                    "n_tokens": [writer.n_tokens],
                }
            )

    sort_keys = [F.col("doc_id"), F.xxhash64("text")]
    sorted_docs = (
        docs.select(doc_id(), text_bytes_col())
        .repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
    )
    return materialize(
        sorted_docs.mapInArrow(write_partition, _MANIFEST_SCHEMA), f"{root}/manifest"
    )


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per document: ``doc_id``, ``start`` (its token offset in the corpus), ``n_tokens`` and ``ids``.

    ``ids`` is a binary column of little-endian unsigned 32-bit integers and includes the end-of-sequence id.
    """
    root = Folder(spark, folder).path

    def read_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for entry in chain.from_iterable(batch.to_pylist() for batch in batches):
            token_file = TokenFile(files.memory_map_file(f"{root}/{entry['file']}"))
            for start_doc, end_doc in token_file.documents_by_block():
                starts = token_file.document_starts[start_doc : end_doc + 1]
                yield pa.record_batch(
                    {
                        "doc_id": token_file.doc_ids[start_doc:end_doc],
                        "start": entry["start"] + starts[:-1],
                        "n_tokens": np.diff(starts),
                        "ids": to_binary_array(
                            token_file.ids(starts[0], starts[-1]),
                            4 * (starts - starts[0]),
                        ),
                    }
                )

    manifest = spark.read.schema(_MANIFEST_SCHEMA).parquet(f"{root}/manifest")
    file_offsets = with_prefix_sum(
        manifest, "start", F.col("n_tokens"), [], F.col("range"), ["part"]
    )
    repartitioned = file_offsets.select("file", "start").repartition(
        shuffle_partitions(spark)
    )
    return repartitioned.mapInArrow(
        read_files, "doc_id long, start long, n_tokens long, ids binary"
    )
