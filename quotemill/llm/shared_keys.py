"""Look up, for each block of documents, which of its 64-bit keys occur more than once in the corpus.

There are nearly as many shingles and anchors as words, and most occur once, so they are not shuffled as rows.
Each block pre-aggregates its key counts and sends one packed array to each key range, which returns only the
duplicate keys. This also limits skew: a hot key found in a third of all documents costs one entry per block.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotemill.llm.frames import (
    Scratch,
    cogroup_blocks,
    group_by_partition_id,
    sum_column,
)
from quotemill.llm.kernels.arrays import find_sorted, run_start_mask
from quotemill.llm.kernels.parcels import (
    decode_payloads,
    serialize_batch,
    encode_payloads,
    deserialize_batch,
)
from quotemill.llm.kernels.text import iter_blocks
from quotemill.session import shuffle_partitions

KEYS_PER_RANGE = 1_000_000


@dataclass(frozen=True)
class SharedKeys:
    """The sorted keys of a block that occur more than once in the corpus, with their corpus-wide counts."""

    keys: np.ndarray
    counts: np.ndarray

    def count_of(self, keys: np.ndarray) -> np.ndarray:
        """Return the corpus-wide count of each of ``keys``, which must belong to this block."""
        return np.append(self.counts, 1)[find_sorted(self.keys, keys)]


def map_with_shared_keys(
    df: DataFrame,
    key_fn: Callable[[pa.RecordBatch], np.ndarray],
    bytes_per_key: float,
    map_fn: Callable[[pa.RecordBatch, SharedKeys], pa.Table],
    schema: str,
    scratch: Scratch,
) -> DataFrame:
    """Count keys across all blocks of ``df``, then apply ``map_fn`` to each block and its shared keys.

    ``df`` must have a binary ``text`` column. ``key_fn`` returns a block's uniformly distributed unsigned keys,
    about one per ``bytes_per_key`` bytes of text. The result must be materialized before ``scratch`` is closed.
    """

    def serialize_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in iter_blocks(batches):
            yield pa.record_batch(
                {"size": [block["text"].nbytes], "rows": [serialize_batch(block)]}
            )

    blocks = df.mapInArrow(serialize_blocks, "size long, rows binary").withColumn(
        "block", F.monotonically_increasing_id()
    )
    blocks = scratch.saved(blocks, "blocks")
    target_ranges = int(sum_column(blocks, "size") / bytes_per_key / KEYS_PER_RANGE)
    n_ranges = max(target_ranges, shuffle_partitions(df.sparkSession), 2)
    range_width = np.uint64((2**64 - 1) // n_ranges + 1)

    def count_block_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block_id, serialized in zip(batch["block"], batch["rows"]):
                keys, counts = np.unique(
                    key_fn(deserialize_batch(serialized)), return_counts=True
                )
                ranges, payloads = encode_payloads(
                    (keys // range_width).view(np.int64), keys, counts
                )
                yield pa.record_batch(
                    {
                        "range": ranges,
                        "block": pa.repeat(block_id, len(ranges)),
                        "parcel": payloads,
                    }
                )

    def find_shared_keys(partial_counts: pa.Table) -> pa.Table:
        source_rows, keys, counts = decode_payloads(partial_counts["parcel"], 2)
        order = np.argsort(keys)
        is_run_start = run_start_mask(keys[order])
        counts[order] = np.add.reduceat(counts[order], np.flatnonzero(is_run_start))[
            np.cumsum(is_run_start) - 1
        ]
        payload_rows, payloads = encode_payloads(
            *(column[counts > 1] for column in (source_rows, keys, counts))
        )
        return pa.table(
            {"block": partial_counts["block"].take(payload_rows), "parcel": payloads}
        )

    def map_block(block: pa.Table, shared_counts: pa.Table) -> pa.Table:
        _, keys, counts = decode_payloads(shared_counts["parcel"], 2)
        order = np.argsort(keys.view(np.uint64))
        return map_fn(
            deserialize_batch(block["rows"][0]),
            SharedKeys(keys.view(np.uint64)[order], counts[order]),
        )

    by_range = group_by_partition_id(
        blocks.mapInArrow(count_block_keys, "range long, block long, parcel binary"),
        "range",
        n_ranges,
    )
    shared_keys = scratch.saved(
        by_range.applyInArrow(find_shared_keys, "block long, parcel binary"),
        "shared-keys",
    )
    return cogroup_blocks(blocks, shared_keys, map_block, schema)
