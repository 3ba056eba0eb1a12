"""Exact byte-level substring deduplication: remove every passage that occurs more than once in a corpus.

A suffix array over the whole corpus would not fit in one task. Instead, texts are split into segments by anchors,
which identical windows share. Segments with a unique anchor are filtered out, and the rest are sharded by anchor.
Each shard sorts its suffixes, computes the Burrows-Wheeler transform, and finds common prefixes by breadth-first
backward extension, stopping at the minimum length.

To avoid skew, a hot anchor, such as that of a licence line, is never sent to a single task. Its segments are
deduplicated and searched recursively with longer anchors, and finally with whole windows.
"""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotemill.llm.frames import (
    Scratch,
    content_hash,
    doc_id,
    make_block_udf,
    saved,
    group_by_partition_id,
    text_bytes_col,
    sum_column,
)
from quotemill.llm.kernels.arrays import row_indices, to_list_array, to_struct_array
from quotemill.llm.kernels.segments import Segments, find_repeated_ranges
from quotemill.llm.kernels.text import flatten_bytes, to_binary_array
from quotemill.llm.shared_keys import SharedKeys, map_with_shared_keys
from quotemill.session import shuffle_partitions

SHARD_BYTES = 8 * 1024 * 1024
_SEGMENTS_SCHEMA = (
    "key binary, start long, anchor long, crowded boolean, size long, segment binary"
)
_REMOVAL_SCHEMA = "removed array<struct<start long, end long>>, kept binary"


def remove_repeated_substrings(
    docs: DataFrame, min_length: int = 200, segments_per_anchor: int = 4096
) -> DataFrame:
    """Remove every byte covered by a window of ``min_length`` UTF-8 bytes that also occurs at another position.

    All occurrences are removed, including overlapping and same-document ones, and matches never span documents.
    Returns ``doc_id``, ``n_bytes``, ``removed`` (maximal ranges, as ``start`` and exclusive ``end``) and ``kept``,
    which is binary because a range may split a multi-byte character. ``segments_per_anchor`` is the threshold above
    which an anchor is treated as hot, and does not affect the result.

    Returns one row per input row. Ids are ignored, so duplicate rows count as repeats. A null text is treated as empty.
    """
    if min_length < 1:
        raise ValueError(f"min_length must be positive, not {min_length}")
    texts = docs.select(
        doc_id(), content_hash(text_bytes_col()).alias("key"), text_bytes_col()
    )
    anchor_lengths = [-(-min_length * eighths // 8) for eighths in (3, 7, 8, 8)]
    with Scratch(docs.sparkSession) as scratch:
        covered_ranges = _find_covered_ranges(
            texts.select("key", "text"),
            min_length,
            anchor_lengths,
            segments_per_anchor,
            scratch,
        )
        ranges_by_key = saved(
            covered_ranges.groupBy("key").agg(
                F.collect_set(F.struct("start", "end")).alias("ranges")
            ),
            "repeats",
        )
    removal_result = make_block_udf(_remove_ranges, _REMOVAL_SCHEMA)(
        "text", F.coalesce("ranges", F.array())
    )
    joined = texts.join(ranges_by_key.hint("shuffle_hash"), "key", "left")
    return joined.select(
        "doc_id",
        F.length("text").cast("long").alias("n_bytes"),
        removal_result.alias("cut"),
    ).select("doc_id", "n_bytes", "cut.*")


def _find_covered_ranges(
    texts: DataFrame,
    window: int,
    anchor_lengths: Sequence[int],
    hot_threshold: int,
    scratch: Scratch,
) -> DataFrame:
    """Return ``key``, ``start`` and ``end`` of the ranges in ``texts`` covered by repeated windows. Ranges may overlap."""
    anchor_length, *remaining_lengths = anchor_lengths
    with Scratch(texts.sparkSession) as local_scratch:
        segments = _find_candidate_segments(
            texts,
            window,
            anchor_length,
            hot_threshold if remaining_lengths else np.inf,
            local_scratch,
        )
        segments = scratch.saved(segments, "segments")

    def search_shard(shard: pa.Table) -> pa.Table:
        shard = shard.sort_by("anchor")
        rows, starts, ends = find_repeated_ranges(
            shard["segment"].combine_chunks(), shard["anchor"].to_numpy(), window
        )
        segment_starts = shard["start"].to_numpy()[rows]
        return pa.table(
            {
                "key": shard["key"].take(rows),
                "start": segment_starts + starts,
                "end": segment_starts + ends,
            }
        )

    regular_segments = segments.filter("NOT crowded")
    hot_segments = segments.filter("crowded")
    num_shards = max(
        sum_column(regular_segments, "size") // SHARD_BYTES,
        2 * shuffle_partitions(texts.sparkSession),
    )
    sharded = regular_segments.select(
        "key", "start", "anchor", "segment", F.pmod("anchor", num_shards).alias("shard")
    )
    covered_ranges = group_by_partition_id(sharded, "shard", num_shards).applyInArrow(
        search_shard, "key binary, start long, end long"
    )
    if hot_segments.isEmpty():
        return covered_ranges
    # Keep at most two copies of each segment; further copies cannot reveal any new repeats.
    capped_segments = (
        hot_segments.groupBy("segment")
        .count()
        .select(
            content_hash(F.col("segment")).alias("key"),
            F.expr("explode(array_repeat(segment, int(least(count, 2)))) AS text"),
        )
    )
    relative_ranges = (
        _find_covered_ranges(
            capped_segments, window, remaining_lengths, hot_threshold, scratch
        )
        .toDF("part", "from", "to")
        .distinct()
    )
    occurrences = hot_segments.select(
        "key", "start", content_hash(F.col("segment")).alias("part")
    ).distinct()
    return covered_ranges.union(
        occurrences.join(relative_ranges, "part").selectExpr(
            "key", "start + `from`", "start + `to`"
        )
    )


def _find_candidate_segments(
    texts: DataFrame,
    window: int,
    anchor_length: int,
    hot_threshold: float,
    scratch: Scratch,
) -> DataFrame:
    """Return the segments whose anchor occurs more than once. No other segment can contain a repeated window."""

    def extract_anchors(block: pa.RecordBatch) -> np.ndarray:
        return Segments.of(block["text"], window, anchor_length).anchor

    def extract_candidates(block: pa.RecordBatch, shared_keys: SharedKeys) -> pa.Table:
        segments = Segments.of(block["text"], window, anchor_length)
        counts = shared_keys.count_of(segments.anchor)
        candidate_indices = np.flatnonzero((counts > 1) | segments.may_repeat_itself)
        text_indices = segments.text[candidate_indices]
        starts = segments.start[candidate_indices]
        sizes = segments.length[candidate_indices]
        data, offsets = flatten_bytes(block["text"])
        raw_bytes = data.tobytes()
        spans = zip((offsets[text_indices] + starts).tolist(), sizes.tolist())
        return pa.table(
            {
                "key": block["key"].take(text_indices),
                "start": starts,
                "anchor": segments.anchor[candidate_indices].view(np.int64),
                "crowded": counts[candidate_indices] > hot_threshold,
                "size": sizes,
                "segment": pa.array(
                    (raw_bytes[offset : offset + size] for offset, size in spans),
                    pa.binary(),
                    size=len(candidate_indices),
                ),
            }
        )

    return map_with_shared_keys(
        texts,
        extract_anchors,
        (window - anchor_length + 2) / 2,
        extract_candidates,
        _SEGMENTS_SCHEMA,
        scratch,
    )


def _remove_ranges(texts: pa.Array, ranges: pa.ListArray) -> pa.StructArray:
    """Merge each text's adjacent or overlapping ranges and remove them from the text."""
    data, offsets = flatten_bytes(texts)
    text_indices = row_indices(ranges.value_lengths().to_numpy())
    starts, ends = (
        np.sort(offsets[text_indices] + bound.to_numpy())
        for bound in ranges.flatten().flatten()
    )
    is_boundary = np.ones(len(text_indices) + 1, bool)
    is_boundary[1:-1] = (starts[1:] > ends[:-1]) | (
        text_indices[1:] != text_indices[:-1]
    )
    text_indices, starts, ends = (
        text_indices[is_boundary[:-1]],
        starts[is_boundary[:-1]],
        ends[is_boundary[1:]],
    )

    run_lengths = np.diff(
        np.concatenate(([0], np.column_stack((starts, ends)).ravel(), [len(data)]))
    )
    kept_bytes = data[np.repeat(np.arange(len(run_lengths)) % 2 == 0, run_lengths)]
    range_offsets = np.searchsorted(text_indices, np.arange(len(offsets)))
    removed_before = np.append(0, np.cumsum(ends - starts))[range_offsets]
    removed_ranges = to_struct_array(
        start=starts - offsets[text_indices], end=ends - offsets[text_indices]
    )
    return to_struct_array(
        removed=to_list_array(removed_ranges, range_offsets),
        kept=to_binary_array(kept_bytes, offsets - removed_before),
    )
