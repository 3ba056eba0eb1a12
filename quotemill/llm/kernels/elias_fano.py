"""Elias-Fano sequences and an Elias-Fano encoded trie of word IDs (Pibiri and Venturini, 2017)."""

from collections.abc import Sequence
from functools import cached_property

import numpy as np
import pyarrow as pa

from quotemill.llm.kernels import bits
from quotemill.llm.kernels.arrays import (
    batch_binary_search,
    lengths_to_offsets,
    run_start_mask,
    to_run_ids,
)

_HEADER_BYTES = 24


class EliasFano:
    """A non-decreasing sequence encoded in about 2 + log2(max value / size) bits per value.

    The low bits are bit-packed. The high bits are unary-coded: a 1 for each value, and a 0 to terminate each
    bucket of values that share the same high bits.
    """

    def __init__(self, content):
        self.size, self._width, low_bytes = np.frombuffer(content, "<i8", 3).tolist()
        self._low, self._high = np.split(
            np.frombuffer(content, np.uint8)[_HEADER_BYTES:], [low_bytes]
        )

    @staticmethod
    def encode(values: np.ndarray) -> bytes:
        max_value = int(values[-1]) if len(values) else 0
        width = min(
            max((max_value // max(len(values), 1)).bit_length() - 1, 0), bits.MAX_WIDTH
        )
        high = np.zeros(len(values) + (max_value >> width) + 1, bool)
        high[(values >> width) + np.arange(len(values))] = True
        low = bits.pack_bits(values, width)
        return (
            np.array([len(values), width, len(low)], "<i8").tobytes()
            + low
            + np.packbits(high).tobytes()
        )

    @cached_property
    def _select(self) -> tuple[np.ndarray, np.ndarray]:
        """The select index: the start offset of each bucket and the bucket ID of each value."""
        high = np.unpackbits(self._high).view(bool)
        bucket_ends, bucket_ids = (
            (pos - np.arange(len(pos))).astype(np.int32)
            for pos in map(np.flatnonzero, (~high, high))
        )
        return np.append(np.int32(0), bucket_ends), bucket_ids

    def __getitem__(self, indices: np.ndarray) -> np.ndarray:
        return self._select[1][indices].astype(np.int64) << self._width | bits.read(
            self._low, self._width, indices
        )

    def successor(
        self,
        targets: np.ndarray,
        first: np.ndarray | int = 0,
        last: np.ndarray | None = None,
    ) -> np.ndarray:
        """Return the index of the first value >= each target, or ``size`` if there is none.

        If bounds are given, the result is clamped to ``[first, last]``.
        """
        buckets = targets >> self._width
        low = targets & ((1 << self._width) - 1)
        starts, ends = (
            self._select[0].take(buckets + offset, mode="clip").clip(first, last)
            for offset in (0, 1)
        )
        return batch_binary_search(
            starts,
            ends,
            lambda mid, search_ids: bits.read(self._low, self._width, mid)
            < low[search_ids],
        )


class Trie:
    """A trie stored level by level in a memory-mapped Arrow file. Each node has a word ID and a few uint8 values.

    A level's ``pointers`` hold the offset of each parent's first child. Its ``ids`` are made monotonic by adding a
    base to each: the last stored ID before its sibling group. Child lookup is a successor search from that base.
    """

    def __init__(self, content: pa.Buffer):
        levels = pa.ipc.open_file(content).get_batch(0)
        self._pointers = [EliasFano(level.as_buffer()) for level in levels["pointers"]]
        self._ids = [EliasFano(level.as_buffer()) for level in levels["ids"]]
        self._values = [
            np.frombuffer(level.as_buffer(), np.uint8) for level in levels["values"]
        ]

    @staticmethod
    def write(
        stream, levels: Sequence[tuple[np.ndarray, np.ndarray, np.ndarray]]
    ) -> None:
        """Serialize a trie. Each level lists its sorted nodes as (parent indices in the previous level, IDs, values)."""
        rows, num_parents = [], 1
        for parents, ids, values in levels:
            gaps = np.where(run_start_mask(parents), ids + 1, np.diff(ids, prepend=0))
            pointers = EliasFano.encode(
                lengths_to_offsets(np.bincount(parents, minlength=num_parents))
            )
            rows.append(
                {
                    "pointers": pointers,
                    "ids": EliasFano.encode(lengths_to_offsets(gaps)),
                    "values": values.tobytes(),
                }
            )
            num_parents = len(ids)
        batch = pa.RecordBatch.from_pylist(rows)
        with pa.ipc.new_file(stream, batch.schema) as writer:
            writer.write_batch(batch)

    def children(self, level: int, parents: np.ndarray, ids: np.ndarray) -> np.ndarray:
        """Return the child node for each (parent, ID) pair, or -1 if not found or the parent is -1. The root is 0."""
        pointers = self._pointers[level]
        stored_ids = self._ids[level]
        valid = np.flatnonzero(parents >= 0)
        is_run_start = run_start_mask(parents[valid])
        contexts = parents[valid.compress(is_run_start)]
        context_ids = to_run_ids(is_run_start)
        base_indices = pointers[contexts]
        last_indices = pointers[contexts + 1][context_ids]
        targets = stored_ids[base_indices][context_ids] + ids[valid] + 1
        positions = stored_ids.successor(
            targets, base_indices[context_ids] + 1, last_indices
        )
        found = np.flatnonzero(stored_ids[positions] == targets)
        nodes = np.full(len(parents), -1)
        nodes[valid[found]] = positions[found] - 1
        return nodes

    def values(
        self, level: int, nodes: np.ndarray, default: Sequence[int]
    ) -> np.ndarray:
        """Return one row of values per node, using ``default`` where the node is -1."""
        level_values = (
            self._values[level] if len(self._values[level]) else np.uint8(default)
        )
        values = level_values.reshape(-1, len(default)).take(nodes, axis=0)
        values[np.flatnonzero(nodes < 0)] = default
        return values
