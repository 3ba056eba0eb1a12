"""Pack many small records into one binary payload, so shuffles move arrays instead of one row per record.

As the corpus grows, each block writes to more destinations and sends fewer records to each. Only large payloads
are therefore compressed individually, and are flagged by an odd byte length. Small payloads hold uncompressed
64-bit records and are processed in bulk.
"""

import io

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard

from quotemill.llm.kernels.arrays import (
    bit_length,
    lengths_to_offsets,
    row_indices,
    concat_ranges,
    run_start_mask,
)
from quotemill.llm.kernels.text import flatten_bytes, to_binary_array

_MIN_COMPRESSION_SIZE = 128


def compress(*columns: np.ndarray) -> bytes:
    """Compress equal-length integer columns, splitting them into byte planes to improve the compression ratio."""
    stream = io.BytesIO()
    stream.write(len(columns[0]).to_bytes(8, "little"))
    for column in columns:
        unsigned = np.ascontiguousarray(column, "<i8").view("<u8")
        width = (bit_length(unsigned) + 7) // 8
        stream.write(bytes([width]))
        stream.writelines(
            unsigned.view(np.uint8)[plane :: unsigned.itemsize].copy()
            for plane in range(width)
        )
    return zstandard.compress(stream.getbuffer(), 1)


def decompress(compressed: bytes) -> list[np.ndarray]:
    """Decompress the output of ``compress`` into signed 64-bit integer columns."""
    stream = io.BytesIO(zstandard.decompress(compressed))
    num_rows = int.from_bytes(stream.read(8), "little")
    columns = []
    while width := stream.read(1):
        planes = np.zeros((num_rows, 8), np.uint8)
        for plane in range(width[0]):
            planes[:, plane] = np.frombuffer(stream.read(num_rows), np.uint8)
        columns.append(planes.view("<i8").ravel())
    return columns


def encode_payloads(
    destinations: np.ndarray, *columns: np.ndarray
) -> tuple[np.ndarray, pa.Array]:
    """Encode each run of records with the same destination as one payload. Returns (destinations, payloads)."""
    starts = np.flatnonzero(run_start_mask(destinations))
    sizes = np.diff(starts, append=len(destinations))
    is_large = sizes >= _MIN_COMPRESSION_SIZE
    in_small_payload = np.repeat(~is_large, sizes)
    records = np.column_stack(
        [column[in_small_payload].astype("<i8") for column in columns]
    )
    uncompressed = to_binary_array(
        records.tobytes(), lengths_to_offsets(sizes * ~is_large) * 8 * len(columns)
    )
    large_runs = zip(starts[is_large], sizes[is_large])
    compressed = (
        compress(*(column[start : start + size] for column in columns))
        for start, size in large_runs
    )
    padded = pa.array(
        [payload + bytes(1 - len(payload) % 2) for payload in compressed], pa.binary()
    )
    return destinations[starts], pc.replace_with_mask(
        uncompressed, pa.array(is_large), padded
    )


def decode_payloads(
    payloads: pa.Array | pa.ChunkedArray, num_columns: int
) -> list[np.ndarray]:
    """Decode payloads into ``num_columns`` record columns, preceded by a column with each record's payload index."""
    payloads = (
        payloads.combine_chunks() if isinstance(payloads, pa.ChunkedArray) else payloads
    )
    lengths = pc.binary_length(payloads).to_numpy()
    is_large = lengths % 2 == 1
    sizes = lengths // (8 * num_columns)
    decompressed = [
        decompress(payload.as_buffer()) for payload in payloads.filter(is_large)
    ]
    sizes[is_large] = [len(columns[0]) for columns in decompressed]
    offsets = lengths_to_offsets(sizes)
    records = np.empty((num_columns, offsets[-1]), np.int64)
    uncompressed = np.frombuffer(
        flatten_bytes(payloads.filter(~is_large))[0], "<i8"
    ).reshape(-1, num_columns)
    records[:, concat_ranges(offsets[:-1][~is_large], sizes[~is_large])] = (
        uncompressed.T
    )
    for start, end in zip(offsets[:-1][is_large][::-1], offsets[1:][is_large][::-1]):
        records[:, start:end] = decompressed.pop()
    return [row_indices(sizes), *records]


def serialize_batch(batch: pa.RecordBatch) -> bytes:
    sink = pa.BufferOutputStream()
    options = pa.ipc.IpcWriteOptions(compression="zstd", use_threads=False)
    with pa.ipc.new_stream(sink, batch.schema, options=options) as writer:
        writer.write_batch(batch)
    return sink.getvalue().to_pybytes()


def deserialize_batch(payload: pa.BinaryScalar) -> pa.RecordBatch:
    return pa.ipc.open_stream(
        payload.as_buffer(), options=pa.ipc.IpcReadOptions(use_threads=False)
    ).read_next_batch()
