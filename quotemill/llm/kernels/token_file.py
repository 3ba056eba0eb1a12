"""Binary file format for token ids. All numbers except the token ids are little-endian 64-bit integers.

blocks           whole documents, bit-packed at ``width`` bits per token id; every block is byte-aligned
block_bytes      byte offset of each block, followed by the end offset of the last block
block_starts     token offset of each block, followed by the total token count
document_starts  token offset of each document, followed by the total token count
doc_ids          one id per document
has_id           one validity byte per document: 0 if its id is null
trailer          width, number of blocks, number of documents, and the magic bytes "QMTOKEN1"
"""

import struct
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa

from quotemill.llm.kernels import bits
from quotemill.llm.kernels.arrays import lengths_to_offsets

_TRAILER_FORMAT = "<3q8s"
_TRAILER_BYTES = struct.calcsize(_TRAILER_FORMAT)
_MAGIC = b"QMTOKEN1"


class TokenFileWriter:
    """Streams blocks to a token file. Only the footer tables are kept in memory."""

    def __init__(self, stream, bit_width: int):
        self._stream, self._width = stream, bit_width
        self._block_bytes: list[int] = []
        self._lengths: list[np.ndarray] = []
        self._doc_ids: list[pa.Array] = []
        self.n_documents = self.n_tokens = 0

    def add_block(
        self, doc_ids: pa.Array, token_ids: np.ndarray, lengths: np.ndarray
    ) -> None:
        packed = bits.pack_bits(token_ids, self._width)
        self._stream.write(packed)
        self._block_bytes.append(len(packed))
        self._lengths.append(lengths)
        # Copy the ids, because a slice would keep its entire batch of texts in memory.
        self._doc_ids.append(pa.concat_arrays([doc_ids]))
        self.n_documents += len(lengths)
        self.n_tokens += len(token_ids)

    def finish(self) -> None:
        doc_ids = pa.concat_arrays(self._doc_ids)
        for sizes in (
            self._block_bytes,
            [lengths.sum() for lengths in self._lengths],
            np.concatenate(self._lengths),
        ):
            self._stream.write(lengths_to_offsets(sizes).astype("<i8").tobytes())
        self._stream.write(doc_ids.fill_null(0).to_numpy().astype("<i8").tobytes())
        self._stream.write(doc_ids.is_valid().to_numpy(zero_copy_only=False).tobytes())
        self._stream.write(
            struct.pack(
                _TRAILER_FORMAT,
                self._width,
                len(self._block_bytes),
                self.n_documents,
                _MAGIC,
            )
        )


class TokenFile:
    """Random-access reader over a token file buffer, such as a memory map. Does not require a Spark session."""

    def __init__(self, content):
        self._bytes = np.frombuffer(content, np.uint8)
        if (
            len(self._bytes) < _TRAILER_BYTES
            or self._bytes[-len(_MAGIC) :].tobytes() != _MAGIC
        ):
            raise ValueError("not a whole token file")
        self.width, num_blocks, num_documents, _ = struct.unpack(
            _TRAILER_FORMAT, self._bytes[-_TRAILER_BYTES:]
        )
        table_offsets = lengths_to_offsets(
            [num_blocks + 1, num_blocks + 1, num_documents + 1, num_documents]
        )
        validity_offset = len(self._bytes) - _TRAILER_BYTES - num_documents
        tables = (
            self._bytes[validity_offset - 8 * table_offsets[-1] : validity_offset]
            .copy()
            .view("<i8")
        )
        self._block_bytes, self._block_starts, self.document_starts, doc_ids = np.split(
            tables, table_offsets[1:-1]
        )
        self.doc_ids = pa.array(
            doc_ids,
            mask=self._bytes[validity_offset : validity_offset + num_documents] == 0,
        )

    def __len__(self) -> int:
        return int(self._block_starts[-1])

    def ids(self, start: int, end: int) -> np.ndarray:
        """Return the token ids at positions ``[start, end)``, reading only the bytes that hold them."""
        if not 0 <= start <= end <= len(self):
            raise IndexError(f"the file has no ids from {start} to {end}")
        chunks = [np.empty(0, "<u4")]
        first_block = np.searchsorted(self._block_starts, start, "right") - 1
        for block in range(first_block, np.searchsorted(self._block_starts, end)):
            block_start, block_end = self._block_starts[block : block + 2]
            packed = self._bytes[
                self._block_bytes[block] : self._block_bytes[block + 1]
            ]
            positions = np.arange(
                max(start, block_start) - block_start, min(end, block_end) - block_start
            )
            chunks.append(bits.read(packed, self.width, positions).astype("<u4"))
        return np.concatenate(chunks)

    def document(self, index: int) -> np.ndarray:
        """Return the token ids of the document at the given zero-based index."""
        return self.ids(self.document_starts[index], self.document_starts[index + 1])

    def documents_by_block(self) -> Iterator[tuple[int, int]]:
        """Yield the (start, end) range of document indices for each block."""
        return pairwise(
            np.searchsorted(self.document_starts, self._block_starts).tolist()
        )
