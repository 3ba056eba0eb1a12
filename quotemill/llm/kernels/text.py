"""Represent blocks of texts as flat byte buffers and dictionary-encode their words."""

import string
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from quotemill.llm.kernels.arrays import lengths_to_offsets, run_start_mask

BLOCK_BYTES = 4 * 1024 * 1024
_SPACE = ord(" ")


def _build_translation_table(separators: Iterable[int], lower_case: bool) -> bytes:
    """Build a translation table that maps every separator to a space."""
    separators = set(separators)
    table = bytes(_SPACE if byte in separators else byte for byte in range(256))
    return table.lower() if lower_case else table


# Translation tables for splitting text into words. Only A-Z are ever lowercased, and all separators are ASCII.
WHITESPACE_SPLIT_TABLE = _build_translation_table(
    string.whitespace.encode(), lower_case=True
)
CASED_WHITESPACE_SPLIT_TABLE = _build_translation_table(
    string.whitespace.encode(), lower_case=False
)
PUNCTUATION_SPLIT_TABLE = _build_translation_table(
    (byte for byte in range(128) if not chr(byte).isalnum()), lower_case=True
)


def bytes_isin(data: bytes, members: bytes) -> np.ndarray:
    """Return a mask of the bytes in ``data`` that are in ``members``."""
    return np.frombuffer(
        data.translate(bytes(byte in members for byte in range(256))), bool
    )


def flatten_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes and the offsets of an Arrow array of non-null texts."""
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(data, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from bytes and offsets. This is the inverse of ``flatten_bytes``."""
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


@dataclass(frozen=True)
class Words:
    """Dictionary-encoded words of a batch of texts: a ragged array of indices into a batch-local vocabulary."""

    vocabulary: pa.Array
    codes: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(
        cls, texts: pa.Array, split_table: bytes, split_before: bytes = b""
    ) -> "Words":
        """Split on the separators in ``split_table``, and before any ``split_before`` byte that follows an ASCII letter."""
        data, text_offsets = flatten_bytes(texts)
        normalized = data.tobytes().translate(split_table)
        in_word = np.frombuffer(normalized, np.uint8) != _SPACE
        continues_word = np.zeros(len(in_word) + 1, bool)
        continues_word[1:-1] = in_word[1:] & in_word[:-1]
        continues_word[text_offsets] = False
        if split_before:
            continues_word[1:-1] &= ~(
                bytes_isin(normalized, string.ascii_letters.encode())[:-1]
                & bytes_isin(normalized, split_before)[1:]
            )
        starts = np.flatnonzero(in_word & ~continues_word[:-1])
        inclusive_ends = np.flatnonzero(in_word & ~continues_word[1:])
        encoded = pc.dictionary_encode(
            to_binary_array(
                normalized.translate(None, b" "),
                lengths_to_offsets(inclusive_ends + 1 - starts),
            )
        )
        return cls(
            encoded.dictionary,
            encoded.indices.to_numpy().astype(np.int64),
            np.searchsorted(starts, text_offsets),
        )

    @property
    def lengths(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.offsets)

    def vocabulary_hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each distinct word. Hashes are stable across blocks."""
        return np.fromiter(
            map(
                xxhash.xxh3_64_intdigest, self.vocabulary.to_numpy(zero_copy_only=False)
            ),
            np.uint64,
        )


def iter_block_bounds(
    texts: pa.Array, size: int = BLOCK_BYTES
) -> Iterator[tuple[int, int]]:
    """Yield (start, end) row ranges holding about ``size`` bytes of text each. A single text is never split."""
    offsets = lengths_to_offsets(pc.binary_length(texts).to_numpy())
    balanced_size = offsets[-1] // (offsets[-1] // size + 1) + 1
    return pairwise(
        [
            *np.flatnonzero(run_start_mask(offsets[:-1] // balanced_size)).tolist(),
            len(texts),
        ]
    )


def iter_blocks(
    batches: Iterable[pa.RecordBatch], size: int = BLOCK_BYTES, column: str = "text"
) -> Iterator[pa.RecordBatch]:
    """Split batches by the byte size of ``column``, so that task memory does not depend on the batch size."""
    for batch in batches:
        for start, end in iter_block_bounds(batch[column], size):
            yield batch[start:end]
