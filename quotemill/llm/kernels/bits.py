"""Bit packing for fixed-width integers, least significant bit first with no padding between values."""

import numpy as np

MAX_WIDTH = 57
_CHUNK_SIZE = 1 << 16
_PADDING = bytes(8)


def pack_bits(values: np.ndarray, width: int) -> bytes:
    """Pack the low ``width`` bits of each value. Appends 8 zero bytes so one 64-bit load can read any value."""
    if not 0 <= width <= MAX_WIDTH:
        raise ValueError(f"width must be from 0 to {MAX_WIDTH}, not {width}")
    chunks = []
    for start in range(0, len(values), _CHUNK_SIZE):
        value_bytes = (
            values[start : start + _CHUNK_SIZE]
            .astype("<u8")
            .view(np.uint8)
            .reshape(-1, 8)
        )
        value_bits = np.unpackbits(value_bytes, axis=1, count=width, bitorder="little")
        chunks.append(np.packbits(value_bits, bitorder="little").tobytes())
    return b"".join([*chunks, _PADDING])


def read(packed, width: int, indices: np.ndarray) -> np.ndarray:
    """Read the values at ``indices`` from a packed buffer without copying the buffer."""
    uint64_view = np.ndarray(len(packed) - 7, "<u8", packed, strides=(1,))
    bit_offsets = indices * width
    return (uint64_view[bit_offsets >> 3] >> (bit_offsets & 7).view(np.uint64)).view(
        np.int64
    ) & ((1 << width) - 1)
