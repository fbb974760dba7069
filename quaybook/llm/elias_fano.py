"""Elias-Fano encoding of sorted integers, with random access and about ``2 + log2(max_value / count)`` bits per value.

The low bits of each value are bit-packed. The high bits are unary-coded: the value at index ``i`` sets bit ``high + i``
of a bit vector, so ``select(i) - i`` recovers them. See Vigna, "Quasi-succinct indices" (2013).
"""

import struct
from bisect import bisect_left, bisect_right

import numpy as np

_HEADER_FORMAT = "<IIB"
_BLOCK_BYTES = 64

# Lookup table from each byte value to the positions of its set bits, least significant first.
_SET_BIT_POSITIONS = np.argsort(
    1 - np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], 1, bitorder="little"),
    1,
    "stable",
)


def encode(values: np.ndarray) -> bytes:
    """Encode non-decreasing uint64 values as a header, a select directory, the high bits and the low bits."""
    values, count = np.asarray(values, "<u8"), len(values)
    if (values[1:] < values[:-1]).any():
        raise ValueError("the values must ascend")
    max_value = int(values[-1]) if count else 0
    low_bits = max((max_value // max(count, 1)).bit_length() - 1, 0)
    num_blocks = -(-(count + (max_value >> low_bits)) // (8 * _BLOCK_BYTES))
    high = np.zeros((num_blocks, 8 * _BLOCK_BYTES), bool)
    high.flat[(values >> np.uint64(low_bits)).astype(np.int64) + np.arange(count)] = (
        True
    )
    popcounts = high.sum(1)
    low = np.unpackbits(values.view(np.uint8).reshape(-1, 8), 1, bitorder="little")[
        :, :low_bits
    ]
    parts = (np.cumsum(popcounts) - popcounts).astype("<u4"), *(
        np.packbits(bits, bitorder="little") for bits in (high, low)
    )
    return b"".join(
        [
            struct.pack(_HEADER_FORMAT, count, num_blocks, low_bits),
            *(part.tobytes() for part in parts),
        ]
    )


class EliasFano:
    """Zero-copy reader for the output of :func:`encode`, stored in a buffer from byte ``offset`` up to ``end``."""

    def __init__(self, buffer: bytes | memoryview, offset: int = 0):
        self._count, num_blocks, self._low_bits = struct.unpack_from(
            _HEADER_FORMAT, buffer, offset
        )
        offset += struct.calcsize(_HEADER_FORMAT)
        self._ones_before = np.frombuffer(buffer, "<u4", num_blocks, offset)
        offset += self._ones_before.nbytes
        self._high = np.frombuffer(
            buffer, np.uint8, num_blocks * _BLOCK_BYTES, offset
        ).reshape(-1, _BLOCK_BYTES)
        offset += self._high.nbytes
        self._low = np.frombuffer(
            buffer, np.uint8, -(-self._count * self._low_bits // 8), offset
        )
        self.end = offset + self._low.nbytes

    def __len__(self) -> int:
        return self._count

    def __getitem__(self, number: int) -> int:
        return int(self.take(np.array([number]))[0])

    def _select(self, ranks: np.ndarray) -> np.ndarray:
        """Locate the set bit of each rank in the high bits: its block via the directory, its byte via popcount."""
        block = np.searchsorted(self._ones_before, ranks, "right") - 1
        local_rank = ranks - self._ones_before[block]
        block_bytes = self._high[block]
        row = np.arange(len(ranks))
        popcounts = np.bitwise_count(block_bytes)
        prefix_sums = np.cumsum(popcounts, 1, dtype=np.int16)
        byte = (prefix_sums <= local_rank[:, None]).sum(1)
        local_rank -= prefix_sums[row, byte] - popcounts[row, byte]
        return (
            8 * (block * _BLOCK_BYTES + byte)
            + _SET_BIT_POSITIONS[block_bytes[row, byte], local_rank]
        )

    def take(self, indices: np.ndarray) -> np.ndarray:
        """Return the values at the given zero-based indices."""
        indices = np.asarray(indices, np.int64)
        if len(indices) and not 0 <= indices.min() <= indices.max() < self._count:
            raise IndexError(f"there are {self._count} values")
        values = (self._select(indices) - indices).astype(np.uint64) << np.uint64(
            self._low_bits
        )
        for bit in range(self._low_bits):
            bit_offset = indices * self._low_bits + bit
            values |= (self._low[bit_offset >> 3] >> (bit_offset & 7) & 1).astype(
                np.uint64
            ) << np.uint64(bit)
        return values

    def find(self, value: int) -> range:
        """Return the range of indices whose values equal ``value``."""
        return range(bisect_left(self, value), bisect_right(self, value))
