"""Compute a 32-bit hash of every word in a batch of texts, eight bytes at a time and vectorized across words."""

import numpy as np
import pyarrow as pa
import xxhash

from quaybook.llm.batches import lengths_to_offsets

_NORMALIZATION_TABLE = bytes.maketrans(b"\t\n\v\f\r", b"     ").lower()
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_LONG_WORD_BYTES = 64


def hash_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Split texts on ASCII whitespace, lowercase A-Z and hash each word. Return the hashes and per-text offsets."""
    texts = texts.cast(pa.binary()).to_pylist()
    joined = b" ".join([*texts, b" " * 8]).translate(_NORMALIZATION_TABLE)
    boundaries = np.flatnonzero(
        np.diff(np.frombuffer(joined, np.uint8) != ord(" "), prepend=False)
    )
    starts = boundaries[::2].copy()
    lengths = boundaries[1::2] - boundaries[::2]
    blocks = np.ndarray(len(joined) - 7, "<u8", joined, strides=1)
    hashes = lengths.astype(np.uint64) * _HASH_MULTIPLIER
    pending = slice(None)
    for byte_offset in range(0, _LONG_WORD_BYTES, 8):
        excess_bits = 8 * np.maximum(byte_offset + 8 - lengths[pending], 0).view(
            np.uint64
        )
        mixed = (
            hashes[pending]
            ^ blocks[starts[pending] + byte_offset] << excess_bits >> excess_bits
        ) * _HASH_MULTIPLIER
        hashes[pending] = mixed ^ mixed >> np.uint64(32)
        pending = (
            pending[lengths[pending] > byte_offset + 8]
            if byte_offset
            else np.flatnonzero(lengths > 8)
        )
    for i in pending:
        hashes[i] = xxhash.xxh3_64_intdigest(joined[starts[i] : starts[i] + lengths[i]])
    offsets = np.searchsorted(
        starts, lengths_to_offsets([len(text) + 1 for text in texts])
    )
    return (hashes * _HASH_MULTIPLIER >> np.uint64(32)).astype("<u4"), offsets
