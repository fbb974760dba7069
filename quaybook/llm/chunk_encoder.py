"""Batch encoding for byte-level tokenizers, with a cache so that each distinct chunk is encoded only once.

The byte-level split pattern has no lookbehind, and no token crosses from non-whitespace into whitespace or from a
letter into punctuation. Texts are split at those boundaries, so a text's token ids are its chunks' ids concatenated.
"""

import json
import os

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from quaybook.llm.batches import split_buffer, flatten_strings, lookup_or_append
from quaybook.llm.word_encoder import WordEncoder

MAX_CACHE_BYTES = 64 << 20
_CHUNK_BATCH_SIZE = 1_000

# The space byte and its representation in byte-level vocabularies.
_SPACE, _SPELT_SPACE = ord(" "), "Ġ"

_BLANKS, _MARKS = b" \t\n\v\f\r", b".,;:!?"
_BLANK, _MARK = 1, 2
_BYTE_CLASSES = bytes(
    _BLANK * (value in _BLANKS) + _MARK * (value in _MARKS) for value in range(256)
)
_IS_LETTER = np.array([bytes([value]).isalpha() for value in range(256)])

# The second-to-last UTF-8 byte of every non-ASCII whitespace character.
_IS_UNICODE_SPACE_PREFIX = np.isin(np.arange(256), [0x80, 0x81, 0x9A, 0xA0, 0xC2])


def _follows_non_whitespace(data: np.ndarray, positions: np.ndarray) -> np.ndarray:
    """Return a mask of the positions whose preceding character is definitely not whitespace."""
    prev_bytes = data[positions - 1]
    return (prev_bytes > _SPACE) & ~(
        (prev_bytes >= 0x80) & _IS_UNICODE_SPACE_PREFIX[data[positions - 2]]
    )


def _chunk_offsets(data: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
    """Return the start offset of each chunk in a buffer of concatenated texts, followed by the final end offset."""
    classes = np.frombuffer(data.tobytes().translate(_BYTE_CLASSES), np.uint8)
    pos = np.flatnonzero(classes[2:] != 0) + 2
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[pos] = np.where(
        classes[pos] == _BLANK,
        _follows_non_whitespace(data, pos),
        _IS_LETTER[data[pos - 1]],
    )
    is_boundary[text_offsets] = True
    return np.flatnonzero(is_boundary)


class ChunkEncoder:
    """Caching encoder for a ``tokenizers`` JSON definition. Does not add special tokens, truncate or pad."""

    def __init__(self, tokenizer_json: str, bytes_in_memory: int = MAX_CACHE_BYTES):
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._limit = bytes_in_memory
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._chunks = pa.array([], pa.large_binary())
        self._ids = pa.array([], pa.large_list(pa.uint32()))
        self._uses, vocabulary = np.zeros(0, np.int32), self._tokenizer.get_vocab(
            with_added_tokens=False
        )
        self._begins_word = np.zeros(
            max(self._tokenizer.get_vocab().values()) + 1, bool
        )
        self._begins_word[
            [
                token_id
                for token, token_id in vocabulary.items()
                if token.startswith(_SPELT_SPACE)
            ]
        ] = True

    @staticmethod
    def suits(tokenizer_json: str) -> bool:
        """Check that the tokenizer splits only on the byte-level pattern and no added token spans a chunk boundary."""
        config = json.loads(tokenizer_json)
        pre_tokenizer = config.get("pre_tokenizer") or {}
        uses_byte_level_regex = pre_tokenizer.get(
            "type"
        ) == "ByteLevel" and pre_tokenizer.get("use_regex", True)
        return bool(
            uses_byte_level_regex
            and not (
                pre_tokenizer["add_prefix_space"]
                or config.get("normalizer")
                or config["model"].get("dropout")
            )
            and not any(
                token["lstrip"]
                or token["rstrip"]
                or token["single_word"]
                or any(token["content"].encode().translate(_BYTE_CLASSES))
                for token in config["added_tokens"]
            )
        )

    def _ids_of(self, text: bytes) -> list[int]:
        return self._tokenizer.encode_batch_fast(
            [text.decode(errors="replace")], add_special_tokens=False
        )[0].ids

    def _encoded(self, chunks: pa.Array) -> pa.Array:
        """Return each chunk's token ids. For speed, words with a single leading space are encoded as one text."""
        data, offsets = flatten_strings(chunks)
        single_leading_space = (data[offsets[:-1]] == _SPACE) & (
            np.add.reduceat(data == _SPACE, offsets[:-1]) == 1
        )
        is_word = single_leading_space & _follows_non_whitespace(data, offsets[1:])
        ids = np.array(
            self._ids_of(flatten_strings(chunks.filter(is_word))[0].tobytes()),
            np.uint32,
        )
        word_ids = pa.LargeListArray.from_arrays(
            np.append(np.flatnonzero(self._begins_word[ids]), len(ids)), ids
        )
        other_ids = pa.array(
            map(self._ids_of, chunks.filter(~is_word).to_pylist()), word_ids.type
        )
        return pa.concat_arrays([other_ids, word_ids]).take(
            np.argsort(np.argsort(is_word, kind="stable"))
        )

    def _learn(self, chunks: pa.Array) -> None:
        # Spark runs one task per core, so the tokenizers library must not start its own threads.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        new_ids = (
            self._encoded(chunks.slice(i, _CHUNK_BATCH_SIZE))
            for i in range(0, len(chunks), _CHUNK_BATCH_SIZE)
        )
        self._chunks, self._ids = pa.concat_arrays(
            [self._chunks, chunks]
        ), pa.concat_arrays([self._ids, *new_ids])
        self._uses = np.append(self._uses, np.zeros(len(chunks), np.int32))

    def _numbers(self, chunks: pa.Array) -> np.ndarray:
        """Return the cache indices of distinct chunks, adding misses. A full cache first evicts its least used half."""
        while len(self._uses) and self._chunks.nbytes + self._ids.nbytes > self._limit:
            retained = np.argsort(-self._uses, kind="stable")[: len(self._uses) // 2]
            self._chunks, self._ids, self._uses = (
                self._chunks.take(retained),
                self._ids.take(retained),
                self._uses[retained],
            )
        cache_indices, cache_misses = lookup_or_append(self._chunks, chunks)
        self._learn(cache_misses)
        self._uses[cache_indices] += 1
        return cache_indices

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Encode non-null texts and return their concatenated token ids and per-text offsets."""
        data, text_offsets = flatten_strings(texts)
        chunk_offsets = _chunk_offsets(data, text_offsets)
        chunks = split_buffer(data, chunk_offsets).dictionary_encode()
        cache_indices = self._numbers(chunks.dictionary)
        token_ids = self._ids.take(cache_indices).take(chunks.indices)
        # The cache is copied whenever it grows, and Arrow's memory pool would otherwise retain old copies for a while.
        pa.default_memory_pool().release_unused()
        return (
            token_ids.values.to_numpy(),
            token_ids.offsets.to_numpy()[np.searchsorted(chunk_offsets, text_offsets)],
        )


def create_encoder(tokenizer_json: str) -> ChunkEncoder | WordEncoder:
    """Return the fastest encoder that supports the given ``tokenizers`` JSON definition."""
    return (
        ChunkEncoder(tokenizer_json)
        if ChunkEncoder.suits(tokenizer_json)
        else WordEncoder(tokenizer_json)
    )
