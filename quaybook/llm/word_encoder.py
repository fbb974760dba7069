"""Encode batches of texts with a tokenizer that discards whitespace, caching token ids so each word is encoded once."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from quaybook.llm.batches import lengths_to_offsets, lookup_or_append, concat_ranges

MAX_CACHED_WORDS = 1_000_000
_IDS_PER_WORD = 8
_WORD_BATCH_SIZE = 2_000


class WordEncoder:
    """Encodes texts with the ``tokenizers`` JSON ``definition``, without adding special tokens, truncating or padding.

    If the tokenizer discards whitespace, a text's token ids are the concatenated ids of its words, which are cached per
    word. Other tokenizers fall back to encoding whole texts.
    """

    def __init__(self, definition: str, words_in_memory: int = MAX_CACHED_WORDS):
        self._tokenizer = Tokenizer.from_str(definition)
        self._limit = words_in_memory
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        sample_words = ["One", "1", "word,", "one"]
        whole_text_ids = [
            self._ids(f"{sep}{sep.join(sample_words)}{sep}")
            for sep in (" ", " \t\n\v\f\r ")
        ]
        added_tokens = [
            token.content
            for token in self._tokenizer.get_added_tokens_decoder().values()
        ]
        per_word_ids = [
            token_id for word in sample_words for token_id in self._ids(word)
        ]
        self._by_word = all(ids == per_word_ids for ids in whole_text_ids) and all(
            token.split() == [token] for token in added_tokens
        )
        self._words = pa.array([], pa.string())
        self._lengths = np.zeros(0, np.int32)
        self._word_ids = np.zeros(0, np.uint32)
        self._uses = np.zeros(0, np.int64)

    def _ids(self, text: str) -> list[int]:
        return self._tokenizer.encode(text, add_special_tokens=False).ids

    def _learn(self, words: pa.Array) -> None:
        ids, lengths = [self._word_ids], [self._lengths]
        for start in range(len(self._words), len(words), _WORD_BATCH_SIZE):
            new_words = _decode_utf8(words.slice(start, _WORD_BATCH_SIZE))
            encoding = self._tokenizer.encode(
                new_words, is_pretokenized=True, add_special_tokens=False
            )
            ids.append(np.array(encoding.ids, np.uint32))
            lengths.append(
                np.bincount(
                    np.array(encoding.word_ids, np.int64), minlength=len(new_words)
                ).astype(np.int32)
            )
        self._words, self._word_ids, self._lengths = (
            words,
            np.concatenate(ids),
            np.concatenate(lengths),
        )

    def _forget_rare_words(self) -> None:
        """Evict the least frequently used words until the cache is within half of its word and token id limits."""
        retained = np.argsort(-self._uses, kind="stable")[: self._limit // 2]
        retained = retained[
            np.cumsum(self._lengths[retained]) <= self._limit * _IDS_PER_WORD // 2
        ]
        self._word_ids = self._word_ids[
            concat_ranges(
                lengths_to_offsets(self._lengths)[retained], self._lengths[retained]
            )
        ]
        self._words, self._lengths, self._uses = (
            self._words.take(retained),
            self._lengths[retained],
            self._uses[retained],
        )

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of ``texts`` and the offsets of each text. Texts must be non-null."""
        if not self._by_word:
            ids = [np.array(self._ids(text), np.uint32) for text in _decode_utf8(texts)]
            return np.concatenate(ids), lengths_to_offsets([*map(len, ids)])
        if (
            len(self._words) > self._limit
            or len(self._word_ids) > self._limit * _IDS_PER_WORD
        ):
            self._forget_rare_words()
        word_lists = pc.ascii_split_whitespace(texts.cast(pa.string()))
        words = word_lists.flatten().dictionary_encode()
        dictionary_to_cache, new_words = lookup_or_append(self._words, words.dictionary)
        cache_indices = dictionary_to_cache[words.indices.to_numpy()]
        self._learn(pa.concat_arrays([self._words, new_words]))
        use_counts = np.bincount(cache_indices, minlength=len(self._words))
        use_counts[: len(self._uses)] += self._uses
        self._uses, lengths = use_counts, self._lengths[cache_indices]
        ids = self._word_ids[
            concat_ranges(lengths_to_offsets(self._lengths)[cache_indices], lengths)
        ]
        return (
            ids,
            lengths_to_offsets(lengths)[
                lengths_to_offsets(word_lists.value_lengths().to_numpy())
            ],
        )


def _decode_utf8(texts: pa.Array) -> list[str]:
    return [
        text.decode(errors="replace")
        for text in texts.cast(pa.binary()).to_numpy(zero_copy_only=False)
    ]
