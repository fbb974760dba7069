"""Task-level operations on the de Bruijn graph of a corpus: extract edges from texts and aggregate their flow.

Every word starts one n-gram. This is either the ``order`` words from that position, which form an edge, or the rest of
the text segment if that is shorter, which is an end-of-segment correction. N-grams are packed for the shuffle, with one
row per slice of texts, bucket and language.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash

from quaybook.llm.batches import (
    Batches,
    lengths_to_offsets,
    split_buffer,
    flatten_strings,
    concat_ranges,
    find_run_starts,
)

PREFIX_SCHEMA = "words int, prefix long, count long"
PACKED_NGRAM_SCHEMA = "bucket long, lang string, text binary, lengths binary, spread binary, weights binary"
FLOW_SCHEMA = "lang string, words int, phrase binary, count long"

# Segment delimiters, and delimiters that only separate words.
_PIECE_ENDS, _BLANKS = b".,;:!?\n\v\f\r", b" \t"
_NORMALIZATION_TABLE = bytes.maketrans(
    _PIECE_ENDS + _BLANKS, b"\n" * len(_PIECE_ENDS) + b" " * len(_BLANKS)
).lower()
_SPACE, _BREAK = b" \n"
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


class _TokenizedWords(NamedTuple):
    """Dictionary-encoded words of a batch of texts. For each word, ``number`` indexes the distinct space-terminated
    ``spellings``, ``length`` is the length of the n-gram that it starts, and ``lang`` indexes ``langs``.
    """

    spellings: pa.Array
    number: np.ndarray
    length: np.ndarray
    langs: pa.Array
    lang: np.ndarray


def _hash_strings(values: pa.Array) -> np.ndarray:
    texts = values.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxhash.xxh3_64_intdigest, texts), np.uint64, len(texts))


def _extend_hash(
    prefix_hash: np.ndarray, word_hash: np.ndarray | np.uint64
) -> np.ndarray:
    mixed = (prefix_hash ^ word_hash) * _HASH_MULTIPLIER
    return mixed ^ mixed >> np.uint64(32)


def _words(batch: pa.RecordBatch, order: int) -> _TokenizedWords:
    data, offsets = flatten_strings(batch["text"])
    data = np.insert(
        np.frombuffer(data.tobytes().translate(_NORMALIZATION_TABLE), np.uint8),
        offsets[1:],
        _BREAK,
    )
    segment_breaks = np.flatnonzero(data == _BREAK)
    data[segment_breaks] = _SPACE
    word_mask = data != _SPACE
    boundaries = np.flatnonzero(np.diff(word_mask, prepend=False))
    starts = boundaries[::2].copy()
    ends = boundaries[1::2]
    segment_ends = np.searchsorted(starts, segment_breaks)
    remaining = np.repeat(segment_ends, np.diff(segment_ends, prepend=0)) - np.arange(
        len(starts)
    )
    word_mask[ends] = True
    words = split_buffer(
        data[word_mask], lengths_to_offsets(ends - starts + 1)
    ).dictionary_encode()
    langs = batch["lang"].dictionary_encode()
    lang_ids = np.repeat(
        langs.indices.to_numpy(),
        np.diff(np.searchsorted(starts, offsets + np.arange(len(offsets)))),
    )
    ngram_lengths = np.minimum(remaining, order).astype(np.uint8)
    return _TokenizedWords(
        words.dictionary,
        words.indices.to_numpy(),
        ngram_lengths,
        langs.dictionary,
        lang_ids,
    )


def _ngram_columns(
    words: _TokenizedWords, positions: np.ndarray, order: int
) -> Iterator[np.ndarray]:
    """Yield the ids of the first, second, ... words of the n-grams at ``positions``, or -1 past the segment end."""
    lengths = words.length[positions]
    return (
        np.where(lengths > i, words.number.take(positions + i, mode="clip"), -1)
        for i in range(order)
    )


def _prefix_hashes(
    words: _TokenizedWords, positions: np.ndarray, order: int
) -> Iterator[np.ndarray]:
    """Yield hashes of the language and the first 1, 2, ... ``order`` words of each n-gram, used only for bucketing."""
    word_hashes = np.append(_hash_strings(words.spellings), _HASH_MULTIPLIER)
    prefix_hash = _hash_strings(words.langs)[words.lang[positions]] * _HASH_MULTIPLIER
    for word_ids in _ngram_columns(words, positions, order):
        yield (prefix_hash := _extend_hash(prefix_hash, word_hashes[word_ids]))


def probed_prefixes(
    batch: pa.RecordBatch, order: int, spacing: int
) -> Iterator[pa.RecordBatch]:
    """Yield the ``count`` of each hashed ``prefix`` in a random sample of about one in ``spacing`` n-grams."""
    words = _words(batch, order)
    positions = np.flatnonzero(
        np.random.default_rng(len(words.number)).integers(
            spacing, size=len(words.number)
        )
        == 0
    )
    for num_words, hashes in enumerate(_prefix_hashes(words, positions, order), 1):
        prefix, count = np.unique(hashes.view(np.int64), return_counts=True)
        yield pa.record_batch(
            {
                "words": np.full(len(prefix), num_words, np.int32),
                "prefix": prefix,
                "count": count,
            }
        )


def pack_ngrams(
    batch: pa.RecordBatch, order: int, hot_prefixes: pd.Index, buckets: int, salt: int
) -> pa.RecordBatch:
    """Pack the distinct n-grams of a batch with their counts, bucketed by their shortest prefix that is not a hot key.

    ``spread`` is the number of hot prefixes of an n-gram, i.e. the nodes whose flow is split across buckets. An n-gram
    that is itself a hot key is salted: its bucket depends on ``salt``.
    """
    words = _words(batch, order)
    unrouted = np.arange(len(words.number))
    bucket_hash = np.zeros(len(unrouted), np.uint64)
    spread = np.zeros(len(unrouted), np.uint8)
    for prefix_hash in _prefix_hashes(words, unrouted, order):
        bucket_hash[unrouted] = prefix_hash[unrouted]
        unrouted = unrouted[
            hot_prefixes.get_indexer(bucket_hash[unrouted].view(np.int64)) >= 0
        ]
        spread[unrouted] += 1
    bucket_hash[unrouted] = _extend_hash(bucket_hash[unrouted], np.uint64(salt))
    group_key = (bucket_hash % np.uint64(buckets)).view(np.int64) * len(
        words.langs
    ) + words.lang
    # Sort by (bucket, language) and then by hash to make equal n-grams adjacent. They are merged only if their words
    # match, so hash collisions are safe.
    key_bits = np.uint64((buckets * len(words.langs)).bit_length())
    positions = np.argsort(
        group_key.view(np.uint64) << np.uint64(64) - key_bits | prefix_hash >> key_bits
    )
    run_starts = find_run_starts(
        group_key[positions], *_ngram_columns(words, positions, order)
    )
    weights = np.diff(run_starts, append=len(positions)).astype("<u4")
    positions = positions[run_starts]

    group_key = group_key[positions]
    lengths = words.length[positions]
    row_offsets = np.append(find_run_starts(group_key), len(positions))
    text, word_offsets = flatten_strings(
        words.spellings.take(words.number[concat_ranges(positions, lengths)])
    )
    bucket, lang_ids = np.divmod(group_key[row_offsets[:-1]], len(words.langs))
    packed = {
        "text": split_buffer(
            text, word_offsets[lengths_to_offsets(lengths)[row_offsets]]
        ),
        "lengths": split_buffer(lengths, row_offsets),
        "spread": split_buffer(spread[positions], row_offsets),
        "weights": split_buffer(weights, row_offsets * weights.itemsize),
    }
    columns = {name: values.cast(pa.binary()) for name, values in packed.items()}
    return pa.record_batch(
        {"bucket": bucket, "lang": words.langs.take(lang_ids)} | columns
    )


def _compute_flows(batch: pa.RecordBatch, min_count: int) -> Iterator[pa.RecordBatch]:
    """Yield the edges and nodes of one language's packed n-grams whose flow reaches ``min_count`` or spans buckets.

    An edge's flow is the total weight of its n-grams. A node's flow is that of its outgoing edges plus the number of
    segments that end at it. The nodes are in turn the edges of the next lower-order graph, down to the empty phrase,
    whose flow is the word count.
    """
    text, lengths, spread = (
        flatten_strings(batch[name])[0] for name in ("text", "lengths", "spread")
    )
    weights = np.frombuffer(
        flatten_strings(batch["weights"])[0].tobytes(), "<u4"
    ).astype(np.int64)
    word_offsets = np.append(0, np.flatnonzero(text == _SPACE) + 1)
    ngram_offsets = lengths_to_offsets(lengths)
    word_ids = split_buffer(text, word_offsets).dictionary_encode().indices.to_numpy()

    ngram_ids = np.arange(len(lengths))
    node_ids = np.zeros(len(lengths), np.int64)
    levels = [(ngram_ids, node_ids, np.zeros(1, np.int64))]
    for depth in range(lengths.max()):
        is_longer = lengths[ngram_ids] > depth
        ngram_ids = ngram_ids[is_longer]
        node_ids, keys = pd.factorize(
            node_ids[is_longer] * len(word_ids)
            + word_ids[ngram_offsets[ngram_ids] + depth]
        )
        levels.append((ngram_ids, node_ids, keys // len(word_ids)))

    edge_source = np.zeros(0, np.int64)
    edge_flow = np.zeros(0, np.int64)
    for num_words, (ngram_ids, node_ids, source) in reversed([*enumerate(levels)]):
        flow = np.zeros(len(source), np.int64)
        representative = np.zeros(len(source), np.int64)
        is_terminal = lengths[ngram_ids] == num_words
        np.add.at(flow, edge_source, edge_flow)
        np.add.at(flow, node_ids[is_terminal], weights[ngram_ids[is_terminal]])
        edge_source, edge_flow, representative[node_ids] = source, flow, ngram_ids
        selected = np.flatnonzero(
            (flow >= min_count) | (spread[representative] >= num_words)
        )
        first_word = ngram_offsets[representative[selected]]
        sizes = np.maximum(
            word_offsets[first_word + num_words] - word_offsets[first_word] - 1, 0
        )
        phrases = split_buffer(
            text[concat_ranges(word_offsets[first_word], sizes)],
            lengths_to_offsets(sizes),
        ).cast(pa.binary())
        columns = {
            "lang": pa.repeat(batch["lang"][0], len(selected)),
            "words": np.full(len(selected), num_words, np.int32),
        }
        yield pa.record_batch(columns | {"phrase": phrases, "count": flow[selected]})


def bucket_flows(
    batches: Batches, min_count: int, grams_in_memory: int
) -> Iterator[pa.RecordBatch]:
    """Compute the flows of packed n-grams, which must be sorted by bucket and language.

    A bucket that exceeds ``grams_in_memory`` is processed in chunks. These emit all their partial flows, regardless of
    ``min_count``, to be summed downstream.
    """
    buffer = []
    num_ngrams = 0
    current_key = None
    threshold = min_count
    for batch in batches:
        sizes = np.diff(flatten_strings(batch["lengths"])[1])
        for row, row_key in enumerate(
            zip(batch["bucket"].to_pylist(), batch["lang"].to_pylist())
        ):
            if buffer and (row_key != current_key or num_ngrams > grams_in_memory):
                yield from _compute_flows(
                    pa.concat_batches(buffer),
                    1 if row_key == current_key else threshold,
                )
                buffer = []
                num_ngrams = 0
                threshold = 1 if row_key == current_key else min_count
            buffer.append(batch.slice(row, 1))
            num_ngrams = num_ngrams + sizes[row]
            current_key = row_key
    if buffer:
        yield from _compute_flows(pa.concat_batches(buffer), threshold)
