"""Exact seed-and-extend alignment: find a matching passage around a seed shared by two texts."""

from collections import defaultdict
from collections.abc import Sequence

import numpy as np

from quaybook.llm.batches import find_run_starts
from quaybook.llm.chaining import EDIT_COST, Match, Passage, edit_distance_columns

ROUNDING_TOLERANCE = 1e-3


def _candidate_endpoints(words: Sequence, source: Sequence) -> np.ndarray:
    """Return (length, source length, edit distance) rows for prefix pairs that are empty or end in the same word."""
    word_positions = defaultdict(list)
    endpoints = [0, 0, 0]
    for position, word in enumerate(words, 1):
        word_positions[word].append(position)
    for length, (word, (plus_bits, minus_bits)) in enumerate(
        zip(source, edit_distance_columns(words, source)), 1
    ):
        for position in word_positions.get(word, ()):
            mask = (1 << position) - 1
            endpoints += (
                position,
                length,
                length
                + (plus_bits & mask).bit_count()
                - (minus_bits & mask).bit_count(),
            )
    return np.array(endpoints).reshape(-1, 3)


def _best_endpoints(
    words: Sequence, source: Sequence, min_similarity: float
) -> np.ndarray:
    """Select the endpoints with the largest remaining edit budget for each prefix length of ``words``.

    The budget depends on whether the text or the source span is longer, so the best endpoint for each case is kept.
    """
    endpoints = _candidate_endpoints(words, source)
    best_indices = []
    length, source_length, edits = endpoints.T
    for cost in edits, edits - (1 - min_similarity) * source_length:
        order = np.lexsort((-source_length, cost, length))
        best_indices.append(order[find_run_starts(length[order])])
    return endpoints[np.union1d(*best_indices)]


def find_anchored_passage(
    words: Sequence,
    source: Sequence,
    seed: Match,
    min_words: int,
    min_similarity: float,
) -> Passage | None:
    """Return the highest-scoring passage containing ``seed``, or ``None`` if none qualifies.

    A passage must meet ``min_words`` and ``min_similarity``, and must start and end on matching words.
    """
    left = _best_endpoints(
        words[: seed.start][::-1], source[: seed.source_start][::-1], min_similarity
    )
    right = _best_endpoints(
        words[seed.end :], source[seed.source_end :], min_similarity
    )
    length, source_length, edits = (
        left.T[:, :, None] + (right + [seed.length, seed.length, 0]).T[:, None, :]
    )
    max_length = np.maximum(length, source_length)
    similarity = (max_length - edits) / max_length
    if not (is_valid := (length >= min_words) & (similarity >= min_similarity)).any():
        return None
    scores = np.where(
        is_valid, np.minimum(length, source_length) - EDIT_COST * edits, -np.inf
    )
    left_index, right_index = np.unravel_index(scores.argmax(), scores.shape)
    start, source_start = (
        [seed.start, seed.source_start] - left[left_index, :2]
    ).tolist()
    end, source_end = ([seed.end, seed.source_end] + right[right_index, :2]).tolist()
    return Passage(
        start, end, source_start, source_end, float(similarity[left_index, right_index])
    )


def _prefix_overlap_surplus(
    words: Sequence, source: Sequence, min_similarity: float
) -> np.ndarray:
    """For each prefix of ``words``, count the words found in ``source`` minus the count ``min_similarity`` requires."""
    in_source = np.fromiter(map(set(source).__contains__, words), bool, len(words))
    return np.append(0, np.cumsum(in_source - min_similarity))


def has_min_word_overlap(
    words: Sequence,
    source: Sequence,
    seed: Match,
    min_words: int,
    min_similarity: float,
) -> bool:
    """Cheap prefilter for :func:`find_anchored_passage` that ignores word order and has no false negatives."""
    left = _prefix_overlap_surplus(
        words[: seed.start][::-1], source[: seed.source_start], min_similarity
    )
    right = _prefix_overlap_surplus(
        words[seed.end :], source[seed.source_end :], min_similarity
    )
    right_suffix_max = np.append(np.maximum.accumulate(right[::-1])[::-1], -np.inf)
    min_right_length = min_words - seed.length - np.arange(len(left))
    return (left + right_suffix_max.take(min_right_length, mode="clip")).max() + (
        1 - min_similarity
    ) * seed.length >= -ROUNDING_TOLERANCE
