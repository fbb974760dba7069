"""Test seed-anchored alignment and its prefilter against a brute-force search over synthetic texts."""

from itertools import product

import numpy as np

from quaybook.llm.anchored import find_anchored_passage, has_min_word_overlap
from quaybook.llm.chaining import Match, edit_distance


def test_finds_passage_if_and_only_if_one_exists():
    outcomes = set()
    for text, source in np.random.default_rng(1).integers(0, 4, (300, 2, 14)).tolist():
        source[6:8] = text[6:8]
        starts = [
            (i, j) for i, j in product(range(7), repeat=2) if text[i] == source[j]
        ]
        ends = [
            (i + 1, j + 1)
            for i, j in product(range(7, 14), repeat=2)
            if text[i] == source[j]
        ]
        expected = []
        for (start, source_start), (end, source_end) in product(starts, ends):
            max_length = max(end - start, source_end - source_start)
            prefix_edits = edit_distance(text[start:6], source[source_start:6])
            similarity = (
                max_length
                - prefix_edits
                - edit_distance(text[8:end], source[8:source_end])
            ) / max_length
            if end - start >= 7 and similarity >= 0.7:
                expected.append((start, end, source_start, source_end, similarity))
        assert find_anchored_passage(text, source, Match(6, 6, 2), 7, 0.7) in (
            expected or [None]
        )
        assert not expected or has_min_word_overlap(
            text, source, Match(6, 6, 2), 7, 0.7
        )
        outcomes.add(bool(expected))
    assert outcomes == {True, False}


def test_periodic_text_aligns_end_to_end():
    assert find_anchored_passage([7] * 204, [7] * 204, Match(100, 100, 4), 50, 0.8) == (
        0,
        204,
        0,
        204,
        1.0,
    )
