"""Test deduplication of edited passages near the length and similarity thresholds. All texts and edits are synthetic."""

import random
from itertools import product

import numpy as np

from quaybook.llm import passages
from quaybook.llm.passages import dedup_passages
from tests.llm.corpora import make_corpus, generate_text, split_words


def apply_edits_at(
    passage: list[str], positions: list[int], edit_ops: str, seed: int
) -> list[str]:
    """Return a copy with a random edit from ``edit_ops`` at each position: replace (r), insert before (i) or delete (d)."""
    rng, result = random.Random(seed), list(passage)
    for pos in sorted(positions, reverse=True):
        new_word = f"new{seed}x{pos}"
        result[pos : pos + 1] = {
            "r": [new_word],
            "i": [new_word, passage[pos]],
            "d": [],
        }[rng.choice(edit_ops)]
    return result


def test_detects_short_passages_regardless_of_edit_positions(spark, monkeypatch):
    # Force multiple slices, buckets and partitions, as in a large corpus.
    monkeypatch.setattr(passages, "_BUCKET_WORDS", 5000)
    monkeypatch.setattr(passages, "_SLICE_BYTES", 50_000)
    rows, expected = [], {}
    cases = product((50, 55, 60), (10, 15, 20), (True, False), ("r", "rid"), range(8))
    for case_id, (length, edit_percent, evenly_spaced, edit_ops, _) in enumerate(cases):
        passage, num_edits = (
            split_words(generate_text(case_id, length)),
            length * edit_percent // 100,
        )
        spaced_positions = [
            (2 * i + 1) * length // (2 * num_edits) for i in range(num_edits)
        ]
        positions = (
            spaced_positions
            if evenly_spaced
            else random.Random(case_id).sample(range(1, length - 1), num_edits)
        )
        if len(edited := apply_edits_at(passage, positions, edit_ops, case_id)) >= 50:
            expected[1000 + case_id] = {case_id}
            for doc_id, body in ((case_id, passage), (1000 + case_id, edited)):
                rows.append(
                    (
                        doc_id,
                        " ".join(
                            [
                                generate_text(2000 + doc_id, case_id % 40),
                                *body,
                                generate_text(4000 + doc_id, 9),
                            ]
                        ),
                    )
                )
    trimmed_rows = (
        dedup_passages(make_corpus(spark, rows)).filter("n_removed_words > 0").collect()
    )
    assert len(trimmed_rows) == len(expected)
    assert {
        row.doc_id: {passage.source_id for passage in row.passages}
        for row in trimmed_rows
    } == expected


def test_keeps_passage_one_edit_over_threshold(spark):
    passage = [f"word{i}" for i in range(50)]
    copies = [
        apply_edits_at(passage, [*range(2, 50, 5), *extra_edits], "r", len(extra_edits))
        for extra_edits in ([3], [])
    ]
    result_df = dedup_passages(
        make_corpus(spark, [*enumerate(map(" ".join, [passage, *copies]))])
    ).orderBy("doc_id")
    assert [row.n_removed_words for row in result_df.collect()] == [0, 0, 50]


def test_partial_matches_do_not_mask_source(spark, as_if_large):
    passage = split_words(generate_text(1, 60))
    texts = [passage[:40], passage[20:], passage, apply_edits_at(passage, [30], "r", 0)]
    trimmed_rows = (
        dedup_passages(make_corpus(spark, [*enumerate(map(" ".join, texts), 1)]))
        .filter("n_removed_words > 0")
        .collect()
    )
    assert [
        (row.doc_id, row.text, *map(tuple, row.passages)) for row in trimmed_rows
    ] == [(4, "", (0, 60, 0, 60, 59 / 60, 3))]


def test_finds_source_among_thousands_of_partial_matches(spark, as_if_large):
    passage = split_words(generate_text(1, 60))
    fragments = [passage[:24], passage[18:42], passage[36:]]
    rows = [
        (doc_id, f"a{doc_id} {' '.join(fragments[doc_id % 3])} b{doc_id}")
        for doc_id in range(6300)
    ]
    rows += [
        (7000, " ".join(passage)),
        (None, " ".join(apply_edits_at(passage, [30], "r", 0))),
    ]
    trimmed_rows = (
        dedup_passages(make_corpus(spark, rows)).filter("n_removed_words > 0").collect()
    )
    assert [(row.doc_id, *map(tuple, row.passages)) for row in trimmed_rows] == [
        (None, (0, 60, 0, 60, 59 / 60, 7000))
    ]


def test_alignment_has_no_fixed_extension_or_gap_limit(spark, as_if_large):
    gapped_source = split_words(generate_text(1, 300))
    fragmented_source = split_words(generate_text(2, 900))
    texts = [gapped_source, apply_edits_at(gapped_source, range(200, 255), "r", 0)]
    # All seeds except those near word 450 first occur in an earlier fragment, and no run of 50 words is left unedited.
    texts += [
        fragmented_source[start : start + 13]
        for start in range(0, 900, 10)
        if start != 440
    ]
    texts += [
        fragmented_source,
        apply_edits_at(fragmented_source, range(20, 900, 40), "r", 1),
    ]
    trimmed_rows = (
        dedup_passages(make_corpus(spark, [*enumerate(map(" ".join, texts))]))
        .filter("n_removed_words > 0")
        .collect()
    )
    assert sorted((row.doc_id, row.text) for row in trimmed_rows) == [
        (1, ""),
        (len(texts) - 1, ""),
    ]


def find_similar_window_words(
    tokens: np.ndarray, earlier_tokens: np.ndarray
) -> set[int]:
    """Return the positions in all 50-word windows that are within 10 edits of earlier text and match at both ends."""
    windows = np.lib.stride_tricks.sliding_window_view(tokens, 50)
    positions = np.arange(len(earlier_tokens), dtype=np.int16)
    distances = np.where(windows[:, :1] == earlier_tokens, 0, 99).astype(np.int16)
    for column in windows.T[1:]:
        distances = np.minimum.accumulate(distances - positions, 1) + positions
        diagonal, is_match = (
            np.pad(distances[:, :-1], ((0, 0), (1, 0)), constant_values=99),
            column[:, None] == earlier_tokens,
        )
        distances = np.minimum(distances + 1, diagonal + ~is_match)
    return {
        start + offset
        for start in np.flatnonzero((is_match & (diagonal <= 10)).any(1))
        for offset in range(50)
    }


def test_recall_against_brute_force_window_alignment(spark, as_if_large):
    # With such a small vocabulary, most seeds are frequent and first occur in a document other than the source.
    rng = random.Random(3)
    vocabulary = [f"w{rank}" for rank in range(1, 13)]
    texts = []
    for doc_id in range(60):
        text = rng.choices(vocabulary, [1 / rank for rank in range(1, 13)], k=130)
        if doc_id >= 25:
            length = rng.randint(55, 110)
            positions = rng.sample(
                range(1, length - 1), int(length * rng.uniform(0.03, 0.2))
            )
            text[10:120] = apply_edits_at(
                rng.choice(texts)[:length],
                [pos for pos in positions if pos < 65],
                "rid",
                doc_id,
            )
        texts.append(text)
    results = (
        dedup_passages(make_corpus(spark, [*enumerate(map(" ".join, texts))]))
        .orderBy("doc_id")
        .collect()
    )
    word_to_id = {
        word: word_id
        for word_id, word in enumerate({word for text in texts for word in text})
    }
    earlier_tokens = [-1]
    expected_counts = []
    detected_counts = []
    for text, row in zip(texts, results):
        tokens = [word_to_id[word] for word in text]
        if similar_positions := find_similar_window_words(
            np.array(tokens), np.array(earlier_tokens)
        ):
            expected_counts.append(len(similar_positions))
            detected_counts.append(
                len(
                    similar_positions
                    & {
                        pos
                        for passage in row.passages
                        for pos in range(passage.start, passage.end)
                    }
                )
            )
        earlier_tokens += tokens + [-1] * 11
    recall = np.count_nonzero(detected_counts) / len(expected_counts), sum(
        detected_counts
    ) / sum(expected_counts)
    assert len(expected_counts) >= 30 and min(recall) >= 0.9, recall
