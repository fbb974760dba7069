"""Test passage deduplication with synthetic duplicates, and chaining and alignment against reference DPs."""

import random
from itertools import pairwise

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from quaybook.llm import jobs, passages
from quaybook.llm.chaining import (
    GAP_COST,
    Match,
    align_chain,
    score_chains,
    build_chains,
    edit_distance,
    drop_redundant_matches,
)
from quaybook.llm.corpus import read_documents
from quaybook.llm.passages import PassageConfig, dedup_passages
from quaybook.llm.word_hashes import hash_words
from tests.llm.corpora import EDGE_CASE_ROWS, make_corpus, generate_text, split_words

MATCHES = st.lists(
    st.builds(Match, st.integers(0, 90), st.integers(0, 90), st.integers(1, 12)),
    max_size=25,
)


def reference_edit_distance(left, right) -> int:
    row = list(range(len(right) + 1))
    for i, left_item in enumerate(left, 1):
        prev_row, row = row, [i]
        for j, right_item in enumerate(right):
            row.append(
                min(
                    prev_row[j] + (left_item != right_item),
                    prev_row[j + 1] + 1,
                    row[j] + 1,
                )
            )
    return row[-1]


@settings(deadline=None)
@given(MATCHES)
def test_chain_scores_match_quadratic_dp(matches):
    matches, scores = sorted(matches), []
    for match in matches:
        gains = [
            score
            - GAP_COST * (match.start - prev.end + match.source_start - prev.source_end)
            for prev, score in zip(matches, scores)
            if prev.end <= match.start and prev.source_end <= match.source_start
        ]
        scores.append(match.length + max([0, *gains]))
    assert score_chains(matches)[0] == pytest.approx(scores)


@settings(deadline=None)
@given(MATCHES)
def test_chains_are_collinear_and_use_every_match(matches):
    chains = list(build_chains(matches))
    assert sorted(match for chain in chains for match in chain) == sorted(matches)
    for prev, curr in (pair for chain in chains for pair in pairwise(chain)):
        assert prev.end <= curr.start and prev.source_end <= curr.source_start


@settings(deadline=None)
@given(MATCHES)
def test_dropping_redundant_matches_preserves_coverage(matches):
    def covered_positions(match_list):
        return {pos for match in match_list for pos in range(match.start, match.end)}

    assert covered_positions(drop_redundant_matches(matches)) == covered_positions(
        matches
    )
    assert (
        len(drop_redundant_matches([Match(start, 0, 50) for start in range(101)])) == 3
    )


@settings(deadline=None, max_examples=300)
@given(st.text("abc", max_size=12), st.text("abc", max_size=12))
def test_edit_distance(left, right):
    assert edit_distance(left, right) == reference_edit_distance(left, right)


@given(
    st.lists(
        st.lists(st.sampled_from([*"aAÉ\0 \t\n\x1c", "seven77", "w" * 31])).map(
            "".join
        ),
        min_size=1,
    )
)
def test_word_hashes_match_iff_lowercased_words_match(texts):
    hashes, offsets = hash_words(pa.array(texts))
    word_lists = [text.encode().lower().split() for text in texts]
    pairs = set(
        zip((word for words in word_lists for word in words), hashes, strict=True)
    )
    assert [end - start for start, end in pairwise(offsets)] == [*map(len, word_lists)]
    assert len(pairs) == len({word for word, _ in pairs}) == len(set(hashes))


def test_low_similarity_chain_is_split_at_gap():
    text, source = (
        split_words(f"{generate_text(1, 55)} {filler * 45}{generate_text(2, 50)}")
        for filler in ("x ", "y ")
    )
    alignments = sorted(
        align_chain(text, source, [Match(5, 5, 40), Match(105, 105, 40)], 50, 0.8)
    )
    assert alignments == [(0, 55, 0, 55, 1.0), (100, 150, 100, 150, 1.0)]


def test_removes_duplicate_passages_and_handles_edge_cases(spark, as_if_large):
    passage = split_words(generate_text(1, 120))
    fuzzy_copy = [
        *passage[:20],
        "changed",
        *passage[21:45],
        "put",
        "in",
        *passage[45:80],
        *passage[83:],
    ]
    shadowed_passage = split_words(generate_text(2, 50))
    rows = [
        (1, f"{generate_text(11, 30)} {' '.join(passage)} {generate_text(12, 30)}"),
        (2, f" before\n{' '.join(passage).replace('a', 'A')}\nafter"),
        (3, f"x y {' '.join(fuzzy_copy)} z"),
        (4, f"p {' '.join(passage[:49])} q"),
        # Every short seed of this passage first occurs in document 5 or 6, but neither contains the full passage.
        (5, " ".join(shadowed_passage[:35])),
        (6, " ".join(shadowed_passage[15:])),
        (7, f"r {' '.join(shadowed_passage)} s"),
        (8, f"t {' '.join(shadowed_passage)} u"),
        (9, f"{generate_text(3, 60)} {generate_text(3, 60)}"),
        (10, EDGE_CASE_ROWS[-1][1]),
        *((i, f"v{i} {generate_text(4, 60)} w{i}") for i in range(100, 400)),
        *EDGE_CASE_ROWS,
    ]
    results = dedup_passages(make_corpus(spark, rows)).collect()
    changed_rows = [row for row in results if row.passages]
    changes_by_id = {
        row.doc_id: (row.text, row.n_removed_words, *map(tuple, row.passages))
        for row in changed_rows
    }
    assert changes_by_id == {
        2: (" before\nafter", 120, (1, 121, 30, 150, 1.0, 1)),
        3: ("x y z", 119, (2, 121, 30, 150, 114 / 120, 1)),
        8: ("t u", 50, (1, 51, 1, 51, 1.0, 7)),
        10: ("", 30_000, (0, 30_000, 0, 30_000, 1.0, -9009)),
        **{i: (f"v{i} w{i}", 60, (1, 61, 1, 61, 1.0, 100)) for i in range(101, 400)},
    }
    expected_unchanged = [
        (doc_id, text or "", len(split_words(text)), 0)
        for doc_id, text in rows
        if doc_id not in changes_by_id
    ]
    assert sorted((row[:4] for row in results if not row.passages), key=repr) == sorted(
        expected_unchanged, key=repr
    )


def apply_random_edits(passage: list[str], num_edits: int, seed: int) -> list[str]:
    """Return a copy of the passage with random word substitutions, insertions and deletions."""
    rng, result = random.Random(seed), list(passage)
    for pos in sorted(rng.sample(range(len(passage)), num_edits), reverse=True):
        result[pos : pos + 1] = rng.choice(
            [[f"new{pos}"], [f"new{pos}", passage[pos]], []]
        )
    return result


def test_recall_of_edited_passages(spark):
    edit_counts = {source_id: (3, 5, 10, 15)[source_id % 4] for source_id in range(400)}
    rows = []
    for source_id, count in edit_counts.items():
        passage = split_words(generate_text(source_id, 100))
        for doc_id, body in (
            (source_id, passage),
            (1000 + source_id, apply_random_edits(passage, count, source_id)),
        ):
            rows.append(
                (
                    doc_id,
                    " ".join(
                        [
                            generate_text(2000 + doc_id, 40),
                            *body,
                            generate_text(4000 + doc_id, 40),
                        ]
                    ),
                )
            )
    changed_rows = (
        dedup_passages(make_corpus(spark, rows)).filter("n_removed_words > 0").collect()
    )
    assert all(
        passage.source_id == row.doc_id - 1000
        for row in changed_rows
        for passage in row.passages
    )
    recall = {
        count: sum(edit_counts[row.doc_id - 1000] == count for row in changed_rows)
        / 100
        for count in set(edit_counts.values())
    }
    assert recall[3] == recall[5] == 1 and min(recall.values()) >= 0.9, recall


def spy_on_alignment_match_counts(monkeypatch) -> list[int]:
    """Patch the alignment step and return a list that records the number of matches passed to each call."""
    counts, original_align = [], passages._aligned

    def spy(clusters, *args):
        counts.append(sum(len(row.matches) // 12 for row in clusters.collect()))
        return original_align(clusters, *args)

    monkeypatch.setattr(passages, "_aligned", spy)
    return counts


def test_duplicate_rows_are_chained_once(spark, as_if_large, monkeypatch):
    match_counts = spy_on_alignment_match_counts(monkeypatch)
    results = dedup_passages(
        make_corpus(
            spark, [(1, generate_text(1, 60)), *[(None, generate_text(1, 60))] * 500]
        )
    ).collect()
    assert sorted(row.n_removed_words for row in results) == [0, *[60] * 500]
    assert match_counts == [1]


def test_finds_all_exact_duplicates_in_overlapping_passages(spark):
    rng = random.Random(7)
    config = PassageConfig(min_words=20, min_similarity=1)
    blocks = [generate_text(seed, rng.randint(1, 14)) for seed in range(9)]
    rows = [(doc_id, " ".join(rng.choices(blocks, k=10))) for doc_id in range(200)]
    seen = set()
    for row, (_, text) in zip(
        dedup_passages(make_corpus(spark, rows), config).orderBy("doc_id").collect(),
        rows,
        strict=True,
    ):
        ngrams = [*zip(*(split_words(text)[offset:] for offset in range(20)))]
        covered = {
            pos for passage in row.passages for pos in range(passage.start, passage.end)
        }
        assert covered == {
            pos + offset
            for pos, ngram in enumerate(ngrams)
            if ngram in seen
            for offset in range(20)
        }
        seen.update(ngrams)


def test_full_copy_yields_one_match_and_common_phrase_yields_none(spark, monkeypatch):
    match_counts = spy_on_alignment_match_counts(monkeypatch)
    duplicate_rows = [(i, generate_text(i // 2, 5000)) for i in range(40)]
    common_phrase_rows = [
        (i, f"{generate_text(i, 30)} a{i} at the end of b{i} " * 2)
        for i in range(100, 3100)
    ]
    results = (
        dedup_passages(make_corpus(spark, duplicate_rows + common_phrase_rows))
        .filter("n_removed_words > 0")
        .collect()
    )
    assert sorted((row.doc_id, row.n_removed_words) for row in results) == [
        (n, 5000) for n in range(1, 40, 2)
    ]
    assert match_counts == [20]


def test_same_start_passages_prefer_longest_then_most_similar_then_earliest_source():
    def get_reported_passages(*candidates):
        return passages._remove_passages(
            b"a b c d", [dict(enumerate(passage)) for passage in candidates]
        )[3]

    best = (0, 3, 0, 3, 0.9, 5)
    for other in (
        (0, 2, 0, 2, 1.0, 1),
        (0, 3, 0, 3, 0.8, 1),
        (0, 3, 0, 3, 0.9, 6),
        (0, 3, 0, 3, 0.9, None),
    ):
        assert (
            get_reported_passages(other, best)
            == get_reported_passages(best, other)
            == [best]
        )


def test_job_removes_all_exact_duplicates_and_only_similar_text(spark, data_folder):
    folder = data_folder / "sf0.001"
    words_by_id = {
        row.doc_id: row.text.encode().lower().split()
        for row in read_documents(spark, folder).collect()
    }
    seen, removed_count = set(), 0
    for row in jobs.substring_dedup(spark, folder).orderBy("doc_id").collect():
        words = words_by_id[row.doc_id]
        ngrams = [tuple(words[pos : pos + 50]) for pos in range(len(words) - 49)]
        covered = {
            pos for passage in row.passages for pos in range(passage.start, passage.end)
        }
        assert {
            pos + offset
            for pos, ngram in enumerate(ngrams)
            if ngram in seen
            for offset in range(50)
        } <= covered
        assert (
            len(covered)
            == row.n_removed_words
            == len(words) - len(split_words(row.text))
        )
        for start, end, source_start, source_end, _, source_id in row.passages:
            distance = edit_distance(
                words[start:end], words_by_id[source_id][source_start:source_end]
            )
            assert source_id < row.doc_id and distance <= 0.2 * max(
                end - start, source_end - source_start
            )
        seen.update(ngrams)
        removed_count += len(covered)
    assert removed_count


def test_empty_table(spark):
    assert dedup_passages(make_corpus(spark, [])).collect() == []
