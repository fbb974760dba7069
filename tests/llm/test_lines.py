"""Test line deduplication against a brute-force pairwise comparison."""

import random

import pytest

from quaybook.llm.lines import dedup_lines
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    make_corpus,
    generate_text,
    assert_rows_equal,
    split_words,
)


def is_within_edit_distance(left: str, right: str, max_edits: int) -> bool:
    if left == right or not max_edits or abs(len(left) - len(right)) > max_edits:
        return left == right
    prefix_len = next(
        (i for i, (a, b) in enumerate(zip(left, right)) if a != b),
        min(len(left), len(right)),
    )
    return any(
        is_within_edit_distance(
            left[prefix_len + a :], right[prefix_len + b :], max_edits - 1
        )
        for a, b in ((1, 1), (1, 0), (0, 1))
    )


def reference_line_dedup(rows: list[tuple], max_edits: int) -> list[tuple]:
    seen, results = [], {}
    for doc_id, text in sorted(
        set(rows), key=lambda row: (row[0] is None, row[0] or 0)
    ):
        lines, removed_indices = (text or "").split("\n"), []
        for i, line in enumerate(lines):
            if split_words(line):
                removed_indices += [i] * any(
                    is_within_edit_distance(line, seen_line, max_edits)
                    for seen_line in seen
                )
                seen.append(line)
        deduplicated_text = "\n".join(
            line for i, line in enumerate(lines) if i not in removed_indices
        )
        results[doc_id, text] = (
            doc_id,
            deduplicated_text,
            len(lines),
            len(removed_indices),
            removed_indices,
        )
    return [results[row] for row in rows]


def generate_edited_lines(lengths: tuple[int, ...], num_documents: int) -> list[tuple]:
    rng = random.Random(1)
    originals = ["".join(rng.choices("ab é\U0001f600", k=length)) for length in lengths]

    def apply_random_edits(line: str) -> str:
        for _ in range(rng.choice([0, 1, 1, 2, 3])):
            pos = rng.choice([0, len(line), len(line) // 2, rng.randint(0, len(line))])
            line = (
                line[:pos]
                + rng.choice(["", "a", "z"])
                + line[pos + rng.randint(0, 1) :]
            )
        return line

    return [
        (doc_id, "\n".join(map(apply_random_edits, rng.choices(originals, k=5))))
        for doc_id in range(num_documents)
    ]


@pytest.mark.parametrize("max_edits", [0, 1])
def test_matches_brute_force_with_edge_cases(spark, max_edits):
    long_text = EDGE_CASE_ROWS[-1][1]
    rows = (
        generate_edited_lines((1, 2, 9, 23, 24, 25, 26, 50, 401, 900), 60)
        + EDGE_CASE_ROWS
        + [(70, long_text[:777] + long_text[778:])]
    )
    assert_rows_equal(
        dedup_lines(make_corpus(spark, rows), max_edits),
        reference_line_dedup(rows, max_edits),
    )


def test_matches_brute_force_with_two_edits(spark):
    rows = generate_edited_lines((3, 24, 26, 27, 45), 12)
    assert_rows_equal(
        dedup_lines(make_corpus(spark, rows), 2), reference_line_dedup(rows, 2)
    )


def test_keeps_earliest_line_in_large_near_duplicate_cluster(spark):
    rows = [
        (doc_id, f"{generate_text(1, 9)} {chr(0x4E00 + doc_id)} {generate_text(2, 9)}")
        for doc_id in range(3000)
    ]
    assert [
        row.doc_id
        for row in dedup_lines(make_corpus(spark, rows))
        .filter("n_removed = 0")
        .collect()
    ] == [0]


def test_empty_table(spark):
    assert dedup_lines(make_corpus(spark, [])).collect() == []
