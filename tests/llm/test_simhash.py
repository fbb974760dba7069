"""Test SimHash near-duplicate clustering against a brute-force all-pairs comparison."""

import random
import re

import pytest
import xxhash

from quaybook.llm import jobs, simhash
from quaybook.llm.simhash import (
    drop_near_duplicates,
    find_fingerprint_pairs,
    find_near_duplicates,
)
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    make_corpus,
    generate_text,
    assert_rows_equal,
    split_words,
)
from tests.support import make_dataframe


def reference_fingerprint(text: str | None) -> int:
    words = split_words(re.sub("[A-Z]", lambda match: match[0].lower(), text or ""))
    shingles = [
        " ".join(words[pos : pos + 3])
        for pos in range(max(len(words) - 2, bool(words)))
    ]
    hashes = [
        xxhash.xxh64(shingle.encode(), seed=42).intdigest() for shingle in shingles
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def find_connected_components(nodes, edges) -> dict[int, frozenset]:
    components = {node: frozenset([node]) for node in nodes}
    for left, right in edges:
        if right not in components[left]:
            components |= dict.fromkeys(
                merged := components[left] | components[right], merged
            )
    return components


def find_pairs_within_distance(fingerprints, distance: int) -> list[tuple[int, int]]:
    return [
        (a, b)
        for a in fingerprints
        for b in fingerprints
        if ((a ^ b) % 2**64).bit_count() <= distance
    ]


@pytest.mark.parametrize(
    ("distance", "short_list"), [(1, 16), (2, 1), (2, 5), (2, 1000), (3, 30)]
)
def test_connected_components_match_brute_force(spark, distance, short_list):
    rng, fingerprints = random.Random(distance), set()
    for centre in (0, 2**63, rng.getrandbits(64), rng.getrandbits(64)):
        for _ in range(150):
            flipped_bits = rng.sample(
                [*range(0, 64, 3), 1, 62], rng.randint(distance + 1, distance + 3)
            )
            fingerprints.add((centre ^ sum(1 << bit for bit in flipped_bits)) - 2**63)
    pairs_df = find_fingerprint_pairs(
        make_dataframe(spark, "fingerprint long", [(fp,) for fp in fingerprints]),
        distance,
        short_list,
    )
    expected = find_connected_components(
        fingerprints, find_pairs_within_distance(fingerprints, distance)
    )
    assert 4 < len(set(expected.values())) < len(fingerprints)
    assert find_connected_components(fingerprints, pairs_df.collect()) == expected


def test_dense_cluster_is_split_into_short_posting_lists_without_losing_pairs(
    spark, monkeypatch
):
    fingerprints = [i << 20 for i in range(1024)]
    original_counted_links = simhash._counted_links
    posting_counts = []

    def spy(postings, *args):
        posting_counts.extend(
            postings.groupBy("block", "position", "bits").count().collect()
        )
        return original_counted_links(postings, *args)

    monkeypatch.setattr(simhash, "_counted_links", spy)
    pairs_df = find_fingerprint_pairs(
        make_dataframe(spark, "fingerprint long", [(fp,) for fp in fingerprints]), 2
    )
    assert sorted(map(tuple, pairs_df.collect())) == [
        (a, b) for a, b in find_pairs_within_distance(fingerprints, 2) if a < b
    ]
    assert len({(row["block"] % 2**64).bit_count() for row in posting_counts}) > 2
    assert max(row["count"] for row in posting_counts) <= simhash.MAX_SHORT_LIST_SIZE


def test_job_matches_brute_force_with_edge_cases(spark, as_if_large, tmp_path):
    rows = [
        (i, f"{generate_text(i % 2, 300)} {generate_text(i, i % 4)}")
        for i in range(2, 120)
    ]
    rows += [
        (200, "A b"),
        (201, "a\tB\n"),
        (202, "É"),
        (203, "é"),
        (None, "a b"),
        *EDGE_CASE_ROWS,
    ]
    fingerprints = [reference_fingerprint(text) for _, text in rows]
    components = find_connected_components(
        fingerprints, find_pairs_within_distance(fingerprints, 2)
    )
    cluster_members = [
        [
            row[0]
            for row, other_fp in zip(rows, fingerprints)
            if other_fp in components[fp] and row[0]
        ]
        for fp in fingerprints
    ]
    expected = [
        (row[0], f"{fp:016x}", min(doc_ids, default=None))
        for row, fp, doc_ids in zip(rows, fingerprints, cluster_members)
    ]
    documents_df = make_corpus(spark, rows)
    documents_df.write.parquet(str(tmp_path / "documents.parquet"))
    assert_rows_equal(jobs.simhash_near_dedup(spark, tmp_path), expected)

    deduped_df = drop_near_duplicates(documents_df)
    assert deduped_df.columns == documents_df.columns
    assert_rows_equal(
        deduped_df.select("doc_id"),
        [
            *{
                components[fp]: row[2:] for fp, row in zip(fingerprints, expected)
            }.values()
        ],
    )


def test_empty_table(spark):
    assert find_near_duplicates(make_corpus(spark, [])).collect() == []
