"""Test exact deduplication and its counting quotient filters."""

import hashlib
from collections import Counter

import duckdb
import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from quaybook.llm import exact, jobs
from quaybook.llm.plain_sql import EXACT_DUPLICATES_SQL
from quaybook.llm.quotient_filter import QuotientFilter
from tests.llm.corpora import (
    CONFLICTING_COLUMNS,
    EDGE_CASE_ROWS,
    make_corpus,
    assert_rows_equal,
)

ROWS = [
    (1, "a"),
    (2, "a"),
    (None, "a"),
    (3, "A"),
    (4, "a "),
    *((n, "hot") for n in range(10, 400)),
    *EDGE_CASE_ROWS,
]


def build(counts: dict[int, int], bits: int) -> QuotientFilter:
    return QuotientFilter.build(*np.array(sorted(counts.items()), np.uint64).T, bits)


@settings(deadline=None)
@given(st.data(), st.sampled_from([4, 9, 60]))
def test_filter_merge_is_lossless(data, bits):
    multiset_strategy = st.dictionaries(
        st.integers(0, 2**bits - 1), st.integers(1, 2**40) | st.just(1), min_size=1
    )
    multisets = data.draw(st.lists(multiset_strategy, min_size=1, max_size=4))
    merged = QuotientFilter.merge(
        [
            QuotientFilter.from_bytes(build(counts, bits).to_bytes())
            for counts in multisets
        ]
    )
    assert [*zip(*map(np.ndarray.tolist, merged.items()))] == sorted(
        sum(map(Counter, multisets), Counter()).items()
    )


def reference_exact_dedup(rows: list[tuple]) -> list[tuple]:
    results, seen = [], set()
    for doc_id, text in rows:
        group_ids = [
            other_id
            for other_id, other_text in rows
            if (other_text or "") == (text or "")
        ]
        keep_id = max(
            (other_id for other_id in group_ids if other_id is not None), default=None
        )
        digest = hashlib.sha256((text or "").encode()).hexdigest()
        results.append(
            (
                doc_id,
                keep_id,
                len(group_ids),
                doc_id == keep_id and (doc_id, digest) not in seen,
                digest,
            )
        )
        seen.add((doc_id, digest))
    return results


@pytest.mark.parametrize("colliding", [False, True])
def test_matches_brute_force_even_if_fingerprints_collide(
    spark, as_if_large, monkeypatch, colliding
):
    if colliding:
        monkeypatch.setattr(
            exact, "_fingerprint", lambda text: F.length(text).cast("long") % 3 - 1
        )
        monkeypatch.setattr(exact, "FINGERPRINTS_IN_MEMORY", 1)
    expected = reference_exact_dedup(ROWS)
    assert_rows_equal(exact.find_exact_duplicates(make_corpus(spark, ROWS)), expected)
    deduplicated_rows = [
        (*row, *["other"] * len(CONFLICTING_COLUMNS))
        for row, result in zip(ROWS, expected)
        if result[3]
    ]
    assert_rows_equal(
        exact.drop_exact_duplicates(make_corpus(spark, ROWS)), deduplicated_rows
    )


def test_job_matches_reference_sql(spark, data_folder):
    folder = data_folder / "sf0.01"
    expected = duckdb.read_parquet(str(folder / "documents.parquet")).query(
        "documents", EXACT_DUPLICATES_SQL
    )
    assert_rows_equal(jobs.exact_dedup(spark, folder), expected.fetchall())


def test_empty_table(spark):
    assert exact.find_exact_duplicates(make_corpus(spark, [])).collect() == []
