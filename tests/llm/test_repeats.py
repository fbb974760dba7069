"""Test suffix-array deduplication, suffix sorting and minimizers against brute force."""

import hashlib
import random
import re
from collections import Counter
from itertools import pairwise

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from quaybook.llm import jobs, repeats
from quaybook.llm.batches import lengths_to_offsets
from quaybook.llm.corpus import select_keyed_texts
from quaybook.llm.minimizers import hash_ngrams, compute_minimizers
from quaybook.llm.suffix_sort import sort_suffixes
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    make_corpus,
    generate_text,
    assert_rows_equal,
)

REPETITIVE_BYTES = st.lists(
    st.sampled_from([b"a", b"\xff", b"\x00", b"ab" * 9, b"a" * 30]), min_size=1
).map(b"".join)


@settings(deadline=None)
@given(REPETITIVE_BYTES, st.integers(1, 60), st.sampled_from([0, 8, 16]))
def test_suffixes_are_sorted_to_given_depth(data, depth, shallow_depth):
    depth = min(depth, len(data))
    count = len(data) - depth + 1
    symbols = np.frombuffer(data, np.uint8)
    order, is_tied = sort_suffixes(
        symbols, np.arange(count), np.array([count]), depth, shallow_depth
    )
    prefixes = [data[pos : pos + depth] for pos in order]
    assert sorted(order) == list(range(count)) and prefixes == sorted(prefixes)
    assert is_tied.tolist() == [
        False,
        *(prev == curr for prev, curr in pairwise(prefixes)),
    ]


@settings(deadline=None)
@given(st.lists(REPETITIVE_BYTES | st.binary(max_size=40), max_size=5))
def test_minimizer_is_leftmost_min_hash_ngram_in_each_window(texts):
    expected, actual = {}, {}
    for row, text in enumerate(texts):
        for start in range(len(text) - 11):
            hashes = hash_ngrams(np.frombuffer(text[start : start + 12], np.uint8), 5)
            expected[row, start] = start + (hashes >> np.uint64(32)).argmin()
    for batch in compute_minimizers(
        np.frombuffer(b"".join(texts), np.uint8),
        lengths_to_offsets([*map(len, texts)]),
        5,
        12,
    ):
        actual |= {
            (row, first_window + offset): pos
            for row, first_window, count, pos, _ in zip(*batch)
            for offset in range(count)
        }
    assert actual == expected


def reference_repeats(rows: list[tuple], length: int) -> list[tuple]:
    texts = [(text or "").encode() for _, text in rows]
    counts = Counter(
        text[pos : pos + length]
        for text in texts
        for pos in range(len(text) - length + 1)
    )
    results = []
    for (doc_id, _), text in zip(rows, texts):
        removal_mask = bytearray(len(text))
        for pos in range(len(text) - length + 1):
            if counts[text[pos : pos + length]] > 1:
                removal_mask[pos : pos + length] = b"x" * length
        spans = [match.span() for match in re.finditer(b"x+", removal_mask)]
        results.append(
            (
                doc_id,
                len(text),
                spans,
                bytes(
                    byte
                    for byte, is_removed in zip(text, removal_mask)
                    if not is_removed
                ),
            )
        )
    return results


def test_job_matches_brute_force_with_edge_cases(spark, as_if_large, tmp_path):
    shared = generate_text(1, 90).replace("é", "e")
    rows = [(1, f"x{shared[:200]}é"), (2, f"y{shared[:200]}è")]
    rows += [(3, f"1{shared[300:499]}2"), (4, f"3{shared[300:499]}4")]
    rows += [
        (5, "a" * 200),
        (6, "b" * 201),
        (7, "c d " * 20_000),
        (8, shared[:100]),
        (9, shared[100:200]),
        *EDGE_CASE_ROWS,
    ]
    rows += [
        (
            i,
            f"{generate_text(i, 25)} {generate_text(2, 50)} {generate_text(-i * 999, 25)}",
        )
        for i in range(100, 500)
    ]
    make_corpus(spark, rows).write.parquet(str(tmp_path / "documents.parquet"))
    expected = [
        (
            doc_id,
            size,
            size - len(deduped_text),
            len(spans),
            hashlib.sha256(deduped_text).hexdigest(),
        )
        for doc_id, size, spans, deduped_text in reference_repeats(rows, 200)
    ]
    assert_rows_equal(jobs.suffix_array_dedup(spark, tmp_path), expected)


def test_bucket_splitting_bounds_size_and_preserves_results(spark):
    rng = random.Random(3)
    blocks = ["".join(rng.choices("ab", k=rng.randint(1, 19))) for _ in range(12)]
    rows = [(doc_id, "".join(rng.choices(blocks, k=8))) for doc_id in range(80)]
    results = (
        repeats.remove_repeated_substrings(
            make_corpus(spark, rows), min_bytes=31, bucket_fragments=2
        )
        .orderBy("doc_id")
        .collect()
    )
    assert [
        (*row[:2], [*map(tuple, row.spans)], bytes(row.kept)) for row in results
    ] == reference_repeats(rows, 31)

    texts_df = select_keyed_texts(make_corpus(spark, rows)).withColumn(
        "text", F.col("text").cast("binary")
    )
    fragments_df = repeats._split_oversized_buckets(
        repeats._find_candidate_fragments(texts_df, 31), 31, 2
    )
    suffix_counts_df = (
        fragments_df.select("bucket", "text")
        .distinct()
        .groupBy("bucket")
        .agg(F.sum(F.length("text") - 30))
    )
    # An unsplit fragment has up to 16 suffixes.
    assert max(count for _, count in suffix_counts_df.collect()) <= 2 * 16


def test_empty_table(spark):
    assert repeats.remove_repeated_substrings(make_corpus(spark, [])).collect() == []
