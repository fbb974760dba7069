"""Test phrase counts and collocations against a brute-force Python reference."""

import random
import re
from collections import Counter

import pandas as pd
import pyarrow as pa
import pytest

from quaybook.llm import de_bruijn, jobs, word_edges
from quaybook.llm.collocations import (
    CollocationConfig,
    association_score,
    mine_collocations,
)
from quaybook.llm.corpus import read_documents
from tests.llm.corpora import EDGE_CASE_ROWS, make_corpus, assert_rows_equal
from tests.support import make_dataframe, values

SCHEMA = "lang string, text string"
OUTPUT_COLUMNS = ["lang", "rank", "phrase", "a", "l", "r", "n", "score"]


def reference_ngram_counts(rows: list[tuple], max_words: int) -> Counter:
    """Count n-grams per language. The empty n-gram holds the total word count."""
    counts = Counter()
    for lang, text in rows:
        for segment in re.split(
            r"[.,;:!?\x0A-\x0D]", (text or "").encode().lower().decode()
        ):
            words = re.findall(r"[^\x20\x09]+", segment)
            for start in range(len(words)):
                for end in range(start, min(start + max_words, len(words)) + 1):
                    counts[
                        "und" if lang is None else lang, tuple(words[start:end])
                    ] += 1
    return counts


def reference_collocations(rows: list[tuple], rule: CollocationConfig) -> list[tuple]:
    counts = reference_ngram_counts(rows, rule.max_words)
    candidates = {
        key: count
        for key, count in counts.items()
        if len(key[1]) >= 2 and count >= rule.min_count
    }
    subsumed = {
        (lang, words[start:end])
        for (lang, words), count in candidates.items()
        for start in range(len(words))
        for end in range(start + 2, len(words) + (start > 0))
        if 100 * count >= rule.absorbing_percent * counts[lang, words[start:end]]
    }
    scored = []
    for lang, words in candidates.keys() - subsumed:
        phrase_count, total_words = counts[lang, words], counts[lang, ()]
        split_counts = [
            (counts[lang, words[:i]], counts[lang, words[i:]])
            for i in range(1, len(words))
        ]
        scores = [
            1000 * phrase_count * total_words // (left * right)
            for left, right in split_counts
        ]
        scored.append(
            (
                lang,
                " ".join(words),
                phrase_count,
                *split_counts[scores.index(min(scores))],
                total_words,
                min(scores),
            )
        )
    ranks, results = Counter(), []
    for lang, *fields in sorted(
        scored, key=lambda row: (-row[-1], -row[2], row[1].encode())
    ):
        ranks[lang] += 1
        results += [(lang, ranks[lang], *fields)] * (ranks[lang] <= rule.top)
    return results


def generate_phrase_rows(seed: int) -> list[tuple]:
    """Generate texts from a tiny vocabulary, including fixed phrases, periodic text and edge cases."""
    rng = random.Random(seed)
    fragments = [
        *"a a a B b É é ￿ \U0001f600 x\x00y . , \r\n \t ;!".split(" "),
        "as a matter of plain fact",
        "New York",
    ]
    rows = [
        (rng.choice(["en", "", None, "und"]), " ".join(rng.choices(fragments, k=60)))
        for _ in range(150)
    ]
    return (
        rows
        + rows[:5]
        + [("en", "la " * 900), ("fr", "lone")]
        + [("odd", text) for _, text in EDGE_CASE_ROWS]
    )


@pytest.mark.parametrize(
    ("rule", "bucket_grams"),
    [
        (CollocationConfig(min_count=2), 2000),
        (CollocationConfig(3, 4, absorbing_percent=60, top=25), 1 << 19),
    ],
)
def test_matches_brute_force(spark, as_if_large, rule, bucket_grams):
    rows = generate_phrase_rows(1)
    result_df = mine_collocations(make_corpus(spark, rows, SCHEMA), rule, bucket_grams)
    assert_rows_equal(
        result_df.select(*OUTPUT_COLUMNS), reference_collocations(rows, rule)
    )


def test_counts_are_exact_when_heavy_nodes_overflow_buckets(spark, monkeypatch):
    monkeypatch.setattr(de_bruijn, "MAX_HEAVY_NODES", 2)
    rows = generate_phrase_rows(2)[:-1]
    counts_df = de_bruijn.build_phrase_graph(
        make_corpus(spark, rows, SCHEMA), 4, 3, bucket_grams=100
    ).phrase_counts()
    frequent_ngrams = (
        (lang, words, n)
        for (lang, words), n in reference_ngram_counts(rows, 4).items()
        if n >= 3 or not words
    )
    assert_rows_equal(
        counts_df.select("lang", "phrase", "count"),
        [(lang, " ".join(words), n) for lang, words, n in frequent_ngrams],
    )


def test_heavy_node_is_distributed_across_buckets():
    batch = pa.record_batch(
        {
            "lang": ["en"],
            "text": [". ".join(f"one of the most w{i}" for i in range(20_000))],
        }
    )
    prefix_counts = pa.Table.from_batches(
        word_edges.probed_prefixes(batch, 5, spacing=40)
    ).to_pandas()
    heavy_prefixes = pd.Index(prefix_counts["prefix"][prefix_counts["count"] >= 16])
    bucket_sizes = [
        len(lengths)
        for lengths in word_edges.pack_ngrams(batch, 5, heavy_prefixes, 20, salt=0)[
            "lengths"
        ].to_pylist()
    ]
    assert sum(bucket_sizes) == 100_000 and max(bucket_sizes) < 6_000


def test_unary_paths_end_at_branches_and_segment_boundaries(spark):
    words = [f"w{i}" for i in range(40)]
    texts = (
        [" ".join(words)] * 2
        + [" ".join(words[:22])] * 2
        + ["p q r s t u", "p q r s t v", "p q r s t u"]
    )
    paths_df = de_bruijn.build_phrase_graph(
        make_corpus(spark, [("en", text) for text in texts], SCHEMA), 3, 2
    ).paths
    assert values(paths_df, "path", "count") == [
        ([*"pqrst"], 3),
        ([*"stu"], 2),
        (words[:22], 4),
        (words[20:], 2),
    ]


def test_scores_are_exact_beyond_64_bits(spark):
    counts = [
        (10**15 + 1, 10**15 + 3, 3 * 10**15 + 7, 3 * 10**16 + 70),
        (10**14, 10**14, 10**16 + 1, 10**16),
    ]
    scores_df = make_dataframe(spark, "a long, l long, r long, n long", counts).select(
        association_score("a", "l", "r", "n")
    )
    assert_rows_equal(
        scores_df, [(1000 * a * n // (left * right),) for a, left, right, n in counts]
    )


def test_job_matches_reference_on_sample_documents(spark, data_folder):
    rows = values(read_documents(spark, data_folder / "sf0.01"), "lang", "text")
    expected = reference_collocations(rows, CollocationConfig())
    assert expected
    assert_rows_equal(
        jobs.phrase_collocations(spark, data_folder / "sf0.01").select(*OUTPUT_COLUMNS),
        expected,
    )


@pytest.mark.parametrize("rows", [[], [(None, None), ("en", " .")]])
def test_corpus_without_words_returns_no_rows(spark, rows):
    assert mine_collocations(make_corpus(spark, rows, SCHEMA)).collect() == []
