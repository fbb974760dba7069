"""Test source mixing against reference implementations of target redistribution and sampling."""

import math
import random
import struct
from collections import Counter, defaultdict

import pytest
import xxhash

from quaybook.llm.mixing import (
    STRATA_PER_DOUBLING,
    MixtureConfig,
    build_mix_plan,
    mix_sources,
)
from tests.llm.corpora import EDGE_CASE_ROWS, make_corpus, split_words
from tests.support import values

SCHEMA = "doc_id long, text string, source string"
SOURCES = ["", "Z", "a", "src10", "src2", "￿", "\U0001f600", None]


def make_variable_length_documents() -> list[tuple]:
    rng = random.Random(5)
    sources = rng.choices(SOURCES, [1, 30, 3, 8, 2, 9, 14, 5], k=1500)
    rows = [
        (doc_id, "w " * int(rng.lognormvariate(3, 1)), source)
        for doc_id, source in enumerate(sources)
    ]
    return [*rows, (2000, None, "blank"), *((*row, "odd") for row in EDGE_CASE_ROWS)]


def reference_redistributed_targets(sizes: dict, weights: dict, total: float) -> dict:
    targets = {}
    while unassigned := {
        source: weight for source, weight in weights.items() if source not in targets
    }:
        scale = (total * sum(sizes.values()) - sum(targets.values())) / sum(
            unassigned.values()
        )
        capped = {
            source: 2 * sizes[source]
            for source in unassigned
            if scale * unassigned[source] > 2 * sizes[source]
        }
        targets |= capped or {
            source: scale * weight for source, weight in unassigned.items()
        }
    return targets


@pytest.mark.parametrize("total", [0.4, 1.5, 3])
def test_sources_reach_their_targets(spark, as_if_large, total):
    rows = make_variable_length_documents()
    sizes = Counter()
    for _, text, source in rows:
        sizes[source] += len(split_words(text))
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    targets = reference_redistributed_targets(
        sizes,
        {source: (3, 1, 2)[i % 3] for i, source in enumerate(sorted_sources)},
        total,
    )
    plan = build_mix_plan(
        make_corpus(spark, rows, SCHEMA), MixtureConfig((3, 1, 2), total)
    ).collect()
    assert Counter((row.doc_id, row.size) for row in plan) == Counter(
        (row[0], len(split_words(row[1]))) for row in rows
    )
    for source, target in targets.items():
        source_rows = [row for row in plan if row.source == source]
        assert all(
            row.source_size == sizes[source] and row.target == pytest.approx(target)
            for row in source_rows
        )
        assert abs(sum(row.taken for row in source_rows) - target) <= max(
            row.size for row in source_rows
        )
        rate = target / max(sizes[source], 1)
        assert all(
            abs(row.copies - rate) < 1 and row.taken == row.copies * row.size
            for row in source_rows
        )


def test_sample_has_fixed_count_and_is_weighted_by_document_size(spark):
    rows = [
        (doc_id, "w " * (64 + 12 * (doc_id % 2)), "one stratum")
        for doc_id in range(20_000)
    ]
    plan_df = build_mix_plan(
        make_corpus(spark, rows, SCHEMA), MixtureConfig([1], total=0.7)
    )
    copies_by_size = dict(values(plan_df.groupBy("size").sum("copies")))
    assert sum(copies_by_size.values()) == 14_000
    assert copies_by_size == pytest.approx({64: 6400, 76: 7600}, abs=120)


def test_mixed_rows_match_plan_after_repartitioning(spark):
    documents_df = make_corpus(spark, make_variable_length_documents(), SCHEMA)
    config = MixtureConfig({"Z": 1, None: 1, "odd": 9}, 1.1)
    mixed_df = mix_sources(documents_df.repartition(7), config)
    assert mixed_df.columns == documents_df.columns
    expected = [
        (row.doc_id, row.source)
        for row in build_mix_plan(documents_df, config).collect()
        for _ in range(row.copies)
    ]
    assert Counter(values(mixed_df, "doc_id", "source")) == Counter(expected)
    assert {source for _, source in expected} == {"Z", None, "odd"}


def test_empty_table(spark):
    assert (
        build_mix_plan(make_corpus(spark, [], SCHEMA), MixtureConfig([1])).collect()
        == []
    )


def reference_uniform(seed: int, doc_id: int, text: str) -> float:
    """Reproduce Spark's xxhash64 of the seed, ID and text, and map it to a uniform value in (0, 1)."""

    def chained_hash(*fields: bytes) -> int:
        return (
            xxhash.xxh64_intdigest(fields[-1], chained_hash(*fields[:-1]))
            if fields
            else 42
        )

    text_hash = chained_hash(text.encode(), bytes(4))
    return (
        (
            chained_hash(
                struct.pack("<i", seed),
                struct.pack("<q", doc_id),
                struct.pack("<Q", text_hash),
            )
            >> 12
        )
        + 0.5
    ) / 2**52


def test_sample_matches_reference_pareto_sampling(spark, as_if_large):
    sizes = dict(enumerate(random.Random(2).choices(range(1, 200), k=500)))
    strata = defaultdict(list)
    for doc_id, size in sizes.items():
        strata[math.floor(math.log2(size) * STRATA_PER_DOUBLING)].append(doc_id)
    sampled_ids, carry = [], 0
    for _, doc_ids in sorted(strata.items(), reverse=True):
        total = sum(sizes[doc_id] for doc_id in doc_ids)
        sample_count = min(
            max(math.floor((carry + 0.37 * total) * len(doc_ids) / total + 0.5), 0),
            len(doc_ids),
        )
        carry = carry + 0.37 * total - sample_count * total / len(doc_ids)
        odds_ratios = {}
        for doc_id in doc_ids if sample_count else ():
            uniform = reference_uniform(7, doc_id, "w " * sizes[doc_id])
            inclusion_prob = min(sample_count * sizes[doc_id] / total, 1)
            odds_ratios[doc_id] = (
                uniform / (1 - uniform) * (1 - inclusion_prob) / inclusion_prob
            )
        sampled_ids += sorted(odds_ratios, key=odds_ratios.get)[:sample_count]
    documents_df = make_corpus(
        spark, [(doc_id, "w " * size, "web") for doc_id, size in sizes.items()], SCHEMA
    )
    assert values(
        build_mix_plan(documents_df, MixtureConfig([1], total=1.37, seed=7)).filter(
            "copies = 2"
        ),
        "doc_id",
    ) == sorted(sampled_ids)
