"""Test the histogram bin-packing solver against bounds, and the round trip through packed sequences."""

import struct
import zlib
from collections import Counter
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from quaybook.llm import jobs
from quaybook.llm.configurations import (
    SHARPNESS_LEVELS,
    best_fit_decreasing,
    dual_lower_bound,
    solve_fractional_packing,
    build_knapsack_table,
    pack_histogram,
    solve_rounded_packing,
)
from quaybook.llm.corpus import resolve_tokenizer_path
from quaybook.llm.packing import pack_documents, build_training_sequences
from quaybook.llm.word_encoder import WordEncoder
from tests.llm.corpora import EDGE_CASE_ROWS, make_corpus, generate_text
from tests.support import values

COUNTS = st.lists(st.sampled_from([0, 0, 1, 2, 7, 10**10]), min_size=1, max_size=30)
HISTOGRAMS = COUNTS.map(lambda counts: np.array([0, *counts]))
EDGE_CASE_FRAGMENTS = [
    *"aAΣİ's1.,\n\t \x1c\x85 ́\U0001f600",
    "word",
    "<|endoftext|>",
    "<|STARTOFTEXT|>",
]


@settings(deadline=None)
@given(st.dictionaries(st.integers(1, 40), st.integers(1, 99), min_size=1))
def test_knapsack_table(prices):
    best = [0]
    for capacity in range(1, 41):
        best.append(
            max(
                [
                    0,
                    *(
                        best[capacity - length] + price
                        for length, price in prices.items()
                        if length <= capacity
                    ),
                ]
            )
        )
    assert (
        build_knapsack_table(*np.array(sorted(prices.items())).T, 40).tolist() == best
    )


def count_packed_lengths(bins: Counter, size: int) -> list:
    return [
        sum(bin_count * pieces.count(length) for pieces, bin_count in bins.items())
        for length in range(size)
    ]


@settings(deadline=None)
@given(HISTOGRAMS)
def test_packed_lengths_match_histogram(histogram):
    assert count_packed_lengths(
        solve_fractional_packing(histogram), len(histogram)
    ) == pytest.approx(histogram.tolist())
    bins = pack_histogram(histogram)
    assert count_packed_lengths(bins, len(histogram)) == histogram.tolist()
    assert all(
        0 < sum(pieces) < len(histogram) and bin_count > 0
        for pieces, bin_count in bins.items()
    )


def optimal_bin_count(lengths: list[int], capacity: int) -> int:
    """Return the optimal bin count using a bitmask DP that minimizes (bin count, last bin fill) per subset."""
    best = [(0, capacity)]
    for subset in range(1, 1 << len(lengths)):
        transitions = (
            (*best[subset ^ 1 << i], length)
            for i, length in enumerate(lengths)
            if subset >> i & 1
        )
        best.append(
            min(
                (bins, fill + n) if fill + n <= capacity else (bins + 1, n)
                for bins, fill, n in transitions
            )
        )
    return best[-1][0]


def test_small_cases_are_near_optimal():
    extra_bins = []
    for lengths in np.random.default_rng(1).integers(3, 30, (150, 10)).tolist():
        histogram = np.bincount(lengths, minlength=41)
        optimum = optimal_bin_count(lengths, 40)
        assert dual_lower_bound(histogram) <= optimum
        extra_bins.append(pack_histogram(histogram).total() - optimum)
    assert set(extra_bins) <= {0, 1} and sum(extra_bins) <= len(extra_bins) / 20


def test_linear_program_packs_most_of_realistic_corpus():
    lengths = np.random.default_rng(1).lognormal(6.4, 1, 250_000).astype(int) % 2048 + 1
    histogram = np.bincount(lengths, minlength=2049)
    bins, residual = solve_rounded_packing(histogram, SHARPNESS_LEVELS[0])
    assert residual.sum() < 0.05 * len(lengths) and pack_histogram(
        histogram
    ) == best_fit_decreasing(bins, residual)
    assert best_fit_decreasing(bins, residual).total() <= 1.001 * lengths.sum() / 2048


def test_beats_best_fit_decreasing_on_its_worst_case():
    histogram = np.bincount(
        [510] * 600 + [270] * 600 + [260] * 600 + [230] * 1200, minlength=1001
    )
    assert best_fit_decreasing(Counter(), histogram).total() == 1100
    assert pack_histogram(histogram).total() <= 945


@pytest.fixture(
    scope="module", params=[jobs.PACKING_TOKENIZER, jobs.COUNTING_TOKENIZER]
)
def encoders(request) -> tuple[WordEncoder, Tokenizer]:
    tokenizer_json = Path(resolve_tokenizer_path(request.param)).read_text(
        encoding="utf-8"
    )
    return WordEncoder(tokenizer_json, words_in_memory=20), Tokenizer.from_str(
        tokenizer_json
    )


@settings(deadline=None, max_examples=200)
@given(
    texts=st.lists(
        st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS)).map("".join) | st.text(),
        min_size=1,
    )
)
def test_word_encoder_matches_reference_tokenizer(encoders, texts):
    ids, offsets = encoders[0].encode(pa.array(texts))
    expected = [
        encoders[1].encode(text, add_special_tokens=False).ids for text in texts
    ]
    assert [part.tolist() for part in np.split(ids, offsets[1:-1])] == expected


def test_packed_sequences_round_trip_every_row(spark, as_if_large):
    path = resolve_tokenizer_path(jobs.PACKING_TOKENIZER)
    capacity = 64
    rows = [(i, generate_text(i, i % 40)) for i in range(150)] + [
        (200, "a " * 63),
        (201, "a " * 64),
    ]
    tokenizer = Tokenizer.from_file(path)
    expected = Counter()
    for doc_id, text in rows + EDGE_CASE_ROWS:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        expected.update(
            (doc_id, start // capacity, start, *ids[start : start + capacity])
            for start in range(0, len(ids), capacity)
        )

    packed_df = pack_documents(
        make_corpus(spark, rows + EDGE_CASE_ROWS), path, capacity, with_ids=True
    )
    sequences = dict(values(build_training_sequences(packed_df), "sequence_id", "ids"))
    actual = Counter()
    for piece in packed_df.collect():
        ids = sequences[piece.sequence_id][piece.offset : piece.offset + piece.length]
        assert piece.ids_crc32 == zlib.crc32(struct.pack(f"<{piece.length}I", *ids))
        actual[(piece.doc_id, piece.piece, piece.start, *ids)] += 1
    assert actual == expected
    assert (
        sorted(sequences) == list(range(len(sequences)))
        and max(map(len, sequences.values())) == capacity
    )


def test_job_sequence_count_is_near_lower_bound(spark, data_folder):
    packed_df = jobs.best_fit_packing(spark, data_folder / "sf0.01")
    sequence_lengths = Counter()
    for sequence_id, offset, length in values(
        packed_df, "sequence_id", "offset", "length"
    ):
        assert offset == sequence_lengths[sequence_id] <= 2048 - length
        sequence_lengths[sequence_id] += length
    assert len(sequence_lengths) <= sequence_lengths.total() / 2048 + 2


def test_empty_table(spark):
    assert (
        pack_documents(
            make_corpus(spark, []), resolve_tokenizer_path(jobs.PACKING_TOKENIZER)
        ).collect()
        == []
    )
