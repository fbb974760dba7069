"""Test the token-counting transducer against the `tokenizers` library."""

from pathlib import Path

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from quaybook.llm import jobs, tokens
from quaybook.llm.corpus import read_documents, resolve_tokenizer_path
from quaybook.llm.transducer import TokenTransducer
from tests.llm.corpora import EDGE_CASE_ROWS, make_corpus, assert_rows_equal

EDGE_CASE_FRAGMENTS = [
    *"'stmdrevl \n\t\r\x1c\x85 　.!<|>é1²中́\U0001f600",
    "  ",
    " the",
    "ing",
    "<|endoftext|>",
    "<|end",
]
TEXTS = st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS), max_size=40).map(
    "".join
) | st.text(max_size=30)


@pytest.fixture(scope="module")
def definition() -> str:
    return Path(resolve_tokenizer_path(jobs.COUNTING_TOKENIZER)).read_text(
        encoding="utf-8"
    )


@pytest.fixture(scope="module")
def machine(definition) -> TokenTransducer:
    return TokenTransducer(definition)


@pytest.fixture(scope="module")
def library_count(definition):
    tokenizer = Tokenizer.from_str(definition)
    return lambda text: len(tokenizer.encode(text or "", add_special_tokens=False))


@settings(deadline=None, max_examples=300)
@given(
    texts=st.lists(TEXTS, min_size=1, max_size=8),
    chunk=st.integers(1, 20),
    lanes=st.sampled_from([7, 1000]),
)
def test_counts_are_independent_of_chunking(
    machine, library_count, texts, chunk, lanes
):
    assert tokens.count_tokens_per_text(machine, texts, chunk, lanes).tolist() == [
        *map(library_count, texts)
    ]


@pytest.mark.parametrize(
    "unit", ["a", "-", "0", " ", "\n", "ha", "'s", "=-", "ÃÂ", "<|endoftext|>"]
)
def test_counts_long_runs_where_state_never_resynchronizes(
    machine, library_count, unit
):
    texts = [f"{prefix}{unit * 5001}x" for prefix in ("", "ab ", "1")]
    assert tokens.count_tokens_per_text(machine, texts).tolist() == [
        *map(library_count, texts)
    ]


def test_transition_cache_eviction_mid_text_preserves_count(
    machine, library_count, monkeypatch
):
    monkeypatch.setattr(tokens, "TRANSITIONS_IN_MEMORY", 10)
    text = EDGE_CASE_ROWS[-1][1][:5000]
    assert tokens.count_tokens_per_text(
        machine, [text], chunk=9, lanes=50
    ).tolist() == [library_count(text)]
    assert len(machine) < 2000


def test_rejects_unsupported_tokenizer():
    with pytest.raises(ValueError, match="byte-level"):
        TokenTransducer(
            Path(resolve_tokenizer_path(jobs.PACKING_TOKENIZER)).read_text(
                encoding="utf-8"
            )
        )


def test_job_counts_sample_data_and_edge_cases(
    spark, data_folder, library_count, tmp_path
):
    rows = [
        (row.doc_id, row.text)
        for row in read_documents(spark, data_folder / "sf0.001").collect()
    ] + EDGE_CASE_ROWS
    rows += [(-1, " a" * 1024), (-2, " a" * 1025)]
    make_corpus(spark, rows).write.parquet(str(tmp_path / "documents.parquet"))
    expected_counts = [
        (doc_id, len((text or "").encode()), library_count(text))
        for doc_id, text in rows
    ]
    assert_rows_equal(
        jobs.token_counts(spark, tmp_path),
        [(*row, row[2] > 1024) for row in expected_counts],
    )


def test_empty_table(spark):
    assert (
        tokens.count_tokens(
            make_corpus(spark, []), resolve_tokenizer_path(jobs.COUNTING_TOKENIZER)
        ).collect()
        == []
    )
