"""Test that token shards round-trip exactly, using the `tokenizers` library as the reference."""

import zlib
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from quaybook.llm import elias_fano, jobs
from quaybook.llm.chunk_encoder import ChunkEncoder
from quaybook.llm.corpus import read_documents, resolve_tokenizer_path
from quaybook.llm.token_files import Shard, TokenFiles, write_token_files
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    make_corpus,
    generate_text,
    assert_rows_equal,
)
from tests.llm.test_tokens import TEXTS
from tests.support import values


def reference_token_ids(
    tokenizer_name: str, texts: list[str | None], end_id: int = 0
) -> list[list[int]]:
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(tokenizer_name))
    return [
        [*tokenizer.encode(text or "", add_special_tokens=False).ids, end_id]
        for text in texts
    ]


@pytest.fixture(scope="module")
def encoders():
    tokenizer_json = Path(resolve_tokenizer_path(jobs.TRAINING_TOKENIZER)).read_text(
        encoding="utf-8"
    )
    assert ChunkEncoder.suits(tokenizer_json)
    return ChunkEncoder(tokenizer_json, bytes_in_memory=2000), Tokenizer.from_str(
        tokenizer_json
    )


@given(st.lists(st.integers(0, 2**64 - 1) | st.integers(0, 50), max_size=60))
def test_elias_fano_round_trip_and_lookup(numbers):
    numbers.sort()
    encoded = elias_fano.encode(np.array(numbers, np.uint64))
    sequence = elias_fano.EliasFano(b"abc" + encoded, 3)
    assert (list(sequence), sequence.end) == (numbers, 3 + len(encoded))
    assert list(sequence.find(7)) == [
        i for i, number in enumerate(numbers) if number == 7
    ]


def test_encoded_offsets_are_near_optimal_size():
    lengths = np.random.default_rng(1).integers(1, 2000, 50_000)
    lengths[777] = 30_000_000
    offsets = np.cumsum(lengths)
    encoded = elias_fano.encode(offsets)
    indices = np.random.default_rng(2).permutation(len(lengths))
    assert (elias_fano.EliasFano(encoded).take(indices) == offsets[indices]).all()
    assert 8 * len(encoded) / len(lengths) < np.log2(lengths.mean()) + 2.25


def assert_encoder_matches_library(encoders, texts):
    encoder, tokenizer = encoders
    ids, offsets = encoder.encode(pa.array(texts, pa.string()))
    assert [part.tolist() for part in np.split(ids, offsets[1:-1])] == [
        tokenizer.encode(text).ids for text in texts
    ]


@settings(max_examples=300, deadline=None)
@given(texts=st.lists(TEXTS, min_size=1, max_size=4))
def test_chunk_encoder_matches_reference_tokenizer(encoders, texts):
    assert_encoder_matches_library(encoders, texts)


def test_chunking_does_not_split_whitespace_runs(encoders):
    whitespace_chars = [chr(code) for code in range(0x3001) if chr(code).isspace()] + [
        "᠎",
        "​",
    ]
    assert_encoder_matches_library(
        encoders,
        [f"a{char} {char}  b.{char}\n\nc {char}!" for char in whitespace_chars],
    )


@pytest.mark.parametrize(
    ("name", "end_id"), [(jobs.TRAINING_TOKENIZER, 0), (jobs.PACKING_TOKENIZER, 70_000)]
)
def test_edge_cases_round_trip_across_many_shards(
    spark, as_if_large, tmp_path, name, end_id
):
    extreme_id_rows = [(-(2**63), "lowest"), (2**63 - 1, "highest <|endoftext|> id")]
    rows = (
        [(i * 7919 % 503, generate_text(i, i % 40)) for i in range(200)]
        + EDGE_CASE_ROWS
        + extreme_id_rows
    )
    write_token_files(
        make_corpus(spark, rows),
        resolve_tokenizer_path(name),
        tmp_path,
        end_id,
        shard_tokens=700,
    )
    files = TokenFiles(spark.newSession(), tmp_path)
    actual = sorted(
        files.documents(with_ids=True).collect(), key=lambda row: row["start"]
    )
    expected = zip(
        [doc_id for doc_id, _ in rows],
        reference_token_ids(name, [text for _, text in rows], end_id),
    )
    assert sorted(((row["doc_id"], row["ids"]) for row in actual), key=repr) == sorted(
        expected, key=repr
    )
    assert [row["doc_id"] for row in actual] == sorted(
        doc_id for doc_id, _ in rows if doc_id is not None
    ) + [None, None]
    assert [row["start"] for row in actual] == np.cumsum(
        [0, *(len(row["ids"]) for row in actual[:-1])]
    ).tolist()

    fetched_df = files.fetch([9005, 2**63 - 1, 123_456])
    assert_rows_equal(
        fetched_df, [tuple(row) for row in actual if row["doc_id"] in (9005, 2**63 - 1)]
    )
    assert (
        len(fetched_df.inputFiles()) - len(files.index().inputFiles())
        <= 3
        < files.index().count() / 5
    )
    assert files.fetch([]).collect() == []


def test_job_output_matches_shard_contents(spark, data_folder, tmp_path):
    doc_ids, texts = zip(
        *values(read_documents(spark, data_folder / "sf0.001"), "doc_id", "text")
    )
    token_ids = reference_token_ids(jobs.TRAINING_TOKENIZER, texts)
    checksums = (zlib.crc32(np.array(doc_tokens, "<u4")) for doc_tokens in token_ids)
    expected = zip(
        doc_ids,
        np.cumsum([0, *map(len, token_ids)]).tolist(),
        map(len, token_ids),
        checksums,
    )
    assert_rows_equal(
        jobs.token_binary_output(spark, data_folder / "sf0.001", tmp_path),
        list(expected),
    )

    contents = [path.read_bytes() for path in sorted(tmp_path.glob("shards/part-*"))]
    assert (
        np.concatenate([Shard(content).ids for content in contents]).tolist()
        == np.concatenate(token_ids).tolist()
    )
    # Deliberately corrupt a shard to check that it is rejected.
    with pytest.raises(ValueError, match="damaged"):
        Shard(contents[0][:-9] + b"\xff" * 8 + b"\n")


def test_empty_table(spark, tmp_path):
    files = write_token_files(
        make_corpus(spark, []),
        resolve_tokenizer_path(jobs.TRAINING_TOKENIZER),
        tmp_path,
    )
    assert files.documents().columns == ["doc_id", "start", "n_tokens", "ids_crc32"]
    assert files.documents().collect() == []
