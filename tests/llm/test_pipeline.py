"""Test the corpus pipeline stage by stage and end to end."""

from collections import Counter

from tokenizers import Tokenizer

import corpus_pipeline
from quaybook.llm import jobs
from quaybook.llm.corpus import stored, resolve_tokenizer_path
from tests.llm.corpora import EDGE_CASE_ROWS, make_corpus, generate_text
from tests.support import values

SCHEMA = "doc_id long, text string, source string"


def test_each_stage_consumes_previous_stage_output(spark, tmp_path):
    clean_rows = [(i, generate_text(i, 60 + i), "abc"[i % 3]) for i in range(60)]
    duplicate_rows = [
        (100, generate_text(100, 90), "a"),
        (101, generate_text(100, 90), "b"),
        (102, generate_text(100, 90).replace(" ", "  "), "c"),
    ]
    rows = [
        *clean_rows,
        *duplicate_rows,
        (103, "buy now " * 99, "a"),
        *((*row, None) for row in EDGE_CASE_ROWS[:-1]),
    ]
    df = make_corpus(spark, rows, SCHEMA)
    ids_by_stage = {}
    df.write.parquet(str(tmp_path / "documents.parquet"))
    columns = df.columns
    initial_conf = spark.conf.getAll
    for name, stage in corpus_pipeline.STAGES:
        assert df.columns == columns
        df = stored(stage(spark, df, str(tmp_path)))
        ids_by_stage[name] = values(df, "doc_id")

    assert ids_by_stage["quality_rules"] == [
        None,
        None,
        *range(60),
        100,
        101,
        102,
        9005,
        9005,
        9005,
    ]
    assert ids_by_stage["exact_dedup"] == [None, None, *range(60), 101, 102, 9005, 9005]
    assert ids_by_stage["simhash_near_dedup"] == [
        None,
        None,
        *range(60),
        101,
        9005,
        9005,
    ]
    assert (
        set(ids_by_stage["source_mixing"]) <= set(ids_by_stage["simhash_near_dedup"])
        and 90 <= len(ids_by_stage["source_mixing"]) <= 105
    )
    assert Counter(ids_by_stage["best_fit_packing"]) == Counter(
        ids_by_stage["source_mixing"]
    )
    assert values(corpus_pipeline.run(spark, str(tmp_path))) == values(df)
    assert spark.conf.getAll == initial_conf


def test_long_document_is_not_truncated(spark, tmp_path):
    doc_id, text = EDGE_CASE_ROWS[-1]
    rows = [(doc_id - 1, text, "a"), (doc_id, text, "a"), (1, f"{text} more", "a")]
    make_corpus(spark, rows, SCHEMA).write.parquet(str(tmp_path / "documents.parquet"))
    token_count = (
        len(
            Tokenizer.from_file(resolve_tokenizer_path(jobs.PACKING_TOKENIZER)).encode(
                text, add_special_tokens=False
            )
        )
        + 1
    )
    pieces = values(
        corpus_pipeline.run(spark, str(tmp_path)), "doc_id", "start", "length"
    )
    assert set(pieces) == {
        (doc_id, start, min(token_count - start, 2048))
        for start in range(0, token_count, 2048)
    }


def test_empty_table(spark, tmp_path):
    make_corpus(spark, [], SCHEMA).write.parquet(str(tmp_path / "documents.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
