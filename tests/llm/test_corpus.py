"""Test document keys and deduplication, including skew from a heavily duplicated row."""

from pyspark.sql import DataFrame

from quaybook.llm.corpus import (
    DOC_KEY,
    deduplicate_keyed_texts,
    doc_key_columns,
    select_keyed_texts,
    attach_document_row,
)
from tests.llm.corpora import EDGE_CASE_ROWS, make_corpus, assert_rows_equal

ROWS = [*EDGE_CASE_ROWS, *[(None, "one row, many times")] * 3000]


def get_shuffle_row_counts(df: DataFrame) -> list[int]:
    """Execute the query and return the number of rows written by each hash-partitioned shuffle."""
    df.collect()
    stack = [df._jdf.queryExecution().executedPlan().executedPlan()]
    counts = []
    while stack:
        node = stack.pop()
        if node.nodeName().endswith("QueryStage"):
            node = node.plan()
        if (
            node.nodeName() == "Exchange"
            and "hashpartitioning" in node.outputPartitioning().toString()
        ):
            counts.append(node.metrics().apply("shuffleRecordsWritten").value())
        stack += [node.children().apply(i) for i in range(node.children().size())]
    return counts


def test_deduplication_keeps_one_row_per_document(spark, as_if_large):
    texts_df = deduplicate_keyed_texts(select_keyed_texts(make_corpus(spark, ROWS)))
    assert_rows_equal(
        texts_df.select("doc_id", "text"),
        [(doc_id, text or "") for doc_id, text in set(ROWS)],
    )


def test_duplicate_rows_are_combined_before_shuffle(spark, as_if_large):
    documents_df = make_corpus(spark, ROWS)
    keys_df = select_keyed_texts(documents_df).select(*DOC_KEY).distinct()
    result_df = attach_document_row(documents_df, keys_df, doc_key_columns()).select(
        "row.doc_id", "row.text"
    )
    assert max(get_shuffle_row_counts(result_df)) < 50
    assert_rows_equal(result_df, list(set(ROWS)))
