"""Shared helpers for corpus operators: reading documents, deriving document keys and materializing intermediate results.

Edge cases are handled as follows, unless an operator documents otherwise:

- Null text is treated as an empty string. Texts are never truncated.
- A document is identified by its ``doc_id`` and text, so rows with a shared or null id can still be distinguished.
- "Earlier" means a lower ``doc_id``. Null ids sort last, and ties are broken by a hash of the text.
- Duplicate rows (same id and text) are one document, and each of them receives that document's result.
- Empty input produces an empty result with the usual schema.
- Extra columns may have any name. Reports omit them, and filters pass them through unchanged.
"""

import os
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quaybook.functions.columns import alias_columns
from quaybook.operators.joins import first_per_key, lookup_join
from quaybook.sources.scratch import materialize

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
DOC_KEY = ["doc", "tag"]

_NULL_ID_SENTINEL = 2**63 - 1
_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def read_documents(spark: SparkSession, data_dir: str | os.PathLike) -> DataFrame:
    """Read the ``documents`` Parquet table from ``data_dir``."""
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def resolve_tokenizer_path(
    filename: str, tokenizer_dir: str | os.PathLike | None = None
) -> str:
    """Return the path of a vocabulary file in ``tokenizer_dir``, which defaults to ``$TOKENIZER_DIR``."""
    if not (tokenizer_dir := tokenizer_dir or os.environ.get("TOKENIZER_DIR")):
        raise ValueError(f"name the folder that holds {filename}, or set TOKENIZER_DIR")
    return os.path.join(tokenizer_dir, filename)


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings."""
    return F.coalesce("text", F.lit(""))


def split_words(text: Column) -> Column:
    """Split text into words on ASCII whitespace."""
    return F.regexp_extract_all(text, F.lit(WORD_PATTERN), 0)


def doc_key_columns() -> list[Column]:
    """Return the two non-null ``DOC_KEY`` columns, which identify and order documents."""
    doc_id = F.col("doc_id").cast("long")
    return alias_columns(
        doc=F.coalesce(doc_id, F.lit(_NULL_ID_SENTINEL)),
        tag=F.xxhash64(text_or_empty(), doc_id.isNull()),
    )


def select_keyed_texts(documents_df: DataFrame) -> DataFrame:
    """Select the ``DOC_KEY`` columns, ``doc_id`` and ``text``, with null text replaced by an empty string."""
    return documents_df.select(
        *doc_key_columns(),
        *alias_columns(doc_id=F.col("doc_id").cast("long"), text=text_or_empty()),
    )


def deduplicate_keyed_texts(texts_df: DataFrame) -> DataFrame:
    """Deduplicate the output of :func:`select_keyed_texts`, so that work per document is bounded by its text size.

    Duplicates are first detected on the keys alone, which avoids grouping unique rows by their full text.
    """
    duplicate_keys_df = stored(
        texts_df.groupBy(*DOC_KEY).count().filter("count > 1").select(*DOC_KEY)
    )
    if duplicate_keys_df.isEmpty():
        return texts_df
    deduplicated_df = stored(
        lookup_join(texts_df, duplicate_keys_df, DOC_KEY, "left_semi").distinct()
    )
    return lookup_join(texts_df, duplicate_keys_df, DOC_KEY, "left_anti").unionByName(
        deduplicated_df
    )


def attach_document_row(
    documents_df: DataFrame, selected_df: DataFrame, key_cols: Sequence[Column]
) -> DataFrame:
    """Add ``row``, a struct of all columns of one matching document, to each row of ``selected_df``.

    ``key_cols`` derives the join key from a document. The key must be non-null and unique in ``selected_df``. Each task
    keeps one row per key before the shuffle, so heavily duplicated rows do not cause skew.
    """
    keyed_df = documents_df.select(*key_cols, F.struct("*").alias("row"))
    join_keys = keyed_df.columns[:-1]
    return first_per_key(keyed_df, join_keys, join_keys[:1]).join(
        selected_df, join_keys
    )


def merge_spans(spans_df: DataFrame, max_gap: int = 0) -> DataFrame:
    """Merge each document's half-open ``[start, end)`` spans that overlap or are at most ``max_gap`` apart."""
    window = Window.partitionBy(*DOC_KEY).orderBy("start", "end")
    prev_max_end = F.max("end").over(window.rowsBetween(Window.unboundedPreceding, -1))
    new_group_start = F.when(
        prev_max_end.isNull() | (F.col("start") > prev_max_end + max_gap),
        F.col("start"),
    )
    group_start = F.max("opening").over(
        window.rowsBetween(Window.unboundedPreceding, 0)
    )
    labeled_df = spans_df.withColumn("opening", new_group_start).withColumn(
        "start", group_start
    )
    return labeled_df.groupBy(*DOC_KEY, "start").agg(F.max("end").alias("end"))


def stored(df: DataFrame) -> DataFrame:
    """Materialize a DataFrame in the shared scratch directory and let Spark clean up its upstream shuffle files.

    Downstream steps, and retries after executor loss, read from the materialized table. The session configuration is
    restored afterwards.
    """
    conf = df.sparkSession.conf
    if conf.get(_SHUFFLE_CLEANUP_CONF, None) is not None:
        return materialize(df)
    conf.set(_SHUFFLE_CLEANUP_CONF, True)
    try:
        return materialize(df)
    finally:
        conf.unset(_SHUFFLE_CLEANUP_CONF)
