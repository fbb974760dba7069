"""Jobs that run each corpus operator with its production settings on the full ``documents`` table in a folder."""

from os import PathLike

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quaybook.functions.columns import alias_columns
from quaybook.llm import (
    collocations,
    exact,
    licenses,
    lines,
    merkle,
    mixing,
    packing,
    passages,
    quality,
    repeats,
    simhash,
    token_files,
    tokens,
)
from quaybook.llm.corpus import read_documents, resolve_tokenizer_path
from quaybook.sources.scratch import resolve_output_folder

FolderPath = str | PathLike

COUNTING_TOKENIZER = "byte_bpe_50k.json"
TOKEN_LIMIT = 1024
TRAINING_TOKENIZER = "byte_bpe_50k.json"
PACKING_TOKENIZER = "word_bpe_49k.json"
MAX_SEQUENCE_LENGTH = 2048
SHINGLE_WORDS, MAX_BIT_DISTANCE = 3, 2
MIXTURE = mixing.MixtureConfig(weights=(3, 1, 2), total=1.5, max_copies=2)


def line_dedup(spark: SparkSession, folder: FolderPath) -> DataFrame:
    """Remove lines that are within edit distance 1 of an earlier line."""
    return lines.dedup_lines(read_documents(spark, folder), max_edits=1)


def exact_dedup(spark: SparkSession, folder: FolderPath) -> DataFrame:
    """Map each document to the one retained among those with identical text."""
    return exact.find_exact_duplicates(read_documents(spark, folder))


def substring_dedup(spark: SparkSession, folder: FolderPath) -> DataFrame:
    """Remove passages of 50 or more words that are at least 80% similar to a passage in an earlier document."""
    cleaned = passages.dedup_passages(read_documents(spark, folder))
    return cleaned.withColumn(
        "source_ids", F.sort_array(F.array_distinct("passages.source_id"))
    )


def suffix_array_dedup(spark: SparkSession, folder: FolderPath) -> DataFrame:
    """Report how much of each document is covered by repeated 200-byte substrings, with a hash of the remainder."""
    cleaned = repeats.remove_repeated_substrings(
        read_documents(spark, folder), min_bytes=200
    )
    summary_cols = alias_columns(
        n_removed=F.col("n_bytes") - F.length("kept"),
        n_spans=F.size("spans").cast("long"),
        kept_sha256=F.sha2("kept", 256),
    )
    return cleaned.select("doc_id", "n_bytes", *summary_cols)


def simhash_near_dedup(spark: SparkSession, folder: FolderPath) -> DataFrame:
    """Return each document's hexadecimal SimHash fingerprint and its near-duplicate group."""
    groups = simhash.find_near_duplicates(
        read_documents(spark, folder), SHINGLE_WORDS, MAX_BIT_DISTANCE
    )
    return groups.withColumn(
        "fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0")
    )


def quality_rules(spark: SparkSession, folder: FolderPath) -> DataFrame:
    """Return each document's quality metrics, whether it fails a base threshold, and whether it passes every rule."""
    report = quality.build_quality_report(read_documents(spark, folder))
    base_rules = F.lit([threshold.name for threshold in quality.BASE_THRESHOLDS])
    leading_cols = [
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    base_failed = F.arrays_overlap("failed_rules", base_rules).alias("base_failed")
    return report.select(
        *leading_cols, base_failed, "kept", *report.drop(*leading_cols, "kept").columns
    )


def token_counts(
    spark: SparkSession, folder: FolderPath, tokenizers: FolderPath | None = None
) -> DataFrame:
    """Count the bytes and tokens in each document, and flag documents that exceed the token limit."""
    counts = tokens.count_tokens(
        read_documents(spark, folder),
        resolve_tokenizer_path(COUNTING_TOKENIZER, tokenizers),
    )
    return counts.withColumn("over_limit", F.col("n_tokens") > TOKEN_LIMIT)


def best_fit_packing(
    spark: SparkSession, folder: FolderPath, tokenizers: FolderPath | None = None
) -> DataFrame:
    """Assign each document chunk a position in a training sequence."""
    tokenizer = resolve_tokenizer_path(PACKING_TOKENIZER, tokenizers)
    return packing.pack_documents(
        read_documents(spark, folder), tokenizer, MAX_SEQUENCE_LENGTH
    )


def source_mixing(spark: SparkSession, folder: FolderPath) -> DataFrame:
    """Compute how many words each document contributes to the training mix."""
    return mixing.build_mix_plan(read_documents(spark, folder), MIXTURE)


def license_scan(spark: SparkSession, folder: FolderPath) -> DataFrame:
    """Detect the licences declared in each document."""
    return licenses.scan_licenses(read_documents(spark, folder))


def token_binary_output(
    spark: SparkSession,
    folder: FolderPath,
    output: FolderPath | None = None,
    tokenizers: FolderPath | None = None,
) -> DataFrame:
    """Write each document's token ids to binary shards, and return its location as recorded in the output files."""
    tokenizer = resolve_tokenizer_path(TRAINING_TOKENIZER, tokenizers)
    output = resolve_output_folder(spark, output, "tokens")
    return token_files.write_token_files(
        read_documents(spark, folder), tokenizer, output
    ).documents()


def merkle_manifest(spark: SparkSession, folder: FolderPath) -> DataFrame:
    """Return each document's Merkle leaf, source root, corpus root and inclusion proof."""
    return merkle.build_manifest(read_documents(spark, folder))


def phrase_collocations(spark: SparkSession, folder: FolderPath) -> DataFrame:
    """Return the 2000 strongest collocations per language, among 2- to 5-word phrases occurring at least 100 times."""
    return collocations.mine_collocations(read_documents(spark, folder))
