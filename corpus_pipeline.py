"""Pipeline from raw documents to packed training sequences: filtering, exact and near deduplication, mixing, packing.

Each stage takes the session, the previous stage's output and the table directory. All stages except the last preserve
their input columns. The first stage drops null and blank texts, and the second drops duplicate rows. Null ids and
sources pass through, as do extra columns of any name. Texts are never truncated, and empty input produces empty
output.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from quaybook.llm import exact, jobs, mixing, packing, quality, simhash
from quaybook.llm.corpus import read_documents, stored, resolve_tokenizer_path
from quaybook.sources.scratch import release_materialized


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail a quality threshold."""
    return quality.filter_by_quality(docs)


def exact_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate identical texts, keeping the document with the largest id."""
    return exact.drop_exact_duplicates(docs)


def simhash_near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove near-duplicates with SimHash, keeping the document with the smallest id in each group."""
    return simhash.drop_near_duplicates(docs, jobs.SHINGLE_WORDS, jobs.MAX_BIT_DISTANCE)


def source_mixing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample each source to its target share. Repeated documents keep their id."""
    return mixing.mix_sources(docs, jobs.MIXTURE)


def best_fit_packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign each document chunk to a position in a training sequence."""
    return packing.pack_documents(
        docs, resolve_tokenizer_path(jobs.PACKING_TOKENIZER), jobs.MAX_SEQUENCE_LENGTH
    )


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("quality_rules", quality_rules),
    ("exact_dedup", exact_dedup),
    ("simhash_near_dedup", simhash_near_dedup),
    ("source_mixing", source_mixing),
    ("best_fit_packing", best_fit_packing),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each stage's output as Parquet."""
    docs = read_documents(spark, sf_dir)
    for _, stage in STAGES:
        docs, previous_docs = stored(stage(spark, docs, sf_dir)), docs
        release_materialized(previous_docs)
    return docs
