"""Validate the source tables and load them into a versioned store."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quaybook.session import run_concurrently
from quaybook.sources.schemas import SCHEMAS, SourceError, get_primary_key
from quaybook.sources.scratch import resolve_output_folder
from quaybook.sources.tables import Source, Tables, open_tables
from quaybook.sources.versioned import VERSION, StagedWrite, VersionedTable


def validate_primary_key(df: DataFrame, table: str) -> None:
    """Raise ``SourceError`` if the table's primary key has null or duplicate values."""
    key = get_primary_key(table)
    if key is None:
        return
    violation = (
        df.groupBy(key)
        .count()
        .filter(F.col(key).isNull() | (F.col("count") > 1))
        .first()
    )
    if violation is not None:
        problem = "is null" if violation[key] is None else f"is {violation[key]}"
        raise SourceError(f"{table}.{key} {problem} on {violation['count']} row(s)")


def profile_null_counts(df: DataFrame, table: str) -> DataFrame:
    """Return one row per column with the table's row count and the column's null count."""
    counts_df = df.agg(
        F.count("*").alias("row_count"),
        *(F.count(name).alias(name) for name in df.columns),
    )
    null_count = (F.col("row_count") - F.col("filled")).alias("null_count")
    return counts_df.unpivot("row_count", df.columns, "column_name", "filled").select(
        F.lit(table).alias("table_name"), "column_name", "row_count", null_count
    )


def open_stored_tables(spark: SparkSession, store: str) -> Tables:
    """Open the tables most recently loaded into ``store``, for use as the source of any job."""
    return Tables(
        spark,
        lambda name: VersionedTable(spark, f"{store}/{name}").read().drop(VERSION),
    )


def load_source_tables(
    spark: SparkSession, source: Source, store: str | None = None
) -> DataFrame:
    """Validate the schemas and primary keys of the twelve tables, store them, and return null counts per column.

    The previous load is replaced only after every table has been validated and staged.
    """
    tables = open_tables(spark, source, check=True)
    store = resolve_output_folder(spark, store, "tables")

    def validate_and_stage(name: str) -> tuple[VersionedTable, StagedWrite]:
        validate_primary_key(tables[name], name)
        target = VersionedTable(spark, f"{store}/{name}")
        return target, target.write_draft(tables[name])

    for target, staged_write in run_concurrently(spark, validate_and_stage, SCHEMAS):
        target.commit(staged_write, replacing=target.manifest.folders)
    stored_tables = open_stored_tables(spark, store)
    return reduce(
        DataFrame.union,
        (profile_null_counts(stored_tables[name], name) for name in SCHEMAS),
    )
