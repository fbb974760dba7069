"""Inputs of the payables and receivables extracts, stored for partition pruning and shuffle-free joins.

Documents and lines are both partitioned by the document's company, ledger and invoice month, and bucketed identically
by ``JOIN_KEY``. To avoid skew, a document with very many lines is salted into slices, each with a copy of the document.
Spark reads bucketing metadata only from its catalog, so opening a store registers two external tables there.
The store is written by ``plans.publishing.ledger_periods``.
"""

from collections.abc import Sequence
from hashlib import sha256

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quaybook.functions.columns import ColumnOrName
from quaybook.functions.dates import TimestampLike, timestamp_lit
from quaybook.functions.ledger import PAYABLE, RECEIVABLE
from quaybook.sources.stores import Store

DOCUMENTS, LINES = "documents", "lines"
PARTITION_COLUMNS = ["company", "ledger", "month"]
JOIN_KEY = ["ah_pk", "slice"]

# Fallback partition values: OTHER for unknown companies and other ledgers, UNDATED for documents without a date.
OTHER, UNDATED = "other", 0


def ledger_partition(ledger: Column) -> Column:
    """Return the partition value for a ledger code."""
    return F.when(ledger.isin(PAYABLE, RECEIVABLE), ledger).otherwise(OTHER)


def month_partition(timestamp: ColumnOrName) -> Column:
    """Return the ``yyyyMM`` partition value for a timestamp, such as 202407."""
    return F.coalesce(F.year(timestamp) * 100 + F.month(timestamp), F.lit(UNDATED))


def _catalog_table_name(path: str) -> str:
    return f"quaybook_ledger_{sha256(path.encode()).hexdigest()[:20]}"


def write_bucketed(df: DataFrame, path: str, buckets: int) -> DataFrame:
    """Write ``df`` to a new folder, with one sorted file per partition and bucket, and return the resulting table."""
    spark = df.sparkSession
    num_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    bucket = F.pmod(F.hash(*JOIN_KEY), F.lit(buckets))
    writer = df.repartition(
        num_partitions, *PARTITION_COLUMNS, bucket
    ).write.partitionBy(*PARTITION_COLUMNS)
    writer.bucketBy(buckets, *JOIN_KEY).sortBy(*JOIN_KEY).saveAsTable(
        _catalog_table_name(path), "parquet", path=path
    )
    return spark.table(_catalog_table_name(path))


class LedgerStore(Store):
    """A source for the payables and receivables extracts that supports all their usual parameters."""

    WHOLE_TABLES = ("ref_code", "ref_exchange_rate")

    def bucketed(self, name: str) -> DataFrame:
        """Return the ``LINES`` or ``DOCUMENTS`` table, registering it if needed. Documents have one row per slice."""
        path = f"{self.folder}/{name}"
        table = _catalog_table_name(path)
        bucket_columns = ", ".join(JOIN_KEY)
        if not self.spark.catalog.tableExists(table):
            escaped_path = path.replace("\\", "\\\\").replace("'", "\\'")
            self.spark.sql(
                f"CREATE TABLE IF NOT EXISTS {table} ({self.notes[name]}) USING parquet"
                f" PARTITIONED BY ({', '.join(PARTITION_COLUMNS)})"
                f" CLUSTERED BY ({bucket_columns}) SORTED BY ({bucket_columns}) INTO {self.notes['buckets']} BUCKETS LOCATION '{escaped_path}'"
            )
            self.spark.catalog.recoverPartitions(table)
        return self.spark.table(table)

    @staticmethod
    def partitions(
        company_keys: Sequence[object],
        ledger: str,
        start: TimestampLike | None,
        last_day: TimestampLike | None,
    ) -> Column:
        """Build a partition filter covering a ledger's documents from ``start`` until 24 hours after ``last_day``.

        ``company_keys`` are primary keys of the company table. If empty, the filter selects unknown companies.
        """
        predicate = F.col("company").isin([*map(str, company_keys)] or [OTHER])
        predicate &= F.col("ledger") == ledger_partition(F.lit(ledger))
        if start is not None:
            predicate &= F.col("month") >= month_partition(timestamp_lit(start))
        if last_day is not None:
            end_timestamp = timestamp_lit(last_day) + F.expr(
                "INTERVAL '23:59:59.999999' HOUR TO SECOND"
            )
            predicate &= F.col("month") <= month_partition(end_timestamp)
        return predicate

    def with_lines(
        self, documents_df: DataFrame, partition_filter: Column
    ) -> DataFrame:
        """Join stored documents to their lines in the selected partitions. A document without lines keeps one row."""
        joined_df = documents_df.join(
            self.bucketed(LINES).filter(partition_filter).drop(*PARTITION_COLUMNS),
            JOIN_KEY,
            "left",
        )
        return joined_df.filter(F.isnotnull("al_pk") | (F.col("line_count") == 0))
