"""Write the partitioned ledger store, so that an extract reads only the company, ledger and months it needs."""

import math
from os import PathLike

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quaybook.functions.columns import alias_columns
from quaybook.functions.money import zero_if_null, total
from quaybook.operators.joins import lookup_join
from quaybook.operators.sizing import input_bytes
from quaybook.plans.ledger.documents import keyed_lines
from quaybook.plans.ledger.extracts import (
    ap_master_extract,
    ar_extract_for_debtor_period,
)
from quaybook.plans.ledger.rates import jobs_with_rates
from quaybook.sources import ledger_store as layout
from quaybook.sources.ledger_store import (
    DOCUMENTS,
    LINES,
    OTHER,
    PARTITION_COLUMNS,
    UNDATED,
    LedgerStore,
)
from quaybook.sources.scratch import (
    materialize,
    resolve_output_folder,
    release_materialized,
)
from quaybook.sources.tables import Source, Tables, open_tables

LINES_PER_SLICE = 100_000

_ONE_BUCKET_BYTES = 4 << 20
_MAX_BUCKETS = 8192


def bucket_count(line_bytes: int) -> int:
    """Return the bucket count for an input size. Square-root scaling balances join parallelism against file size."""
    return min(math.isqrt(line_bytes // _ONE_BUCKET_BYTES) + 1, _MAX_BUCKETS)


def _assign_document_partitions(tables: Tables, slice_lines: int) -> DataFrame:
    """Add the partition columns, ``line_count`` and number of ``slices`` to each document."""
    companies = tables.companies.select(
        *alias_columns(ah_gc="gc_pk", company=F.col("gc_pk").cast("string"))
    )
    with_line_counts = tables.documents.join(
        keyed_lines(tables).groupBy("ah_pk").count(), "ah_pk", "left"
    )
    return lookup_join(with_line_counts, companies, "ah_gc").select(
        *tables.documents.columns,
        *alias_columns(
            line_count=zero_if_null("count"),
            slices=F.coalesce(F.ceil(F.col("count") / slice_lines), F.lit(1)).cast(
                "int"
            ),
            company=F.coalesce("company", F.lit(OTHER)),
            ledger=layout.ledger_partition(F.col("ah_ledger")),
            month=layout.month_partition("ah_invoicedate"),
        ),
    )


def write_ledger_store(
    tables: Tables,
    folder: str | PathLike,
    buckets: int | None = None,
    slice_lines: int = LINES_PER_SLICE,
) -> LedgerStore:
    """Write all documents and lines to a new folder. By default, the size of the lines table sets the bucket count.

    Documents are denormalised with the job, job rate and organisation columns that the extracts need, so the extracts
    read no other growing table. Orphan lines go to the ``OTHER`` company and ledger partition.
    """
    folder, buckets = LedgerStore.begin(tables.spark, folder), buckets or bucket_count(
        input_bytes(tables.lines)
    )
    partitioned_docs = materialize(_assign_document_partitions(tables, slice_lines))

    organisations = tables.organisations.select(
        "oh_pk", "oh_code", "cus_codes", F.col("oh_pk").alias("ah_oh")
    )
    documents = lookup_join(
        partitioned_docs,
        jobs_with_rates(tables).withColumn("has_job", F.lit(True)),
        "ah_jh",
    )
    documents = lookup_join(documents, organisations, "ah_oh")
    documents = documents.withColumn(
        "slice", F.explode(F.sequence(F.lit(0), F.col("slices") - 1))
    ).drop("slices")

    lines = lookup_join(
        keyed_lines(tables),
        partitioned_docs.select("ah_pk", "slices", *PARTITION_COLUMNS),
        "ah_pk",
    )
    lines = lines.fillna(
        {"company": OTHER, "ledger": OTHER, "month": UNDATED, "slices": 2**31 - 1}
    )
    lines = lines.withColumn(
        "slice", F.pmod(F.xxhash64("al_pk"), "slices").cast("int")
    ).drop("slices")

    outputs = {DOCUMENTS: documents, LINES: lines}
    written = {
        name: layout.write_bucketed(df, f"{folder}/{name}", buckets)
        for name, df in outputs.items()
    }
    release_materialized(partitioned_docs)
    LedgerStore.seal(
        tables,
        folder,
        buckets=buckets,
        **{name: df.schema.toDDL() for name, df in written.items()},
    )
    return LedgerStore(tables.spark, folder, tables.key_order)


def _create_store(
    spark: SparkSession, source: Source, folder: str | None
) -> LedgerStore:
    return write_ledger_store(
        open_tables(spark, source), resolve_output_folder(spark, folder, "ledger-store")
    )


def ledger_period_store(
    spark: SparkSession, source: Source, folder: str | None = None
) -> DataFrame:
    """Write a store partitioned by company, ledger and invoice month, and read back each partition's control totals.

    Every source document and line belongs to exactly one partition, so the totals reconcile with the source.
    """
    store = _create_store(spark, source, folder)
    documents = (
        store.bucketed(DOCUMENTS)
        .filter("slice = 0")
        .select(*PARTITION_COLUMNS, "line_count")
    )
    lines = store.bucketed(LINES).select(
        *PARTITION_COLUMNS, "al_pk", "al_lineamount", "al_gstvat"
    )
    totals = alias_columns(
        document_count=F.count("line_count"),
        line_count=F.count("al_pk"),
        net_amount=total("al_lineamount"),
        tax_amount=total("al_gstvat"),
    )
    return (
        documents.unionByName(lines, allowMissingColumns=True)
        .groupBy(*PARTITION_COLUMNS)
        .agg(*totals)
    )


def ap_extract_from_store(
    spark: SparkSession, source: Source, folder: str | None = None
) -> DataFrame:
    """Write a ledger store and validate it by building the full payables extract from the store alone."""
    return ap_master_extract(spark, _create_store(spark, source, folder))


def ar_period_extract_from_store(
    spark: SparkSession, source: Source, folder: str | None = None
) -> DataFrame:
    """Write a ledger store and extract one debtor's receivables for a period, reading only that period's partitions."""
    return ar_extract_for_debtor_period(spark, _create_store(spark, source, folder))
