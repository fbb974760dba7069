"""Streaming jobs over ledger documents and lines."""

import time
from functools import partial
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from quaybook.functions.columns import alias_columns
from quaybook.functions.dates import calendar_day, days_between
from quaybook.functions.ledger import CREDIT_NOTE, is_document_type
from quaybook.functions.money import total
from quaybook.operators.joins import all_not_null, lookup_join
from quaybook.plans.audit.numbering import (
    INVOICE_IDENTITY_KEYS,
    numbered_payable_invoices,
)
from quaybook.plans.ledger import extracts
from quaybook.plans.ledger.documents import join_document_lines
from quaybook.plans.ledger.extracts import DEFAULT_COMPANY, RECEIVABLES, LineLookups
from quaybook.plans.selection import CodeOrKey
from quaybook.sources import files
from quaybook.sources.scratch import materialize, release_materialized
from quaybook.sources.tables import Source, Tables, open_tables
from quaybook.sources.versioned import VERSION, VersionedTable
from quaybook.streaming.runner import REPLAY_BATCHES, StreamConfig, replay_as_streams

LATE_POSTING_DAYS = 30
REFRESH_SECONDS = 900

POSTING_DAY_KEYS = ("ah_gc", "ah_ledger", "invoice_day")
DOCUMENT_KEYS = ("ah_pk",)


class _ReceivablesSink:
    """Sink that exports each micro-batch to its own folder and buffers lines whose document or job has not arrived."""

    def __init__(
        self,
        tables: Tables,
        company: CodeOrKey,
        deployment: StreamConfig,
        refresh_seconds: float,
    ):
        self._tables = tables
        self._company = company
        self._deployment = deployment
        self._refresh_seconds = refresh_seconds
        self._stale_at = 0.0
        self._waiting = VersionedTable(tables.spark, deployment.waiting)
        self._prepared: list[DataFrame] = []

    def _refresh(self) -> None:
        tables = self._tables.reopened()
        selected_df = extracts.select_documents(tables, RECEIVABLES, self._company)
        documents_df = materialize(
            extracts.enrich_documents(tables, RECEIVABLES, selected_df)
        )
        excluded_keys_df = tables.documents.select("ah_pk").join(
            selected_df.select("ah_pk"), "ah_pk", "left_anti"
        )
        resolved_keys_df = materialize(
            excluded_keys_df.union(documents_df.select("ah_pk")).toDF("al_ah")
        )
        release_materialized(*self._prepared)
        self._prepared = [
            documents_df,
            resolved_keys_df,
            *map(materialize, extracts.build_line_lookups(tables, RECEIVABLES)),
        ]
        self._stale_at = time.monotonic() + self._refresh_seconds

    def _stage(self, lines: DataFrame, number: int) -> None:
        retried_folders = []
        if time.monotonic() >= self._stale_at:
            self._refresh()
            if retried_folders := self._waiting.manifest.folders:
                lines = lines.unionByName(self._waiting.read().drop(VERSION))
        documents_df, resolved_keys_df, *lookups = self._prepared
        export_df = join_document_lines(
            self._tables.replace(acc_transaction_lines=lines), documents_df
        )
        staging_path = f"{self._deployment.folder}/drafts/{uuid4().hex}"
        extracts.format_lines(export_df, RECEIVABLES, LineLookups(*lookups)).drop(
            "ah_pk"
        ).write.parquet(staging_path)
        pending_df = lookup_join(
            lines.filter(all_not_null("al_ah")), resolved_keys_df, "al_ah", "left_anti"
        )
        self._waiting.commit(
            self._waiting.write_draft(pending_df),
            retried_folders,
            batch=number,
            export=staging_path,
        )

    def __call__(self, lines: DataFrame, number: int) -> None:
        """Export a micro-batch idempotently.

        The batch ID and staging path are committed with the pending lines, so a retried batch only completes the move.
        """
        if number > self._waiting.manifest.notes.get("batch", -1):
            self._stage(lines, number)
        if not files.exists(
            self._tables.spark,
            target_path := f"{self._deployment.result}/batch={number}",
        ):
            files.move(
                self._tables.spark, self._waiting.manifest.notes["export"], target_path
            )


def start_receivables_export(
    tables: Tables,
    company: CodeOrKey,
    lines: DataFrame,
    deployment: StreamConfig,
    refresh_seconds: float = REFRESH_SECONDS,
) -> StreamingQuery:
    """Start a query that appends the receivables extract row for each incoming line to a folder, exactly once.

    Documents and lookup tables are materialized from ``tables`` for the first micro-batch, and refreshed by the first
    one after each ``refresh_seconds`` interval; other micro-batches only run the joins. A line that arrives before its
    document or job is buffered and retried on each refresh.
    """
    return deployment.start_batches(
        lines, _ReceivablesSink(tables, company, deployment, refresh_seconds)
    )


def read_exported_receivables(
    spark: SparkSession, deployment: StreamConfig
) -> DataFrame:
    """Read the rows that :func:`start_receivables_export` has exported so far."""
    return spark.read.parquet(deployment.result).drop("batch")


def stream_ar_export(
    spark: SparkSession,
    source: Source,
    company: CodeOrKey = DEFAULT_COMPANY,
    batches: int = REPLAY_BATCHES,
) -> DataFrame:
    """Replay ledger lines as a stream and export each of a company's receivable invoice lines exactly once."""
    tables = open_tables(spark, source)
    start_query = partial(start_receivables_export, tables, company)
    return read_exported_receivables(
        spark,
        replay_as_streams(
            tables, start_query, "acc_transaction_lines", batches=batches
        ),
    )


def start_posting_counts(
    documents: DataFrame, deployment: StreamConfig
) -> StreamingQuery:
    """Start a query that maintains document counts by ``POSTING_DAY_KEYS``."""
    counts_df = (
        documents.filter(all_not_null("ah_invoicedate"))
        .withColumn("invoice_day", calendar_day("ah_invoicedate"))
        .groupBy(*POSTING_DAY_KEYS)
        .agg(
            F.count("*").alias("document_count"),
            F.count_if(is_document_type(CREDIT_NOTE)).alias("credit_notes"),
            F.count_if(F.col("ah_postdate").isNull()).alias("unposted"),
            F.count_if(
                days_between("ah_invoicedate", "ah_postdate") > LATE_POSTING_DAYS
            ).alias("posted_late"),
            F.max("ah_postdate").alias("last_post_date"),
        )
    )
    return deployment.start_upserts(counts_df, POSTING_DAY_KEYS)


def stream_daily_posting_counts(
    spark: SparkSession, source: Source, batches: int = REPLAY_BATCHES
) -> DataFrame:
    """Replay documents as a stream and return daily counts per company and ledger, including all late arrivals."""
    deployment = replay_as_streams(
        open_tables(spark, source),
        start_posting_counts,
        "acc_transaction_header",
        batches=batches,
    )
    return deployment.table(spark, POSTING_DAY_KEYS).current()


def start_document_totals(
    documents: DataFrame, lines: DataFrame, deployment: StreamConfig
) -> StreamingQuery:
    """Start a query that maintains totals by ``DOCUMENT_KEYS`` for each document that has arrived and has lines.

    Both streams are unioned into one aggregation, so state is one row per document whichever side arrives first. A
    stream-stream join would have to keep every line in state indefinitely.
    """
    events_df = documents.withColumn("has_arrived", F.lit(True)).unionByName(
        lines.withColumnRenamed("al_ah", "ah_pk").filter(all_not_null("ah_pk")),
        allowMissingColumns=True,
    )
    totals_df = events_df.groupBy(*DOCUMENT_KEYS).agg(
        *(
            F.max(name).alias(name)
            for name in ("has_arrived", "ah_ledger", "ah_transactionnum")
        ),
        *alias_columns(
            line_count=F.count("al_pk"),
            net_amount=total("al_lineamount"),
            tax_amount=total("al_gstvat"),
        ),
    )
    matched_df = totals_df.filter(
        F.col("has_arrived") & (F.col("line_count") > 0)
    ).drop("has_arrived")
    return deployment.start_upserts(matched_df, DOCUMENT_KEYS)


def stream_document_totals(
    spark: SparkSession, source: Source, batches: int = REPLAY_BATCHES
) -> DataFrame:
    """Replay documents and lines as two streams and return each document's totals."""
    table_names = ("acc_transaction_header", "acc_transaction_lines")
    deployment = replay_as_streams(
        open_tables(spark, source), start_document_totals, *table_names, batches=batches
    )
    return deployment.table(spark, DOCUMENT_KEYS).current()


def start_duplicate_alerts(
    documents: DataFrame, deployment: StreamConfig
) -> StreamingQuery:
    """Start a query that logs an alert in the micro-batch where a creditor's invoice number is first duplicated.

    The state per invoice number is a few aggregates that are partially computed before the shuffle. One is the sum of
    the documents' batch timestamps, which shows whether at most one document arrived before the latest micro-batch.
    The alert log therefore never needs to be read.
    """
    invoices_df = numbered_payable_invoices(documents).withColumn(
        "came", F.unix_millis(F.current_timestamp())
    )
    batch_time = F.col("came").cast("decimal(18,0)")
    is_first_duplicate = (F.count("*") > 1) & (
        F.sum(batch_time) == F.min(batch_time) + (F.count("*") - 1) * F.max(batch_time)
    )
    aggregates = alias_columns(
        seen_ah_pk=F.min("ah_pk"),
        repeat_ah_pk=F.max("ah_pk"),
        revealed=is_first_duplicate,
    )
    alerts_df = (
        invoices_df.groupBy(*INVOICE_IDENTITY_KEYS)
        .agg(*aggregates)
        .filter("revealed")
        .drop("revealed")
    )
    return deployment.start_upserts(alerts_df, INVOICE_IDENTITY_KEYS)


def stream_duplicate_invoice_alerts(
    spark: SparkSession, source: Source, batches: int = REPLAY_BATCHES
) -> DataFrame:
    """Replay documents as a stream and return one alert per duplicated creditor invoice number."""
    deployment = replay_as_streams(
        open_tables(spark, source),
        start_duplicate_alerts,
        "acc_transaction_header",
        batches=batches,
    )
    return deployment.table(spark, INVOICE_IDENTITY_KEYS).current()
