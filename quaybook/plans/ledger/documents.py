"""Enrich ledger documents with their lines, totals, accounts and payment terms."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quaybook.functions.columns import alias_columns
from quaybook.functions.ledger import (
    PAYABLE,
    in_ledger,
    invoice_terms,
    payable_account,
    receivable_account,
)
from quaybook.functions.money import zero_if_null
from quaybook.operators.joins import lookup_join
from quaybook.sources.tables import Source, Tables, open_tables


def keyed_lines(tables: Tables) -> DataFrame:
    """Return the lines with the document key renamed to ``ah_pk`` and the transaction currency to ``currency``."""
    return tables.lines.withColumnsRenamed(
        {"al_ah": "ah_pk", "al_rx_nktransactioncurrency": "currency"}
    )


def join_document_lines(tables: Tables, documents: DataFrame) -> DataFrame:
    """Inner join the lines to the given documents on ``ah_pk``."""
    return lookup_join(keyed_lines(tables), documents, "ah_pk", "inner")


def join_job(tables: Tables, documents: DataFrame) -> DataFrame:
    """Inner join the documents to their jobs, dropping documents with no matching job."""
    return lookup_join(
        documents, tables.jobs.withColumnRenamed("jh_pk", "ah_jh"), "ah_jh", "inner"
    )


def with_line_totals(
    tables: Tables, documents: DataFrame, **aggregates: Column
) -> DataFrame:
    """Add aggregates over each document's lines, defaulting to 0 for documents without lines."""
    line_totals = keyed_lines(tables).groupBy("ah_pk").agg(*alias_columns(**aggregates))
    return documents.join(line_totals, "ah_pk", "left").withColumns(
        {name: zero_if_null(name) for name in aggregates}
    )


def ledger_accounts(tables: Tables) -> DataFrame:
    """Return each organisation's ``payable_account`` and ``receivable_account``, keyed by ``ah_oh``."""
    account_columns = payable_account(tables.key_order), receivable_account(
        tables.key_order
    )
    return tables.organisations.select("oh_pk", *account_columns).toDF(
        "ah_oh", "payable_account", "receivable_account"
    )


def document_accounts_and_terms(spark: SparkSession, source: Source) -> DataFrame:
    """Return each document with its payment terms and its organisation's payable and receivable accounts."""
    tables = open_tables(spark, source)
    documents = tables.documents.withColumn("invoice_terms", invoice_terms())
    return lookup_join(documents, ledger_accounts(tables), "ah_oh").select(
        "ah_pk", "payable_account", "receivable_account", "invoice_terms"
    )


def document_company_data(spark: SparkSession, source: Source) -> DataFrame:
    """Return each payable document with its creditor's lowest company record key and company record count."""
    tables = open_tables(spark, source)
    company_records = tables.organisations.select(
        "oh_pk",
        *alias_columns(
            ah_oh="oh_pk",
            ob_pk=F.array_min("company_data"),
            record_count=F.array_size(F.array_compact("company_data")),
        ),
    )
    return lookup_join(
        tables.documents.filter(in_ledger(PAYABLE)), company_records, "ah_oh"
    ).select(
        "ah_pk", "oh_pk", "ob_pk", zero_if_null("record_count").alias("record_count")
    )
