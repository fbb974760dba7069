"""Expected receipts and payments, in invoice currency."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quaybook.functions.columns import alias_columns
from quaybook.functions.dates import calendar_day, month_start, week_start
from quaybook.functions.ledger import (
    CASH_TERM,
    DAYS_TERM,
    PAYABLE,
    RECEIVABLE,
    in_ledger,
)
from quaybook.functions.money import total
from quaybook.operators.joins import all_not_null, skew_join
from quaybook.plans.ledger.documents import join_document_lines
from quaybook.sources.tables import Source, open_tables

MAX_TERM_DAYS = 999


def _balance_aggregates() -> list[Column]:
    """Return the ``receivable`` and ``payable`` aggregates, signed so that both are normally positive."""
    return alias_columns(
        receivable=total("al_osamount", in_ledger(RECEIVABLE)),
        payable=-total("al_osamount", in_ledger(PAYABLE)),
    )


def document_due_date() -> Column:
    """Return a document's due date, or null if it cannot be derived from the payment terms."""
    term = F.col("ah_invoiceterm")
    term_days = F.col("ah_invoicetermdays")
    credit_days = F.when(term == CASH_TERM, 0).when(
        (term == DAYS_TERM) & term_days.between(0, MAX_TERM_DAYS), term_days
    )
    return F.date_add(calendar_day("ah_invoicedate"), credit_days)


def weekly_due_schedule(spark: SparkSession, source: Source) -> DataFrame:
    """Aggregate receivables and payables by company, currency and due week."""
    tables = open_tables(spark, source)
    documents = tables.documents.filter(in_ledger(PAYABLE, RECEIVABLE)).withColumn(
        "due_week", week_start(document_due_date())
    )
    net_cash = (F.col("receivable") - F.col("payable")).alias("net_cash")
    return (
        join_document_lines(tables, documents)
        .groupBy("ah_gc", "currency", "due_week")
        .agg(*_balance_aggregates(), F.count_distinct("ah_pk").alias("document_count"))
        .select(
            "ah_gc",
            "currency",
            "due_week",
            "receivable",
            "payable",
            net_cash,
            "document_count",
        )
    )


def partner_netting(spark: SparkSession, source: Source) -> DataFrame:
    """Compute the amount to offset per month and currency for each organisation that is both creditor and debtor."""
    tables = open_tables(spark, source)
    documents = tables.documents.filter(
        in_ledger(PAYABLE, RECEIVABLE)
        & all_not_null("ah_gc", "ah_oh", "ah_invoicedate")
    )
    group_keys = ["ah_gc", "ah_oh", "currency", "invoice_month"]
    bilateral_balances = (
        join_document_lines(
            tables, documents.withColumn("invoice_month", month_start("ah_invoicedate"))
        )
        .filter(all_not_null("currency"))
        .groupBy(*group_keys)
        .agg(
            *_balance_aggregates(),
            (F.bool_or(in_ledger(PAYABLE)) & F.bool_or(in_ledger(RECEIVABLE))).alias(
                "both"
            )
        )
        .filter(F.col("both"))
    )
    receivable = F.col("receivable")
    payable = F.col("payable")
    netting_columns = alias_columns(
        offset_amount=F.greatest(F.least(receivable, payable), F.lit(0)),
        balance=receivable - payable,
    )
    partners = tables.organisations.withColumnRenamed("oh_pk", "ah_oh")
    return skew_join(bilateral_balances, partners, "ah_oh").select(
        *group_keys, "oh_code", receivable, payable, *netting_columns
    )
