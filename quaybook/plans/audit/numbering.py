"""Checks for duplicate, reused or skipped invoice numbers."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quaybook.functions.columns import alias_columns
from quaybook.functions.ledger import PAYABLE, RECEIVABLE, in_ledger, is_invoice
from quaybook.functions.money import zero_if_null, total
from quaybook.functions.text import has_digit, normalize_invoice_number
from quaybook.operators.joins import all_not_null, lookup_join, skew_join
from quaybook.operators.ordered import preceding_max
from quaybook.plans.ledger.documents import keyed_lines
from quaybook.sources.scratch import materialize
from quaybook.sources.tables import Source, open_tables

INVOICE_IDENTITY_KEYS = ("ah_gc", "ah_oh", "number_key")

# A receivable invoice number: an optional alphabetic series prefix, then a counter that fits in a bigint.
_INVOICE_NUMBER_PATTERN = r"\A([A-Za-z]*)([0-9]{1,18})\z"


def numbered_payable_invoices(documents: DataFrame) -> DataFrame:
    """Return payable invoices whose number contains a digit, with the ``INVOICE_IDENTITY_KEYS`` columns populated."""
    invoices = documents.filter(
        is_invoice(PAYABLE)
        & all_not_null("ah_gc", "ah_oh")
        & has_digit("ah_transactionnum")
    )
    return invoices.withColumn(
        "number_key", normalize_invoice_number("ah_transactionnum")
    )


def duplicate_payable_invoices(spark: SparkSession, source: Source) -> DataFrame:
    """Pair each duplicate payable invoice with the first one posted, matching on the normalized invoice number."""
    tables = open_tables(spark, source)
    invoices = numbered_payable_invoices(tables.documents)
    invoices = materialize(
        invoices.select("ah_pk", *INVOICE_IDENTITY_KEYS, "ah_postdate")
    )
    posting_order = F.struct(F.col("ah_postdate").isNull(), "ah_postdate", "ah_pk")
    originals = (
        invoices.groupBy(*INVOICE_IDENTITY_KEYS)
        .agg(
            *alias_columns(
                original_ah_pk=F.min(posting_order)["ah_pk"], entries=F.count("*")
            )
        )
        .filter(F.col("entries") > 1)
    )
    duplicates = skew_join(invoices, originals, INVOICE_IDENTITY_KEYS).filter(
        F.col("ah_pk") != F.col("original_ah_pk")
    )
    document_totals = keyed_lines(tables).groupBy("ah_pk").agg(total("al_osamount"))
    for key_col, amount_col in (
        ("ah_pk", "amount"),
        ("original_ah_pk", "original_amount"),
    ):
        duplicates = lookup_join(
            duplicates, document_totals.toDF(key_col, amount_col), key_col
        ).withColumn(amount_col, zero_if_null(amount_col))
    same_amount = (F.col("amount") == F.col("original_amount")).alias("same_amount")
    return duplicates.select(
        "ah_pk",
        "original_ah_pk",
        *INVOICE_IDENTITY_KEYS,
        "amount",
        "original_amount",
        same_amount
    )


def invoice_number_gaps(spark: SparkSession, source: Source) -> DataFrame:
    """Find skipped ranges and reused receivable invoice numbers, per company and series."""
    invoice_number = F.col("ah_transactionnum")
    number_counts = (
        open_tables(spark, source)
        .documents.filter(
            in_ledger(RECEIVABLE)
            & all_not_null("ah_gc")
            & invoice_number.rlike(_INVOICE_NUMBER_PATTERN)
        )
        .groupBy(
            "ah_gc",
            F.regexp_extract(invoice_number, _INVOICE_NUMBER_PATTERN, 1).alias(
                "series"
            ),
            F.regexp_extract(invoice_number, _INVOICE_NUMBER_PATTERN, 2)
            .cast("bigint")
            .alias("counter"),
        )
        .count()
    )
    counter = F.col("counter")
    previous = F.col("previous")
    occurrences = F.col("count")
    gap_cols = alias_columns(
        finding=F.lit("gap"),
        first_number=previous + 1,
        last_number=counter - 1,
        size=counter - previous - 1,
    )
    reuse_cols = alias_columns(
        finding=F.lit("reused"),
        first_number=counter,
        last_number=counter,
        size=occurrences,
    )
    findings = F.array(
        F.when(counter > previous + 1, F.struct(*gap_cols)),
        F.when(occurrences > 1, F.struct(*reuse_cols)),
    )
    return (
        preceding_max(
            number_counts, ["ah_gc", "series"], ["counter"], "counter", "previous"
        )
        .select("ah_gc", "series", F.inline(findings))
        .filter(all_not_null("finding"))
    )
