"""Checks for extract rows that export without an error marker but would still be booked incorrectly."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quaybook.functions import ledger as rules
from quaybook.functions.columns import optimizer_barrier, alias_columns
from quaybook.functions.dates import month_start
from quaybook.functions.ledger import LEDGER_CURRENCY, PAYABLE, in_ledger
from quaybook.functions.money import (
    TOTAL_TYPE,
    differs_materially,
    zero_if_null,
    divide_rounded,
    total,
)
from quaybook.operators.joins import all_not_null, lookup_join
from quaybook.plans.ledger.documents import join_document_lines, join_job
from quaybook.plans.ledger.extracts import exportable_documents
from quaybook.plans.ledger.rates import CONVERTED, convert_lines, jobs_with_rates
from quaybook.sources.tables import Source, open_tables

# A valid account starts with its ledger's numeric prefix. A payable account must also contain no pipe character.
PAYABLE_ACCOUNT_PATTERN = r"\A400[^|]*\z"
RECEIVABLE_ACCOUNT_PATTERN = r"\A300"


def unsigned_payables_overstatement(spark: SparkSession, source: Source) -> DataFrame:
    """Compute how much the payables extract overstates the amount owed, per company, month and currency.

    The extract drops signs, so a credit note or rebate imported as is counts as an additional cost.
    """
    tables = open_tables(spark, source)
    return (
        join_document_lines(
            tables,
            join_job(tables, exportable_documents(tables).filter(in_ledger(PAYABLE))),
        )
        .groupBy(
            "ah_gc", month_start("ah_invoicedate").alias("invoice_month"), "currency"
        )
        .agg(
            F.count("*").alias("line_count"),
            F.count_if(F.col("al_osamount") > 0).alias("credit_lines"),
            total(F.abs("al_osamount")).alias("exported_amount"),
            (-total("al_osamount")).alias("owed_amount"),
        )
        .filter(F.col("credit_lines") > 0)
        .withColumn("overstatement", F.col("exported_amount") - F.col("owed_amount"))
    )


def missing_account_worklist(spark: SparkSession, source: Source) -> DataFrame:
    """List organisations whose documents export without a valid account, with document counts per ledger."""
    tables = open_tables(spark, source)
    document_counts = (
        join_job(tables, exportable_documents(tables))
        .groupBy("ah_ledger", "ah_oh")
        .agg(
            *alias_columns(
                document_count=F.count("*"), last_invoice_date=F.max("ah_invoicedate")
            )
        )
    )
    payable = rules.payable_account(tables.key_order)
    receivable = rules.receivable_account(tables.key_order)
    account = F.when(in_ledger(PAYABLE), payable).otherwise(receivable)
    account_pattern = F.when(in_ledger(PAYABLE), PAYABLE_ACCOUNT_PATTERN).otherwise(
        RECEIVABLE_ACCOUNT_PATTERN
    )
    problem = (
        F.when(F.col("oh_pk").isNull(), "no_organisation")
        .when(account.isNull(), "no_account")
        .when(~F.regexp_like(account, account_pattern), "malformed_account")
    )
    return (
        lookup_join(
            document_counts,
            tables.organisations.withColumn("ah_oh", F.col("oh_pk")),
            "ah_oh",
        )
        .select(
            *document_counts.columns,
            "oh_code",
            *alias_columns(account=account, problem=problem)
        )
        .filter(all_not_null("problem"))
    )


def unbalanced_export_lines(
    spark: SparkSession, source: Source, home_currency: str = LEDGER_CURRENCY
) -> DataFrame:
    """Return exported lines whose total differs from net amount plus tax, converted at the extract's exchange rate.

    ``rate_status`` distinguishes between a missing rate, an incorrect rate and a mistyped home-currency amount.
    """
    tables = open_tables(spark, source)
    documents = lookup_join(
        exportable_documents(tables), jobs_with_rates(tables), "ah_jh", "inner"
    )
    lines = convert_lines(join_document_lines(tables, documents), F.lit(home_currency))
    gross = zero_if_null("al_lineamount") + zero_if_null("al_gstvat")
    rate = F.when(F.col("rate_status") == CONVERTED, F.col("base_rate"))
    expected = F.coalesce(divide_rounded(gross, rate, TOTAL_TYPE.scale), gross).cast(
        TOTAL_TYPE
    )
    totals = optimizer_barrier(
        line_total=zero_if_null("al_osamount"), expected_total=expected
    )
    return lines.select(
        "al_pk", "ah_pk", "ah_gc", "currency", "rate_status", "base_rate", totals
    ).filter(differs_materially(F.col("line_total"), F.col("expected_total")))
